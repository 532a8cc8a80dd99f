"""Fit, store and apply a linear model's weights for a high-cardinality categorical feature as a lookup table.

Spark's optimisers collect a gradient with one entry per weight on every iteration. With the rest of the model fixed,
each category's optimal weight depends only on its own examples, so these weights can stay on the executors.
"""

from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.util import (
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import skew_join

_WEIGHT_COLUMN = "_category_weight"
# Bisection searches for log-odds within this bound, and is accurate to about five decimal places.
_MAX_LOG_ODDS = 16
_BISECTION_STEPS = 20


class CategoryWeights(Transformer, MLReadable, MLWritable):
    """Adds each row's category weight to the preceding linear model's output. Unseen categories have weight 0."""

    def __init__(self, weights: DataFrame) -> None:
        super().__init__()
        self.weights = weights

    def _transform(self, dataset: DataFrame) -> DataFrame:
        weight = F.zeroifnull(_WEIGHT_COLUMN)
        if _has_raw_prediction(dataset):
            margin = _log_odds() + weight
            probability = 1 / (1 + F.exp(-margin))
            outputs = {
                "rawPrediction": array_to_vector(F.array(-margin, margin)),
                "probability": array_to_vector(F.array(1 - probability, probability)),
                "prediction": (margin > 0).cast("double"),
            }
        else:
            outputs = {"prediction": F.col("prediction") + weight}
        weighted_df = skew_join(dataset, self.weights, self.weights.columns[0], "left")
        return weighted_df.withColumns(outputs).select(dataset.columns)

    def write(self) -> MLWriter:
        """Return a writer that saves the weights table in the model's directory."""
        return _CategoryWeightsWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        """Return a reader that loads a model saved by ``write``."""
        return _CategoryWeightsReader()


class _CategoryWeightsWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.weights.write.parquet(f"{path}/weights")


class _CategoryWeightsReader(MLReader):
    def load(self, path: str) -> CategoryWeights:
        return CategoryWeights(self.sparkSession.read.parquet(f"{path}/weights"))


def fit_category_weights(
    predictions: DataFrame, feature: str, penalty: float
) -> DataFrame:
    """Fit one L2-regularised weight per value of ``feature`` to correct the existing predictions towards ``label``."""
    non_null_df = predictions.filter(f"{feature} IS NOT NULL")
    if not _has_raw_prediction(predictions):
        # Match Spark's least squares, which divides the penalty by the standard deviation of the labels.
        label_stddev = predictions.agg(F.stddev("label")).first()[0] or 1
        weight = F.expr("sum(label - prediction)") / (
            F.count("*") + penalty / label_stddev
        )
        return non_null_df.groupBy(feature).agg(weight.alias(_WEIGHT_COLUMN))

    # Bin examples by log-odds to bound the size of the collected list, even for the most frequent category.
    histograms = (
        non_null_df.select(feature, "label", _log_odds().alias("margin"))
        .groupBy(feature, F.expr("floor(margin * 100)"))
        .agg(
            F.expr("sum(label) AS positives"),
            F.expr("struct(avg(margin) AS margin, count(*) AS copies) AS tally"),
        )
        .groupBy(feature)
        .agg(
            F.expr("sum(positives) AS positives"),
            F.expr("collect_list(tally) AS tallies"),
        )
    )
    expected_positives = "aggregate(tallies, 0D, (total, t) -> total + t.copies / (1 + exp(-t.margin - guess)))"
    next_guess = f"guess + {_MAX_LOG_ODDS} / pow(2, step) * sign(positives - {expected_positives} - {penalty} * guess)"
    weight = F.expr(
        f"aggregate(sequence(1, {_BISECTION_STEPS}), 0D, (guess, step) -> {next_guess})"
    )
    return histograms.select(feature, weight.alias(_WEIGHT_COLUMN))


def _has_raw_prediction(df: DataFrame) -> bool:
    return "rawPrediction" in df.columns


def _log_odds() -> Column:
    return vector_to_array("rawPrediction")[1]

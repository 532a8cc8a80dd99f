"""L2-regularised linear models over numeric and categorical columns, built as persistable pipelines."""

import logging
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstar.models.category_weights import CategoryWeights, fit_category_weights
from tillstar.operators.frames import create_literal_df
from tillstar.sources.scratch import materialize, scratch_scope

# Training stops when the relative improvement in loss falls below this; the iteration limit is only a safeguard.
TOLERANCE = 1e-4
MAX_ITERATIONS = 1000
_SLOTS_PER_CATEGORY = 16
# Categorical features above this cardinality keep their weights in a lookup table, not in the optimiser's vector.
_MAX_HASHED_CATEGORIES = 4096
_PRIOR_WEIGHT = 0.01

logger = logging.getLogger(__name__)


def fit_classifier(
    examples: DataFrame, features: Sequence[str], penalty: float, **fit_params: int
) -> PipelineModel:
    """Fit a logistic regression on the binary ``label`` column. Read its predictions with ``positive_probability``."""
    return fit_linear(
        LogisticRegression(family="binomial"), examples, features, penalty, **fit_params
    )


def fit_regressor(
    examples: DataFrame, features: Sequence[str], penalty: float, **fit_params: int
) -> PipelineModel:
    """Fit a least squares regression on the ``label`` column. The model adds a ``prediction`` column."""
    return fit_linear(
        LinearRegression(solver="l-bfgs"), examples, features, penalty, **fit_params
    )


def fit_linear(
    estimator: Estimator,
    examples: DataFrame,
    features: Sequence[str],
    penalty: float,
    slots: int | None = None,
    max_iterations: int = MAX_ITERATIONS,
) -> PipelineModel:
    """Fit a linear model with a fixed total L2 penalty, which shrinks rare categories towards the average.

    Each numeric feature has its own weight. Each string feature is hashed into its own range of ``slots`` buckets,
    sized by default to make collisions rare. Null features contribute nothing. Two low-weight pseudo-examples with
    null features keep the fit well defined when the training data is empty or has only one label value.

    Unless ``slots`` is given, high-cardinality string features use ``CategoryWeights`` instead of hashing. These are
    fitted last, on the residuals left by the other features.
    """
    with scratch_scope() as keep:
        train_df = materialize(
            examples.selectExpr(*features, "double(label) AS label", "1D AS weight")
        )
        string_cols = [name for name, dtype in train_df.dtypes if dtype == "string"]
        numeric_cols = [name for name in features if name not in string_cols]
        row_count, *distinct_counts = train_df.agg(
            F.count("*"), *map(F.approx_count_distinct, string_cols)
        ).first()
        cardinalities = dict(zip(string_cols, distinct_counts))
        lookup_cols = [
            name
            for name in string_cols
            if not slots and cardinalities[name] > _MAX_HASHED_CATEGORIES
        ]
        bucket_counts = {
            name: slots or _SLOTS_PER_CATEGORY * cardinalities[name] + 1
            for name in string_cols
            if name not in lookup_cols
        }
        estimator.setParams(
            weightCol="weight",
            regParam=penalty / (row_count + 1),
            standardization=False,
        )
        stages = [
            _build_vectorizer(numeric_cols, bucket_counts),
            estimator.setParams(maxIter=max_iterations, tol=TOLERANCE),
        ]
        prior_df = create_literal_df(
            examples.sparkSession,
            [(0.0, _PRIOR_WEIGHT), (1.0, _PRIOR_WEIGHT)],
            "label double, weight double",
        )
        model = Pipeline(stages=stages).fit(
            train_df.unionByName(prior_df.coalesce(1), allowMissingColumns=True)
        )
        warn_if_not_converged(model.stages[-1])
        for name in sorted(lookup_cols, key=cardinalities.get):
            weights = keep(
                fit_category_weights(model.transform(train_df), name, penalty)
            )
            model = PipelineModel([*model.stages, CategoryWeights(weights)])
    return model


def _build_vectorizer(
    numeric_cols: Sequence[str], bucket_counts: Mapping[str, int]
) -> SQLTransformer:
    """Build a stage that adds a sparse ``features`` vector of the numeric columns, then the hashed string columns.

    ``VectorAssembler`` would name every slot in the column metadata and send those names to each task. SQL can
    only construct a vector by parsing its fields, hence the JSON round trip.
    """
    *offsets, size = accumulate(bucket_counts.values(), initial=len(numeric_cols))
    hashed_indices = [
        f"{offset} + pmod(xxhash64({name}), {num_buckets})"
        for offset, (name, num_buckets) in zip(offsets, bucket_counts.items())
    ]
    indices = ", ".join([*map(str, range(len(numeric_cols))), *hashed_indices])
    values = ", ".join(
        [
            *(f"coalesce({name}, 0D)" for name in numeric_cols),
            *(f"nvl2({name}, 1D, 0D)" for name in bucket_counts),
        ]
    )
    fields = f"struct(0 AS type, {size} AS size, array({indices}) AS indices, array({values}) AS values)"
    vector = f"from_json(to_json(struct({fields} AS vector)), '{StructType().add('vector', VectorUDT()).json()}')"
    return SQLTransformer(
        statement=f"SELECT *, {vector}.vector AS features FROM __THIS__"
    )


def warn_if_not_converged(model: Model) -> None:
    """Log a warning if training stopped at the iteration limit instead of converging."""
    if model.summary.totalIterations >= model.getMaxIter():
        logger.warning(
            "%s stopped after %d iterations without converging",
            model.uid,
            model.getMaxIter(),
        )


def positive_probability() -> Column:
    """Return the predicted probability of label 1 from a classifier's output."""
    return vector_to_array("probability")[1]

"""Predict each product's category from its measurements and price."""

from functools import partial

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.text import display_name
from tillstar.models.linear import MAX_ITERATIONS, TOLERANCE, warn_if_not_converged
from tillstar.operators.frames import union_all
from tillstar.schemas import PRODUCT_MEASURES
from tillstar.session import run_concurrently
from tillstar.sources.scratch import materialize

_FEATURES = (*PRODUCT_MEASURES, "price")


def impute_categories(
    products: DataFrame,
    items: DataFrame,
    num_folds: int = 3,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return each product's ``known_category`` and an out-of-fold ``predicted_category``.

    Products are hashed into folds by id, and each fold is predicted by a multinomial logistic regression
    trained on the other folds. The labelled rows can therefore be used to measure accuracy.
    """
    examples = materialize(
        _build_examples(products, items).withColumn(
            "fold", F.expr(f"pmod(xxhash64(product_id), {num_folds})")
        )
    )
    means = examples.selectExpr(
        *(f"coalesce(avg({name}), 0) AS {name}" for name in _FEATURES)
    ).first()
    examples = examples.fillna(means.asDict())
    predict = partial(_predict_fold, examples, max_iterations)
    return union_all(run_concurrently(products.sparkSession, predict, range(num_folds)))


def _build_examples(products: DataFrame, items: DataFrame) -> DataFrame:
    """Log-transform measurements and prices, since they vary multiplicatively. Values of 0 or less become null."""
    prices = items.groupBy("product_id").agg(F.expr("avg(price) AS price"))
    return (
        products.join(prices, "product_id", "left")
        .withColumn("category", display_name("product_category"))
        .selectExpr(
            "product_id",
            "nullif(category, '') AS known_category",
            *(f"ln({name}) AS {name}" for name in _FEATURES),
        )
    )


def _predict_fold(examples: DataFrame, max_iterations: int, fold: int) -> DataFrame:
    labelled_df = examples.filter("known_category IS NOT NULL")
    train_df = labelled_df.filter(f"fold != {fold}")
    test_df = examples.filter(f"fold = {fold}")
    indexer = StringIndexer(
        inputCol="known_category", outputCol="label", handleInvalid="error"
    ).fit(train_df)
    if len(indexer.labels) < 2:
        return _predict_fallback_category(
            test_df, train_df if indexer.labels else labelled_df
        )
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(_FEATURES), outputCol="features"),
            LogisticRegression(
                family="multinomial",
                regParam=1e-3,
                maxIter=max_iterations,
                tol=TOLERANCE,
            ),
            IndexToString(
                inputCol="prediction",
                outputCol="predicted_category",
                labels=indexer.labels,
            ),
        ]
    ).fit(indexer.transform(train_df))
    warn_if_not_converged(model.stages[1])
    return model.transform(test_df).select(
        "product_id", "known_category", "predicted_category"
    )


def _predict_fallback_category(test_df: DataFrame, labelled_df: DataFrame) -> DataFrame:
    """Give each product the category of another labelled product, if any. Used with fewer than two training classes."""
    donors = (
        labelled_df.orderBy("product_id")
        .limit(2)
        .selectExpr("sort_array(collect_list(struct(product_id, known_category)))")
    )
    fallback_expr = "get(filter(donors, donor -> donor.product_id != product_id), 0).known_category AS predicted_category"
    return test_df.withColumn("donors", donors.scalar()).selectExpr(
        "product_id", "known_category", fallback_expr
    )

"""Predict low feedback scores from an order's contents and delivery."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.models.linear import fit_classifier, positive_probability
from tillstar.operators.entities import days_late
from tillstar.operators.joins import skew_join
from tillstar.sources.shop import Shop

# Order-level features only. Feedback form fields arrive with the score, so using them would cause target leakage.
FEATURES = (
    "status",
    "delivery",
    "log_days_late",
    "log_days_taken",
    "log_units",
    "has_several_sellers",
    "seller_id",
)


def build_feedback_examples(shop: Shop) -> DataFrame:
    """Return one row per valid score on a dated order, with ``FEATURES`` and the label ``is_low`` (score 1 or 2)."""
    item_features = shop.items.groupBy("order_id").agg(
        F.expr("ln(count(*)) AS log_units"),
        F.expr("int(min(seller_id) != max(seller_id)) AS has_several_sellers"),
        F.expr("max(struct(price, seller_id)).seller_id AS seller_id"),
    )
    delivery_features = (
        shop.orders.filter("order_date IS NOT NULL")
        .withColumn("days_late", days_late())
        .selectExpr(
            "order_id",
            "order_date",
            "lower(order_status) AS status",
            "CASE WHEN delivered_date IS NULL THEN 'none' WHEN days_late > 0 THEN 'late' END AS delivery",
            # Clip outliers: delays beyond a month add no signal, and mostly come from placeholder dates.
            "log1p(least(greatest(days_late, 0), 30)) AS log_days_late",
            "log1p(least(greatest(datediff(delivered_date, order_date), 0), 60)) AS log_days_taken",
        )
    )
    order_features = delivery_features.dropDuplicates(["order_id"]).join(
        item_features, "order_id", "left"
    )
    valid_feedback = shop.feedback.filter("feedback_score BETWEEN 1 AND 5")
    return skew_join(
        valid_feedback.selectExpr(
            "row_id", "order_id", "feedback_score <= 2 AS is_low"
        ),
        order_features,
        "order_id",
    )


def train_low_score(examples: DataFrame) -> PipelineModel:
    """Train a classifier that predicts the probability of a low score."""
    return fit_classifier(
        examples.withColumnRenamed("is_low", "label"), FEATURES, penalty=10
    )


def predict_low_score(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Return each feedback row's predicted ``low_probability`` and its actual label."""
    return model.transform(examples).select(
        "row_id", "order_id", "is_low", positive_probability().alias("low_probability")
    )

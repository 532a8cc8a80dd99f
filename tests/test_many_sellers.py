"""Tests for models with too many sellers to collect their weights on the driver."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from tests.traffic import traffic
from tillstar.models import satisfaction


def create_training_examples(spark, feature_cols, label_expr):
    """Create four orders for each of 20,000 sellers. Every other seller is ``slow``; other features are constant."""
    return spark.range(0, 80_000, 1, 2).selectExpr(
        "id AS row_id",
        "string(id) AS order_id",
        "string(id % 20000) AS seller_id",
        "id % 2 = 0 AS slow",
        *(f"0D AS {name}" for name in feature_cols if name != "seller_id"),
        label_expr,
    )


def train_and_predict(train_df, train, predict, path):
    """Train, save and reload a model, then return its predictions for a slow, a fast, an unseen and a null seller."""
    with traffic(train_df.sparkSession) as transfer_metrics:
        train(train_df).save(str(path))
    assert transfer_metrics["collected"] < 2_000_000
    seller_id = F.expr("array('0', '1', 'unseen', NULL)[int(row_id)]")
    scored_df = predict(
        PipelineModel.load(str(path)),
        train_df.filter("row_id < 4").withColumn("seller_id", seller_id),
    )
    return [row[-1] for row in collect_sorted_rows(scored_df)]


def test_predicts_low_score_probability_for_every_seller(spark, tmp_path):
    train_df = create_training_examples(spark, satisfaction.FEATURES, "slow AS is_low")
    probabilities = train_and_predict(
        train_df,
        satisfaction.train_low_score,
        satisfaction.predict_low_score,
        tmp_path / "model",
    )
    # At the ridge optimum, the log-odds w satisfy 4 * (1 - probability) = 10 * w.
    assert probabilities == pytest.approx([0.5453, 0.4547, 0.5, 0.5], abs=1e-3)

"""Cluster buyers by recency, frequency and monetary value (RFM)."""

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.analytics.buyers import compute_buyer_activity
from tillstar.operators.entities import payment_totals
from tillstar.session import run_concurrently


def build_buyer_profiles(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return each buyer's ``recency_days``, ``orders``, ``spend`` (at least 0) and ``profile`` feature vector."""
    buyers = compute_buyer_activity(
        orders, payment_totals(payments).withColumnRenamed("payment_value", "spend")
    )
    profile = array_to_vector(
        F.expr("array(double(recency_days), log1p(orders), log1p(spend))")
    )
    return buyers.withColumn("spend", F.expr("greatest(spend, 0)")).withColumn(
        "profile", profile
    )


def train_segments(
    profiles: DataFrame, num_segments: int = 5, num_runs: int = 3
) -> PipelineModel:
    """Fit a scaler and k-means, keeping the lowest-cost model from ``num_runs`` initialisations."""
    scaler = StandardScaler(
        inputCol="profile", outputCol="features", withMean=True
    ).fit(profiles)
    scaled = scaler.transform(profiles)
    estimators = [
        KMeans(k=num_segments, seed=seed, tol=0.01, predictionCol="segment")
        for seed in range(num_runs)
    ]
    models = run_concurrently(
        profiles.sparkSession, lambda kmeans: kmeans.fit(scaled), estimators
    )
    return PipelineModel(
        [scaler, min(models, key=lambda model: model.summary.trainingCost)]
    )


def assign_segments(model: PipelineModel, profiles: DataFrame) -> DataFrame:
    """Return each buyer's RFM metrics and the ``segment`` with the nearest centroid."""
    return model.transform(profiles).drop("profile", "features")

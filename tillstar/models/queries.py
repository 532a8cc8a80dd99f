"""Entry points that train and apply each model on a directory of Parquet extracts.

Predictive models are backtested: they are trained on data before a cutoff date and compared with the actual
outcomes after it. Trained models are saved to the shared scratch space and reloaded for scoring.
"""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tillstar.models import (
    categories,
    demand,
    recommendations,
    satisfaction,
    segments,
    tariff,
)
from tillstar.sources.scratch import materialize, new_work_folder
from tillstar.sources.shop import Shop

BACKTEST_CUTOFF = date(2018, 5, 1)
FORECAST_START = date(2018, 9, 1)


def _split_train_test(examples: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    materialized_df = materialize(examples)
    before_cutoff = f"date(order_date) < DATE '{cutoff}'"
    return materialized_df.filter(before_cutoff), materialized_df.filter(
        f"NOT {before_cutoff}"
    )


def _save_and_reload_model(
    spark: SparkSession, model: PipelineModel, path: str | None
) -> PipelineModel:
    path = path or new_work_folder(spark, "model")
    model.save(path)
    return PipelineModel.load(path)


def low_score_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = BACKTEST_CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Predict the probability of a low feedback score for each order placed on or after the cutoff."""
    train_df, test_df = _split_train_test(
        satisfaction.build_feedback_examples(Shop.from_folder(spark, data_dir)), cutoff
    )
    return satisfaction.predict_low_score(
        _save_and_reload_model(
            spark, satisfaction.train_low_score(train_df), model_path
        ),
        test_df,
    )


def shipping_cost_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much weight, price and interstate delivery add to an item's shipping cost."""
    return tariff.fit_shipping_tariff(Shop.from_folder(spark, data_dir))


def category_demand_forecast(
    spark: SparkSession, data_dir: str, start_date: date = FORECAST_START
) -> DataFrame:
    """Return four weeks of forecast and actual daily demand for every category."""
    return demand.forecast_demand(
        demand.count_daily_units(Shop.from_folder(spark, data_dir)), start_date
    )


def product_category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every product, including those excluded from the category reports."""
    shop = Shop.from_folder(spark, data_dir)
    return categories.impute_categories(shop.products, shop.items)


def customer_segments(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and monetary value (RFM)."""
    shop = Shop.from_folder(spark, data_dir)
    profiles = segments.build_buyer_profiles(shop.orders, shop.payments)
    if profiles.isEmpty():
        return profiles.selectExpr("* EXCEPT (profile)", "0 AS segment")
    return segments.assign_segments(
        _save_and_reload_model(spark, segments.train_segments(profiles), model_path),
        profiles,
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = BACKTEST_CUTOFF
) -> DataFrame:
    """Recommend ten products that each buyer has not yet bought, based on purchases before the cutoff."""
    shop = Shop.from_folder(spark, data_dir)
    return recommendations.recommend(
        recommendations.get_purchases_before(shop.orders, shop.items, cutoff)
    )

"""Tests for held-out model accuracy on the sample extracts and for behaviour on small edge cases."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from tests.support import (
    get_data_dir,
    collect_sorted_rows,
    create_duckdb_connection,
    create_shop,
)
from tillstar.models import queries
from tillstar.models.categories import impute_categories
from tillstar.models.demand import count_daily_units, forecast_demand
from tillstar.models.linear import fit_regressor
from tillstar.models.recommendations import recommend
from tillstar.models.tariff import fit_least_squares
from tillstar.operators.frames import create_literal_df
from tillstar.sources.shop import Shop


@pytest.fixture(scope="module")
def folder():
    return get_data_dir("sf0.1")


@pytest.fixture(scope="module")
def ask(folder):
    with create_duckdb_connection(folder) as connection:
        yield lambda sql: connection.sql(sql).df()


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_low_score_model_exceeds_auc_threshold(spark, folder):
    predictions = queries.low_score_model(spark, folder).toPandas()
    assert predictions.row_id.is_unique
    assert predictions.low_probability.between(0, 1).all()
    assert area_under_roc(predictions.is_low, predictions.low_probability) > 0.67


def test_shipping_cost_regression_matches_numpy_least_squares(spark, folder, ask):
    features = ask(
        """SELECT 1 AS intercept, product_weight_g / 1000 AS weight_kg, price,
                  (lower(seller_state) != lower(state))::INT AS cross_state, shipping_cost
           FROM order_item_dataset JOIN (SELECT DISTINCT order_id, user_name FROM order_dataset) USING (order_id)
           JOIN (SELECT user_name, first(customer_state ORDER BY row_id) AS state FROM user_dataset GROUP BY ALL)
               USING (user_name)
           JOIN seller_dataset USING (seller_id) JOIN products_dataset USING (product_id)"""
    ).dropna()
    target = features.pop("shipping_cost")
    coefficients = np.linalg.lstsq(features.to_numpy(float), target.to_numpy(float))[0]
    expected = [
        (term, pytest.approx(value, rel=1e-8), len(features))
        for term, value in sorted(zip(features.columns, coefficients))
    ]
    assert (
        collect_sorted_rows(queries.shipping_cost_regression(spark, folder)) == expected
    )


@pytest.mark.parametrize("second_term", ["0.1", "0.3 * id + 7", "NULL"])
def test_rank_deficient_fit_returns_null_coefficients(spark, second_term):
    train_df = spark.range(50).selectExpr(
        "double(id) AS a", f"double({second_term}) AS b", "sin(id) AS y"
    )
    assert (
        collect_sorted_rows(fit_least_squares(train_df, ["a", "b"], "y"), "coefficient")
        == [(None,)] * 3
    )


def test_forecast_outperforms_previous_month_mean(spark, folder):
    forecast = queries.category_demand_forecast(spark, folder).toPandas()
    august_sales = (
        count_daily_units(Shop.from_folder(spark, folder))
        .where("day BETWEEN '2018-08-04' AND '2018-08-31'")
        .toPandas()
    )
    baseline = forecast.category.map(
        august_sales.groupby("category").units.sum() / 28
    ).fillna(0)
    assert (forecast.groupby("category").size() == 28).all()
    assert ((forecast.forecast_units - forecast.actual_units) ** 2).sum() < (
        (baseline - forecast.actual_units) ** 2
    ).sum()


def test_forecast_learns_weekly_seasonality_without_data_leakage(spark):
    monday = date(2018, 9, 3)
    units_by_weekday = [1000, 1000, 1000, 1000, 1000, 500, 500]
    history = [
        ("toys", monday + timedelta(day), units_by_weekday[day % 7])
        for day in range(-84, 0)
    ]
    edge_cases = [
        ("toys", monday, 10**6),
        ("new", monday, 5),
        ("retired", date(1970, 1, 1), 5),
    ]
    daily_units_df = create_literal_df(
        spark, history + edge_cases, "category string, day date, units bigint"
    )
    forecast = collect_sorted_rows(forecast_demand(daily_units_df, monday, days=7))
    assert [category for category, *_ in forecast] == ["retired"] * 7 + ["toys"] * 7
    assert [units for *_, units in forecast] == pytest.approx(
        [0] * 7 + units_by_weekday, rel=0.01, abs=1e-6
    )


@pytest.mark.parametrize(("weekend", "growth_per_day"), [(0.8, 1), (0.97, 6)])
def test_forecast_outperforms_previous_month_mean_for_large_growing_shop(
    spark, weekend, growth_per_day
):
    monday = date(2018, 9, 3)
    days = np.arange(-400, 28)
    total_demand = np.maximum(1500 + growth_per_day * days, 10) * np.where(
        days % 7 > 4, weekend, 1
    )
    units = np.random.default_rng(0).poisson(
        np.outer(1 / np.arange(1, 41) / 4.28, total_demand)
    )
    rows = [
        (f"c{c:02d}", monday + timedelta(int(days[day])), int(n))
        for (c, day), n in np.ndenumerate(units)
        if n
    ]
    forecast = forecast_demand(
        create_literal_df(spark, rows, "category string, day date, units bigint"),
        monday,
    ).toPandas()
    baseline_error = (
        (units[:, -28:] - units[:, -56:-28].mean(axis=1, keepdims=True)) ** 2
    ).sum()
    assert forecast.actual_units.sum() >= 30_000
    assert (
        (forecast.forecast_units - forecast.actual_units) ** 2
    ).sum() <= 0.8 * baseline_error


def test_fit_regressor_converges_or_logs_non_convergence(spark, caplog, tmp_path):
    train_df = spark.range(0, 2000, 1, 1).selectExpr(
        "string(id % 50) AS seller", "id % 7 AS size", "3 * size AS label"
    )
    fit_regressor(train_df, ["seller", "size"], penalty=0.01, slots=1).save(
        str(tmp_path / "model")
    )
    assert "without converging" not in caplog.text
    # A numeric feature keeps its own weight, however few slots the categorical features share.
    predictions_df = PipelineModel.load(str(tmp_path / "model")).transform(train_df)
    assert predictions_df.where("abs(prediction - label) > 0.05").count() == 0
    fit_regressor(train_df, ["seller", "size"], penalty=0.01, max_iterations=1)
    assert "without converging" in caplog.text


def test_category_imputation_exceeds_accuracy_threshold(spark):
    products = queries.product_category_imputation(
        spark, get_data_dir("sf0.01")
    ).toPandas()
    labelled = products.dropna(subset="known_category")
    assert set(products.predicted_category) <= set(labelled.known_category)
    assert (labelled.predicted_category == labelled.known_category).mean() > 0.6


@pytest.mark.parametrize(
    ("labels", "predicted"),
    [(["a", "b"], ["B", "A"]), (["a", None], [None, "A"]), ([""], [None])],
)
def test_category_imputation_has_no_label_leakage(spark, labels, predicted):
    shop = create_shop(
        spark,
        products_dataset=[
            {"product_id": str(n), "product_category": label}
            for n, label in enumerate(labels)
        ],
    )
    assert [
        category
        for *_, category in collect_sorted_rows(
            impute_categories(shop.products, shop.items)
        )
    ] == predicted


def test_segments_explain_most_of_the_variance(spark):
    customers = queries.customer_segments(spark, get_data_dir("sf0.01")).toPandas()
    features = pd.concat(
        [customers.recency_days, np.log1p(customers.orders), np.log1p(customers.spend)],
        axis=1,
    )
    scaled = (features - features.mean()) / features.std()
    within_cluster_sse = (
        ((scaled - scaled.groupby(customers.segment).transform("mean")) ** 2)
        .sum()
        .sum()
    )
    assert set(customers.segment) == set(range(5))
    assert within_cluster_sse < 0.4 * (scaled**2).sum().sum()


def test_recommendations_exclude_past_purchases_and_outperform_popularity_baseline(
    spark, folder, ask
):
    recommended = (
        queries.product_recommendations(spark, folder)
        .toPandas()
        .groupby("user_name")
        .product_id.agg(set)
    )
    purchases = ask(
        """SELECT DISTINCT user_name, product_id, order_date < '2018-05-01' AS earlier
           FROM order_item_dataset JOIN order_dataset USING (order_id) WHERE order_date IS NOT NULL"""
    )
    history = purchases[purchases.earlier].groupby("user_name").product_id.agg(set)
    holdout = purchases[~purchases.earlier].groupby("user_name").product_id.agg(set)
    bestsellers = (
        purchases[purchases.earlier]
        .groupby("product_id")
        .size()
        .sort_values(ascending=False, kind="stable")
        .index
    )

    def recommend_bestsellers(user):
        return [
            product
            for product in bestsellers[: 10 + len(history[user])]
            if product not in history[user]
        ][:10]

    assert list(recommended.index) == list(history.index)
    assert all(
        len(products - history[user]) == 10 for user, products in recommended.items()
    )
    returning_users = history.index.intersection(holdout.index)
    hits = sum(
        not holdout[user].isdisjoint(recommended[user]) for user in returning_users
    )
    assert hits > 1.25 * sum(
        not holdout[user].isdisjoint(recommend_bestsellers(user))
        for user in returning_users
    )


def test_recommends_remaining_products_when_most_are_already_purchased(spark):
    purchases = {"everything": range(30), "nearly": range(28), "one": [0]}
    rows = [
        (user, f"p{n:02d}", f"s{n // 28}")
        for user, products in purchases.items()
        for n in products
    ]
    recommended_df = recommend(
        create_literal_df(
            spark, rows, "user_name string, product_id string, seller_id string"
        ),
        count=3,
    )
    assert collect_sorted_rows(recommended_df) == [
        ("nearly", 1, "p28"),
        ("nearly", 2, "p29"),
        *(("one", n, f"p0{n}") for n in (1, 2, 3)),
    ]

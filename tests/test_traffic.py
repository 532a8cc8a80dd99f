"""Check the bytes that jobs shuffle and write against baselines such as a single shuffle of their input."""

from datetime import date

import pytest

from tests.support import get_data_dir, collect_sorted_rows
from tests.traffic import traffic
from tillstar.analytics.product_network import compute_copurchase_pagerank
from tillstar.models import recommendations
from tillstar.operators import cleaning, joins
from tillstar.operators.fact_diff import find_changed_orders
from tillstar.operators.star import build_fact_from_extracts
from tillstar.sources.csv_reader import read_records
from tillstar.sources.csv_writer import export_csv
from tillstar.sources.scratch import materialize
from tillstar.sources.shop import Shop


@pytest.fixture
def shop(spark):
    return Shop.from_folder(spark, get_data_dir("sf0.01"))


def measure_shuffle(df):
    with traffic(df.sparkSession) as metrics:
        df.write.format("noop").mode("overwrite").save()
    return metrics["shuffled"]


def test_unchanged_order_rows_are_not_shuffled(spark, shop):
    fact_df = materialize(build_fact_from_extracts(shop))
    duplicate_df = materialize(fact_df.limit(1))
    with traffic(spark) as metrics:
        changed = collect_sorted_rows(
            find_changed_orders(fact_df, fact_df.union(duplicate_df)),
            "OrderID",
            "changed_columns",
        )
    assert changed == [(duplicate_df.first().OrderID, [])]
    assert metrics["shuffled"] < measure_shuffle(fact_df.repartition("OrderID"))


@pytest.mark.parametrize(
    ("table", "clean"),
    [
        ("payment_dataset", cleaning.clean_payments),
        ("feedback_dataset", cleaning.clean_feedback),
        ("user_dataset", cleaning.clean_users),
        ("order_item_dataset", cleaning.clean_order_items),
    ],
)
def test_cleaning_shuffles_once_and_returns_same_rows_under_skew(
    spark, shop, monkeypatch, table, clean
):
    df = shop.table(table)
    with traffic(spark) as metrics:
        cleaned = collect_sorted_rows(clean(df))
    assert metrics["shuffled"] < 1.35 * measure_shuffle(df.repartition(4))
    monkeypatch.setattr(joins, "ROWS_PER_PIECE", 0)
    assert collect_sorted_rows(clean(df)) == cleaned


def test_ids_are_compressed_on_write(spark, namespace):
    ids = spark.range(0, 20_000, 1, 1).selectExpr("md5(string(id)) AS id")
    with traffic(spark) as metrics:
        namespace.replace("ids", materialize(ids))
    assert metrics["written"] < 0.7 * 2 * 32 * 20_000


@pytest.mark.parametrize("kept", ["true", "false"])
def test_gzipped_export_matches_uncompressed_export(spark, shop, tmp_path, kept):
    records = []
    for gzipped in (False, True):
        export_csv(shop.orders.filter(kept), str(tmp_path), "orders", gzipped=gzipped)
        assert {
            part_file.suffix == ".gz"
            for part_file in (tmp_path / "orders.csv").glob("part-*")
        } == {gzipped}
        records.append(
            collect_sorted_rows(read_records(spark, str(tmp_path), ["orders.csv"]))
        )
    assert records[0] == records[1] != []


def test_finds_hot_keys_without_shuffling_other_keys(spark):
    df = spark.range(0, 400_000, 1, 2).selectExpr(
        "if(id < 60000, 'hot', md5(string(id))) AS key"
    )
    with traffic(spark) as metrics:
        assert collect_sorted_rows(joins.find_hot_keys(df, "key")) == [("hot", 2)]
        assert joins.find_hot_keys(df.filter("key != 'hot'"), "key") is None
    assert metrics["shuffled"] < 0.1 * measure_shuffle(df.distinct())
    assert joins.repartition_unless_skewed(df, "key") is df


def test_candidate_arrays_reduce_shuffle_and_match_row_based_ranking(
    spark, shop, monkeypatch
):
    purchases = materialize(
        recommendations.get_purchases_before(shop.orders, shop.items, date(2018, 5, 1))
    )
    with traffic(spark) as array_metrics:
        recommended = collect_sorted_rows(recommendations.recommend(purchases))
    monkeypatch.setattr(recommendations, "_FEW_PURCHASES", 0)
    with traffic(spark) as row_metrics:
        assert collect_sorted_rows(recommendations.recommend(purchases)) == recommended
    assert array_metrics["shuffled"] < 0.6 * row_metrics["shuffled"]


def test_pagerank_reshuffles_ranks_only_to_split_hot_keys(spark, shop, monkeypatch):
    with traffic(spark) as baseline_metrics:
        ranks = collect_sorted_rows(
            compute_copurchase_pagerank(shop.items, iterations=8)
        )
    monkeypatch.setattr(joins, "ROWS_PER_PIECE", 0)
    with traffic(spark) as skewed_metrics:
        skewed_ranks = collect_sorted_rows(
            compute_copurchase_pagerank(shop.items, iterations=8)
        )
    assert skewed_ranks == [
        (product, neighbours, pytest.approx(score))
        for product, neighbours, score in ranks
    ]
    assert baseline_metrics["shuffled"] < 0.97 * skewed_metrics["shuffled"]

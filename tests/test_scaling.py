"""Tests for the physical plan properties that determine whether jobs scale on a large cluster."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_data_dir, collect_sorted_rows
from tillstar.analytics import queries as analytics
from tillstar.cli import discover_queries
from tillstar.operators import star
from tillstar.operators.joins import many_to_many_join, fan_out_join, skew_join
from tillstar.operators.running import (
    RunningAggregate,
    integer_blocks,
    with_running_aggregates,
)
from tillstar.reports import panels
from tillstar.reports import queries as reports
from tillstar.reports.facts import ExtractFacts
from tillstar.session import session_settings
from tillstar.sources.shop import Shop

WAREHOUSE_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if query.__module__.split(".")[1]
    in (
        "operators",
        "reports",
    )
}


@pytest.fixture
def nothing_is_small(spark):
    """Simulate large tables by disabling auto-broadcast and lowering AQE partition thresholds to a few kilobytes."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with session_settings(spark, settings):
        yield


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("query", WAREHOUSE_QUERIES.values(), ids=WAREHOUSE_QUERIES)
def test_plan_has_no_python_udfs_cross_joins_or_forced_broadcasts(spark, query):
    plan = get_query_plan(query(spark, get_data_dir("sf0.001")))
    assert not re.findall(r"Python|InPandas|Cartesian|NestedLoop|Broadcast", plan)


def test_report_prunes_unused_columns(spark):
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_query_plan(reports.orders_by_month(spark, get_data_dir("sf0.001"))),
    )
    assert sorted(re.sub(r":\w+", "", schema) for schema in schemas) == [
        "order_id",
        "order_id,order_date",
        "order_id,product_id,seller_id",
    ]


def test_report_date_filter_is_pushed_down(spark):
    assert "GreaterThanOrEqual(order_date" in get_query_plan(
        reports.orders_by_month(spark, get_data_dir("sf0.001"))
    )
    assert "GreaterThanOrEqual(delivered_date" in get_query_plan(
        reports.delay_by_feedback(spark, get_data_dir("sf0.001"))
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_fact_build_shuffles_orders_twice_and_items_once(spark):
    def count_shuffles_per_scan(node, shuffle_count=0):
        if node.nodeName().startswith("Scan"):
            yield re.search(r"(\w+)_dataset", node.relation().inputFiles()[0])[
                1
            ], shuffle_count
        for i in range(node.children().size()):
            yield from count_shuffles_per_scan(
                node.children().apply(i),
                shuffle_count + (node.nodeName() == "Exchange"),
            )

    fact_df = star.build_fact_from_extracts(
        Shop.from_folder(spark, get_data_dir("sf0.001"))
    )
    scans = sorted(
        count_shuffles_per_scan(
            fact_df._jdf.queryExecution().executedPlan().initialPlan()
        )
    )
    assert [scan for scan in scans if scan[0] not in ("feedback", "user")] == [
        ("order", 2),
        ("order_item", 1),
        ("payment", 1),
    ]


@pytest.mark.usefixtures("nothing_is_small")
def test_skewed_order_is_split_without_changing_other_fact_rows(spark):
    shop = Shop.from_folder(spark, get_data_dir("sf0.001"))
    hot_items_df = spark.range(160_000).selectExpr(
        "'hot' AS order_id", "string(id) AS product_id", "'s' AS seller_id"
    )
    skewed_shop = shop.with_tables(
        order_dataset=shop.orders.unionByName(
            hot_items_df.select("order_id").limit(1), allowMissingColumns=True
        ),
        order_item_dataset=shop.items.unionByName(
            hot_items_df, allowMissingColumns=True
        ),
    )
    fact_df = (
        star.build_fact_from_extracts(skewed_shop)
        .withColumn("task", F.spark_partition_id())
        .checkpoint()
    )
    rows_per_partition = [
        count
        for _, count in fact_df.where("OrderID = 'hot'")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(rows_per_partition) == 160_000 and max(rows_per_partition) < 90_000
    assert_same_rows(
        fact_df.where("OrderID != 'hot'").drop("task").collect(),
        star.build_fact_from_extracts(shop).collect(),
    )


def test_many_to_many_join_spreads_hot_key_across_partitions(spark):
    left_df, right_df = (
        spark.range(60).selectExpr("least(id, 3) AS key", f"id AS {name}")
        for name in "ab"
    )
    joined_df = many_to_many_join(left_df, right_df, ["key"], pairs_per_piece=100)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "key")
    )
    assert (
        joined_df.where("key = 3").select(F.spark_partition_id()).distinct().count() > 1
    )


def test_top_products_per_state_applies_partial_limit_before_shuffle(spark):
    assert re.search(
        r"row_number\(\), 5, Partial",
        get_query_plan(
            analytics.top_products_per_state(spark, get_data_dir("sf0.001"))
        ),
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_skew_join_splits_hot_key_when_plain_join_does_not(spark):
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    counts_df = spark.range(60_000).groupBy(F.expr("id div 2 AS key")).count()
    plain_join_df, skew_join_df = (
        joined_df.groupBy("key").agg(F.max("payload"), F.sum("count"))
        for joined_df in (
            skewed_df.join(counts_df, "key", "left"),
            skew_join(skewed_df, counts_df, "key", "left"),
        )
    )
    assert collect_sorted_rows(skew_join_df) == collect_sorted_rows(plain_join_df)
    assert "skew=true" in get_query_plan(skew_join_df)
    assert "skew=true" not in get_query_plan(plain_join_df)


def test_salted_fan_out_join_matches_left_join(spark):
    parents_df = spark.range(12).selectExpr("nullif(id % 6, 5) AS key", "id AS parent")
    distinct_children_df = spark.range(300).selectExpr(
        "CASE WHEN id < 200 THEN 0 WHEN id < 203 THEN 1 END AS key", "id AS child"
    )
    children_df = distinct_children_df.union(
        spark.range(100).selectExpr("2 AS key", "7L AS child")
    )
    salted_df = fan_out_join(parents_df, children_df, "key", rows_per_piece=10)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        parents_df.join(children_df, "key", "left")
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("fixed_blocks", [True, False])
def test_running_aggregates_match_native_window_functions(spark, fixed_blocks):
    input_df = spark.range(600).selectExpr(
        "if(id % 3 = 0, 0, id % 50) AS key",
        "(id - 300) * 5000 AS step",
        "nullif(hash(id) % 9, 0) AS value",
    )
    window = Window.partitionBy("key").orderBy("step")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    expected_df = input_df.select(
        "*",
        F.zeroifnull(F.sum("value").over(preceding)),
        F.max("value").over(preceding),
        F.min("value").over(following),
    )
    aggregates = {
        "total": RunningAggregate("sum", "value"),
        "peak": RunningAggregate("max", "value"),
        "low": RunningAggregate("min", "value", after=True),
    }
    actual_df = with_running_aggregates(
        input_df,
        ["key"],
        ["step"],
        aggregates,
        integer_blocks("step") if fixed_blocks else None,
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_reports_multiply_counts_without_materializing_fact_rows(spark):
    range_df = spark.range(10_000)
    sample_shop = Shop.from_folder(spark, get_data_dir("sf0.001"))
    shop = sample_shop.with_tables(
        order_dataset=range_df.selectExpr("'o' AS order_id").to(
            sample_shop.orders.schema
        ),
        order_item_dataset=range_df.selectExpr(
            "'o' AS order_id", "string(id) AS product_id", "'s' AS seller_id"
        ),
        feedback_dataset=range_df.selectExpr("'o' AS order_id", "5L AS feedback_score"),
    )
    assert collect_sorted_rows(panels.orders_by_hour(ExtractFacts(shop))) == [
        (None, 10**12)
    ]

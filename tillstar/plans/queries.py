"""Run each batch job end to end on a directory of Parquet extracts.

Every call writes its tables to a new location in the shared workspace and returns the output or a
summary of it. To choose the output location, call the underlying jobs directly or use the CLI.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators.changes import get_latest_order_rows, apply_order_updates
from tillstar.operators.frames import union_all
from tillstar.operators.star import (
    FACT_TABLE,
    build_dimensions,
    build_dimension_sources,
    build_fact_from_extracts,
    build_star_from_extracts,
)
from tillstar.plans import merges
from tillstar.plans.api_export import describe_exports, export_replies
from tillstar.plans.dashboard import read_chart_points, refresh_dashboard
from tillstar.plans.date_recovery import COMMON_DATE_FORMATS, recover_dates
from tillstar.plans.key_audits import audit_foreign_keys, audit_primary_keys
from tillstar.plans.refresh import RefreshRun, Warehouse, refresh_warehouse
from tillstar.plans.release_diff import CHANGES_TABLE, propose_release
from tillstar.plans.sql_script import run_script, load_standard_script
from tillstar.plans.star_build import Release, build_star
from tillstar.schemas import STAGING_SCHEMAS
from tillstar.sources.catalog import Namespace
from tillstar.sources.database import Database
from tillstar.sources.keyed import KeyedTable
from tillstar.sources.scratch import materialize, new_work_folder
from tillstar.sources.shop import Shop

# The measure column to sum for each standard report.
_REPORT_MEASURES = {
    "total_orders": "total_orders",
    "total_revenue": "total_revenue",
    "average_installments": "average_installments",
    "delayed_orders": "delayed_orders_count",
    "payment_distribution": "Count",
    "orders_by_month": "OrderCount",
    "orders_by_hour": "OrderCount",
    "orders_by_season": "TotalOrders",
    "delay_by_feedback": "AvgDeliveryDelayDays",
    "route_logistics": "TotalOrders",
    "payment_by_category": "TotalOrders",
    "top_states": "PurchaseFrequency",
}
_EXPORT_DATE_COLUMNS = (
    "order_date",
    "delivered_date",
    "estimated_time_delivery",
    "pickup_limit_date",
)


def _create_warehouse_from_extracts(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse with the extracts registered in place as its staging tables."""
    warehouse = Warehouse.fresh(spark)
    for table, schema in STAGING_SCHEMAS.items():
        warehouse.staging.attach(table, f"{data_dir}/{table}.parquet", schema)
    return warehouse


def _store_unaudited_star(shop: Shop) -> Namespace:
    namespace = Namespace.fresh(shop.spark, "star")
    Release.write(build_star_from_extracts(shop), namespace).publish()
    return namespace


def star_release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema, propose a release with the change feed applied, and return the changed orders."""
    shop = Shop.from_folder(spark, data_dir)
    star = _store_unaudited_star(shop)
    propose_release(
        shop.with_tables(
            order_dataset=apply_order_updates(shop.orders, shop.order_updates)
        ),
        star,
    )
    return star.read(CHANGES_TABLE)


def date_spelling_recovery(
    spark: SparkSession,
    data_dir: str,
    date_formats: Sequence[str] = COMMON_DATE_FORMATS,
) -> DataFrame:
    """Write the order export with its mixed-format dates parsed, and report the formats found in each column."""
    export_df = Shop.from_folder(spark, data_dir).order_export
    return recover_dates(
        export_df,
        _EXPORT_DATE_COLUMNS,
        Namespace.fresh(spark, "staging"),
        "order_export",
        date_formats,
    )


def warehouse_refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a refresh interrupted before publishing, rerun it, and report which run built each table."""
    warehouse = _create_warehouse_from_extracts(spark, data_dir)
    interrupted_run = RefreshRun(warehouse)
    interrupted_run.clean()
    interrupted_run.draft_star()
    return refresh_warehouse(None, warehouse).describe().drop("layer", "payment_total")


def sql_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema, run the twelve standard SQL reports, and return each one's row count and total."""
    star = _store_unaudited_star(Shop.from_folder(spark, data_dir))
    results = run_script(
        load_standard_script(), star, Namespace.fresh(spark, "reports")
    )
    return union_all(
        df.selectExpr(
            f"'{name}' AS statement",
            "count(*) AS row_count",
            f"double(sum({_REPORT_MEASURES[name]})) AS measure_total",
        )
        for name, df in results.items()
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema and every dashboard panel table, and return all chart points."""
    shop = Shop.from_folder(spark, data_dir)
    output = Namespace.fresh(spark, "dashboard")
    refresh_dashboard(_store_unaudited_star(shop), shop.state_coordinates, output)
    return read_chart_points(output)


def api_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the saved API responses as four CSV tables, and return a summary per endpoint."""
    output_dir = new_work_folder(spark, "catalogue")
    return describe_exports(
        spark,
        output_dir,
        export_replies(Shop.from_folder(spark, data_dir).api_responses, output_dir),
    )


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the fact table's 15 foreign keys with the order change feed applied."""
    shop = Shop.from_folder(spark, data_dir)
    star = build_star_from_extracts(
        shop.with_tables(
            order_dataset=apply_order_updates(shop.orders, shop.order_updates)
        )
    )
    return audit_foreign_keys(
        {**star, FACT_TABLE: materialize(star[FACT_TABLE])},
        Namespace.fresh(spark, "audit"),
    )


def orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the orders table, merge in the change feed, and return each order's latest state."""
    shop = Shop.from_folder(spark, data_dir)
    orders = KeyedTable(spark, new_work_folder(spark, "orders"), ["order_id"])
    merges.initialize_orders_table(orders, shop.orders)
    merges.merge_order_updates(orders, shop.order_updates)
    return orders.read().drop("updated_at")


def fact_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table, upsert the rows for orders in the change feed, and return the full table."""
    shop = Shop.from_folder(spark, data_dir)
    fact = KeyedTable(spark, new_work_folder(spark, FACT_TABLE), ["OrderID"])
    quarantine = KeyedTable(spark, new_work_folder(spark, "held_orders"), ["OrderID"])
    fact.replace(build_fact_from_extracts(shop))
    merges.merge_fact(fact, get_latest_order_rows(shop.order_updates), shop, quarantine)
    return fact.read()


def users_incremental_merge(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Build the user dimension from consecutive ``row_id`` ranges, replaying the last batch to simulate a retry."""
    users = Shop.from_folder(spark, data_dir).users
    min_row_id, max_row_id = users.selectExpr(
        "coalesce(min(row_id), 0)", "coalesce(max(row_id), 0)"
    ).first()
    batch_ranges = list(
        pairwise(
            min_row_id + (max_row_id + 1 - min_row_id) * index // num_batches
            for index in range(num_batches + 1)
        )
    )
    dimension = KeyedTable(spark, new_work_folder(spark, "dim_users"), ["UserID"])
    for start, end in [*batch_ranges, batch_ranges[-1]]:
        merges.merge_users(
            dimension, users.filter(f"row_id BETWEEN {start} AND {end - 1}")
        )
    return merges.read_merged_users(dimension)

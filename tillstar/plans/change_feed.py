"""Incrementally update a published warehouse from the order change feed between full refreshes."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators.calendar import calendar_of
from tillstar.operators.star import DATE_TABLE, FACT_TABLE, Tables
from tillstar.plans.merges import (
    merge_fact,
    merge_order_updates,
    initialize_orders_table,
)
from tillstar.sources.keyed import KeyedTable
from tillstar.sources.shop import Shop


class LiveTables(NamedTuple):
    """The current orders, the fact table derived from them, and the quarantined orders with their orphan keys."""

    orders: KeyedTable
    fact: KeyedTable
    held_orders: KeyedTable

    @classmethod
    def in_folder(cls, spark: SparkSession, base_dir: str) -> "LiveTables":
        """Return the tables in ``base_dir``. Use a new directory after each refresh to start from the new release."""
        return cls(
            KeyedTable(spark, f"{base_dir}/orders", ["order_id"]),
            KeyedTable(spark, f"{base_dir}/{FACT_TABLE}", ["OrderID"]),
            KeyedTable(spark, f"{base_dir}/held_orders", ["OrderID"]),
        )


def apply_change_feed(
    updates: DataFrame, live_tables: LiveTables, shop: Shop, star: Tables
) -> None:
    """Merge a batch of updates into the live tables, seeded on first use from the order extract and the fact table.

    Fact rows are rebuilt from each order's merged state, so a stale update is a no-op. Previously
    quarantined orders are retried.
    """
    if not live_tables.orders.exists():
        initialize_orders_table(live_tables.orders, shop.orders)
    if not live_tables.fact.exists():
        live_tables.fact.replace(star[FACT_TABLE])
    merge_order_updates(live_tables.orders, updates)
    pending_keys = updates.select("order_id")
    if live_tables.held_orders.exists():
        pending_keys = pending_keys.union(
            live_tables.held_orders.read().select("OrderID")
        )
    merge_fact(
        live_tables.fact,
        live_tables.orders.read(keys=pending_keys),
        shop,
        live_tables.held_orders,
        calendar_of(star[DATE_TABLE]),
    )

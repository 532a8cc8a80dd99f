"""Incrementally update orders, the fact table and the user dimension between full refreshes.

Each merge writes only the rows for changed keys and is idempotent, so it is safe to retry after an interruption.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import DEFAULT_CALENDAR, Calendar
from tillstar.operators.changes import get_latest_order_rows
from tillstar.operators.cleaning import (
    ADDRESS_PARTS,
    build_address_histories,
    unpivot_addresses,
)
from tillstar.operators.frames import union_all
from tillstar.operators.joins import skew_join
from tillstar.operators.star import DIMENSIONS, build_fact_from_extracts
from tillstar.schemas import ORDER_COLUMNS
from tillstar.sources.keyed import KeyedTable
from tillstar.sources.scratch import materialize, scratch_scope
from tillstar.sources.shop import Shop

_USER_COLUMN_MAP = DIMENSIONS["dim_users"].columns


def initialize_orders_table(table: KeyedTable, orders: DataFrame) -> None:
    """Initialize a table keyed by ``order_id`` from a deduplicated extract, marking every order as 'kept'."""
    deduplicated_orders = orders.select(*ORDER_COLUMNS).dropDuplicates(["order_id"])
    null_update_columns = [
        "bigint(NULL) AS update_id",
        "CAST(NULL AS TIMESTAMP_NTZ) AS updated_at",
    ]
    table.replace(
        deduplicated_orders.selectExpr("*", "'kept' AS action", *null_update_columns)
    )


def merge_order_updates(table: KeyedTable, updates: DataFrame) -> None:
    """Upsert each order's latest update, unless the table already contains that update or a later one.

    ``action`` is relative to the initial extract: 'updated' if it contained the order, otherwise 'inserted'.
    """
    existing_orders = table.read(keys=updates).selectExpr(
        "order_id",
        "action AS stored_action",
        "struct(updated_at, update_id) AS applied",
    )
    changed_orders = (
        get_latest_order_rows(updates)
        .join(existing_orders, "order_id", "left")
        .filter("applied.update_id IS NULL OR struct(updated_at, update_id) > applied")
        .withColumn(
            "action", F.expr("if(stored_action != 'inserted', 'updated', 'inserted')")
        )
    )
    table.upsert(changed_orders.drop("stored_action", "applied"))


@scratch_scope()
def merge_fact(
    fact: KeyedTable,
    orders: DataFrame,
    shop: Shop,
    quarantine: KeyedTable,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> None:
    """Rebuild and upsert the fact rows for ``orders``, which holds the current row of each changed order.

    An order that references an unknown user, product or seller is skipped entirely: it keeps its existing fact rows
    and is recorded in ``quarantine`` with its orphan keys until it passes a later merge. Both tables
    are keyed by ``OrderID``.
    """
    rebuilt_fact = materialize(
        build_fact_from_extracts(
            _filter_shop_by_orders(materialize(orders.select(*ORDER_COLUMNS)), shop),
            calendar,
        )
    )
    orphan_keys = materialize(_find_orphan_keys(rebuilt_fact, shop))
    fact.upsert(
        skew_join(
            rebuilt_fact,
            orphan_keys.select("OrderID").distinct(),
            "OrderID",
            "left_anti",
        )
    )
    # Remove orders from quarantine only after the fact upsert, so a failure between the writes cannot lose an order.
    quarantine.upsert(
        orphan_keys,
        delete=quarantine.read(keys=rebuilt_fact) if quarantine.exists() else None,
    )


def _filter_shop_by_orders(orders: DataFrame, shop: Shop) -> Shop:
    """Filter the source tables to the rows needed to build the fact rows for ``orders``."""

    def semi_join(df: DataFrame, keys_df: DataFrame, join_key: str) -> DataFrame:
        return skew_join(df, keys_df.select(join_key).distinct(), join_key, "left_semi")

    # A feedback row's number depends on all rows with the same feedback_id, including those of unchanged orders.
    order_feedback = semi_join(shop.feedback, orders, "order_id")
    return shop.with_tables(
        order_dataset=orders,
        order_item_dataset=semi_join(shop.items, orders, "order_id"),
        payment_dataset=semi_join(shop.payments, orders, "order_id"),
        feedback_dataset=semi_join(shop.feedback, order_feedback, "feedback_id"),
        user_dataset=semi_join(shop.users, orders, "user_name"),
    )


def _find_orphan_keys(fact: DataFrame, shop: Shop) -> DataFrame:
    # UserState is non-null (possibly '') if and only if the user exists, so no user lookup is needed.
    unmatched_by_key = {
        "UserID": fact.filter("UserState IS NULL"),
        "ProductID": fact.join(
            shop.products.selectExpr("product_id AS ProductID"),
            "ProductID",
            "left_anti",
        ),
        "SellerID": fact.join(
            shop.sellers.selectExpr("seller_id AS SellerID"), "SellerID", "left_anti"
        ),
    }
    orphan_keys = union_all(
        df.selectExpr("OrderID", f"'{key}' AS column_name", f"{key} AS missing_id")
        for key, df in unmatched_by_key.items()
    )
    return orphan_keys.filter("missing_id IS NOT NULL").distinct()


def merge_users(table: KeyedTable, addresses: DataFrame) -> None:
    """Merge a batch of address rows into the address lists of a user dimension keyed by ``UserID``.

    The table tracks the first ``row_id`` of each value, so earlier batches never need to be reread,
    and batches can be replayed or arrive out of order.
    """
    address_values = unpivot_addresses(addresses)
    if table.exists():
        affected_users = table.read(keys=addresses.selectExpr("user_name AS UserID"))
        stack_args = ", ".join(f"'{part}', {part}_seen" for part in ADDRESS_PARTS)
        existing_histories = affected_users.selectExpr(
            "UserID AS user_id",
            f"stack({len(ADDRESS_PARTS)}, {stack_args}) AS (part, seen)",
        )
        address_values = address_values.unionByName(
            existing_histories.selectExpr("user_id", "part", "inline(seen)")
        )
    table.upsert(
        build_address_histories(address_values).withColumnsRenamed(_USER_COLUMN_MAP)
    )


def read_merged_users(table: KeyedTable) -> DataFrame:
    """Read the user dimension maintained by ``merge_users``, without its internal tracking columns."""
    return table.read().select(*_USER_COLUMN_MAP.values())

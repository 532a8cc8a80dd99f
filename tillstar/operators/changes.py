"""Process the order change feed. Updates are applied in order of ``updated_at``, then ``update_id``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import skew_join
from tillstar.operators.running import (
    RunningAggregate,
    integer_blocks,
    with_running_aggregates,
)
from tillstar.schemas import ORDER_COLUMNS

_UPDATE_SORT_COLUMNS = ("updated_at", "update_id")


def latest_update(*columns: str) -> Column:
    """Aggregate to a ``latest`` struct with the latest update's ``updated_at``, ``update_id`` and ``columns``."""
    return F.expr(
        f"max(struct({', '.join((*_UPDATE_SORT_COLUMNS, *columns))})) AS latest"
    )


def get_latest_order_rows(updates: DataFrame) -> DataFrame:
    """Return the latest version of each order, with its ``update_id`` and ``updated_at``."""
    attributes = [name for name in ORDER_COLUMNS if name != "order_id"]
    latest = updates.groupBy("order_id").agg(latest_update(*attributes))
    return latest.select("order_id", "latest.*").select(
        *ORDER_COLUMNS, "update_id", "updated_at"
    )


def apply_order_updates(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert each order's latest update into the extracted orders, returning one row per order."""
    updated_orders = get_latest_order_rows(updates).select(*ORDER_COLUMNS)
    base_orders = orders.select(*ORDER_COLUMNS).dropDuplicates(["order_id"])
    return base_orders.join(updated_orders, "order_id", "left_anti").unionByName(
        updated_orders
    )


def build_status_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of order statuses.

    Consecutive updates with the same status form one period, valid from its first update until the next period starts.
    """
    distinct_updates = updates.select(
        "order_id", *_UPDATE_SORT_COLUMNS, "order_status"
    ).distinct()
    sequenced = with_running_aggregates(
        distinct_updates,
        ["order_id"],
        _UPDATE_SORT_COLUMNS,
        {
            "previous": RunningAggregate(
                "max", "struct(updated_at, update_id, order_status)"
            ),
            "remaining": RunningAggregate("sum", "1", after=True),
        },
    )
    period_starts = sequenced.filter(
        "previous IS NULL OR NOT previous.order_status <=> order_status"
    ).selectExpr("order_id", "order_status", "updated_at", "-remaining AS step")
    periods = with_running_aggregates(
        period_starts,
        ["order_id"],
        ["step"],
        {
            "earlier_periods": RunningAggregate("sum", "1"),
            "next": RunningAggregate("min", "struct(step, updated_at)", after=True),
        },
        integer_blocks("step"),
    )
    return periods.selectExpr(
        "order_id",
        "int(earlier_periods + 1) AS version",
        "order_status",
        "updated_at AS valid_from",
        "next.updated_at AS valid_to",
        "next IS NULL AS is_current",
        "coalesce(next.step, 1) - step AS updates",
    )


def with_status_as_of(
    events: DataFrame, timestamp_column: str, updates: DataFrame
) -> DataFrame:
    """As-of join: add the ``update_id`` and ``order_status`` of each event's order as of ``timestamp_column``.

    Both are null if the timestamp is null or precedes all updates. Events whose order is not in the feed are
    dropped. Events and updates are unioned into one sorted timeline to avoid a range join.
    """
    matched_events = skew_join(
        events, updates.select("order_id").distinct(), "order_id", "left_semi"
    ).select(events.columns)
    event_rows = matched_events.selectExpr(
        "order_id",
        f"{timestamp_column} AS instant",
        "true AS is_event",
        "xxhash64(*) AS tiebreak",
        "struct(*) AS event",
    )
    update_rows = (
        updates.groupBy("order_id", "updated_at")
        .agg(latest_update("order_status"))
        .selectExpr("order_id", "updated_at AS instant", "false AS is_event", "latest")
    )
    timeline = event_rows.unionByName(update_rows, allowMissingColumns=True)
    forward_filled = with_running_aggregates(
        timeline,
        ["order_id"],
        ["instant", "is_event", "tiebreak"],
        {"seen": RunningAggregate("max", "latest")},
    )
    return forward_filled.filter("is_event").select(
        "event.*", "seen.update_id", "seen.order_status"
    )

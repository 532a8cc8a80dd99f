"""Streaming tables built from the order change feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.changes import latest_update
from tillstar.sources.files import Journal
from tillstar.sources.keyed import KeyedTable
from tillstar.sources.scratch import materialize
from tillstar.streaming.job import StreamJob, create_upsert_job

# Statuses (case-insensitive) after which an order can no longer become overdue.
TERMINAL_STATUSES = ("delivered", "canceled", "unavailable")


def order_tracking(updates: DataFrame, folder: str) -> StreamJob:
    """Create a job that tracks each order's current status, first update time and distinct update count."""
    tracked_columns = ("order_status", "estimated_time_delivery", "delivered_date")
    orders_df = (
        updates.dropDuplicates(["update_id"])
        .groupBy("order_id")
        .agg(
            latest_update(*tracked_columns),
            F.expr("min(updated_at) AS first_updated_at"),
            F.expr("count(*) AS updates"),
        )
        .select(
            "order_id",
            *(f"latest.{name}" for name in tracked_columns),
            "latest.updated_at",
            "first_updated_at",
            "updates",
        )
    )
    return create_upsert_job(orders_df, folder, ["order_id"])


def hourly_status_counts(
    updates: DataFrame, folder: str, late_after_hours: int = 24
) -> StreamJob:
    """Create a job that counts distinct on-time and late updates by event-time hour and lowercased status."""
    counts_df = (
        updates.selectExpr(
            "update_id",
            "CAST(date(updated_at) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour(updated_at)) AS window_start",
            "lower(coalesce(order_status, '')) AS order_status",
            f"received_at > updated_at + INTERVAL {late_after_hours} HOURS AS is_late",
        )
        .dropDuplicates(["update_id"])
        .groupBy("window_start", "order_status")
        .agg(
            F.expr("count_if(NOT is_late) AS on_time_updates"),
            F.expr("count_if(is_late) AS late_updates"),
        )
    )
    return create_upsert_job(counts_df, folder, ["window_start", "order_status"])


def overdue_orders(updates: DataFrame, folder: str) -> StreamJob:
    """Create a job that tracks orders still open when their estimated delivery day ended, as of the latest event time.

    Orders not known to have closed in time are held in a pending table. Each batch upserts or deletes its changed
    orders, and adds pending orders whose deadline the event time has just passed. Batches never read the overdue table.
    """
    spark = updates.sparkSession
    pending_table = KeyedTable(spark, f"{folder}/watched", ["order_id"])
    overdue_table = KeyedTable(spark, f"{folder}/table", ["order_id"])
    event_time_journal = Journal(spark, f"{folder}/clock")
    closed_at = F.min(
        F.when(F.lower("order_status").isin(*TERMINAL_STATUSES), F.col("updated_at"))
    )
    orders_df = (
        updates.groupBy("order_id")
        .agg(
            latest_update("user_name", "estimated_time_delivery"),
            closed_at.alias("closed_at"),
        )
        .selectExpr(
            "order_id",
            "latest.user_name",
            "CAST(date_add(date(latest.estimated_time_delivery), 1) AS TIMESTAMP_NTZ) AS deadline",
            "closed_at",
            "latest.updated_at",
        )
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        changed_df = materialize(batch_df, spark)
        previous_event_time = (event_time_journal.latest() or {}).get("now")
        max_event_time = changed_df.select(
            F.greatest(
                F.max("updated_at"), _timestamp_literal(previous_event_time)
            ).cast("string")
        ).first()[0]
        is_at_risk = F.expr(
            "deadline IS NOT NULL AND (closed_at IS NULL OR closed_at >= deadline)"
        )
        is_past_deadline = F.col("deadline") <= _timestamp_literal(max_event_time)
        pending_table.upsert(
            changed_df.filter(is_at_risk & ~is_past_deadline).drop("updated_at"),
            delete=changed_df,
        )
        overdue_df = changed_df.filter(is_at_risk & is_past_deadline).drop("updated_at")
        # Deadlines fall at midnight, so pending orders only need checking when the event date changes.
        if (
            previous_event_time
            and previous_event_time.split()[0] != max_event_time.split()[0]
        ):
            overdue_df = overdue_df.unionByName(
                pending_table.read().filter(
                    is_past_deadline
                    & (F.col("deadline") > _timestamp_literal(previous_event_time))
                )
            )
        overdue_table.upsert(overdue_df, delete=changed_df)
        # Commit the event time last, so that a batch replayed after a restart finds the same expired deadlines.
        event_time_journal.append({"now": max_event_time})

    return StreamJob(orders_df, folder, write_batch, overdue_table.read, "update")


def _timestamp_literal(value: str | None) -> Column:
    return F.lit(value).cast("timestamp_ntz")

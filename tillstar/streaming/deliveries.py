"""Monitor an order stream for late deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import year_month
from tillstar.operators.cleaning import clean_sellers, clean_users
from tillstar.operators.entities import days_late
from tillstar.operators.joins import skew_join
from tillstar.sources.keyed import KeyedTable
from tillstar.sources.scratch import materialize
from tillstar.sources.shop import Shop
from tillstar.streaming.job import (
    StreamJob,
    create_append_job,
    create_idempotent_merge_writer,
)

_ROUTE_MONTH = ["year_month", "SellerState", "UserState"]
_KEYS_PER_FILTER = 1000


class _SortedLookupTable:
    """A lookup table materialized in key order, so that small batches can skip row groups via predicate pushdown."""

    def __init__(self, rows: DataFrame, key: str) -> None:
        self._key = key
        self._rows = materialize(rows.orderBy(key, *rows.columns))

    def rows_for(self, batch_df: DataFrame) -> DataFrame:
        keys = [
            key
            for (key,) in batch_df.select(self._key)
            .limit(_KEYS_PER_FILTER + 1)
            .collect()
        ]
        return (
            self._rows.filter(F.col(self._key).isin(keys))
            if len(keys) <= _KEYS_PER_FILTER
            else self._rows
        )


def route_delays(orders_df: DataFrame, shop: Shop, job_dir: str) -> StreamJob:
    """Create a job that aggregates deliveries, late deliveries and maximum delay by delivery month and route.

    An order is counted once per distinct state among its known sellers. Items, sellers and buyers are read from
    ``shop`` once, when the job is created.
    """
    table = KeyedTable(orders_df.sparkSession, f"{job_dir}/table", _ROUTE_MONTH)
    deliveries_df = (
        orders_df.select(
            "order_id",
            "user_name",
            year_month("delivered_date").alias("year_month"),
            days_late().alias("days_late"),
        )
        .filter("days_late IS NOT NULL")
        .dropDuplicates(["order_id"])
    )
    sellers_df = clean_sellers(shop.sellers).selectExpr(
        "seller_id", "seller_state AS SellerState"
    )
    seller_state_lookup = _SortedLookupTable(
        shop.items.join(sellers_df, "seller_id")
        .select("order_id", "SellerState")
        .distinct(),
        "order_id",
    )
    user_state_lookup = _SortedLookupTable(
        clean_users(shop.users, ["user_state"]).toDF("user_name", "UserState"),
        "user_name",
    )

    def merge_batch(batch_df: DataFrame) -> DataFrame:
        enriched_df = skew_join(
            batch_df, user_state_lookup.rows_for(batch_df), "user_name"
        )
        counts_df = skew_join(
            enriched_df, seller_state_lookup.rows_for(batch_df), "order_id"
        ).selectExpr(
            *_ROUTE_MONTH,
            "1L AS deliveries",
            "bigint(days_late > 0) AS delayed",
            "greatest(days_late, 0) AS max_delay_days",
        )
        totals_df = _aggregate_route_counts(counts_df)
        return (
            _aggregate_route_counts(totals_df.unionByName(table.read(keys=totals_df)))
            if table.exists()
            else totals_df
        )

    return StreamJob(
        deliveries_df,
        job_dir,
        create_idempotent_merge_writer(table, merge_batch),
        table.read,
    )


def _aggregate_route_counts(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy(_ROUTE_MONTH).agg(
        F.expr("sum(deliveries) AS deliveries"),
        F.expr("sum(delayed) AS delayed"),
        F.expr("max(max_delay_days) AS max_delay_days"),
    )


def late_delivery_complaints(
    orders_df: DataFrame,
    feedback_df: DataFrame,
    job_dir: str,
    within_days: int = 14,
    num_salts: int = 8,
) -> StreamJob:
    """Create a job that emits an alert for each score of 1 or 2 given within ``within_days`` of a late delivery.

    Either side of the join may arrive first. Only late orders and low scores are kept in the join state. Each order's
    feedback is salted across ``num_salts`` buckets; this value must not change for the lifetime of a checkpoint.
    """
    late_orders_df = (
        orders_df.select(
            "order_id", "user_name", "delivered_date", days_late().alias("delay_days")
        )
        .filter("delay_days > 0")
        .dropDuplicates(["order_id"])
        .selectExpr("*", f"explode(sequence(0, {num_salts - 1})) AS salt")
    )
    complaints_df = feedback_df.filter(
        "feedback_score IN (1, 2) AND feedback_answer_date IS NOT NULL"
    ).selectExpr(
        "row_id",
        "order_id",
        "feedback_score",
        "feedback_answer_date",
        f"pmod(hash(row_id), {num_salts}) AS salt",
    )
    alerts_df = (
        complaints_df.join(late_orders_df, ["order_id", "salt"])
        .filter(
            f"abs(feedback_answer_date - delivered_date) <= INTERVAL {within_days} DAYS"
        )
        .select(
            "row_id",
            "order_id",
            "user_name",
            "feedback_score",
            "delay_days",
            "feedback_answer_date",
        )
    )
    return create_append_job(alerts_df, job_dir)

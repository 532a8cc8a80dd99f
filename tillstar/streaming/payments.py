"""Incrementally update the payment dimension as payments arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.money import money_sum
from tillstar.operators.cleaning import (
    PAYMENT_DETAILS,
    payment_summary_columns,
    aggregate_payment_details,
)
from tillstar.operators.star import DIMENSIONS
from tillstar.sources.keyed import KeyedTable
from tillstar.streaming.job import StreamJob, create_idempotent_merge_writer

_PAYMENT_COLUMN_MAP = DIMENSIONS["dim_payments"].columns


def payment_totals(payments: DataFrame, folder: str) -> StreamJob:
    """Create a job that maintains ``dim_payments``, matching the batch cleaning output for all payments so far.

    Each row stores the partial aggregates it was computed from, so the table itself is the job's only state.
    """
    table = KeyedTable(payments.sparkSession, f"{folder}/dim_payments", ["PaymentID"])

    def merge_batch(batch_df: DataFrame) -> DataFrame:
        aggregates_df = aggregate_payment_details(batch_df)
        if table.exists():
            existing_df = table.read(keys=batch_df.selectExpr("order_id AS PaymentID"))
            aggregates_df = aggregates_df.unionByName(
                existing_df.selectExpr("PaymentID AS payment_id", "inline(tallies)")
            )
            aggregates_df = aggregates_df.groupBy("payment_id", *PAYMENT_DETAILS).agg(
                F.expr("sum(copies) AS copies"),
                money_sum("payment_value").alias("payment_value"),
            )
        partial_aggregates = F.collect_list(
            F.struct(*PAYMENT_DETAILS, "copies", "payment_value")
        ).alias("tallies")
        return (
            aggregates_df.groupBy("payment_id")
            .agg(*payment_summary_columns(), partial_aggregates)
            .withColumnsRenamed(_PAYMENT_COLUMN_MAP)
        )

    return StreamJob(
        payments,
        folder,
        create_idempotent_merge_writer(table, merge_batch),
        lambda: table.read().select(*_PAYMENT_COLUMN_MAP.values()),
    )

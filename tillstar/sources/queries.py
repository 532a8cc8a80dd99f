"""Source and sink queries over a directory of Parquet extracts. Sink queries read back and return their output."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.sources.catalog import Namespace
from tillstar.sources.csv_reader import read_records
from tillstar.sources.csv_writer import export_csv
from tillstar.sources.database import Database
from tillstar.sources.endpoints import create_configured_client, refetch_replies
from tillstar.sources.json_replies import scan_replies
from tillstar.sources.scratch import new_work_folder
from tillstar.sources.shop import Shop


def table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the change feed to a table in a new namespace, then overwrite its data and schema with the orders."""
    shop = Shop.from_folder(spark, data_dir)
    namespace = Namespace.fresh(spark, "staging")
    namespace.replace("orders", shop.order_updates)
    namespace.replace("orders", shop.orders)
    return namespace.read("orders")


def database_table_scan(
    spark: SparkSession, data_dir: str, table: str = "payment_dataset_copy"
) -> DataFrame:
    """Copy the payments to the configured relational database and read them back in parallel."""
    database = Database.from_settings(spark)
    database.replace_table(
        table, Shop.from_folder(spark, data_dir).payments, sliced=True
    )
    return database.scan_table(table)


def api_endpoint_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refetch every endpoint in the saved responses from the configured API, and store each response or failure."""
    responses_df = Shop.from_folder(spark, data_dir).api_responses
    return refetch_replies(
        responses_df, create_configured_client(spark), Namespace.fresh(spark, "replies")
    )


def json_endpoint_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record in the saved responses with its field names, plus one row per failed or empty response."""
    return scan_replies(Shop.from_folder(spark, data_dir).api_responses).selectExpr(
        "response_id",
        "endpoint",
        "outcome",
        "record_no",
        "sort_array(array_distinct(map_keys(fields))) AS field_names",
        "record",
    )


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the denormalized order lines as CSV, and return the raw text of every written record."""
    output_dir = new_work_folder(spark, "export")
    export_csv(
        Shop.from_folder(spark, data_dir).order_export, output_dir, "order_export"
    )
    records_df = read_records(spark, output_dir, ["order_export.csv"]).filter(
        "record_no > 0"
    )
    return records_df.selectExpr(
        "bigint(substring_index(record, ',', 1)) AS row_id", "record"
    )

"""Load CSV files into a typed staging table as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.inference import coerce_and_fill
from tillstar.schemas import ColumnTypes
from tillstar.sources.csv_reader import parse_records, split_cells, text_columns
from tillstar.sources.csv_records import (
    assemble_records,
    path_component,
    with_input_split,
)
from tillstar.sources.shop import MAX_BYTES_PER_BATCH
from tillstar.streaming.job import StreamJob, append_batch, read_appended


def create_staging_ingest_job(
    spark: SparkSession, input_dir: str, column_types: ColumnTypes, job_dir: str
) -> StreamJob:
    """Create a job that appends each ``*.csv`` file in ``input_dir`` exactly once, cast to ``column_types``.

    Files must be moved in atomically; a leading dot or underscore marks a file that is still being written.
    Malformed records are written to a quarantine table, as are all records from a file whose header does not
    match the declared columns; see ``read_quarantined_records``.
    """
    reader = spark.readStream.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
    raw_df = reader.text(input_dir, lineSep="\n", pathGlobFilter="*.csv")

    def write_batch(lines_df: DataFrame, batch_id: int) -> None:
        records_df = assemble_records(lines_df, path_component())
        headers_df = records_df.filter("record_no = 0 AND reason IS NULL")
        invalid_headers_df = headers_df.filter(
            split_cells("record") != F.lit(list(column_types))
        )
        parsed_df = (
            parse_records(records_df, F.lit(len(column_types)))
            .join(
                invalid_headers_df.selectExpr(
                    "file_name", "'unexpected_header' AS file_reason"
                ),
                "file_name",
                "left",
            )
            .withColumn("reason", F.coalesce("file_reason", "reason"))
        )
        valid_df = parsed_df.filter("reason IS NULL").selectExpr(
            *text_columns(list(column_types))
        )
        rejected_df = parsed_df.filter("reason IS NOT NULL").select(records_df.columns)
        append_batch(
            coerce_and_fill(valid_df, column_types), f"{job_dir}/table", batch_id
        )
        append_batch(rejected_df, f"{job_dir}/quarantine", batch_id)

    return StreamJob(
        with_input_split(raw_df),
        job_dir,
        write_batch,
        lambda: read_appended(spark, f"{job_dir}/table"),
    )


def read_quarantined_records(spark: SparkSession, job_dir: str) -> DataFrame:
    """Read the records rejected by a staging ingest job, with their source file, position and rejection reason."""
    return read_appended(spark, f"{job_dir}/quarantine")

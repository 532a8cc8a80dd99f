"""Start, stop and resume streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstar.session import is_local_mode, session_settings
from tillstar.sources.files import Folder
from tillstar.sources.keyed import KeyedTable
from tillstar.sources.scratch import materialize, scratch_scope

BatchWriter = Callable[[DataFrame, int], None]

# Unless the session overrides these, keep state on disk in RocksDB and upload only the changelog after each batch.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On a local file system, Spark's default checkpoint file manager spawns several processes per file.
_LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def _get_stream_settings(spark: SparkSession, job_dir: str) -> dict[str, str]:
    on_local_disk = Folder(spark, job_dir).absolute().startswith("file:")
    defaults = _STATE_STORE_DEFAULTS | (_LOCAL_DISK_DEFAULTS if on_local_disk else {})
    settings = {key: spark.conf.get(key, default) for key, default in defaults.items()}
    if is_local_mode(spark):
        # State partitions are never coalesced, and each adds per-batch overhead that one machine cannot distribute.
        num_partitions = min(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            spark.sparkContext.defaultParallelism,
        )
        settings["spark.sql.shuffle.partitions"] = str(num_partitions)
    return settings


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its micro-batch writer and result reader.

    ``folder`` holds the job's checkpoint and tables. A job restarted with the same folder resumes from the
    checkpoint and may replay its last batch, so ``write_batch`` must be idempotent.
    """

    rows: DataFrame
    folder: str
    write_batch: BatchWriter
    result: Callable[[], DataFrame]
    output_mode: str = "append"

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 minute'. If omitted, process available input and stop."""
        spark = self.rows.sparkSession
        writer = self.rows.writeStream.outputMode(self.output_mode).foreachBatch(
            scratch_scope()(self.write_batch)
        )
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        with session_settings(spark, _get_stream_settings(spark, self.folder)):
            return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        self.start().awaitTermination()


def create_upsert_job(
    changes_df: DataFrame, job_dir: str, key_columns: list[str]
) -> StreamJob:
    """Create a job that upserts a streaming aggregation into a table by ``key_columns``, writing only changed groups."""
    table = KeyedTable(changes_df.sparkSession, f"{job_dir}/table", key_columns)
    return StreamJob(
        changes_df,
        job_dir,
        lambda batch_df, _: table.upsert(batch_df),
        table.read,
        "update",
    )


def create_append_job(stream_df: DataFrame, job_dir: str) -> StreamJob:
    """Create a job that appends each row of a stream to a table exactly once."""
    table_path = f"{job_dir}/table"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(batch_df, table_path, batch_id)

    return StreamJob(
        stream_df,
        job_dir,
        write_batch,
        lambda: read_appended(stream_df.sparkSession, table_path),
    )


def create_idempotent_merge_writer(
    table: KeyedTable, merge_batch: Callable[[DataFrame], DataFrame]
) -> BatchWriter:
    """Create a batch writer that skips replayed batches, so additive merges do not double count.

    ``merge_batch`` returns the updated rows for the keys affected by a batch. It receives the batch materialized
    in the job's own session, where joins can adapt to its size and skew, unlike in a streaming plan.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Fully consume the batch even on replay, because that is what commits the streaming state.
        materialized_df = materialize(batch_df, table.spark)
        if not table.has_applied(batch_id):
            table.upsert(merge_batch(materialized_df), batch_id=batch_id)

    return write_batch


def append_batch(batch_df: DataFrame, table_path: str, batch_id: int) -> None:
    """Write a batch to an append-only table. A replayed batch overwrites its own partition."""
    batch_df.write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")


def read_appended(spark: SparkSession, table_path: str) -> DataFrame:
    """Read all rows written by ``append_batch``."""
    return spark.read.parquet(table_path).drop("batch_id")

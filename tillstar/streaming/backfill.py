"""Replay historical data through a streaming job to populate its tables and state before live input starts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillstar.sources.files import Folder
from tillstar.sources.scratch import materialize
from tillstar.streaming.job import StreamJob


class Inbox:
    """A Parquet streaming source directory, together with the historical data to replay into it."""

    def __init__(self, history_df: DataFrame, folder: str) -> None:
        self._schema = history_df.schema
        # Assign batches by a materialized hash of row position, so duplicates can span batches as in a live feed.
        self._history = materialize(
            history_df.selectExpr(
                "*", "xxhash64(monotonically_increasing_id()) AS _lot"
            )
        )
        self._folder = folder

    def deliver(self, batch_index: int, num_batches: int) -> None:
        """Append one of ``num_batches`` historical batches to the directory. Each row belongs to exactly one batch."""
        batch_df = self._history.filter(f"pmod(_lot, {num_batches}) = {batch_index}")
        batch_df.drop("_lot").write.mode("append").parquet(self._folder)

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over the directory's existing and future files."""
        spark = self._history.sparkSession
        Folder(spark, self._folder).create()
        return spark.readStream.schema(self._schema).parquet(self._folder)


def backfill(
    job: StreamJob, sources: Sequence[Inbox], num_batches: int = 3
) -> DataFrame:
    """Replay all historical data in batches and return the job's result. The job is restarted between batches."""
    for batch_index in range(num_batches):
        for source in sources:
            source.deliver(batch_index, num_batches)
        job.catch_up()
    return job.result()

"""Scratch storage in the cluster's shared checkpoint directory, where data survives executor loss."""

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillstar.session import is_local_mode

LOCAL_FOLDER_VARIABLE = "TILLSTAR_LOCAL_WORK_DIR"
# Spark's default codec, Snappy, only compresses repeated byte sequences, so it barely shrinks ID columns.
PARQUET_CODEC = "zstd"

_active_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``.

    Where that is unset, the folder lies in the session's warehouse, which is shared too. A local session may be
    given another place in the environment variable ``LOCAL_FOLDER_VARIABLE``.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or (is_local_mode(spark) and os.environ.get(LOCAL_FOLDER_VARIABLE))
        or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints"
    )
    return f"{root.rstrip('/')}/{prefix}_{uuid.uuid4().hex}"


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a temporary Parquet table on shared storage and read it back, using ``spark`` if given.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size statistics. The table
    is written to a unique path and deleted when the enclosing ``scratch_scope`` or the application exits.
    """
    return _write_and_reload(df, spark or df.sparkSession, _active_scope.get())


def _write_and_reload(
    df: DataFrame, spark: SparkSession, scope: ExitStack | None
) -> DataFrame:
    path = new_work_folder(spark, "intermediate")
    df.write.parquet(path, compression=PARQUET_CODEC)
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if scope is None:
        fs.deleteOnExit(hadoop_path)
    else:
        scope.callback(fs.delete, hadoop_path, True)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete tables created by ``materialize`` within the block on exit. Use for jobs that write out all their results.

    Yields a function that materializes a DataFrame in the parent scope so that it outlives the block.
    """
    parent_scope = _active_scope.get()
    with ExitStack() as scope:
        scope.callback(_active_scope.reset, _active_scope.set(scope))
        yield lambda df: _write_and_reload(df, df.sparkSession, parent_scope)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the block. Lost partitions are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()

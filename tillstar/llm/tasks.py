"""Helpers for applying vectorised Arrow and NumPy functions to a DataFrame in batches of bounded byte size."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from importlib import resources
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstar.llm.arrays import slice_by_weight
from tillstar.session import session_settings
from tillstar.sources.files import Folder
from tillstar.sources.scratch import scratch_scope, new_work_folder

# Output columns, in schema order.
Columns = Sequence[pa.Array | np.ndarray | Sequence]

SLICE_BYTES = 1 << 20
_BYTES_PER_ROW = 64
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_initialized_contexts: WeakSet = WeakSet()


def documents(docs_df: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, so other input columns cannot collide with an operator's own columns."""
    return docs_df.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
    )


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Return a helper column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def column_named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


@contextmanager
def stored_steps(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a ``scratch_scope`` that cleans up each step's shuffle files as soon as its result is materialized."""
    with session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        with scratch_scope() as persist_result:
            yield persist_result


def slice_by_bytes(
    values: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split a string or binary array into slices of about ``target_bytes``; oversized values are never split."""
    return slice_by_weight(
        pc.binary_length(values).fill_null(0).to_numpy() + _BYTES_PER_ROW, target_bytes
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each partition's non-empty Arrow batches; it may yield any number of output batches."""
    _prepare_session(df.sparkSession)
    arrow_schema = _resolve_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield _to_record_batch(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    payload_column: str = "text",
    target_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to slices of consecutive rows, each holding about ``target_bytes`` in ``payload_column``."""

    def process_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            func(batch[row_slice])
            for batch in batches
            for row_slice in slice_by_bytes(batch[payload_column], target_bytes)
        )

    return map_partitions(df, process_slices, schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group. The whole group is loaded into memory, so ``keys`` must bound its size."""
    _prepare_session(df.sparkSession)
    arrow_schema = _resolve_arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_to_record_batch(func(group), arrow_schema)])

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def apply_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], Columns], schema: str
) -> Column:
    """Compute a struct column from ``text``, treating null as empty. Only ``text`` is sent to the Python worker."""
    _prepare_session(spark)
    arrow_schema = _resolve_arrow_schema(schema)

    def process_texts(texts: pa.Array) -> pa.Array:
        batches = [
            _to_record_batch(func(texts[row_slice].fill_null("")), arrow_schema)
            for row_slice in slice_by_bytes(texts)
        ]
        return (
            pa.concat_batches(batches).to_struct_array()
            if batches
            else pa.array([], pa.struct(arrow_schema))
        )

    # Marked nondeterministic only to stop the optimizer from inlining the UDF into every expression that uses it.
    text_udf = F.arrow_udf(
        process_texts, StructType.fromDDL(schema)
    ).asNondeterministic()
    return text_udf(F.make_valid_utf8(F.col("text").cast("string")))


def _resolve_arrow_schema(schema: str | StructType) -> pa.Schema:
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)


def _prepare_session(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, and distribute this library once per SparkContext."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, 4 * SLICE_BYTES)
    if spark.sparkContext not in _initialized_contexts:
        _distribute_library(spark)
        _initialized_contexts.add(spark.sparkContext)


def _distribute_library(spark: SparkSession) -> None:
    """Zip this library to shared storage and register it with ``addPyFile`` so that executors can import it."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        pending = [("tillstar", resources.files("tillstar"))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending.extend(
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                )
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    parent, _, name = new_work_folder(spark, "tillstar").rpartition("/")
    folder = Folder(spark, parent)
    folder.write_bytes(f"{name}.zip", buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.absolute()}/{name}.zip")

"""Token IDs stored in flat binary shards, with a minimal perfect hash index for constant-time lookup by document key.

A store is a folder containing:

- ``tokens-*.bin``: raw little-endian token IDs, concatenated in ascending ``doc_id`` order;
- ``index-*.npz``: the index partitions, each a perfect hash with a (shard, offset, length) record per slot;
- ``keys``: a Parquet table of document keys, since the index does not store them;
- ``manifest.json``: the token ID dtype and the ordered lists of shards and index partitions.

Shard and index file names include the task attempt ID. The manifest is written last and lists only files from
successful attempts, so a lost executor or a speculative task cannot corrupt a store.
"""

import io
import json
import math
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import lru_cache, partial
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    mark_run_starts,
    slice_by_weight,
)
from tillstar.llm.perfect_hash import PerfectHash
from tillstar.llm.tasks import (
    Columns,
    documents,
    map_groups,
    map_partitions,
    stored_steps,
)
from tillstar.llm.tokens import encode_batches, id_type
from tillstar.operators.frames import create_literal_df
from tillstar.operators.joins import skew_join
from tillstar.sources.files import Folder, escape_glob
from tillstar.sources.scratch import materialize

_MANIFEST_FILE = "manifest.json"
_INDEX_RECORD_DTYPE = np.dtype([("shard", "<u4"), ("offset", "<i8"), ("length", "<u4")])
_TOKENS_PER_READ = 1 << 20


@dataclass(frozen=True)
class TokenStore:
    """A persisted token store, keyed by ``doc_id`` and ``copy`` (the zero-based index among rows with that ID)."""

    folder: str
    id_type: str
    shards: Sequence[str]
    shard_starts: Sequence[int]
    index_parts: Sequence[str | None]

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "TokenStore":
        folder = Folder(spark, path)
        return cls(
            **{
                **json.loads(folder.read_text(_MANIFEST_FILE)),
                "folder": folder.absolute(),
            }
        )

    @classmethod
    def write(
        cls,
        docs_df: DataFrame,
        path: str,
        tokenizer_path: str,
        end_id: int,
        keys_per_part: int = 50_000,
    ) -> "TokenStore":
        """Tokenize each ``text`` without truncation, append ``end_id``, and write the IDs to a new or empty folder.

        The folder must be accessible to both Spark and ``pyarrow.fs`` on all executors. Each shuffle partition
        becomes a shard. Every row is stored as a document: null text is treated as empty, null IDs sort first,
        and rows with the same ID are stored consecutively, ordered by text hash.
        """
        spark = docs_df.sparkSession
        folder = Folder(docs_df.sparkSession, path)
        if folder.entries():
            raise FileExistsError(f"{path} is not empty")
        folder.create()
        root = folder.absolute()
        tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
        dtype = id_type(tokenizer_json, end_id)
        write_shard = partial(
            _write_shard,
            root,
            spark.sparkContext.broadcast(tokenizer_json),
            end_id,
            dtype,
        )
        sort_keys = ["doc_id", F.xxhash64("text")]

        with stored_steps(spark):
            sorted_df = (
                documents(docs_df)
                .repartitionByRange(*sort_keys)
                .sortWithinPartitions(*sort_keys)
            )
            locations_df = materialize(
                map_partitions(
                    sorted_df,
                    write_shard,
                    "doc_id long, file string, number long, offset long, length long",
                )
            )
            shard_stats = sorted(
                locations_df.groupBy("file")
                .agg(F.count("*"), F.sum("length"))
                .collect()
            )
            shards = [name for name, _, _ in shard_stats]
            doc_offsets = lengths_to_bounds(
                np.array([num_docs for _, num_docs, _ in shard_stats], np.int64)
            ).tolist()
            token_offsets = lengths_to_bounds(
                np.array([num_tokens for _, _, num_tokens in shard_stats], np.int64)
            ).tolist()

            records_df = materialize(
                _with_index_keys(locations_df, shards, doc_offsets)
            )
            records_df.select("doc_id", "copy").write.parquet(f"{root}/keys")
            num_partitions = max(1, math.ceil(doc_offsets[-1] / keys_per_part))
            partitioned_df = records_df.withColumn(
                "part", _index_partition_id(num_partitions)
            )
            index_files = dict(
                map_groups(
                    partitioned_df,
                    ["part"],
                    partial(_write_index, root),
                    "part long, file string",
                ).collect()
            )

        store = cls(
            root,
            dtype,
            shards,
            token_offsets,
            [index_files.get(partition_id) for partition_id in range(num_partitions)],
        )
        folder.create_text(_MANIFEST_FILE, json.dumps(asdict(store), indent=1))
        return store

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the ``doc_id`` and ``copy`` of every stored document."""
        return spark.read.schema("doc_id long, copy long").parquet(
            escape_glob(f"{self.folder}/keys")
        )

    def get(self, doc_id: int | None, copy: int = 0) -> np.ndarray | None:
        """Return a document's token IDs, or None if absent. Uses one index lookup, one shard read and no Spark job."""
        partition_id = zlib.crc32(
            f"{'' if doc_id is None else doc_id}:{copy}".encode()
        ) % len(self.index_parts)
        found, records = self._records(
            partition_id,
            _encode_index_keys(pa.array([doc_id], pa.int64()), pa.array([copy])),
        )
        if not found.any():
            return None
        return self._read(
            records["shard"], records["offset"], records["length"].astype(np.int64)
        )

    def read(self, keys: DataFrame) -> DataFrame:
        """Read the token IDs for each distinct ``doc_id`` (and ``copy``, if given), skipping unknown keys.

        Returns the key columns, ``start`` (the document's global token offset), ``n_tokens``, and ``ids`` as
        little-endian unsigned 32-bit integers. Each shard is read sequentially by a single task.
        """
        copy_expr = "coalesce(bigint(copy), 0)" if "copy" in keys.columns else "0L"
        keys = keys.selectExpr(
            "bigint(doc_id) AS doc_id", f"{copy_expr} AS copy"
        ).distinct()
        locations_df = map_groups(
            keys.withColumn("part", _index_partition_id(len(self.index_parts))),
            ["part"],
            self._locate,
            "doc_id long, copy long, shard long, offset long, length long",
        )
        return map_partitions(
            locations_df.repartition(
                max(len(self.shards), 1), "shard"
            ).sortWithinPartitions("shard", "offset"),
            self._fetch,
            "doc_id long, copy long, start long, n_tokens long, ids binary",
        )

    def _records(
        self, partition_id: int, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up ``keys`` in one index partition, returning a mask of the keys found and their index records."""
        if self.index_parts[partition_id] is None:
            return np.zeros(len(keys), bool), np.empty(0, _INDEX_RECORD_DTYPE)
        index, records = _load_index(f"{self.folder}/{self.index_parts[partition_id]}")
        slots = index.slots(keys)
        return slots >= 0, records[slots[slots >= 0]]

    def _locate(self, keys: pa.Table) -> Columns:
        doc_ids = keys["doc_id"].combine_chunks()
        copies = keys["copy"].combine_chunks()
        found, records = self._records(
            keys["part"][0].as_py(), _encode_index_keys(doc_ids, copies)
        )
        return (
            doc_ids.filter(found),
            copies.filter(found),
            *(records[name].astype(np.int64) for name in _INDEX_RECORD_DTYPE.names),
        )

    def _fetch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        shard_starts = np.array(self.shard_starts)
        for batch in batches:
            for row_slice in slice_by_weight(
                batch["length"].to_numpy(), _TOKENS_PER_READ
            ):
                shards, offsets, lengths = (
                    batch[name][row_slice].to_numpy()
                    for name in _INDEX_RECORD_DTYPE.names
                )
                token_ids = to_binary_array(
                    self._read(shards, offsets, lengths), lengths_to_bounds(lengths)
                )
                yield batch["doc_id"][row_slice], batch["copy"][
                    row_slice
                ], shard_starts[shards] + offsets, lengths, token_ids

    def _read(
        self, shards: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Read the token IDs in the given ranges as 32-bit integers, coalescing contiguous ranges into one read."""
        itemsize = np.dtype(self.id_type).itemsize
        bounds = lengths_to_bounds(lengths)
        chunks = []
        run_starts = np.flatnonzero(mark_run_starts(shards, offsets - bounds[:-1]))
        run_lengths = np.diff(bounds[run_starts], append=bounds[-1])
        for shard in np.unique(shards):
            fs, path = _resolve_uri(f"{self.folder}/{self.shards[shard]}")
            in_shard = shards[run_starts] == shard
            with fs.open_input_file(path) as source:
                chunks += [
                    source.read_at(length * itemsize, offset * itemsize)
                    for offset, length in zip(
                        offsets[run_starts[in_shard]], run_lengths[in_shard]
                    )
                ]
        token_ids = np.frombuffer(b"".join(chunks), self.id_type)
        if len(token_ids) != bounds[-1]:
            raise OSError(f"a shard in {self.folder} is shorter than its index says")
        return token_ids.astype("<u4")


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe="/:@"))


def _open_output_stream(uri: str) -> pa.NativeFile:
    fs, path = _resolve_uri(uri)
    return fs.open_output_stream(path, compression=None)


def _index_partition_id(num_partitions: int) -> Column:
    return F.expr(
        f"crc32(concat(coalesce(string(doc_id), ''), ':', copy)) % {num_partitions}"
    )


def _encode_index_keys(doc_ids: pa.Array, copies: pa.Array) -> np.ndarray:
    is_null = doc_ids.is_null().to_numpy(zero_copy_only=False)
    return np.column_stack(
        [doc_ids.fill_null(0).to_numpy(), 2 * copies.to_numpy() + is_null]
    ).view(np.uint64)


def _with_index_keys(
    locations_df: DataFrame, shards: Sequence[str], doc_offsets: Sequence[int]
) -> DataFrame:
    """Add each document's shard number and ``copy``, its zero-based position among rows with the same ID."""
    shard_lookup_df = create_literal_df(
        locations_df.sparkSession,
        zip(shards, range(len(shards)), doc_offsets),
        "file string, shard long, before long",
    )
    locations_df = locations_df.join(shard_lookup_df, "file").selectExpr(
        "*", "struct(doc_id) AS id", "before + number AS position"
    )
    duplicate_ids_df = (
        locations_df.groupBy("id")
        .agg(F.min("position").alias("first"), F.count("*").alias("rows"))
        .filter("rows > 1")
    )
    return skew_join(locations_df, duplicate_ids_df, "id", "left").selectExpr(
        "doc_id", "coalesce(position - first, 0) AS copy", *_INDEX_RECORD_DTYPE.names
    )


def _write_shard(
    root: str,
    tokenizer_json: Broadcast,
    end_id: int,
    dtype: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    task_context = TaskContext.get()
    file_name = (
        f"tokens-{task_context.partitionId():08d}-{task_context.taskAttemptId()}.bin"
    )
    docs_written = tokens_written = 0
    with _open_output_stream(f"{root}/{file_name}") as sink:
        for doc_ids, token_ids, bounds in encode_batches(
            batches, tokenizer_json.value, end_id
        ):
            sink.write(token_ids.astype(dtype))
            row_numbers = docs_written + np.arange(len(doc_ids))
            yield doc_ids, [file_name] * len(
                doc_ids
            ), row_numbers, tokens_written + bounds[:-1], np.diff(bounds)
            docs_written, tokens_written = docs_written + len(
                doc_ids
            ), tokens_written + len(token_ids)


def _write_index(root: str, rows: pa.Table) -> Columns:
    keys = _encode_index_keys(
        rows["doc_id"].combine_chunks(), rows["copy"].combine_chunks()
    )
    index = PerfectHash.build(keys)
    records = np.empty(len(keys), _INDEX_RECORD_DTYPE)
    records[index.slots(keys)] = np.rec.fromarrays(
        [rows[name].to_numpy() for name in _INDEX_RECORD_DTYPE.names],
        dtype=_INDEX_RECORD_DTYPE,
    )
    buffer = io.BytesIO()
    partition_id = rows["part"][0].as_py()
    np.savez(buffer, records=records, **asdict(index))
    file_name = f"index-{partition_id:08d}-{TaskContext.get().taskAttemptId()}.npz"
    with _open_output_stream(f"{root}/{file_name}") as sink:
        sink.write(buffer.getbuffer())
    return [partition_id], [file_name]


@lru_cache(maxsize=32)
def _load_index(uri: str) -> tuple[PerfectHash, np.ndarray]:
    fs, path = _resolve_uri(uri)
    with fs.open_input_file(path) as source:
        arrays = dict(np.load(io.BytesIO(source.read())))
    records = arrays.pop("records")
    return PerfectHash(**arrays), records

"""Parquet tables with upsert support."""

import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstar.operators.joins import skew_join
from tillstar.sources.catalog import MissingTableError
from tillstar.sources.files import Folder, Journal


@dataclass
class _TableVersion:
    """Metadata for a committed table version."""

    schema: dict[str, Any]
    number: int = 0
    batch_id: int = -1
    base: str | None = None
    changes: list[str] = field(default_factory=list)


class KeyedTable:
    """A merge-on-read table where an upsert replaces all rows for its keys, at a cost proportional to the change.

    The table consists of a base directory plus delta directories, and reads resolve each key to its latest
    version. Every write goes to a new directory and becomes visible only once committed to the journal, so an
    interrupted job leaves the previous version readable. Keys must not be null, but need not be unique.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        max_changes: int = 16,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.key = list(key)
        self._max_changes = max_changes
        self._journal = Journal(spark, f"{folder}/_journal")

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._version() is not None

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered to the keys in ``keys``. Later writes do not affect it."""
        version = self._version()
        if version is None:
            raise MissingTableError(f"no table has been stored in {self.folder}")
        if not version.changes:
            return self._scan([version.base], self._schema(version), keys)
        changes_df = self._newest_changes(version, keys)
        upserts_df = changes_df.filter("NOT _deleted").drop("_version", "_deleted")
        if version.base is None:
            return upserts_df
        base_df = self._scan([version.base], self._schema(version), keys)
        return upserts_df.unionByName(
            skew_join(
                base_df, changes_df.select(self.key).distinct(), self.key, "left_anti"
            )
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        previous_version = self._version()
        version = _TableVersion(
            df.schema.jsonValue(),
            batch_id=previous_version.batch_id if previous_version else -1,
        )
        version.base = self._write(df)
        self._journal.append(asdict(version))

    def has_applied(self, batch_id: int) -> bool:
        """Return whether a micro-batch has already been committed. Batch IDs must be consecutive, starting at 0."""
        version = self._version()
        next_batch_id = version.batch_id + 1 if version else 0
        if batch_id > next_batch_id:
            raise ValueError(
                f"{self.folder} needs batch {next_batch_id} before batch {batch_id}"
            )
        return batch_id < next_batch_id

    def upsert(
        self,
        df: DataFrame,
        *,
        delete: DataFrame | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Replace all rows for the keys in ``df``, and delete keys that appear only in ``delete``.

        ``batch_id`` is committed atomically with the data so that ``has_applied`` can detect replays.
        """
        version = self._version() or _TableVersion(df.schema.jsonValue())
        version.number += 1
        changes_df = df.to(self._schema(version)).withColumn("_deleted", F.lit(False))
        if delete is not None:
            tombstones_df = delete.select(self.key).withColumn("_deleted", F.lit(True))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        version.changes.append(
            self._write(changes_df.withColumn("_version", F.lit(version.number)))
        )
        if len(version.changes) > self._max_changes:
            self._fold_recent(version)
        if batch_id is not None:
            version.batch_id = batch_id
        self._journal.append(asdict(version))

    def compact(self) -> None:
        """Merge all deltas into a new base so that reads become a plain scan again."""
        self.replace(self.read())

    def unused_folders(self) -> list[str]:
        """List directories the current version does not reference, for a retention job to delete once readers finish."""
        version = self._version()
        in_use = (
            {"_journal", version.base, *version.changes} if version else {"_journal"}
        )
        entries = Folder(self.spark, self.folder).entries()
        return [
            f"{self.folder}/{entry.name}"
            for entry in entries
            if entry.name not in in_use
        ]

    def _fold_recent(self, version: _TableVersion) -> None:
        """Compact the latest deltas, including each older one as long as it is no larger than their combined size."""
        sizes = [
            Folder(self.spark, self.folder).size_of(name) for name in version.changes
        ]
        start = len(sizes) - 2
        while start > 0 and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        version.changes[start:] = [
            self._write(
                self._newest_changes(replace(version, changes=version.changes[start:]))
            )
        ]

    def _version(self) -> _TableVersion | None:
        record = self._journal.latest()
        return _TableVersion(**record) if record else None

    @staticmethod
    def _schema(version: _TableVersion) -> StructType:
        return StructType.fromJson(version.schema).toNullable()

    def _write(self, df: DataFrame) -> str:
        name = f"rows-{uuid.uuid4().hex}"
        df.write.parquet(f"{self.folder}/{name}")
        return name

    def _scan(
        self, folders: Sequence[str], schema: StructType, keys: DataFrame | None
    ) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(
            *(f"{self.folder}/{name}" for name in folders)
        )
        if keys is None:
            return df
        return skew_join(
            df, keys.select(self.key).distinct(), self.key, "left_semi"
        ).select(schema.names)

    def _newest_changes(
        self, version: _TableVersion, keys: DataFrame | None = None
    ) -> DataFrame:
        schema = (
            self._schema(version).add("_deleted", "boolean").add("_version", "integer")
        )
        changes_df = self._scan(version.changes, schema, keys)
        if len(version.changes) == 1:
            return changes_df
        latest_versions_df = changes_df.groupBy(self.key).agg(
            F.expr("max(_version) AS _version")
        )
        return changes_df.join(
            latest_versions_df, [*self.key, "_version"], "left_semi"
        ).select(schema.names)

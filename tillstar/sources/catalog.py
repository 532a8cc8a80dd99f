"""Manage Parquet tables in a catalog namespace."""

import json
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import cached_property
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillstar.functions.text import quote_identifier
from tillstar.operators.frames import union_all
from tillstar.schemas import ColumnTypes, to_ddl
from tillstar.session import run_concurrently
from tillstar.sources.files import Folder, Journal, escape_glob
from tillstar.sources.scratch import PARQUET_CODEC, new_work_folder

_VERSIONS_FOLDER = "versions"
# Bucketing metadata, stored in the table's folder. Spark readers ignore files that start with an underscore.
_BUCKET_SPEC_FILE = "_buckets.json"


class MissingTableError(LookupError):
    """Raised when a required table does not exist."""


class SchemaMismatchError(ValueError):
    """Raised when the input columns do not match those required by a table or job."""


class BucketSpec(NamedTuple):
    """Bucket count and column of a hash-bucketed table. Joins on that column can avoid shuffling the table."""

    number: int
    column: str


class Namespace:
    """A lazily created catalog namespace whose tables are stored as folders under its location.

    Replacing a table writes a new version folder and then commits it to the journal, so a failed write leaves
    the existing data intact. The journal is the source of truth: missing or stale catalog entries (e.g. without
    a shared metastore) are synced on first access. Only one job may replace tables at a time.
    """

    def __init__(
        self, spark: SparkSession, name: str, location: str | None = None
    ) -> None:
        self.spark = spark
        self.name = name
        self._location_if_new = location
        self._switching = threading.RLock()

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "Namespace":
        """Return a uniquely named namespace in the shared working directory."""
        folder = new_work_folder(spark, label)
        return cls(spark, folder.rpartition("/")[2], folder)

    def ensure_exists(self) -> None:
        """Create the namespace if it does not exist. An existing namespace keeps its location."""
        if not self.spark.catalog.databaseExists(self.name):
            statement = f"CREATE NAMESPACE IF NOT EXISTS {quote_identifier(self.name)}"
            if self._location_if_new:
                folder = Folder(self.spark, self._location_if_new).absolute()
                self.spark.sql(f"{statement} LOCATION :folder", args={"folder": folder})
            else:
                self.spark.sql(statement)

    @cached_property
    def location(self) -> str:
        """The namespace's storage location."""
        self.ensure_exists()
        return unquote(self.spark.catalog.getDatabase(self.name).locationUri)

    def qualified(self, table: str) -> str:
        """Return the quoted, namespace-qualified table name."""
        return f"{quote_identifier(self.name)}.{quote_identifier(table)}"

    def _versions(self) -> dict[str, str]:
        return self.journal(_VERSIONS_FOLDER).latest() or {}

    def has(self, table: str) -> bool:
        """Return whether the table or view exists in the namespace."""
        with self._switching:
            version = self._versions().get(table.lower())
            if version is not None:
                self._register(table, version)
        return version is not None or self.spark.catalog.tableExists(
            self.qualified(table)
        )

    def _register(
        self, table: str, version: str, schema: StructType | None = None
    ) -> None:
        """Register a version folder in the catalog. The table is external, so dropping it deletes no files."""
        catalog = self.spark.catalog
        name = self.qualified(table)
        if catalog.tableExists(name):
            if catalog.getTable(name).description == version:
                return
            self.spark.sql(f"DROP TABLE {name}")
        folder = Folder(self.spark, f"{self.location}/{_VERSIONS_FOLDER}/{version}")
        if folder.has(_BUCKET_SPEC_FILE):
            metadata = json.loads(folder.read_text(_BUCKET_SPEC_FILE))
            self.spark.sql(
                f"""CREATE TABLE {name} ({metadata["columns"]}) USING parquet
                    CLUSTERED BY ({quote_identifier(metadata["column"])}) INTO {metadata["number"]} BUCKETS
                    COMMENT :version LOCATION :folder""",
                args={"version": version, "folder": folder.path},
            )
        else:
            catalog.createTable(
                name, folder.path, "parquet", schema, description=version
            )

    def _write_buckets(self, df: DataFrame, path: str, bucket_spec: BucketSpec) -> None:
        """Write bucketed files through an external staging table, since ``bucketBy`` requires a catalog table."""
        staging_table = self.qualified(f"draft_{uuid.uuid4().hex}")
        writer = df.write.bucketBy(*bucket_spec).sortBy(bucket_spec.column)
        writer.saveAsTable(
            staging_table, "parquet", path=path, compression=PARQUET_CODEC
        )
        self.spark.sql(f"DROP TABLE {staging_table}")
        metadata = {**bucket_spec._asdict(), "columns": df.schema.toNullable().toDDL()}
        Folder(self.spark, path).write_text(_BUCKET_SPEC_FILE, json.dumps(metadata))

    def attach(self, table: str, path: str, columns: ColumnTypes | None = None) -> None:
        """Register existing Parquet data as a table, without copying it."""
        self.ensure_exists()
        schema = StructType.fromDDL(to_ddl(columns)) if columns else None
        self.spark.catalog.createTable(
            self.qualified(table),
            Folder(self.spark, path).absolute(),
            "parquet",
            schema,
        )

    def read(self, table: str) -> DataFrame:
        """Read a table as a DataFrame."""
        if not self.has(table):
            raise MissingTableError(f"namespace {self.name} has no table {table}")
        return self.spark.table(self.qualified(table))

    @contextmanager
    def replacing(self) -> Iterator[Callable[..., DataFrame]]:
        """Yield a function that stages a new table version and returns a DataFrame over the staged files.

        All staged tables are committed together when the block exits; none are committed if it raises.
        Repartition bucketed data to match its ``BucketSpec`` first, or every task writes one file per bucket.
        """
        root = f"{self.location}/{_VERSIONS_FOLDER}"
        staged = {}

        def stage_table(
            table: str, df: DataFrame, bucket_spec: BucketSpec | None = None
        ) -> DataFrame:
            version = f"{uuid.uuid4().hex}_{table.lower()}"
            schema = df.schema.toNullable()
            if bucket_spec:
                self._write_buckets(df, f"{root}/{version}", bucket_spec)
            else:
                df.write.parquet(f"{root}/{version}", compression=PARQUET_CODEC)
            staged[table.lower()] = version, schema
            return self.spark.read.schema(schema).parquet(
                escape_glob(f"{root}/{version}")
            )

        yield stage_table
        with self._switching:
            self.journal(_VERSIONS_FOLDER).append(
                self._versions() | {table: new for table, (new, _) in staged.items()}
            )
            run_concurrently(
                self.spark, lambda table: self._register(table, *staged[table]), staged
            )

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite the table's data and schema with ``df``, which may be derived from the table itself."""
        with self.replacing() as stage_table:
            stage_table(table, df)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Write independent tables concurrently and replace them in a single atomic commit."""
        with self.replacing() as stage_table:
            run_concurrently(
                self.spark, lambda table: stage_table(table, tables[table]), tables
            )

    def unused_folders(self) -> list[str]:
        """List folders from old versions and failed writes, for a retention job to delete once readers finish."""
        folder = Folder(self.spark, f"{self.location}/{_VERSIONS_FOLDER}")
        in_use = set(self._versions().values())
        return [
            f"{folder.path}/{entry.name}"
            for entry in folder.entries()
            if entry.name not in in_use
        ]

    def fingerprint(self, tables: Iterable[str]) -> int | None:
        """Hash the paths, sizes and modification times of the tables' files. Return None if a table is missing."""
        listings = []
        for table in tables:
            if not self.has(table):
                return None
            # Refresh Spark's cached file listing so later reads do not use one older than this fingerprint.
            self.spark.catalog.refreshTable(self.qualified(table))
            metadata = dict(
                row[:2]
                for row in self.spark.sql(
                    f"DESCRIBE EXTENDED {self.qualified(table)}"
                ).collect()
            )
            reader = self.spark.read.format("binaryFile").option(
                "recursiveFileLookup", True
            )
            listings.append(reader.load(escape_glob(metadata["Location"])))
        return (
            union_all(listings)
            .selectExpr("bit_xor(xxhash64(path, length, modificationTime))")
            .first()[0]
            or 0
        )

    def create(self, table: str, columns: ColumnTypes) -> None:
        """Create an empty table with the given schema if it does not exist."""
        if not self.has(table):
            self.replace(
                table, self.spark.createDataFrame([], to_ddl(columns)).limit(0)
            )

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to an existing table, matching columns by name and filling missing columns with null.

        Unknown columns and incompatible types raise an error before anything is written.
        """
        schema = self.read(table).schema
        unknown_columns = [name for name in df.columns if name not in schema.names]
        if unknown_columns:
            raise SchemaMismatchError(
                f"{self.name}.{table} has no column {', '.join(unknown_columns)}"
            )
        df.to(schema).write.insertInto(self.qualified(table))

    def point_views(self, union_view: str, tables_by_view: Mapping[str, str]) -> None:
        """Point each view in ``tables_by_view`` at its table, switching all views atomically.

        ``union_view`` is a UNION ALL of the tables, and each alias is a fixed view over one branch of it; Spark
        prunes the other branches during query planning. An existing table with an alias's name is left unchanged.
        """
        branches = []
        for view, table in tables_by_view.items():
            if not self.has(table):
                raise MissingTableError(f"namespace {self.name} has no table {table}")
            projection = ", ".join(
                f"{'struct(*)' if other == view else 'NULL'} AS {quote_identifier(other)}"
                for other in tables_by_view
            )
            branches.append(
                f"SELECT '{view}' AS part, {projection} FROM {self.qualified(table)}"
            )
        command = (
            "ALTER"
            if self.spark.catalog.tableExists(self.qualified(union_view))
            else "CREATE"
        )
        self.spark.sql(
            f"{command} VIEW {self.qualified(union_view)} AS {' UNION ALL '.join(branches)}"
        )

        def create_alias_view(view: str) -> None:
            query = f"SELECT {quote_identifier(view)}.* FROM {self.qualified(union_view)} WHERE part = '{view}'"
            self.spark.sql(
                f"CREATE VIEW IF NOT EXISTS {self.qualified(view)} AS {query}"
            )

        run_concurrently(self.spark, create_alias_view, tables_by_view)

    def journal(self, name: str) -> Journal:
        """Return the named journal of job control records, stored alongside the tables they describe."""
        return Journal(self.spark, f"{self.location}/_journals/{name}")

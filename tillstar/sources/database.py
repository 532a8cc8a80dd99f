"""Read and write relational database tables in parallel over JDBC.

Table and schema names are unquoted, so the database applies its usual case folding. Column names are quoted
to preserve their case.
"""

import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, closing, contextmanager
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillstar.functions.text import quote_identifier
from tillstar.operators.frames import union_all
from tillstar.operators.integrity import Link
from tillstar.session import is_local_mode
from tillstar.sources.catalog import MissingTableError, SchemaMismatchError

SETTINGS_PREFIX = "spark.tillstar.jdbc."
# Optional column for evenly partitioned reads. Uppercase names need no quoting in most databases.
SLICE_COLUMN = "LOAD_SLICE"
_SLICE_VALUES = 1024
_MIN_KEY_WIDTH = 255
# Per-type SQL templates that map a value to a small integer. Their sum determines the row's read partition.
_SLICE_TERMS = {
    "string": "LENGTH({})",
    "bigint": "MOD({}, 997)",
    "int": "MOD({}, 997)",
    "timestamp_ntz": "{{fn MINUTE({})}}",
}


class IncompleteWriteError(RuntimeError):
    """Raised when a table's row count does not match that of the DataFrame written to it."""


class Database:
    """A database configured with Spark JDBC options (``url``, ``user``, ``password``, etc.)."""

    def __init__(
        self, spark: SparkSession, options: Mapping[str, str], connections: int = 8
    ) -> None:
        self.spark = spark
        self.connections = int(options.get("numPartitions", connections))
        self._options = {
            "batchsize": "10000",
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **options,
        }

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database":
        """Create an instance from the session's ``spark.tillstar.jdbc.*`` settings.

        If no URL is set, local mode falls back to an in-memory database visible only to its own process.
        """
        settings = spark.conf.getAll
        options = {
            key.removeprefix(SETTINGS_PREFIX): settings[key]
            for key in settings
            if key.startswith(SETTINGS_PREFIX)
        }
        if "url" not in options:
            if not is_local_mode(spark):
                raise ValueError(
                    f"set {SETTINGS_PREFIX}url to a database that all executors can reach"
                )
            options["url"] = (
                f"jdbc:derby:memory:tillstar_{uuid.uuid4().hex};create=true"
            )
        return cls(spark, options)

    def ensure_schema(self, schema: str) -> None:
        """Create the schema if it does not exist."""
        with self._connect() as connection:
            name = _normalize_identifier_case(connection.getMetaData(), schema)
            exists = self._dialect.schemasExists(connection, self._jdbc_options(), name)
        if not exists:
            self._execute(f"CREATE SCHEMA {schema}")

    def has_table(self, table: str) -> bool:
        """Return whether the table exists."""
        with self._connect() as connection:
            return self._jdbc.JdbcUtils.tableExists(
                connection, self._jdbc_options(table)
            )

    def replace_table(self, table: str, df: DataFrame, *, sliced: bool = False) -> None:
        """Recreate a table from ``df`` once all rows are staged.

        If ``sliced`` is set, add an indexed ``SLICE_COLUMN`` so that each read partition scans only its own rows.
        """
        self.replace_tables({table: _with_slice_column(df) if sliced else df})
        if sliced:
            self._execute(
                f"CREATE INDEX {table.rpartition('.')[2]}_slices ON {table} ({self._quoted(SLICE_COLUMN)})"
            )

    def replace_tables(
        self,
        tables: Mapping[str, DataFrame],
        primary_keys: Mapping[str, Sequence[str]] | None = None,
        foreign_keys: Sequence[Link] = (),
    ) -> None:
        """Recreate tables with their primary keys and the foreign keys between them, once all rows are staged.

        The replacement runs in one transaction. On databases with transactional DDL (e.g. Derby and PostgreSQL,
        but not MySQL), a key constraint violation also leaves all existing tables intact.
        """
        primary_keys = primary_keys or {}
        pk_columns = {
            (table, column) for table, key in primary_keys.items() for column in key
        }
        key_columns = pk_columns | {(fk.table, fk.column) for fk in foreign_keys}
        string_keys = [
            (table, column)
            for table, column in key_columns
            if (column, "string") in tables[table].dtypes
        ]
        varchar_type = f"VARCHAR({_compute_key_width(tables, string_keys)})"

        def build_column_ddl(table: str, field: StructField) -> str:
            sql_type = (
                varchar_type
                if (table, field.name) in string_keys
                else self._column_type(field)
            )
            return f"{self._quoted(field.name)} {sql_type}{' NOT NULL' if (table, field.name) in pk_columns else ''}"

        # Drop child tables first: a table cannot be dropped while a foreign key references it.
        drop_order = dict.fromkeys([*(fk.table for fk in foreign_keys), *tables])
        statements = [
            f"DROP TABLE {table}" for table in drop_order if self.has_table(table)
        ]
        with ExitStack() as stack:
            for table, df in tables.items():
                statements.append(
                    f"CREATE TABLE {table} ({', '.join(build_column_ddl(table, f) for f in df.schema)})"
                )
                statements.append(stack.enter_context(self._loaded(table, df)))
            for table, key in primary_keys.items():
                statements.append(
                    f"ALTER TABLE {table} ADD PRIMARY KEY ({self._quoted(*key)})"
                )
            for table, column, target, target_column in foreign_keys:
                reference = f"REFERENCES {target} ({self._quoted(target_column)})"
                statements.append(
                    f"ALTER TABLE {table} ADD FOREIGN KEY ({self._quoted(column)}) {reference}"
                )
            self._execute(*statements)

    def append_table(self, table: str, df: DataFrame) -> None:
        """Atomically append rows to a table, matching columns by name. Unknown columns raise an error."""
        columns = self._schema(table).names
        if unknown_columns := [name for name in df.columns if name not in columns]:
            raise SchemaMismatchError(
                f"{table} has no column {', '.join(unknown_columns)}"
            )
        with self._loaded(
            table, _with_slice_column(df) if SLICE_COLUMN in columns else df
        ) as insert_sql:
            self._execute(insert_sql)

    @contextmanager
    def _loaded(self, table: str, df: DataFrame) -> Iterator[str]:
        """Load ``df`` into a staging table, dropped on exit, and yield the INSERT that copies it into ``table``.

        Tasks commit independently, so a task retried after its commit writes duplicates. Validating the staged
        row count protects ``table`` from both duplicated and missing rows.
        """
        staging_table = f"{table}_{uuid.uuid4().hex[:12]}"
        expected_count = df.count()
        columns_ddl = ", ".join(
            f"{self._quoted(field.name)} {self._column_type(field)}"
            for field in df.schema
        )
        self._execute(f"CREATE TABLE {staging_table} ({columns_ddl})")
        try:
            if num_partitions := min(
                self.connections,
                math.ceil(expected_count / int(self._options["batchsize"])),
            ):
                writer = _assign_slices_round_robin(
                    df.repartition(num_partitions)
                ).write.format("jdbc")
                writer.options(**self._options, dbtable=staging_table).mode(
                    "append"
                ).save()
            with self._connect() as connection:
                [(actual_count,)] = _records(
                    connection.createStatement().executeQuery(
                        f"SELECT COUNT(*) n FROM {staging_table}"
                    ),
                    "n",
                )
            if int(actual_count) != expected_count:
                raise IncompleteWriteError(
                    f"{actual_count} rows instead of {expected_count} arrived for {table}; write it again"
                )
            columns = self._quoted(*df.columns)
            yield f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table}"
        finally:
            self._execute(f"DROP TABLE {staging_table}")

    def scan_table(self, table: str, slice_by: str | None = None) -> DataFrame:
        """Read a table with one partition per connection. Every row is read exactly once, including rows with nulls.

        Range-partition on ``slice_by``, an integer or date column that should be indexed, or else on
        ``SLICE_COLUMN``. Without either, the database computes each row's partition from its column values.
        """
        schema = self._schema(table)
        if slice_by not in (None, SLICE_COLUMN):
            bounds_query = (
                f"SELECT MIN({slice_by}) AS low, MAX({slice_by}) AS high FROM {table}"
            )
            low, high = self._reader(query=bounds_query).load().first()
        elif SLICE_COLUMN in schema.names:
            slice_by = SLICE_COLUMN
            low = 0
            high = _SLICE_VALUES
        else:
            low = high = None
        if low is None:
            return self._scan_by_content(table, schema).drop(SLICE_COLUMN)
        reader = self._reader(
            dbtable=table,
            partitionColumn=slice_by,
            lowerBound=low,
            upperBound=high,
            numPartitions=self.connections,
        )
        return reader.load().drop(SLICE_COLUMN)

    def _scan_by_content(self, table: str, schema: StructType) -> DataFrame:
        terms = [
            f"COALESCE({template.format(self._quoted(field.name))}, 0)"
            for field in schema
            if (template := _SLICE_TERMS.get(field.dataType.simpleString()))
        ]
        predicates = [
            f"MOD(ABS({' + '.join(terms) or 0}), {self.connections}) = {n}"
            for n in range(self.connections)
        ]
        return self._reader().jdbc(self._options["url"], table, predicates=predicates)

    def declared_keys(self, table: str) -> tuple[list[str], list[Link]]:
        """Return the primary key columns and foreign keys from JDBC metadata, lowercasing referenced table names."""
        with self._connect() as connection:
            metadata = connection.getMetaData()
            schema, _, name = _normalize_identifier_case(metadata, table).rpartition(
                "."
            )
            if metadata.supportsSchemasInTableDefinitions():
                identifier = (
                    connection.getCatalog(),
                    schema or connection.getSchema(),
                    name,
                )
            else:
                identifier = schema or connection.getCatalog(), None, name
            pk_rows = _records(metadata.getPrimaryKeys(*identifier), "COLUMN_NAME")
            fk_rows = _records(
                metadata.getImportedKeys(*identifier),
                "FKCOLUMN_NAME",
                "PKTABLE_NAME",
                "PKCOLUMN_NAME",
            )
        foreign_keys = [
            Link(table, column, target.lower(), target_column)
            for column, target, target_column in fk_rows
        ]
        return [column for (column,) in pk_rows], foreign_keys

    def _schema(self, table: str) -> StructType:
        if not self.has_table(table):
            raise MissingTableError(f"the database has no table {table}")
        return self._reader(dbtable=table).load().schema

    def _reader(self, **options: object) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(**{**self._options, **options})

    @cached_property
    def _jdbc(self) -> Any:
        return self.spark._jvm.org.apache.spark.sql.execution.datasources.jdbc

    @cached_property
    def _dialect(self) -> Any:
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self._options["url"]
        )

    def _quoted(self, *columns: str) -> str:
        return ", ".join(map(self._dialect.quoteIdentifier, columns))

    def _column_type(self, field: StructField) -> str:
        data_type = self.spark._jsparkSession.parseDataType(field.dataType.json())
        return self._jdbc.JdbcUtils.getJdbcType(
            data_type, self._dialect
        ).databaseTypeDefinition()

    def _jdbc_options(self, table: str = "unused") -> Any:
        settings = self.spark._jvm.PythonUtils.toScalaMap(
            {**self._options, "dbtable": table}
        )
        return self._jdbc.JdbcOptionsInWrite(settings)

    def _connect(self) -> closing:
        return closing(
            self._dialect.createConnectionFactory(self._jdbc_options()).apply(-1)
        )

    def _execute(self, *statements: str) -> None:
        """Run statements in one transaction."""
        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
            except BaseException:
                connection.rollback()
                raise
            connection.commit()


def _with_slice_column(df: DataFrame) -> DataFrame:
    return df.withColumn(SLICE_COLUMN, F.lit(0))


def _assign_slices_round_robin(df: DataFrame) -> DataFrame:
    """Assign ``SLICE_COLUMN`` round-robin, if present, so that even duplicate rows are spread across slices."""
    slice_id = F.expr(f"int(monotonically_increasing_id() % {_SLICE_VALUES})")
    return df.withColumn(SLICE_COLUMN, slice_id) if SLICE_COLUMN in df.columns else df


def _compute_key_width(
    tables: Mapping[str, DataFrame], string_keys: Sequence[tuple[str, str]]
) -> int:
    """Return a VARCHAR length that fits every string key. Databases need a declared length to index text."""
    if not string_keys:
        return _MIN_KEY_WIDTH
    widths = union_all(
        tables[table].selectExpr(f"octet_length({quote_identifier(key)}) AS width")
        for table, key in string_keys
    )
    return widths.selectExpr(f"greatest(max(width), {_MIN_KEY_WIDTH})").first()[0]


def _normalize_identifier_case(metadata: Any, name: str) -> str:
    """Convert an unquoted identifier to the case the database stores it in."""
    if metadata.storesUpperCaseIdentifiers():
        return name.upper()
    return name.lower() if metadata.storesLowerCaseIdentifiers() else name


def _records(result_set: Any, *columns: str) -> list[tuple[str, ...]]:
    """Fetch the given columns of a small JDBC result set as strings."""
    with closing(result_set):
        return [
            tuple(result_set.getString(column) for column in columns)
            for _ in iter(result_set.next, False)
        ]

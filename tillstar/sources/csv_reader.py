"""Read the CSV files in a folder as numbered records of string fields."""

import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.text import quote_identifier
from tillstar.operators.frames import create_literal_df
from tillstar.sources.catalog import SchemaMismatchError
from tillstar.sources.csv_records import (
    CELL_PATTERN,
    RECORD_COLUMNS,
    assemble_records,
    path_component,
    with_input_split,
)
from tillstar.sources.files import Folder, escape_glob

# Field values that are treated as null.
MISSING_VALUE_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def null_if_missing(cell_sql: str) -> str:
    """Return a SQL expression that replaces missing-value tokens in ``cell_sql`` with null."""
    tokens = ", ".join(f"'{token}'" for token in MISSING_VALUE_TOKENS)
    return f"if({cell_sql} IN ({tokens}), NULL, {cell_sql})"


def text_columns(names: Sequence[str], raw_columns: Collection[str] = ()) -> list[str]:
    """Return SQL to expand ``cells`` into named columns. Missing values become null, except in ``raw_columns``."""
    exprs = {name: f"get(cells, {index})" for index, name in enumerate(names)}
    return [
        f"{expr if name in raw_columns else null_if_missing(expr)} AS {quote_identifier(name)}"
        for name, expr in exprs.items()
    ]


def split_cells(record_sql: str) -> Column:
    """Split a record into fields, stripping enclosing quotes and unescaping doubled quotes."""
    unquote_sql = """if(cell LIKE '"%"', replace(substr(cell, 2, length(cell) - 2), '""', '"'), cell)"""
    return F.expr(f"""if(contains({record_sql}, '"'),
               transform(regexp_extract_all({record_sql} || ',', r'({CELL_PATTERN}),'), cell -> {unquote_sql}),
               split({record_sql}, ','))""")


def parse_records(records: DataFrame, column_count: Column) -> DataFrame:
    """Drop headers and add ``cells`` and ``rejected``. Records with too many fields also get a rejection ``reason``."""
    return (
        records.filter("record_no > 0 OR reason IS NOT NULL")
        .withColumns({"cells": split_cells("record"), "width": column_count})
        .withColumn(
            "reason",
            F.expr("coalesce(reason, if(size(cells) > width, 'too_many_cells', NULL))"),
        )
        .selectExpr("*", "reason IS NOT NULL AS rejected")
    )


def list_csv_files(spark: SparkSession, folder: str) -> list[str]:
    """List the names of the ``.csv`` files in a folder (case-sensitive, non-recursive)."""
    landing = Folder(spark, folder)
    if not landing.exists():
        raise FileNotFoundError(f"there is no folder {folder}")
    return [
        entry.name
        for entry in landing.entries()
        if entry.name.endswith(".csv") and not entry.is_folder
    ]


def read_records(
    spark: SparkSession, folder: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Read records from the named CSV files, defaulting to all of ``list_csv_files``. See ``assemble_records``.

    A completed export (a folder of part files, each with a header) is read as one file if listed in ``names``.
    """
    landing = Folder(spark, folder)
    files = list_csv_files(spark, folder)
    names = files if names is None else names
    exports = sorted(set(names) - set(files))
    if missing := [name for name in exports if not landing.has(f"{name}/_SUCCESS")]:
        raise FileNotFoundError(f"{folder} has no {', '.join(missing)}")
    if not names:
        return create_literal_df(spark, [], RECORD_COLUMNS)

    # Spark skips files that start with a dot or an underscore, so mount them in ViewFs under hex-encoded aliases.
    mount_table = f"landing{uuid.uuid4().hex}"
    aliases = {name: name.encode().hex() for name in names if name[0] in "._"}
    mounts = {
        f"fs.viewfs.mounttable.{mount_table}.link./{alias}": landing.uri_of(name)
        for name, alias in aliases.items()
    }
    paths = [
        (
            f"viewfs://{mount_table}/{aliases[n]}"
            if n in aliases
            else escape_glob(f"{folder}/{n}")
        )
        for n in names
    ]
    file_name = (
        F.when(
            F.col("path").startswith(f"viewfs://{mount_table}/"),
            F.expr("string(unhex(split_part(path, '/', 4)))"),
        )
        .when(path_component(levels_up=1).isin(exports), path_component(levels_up=1))
        .otherwise(path_component())
    )
    return assemble_records(
        with_input_split(spark.read.options(**mounts).text(paths, lineSep="\n")),
        file_name,
    )


@dataclass(frozen=True)
class CsvFiles:
    """Parsed CSV files from a folder: the column names per file and the combined output of ``parse_records``."""

    headers: dict[str, list[str]]
    records: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, names: Sequence[str] | None = None
    ) -> "CsvFiles":
        """Read and parse the files selected by ``read_records``. Empty files with no header are skipped."""
        records = read_records(spark, folder, names)
        headers: dict[str, list[str]] = {}
        header_rows = records.filter("record_no = 0 AND reason IS NULL").select(
            "file_name", split_cells("record")
        )
        for name, columns in sorted(header_rows.distinct().collect()):
            if headers.setdefault(name, columns) != columns:
                raise SchemaMismatchError(f"the parts of {name} have different headers")
        column_counts = F.map_from_arrays(
            F.lit(list(headers)), F.lit([len(columns) for columns in headers.values()])
        )
        return cls(
            headers,
            parse_records(
                records, column_counts[F.col("file_name")] if headers else F.lit(0)
            ),
        )

    def as_text(self) -> DataFrame:
        """Return one row per record, with missing values as null and short records padded to the header length."""
        padded_sql = "concat(cells, array_repeat(NULL, width - size(cells)))"
        cells_sql = f"if(rejected, NULL, transform({padded_sql}, cell -> {null_if_missing('cell')})) AS cells"
        return self.records.filter("line_order IS NULL").selectExpr(
            "file_name", "record_no", cells_sql, "rejected"
        )

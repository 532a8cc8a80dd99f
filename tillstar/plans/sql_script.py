"""Run a SQL script against the published star schema and save each result as a table."""

import re
from importlib import resources
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.plans.star_build import Release
from tillstar.sources.catalog import Namespace

_COMMENT_PATTERN = r"--[^\n]*|/\*.*?\*/"
_QUOTED_PATTERN = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`"""
_STATEMENT_PATTERN = re.compile(
    rf"(?:{_COMMENT_PATTERN}|{_QUOTED_PATTERN}|[^;])+", re.DOTALL
)
_NAME_COMMENT_PATTERN = re.compile(r"^\s*--\s*name:\s*(\w+)", re.MULTILINE)
_TIME_KEY_PART_PATTERN = re.compile(
    r"\b(hour|minute|second)\(\s*([\w.]*TimeKey)\s*\)", re.IGNORECASE
)


class Statement(NamedTuple):
    """A SQL statement and the table name for its result."""

    name: str
    text: str


def load_standard_script() -> str:
    """Load the SQL script for the twelve standard reports."""
    return (
        resources.files("tillstar.reports")
        .joinpath("standard_reports.sql")
        .read_text(encoding="utf-8")
    )


def split_script(script: str) -> list[Statement]:
    """Split a script on semicolons. A ``-- name: x`` comment names a statement; unnamed statements are numbered."""
    sql_texts = [
        text.strip()
        for text in _STATEMENT_PATTERN.findall(script)
        if re.sub(_COMMENT_PATTERN, "", text, flags=re.DOTALL).strip()
    ]
    statements = []
    for number, text in enumerate(sql_texts, start=1):
        name_match = _NAME_COMMENT_PATTERN.search(text)
        statements.append(
            Statement(
                name_match[1].lower() if name_match else f"statement_{number}", text
            )
        )
    if len({statement.name for statement in statements}) < len(statements):
        raise ValueError("two statements of the script have the same name")
    return statements


def run_script(
    script: str, star: Namespace, target: Namespace, *, mysql: bool = False
) -> dict[str, DataFrame]:
    """Run statements in order, overwrite a table in ``target`` for each result with columns, and return those tables.

    Logical table names are pinned to one release for the whole script, even if another is published meanwhile.
    ``mysql`` emulates two behaviours that MySQL scripts rely on: string attribute comparisons are
    case- and accent-insensitive, and HOUR, MINUTE and SECOND accept a time key.
    """
    spark = star.spark
    statements = split_script(script)
    tables = Release.published(star).tables()
    result_tables = {}
    try:
        for name, df in tables.items():
            (_with_insensitive_collation(df) if mysql else df).createOrReplaceTempView(
                name
            )
        for name, text in statements:
            result_df = spark.sql(_rewrite_time_key_calls(text) if mysql else text)
            if result_df.columns:
                target.replace(name, result_df)
                result_tables[name] = target.read(name)
    finally:
        for name in tables:
            spark.catalog.dropTempView(name)
    return result_tables


def _with_insensitive_collation(df: DataFrame) -> DataFrame:
    attributes = [
        name
        for name, data_type in df.dtypes
        if data_type == "string" and not name.endswith("ID")
    ]
    return df.withColumns(
        {name: F.collate(name, "UNICODE_CI_AI") for name in attributes}
    )


def _rewrite_time_key_calls(statement: str) -> str:
    return _TIME_KEY_PART_PATTERN.sub(
        r"\1(to_timestamp_ntz(lpad(string(\2), 6, '0'), 'HHmmss'))", statement
    )

"""Helpers for building and combining DataFrames."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class LazyTables(Mapping[str, DataFrame]):
    """A mapping that builds each DataFrame on first access, so one can be planned while others are being written."""

    def __init__(self, factories: Mapping[str, Callable[[], DataFrame]]) -> None:
        self._planners = {name: cache(factory) for name, factory in factories.items()}

    def __getitem__(self, name: str) -> DataFrame:
        return self._planners[name]()

    def __iter__(self) -> Iterator[str]:
        return iter(self._planners)

    def __len__(self) -> int:
        return len(self._planners)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as a job's check results.

    The relation has a known size and can be read without a Python worker.
    """
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )

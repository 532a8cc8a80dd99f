"""Tests for relational storage of the data layers and star schema, using an embedded Derby database."""

import uuid

import pytest

from tests.support import collect_sorted_rows
from tillstar.sources.database import Database


@pytest.fixture
def url():
    return f"jdbc:derby:memory:test_{uuid.uuid4().hex};create=true"


@pytest.fixture
def database(spark, url):
    return Database(spark, {"url": url}, connections=3)


def get_partition_sizes(df):
    return [
        size
        for _, size in collect_sorted_rows(
            df.selectExpr("spark_partition_id() AS slice").groupBy("slice").count()
        )
    ]


def test_scan_without_slice_column_reads_each_row_once_in_balanced_partitions(
    spark, database
):
    source_df = spark.range(-150, 150).selectExpr(
        "nullif(id, 0) AS n", "if(id % 7 = 0, NULL, 'x ') AS label"
    )
    database.replace_table("t", source_df)
    scanned_df = database.scan_table("t")
    assert collect_sorted_rows(scanned_df) == collect_sorted_rows(source_df)
    sizes = get_partition_sizes(scanned_df)
    assert len(sizes) == 3 and min(sizes) > 70


def test_slice_column_distributes_duplicate_rows_across_partitions(spark, database):
    database.replace_table(
        "t", spark.range(1024).selectExpr("'same' AS label"), sliced=True
    )
    sizes = get_partition_sizes(database.scan_table("t"))
    assert len(sizes) == 3 and min(sizes) > 300 and sum(sizes) == 1024

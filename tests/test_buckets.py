"""Tests for the bucketing by order and lookup joins used to build the star schema without shuffling its tables."""

import pytest

from tests.support import collect_sorted_rows
from tests.traffic import traffic
from tillstar.operators.joins import lookup_join
from tillstar.operators.star import build_fact_from_extracts
from tillstar.plans.star_build import draft_star
from tillstar.sources.catalog import BucketSpec, Namespace


@pytest.mark.parametrize("size", [0, 50])
def test_reopened_table_preserves_bucketing_on_append(spark, tmp_path, size):
    df = spark.range(size).selectExpr("nullif(id % 7, 0) AS key", "id")
    location = str(tmp_path / "it's here")
    with Namespace(spark, f"bucketed_{size}", location).replacing() as write:
        write("t", df.repartition(3, "key"), BucketSpec(3, "key"))
    assert [
        table.name
        for table in spark.catalog.listTables(f"bucketed_{size}")
        if not table.isTemporary
    ] == ["t"]
    reopened = Namespace(spark, f"bucketed_{size}_again", location)
    reopened.append("t", df)
    with traffic(spark) as metrics:
        counts = collect_sorted_rows(reopened.read("t").groupBy("key").count())
    assert counts == collect_sorted_rows(df.union(df).groupBy("key").count())
    assert metrics["shuffled"] == 0


@pytest.mark.parametrize("home", ["id % 4", "nullif(id % 4, 0)"])
def test_lookup_join_matches_left_join_with_null_and_duplicate_keys(spark, home):
    left_df = spark.range(90).selectExpr(
        f"{home} AS home", "string(nullif(id % 7, 0)) AS key", "id % 2 AS payload"
    )
    lookup_df = spark.range(8).selectExpr(
        "string(nullif(id % 5, 0)) AS key", "nullif(id, 2) AS value"
    )
    assert collect_sorted_rows(
        lookup_join(left_df, lookup_df, "key", "home")
    ) == collect_sorted_rows(left_df.join(lookup_df, "key", "left"))

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from tests.support import collect_sorted_rows
from tillstar.operators.frames import create_literal_df
from tillstar.session import session_settings
from tillstar.sources.catalog import MissingTableError, Namespace, SchemaMismatchError
from tillstar.sources.database import Database
from tillstar.sources.files import Journal
from tillstar.sources.keyed import KeyedTable
from tillstar.sources.scratch import materialize, scratch_scope


def pairs(spark, *rows):
    return create_literal_df(spark, rows, "key string, value bigint")


def test_append_matches_columns_by_name_and_rejects_unknown_columns(spark, namespace):
    namespace.create("t", {"key": "string", "value": "bigint"})
    namespace.append("t", pairs(spark, ("a", 1)).select("value", "key"))
    namespace.append("t", pairs(spark, ("b", 2)).select("key"))
    namespace.create("t", {"key": "string", "value": "bigint"})
    with pytest.raises(SchemaMismatchError, match="extra"):
        namespace.append("t", pairs(spark, ("c", 3)).selectExpr("*", "0 AS extra"))
    assert collect_sorted_rows(namespace.read("t")) == [("a", 1), ("b", None)]


def test_new_catalog_discovers_table_from_existing_files(spark, tmp_path):
    location = str(tmp_path / "it's here")
    Namespace(spark, "first_catalog", location).replace("t", pairs(spark, ("a", 1)))
    reopened = Namespace(spark, "second_catalog", location)
    assert collect_sorted_rows(reopened.read("t")) == [("a", 1)]
    assert list((tmp_path / "it's here").rglob("*.parquet"))
    with pytest.raises(MissingTableError):
        reopened.read("absent")


def test_failed_replace_all_leaves_all_tables_unchanged(spark, namespace):
    namespace.replace_all(
        {"a": pairs(spark, ("old", 1)), "b": pairs(spark, ("old", 2))}
    )
    failing_df = spark.range(0, 4, 1, 4).selectExpr(
        "if(id = 3, raise_error('stop'), id) AS value"
    )
    with pytest.raises(PySparkException):
        namespace.replace_all({"a": pairs(spark, ("new", 3)), "b": failing_df})
    assert collect_sorted_rows(namespace.read("a").union(namespace.read("b"))) == [
        ("old", 1),
        ("old", 2),
    ]

    other_catalog = Namespace(spark, f"{namespace.name}_again", namespace.location)
    other_catalog.replace("a", other_catalog.read("a").selectExpr("value + 1 AS next"))
    assert collect_sorted_rows(namespace.read("a"), "next") == [(2,)]
    assert sum(folder.endswith("_a") for folder in namespace.unused_folders()) == 2


def test_merging_small_deltas_does_not_rewrite_large_delta(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_changes=2)
    table.upsert(spark.range(20_000).selectExpr("string(id) AS key", "id AS value"))
    initial_files = set(table.read().inputFiles())
    for i in range(3):
        table.upsert(pairs(spark, ("7", -i)), delete=pairs(spark, (str(i), 0)))
    assert initial_files <= set(table.read().inputFiles())
    assert collect_sorted_rows(table.read().filter("value < 4")) == [
        ("3", 3),
        ("7", -2),
    ]


def test_upserts_and_deletes_by_key_survive_delta_merging_and_compaction(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_changes=2)
    table.replace(
        pairs(spark, ("a", 1), ("a", 1), ("b", 2), ("c", 3), ("e", 0), ("e", 0))
    )
    first_version = table.read()
    table.upsert(
        pairs(spark, ("a", 5), ("d", 6)), delete=pairs(spark, ("b", 0), ("c", 0))
    )
    table.upsert(
        pairs(spark, ("c", 7), ("c", 8)), delete=pairs(spark, ("c", 0), ("d", 0))
    )
    table.upsert(pairs(spark, ("a", 9)))
    expected = [("a", 9), ("c", 7), ("c", 8), ("e", 0), ("e", 0)]
    assert collect_sorted_rows(table.read()) == expected
    table.compact()
    assert collect_sorted_rows(table.read()) == expected
    assert first_version.count() == 6
    assert len(table.unused_folders()) == 5


def test_failed_upsert_preserves_previous_version(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(pairs(spark, ("0", 1)), batch_id=0)
    failing_df = spark.range(0, 4, 1, 4).selectExpr(
        "string(id) AS key", "if(id = 3, raise_error('stop'), id) AS value"
    )
    with pytest.raises(PySparkException):
        table.upsert(failing_df, batch_id=1)
    assert collect_sorted_rows(table.read()) == [("0", 1)]
    assert table.has_applied(0)
    assert not table.has_applied(1)
    with pytest.raises(ValueError, match="needs batch 1"):
        table.has_applied(2)


def test_journal_returns_latest_record(spark, tmp_path):
    assert Journal(spark, str(tmp_path / "j")).latest() is None
    for number in range(20):
        Journal(spark, str(tmp_path / "j")).append({"number": number})
        assert Journal(spark, str(tmp_path / "j")).latest() == {"number": number}


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope() as retain:
        retained_df = retain(spark.range(2))
        scratch_file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert scratch_file.exists()
    assert not scratch_file.parent.exists()
    assert (outer_df.count(), retained_df.count()) == (3, 2)


def test_jdbc_round_trip_preserves_values_regardless_of_partitioning(spark):
    rows = [
        ("a", 1, 0.1 + 0.2),
        ("a", 1, 0.1 + 0.2),
        ("", 0, 0.0),
        (None, None, None),
        ("Ñ港 ", 2**40, 1e-300),
        ("x" * 999, -5, 2.5),
    ]
    df = create_literal_df(spark, rows, "label string, amount bigint, ratio double")
    settings = {
        "spark.tillstar.jdbc.url": "jdbc:derby:memory:sliced;create=true",
        "spark.tillstar.jdbc.numPartitions": "3",
    }
    with session_settings(spark, settings):
        database = Database.from_settings(spark)
    database.replace_table("t", spark.range(5))
    database.replace_table("t", df.limit(2), sliced=True)
    database.append_table("t", df.offset(2).select(df.columns[::-1]))
    with pytest.raises(SchemaMismatchError, match="extra"):
        database.append_table("t", df.selectExpr("*", "0 AS extra"))
    for result_df in (
        database.scan_table("t"),
        database.scan_table("t", slice_by='"amount"'),
    ):
        assert result_df.rdd.getNumPartitions() == 3
        assert collect_sorted_rows(result_df) == collect_sorted_rows(df)

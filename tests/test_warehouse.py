import shutil
from datetime import date

import pytest

from tests.support import (
    assert_same_rows,
    get_data_dir,
    collect_sorted_rows,
    create_shop,
)
from tillstar import cli
from tillstar.functions.dates import Calendar
from tillstar.operators.star import FACT_TABLE, STAR_TABLES, build_star_from_extracts
from tillstar.plans import refresh
from tillstar.plans.refresh import Warehouse, refresh_warehouse
from tillstar.plans.sql_script import run_script, split_script, load_standard_script
from tillstar.plans.star_build import VIOLATIONS_TABLE, Release, publish_if_sound
from tillstar.reports import panels
from tillstar.reports.facts import StarFacts
from tillstar.schemas import STAGING_SCHEMAS
from tillstar.sources.catalog import MissingTableError, Namespace
from tillstar.sources.database import Database
from tillstar.sources.shop import Shop

# One synthetic record per extract. The IDs deliberately look like numbers and null markers.
RECORDS = {
    "order_dataset": "007,NA,delivered,2020-02-03 10:00:00,,,2020-02-09,2020-02-07",
    "order_item_dataset": "007,1,p,s,,10,2.5",
    "payment_dataset": "007,1,credit_card,1,12.5",
    "feedback_dataset": "f,007,4,,",
    "user_dataset": "NA,0042,ELM,VEL",
    "seller_dataset": "s,1,OAK,MOR",
    "products_dataset": "p,pet_treats,1,2,3,4,5,6,7",
}


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name, record in RECORDS.items():
        header = ",".join(
            column for column in STAGING_SCHEMAS[name] if column != "row_id"
        )
        (landing_dir / f"{name}.csv").write_text(f"{header}\n{record}\n")
    return landing_dir


def append_record(landing, name, record):
    with (landing / f"{name}.csv").open("a") as file:
        file.write(f"{record}\n")


def crash_before_publishing(monkeypatch, landing, warehouse):
    def simulate_crash(_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "publish_if_sound", simulate_crash)
        refresh_warehouse(str(landing), warehouse)


def test_key_violation_or_missing_file_preserves_published_release(spark, landing):
    warehouse = Warehouse.fresh(spark)
    calendar = Calendar(date(2020, 1, 1), date(2020, 12, 31))
    initial_audit = refresh_warehouse(str(landing), warehouse, calendar).audit
    assert initial_audit.passed

    append_record(landing, "order_item_dataset", "007,2,unlisted,unlisted too,,1,1")
    assert refresh_warehouse(str(landing), warehouse, calendar).audit.bad_rows == {
        **initial_audit.bad_rows,
        FACT_TABLE: 1,
    }
    assert collect_sorted_rows(warehouse.star.read(VIOLATIONS_TABLE)) == [
        (FACT_TABLE, "ProductID", "unlisted", 1),
        (FACT_TABLE, "SellerID", "unlisted too", 1),
    ]

    (landing / "user_dataset.csv").unlink()
    with pytest.raises(FileNotFoundError, match="user_dataset.csv"):
        refresh_warehouse(str(landing), warehouse, calendar)
    assert Release.published(warehouse.star) == initial_audit.release
    published_rows = collect_sorted_rows(
        warehouse.star.read(FACT_TABLE),
        "OrderID",
        "UserID",
        "FeedbackID",
        "OrderDateKey",
        "DeliveryDelayDays",
    )
    assert published_rows == [("007", "NA", "0_f", 20200203, 2)]


def test_restart_reuses_completed_layers_from_files_alone(spark, landing, monkeypatch):
    original = Warehouse.fresh(spark)
    crash_before_publishing(monkeypatch, landing, original)
    assert not original.star.has(FACT_TABLE)
    with pytest.raises(MissingTableError):
        Release.published(original.star)
    cleaned_files = original.cleaned.read("orders_d").inputFiles()

    reopened = Warehouse(
        *(
            Namespace(spark, f"{ns.name}_again", ns.location)
            for ns in (original.staging, original.cleaned, original.star)
        )
    )
    assert refresh_warehouse(str(landing), reopened).built_in_run == {
        "staging": 1,
        "cleaned": 1,
        "star": 2,
    }
    assert reopened.cleaned.read("orders_d").inputFiles() == cleaned_files
    assert reopened.star.read(FACT_TABLE).count() == 1


def test_restart_rebuilds_layers_with_changed_input(
    spark, landing, monkeypatch, namespace
):
    warehouse = Warehouse(namespace, namespace, namespace)
    crash_before_publishing(monkeypatch, landing, warehouse)
    append_record(landing, "payment_dataset", "007,2,voucher,1,5")
    assert refresh_warehouse(str(landing), warehouse).built_in_run == {
        "staging": 2,
        "cleaned": 2,
        "star": 2,
    }
    assert collect_sorted_rows(namespace.read(FACT_TABLE), "PaymentValue") == [(17.5,)]


def test_staging_file_modified_in_place_forces_rebuild(spark, tmp_path):
    warehouse = Warehouse.fresh(spark)
    for table, columns in STAGING_SCHEMAS.items():
        path = shutil.copyfile(
            f"{get_data_dir('sf0.001')}/{table}.parquet", f"{tmp_path}/{table}.parquet"
        )
        warehouse.staging.attach(table, path, columns)
    refresh.RefreshRun(warehouse).clean()
    sellers_path = shutil.copyfile(
        f"{get_data_dir('sf0.01')}/seller_dataset.parquet",
        f"{tmp_path}/seller_dataset.parquet",
    )
    refresh.RefreshRun(warehouse).clean()
    assert (
        warehouse.cleaned.read("sellers_d").count()
        == spark.read.parquet(sellers_path).count()
    )


def test_publish_is_atomic_across_tables(spark, namespace, monkeypatch):
    def get_visible_versions():
        return {
            version
            for table in STAR_TABLES
            for (version,) in spark.table(namespace.qualified(table)).collect()
        }

    old, new = (
        Release.write(
            dict.fromkeys(STAR_TABLES, spark.range(n, n + 1, 1, 1)), namespace
        )
        for n in (1, 2)
    )
    old.publish()
    original_sql, snapshots = spark.sql, []

    def sql_spy(statement):
        snapshots.append(get_visible_versions())
        return original_sql(statement)

    monkeypatch.setattr(spark, "sql", sql_spy)
    new.publish()
    assert (
        snapshots[0] == {1}
        and get_visible_versions() == {2}
        and all(len(versions) == 1 for versions in snapshots)
    )
    plan = (
        namespace.read(FACT_TABLE)
        .filter("id = 2")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("FileScan") == 1 and "EqualTo(id,2)" in plan


def test_orphaned_date_and_time_keys_block_publishing(spark, namespace):
    order = {
        "order_id": "o",
        "order_date": "2018-03-04 10:30",
        "pickup_date": "2018-03-05",
    }
    star = build_star_from_extracts(create_shop(spark, order_dataset=[order, order]))
    incomplete_dims = {
        "date_d": star["date_d"].filter("DateKey != 20180305"),
        "times_d": star["times_d"].filter("Hour != 10"),
    }
    assert (
        publish_if_sound(
            Release.write({**star, **incomplete_dims}, namespace)
        ).bad_rows[FACT_TABLE]
        == 2
    )
    violations = collect_sorted_rows(
        namespace.read(VIOLATIONS_TABLE).drop("table_name")
    )
    assert violations == [
        ("OrderTimeKey", "103000", 2),
        ("PickupDateKey", "20180305", 2),
    ]


def test_duplicate_dimension_key_blocks_publishing(spark, namespace):
    shop = create_shop(
        spark,
        seller_dataset=[
            {"seller_id": seller_id} for seller_id in ["s", "s", "S", None]
        ],
    )
    audit = publish_if_sound(Release.write(build_star_from_extracts(shop), namespace))
    assert collect_sorted_rows(audit.describe().filter("bad_rows > 0")) == [
        ("dim_sellers", 4, 3, False)
    ]
    assert not namespace.has("dim_sellers")


def test_split_script_ignores_semicolons_in_quotes_and_comments():
    script = "-- it's; a title\n-- name: First\nSELECT ';', 'it\\'s;' /* ; */;;\nSELECT `a;b` FROM t;\n-- end"
    statements = split_script(script)
    assert [(name, text.splitlines()[-1]) for name, text in statements] == [
        ("first", "SELECT ';', 'it\\'s;' /* ; */"),
        ("statement_2", "SELECT `a;b` FROM t"),
    ]
    with pytest.raises(ValueError, match="same name"):
        split_script("-- name: a\nSELECT 1;\n-- name: a\nSELECT 2")


def test_sql_reports_match_dataframe_reports(spark, namespace):
    release = Release.write(
        build_star_from_extracts(Shop.from_folder(spark, get_data_dir("sf0.001"))),
        namespace,
    )
    release.publish()
    results = run_script(
        load_standard_script(), namespace, Namespace.fresh(spark, "reports")
    )
    facts = StarFacts(release.tables())
    assert len(results) == 12
    for name, sql_df in results.items():
        build_report = getattr(panels, name, panels.key_figures)
        assert_same_rows(
            sql_df.collect(), build_report(facts).select(sql_df.columns).collect()
        )
    assert not spark.catalog.tableExists(FACT_TABLE)


def test_mysql_mode_preserves_mysql_semantics(spark, namespace):
    shop = create_shop(
        spark,
        order_dataset=[{"order_id": "o", "order_date": "2018-03-11 02:05:59"}],
        payment_dataset=[{"order_id": "o", "payment_type": "debit_card"}],
    )
    Release.write(build_star_from_extracts(shop), namespace).publish()
    script = f"""
        SELECT HOUR(f.OrderTimeKey) AS h, MINUTE(OrderTimeKey) AS m,
               CONCAT(LPAD(c.Month, 2, '0'), '/', c.Year) AS period
        FROM {FACT_TABLE} f JOIN dim_payments p ON p.PaymentID = f.PaymentID JOIN date_d c ON c.DateKey = f.OrderDateKey
        WHERE p.PaymentType = 'débit CARD'
        GROUP BY HOUR(f.OrderTimeKey), m, c.Month, c.Year"""
    assert collect_sorted_rows(
        run_script(script, namespace, namespace, mysql=True)["statement_1"]
    ) == [(2, 5, "03/2018")]


def test_star_schema_round_trips_through_jdbc(spark, namespace):
    release = Release.write(
        build_star_from_extracts(Shop.from_folder(spark, get_data_dir("sf0.001"))),
        namespace,
    )
    release.publish()
    url = "jdbc:derby:memory:copies;create=true"
    staging = Namespace(spark, "copied")
    for _ in range(2):
        assert cli.main(["to-database", url, "--star", namespace.name]) == 0
    partition_columns = {
        FACT_TABLE: '"OrderDateKey"',
        "dim_feedbacks": '"FeedbackScore"',
        "date_d": '"Date"',
    }
    assert (
        cli.main(
            [
                "from-database",
                url,
                *map("=".join, partition_columns.items()),
                "--staging",
                staging.name,
            ]
        )
        == 0
    )
    for name in partition_columns:
        source_df = release.tables()[name]
        copied_df = staging.read(name).drop("_record_no")
        assert (copied_df.dtypes, collect_sorted_rows(copied_df)) == (
            source_df.dtypes,
            collect_sorted_rows(source_df),
        )

    database = Database(spark, {"url": url}, connections=1)
    with pytest.raises(Exception, match="duplicate key"):
        database.append_table("date_d", release.tables()["date_d"].limit(1))
    with pytest.raises(Exception, match="foreign key"):
        database.append_table(
            FACT_TABLE, spark.range(1).selectExpr("id AS OrderDateKey")
        )
    for flags in ([], ["--append"]):
        assert (
            cli.main(
                [
                    "tables-to-database",
                    url.replace("copies", "layers"),
                    staging.name,
                    "date_d",
                    *flags,
                ]
            )
            == 0
        )
    appended_df = Database(spark, {"url": url.replace("copies", "layers")}).scan_table(
        "date_d", '"DateKey"'
    )
    assert appended_df.count() == 2 * staging.read("date_d").count()


def test_cli_reports_missing_input_directory(spark, tmp_path, caplog):
    assert cli.main(["load", str(tmp_path / "nowhere")]) == cli.EXIT_BAD_INPUT
    assert "there is no folder" in caplog.text


def test_cli_runs_end_to_end_from_inferred_csv_tables_to_stored_report(
    spark, landing, tmp_path, capsys
):
    script = tmp_path / "report.sql"
    script.write_text(
        f"CREATE OR REPLACE TEMP VIEW late AS SELECT * FROM {FACT_TABLE};\n-- name: delays\nSELECT * FROM late"
    )
    root_args = ["--root", str(tmp_path / "warehouse")]
    assert cli.main([*root_args, "load", str(landing)]) == 0
    assert cli.main([*root_args, "clean", "--last-day", "2020-12-31"]) == 0
    assert cli.main([*root_args, "star"]) == 0
    assert cli.main([*root_args, "sql", "--script", str(script)]) == 0
    assert collect_sorted_rows(
        spark.table("reports.delays"), "UserState", "DeliveryDelayDays", "PickupDateKey"
    ) == [("Vel", 2, None)]
    assert "dim_feedbacks" in capsys.readouterr().out

"""Streaming tests. Each job stops after every input batch and replays its last batch to simulate crash recovery."""

from pathlib import Path

import pytest

from tests.support import at, collect_sorted_rows, create_shop, table
from tillstar.sources.keyed import KeyedTable
from tillstar.sources.shop import Shop
from tillstar.streaming import deliveries, order_feed, payments
from tillstar.streaming.backfill import Inbox
from tillstar.streaming.ingest import (
    read_quarantined_records,
    create_staging_ingest_job,
)


class StreamSources:
    """File-based streaming sources that tests can append rows to."""

    def __init__(self, spark, root):
        self._spark, self._root = spark, root
        self.job_folder = str(root / "job")

    def stream(self, name):
        (self._root / f"{name}.parquet").mkdir(exist_ok=True)
        return Shop.streamed_from_folder(self._spark, str(self._root)).table(name)

    def deliver(self, name, *rows):
        table(self._spark, name, rows).coalesce(1).write.mode("append").parquet(
            str(self._root / f"{name}.parquet")
        )


@pytest.fixture
def feeds(spark, tmp_path):
    return StreamSources(spark, tmp_path)


def run_with_batch_replay(job):
    """Process all available input, then delete the last checkpoint commit and rerun to replay that batch."""
    job.catch_up()
    commits_dir = Path(job.folder, "checkpoint", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
    job.catch_up()


def update(update_id, order_id, updated_at, status, **columns):
    return {
        "update_id": update_id,
        "order_id": order_id,
        "user_name": "u",
        "updated_at": updated_at,
        "order_status": status,
        **columns,
    }


def test_tracking_counts_late_event_without_overwriting_status(feeds):
    job = order_feed.order_tracking(feeds.stream("order_updates"), feeds.job_folder)
    shipped = update(1, "o", "2018-06-01", "shipped")
    feeds.deliver("order_updates", shipped)
    job.catch_up()
    feeds.deliver("order_updates", shipped, update(2, "o", "2016-01-01", "created"))
    run_with_batch_replay(job)
    assert collect_sorted_rows(job.result()) == [
        ("o", "shipped", None, None, at("2018-06-01"), at("2016-01-01"), 2)
    ]


def test_hourly_counts_lateness_threshold_is_exactly_one_day(feeds):
    job = order_feed.hourly_status_counts(
        feeds.stream("order_updates"), feeds.job_folder
    )
    on_time = update(
        1, "o", "2018-03-11 02:59:59", "Shipped", received_at="2018-03-12 02:59:59"
    )
    feeds.deliver("order_updates", on_time)
    job.catch_up()
    feeds.deliver(
        "order_updates",
        on_time,
        update(
            2, "o", "2018-03-11 02:00", "SHIPPED", received_at="2018-03-12 02:00:01"
        ),
    )
    run_with_batch_replay(job)
    assert collect_sorted_rows(job.result()) == [
        (at("2018-03-11 02:00"), "shipped", 1, 1)
    ]


def test_order_without_updates_becomes_overdue_and_late_event_retracts_it(feeds):
    job = order_feed.overdue_orders(feeds.stream("order_updates"), feeds.job_folder)
    eta = {"estimated_time_delivery": "2018-01-10 08:00"}
    feeds.deliver("order_updates", update(1, "o", "2018-01-09", "shipped", **eta))
    job.catch_up()
    assert collect_sorted_rows(job.result()) == []
    feeds.deliver("order_updates", update(2, "another", "2018-01-11", "created"))
    run_with_batch_replay(job)
    assert collect_sorted_rows(job.result()) == [("o", "u", at("2018-01-11"), None)]
    feeds.deliver(
        "order_updates",
        update(3, "o", "2018-01-02", "CANCELED"),
        update(4, "p", "2018-01-03", None, **eta),
    )
    job.catch_up()
    assert collect_sorted_rows(job.result()) == [("p", "u", at("2018-01-11"), None)]


def test_payment_totals_accumulate_across_batches_and_replay_is_idempotent(feeds):
    job = payments.payment_totals(feeds.stream("payment_dataset"), feeds.job_folder)
    voucher = {
        "order_id": "o",
        "payment_sequential": 10,
        "payment_type": "voucher",
        "payment_value": 0.1,
    }
    feeds.deliver("payment_dataset", voucher, {"order_id": "other"})
    job.catch_up()
    feeds.deliver(
        "payment_dataset",
        voucher,
        {"order_id": "o", "payment_sequential": 2, "payment_value": 0.1},
    )
    run_with_batch_replay(job)
    assert collect_sorted_rows(job.result()) == [
        ("o", 0.3, "0, 0, 0", "2, 10, 10", ", Voucher, Voucher"),
        ("other", 0.0, "0", "0", ""),
    ]
    stored_df = KeyedTable(
        job.rows.sparkSession, f"{job.folder}/dim_payments", ["PaymentID"]
    ).read()
    assert collect_sorted_rows(stored_df.selectExpr("sort_array(tallies.copies)")) == [
        ([1],),
        ([1, 2],),
    ]


def test_same_day_batches_do_not_read_overdue_or_watchlist_tables(feeds, monkeypatch):
    job = order_feed.overdue_orders(feeds.stream("order_updates"), feeds.job_folder)
    eta = {"estimated_time_delivery": "2018-01-10"}
    with monkeypatch.context() as patch:
        patch.delattr(KeyedTable, "read")
        for i in (1, 2):
            feeds.deliver(
                "order_updates", update(i, str(i), f"2018-01-12 0{i}:00", None, **eta)
            )
            job.catch_up()
    assert collect_sorted_rows(job.result(), "order_id") == [("1",), ("2",)]


def test_backfill_spreads_duplicate_rows_across_batches(spark, tmp_path):
    inbox = Inbox(spark.range(60).selectExpr("'same' AS message"), str(tmp_path))
    row_counts = []
    for batch in range(3):
        inbox.deliver(batch, 3)
        row_counts.append(spark.read.parquet(str(tmp_path)).count())
    assert 0 < row_counts[0] < row_counts[1] < row_counts[2] == 60


def test_route_delays_count_order_once_per_seller_state_without_rereading_items(
    spark, feeds, tmp_path
):
    shop = create_shop(
        spark,
        order_item_dataset=[
            {"order_id": order, "seller_id": seller}
            for order, seller in ["a1", "a2", "a3", "a4", "b1"]
        ],
        seller_dataset=[
            {"seller_id": seller, "seller_state": state}
            for seller, state in ["1v", "2V", "3m"]
        ],
        user_dataset=[{"row_id": 0, "user_name": "u", "customer_state": "home"}],
    )
    shop.items.write.parquet(str(tmp_path / "items"))
    shop = shop.with_tables(
        order_item_dataset=spark.read.parquet(str(tmp_path / "items"))
    )
    job = deliveries.route_delays(feeds.stream("order_dataset"), shop, feeds.job_folder)
    for part_file in (tmp_path / "items").glob("part-*"):
        part_file.write_text("unreadable on purpose")
    early = {
        "order_id": "a",
        "user_name": "u",
        "delivered_date": "2018-01-05",
        "estimated_time_delivery": "2018-01-10",
    }
    feeds.deliver("order_dataset", early)
    job.catch_up()
    feeds.deliver(
        "order_dataset",
        early,
        {**early, "order_id": "b", "delivered_date": "2018-01-13"},
    )
    run_with_batch_replay(job)
    assert collect_sorted_rows(job.result()) == [
        ("2018-01", "M", "Home", 1, 0, 0),
        ("2018-01", "V", "Home", 2, 1, 3),
    ]


def test_each_complaint_alerts_once_regardless_of_arrival_order(feeds):
    job = deliveries.late_delivery_complaints(
        feeds.stream("order_dataset"),
        feeds.stream("feedback_dataset"),
        feeds.job_folder,
    )
    late = {
        "order_id": "o",
        "user_name": "u",
        "delivered_date": "2018-01-20",
        "estimated_time_delivery": "2018-01-18",
    }

    def make_feedback(row_id, score, answer_date):
        return {
            "row_id": row_id,
            "order_id": "o",
            "feedback_score": score,
            "feedback_answer_date": answer_date,
        }

    feeds.deliver(
        "feedback_dataset",
        make_feedback(1, 1, "2018-01-06"),
        make_feedback(2, 3, "2018-01-21"),
    )
    job.catch_up()
    feeds.deliver("order_dataset", late)
    job.catch_up()
    feeds.deliver("order_dataset", late)
    feeds.deliver(
        "feedback_dataset",
        make_feedback(3, 2, "2018-02-03"),
        make_feedback(4, 2, "2018-02-03 00:00:01"),
        make_feedback(5, 1, None),
    )
    run_with_batch_replay(job)
    assert collect_sorted_rows(job.result(), "row_id", "delay_days") == [(1, 2), (3, 2)]


def test_ingest_loads_files_once_and_quarantines_malformed_records(spark, tmp_path):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    job = create_staging_ingest_job(
        spark,
        str(landing_dir),
        {"name": "string", "day": "timestamp_ntz"},
        str(tmp_path / "job"),
    )
    # Synthetic input: one record has too many fields, one has an unclosed quote, and one file has swapped columns.
    (landing_dir / "1.csv").write_text(
        'name,day\n"two\nlines","Mar 4, 2017"\n\na,b,c\n"never\nclosed'
    )
    job.catch_up()
    (landing_dir / "2.csv").write_text("name,day\nNULL\n")
    (landing_dir / "3.csv").write_text("day,name\n2018-01-01,x\n")
    (landing_dir / "4.csv.partial").write_text("name,day\nnot yet\n")
    run_with_batch_replay(job)
    assert collect_sorted_rows(job.result()) == [
        ("", None),
        ("two\nlines", at("2017-03-04")),
    ]
    assert collect_sorted_rows(
        read_quarantined_records(spark, job.folder).drop("line_order")
    ) == [
        ("1.csv", 2, "a,b,c", "too_many_cells"),
        ("1.csv", 3, '"never', "unclosed_quote"),
        ("1.csv", 3, "closed", "unclosed_quote"),
        ("3.csv", 1, "2018-01-01,x", "unexpected_header"),
    ]

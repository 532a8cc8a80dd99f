"""Tests for parsing dates in alternative formats. The malformed values are synthetic."""

import pytest

from tests.support import at, collect_sorted_rows
from tillstar import cli
from tillstar.operators.frames import create_literal_df
from tillstar.plans.date_recovery import recover_dates

PARSEABLE_DATES = {
    " 2018-03-11 02:30:00 ": "2018-03-11 02:30",
    "2017-03-04T10:30:59": "2017-03-04 10:30:59",
    "2017-03-04 10:30": "2017-03-04 10:30",
    "mAR 4, 2017": "2017-03-04",
    "Sep 05, 2017": "2017-09-05",
    "03/04/2017": "2017-03-04",
    "05/05/2017": "2017-05-05",
    "13/04/2017": "2017-04-13",
}
UNPARSEABLE_DATES = [
    *(
        "",
        "2017-02-30",
        "2017-03-04t10:30:00",
        "2017-03-04 24:00",
        "2017-03-04 10:30:60",
        "0000-01-01",
    ),
    *(
        "+12017-03-04",
        "Mar 004, 2017",
        "March 4, 2017",
        "3/4/2017",
        "13/13/2017",
        "2017-03-04\n",
        "٢٠١٧-03-04",
    ),
]


def test_ambiguous_date_uses_first_matching_format(spark, namespace, tmp_path):
    create_literal_df(spark, [("03/04/2017",)], "day string").write.parquet(
        path := str(tmp_path / "rows")
    )
    format_args = ["--date-format", "dd/MM/yyyy", "--date-format", "MM/dd/yyyy"]
    assert (
        cli.main(
            [
                "recover-dates",
                path,
                "parsed",
                "day",
                "--staging",
                namespace.name,
                *format_args,
            ]
        )
        == 0
    )
    assert collect_sorted_rows(namespace.read("parsed")) == [(at("2017-04-03"),)]

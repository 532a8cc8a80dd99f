import io
import json
from unittest.mock import Mock
from urllib.error import HTTPError

import pytest

from tests.support import assert_same_rows, get_data_dir, collect_sorted_rows, table
from tillstar.operators.records import flatten_replies
from tillstar.plans.api_export import describe_exports, export_replies
from tillstar.session import session_settings
from tillstar.sources.csv_reader import CsvFiles
from tillstar.sources.endpoints import (
    BASE_URL_SETTING,
    REPLIES_TABLE,
    create_http_client,
    refetch_replies,
)
from tillstar.sources.json_replies import scan_replies
from tillstar.sources.queries import api_endpoint_fetch, json_endpoint_scan
from tillstar.sources.shop import Shop


def create_api_responses_df(spark, bodies, endpoint="houses", status=200):
    rows = [
        {"response_id": n, "endpoint": endpoint, "http_status": status, "body": body}
        for n, body in enumerate(bodies)
    ]
    return table(spark, "api_responses", rows)


def test_body_must_be_a_single_well_formed_json_array(spark):
    # Synthetic response bodies, intentionally invalid.
    invalid_bodies = [
        None,
        "",
        "null",
        '{"a": 1}',
        "<html>",
        '[{"a": 1}',
        "[{}] x",
        "[{}],[{}]",
        "[{}]]",
        "[{'a': 1}]",
        "[{},]",
        "[NaN]",
        "[{1e5: 2}]",
        "[01e5]",
        '[1],"x":[2]',
    ]
    empty_bodies = ["[]", ' [1, null, [{}], "{}", "\\u007b}"] ']
    outcomes = [
        outcome
        for _, outcome in collect_sorted_rows(
            scan_replies(create_api_responses_df(spark, invalid_bodies + empty_bodies)),
            "response_id",
            "outcome",
        )
    ]
    assert outcomes == ["bad_body"] * len(invalid_bodies) + ["empty"] * len(
        empty_bodies
    )


def test_http_error_takes_precedence_over_valid_body(spark):
    responses_df = create_api_responses_df(spark, ["[{}]"], status=400).union(
        create_api_responses_df(spark, ["[{}]"], status=None)
    )
    assert (
        collect_sorted_rows(scan_replies(responses_df), "outcome", "record_no")
        == [("http_error", None)] * 2
    )


def test_records_preserve_original_array_index(spark):
    elements = [
        '{"posing": "as an object"}',
        {"b": None, "a": {"deep": [1]}, "🐢": 'say "{"'},
        3,
        {},
    ]
    rows = collect_sorted_rows(
        scan_replies(create_api_responses_df(spark, [json.dumps(elements)])),
        "record_no",
        "record",
    )
    assert [(index, json.loads(record)) for index, record in rows] == [
        (1, elements[1]),
        (3, {}),
    ]


def test_preserves_numeric_precision(spark):
    record = '{"house":"1e400, \\" 2e5]","index":-0.12345678901234567890123,"more":[1,2.5,true,1E400,1e-400]}'
    responses_df = create_api_responses_df(spark, [f"[1e9, {record}]"])
    assert collect_sorted_rows(scan_replies(responses_df), "record_no", "record") == [
        (1, record)
    ]
    flattened_rows = collect_sorted_rows(
        flatten_replies(responses_df, "houses"), "house", "index"
    )
    assert flattened_rows == [('1e400, " 2e5]', "-0.12345678901234567890123")]


def test_large_valid_body_is_not_classified_as_malformed(spark):
    values_expr = """array(
        '"' || repeat('x', 21000000 + id) || '"', repeat('7', 5000), repeat('[', 1100) || repeat(']', 1100))"""
    responses_df = spark.range(1).selectExpr(
        f"posexplode({values_expr}) AS (response_id, value)"
    )
    responses_df = responses_df.selectExpr(
        "*",
        "'e' AS endpoint",
        "200 AS http_status",
        """'[{"a":' || value || '}]' AS body""",
    )
    parsed_df = scan_replies(responses_df).selectExpr(
        "response_id", "outcome", "length(fields.a)"
    )
    assert collect_sorted_rows(parsed_df) == [
        (0, "ok", 21_000_000),
        (1, "ok", 5000),
        (2, "too_deep", None),
    ]


def test_fetch_uses_configured_base_url_or_reports_missing_setting(spark, tmp_path):
    data_dir = get_data_dir("sf0.001")
    failed_rows = api_endpoint_fetch(spark, data_dir).collect()
    assert (
        len(failed_rows)
        == Shop.from_folder(spark, data_dir)
        .api_responses.select("endpoint")
        .distinct()
        .count()
    )
    assert all(
        row.http_status is None and row.body is None and BASE_URL_SETTING in row.error
        for row in failed_rows
    )
    (tmp_path / "books").write_text("[]")
    with session_settings(spark, {BASE_URL_SETTING: tmp_path.as_uri()}):
        fetched_df = api_endpoint_fetch(spark, data_dir)
    assert collect_sorted_rows(
        fetched_df.filter("error IS NULL"), "endpoint", "body"
    ) == [("books", "[]")]


def test_flatten_tolerates_duplicate_json_keys(spark):
    flattened_df = flatten_replies(
        create_api_responses_df(spark, ['[{"house": "A", "house": "A", "index": 1}]']),
        "houses",
    )
    assert collect_sorted_rows(flattened_df, "house", "index") == [("A", "1")]


def test_defaults_apply_only_to_missing_keys(spark):
    records = [
        {"House": "wrong case", "meta": {"house": "nested"}},
        {"house": None, "colors": None, "index": 12345678901234567890},
        {"house": "", "colors": [], "index": "7"},
        {"house": ' a\n"b" ', "colors": ["red", "gold", "red"], "index": 0},
    ]
    flattened_df = flatten_replies(
        create_api_responses_df(spark, [json.dumps(records)]), "houses"
    )
    assert collect_sorted_rows(
        flattened_df, "record_no", "house", "colors", "index"
    ) == [
        (0, "Unknown", "Unknown", "Unknown"),
        (1, None, None, "12345678901234567890"),
        (2, "", "", "7"),
        (3, ' a\n"b" ', "red, gold, red", "0"),
    ]


def test_export_reports_failures_and_keeps_previous_file_when_no_new_records(
    spark, tmp_path
):
    output_dir = str(tmp_path / "new")
    export_replies(
        create_api_responses_df(spark, ['[{"spell": "a, b", "index": 0}]'], "spells"),
        output_dir,
    )
    summaries = export_replies(
        create_api_responses_df(spark, ["<html>", "[]"], "spells"), output_dir
    )
    assert collect_sorted_rows(describe_exports(spark, output_dir, summaries)) == [
        ("books", 0, 0, 0, 0, None),
        ("characters", 0, 0, 0, 0, None),
        ("houses", 0, 0, 0, 0, None),
        ("spells", 2, 1, 0, 0, None),
    ]
    exports = CsvFiles.read(spark, output_dir, ["failed_replies.csv", "spells.csv"])
    assert collect_sorted_rows(exports.as_text(), "file_name", "cells") == [
        ("failed_replies.csv", ["0", "spells", "200", "bad_body"]),
        ("spells.csv", ["a, b", "Unknown", "0"]),
    ]


def test_refetch_appends_successes_and_failures_with_new_ids(
    spark, tmp_path, namespace
):
    (tmp_path / "houses").write_text('[{"house": "Écru"}]', encoding="utf-8")
    existing_df = create_api_responses_df(spark, ["[]", "[]"]).union(
        create_api_responses_df(spark, ["[]"], "gone")
    )
    for _ in range(2):
        fetched_df = refetch_replies(
            existing_df, create_http_client(tmp_path.as_uri()), namespace
        )
        assert collect_sorted_rows(
            fetched_df.selectExpr("endpoint", "http_status", "body", "error IS NULL")
        ) == [
            ("gone", None, None, False),
            ("houses", 200, '[{"house": "Écru"}]', True),
        ]
    ids = {
        response_id
        for (response_id,) in collect_sorted_rows(
            namespace.read(REPLIES_TABLE), "response_id"
        )
    }
    assert len(ids) == 4
    assert min(ids) > 1


@pytest.mark.parametrize(
    ("statuses", "expected"),
    [
        ([503, 429, 502], (502, "no", None)),
        ([None, 404], (404, "no", None)),
        ([None] * 3, (None, None, "timed out")),
    ],
)
def test_retries_only_transient_failures(monkeypatch, statuses, expected):
    failures = [
        (
            HTTPError("", status, "", None, io.BytesIO(b"no"))
            if status
            else TimeoutError("timed out")
        )
        for status in statuses
    ]
    mock_urlopen = Mock(side_effect=failures)
    monkeypatch.setattr("tillstar.sources.endpoints.urlopen", mock_urlopen)
    assert create_http_client("https://catalogue.invalid/")("a/b") == expected
    assert [call.args[0] for call in mock_urlopen.call_args_list] == [
        "https://catalogue.invalid/a%2Fb"
    ] * len(statuses)


def test_scan_matches_python_json_parser_on_sample_responses(spark):
    data_dir = get_data_dir("sf0.1")
    expected = []
    for response in Shop.from_folder(spark, data_dir).api_responses.collect():
        try:
            parsed = json.loads(response.body or "")
        except ValueError:
            parsed = None
        outcome = (
            "http_error"
            if (response.http_status or 400) >= 400
            else "empty" if isinstance(parsed, list) else "bad_body"
        )
        elements = enumerate(parsed) if outcome == "empty" else []
        records = [
            ("ok", index, sorted(element), element)
            for index, element in elements
            if isinstance(element, dict)
        ]
        expected += [
            (response.response_id, response.endpoint, *row)
            for row in records or [(outcome, None, None, None)]
        ]
    actual = json_endpoint_scan(spark, data_dir).collect()
    assert_same_rows(
        [(*row[:-1], row.record and json.loads(row.record)) for row in actual], expected
    )

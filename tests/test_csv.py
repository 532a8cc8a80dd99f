import csv
import io
import random

import pytest
from pyspark.errors import PySparkException

from tests.support import at, collect_sorted_rows
from tillstar.operators.frames import create_literal_df
from tillstar.session import session_settings
from tillstar.sources.csv_reader import CsvFiles
from tillstar.sources.csv_writer import export_csv


def make_special_character_rows(seed, num_rows, num_columns=3):
    """Generate synthetic rows containing many CSV special characters."""
    rng = random.Random(seed)
    fragments = ['"', '""', ",", "\n", "\r\n", "\r", "\n\n", "\\", " ", "x", "é🐢", "#"]
    return [
        [
            "".join(rng.choices(fragments, k=rng.randrange(7)))
            for _ in range(num_columns)
        ]
        for _ in range(num_rows)
    ]


def to_csv_text(rows, line_end="\r\n"):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(rows)
    return buffer.getvalue()


def write_files(directory, files):
    for name, text in files.items():
        (directory / name).parent.mkdir(exist_ok=True)
        (directory / name).write_bytes(text.encode())
    return str(directory)


@pytest.mark.parametrize(
    ("line_end", "split_bytes"), [("\r\n", 23), ("\n", 97), ("\n", 10**6)]
)
def test_parses_records_across_split_boundaries(spark, tmp_path, line_end, split_bytes):
    rows = [
        *make_special_character_rows(split_bytes, 80),
        ["a long cell\n" * 30, "spans", "many splits"],
        *make_special_character_rows(0, 20),
    ]
    input_dir = write_files(
        tmp_path, {"t.csv": to_csv_text([["a", "b\nb", "c"], *rows], line_end)}
    )
    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
    ):
        files = CsvFiles.read(spark, input_dir)
    assert files.headers == {"t.csv": ["a", "b\nb", "c"]}
    expected = [
        (record_no, [cell or None for cell in row])
        for record_no, row in enumerate(rows, start=1)
    ]
    assert collect_sorted_rows(files.as_text(), "record_no", "cells") == expected


def test_record_numbers_are_contiguous_across_single_line_and_multiline_parts(
    spark, tmp_path
):
    def make_part_text(values, multiline_value=None):
        return (
            "\n\n" * 10
            + "n\r\n"
            + "".join(
                f'"{n}\n"\n' if n == multiline_value else f"{n}\r\n" + "\n" * (n % 3)
                for n in values
            )
        )

    parts = {
        "part-0": make_part_text(range(40)),
        "part-1": make_part_text(range(40, 60), 50),
        "part-2": make_part_text(range(60, 90)),
        "_SUCCESS": "",
    }
    input_dir = write_files(
        tmp_path, {f"t.csv/{name}": text for name, text in parts.items()}
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "17"}):
        records_df = CsvFiles.read(spark, input_dir, ["t.csv"]).as_text()
    assert collect_sorted_rows(records_df, "record_no", "cells") == [
        (n + 1, ["50\n" if n == 50 else str(n)]) for n in range(90)
    ]


def test_handles_missing_and_extra_fields_blank_lines_and_stray_quotes(spark, tmp_path):
    # Synthetic records, intentionally malformed.
    lines = [
        "﻿a,b",
        "",
        "1",
        "1,2,",
        '5" disk,7" disk"',
        " ",
        'NA,"NULL"',
        "na, NA",
        '3" nail,"x\ny"',
        '9,"never closed',
    ]
    files = CsvFiles.read(spark, write_files(tmp_path, {"t.csv": "\n".join(lines)}))
    assert files.headers == {"t.csv": ["a", "b"]}
    assert collect_sorted_rows(files.as_text(), "record_no", "cells", "rejected") == [
        (1, ["1", None], False),
        (2, None, True),
        (3, ['5" disk', '7" disk"'], False),
        (4, [" ", None], False),
        (5, [None, None], False),
        (6, ["na", " NA"], False),
        (7, ['3" nail', "x\ny"], False),
        (8, None, True),
    ]


@pytest.mark.parametrize("lines", [2, 100])
def test_unclosed_quote_is_rejected_consistently_regardless_of_record_size(
    spark, tmp_path, monkeypatch, lines
):
    monkeypatch.setattr("tillstar.sources.csv_records.MAX_RECORD_BYTES", 200)
    # Synthetic records, intentionally malformed.
    trailing_lines = [f"more {n}" for n in range(lines)]
    input_dir = write_files(
        tmp_path,
        {
            "t.csv": "\n".join(["a", "good", '"opened', *trailing_lines]),
            "u.csv": '"a\nb',
        },
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        files = CsvFiles.read(spark, input_dir)
    assert collect_sorted_rows(files.as_text().drop("rejected")) == [
        ("t.csv", 1, ["good"]),
        ("t.csv", 2, None),
        ("u.csv", 0, None),
    ]
    rejected_df = files.records.filter("reason = 'unclosed_quote'").orderBy(
        "file_name", "line_order"
    )
    assert [row.record for row in rejected_df.collect()] == [
        '"opened',
        *trailing_lines,
        '"a',
        "b",
    ]


def test_reader_continues_after_oversized_record(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tillstar.sources.csv_records.MAX_RECORD_BYTES", 200)
    files = CsvFiles.read(
        spark, write_files(tmp_path, {"t.csv": 'a\n"' + "more\n" * 100 + '"\nnext'})
    )
    assert collect_sorted_rows(files.as_text(), "cells", "rejected") == [
        (None, True),
        (["next"], False),
    ]
    assert files.records.filter("reason = 'record_too_long'").count() == 101


def test_reads_only_top_level_csv_files(spark, tmp_path):
    included_names = [".dot.csv", "_extra, [é] ${x}%.csv", "a b+[1]%.csv"]
    excluded_names = [
        "upper.CSV",
        "old.csv.bak",
        "archive/a.csv",
        "folder.csv/a.csv",
        "folder.csv/_SUCCESS",
    ]
    input_dir = write_files(
        tmp_path, {**dict.fromkeys(excluded_names, "x\n1\n"), "empty.csv": ""}
    )
    assert CsvFiles.read(spark, f"{input_dir}/archive", []).as_text().count() == 0
    write_files(tmp_path, dict.fromkeys(included_names, "x\n1\n"))
    assert collect_sorted_rows(CsvFiles.read(spark, input_dir).as_text()) == [
        (name, 1, ["1"], False) for name in included_names
    ]
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        CsvFiles.read(spark, input_dir, ["absent.csv"])


def test_failed_export_preserves_previous_export(spark, tmp_path):
    export_csv(spark.range(1), str(tmp_path), "_t")
    with pytest.raises(PySparkException):
        export_csv(
            spark.range(0, 4, 1, 4).selectExpr(
                "if(id = 3, raise_error('stop'), id) AS n"
            ),
            str(tmp_path),
            "_t",
        )
    assert collect_sorted_rows(
        CsvFiles.read(spark, str(tmp_path), ["_t.csv"]).as_text()
    ) == [("_t.csv", 1, ["0"], False)]


def test_export_matches_python_csv_writer_byte_for_byte(spark, tmp_path):
    rows = [*make_special_character_rows(1, 200), [None, "", " kept "]]
    export_csv(
        create_literal_df(spark, rows, "a string, `b,b` string, c string").coalesce(1),
        str(tmp_path),
        "t",
    )
    (part,) = (tmp_path / "t.csv").glob("part-*")
    assert part.read_bytes().decode() == to_csv_text([["a", "b,b", "c"], *rows])


def test_multipart_export_overwrites_previous_export_and_reads_back_as_one_file(
    spark, tmp_path
):
    export_csv(spark.range(1000).toDF("old"), str(tmp_path), "t")
    export_csv(
        spark.range(0, 30, 1, 3).selectExpr("nullif(id, 7) AS n", "id AS unused"),
        str(tmp_path),
        "t",
        ["n"],
    )
    assert [
        part.read_text().splitlines()[0] for part in (tmp_path / "t.csv").glob("part-*")
    ] == ["n"] * 3
    expected = [(n + 1, [None if n == 7 else str(n)]) for n in range(30)]
    assert (
        collect_sorted_rows(
            CsvFiles.read(spark, str(tmp_path), ["t.csv"]).as_text(),
            "record_no",
            "cells",
        )
        == expected
    )


def test_empty_export_includes_header(spark, tmp_path):
    export_csv(spark.range(0), str(tmp_path), "t")
    assert CsvFiles.read(spark, str(tmp_path), ["t.csv"]).headers == {"t.csv": ["id"]}


def test_every_part_file_has_header_when_first_partition_is_empty(spark, tmp_path):
    export_csv(spark.range(0, 4, 1, 4).filter("id = 2"), str(tmp_path), "t")
    assert [
        part.read_bytes() for part in sorted((tmp_path / "t.csv").glob("part-*"))
    ] == [b"id\r\n", b"id\r\n2\r\n"]

"""Assemble CSV lines into records in parallel, including records with multiline fields.

Spark's CSV reader needs ``multiLine`` for quoted line breaks, which makes files unsplittable. This module reads
them as splittable text instead. Most files have one record per line and are numbered without a shuffle. For
multiline files, each input split is evaluated for both initial states (inside or outside a quoted field), and
the actual state is then resolved from a summary with one row per split.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tillstar.operators.joins import skew_join
from tillstar.session import session_settings
from tillstar.sources.scratch import materialize

# A quote opens a quoted field only at the start of the field; elsewhere, as in 5" disk, it is a literal.
_QUOTED_TEXT_PATTERN = r'"(?:[^"]++|"")*+'
CELL_PATTERN = rf'(?:{_QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+'
_UNCLOSED_QUOTE_PATTERN = rf"^(?:{CELL_PATTERN},)*+{_QUOTED_TEXT_PATTERN}\z"
_IS_BLANK = r"line IN ('', '\r')"

_SPLIT_KEYS = ["path", "split_start"]
# About a 300 MB broadcast, or 128 TB of input at Spark's default split size. Larger inputs use a shuffle join.
_MAX_BROADCAST_SPLITS = 1_000_000
# A record must fit in one row. Longer records are rejected line by line, like those with an unclosed quote.
MAX_RECORD_BYTES = 256 * 2**20
RECORD_COLUMNS = "file_name string, record_no bigint, record string, reason string, line_order array<bigint>"


def ends_inside_quotes(text_sql: str) -> str:
    """Return a SQL predicate for whether ``text_sql``, parsed from the start of a record, ends in an open quote."""
    return f"""(contains({text_sql}, '"') AND {text_sql} RLIKE r'{_UNCLOSED_QUOTE_PATTERN}')"""


def with_input_split(df: DataFrame) -> DataFrame:
    """Tag the lines of a batch or streaming text source, read with ``lineSep="\\n"``, with their input split."""
    return df.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split_start",
        "value AS line",
    )


def path_component(levels_up: int = 0) -> Column:
    """Extract the file name, or the folder name ``levels_up`` above it, from the ``path`` column."""
    return F.expr(
        f"url_decode(replace(split_part(path, '/', {-1 - levels_up}), '+', '%2B'))"
    )


def assemble_records(lines: DataFrame, file_name: Column) -> DataFrame:
    """Assemble lines from ``with_input_split`` into materialized records with the ``RECORD_COLUMNS`` schema.

    Headers are numbered 0 and data records start at 1; blank lines are skipped. ``file_name`` is an expression
    over ``path``, and files with the same value are numbered as a single file, in path order.

    Records that have an unclosed quote or are too long for a row are not merged. Each of their lines is returned
    as a row with a rejection ``reason``, and continuation lines have a ``line_order`` sort key.
    """
    with _pin_split_size(lines.sparkSession):
        non_blank_lines = _with_line_position(lines.filter(f"NOT {_IS_BLANK}"))
        splits = materialize(_count_lines_per_split(non_blank_lines))
        split_count, has_multiline = splits.selectExpr(
            "count(*)", "any(file_wraps)"
        ).first()

        def join_splits(
            df: DataFrame, split_metadata: DataFrame, on: list[str], how: str = "inner"
        ) -> DataFrame:
            can_broadcast = split_count <= _MAX_BROADCAST_SPLITS
            return df.join(
                F.broadcast(split_metadata) if can_broadcast else split_metadata,
                on,
                how,
            )

        if has_multiline:
            multiline_file_lines = join_splits(
                _with_line_position(lines),
                splits.filter("file_wraps"),
                ["path"],
                "left_semi",
            )
            line_states = materialize(_compute_line_quote_states(multiline_file_lines))
            splits = splits.filter("NOT file_wraps").unionByName(
                _resolve_split_quote_states(line_states), allowMissingColumns=True
            )
        splits = _with_record_offsets(splits, file_name)

        single_line_records = join_splits(non_blank_lines, splits, _SPLIT_KEYS).filter(
            "NOT file_wraps"
        )
        records = _with_record_numbers(
            single_line_records, "position - first_position + 1"
        ).selectExpr(
            "file_name",
            "record_no",
            "line",
            "string(NULL) AS reason",
            "CAST(NULL AS array<bigint>) AS line_order",
        )
        if has_multiline:
            records = records.unionByName(
                _merge_multiline_records(join_splits(line_states, splits, _SPLIT_KEYS))
            )
        strip_cr_sql = (
            r"if(endswith(line, '\r'), left(line, length(line) - 1), line) AS record"
        )
        return materialize(
            records.selectExpr(
                "file_name", "record_no", strip_cr_sql, "reason", "line_order"
            )
        )


@contextmanager
def _pin_split_size(spark: SparkSession) -> Iterator[None]:
    """Keep input splits stable across scans; by default, split size depends on the number of active executors."""
    setting = "spark.sql.files.minPartitionNum"
    with session_settings(
        spark,
        {setting: spark.conf.get(setting, str(spark.sparkContext.defaultParallelism))},
    ):
        yield


def _with_line_position(lines: DataFrame) -> DataFrame:
    """Add a ``position`` column that is consecutive within each split."""
    return lines.withColumn("position", F.monotonically_increasing_id())


def _count_lines_per_split(non_blank_lines: DataFrame) -> DataFrame:
    """Count records per split as ``begun``, assuming one per line, and flag files where that does not hold."""
    return (
        non_blank_lines.groupBy(_SPLIT_KEYS)
        .agg(
            F.expr("count(*) AS begun"),
            F.expr("min(position) AS first_position"),
            F.expr(f"any({ends_inside_quotes('line')}) AS wraps"),
        )
        .selectExpr(
            "* EXCEPT (wraps)", "max(wraps) OVER (PARTITION BY path) AS file_wraps"
        )
    )


def _with_record_offsets(splits: DataFrame, file_name: Column) -> DataFrame:
    """Flag splits that contain a header, and add the offset that converts split-local counts to record numbers."""
    path_window = Window.partitionBy("file_name", "path").orderBy("split_start")
    file_name_window = Window.partitionBy("file_name").orderBy(_SPLIT_KEYS)
    return (
        splits.withColumn("file_name", file_name)
        .repartition("file_name")
        .withColumn("begun_in_file", F.sum("begun").over(path_window))
        .selectExpr("*", "begun > 0 AND begun = begun_in_file AS has_header")
        .withColumn(
            "number_offset",
            F.expr("sum(begun - int(has_header))").over(file_name_window)
            - F.col("begun"),
        )
    )


def _with_record_numbers(lines: DataFrame, running_count_sql: str) -> DataFrame:
    return lines.selectExpr(
        "*",
        f"if(has_header AND {running_count_sql} = 1, 0, number_offset + {running_count_sql}) AS record_no",
    )


def _propagate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Determine whether each row (a line or a whole split) starts inside a quoted field.

    ``opens`` and ``stays`` indicate whether a row ends inside quotes when it starts outside or inside them,
    respectively. If they are equal, the row resets the state regardless of earlier rows; any other row with
    ``opens`` set toggles it. Results are computed for both possible initial states of the first row.
    """
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        transitions.withColumn("flips", F.count_if("opens").over(preceding_window))
        .withColumn(
            "flips_when_fixed",
            F.expr("max(if(opens = stays, flips, NULL))").over(preceding_window),
        )
        .selectExpr(
            "* EXCEPT (flips, flips_when_fixed)",
            "(flips - coalesce(flips_when_fixed, 0)) % 2 = 1 AS inside_from_outside",
            "(flips - coalesce(flips_when_fixed, -1)) % 2 = 1 AS inside_from_inside",
        )
    )


def _compute_line_quote_states(lines: DataFrame) -> DataFrame:
    """Add each line's quote state and running record count within its split, for both initial states."""
    split_window = Window.partitionBy(_SPLIT_KEYS).orderBy("position")
    running_window = split_window.rowsBetween(Window.unboundedPreceding, 0)
    transitions = lines.selectExpr(
        "*",
        f"{_IS_BLANK} AS blank",
        f"{ends_inside_quotes('line')} AS opens",
        f"""NOT contains(line, '"') OR ('"' || line) RLIKE r'{_UNCLOSED_QUOTE_PATTERN}' AS stays""",
    )
    return _propagate_quote_state(transitions, split_window).withColumns(
        {
            "begun_from_outside": F.expr(
                "count_if(NOT (blank OR inside_from_outside))"
            ).over(running_window),
            "begun_from_inside": F.expr(
                "count_if(NOT (blank OR inside_from_inside))"
            ).over(running_window),
        }
    )


def _resolve_split_quote_states(line_states: DataFrame) -> DataFrame:
    """Return one row per split with its actual initial quote state and the number of records that start in it."""
    splits = line_states.groupBy(_SPLIT_KEYS).agg(
        F.expr("max_by(if(inside_from_outside, stays, opens), position) AS opens"),
        F.expr("max_by(if(inside_from_inside, stays, opens), position) AS stays"),
        F.expr("max(begun_from_outside) AS begun_from_outside"),
        F.expr("max(begun_from_inside) AS begun_from_inside"),
    )
    path_window = Window.partitionBy("path").orderBy("split_start")
    return _propagate_quote_state(splits, path_window).selectExpr(
        *_SPLIT_KEYS,
        "true AS file_wraps",
        "inside_from_outside AS begins_inside",
        "if(inside_from_outside, begun_from_inside, begun_from_outside) AS begun",
    )


def _merge_multiline_records(resolved_lines: DataFrame) -> DataFrame:
    """Merge lines with resolved quote states into numbered records. Only multiline records are shuffled again."""
    numbered_lines = _with_record_numbers(
        resolved_lines, "if(begins_inside, begun_from_inside, begun_from_outside)"
    ).selectExpr(
        "*", "if(begins_inside, inside_from_inside, inside_from_outside) AS continues"
    )
    record_keys = ["path", "file_name", "record_no"]
    sort_key = "array(split_start, position)"
    fragments = numbered_lines.filter("opens OR continues")
    reason_sql = f"""CASE WHEN max_by(if(continues, stays, opens), {sort_key}) THEN 'unclosed_quote'
                      WHEN sum(octet_length(line) + 1) > {MAX_RECORD_BYTES} THEN 'record_too_long' END AS reason"""
    invalid_records = (
        fragments.groupBy(record_keys)
        .agg(F.expr(reason_sql))
        .filter("reason IS NOT NULL")
    )
    flagged_fragments = skew_join(
        fragments, materialize(invalid_records), record_keys, "left"
    )
    merged_records = (
        flagged_fragments.filter("reason IS NULL")
        .groupBy(record_keys)
        .agg(
            F.expr(
                rf"array_join(sort_array(collect_list(struct({sort_key}, line))).line, '\n') AS line"
            )
        )
        .drop("path")
    )
    rejected_lines = flagged_fragments.filter("reason IS NOT NULL").selectExpr(
        *merged_records.columns,
        "reason",
        f"if(continues, {sort_key}, NULL) AS line_order",
    )
    single_line_records = numbered_lines.filter(
        "NOT (opens OR continues OR blank)"
    ).select(merged_records.columns)
    return merged_records.union(single_line_records).unionByName(
        rejected_lines, allowMissingColumns=True
    )

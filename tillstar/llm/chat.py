"""Chat formatting: repair each conversation's role sequence at minimum cost, then render it with a template."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.arrays import slice_by_weight
from tillstar.llm.tasks import Columns, map_groups, map_partitions
from tillstar.llm.turn_automaton import TurnAutomaton
from tillstar.sources.scratch import materialize

_PART_KEY_SCHEMA = (
    "key struct<conv_id long, unnumbered boolean, turn long, role_rank int, slice long>"
)
_RENDERED_SCHEMA = (
    "conv_id long, part int, n_turns int, n_merged int, n_relabelled int, n_inserted int, cost double, "
    "roles array<string>, text string, trained_spans array<struct<start long, end long>>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters and separators used to render turns. Defaults to ChatML."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    merge_separator: str = "\n\n"
    trained_role: str = "assistant"


def format_conversations(
    turns_df: DataFrame,
    automaton: TurnAutomaton = TurnAutomaton(),
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Repair and render conversations from ``conv_id``, ``turn``, ``role`` and ``text``, preserving all text.

    The result contains the edit counts and ``cost``, the repaired ``roles``, the rendered ``text``, and the
    ``trained_spans`` (code point offsets, end exclusive) covering the source text of the template's trained role.
    Each conversation produces one row with ``part`` 0, unless it has more than ``turns_per_part`` turns. Longer ones
    are split into rows whose texts concatenate in ``part`` order. Parts are processed in separate
    tasks and combined through their cost matrices, so the repair is still globally optimal.

    Roles are trimmed and lowercased before comparison. Null text is treated as empty, null turn numbers sort last,
    and rows with a null ``conv_id`` form one conversation. Duplicate rows are dropped. Ties on turn number are
    broken by the automaton's role order, then by text hash. Other columns are ignored.
    """
    turns_df = _assign_part_keys(turns_df, automaton, turns_per_part)
    sorted_turns_sql = "sort_array(collect_set(struct(turn IS NULL AS unnumbered, turn, role_rank, text_hash, role{})))"

    part_roles_df = (
        turns_df.filter("is_long")
        .groupBy("key")
        .agg(F.expr(sorted_turns_sql.format("") + ".role AS roles"))
    )
    part_costs_df = map_partitions(
        part_roles_df,
        partial(_summarize_parts, automaton),
        f"{_PART_KEY_SCHEMA}, costs array<array<double>>",
    )
    boundary_states_df = map_groups(
        part_costs_df.withColumn("conv_id", F.col("key.conv_id")),
        ["conv_id"],
        partial(_resolve_boundary_states, automaton),
        f"{_PART_KEY_SCHEMA}, part int, entry int, exit int",
    )
    parts_df = (
        turns_df.groupBy("key")
        .agg(F.expr(sorted_turns_sql.format(", text") + " AS turns"))
        .join(boundary_states_df, "key", "left")
    )
    return map_partitions(
        parts_df, partial(_render_parts, automaton, template), _RENDERED_SCHEMA
    )


def _assign_part_keys(
    turns_df: DataFrame, automaton: TurnAutomaton, part_size: int
) -> DataFrame:
    """Add a part ``key`` that preserves turn order, and an ``is_long`` flag for conversations that need splitting.

    Long conversations are split into ranges of turn numbers, with narrower ranges where numbers are duplicated.
    If too many turns share one number, they are further split by role and text hash.
    """
    role = F.lower(F.trim(F.col("role").cast("string")))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    turns_df = turns_df.select(
        F.col("turn").cast("long").alias("turn"),
        F.expr(
            f"struct(bigint(conv_id) AS conv_id, bigint(turn) - pmod(bigint(turn), {part_size}) AS turn) AS block"
        ),
        role.alias("role"),
        F.coalesce(F.array_position(F.lit(automaton.states), role), F.lit(0))
        .cast("int")
        .alias("role_rank"),
        text.alias("text"),
        F.xxhash64(text).alias("text_hash"),
    )
    long_blocks_df = (
        turns_df.groupBy("block", "turn")
        .count()
        .groupBy("block")
        .agg(F.sum("count").alias("count"), F.max("count").alias("ties"))
        .withColumn(
            "is_long",
            F.sum("count").over(Window.partitionBy("block.conv_id")) > part_size,
        )
        .filter("is_long")
        .selectExpr(
            "block",
            "is_long",
            f"greatest({part_size} div ties, 1) AS width",
            f"ceil(ties / {part_size}) AS slices",
        )
    )
    key_sql = """struct(
        block.conv_id AS conv_id,
        if(is_long, turn IS NULL, false) AS unnumbered,
        turn - (turn - block.turn) % width AS turn,
        if(slices > 1, role_rank, 0) AS role_rank,
        if(slices > 1, shiftright((shiftright(text_hash, 32) + 2147483648) * slices, 32), 0) AS slice)"""
    return turns_df.join(materialize(long_blocks_df), "block", "left").withColumn(
        "key", F.expr(key_sql)
    )


def _summarize_parts(
    automaton: TurnAutomaton, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        yield batch["key"], [
            automaton.summary(roles.as_py()) for roles in batch["roles"]
        ]


def _resolve_boundary_states(automaton: TurnAutomaton, parts: pa.Table) -> Columns:
    """Choose entry and exit states for one conversation's parts, leaving the final exit state unconstrained."""
    parts = parts.sort_by(
        [(pc.field("key", field.name), "ascending") for field in parts["key"].type]
    )
    states = automaton.cheapest_states(parts["costs"].to_pylist())
    return (
        parts["key"].combine_chunks(),
        range(len(parts)),
        states[:-1],
        [*states[1:-1], None],
    )


def _render_parts(
    automaton: TurnAutomaton, template: ChatTemplate, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        for chunk in slice_by_weight(
            pc.list_value_length(batch["turns"]).to_numpy(), 4096
        ):
            yield list(
                zip(
                    *(
                        _render_part(automaton, template, part)
                        for part in batch[chunk].to_pylist()
                    )
                )
            )


def _render_part(automaton: TurnAutomaton, template: ChatTemplate, part: dict) -> tuple:
    """Repair and render one part. A non-final part leaves its last turn open, since the next may append to it."""
    entry_state = part["entry"] or 0
    is_last_part = part["exit"] is None
    edits = automaton.repair(
        [turn["role"] for turn in part["turns"]], entry_state, part["exit"]
    )
    closing_cost, closing_roles = (
        automaton.closing(automaton.states.index(edits[-1].role))
        if is_last_part
        else (0, ())
    )
    roles, fragments, spans, offset = [], [], [], 0

    def open_turns(new_roles: tuple[str, ...]) -> str:
        text = "".join(
            template.closing + template.opening.format(role=role) for role in new_roles
        )
        text = text if roles or entry_state else text.removeprefix(template.closing)
        roles.extend(new_roles)
        return text

    for turn, edit in zip(part["turns"], edits):
        prefix = (
            template.merge_separator
            if edit.merged
            else open_turns((*edit.inserted, edit.role))
        )
        fragments += [prefix, turn["text"]]
        start = offset + len(prefix)
        offset = offset + len(prefix) + len(turn["text"])
        if edit.role == template.trained_role and turn["text"]:
            spans.append((start, offset))
    if is_last_part:
        fragments += [open_turns(closing_roles), template.closing]
    return (
        part["key"]["conv_id"],
        part["part"] or 0,
        len(edits),
        sum(edit.merged for edit in edits),
        sum(edit.relabelled for edit in edits),
        sum(len(edit.inserted) for edit in edits) + len(closing_roles),
        sum(edit.cost for edit in edits) + closing_cost,
        roles,
        "".join(fragments),
        spans,
    )

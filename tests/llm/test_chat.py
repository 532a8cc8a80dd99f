"""Tests for role repair, checked against brute force, and chat template rendering. All chat turns are synthetic."""

import re
from itertools import product
from random import Random

import pytest

from tests.llm.support import read_sample_table, with_conflicting_columns
from tests.support import get_data_dir, collect_sorted_rows
from tillstar.llm import queries
from tillstar.llm.chat import ChatTemplate, format_conversations
from tillstar.llm.turn_automaton import START, TurnAutomaton
from tillstar.operators.frames import create_literal_df

ROLES = ("system", "user", "assistant")
COMPACT_TEMPLATE = ChatTemplate("<{role}>", "|", "+")


def create_turns_df(spark, rows):
    return create_literal_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )


def compute_repair_cost(automaton, roles):
    edits = automaton.repair(roles)
    return (
        sum(edit.cost for edit in edits)
        + automaton.closing(automaton.states.index(edits[-1].role))[0]
    )


def brute_force_repair_cost(automaton, roles):
    """Return the minimum cost over all valid role sequences and all order-preserving alignments of the turns."""

    def min_alignment_cost(remaining_roles, target, pos):
        if not remaining_roles:
            return (len(target) - 1 - pos) * automaton.insert_cost
        mismatch_cost = (
            automaton.relabel_cost
            if remaining_roles[0] in ROLES
            else automaton.assign_cost
        )
        return min(
            (
                automaton.merge_cost
                if next_pos == pos
                else (next_pos - pos - 1) * automaton.insert_cost
            )
            + mismatch_cost * (target[next_pos] != remaining_roles[0])
            + min_alignment_cost(remaining_roles[1:], target, next_pos)
            for next_pos in range(max(pos, 0), len(target))
        )

    targets = [
        [*prefix, *ROLES[1:] * num_pairs]
        for prefix in ((), ROLES[:1])
        for num_pairs in range(1, len(roles) + 1)
    ]
    return min(min_alignment_cost(roles, target, -1) for target in targets)


@pytest.mark.parametrize(
    "automaton",
    [TurnAutomaton(), TurnAutomaton(merge_cost=5, insert_cost=3, relabel_cost=1)],
)
def test_repair_cost_is_minimal(automaton):
    for length in range(1, 5):
        for roles in product([*ROLES, None], repeat=length):
            assert compute_repair_cost(automaton, roles) == brute_force_repair_cost(
                automaton, roles
            ), roles


def test_custom_automaton_supports_tool_role():
    successors = {
        START: ["user"],
        "user": ["assistant"],
        "assistant": ["user", "tool"],
        "tool": ["tool", "assistant"],
    }
    edits = TurnAutomaton(successors).repair(["user", "tool", "tool", "assistant"])
    assert [edit.inserted for edit in edits] == [
        (),
        ("assistant",),
        (),
        (),
    ] and not any(edit.merged for edit in edits)


def test_renders_each_edit_type(spark):
    conversations = ["sua", "uua", "a", "uau", "usua", "u?"]
    role_by_initial = {role[0]: role for role in ROLES}
    rows = [
        (c, t, role_by_initial.get(role), f"é{t}")
        for c, roles in enumerate(conversations)
        for t, role in enumerate(roles)
    ]
    result = (
        format_conversations(
            create_turns_df(spark, rows[::-1]), template=COMPACT_TEMPLATE
        )
        .orderBy("conv_id")
        .collect()
    )
    assert [
        (row.text, row.n_merged, row.n_relabelled, row.n_inserted, row.cost)
        for row in result
    ] == [
        ("<system>é0|<user>é1|<assistant>é2|", 0, 0, 0, 0),
        ("<user>é0+é1|<assistant>é2|", 1, 0, 0, 1),
        ("<user>|<assistant>é0|", 0, 0, 1, 2),
        ("<user>é0|<assistant>é1|<user>é2|<assistant>|", 0, 0, 1, 2),
        ("<user>é0|<assistant>é1|<user>é2|<assistant>é3|", 0, 1, 0, 3),
        ("<user>é0|<assistant>é1|", 0, 1, 0, 1),
    ]
    trained_texts = [
        " ".join(row.text[start:end] for start, end in row.trained_spans)
        for row in result
    ]
    assert trained_texts == ["é2", "é2", "é0", "é1", "é1 é3", "é1"]


@pytest.mark.parametrize(
    "number", [lambda turn: turn - 40, lambda turn: turn // 70, lambda turn: None]
)
def test_splitting_long_conversation_preserves_repair_cost(
    spark, many_partitions, number
):
    rng = Random(3)
    turns = create_turns_df(
        spark,
        [
            (None, number(turn), rng.choice([*ROLES, None]), f"t{turn}")
            for turn in range(300)
        ],
    )
    unsplit = format_conversations(turns, template=COMPACT_TEMPLATE).first()
    parts = (
        format_conversations(turns, template=COMPACT_TEMPLATE, turns_per_part=16)
        .orderBy("part")
        .collect()
    )
    text = "".join(part.text for part in parts)
    assert [part.part for part in parts] == list(range(len(parts))) and max(
        part.n_turns for part in parts
    ) <= 16
    assert sum(part.cost for part in parts) == unsplit.cost
    assert (
        re.findall(r"t\d+", text) == re.findall(r"t\d+", unsplit.text)
        and unsplit.n_turns == 300
    )
    assert re.fullmatch(
        r"(<system>[t\d+]*\|)?(<user>[t\d+]*\|<assistant>[t\d+]*\|)+", text
    )


def test_duplicate_rows_do_not_create_extra_parts(spark):
    turns = spark.range(40_960).selectExpr(
        "0 AS conv_id", "id div 2 AS turn", "'user' AS role", "'hello' AS text"
    )
    assert collect_sorted_rows(format_conversations(turns), "part", "n_turns") == [
        (part, 512) for part in range(40)
    ]


def test_handles_edge_case_rows(spark):
    long_text = "x" * 3_000_000
    rows = [
        (None, None, None, None),
        *[(1, 0, " USER ", "twice")] * 2,
        (1, 0, "assistant", "tie"),
        (1, None, "assistant", "last"),
        (2, 7, "user", ""),
        (2, 2**40, "narrator", long_text),
    ]
    turns = with_conflicting_columns(create_turns_df(spark, rows))
    assert collect_sorted_rows(
        format_conversations(turns, template=COMPACT_TEMPLATE), "conv_id", "text"
    ) == [
        (None, "<user>|<assistant>|"),
        (1, "<user>twice|<assistant>tie+last|"),
        (2, f"<user>|<assistant>{long_text}|"),
    ]
    assert format_conversations(turns.limit(0)).count() == 0


def test_repaired_sample_conversations_have_all_turns_and_valid_role_order(spark):
    result = queries.chat_role_repair(spark, get_data_dir("sf0.01")).collect()
    assert (
        sum(row.n_turns for row in result)
        == read_sample_table(spark, "conversations").count()
    )
    assert all(
        re.fullmatch("s?(ua)+", "".join(role[0] for role in row.roles))
        for row in result
    )

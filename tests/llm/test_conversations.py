"""Test conversation repair against an exhaustive search. All chat turns are synthetic."""

import heapq
import itertools
import random
import re

import pytest

from forumlens.llm.conversations import (
    repair_conversations,
    build_repair_report,
    explode_repaired_turns,
)
from forumlens.llm.kernels.repair_grammar import (
    END,
    EditCosts,
    Parser,
    goals,
    ranked,
    repair,
)
from forumlens.runtime import materialize
from tests.llm import corpus
from tests.support import assert_same_rows, physical_plan

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLE_NAMES = {"u": "user", "a": "assistant"}


def find_min_cost_repair(turns, faults, costs=EditCosts()):
    """Return (cost, audit, repaired turns) by searching edit scripts in (cost, audit) order."""
    queue, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, n_read, repaired = heapq.heappop(queue)
        initials = "".join(role[:1] or "?" for role, _ in repaired)
        if n_read == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, list(repaired)
        if (
            not re.fullmatch("s?(ua)*u?", initials)
            or (n_read, initials[-1:]) in visited
        ):
            continue
        visited.add((n_read, initials[-1:]))
        edits = [(costs.insert, "I", 0, [(name, "")]) for name in ROLE_NAMES.values()]
        if n_read < len(turns):
            edits.append((costs.delete, "D", 1, []))
            if faults[n_read] in (None, "truncated"):
                penalty, text = costs.truncated * bool(faults[n_read]), turns[n_read][1]
                edits.append((penalty, "K", 1, [turns[n_read]]))
                edits += [
                    (costs.rerole + penalty, "R", 1, [(name, text)])
                    for name in ROLE_NAMES.values()
                ]
        for edit_cost, edit_code, n_consumed, added in edits:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    audit + edit_code,
                    n_read + n_consumed,
                    (*repaired, *added),
                ),
            )


def reference_repair(rows):
    """Return the report metrics and repaired turns for one conversation's (turn, role, text) rows."""
    ordered = sorted(
        (turn is not None, turn or 0, role or "", text or "")
        for turn, role, text in rows
    )
    turns, faults = [row[2:] for row in ordered], []
    for i, (_, text) in enumerate(turns):
        last_char = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        fault_flags = {
            "blank": not last_char,
            "duplicate": turns[i] in turns[:i],
            "truncated": last_char not in ".!?",
        }
        faults.append(next((name for name in fault_flags if fault_flags[name]), None))
    turn_numbers = {turn for turn, *_ in rows if turn is not None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    illegal_transitions = sum(
        a[:1] + b[:1] not in ("su", "ua", "au")
        for (a, _), (b, _) in itertools.pairwise(turns)
    )
    cost, audit, repaired = find_min_cost_repair(turns, faults)
    return (
        gaps,
        *map(faults.count, ("blank", "duplicate", "truncated")),
        illegal_transitions,
        cost,
        audit,
    ), repaired


def make_edge_case_turns():
    rng = random.Random(0)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "agent", "User", "", None]
    texts = [
        *corpus.EDGE_CASE_TEXTS[:12],
        "Yes.",
        "Why? \n",
        "No!\xa0",
        *(f"Line {n}." for n in range(40)),
    ]
    sizes = {None: 3, -1: 150, **{conv_id: rng.randint(1, 9) for conv_id in range(150)}}
    rows = [
        (
            conv_id,
            rng.choice([None, *range(2 * size)]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id, size in sizes.items()
        for _ in range(size)
    ]
    return [
        *rows,
        *rows[::20],
        *[(-2, 1, "user", "Again.")] * 30,
        (-3, 0, "user", "long " * 200_000 + "."),
    ]


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=1, delete=0, insert=1, truncated=5)]
)
def test_parser_finds_min_cost_edit_script_for_whole_and_chunked_input(costs):
    rng, parser = random.Random(0), Parser(costs)
    short_inputs = (
        "".join(symbols)
        for length in range(4)
        for symbols in itertools.product("suaoSUAx", repeat=length)
    )
    for terminals in (
        *short_inputs,
        *(
            "".join(rng.choices("suuuaaaoUAx", k=rng.randint(4, 60)))
            for _ in range(150)
        ),
    ):
        faults = [
            "blank" if symbol == "x" else "truncated" if symbol.isupper() else None
            for symbol in terminals
        ]
        cost, audit, repaired = find_min_cost_repair(
            [(symbol.lower(), "") for symbol in terminals], faults, costs
        )
        actual = repair(parser.parse(terminals + END), None)
        assert (*actual[:2], actual[3]) == (
            cost,
            audit,
            "".join(role[0] for role, _ in repaired),
        )
        cells = [
            parser.parse(piece)
            for piece in re.findall(r"[^$]{1,3}\$?|\$", terminals + END)
        ]
        assert (
            "".join(
                cell[goal][1] for cell, goal in zip(cells, goals([*map(ranked, cells)]))
            )
            == audit
        )


@pytest.mark.parametrize("piece_bytes", [1 << 30, 1_500])
def test_edge_case_repairs_match_reference_regardless_of_chunk_size(spark, piece_bytes):
    rows, conversations = make_edge_case_turns(), {}
    for conv_id, *row in rows:
        conversations.setdefault(conv_id, []).append(row)
    expected = {
        conv_id: reference_repair(conv_rows)
        for conv_id, conv_rows in conversations.items()
    }

    df = corpus.with_clashing_columns(
        spark.createDataFrame(rows, TURNS_SCHEMA).selectExpr(
            "*", "1 AS piece", "2 AS cost"
        )
    )
    pieces_df = materialize(
        repair_conversations(df.coalesce(2), piece_bytes=piece_bytes)
    )
    assert (pieces_df.count() > len(expected)) == (piece_bytes == 1_500)
    assert_same_rows(
        build_repair_report(pieces_df),
        [(conv_id, *metrics) for conv_id, (metrics, _) in expected.items()],
    )
    repaired = {conv_id: [] for conv_id in expected}
    for turn in explode_repaired_turns(pieces_df).orderBy("piece", "place").collect():
        repaired[turn.conv_id].append((turn.role, turn.text))
    assert repaired == {conv_id: turns for conv_id, (_, turns) in expected.items()}


def test_repair_tracks_turn_provenance_with_single_shuffle(spark):
    rows = [
        (1, 3, "assistant", "Hello."),
        (1, 4, "tool", "Go on."),
        (1, 5, "assistant", "Done."),
    ]
    turns_df = explode_repaired_turns(
        repair_conversations(spark.createDataFrame(rows, TURNS_SCHEMA))
    )
    plan = physical_plan(turns_df)
    assert plan.count("Exchange") == plan.count("ArrowEvalPython") == 1, plan
    expected = [
        (None, "user", "I"),
        (3, "assistant", "K"),
        (4, "user", "R"),
        (5, "assistant", "K"),
    ]
    assert turns_df.select("turn", "role", "edit").collect() == expected


def test_empty_input_returns_empty_report(spark):
    assert build_repair_report(
        repair_conversations(spark.createDataFrame([], TURNS_SCHEMA))
    ).isEmpty()

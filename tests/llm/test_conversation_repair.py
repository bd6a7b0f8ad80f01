"""Tests for conversation repair. All conversations here, including their defects, are synthetic."""

import hashlib
import heapq
import itertools
import random
import re
import tracemalloc
from collections import defaultdict

import pytest

from funnelcast.llm import queries
from funnelcast.llm.conversation_repair import (
    RepairSettings,
    repair_conversations,
    build_repair_report,
    explode_repaired_turns,
)
from funnelcast.llm.edit_search import (
    END,
    ZERO_COSTS,
    START,
    EditCosts,
    find_min_cost_moves,
)
from funnelcast.operators.frames import create_small_dataframe
from funnelcast.runtime import checkpoint
from tests.llm.samples import random_text, read_sample_rows, with_colliding_columns
from tests.support import assert_same_rows, get_data_dir, get_physical_plan

SCHEMA = "conv_id long, turn long, role string, text string"
COSTS = EditCosts()


def edge_case_turns() -> list[tuple]:
    rng, rows = random.Random(0), []
    for conv_id, num_turns in [
        *enumerate(rng.choices(range(1, 8), k=150)),
        (None, 60),
        (-1, 400),
    ]:
        for i in range(num_turns):
            role = rng.choice(
                [
                    "user",
                    "assistant",
                    "user",
                    "assistant",
                    "system",
                    "tool",
                    "agent",
                    "User",
                    "",
                    None,
                ]
            )
            text = rng.choice(
                [None, " \t\n", "Same.", "cut", f"{i}! \r", f"{i}?", f"é{i}.", f"{i}. "]
            )
            rows += [
                (conv_id, rng.choice([i, i, i, 3 * i, None]), role, text)
            ] * rng.choice([1, 1, 1, 1, 2])
    long_text = random_text(60_000, 1)
    rows += [
        (-2, i, "user", text)
        for i, text in enumerate([long_text + ".", long_text + "!", long_text + "."])
    ]
    return (
        rows
        + [(-3, None, "user", "")] * 40
        + [(-4, 0, "system", "Rules."), (-5, 2**62, "user", "Far.")]
    )


def brute_force_repair(
    turns: list[tuple], defects: list[str | None], costs: EditCosts
) -> tuple[int, str, tuple]:
    """Find the minimum-cost edit script by uniform-cost search, breaking ties lexicographically.

    Search states are deduplicated by input position and last role.
    """
    heap, visited = [(0, "", 0, ())], set()
    while True:
        cost, edit_script, position, repaired = heapq.heappop(heap)
        role_initials = "".join(role[:1] or "?" for role, _ in repaired)
        if position == len(turns) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, edit_script, repaired
        if (
            not re.fullmatch("s?(ua)*u?", role_initials)
            or (position, role_initials[-1:]) in visited
        ):
            continue
        visited.add((position, role_initials[-1:]))
        transitions = [
            (costs.insert, "I", 0, [(role, "")]) for role in ("user", "assistant")
        ]
        if position < len(turns):
            transitions.append((costs.delete, "D", 1, []))
            if defects[position] in (None, "truncated"):
                penalty = costs.truncated * bool(defects[position])
                transitions.append((penalty, "K", 1, [turns[position]]))
                transitions += [
                    (penalty + costs.rerole, "R", 1, [(role, turns[position][1])])
                    for role in ("user", "assistant")
                ]
        for edit_cost, edit, consumed, emitted in transitions:
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    edit_script + edit,
                    position + consumed,
                    (*repaired, *emitted),
                ),
            )


def brute_force_report(
    rows: list[tuple], costs: EditCosts = COSTS, expected=()
) -> list[tuple]:
    conversations = defaultdict(list, {conv_id: [] for conv_id in expected})
    report = []
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, conv_rows in conversations.items():
        turn_numbers, turns, defects = (
            {row[1] for row in conv_rows if row[0]},
            [row[2:] for row in sorted(conv_rows)],
            [],
        )
        for i, (role, text) in enumerate(turns):
            last_char = text.strip(" \t\n\x0b\x0c\r")[-1:]
            defect_flags = {
                "blank": not last_char,
                "duplicate": (role, text) in turns[:i],
                "truncated": last_char not in ".!?",
            }
            defects.append(next(filter(defect_flags.get, defect_flags), None))
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        illegal_transitions = sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au")
            for a, b in itertools.pairwise(turns)
        )
        cost, edit_script, repaired = brute_force_repair(turns, defects, costs)
        digest = hashlib.sha256(
            "\n".join(f"{role}:{text}" for role, text in repaired).encode()
        ).hexdigest()
        defect_counts = map(defects.count, ("blank", "duplicate", "truncated"))
        report.append(
            (
                conv_id,
                gaps,
                *defect_counts,
                illegal_transitions,
                cost,
                edit_script,
                digest,
            )
        )
    return report


@pytest.mark.parametrize(
    "costs", [COSTS, EditCosts(rerole=5, delete=2, insert=1, truncated=3)]
)
def test_search_finds_min_cost_script_with_lexicographic_tie_break(costs):
    for symbols in (
        "".join(chars)
        for length in range(5)
        for chars in itertools.product("suaoSUAx", repeat=length)
    ):
        defects = [
            "blank" if symbol == "x" else "truncated" if symbol.isupper() else None
            for symbol in symbols
        ]
        moves = list(find_min_cost_moves(symbols + END, START, ZERO_COSTS, costs))
        actual = sum(move.cost for move in moves), "".join(move.edits for move in moves)
        assert (
            actual
            == brute_force_repair(
                [(symbol.lower(), "") for symbol in symbols], defects, costs
            )[:2]
        )


def test_search_peak_memory_is_under_half_a_byte_per_row():
    symbols = "uuaxA" * 40_000 + END
    tracemalloc.start()
    assert sum(
        1 for _ in find_min_cost_moves(symbols, START, ZERO_COSTS, COSTS)
    ) == len(symbols)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < len(symbols) / 2


def test_edge_case_report_matches_brute_force_and_includes_all_expected_ids(spark):
    rows = edge_case_turns()
    expected_ids = [None, 3, 999, 999]
    repairs = repair_conversations(
        with_colliding_columns(create_small_dataframe(spark, rows, SCHEMA))
    )
    report = build_repair_report(
        repairs,
        create_small_dataframe(
            spark, [(conv_id,) for conv_id in expected_ids], "conv_id long"
        ),
    )
    assert_same_rows(report, brute_force_report(rows, expected=expected_ids))


def test_split_conversation_repair_matches_unsplit_and_is_well_formed(
    spark, heavy_routes
):
    turns = create_small_dataframe(spark, edge_case_turns(), SCHEMA)
    repairs = checkpoint(repair_conversations(turns, RepairSettings(part_turns=2)))
    assert repairs.selectExpr("max(parts)").first()[0] > 15
    assert_same_rows(
        build_repair_report(repairs), brute_force_report(edge_case_turns())
    )
    repaired_turns = explode_repaired_turns(repairs)
    assert_same_rows(
        repaired_turns, explode_repaired_turns(repair_conversations(turns))
    )
    assert_same_rows(
        repair_conversations(repaired_turns).select("gaps", "illegal").distinct(),
        [(0, 0)],
    )


def test_gap_count_saturates_at_max_long(spark):
    turns = create_small_dataframe(
        spark, [(1, -(2**63), "user", "A."), (1, 2**63 - 1, "assistant", "B.")], SCHEMA
    )
    assert_same_rows(
        repair_conversations(turns).select("gaps", "audit"), [(2**63 - 1, "KK")]
    )


def test_sample_conversations_match_brute_force_with_one_shuffle(spark, large_inputs):
    report = queries.repair_audit(spark, get_data_dir("sf0.01"))
    assert_same_rows(
        report,
        brute_force_report(
            [tuple(row.values()) for row in read_sample_rows("conversations")]
        ),
    )
    assert get_physical_plan(report).count("Exchange") == 1


def test_empty_input_returns_no_rows(spark):
    repairs = repair_conversations(create_small_dataframe(spark, [], SCHEMA))
    assert (
        build_repair_report(repairs).collect()
        == explode_repaired_turns(repairs).collect()
        == []
    )

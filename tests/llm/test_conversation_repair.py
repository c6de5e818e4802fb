"""Test conversation repair against a brute-force search. Turns are synthetic, many malformed."""

import heapq
import random
import re
from collections import Counter, defaultdict
from itertools import pairwise, product

import numpy as np
import pytest

from claimroles.errors import SettingError
from claimroles.llm import turn_edits
from claimroles.llm.conversation_repair import (
    COUNT_COLUMNS,
    repair_conversations,
    explode_repaired_turns,
)
from claimroles.llm.least_paths import LexicographicMinPaths
from claimroles.llm.turn_edits import FREE_STATE, EditCosts, EditGraph
from claimroles.llm.workers import sizes_to_offsets
from tests.helpers import bag, largest_task_share, settings
from tests.llm.helpers import with_clashing_columns
from tests.test_large_groups import NOTHING_BROADCAST

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def brute_force_edits(rows, costs=EditCosts(delete=4, insert=3, rerole=3, truncated=3)):
    """Return the minimum ``(cost, edit_script, repaired)`` found by best-first search.

    Each input row is a ``(role, text, defect)`` tuple.
    """
    queue, visited = [(0, "", (), 0)], set()
    while True:
        cost, edit_script, repaired, position = heapq.heappop(queue)
        initials = "".join(role[:1] or "?" for role, _ in repaired)
        if position == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, edit_script, list(repaired)
        if (
            not re.fullmatch("s?(ua)*u?", initials)
            or (position, initials[-1:]) in visited
        ):
            continue
        visited.add((position, initials[-1:]))
        candidates = [
            ("I", costs.insert, [(role, "")]) for role in ("user", "assistant")
        ]
        for role, text, defect in rows[position : position + 1]:
            candidates.append(("D", costs.delete, []))
            if defect in (None, "truncated"):
                penalty = costs.truncated * (defect == "truncated")
                candidates.append(("K", penalty, [(role, text)]))
                for new_role in ("user", "assistant"):
                    candidates.append(("R", costs.rerole + penalty, [(new_role, text)]))
        for edit, edit_cost, turns in candidates:
            state = (
                cost + edit_cost,
                edit_script + edit,
                (*repaired, *turns),
                position + (edit != "I"),
            )
            heapq.heappush(queue, state)


def reference_repairs(rows):
    """Map each conversation ID to its five defect counts, cost, edit script and repaired turns."""
    conversations, repairs = defaultdict(list), {}
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is not None, turn, role or "", text or ""))
    for conv_id, conv_rows in conversations.items():
        classified = []
        for *_, role, text in sorted(conv_rows):
            last_char = text.strip(" \t\n\v\f\r")[-1:]
            defects = {
                "blank": not last_char,
                "duplicate": (role, text) in [row[:2] for row in classified],
                "truncated": last_char not in ".!?",
            }
            classified.append((role, text, next(filter(defects.get, defects), None)))
        turns = {turn for has_turn, turn, *_ in conv_rows if has_turn}
        counts = Counter(defect for *_, defect in classified)
        repairs[conv_id] = (
            max(turns) - min(turns) + 1 - len(turns) if turns else 0,
            *(counts[defect] for defect in ("blank", "duplicate", "truncated")),
            sum(
                a[0][:1] + b[0][:1] not in ("su", "ua", "au")
                for a, b in pairwise(classified)
            ),
            *brute_force_edits(classified),
        )
    return repairs


def collect_repairs(repairs):
    segments_by_conv = defaultdict(list)
    for row in sorted(repairs.collect(), key=lambda row: row.segment):
        segments_by_conv[row.conv_id].append(row)
    return {
        conv_id: (
            *(sum(row[name] for row in segments) for name in (*COUNT_COLUMNS, "cost")),
            "".join(edit.edit for row in segments for edit in row.edits),
            [
                (edit.role, edit.text)
                for row in segments
                for edit in row.edits
                if edit.edit != "D"
            ],
        )
        for conv_id, segments in segments_by_conv.items()
    }


@pytest.mark.parametrize(
    "prices",
    [
        EditCosts(),
        EditCosts(delete=9, insert=1, rerole=7),
        EditCosts(delete=1, insert=5, truncated=0),
    ],
    ids=["usual", "cheap insertions", "cheap deletions"],
)
def test_edits_match_brute_force_for_all_short_sequences(prices):
    defects = {0: None, turn_edits.TRUNCATED: "truncated"}
    row_by_kind = {
        role_index + offset: (role, "", defect)
        for role_index, role in enumerate([*turn_edits.ROLES, "tool"])
        for offset, defect in defects.items()
    } | {turn_edits.UNUSABLE: ("system", "", "blank")}
    sequences = [
        seq for length in range(5) for seq in product(row_by_kind, repeat=length)
    ]
    free_states = np.full(len(sequences), FREE_STATE)
    kinds = np.array([kind for seq in sequences for kind in seq])

    graph = EditGraph(
        kinds, sizes_to_offsets(list(map(len, sequences))), free_states, prices
    )
    costs, edits, offsets = graph.least_edits(free_states)

    edit_scripts = [
        "".join(edits["edit"][start:end]) for start, end in pairwise(offsets)
    ]
    assert list(zip(costs, edit_scripts)) == [
        brute_force_edits([row_by_kind[kind] for kind in seq], prices)[:2]
        for seq in sequences
    ]


def test_ranks_follow_lexicographic_path_order():
    rng, n_nodes = np.random.default_rng(0), 300
    heads = np.minimum(
        np.arange(n_nodes)[:, None] + rng.integers(1, 3, (n_nodes, 2)), n_nodes - 1
    )
    has_arc = (rng.random((n_nodes, 2)) < [0.9, 1]) & (
        np.arange(n_nodes) < n_nodes - 1
    )[:, None]
    min_paths = {}
    for node in reversed(range(n_nodes)):
        arcs = np.flatnonzero(has_arc[node])
        min_paths[node] = min(
            ([label, *min_paths[heads[node, label]]] for label in arcs), default=[]
        )

    paths = LexicographicMinPaths(has_arc, heads)

    sorted_paths = sorted(set(map(tuple, min_paths.values())))
    assert paths.ranks.tolist() == [
        sorted_paths.index(tuple(min_paths[node])) for node in range(n_nodes)
    ]
    assert paths.letters[paths.walk(np.array([0]))[0]].tolist() == min_paths[0]


@pytest.fixture(scope="module")
def damaged():
    rng, rows = random.Random(0), []
    roles = ["user", "assistant"] * 6 + [
        "system",
        "system",
        "tool",
        "User",
        "admin",
        "",
        None,
    ]
    for conv_id in [None, *range(200)]:
        for turn in range(rng.choice([1, 2, 3, 5, 8, 30])):
            texts = [f"Turn {turn}.", f"Turn {turn}?\x0b "] * 4 + [
                "Again!",
                "cut",
                "é.\xa0",
                " \n",
            ]
            row = (rng.choice([turn] * 6 + [2 * turn, None]), rng.choice(roles))
            rows += [(conv_id, *row, rng.choice([*texts, None]))] * rng.choice(
                [1] * 9 + [2]
            )
    rows += [
        (-1, -(2**63), "user", "long " * 200_000),
        (-1, 2**63 - 1, "assistant", "Yes."),
    ]
    rows += [(-2, turn, "user", "") for turn in range(7)]
    return rows + [
        (-2, 7 + n, role, f"Late {n}.") for n, role in enumerate(turn_edits.ROLES)
    ]


@pytest.mark.parametrize("segment_rows", [4096, 3])
def test_edge_case_rows_with_and_without_segmentation(spark, damaged, segment_rows):
    turns = spark.createDataFrame(damaged, SCHEMA)
    turns = with_clashing_columns(
        turns, "rows", "position", "count", "cost", "conversation"
    )

    repairs = repair_conversations(turns, segment_rows=segment_rows)

    expected = reference_repairs(damaged)
    assert collect_repairs(repairs) == expected
    assert bag(explode_repaired_turns(repairs)) == Counter(
        (key, turn, *row)
        for key, (*_, rows) in expected.items()
        for turn, row in enumerate(rows)
    )


def test_long_conversation_with_many_duplicates_avoids_task_skew(spark):
    turns = spark.range(60_000).selectExpr(
        "1L AS conv_id",
        "least(id, 39999) AS turn",
        "if(turn % 2 = 0 OR turn = 20001, 'user', 'assistant') AS role",
        "'Turn ' || turn || '.' AS text",
    )

    with settings(spark, NOTHING_BROADCAST):
        repairs = repair_conversations(turns, segment_rows=250)

        assert largest_task_share(repairs) < 0.25
        *counts, edit_script, _ = collect_repairs(repairs)[1]
    assert counts == [0, 0, 20_000, 0, 20_002, 80_003]
    assert edit_script == "K" * 20_001 + "R" + "K" * 19_998 + "D" * 20_000


def test_custom_costs_change_selected_edits(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Anyone?")], SCHEMA)

    assert collect_repairs(repair_conversations(turns))[1][5:7] == (3, "KI")
    assert collect_repairs(repair_conversations(turns, EditCosts(insert=9)))[1][
        5:7
    ] == (4, "D")


def test_empty_input_and_invalid_costs(spark):
    repairs = repair_conversations(spark.createDataFrame([], SCHEMA))

    assert repairs.collect() == explode_repaired_turns(repairs).collect() == []
    with pytest.raises(SettingError):
        EditCosts(insert=0)

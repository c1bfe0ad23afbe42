"""Tests for conversation repair. All chat turns are synthetic."""

import heapq
import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import pairwise, product
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm.conversation_repair import FAULTS, ConversationRepair
from footfall.llm.edit_paths import (
    EMPTY,
    END,
    STATES,
    EditCosts,
    EditPaths,
    find_boundary_states,
)
from tests.llm.corpus import create_df, with_clashing_columns

SCHEMA = "conv_id long, turn long, role string, text string"
COSTS = st.builds(
    EditCosts,
    st.integers(1, 6),
    st.integers(1, 4),
    st.integers(2, 5),
    st.integers(0, 5),
)


def brute_force_audit(symbols, costs):
    """Return the minimum `(cost, audit)` over all valid edit scripts with at most two consecutive insertions."""
    candidates = []
    for edits, insert_counts in product(
        product("DKR", repeat=len(symbols)), product(range(3), repeat=len(symbols) + 1)
    ):
        audit = "".join(
            "I" * count + edit for count, edit in zip(insert_counts, [*edits, ""])
        )
        remaining_symbols = iter(symbols)
        role_initials = ""
        cost = 0
        for op in audit:
            symbol = "" if op == "I" else next(remaining_symbols)
            cost += {"D": costs.delete, "I": costs.insert, "K": 0, "R": costs.rerole}[
                op
            ]
            if op != "D":
                cost += costs.truncated * symbol.isupper()
                role_initials += (
                    symbol.lower()
                    if op == "K" or symbol == "-"
                    else "a" if role_initials[-1:] == "u" else "u"
                )
        if re.fullmatch("(s?(ua)+)?", role_initials):
            candidates.append((cost, audit))
    return min(candidates)


def reference_repair(rows):
    """Repair `(turn, role, text)` rows by best-first search; return the report and the repaired `(role, text)` turns."""
    rows = sorted(
        (turn is not None, turn, role or "", text or "") for turn, role, text in rows
    )
    messages = [row[2:] for row in rows]
    turn_numbers = {row[1] for row in rows} - {None}
    faults = []
    for pos, (role, text) in enumerate(messages):
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        fault_conditions = [
            not last_char,
            (role, text) in messages[:pos],
            last_char not in ".!?",
            True,
        ]
        faults.append([*FAULTS, None][fault_conditions.index(True)])

    frontier, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, pos, role_initials, turns = heapq.heappop(frontier)
        if (
            not re.fullmatch("s?(ua)*u?", role_initials)
            or (pos, role_initials[-1:]) in visited
        ):
            continue
        visited.add((pos, role_initials[-1:]))
        if pos == len(messages) and re.fullmatch("(s?(ua)+)?", role_initials):
            break
        transitions = [(3, "I", role, "") for role in ("user", "assistant")]
        if pos < len(messages):
            heapq.heappush(
                frontier, (cost + 4, audit + "D", pos + 1, role_initials, turns)
            )
            if faults[pos] in (None, "truncated"):
                penalty = 3 * bool(faults[pos])
                transitions += [
                    (3 + penalty, "R", role, messages[pos][1])
                    for role in ("user", "assistant")
                ]
                transitions.append((penalty, "K", *messages[pos]))
        for op_cost, op, role, text in transitions:
            next_state = (
                pos + (op != "I"),
                role_initials + (role[:1] or "?"),
                (*turns, (role, text)),
            )
            heapq.heappush(frontier, (cost + op_cost, audit + op, *next_state))

    num_missing_turns = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    num_invalid_transitions = sum(
        a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(messages)
    )
    return (
        num_missing_turns,
        *map(faults.count, FAULTS),
        num_invalid_transitions,
        cost,
        audit,
    ), turns


def hash_turns(turns):
    return sha256(
        "\n".join(f"{role}:{text}" for role, text in turns).encode()
    ).hexdigest()


@settings(database=None, deadline=None, max_examples=150)
@given(st.text("suaoSUAO-", max_size=3), COSTS)
def test_minimum_weight_path_matches_brute_force(symbols, costs):
    paths = EditPaths(symbols + END, EMPTY, costs)
    assert (paths.cost(EMPTY), paths.audit(EMPTY)) == brute_force_audit(symbols, costs)


def test_weight_encodes_cost_followed_by_padded_audit():
    paths = EditPaths("a-u" + END, EMPTY, EditCosts())
    assert (paths.cost(EMPTY), paths.audit(EMPTY)) == (10, "IKDKI")
    assert paths.weights == {EMPTY: 10 * 8**8 + 0o23132000}


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(st.text("suuaaoUA-", min_size=1, max_size=5), min_size=1, max_size=6),
    COSTS,
)
def test_segmentation_does_not_change_edits(segments, costs):
    segments[-1] += END
    weight_tables = [
        [
            EditPaths(symbols, entry_state, costs).short_weights()
            for entry_state in STATES
        ]
        for symbols in segments
    ]
    boundary_states = pairwise(find_boundary_states(reversed(weight_tables)))
    audits = [
        EditPaths(symbols, entry_state, costs).audit(exit_state)
        for symbols, (entry_state, exit_state) in zip(segments, boundary_states)
    ]
    assert "".join(audits) == EditPaths("".join(segments), EMPTY, costs).audit(EMPTY)


@pytest.mark.parametrize("segment_rows", [1024, 3])
def test_repair_matches_reference_on_edge_cases(spark, segment_rows):
    rng = Random(0)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "User", "us", "", None]
    texts = [
        None,
        "",
        " \t\n\v\f\r",
        "\u00a0",
        "Yes.",
        "Yes. \n",
        "No",
        "é🙂?",
        "So!\u2028",
        "a.b",
        "Hi!",
    ]
    rows = [
        (
            conv_id,
            rng.choice([None, *range(-2, 12)]),
            rng.choice(roles),
            rng.choice([*texts, f"{n}."] * 2),
        )
        for conv_id in [None, *range(150)]
        for n in range(rng.randint(1, 12))
    ]
    rows += [
        (200, 0, "user", "long " * 400_000 + "?"),
        (200, 1, "assistant", " " * 1_000_000 + "x"),
    ]
    rows += [(201, None, "user", "Again.")] * 40 + [
        (202, n, roles[n % 2], f"{n % 250}.") for n in range(300)
    ]
    conversations = defaultdict(list)
    for conv_id, *row in rows:
        conversations[conv_id].append(row)
    expected = {
        conv_id: reference_repair(conv_turns)
        for conv_id, conv_turns in conversations.items()
    }

    turns_df = with_clashing_columns(
        create_df(spark, rows, SCHEMA), "conversation", "segment", "audit"
    )
    repair = ConversationRepair(turns_df, segment_rows=segment_rows)
    assert Counter(map(tuple, repair.report().collect())) == Counter(
        (conv_id, *reference[0]) for conv_id, reference in expected.items()
    )
    expected_digests = [
        (conv_id, hash_turns(reference[1])) for conv_id, reference in expected.items()
    ]
    assert Counter(map(tuple, repair.digests().collect())) == Counter(expected_digests)
    expected_turns = [
        (conv_id, turn_number, *turn)
        for conv_id, reference in expected.items()
        for turn_number, turn in enumerate(reference[1])
    ]
    assert Counter(map(tuple, repair.turns().collect())) == Counter(expected_turns)


def test_large_conversation_is_repaired_in_bounded_segments(spark):
    role_expr = "if(id % 2 = 0, 'user', 'assistant') AS role"
    text_expr = "concat(id, '.') AS text"
    repair = ConversationRepair(
        spark.range(60_000)
        .filter("id != 1024")
        .selectExpr("1 conv_id", "id turn", role_expr, text_expr)
    )
    assert repair.report().collect() == [
        (1, 1, 0, 0, 0, 1, 3, "K" * 1024 + "I" + "K" * 58_975)
    ]
    expected_turns = [
        (("user", "assistant")[n % 2], f"{n}." * (n != 1024)) for n in range(60_000)
    ]
    assert repair.digests().collect() == [(1, hash_turns(expected_turns))]
    assert repair._segments.selectExpr("max(n_turns)").first()[0] == 1025


def test_empty_input_returns_no_rows_and_invalid_costs_raise(spark):
    repair = ConversationRepair(create_df(spark, [], SCHEMA))
    assert (
        repair.report().collect()
        == repair.turns().collect()
        == repair.digests().collect()
        == []
    )
    for costs in [{"insert": 1}, {"delete": 0}, {"truncated": -1}]:
        with pytest.raises(ValueError):
            EditCosts(**costs)

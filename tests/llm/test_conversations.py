"""Test conversation repair against an exhaustive edit search, using synthetic conversations."""

import hashlib
import re
from collections.abc import Iterator
from itertools import pairwise, product
from random import Random
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from gaugebook.llm.conversations import (
    plan_repairs,
    repair_conversations,
    explode_repair_steps,
    with_transcript_digests,
)
from gaugebook.llm.repair_automaton import EditCosts, RepairAutomaton
from gaugebook.session import get_parallelism
from tests.llm.support import CONFLICTING_COLUMN_NAMES, LONG_TEXT
from tests.support.compare import assert_same_rows
from tests.support.lab_data import group_by
from tests.support.settings import NO_BROADCAST_CONF, settings

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "o": "tool"}


def enumerate_repairs(
    turns: list[tuple], costs: EditCosts, prefix: tuple = ()
) -> Iterator[tuple]:
    """Yield (cost, audit, result) for each valid repair of the (role, text, fault) turns.

    Consecutive inserts are skipped, except to complete the first exchange after a system turn.
    """
    initials = "".join(role[:1] or "?" for role, _, _ in prefix)
    if not re.fullmatch("s?(ua)*u?", initials):
        return
    if not turns and re.fullmatch("(s?(ua)+)?", initials):
        yield 0, "", prefix
    speakers, edits = ("user", "assistant"), []
    if not prefix or prefix[-1][2] != "I" or initials == "su":
        edits += [("I", costs.insert, turns, (role, "")) for role in speakers]
    if turns:
        (role, text, fault), rest = turns[0], turns[1:]
        edits.append(("D", costs.delete, rest, None))
        if fault in (None, "truncated"):
            penalty = costs.truncated * bool(fault)
            edits.append(("K", penalty, rest, (role, text)))
            edits += [
                ("R", penalty + costs.rerole, rest, (new_role, text))
                for new_role in speakers
            ]
    for op, edit_cost, remaining, turn in edits:
        next_prefix = (*prefix, (*turn, op)) if turn else prefix
        for cost, audit, result in enumerate_repairs(remaining, costs, next_prefix):
            yield edit_cost + cost, op + audit, result


def reference_repair(rows: list[tuple]) -> tuple[tuple, tuple]:
    """Return the expected report and repaired turns for a conversation's (turn, role, text) rows."""
    rows = sorted(
        (turn is not None, turn or 0, role or "", text or "")
        for turn, role, text in rows
    )
    turn_numbers = {turn for has_number, turn, _, _ in rows if has_number}
    turns = []
    for _, _, role, text in rows:
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        faults = {
            "blank": not last_char,
            "duplicate": any(turn[:2] == (role, text) for turn in turns),
            "truncated": last_char not in ".!?",
        }
        turns.append(
            (role, text, next((name for name in faults if faults[name]), None))
        )
    cost, audit, repaired = min(enumerate_repairs(turns, EditCosts()))
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *(
            sum(turn[2] == name for turn in turns)
            for name in ("blank", "duplicate", "truncated")
        ),
        sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)),
        cost,
        audit,
        hashlib.sha256(
            "\n".join(f"{r}:{t}" for r, t, _ in repaired).encode()
        ).hexdigest(),
    ), repaired


def compute_repair_steps(spark, signatures: list[str], costs: EditCosts):
    """Return the repair steps for each signature, using its CRC-32 as the conversation ID."""
    plans = plan_repairs(
        spark.createDataFrame(zip(signatures), "signature string"), costs
    )
    return explode_repair_steps(plans.withColumn("conv_id", F.crc32("signature")))


@pytest.mark.parametrize("costs", [EditCosts(), EditCosts(3, 4, insert=1, truncated=1)])
def test_plan_minimizes_cost_and_breaks_ties_lexicographically(spark, costs):
    signatures = [
        "".join(s) for size in range(4) for s in product("suaoSUAOx", repeat=size)
    ]
    signatures += [
        "".join(Random(seed).choices("suuaaUAox", k=6)) for seed in range(40)
    ]
    automaton, sources = RepairAutomaton(costs), {}
    for signature in sorted(signatures, key=lambda symbols: symbols[::-1]):
        faults = [
            "blank" if s == "x" else "truncated" if s.isupper() else None
            for s in signature
        ]
        turns = [
            (ROLES.get(s.lower(), ""), i, faults[i]) for i, s in enumerate(signature)
        ]
        cost, audit, repaired = min(enumerate_repairs(turns, costs))
        sources[signature] = [
            None if edit == "I" else source for _, source, edit in repaired
        ]
        assert automaton.plan(signature) == (cost, audit)
    suffixes = {
        signature[i:] for signature in signatures for i in range(len(signature) + 1)
    }
    assert automaton.nodes_built == len(suffixes)
    assert_same_rows(
        compute_repair_steps(spark, list(sources), costs).select(
            "conv_id", "new_turn", "position"
        ),
        [
            (crc32(key.encode()), *step)
            for key, positions in sources.items()
            for step in enumerate(positions)
        ],
    )


def test_long_conversation_steps_are_spread_across_all_partitions(spark):
    n_pairs = 50_000
    costs = EditCosts(rerole=9, delete=9, insert=1)
    steps = compute_repair_steps(spark, ["ux" * n_pairs], costs).withColumn(
        "task", F.spark_partition_id()
    )
    steps = steps.toArrow().sort_by("new_turn").to_pydict()
    assert steps["new_turn"] == list(range(2 * n_pairs))
    assert steps["position"] == [
        None if turn % 2 else turn for turn in range(2 * n_pairs)
    ]
    assert steps["due_role"] == ["user", "assistant"] * n_pairs
    assert len(set(steps["task"])) == get_parallelism(spark)


def test_rejects_zero_insert_cost():
    with pytest.raises(ValueError, match="insert"):
        RepairAutomaton(EditCosts(insert=0))


def test_reports_and_turns_match_exhaustive_search(spark):
    rng = Random(1)
    roles = ["user", "assistant"] * 4 + ["system", "agent", "User", "", None]
    texts = [
        "Hi.",
        "Why?\n",
        "Go! \t",
        "é 梦.",
        "So",
        "No.\xa0",
        "a:\nb.",
        " \v",
        "",
        None,
    ]
    rows = [
        (conv_id, *map(rng.choice, ([None, -3, 0, 1, 1, 2, 2**40], roles, texts)))
        for conv_id in [None, *range(150)]
        for _ in range(rng.randint(1, 5))
    ]
    rows += rows[:200:9] + [
        (200, 0, "user", f"{LONG_TEXT} {suffix}.") for suffix in "bca"
    ]
    extra_columns = (
        F.lit(1).alias(name)
        for name in (*CONFLICTING_COLUMN_NAMES, "digest", "fault", "row", "audit")
    )
    turns = spark.createDataFrame(rows, TURN_SCHEMA).select("*", *extra_columns)
    chats = {999: []} | group_by(rows, lambda row: row[0])
    expected = {
        conv_id: reference_repair([row[1:] for row in chat])
        for conv_id, chat in chats.items()
    }

    with settings(spark, NO_BROADCAST_CONF):
        conv_ids_df = spark.createDataFrame([[999], [999], [1]], ["conv_id"])
        repair = repair_conversations(turns, conv_ids_df)
        reports = [(conv_id, *report) for conv_id, (report, _) in expected.items()]
        assert_same_rows(with_transcript_digests(repair), reports)
        assert_same_rows(
            repair.turns,
            [
                (key, i, *turn)
                for key, (_, repaired) in expected.items()
                for i, turn in enumerate(repaired)
            ],
        )


def test_handles_skewed_conversation_with_many_duplicates(spark):
    valid_turns = [
        (1, turn, ROLES["ua"[turn % 2]], f"Turn {turn}.") for turn in range(12_000)
    ]
    duplicates = [valid_turns[5_000]] * 6_000
    turns = spark.createDataFrame(
        [*duplicates, *reversed(valid_turns), (2, 0, "system", "Alone.")], TURN_SCHEMA
    )
    transcript = "\n".join(
        f"{role}:{text}" for _, _, role, text in valid_turns
    ).encode()
    audit = "K" * 5_001 + "D" * 6_000 + "K" * 6_999
    assert sorted(with_transcript_digests(repair_conversations(turns)).collect()) == [
        (
            1,
            0,
            0,
            6_000,
            0,
            6_000,
            12_000,
            audit,
            hashlib.sha256(transcript).hexdigest(),
        ),
        (2, 0, 0, 0, 0, 0, 2, "D", hashlib.sha256().hexdigest()),
    ]


def test_empty_input_returns_empty_results(spark):
    repair = repair_conversations(spark.createDataFrame([], TURN_SCHEMA))
    assert repair.turns.collect() == with_transcript_digests(repair).collect() == []

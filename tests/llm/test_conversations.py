"""Conversation repair against an exhaustive search (all turns made up for the test)."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import re

import pytest

from starloom.llm.conversations import cheapest_edits, conversation_digests, plan_repairs, repaired_turns
from tests.compare import plan_text


def search(turns: str) -> tuple[int, str]:
    """Cheapest edits, tried in the order of their cost and then of their letters."""
    heap = [(0, "", 0, "")]
    while True:
        cost, audit, at, out = heapq.heappop(heap)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", out):
            return cost, audit
        if len(out) > len(turns) + 2:
            continue
        for role in "ua":
            heapq.heappush(heap, (cost + 5, audit + "I", at, out + role))
        if at < len(turns):
            heapq.heappush(heap, (cost + 2, audit + "D", at + 1, out))
            if turns[at] != "-":
                extra = 5 * turns[at].isupper()
                heapq.heappush(heap, (cost + extra, audit + "K", at + 1, out + turns[at].lower()))
                for role in "ua":
                    heapq.heappush(heap, (cost + extra + 1, audit + "R", at + 1, out + role))


@pytest.mark.parametrize("length", range(4))
def test_cheapest_edits_agree_with_exhaustive_search(length):
    for turns in itertools.product("suaSUAx-", repeat=length):
        assert cheapest_edits("".join(turns)) == search("".join(turns)), turns


@pytest.mark.parametrize("turns", ["uauAua", "suuaaU", "aasuxu", "UAUAs-", "u-UasA"])
def test_longer_conversations(turns):
    assert cheapest_edits(turns) == search(turns)


def test_very_long_conversation():
    cost, audit = cheapest_edits("ua" * 20_000 + "u")
    assert (cost, len(audit)) == (2, 40_001)


COLUMNS = "conv_id long, turn long, role string, text string, audit int"
TURNS = [
    (1, 0, "system", "Be brief.", 0), (1, 1, "user", "Hello?", 0), (1, 2, "assistant", "Hi!", 0),
    (2, 0, "user", "Hello?", 0), (2, 1, "user", "Hello?", 0), (2, 4, "assistant", "Hi! ", 0),
    (3, 0, "user", "Why?", 0),
    (4, None, None, None, 0), (4, 2, "tool", "Found it.", 0), (4, 2, "tool", "Found it.", 0), (4, 3, "assistant", "So", 0),
    (None, 1, "user", "Lost.", 0),
]


def test_plans(spark):
    """Repeated rows, nulls, unknown roles and a further column named like a result."""
    found = {r.conv_id: tuple(r)[1:] for r in plan_repairs(spark.createDataFrame(TURNS, COLUMNS)).collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 0, 1, 0, 1, 2, "KDK"),
        3: (0, 0, 0, 0, 0, 2, "D"),
        4: (0, 1, 1, 1, 3, 8, "DDDD"),
    }


def test_repaired_turns_and_digests(spark):
    turns = spark.createDataFrame([
        (1, 1, "assistant", "Ask me.", 0), (1, 2, "assistant", "Because.", 0), (1, 3, "user", "Why?", 0),
        (1, 4, "assistant", "So.", 0), (2, 1, "user", "Cut off", 0)], COLUMNS)
    repaired = repaired_turns(turns, plan_repairs(turns))
    rows = sorted(tuple(r)[:4] for r in repaired.collect())
    assert rows == [(1, 0, "user", "Ask me."), (1, 1, "assistant", "Because."), (1, 2, "user", "Why?"), (1, 3, "assistant", "So.")]
    text = "\n".join(f"{role}:{text}" for _, _, role, text in rows)
    assert [tuple(r) for r in conversation_digests(repaired).collect()] == [(1, hashlib.sha256(text.encode()).hexdigest())]


def test_conversation_in_many_batches(spark):
    """Runs of one conversation that end within it change nothing."""
    turns = spark.createDataFrame(
        [(1, i // 2, "user" if i % 4 < 2 else "assistant", f"Turn {i // 2}.", 0) for i in range(400)], COLUMNS)
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, 7)
    try:
        plan = plan_repairs(turns).first()
        assert tuple(plan) == (1, 0, 0, 200, 0, 200, 400, "KD" * 200)
        assert repaired_turns(turns, plan_repairs(turns)).count() == 200
    finally:
        spark.conf.set(batch, before)


def test_empty_table(spark):
    turns = spark.createDataFrame([], COLUMNS)
    plans = plan_repairs(turns)
    assert plans.collect() == []
    assert conversation_digests(repaired_turns(turns, plans)).collect() == []


def test_turns_are_shuffled_once(spark):
    assert plan_text(plan_repairs(spark.createDataFrame(TURNS, COLUMNS))).split("\n\n")[0].count("Exchange") == 1

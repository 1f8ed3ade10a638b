"""Repair the structure of conversations at least cost.

A sound conversation is empty, or an optional system turn and then one or more
pairs of a user and an assistant turn.  Each turn is kept, given another role
or deleted, and missing turns are inserted, so that the whole costs least.

The cheapest edits are found by halving: cost vectors over the four states of
a conversation, carried forward to the middle and back to it, show through
which states a cheapest repair passes there; each half is then solved alike.
Only vectors are kept on the way, never a table over all turns.

A conversation passes through one task as a stream: its turns stay in Spark's
sorted partition, and the task holds one letter for each of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLANKS = " \t\n\v\f\r"
SENTENCE_ENDS = (".", "!", "?")
KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5

# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
_NONE = float("inf")
_END = (0, _NONE, _NONE, 0)
#: The state that a user or assistant turn leads to from each state, and the role it has there.
_NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}


@lru_cache(maxsize=10_000)
def _row_edits(turn: str, state: int) -> list[tuple[str, int, int]]:
    """What can be done to a turn in ``state``: edit, cost and next state.

    A turn is one letter: the initial of its role, in upper case if it is
    truncated, or ``-`` if it has to go.
    """
    edits = [(DELETE, DELETE_COST, state)]
    if turn != "-":
        extra, role, after = TRUNCATED_COST * turn.isupper(), turn.lower(), _NEXT[state]
        if role == "s" and state == START:
            edits.append((KEEP, extra, SYSTEM))
        if role == ROLES[after][0]:
            edits.append((KEEP, extra, after))
        else:
            edits.append((REROLE, extra + REROLE_COST, after))
    return edits


@lru_cache(maxsize=10_000)
def _with_inserts(costs: tuple) -> tuple:
    """Costs to go if turns may first be inserted; more than two are never worth it."""
    for _ in range(2):
        costs = tuple(min(costs[s], INSERT_COST + costs[_NEXT[s]]) for s in range(4))
    return costs


@lru_cache(maxsize=10_000)
def _before(turn: str, after: tuple) -> tuple:
    """Costs to go from before a turn, inserts included, given those after it."""
    return _with_inserts(tuple(min(cost + after[to] for _, cost, to in _row_edits(turn, s)) for s in range(4)))


def _backward(turns: str, after: tuple) -> tuple:
    for turn in reversed(turns):
        after = _before(turn, after)
    return after


@dataclass(frozen=True)
class _Crossing:
    """Where the first of the cheapest repairs can stand between two turns, and what the rest of it costs."""

    states: frozenset[int]
    rest: float


def _step(at: _Crossing, edits: dict[int, list], togo: tuple) -> tuple[str, _Crossing]:
    """Take the first letter in code-point order that stays on a cheapest repair."""
    open_ = [(letter, to, at.rest - cost) for s in at.states for letter, cost, to in edits[s]
             if cost + togo[to] == at.rest]
    letter = min(o[0] for o in open_)
    return letter, _Crossing(frozenset(o[1] for o in open_ if o[0] == letter), next(o[2] for o in open_ if o[0] == letter))


def _solve(turns: str, at: _Crossing, after: tuple, audit: list[str]) -> _Crossing:
    """Append the edits of ``turns`` to ``audit``.  ``after`` holds the costs to go from their end."""
    if len(turns) > 1:
        half = len(turns) // 2
        middle = _solve(turns[:half], at, _backward(turns[half:], after), audit)
        return _solve(turns[half:], middle, after, audit)
    before = _before(turns, after)
    while True:
        edits = {s: _row_edits(turns, s) for s in at.states}
        insert = {s: [(INSERT, INSERT_COST, _NEXT[s])] for s in at.states}
        row_open = [e[0] for s in at.states for e in edits[s] if e[1] + after[e[2]] == at.rest]
        insert_open = any(INSERT_COST + before[_NEXT[s]] == at.rest for s in at.states)
        if row_open and (not insert_open or min(row_open) < INSERT):
            letter, at = _step(at, edits, after)
            audit.append(letter)
            return at
        letter, at = _step(at, insert, before)
        audit.append(letter)


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and edits of the cheapest repair; of several, the first in code-point order."""
    end, audit = _with_inserts(_END), []
    at = _Crossing(frozenset([START]), _backward(turns, end)[START])
    cost = int(at.rest)
    if turns:
        at = _solve(turns, at, end, audit)
    while at.rest:
        letter, at = _step(at, {s: [(INSERT, INSERT_COST, _NEXT[s])] for s in at.states}, end)
        audit.append(letter)
    return cost, "".join(audit)


def _checked(turns: DataFrame) -> DataFrame:
    """Turns of a conversation next to each other and in order, each with its first
    fault: ``b`` blank, ``d`` repeats an earlier turn, ``t`` truncated or ``.`` none."""
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    written = F.rtrim("text", F.lit(BLANKS))
    fault = (F.when(written == "", "b").when(F.col("copy") > 1, "d")
             .when(~F.right(written, F.lit(1)).isin(*SENTENCE_ENDS), "t").otherwise("."))
    turns = turns.where("conv_id is not null").select(
        "conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    # The window keeps the rows in their partition, as it groups by the same key and more.
    return (turns.repartition("conv_id").withColumn("copy", copy).withColumn("fault", fault)
            .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", "copy"))


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[bool, dict[str, np.ndarray]]]:
    """Rows of one conversation that follow each other, at most a batch at once.
    The flag tells whether the run begins a new conversation."""
    last = None
    for batch in batches:
        columns = {name: batch[name].to_numpy() for name in batch}
        keys = columns["conv_id"]
        ends = [*(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)] if len(keys) else []
        for start, end in zip([0, *ends], ends):
            yield last is None or keys[start] != last, {name: column[start:end] for name, column in columns.items()}
            last = keys[start]


def _packed(rows: Iterator[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
    while part := list(islice(rows, 10_000)):
        yield pd.DataFrame(part, columns=columns)


def _plan(conversation: list[dict]) -> tuple:
    roles, faults = ("".join(part[c] for part in conversation) for c in ("roles", "faults"))
    turns = "".join("-" if f in "bd" else r.upper() if f == "t" else r for r, f in zip(roles, faults))
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    numbers = [n for part in conversation for n in part["ends"]]
    gaps = numbers[-1] - numbers[0] + 1 - sum(part["places"] for part in conversation) if numbers else 0
    return (conversation[0]["id"], gaps, *(faults.count(f) for f in "bdt"), illegal, *cheapest_edits(turns))


def _plans(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    conversation: list[dict] = []
    for new, rows in _runs(batches):
        if new and conversation:
            yield _plan(conversation)
            conversation = []
        numbers = rows["turn"][rows["numbered"].astype(bool)]
        before = next((p["ends"][-1] for p in reversed(conversation) if p["ends"]), None)
        changes = int((numbers[1:] != numbers[:-1]).sum()) + int(numbers[0] != before) if len(numbers) else 0
        conversation.append({
            "id": rows["conv_id"][0], "roles": "".join(rows["initial"]), "faults": "".join(rows["fault"]),
            "ends": [int(numbers[0]), int(numbers[-1])] if len(numbers) else [], "places": changes})
    if conversation:
        yield _plan(conversation)


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``; further columns
    are left out, and so are rows without a ``conv_id``.  A null role or text
    counts as empty, and turns without a number come first.  Turns with one
    number are ordered by role and text.  Returns per conversation:

    - ``gaps``: numbers missing between its first and last turn
    - ``blank``, ``duplicate``, ``truncated``: turns by their first fault; a
      duplicate repeats the role and text of an earlier turn, and a truncated
      one doesn't end in ``.``, ``!`` or ``?``
    - ``illegal``: neighbouring turns whose roles can't follow each other
    - ``cost`` and ``audit``: the cheapest edits, one letter each in order:
      K keeps a turn, R gives it another role, D deletes it and I inserts one
    """
    initial = F.left("role", F.lit(1))
    checked = _checked(turns).select(
        "conv_id", F.coalesce("turn", F.lit(0)).alias("turn"), F.col("turn").isNotNull().alias("numbered"),
        F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial"), "fault")
    kind = turns.schema["conv_id"].dataType.simpleString()
    columns = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    return checked.mapInPandas(
        lambda batches: _packed(_plans(batches), columns),
        f"conv_id {kind}, {', '.join(f'{c} long' for c in columns[1:-1])}, audit string")


def _repaired(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    """Apply the edits; the row with a conversation's plan comes before its turns."""
    audit, at, state = "", 0, START
    for new, rows in _runs(batches):
        key, turns = rows["conv_id"][0], zip(rows["role"], rows["text"])
        if new:
            audit, at, state = rows["audit"][0], 0, START
            next(turns)
        while at < len(audit):
            edit = audit[at]
            if edit == INSERT:
                role, text = None, ""
            elif (turn := next(turns, None)) is not None:
                role, text = turn
            else:  # the conversation goes on in the next batch
                break
            if edit != DELETE:
                state = SYSTEM if edit == KEEP and role[0] == "s" else _NEXT[state]
                yield key, at, role if edit == KEEP else ROLES[state], text
            at += 1


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The conversations after the edits of ``plan_repairs``: ``conv_id``, ``place``,
    ``role`` and ``text``, each conversation in order within one partition.
    Inserted turns have an empty text."""
    rows = _checked(turns).select("conv_id", "turn", "role", "text", F.lit(None).cast("string").alias("audit"))
    plan = plans.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"), "audit")
    kind = turns.schema["conv_id"].dataType.simpleString()
    return (plan.union(rows).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("audit").isNull(), F.asc_nulls_first("turn"), "role", "text")
            .select("conv_id", "role", "text", "audit")
            .mapInPandas(lambda batches: _packed(_repaired(batches), ["conv_id", "place", "role", "text"]),
                         f"conv_id {kind}, place long, role string, text string"))


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    key, digest = None, None
    for new, rows in _runs(batches):
        lines = "\n".join(f"{role}:{text}" for role, text in zip(rows["role"], rows["text"])).encode()
        if new:
            if digest:
                yield key, digest.hexdigest()
            key, digest = rows["conv_id"][0], hashlib.sha256(lines)
        else:
            digest.update(b"\n" + lines)
    if digest:
        yield key, digest.hexdigest()


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation of ``repaired_turns``, written as one ``role:text`` a line."""
    kind = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.select("conv_id", "role", "text").mapInPandas(
        lambda batches: _packed(_digests(batches), ["conv_id", "sha256"]), f"conv_id {kind}, sha256 string")

"""Repair the order of speakers in conversations at the least cost, by branch and bound."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURNS = "conv_id long, turn long, given_role string, role string, text string, fault string, edit string"
REPORT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
    "audit string, repaired_sha256 string"
)
DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
TRUNCATED_COST = 5
BATCH_ROWS, BATCH_CHARS = 10_000, 4 << 20

#: What may be said after nothing, the system, the user and the assistant: {initial: state}.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: A conversation may be empty or end with the assistant.
ENDS = (0, 3)
ROLES = {"u": "user", "a": "assistant"}
LEGAL = {"su", "ua", "au"}
_NEVER = 1 << 60
_INK = re.compile(r"[^\x20\x09-\x0D]")


class Fact(NamedTuple):
    """What the search needs to know of a turn."""

    initial: str
    fault: str | None


def fault_of(role: str, text: str, seen: set[bytes]) -> str | None:
    """The first fault of a turn; ``seen`` remembers the turns before it."""
    mark = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
    known = mark in seen
    seen.add(mark)
    if not _INK.search(text):
        return "blank"
    if known:
        return "duplicate"
    return None if text.rstrip(" \t\n\x0b\x0c\r")[-1] in ".!?" else "truncated"


def moves(fact: Fact | None, state: int) -> Iterator[tuple[str, int, int, str]]:
    """(edit, cost, next state, initial said) in the order of the edits' letters; ``fact`` is None after the last turn."""
    said = [i for i in NEXT[state] if i in ROLES]
    if fact:
        yield DELETE, COSTS[DELETE], state, ""
    for i in said:
        yield INSERT, COSTS[INSERT], NEXT[state][i], i
    if fact and fact.fault not in ("blank", "duplicate"):
        more = TRUNCATED_COST if fact.fault else 0
        if fact.initial in NEXT[state]:
            yield KEEP, COSTS[KEEP] + more, NEXT[state][fact.initial], fact.initial
        for i in said:
            yield REROLE, COSTS[REROLE] + more, NEXT[state][i], i


def suffix_bounds(facts: list[Fact]) -> list[list[int]]:
    """Least cost of finishing from each turn and state, whatever the edits' letters."""
    after = [0 if state in ENDS else _NEVER for state in range(len(NEXT))]
    bounds = []
    for fact in [None, *reversed(facts)]:
        here = after[:] if fact is None else [_NEVER] * len(NEXT)
        for _ in NEXT:  # inserted turns lead from state to state before the same turn
            for state in range(len(NEXT)):
                for edit, cost, then, _ in moves(fact, state):
                    here[state] = min(here[state], cost + (here if edit == INSERT else after)[then])
        bounds.append(here)
        after = here
    return bounds[::-1]


def cheapest_edits(facts: list[Fact]) -> tuple[int, str, str]:
    """(cost, edits, initials said by them) of the cheapest repair; among equals the edits that sort first.

    Depth-first search with a stack of its own.  A prefix is dropped when its
    cost and the least cost of the rest exceed the best repair so far, or when
    an earlier prefix reached the same turn and state as cheaply: of equally
    cheap prefixes the search meets the one that sorts first before the others.
    """
    bounds = suffix_bounds(facts)
    best, reached = (_NEVER, "", ""), {}
    stack, edits, said = [(0, 0, 0, 0, "", "")], [], []
    while stack:
        cost, at, state, depth, edit, initial = stack.pop()
        if cost + bounds[at][state] > best[0] or reached.get((at, state), _NEVER) <= cost:
            continue
        reached[at, state] = cost
        del edits[depth:], said[depth:]
        edits.append(edit)
        said.append(initial)
        if at == len(facts) and state in ENDS:
            best = min(best, (cost, "".join(edits), "".join(i or "-" for i in said[1:])))
            continue
        branches = [
            (cost + more, at + (edit != INSERT), then, depth + 1, edit, initial)
            for edit, more, then, initial in moves(facts[at] if at < len(facts) else None, state)
        ]
        branches.sort(key=lambda b: (b[0] + bounds[b[1]][b[2]], b[4]), reverse=True)
        stack += branches
    return best


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """Every turn with its fault and edit, and the turns that the repair inserts, in order.

    ``conversations`` has conv_id, turn, role and text; other columns are
    ignored.  Afterwards a conversation is empty, or an optional system turn
    and then user and assistant in turns.  ``given_role`` is the role before
    the repair (null for inserted turns), ``role`` the one after it (null for
    deleted turns).

    Turns come by number, null first, then by role and text.  Null roles and
    texts are empty; repeated rows are duplicates; rows without a conv_id form
    one conversation.  Each conversation passes its task twice: first the facts
    are gathered, some bytes a turn, then the texts stream by with their edits.
    """
    rows = conversations.selectExpr(
        "cast(conv_id as long) conv_id", "cast(turn as long) turn", "coalesce(role, '') role", "coalesce(text, '') text"
    )
    twice = rows.withColumn("pass", F.explode(F.array(F.lit(0), F.lit(1))))
    ordered = twice.repartition("conv_id").sortWithinPartitions("conv_id", "pass", "turn", "role", "text")
    return ordered.mapInArrow(_repair, TURNS)


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out = _Rows(TURNS)
    conv, begun, facts, faults, seen, plan = None, False, [], None, set(), iter(())

    def inserted() -> tuple[str, str]:
        """The next edit of a given turn, after writing the turns inserted before it."""
        for edit, initial in plan:
            if edit != INSERT:
                return edit, initial
            out.add((conv, None, None, ROLES[initial], "", None, INSERT))
        return "", ""

    for batch in batches:
        for key, turn, role, text, second in zip(
            *(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "pass")), strict=True
        ):
            if second == 0:
                if not begun or key != conv:
                    inserted()  # turns at the end of the conversation before
                    conv, begun, facts, faults, seen, plan = key, True, [], None, set(), iter(())
                facts.append(Fact(role[:1], fault_of(role, text, seen)))
                continue
            if faults is None:
                _, edits, said = cheapest_edits(facts)
                plan, faults = zip(edits, said, strict=True), iter([f.fault for f in facts])
            edit, initial = inserted()
            now = None if edit == DELETE else ROLES[initial] if edit == REROLE else role
            out.add((key, turn, role, now, text, next(faults), edit))
            if out.full():
                yield out.batch()
    inserted()
    if out.rows:
        yield out.batch()


class _Rows:
    """Rows gathered for the next batch."""

    def __init__(self, schema: str):
        kinds = {"long": pa.int64(), "string": pa.string()}
        self.schema = pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in schema.split(", ")])
        self.rows, self.chars = [], 0

    def add(self, row: tuple) -> None:
        self.rows.append(row)
        self.chars += sum(len(x) for x in row if isinstance(x, str))

    def full(self) -> bool:
        return len(self.rows) >= BATCH_ROWS or self.chars >= BATCH_CHARS

    def batch(self) -> pa.RecordBatch:
        columns = [pa.array(x, f.type) for x, f in zip(zip(*self.rows, strict=True), self.schema, strict=True)]
        self.rows, self.chars = [], 0
        return pa.RecordBatch.from_arrays(columns, schema=self.schema)


def repair_reports(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What was wrong with each conversation and what its repair costs.

    Takes the output of ``repaired_turns`` as it comes.  gaps counts missing
    turn numbers, illegal the neighbours that may not follow each other, and
    audit lists the edits' letters.  The digest covers the repaired turns as
    ``role:text`` lines.  ``conversations`` names every conv_id that gets a
    row, also those that have lost all turns.
    """
    found = turns.mapInArrow(_report, REPORT)
    if conversations is None:
        return found
    ids = conversations.select(F.col("conv_id").cast("long").alias("_id")).distinct()
    counts = [c.split()[0] for c in REPORT.split(", ")[1:7]]
    return ids.join(found, F.col("_id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("_id").alias("conv_id"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"),
    )


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out, state = _Rows(REPORT), None

    def closed() -> tuple:
        low, high, distinct, _ = state["turns"]
        gaps = high - low + 1 - distinct if distinct else 0
        counts = [state[c] for c in ("blank", "duplicate", "truncated", "illegal", "cost")]
        return state["conv"], gaps, *counts, "".join(state["audit"]), state["hash"].hexdigest()

    for batch in batches:
        for conv, turn, given, role, text, fault, edit in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if state is None or conv != state["conv"]:
                if state is not None:
                    out.add(closed())
                state = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)
                state |= {"conv": conv, "turns": (0, 0, 0, None), "before": None, "audit": [], "hash": hashlib.sha256(), "lines": 0}
            if fault:
                state[fault] += 1
            if edit != INSERT:
                if state["before"] is not None and state["before"] + given[:1] not in LEGAL:
                    state["illegal"] += 1
                state["before"] = given[:1]
                low, high, distinct, last = state["turns"]
                if turn is not None and turn != last:  # turns come in ascending order
                    state["turns"] = (turn if not distinct else low, turn, distinct + 1, turn)
            state["cost"] += COSTS[edit] + (TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0)
            state["audit"].append(edit)
            if role is not None:
                state["hash"].update(("\n" if state["lines"] else "").encode() + f"{role}:{text}".encode())
                state["lines"] += 1
        if out.full():
            yield out.batch()
    if state is not None:
        out.add(closed())
    if out.rows:
        yield out.batch()

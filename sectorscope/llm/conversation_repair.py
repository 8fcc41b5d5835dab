"""Cheapest repairs that give a conversation a sound order of roles.

A sound conversation is empty, or alternates user and assistant turns from a user
turn to an assistant turn, after at most one system turn.  Repairs keep, rerole or
delete turns and insert empty ones.

They are found by weighted interval parsing.  The grammar is in Chomsky normal
form: a symbol for each pair of states (i, j) of the role order, and rules
(i, j) -> (i, k) (k, j).  The cell of a span holds, for each symbol, the least
(cost, audit), where the audit names the edits in order.  A turn's cell is closed
under insertions on both sides.  Longer spans are combined from shorter ones.  All
splits of a span give the same cell here, because any place in a conversation
leaves it in some state, so one split in the middle is enough.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorscope.llm.tables import stored

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3  # costs

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
MOVES = {
    "s": [(START, AFTER_SYSTEM)],
    "u": [(START, AFTER_USER), (AFTER_SYSTEM, AFTER_USER), (AFTER_ASSISTANT, AFTER_USER)],
    "a": [(AFTER_USER, AFTER_ASSISTANT)],
}
ACCEPTED = [(START, START), (START, AFTER_ASSISTANT)]
SOUND_PAIRS = {"su", "ua", "au"}

SPAN_TURNS, SPAN_CHARS = 256, 1 << 22  # turns and characters that travel as one row

BLANK, REPEATED, CUT, SOUND = "b", "d", "t", "-"

Cells = dict[tuple[int, int], tuple[int, str]]

_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
_CELLS = pa.list_(pa.struct([("i", pa.int32()), ("j", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))
SPANS = pa.schema(
    [
        ("conv_id", pa.int64()), ("span", pa.int64()), ("turns", _TURNS), ("roles", pa.string()), ("faults", pa.string()),
        ("first_turn", pa.int64()), ("last_turn", pa.int64()), ("n_turns", pa.int64()), ("cells", _CELLS),
    ]
)
SPANS_DDL = (
    "conv_id long, span long, turns array<struct<role:string,text:string>>, roles string, faults string, first_turn long, "
    "last_turn long, n_turns long, cells array<struct<i:int,j:int,cost:long,audit:string>>"
)
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
PLANS = pa.schema(
    [
        ("conv_id", pa.int64()), ("span", pa.int64()), ("edits", pa.string()), ("after_user", pa.bool_()),
        *((c, pa.int64()) for c in COUNTS), ("audit", pa.string()),
    ]
)
PLANS_DDL = "conv_id long, span long, edits string, after_user boolean, " + ", ".join(f"{c} long" for c in COUNTS) + ", audit string"
REPAIRED = pa.schema(
    [("conv_id", pa.int64()), ("span", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())]
)
REPAIRED_DDL = "conv_id long, span long, place long, edit string, role string, text string"


def combined(left: Cells, right: Cells) -> Cells:
    """The cell of two spans in a row."""
    best: Cells = {}
    for (i, k), (cost, audit) in left.items():
        for (start, j), (more, rest) in right.items():
            if start == k:
                found = (cost + more, audit + rest)
                if (i, j) not in best or found < best[i, j]:
                    best[i, j] = found
    return best


def insertions() -> Cells:
    """What inserted turns alone can do, closed under adding more of them."""
    cells: Cells = {(i, i): (0, "") for i in range(4)}
    for role in "ua":
        for move in MOVES[role]:
            cells[move] = (INSERT, "I")
    while (longer := combined(cells, cells)) != cells:
        cells = longer
    return cells


INSERTED = insertions()


@functools.cache
def turn_cell(role: str, fault: str) -> Cells:
    """All repairs of one turn, with insertions around it."""
    cells: Cells = {(i, i): (DELETE, "D") for i in range(4)}
    if fault not in (BLANK, REPEATED):
        extra = TRUNCATED if fault == CUT else 0
        for name in "ua":
            for move in MOVES[name]:
                cells[move] = (REROLE + extra, "R")
        for move in MOVES.get(role, []):
            cells[move] = (extra, "K")
    return combined(combined(INSERTED, cells), INSERTED)


def in_pairs(spans: list[Cells]) -> Cells:
    """One cell from those of neighbouring spans, combined by growing length."""
    while len(spans) > 1:
        spans = [combined(*spans[k : k + 2]) if k + 1 < len(spans) else spans[k] for k in range(0, len(spans), 2)]
    return spans[0]


@functools.lru_cache(maxsize=10_000)
def parse(roles: str, faults: str) -> Cells:
    """The cell of a span of turns, given their role initials and faults."""
    return in_pairs([turn_cell(role, fault) for role, fault in zip(roles, faults, strict=True)])


def fault_of(text: str, repeated: bool) -> str:
    """The first fault of a turn: blank, said before with the same role, or without a closing mark."""
    said = text.rstrip(" \t\n\v\f\r")
    if not said:
        return BLANK
    return REPEATED if repeated else SOUND if said[-1] in ".!?" else CUT


def in_batches(rows: Iterator[tuple[dict, int]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Record batches of rows that come with their size in characters."""
    held, chars = [], 0
    for row, size in rows:
        held.append(row)
        chars += size
        if len(held) == 1000 or chars >= SPAN_CHARS:
            yield pa.RecordBatch.from_pylist(held, schema=schema)
            held, chars = [], 0
    yield pa.RecordBatch.from_pylist(held, schema=schema)


def _spans(conv_id: int, rows: Iterator[dict]) -> Iterator[tuple[dict, int]]:
    """The sorted turns of one conversation, cut into spans that are parsed."""
    turns, roles, faults, days, chars = [], "", "", [], 0

    def span() -> tuple[dict, int]:
        known = [t for t in days if t is not None]
        cells = [{"i": i, "j": j, "cost": cost, "audit": audit} for (i, j), (cost, audit) in parse(roles, faults).items()]
        return {
            "conv_id": conv_id, "turns": turns, "roles": roles, "faults": faults, "cells": cells,
            "first_turn": min(known, default=None), "last_turn": max(known, default=None), "n_turns": len(set(known)),
        }, chars

    for row in rows:
        role, text, copies, repeated = row["role"], row["text"], row["copies"], row["repeated"]
        while copies:
            taken = min(copies, SPAN_TURNS) if repeated else 1
            fault = fault_of(text, repeated)
            roles += (role[:1] if role[:1] in ("s", "u", "a") else "x") * taken
            faults += fault * taken
            days.append(row["turn"])
            if fault in (SOUND, CUT):
                turns.append({"role": role, "text": text})
                chars += len(text)
            copies, repeated = copies - taken, True
            if len(roles) >= SPAN_TURNS or chars >= SPAN_CHARS:
                yield span()
                turns, roles, faults, days, chars = [], "", "", [], 0
    if roles:
        yield span()


def _collect_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first = TaskContext.get().partitionId() << 32
    rows = (row for batch in batches for row in batch.to_pylist())
    spans = (span for conv_id, group in groupby(rows, itemgetter("conv_id")) for span in _spans(conv_id, group))
    return in_batches(((row | {"span": first + k}, chars) for k, (row, chars) in enumerate(spans)), SPANS)


def new_roles(roles: str, edits: str, after_user: bool) -> list[str | None]:
    """The role initial that each edit leaves, None for a deleted turn."""
    left, out = iter(roles), []
    for edit in edits:
        kept = None if edit == "I" else next(left)
        role = None if edit == "D" else kept if edit == "K" else "a" if after_user else "u"
        after_user = after_user if role is None else role == "u"
        out.append(role)
    return out


def _plans(conv_id: int, spans: list[dict]) -> Iterator[tuple[dict, int]]:
    """The edits of every span of one conversation; the first row also has what concerns all of it."""
    cells = in_pairs([{(c["i"], c["j"]): (c["cost"], c["audit"]) for c in span["cells"]} for span in spans])
    cost, audit = min(cells[way] for way in ACCEPTED if way in cells)
    roles, faults = ("".join(span[c] for span in spans) for c in ("roles", "faults"))
    known = [span for span in spans if span["n_turns"]]
    n_turns = sum(s["n_turns"] for s in known) - sum(a["last_turn"] == b["first_turn"] for a, b in pairwise(known))
    whole = {
        "gaps": known[-1]["last_turn"] - known[0]["first_turn"] + 1 - n_turns if known else 0,
        "blank": faults.count(BLANK), "duplicate": faults.count(REPEATED), "truncated": faults.count(CUT),
        "illegal": sum(a + b not in SOUND_PAIRS for a, b in pairwise(roles)), "cost": cost, "audit": audit,
    }
    at, after_user = 0, False
    for k, span in enumerate(spans):
        first, left = at, len(span["faults"])
        while left or (k == len(spans) - 1 and at < len(audit)):
            left -= audit[at] != "I"
            at += 1
        edits = audit[first:at]
        yield {"conv_id": conv_id, "span": span["span"], "edits": edits, "after_user": after_user, **whole}, len(edits)
        left_roles = [role for role in new_roles(span["roles"], edits, after_user) if role] if len(spans) > 1 else []
        after_user = left_roles[-1] == "u" if left_roles else after_user
        whole = {}


def _plan_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    return in_batches((plan for conv_id, spans in groupby(rows, itemgetter("conv_id")) for plan in _plans(conv_id, list(spans))), PLANS)


def _edited(span: dict) -> Iterator[tuple[dict, int]]:
    """The turns that the edits of one span leave, in order."""
    turns, faults = iter(span["turns"]), iter(span["faults"])
    for place, (edit, role) in enumerate(zip(span["edits"], new_roles(span["roles"], span["edits"], span["after_user"]), strict=True)):
        turn = {"role": "", "text": ""} if edit == "I" or next(faults) in (BLANK, REPEATED) else next(turns)
        if role:
            name = turn["role"] if edit == "K" else {"u": "user", "a": "assistant"}[role]
            yield {"conv_id": span["conv_id"], "span": span["span"], "place": place, "edit": edit, "role": name, "text": turn["text"]}, len(turn["text"])


def _edit_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return in_batches((turn for batch in batches for span in batch.to_pylist() for turn in _edited(span)), REPAIRED)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation and its cheapest repair, and the repaired turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``, and counts in the order of
    ``turn`` (nulls first), then role and text.  The first table has one row per
    conversation: ``gaps`` in the turn numbers, turns that are ``blank``,
    ``duplicate`` or ``truncated`` (by their first fault), ``illegal`` pairs of
    neighbouring roles, and ``cost`` and ``audit`` of the repair: K(eep), R(erole),
    D(elete) and I(nsert), the least text among equally cheap ones.  Blank and
    duplicate turns are always deleted.  The second has the turns left, ordered by
    ``span`` and ``place``, with the edit that each one got.

    A null role or text counts as one space, repeated rows are duplicates, rows
    without ``conv_id`` are left out, and an empty table gives no rows.
    """
    role, text = F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    read = turns.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role, text)
    # Copies of one row become a number before they move; what is said again later shows in the first turn that says it.
    different = stored(read.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies")), "different-turns")
    said, order = F.md5("text").alias("said"), F.coalesce("turn", F.lit(-(1 << 63)))
    again = stored(
        different.groupBy("conv_id", "role", said).agg(F.min(order).alias("first_said"), F.count("*").alias("n")).where("n > 1").drop("n"),
        "repeated-turns",
    )
    marked = different.select("*", said).join(again, ["conv_id", "role", "said"], "left").select(
        "conv_id", "turn", "role", "text", "copies", F.coalesce(order > F.col("first_said"), F.lit(False)).alias("repeated")
    )
    order_in_conversation = ["conv_id", F.asc_nulls_first("turn"), "role", "text"]
    spans = stored(
        marked.repartitionByRange(*order_in_conversation).sortWithinPartitions(*order_in_conversation).mapInArrow(_collect_spans, SPANS_DDL),
        "conversation-spans",
    )
    plans = stored(
        spans.drop("turns").repartition("conv_id").sortWithinPartitions("conv_id", "span").mapInArrow(_plan_conversations, PLANS_DDL),
        "conversation-repairs",
    )
    edits = plans.select("span", "edits", "after_user")
    repaired = spans.select("conv_id", "span", "turns", "roles", "faults").join(edits, "span").mapInArrow(_edit_spans, REPAIRED_DDL)
    return plans.where(F.col("cost").isNotNull()).select("conv_id", *COUNTS, "audit"), repaired

"""Conversation repair and the prefix trie on small, invented conversations."""

import random
from collections import defaultdict

import pytest

from sectorscope.llm.conversation_repair import ACCEPTED, DELETE, INSERT, REROLE, TRUNCATED, parse, repair_conversations
from sectorscope.llm.ordered import joined_sha256, placed, running_xor
from sectorscope.llm.prefix_trie import build_trie, sum_branches

TURNS = "conv_id long, turn long, role string, text string, place string, span int"


def turns_of(spark, rows):
    """``rows`` with two more columns, whose names the operators use themselves."""
    return spark.createDataFrame([(*row, "own", 7) for row in rows], TURNS)


def all_repairs(roles, faults, state=""):
    """(cost, audit) of every repair with at most two insertions in a row."""
    after = {"": "su", "s": "u", "u": "a", "a": "u"}

    def go(at, state, inserted):
        if at == len(roles) and state in ("", "a"):
            yield 0, ""
        if inserted < 2:
            for role in after[state].replace("s", ""):
                yield from ((cost + INSERT, "I" + audit) for cost, audit in go(at, role, inserted + 1))
        if at == len(roles):
            return
        yield from ((cost + DELETE, "D" + audit) for cost, audit in go(at + 1, state, 0))
        if faults[at] in "bd":
            return
        extra = TRUNCATED if faults[at] == "t" else 0
        if roles[at] in after[state]:
            yield from ((cost + extra, "K" + audit) for cost, audit in go(at + 1, roles[at], 0))
        for role in after[state].replace("s", ""):
            yield from ((cost + extra + REROLE, "R" + audit) for cost, audit in go(at + 1, role, 0))

    return go(0, state, 0)


def test_parsing_finds_the_least_repair():
    random.seed(3)
    for _ in range(400):
        n = random.randint(1, 5)
        roles, faults = "".join(random.choices("suax", k=n)), "".join(random.choices("---tbd", k=n))
        cells = parse(roles, faults)
        assert min(cells[way] for way in ACCEPTED if way in cells) == min(all_repairs(roles, faults))


def test_long_conversations_are_repaired_across_spans(spark):
    """700 invented turns in order, one of them missing, and a line said 600 times."""
    talk = [(1, k, ("user", "assistant")[k % 2], f"Line {k}.") for k in range(700) if k != 300]
    chant = [(2, None, "user", "Again.")] * 600 + [(2, 5, "assistant", "Stop.")]
    report, repaired = repair_conversations(turns_of(spark, talk + chant))
    rows = {r.conv_id: r for r in report.collect()}
    assert (rows[1].gaps, rows[1].illegal, rows[1].cost, rows[1].audit) == (1, 1, INSERT, "K" * 300 + "I" + "K" * 399)
    assert (rows[2].duplicate, rows[2].illegal, rows[2].audit) == (599, 599, "K" + "D" * 599 + "K")
    texts = defaultdict(list)
    for r in repaired.orderBy("conv_id", "span", "place").collect():
        texts[r.conv_id].append((r.role, r.text))
    assert texts[1] == [(role, text) for _, _, role, text in talk[:300]] + [("user", "")] + [(role, text) for _, _, role, text in talk[300:]]
    assert texts[2] == [("user", "Again."), ("assistant", "Stop.")]


def test_nulls_and_empty_tables(spark):
    """Invented turns without role, text, number or conversation."""
    rows = [(1, None, None, None), (1, None, None, "Hi."), (None, 1, "user", "Lost."), (2, 1, "user", None)]
    report, repaired = repair_conversations(turns_of(spark, rows))
    assert {(r.conv_id, r.gaps, r.blank, r.cost, r.audit) for r in report.collect()} == {(1, 0, 1, 8, "DD"), (2, 0, 1, 4, "D")}
    assert repaired.count() == 0
    for frame in (*repair_conversations(turns_of(spark, [])), *build_trie(turns_of(spark, []))):
        assert frame.count() == 0
    nodes, _ = build_trie(turns_of(spark, rows), spark.createDataFrame([(9,), (None,)], "conv_id long"))
    assert nodes.where("depth = 0").select("conv_id", "n_convs").first() == (1, 3)


@pytest.mark.parametrize("limit", [1, 3, 10_000])
def test_trie_totals_however_components_are_split(spark, limit):
    random.seed(limit)
    said = {c: [random.choice("xy") * random.randint(1, 2) for _ in range(random.randint(1, 6))] for c in range(60)}
    said |= {c: ["xx"] * 12 for c in range(60, 70)}
    rows = [(c, k, "user", text) for c, texts in said.items() for k, text in enumerate(texts)]
    members = defaultdict(list)
    for c, texts in said.items():
        for depth in range(len(texts) + 1):
            members[tuple(texts[:depth])].append(c)
    expected = set()
    for node, own in members.items():
        under = [n for n in members if n[: len(node)] == node]
        leaves = sum(not any(m[:-1] == n for m in members if m) for n in under)
        expected.add((min(own), len(node), leaves, sum((len(members[n]) - 1) * len(n[-1]) for n in under if n)))
    nodes, ends = build_trie(turns_of(spark, rows), limit=limit)
    assert {tuple(r) for r in nodes.select("conv_id", "depth", "n_leaves", "saved_tokens").collect()} == expected
    assert {(r.conv_id, r.end_conv_id, r.end_depth) for r in ends.collect()} == {(c, min(members[tuple(t)]), len(t)) for c, t in said.items()}


def test_branch_sums_of_deep_and_wide_trees():
    import numpy as np

    random.seed(1)
    for above in ([-1, *range(2000)], [-1] + [0] * 2000, [-1, -1, *(random.randrange(k) for k in range(2, 2000))]):
        expected = np.ones((len(above), 1), np.int64)
        for k in range(len(above) - 1, -1, -1):
            if above[k] >= 0:
                expected[above[k]] += expected[k]
        assert (sum_branches(above, np.ones((len(above), 1), np.int64)) == expected).all()


def test_order_helpers(spark):
    import hashlib

    random.seed(2)
    values = [random.randrange(1 << 60) for _ in range(500)]
    rows = spark.createDataFrame([(k % 7 and 1, k, v) for k, v in enumerate(values)], "key long, at long, x long").repartition(5)
    with_places = placed(rows, "key", ["at"], "test-order")
    summed = {(r["key"], r["place"]): r["x"] for r in running_xor(with_places, "key", ["x"], block=16).collect()}
    for key in (0, 1):
        total = 0
        for place, v in enumerate(v for k, v in enumerate(values) if (k % 7 and 1) == key):
            total ^= v
            assert summed[key, place] == total
    texts = rows.selectExpr("key", "at", "cast(x as string) as value")
    digests = {r["key"]: r["sha256"] for r in joined_sha256(texts, ["key"], ["at"], ",").collect()}
    assert digests[0] == hashlib.sha256(",".join(str(v) for v in values[::7]).encode()).hexdigest()

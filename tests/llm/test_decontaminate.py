import random

import numpy as np

from sectorscope.llm import decontaminate
from tests.llm.rows import documents, invented_words, with_odd_rows


def edits_within(passage, text):
    """Fewest edits from ``passage`` to any stretch of ``text``, cell by cell."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(passage, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_passages_match_a_full_alignment(spark):
    rng = random.Random(8)
    items = [" ".join(invented_words(rng, n)) for n in (12, 20, 30)] + ["tiny"]
    texts = []
    for _ in range(40):
        passage = list(rng.choice(items[:3]))
        for _ in range(rng.choice([0, 1, 4, 8, 12])):
            at = rng.randrange(len(passage))
            passage[at : at + rng.choice([0, 1])] = rng.choice(["", "x", "yz"])
        texts.append(" ".join([*invented_words(rng, 15), "".join(passage), *invented_words(rng, 10)]))
    texts += [items[0].upper().replace(" ", "\n  "), "a tiny bit", items[0][: len(items[0]) // 2], items[1] + " " + items[1]]
    benchmark = spark.createDataFrame([*enumerate(items), (7, None), (8, " ")], "item_id long, text string")
    want = {
        (k, n)
        for k, text in enumerate(texts)
        for n, item in enumerate(items)
        if edits_within(item, decontaminate.normalized(text)) <= int(0.1 * len(item))
    }
    docs = with_odd_rows(spark, documents(spark, texts))
    for block_chars in (1 << 20, 100):
        found = decontaminate.contaminated(docs, benchmark, block_chars=block_chars).collect()
        assert {(r.doc_id, r.item_id) for r in found} == want and len(found) == len(want)
    kept = {r.doc_id for r in decontaminate.drop_contaminated(docs, benchmark).collect()}
    assert kept == ({*range(len(texts)), None, 900, 901} - {k for k, _ in want})


def test_short_items_are_found_after_every_allowed_edit():
    rng = random.Random(4)
    for _ in range(1500):
        item = decontaminate.normalized("".join(rng.choices("abcdefgh ", k=rng.randint(12, 45))))[:40]
        if len(item) < decontaminate.Q:
            continue
        edits = int(0.1 * len(item))
        passage = list(item)
        for _ in range(edits):
            at = rng.randrange(len(passage))
            passage[at : at + rng.choice([0, 1])] = rng.choice(["", "x", "y"])
        text = decontaminate.normalized(" ".join([*invented_words(rng, rng.randint(0, 6)), "".join(passage), *invented_words(rng, 4)]))
        index = decontaminate.index_passages([(1, item)], decontaminate.qgram_length(len(item), 0.1))
        found = bool(list(decontaminate.passages_in(text, index, 0.1)))
        assert found == (edits_within(item, text) <= edits)


def test_passages_at_the_start_of_a_text_may_lack_characters(spark):
    item = "seven grey herons waited beside the frozen canal until the morning ferry came back from town"
    words = item.split()
    texts = [item[1:], " ".join(words[1:]), " ".join(words[:2] + words[3:]), " ".join(words[:8] + words[9:]), " ".join(words[3:])]
    docs = documents(spark, [*texts, *(f"{text} and then went on" for text in texts)])
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = {r.doc_id: (r.start, r.edits) for r in decontaminate.contaminated(docs, benchmark).collect()}
    assert found == {k + n: (0, edits) for k, edits in enumerate((1, 6, 7, 6)) for n in (0, 5)}


def test_short_items_match_whole_words_only(spark):
    texts = ["born in 1942", "3.42 or 42,000 or 42nd", "the answer is 42.", "concatenate", "Cat!", "我在北京大学读书", "f(x)=2"]
    benchmark = spark.createDataFrame([(1, "42"), (2, "cat"), (3, "北京"), (4, "(x)")], "item_id long, text string")
    found = decontaminate.contaminated(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.start) for r in found} == {(2, 1, 14), (4, 2, 0), (5, 3, 2), (6, 4, 1)}


def test_only_leaking_rows_are_dropped_whatever_their_ids(spark):
    item = "which river runs past the old mill at the edge of the valley"
    rows = [(None, "clean words"), (None, f"so {item}"), (None, "other clean words"), (5, item), (5, "clean too"), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = decontaminate.drop_contaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {tuple(r) for r in kept.collect()} == {rows[k] for k in (0, 2, 4, 5)}


def test_band_holds_the_best_alignment():
    points = decontaminate.code_points
    assert decontaminate.banded_edits(points("abcdef"), points("zzabXcdef"), 2) == (1, 9)
    assert decontaminate.banded_edits(np.array([1, 2, 3], np.uint32), np.array([1, 2], np.uint32), 1)[0] == 1


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.contaminated(documents(spark, ["some text"]), none).count() == 0
    some = spark.createDataFrame([(1, "some text of a test")], "item_id long, text string")
    assert decontaminate.contaminated(documents(spark, []), some).count() == 0

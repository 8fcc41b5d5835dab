"""License notices against a comparison of every stretch of words."""

import random

from sectorscope.llm import jobs
from sectorscope.llm.licenses import NOTICES, Template, find_licenses, words_of
from tests.llm.rows import documents, invented_words, with_odd_rows


def stretches_that_reach(words, notice, threshold):
    """Starts of all stretches as long as the notice that hold enough of its words."""
    template = words_of(notice)
    width, different = min(len(template), len(words)), set(template)
    return [
        k for k in range(len(words) - width + 1)
        if len(different.intersection(words[k : k + width])) >= threshold * len(different) - 1e-9
    ]


def test_every_matching_stretch_is_found():
    random.seed(5)
    notice = "one two three two four five six seven"
    names = notice.split() + ["eight", "nine"]
    for _ in range(3000):
        words = words_of(" ".join(random.choices(names, k=random.randint(0, 30))))
        frequency = {word: random.randint(0, 3) for word in set(words)}
        template = Template(notice, "x", frequency, 0.8)
        covered = {k for start, length, _ in template.blocks(words, set(words)) for k in range(start, start + length)}
        expected = {k + i for k in stretches_that_reach(words, notice, 0.8) for i in range(min(template.length, len(words)))}
        assert covered == expected


def test_words_are_lower_cased_in_ascii_only():
    assert words_of("Das-MIT Ärger's 2.0\t中文X") == [w.encode() for w in ["das", "mit", "Ärger", "s", "2", "0", "中文x"]]
    assert words_of(None) == words_of("-- \n") == []


def test_edited_notices_get_their_label_and_other_texts_none(spark):
    random.seed(6)
    texts = []
    for notice, _ in NOTICES:
        words = notice.split()
        words[len(words) // 2] = "edited"
        texts.append(" ".join(invented_words(random, 300) + words + invented_words(random, 300)))
    rows = find_licenses(documents(spark, [*texts, " ".join(invented_words(random, 500))])).collect()
    for row, (_, label) in zip(sorted(rows, key=lambda r: r.doc_id), NOTICES, strict=False):
        assert label in {b.label for b in row.blocks}
    assert not max(rows, key=lambda r: r.doc_id).blocks


def test_document_labels(spark, tmp_path):
    long_text = "word " * 300_000 + "Apache License, Version 2.0, Apache License -- version 2"
    docs = with_odd_rows(spark, documents(spark, ["Released UNDER the\nMIT license. CC BY-NC", long_text, "under the mit"]))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in jobs.license_labels(spark, str(tmp_path)).collect()}
    assert rows[0].asDict() == {
        "doc_id": 0, "n_words": 8, "n_base": 2, "first_word": 1, "last_word": 5,
        "base_labels": "cc-by-nc,mit", "labels": "cc-by-nc,mit", "score": 1.0,
    }
    assert (rows[1].n_base, rows[1].first_word, rows[1].last_word) == (2, 300_000, 300_005)
    assert (rows[2].n_base, rows[2].first_word, rows[2].labels, rows[2].score) == (0, None, "", 0.0)
    assert (rows[900].n_words, rows[901].labels) == (0, "")


def test_empty_table(spark):
    assert find_licenses(documents(spark, [])).count() == 0

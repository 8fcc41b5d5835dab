"""License notices in texts, by an exact set-similarity join with notice templates.

A template is found where a stretch of as many words as it has holds at least a
given share of its different words.  Its words are ranked by how many texts hold
them, rarest first.  Three filters leave few stretches to compare, and lose none:

- prefix: a stretch that reaches the share holds one of the template's rarest
  words, those that could not all be missing;
- length: a text with fewer different words than the share needs has no match;
- position: only words less than a template's length away from such a rare word
  count, and they must reach the share together.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

THRESHOLD = 0.8
MAX_TEMPLATE_WORDS = 100_000  # templates travel to every task

# Phrases that name a license by themselves.
PHRASES = [
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
]

# Published notices, as they stand in works under these licenses.
NOTICES = [
    (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction",
        "mit",
    ),
    (
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
        "apache-2",
    ),
    (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        "bsd",
    ),
    ("licensed under the GNU General Public License", "gpl"),
    ("under the terms of the GNU General Public License as published by the Free Software Foundation", "gpl"),
    ("under the terms of the GNU Lesser General Public License as published by the Free Software Foundation", "lgpl"),
    ("This Source Code Form is subject to the terms of the Mozilla Public License", "mpl"),
    ("This work is licensed under a Creative Commons License", "creative-commons"),
]

# A-Z become a-z; every other ASCII byte but a-z and 0-9 separates words.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())

_PLACES = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64())]))
_BLOCKS = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("length", pa.int64()), ("containment", pa.float64())]))
FOUND = (
    "doc_id long, n_words long, phrases array<struct<label:string,start:long>>, "
    "blocks array<struct<label:string,start:long,length:long,containment:double>>"
)


def words_of(text: str | None) -> list[bytes]:
    """The lower-cased words of ``text``: runs of letters, digits and non-ASCII characters."""
    return (text or "").encode().translate(_WORD_BYTES).split()


class Template:
    """One notice with its different words ranked by ``texts_with``, rarest first."""

    def __init__(self, notice: str, label: str, texts_with: dict[bytes, int], threshold: float):
        words = words_of(notice)
        ranked = sorted(set(words), key=lambda word: (texts_with.get(word, 0), word))
        self.label, self.length, self.words = label, len(words), frozenset(ranked)
        self.need = max(1, math.ceil(threshold * len(ranked) - 1e-9))
        self.prefix = frozenset(ranked[: len(ranked) - self.need + 1])

    def blocks(self, words: list[bytes], different: set[bytes]) -> Iterator[tuple[int, int, float]]:
        """(start, length, containment) of each run of stretches of ``words`` that reach the threshold."""
        if len(different) < self.need or self.prefix.isdisjoint(different) or len(self.words & different) < self.need:
            return
        rare = [k for k, word in enumerate(words) if word in self.prefix]
        first = 0
        for k, at in enumerate(rare):
            if k + 1 < len(rare) and rare[k + 1] - at < 2 * self.length:
                continue  # one region for rare words whose surroundings meet
            low, high = max(0, rare[first] - self.length + 1), min(len(words), at + self.length)
            first = k + 1
            if len(self.words.intersection(words[low:high])) >= self.need:
                yield from self.stretches(words, low, high)

    def stretches(self, words: list[bytes], low: int, high: int) -> Iterator[tuple[int, int, float]]:
        """Compare every stretch between ``low`` and ``high``, moving one word at a time."""
        held: Counter[bytes] = Counter()
        start, best = -1, 0
        for end in range(low, high):
            if words[end] in self.words:
                held[words[end]] += 1
            out = end - self.length
            if out >= low and words[out] in self.words:
                held[words[out]] -= 1
                if not held[words[out]]:
                    del held[words[out]]
            if len(held) >= self.need:
                start, best = (start if best else max(low, out + 1)), max(best, len(held))
            elif best:
                yield start, end - start, best / len(self.words)
                best = 0
        if best:
            yield start, high - start, best / len(self.words)


def phrase_places(words: list[bytes], different: set[bytes], phrase: list[bytes]) -> Iterator[int]:
    """Where the words of ``phrase`` stand one after the other."""
    if not different.issuperset(phrase):
        return
    at = -1
    for _ in range(words.count(phrase[0])):
        at = words.index(phrase[0], at + 1)
        if words[at : at + len(phrase)] == phrase:
            yield at


def texts_with_words(docs: DataFrame, vocabulary: frozenset[bytes]) -> dict[bytes, int]:
    """How many texts hold each word of ``vocabulary``, over all of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(vocabulary.intersection(words_of(text)))
        yield pa.RecordBatch.from_pydict({"word": pa.array(list(counts), pa.binary()), "n": pa.array(list(counts.values()), pa.int64())})

    counted = docs.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(row.word): row.n for row in counted.collect()}  # at most one row per template word


def find_licenses(
    docs: DataFrame,
    notices: list[tuple[str, str]] = NOTICES,
    phrases: list[tuple[str, str]] = PHRASES,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Every license phrase and every block of words like a license notice, in each whole ``text``.

    One row per row of ``docs``: ``doc_id``, ``n_words``, ``phrases`` (label and
    first word of each place) and ``blocks`` (label, first word, number of words
    and the largest share of the notice's words in one stretch).

    A null text counts as empty and has neither; null and repeated ids are
    carried row by row; an empty table gives no rows; other columns are not read.
    Templates without a word match nothing.
    """
    notices = [(notice, label) for notice, label in notices if words_of(notice)]
    vocabulary = frozenset(word for notice, _ in notices for word in words_of(notice))
    if sum(len(words_of(notice)) for notice, _ in notices) > MAX_TEMPLATE_WORDS:
        raise ValueError(f"the notices have more than {MAX_TEMPLATE_WORDS} words together")
    frequency = texts_with_words(docs, vocabulary)
    templates = [Template(notice, label, frequency, threshold) for notice, label in notices]
    fixed = [(words_of(phrase), label) for phrase, label in phrases if words_of(phrase)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, places, blocks = [], [], []
            for text in batch.column(1).to_pylist():
                words = words_of(text)
                different = set(words)
                sizes.append(len(words))
                places.append([{"label": label, "start": at} for phrase, label in fixed for at in phrase_places(words, different, phrase)])
                blocks.append(
                    [
                        {"label": template.label, "start": start, "length": length, "containment": share}
                        for template in templates
                        for start, length, share in template.blocks(words, different)
                    ]
                )
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(places, _PLACES), pa.array(blocks, _BLOCKS)],
                names=["doc_id", "n_words", "phrases", "blocks"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, FOUND)

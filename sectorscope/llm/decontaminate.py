"""Benchmark passages inside training documents, by the q-gram lemma and banded alignment.

A passage of m characters that occurs with at most k edits shares at least
m - q + 1 - k*q of its q-grams with the text, all within k diagonals of each
other.  Shared q-grams are counted in overlapping diagonal bands; only bands
that reach the bound are aligned.  Short passages have shorter q-grams, so that
the bound stays above zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorscope.llm.tables import numbered

Q = 8
MAX_EDITS = 0.1  # of a passage's characters
BLOCK_CHARS = 4 << 20  # benchmark characters sent to the executors at once
FILTER_BITS = 22
NO_CHARACTER = np.uint32(0xFFFFFFFF)  # stands before and after a text

# A character of a word, in scripts that put spaces between words.
LETTER = r"[\w--[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]]"

HITS = "doc_id long, item_id long, start long, edits int"


def normalized(text: str | None) -> str:
    """Lower case, with each run of white space as one space."""
    return " ".join((text or "").lower().split())


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def qgram_length(item: int, max_edits: float) -> int:
    """The longest q-grams of which an item of so many characters keeps at least one after any allowed edits."""
    return min(Q, item // (int(max_edits * item) + 1))


def qgrams(points: np.ndarray, q: int) -> np.ndarray:
    """Every window of ``q`` characters as one integer; characters fold to a byte, which alignment makes good."""
    if len(points) < q:
        return np.zeros(0, np.uint64)
    folded = np.append((points ^ (points >> 8) ^ (points >> 16)).astype(np.uint8), np.zeros(Q - q, np.uint8))
    windows = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(folded, Q)).view("<u8").ravel()
    return windows & np.uint64((1 << 8 * q) - 1)


def slot_of(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FILTER_BITS)


class Passages(NamedTuple):
    """Benchmark items with their q-grams in sorted order and a bitmap of them for the first test."""

    ids: list[int]
    points: list[np.ndarray]
    lengths: np.ndarray
    longest: int
    grams: np.ndarray
    item: np.ndarray
    place: np.ndarray
    present: np.ndarray
    q: int


def index_passages(items: list[tuple[int, str]], q: int = Q) -> Passages:
    points = [code_points(text) for _, text in items]
    grams = [qgrams(p, q) for p in points]
    every = np.concatenate([*grams, np.zeros(0, np.uint64)])
    order = np.argsort(every, kind="stable")
    item = np.repeat(np.arange(len(items)), [len(g) for g in grams])
    place = np.concatenate([*map(np.arange, map(len, grams)), np.zeros(0, np.int64)]).astype(np.int64)
    present = np.zeros(1 << FILTER_BITS, bool)
    present[slot_of(every)] = True
    lengths = np.array([len(p) for p in points], np.int64)
    return Passages([i for i, _ in items], points, lengths, int(lengths.max(initial=0)), every[order], item[order], place[order], present, q)


def banded_edits(passage: np.ndarray, text: np.ndarray, edits: int) -> tuple[int, int]:
    """Fewest edits that turn ``passage`` into a stretch of ``text``, and where the stretch ends.

    ``text`` starts ``edits`` characters before the passage's diagonal, and only
    the diagonals up to twice ``edits`` from its start are filled in; free ends
    in the text make the result that of the best stretch.
    """
    width = 4 * edits + 1
    padded = np.full(len(passage) + width, NO_CHARACTER)
    padded[: min(len(text), len(padded))] = text[: len(padded)]
    steps = np.arange(width)
    row = np.zeros(width, np.int64)  # row[d]: passage[:i] against text ending at i + d
    for i, char in enumerate(passage):
        through = row + (padded[i : i + width] != char)
        through[:-1] = np.minimum(through[:-1], row[1:] + 1)
        row = np.minimum.accumulate(through - steps) + steps
    best = int(row.argmin())
    return int(row[best]), len(passage) + best


def passages_in(text: str, index: Passages, max_edits: float) -> Iterator[tuple[int, int, int]]:
    """(item's position, start, edits) of each benchmark item found in a normalized text, once per item."""
    points = code_points(text)
    grams = qgrams(points, index.q)
    at = np.flatnonzero(index.present[slot_of(grams)])
    first = np.searchsorted(index.grams, grams[at], "left")
    at, first = (x[index.grams[np.minimum(first, len(index.grams) - 1)] == grams[at]] for x in (at, first))
    last = np.searchsorted(index.grams, grams[at], "right")
    many = last - first
    if not len(at):
        return
    entry = np.repeat(first, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    item, place = index.item[entry], index.place[entry]
    diagonal = np.repeat(at, many) - place
    # One sorted axis for all items: an item's diagonals lie apart from the next one's.
    apart = len(points) + 2 * index.longest + 1
    order = np.argsort(item * apart + diagonal)
    item, place, diagonal = item[order], place[order], diagonal[order]
    axis = item * apart + diagonal
    # Bands of 2 * edits diagonals that start at each shared q-gram.
    lengths = index.lengths[item]
    edits = (max_edits * lengths).astype(np.int64)
    need = np.maximum(1, lengths - index.q + 1 - edits * index.q)
    shared = np.searchsorted(axis, axis + 2 * edits, "right") - np.arange(len(axis))
    tried, best = (-1, 0), {}
    for start in np.flatnonzero(shared >= need).tolist():
        own, low, most = int(item[start]), int(diagonal[start]), int(edits[start])
        if tried[0] == own and low <= tried[1] + most or best.get(own, (0, 1))[1] == 0:
            continue  # an alignment covered this band's start, or nothing can be better
        if len(np.unique(place[start : start + shared[start]])) < need[start]:
            continue  # a q-gram of the passage counts once, however often the text repeats it
        tried, begin = (own, low), low - most
        passage = index.points[own]
        stretch = points[max(0, begin) : begin + len(passage) + 4 * most + 1]
        if begin < 0:  # the passage may have lost more characters than stand before it
            stretch = np.concatenate((np.full(-begin, NO_CHARACTER), stretch))
        found, stop = banded_edits(passage, stretch, most)
        if found <= most and (own not in best or found < best[own][1]):
            best[own] = (max(0, begin + stop - len(passage)), found)
    for own, (begin, found) in best.items():
        yield own, begin, found


def whole_words(item: str) -> regex.Pattern:
    """``item`` where it is not part of a longer word or number."""
    before = r"(?<!\d[.,])" * item[0].isdigit() + rf"(?<!{LETTER})" * bool(regex.match(LETTER, item[0], regex.V1))
    after = rf"(?!{LETTER})" * bool(regex.match(LETTER, item[-1], regex.V1)) + r"(?![.,]\d)" * item[-1].isdigit()
    return regex.compile(before + regex.escape(item) + after, regex.V1)


def _search(items: list[tuple[int, str]], max_edits: float):
    short = [(n, text) for n, text in items if len(text) < Q]
    long: dict[int, list[tuple[int, str]]] = {}
    for n, text in items:
        if len(text) >= Q:
            long.setdefault(qgram_length(len(text), max_edits), []).append((n, text))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes = [index_passages(own, q) for q, own in long.items()]
        patterns = [(n, item, whole_words(item)) for n, item in short]
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                text = normalized(text)
                rows += [(doc_id, index.ids[n], start, edits) for index in indexes for n, start, edits in passages_in(text, index, max_edits)]
                places = ((n, pattern.search(text)) for n, item, pattern in patterns if item in text)
                rows += [(doc_id, n, place.start(), 0) for n, place in places if place]
            if rows:
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                    names=["doc_id", "item_id", "start", "edits"],
                )

    return run


def contaminated(docs: DataFrame, benchmark: DataFrame, max_edits: float = MAX_EDITS, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Documents that contain a benchmark item with at most ``max_edits`` of its characters edited.

    One row per document row and item: ``doc_id``, ``item_id``, ``start`` (where
    the passage starts in the normalized text) and its ``edits``.  Case and runs
    of white space do not count.  The benchmark goes to the executors in blocks
    of bounded size, each searched in all documents.

    Null or blank texts on either side match nothing; items of fewer than eight
    characters must occur exactly and as whole words; equal items are all reported; null ids are
    carried; an empty table on either side gives no rows.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").where(F.col("text").rlike(r"\S"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // block_chars + 1
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    found = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        hits = texts.mapInArrow(_search([(r.item_id, normalized(r.text)) for r in own], max_edits), HITS)
        found = hits if found is None else found.union(hits)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, max_edits: float = MAX_EDITS) -> DataFrame:
    """``docs`` without the rows that contain a benchmark item; each row is judged by its own text, whatever its ``doc_id``."""
    rows = numbered(docs, "numbered-documents")
    texts = rows.select(F.col("number").alias("doc_id"), "row.text")
    leaks = contaminated(texts, benchmark, max_edits).select(F.col("doc_id").alias("number")).distinct()
    return rows.join(leaks, "number", "left_anti").select("row.*")

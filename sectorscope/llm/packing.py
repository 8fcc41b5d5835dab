"""Best-fit packing of tokenized documents into fixed-length training sequences.

Each input partition packs its own pieces first and closes the bins that are
nearly full.  The bins left underfull then travel as single items to shared
groups, where best fit runs again; groups shrink to one as bins close.  Token
ids never move: only piece lengths and places are shuffled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorscope.llm.tables import stored
from sectorscope.llm.tokenizer import load_encoding, token_ids, vocabulary_path

CAPACITY = 2048
SLACK = 8  # a bin with at most this many free places counts as full
GROUP_BINS = 50_000  # underfull bins that one task packs together

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, bin long, offset long"
MERGED = "bin long, target long, shift long, filled long"


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best fit, largest first: each item's bin and offset, and each bin's filled length.

    ``open_at[f]`` holds the bins with ``f`` free places and bit ``f`` of
    ``mask`` says whether there are any, so the tightest fitting bin is the
    lowest set bit from the item's size on.
    """
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    filled: list[int] = []
    open_at: list[list[int]] = [[] for _ in range(capacity + 1)]
    mask = 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = mask >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            target = open_at[free].pop()
            if not open_at[free]:
                mask ^= 1 << free
        else:
            free, target = capacity, len(filled)
            filled.append(0)
        bins[item], offsets[item] = target, filled[target]
        filled[target] += size
        if free > size:
            open_at[free - size].append(target)
            mask |= 1 << (free - size)
    return bins, offsets, np.array(filled, np.int64)


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces; only the first of several may be short."""
    first = length % capacity or capacity
    return [(0, min(first, length)), *((at, capacity) for at in range(first, length, capacity))]


def _pack_partition(vocabulary: str, capacity: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(vocabulary)
        ids_of, columns = [], [[] for _ in range(4)]
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = np.append(token_ids(encoding, text or ""), end_id).astype("<u4")
                for piece, (start, length) in enumerate(cut(len(ids), capacity)):
                    ids_of.append(doc_id)
                    crc = zlib.crc32(ids[start : start + length].tobytes())
                    for column, value in zip(columns, (piece, start, length, crc), strict=True):
                        column.append(value)
        if not ids_of:
            return
        piece, start, length, crc = (np.array(c, np.int64) for c in columns)
        bins, offsets, _ = best_fit(length, capacity)
        bins += TaskContext.get().partitionId() << 32
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids_of, pa.int64()), pa.array(piece.astype(np.int32)), *map(pa.array, (start, length, crc, bins, offsets))],
            names=["doc_id", "piece", "start", "length", "ids_crc32", "bin", "offset"],
        )

    return run


def _merge_group(capacity: int):
    def run(table: pa.Table) -> pa.Table:
        keys = table["target"].to_numpy()
        bins, shifts, filled = best_fit(table["filled"].to_numpy(), capacity)
        # A merged bin keeps the number of the first bin placed in it, which is unique everywhere.
        firsts = np.zeros(len(filled), np.int64)
        firsts[bins[shifts == 0]] = keys[shifts == 0]
        return pa.table({"bin": keys, "target": firsts[bins], "shift": shifts, "filled": filled[bins]})

    return run


def pack(
    docs: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY, end_id: int = 0, slack: int = SLACK
) -> DataFrame:
    """Pack the ``text`` of every document into as few sequences of ``capacity`` tokens as best fit finds.

    A document is its token ids followed by ``end_id``; a longer one is cut
    into full pieces, of which only the first may be short.  One row per piece:
    ``doc_id``, ``piece``, ``start`` (tokens of the document before it),
    ``length``, ``ids_crc32``, ``sequence_id`` and its gapless ``offset`` there.

    A null text counts as empty and packs as the lone ``end_id``; null or
    repeated ids are kept, one set of pieces per row; an empty table gives no
    rows; other columns are not read.
    """
    pieces = stored(
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            _pack_partition(vocabulary_path(vocabulary), capacity, end_id), PIECES
        ),
        "packed-pieces",
    )
    underfull = F.col("filled") < capacity - slack
    open_bins = stored(
        pieces.groupBy("bin").agg(F.sum("length").alias("filled")).where(underfull)
        .select("bin", F.col("bin").alias("target"), F.lit(0).cast("long").alias("shift"), "filled"),
        "open-bins",
    )
    places, left = open_bins, open_bins.count()
    while left > 1:
        groups = -(-left // GROUP_BINS)
        merged = (
            places.where(underfull).select("target", "filled").distinct()
            .groupBy((F.xxhash64("target", F.lit(left)) % groups).alias("group"))
            .applyInArrow(_merge_group(capacity), MERGED)
        )
        moved = merged.select(F.col("bin").alias("target"), F.col("target").alias("into"), F.col("shift").alias("by"), F.col("filled").alias("now"))
        places = stored(
            places.join(moved, "target", "left").select(
                "bin",
                F.coalesce("into", "target").alias("target"),
                (F.col("shift") + F.coalesce("by", F.lit(0))).alias("shift"),
                F.coalesce("now", "filled").alias("filled"),
            ),
            "merged-bins",
        )
        before, left = left, places.where(underfull).select("target").distinct().count()
        if groups == 1 or left > 0.99 * before:
            break
    return pieces.join(places.select("bin", "target", "shift"), "bin", "left").select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        F.coalesce("target", "bin").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
    )

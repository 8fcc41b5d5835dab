"""Interpolated modified Kneser-Ney bigram model: counted in Spark, read from sorted arrays.

Words and bigrams are hashed to 64 bits.  Spark counts them in buckets of the hash
range, and each bucket becomes a file of sorted keys with their counts.  Workers
map these files into memory, so the processes of a machine share one copy, and
look texts up in batches.

The smoothing needs how many different words come before and after each word.  A
second pass gets these without keeping the bigrams' words: each occurrence of a
bigram that occurs c times adds 1/c, so every different bigram adds one.
"""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorscope.llm.tables import stored
from sectorscope.sources.tables import work_dir

BUCKET_CHARS = 32 << 20  # text per bucket, so that a bucket's counts fit a task at any corpus size
FLUSH = 4 << 20  # words whose counts a task holds before it passes them on
END = np.uint64(0x9E3779B97F4A7C15)  # hash of the end token, also the context of a first word

SLICE = 4 << 20  # characters that a worker looks at together

COUNTS = "bucket int, keys binary, counts binary"
FILES = "bucket int, file string, size long, total long, often array<long>"


def mixed(key: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit keys, so that any key range holds an equal share."""
    key = (key ^ (key >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    key = (key ^ (key >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return key ^ (key >> np.uint64(31))


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


@functools.cache
def _byte_codes() -> np.ndarray:
    return np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens of all texts, each text closed by :data:`END`, and where each text ends.

    Words are separated by ASCII white space and lower-cased in A-Z.  A word's
    hash is a polynomial of its bytes, taken from running sums over the batch.
    """
    encoded = [(text or "").encode("utf-8", "replace").lower() for text in texts]
    data = np.frombuffer(b"\n".join([*encoded, b""]), np.uint8)
    solid = np.concatenate(([False], (data != 32) & ((data < 9) | (data > 13)), [False]))
    edges = np.flatnonzero(solid[1:] != solid[:-1])
    starts, ends = edges[::2], edges[1::2]
    base = np.uint64(0x5851F42D4C957F2D)
    powers = np.full(len(data) + 1, base)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_byte_codes()[data] * powers[:-1], dtype=np.uint64)))
    back = np.full(len(data) + 1, np.uint64(pow(int(base), -1, 1 << 64)))
    back[0] = 1
    np.multiply.accumulate(back, out=back)
    words = mixed((sums[ends] - sums[starts]) * back[starts])
    text_ends = np.cumsum([len(e) + 1 for e in encoded]) - 1
    before = np.searchsorted(starts, text_ends)
    return np.insert(words, before, END), before + np.arange(len(texts)) + 1


def pair_keys(hashes: np.ndarray) -> np.ndarray:
    """The key of every token with the one before it; END comes before a text's first."""
    context = np.concatenate(([END], hashes[:-1]))[: len(hashes)]
    return mixed(context * np.uint64(0xD6E8FEB86659FD93) + hashes)


def slices(texts: list[str | None]) -> Iterator[list[str | None]]:
    """``texts`` in order, in runs of bounded length (a longer text is a run of its own)."""
    run, size = [], 0
    for text in texts:
        if run and size + len(text or "") > SLICE:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text or "")
    if run:
        yield run


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their rows of counts."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.stack([np.add.reduceat(column[order], first, dtype=np.float64) for column in counts.T], axis=1)


def _packed(keys: np.ndarray, counts: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Sorted keys and their counts, cut into one row per bucket."""
    cuts = np.searchsorted(bucket_of(keys, buckets), np.arange(buckets + 1))
    used = [b for b in range(buckets) if cuts[b] < cuts[b + 1]]
    cut = lambda values: pa.array([values[cuts[b] : cuts[b + 1]].tobytes() for b in used], pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), cut(keys), cut(counts.astype("<f4"))], names=["bucket", "keys", "counts"])


def _count(counted: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], buckets: int):
    """Count what ``counted`` makes of the token hashes, within the task before anything is shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for texts in slices(batch.column(0).to_pylist()):
                held.append(_summed(*counted(word_hashes(texts)[0])))
                size += len(held[-1][0])
                if size >= FLUSH:
                    yield _packed(*_summed(*map(np.concatenate, zip(*held, strict=True))), buckets)
                    held, size = [], 0
        if held:
            yield _packed(*_summed(*map(np.concatenate, zip(*held, strict=True))), buckets)

    return run


def _write_bucket(folder: str, width: int, judged: int):
    """Merge a bucket's counts into a file: the sorted keys, then ``width`` counts for each."""

    def run(rows: pa.Table) -> pa.Table:
        keys = np.frombuffer(b"".join(rows["keys"].to_pylist()), "<u8")
        counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), "<f4").reshape(-1, width)
        keys, counts = _summed(keys, counts)
        counts = np.rint(counts).astype("<u8")
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        name = uuid.uuid4().hex  # a retried task writes a new file; the table of files names the right one
        with system.open_output_stream(f"{root}/{name}", compression=None) as out:
            out.write(keys.tobytes())
            out.write(counts.tobytes())
        often = np.bincount(np.minimum(counts[:, judged], 5), minlength=6)[1:].tolist()
        return pa.table({
            "bucket": rows["bucket"][:1].combine_chunks(), "file": [name], "size": [len(keys)],
            "total": [int(counts[:, judged].sum(dtype=np.int64))], "often": [often],
        })

    return run


class SortedCounts(NamedTuple):
    """A table of counts by key that lies in files, one for each bucket.

    ``often`` says how many keys have a count of 1, 2, 3, 4 and more, in the
    column that the smoothing discounts; ``total`` is that column's sum.
    """

    folder: str
    width: int
    buckets: int
    files: tuple[tuple[int, str, int], ...]
    size: int
    total: int
    often: tuple[int, ...]

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The counts of each key, zeros for an absent one."""
        order = np.argsort(keys)
        asked, found = keys[order], np.zeros((len(keys), self.width), np.uint64)
        cuts = np.searchsorted(bucket_of(asked, self.buckets), np.arange(self.buckets + 1))
        for bucket, name, size in self.files:
            some = asked[cuts[bucket] : cuts[bucket + 1]]
            if len(some):
                own, counts = _mapped(self.folder, name, size, self.width)
                at = np.minimum(np.searchsorted(own, some), size - 1)
                found[cuts[bucket] : cuts[bucket + 1]] = np.where((own[at] == some)[:, None], counts[at], 0)
        result = np.empty_like(found)
        result[order] = found
        return result

    def discounts(self) -> np.ndarray:
        """What counts of 0, 1, 2 and from 3 on lose, estimated from how often low counts occur."""
        ones, twos, threes, fours, _ = self.often
        if not (ones and twos and threes):
            return np.array([0.0, 0.5, 0.75, 0.9])
        share = ones / (ones + 2 * twos)
        raw = (1 - 2 * share * twos / ones, 2 - 3 * share * threes / twos, 3 - 4 * share * fours / threes)
        return np.array([0.0, *(min(max(d, 0.05), c - 0.05) for c, d in enumerate(raw, 1))])


@functools.cache
def _mapped(folder: str, name: str, size: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    system, root = fs.FileSystem.from_uri(folder)
    if isinstance(system, fs.LocalFileSystem):
        data = np.memmap(f"{root}/{name}", np.uint8, "r")
    else:  # an unnamed local copy, which goes with the worker
        with tempfile.TemporaryFile() as copy, system.open_input_stream(f"{root}/{name}") as source:
            while block := source.read(8 << 20):
                copy.write(block)
            copy.flush()
            data = np.memmap(copy, np.uint8, "r")
    return data[: 8 * size].view("<u8"), data[8 * size :].view("<u8").reshape(size, width)


def _counted(texts: DataFrame, name: str, counted: Callable, buckets: int, width: int, judged: int) -> SortedCounts:
    folder = work_dir(texts.sparkSession, name)
    partial = texts.mapInArrow(_count(counted, buckets), COUNTS)
    rows = stored(partial.groupBy("bucket").applyInArrow(_write_bucket(folder, width, judged), FILES), f"{name}-files").collect()
    often = np.sum([r.often for r in rows], axis=0) if rows else np.zeros(5)
    files = tuple((r.bucket, r.file, r.size) for r in sorted(rows))  # a row per bucket
    return SortedCounts(folder, width, buckets, files, sum(r.size for r in rows), sum(r.total for r in rows), tuple(map(int, often)))


class Model(NamedTuple):
    """Bigram counts, and for each word: its count, the different words before it, and those after it by bigram count (1, 2, more)."""

    pairs: SortedCounts
    words: SortedCounts
    tokens: int

    def score(self, texts: list[str | None]) -> tuple[np.ndarray, ...]:
        """Per text: tokens, known tokens, add-one unigram score and Kneser-Ney score (both log10)."""
        hashes, stops = word_hashes(texts)
        distinct, place = np.unique(hashes, return_inverse=True)
        own = self.words.get(distinct)[place].astype(np.float64)
        end = self.words.get(np.array([END]))
        context = np.concatenate((end, own[:-1]))
        pair = self.pairs.get(pair_keys(hashes))[:, 0].astype(np.float64)
        cut, low = self.pairs.discounts(), self.words.discounts()
        level = lambda counts: np.minimum(counts, 3).astype(np.int64)

        kinds = max(self.words.total, 1)  # different bigrams
        ones, twos, *more = self.words.often
        spare = low[1:] @ [ones, twos, sum(more)] / kinds if self.words.total else 1.0
        lower = (own[:, 1] - low[level(own[:, 1])]) / kinds + spare / (self.words.size + 1)
        seen = np.maximum(context[:, 0], 1)
        left = np.where(context[:, 0] > 0, context[:, 2:] @ cut[1:] / seen, 1.0)
        score = np.log10((pair - cut[level(pair)]) / seen + left * lower)
        base = np.log10((own[:, 0] + 1) / (self.tokens + self.words.size + 1))

        starts = np.concatenate(([0], stops[:-1]))
        total = lambda values: np.add.reduceat(values, starts)
        return np.diff(stops, prepend=0), total((own[:, 0] > 0).astype(np.int64)), total(base), total(score)


def train(texts: DataFrame) -> Model:
    """Count all of the one-column table ``texts``."""
    chars, rows = texts.select(F.sum(F.length(texts.columns[0])), F.count("*")).first()
    buckets = (chars or 0) // BUCKET_CHARS + 1
    pairs = _counted(texts, "bigrams", lambda h: (pair_keys(h), np.ones((len(h), 1), np.float32)), buckets, 1, 0)

    def around(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        times = pairs.get(pair_keys(hashes))[:, 0]
        part = 1 / times
        before = np.stack([np.ones(len(hashes)), part, *np.zeros((3, len(hashes)))], axis=1)
        after = np.stack([*np.zeros((2, len(hashes))), *(np.where(k, part, 0) for k in (times == 1, times == 2, times > 2))], axis=1)
        context = np.concatenate(([END], hashes[:-1]))
        return np.concatenate((hashes, context)), np.concatenate((before, after))

    words = _counted(texts, "words", around, buckets, 5, 1)
    return Model(pairs, words, pairs.total)


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every whole ``text`` by a model of those where ``held_out`` is false.

    Per row: ``doc_id``, ``held_out``, ``n_tokens`` (words and one end token),
    ``n_known``, ``train_tokens``, ``base_score`` (an add-one unigram model) and
    ``score``, both log10 probabilities of the text.

    Null and empty texts are an end token; null and repeated ids are carried;
    with nothing to learn from, every token has probability one; an empty table
    gives no rows.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    model = train(rows.where(~F.col("held_out")).select("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [model.score(texts) for texts in slices(batch.column(2).to_pylist())]
            if parts:
                tokens, known, base, score = map(np.concatenate, zip(*parts, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), *map(pa.array, (tokens, known, np.full(len(tokens), model.tokens), base, score))],
                    names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )

    return rows.mapInArrow(
        run, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )

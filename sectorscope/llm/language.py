"""Language identification in two steps: the language family, then the language within it.

Both steps are one-versus-one linear support vector machines over hashed
letter trigrams.  Distant languages are told apart first, so the machines within
a family only learn what separates close relatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sectorscope.llm.tables import stored

UNDETERMINED = "und"
SAMPLE = 400  # different texts of each language, at most, that the machines learn from
BINS = 4096

# Families by ISO 639-1 code; a language not listed here is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nl no nb nn sv yi",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tk tr tt ug uz",
    "indic": "as bn gu hi mr ne or pa si sa ur",
    "uralic": "et fi hu",
    "semitic": "am ar he mt",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

LETTER = regex.compile(r"\p{L}")

# Bytes other than letters become one space; bytes of longer UTF-8 characters stay.
FOLD = np.full(256, 32, np.uint32)
FOLD[128:] = np.arange(128, 256)
FOLD[65:91] = FOLD[97:123] = np.arange(97, 123)


def features(text: str) -> np.ndarray:
    """Square roots of the shares of hashed letter trigrams: a vector of length one for any text."""
    data = FOLD[np.frombuffer(f" {text} ".encode("utf-8", "replace"), np.uint8)]
    grams = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761) >> np.uint32(20)
    return np.sqrt(np.bincount(grams, minlength=BINS) / max(1, len(grams)))


class Machines(NamedTuple):
    """One-versus-one machines: ``pairs`` of class numbers, positive margins speak for the second."""

    classes: list[str]
    pairs: list[tuple[int, int]]
    weights: np.ndarray
    bias: np.ndarray

    def predict(self, vector: np.ndarray) -> tuple[str, float]:
        """The class with most votes (then the largest margins), and how sure its machines are, from 0 to 1."""
        if not self.pairs:
            return self.classes[0], 1.0
        margins = self.weights @ vector + self.bias
        votes, sums, sure = (np.zeros(len(self.classes)) for _ in range(3))
        for (a, b), margin in zip(self.pairs, margins, strict=True):
            votes[b if margin > 0 else a] += 1
            for k, own in ((a, -margin), (b, margin)):
                sums[k] += own
                sure[k] += 1 / (1 + np.exp(np.clip(-2 * own, -50, 50)))
        best = int(np.lexsort((sums, votes))[-1])
        return self.classes[best], float(sure[best] / (len(self.classes) - 1))


def train_machines(rows: DataFrame, label: str, classes: list[str]) -> Machines:
    """A linear machine for every two of ``classes``, on the rows of ``label`` with their ``features``."""
    pairs = list(combinations(range(len(classes)), 2))
    svm = LinearSVC(maxIter=40, regParam=1e-4, standardization=False)
    models = [
        svm.fit(rows.where(F.col(label).isin(classes[a], classes[b])).select(
            (F.col(label) == classes[b]).cast("double").alias("label"), array_to_vector("features").alias("features")
        ))
        for a, b in pairs
    ]
    weights = np.array([m.coefficients.toArray() for m in models]).reshape(len(pairs), BINS)
    return Machines(classes, pairs, weights, np.array([m.intercept for m in models]))


class LanguageModel(NamedTuple):
    families: Machines
    within: dict[str, Machines]

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not LETTER.search(text):
            return UNDETERMINED, 0.0
        vector = features(text)
        family, sure = self.families.predict(vector)
        language, also = self.within[family].predict(vector)
        return language, sure * also


def drawn_texts(labelled: DataFrame, sample: int, seed: int) -> DataFrame:
    """``lang`` and ``text`` of ``sample`` different texts of each language, or of all where there are fewer.

    The texts with the lowest seeded hashes are drawn, so copies count once.
    """
    draws = labelled.select("lang", "text", F.xxhash64("text", F.lit(seed)).alias("draw"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    lowest = draws.select("lang", "draw").distinct().withColumn("place", place).where(F.col("place") <= sample)
    last = {r["lang"]: r["last"] for r in lowest.groupBy("lang").agg(F.max("draw").alias("last")).collect()}  # a row per language
    if not last:
        return labelled.select("lang", "text").limit(0)
    highest = F.element_at(F.create_map(*[F.lit(x) for pair in last.items() for x in pair]), F.col("lang"))
    return draws.where(F.col("draw") <= highest).dropDuplicates(["lang", "draw"]).select("lang", "text")


def train_languages(docs: DataFrame, sample: int = SAMPLE, seed: int = 11) -> LanguageModel | None:
    """Learn from ``sample`` different labelled texts of each language (all, where there are fewer).

    ``docs`` has ``text`` and ``lang``.  Rows without a label or a letter teach
    nothing; None if no row is left.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).to_pylist()
            vectors = [features(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([FAMILY_OF.get(x, x) for x in langs], pa.string()), pa.array(vectors, pa.list_(pa.float64()))],
                names=["lang", "family", "features"],
            )

    rows = stored(
        drawn_texts(labelled, sample, seed).mapInArrow(run, "lang string, family string, features array<double>"),
        "language-sample",
    )
    seen = {r["lang"] for r in rows.select("lang").distinct().collect()}
    if not seen:
        return None
    members: dict[str, list[str]] = {}
    for lang in sorted(seen):
        members.setdefault(FAMILY_OF.get(lang, lang), []).append(lang)
    return LanguageModel(
        train_machines(rows, "family", sorted(members)),
        {name: train_machines(rows, "lang", langs) for name, langs in members.items()},
    )


def identify_languages(docs: DataFrame, held_out: Column, sample: int = SAMPLE) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` (0 to 1) for every whole ``text``.

    Learns only from rows where ``held_out`` is false.  A text that is null or
    has no letter is ``und`` with score 0, and so is every text when there is
    nothing to learn from.  Ids are carried as they are; an empty table gives no
    rows.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(held_out, F.lit(False)).alias("held_out"), "text", "lang")
    model = train_languages(rows.where(~F.col("held_out")), sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(t) if model else (UNDETERMINED, 0.0) for t in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                names=["doc_id", "held_out", "lang_pred", "score"],
            )

    return rows.select("doc_id", "held_out", "text").mapInArrow(run, "doc_id long, held_out boolean, lang_pred string, score double")

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from sectorscope.llm import packing
from sectorscope.llm.tokenizer import vocabulary_path
from tests.llm.rows import documents, invented_words, with_odd_rows


@pytest.fixture(scope="module")
def packed(spark):
    rng = random.Random(3)
    texts = [" ".join(invented_words(rng, rng.choice([1, 5, 40, 400]))) for _ in range(60)]
    docs = with_odd_rows(spark, documents(spark, [*texts, texts[0], "word " * 3000, "a<|endoftext|>b"]).repartition(5))
    return docs, packing.pack(docs, capacity=256, slack=4).toPandas()


def test_pieces_hold_the_tokenizers_ids(packed):
    docs, pieces = packed
    tokenizer = Tokenizer.from_file(vocabulary_path())
    want = []
    for row in docs.collect():
        ids = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0], "<u4")
        first = len(ids) % 256 or 256
        cuts = [0, *range(first, len(ids), 256), len(ids)]
        want += [(row.doc_id, k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    got = pieces[["doc_id", "piece", "start", "length", "ids_crc32"]].astype(object).where(pieces.notna(), None)
    assert sorted(map(str, want)) == sorted(str(tuple(int(x) if x is not None else None for x in row)) for row in got.itertuples(index=False))


def test_sequences_are_gapless_and_nearly_full(packed):
    _, pieces = packed
    ordered = pieces.sort_values(["sequence_id", "offset"])
    assert (ordered.groupby("sequence_id").length.cumsum() - ordered.length == ordered.offset).all()
    filled = ordered.groupby("sequence_id").length.sum()
    assert filled.max() <= 256
    assert filled.sum() / 256 / len(filled) > 0.95


def test_best_fit_takes_the_tightest_bin():
    bins, offsets, filled = packing.best_fit(np.array([6, 7, 3, 4]), 10)
    assert filled.tolist() == [10, 10]
    assert bins[0] == bins[3] and bins[1] == bins[2]
    assert sorted(offsets.tolist()) == [0, 0, 6, 7]


def test_empty_table(spark):
    assert packing.pack(documents(spark, [])).count() == 0

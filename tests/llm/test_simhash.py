import random
import re

import numpy as np
import pytest
import xxhash

from sectorscope.llm import simhash
from tests.llm.rows import documents, invented_words, with_odd_rows


def plain_fingerprint(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, ids, bits):
    parent = list(range(len(prints)))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= bits:
                parent[find(a)] = find(b)
    smallest = {}
    for k, i in enumerate(ids):
        if i is not None:
            smallest[find(k)] = min(i, smallest.get(find(k), i))
    return [smallest.get(find(k)) for k in range(len(prints))]


@pytest.fixture(scope="module")
def near_copies(spark):
    rng = random.Random(5)
    texts = []
    for _ in range(12):
        words = invented_words(rng, 300)
        for _ in range(rng.choice([1, 2, 15])):
            edited = list(words)
            for _ in range(rng.choice([0, 1, 3])):
                edited[rng.randrange(300)] = "Changed"
            texts.append(" ".join(edited))
    return with_odd_rows(spark, documents(spark, [*texts, "one two", "ÄB c d\x0be", "!?"]))


def test_groups_match_all_pairs(near_copies):
    rows = near_copies.collect()
    prints = [plain_fingerprint(r.text) for r in rows]
    want = [(r.doc_id, f"{p:016x}", c) for r, p, c in zip(rows, prints, plain_components(prints, [r.doc_id for r in rows], 4))]
    got = [tuple(r) for r in simhash.near_duplicates(near_copies).collect()]
    assert sorted(want, key=str) == sorted(got, key=str)


def test_one_document_of_each_group_stays(near_copies):
    kept = simhash.keep_one_of_each(near_copies)
    assert kept.columns == near_copies.columns
    groups = {r.component_id for r in simhash.near_duplicates(near_copies).collect()}
    assert sorted([r.doc_id for r in kept.collect()], key=str) == sorted(groups, key=str)


def test_unrelated_texts_stay_whatever_their_ids(spark):
    rng = random.Random(3)
    texts = [" ".join(invented_words(rng, 80)) for _ in range(8)]
    ids = [None, None, None, None, 7, 7, 7, 8]
    docs = spark.createDataFrame([*zip(ids, texts), (None, texts[0]), (7, texts[4]), (9, texts[1])], "doc_id long, text string")
    kept = [tuple(r) for r in simhash.keep_one_of_each(docs).collect()]
    assert sorted(kept, key=str) == sorted(zip([None, 9, *ids[2:]], texts), key=str)


def test_pages_of_a_hot_shard_keep_every_link(spark):
    # One group that shares most bits, in more fingerprints than a page takes.
    rng = np.random.default_rng(1)
    prints = sorted({int(x) for x in rng.integers(0, 1 << 14, 600)})
    rows = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    links = [(r.a, r.b) for r in simhash.fingerprint_links(rows, 2, page=50).collect()]
    assert all((a ^ b).bit_count() <= 14 for a, b in links)
    assert len(links) < len(prints) ** 2 / 4
    ids = {p: k for k, p in enumerate(prints)}
    parent = list(range(len(prints)))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        parent[max(find(ids[a]), find(ids[b]))] = min(find(ids[a]), find(ids[b]))
    assert [find(k) for k in range(len(prints))] == plain_components(prints, list(range(len(prints))), 2)


@pytest.mark.parametrize(("shard", "equal"), [(5000, 0), (100, 1), (0.1, 2), (0.0002, 3)])
def test_shards_of_any_size_find_the_same_groups(spark, shard, equal):
    rng = np.random.default_rng(2)
    prints = {int(x) for x in rng.integers(-(1 << 63), 1 << 63, 700)}
    for first in sorted(prints)[:150]:  # chains of near copies, each 1 to 6 bits from the last
        for _ in range(rng.integers(1, 5)):
            flips = rng.choice(63, rng.integers(1, 7), replace=False)
            first ^= sum(1 << int(b) for b in flips)
            prints.add(first)
    prints = sorted(prints)
    assert simhash.matching_blocks(len(prints), 4, shard)[0] == equal
    links = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    place = {p: k for k, p in enumerate(prints)}
    root = np.arange(len(prints))
    pairs = [(place[r.a], place[r.b]) for r in simhash.fingerprint_links(links, 4, shard=shard).collect()]
    root = simhash.join_roots(root, *np.array(pairs).T)
    assert root.tolist() == plain_components([p % (1 << 64) for p in prints], list(range(len(prints))), 4)


def test_trees_branch_and_find_all_neighbours():
    rng = np.random.default_rng(4)
    prints = np.unique(np.concatenate([rng.integers(0, 1 << 64, 900, np.uint64), np.uint64(5) ^ (np.uint64(1) << np.arange(60, dtype=np.uint64))]))
    everyone = np.arange(len(prints))
    tree = simhash.BKTree(prints, everyone)
    assert any(child.children for child in tree.children.values())
    found = {(int(a), int(b)) for pair in tree.near(prints, everyone, 4, everyone) for a, b in zip(*pair, strict=True)}
    close = np.bitwise_count(prints[:, None] ^ prints) <= 4
    assert found == {(int(a), int(b)) for a, b in zip(*np.nonzero(close), strict=True) if a != b}


def test_empty_table(spark):
    assert simhash.near_duplicates(documents(spark, [])).count() == 0

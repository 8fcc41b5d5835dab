"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Two fingerprints within the allowed distance agree on some of their bit blocks,
so fingerprints meet in shards keyed by what they agree on.  Each shard is held
in a BK-tree, whose children are keyed by their Hamming distance to the parent,
and searched along the edges that the radius allows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, count
from math import ceil, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorscope.llm.components import component_labels
from sectorscope.llm.tables import numbered, stored

SHINGLE = 4
MAX_BITS = 4
SEED = 42
SHARD = 1024  # fingerprints that a shard holds on average, in a corpus of any size
PAGE = 4096  # fingerprints of one shard that a task takes at once
LEAF = 64
QUERIES = 1024  # fingerprints looked up together


def fingerprint(text: str | None, shingle: int = SHINGLE, seed: int = SEED) -> int:
    """The 64-bit SimHash of ``text``: a bit is set if over half of the shingle hashes set it.

    Words are separated by ASCII white space and lower-cased in A-Z; repeated
    shingles count each time.  A text of fewer words is one shingle; no word
    (or a null text) gives zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], seed) for a, b in zip(starts.tolist(), ends[width - 1 :].tolist(), strict=False)]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.uint32) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id`` and its ``fingerprint`` as a (signed) long, one row per row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


class BKTree:
    """Fingerprints under pivots; a child holds those at one Hamming distance from its parent's pivot.

    Branches of few fingerprints stay unsplit leaves.
    """

    def __init__(self, prints: np.ndarray, members: np.ndarray):
        self.pivot, self.members, self.children = prints[members[0]], members, {}
        if len(members) > LEAF:
            distance = np.bitwise_count(prints[members] ^ self.pivot)
            apart = np.unique(distance)
            if len(apart) > 1:
                self.children = {int(d): BKTree(prints, members[distance == d]) for d in apart}

    def near(self, prints: np.ndarray, queries: np.ndarray, radius: int, root: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a query and a member within ``radius`` that are not yet under one ``root``."""
        if self.children:
            distance = np.bitwise_count(prints[queries] ^ self.pivot).astype(np.int64)
            for edge, child in self.children.items():
                reach = queries[np.abs(distance - edge) <= radius]
                if len(reach):
                    yield from child.near(prints, reach, radius, root)
        else:
            found = np.bitwise_count(prints[queries][:, None] ^ prints[self.members]) <= radius
            found &= root[queries][:, None] != root[self.members]
            query, member = np.nonzero(found)
            if len(query):
                yield queries[query], self.members[member]


def join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` (the smallest position of each one's group) after ``a`` and ``b`` are linked."""
    while (root[a] != root[b]).any():
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root != root[root]).any():
            root = root[root]
    return root


def group_links(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (as positions) that join exactly what links within ``radius`` join, at most one per fingerprint."""
    everyone = np.arange(len(prints))
    tree, root = BKTree(prints, everyone), everyone.copy()
    for start in range(0, len(prints), QUERIES):
        found = list(tree.near(prints, everyone[start : start + QUERIES], radius, root))
        if found:
            root = join_roots(root, *map(np.concatenate, zip(*found, strict=True)))
    linked = np.flatnonzero(root != everyone)
    return linked, root[linked]


def _link_shards(radius: int):
    """Links within each run of equal (shard, left, right); the input is sorted by them."""

    def links(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        starts, ends = np.concatenate(([0], cuts)), np.concatenate((cuts, [len(keys)]))
        a, b = [], []
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
            own = prints[start:end]
            tails, heads = group_links(own, radius)
            a.append(own[tails])
            b.append(own[heads])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (a, b)], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.zeros((0, 3), np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            new = np.stack([batch.column(k).to_numpy() for k in range(3)], axis=1)
            keys, prints = np.concatenate((keys, new)), np.concatenate((prints, batch.column(3).to_numpy().view(np.uint64)))
            last = int(np.flatnonzero((keys == keys[-1]).all(axis=1))[0]) if len(keys) else 0
            if last:  # the last shard may go on in the next batch
                yield links(keys[:last], prints[:last])
                keys, prints = keys[last:], prints[last:]
        if len(keys):
            yield links(keys, prints)

    return run


def matching_blocks(prints: int, max_bits: int, shard: int = SHARD) -> tuple[int, int]:
    """In how many blocks fingerprints have to agree, and on how many bits of each, to meet in a shard.

    Of ``max_bits + n`` blocks, ``n`` stay equal however the differing bits fall.
    More fingerprints need longer keys, and so more equal blocks, to keep shards
    at the same size.
    """
    bits = ceil(log2(max(1, prints / shard)))
    equal = next(n for n in count() if n * (64 // max(1, max_bits + n)) >= bits)
    return equal, -(-bits // max(1, equal))


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, page: int = PAGE, shard: int = SHARD) -> DataFrame:
    """Links (``a``, ``b``) whose components are those of all pairs of ``fingerprint`` within ``max_bits``.

    Fingerprints are distinct.  A shard of more than ``page`` of them is dealt into
    pages, and every pair of its pages is searched as a group of its own, so no
    task takes a whole hot shard.
    """
    equal, width = matching_blocks(prints.count(), max_bits, shard)
    blocks = max_bits + equal
    keys = []
    for number, chosen in enumerate(combinations(range(blocks), equal)):
        key = F.lit(number).cast("long")
        for block in chosen:
            bits = F.shiftrightunsigned("fingerprint", 64 * block // blocks).bitwiseAND((1 << width) - 1)
            key = F.shiftleft(key, width).bitwiseOR(bits)
        keys.append(key)
    keyed = prints.select("fingerprint", F.explode(F.array(*keys)).alias("shard"))
    hot = keyed.groupBy("shard").count().where(F.col("count") > page).select("shard", F.ceil(F.col("count") / page).cast("int").alias("pages"))
    pages = F.coalesce("pages", F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), pages).cast("int")
    groups = (
        keyed.join(stored(hot, "hot-shards"), "shard", "left")  # stored, so that the join can split a hot shard
        .withColumn("other", F.explode(F.sequence(F.lit(0), pages - 1)))
        .select("shard", F.least(own, "other").alias("left"), F.greatest(own, "other").alias("right"), "fingerprint")
    )
    order = ["shard", "left", "right"]
    return groups.repartition(*order).sortWithinPartitions(*order).mapInArrow(_link_shards(max_bits), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row of ``docs``.

    Documents link when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest ``doc_id`` reachable over links, itself
    included.  Equal fingerprints are searched once.  Texts without words have
    fingerprint zero and link like any other; rows of a null ``doc_id`` keep
    their component's id (null where it has no other); repeated rows stay
    repeated; an empty table gives no rows; other columns are not read.
    """
    rows = stored(fingerprints(docs, shingle), "fingerprints")
    prints = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    labels = component_labels(fingerprint_links(prints, max_bits)).withColumnRenamed("node", "fingerprint")
    rooted = prints.join(labels, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    # Stored, so that the join back can split a component of very many fingerprints.
    firsts = stored(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "component-ids")
    components = rooted.join(firsts, "root").select("fingerprint", "component_id")
    return rows.join(components, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of every group of near duplicates: that of the smallest ``doc_id``.

    Of several rows with that id in one group any one stays; a group without any
    id keeps one row.  Rows of different groups never replace each other, also
    when they share an id or have none.
    """
    rows = numbered(docs, "numbered-documents")
    found = near_duplicates(rows.select(F.col("number").alias("doc_id"), "row.text"), shingle, max_bits)
    ids = rows.select("number", F.col("row.doc_id").alias("id"))
    first = F.min(F.struct(F.col("id").isNull(), "id", "number"))["number"]
    leaders = found.withColumnRenamed("doc_id", "number").join(ids, "number").groupBy("component_id").agg(first.alias("number"))
    return rows.join(leaders, "number", "left_semi").select("row.*")

import os
import struct
import zlib

import pyarrow.parquet as pq
import xxhash

from sectorscope.llm import jobs, sharding
from tests.llm.rows import documents, with_odd_rows


def xxh64_of_long_and_ints(key, *numbers):
    """The signed XXH64 of a long (or null) followed by integers, each hash seeding the next."""
    digest = 42 if key is None else xxhash.xxh64_intdigest(struct.pack("<q", key), 42)
    for number in numbers:
        digest = xxhash.xxh64_intdigest(struct.pack("<i", number), digest)
    return digest - (digest >> 63 << 64)


def test_every_row_gets_a_slot_and_growth_moves_rows_only_to_the_new_shard(spark):
    docs = with_odd_rows(spark, documents(spark, [f"text {k % 50}" for k in range(600)]))
    rows = sharding.write_shards(docs, 5, bucket_bytes=500).collect()
    assert sorted(map(str, (r.row for r in rows))) == sorted(map(str, docs.collect()))
    for shard in range(5):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and len(slots) > 60
    moved = [r for r in rows if r.grown_shard != r.shard]
    assert moved and {r.grown_shard for r in moved} == {5}
    grown = {r.row.doc_id: r.shard for r in sharding.write_shards(docs, 6).collect()}
    assert all(grown[r.row.doc_id] == r.grown_shard for r in rows)


def test_shards_are_files_in_slot_order(spark, tmp_path):
    docs = documents(spark, [f"text {k}" for k in range(300)])
    rows = sharding.write_shards(docs, 3, bucket_bytes=400, folder=str(tmp_path / "shards")).collect()
    for shard in range(3):
        buckets = sorted((tmp_path / "shards" / f"shard={shard}").iterdir(), key=lambda path: int(path.name.removeprefix("bucket=")))
        assert len(buckets) > 1
        stored = [row["doc_id"] for path in buckets for row in pq.read_table(path, partitioning=None)["row"].to_pylist()]
        assert stored == [r.row.doc_id for r in sorted((r for r in rows if r.shard == shard), key=lambda r: r.slot)]


def test_sizes_checksums_and_shards_match_plain_values(spark, odd):
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(os.path.join(odd, "documents.parquet")).collect()}
    rows = jobs.shuffled_shards(spark, odd).collect()
    for r in rows:
        assert (r.size, r.text_crc32) == (len(texts[r.doc_id]) + 8, zlib.crc32(texts[r.doc_id]))

        def highest(shards):
            weights = [xxh64_of_long_and_ints(r.doc_id, 17, s) for s in range(shards)]
            return weights.index(max(weights))

        assert (r.shard, r.grown_shard) == (highest(24), highest(25))


def test_order_is_shuffled_and_repeatable(spark):
    docs = documents(spark, ["same"] * 300).coalesce(1)
    order = lambda: [r.row.doc_id for r in sorted(sharding.write_shards(docs, 1).collect(), key=lambda r: r.slot)]
    first = order()
    assert first == order() and first != sorted(first)


def test_job_writes_whole_documents(spark, odd, monkeypatch):
    written, write_shards = [], sharding.write_shards
    monkeypatch.setattr(sharding, "write_shards", lambda docs, shards: written.append(docs.columns) or write_shards(docs, shards))
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    assert jobs.shuffled_shards(spark, odd).count() == docs.count()
    assert written == [docs.columns]


def test_empty_table(spark):
    assert sharding.write_shards(documents(spark, []), 3).count() == 0

"""Shuffled training shards written by a two-pass external shuffle.

The first pass scatters rows into memory-sized buckets of their shard, by a seeded
hash of a stored row number; the second shuffles each bucket in memory and writes it
as a file of its shard's folder.  Shards follow
highest-random-weight hashing of the document id, so adding a shard moves rows
only into the new one.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sectorscope.llm.tables import numbered
from sectorscope.sources.tables import work_dir

BUCKET_BYTES = 32 << 20
BROADCAST_BUCKETS = 1_000_000  # rows of 24 bytes; more bucket offsets than this are joined by a shuffle


def shard_of(key: Column, shards: int, seed: int) -> Column:
    """The shard whose seeded hash with ``key`` is highest; a null key has a shard too."""
    weights = F.array(*[F.struct(F.xxhash64(key, F.lit(seed), F.lit(s)).alias("weight"), F.lit(s).alias("shard")) for s in range(shards)])
    return F.array_max(weights)["shard"]


def _shuffled(seed: int) -> Callable[[tuple[pa.Scalar, ...], pa.Table], pa.Table]:
    def run(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        order = np.arange(rows.num_rows)
        np.random.default_rng([seed, *(k.as_py() for k in key)]).shuffle(order)  # Fisher-Yates
        return rows.take(pa.array(order)).append_column("place", pa.array(np.arange(rows.num_rows)))

    return run


def write_shards(docs: DataFrame, shards: int, seed: int = 17, bucket_bytes: int = BUCKET_BYTES, folder: str | None = None) -> DataFrame:
    """Write all rows of ``docs`` into shuffled shards and return them as read back.

    The files lie in ``folder`` (default: a new one under the shared folder), in
    ``shard=S/bucket=B``; the rows of a shard follow each other by ``bucket`` and ``place``.

    Columns: ``shard``, ``slot`` (the row's gapless place in its shard, from 0),
    ``grown_shard`` (its shard if there were one more), ``size`` (UTF-8 bytes of
    the text plus 8) and ``row``, the input row as a struct, so that input
    columns of any name are safe.

    ``docs`` needs ``doc_id`` and ``text``.  Null texts count as no bytes, null
    ids share one shard, and repeated rows are all kept; however many rows an id
    has, they spread over the buckets of its shard.  An empty table gives no rows.
    """
    folder = folder or work_dir(docs.sparkSession, "shards")
    rows = numbered(docs, "numbered-documents").select(
        "row",
        "number",
        (F.coalesce(F.octet_length("row.text"), F.lit(0)) + 8).cast("long").alias("size"),
        shard_of(F.col("row.doc_id"), shards, seed).alias("shard"),
        shard_of(F.col("row.doc_id"), shards + 1, seed).alias("grown_shard"),
    )
    buckets = {
        r["shard"]: -(-r["bytes"] // bucket_bytes)
        for r in rows.groupBy("shard").agg(F.sum("size").alias("bytes")).collect()  # a row per shard
    }
    if not buckets:
        return rows.select("shard", F.lit(0).cast("long").alias("slot"), "grown_shard", "size", "row")
    count = F.element_at(F.create_map(*[F.lit(x) for pair in buckets.items() for x in pair]), F.col("shard"))
    # A repeated task reads the same stored numbers, so no row changes its bucket.
    scattered = rows.withColumn("bucket", F.pmod(F.xxhash64("number", F.lit(seed)), count).cast("int")).drop("number")
    schema = StructType([*scattered.schema.fields, StructField("place", LongType())])
    shuffled = scattered.groupBy("shard", "bucket").applyInArrow(_shuffled(seed), schema)
    shuffled.sortWithinPartitions("shard", "bucket", "place").write.partitionBy("shard", "bucket").parquet(folder, compression="zstd")
    written = docs.sparkSession.read.schema(schema).parquet(folder)
    before = (
        written.groupBy("shard", "bucket").count()
        .withColumn("first", F.sum("count").over(Window.partitionBy("shard").orderBy("bucket")) - F.col("count"))
        .drop("count")
    )
    if sum(buckets.values()) <= BROADCAST_BUCKETS:
        before = F.broadcast(before)
    return written.join(before, ["shard", "bucket"]).select(
        "shard", (F.col("first") + F.col("place")).alias("slot"), "grown_shard", "size", "row"
    )

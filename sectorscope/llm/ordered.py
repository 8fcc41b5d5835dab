"""Rows in order within their keys, for keys of any size."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sectorscope.llm.tables import stored

BLOCK = 4096  # rows of one key that a window holds at once


def placed(df: DataFrame, key: str, order: list[str | Column], job: str) -> DataFrame:
    """``df`` with ``place``, each row's position within its ``key`` from 0; rows without a key are left out.

    Rows are dealt to tasks by ranges of key and order, so many tasks share a key
    that has many rows.  A place is the row's position in its task and the number
    of rows that the key has in the tasks before.
    """
    rows = stored(
        df.where(F.col(key).isNotNull())
        .repartitionByRange(key, *order)
        .sortWithinPartitions(key, *order)
        .select("*", F.monotonically_increasing_id().alias("number")),
        job,
    )
    task = F.shiftright("number", 33).alias("task")
    runs = rows.groupBy(key, task).agg(F.min("number").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy(key).orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    starts = runs.select(key, "task", (F.col("first") - F.coalesce(before, F.lit(0))).alias("start"))
    return rows.select("*", task).join(starts, [key, "task"]).select(*df.columns, (F.col("number") - F.col("start")).alias("place"))


def running_xor(rows: DataFrame, key: str, columns: list[str], block: int = BLOCK) -> DataFrame:
    """``rows`` with each of ``columns`` combined by XOR over all places of the key up to the row's own.

    Blocks of places are summed up first, so a window sees one block's rows or one
    row per block.
    """
    number = F.floor(F.col("place") / block).alias("block")
    before = Window.partitionBy(key).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(key, number).agg(*[F.bit_xor(c).alias(c) for c in columns])
        .select(key, "block", *[F.bit_xor(c).over(before).alias(f"before_{c}") for c in columns])
        .where(F.col("block") > 0)
    )
    upto = Window.partitionBy(key, "block").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = rows.select("*", number).select(
        key, "block", *[c for c in rows.columns if c not in (key, *columns)], *[F.bit_xor(c).over(upto).alias(c) for c in columns]
    )
    return inside.join(starts, [key, "block"], "left").select(
        *[c for c in rows.columns if c not in columns],
        *[F.col(c).bitwiseXOR(F.coalesce(f"before_{c}", F.lit(0))).alias(c) for c in columns],
    )


def joined_sha256(rows: DataFrame, keys: list[str], order: list[str], separator: str) -> DataFrame:
    """``keys`` (longs) and ``sha256``: the hex digest of each key's ``value`` texts in order, joined by ``separator``.

    The texts pass by one at a time; none of a key's rows are held together.
    """
    glue = separator.encode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, hashlib.sha256()
        for batch in batches:
            done = []
            for *key, value in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if key != current:
                    if current is not None:
                        done.append((*current, digest.hexdigest()))
                    current, digest = key, hashlib.sha256(value.encode())
                else:
                    digest.update(glue + value.encode())
            yield table(done)
        if current is not None:
            yield table([(*current, digest.hexdigest())])

    def table(done: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*done, strict=True)) or [()] * (len(keys) + 1)
        types = [pa.int64()] * len(keys) + [pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=[*keys, "sha256"])

    ordered = rows.repartition(*keys).sortWithinPartitions(*keys, *order).select(*keys, "value")
    return ordered.mapInArrow(run, ", ".join([*(f"{key} long" for key in keys), "sha256 string"]))

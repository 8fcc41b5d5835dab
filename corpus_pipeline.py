"""From raw documents to packed training sequences.

Each stage reads the Parquet table that the one before it wrote, so a stopped
run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sectorscope.llm import decontaminate, packing, quality, secret_scan, simhash
from sectorscope.llm.tables import read_corpus, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop what the certified quality rules reject."""
    return quality.keep_certified(docs, read_corpus(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate.drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts with a marker."""
    return secret_scan.redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every remaining document in sequences of 2048 tokens."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``sf_dir`` and return the packed pieces."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

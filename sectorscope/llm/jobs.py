"""Ready-to-run corpus jobs over a folder of corpus tables.

Each job takes a ``SparkSession`` and the folder that holds ``documents``,
``pages``, ``benchmark`` and ``labels``, works on whole tables and whole texts,
and returns one row per result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorscope.llm import decontaminate, kneser_ney, language, licenses, packing, quality, secret_scan, sharding, simhash, token_counts, warc
from sectorscope.llm.tables import read_corpus, stored
from sectorscope.sources.tables import work_dir

SHARDS = 24


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies when the corpus is packed into sequences of 2048 tokens."""
    return packing.pack(read_corpus(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_corpus(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document and whether the certified quality rules keep it."""
    docs = read_corpus(spark, folder, "documents")
    measured = stored(quality.measured_documents(docs), "quality-measures")
    cutoffs = quality.certified_cutoffs(measured, read_corpus(spark, folder, "labels"))
    m, failed = F.col("m"), quality.base_failed(F.col("m"))
    return measured.select(
        "doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words",
        failed.alias("base_failed"), (~failed & ~quality.rejected(m, F.col("stratum"), cutoffs)).alias("kept"),
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Every credential-like word of the documents with its score and verdict."""
    return secret_scan.scan_secrets(read_corpus(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, exactly or with few edits."""
    return decontaminate.contaminated(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark"))


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document after the corpus is written as 24 shuffled shards."""
    return sharding.write_shards(read_corpus(spark, folder, "documents"), SHARDS).select(
        "row.doc_id", "size", F.crc32(F.coalesce("row.text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot", "grown_shard",
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from freshly written WARC archives."""
    archives = work_dir(spark, "archives")
    index = warc.write_archives(read_corpus(spark, folder, "pages"), archives)
    return warc.read_records(index, archives, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def remainder_of_id(parts: int) -> Column:
    """A fixed split of documents: the CRC-32 of the id's text, modulo ``parts``; null ids count as empty text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % parts


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    return language.identify_languages(read_corpus(spark, folder, "documents"), remainder_of_id(4) == 2)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document and whether they exceed 1024."""
    return token_counts.count_tokens(read_corpus(spark, folder, "documents"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document, learned from six sevenths of them."""
    return kneser_ney.score_texts(read_corpus(spark, folder, "documents"), remainder_of_id(7) == 2)


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses named or quoted in every document, with the places of the phrases that name one."""
    found = licenses.find_licenses(read_corpus(spark, folder, "documents"))
    named, quoted = F.col("phrases.label"), F.col("blocks.label")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(named)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(named, quoted)), ",").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("blocks.containment"), F.lit(0.0))).alias("score"),
    )

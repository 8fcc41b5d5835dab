import collections
import math
import random
import re
import zlib

from pyspark.sql import functions as F

from sectorscope.llm import jobs, quality
from tests.llm.rows import documents, invented_words, with_odd_rows


def plain_measures(text):
    text = text or ""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    often = collections.Counter(windows)
    repeated = {at + k for at, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines), len(lines) - len(set(lines)), len(repeated)


def test_measures_match_a_plain_count(spark):
    rng = random.Random(2)
    texts = [" ".join(invented_words(rng, n, ("a", "b"))) for n in (1, 4, 5, 6, 7, 30, 200)]
    texts += ["a b c d e " * 3, "x " * 9, "one\ntwo\n \none\n\none", "  \x1f é\U0001f600 # <a>", " lead\ttail\r\n", "a b c d e f a b c d e"]
    docs = with_odd_rows(spark, documents(spark, texts))
    for row in docs.select("text", quality.text_measures(F.col("text")).alias("m")).collect():
        assert tuple(row.m) == plain_measures(row.text), row.text


def test_binomial_tail_is_exact(spark):
    cases = [(k, n, p) for n in (1, 20, 700, 5000) for k in (0, 1, 3, 40) for p in (0.01, 0.3) if k < n * p]
    for k, n, p in cases:
        exact = math.fsum(math.exp(math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log1p(-p)) for i in range(k + 1))
        got = spark.range(1).select(quality.binomial_tail(F.lit(k), F.lit(n), p)).first()[0]
        assert math.isclose(got, exact, rel_tol=1e-8)


def test_certified_rules_drop_junk_and_keep_good_documents(spark):
    rng = random.Random(4)
    good = [" ".join(invented_words(rng, 40)) for _ in range(900)]
    junk = [" ".join(w + "###" for w in invented_words(rng, 40)) for _ in range(50)]
    docs = documents(spark, good + junk)
    labels = spark.createDataFrame([(k, int(k < 900), 0) for k in range(950)] + [(None, None, None)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality.keep_certified(with_odd_rows(spark, docs), labels).collect()}
    assert kept == set(range(900))
    # With little evidence no cutoff is certified, so nothing but the base rule rejects.
    few = quality.keep_certified(docs.where("doc_id >= 850"), labels)
    assert few.count() == 100


def test_certified_cutoffs_reject_few_fresh_good_documents(spark):
    """Good documents with ever more symbols: no cutoff may cost more than the allowed share of new ones."""
    rng = random.Random(9)

    def good(count):
        return [" ".join(w + "#" * (rng.random() < share) for w in invented_words(rng, 40)) for share in (rng.random() ** 6 / 2 for _ in range(count))]

    labels = spark.range(4000).selectExpr("id AS doc_id", "1 AS quality", "0 AS toxic")
    cutoffs = quality.certified_cutoffs(quality.measured_documents(documents(spark, good(4000))), labels)
    fresh = quality.measured_documents(documents(spark, good(4000))).where(~quality.base_failed(F.col("m")))
    lost = fresh.where(quality.rejected(F.col("m"), F.col("stratum"), cutoffs)).count()
    assert "symbols_per_word" in {r.rule for r in cutoffs.collect()}
    assert lost <= quality.MAX_FALSE_REJECTIONS * fresh.count()


def test_verdicts_of_whole_texts(spark, tmp_path):
    texts = ["one two three", " ".join(f"word{k}" for k in range(10)), "a b c d e f " * 40, " ".join(f"w{k}" for k in range(45)) + " a b c d e" * 2]
    with_odd_rows(spark, documents(spark, texts)).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    rows = {r.doc_id: r for r in jobs.quality_verdicts(spark, str(tmp_path)).collect()}
    assert [rows[k].base_failed for k in (0, 1, 2, 3, 900)] == [True, False, True, False, True]
    assert all(r.kept == (not r.base_failed) for r in rows.values())  # nothing can be certified by one label
    assert (rows[3].n_words, rows[3].n_repeat_words) == (55, 10)


def test_held_out_documents_follow_the_checksum_of_their_id(spark):
    ids = [None, 0, 7, 123456789, -5]
    rows = spark.createDataFrame([(k,) for k in ids], "doc_id long").select("doc_id", jobs.remainder_of_id(7).alias("part")).collect()
    assert [r.part for r in rows] == [zlib.crc32(("" if k is None else str(k)).encode()) % 7 for k in ids]


def test_empty_tables(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.keep_certified(documents(spark, []), labels).count() == 0

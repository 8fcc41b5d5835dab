"""Quality rules whose cutoffs are certified on labelled documents.

Each rule compares one measure of a text with a cutoff.  A third of the labelled
documents, drawn by a hash of their id, proposes a cutoff for every stratum (the
documents of one language) and rule.  The others are the holdout: an exact binomial
test on them must show that the cutoff rejects less than the rule's share of the
allowed rate of good documents.  The confidence is divided by the number of rules
and strata (Bonferroni), so that all cutoffs hold at once.  A cutoff without
enough evidence is not used.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sectorscope.llm.tables import stored

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 5
MAX_FALSE_REJECTIONS = 0.04  # of the good documents of a stratum, over all rules
CONFIDENCE = 0.95

PROPOSING = 3  # one part in so many of the labelled documents proposes cutoffs

# Measures by rule, each with the cutoffs that may be proposed.
CUTOFFS = {
    "symbols_per_word": [0.05, 0.1, 0.2, 0.4, 0.8],
    "chars_per_word": [7.0, 8.0, 9.0, 10.0, 12.0],
    "dup_line_share": [0.2, 0.3, 0.4, 0.5, 0.7],
    "repeat_word_share": [0.05, 0.1, 0.15],
}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _covered_words(grams: Column) -> Column:
    """Words inside windows that occur twice or more, from the window hashes in text order."""
    placed = F.array_sort(F.transform(grams, lambda hash, at: F.struct(hash.alias("hash"), at.alias("at"))))

    def repeated(all_grams: Column) -> Column:
        hash_at = lambda at: F.get(all_grams, at)["hash"]
        return F.array_sort(F.transform(
            F.filter(all_grams, lambda g, k: F.coalesce(g["hash"] == hash_at(k + 1), F.lit(False)) | ((k > 0) & (g["hash"] == hash_at(F.greatest(k - 1, F.lit(0)))))),
            lambda g: g["at"],
        ))

    reach = lambda starts: F.transform(starts, lambda at, k: F.least(F.coalesce(F.get(starts, k + 1) - at, F.lit(WINDOW)), F.lit(WINDOW)))
    covered = let(let(placed, repeated), reach)
    return F.aggregate(covered, F.lit(0).cast("long"), lambda total, words: total + words)


def text_measures(text: Column) -> Column:
    """Counts over a whole text, as a struct of longs; a null text has no words.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an earlier
    one) and ``n_repeat_words`` (words in five-word windows that occur twice or
    more in the text, the first occurrence included).
    """
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, SPACE), lambda word: word != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def repeats(words: Column) -> Column:
        windows = F.transform(
            F.sequence(F.lit(0), F.size(words) - WINDOW),
            lambda at: F.xxhash64(*[F.get(words, at + k) for k in range(WINDOW)]),
        )
        counted = let(windows, lambda grams: F.when(F.size(F.array_distinct(grams)) < F.size(grams), _covered_words(grams)).otherwise(0))
        return F.when(F.size(words) > WINDOW, counted).otherwise(0)

    counts = let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeats(w).cast("long").alias("n_repeat_words"),
    ))
    both = F.struct(counts.alias("counts"), let(lines, lambda l: F.struct(
        F.size(l).cast("long").alias("n_lines"), (F.size(l) - F.size(F.array_distinct(l))).cast("long").alias("n_dup_lines"),
    )).alias("lines"))
    return let(both, lambda m: F.struct(
        m["counts"]["n_words"].alias("n_words"), m["counts"]["word_chars"].alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        m["lines"]["n_lines"].alias("n_lines"), m["lines"]["n_dup_lines"].alias("n_dup_lines"),
        m["counts"]["n_repeat_words"].alias("n_repeat_words"),
    ))


def base_failed(m: Column) -> Column:
    """Too short to judge, or over a fifth of the words repeated."""
    return (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])


def rule_values(m: Column) -> dict[str, Column]:
    """The measure that each rule compares with its cutoff; higher is worse."""
    return {
        "symbols_per_word": F.try_divide(m["n_symbols"], m["n_words"]),
        "chars_per_word": F.try_divide(m["word_chars"], m["n_words"]),
        "dup_line_share": F.try_divide(m["n_dup_lines"], m["n_lines"]),
        "repeat_word_share": F.try_divide(m["n_repeat_words"], m["n_words"]),
    }


def log_gamma(x: Column) -> Column:
    """ln of the gamma function for x >= 1, by Stirling's series from x + 8 on."""
    z = x + 8
    series = (z - 0.5) * F.log(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5)
    return series - reduce(lambda a, b: a + b, [F.log(x + k) for k in range(8)])


def binomial_tail(hits: Column, trials: Column, rate: float) -> Column:
    """P(at most ``hits`` of ``trials``) at ``rate``, exact to rounding; 1 where hits exceed the mean.

    Terms fall geometrically below the mean, so the sum from ``hits`` down ends
    after a few standard deviations.
    """
    hits, trials = hits.cast("double"), trials.cast("double")
    top = F.exp(
        log_gamma(trials + 1) - log_gamma(hits + 1) - log_gamma(trials - hits + 1)
        + hits * math.log(rate) + (trials - hits) * math.log1p(-rate)
    )
    terms = F.least(hits, 12 * F.sqrt(trials * rate) + 40).cast("long")
    step = lambda s, k: F.struct(
        (s["term"] * (hits - k + 1) * (1 - rate) / ((trials - hits + k) * rate)).alias("term"), s["sum"].alias("sum")
    )
    add = lambda s: F.struct(s["term"].alias("term"), (s["sum"] + s["term"]).alias("sum"))
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum"))
    total = F.aggregate(F.sequence(F.lit(0).cast("long"), terms), start, lambda s, k: F.when(k == 0, s).otherwise(add(step(s, k.cast("double")))))["sum"]
    return F.when(hits >= trials * rate, 1.0).otherwise(top * total)


def certified_cutoffs(
    measured: DataFrame, labels: DataFrame, max_false_rejections: float = MAX_FALSE_REJECTIONS, confidence: float = CONFIDENCE
) -> DataFrame:
    """``stratum``, ``rule`` and the certified ``cutoff``, at most one row each.

    Proposed is the strictest cutoff that rejects at most half the allowed share of
    the proposing documents, which leaves the test on the holdout room to succeed.
    ``measured`` has ``doc_id``, ``stratum`` and ``m`` (:func:`text_measures`);
    good documents are those of ``labels`` with ``quality`` 1 that pass the base
    rule.  Labels of null ids or quality say nothing; a document labelled good
    and bad counts as good.
    """
    good = labels.where("quality = 1").select("doc_id").distinct()
    judged = measured.where(~base_failed(F.col("m"))).join(good, "doc_id", "left_semi")
    values = rule_values(F.col("m"))
    proposes = F.pmod(F.xxhash64("doc_id"), F.lit(PROPOSING)) == 0
    grid = [(rule, k, cutoff) for rule, cutoffs in CUTOFFS.items() for k, cutoff in enumerate(cutoffs)]
    counts = judged.groupBy("stratum").agg(
        F.count_if(proposes).alias("proposing"), F.count_if(~proposes).alias("trials"),
        *[F.count_if(proposes & (values[rule] > cutoff)).alias(f"proposing_{rule}_{k}") for rule, k, cutoff in grid],
        *[F.count_if(~proposes & (values[rule] > cutoff)).alias(f"{rule}_{k}") for rule, k, cutoff in grid],
    )
    strata = F.count("*").over(Window.partitionBy(F.lit(0)))  # over one row per stratum
    share = max_false_rejections / len(CUTOFFS)
    tests = counts.withColumn("strata", strata).select("stratum", "proposing", "trials", "strata", F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(cutoff).alias("cutoff"), F.col(f"proposing_{rule}_{k}").alias("proposed_hits"), F.col(f"{rule}_{k}").alias("hits"))
        for rule, k, cutoff in grid
    ])).alias("test")).select("stratum", "proposing", "trials", "strata", "test.*")
    proposed = tests.where(F.col("proposed_hits") <= F.col("proposing") * share / 2).groupBy("stratum", "rule").agg(
        F.min(F.struct("cutoff", "hits", "trials", "strata")).alias("test")
    ).select("stratum", "rule", "test.*")
    number = F.col("strata") * len(CUTOFFS)
    chance = binomial_tail(F.col("hits"), F.col("trials"), share)
    return proposed.where(chance <= (1 - confidence) / number).select("stratum", "rule", "cutoff")


def rejected(m: Column, stratum: Column, cutoffs: DataFrame) -> Column:
    """Whether any certified cutoff of the document's stratum rejects it.

    The cutoffs are a few numbers per stratum, so they become part of the expression.
    """
    values = rule_values(m)
    tests = [
        stratum.eqNullSafe(F.lit(r["stratum"])) & F.coalesce(values[r["rule"]] > r["cutoff"], F.lit(False))
        for r in cutoffs.orderBy("stratum", "rule").collect()
    ]
    return reduce(lambda a, b: a | b, tests, F.lit(False))


def measured_documents(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.col("lang").alias("stratum"), text_measures(F.col("text")).alias("m"))


def keep_certified(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that the base rule or a certified cutoff rejects.

    Needs ``doc_id``, ``text`` and ``lang``; rows of a null language form a
    stratum of their own, and an empty table stays empty.
    """
    # Measuring is what costs, so the measures are stored beside the rows they belong to.
    measured = stored(docs.select(F.struct("*").alias("row"), text_measures(F.col("text")).alias("m")), "measured-documents")
    m, stratum = F.col("m"), F.col("row.lang")
    cutoffs = certified_cutoffs(measured.select("row.doc_id", stratum.alias("stratum"), "m"), labels)
    return measured.where(~base_failed(m) & ~rejected(m, stratum, cutoffs)).select("row.*")

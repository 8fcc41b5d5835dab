"""Small document tables for the corpus tests."""

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard int, fingerprint string"


def documents(spark, texts, langs=None):
    """Documents numbered from 0; the last two columns clash with names that operators use."""
    langs = langs or ["en"] * len(texts)
    rows = [(k, t, lang, "site", len(t or ""), 99, "own") for k, (t, lang) in enumerate(zip(texts, langs, strict=True))]
    return spark.createDataFrame(rows, SCHEMA)


def with_odd_rows(spark, docs):
    """``docs`` and rows with every column null, an id without text, a text without id, and a repeated row."""
    odd = [(None,) * 7, (900, None, None, None, None, None, None), (None, "lone words here", "en", None, 1, None, None)]
    return docs.union(spark.createDataFrame([*odd, odd[2], (901, "", "en", "site", 0, 1, "x")], SCHEMA))


def invented_words(random, count, syllables=("ba", "ke", "lo", "mi", "nu", "ra", "so", "ti")):
    return ["".join(random.choices(syllables, k=random.randint(1, 4))) for _ in range(count)]

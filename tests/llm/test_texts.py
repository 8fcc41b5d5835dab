"""Archives, languages, token counts and language-model scores."""

import base64
import collections
import hashlib
import math
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sectorscope.llm import kneser_ney, language, token_counts, warc
from sectorscope.llm.tokenizer import load_encoding, token_ids, vocabulary_path
from tests.llm.rows import documents, invented_words, with_odd_rows


def test_archives_give_back_every_payload(spark, tmp_path):
    long = "ü\r\n\r\n<p>" * 90_000
    pages = [(5, "http://a/5", "same"), (3, "http://a/ 3\r\nx: y", "same"), (9, None, "same"), (1, "u", None), (2, "u", ""), (4, "u", long), (None, "u", "other"), (4, "u", long)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    index = warc.write_archives(table, str(tmp_path))
    rows = warc.read_records(index, str(tmp_path)).collect()
    first = {"same": 3, "": 1}
    assert len(rows) == len(pages)
    for r in rows:
        html = next((h or "") for i, _, h in pages if i == r.page_id)
        assert r.payload_bytes == len(html.encode())
        assert r.payload_digest == base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        revisit = first.get(html, r.page_id) != r.page_id
        assert (r.record_type, r.refers_to) == (("revisit", first[html]) if revisit else ("response", None))
        assert r.payload == (None if revisit else html.encode())
    some = warc.read_records(index, str(tmp_path), F.col("page_id") == 5).collect()
    assert [r.page_id for r in some] == [5]
    assert warc.write_archives(table.where("false"), str(tmp_path)).count() == 0


def test_languages_of_held_out_documents(spark):
    rng = random.Random(6)
    syllables = {"en": ("the", "ing", "ou", "sh"), "de": ("sch", "ung", "ei", "th"), "fr": ("eau", "que", "oi", "sh"), "es": ("cion", "que", "ll", "os")}
    langs = [lang for lang in syllables for _ in range(60)]
    docs = with_odd_rows(spark, documents(spark, [" ".join(invented_words(rng, 60, syllables[x])) for x in langs] + ["12 !", "ñ"], [*langs, "en", None]))
    rows = language.identify_languages(docs, F.col("doc_id") % 4 == 2).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    tested = [r for r in rows if r.held_out and r.doc_id < len(langs)]
    assert sum(r.lang_pred == langs[r.doc_id] for r in tested) >= 0.95 * len(tested)
    assert {r.lang_pred for r in rows if r.doc_id in (240, 900, 901)} == {"und"}
    assert language.identify_languages(docs.where("false"), F.lit(False)).count() == 0


def test_languages_learn_from_different_texts(spark):
    texts = ["one text"] * 300 + ["ein Text"] * 200 + ["noch einer"] * 200 + [f"texte {k}" for k in range(90)]
    docs = documents(spark, texts, ["en"] * 300 + ["de"] * 400 + ["fr"] * 90).repartition(3)
    for seed in range(3):
        drawn = [(r.lang, r.text) for r in language.drawn_texts(docs, 5, seed).collect()]
        assert len(set(drawn)) == len(drawn)
        assert collections.Counter(lang for lang, _ in drawn) == {"en": 1, "de": 2, "fr": 5}


def test_transducer_counts_like_the_tokenizer():
    rng = random.Random(1)
    texts = ["", "it's 'rx 'r 'll", "a  b\n\n c ", "<|endoftext|>a<|endoftext|>", "日本語　x   y", "!!!'s ''s", "a" * 5000, " " * 700 + "b"]
    parts = ["the", "ing", "tion", " un", "'ll", "'", "7", "2024", "é", "\n", "  ", "!?", "s", "ation", "<|", "—", "\t"]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 15))) for _ in range(3000)]
    want = [len(e.ids) for e in Tokenizer.from_file(vocabulary_path()).encode_batch(texts, add_special_tokens=False)]
    for states in (token_counts.MAX_STATES, 100):  # also when the table fills up
        assert token_counts.TokenCounter(vocabulary_path(), states).counts(texts).tolist() == want


def test_runs_of_millions_of_blanks():
    tokenizer, encoding = Tokenizer.from_file(vocabulary_path()), load_encoding(vocabulary_path())
    texts = [" " * 5_000_000, "a" + "\n" * 5_000_000 + "b", "a" + " " * 1_200_000 + "b <|endoftext|>", "x" + " \n" * 100_000 + "\x1f " + " " * 100_000 + "<|endoftext|>"]
    want = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [token_ids(encoding, text).tolist() for text in texts] == want
    assert token_counts.TokenCounter(vocabulary_path()).counts(texts).tolist() == [len(ids) for ids in want]


def test_token_counts_of_odd_rows(spark):
    rows = token_counts.count_tokens(with_odd_rows(spark, documents(spark, ["two words", "x " * 2000])), max_tokens=3).collect()
    assert {(r.doc_id, r.n_bytes, r.over_limit) for r in rows} >= {(0, 9, False), (1, 4000, True), (900, 0, False), (901, 0, False)}


def test_counts_beyond_32_bits(tmp_path):
    part = np.array([4_000_000], "<f4").tobytes()
    rows = pa.table({"bucket": pa.array([0] * 2000, pa.int32()), "keys": [np.array([7], "<u8").tobytes()] * 2000, "counts": [part] * 2000})
    file = kneser_ney._write_bucket(f"file://{tmp_path}", 1, 0)(rows).to_pylist()[0]
    table = kneser_ney.SortedCounts(f"file://{tmp_path}", 1, 1, ((0, file["file"], 1),), 1, file["total"], tuple(file["often"]))
    assert file["total"] == 8_000_000_000 and table.get(np.array([7, 8], np.uint64)).tolist() == [[8_000_000_000], [0]]


def test_scores_match_a_plain_kneser_ney_model(spark):
    rng = random.Random(9)
    texts = [" ".join(rng.choices(["a", "B", "c", "dd", "e", *invented_words(rng, 3)], k=rng.randint(0, 40))) for _ in range(120)]
    words = lambda text: [*(text or "").lower().split(), None]
    docs = documents(spark, texts).repartition(4)
    rows = {r.doc_id: r for r in kneser_ney.score_texts(docs, F.col("doc_id") % 7 == 2).collect()}
    seen, pairs = collections.Counter(), collections.Counter()
    for k, text in enumerate(texts):
        if k % 7 != 2:
            seen.update(words(text))
            pairs.update(zip([None, *words(text)], words(text)))
    before = collections.Counter(b for _, b in pairs)
    after = collections.defaultdict(lambda: np.zeros(3))
    for (a, _), n in pairs.items():
        after[a][min(n, 3) - 1] += 1

    def discounts(counts):
        n1, n2, n3, n4 = (sum(c == k for c in counts) for k in (1, 2, 3, 4))
        share = n1 / (n1 + 2 * n2)
        raw = 1 - 2 * share * n2 / n1, 2 - 3 * share * n3 / n2, 3 - 4 * share * n4 / n3
        return [0, *(min(max(d, 0.05), k - 0.05) for k, d in enumerate(raw, 1))]

    cut, low = discounts(pairs.values()), discounts(before.values())
    spare = sum(low[min(n, 3)] for n in before.values()) / len(pairs)
    total, kinds = sum(seen.values()), len(seen)

    def chance(a, b):
        lower = (before[b] - low[min(before[b], 3)]) / len(pairs) + spare / (kinds + 1)
        return (pairs[a, b] - cut[min(pairs[a, b], 3)]) / seen[a] + after[a] @ cut[1:] / seen[a] * lower if seen[a] else lower

    assert math.isclose(sum(chance("a", b) for b in seen) + chance("a", "never seen"), 1)
    for k, text in enumerate(texts):
        own, r = words(text), rows[k]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in seen for w in own), total)
        assert math.isclose(r.base_score, sum(math.log10((seen[w] + 1) / (total + kinds + 1)) for w in own), rel_tol=1e-9)
        assert math.isclose(r.score, sum(math.log10(chance(a, b)) for a, b in zip([None, *own], own)), rel_tol=1e-9)


def test_scores_of_odd_rows(spark):
    docs = with_odd_rows(spark, documents(spark, ["a b", "a c"]))
    assert kneser_ney.score_texts(docs, F.lit(False)).count() == docs.count()
    assert all(r.score == 0 for r in kneser_ney.score_texts(docs, F.lit(True)).collect())
    assert kneser_ney.score_texts(docs.where("false"), F.lit(False)).count() == 0

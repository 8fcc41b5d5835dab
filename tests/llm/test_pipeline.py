import os
import random

import corpus_pipeline
from tests.llm.rows import documents, invented_words


def test_stages_keep_the_columns_and_pack_the_rest(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    columns, rows = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd)
        assert docs.columns == columns
        docs = docs.checkpoint()
        assert 0 < docs.count() <= rows
        rows = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd)
    assert packed.where("piece = 0").count() == rows


def test_whole_run_packs_what_the_stages_keep(spark, tmp_path):
    """Invented documents: a clean one with a copy, one without words, and a benchmark passage."""
    rng = random.Random(12)
    clean, other, item = (" ".join(invented_words(rng, 60)) for _ in range(3))
    docs = documents(spark, [clean, clean, "too short", f"{other} {item}", other, " " * 1_200_000 + other[::-1]])
    tables = {
        "documents": docs,
        "labels": spark.createDataFrame([], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([(1, item)], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/full/{name}.parquet")
        table.where("false").write.parquet(f"{tmp_path}/empty/{name}.parquet")
    packed = corpus_pipeline.run(spark, f"{tmp_path}/full").collect()
    assert {r.doc_id for r in packed} in ({0, 4, 5}, {1, 4, 5})
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").count() == 0

"""The corpus pipeline over the smallest tables and over rows with NULLs and repeats."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_the_columns(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] == counts[3]


def test_run_over_odd_rows(spark, odd):
    packed = corpus_pipeline.run(spark, odd)
    assert packed.count() > 0 and packed.where("offset + length > 2048").count() == 0

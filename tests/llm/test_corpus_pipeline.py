"""The stages together on small tables, rows with nulls included."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline


def test_stages_keep_columns_and_shrink(spark, small_dir):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    docs = documents.unionByName(documents.selectExpr("doc_id + 100000 AS doc_id", "CAST(NULL AS STRING) AS text", "lang", "CAST(NULL AS STRING) AS source", "n_chars").limit(5))
    for name, stage in corpus_pipeline.STAGES:
        before = docs
        docs = corpus_pipeline.staged(stage(spark, docs, small_dir), name)
        if name != "packing":
            assert docs.columns == documents.columns
            assert 0.5 * before.count() < docs.count() <= before.count()
    assert docs.select("doc_id").distinct().count() == before.count()

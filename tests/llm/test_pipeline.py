"""The corpus pipeline over the small tables."""

from __future__ import annotations

import corpus_pipeline

from tests.conftest import data_dir


def test_stages_keep_the_columns_of_documents(spark, tmp_path):
    base = data_dir("sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, base).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.count() > 0
    assert "input_ids" in docs.columns


def test_run_returns_packed_rows(spark):
    assert corpus_pipeline.run(spark, data_dir("sf0.001")).filter("n_tokens > 0").count() > 0

"""The corpus pipeline, stage by stage."""

from __future__ import annotations

import corpus_pipeline
from tests.conftest import data_dir


def test_stages(spark, scratch_dir):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir("sf0.01")).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
        counts.append(docs.count())
        assert name == "pack" or docs.columns == columns
    assert counts[0] > counts[1] > counts[2] > counts[3]
    texts = spark.read.parquet(f"{scratch_dir}/near_duplicates")
    assert texts.select("text").distinct().count() == texts.count()


def test_odd_documents_pass_through(spark, odd_documents, no_documents, scratch_dir):
    for label, docs in (("odd", odd_documents), ("none", no_documents)):
        for name, stage in corpus_pipeline.STAGES:
            stage(spark, docs, scratch_dir).write.parquet(f"{scratch_dir}/{label}/{name}")
            docs = spark.read.parquet(f"{scratch_dir}/{label}/{name}")
    assert docs.count() == 0

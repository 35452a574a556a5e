"""The pipeline from documents to packed sequences."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_drop_what_they_reject(spark, sf_small):
    docs = documents = spark.read.parquet(f"{sf_small}/documents.parquet")
    sizes = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf_small).persist()
        assert docs.columns == documents.columns, name
        sizes.append(docs.count())
    assert documents.count() >= sizes[0] > sizes[1] > sizes[2] == sizes[3] > 0
    assert docs.where("text rlike 'AKIA[A-Z0-9]{16}'").count() == 0


def test_run_on_documents_with_nulls(spark, odd_dir):
    assert corpus_pipeline.run(spark, odd_dir).select("doc_id").distinct().count() > 500

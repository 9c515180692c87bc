"""The corpus pipeline from documents to sequences."""

from __future__ import annotations

import corpus_pipeline
from tidemark.llm.near_copies import near_groups
from tidemark.llm.quality_rules import STANDARD, fails, ledger


def test_stages_hand_on_documents_and_end_in_sequences(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = corpus_pipeline.good_documents(spark, docs, folder)
    assert good.columns == docs.columns
    assert 0 < good.count() == ledger(docs).where(~fails(STANDARD)).count() < docs.count()
    cleaned = corpus_pipeline.without_boilerplate(spark, good, folder)
    assert cleaned.columns == docs.columns and cleaned.count() == good.count()
    single = corpus_pipeline.one_of_each(spark, cleaned, folder)
    assert single.columns == docs.columns
    assert single.count() == near_groups(cleaned).where("id = component_id").count()
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in single.collect()}
    used = packed.groupBy("sequence_id").agg({"length": "sum"}).toPandas()["sum(length)"]
    assert used.max() <= 2048


def test_an_empty_corpus_passes_through(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, data_dir) if stage is corpus_pipeline.sequences else stage(spark, docs, data_dir).limit(0)
    assert docs.count() == 0

import os

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_keep_columns_and_clean_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = first = corpus_pipeline.table(spark, folder, "documents")
    labels = corpus_pipeline.table(spark, folder, "labels")
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, corpus_pipeline.write_and_reload(stage(spark, docs, folder), name)
        if name != "sequences":
            assert docs.schema == first.schema
            assert docs.join(before, "doc_id", "left_anti").count() == 0
        if name == "quality":
            clean = labels.where("quality = 1 and toxic = 0")
            assert docs.join(clean, "doc_id").count() >= 0.97 * before.join(clean, "doc_id").count()
    assert docs.agg({"length": "max"}).first()[0] <= 2048
    assert docs.select("doc_id").distinct().count() == before.count()


def test_empty_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = corpus_pipeline.table(spark, folder, "documents").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.write_and_reload(stage(spark, docs, folder), name)
    assert docs.count() == 0

"""The whole pipeline on the smallest tables: what each stage may drop or change."""

from __future__ import annotations

import corpus_pipeline


def test_stages(spark, sf0001):
    docs = corpus_pipeline.read_corpus(spark, sf0001, "documents")
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.staged(stage(spark, docs, sf0001), "test")
        assert docs.columns == columns, name
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        assert left and left <= ids and docs.count() == len(left)
        assert name != "secret scan" or left == ids
        ids = left
    packed = corpus_pipeline.run(spark, sf0001)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == ids

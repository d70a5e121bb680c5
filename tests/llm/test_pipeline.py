from __future__ import annotations

import corpus_pipeline


def test_stages_follow_each_other(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet"))
    columns, sizes = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(data_root)).cache()
        assert docs.columns == columns
        sizes.append(docs.count())
    assert 200 > sizes[0] > sizes[1] == sizes[2]
    packed = corpus_pipeline.run(spark, str(data_root / "sf0.001"))
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == {r["doc_id"] for r in docs.collect()}


def test_every_stage_takes_odd_and_empty_tables(spark, odd_docs):
    for docs in (odd_docs, odd_docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, docs, "").count() >= 0

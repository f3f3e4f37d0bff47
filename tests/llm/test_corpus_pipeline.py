"""The pipeline's stages on given documents and on odd rows."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    clean = docs.join(spark.read.parquet(f"{sf0001}/labels.parquet").filter("toxic = 0"), "doc_id", "left_semi")
    for _, stage in corpus_pipeline.STAGES[:2]:
        kept = stage(spark, docs, sf0001)
        assert kept.schema == docs.schema
        assert clean.join(kept, "doc_id", "left_anti").count() <= 0.02 * clean.count()
    for _, stage in corpus_pipeline.STAGES[2:4]:
        assert stage(spark, docs, sf0001).columns == docs.columns


def test_whole_run_with_odd_rows(spark, sf0001, scratch):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    odd = docs.limit(3).selectExpr("cast(null as long) as doc_id", "text", "cast(null as string) as lang", "source", "n_chars")
    empty = docs.limit(2).selectExpr("doc_id", "cast(null as string) as text", "lang", "source", "n_chars")
    docs.select(odd.columns).union(odd).union(empty).union(empty).write.parquet(f"{scratch}/documents.parquet")
    spark.read.parquet(f"{sf0001}/labels.parquet").write.parquet(f"{scratch}/labels.parquet")
    out = corpus_pipeline.run(spark, scratch)
    assert {"doc_id", "piece", "sequence_id", "offset"} <= set(out.columns) and out.count() > 50

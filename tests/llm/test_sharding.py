"""Shards hold nearly equal bytes and gapless slots, whatever the texts repeat."""

from __future__ import annotations

from pyspark.sql import functions as F

from ferrovia.llm.sharding import document_shards, shard_by_bytes


def test_equal_bytes_with_a_group_of_a_third_of_all_rows(spark):
    docs = spark.range(30_000).select(
        F.when(F.col("id") % 3 == 0, F.lit("copy " * 40)).when(F.col("id") % 7 == 0, F.lit(None))
        .otherwise(F.repeat(F.col("id").cast("string"), (F.col("id") % 50).cast("int"))).alias("text"),
        F.col("id").alias("doc_id"), F.lit("x").alias("slot"))
    got = shard_by_bytes(docs, shards=12).toPandas()
    assert sorted(got["doc_id"]) == list(range(30_000))
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 12 and sizes.max() / sizes.min() < 1.02
    for _, slots in got.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def test_small_copies_stay_together_and_odd_rows(spark, sf001):
    got = document_shards(spark, sf001).toPandas()
    truth = spark.read.parquet(f"{sf001}/documents.parquet").selectExpr(
        "doc_id", "octet_length(text) + 16 as size", "crc32(cast(text as binary)) as crc").toPandas()
    joined = got.merge(truth, on="doc_id")
    assert (joined["size_x"] == joined["size_y"]).all() and (joined["text_crc32"] == joined["crc"]).all()
    largest, share = truth["size"].max(), truth["size"].sum() / 40
    assert (got.groupby("shard")["size"].sum() - share).abs().max() <= largest + 0.01 * share
    rows = spark.createDataFrame([(None, None), (None, None), (1, ""), (1, "a")], "doc_id long, text string")
    assert shard_by_bytes(rows, shards=3).count() == 4
    assert shard_by_bytes(rows.filter("doc_id = 5"), shards=3).collect() == []

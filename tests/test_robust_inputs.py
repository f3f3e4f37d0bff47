"""Ranks on many rows, and inputs that once failed a whole job or shifted values."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from ferrovia.functions.dates import parse_iso_timestamp
from ferrovia.functions.text import contains_text
from ferrovia.operators.ranking import percentile_rank, sequence_key
from ferrovia.sources.poi_documents import parse_documents


def test_keys_and_percentiles_of_many_rows(spark, scratch):
    rows = spark.range(30_000, numPartitions=1).select("id", F.pmod(F.xxhash64("id"), F.lit(25_000)).alias("v"))
    rows.withColumn("wide", F.repeat(F.lit("x"), 50)).write.parquet(f"{scratch}/rows")
    rows = spark.read.parquet(f"{scratch}/rows")
    keys = sequence_key(rows.select("v", "id"), [F.col("v"), F.col("id")], "k").toPandas().sort_values(["v", "id"])
    assert keys["k"].tolist() == list(range(1, 30_001))
    got = percentile_rank(rows, F.col("v"), "p").toPandas()
    expected = 100 * (got["v"].rank(method="average")) / len(got)
    assert (got["p"] - expected).abs().max() < 1e-9


def test_backslash_stands_for_itself(spark):
    rows = spark.createDataFrame([("Lyon\\x", "lyon\\X"), ("Lyon", "lyon\\"), ("Lyon", "y_n")], "name string, text string")
    assert [r[0] for r in rows.select(contains_text("name", "text")).collect()] == [True, False, True]


def test_documents_may_start_with_white_space(spark):
    rows = spark.createDataFrame([("\n{\"a\": 1}",), ("\t [1]",), ("{",)], "content string")
    assert [r._parsed for r in parse_documents(rows).select("_parsed").collect()] == [True, False, False]


def test_times_are_utc_in_any_session(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        rows = spark.createDataFrame([("2024-07-01T10:00:00Z",), ("2024-07-01T10:00",), ("2024-07-01",), ("x",)], "t string")
        got = [r[0] for r in rows.select(F.unix_timestamp(parse_iso_timestamp("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    ten = int(datetime(2024, 7, 1, 10, tzinfo=timezone.utc).timestamp())
    assert got == [ten, ten, ten - 36_000, None]

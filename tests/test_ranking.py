"""Percentile ranks and gap-free keys, distributed over range partitions."""

from __future__ import annotations

import pandas as pd
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from ferrovia.operators.ranking import percentile_rank, percentile_ranks, sequence_key


def test_percentile_hand_case(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([0, 0, 0, 5, 9])], "k int, v int")
    got = dict(percentile_rank(df, F.col("v"), "p").select("k", "p").collect())
    assert [got[i] for i in range(5)] == [40.0, 40.0, 40.0, 80.0, 100.0]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=-3, max_value=6), min_size=1, max_size=40))
def test_percentile_equals_pandas_average_rank(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "k int, v int")
    got = dict(percentile_rank(df, F.col("v"), "p", num_ranges=3).select("k", "p").collect())
    want = pd.Series(values).rank(method="average", pct=True) * 100
    assert all(abs(got[i] - want[i]) < 1e-9 for i in range(len(values)))


def test_percentile_ranks_match_single(spark):
    rows = [(i, float(i % 4), float((i * 7) % 5)) for i in range(30)]
    df = spark.createDataFrame(rows, "k int, a double, b double")
    multi = {r.k: (r.p_a, r.p_b) for r in percentile_ranks(df, "k", ["a", "b"], num_ranges=4).collect()}
    a = dict(percentile_rank(df, F.col("a"), "p").select("k", "p").collect())
    b = dict(percentile_rank(df, F.col("b"), "p").select("k", "p").collect())
    assert all(abs(multi[k][0] - a[k]) < 1e-9 and abs(multi[k][1] - b[k]) < 1e-9 for k in a)


def test_single_row_scores_100(spark):
    df = spark.createDataFrame([(1, 5.0)], "k int, v double")
    assert percentile_rank(df, F.col("v"), "p").first()["p"] == 100.0


def test_sequence_key_gap_free(spark):
    names = ["b", "a", "d", "c", None, "é", "e"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    out = sequence_key(df, [F.col("n").asc_nulls_last()], "key", num_ranges=3).collect()
    got = sorted((r.key, r.n) for r in out)
    assert got == [(1, "a"), (2, "b"), (3, "c"), (4, "d"), (5, "e"), (6, "é"), (7, None)]

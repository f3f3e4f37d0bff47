"""Global ranks without funnelling a table through one task.

An unpartitioned window sorts the whole input in a single task. Instead the
input is range-partitioned on the order (equal keys land in one range), each
range is numbered on its own, and a small per-range table of counts gives the
offset of each range. Only that table, one row per range, is ever seen whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from ferrovia.session import materialize


def _num_ranges(df: DataFrame, num_ranges: int | None) -> int:
    if num_ranges:
        return num_ranges
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def running_total(df: DataFrame, order: Sequence[Column], weight: Column | None,
                  name: str, total_name: str | None = None,
                  num_ranges: int | None = None) -> DataFrame:
    """Add ``name``: the sum of ``weight`` over all rows strictly before each row.

    ``order`` must be a total order (ties would be numbered arbitrarily). With
    ``weight`` None every row weighs 1, so ``name`` + 1 is the row's position.
    ``total_name``, when given, receives the grand total of the weights.
    """
    w_col = weight if weight is not None else F.lit(1)
    # Stored once: computed again, the ranges could get other bounds and the offsets would not fit.
    ranged = materialize(df.withColumn("_w", w_col.cast("long"))
                         .repartitionByRange(_num_ranges(df, num_ranges), *order)
                         .withColumn("_range", F.spark_partition_id()), "ranges")
    per_range = ranged.groupBy("_range").agg(F.sum("_w").alias("_range_w"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        "_range",
        F.coalesce(F.sum("_range_w").over(before), F.lit(0)).alias("_offset"),
        F.sum("_range_w").over(Window.partitionBy()).alias("_total"))
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    numbered = ranged.withColumn("_local", F.coalesce(F.sum("_w").over(inside), F.lit(0)))
    out = (numbered.join(F.broadcast(offsets), "_range")
                   .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long")))
    if total_name:
        out = out.withColumn(total_name, F.col("_total").cast("long"))
    return out.drop("_w", "_range", "_offset", "_local", "_total")


def sequence_key(df: DataFrame, order: Sequence[Column], name: str,
                 num_ranges: int | None = None) -> DataFrame:
    """Gap-free key 1, 2, 3 ... in ``order`` (a total order), as the first column."""
    out = running_total(df, order, None, "_before", num_ranges=num_ranges)
    out = out.withColumn(name, F.col("_before") + 1).drop("_before")
    return out.select(name, *[c for c in out.columns if c != name])


def percentile_rank(df: DataFrame, value: Column, name: str, digits: int = 9,
                    num_ranges: int | None = None) -> DataFrame:
    """Add ``name`` = 100 × (below + (ties + 1) / 2) / n.

    ``below`` counts rows with a smaller value, ``ties`` rows with an equal one
    (the row itself included) and ``n`` all rows. Values are compared after
    rounding to ``digits`` decimals so summation order cannot split ties. A
    NULL value gets a NULL rank. Distinct values are counted with a partial
    aggregation, ranked with ``running_total`` and joined back.
    """
    keyed = df.withColumn("_pv", F.round(value.cast("double"), digits))
    counts = keyed.groupBy("_pv").agg(F.count(F.lit(1)).alias("_ties"))
    ranked = running_total(counts, [F.col("_pv").asc_nulls_last()], F.col("_ties"),
                           "_below", total_name="_n", num_ranges=num_ranges)
    pct = F.when(F.col("_pv").isNotNull(),
                 F.lit(100.0) * (F.col("_below") + (F.col("_ties") + F.lit(1)) / F.lit(2.0))
                 / F.col("_n"))
    ranked = ranked.select("_pv", pct.alias(name))
    return (keyed.join(ranked, keyed["_pv"].eqNullSafe(ranked["_pv"]), "left")
                 .drop(ranked["_pv"]).drop("_pv"))


def percentile_ranks(df: DataFrame, key: str, metrics: Sequence[str], prefix: str = "p_",
                     digits: int = 9, num_ranges: int | None = None) -> DataFrame:
    """``percentile_rank`` of several columns at once, one pass for all of them.

    Rows are unpivoted to (key, metric, value); distinct (metric, value)
    pairs are counted and ranked in a single range-partitioned running total
    ordered by metric then value. Since every metric has exactly n rows, the
    count below a value within its metric is the running total minus
    ``metric_index * n``. Percentiles are pivoted back to one row per key and
    joined to ``df``, which is read twice (materialise it first when it is
    expensive).
    """
    n = df.agg(F.count(F.lit(1))).scalar()
    long = df.select(key, F.explode(F.array(*[
        F.struct(F.lit(i).alias("m"), F.round(F.col(c).cast("double"), digits).alias("v"))
        for i, c in enumerate(metrics)])).alias("_mv")).select(key, "_mv.m", "_mv.v")
    counts = long.groupBy("m", "v").agg(F.count(F.lit(1)).alias("_ties"))
    ranked = running_total(counts, [F.col("m").asc(), F.col("v").asc_nulls_last()], F.col("_ties"),
                           "_before", num_ranges=num_ranges)
    below = F.col("_before") - F.col("m") * n
    ranked = ranked.select(F.col("m").alias("_m"), F.col("v").alias("_v"),
                           F.when(F.col("v").isNotNull(),
                                  F.lit(100.0) * (below + (F.col("_ties") + F.lit(1)) / F.lit(2.0)) / n)
                            .alias("_pct"))
    joined = long.join(ranked, (F.col("m") == F.col("_m")) & F.col("v").eqNullSafe(F.col("_v")))
    wide = joined.groupBy(key).pivot("m", list(range(len(metrics)))).agg(F.first("_pct"))
    wide = wide.select(key, *[F.col(str(i)).alias(f"{prefix}{c}") for i, c in enumerate(metrics)])
    return df.join(wide, key, "left")

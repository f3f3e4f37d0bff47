"""Nearest neighbours by inner product: a search by collision counting and an exact one with pivots.

Vectors and queries are dealt into blocks of bounded size. Each pair of blocks is one
group of work; a query's best rows of all blocks are then merged.
"""

from __future__ import annotations

from collections.abc import Callable
from math import erf, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrovia.tables import read_table


def usable(vector: str, allow_zero: bool = True) -> Column:
    """Whether a vector is there, not empty and free of null and non-finite components."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    found = F.coalesce((F.size(vector) > 0) & finite, F.lit(False))
    return found if allow_zero else found & F.coalesce(F.exists(vector, lambda x: x != 0), F.lit(False))


def _in_blocks(vectors: DataFrame, queries: DataFrame, k: int, score_type: str,
               search: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], list],
               block_rows: int, query_rows: int) -> DataFrame:
    """The ``k`` best rows of ``vectors`` for each of ``queries`` (both: ``vec_id``, ``vector``).

    ``search`` gets ids and vectors of a block, ids and vectors of queries, and returns ids and scores
    for each query.
    """
    spark = vectors.sparkSession
    blocks = max(1, -(-vectors.count() // block_rows))
    query_blocks = max(1, -(-queries.count() // query_rows))
    spread = int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = F.xxhash64(F.monotonically_increasing_id())

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    left = vectors.select("vec_id", "vector", F.pmod(numbered, F.lit(blocks)).cast("int").alias("block"),
                          every(query_blocks).alias("query_block"))
    right = (queries.select("vec_id", "vector", F.monotonically_increasing_id().alias("query_row"),
                            F.pmod(numbered, F.lit(query_blocks)).cast("int").alias("query_block"))
             .select("*", every(blocks).alias("block")))

    def compare(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(block) or not len(asked):
            return pd.DataFrame(columns=["query_row", "query_id", "found"], dtype=object)
        block = block.sort_values("vec_id", kind="stable")
        results = search(block["vec_id"].to_numpy(), np.stack(block["vector"]).astype(np.float64),
                         asked["vec_id"].to_numpy(), np.stack(asked["vector"]).astype(np.float64))
        found = [[{"low": -score, "vec_id": i} for i, score in zip(ids.tolist(), scores.tolist())]
                 for ids, scores in results]
        return pd.DataFrame({"query_row": asked["query_row"], "query_id": asked["vec_id"], "found": found})

    keys = ["block", "query_block"]
    found = (left.repartition(spread, *keys).groupBy(*keys).cogroup(right.repartition(spread, *keys).groupBy(*keys))
             .applyInPandas(compare, f"query_row long, query_id long, found array<struct<low:{score_type},vec_id:long>>"))
    best = found.groupBy("query_row", "query_id").agg(
        F.slice(F.array_sort(F.flatten(F.collect_list("found"))), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("place", "hit")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.low")).alias("score"))


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest scores, ties to smaller ids."""
    if len(scores) > k:
        keep = scores >= np.partition(scores, -k)[-k]
        ids, scores = ids[keep], scores[keep]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def nearest_by_collisions(vectors: DataFrame, queries: DataFrame, k: int = 20, projections: int = 32,
                          window: float = 2.0, slack: float = 1.4, growth: float = 1.1, block_rows: int = 8192,
                          query_rows: int = 512) -> DataFrame:
    """The ``k`` rows of largest inner product with each query, found by counting collisions.

    Each block keeps its vectors sorted along some random lines. Around a query's place on each line a
    window grows with the search radius (the wider windows are unions of narrower ones, so nothing is
    hashed again). A vector at the radius falls into a known share of the windows; those that reach this
    share, less ``slack`` standard deviations, are scored exactly. The search of a block ends when ``k``
    scored vectors lie within the radius, or all vectors are scored.

    For inner products, vectors get one more component that gives them all the largest length. Both
    inputs need ``vec_id`` and ``vector``; the row of the query's own id is no candidate. Null ids and
    vectors that are null, zero, empty or hold null or non-finite components take no part. All vectors
    must have one length. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.
    """
    vectors = vectors.filter(usable("vector", allow_zero=False) & F.col("vec_id").isNotNull())
    queries = queries.filter(usable("vector", allow_zero=False) & F.col("vec_id").isNotNull())
    squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    longest = vectors.agg(F.max(squares)).first()[0] or 1.0
    share = erf(window / 2 / sqrt(2))  # of the lines on which a vector at the radius is inside the window
    needed = int(projections * share - slack * (projections * share * (1 - share)) ** 0.5)

    def search(ids, block, query_ids, asked):
        lines = np.random.default_rng(3).standard_normal((block.shape[1] + 1, projections))
        rest = np.sqrt(np.maximum(longest - np.einsum("ij,ij->i", block, block), 0))
        places = (np.column_stack([block, rest]) @ lines).T
        order = np.argsort(places, axis=1)
        places = np.take_along_axis(places, order, axis=1)
        length = np.linalg.norm(asked, axis=1)
        centres = ((asked * (np.sqrt(longest) / length)[:, None]) @ lines[:-1]).T  # scaling keeps the ranking
        left = np.stack([np.searchsorted(p, c) for p, c in zip(places, centres)])
        right = left.copy()
        counts = np.zeros((len(asked), len(ids)), dtype=np.int16)
        scored = query_ids[:, None] == ids
        results = [(np.empty(0, dtype=np.int64), np.empty(0))] * len(asked)
        active, radius = np.arange(len(asked)), np.sqrt(longest)
        while len(active):
            half = radius * window / 2
            lower = np.stack([np.searchsorted(p, c - half) for p, c in zip(places, centres[:, active])])
            upper = np.stack([np.searchsorted(p, c + half, "right") for p, c in zip(places, centres[:, active])])
            still = np.ones(len(active), dtype=bool)
            for n, q in enumerate(active.tolist()):
                bounds = zip(order, lower[:, n].tolist(), left[:, q].tolist(), right[:, q].tolist(), upper[:, n].tolist())
                new = [part for row, a, b, c, d in bounds for part in (row[a:b], row[c:d])]
                counts[q] += np.bincount(np.concatenate(new), minlength=len(ids)).astype(np.int16)
                candidates = np.flatnonzero((counts[q] >= needed) & ~scored[q])
                scored[q, candidates] = True
                results[q] = _best(np.concatenate([results[q][0], ids[candidates]]),
                                   np.concatenate([results[q][1], block[candidates] @ asked[q]]), k)
                within = 2 * longest - 2 * results[q][1] * np.sqrt(longest) / length[q] <= radius ** 2
                still[n] = within.sum() < k and not scored[q].all()
            left[:, active], right[:, active] = lower, upper
            active, radius = active[still], radius * growth
        return results

    return _in_blocks(vectors, queries, k, "double", search, block_rows, query_rows)


def exact_top_by_pivots(vectors: DataFrame, queries: DataFrame, k: int = 5, pivots: int = 32,
                        block_rows: int = 8192, query_rows: int = 1024) -> DataFrame:
    """The exact ``k`` largest inner products of integer vectors, with candidates ruled out by pivots.

    The distances from all vectors of a block to its pivots are known in advance. By the triangle
    inequality they bound a candidate's distance to the query from below, and so its inner product from
    above. Candidates are scored in the order of this bound until none left can reach the ``k`` best.

    Both inputs need ``vec_id`` and ``vector`` (whole numbers); the row of the query's own id is no
    candidate. Null ids and vectors that are null, empty or hold null or non-finite components take no
    part. All vectors must have one length. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.
    """
    vectors = vectors.filter(usable("vector") & F.col("vec_id").isNotNull())
    queries = queries.filter(usable("vector") & F.col("vec_id").isNotNull())

    def search(ids, block, query_ids, asked):
        largest = max(np.abs(block).max(), np.abs(asked).max())
        most = largest ** 2 * block.shape[1]  # the smallest type that holds all products exactly
        exact = np.float32 if most < 2 ** 24 else np.float64 if most < 2 ** 53 else np.int64
        block, asked = block.astype(exact), asked.astype(exact)
        chosen = block[np.random.default_rng(4).choice(len(block), min(pivots, len(block)), replace=False)].astype(float)
        squares = np.einsum("ij,ij->i", block.astype(float), block.astype(float))
        pivot_squares = np.einsum("ij,ij->i", chosen, chosen)

        def distances(rows: np.ndarray, own_squares: np.ndarray) -> np.ndarray:
            return np.sqrt(np.maximum(pivot_squares[:, None] + own_squares - 2 * chosen @ rows.astype(float).T, 0))

        table = distances(block, squares)
        asked_squares = np.einsum("ij,ij->i", asked.astype(float), asked.astype(float))
        from_query = distances(asked, asked_squares)
        results = []
        for q, (own, vector) in enumerate(zip(query_ids, asked)):
            nearest = np.abs(table - from_query[:, q:q + 1]).max(axis=0)
            bound = (asked_squares[q] + squares - nearest ** 2) / 2
            bound += 1e-9 * (asked_squares[q] + squares) + 1e-6  # rounding never rules a candidate out
            bound[ids == own] = -np.inf
            order = np.argsort(-bound, kind="stable")
            order = order[:int((ids != own).sum())]
            best_ids, best_scores, begin, step = np.empty(0, np.int64), np.empty(0, np.int64), 0, 512
            while begin < len(order):
                if len(best_scores) == k and bound[order[begin]] < best_scores[-1]:
                    break
                part = order[begin:begin + step]
                scores = (block[part] @ vector).astype(np.int64)
                best_ids, best_scores = _best(np.concatenate([best_ids, ids[part]]),
                                              np.concatenate([best_scores, scores]), k)
                begin, step = begin + step, step * 2
            results.append((best_ids, best_scores))
        return results

    return _in_blocks(vectors, queries, k, "bigint", search, block_rows, query_rows)


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every 20th one."""
    vectors = read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"]).withColumnRenamed("embedding", "vector")
    return nearest_by_collisions(vectors, vectors.filter("vec_id % 20 = 0"), 20)


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 best integer inner products of every 50th embedding, in steps of 1/256."""
    # Whole numbers have no NaN or infinity, so such vectors go before the rounding.
    vectors = read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"]).filter(usable("embedding")).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")).alias("vector"))
    return exact_top_by_pivots(vectors, vectors.filter("vec_id % 50 = 0"), 5)

"""Neighbour searches against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ferrovia.llm import vectors


@pytest.fixture(scope="module")
def embeddings(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").toPandas()


def brute_force(ids, matrix, query_ids, k):
    scores = matrix[np.searchsorted(ids, query_ids)] @ matrix.T
    scores = np.where(query_ids[:, None] == ids, -np.inf, scores)
    order = np.lexsort((np.broadcast_to(ids, scores.shape), -scores))[:, :k]
    return ids[order], np.take_along_axis(scores, order, axis=1)


def test_collision_counting_recall(spark, data_root, embeddings):
    frame = embeddings.sort_values("vec_id")
    ids, matrix = frame["vec_id"].to_numpy(), np.stack(frame["embedding"]).astype(float)
    got = vectors.approximate_neighbours(spark, f"{data_root}/sf0.1").toPandas().sort_values(["query_id", "rank"])
    asked = ids[ids % 20 == 0]
    expected, _ = brute_force(ids, matrix, asked, 20)
    found = got["vec_id"].to_numpy().reshape(len(asked), 20)
    assert np.mean([len(set(a) & set(b)) / 20 for a, b in zip(found, expected)]) >= 0.93
    place = {v: i for i, v in enumerate(ids)}
    true = [matrix[place[q]] @ matrix[place[v]] for q, v in zip(got["query_id"], got["vec_id"])]
    assert np.allclose(got["score"], true, rtol=0, atol=1e-12)
    assert (np.diff(got["score"].to_numpy().reshape(-1, 20), axis=1) <= 0).all()


def test_pivots_are_exact(spark, data_root, embeddings):
    frame = embeddings.sort_values("vec_id")
    ids, matrix = frame["vec_id"].to_numpy(), np.floor(np.stack(frame["embedding"]).astype(float) * 256)
    expected, scores = brute_force(ids, matrix, ids[ids % 50 == 0], 5)
    got = vectors.exact_neighbours(spark, f"{data_root}/sf0.1").toPandas().sort_values(["query_id", "rank"])
    assert got["vec_id"].tolist() == expected.ravel().tolist()
    assert got["score"].tolist() == scores.ravel().astype(int).tolist()


@pytest.mark.parametrize("search", [vectors.nearest_by_collisions, vectors.exact_top_by_pivots])
def test_odd_vectors_ties_and_blocks(spark, search):
    rows = [(i, [1.0, 2.0]) for i in range(40)] + [(50, None), (51, [1.0, None]), (52, [float("nan"), 1.0]),
            (53, [float("inf"), 1.0]), (None, [9.0, 9.0]), (54, []), (55, [5.0, 5.0])]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    got = search(frame, frame.filter("vec_id in (0, 7, 50, 52)"), k=4, block_rows=9, query_rows=1).toPandas()
    assert sorted(got["query_id"].unique()) == [0, 7]
    for query, group in got.sort_values("rank").groupby("query_id"):
        assert group["vec_id"].tolist() == [55, *[i for i in range(5) if i != query][:3]]
    few = search(frame.filter("vec_id < 3"), frame.filter("vec_id = 0"), k=4)
    assert few.count() == 2
    assert search(frame.filter(F.lit(False)), frame, k=4).collect() == []


def test_stored_vectors_with_non_finite_components_take_no_part(spark, scratch):
    rows = [(0, [1.0, 0.5]), (1, [0.5, 0.5]), (2, [float("nan"), 9.0]), (3, [float("inf"), 1.0]),
            (4, [0.25, 0.0]), (50, [float("-inf"), 1.0]), (100, [float("nan"), 1.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    got = vectors.exact_neighbours(spark, scratch).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in got) == [(0, 1, 1, 49152), (0, 2, 4, 16384)]

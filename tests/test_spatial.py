"""Grid-based spatial joins equal brute force; the text match equals a full comparison."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from ferrovia.functions import geo
from ferrovia.operators.matching import match_text
from ferrovia.operators.spatial import _cells, _nearest_cells, count_in_circles, flat_pairs_within, nearest_target, points_within, radius_to_nearest
from ferrovia.session import materialize

RNG = random.Random(7)


def _flat_xy(lat, lon):
    x = math.radians(lon - 2.5) * math.cos(math.radians(46.6)) * 6371
    y = math.radians(lat - 46.6) * 6371
    return x, y


def _points(n, prefix, spread=1.5, centre=(46.0, 2.0)):
    pts = []
    for i in range(n):
        lat = centre[0] + RNG.uniform(-spread, spread)
        lon = centre[1] + RNG.uniform(-spread, spread)
        pts.append((f"{prefix}{i}", lat, lon))
    # Odd rows: a missing coordinate and an exact duplicate position.
    pts.append((f"{prefix}null", None, 2.0))
    pts.append((f"{prefix}dup", pts[0][1], pts[0][2]))
    return pts


def test_flat_pairs_equal_brute_force(spark):
    stations = _points(25, "s")
    pois = _points(120, "p")
    left = spark.createDataFrame(stations, "sid string, lat double, lon double")
    right = spark.createDataFrame(pois, "pid string, lat double, lon double")
    got = {(r.sid, r.pid) for r in flat_pairs_within(left, right, 20.0, ["pid"]).collect()}
    parts = [(r.sid, r.pid) for r in flat_pairs_within(left, right, 20.0, ["pid"], part_rows=1).collect()]
    assert sorted(parts) == sorted(got)
    want = set()
    for sid, la, lo in stations:
        for pid, pla, plo in pois:
            if la is None or pla is None:
                continue
            (x1, y1), (x2, y2) = _flat_xy(la, lo), _flat_xy(pla, plo)
            if math.hypot(x1 - x2, y1 - y2) <= 20.0:
                want.add((sid, pid))
    assert got == want and len(want) > 0


def test_circle_counts_equal_brute_force(spark):
    stations = _points(12, "s", spread=0.6)
    pois = [(*p, RNG.choice("abc"), RNG.randint(0, 2)) for p in _points(1500, "p", spread=0.8)]
    # One point exactly on the edge of the smallest circle once its distance is rounded.
    pois.append(("edge", stations[0][1] + math.degrees(2.0003 / 6371), stations[0][2], "d", 1))
    radii = (2, 5, 20, 50)
    left = spark.createDataFrame(stations, "sid string, lat double, lon double")
    right = spark.createDataFrame(pois, "pid string, lat double, lon double, kind string, n long")
    counts = count_in_circles(left, right, "sid", "kind", "n", radii, lambda km: F.round(km, 3))
    got = {(r.sid, r.radius_km, r.kind): r.n for r in counts.collect()}
    want = {}
    for sid, la, lo in stations:
        for _, pla, plo, kind, n in pois:
            if la is not None and pla is not None:
                (x1, y1), (x2, y2) = _flat_xy(la, lo), _flat_xy(pla, plo)
                for r in radii:
                    if round(math.hypot(x1 - x2, y1 - y2), 3) <= r:
                        want[sid, r, kind] = want.get((sid, r, kind), 0) + n
    assert got == want and (stations[0][0], 2, "d") in got


def test_far_points_meet_few_targets(spark):
    targets = spark.createDataFrame([(i, 43 + i % 60 / 10, i // 60 / 10) for i in range(3000)], "tid int, t_lat double, t_lon double")
    far = spark.createDataFrame([(1, 20.0, -30.0), (2, -33.0, 151.0), (3, 46.0, 8.0)], "qid int, lat double, lon double")
    cells = _nearest_cells(far, targets, ["qid"])
    met = cells.join(_cells(targets, "t_lat", "t_lon", 0.2), ["_cx", "_cy"]).groupBy("qid").count().collect()
    met = {r.qid: r["count"] for r in met}
    assert 0 < met[1] < 150 and 0 < met[3] < 150 and 0 < met[2] < 1500


def test_nearest_target_equals_brute_force(spark):
    targets = _points(15, "t", spread=3.0)
    pts = _points(60, "q", spread=4.0) + [("far", 60.0, 30.0), ("south", -45.0, 170.0), ("west", 40.0, -179.0), ("pole", 90.0, 0.0)]
    tdf = spark.createDataFrame([(t, la, lo, la, lo) for t, la, lo in targets],
                                "tid string, t_lat double, t_lon double, tl double, tn double")
    pdf = spark.createDataFrame(pts, "qid string, lat double, lon double")
    got = {r.qid: (r.tid, r.distance_m) for r in
           nearest_target(pdf, tdf, ["qid"], ["tid"], ["tid"]).collect()}
    live = [t for t in targets if t[1] is not None]
    for qid, la, lo in pts:
        if la is None:
            assert qid not in got
            continue
        d = geo.vincenty_m([la] * len(live), [lo] * len(live), [t[1] for t in live], [t[2] for t in live])
        best = min(range(len(live)), key=lambda i: (d[i], live[i][0]))
        assert got[qid][0] == live[best][0], qid
        assert abs(got[qid][1] - d[best]) < 1e-6


def test_cells_of_circles_are_never_broadcast(spark):
    # Stored tables have a known size, here a small one.
    centres = materialize(spark.createDataFrame([(1, 46.0, 2.0)], "sid int, lat double, lon double"))
    points = materialize(spark.createDataFrame([("a", 1, 46.0, 2.0)], "kind string, n long, lat double, lon double"))
    counts = count_in_circles(centres, points, "sid", "kind", "n", (5, 50))
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_nearest_in_a_smaller_circle(spark):
    rng = random.Random(8)
    points = [(f"p{i}", 46 + rng.gauss(0, 0.03), 2 + rng.gauss(0, 0.03)) for i in range(600)]
    centres = [(1, 46.0, 2.0, 20000.0), (2, 46.1, 2.1, 20000.0), (3, 47.0, 3.0, 5000.0)]
    cdf = spark.createDataFrame(centres, "request_id int, c_lat double, c_lon double, radius_m double")
    pdf = spark.createDataFrame(points, "pid string, lat double, lon double")
    near = radius_to_nearest(cdf, pdf, 20)
    radius = {r.request_id: r.radius_m for r in near.collect()}
    assert radius[1] < 10000 and radius[3] == 5000
    found = {}
    for r in points_within(near, pdf, ["pid"]).collect():
        found.setdefault(r.request_id, []).append((r.distance_m, r.pid))
    for i, lat, lon, limit in centres:
        every = sorted((geo.vincenty_m([lat], [lon], [a], [b])[0], p) for p, a, b in points)
        assert [p for _, p in sorted(found.get(i, []))[:20]] == [p for d, p in every if d <= limit][:20]


def test_points_within_equals_brute_force(spark):
    centres = [(1, 46.0, 2.0, 1000.0), (2, 46.3, 2.2, 30000.0), (3, 45.5, 1.5, 150000.0)]
    pts = _points(200, "p", spread=1.5)
    cdf = spark.createDataFrame(centres, "request_id int, c_lat double, c_lon double, radius_m double")
    pdf = spark.createDataFrame(pts, "pid string, lat double, lon double")
    got = {(r.request_id, r.pid) for r in points_within(cdf, pdf, ["pid"]).collect()}
    want = set()
    for rid, cla, clo, rad in centres:
        for pid, la, lo in pts:
            if la is not None and geo.vincenty_m([cla], [clo], [la], [lo])[0] <= rad:
                want.add((rid, pid))
    assert got == want and len(want) > 0


def test_match_text_equals_full_comparison(spark):
    # Made-up station names, with case, accents, spaces and wildcard texts.
    names = ["Gare de Lyon", "LYON PART DIEU", "Lyon-Perrache", " Lyons ", "Évian", "evian", "Aé", "X"]
    texts = ["lyon", "LYON", "ly_n", "%dieu", "évi", "Evi", "é", "%", "_", "zz", "a%e", None]
    req = spark.createDataFrame(list(enumerate(texts)), "rid int, t string")
    nm = spark.createDataFrame([(n,) for n in names], "name string")
    got = {(r.rid, r.name) for r in match_text(req, "t", nm, "name").collect()}
    full = req.crossJoin(nm).filter(F.ilike(F.col("name"), F.concat(F.lit("%"), F.col("t"), F.lit("%"))))
    want = {(r.rid, r.name) for r in full.collect()}
    assert got == want and len(want) > 5

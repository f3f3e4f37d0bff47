"""Travel on one day against an exhaustive search over small made-up timetables."""

from __future__ import annotations

import random

from ferrovia.functions.dates import service_seconds
from ferrovia.plans.day_travel import access_by_day, day_trips, earliest_arrivals, reach_stations, returns_by_pair

CALLS = "trip_id string, stop_sequence int, uic string, departure_s bigint, arrival_s bigint"


def made_up_calls(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for trip in range(25):
        now = rng.randint(0, 500)
        for i, uic in enumerate(rng.choices("abcdefgh", k=rng.randint(1, 5))):
            arrival, now = now, now + rng.randint(0, 5)
            rows.append((f"t{trip}", 10 * i, uic, rng.choice([now, now, now, None]), rng.choice([arrival, arrival, None])))
            now += rng.randint(5, 60)
    return rows


def rides(rows):
    return [(a[2], b[2], a[3], b[4]) for a in rows for b in rows
            if a[0] == b[0] and a[1] < b[1] and a[3] is not None and b[4] is not None and b[4] >= a[3]]


def test_reach_matches_search_of_all_rides(spark):
    for seed in (1, 2):
        rows = made_up_calls(seed)
        best, level = {}, {("a", 50 - 7)}
        for used in range(1, 9):
            level = {(to, arr) for at, since in level for frm, to, dep, arr in rides(rows) if frm == at and dep >= since + 7}
            for to, arr in level:
                best[to] = min(best.get(to, (arr, used)), (arr, used))
        best.pop("a", None)
        got = {r.uic: (r.arrival_s, r.nb_trips) for r in reach_stations(spark.createDataFrame(rows, CALLS), "a", 50, 7).collect()}
        assert got == best and got


def test_returns_match_all_rides(spark):
    rows = made_up_calls(5)
    there, back = {}, {}
    for frm, to, dep, arr in rides(rows):
        if frm != to:
            there[frm, to] = min(arr, there.get((frm, to), arr))
            back[to, frm] = max(dep, back.get((to, frm), dep))
    expected = {k: (v, back[k], (back[k] - v) // 60) for k, v in there.items() if back.get(k, -1) > v}
    got = {(r.from_uic, r.to_uic): (r.arrival_s, r.return_s, r.stay_minutes)
           for r in returns_by_pair(spark.createDataFrame(rows, CALLS)).collect()}
    assert got == expected and got


def test_sight_access_matches_all_calls(spark):
    rows = made_up_calls(9)
    sights = [("p1", "a"), ("p1", "b"), ("p2", "c"), ("p3", "b"), ("p3", "a"), ("p4", "z")]
    service = {f"t{i}": f"s{i % 3}" for i in range(25)}
    days = [("s0", "mon"), ("s1", "mon"), ("s1", "tue"), ("s2", "wed")]
    expected = {}
    for poi in {p for p, _ in sights}:
        near = {u for p, u in sights if p == poi}
        for day in {d for _, d in days}:
            today = [r for r in rows if (service[r[0]], day) in days]
            ends = {t: (min(r[1] for r in today if r[0] == t), max(r[1] for r in today if r[0] == t)) for t in {r[0] for r in today}}
            arriving = [r for r in today if r[2] in near and r[4] is not None and r[1] > ends[r[0]][0]]
            leaving = [r[3] for r in today if r[2] in near and r[3] is not None and r[1] < ends[r[0]][1]]
            if arriving and leaving and max(leaving) > min(r[4] for r in arriving):
                expected[poi, day] = (len({r[0] for r in arriving}), min(r[4] for r in arriving), max(leaving))
    got = access_by_day(spark.createDataFrame(sights, "poi_id string, uic string"), spark.createDataFrame(rows, CALLS),
                        spark.createDataFrame(list(service.items()), "trip_id string, service_id string"),
                        spark.createDataFrame(days, "service_id string, date string"))
    assert {(r.poi_id, r.date): (r.nb_trips, r.first_arrival_s, r.last_departure_s) for r in got.collect()} == expected != {}


def test_service_times(spark):
    rows = spark.createDataFrame([("7:05:00",), ("25:10:01",), ("",), (None,), ("7:65:00",)], "t string")
    assert [r[0] for r in rows.select(service_seconds("t")).collect()] == [25500, 90601, None, None, None]


def test_jobs_over_given_tables(spark, sf001):
    reached = earliest_arrivals(spark, sf001).collect()
    assert reached and min(r.arrival_s for r in reached) >= 8 * 3600 and len({r.uic for r in reached}) == len(reached)
    stays = day_trips(spark, sf001).collect()
    assert len({(r.from_uic, r.to_uic) for r in stays}) == len(stays) and all(r.stay_minutes >= 0 for r in stays)
    assert any(r.nb_poi > 0 for r in stays)

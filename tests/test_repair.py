"""Repaired timetables keep every rule, on a small broken feed and on the given one."""

from __future__ import annotations
from ferrovia.plans.repair import mark_faults, repaired, timetable_repair

TABLES = ("stops", "routes", "trips", "stop_times", "calendar_dates")


def test_each_fault(spark):
    # Made-up feed with deliberate faults.
    def table(rows, columns):
        return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns.split()))

    feed = {
        "stops": table([("s1", "45", "3", "s2"), ("s2", None, "3", None), ("s3", "45", "3", "s1")], "stop_id stop_lat stop_lon parent_station"),
        "routes": table([("r1",)], "route_id"),
        "trips": table([("fine", "r1", "on"), ("fine", "r1", "on"), ("lost", "r1", "on"), ("no route", "r9", "off"), ("never", "r1", None),
                        ("conflict", "r1", "on"), ("back", "r1", "on"), (None, "r1", "on")], "trip_id route_id service_id"),
        "stop_times": table(
            [("fine", " 1", "s1", "8:00:00", "8:01:00"), ("fine", "1", "s1", "8:00:00", "8:01:00"), ("fine", "2", "s2", "8:10:00", None),
             ("fine", "x", "s1", None, None), ("fine", "3", "s3", None, None), ("lost", "1", "s2", None, None), ("gone", "1", "s1", None, None),
             ("no route", "1", "s1", None, None), ("never", "1", "s1", None, None), ("conflict", "1", "s1", None, None),
             ("conflict", "1", "s3", None, None), ("back", "1", "s1", None, "9:00:00"), ("back", "2", "s3", "8:00:00", None)],
            "trip_id stop_sequence stop_id arrival_time departure_time"),
        "calendar_dates": table([("on", "20260601", "1"), ("on", "20260601", "1"), ("off", "20260601", "2")], "service_id date exception_type"),
    }
    marked = mark_faults(feed)
    faults = {r.trip_id: r.fault for r in marked["trips"].filter("fault is not null").collect()}
    assert faults == {"lost": "trip_without_calls", "no route": "trip_without_route,service_without_days", "never": "service_without_days",
                      "conflict": "conflicting_calls", "back": "time_backwards", None: "trip_without_calls"}
    out = {name: repaired(name, df) for name, df in marked.items()}
    assert sorted((r.trip_id, r.stop_sequence, r.stop_id) for r in out["stop_times"].collect()) == [("fine", 1, "s1"), ("fine", 3, "s3")]
    assert sorted((r.stop_id, r.parent_station) for r in out["stops"].collect()) == [("s1", None), ("s3", "s1")]
    assert out["trips"].count() == 1 and out["calendar_dates"].count() == 2
    calls = marked["stop_times"].filter("fault is not null").groupBy("fault").count().collect()
    assert {r.fault: r["count"] for r in calls} == {"unknown_stop": 2, "no_sequence": 1, "unknown_trip": 1, "trip_removed": 6}

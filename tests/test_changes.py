"""Two small made-up deliveries of a timetable that differ in each way."""

from __future__ import annotations

from datetime import date

from ferrovia.plans.changes import Delivery, compare_deliveries


def test_each_change(spark):
    def delivery(trips, calls, days):
        return Delivery(spark.createDataFrame(trips, "trip_id string, service_id string"),
                        spark.createDataFrame(calls, "trip_id string, stop_sequence int, stop_id string, arrival_time string, departure_time string"),
                        spark.createDataFrame([(s, date(2026, 6, d), 1) for s, d in days], "service_id string, date date, exception_type int"))

    same = [("same", 1, "a", None, "8:00"), ("same", 2, "b", "9:00", None), ("same", 2, "b", "9:00", None)]
    old = delivery([("same", "s"), ("gone", "s"), ("route", "s"), ("time", "s"), ("days", "t"), ("bare", "s")],
                   [*same, ("route", 1, "a", None, None), ("time", 1, "a", None, "8:00"), ("days", 1, "a", None, None)],
                   [("s", 1), ("s", 3), ("s", 4), ("t", 3), ("t", 4)])
    new = delivery([("same", "s"), ("same", "s"), ("new", "s"), ("route", "s"), ("time", "s"), ("days", "u"), ("bare", "s")],
                   [*same[:2], ("route", 1, "b", None, None), ("time", 1, "a", None, None), ("days", 1, "a", None, None)],
                   [("s", 3), ("s", 4), ("s", 9), ("u", 2), ("u", 3), ("u", 9)])
    got = {r.trip_id: tuple(r)[1:] for r in compare_deliveries(old, new).collect()}
    assert got == {"gone": ("removed", False, False, 0, 2), "new": ("added", False, False, 2, 0), "route": ("changed", True, False, 0, 0),
                   "time": ("changed", False, True, 0, 0), "days": ("changed", False, False, 1, 1)}

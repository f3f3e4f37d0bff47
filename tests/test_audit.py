"""Every audit rule on a small feed that is broken on purpose."""

from __future__ import annotations

from ferrovia.plans.audit import RULES, audit_timetable, offences_per_rule, timetable_audit


def test_each_rule(spark):
    # Made-up feed with deliberate faults.
    stops = spark.createDataFrame([("s1", "45", "3", None), ("s2", None, "3", "s1"), ("s3", "45", "3", "gone")],
                                  "stop_id string, stop_lat string, stop_lon string, parent_station string")
    routes = spark.createDataFrame([("r1",)], "route_id string")
    trips = spark.createDataFrame([("fine", "r1", "on"), ("no calls", "r1", "on"), ("no route", "r9", "off"),
                                   ("conflict", "r1", "on"), ("back", "r1", "on")], "trip_id string, route_id string, service_id string")
    calls = spark.createDataFrame(
        [("fine", "1", "s1", "8:00:00", "8:01:00"), ("fine", "1", "s1", "8:00:00", "8:01:00"),
         ("fine", "2", "s2", "8:10:00", None), ("no route", "1", "s9", None, None),
         ("conflict", "1", "s1", None, "9:00:00"), ("conflict", "1", "s1", None, None),
         ("back", "9", "s1", "9:00:00", "10:30:00"), ("back", "10", "s2", "bad", "9:10:00"),
         ("back", "11", "s3", "10:00:00", None)],
        "trip_id string, stop_sequence string, stop_id string, arrival_time string, departure_time string")
    calendar = spark.createDataFrame([("on", "1"), ("off", "2")], "service_id string, exception_type string")
    found = audit_timetable(stops, routes, trips, calls, calendar)
    assert sorted(map(tuple, found.collect())) == sorted([
        ("trip_without_calls", "no calls"), ("trip_without_route", "no route"), ("service_without_days", "off"),
        ("unknown_stop", "s9"), ("unknown_parent", "s3"), ("stop_without_position", "s2"),
        ("conflicting_calls", "conflict"), ("time_backwards", "back")])
    assert offences_per_rule(found.filter("rule <> 'unknown_stop'")) == dict.fromkeys(RULES, 1) | {"unknown_stop": 0}


def test_given_timetable(spark, sf0001):
    counts = offences_per_rule(timetable_audit(spark, sf0001))
    assert list(counts) == list(RULES) and counts["trip_without_calls"] > 0

"""Checks of a delivered timetable before it is published."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ferrovia.functions.dates import service_seconds
from ferrovia.plans.timetable import Timetable
from ferrovia.session import materialize

RULES = ("trip_without_calls", "trip_without_route", "service_without_days", "unknown_stop", "unknown_parent",
         "stop_without_position", "conflicting_calls", "time_backwards")

_log = logging.getLogger(__name__)


def conflicting_calls(calls: DataFrame) -> DataFrame:
    """Trips with two calls of one sequence number that differ in stop or time."""
    distinct = (calls.filter("stop_sequence is not null")
                     .select("trip_id", "stop_sequence", "stop_id", "arrival_time", "departure_time").distinct())
    return distinct.groupBy("trip_id", "stop_sequence").count().filter("count > 1").select("trip_id")


def backward_times(calls: DataFrame) -> DataFrame:
    """Trips that leave a call later than they arrive at a further one."""
    before = Window.partitionBy("trip_id").orderBy("stop_sequence").rangeBetween(Window.unboundedPreceding, -1)
    timed = calls.filter("stop_sequence is not null").select(
        "trip_id", "stop_sequence", service_seconds("arrival_time").alias("arrival"),
        service_seconds("departure_time").alias("departure"))
    return timed.withColumn("left", F.max("departure").over(before)).filter("left > arrival").select("trip_id")


def audit_timetable(stops: DataFrame, routes: DataFrame, trips: DataFrame, calls: DataFrame,
                    calendar: DataFrame, rules: Sequence[str] = RULES) -> DataFrame:
    """``rule, id``: each trip, service or stop that breaks one of ``rules``, once per rule."""
    calls = calls.withColumn("stop_sequence", F.trim("stop_sequence").try_cast("int"))
    running = calendar.filter("exception_type = '1'").select("service_id").distinct()
    parents = stops.select(F.col("parent_station").alias("stop_id")).filter("stop_id is not null")
    orphans = parents.join(stops.select("stop_id"), "stop_id", "left_anti").select(F.col("stop_id").alias("parent_station"))
    found = {
        "trip_without_calls": trips.select("trip_id").join(calls.select("trip_id").distinct(), "trip_id", "left_anti"),
        "trip_without_route": trips.join(routes.select("route_id"), "route_id", "left_anti").select("trip_id"),
        "service_without_days": trips.select("service_id").distinct().join(running, "service_id", "left_anti"),
        "unknown_stop": calls.select("stop_id").distinct().join(stops.select("stop_id"), "stop_id", "left_anti"),
        "unknown_parent": stops.join(orphans.distinct(), "parent_station", "left_semi").select("stop_id"),
        "stop_without_position": stops.filter("stop_lat is null or stop_lon is null").select("stop_id"),
        "conflicting_calls": conflicting_calls(calls),
        "time_backwards": backward_times(calls),
    }
    return reduce(DataFrame.union, [found[rule].select(F.lit(rule).alias("rule"), F.col(found[rule].columns[0]).alias("id"))
                                    for rule in rules]).distinct()


def offences_per_rule(findings: DataFrame) -> dict[str, int]:
    """Number of offending ids of every rule, those without any included."""
    return dict.fromkeys(RULES, 0) | {r["rule"]: r["count"] for r in findings.groupBy("rule").count().collect()}


def timetable_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit the raw timetable tables, log the offences per rule and return them all."""
    tt = Timetable(spark, base_dir)
    findings = materialize(audit_timetable(*map(tt.bronze, ("stops", "routes", "trips", "stop_times", "calendar_dates"))),
                           "timetable-audit")
    for rule, count in offences_per_rule(findings).items():
        _log.info("%s: %d", rule, count)
    return findings

"""Timetable by day: links, departures, trips per mode and running days.

A trip runs on a date when its service has a calendar row with that date and
``exception_type`` 1. Each trip has exactly one service, so per-day counts are
first aggregated per service (a small table) and only then spread over the
service's running dates; the calls table is never multiplied by the number
of days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ferrovia.functions import gtfs_ids
from ferrovia.plans.timetable import Timetable


def running_days(calendar: DataFrame) -> DataFrame:
    """Distinct (service_id, date) pairs on which a service runs."""
    return calendar.filter(F.col("exception_type") == 1).select("service_id", "date").distinct()


def station_calls(calls: DataFrame, stops: DataFrame) -> DataFrame:
    """Calls at known stops with their station code (first 8-digit run of the stop id)."""
    known = calls.join(stops.select("stop_id").distinct(), "stop_id", "left_semi")
    return known.withColumn("uic", gtfs_ids.first_uic("stop_id"))


def links_on_date(calls: DataFrame, stops: DataFrame, trips: DataFrame, calendar: DataFrame,
                  on_date) -> DataFrame:
    """Ordered station pairs linked by a direct trip running on ``on_date``.

    Pairs come from a self-join of each trip's calls on ``trip_id``; its size
    per trip is bounded by the square of that trip's number of calls.
    """
    day = F.to_date(F.lit(on_date)) if isinstance(on_date, str) else on_date
    services = running_days(calendar).filter(F.col("date") == day).select("service_id")
    running = trips.select("trip_id", "service_id").join(services, "service_id", "left_semi")
    sc = (station_calls(calls, stops).join(running.select("trip_id"), "trip_id", "left_semi")
              .select("trip_id", "stop_sequence", "uic", "departure_time").distinct())
    a = sc.select("trip_id", F.col("stop_sequence").alias("s1"), F.col("uic").alias("from_uic"),
                  "departure_time")
    b = sc.select("trip_id", F.col("stop_sequence").alias("s2"), F.col("uic").alias("to_uic"))
    pairs = a.join(b, "trip_id").filter((F.col("s1") < F.col("s2"))
                                        & (F.col("from_uic") != F.col("to_uic")))
    return pairs.groupBy("from_uic", "to_uic").agg(
        F.countDistinct("trip_id").alias("nb_trips"),
        F.min("departure_time").alias("first_departure"))


def daily_departures(calls: DataFrame, stops: DataFrame, trips: DataFrame,
                     calendar: DataFrame) -> DataFrame:
    """Departures per station and day: calls with a departure time other than a trip's last."""
    sc = station_calls(calls, stops)
    last = sc.groupBy("trip_id").agg(F.max("stop_sequence").alias("_last"))
    deps = (sc.join(last, "trip_id")
              .filter(F.col("departure_time").isNotNull() & (F.col("stop_sequence") < F.col("_last")))
              .select("uic", "trip_id", "stop_sequence").distinct()
              .join(trips.select("trip_id", "service_id"), "trip_id"))
    per_service = deps.groupBy("uic", "service_id").agg(
        F.count(F.lit(1)).alias("_deps"), F.countDistinct("trip_id").alias("_trips"))
    by_day = per_service.join(running_days(calendar), "service_id")
    return by_day.groupBy("uic", "date").agg(F.sum("_deps").cast("long").alias("nb_departures"),
                                             F.sum("_trips").cast("long").alias("nb_trips"))


def trips_per_day_and_mode(gold: DataFrame, calendar: DataFrame) -> DataFrame:
    per_service = gold.groupBy("service_id", "train_mode").agg(F.countDistinct("trip_id").alias("_n"))
    by_day = per_service.join(running_days(calendar), "service_id")
    return by_day.groupBy("date", "train_mode").agg(F.sum("_n").cast("long").alias("nb_trips"))


def service_days_per_trip(gold: DataFrame, calendar: DataFrame) -> DataFrame:
    per_service = running_days(calendar).groupBy("service_id").agg(
        F.count(F.lit(1)).alias("nb_days"), F.min("date").alias("first_date"),
        F.max("date").alias("last_date"))
    out = gold.select("trip_id", "service_id").join(per_service, "service_id", "left")
    return out.select("trip_id", "service_id",
                      F.coalesce(F.col("nb_days"), F.lit(0)).cast("long").alias("nb_days"),
                      "first_date", "last_date")


# -------------------------------------------------------------------- jobs
def first_running_date(calendar: DataFrame):
    """The earliest date on which any service runs, as a scalar column."""
    return running_days(calendar).agg(F.min("date")).scalar()


def direct_links_on_date(spark: SparkSession, base_dir: str, on_date: str | None = None) -> DataFrame:
    """Station pairs linked on ``on_date`` (``YYYY-MM-DD``); default the first running date."""
    tt = Timetable(spark, base_dir)
    cal = tt.calendar()
    day = on_date if on_date is not None else first_running_date(cal)
    gold_trips = tt.path_trips().select("trip_id", "service_id")
    return links_on_date(tt.stop_times(), tt.stops(), gold_trips, cal, day)


def station_daily_departures(spark: SparkSession, base_dir: str) -> DataFrame:
    tt = Timetable(spark, base_dir)
    return daily_departures(tt.stop_times(), tt.stops(), tt.trips(), tt.calendar())


def daily_trips_by_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    tt = Timetable(spark, base_dir)
    from ferrovia.plans.search import Network
    modes = Network(tt).trip_modes()
    gold = tt.path_trips().select("trip_id", "service_id").join(modes, "trip_id")
    return trips_per_day_and_mode(gold, tt.calendar())


def trip_service_days(spark: SparkSession, base_dir: str) -> DataFrame:
    tt = Timetable(spark, base_dir)
    return service_days_per_trip(tt.path_trips().select("trip_id", "service_id"), tt.calendar())

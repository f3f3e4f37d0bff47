"""Trip patterns: trips that call at the same stops in the same order share one list of stops.

A timetable runs few distinct routes very often, so questions about stops ("which trips go from here to there")
are answered on the patterns, and only the trips of matching patterns are looked at.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from ferrovia.session import materialize


@dataclass
class TripPatterns:
    """``trips``: the trips that have calls, with their ``pattern_id`` and ``times`` (arrival and departure per call).

    ``patterns``: ``stops`` (sequence and stop id per call) per ``pattern_id``.
    """

    trips: DataFrame
    patterns: DataFrame

    def places(self) -> DataFrame:
        """One row per call of a pattern; ``place`` is its position in the trips' ``times``."""
        return self.patterns.select("pattern_id", F.posexplode("stops").alias("place", "_s")).select(
            "pattern_id", "place", "_s.stop_sequence", "_s.stop_id")

    def first_platforms(self, stops: DataFrame) -> DataFrame:
        """The trips that call at one of the stops, with ``first_platform``: the stop id of their first call at a platform.

        All of it is known per pattern, so the trips are joined only once.
        """
        platforms = F.filter("stops", lambda s: s["stop_id"].startswith("StopPoint:"))
        known = self.places().join(stops.select("stop_id"), "stop_id", "left_semi")
        first = self.patterns.select("pattern_id", F.get(platforms, F.lit(0))["stop_id"].alias("first_platform")).join(
            known, "pattern_id", "left_semi")
        return self.trips.select("trip_id", "pattern_id").join(first, "pattern_id").select("trip_id", "first_platform")

    def trips_through(self, stops: DataFrame) -> DataFrame:
        """The trips that call at one of the stops."""
        known = self.places().join(stops.select("stop_id"), "stop_id", "left_semi")
        return self.trips.join(known, "pattern_id", "left_semi")


def build_trip_patterns(trips: DataFrame, calls: DataFrame) -> TripPatterns:
    """Group the calls by trip once and store trips and patterns. Repeated calls stay in the list."""
    call = F.struct("stop_sequence", "stop_id", "arrival_time", "departure_time")
    grouped = calls.groupBy("trip_id").agg(F.array_sort(F.collect_list(call)).alias("_calls"))
    stops = F.transform("_calls", lambda c: F.struct(c["stop_sequence"].alias("stop_sequence"),
                                                     c["stop_id"].alias("stop_id")))
    times = F.transform("_calls", lambda c: F.struct(c["arrival_time"].alias("arrival_time"),
                                                     c["departure_time"].alias("departure_time")))
    stored = materialize(trips.join(grouped, "trip_id").select(
        *trips.columns, stops.alias("stops"), times.alias("times"))
        .withColumn("pattern_id", F.unhex(F.md5(F.to_json("stops")))), "trip-patterns")
    patterns = stored.groupBy("pattern_id").agg(F.any_value("stops").alias("stops"))
    return TripPatterns(stored.drop("stops"), materialize(patterns, "patterns"))

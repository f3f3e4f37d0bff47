"""GTFS timetable: typed and lenient silver tables, trip paths, modes, gold trips.

Typed loads (``clean_*``) keep their input's rows and fail on a value that
cannot be cast; lenient loads (``lenient_*``) trim, coerce junk to defaults and
deduplicate. Trip paths, the transport-mode dimension and gold trips are
built from the typed tables.

Scale notes: the stops table is a dimension (thousands of rows) and is
joined to calls by hash; AQE broadcasts it from its measured size, which also
keeps the hub platform (a tenth of all calls) from landing in one task. The
only shuffle on calls is the grouping by ``trip_id``, whose groups are
bounded by the number of calls in one trip.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, functions as F

from ferrovia.functions import geo, gtfs_ids
from ferrovia.functions.dates import parse_gtfs_date, try_gtfs_date
from ferrovia.functions.lookups import ROUTE_TYPE_LABELS, map_values
from ferrovia.functions.numbers import (strict_double, strict_int, to_int_trunc, to_number,
                                        within_bounds)
from ferrovia.operators.columns import align_columns
from ferrovia.operators.dedup import first_per_key
from ferrovia.plans.patterns import TripPatterns, build_trip_patterns
from ferrovia.tables import read_table

# Declared columns of the five GTFS members, as the raw feed names them.
GTFS_MEMBERS = {
    "calendar_dates": ["service_id", "date", "exception_type"],
    "routes": ["route_id", "agency_id", "route_short_name", "route_long_name", "route_desc",
               "route_type", "route_url", "route_color", "route_text_color"],
    "stops": ["stop_id", "stop_name", "stop_desc", "stop_lat", "stop_lon", "zone_id", "stop_url",
              "location_type", "parent_station"],
    "stop_times": ["trip_id", "arrival_time", "departure_time", "stop_id", "stop_sequence",
                   "stop_headsign", "pickup_type", "drop_off_type", "shape_dist_traveled"],
    "trips": ["route_id", "service_id", "trip_id", "trip_headsign", "direction_id", "block_id",
              "shape_id"],
}
BRONZE_TABLES = {m: f"gtfs_{m}" for m in GTFS_MEMBERS}


# ------------------------------------------------------------ typed silver
def clean_stops(bronze: DataFrame) -> DataFrame:
    """Rows with an id and both coordinates; casts are strict; adds the point."""
    kept = bronze.filter(F.col("stop_id").isNotNull() & F.col("stop_lat").isNotNull()
                         & F.col("stop_lon").isNotNull())
    typed = kept.select(
        "stop_id", "stop_name",
        strict_double("stop_lat", "stop_lat").alias("stop_lat"),
        strict_double("stop_lon", "stop_lon").alias("stop_lon"),
        strict_int("location_type", "location_type").alias("location_type"),
        "parent_station")
    return typed.withColumn("geom", geo.point("stop_lon", "stop_lat"))


def clean_routes(bronze: DataFrame) -> DataFrame:
    return (bronze.filter(F.col("route_id").isNotNull())
                  .select("route_id", "agency_id", "route_short_name", "route_long_name",
                          "route_desc", strict_int("route_type", "route_type").alias("route_type")))


def clean_stop_times(bronze: DataFrame) -> DataFrame:
    """Calls with trip, stop and sequence; every repeat kept; times stay text."""
    kept = bronze.filter(F.col("trip_id").isNotNull() & F.col("stop_id").isNotNull()
                         & F.col("stop_sequence").isNotNull())
    return kept.select(
        "trip_id", "stop_id",
        strict_int("stop_sequence", "stop_sequence").alias("stop_sequence"),
        "arrival_time", "departure_time",
        strict_int("pickup_type", "pickup_type").alias("pickup_type"),
        strict_int("drop_off_type", "drop_off_type").alias("drop_off_type"))


def clean_calendar_dates(bronze: DataFrame) -> DataFrame:
    kept = bronze.filter(F.col("service_id").isNotNull() & F.col("date").isNotNull()
                         & F.col("exception_type").isNotNull())
    return kept.select("service_id", parse_gtfs_date(F.col("date")).alias("date"),
                       strict_int("exception_type", "exception_type").alias("exception_type"))


def clean_trips(bronze: DataFrame) -> DataFrame:
    """One row per trip id (copies of a trip collapse); direction cast strictly."""
    kept = bronze.filter(F.col("trip_id").isNotNull())
    typed = kept.select("trip_id", "route_id", "service_id", "trip_headsign",
                        strict_int("direction_id", "direction_id").alias("direction_id"))
    return typed.dropDuplicates(["trip_id"])


# --------------------------------------------------------- lenient silver
def lenient_stops(bronze: DataFrame) -> DataFrame:
    """Trimmed, numeric coordinates in France, type default 0, UIC from the parent."""
    base = bronze.select(
        F.trim("stop_id").alias("stop_id"), F.trim("stop_name").alias("stop_name"),
        to_number("stop_lat").alias("stop_lat"), to_number("stop_lon").alias("stop_lon"),
        to_int_trunc("location_type", default=0).cast("int").alias("location_type"),
        "parent_station",
        gtfs_ids.first_uic("parent_station").alias("uic_from_parent"))
    base = base.filter(F.col("stop_id").isNotNull()
                       & within_bounds(F.col("stop_lat"), F.col("stop_lon")))
    return first_per_key(base, ["stop_id"],
                         [F.col(c).asc_nulls_last() for c in
                          ("stop_name", "stop_lat", "stop_lon", "location_type", "parent_station")])


def lenient_routes(bronze: DataFrame) -> DataFrame:
    base = bronze.filter(F.col("route_id").isNotNull()).select(
        "route_id", "agency_id", "route_short_name", "route_long_name",
        to_int_trunc("route_type", default=2).cast("int").alias("route_type"),
        "route_color", "route_text_color")
    base = base.withColumn("route_type_label",
                           map_values(F.col("route_type"), ROUTE_TYPE_LABELS, default="Autre"))
    base = first_per_key(base, ["route_id"],
                         [F.col(c).asc_nulls_last() for c in
                          ("agency_id", "route_short_name", "route_long_name", "route_type",
                           "route_color", "route_text_color")])
    return base.select("route_id", "agency_id", "route_short_name", "route_long_name",
                       "route_type", "route_type_label", "route_color", "route_text_color")


def lenient_trips(bronze: DataFrame) -> DataFrame:
    base = bronze.filter(F.col("trip_id").isNotNull()).select(
        "trip_id", "route_id", "service_id",
        to_int_trunc("direction_id", default=0).cast("int").alias("direction_id"), "block_id")
    return first_per_key(base, ["trip_id"],
                         [F.col(c).asc_nulls_last() for c in
                          ("route_id", "service_id", "direction_id", "block_id")])


def lenient_calendar(bronze: DataFrame) -> DataFrame:
    base = bronze.filter(F.col("service_id").isNotNull() & F.col("date").isNotNull()).select(
        F.trim("service_id").alias("service_id"),
        try_gtfs_date(F.col("date")).alias("date"),
        F.coalesce(to_int_trunc("exception_type"), F.lit(1)).cast("int").alias("exception_type"))
    return base.distinct()


def lenient_stop_times(bronze: DataFrame) -> DataFrame:
    base = bronze.filter(F.col("trip_id").isNotNull() & F.col("stop_id").isNotNull())
    return base.select(
        F.trim("trip_id").alias("trip_id"),
        F.trim("arrival_time").alias("arrival_time"),
        F.trim("departure_time").alias("departure_time"),
        F.trim("stop_id").alias("stop_id"),
        to_int_trunc("stop_sequence", default=0).cast("int").alias("stop_sequence"),
        to_int_trunc("pickup_type", default=0).cast("int").alias("pickup_type"),
        to_int_trunc("drop_off_type", default=0).cast("int").alias("drop_off_type"))


# ------------------------------------------------------------ trip paths
def counting_calls(calls: DataFrame, stops: DataFrame) -> DataFrame:
    """Calls whose stop is a known stop, with the stop's coordinates."""
    return calls.join(stops.select("stop_id", "stop_lat", "stop_lon"), "stop_id")


def build_trip_paths(trips: DataFrame, calls: DataFrame, stops: DataFrame,
                     with_length: bool = False) -> DataFrame:
    """One row per trip with at least one counting call; its stops in sequence order.

    With ``with_length`` also ``full_trip_m``, the geodesic length of the path.
    """
    counted = counting_calls(calls, stops).join(trips.select("trip_id"), "trip_id", "left_semi")
    paths = geo.path_aggregate(counted, ["trip_id"], "stop_sequence", "stop_lat", "stop_lon",
                               "full_trip_m" if with_length else None)
    return (trips.select("trip_id", "route_id", "service_id", "trip_headsign", "direction_id")
                 .join(paths, "trip_id"))


def calls_missing_stops(calls: DataFrame, stops: DataFrame) -> DataFrame:
    missing = calls.join(stops.select("stop_id").distinct(), "stop_id", "left_anti")
    return missing.groupBy("stop_id").agg(F.count(F.lit(1)).alias("nb_calls"),
                                          F.countDistinct("trip_id").alias("nb_trips"))


# --------------------------------------------------------- transport modes
def trip_brands(calls: DataFrame) -> DataFrame:
    """Per trip, the brand of its first platform call (lowest sequence)."""
    platform_calls = calls.filter(F.col("stop_id").startswith("StopPoint:"))
    first = platform_calls.groupBy("trip_id").agg(
        F.min_by("stop_id", "stop_sequence").alias("_first_platform"))
    return first.select("trip_id", gtfs_ids.platform_brand("_first_platform").alias("brand"))


def build_transport_modes(paths: DataFrame, calls: DataFrame) -> DataFrame:
    parsed = (paths.select("trip_id")
                   .withColumn("prefix", gtfs_ids.trip_prefix("trip_id"))
                   .withColumn("code", gtfs_ids.trip_code("trip_id"))
                   .filter(F.col("prefix").isNotNull()))
    return modes_of_brands(parsed.join(trip_brands(calls), "trip_id", "left"))


def modes_of_brands(branded: DataFrame) -> DataFrame:
    """The mode of each ``prefix`` and ``code``, from trips with their ``brand``."""
    dim = branded.groupBy("prefix", "code").agg(
        F.max("brand").alias("full_name"), F.count(F.lit(1)).alias("nb_trips"))
    return dim.select(
        "prefix", "code", "full_name", "nb_trips",
        gtfs_ids.emission_mode("prefix", "code").alias("train_mode"),
        F.coalesce(F.col("full_name"), F.concat("prefix", F.lit(":"), "code")).alias("mode_label"),
        gtfs_ids.is_approximate_mode("prefix", "code").alias("is_approx"))


def build_gold_trips(paths: DataFrame, modes: DataFrame) -> DataFrame:
    """Trips with mode, label and length; ``paths`` carries ``full_trip_m``."""
    parsed = (paths.withColumn("prefix", gtfs_ids.trip_prefix("trip_id"))
                   .withColumn("code", gtfs_ids.trip_code("trip_id")))
    joined = parsed.join(modes.select("prefix", "code", F.col("train_mode").alias("_dim_mode"),
                                      F.col("full_name").alias("_dim_name")),
                         ["prefix", "code"], "left")
    fallback_mode = F.when(F.col("prefix") == "R", F.lit("autocar")).otherwise(F.lit("ter"))
    return joined.select(
        "trip_id", "route_id", "service_id", "trip_headsign", "direction_id", "prefix", "code",
        F.coalesce(F.col("_dim_mode"), fallback_mode).alias("train_mode"),
        F.coalesce(F.col("_dim_name"), F.concat("prefix", F.lit(":"), "code"),
                   F.lit("inconnu")).alias("mode_label"),
        (F.col("full_trip_m") / F.lit(1000.0)).alias("full_trip_km"),
        "geom")


def count_trips_by_mode(gold: DataFrame) -> DataFrame:
    return (gold.groupBy("train_mode").agg(F.count(F.lit(1)).alias("n"))
                .orderBy(F.col("n").desc(), F.col("train_mode").asc()))


# -------------------------------------------------------------- table set
class Timetable:
    """The bronze timetable of one snapshot and the silver tables built from it."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def bronze(self, member: str) -> DataFrame:
        return align_columns(read_table(self.spark, self.base_dir, BRONZE_TABLES[member]),
                             GTFS_MEMBERS[member])

    def stops(self) -> DataFrame:
        return clean_stops(self.bronze("stops"))

    def routes(self) -> DataFrame:
        return clean_routes(self.bronze("routes"))

    def stop_times(self) -> DataFrame:
        return clean_stop_times(self.bronze("stop_times"))

    def calendar(self) -> DataFrame:
        return clean_calendar_dates(self.bronze("calendar_dates"))

    def trips(self) -> DataFrame:
        return clean_trips(self.bronze("trips"))

    def paths(self) -> DataFrame:
        return build_trip_paths(self.trips(), self.stop_times(), self.stops())

    def path_trips(self) -> DataFrame:
        """The trips of ``paths()`` (those with a call at a known stop), without building paths."""
        with_calls = self.stop_times().select("trip_id", "stop_id").join(
            self.stops().select("stop_id"), "stop_id", "left_semi").select("trip_id")
        return self.trips().join(with_calls, "trip_id", "left_semi")

    @cached_property
    def patterns(self) -> TripPatterns:
        """Trips and their stops, from one reading of the calls."""
        return build_trip_patterns(self.trips(), self.stop_times())

    def modes(self) -> DataFrame:
        trips = self.patterns.first_platforms(self.stops())
        return modes_of_brands(trips.select(
            gtfs_ids.trip_prefix("trip_id").alias("prefix"), gtfs_ids.trip_code("trip_id").alias("code"),
            gtfs_ids.platform_brand("first_platform").alias("brand")).filter("prefix is not null"))

    def gold(self) -> DataFrame:
        """Paths and lengths are worked out once per pattern, not per trip."""
        calls = counting_calls(self.patterns.places(), self.stops())
        paths = geo.path_aggregate(calls, ["pattern_id"], "stop_sequence", "stop_lat", "stop_lon", "full_trip_m")
        return build_gold_trips(self.patterns.trips.join(paths, "pattern_id"), self.modes())


def agencies(wide: DataFrame) -> DataFrame:
    """One row per agency of a denormalised feed, with the value most of its rows give for each column.

    Spelling drifts from row to row; missing values do not count, and of equally frequent ones the smallest wins.
    """
    rows = wide.select(F.trim("agency_id").alias("agency_id"), F.trim("agency_name").alias("agency_name"),
                       F.trim("agency_url").alias("agency_url"), F.trim("agency_timezone").alias("agency_timezone"),
                       F.lower(F.trim("agency_lang")).alias("agency_lang"))
    rows = rows.filter(F.col("agency_id") != "")
    return rows.groupBy("agency_id").agg(*[F.mode(F.nullif(F.col(c), F.lit("")), True).alias(c) for c in rows.columns[1:]])


# --------------------------------------------------------------- the jobs
def wide_agencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Agencies of the one-table feed."""
    return agencies(read_table(spark, base_dir, "gtfs_full"))


def silver_stops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed stops with a point geometry."""
    return Timetable(spark, base_dir).stops()


def silver_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    return Timetable(spark, base_dir).routes()


def silver_stop_times(spark: SparkSession, base_dir: str) -> DataFrame:
    return Timetable(spark, base_dir).stop_times()


def silver_calendar_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return Timetable(spark, base_dir).calendar()


def lenient_stops_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return lenient_stops(Timetable(spark, base_dir).bronze("stops"))


def lenient_routes_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return lenient_routes(Timetable(spark, base_dir).bronze("routes"))


def lenient_trips_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return lenient_trips(Timetable(spark, base_dir).bronze("trips"))


def lenient_calendar_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return lenient_calendar(Timetable(spark, base_dir).bronze("calendar_dates"))


def lenient_stop_times_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return lenient_stop_times(Timetable(spark, base_dir).bronze("stop_times"))


def trip_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """One path per trip through its known stops in call order."""
    return Timetable(spark, base_dir).paths()


def missing_call_stops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stop ids used by calls but absent from the stops table, with call counts."""
    tt = Timetable(spark, base_dir)
    return calls_missing_stops(tt.stop_times(), tt.stops())


def transport_modes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mode dimension per parsed trip prefix and code."""
    return Timetable(spark, base_dir).modes()


def gold_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every trip with a path, classified by mode and label, with its length in km."""
    return Timetable(spark, base_dir).gold()


def trips_by_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    return count_trips_by_mode(Timetable(spark, base_dir).gold().select("trip_id", "train_mode"))


def timetable_load_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows read and kept by each typed timetable load."""
    tt = Timetable(spark, base_dir)
    loads = [("stops", tt.bronze("stops"), tt.stops()),
             ("routes", tt.bronze("routes"), tt.routes()),
             ("stop_times", tt.bronze("stop_times"), tt.stop_times()),
             ("calendar_dates", tt.bronze("calendar_dates"), tt.calendar())]
    tagged = None
    for name, raw, kept in loads:
        part = (raw.select(F.lit(name).alias("load_name"), F.lit(1).alias("_r"), F.lit(0).alias("_k"))
                   .unionByName(kept.select(F.lit(name).alias("load_name"), F.lit(0).alias("_r"),
                                            F.lit(1).alias("_k"))))
        part = part.unionByName(spark.range(1).select(  # an empty load has its row too
            F.lit(name).alias("load_name"), F.lit(0).alias("_r"), F.lit(0).alias("_k")))
        tagged = part if tagged is None else tagged.unionByName(part)
    counts = tagged.groupBy("load_name").agg(F.sum("_r").cast("long").alias("rows_read"),
                                             F.sum("_k").cast("long").alias("rows_kept"))
    return counts.withColumn("rows_rejected", F.col("rows_read") - F.col("rows_kept"))

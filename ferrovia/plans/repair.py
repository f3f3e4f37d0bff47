"""Make a delivered timetable fit to publish: faulty rows are set apart, and every reference of the rest holds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ferrovia.operators.dedup import first_per_key
from ferrovia.plans.audit import audit_timetable
from ferrovia.plans.refresh import RefreshReport
from ferrovia.plans.timetable import Timetable
from ferrovia.session import materialize, new_run_dir
from ferrovia.sources.snapshot import mark_complete, new_run, write_snapshot

TRIP_RULES = ("trip_without_calls", "trip_without_route", "service_without_days", "conflicting_calls", "time_backwards")
# Rows equal in these columns are one row delivered several times.
KEYS = {"trips": ["trip_id"], "stop_times": ["trip_id", "stop_sequence"],
        "calendar_dates": ["service_id", "date", "exception_type"]}


def mark_faults(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The five raw tables with a column ``fault``: why a row cannot be published, else NULL.

    Stops need a position; calls need an integer sequence, a stop that is left and a trip; trips must keep the
    rules of the audit over what is left by then, and their calls go with them. Names of parent stations that are
    not left become NULL.
    """
    stops = tables["stops"].withColumn(
        "fault", F.when(F.expr("stop_lat is null or stop_lon is null"), "stop_without_position"))
    left = stops.filter("fault is null").select("stop_id").distinct()
    parents = left.select(F.col("stop_id").alias("parent_station"), F.lit(True).alias("_parent"))
    stops = stops.join(parents, "parent_station", "left").withColumn(
        "parent_station", F.when(F.col("fault").isNotNull() | F.col("_parent"), F.col("parent_station"))).drop("_parent")

    trips, calls = tables["trips"], tables["stop_times"]
    checked = materialize(
        calls.join(left.withColumn("_stop", F.lit(True)), "stop_id", "left")
        .join(trips.select("trip_id", F.lit(True).alias("_trip")).distinct(), "trip_id", "left")
        .withColumn("fault", F.when(F.trim("stop_sequence").try_cast("int").isNull(), "no_sequence")
                    .when(F.col("_stop").isNull(), "unknown_stop").when(F.col("_trip").isNull(), "unknown_trip"))
        .select(*calls.columns, "fault"), "checked-calls")
    found = materialize(audit_timetable(stops.filter("fault is null"), tables["routes"], trips, checked.filter("fault is null"),
                                        tables["calendar_dates"], TRIP_RULES), "trip-faults")

    def reasons(where: Column, key: str) -> DataFrame:
        return found.filter(where).groupBy(F.col("id").alias(key)).agg(F.array_sort(F.collect_set("rule")).alias(f"_{key}"))

    # An id that is NULL matches nothing: such a trip has no calls, such a service no days.
    of_service = F.col("rule") == "service_without_days"
    trips = (trips.join(reasons(~of_service, "trip_id"), "trip_id", "left").join(reasons(of_service, "service_id"), "service_id", "left")
             .withColumn("fault", F.nullif(F.concat_ws(
                 ",", "_trip_id", "_service_id", F.when(F.col("trip_id").isNull(), "trip_without_calls"),
                 F.when(F.col("service_id").isNull(), "service_without_days")), F.lit("")))
             .select(*trips.columns, "fault"))
    trips = materialize(trips, "checked-trips")
    gone = trips.filter("fault is not null").select("trip_id", F.lit("trip_removed").alias("_gone")).distinct()
    checked = checked.join(gone, "trip_id", "left").withColumn("fault", F.coalesce("fault", "_gone")).drop("_gone")
    whole = {name: tables[name].withColumn("fault", F.lit(None).cast("string")) for name in ("routes", "calendar_dates")}
    return {"stops": stops, "trips": trips, "stop_times": checked, **whole}


def repaired(name: str, marked: DataFrame) -> DataFrame:
    """The rows of a table to publish, each once."""
    kept = marked.filter("fault is null").drop("fault")
    if name == "stop_times":
        kept = kept.withColumn("stop_sequence", F.trim("stop_sequence").cast("int"))
    return first_per_key(kept, KEYS[name], [F.struct(*kept.columns)]) if name in KEYS else kept


def timetable_repair(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                     report: RefreshReport | None = None) -> DataFrame:
    """Write the repaired tables and, in ``quarantine``, every faulty row as JSON with its reason; return the calls.

    The run becomes current as a whole. Rows read, kept and set apart are reported per table; rows that are
    neither kept nor set apart repeat another one.
    """
    out = new_run(out_dir or new_run_dir(spark, "timetable-repair"))
    rep = report or RefreshReport()
    tt = Timetable(spark, base_dir)
    tables = {name: tt.bronze(name) for name in ("stops", "routes", "trips", "stop_times", "calendar_dates")}
    marked = mark_faults(tables)
    stored = {name: write_snapshot(repaired(name, df), f"{out}/{name}", stamp=None) for name, df in marked.items()}
    faulty = [df.filter("fault is not null").select(
        F.lit(name).alias("table"), F.col("fault").alias("reason"), F.to_json(F.struct(*tables[name].columns)).alias("row"))
        for name, df in marked.items() if name in ("stops", "trips", "stop_times")]
    apart = write_snapshot(reduce(DataFrame.union, faulty), f"{out}/quarantine", stamp=None)
    set_apart = {r["table"]: r["count"] for r in apart.groupBy("table").count().collect()}
    for name in tables:
        rep.note(f"{name} read", tables[name].count())
        rep.note(f"{name} kept", stored[name].count())
        rep.note(f"{name} set apart", set_apart.get(name, 0))
    mark_complete(spark, out)
    return stored["stop_times"].select("trip_id", "stop_sequence", "stop_id", "arrival_time", "departure_time")

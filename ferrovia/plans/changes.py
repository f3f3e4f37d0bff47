"""What a new timetable delivery changes for travellers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from ferrovia.plans.service_days import running_days


@dataclass
class Delivery:
    """Typed trips, calls and calendar of one delivered timetable."""

    trips: DataFrame
    calls: DataFrame
    calendar: DataFrame

    def by_trip(self, prefix: str) -> DataFrame:
        """One row per trip: its services, its stops in order, and the same with times."""
        call = F.struct("stop_sequence", "stop_id", "arrival_time", "departure_time")
        calls = self.calls.groupBy("trip_id").agg(F.array_sort(F.collect_set(call)).alias("timed"))
        stops = F.array_distinct(F.transform("timed", lambda c: F.struct(c["stop_sequence"], c["stop_id"])))
        trips = self.trips.filter("trip_id is not null").groupBy("trip_id").agg(F.array_sort(F.collect_set("service_id")).alias("services"))
        return trips.join(calls, "trip_id", "left").select(
            "trip_id", F.col("services").alias(f"{prefix}_services"), stops.alias(f"{prefix}_stops"), F.col("timed").alias(f"{prefix}_timed"))


def compare_deliveries(old: Delivery, new: Delivery) -> DataFrame:
    """Trips that were added, removed, rerouted, retimed or run on other days, one row each.

    Days count within the dates that both calendars span. They are compared once per pair of services, not
    per trip. Repeated rows change nothing; trips without an id are left out.
    """
    both = old.by_trip("old").join(new.by_trip("new"), "trip_id", "full")
    change = F.when(F.col("old_services").isNull(), "added").when(F.col("new_services").isNull(), "removed").otherwise("changed")
    same_stops = F.col("old_stops").eqNullSafe(F.col("new_stops"))
    trips = both.select("trip_id", change.alias("change"), (~same_stops).alias("rerouted"),
                        (same_stops & ~F.col("old_timed").eqNullSafe(F.col("new_timed"))).alias("retimed"),
                        *[F.coalesce(c, F.array().cast("array<string>")).alias(c) for c in ("old_services", "new_services")])
    spans = [d.calendar.agg(F.min("date").alias("first"), F.max("date").alias("last")) for d in (old, new)]
    span = spans[0].union(spans[1]).agg(F.max("first").alias("first"), F.min("last").alias("last"))
    pair = ["old_services", "new_services"]
    pairs = trips.select(*pair).distinct()
    for side, delivery in (("old", old), ("new", new)):
        days = running_days(delivery.calendar).join(F.broadcast(span), F.col("date").between(F.col("first"), F.col("last")))
        sets = (pairs.select(f"{side}_services").distinct().withColumn("service_id", F.explode(f"{side}_services"))
                .join(days, "service_id").groupBy(f"{side}_services").agg(F.collect_set("date").alias(f"{side}_days")))
        pairs = pairs.join(sets, f"{side}_services", "left").withColumn(
            f"{side}_days", F.coalesce(f"{side}_days", F.array().cast("array<date>")))
    pairs = pairs.select(*pair, F.size(F.array_except("new_days", "old_days")).cast("long").alias("days_added"),
                         F.size(F.array_except("old_days", "new_days")).cast("long").alias("days_removed"))
    changed = F.col("change") == "changed"
    return (trips.join(pairs, pair).withColumns({c: changed & F.col(c) for c in ("rerouted", "retimed")})
            .filter(~changed | F.expr("rerouted or retimed or days_added + days_removed > 0"))
            .select("trip_id", "change", "rerouted", "retimed", "days_added", "days_removed"))

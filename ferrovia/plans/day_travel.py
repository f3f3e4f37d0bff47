"""Travel by day: how soon each station can be reached, day trips there and back, and sights in reach of a train.

A ride boards a running trip at one call and leaves it at a later one. Times are seconds after the
day's midnight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ferrovia.functions.dates import service_seconds
from ferrovia.plans.proximity import ProximityTables, build_proximity
from ferrovia.plans.service_days import running_days, station_calls
from ferrovia.plans.timetable import Timetable
from ferrovia.session import materialize


def calls_on(tt: Timetable, day: str) -> DataFrame:
    """Distinct calls at stations of the trips that run on ``day`` (``YYYY-MM-DD``)."""
    services = running_days(tt.calendar()).filter(F.col("date") == F.to_date(F.lit(day))).select("service_id")
    running = tt.trips().join(services, "service_id", "left_semi").select("trip_id")
    return timed_calls(tt.stop_times().join(running, "trip_id", "left_semi"), tt.stops())


def timed_calls(calls: DataFrame, stops: DataFrame) -> DataFrame:
    """Distinct calls at stations with their times in seconds; unusable times are NULL."""
    return call_seconds(calls, stops).distinct()


def call_seconds(calls: DataFrame, stops: DataFrame) -> DataFrame:
    """The rows of ``timed_calls`` with their repeats, for sums that these do not change: it saves a shuffle of all calls."""
    return station_calls(calls, stops).filter("uic is not null").select(
        "trip_id", "stop_sequence", "uic", service_seconds("departure_time").alias("departure_s"),
        service_seconds("arrival_time").alias("arrival_s"))


def reach_stations(calls: DataFrame, origin: str, start_s: int, change_s: int) -> DataFrame:
    """Earliest arrival at each station from ``origin``, and the fewest rides that achieve it.

    Round k extends the best journeys of fewer rides by one ride; it ends when no arrival improves.
    Within a trip only the earliest call that can be boarded matters.
    """
    spark = calls.sparkSession
    before = Window.partitionBy("trip_id").orderBy("stop_sequence").rangeBetween(Window.unboundedPreceding, -1)
    reached = spark.createDataFrame([(origin, start_s - change_s, 0)], "uic string, arrival_s bigint, nb_trips int")
    rides, improved = 0, True
    while improved:
        rides += 1
        ready = reached.select("uic", (F.col("arrival_s") + change_s).alias("ready_s"))
        boarded = calls.join(ready, "uic", "left").withColumn(
            "boarded_s", F.min(F.when(F.col("departure_s") >= F.col("ready_s"), F.col("departure_s"))).over(before))
        arrivals = (boarded.filter("arrival_s >= boarded_s").groupBy("uic").agg(F.min("arrival_s").alias("arrival_s"))
                           .withColumn("nb_trips", F.lit(rides)))
        best = reached.unionByName(arrivals).groupBy("uic").agg(F.min(F.struct("arrival_s", "nb_trips")).alias("best"))
        reached = materialize(best.select("uic", "best.*"), "reached")
        improved = not reached.filter(F.col("nb_trips") == rides).isEmpty()
    return reached.filter(F.col("uic") != origin)


def returns_by_pair(calls: DataFrame) -> DataFrame:
    """Ordered station pairs with direct rides both ways that leave time at the destination.

    Calls meet within their trip only, so their pairs are bounded by the square of a trip's length.
    """
    board = calls.select("trip_id", F.col("stop_sequence").alias("boarded"), F.col("uic").alias("from_uic"), "departure_s")
    leave = calls.select("trip_id", "stop_sequence", F.col("uic").alias("to_uic"), "arrival_s")
    rides = board.join(leave, "trip_id").filter(
        "boarded < stop_sequence and from_uic <> to_uic and arrival_s >= departure_s")
    pairs = materialize(rides.groupBy("from_uic", "to_uic").agg(F.min("arrival_s").alias("arrival_s"),
                                                                F.max("departure_s").alias("last_s")), "rides")
    back = pairs.select(F.col("from_uic").alias("to_uic"), F.col("to_uic").alias("from_uic"), F.col("last_s").alias("return_s"))
    return pairs.drop("last_s").join(back, ["from_uic", "to_uic"]).filter("return_s > arrival_s").withColumn(
        "stay_minutes", F.floor((F.col("return_s") - F.col("arrival_s")) / 60))


def station_visits(calls: DataFrame) -> DataFrame:
    """One row per trip and station: first arrival, last departure, and all stations at which the trip ``arrives``.

    A trip does not arrive at its first call nor depart from its last one.
    """
    trip = Window.partitionBy("trip_id")
    ends = calls.withColumns({"_first": F.min("stop_sequence").over(trip), "_last": F.max("stop_sequence").over(trip)})
    visits = ends.groupBy("trip_id", "uic").agg(
        F.min(F.when(F.expr("stop_sequence > _first"), F.col("arrival_s"))).alias("arrival_s"),
        F.max(F.when(F.expr("stop_sequence < _last"), F.col("departure_s"))).alias("departure_s"))
    return visits.withColumn("arrives", F.collect_set(F.when(F.col("arrival_s").isNotNull(), F.col("uic"))).over(trip))


def access_by_day(sights: DataFrame, calls: DataFrame, trips: DataFrame, days: DataFrame) -> DataFrame:
    """Sights (``poi_id, uic``: the stations near each) that can be visited by train, per running day.

    Calls are summed per station and day before they meet the sights, so the work follows the calls plus the result.
    A trip that arrives at several stations of a sight counts at the one with the smallest code: what it adds at
    the others is taken off again, per station, day and ``others`` (the smaller codes close by at which it arrives).
    """
    near = materialize(sights.groupBy("poi_id").agg(F.array_sort(F.collect_set("uic")).alias("stations")), "sight-stations")
    # Sights near the same stations share their trains.
    places = materialize(near.select("stations").distinct().withColumn("place", F.monotonically_increasing_id()), "places")
    stations = places.withColumn("uic", F.explode("stations"))
    close = stations.select("uic", F.explode("stations").alias("_o")).groupBy("uic").agg(
        F.collect_set(F.when(F.expr("_o < uic"), F.col("_o"))).alias("close"))

    # Days are numbered, and 32 of them fit in one number: the first one's number / 32, then a bit for each.
    dates = materialize(days.select("date").distinct().withColumn("_day", F.row_number().over(Window.orderBy("date"))), "dates")
    runs = (days.join(F.broadcast(dates), "date").groupBy("service_id", F.expr("_day div 32").alias("_block"))
            .agg(F.bit_or(F.expr("shiftleft(1L, _day % 32)")).alias("_bits"))
            .groupBy("service_id").agg(F.collect_list(F.expr("shiftleft(_block, 32) | _bits")).alias("runs")))
    # Sizes are guessed from compressed files, which hides how many rows these tables have: no broadcast.
    running = trips.select("trip_id", "service_id").distinct().hint("merge").join(runs, "service_id").select("trip_id", "runs")
    visits = station_visits(calls).hint("merge").join(running, "trip_id").join(close, "uic").select(
        "uic", "arrival_s", "departure_s", "runs", F.array_sort(F.array_intersect("close", "arrives")).alias("others"))
    # Together per station, or in several parts for a busy one: few rows are left of each part.
    by_day = (visits.hint("rebalance", "uic").withColumn("_run", F.explode("runs"))
              .withColumn("_bit", F.explode(F.array(*map(F.lit, range(32))))).filter("shiftright(_run, _bit) & 1 = 1")
              .groupBy("uic", "others", F.expr("shiftright(_run, 32) * 32 + _bit").alias("_day"))
              .agg(F.count("arrival_s").alias("n"), F.min("arrival_s").alias("arrival_s"), F.max("departure_s").alias("departure_s")))
    by_day = materialize(by_day, "station-days")
    total = by_day.groupBy("uic", "_day").agg(
        F.sum("n").alias("n"), F.min("arrival_s").alias("arrival_s"), F.max("departure_s").alias("departure_s"))
    again = by_day.filter("size(others) > 0 and n > 0").select("uic", "_day", (-F.col("n")).alias("n"), "others")
    found = (total.unionByName(again, allowMissingColumns=True).hint("merge").join(stations, "uic")
             .filter("others is null or arrays_overlap(others, stations)")
             .select("place", "_day", "n", "arrival_s", "departure_s").repartition("place").groupBy("place", "_day")
             .agg(F.sum("n").alias("nb_trips"), F.min("arrival_s").alias("first_arrival_s"),
                  F.max("departure_s").alias("last_departure_s")).filter("last_departure_s > first_arrival_s"))
    return (near.hint("merge").join(places, "stations").select("poi_id", "place").hint("merge").join(found, "place").join(F.broadcast(dates), "_day")
            .select("poi_id", "date", "nb_trips", "first_arrival_s", "last_departure_s"))


# -------------------------------------------------------------------- jobs
def sight_access(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sights within 5 km of a station: trains arriving, first arrival and last departure of every day."""
    tt, tables = Timetable(spark, base_dir), ProximityTables(spark, base_dir)
    # The radius is tested on the distance rounded to metres, so the search goes a metre further.
    pairs = build_proximity(tables.stations.dimension(), tables.pois.silver(), radii=(5,), max_radius_km=5.001)
    return access_by_day(pairs.filter("dans_5km = 1 and poi_id is not null and uic is not null").select("poi_id", "uic"),
                         call_seconds(tt.stop_times(), tt.stops()), tt.trips(), running_days(tt.calendar()))


def earliest_arrivals(spark: SparkSession, base_dir: str, origin: str = "87000001", day: str = "2026-06-13",
                      start_s: int = 8 * 3600, change_s: int = 600) -> DataFrame:
    """All stations that trains reach from ``origin`` on ``day``, changing as often as needed."""
    calls = materialize(calls_on(Timetable(spark, base_dir), day), "day-calls")
    return reach_stations(calls, origin, start_s, change_s)


def day_trips(spark: SparkSession, base_dir: str, day: str = "2026-06-13") -> DataFrame:
    """Longest stay between direct rides there and back, with the sights within 5 km of the destination."""
    trips = returns_by_pair(calls_on(Timetable(spark, base_dir), day))
    tables = ProximityTables(spark, base_dir)
    dim = materialize(tables.stations.dimension(), "stations")
    sights = dim.join(tables.counts(dim, (5,)), "gare_key").select(F.col("uic").alias("to_uic"), "nb_poi", "nb_familles")
    return trips.join(sights, "to_uic", "left").select(
        "from_uic", "to_uic", "arrival_s", "return_s", "stay_minutes",
        F.coalesce("nb_poi", F.lit(0)).cast("long").alias("nb_poi"),
        F.coalesce("nb_familles", F.lit(0)).cast("long").alias("nb_familles"))

"""Journey search, name lookups and nearby sights.

Every operator answers a whole table of requests at once (``request_id``
plus the typed parameters), so many searches share one plan; limits such as
"earliest 50" or "nearest 100" apply per request through a ranked window,
which Spark cuts per task before the shuffle (WindowGroupLimit).

Typed text is matched with the n-gram join of ``operators.matching``; the
stop and POI tables are dimensions and the matches they yield are small, so
the joins against the calls table are hash joins that AQE may broadcast from
measured sizes.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ferrovia.functions import geo, gtfs_ids
from ferrovia.operators.matching import match_text
from ferrovia.operators.spatial import nearest_target, points_within, radius_to_nearest
from ferrovia.plans.carbon import checked_emission_factors, compare_journey_emissions, passenger_factor_rows, \
    with_comparison
from ferrovia.plans.patterns import TripPatterns
from ferrovia.plans.poi import PoiTables
from ferrovia.plans.timetable import Timetable, counting_calls
from ferrovia.session import materialize

DEFAULT_TIME = "00:00"
DEFAULT_RADIUS_M = 1000
MIN_SUGGEST_CHARS = 2
SUGGEST_LIMIT = 10
NEARBY_LIMIT = 100
TRIP_LIMIT = 50

JOURNEY_KEY = ["request_id", "trip_id", "dep_seq", "arr_seq"]
JOURNEY_COLUMNS = [*JOURNEY_KEY, "train_number", "train_mode", "mode_label", "line", "line_name", "departure_date",
                   "departure_time", "arrival_time", "gc_distance_m"]


def _top_per_group(df: DataFrame, group: list[str], order, limit: int) -> DataFrame:
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= limit).drop("_rn")


def stations_of(stops: DataFrame) -> DataFrame:
    """Stations (``location_type`` 1) of a typed stops table."""
    return stops.filter(F.col("location_type") == 1).select(
        "stop_id", "stop_name", F.col("stop_lon").alias("lon"), F.col("stop_lat").alias("lat"))


# ------------------------------------------------------------ name lookups
def locate_stations(requests: DataFrame, stations: DataFrame, text_col: str = "name") -> DataFrame:
    """Per request, the matching station with the smallest name, then id."""
    hits = match_text(requests.select("request_id", F.col(text_col).alias("_text")), "_text",
                      stations, "stop_name", smallest=True)
    best = hits.groupBy("request_id").agg(F.min(F.struct("stop_name", "stop_id", "lon", "lat")).alias("_b"))
    return best.select("request_id", "_b.stop_id", "_b.stop_name", "_b.lon", "_b.lat")


def suggest_names(requests: DataFrame, names: DataFrame, name_col: str,
                  limit: int = SUGGEST_LIMIT, min_chars: int = MIN_SUGGEST_CHARS) -> DataFrame:
    """Per request with a text of at least ``min_chars``, the first matching names by code point."""
    req = requests.filter(F.length("q") >= min_chars).select("request_id", F.col("q").alias("_q"))
    distinct_names = names.select(name_col).filter(F.col(name_col).isNotNull()).distinct()
    hits = match_text(req, "_q", distinct_names, name_col).select("request_id", name_col).distinct()
    return _top_per_group(hits, ["request_id"], [F.col(name_col).asc()], limit)


def pois_around(centres: DataFrame, pois: DataFrame, limit: int = NEARBY_LIMIT) -> DataFrame:
    """POIs within each centre's radius, nearest first (whole metres, then id), at most ``limit``."""
    pts = materialize(pois.select("poi_id", "nom_fr", "commune", F.col("latitude").alias("lat"),
                                  F.col("longitude").alias("lon")), "poi-places")
    centres = materialize(centres, "centres")
    # Whole metres decide, so a rival of the last one may be half a metre farther.
    near = radius_to_nearest(centres, pts, limit, slack_m=1.0)
    pairs = points_within(near, pts, ["poi_id"])
    pairs = pairs.withColumn("distance_metres", F.round(F.col("distance_m"), 0).cast("long"))
    top = _top_per_group(pairs, ["request_id"], [F.col("distance_metres").asc(), F.col("poi_id").asc()], limit)
    return top.select("request_id", "poi_id", "nom_fr", "commune", "distance_metres",
                      geo.point_geojson(F.col("lon"), F.col("lat")).alias("geojson"))


def pois_near_named_station(requests: DataFrame, stations: DataFrame, pois: DataFrame) -> DataFrame:
    centres = locate_stations(requests, stations).join(
        requests.select("request_id", "radius"), "request_id")
    centres = centres.select("request_id", F.col("lat").alias("c_lat"), F.col("lon").alias("c_lon"),
                             F.coalesce(F.col("radius"), F.lit(DEFAULT_RADIUS_M)).cast("double")
                              .alias("radius_m"))
    return pois_around(centres, pois)


def locate_pois(requests: DataFrame, pois: DataFrame, text_col: str = "poi") -> DataFrame:
    """Per request, the POI whose name matches, smallest name then id."""
    names = materialize(pois.select("poi_id", "nom_fr", "latitude", "longitude").filter("nom_fr is not null"), "poi-names")
    hits = match_text(requests.select("request_id", F.col(text_col).alias("_text")), "_text",
                      names, "nom_fr", smallest=True)
    best = hits.groupBy("request_id").agg(
        F.min(F.struct("nom_fr", "poi_id", "latitude", "longitude")).alias("_b"))
    return best.select("request_id", "_b.poi_id", "_b.nom_fr", "_b.latitude", "_b.longitude")


def _station_targets(stations: DataFrame) -> DataFrame:
    return stations.select("stop_id", "stop_name", F.col("lon").alias("station_lon"),
                           F.col("lat").alias("station_lat"), F.col("lat").alias("t_lat"),
                           F.col("lon").alias("t_lon"))


def nearest_stations_to_pois(requests: DataFrame, pois: DataFrame, stations: DataFrame) -> DataFrame:
    found = materialize(locate_pois(requests, pois), "found-pois")
    pts = found.select("request_id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    near = nearest_target(pts, _station_targets(stations), ["request_id"],
                          ["stop_name", "stop_id", "station_lon", "station_lat"], ["stop_name", "stop_id"])
    return found.join(near, "request_id").select(
        "request_id", "poi_id", "nom_fr", "stop_id", "stop_name", F.col("station_lon").alias("lon"),
        F.col("station_lat").alias("lat"), "distance_m")


def nearest_station_per_poi(pois: DataFrame, stations: DataFrame) -> DataFrame:
    pts = pois.select("poi_id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    near = nearest_target(pts, _station_targets(stations), ["poi_id"],
                          ["stop_name", "stop_id"], ["stop_name", "stop_id"])
    return pois.select("poi_id", "nom_fr").join(near, "poi_id").select(
        "poi_id", "nom_fr", "stop_id", "stop_name", "distance_m")


# ----------------------------------------------------------- journey search
class Network:
    """What the journey search needs from one timetable snapshot; the calls are read once, into trip patterns."""

    def __init__(self, timetable: Timetable):
        self.tt = timetable
        self.stops = timetable.stops()

    @property
    def patterns(self) -> TripPatterns:
        return self.tt.patterns

    def with_modes(self, trips: DataFrame) -> DataFrame:
        """Add ``train_mode`` and ``mode_label`` to rows whose ``trip_id`` has a path."""
        parsed = trips.withColumns({"prefix": gtfs_ids.trip_prefix("trip_id"), "code": gtfs_ids.trip_code("trip_id")})
        joined = parsed.join(self.tt.modes().select("prefix", "code", F.col("train_mode").alias("_m"),
                                                    F.col("full_name").alias("_n")), ["prefix", "code"], "left")
        fallback = F.when(F.col("prefix") == "R", F.lit("autocar")).otherwise(F.lit("ter"))
        return joined.withColumns({
            "train_mode": F.coalesce("_m", fallback),
            "mode_label": F.coalesce("_n", F.concat("prefix", F.lit(":"), "code"), F.lit("inconnu"))}).drop(
            "prefix", "code", "_m", "_n")

    def trip_modes(self) -> DataFrame:
        """(trip_id, train_mode, mode_label) for every trip that has a path."""
        return self.with_modes(self.patterns.trips_through(self.stops).select("trip_id"))

    def running_services(self) -> DataFrame:
        return (self.tt.calendar().filter(F.col("exception_type") == 1)
                    .select("service_id", F.col("date").alias("_run_date")).distinct())


def _find_journeys(requests: DataFrame, net: Network, limit: int) -> DataFrame:
    """The rows of ``find_direct_trips`` with the ``pattern_id`` of each trip.

    Texts are looked up once, however many requests share them, and boarding and alighting places meet
    within their pattern. So the work follows the trips between the places asked for, not requests times trips.
    """
    req = requests.filter("request_id is not null").select(
        "request_id", "departure", "arrival", F.col("date").try_cast("date").alias("departure_date"),
        F.concat(F.coalesce(F.col("time"), F.lit(DEFAULT_TIME)), F.lit(":00")).alias("_after")).distinct()
    search = ["departure", "arrival", "departure_date", "_after"]
    searches = req.select(*search).distinct()

    def places_of(text: str, end: str) -> DataFrame:
        stops = match_text(req.select(text).distinct(), text, net.stops.select("stop_id", "stop_name"), "stop_name")
        return net.patterns.places().join(stops.select(text, "stop_id"), "stop_id").select(
            text, "pattern_id", F.col("stop_sequence").alias(f"{end}_seq"),
            F.struct("place", "stop_id").alias(f"_{end}"))

    legs = (places_of("departure", "dep").join(places_of("arrival", "arr"), "pattern_id").filter("arr_seq > dep_seq")
            .join(searches.select("departure", "arrival").distinct(), ["departure", "arrival"], "left_semi")
            .groupBy("pattern_id", "departure", "arrival", "dep_seq", "arr_seq")
            .agg(F.collect_set("_dep").alias("_deps"), F.collect_set("_arr").alias("_arrs")))
    days = (net.running_services().join(searches.select(F.col("departure_date").alias("_run_date")).distinct(), "_run_date")
            .groupBy("service_id").agg(F.collect_set("_run_date").alias("_days")))
    routes = net.tt.routes().select("route_id", F.col("route_short_name").alias("line"),
                                    F.col("route_long_name").alias("line_name"))
    trips = net.patterns.trips.select("trip_id", "pattern_id", "service_id", "route_id", "times",
                                      F.col("trip_headsign").alias("train_number")).join(days, "service_id")
    # A repeated call has several places under one sequence number.
    boarded = F.filter(F.transform("_deps", lambda d: F.struct(
        F.get("times", d["place"])["departure_time"].alias("t"), d["stop_id"].alias("stop_id"))),
        lambda d: d["t"] >= F.col("_after"))
    found = (legs.join(trips, "pattern_id").join(searches, ["departure", "arrival"])
             .filter(F.array_contains("_days", F.col("departure_date"))).withColumn("_boarded", boarded)
             .filter(F.size("_boarded") > 0).join(routes, "route_id")
             .select(*search, "trip_id", "pattern_id", "dep_seq", "arr_seq", "train_number", "line", "line_name",
                     F.array_min("_boarded.t").alias("departure_time"),
                     F.array_min(F.transform("_arrs", lambda a: F.get("times", a["place"])["arrival_time"]))
                      .alias("arrival_time"),
                     F.array_min("_boarded.stop_id").alias("dep_stop"), F.array_min("_arrs.stop_id").alias("arr_stop")))
    top = _top_per_group(found, search, [F.col("departure_time").asc(), F.col("trip_id").asc(),
                                         F.col("dep_seq").asc(), F.col("arr_seq").asc()], limit)
    top = net.with_modes(top)
    pos = net.stops.select("stop_id", "stop_lat", "stop_lon")
    top = (top.join(pos.select(F.col("stop_id").alias("dep_stop"), F.col("stop_lat").alias("_dla"),
                               F.col("stop_lon").alias("_dlo")), "dep_stop")
              .join(pos.select(F.col("stop_id").alias("arr_stop"), F.col("stop_lat").alias("_ala"),
                               F.col("stop_lon").alias("_alo")), "arr_stop"))
    top = geo.with_geodesic_m(top, "_dla", "_dlo", "_ala", "_alo", "gc_distance_m")
    return top.join(req, search).select(*JOURNEY_COLUMNS, "pattern_id")


def find_direct_trips(requests: DataFrame, net: Network, limit: int = TRIP_LIMIT) -> DataFrame:
    """Direct trips per request: board at a matching stop at or after the time, alight later."""
    return _find_journeys(requests, net, limit).select(*JOURNEY_COLUMNS)


def _with_paths(journeys: DataFrame, net: Network) -> DataFrame:
    """Add ``trip_geojson`` and ``od_distance_m``, worked out once for all trips of a pattern between two calls."""
    part = ["pattern_id", "dep_seq", "arr_seq"]
    segment = (journeys.select(*part).distinct().join(net.patterns.patterns, "pattern_id")
               .select(*part, F.explode("stops").alias("_s")).select(*part, "_s.*")
               .filter(F.col("stop_sequence").between(F.col("dep_seq"), F.col("arr_seq"))))
    paths = geo.path_aggregate(counting_calls(segment, net.stops), part, "stop_sequence", "stop_lat", "stop_lon",
                               "od_distance_m")
    return journeys.join(paths.select(*part, geo.line_geojson(F.col("geom")).alias("trip_geojson"), "od_distance_m"), part)


def run_search(requests: DataFrame, net: Network, stations: DataFrame, pois: DataFrame | None,
               factors: DataFrame, centres: DataFrame | None = None) -> DataFrame:
    """Journeys with distance, own CO2 and comparison, plus the arrival station and its POIs.

    One row per found journey; a request with no journey keeps one row with
    NULL journey fields, so the station and POIs are still reported. With
    ``pois`` None the POI list is NULL. ``centres`` (request_id, c_lat, c_lon)
    overrides the POI search centre.
    """
    journeys = materialize(_find_journeys(requests, net, TRIP_LIMIT), "journeys")
    trips = with_comparison(_with_paths(journeys, net), factors)
    own = F.filter("comparison", lambda c: c["is_trip"])
    trips = trips.select(*JOURNEY_COLUMNS, "trip_geojson", "od_distance_m", "comparison",
                         F.array_max(F.transform(own, lambda c: c["kg"])).alias("co2_kg"), "distance_km")
    station = locate_stations(requests.select("request_id", "arrival"), stations, "arrival")
    station = station.select("request_id", F.struct("stop_id", "stop_name", "lon", "lat").alias("arrival_station"))
    out = requests.select("request_id").join(trips, "request_id", "left").join(station, "request_id", "left")
    if pois is None:
        return out.withColumn("pois", F.lit(None).cast(
            "array<struct<poi_id:string,nom_fr:string,commune:string,distance_metres:bigint,geojson:string>>"))
    if centres is None:
        centres = station.select("request_id", F.col("arrival_station.lat").alias("c_lat"),
                                 F.col("arrival_station.lon").alias("c_lon"))
    centres = centres.join(requests.select("request_id", "radius"), "request_id").select(
        "request_id", "c_lat", "c_lon",
        F.coalesce(F.col("radius"), F.lit(DEFAULT_RADIUS_M)).cast("double").alias("radius_m"))
    near = pois_around(centres, pois).groupBy("request_id").agg(F.array_sort(F.collect_list(
        F.struct("distance_metres", "poi_id", "nom_fr", "commune", "geojson"))).alias("_p"))
    near = near.select("request_id", F.transform("_p", lambda p: F.struct(
        p["poi_id"].alias("poi_id"), p["nom_fr"].alias("nom_fr"), p["commune"].alias("commune"),
        p["distance_metres"].alias("distance_metres"), p["geojson"].alias("geojson"))).alias("pois"))
    return out.join(near, "request_id", "left")


# -------------------------------------------------------------------- jobs
class SearchContext:
    """Tables shared by the search jobs of one snapshot."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self.tt = Timetable(spark, base_dir)
        self.pois = PoiTables(spark, base_dir)

    def stations(self) -> DataFrame:
        return stations_of(self.tt.stops())

    def network(self) -> Network:
        return Network(self.tt)

    def factors(self) -> DataFrame:
        """The curated factors after their guards (every id present, none twice)."""
        return checked_emission_factors(self.spark, passenger_factor_rows(self.spark, self.base_dir))


def locate_station(spark: SparkSession, base_dir: str, requests: DataFrame) -> DataFrame:
    return locate_stations(requests, SearchContext(spark, base_dir).stations())


def suggest_stations(spark: SparkSession, base_dir: str, requests: DataFrame) -> DataFrame:
    return suggest_names(requests, SearchContext(spark, base_dir).stations(), "stop_name")


def suggest_pois(spark: SparkSession, base_dir: str, requests: DataFrame) -> DataFrame:
    return suggest_names(requests, SearchContext(spark, base_dir).pois.silver(), "nom_fr")


def pois_near_station(spark: SparkSession, base_dir: str, requests: DataFrame) -> DataFrame:
    ctx = SearchContext(spark, base_dir)
    return pois_near_named_station(requests, ctx.stations(), ctx.pois.silver())


def nearest_station(spark: SparkSession, base_dir: str, requests: DataFrame) -> DataFrame:
    ctx = SearchContext(spark, base_dir)
    requests = materialize(requests, "requests")
    return nearest_stations_to_pois(requests, ctx.pois.silver(), ctx.stations())


def poi_nearest_station_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every POI, the closest station and its geodesic distance (no limit)."""
    ctx = SearchContext(spark, base_dir)
    return nearest_station_per_poi(ctx.pois.silver(), ctx.stations())


def direct_trips(spark: SparkSession, base_dir: str, requests: DataFrame) -> DataFrame:
    return find_direct_trips(requests, SearchContext(spark, base_dir).network())


def journey_segments(spark: SparkSession, base_dir: str, requests: DataFrame) -> DataFrame:
    """Path between boarding and alighting calls (inclusive) of each direct trip as GeoJSON, with its length."""
    net = SearchContext(spark, base_dir).network()
    journeys = materialize(_find_journeys(requests, net, TRIP_LIMIT), "journeys")
    return _with_paths(journeys, net).select(*JOURNEY_KEY, "trip_geojson", "od_distance_m")


def compare_emissions(spark: SparkSession, base_dir: str, requests: DataFrame) -> DataFrame:
    ctx = SearchContext(spark, base_dir)
    net = ctx.network()
    journeys = materialize(_find_journeys(requests, net, TRIP_LIMIT), "journeys")
    return compare_journey_emissions(_with_paths(journeys, net), ctx.factors(), JOURNEY_KEY)


def search_journeys(spark: SparkSession, base_dir: str, requests: DataFrame) -> DataFrame:
    """Requests: request_id, departure, arrival, date, time, radius."""
    ctx = SearchContext(spark, base_dir)
    try:
        pois = ctx.pois.silver()
    except AnalysisException as error:  # without the table, journeys are found all the same
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        pois = None
    return run_search(requests, ctx.network(), ctx.stations(), pois, ctx.factors())


def search_journeys_to_poi(spark: SparkSession, base_dir: str, requests: DataFrame) -> DataFrame:
    """Requests: request_id, departure, poi, date, time, radius.

    The POI resolves to its nearest station; trips are searched towards that
    station's name, and the POI list is centred on the resolved station. A
    request whose text matches no POI gives one row with ``found`` false.
    """
    ctx = SearchContext(spark, base_dir)
    stations = ctx.stations()
    pois = ctx.pois.silver()
    requests = materialize(requests, "requests")
    pois = materialize(pois.select("poi_id", "nom_fr", "commune", "latitude", "longitude"), "pois")
    resolved = materialize(nearest_stations_to_pois(requests.select("request_id", "poi"), pois, stations), "resolved")
    towards = requests.join(resolved.select("request_id", F.col("stop_name").alias("arrival")), "request_id")
    centres = resolved.select("request_id", F.col("lat").alias("c_lat"), F.col("lon").alias("c_lon"))
    found = run_search(towards, ctx.network(), stations, pois, ctx.factors(), centres)
    found = found.join(resolved.select("request_id", "poi_id", F.col("nom_fr").alias("poi_name"),
                                       F.col("distance_m").alias("poi_station_distance_m")), "request_id")
    missing = requests.select("request_id").join(resolved.select("request_id"), "request_id", "left_anti")
    return (found.withColumn("found", F.lit(True))
                 .unionByName(missing.withColumn("found", F.lit(False)), allowMissingColumns=True))

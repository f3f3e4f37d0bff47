"""Physical plans: grid joins are equi-joins, filters and projections reach the scan."""

from __future__ import annotations


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_proximity_has_no_cartesian_product(spark, sf0001):
    from ferrovia.plans.proximity import station_poi_proximity
    text = plan_text(station_poi_proximity(spark, sf0001))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_stop_times_scan_is_pruned(spark, sf0001):
    from ferrovia.plans.timetable import silver_stop_times
    text = silver_stop_times(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "shape_dist_traveled" not in text.split("ReadSchema")[-1].split("\n")[0]
    assert "isnotnull(trip_id" in text


def test_no_row_python_udf_in_stations(spark, sf0001):
    from ferrovia.plans.stations import dim_station
    text = plan_text(dim_station(spark, sf0001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_text_match_is_an_equi_join(spark):
    from ferrovia.operators.matching import match_text
    req = spark.createDataFrame([(1, "lyon"), (2, "%ar_")], "rid int, t string")
    names = spark.createDataFrame([("Lyon Part Dieu",), ("Paris",)], "name string")
    text = plan_text(match_text(req, "t", names, "name"))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_per_request_limit_is_cut_before_the_shuffle(spark, sf0001):
    from ferrovia.plans.search import Network, find_direct_trips
    from ferrovia.plans.timetable import Timetable
    req = spark.createDataFrame([(1, "a", "b", "2026-06-02", "06:00")],
                                "request_id bigint, departure string, arrival string, date string, time string")
    text = plan_text(find_direct_trips(req, Network(Timetable(spark, sf0001))))
    assert "WindowGroupLimit" in text


def test_places_meet_within_their_pattern_not_per_request(spark, sf0001):
    from ferrovia.plans.search import Network, find_direct_trips
    from ferrovia.plans.timetable import Timetable
    req = spark.createDataFrame([(1, "a", "b", "2026-06-02", "06:00")],
                                "request_id bigint, departure string, arrival string, date string, time string")
    text = plan_text(find_direct_trips(req, Network(Timetable(spark, sf0001))))
    joins = [line for line in text.split("\n") if "Join [" in line]
    assert any("pattern_id" in j for j in joins)
    assert not any("request_id" in j and "pattern_id" in j for j in joins)


def test_paths_are_built_per_pattern(spark, sf0001):
    from ferrovia.plans.search import Network, _with_paths
    from ferrovia.plans.timetable import Timetable
    net = Network(Timetable(spark, sf0001))
    journeys = net.patterns.trips.selectExpr("1L as request_id", "trip_id", "pattern_id", "1 as dep_seq", "2 as arr_seq")
    windows = [line for line in plan_text(_with_paths(journeys, net)).split("\n") if "Window [" in line]
    assert windows and all("pattern_id" in w and "trip_id" not in w for w in windows)


def test_modes_join_trips_only_by_pattern(spark, sf0001):
    from ferrovia.plans.timetable import Timetable
    joins = [line for line in plan_text(Timetable(spark, sf0001).modes()).split("\n") if "Join [" in line]
    assert joins and not any("trip_id" in j for j in joins)


def test_categories_of_pois_are_never_the_broadcast_side(spark):
    from ferrovia.plans.proximity import poi_family_sets
    from ferrovia.session import materialize
    categories = materialize(spark.createDataFrame([("p", "Museum")], "poi_id string, categorie string"))
    dim = materialize(spark.range(5000).selectExpr("'kind ' || id as categorie", "'Culture' as famille"))
    text = plan_text(poi_family_sets(categories, dim))
    assert "BuildRight" in text and "BuildLeft" not in text


def test_sights_meet_sums_of_calls_not_calls(spark):
    from ferrovia.plans.day_travel import access_by_day
    calls = [("t", 0, "a", 10, None), ("t", 1, "b", 30, 20), ("t", 2, "c", None, 40)]
    found = access_by_day(spark.createDataFrame([("p", "b")], "poi_id string, uic string"),
                          spark.createDataFrame(calls, "trip_id string, stop_sequence int, uic string, departure_s bigint, arrival_s bigint"),
                          spark.createDataFrame([("t", "s")], "trip_id string, service_id string"),
                          spark.createDataFrame([("s", "mon")], "service_id string, date string"))
    assert "trip_id" not in plan_text(found)
    assert [tuple(r) for r in found.collect()] == [("p", "mon", 1, 20, 30)]

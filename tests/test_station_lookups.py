"""Cleaners for the auxiliary station feeds: bike parking, line lookups, line dimension, hours."""

from __future__ import annotations

from ferrovia.operators.columns import align_columns, missing_references, resolve_columns, union_keys
from ferrovia.plans.stations import (bike_parking, build_line_dimension, build_time_dimension, clean_bike_parking,
                                     clean_line_attribute, clean_opening_hours, dim_line, dim_station,
                                     line_attributes, opening_hours)
from ferrovia.plans.timetable import agencies, wide_agencies


def test_bike_parking(spark):
    # Made-up counts with publisher-style headers.
    raw = spark.createDataFrame([(" abc", "12", "14"), ("DEF", "n/d", "3"), ("abc", "1", "2")],
                                "`Code gare` string, `Nombre places juin` string, `Places decembre` string")
    got = {r.trigramme: (r.places_juin_2024, r.places_dec_2024) for r in clean_bike_parking(raw).collect()}
    assert got == {"ABC": (12, 14), "DEF": (0, 3)}


def test_line_attributes_and_dimension(spark):
    region = spark.createDataFrame([("1", "Bretagne"), ("1", "Normandie"), ("x", "Bad"), ("2", "Bretagne")],
                                   "CODE_LIGNE string, REGION string")
    status = spark.createDataFrame([("1", "Exploitée")], "CODE_LIGNE string, STATUT string")
    kind = spark.createDataFrame([("2", "LGV")], "CODE_LIGNE string, TYPE_LIGNE string")
    cat = spark.createDataFrame([("1", "A")], "CODE_LIGNE string, CATLIG string")
    name = spark.createDataFrame([("2", "Ligne nouvelle")], "CODE_LIGNE string, LIB_LIGNE string")
    reg = clean_line_attribute(region, "REGION", by_region=True)
    assert {r.code_ligne for r in reg.collect()} == {1, 2}
    dim = build_line_dimension(reg, clean_line_attribute(status, "STATUT"), clean_line_attribute(kind, "TYPE_LIGNE"),
                               clean_line_attribute(cat, "CATLIG"), clean_line_attribute(name, "LIB_LIGNE"))
    rows = {r.code_ligne: r for r in dim.collect()}
    assert rows[1].region == "Bretagne | Normandie" and rows[1].nom_ligne == "Ligne 1" and rows[1].ligne_key == 1
    assert rows[2].nom_ligne == "Ligne nouvelle" and rows[2].type_ligne == "LGV"


def test_opening_hours(spark):
    raw = spark.createDataFrame([("123", "8h-20h")], "`Code_UIC` string, `Horaires` string")
    row = clean_opening_hours(raw).first()
    assert row.uic == "00000123" and row.horaires == "8h-20h"


def test_time_dimension(spark):
    rows = build_time_dimension(spark).orderBy("temps_key").collect()
    assert len(rows) == 178 and rows[0].annee == 2015 and rows[0].mois is None
    assert (rows[10].annee, rows[10].mois, rows[10].type_grain) == (2013, 1, "mois")


def test_column_helpers(spark):
    df = spark.createDataFrame([("a", "1", "z")], "Stop_ID string, Lat string, extra string")
    assert align_columns(df, ["Stop_ID", "lon"]).columns == ["Stop_ID", "lon"]
    assert resolve_columns(df, [(("stop",), "stop_id")]).columns == ["stop_id", "lat", "extra"]
    a = spark.createDataFrame([("1",), (None,)], "k string")
    b = spark.createDataFrame([("2",), ("1",)], "k string")
    assert {r.k for r in union_keys([a, b], "k").collect()} == {"1", "2"}
    assert [r.k for r in missing_references(b, a, "k").collect()] == ["2"]


def test_published_lookups(spark, sf001):
    bikes = {r.trigramme: r.places_dec_2024 for r in bike_parking(spark, sf001).collect()}
    stations = dim_station(spark, sf001).collect()
    assert sum(r.places_velo for r in stations) > 0
    assert all(r.places_velo == bikes.get(r.trigramme, 0) for r in stations if r.trigramme)
    lines = dim_line(spark, sf001).collect()
    values = line_attributes(spark, sf001).collect()
    assert {r.code_ligne for r in lines} == {r.code_ligne for r in values} and len(lines) == len({r.code_ligne for r in lines})
    single = [(r.attribute, r.code_ligne) for r in values if r.attribute != "region"]
    assert len(single) == len(set(single))
    hours = opening_hours(spark, sf001).collect()
    assert len(hours) == len(set(hours)) and all(len(r.uic) == 8 for r in hours if r.uic)


def test_agencies_take_the_usual_spelling(spark, sf001):
    # Made-up agency rows with drifting spelling.
    rows = [("1", "Trains", "u", "Z", "fr"), ("1", "TRAINS", None, "Z", "FR"), ("1", "Trains ", "u", "Z", "fr"),
            ("1", None, "u", "Z", "fr"), (None, None, None, None, None), ("2", "", None, "Z", "fr")]
    wide = spark.createDataFrame(rows, "agency_id string, agency_name string, agency_url string, agency_timezone string, "
                                       "agency_lang string")
    assert sorted(map(tuple, agencies(wide).collect())) == [("1", "Trains", "u", "Z", "fr"), ("2", None, None, "Z", "fr")]
    assert wide_agencies(spark, sf001).count() > 3

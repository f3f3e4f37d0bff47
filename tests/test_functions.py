"""Column functions: numbers, codes, names, dates, ids and distances."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ferrovia.functions import geo, gtfs_ids
from ferrovia.functions.dates import parse_iso_timestamp, parse_month
from ferrovia.functions.lookups import (DEPARTMENT_REGIONS, DETAILED_FAMILIES, GOLD_FAMILIES,
                                        TER_REGIONS)
from ferrovia.functions.numbers import pad_uic, strict_double, to_int_trunc, to_number, within_bounds
from ferrovia.functions.text import normalize_place_name


def one(spark, col, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(col.alias("o")).first()["o"]


def test_lookup_sizes():
    assert len(DETAILED_FAMILIES) == 43
    assert len(GOLD_FAMILIES) == 28
    assert len(DEPARTMENT_REGIONS) == 96
    assert len(TER_REGIONS) == 31


@pytest.mark.parametrize("text,expected", [(" 48,85 ", 48.85), ("abc", None), ("1d", None),
                                           ("NaN", None), ("-3", -3.0), (None, None), ("", None)])
def test_to_number(spark, text, expected):
    assert one(spark, to_number(F.col("v")), text) == expected


def test_to_int_trunc_default(spark):
    assert one(spark, to_int_trunc(F.col("v"), default=0), "n/d") == 0
    assert one(spark, to_int_trunc(F.col("v"), default=0), "12,9") == 12


def test_strict_double_fails_on_junk(spark):
    df = spark.createDataFrame([("1.5",), ("x",)], "v string")
    with pytest.raises(Exception):
        df.select(strict_double(F.col("v"))).collect()


@pytest.mark.parametrize("code,expected", [("123", "00000123"), ("123456789", "123456789"),
                                           ("87000001", "87000001"), (None, None)])
def test_pad_uic(spark, code, expected):
    assert one(spark, pad_uic(F.col("v")), code) == expected


def test_within_bounds(spark):
    df = spark.createDataFrame([(41.0, -5.5), (40.99, 2.0), (None, 2.0)], "lat double, lon double")
    assert [r[0] for r in df.select(within_bounds(F.col("lat"), F.col("lon"))).collect()] == [True, False, False]


@pytest.mark.parametrize("name,expected", [(" Côte-d'Or ", "COTE D OR"), (None, ""),
                                           ("loire-atlantique ", "LOIRE ATLANTIQUE"),
                                           ("Puy-de-Dôme", "PUY DE DOME")])
def test_normalize_place_name(spark, name, expected):
    assert one(spark, normalize_place_name(F.col("v")), name) == expected


def test_parse_month(spark):
    import datetime as dt
    assert one(spark, parse_month(F.col("v")), "2019-03") == dt.date(2019, 3, 1)
    assert one(spark, parse_month(F.col("v")), " 2019-03-01 ") == dt.date(2019, 3, 1)
    assert one(spark, parse_month(F.col("v")), "03/2019 ") is None


def test_parse_iso_timestamp(spark):
    import datetime as dt
    assert one(spark, parse_iso_timestamp(F.col("v")), "2021-09-28T07:09:33.000Z") == dt.datetime(2021, 9, 28, 7, 9, 33)
    assert one(spark, parse_iso_timestamp(F.col("v")), "2021-09-28") == dt.datetime(2021, 9, 28)
    assert one(spark, parse_iso_timestamp(F.col("v")), "yesterday") is None


@pytest.mark.parametrize("trip,prefix,code,mode", [("T1_F:OUI:x", "F", "OUI", "tgv"),
                                                   ("T2_R:CTE:x", "R", "CTE", "autocar"),
                                                   ("T3", None, None, "ter"),
                                                   ("T4_F:ICN:x", "F", "ICN", "intercites")])
def test_trip_ids(spark, trip, prefix, code, mode):
    df = spark.createDataFrame([(trip,)], "t string").select(
        gtfs_ids.trip_prefix("t").alias("p"), gtfs_ids.trip_code("t").alias("c"))
    df = df.select("p", "c", gtfs_ids.emission_mode("p", "c").alias("m"))
    row = df.first()
    assert (row.p, row.c, row.m) == (prefix, code, mode)


def test_first_uic_and_brand(spark):
    df = spark.createDataFrame([("StopPoint:OCETrain TER-87000109",)], "s string")
    row = df.select(gtfs_ids.first_uic("s").alias("u"), gtfs_ids.platform_brand("s").alias("b")).first()
    assert (row.u, row.b) == ("87000109", "Train TER")


def test_vincenty_known_line():
    # A classic published test line of the inverse problem on WGS84: 54 972.271 m.
    d = geo.vincenty_m([-37.95103342], [144.42486789], [-37.65282114], [143.92649554])[0]
    assert abs(d - 54972.271) < 0.01


def test_geodesic_column_matches_numpy(spark):
    rows = [(48.8566, 2.3522, 43.2965, 5.3698), (45.0, 3.0, 45.0, 3.0), (None, 1.0, 2.0, 3.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    got = [r[0] for r in df.select(geo.geodesic_m("a", "b", "c", "d")).collect()]
    assert got[1] == 0.0 and got[2] is None
    assert math.isclose(got[0], geo.vincenty_m([48.8566], [2.3522], [43.2965], [5.3698])[0], rel_tol=1e-12)


def test_haversine_100km(spark):
    # 100 km due north on the 6371 km sphere.
    dlat = math.degrees(100.0 / 6371.0)
    got = one(spark, geo.haversine_km(F.lit(45.0), F.lit(3.0), F.lit(45.0 + dlat), F.lit(3.0)), None)
    assert math.isclose(got, 100.0, rel_tol=1e-9)


def test_gtfs_dates(spark):
    import datetime as dt
    from ferrovia.functions.dates import parse_gtfs_date, try_gtfs_date
    assert one(spark, parse_gtfs_date(F.col("v")), "20260604") == dt.date(2026, 6, 4)
    assert one(spark, try_gtfs_date(F.col("v")), "2026-06-04") is None
    bad = spark.createDataFrame([("20261345",)], "v string")
    with pytest.raises(Exception):
        bad.select(parse_gtfs_date(F.col("v"))).collect()

"""Station side: region matching, relative density, punctuality fallbacks, scores, pair carbon."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ferrovia.plans.dashboard import accessibility_summary, carbon_summary, ridership_by_region
from ferrovia.plans.poi import PoiTables
from ferrovia.plans.proximity import relative_density
from ferrovia.plans.scoring import (ScoreTables, assign_punctuality, build_pair_carbon, regional_means,
                                    station_scores)
from ferrovia.plans.stations import resolve_station_regions


def test_region_exact_then_prefix(spark):
    rows = [("1", "Loiret"), ("2", "LOIRE ATL"), ("3", ""), ("4", None), ("5", "Côte-d'Or"), ("6", "Nowhere")]
    df = spark.createDataFrame(rows, "uic string, departement string")
    got = {r.uic: r.region_admin for r in resolve_station_regions(spark, df).collect()}
    assert got == {"1": "Centre-Val de Loire", "2": "Auvergne-Rhone-Alpes", "3": None, "4": None,
                   "5": "Bourgogne-Franche-Comte", "6": None}


def test_relative_density_hand_case(spark):
    dim = spark.createDataFrame([(1, "A"), (2, "A"), (3, "A"), (4, "B")], "gare_key bigint, departement string")
    counts = spark.createDataFrame([(2, 5, 2), (3, 5, 4)], "gare_key bigint, rayon_km int, nb_poi bigint")
    got = {r.gare_key: (r.moy_poi_dept, r.nb_poi_relatif) for r in relative_density(dim, counts).collect()}
    assert got[1] == (3.0, 0.0) and got[4] == (2.0, 0.0)
    assert math.isclose(got[2][1], 2 / 3) and math.isclose(got[3][1], 4 / 3)


def test_regional_punctuality_fallbacks(spark):
    fact = spark.createDataFrame(
        [("TER", "Alsace", 80.0, 2017), ("TER", "Lorraine", 90.0, 2019), ("TER", "Bretagne", 70.0, 2016),
         ("TER", "Unmapped", 10.0, 2020)],
        "type_service string, region string, taux_regularite double, annee int")
    means = {r.region_now: r.taux for r in regional_means(fact).collect()}
    assert means == {"Grand Est": 90.0, "Bretagne": 70.0}
    stations = spark.createDataFrame([(1, "Grand Est"), (2, "Bretagne"), (3, "Corse"), (4, None)],
                                     "gare_key bigint, region_admin string")
    got = {r.gare_key: r.taux_regularite for r in assign_punctuality(stations, regional_means(fact)).collect()}
    assert got == {1: 90.0, 2: 70.0, 3: 80.0, 4: 80.0}


def test_pair_carbon_100km_and_short_pairs(spark):
    dlat = math.degrees(100.0 / 6371.0)
    rows = [(1, "a", "A", 45.0, 3.0, 300), (2, "b", "B", 45.0 + dlat, 3.0, 200),
            (3, "c", "C", 45.0 + math.degrees(41.0 / 6371.0), 3.0, 100)]
    scores = spark.createDataFrame(rows, "gare_key bigint, uic string, nom_gare string, latitude double, "
                                         "longitude double, voyageurs bigint")
    out = {(r.gare_dep_key, r.gare_arr_key): r for r in build_pair_carbon(scores).collect()}
    assert (1, 3) not in out  # rail 49.2 km is dropped
    r = out[(1, 2)]
    assert (r.distance_vol_km, r.distance_rail_km, r.co2_train_kg, r.co2_voiture_kg, r.co2_avion_kg,
            r.co2_evite_voiture_kg, r.co2_evite_avion_kg, r.equiv_arbres) == \
        (100.0, 120.0, 0.72, 23.16, 27.6, 22.44, 26.88, 0.9)


def test_region_and_carbon_figures_need_no_pois(spark, sf001, monkeypatch):
    columns = ["gare_key", "uic", "region_admin", "latitude", "longitude", "voyageurs", "total_pmr_cumul", "places_velo"]
    scores = sorted(map(tuple, station_scores(spark, sf001).select(*columns).collect()))

    def refuse(*args):
        raise AssertionError("points of interest were read")

    monkeypatch.setattr(PoiTables, "documents", refuse)
    figures = ScoreTables(spark, sf001).figures()
    assert sorted(map(tuple, figures.select(*columns).collect())) == scores
    assert ridership_by_region(spark, sf001).count() > 0 and accessibility_summary(spark, sf001).first().total_velo > 0
    assert carbon_summary(spark, sf001).first().nb_trajets > 0

"""Journey carbon comparison, factor guards and the search time rule."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ferrovia.plans.carbon import GuardError, checked_emission_factors, compare_journey_emissions


def factors(spark, rows):
    return spark.createDataFrame(rows, "mode string, mode_label string, gco2e_per_km double, distance_basis string")


def test_comparison_hand_case(spark):
    fac = factors(spark, [("tgv", "TGV", 3.0, "rail"), ("voiture", "Car", 100.0, "road"),
                          ("avion", "Plane", 200.0, "great_circle")])
    j = spark.createDataFrame([(1, "tgv", 120000.0, 100000.0)],
                              "jid int, train_mode string, od_distance_m double, gc_distance_m double")
    got = [(r.pos, r.mode, r.grams_rounded, r.is_trip)
           for r in compare_journey_emissions(j, fac, ["jid"]).orderBy("pos").collect()]
    assert got == [(0, "tgv", 360, True), (1, "voiture", 13000, False), (2, "avion", 20000, False)]


def test_coach_trip_listed_once_first(spark):
    fac = factors(spark, [("autocar", "Coach", 30.0, "road"), ("voiture", "Car", 100.0, "road")])
    j = spark.createDataFrame([(1, "autocar", None, 10000.0)],
                              "jid int, train_mode string, od_distance_m double, gc_distance_m double")
    got = [(r.pos, r.mode, r.is_trip, r.distance_km)
           for r in compare_journey_emissions(j, fac, ["jid"]).orderBy("pos").collect()]
    assert got == [(0, "autocar", True, 0.0), (1, "voiture", False, 0.0)]


def test_missing_curated_factor_fails(spark):
    cols = ["ademe_id", "type_ligne", "statut", "nom_fr", "attribut_fr", "frontiere_fr", "code_categorie",
            "unite_fr", "source", "periode_validite", "valeur_totale"]
    rows = [("43256", "Elément", "", "x", "", "", "", "kgCO2e/passager.km", "", "", "0,003")]
    passenger = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    with pytest.raises(GuardError):
        checked_emission_factors(spark, passenger)


def test_departure_time_is_compared_as_text(spark):
    df = spark.createDataFrame([("25:30:00",), ("22:59:00",)], "t string")
    after = F.concat(F.lit("23:00"), F.lit(":00"))
    assert [r.t for r in df.filter(F.col("t") >= after).collect()] == ["25:30:00"]

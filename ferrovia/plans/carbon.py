"""Emission factors and journey carbon comparisons.

The factor base is a fixed-size extract (hundreds of rows), so the six
curated factors form a table of bounded size that is safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ferrovia.functions.lookups import COMPARISON_MODES, CURATED_FACTORS, lookup_frame
from ferrovia.functions.numbers import round_half_up, to_number
from ferrovia.operators.columns import missing_references
from ferrovia.tables import read_table

FACTOR_COLUMNS = ["ademe_id", "type_ligne", "statut", "nom_fr", "attribut_fr", "frontiere_fr",
                  "code_categorie", "unite_fr", "source", "periode_validite", "valeur_totale"]


class GuardError(RuntimeError):
    """A load guard found rows that must not exist; the load stops."""


def ensure_empty(df: DataFrame, message: str, sample: int = 10) -> None:
    """Fail with ``message`` when ``df`` has any row (only a few rows are fetched)."""
    rows = df.limit(sample).collect()
    if rows:
        raise GuardError(f"{message}: {[tuple(r) for r in rows]}")


def select_passenger_factors(rows: DataFrame) -> DataFrame:
    """Element rows per passenger-km, readable column names, text kept verbatim."""
    kept = rows.filter((F.col("type_ligne") == "Elément")
                       & F.col("unite_fr").contains("passager.km"))
    return kept.select(F.col("element_id").alias("ademe_id"), *FACTOR_COLUMNS[1:])


def curated_factor_table(spark: SparkSession) -> DataFrame:
    return lookup_frame(spark, CURATED_FACTORS,
                        "ademe_id string, mode string, mode_label string, category string, "
                        "distance_basis string, source_year int")


def missing_curated_ids(spark: SparkSession, passenger: DataFrame) -> DataFrame:
    curated = curated_factor_table(spark).select("ademe_id")
    return missing_references(curated, passenger, "ademe_id")


def build_emission_factors(spark: SparkSession, passenger: DataFrame) -> DataFrame:
    """The six curated factors in grams per passenger-km, traced to the base."""
    joined = passenger.join(curated_factor_table(spark), "ademe_id")
    grams = round_half_up(to_number(F.col("valeur_totale")) * F.lit(1000.0), 3)
    source = F.concat(F.lit("ADEME Base Carbone - "),
                      F.when(F.col("source") == "", F.concat(F.lit("element "), F.col("ademe_id")))
                       .otherwise(F.col("source")))
    return joined.select("mode", "mode_label", "category", grams.alias("gco2e_per_km"),
                         "distance_basis", "ademe_id", source.alias("source"), "source_year",
                         F.col("nom_fr").alias("notes"))


def checked_emission_factors(spark: SparkSession, passenger: DataFrame) -> DataFrame:
    """Factors after the guards: every curated id present, none twice."""
    ensure_empty(missing_curated_ids(spark, passenger), "curated emission factor ids missing")
    dup = (passenger.join(curated_factor_table(spark).select("ademe_id"), "ademe_id")
                    .groupBy("ademe_id").count().filter(F.col("count") > 1))
    ensure_empty(dup, "curated emission factor ids present more than once")
    return build_emission_factors(spark, passenger)


def modes_without_factor(modes: DataFrame, factors: DataFrame) -> DataFrame:
    return missing_references(modes, factors, "train_mode", "mode")


# ------------------------------------------------------------------ jobs
def passenger_factor_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return select_passenger_factors(read_table(spark, base_dir, "emission_factor_rows"))


def emission_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    return checked_emission_factors(spark, passenger_factor_rows(spark, base_dir))


def missing_factor_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return missing_curated_ids(spark, passenger_factor_rows(spark, base_dir))


def missing_mode_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    from ferrovia.plans.timetable import Timetable
    factors = build_emission_factors(spark, passenger_factor_rows(spark, base_dir))
    return modes_without_factor(Timetable(spark, base_dir).modes(), factors)


# ------------------------------------------------------ journey comparison
def with_comparison(journeys: DataFrame, factors: DataFrame) -> DataFrame:
    """Add ``comparison``, the emissions of each journey by its own mode and by others, and ``distance_km``.

    ``journeys`` carries ``train_mode``, ``od_distance_m`` and ``gc_distance_m``. Modes are the journey's own, then
    car, coach and plane; repeats and modes without a factor are skipped, and ``pos`` numbers the kept ones from 0.
    The few factors travel with the journeys, so no journey is shuffled.
    """
    table = factors.agg(F.collect_list(F.struct("mode", "mode_label", "gco2e_per_km", "distance_basis")).alias("_factors"))
    candidates = F.array_distinct(F.array(F.col("train_mode"), *[F.lit(m) for m in COMPARISON_MODES]))
    kept = F.flatten(F.transform(candidates, lambda m: F.filter("_factors", lambda f: f["mode"] == m)))
    rail_km = F.coalesce(F.col("od_distance_m"), F.lit(0.0)) / F.lit(1000.0)
    direct_km = F.coalesce(F.col("gc_distance_m"), F.lit(0.0)) / F.lit(1000.0)

    def priced(factor, pos):
        km = (F.when(factor["distance_basis"] == "rail", rail_km)
               .when(factor["distance_basis"] == "road", F.lit(1.3) * direct_km)
               .otherwise(direct_km))
        grams = km * factor["gco2e_per_km"]
        return F.struct(pos.cast("int").alias("pos"), factor["mode"].alias("mode"), factor["mode_label"].alias("label"),
                        F.round(grams, 0).cast("long").alias("grams_rounded"),
                        F.round(grams / F.lit(1000.0), 2).alias("kg"),
                        (factor["mode"] == F.col("train_mode")).alias("is_trip"))

    return journeys.crossJoin(F.broadcast(table)).withColumns(
        {"comparison": F.transform(kept, priced), "distance_km": F.round(rail_km, 1)}).drop("_factors")


def compare_journey_emissions(journeys: DataFrame, factors: DataFrame, journey_key: list[str]) -> DataFrame:
    """One row per journey (``journey_key``) and mode of its comparison."""
    return with_comparison(journeys, factors).select(*journey_key, F.inline("comparison"), "distance_km")

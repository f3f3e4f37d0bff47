"""Network dashboard: rankings and totals over the score and carbon tables.

Rankings are distributed top-k (``orderBy().limit()`` plans as
TakeOrderedAndProject: each task keeps its own best k, Spark's driver merges k
per task), so no table is sorted in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ferrovia.plans.poi import build_category_dimension, count_pois_by_family
from ferrovia.plans.scoring import ScoreTables
from ferrovia.plans.stations import StationTables
from ferrovia.session import materialize

RANKED_METRICS = ("nb_familles", "nb_poi", "voyageurs", "places_velo", "score_accessibilite")
TOP_K = 15
SCORE_THRESHOLD = 70.0
DASHBOARD_PUNCTUALITY_FROM = 2020


def _ranked(df: DataFrame, order, k: int) -> DataFrame:
    """First ``k`` rows in ``order`` with their position 1..k (k rows at most)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def rank_stations(scores: DataFrame, metrics=RANKED_METRICS, k: int = TOP_K) -> DataFrame:
    located = scores.filter(F.col("latitude").isNotNull())
    parts = []
    for metric in metrics:
        order = [F.col(metric).desc_nulls_last(), F.col("gare_key").asc()]
        top = _ranked(located.select("gare_key", "nom_gare", metric), order, k)
        parts.append(top.select(F.lit(metric).alias("metric"), "rank", "gare_key", "nom_gare",
                                F.col(metric).cast("double").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rank_carbon_savings(pairs: DataFrame, k: int = TOP_K) -> DataFrame:
    order = [F.col("co2_evite_voiture_kg").desc_nulls_last(), F.col("gare_dep_key").asc(),
             F.col("gare_arr_key").asc()]
    top = _ranked(pairs, order, k)
    return top.select("rank", "gare_dep_key", "gare_arr_key",
                      F.concat("gare_depart", F.lit(" → "), "gare_arrivee").alias("trajet"),
                      "co2_evite_voiture_kg")


def sum_ridership_by_region(scores: DataFrame) -> DataFrame:
    return (scores.filter(F.col("region_admin").isNotNull())
                  .groupBy(F.col("region_admin").alias("region"))
                  .agg(F.sum("voyageurs").cast("long").alias("voyageurs"))
                  .orderBy(F.col("voyageurs").desc(), F.col("region").asc()))


def mean_punctuality_by_region(fact: DataFrame, since_year: int = DASHBOARD_PUNCTUALITY_FROM) -> DataFrame:
    rows = fact.filter((F.col("type_service") == "TER") & (F.col("annee") >= since_year)
                       & F.col("taux_regularite").isNotNull())
    return (rows.groupBy("region").agg(F.avg("taux_regularite").alias("taux"))
                .orderBy(F.col("taux").desc(), F.col("region").asc_nulls_last()))


def summarize_accessibility(scores: DataFrame) -> DataFrame:
    return scores.agg(F.count_if(F.col("total_pmr_cumul") > 0).alias("nb_pmr"),
                      F.count_if(F.col("places_velo") > 0).alias("nb_velo"),
                      F.coalesce(F.sum("places_velo"), F.lit(0)).cast("long").alias("total_velo"))


def summarize_carbon(pairs: DataFrame) -> DataFrame:
    return pairs.agg(F.count(F.lit(1)).alias("nb_trajets"),
                     F.avg("co2_evite_voiture_kg").alias("co2_moyen"),
                     F.avg("equiv_arbres").alias("arbres_moyen"))


def summarize_scores(scores: DataFrame, threshold: float = SCORE_THRESHOLD) -> DataFrame:
    return scores.agg(F.count_if(F.col("score_global") > threshold).alias("nb_above"),
                      F.count(F.lit(1)).alias("total"))


def list_score_values(scores: DataFrame) -> DataFrame:
    return scores.filter(F.col("score_global").isNotNull()).select("gare_key", "score_global")


def build_dashboard(scores: DataFrame, pairs: DataFrame, families: DataFrame,
                    punctuality: DataFrame) -> DataFrame:
    """The thirteen result sets as one long table.

    Columns: section, result, rank (NULL when unranked), key, label, value.
    """
    def rows(section, result, df, rank, key, label, value):
        return df.select(F.lit(section).alias("section"), F.lit(result).alias("result"),
                         (F.col(rank) if rank else F.lit(None)).cast("int").alias("rank"),
                         (F.col(key) if key else F.lit(None)).cast("string").alias("key"),
                         (F.col(label) if label else F.lit(None)).cast("string").alias("label"),
                         F.col(value).cast("double").alias("value"))

    ranked = rank_stations(scores)
    parts = []
    for metric in RANKED_METRICS:
        section = {"nb_familles": "tourism", "nb_poi": "tourism", "voyageurs": "ridership",
                   "places_velo": "accessibility", "score_accessibilite": "accessibility"}[metric]
        parts.append(rows(section, f"top_{metric}", ranked.filter(F.col("metric") == metric),
                          "rank", "gare_key", "nom_gare", "value"))
    parts.append(rows("tourism", "poi_by_family", families, None, None, "famille", "nb_poi"))
    parts.append(rows("ridership", "ridership_by_region", sum_ridership_by_region(scores),
                      None, None, "region", "voyageurs"))
    parts.append(rows("ridership", "punctuality_by_region", mean_punctuality_by_region(punctuality),
                      None, None, "region", "taux"))
    acc = summarize_accessibility(scores)
    parts.append(rows("accessibility", "accessibility_summary",
                      acc.select(F.explode(F.array(
                          F.struct(F.lit("nb_pmr").alias("k"), F.col("nb_pmr").cast("double").alias("v")),
                          F.struct(F.lit("nb_velo").alias("k"), F.col("nb_velo").cast("double").alias("v")),
                          F.struct(F.lit("total_velo").alias("k"), F.col("total_velo").cast("double").alias("v"))))
                          .alias("_kv")).select("_kv.k", "_kv.v"), None, None, "k", "v"))
    parts.append(rows("carbon", "top_carbon_savings", rank_carbon_savings(pairs),
                      "rank", "gare_dep_key", "trajet", "co2_evite_voiture_kg"))
    carb = summarize_carbon(pairs)
    parts.append(rows("carbon", "carbon_summary", carb.select(F.explode(F.array(
        F.struct(F.lit("nb_trajets").alias("k"), F.col("nb_trajets").cast("double").alias("v")),
        F.struct(F.lit("co2_moyen").alias("k"), F.col("co2_moyen").alias("v")),
        F.struct(F.lit("arbres_moyen").alias("k"), F.col("arbres_moyen").alias("v")))).alias("_kv"))
        .select("_kv.k", "_kv.v"), None, None, "k", "v"))
    summ = summarize_scores(scores)
    parts.append(rows("tourism", "score_summary", summ.select(F.explode(F.array(
        F.struct(F.lit("nb_above").alias("k"), F.col("nb_above").cast("double").alias("v")),
        F.struct(F.lit("total").alias("k"), F.col("total").cast("double").alias("v")))).alias("_kv"))
        .select("_kv.k", "_kv.v"), None, None, "k", "v"))
    parts.append(rows("tourism", "score_values", list_score_values(scores), None, "gare_key", None,
                      "score_global"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -------------------------------------------------------------------- jobs
def top_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    return rank_stations(ScoreTables(spark, base_dir).scores())


def top_carbon_savings(spark: SparkSession, base_dir: str) -> DataFrame:
    return rank_carbon_savings(ScoreTables(spark, base_dir).pairs())


def ridership_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return sum_ridership_by_region(ScoreTables(spark, base_dir).figures())


def punctuality_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return mean_punctuality_by_region(StationTables(spark, base_dir).fact_punctuality())


def accessibility_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return summarize_accessibility(ScoreTables(spark, base_dir).figures())


def carbon_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return summarize_carbon(ScoreTables(spark, base_dir).pairs())


def score_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return summarize_scores(ScoreTables(spark, base_dir).scores())


def score_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return list_score_values(ScoreTables(spark, base_dir).scores())


def dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """All thirteen dashboard result sets, from scores stored once for the run."""
    tables = ScoreTables(spark, base_dir)
    scores = materialize(tables.scores())
    pairs = materialize(tables.pairs(scores))
    cats = tables.proximity.pois.categories()
    families = count_pois_by_family(cats, build_category_dimension(cats))
    return build_dashboard(scores, pairs, families, tables.stations.fact_punctuality())


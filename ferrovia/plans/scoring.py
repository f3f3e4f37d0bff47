"""Station attractiveness scores and station-pair carbon.

Scores blend six percentile ranks over all stations (tourism, ridership,
accessibility, punctuality). Percentiles are computed by ``percentile_rank``,
which ranks distinct values across range partitions instead of sorting the
whole table in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ferrovia.functions import geo
from ferrovia.functions.lookups import TER_REGIONS, map_values
from ferrovia.functions.numbers import round_half_even
from ferrovia.functions.text import normalize_place_name
from ferrovia.operators.ranking import percentile_ranks
from ferrovia.session import materialize
from ferrovia.plans.proximity import ProximityTables, relative_density
from ferrovia.plans.stations import StationTables, build_peak_ridership, prefix_match

# Weights of the sub-scores.
TOURISM_WEIGHTS = {"nb_poi_relatif": 0.3, "nb_familles": 0.7}
ACCESSIBILITY_WEIGHTS = {"total_pmr_cumul": 0.5, "places_velo": 0.5}
GLOBAL_WEIGHTS = {"score_tourisme": 0.40, "score_frequentation": 0.20,
                  "score_accessibilite": 0.25, "score_regularite": 0.15}
RECENT_FROM_YEAR = 2018
# Regions with no published regional-train series always take the national mean.
NATIONAL_ONLY_REGIONS = ("Ile-de-France", "Corse")

# Station-pair carbon model.
BUSIEST_STATIONS = 100
RAIL_DETOUR = 1.2
MIN_RAIL_KM = 50.0
PAIR_FACTORS_G_PER_KM = {"train": 6.0, "voiture": 193.0, "avion": 230.0}
TREE_KG_PER_YEAR = 25.0


def regional_means(fact_punctuality: DataFrame, since_year: int = RECENT_FROM_YEAR) -> DataFrame:
    """Mean TER rate per present-day region: recent rows, else all rows of the region."""
    ter = fact_punctuality.filter((F.col("type_service") == "TER") & F.col("taux_regularite").isNotNull())
    mapped = ter.withColumn("region_now", map_values(F.col("region"), TER_REGIONS)).filter(
        F.col("region_now").isNotNull())
    recent = F.col("annee") >= since_year
    return mapped.groupBy("region_now").agg(
        F.coalesce(F.avg(F.when(recent, F.col("taux_regularite"))), F.avg("taux_regularite"))
         .alias("taux"))


def yearly_means(fact_punctuality: DataFrame) -> DataFrame:
    """Per present-day region and year: mean TER rate, months reported, trains planned and run."""
    ter = fact_punctuality.filter((F.col("type_service") == "TER") & F.col("annee").isNotNull())
    mapped = ter.withColumn("region_now", map_values(F.col("region"), TER_REGIONS)).filter(
        F.col("region_now").isNotNull())
    return mapped.groupBy(F.col("region_now").alias("region"), "annee").agg(
        F.avg("taux_regularite").alias("taux_moyen"),
        F.count("taux_regularite").alias("nb_mois"),
        F.sum("trains_programmes").alias("trains_programmes"),
        F.sum("trains_circules").alias("trains_circules"))


def assign_punctuality(stations: DataFrame, means: DataFrame) -> DataFrame:
    """Each station's regional mean by normalised region name, else the national mean."""
    national = means.agg(F.avg("taux")).scalar()
    lookup = (means.withColumn("_norm", normalize_place_name("region_now"))
                   .withColumn("_rank", F.dense_rank().over(Window.orderBy("region_now"))))
    normed = stations.withColumn("_norm", normalize_place_name("region_admin"))
    matched = prefix_match(normed, "_norm", lookup, "_norm", "taux", "_rank")
    out = normed.join(matched, "_norm", "left")
    forced = F.col("region_admin").isin(*NATIONAL_ONLY_REGIONS) | F.col("region_admin").isNull()
    return out.select("gare_key", "region_admin",
                      F.when(forced, national).otherwise(F.coalesce(F.col("taux"), national))
                       .alias("taux_regularite"))


def build_station_scores(dim: DataFrame, regions: DataFrame, density: DataFrame,
                         counts: DataFrame, peak: DataFrame, access: DataFrame,
                         punctuality: DataFrame) -> DataFrame:
    fam5 = counts.filter(F.col("rayon_km") == 5).select("gare_key", F.col("nb_familles").alias("_f"))
    base = (dim.select("gare_key", "uic", "nom_gare", "departement", "latitude", "longitude")
               .join(regions.select("uic", "region_admin"), "uic", "left")
               .join(density.select("gare_key", "nb_poi", "moy_poi_dept", "nb_poi_relatif"), "gare_key", "left")
               .join(fam5, "gare_key", "left")
               .join(peak.select("gare_key", "voyageurs"), "gare_key", "left")
               .join(access.select("gare_key", "total_pmr_cumul", "places_velo"), "gare_key", "left")
               .join(punctuality.select("gare_key", "taux_regularite"), "gare_key", "left"))
    base = base.withColumn("nb_familles", F.coalesce(F.col("_f"), F.lit(0)).cast("long")).drop("_f")
    base = materialize(base)
    metrics = ("nb_poi_relatif", "nb_familles", "voyageurs", "total_pmr_cumul", "places_velo",
               "taux_regularite")
    base = percentile_ranks(base, "gare_key", metrics, prefix="_p_")
    p = {m: F.col(f"_p_{m}") for m in metrics}
    subs = {
        "score_tourisme": sum((p[m] * w for m, w in TOURISM_WEIGHTS.items()), F.lit(0.0)),
        "score_frequentation": p["voyageurs"],
        "score_accessibilite": sum((p[m] * w for m, w in ACCESSIBILITY_WEIGHTS.items()), F.lit(0.0)),
        "score_regularite": p["taux_regularite"],
    }
    overall = sum((subs[k] * w for k, w in GLOBAL_WEIGHTS.items()), F.lit(0.0))
    scored = base.select("*", *[F.bround(v, 1).alias(k) for k, v in subs.items()],
                         F.bround(overall, 1).alias("score_global"))
    return scored.select(
        "gare_key", "uic", "nom_gare", "departement", "region_admin", "latitude", "longitude",
        "nb_poi", "nb_poi_relatif", "moy_poi_dept", "nb_familles", "voyageurs", "total_pmr_cumul",
        "places_velo", "taux_regularite", "score_tourisme", "score_frequentation",
        "score_accessibilite", "score_regularite", "score_global")


def build_pair_carbon(scores: DataFrame, n: int = BUSIEST_STATIONS) -> DataFrame:
    """Every unordered pair of the ``n`` busiest stations, the busier as origin.

    The input is cut to ``n`` rows first (a distributed top-k), so the pair
    self-join works on at most n(n-1)/2 pairs whatever the table size.
    """
    top = (scores.select("gare_key", "uic", "nom_gare", "latitude", "longitude", "voyageurs")
                 .orderBy(F.col("voyageurs").desc_nulls_last(), F.col("gare_key").asc())
                 .limit(n))
    ranked = top.withColumn("_rank", F.row_number().over(
        Window.orderBy(F.col("voyageurs").desc_nulls_last(), F.col("gare_key").asc())))
    dep = ranked.select(*[F.col(c).alias(f"d_{c}") for c in ranked.columns])
    arr = ranked.select(*[F.col(c).alias(f"a_{c}") for c in ranked.columns])
    pairs = dep.join(F.broadcast(arr), F.col("d__rank") < F.col("a__rank"))
    vol = geo.haversine_km(F.col("d_latitude"), F.col("d_longitude"), F.col("a_latitude"), F.col("a_longitude"))
    pairs = pairs.withColumn("_vol", vol).withColumn("_rail", F.col("_vol") * F.lit(RAIL_DETOUR))
    pairs = pairs.filter(F.col("_rail") >= F.lit(MIN_RAIL_KM))
    g = PAIR_FACTORS_G_PER_KM
    train = F.col("_rail") * F.lit(g["train"]) / 1000
    car = F.col("_rail") * F.lit(g["voiture"]) / 1000
    plane = F.col("_rail") * F.lit(g["avion"]) / 1000
    return pairs.select(
        F.col("d_gare_key").alias("gare_dep_key"), F.col("d_uic").alias("uic_dep"),
        F.col("d_nom_gare").alias("gare_depart"),
        F.col("a_gare_key").alias("gare_arr_key"), F.col("a_uic").alias("uic_arr"),
        F.col("a_nom_gare").alias("gare_arrivee"),
        round_half_even(F.col("_vol"), 1).alias("distance_vol_km"),
        round_half_even(F.col("_rail"), 1).alias("distance_rail_km"),
        round_half_even(train, 2).alias("co2_train_kg"),
        round_half_even(car, 2).alias("co2_voiture_kg"),
        round_half_even(plane, 2).alias("co2_avion_kg"),
        round_half_even(car - train, 2).alias("co2_evite_voiture_kg"),
        round_half_even(plane - train, 2).alias("co2_evite_avion_kg"),
        round_half_even((car - train) / F.lit(TREE_KG_PER_YEAR), 2).alias("equiv_arbres"))


class ScoreTables:
    """Scores and carbon pairs over one snapshot."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.stations = StationTables(spark, base_dir)
        self.proximity = ProximityTables(spark, base_dir, stations=self.stations)

    def punctuality(self, dim: DataFrame | None = None) -> DataFrame:
        d = dim if dim is not None else self.stations.dimension()
        stations = d.select("gare_key", "uic").join(
            self.stations.regions().select("uic", "region_admin"), "uic", "left")
        return assign_punctuality(stations, regional_means(self.stations.fact_punctuality()))

    def figures(self) -> DataFrame:
        """Place, region, ridership and accessibility of each station: what needs no points of interest."""
        st = self.stations
        dim = materialize(st.dimension())
        return (dim.select("gare_key", "uic", "nom_gare", "latitude", "longitude")
                   .join(st.regions().select("uic", "region_admin"), "uic", "left")
                   .join(build_peak_ridership(dim, st.fact_ridership(dim)).drop("uic"), "gare_key")
                   .join(st.fact_accessibility(dim).select("gare_key", "total_pmr_cumul", "places_velo"), "gare_key"))

    def scores(self) -> DataFrame:
        st = self.stations
        dim = materialize(st.dimension())
        counts = materialize(self.proximity.counts(dim, (5,)))
        peak = build_peak_ridership(dim, st.fact_ridership(dim))
        return build_station_scores(dim, st.regions(), relative_density(dim, counts), counts, peak,
                                    st.fact_accessibility(dim), self.punctuality(dim))

    def pairs(self, scores: DataFrame | None = None) -> DataFrame:
        return build_pair_carbon(scores if scores is not None else self.figures())


# -------------------------------------------------------------------- jobs
def regional_punctuality(spark: SparkSession, base_dir: str) -> DataFrame:
    return ScoreTables(spark, base_dir).punctuality()


def yearly_regional_punctuality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regional-train punctuality per present-day region and year (old region names merged)."""
    return yearly_means(StationTables(spark, base_dir).fact_punctuality())


def station_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return ScoreTables(spark, base_dir).scores()


def station_pair_carbon(spark: SparkSession, base_dir: str) -> DataFrame:
    return ScoreTables(spark, base_dir).pairs()

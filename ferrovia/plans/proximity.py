"""Station-POI proximity pairs and the per-station POI aggregates.

The pair table is produced once at the widest radius (50 km) by a grid
equi-join and carries one flag per radius. The aggregates are summed from
counts per grid cell, as there are far more pairs than stations and POIs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ferrovia.functions.lookups import OTHER_FAMILY
from ferrovia.functions.numbers import round_half_even
from ferrovia.operators.spatial import count_in_circles, flat_pairs_within
from ferrovia.plans.poi import PoiTables, build_category_dimension
from ferrovia.plans.stations import StationTables

RADII_KM = (2, 5, 20, 50)
FAMILY_RADII_KM = (5, 20, 50)
MAX_RADIUS_KM = 50.0


def build_proximity(stations: DataFrame, pois: DataFrame, radii=RADII_KM,
                    max_radius_km: float = MAX_RADIUS_KM) -> DataFrame:
    """Every station-POI pair within ``max_radius_km`` on the flat projection.

    Pairs are selected on the unrounded distance; ``distance_km`` is rounded
    to 3 decimals and the radius flags test the rounded value.
    """
    left = stations.select("gare_key", "uic", F.col("latitude").alias("lat"),
                           F.col("longitude").alias("lon"))
    right = pois.select("poi_id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    pairs = flat_pairs_within(left, right, max_radius_km, right_keys=["poi_id"])
    rounded = round_half_even(F.col("distance_km"), 3)
    return pairs.select(
        "gare_key", "uic", "poi_id", rounded.alias("distance_km"),
        *[F.when(rounded <= F.lit(float(r)), 1).otherwise(0).alias(f"dans_{r}km") for r in radii])


def poi_family_sets(categories: DataFrame, category_dim: DataFrame) -> DataFrame:
    """(poi_id, famille): a POI's non-Autre families; a POI with none is Autre."""
    # There are few categories, but several rows per POI: only the dimension may be copied to all tasks.
    fams = (categories.select("poi_id", "categorie")
                      .join(F.broadcast(category_dim.select("categorie", "famille")), "categorie")
                      .groupBy("poi_id")
                      .agg(F.collect_set(F.when(F.col("famille") != OTHER_FAMILY, F.col("famille")))
                           .alias("_fams")))
    return fams.select("poi_id", F.explode(
        F.when(F.size("_fams") > 0, F.col("_fams")).otherwise(F.array(F.lit(OTHER_FAMILY))))
        .alias("famille"))


def _pairs_by_radius(proximity: DataFrame, radii) -> DataFrame:
    within = F.filter(F.array(*[F.when(F.col(f"dans_{r}km") == 1, F.lit(r)) for r in radii]),
                      lambda r: r.isNotNull())
    return proximity.select("gare_key", "poi_id", F.explode(within).alias("rayon_km"))


def _with_families(pairs: DataFrame, families: DataFrame) -> DataFrame:
    joined = pairs.join(families, "poi_id", "left")
    return joined.withColumn("famille", F.coalesce(F.col("famille"), F.lit(OTHER_FAMILY)))


def count_pois_by_radius(proximity: DataFrame, families: DataFrame, radii=RADII_KM) -> DataFrame:
    rows = _with_families(_pairs_by_radius(proximity, radii), families)
    return rows.groupBy("gare_key", F.col("rayon_km").cast("int").alias("rayon_km")).agg(
        F.countDistinct("poi_id").alias("nb_poi"), F.countDistinct("famille").alias("nb_familles"))


def count_pois_by_family(proximity: DataFrame, families: DataFrame,
                         radii=FAMILY_RADII_KM) -> DataFrame:
    rows = _with_families(_pairs_by_radius(proximity, radii), families)
    return rows.groupBy("gare_key", F.col("rayon_km").cast("int").alias("rayon_km"), "famille").agg(
        F.countDistinct("poi_id").alias("nb_poi"))


def count_families_in_circles(stations: DataFrame, pois: DataFrame, families: DataFrame, radii) -> DataFrame:
    """POIs per station, radius and set of families, equal to counting the pairs of ``build_proximity``."""
    sets = families.groupBy("poi_id").agg(F.array_sort(F.collect_set("famille")).alias("familles"))
    points = pois.select("poi_id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon")).hint("merge").join(
        sets, "poi_id", "left").select(
        "lat", "lon", F.coalesce("familles", F.array(F.lit(OTHER_FAMILY))).alias("familles"),
        F.col("poi_id").isNotNull().cast("long").alias("nb_poi"))
    centres = stations.select("gare_key", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    counts = count_in_circles(centres, points, "gare_key", "familles", "nb_poi", radii, lambda km: round_half_even(km, 3))
    return counts.withColumn("rayon_km", F.col("radius_km").cast("int")).drop("radius_km")


def circle_counts_by_radius(stations: DataFrame, pois: DataFrame, families: DataFrame, radii=RADII_KM) -> DataFrame:
    """POIs and distinct families per station and radius."""
    return count_families_in_circles(stations, pois, families, radii).groupBy("gare_key", "rayon_km").agg(
        F.sum("nb_poi").alias("nb_poi"),
        F.size(F.array_distinct(F.flatten(F.collect_set("familles")))).cast("long").alias("nb_familles"))


def circle_counts_by_family(stations: DataFrame, pois: DataFrame, families: DataFrame,
                            radii=FAMILY_RADII_KM) -> DataFrame:
    """POIs per station, radius and family."""
    found = count_families_in_circles(stations, pois, families, radii)
    return (found.withColumn("famille", F.explode("familles")).groupBy("gare_key", "rayon_km", "famille")
                 .agg(F.sum("nb_poi").alias("nb_poi")))


def relative_density(dim: DataFrame, counts: DataFrame, radius_km: int = 5) -> DataFrame:
    """POI count within ``radius_km`` relative to the department mean (stations with POIs).

    A department with no such station falls back to the mean over all
    stations with every 0 counted as 1 (an uncorrelated scalar subquery).
    """
    at_r = counts.filter(F.col("rayon_km") == radius_km).select("gare_key", F.col("nb_poi").alias("_n"))
    base = dim.select("gare_key", "departement").join(at_r, "gare_key", "left").withColumn(
        "nb_poi", F.coalesce(F.col("_n"), F.lit(0)).cast("long")).drop("_n")
    dept = (base.filter(F.col("nb_poi") > 0).groupBy(F.col("departement").alias("_dept"))
                .agg(F.avg("nb_poi").alias("_dept_mean")))
    fallback = base.agg(F.avg(F.greatest(F.col("nb_poi"), F.lit(1)))).scalar()
    out = base.join(dept, base["departement"].eqNullSafe(dept["_dept"]), "left").drop("_dept")
    out = out.withColumn("moy_poi_dept", F.coalesce(F.col("_dept_mean"), fallback)).drop("_dept_mean")
    return out.withColumn("nb_poi_relatif", F.col("nb_poi") / F.col("moy_poi_dept")).select(
        "gare_key", "departement", "nb_poi", "moy_poi_dept", "nb_poi_relatif")


class ProximityTables:
    """Proximity pairs and POI aggregates over one snapshot."""

    def __init__(self, spark: SparkSession, base_dir: str,
                 stations: StationTables | None = None, pois: PoiTables | None = None):
        self.stations = stations or StationTables(spark, base_dir)
        self.pois = pois or PoiTables(spark, base_dir, reuse=True)

    def pairs(self, dim: DataFrame | None = None) -> DataFrame:
        d = dim if dim is not None else self.stations.dimension()
        return build_proximity(d, self.pois.silver())

    def families(self) -> DataFrame:
        cats = self.pois.categories()
        return poi_family_sets(cats, build_category_dimension(cats))

    def counts(self, dim: DataFrame | None = None, radii=RADII_KM) -> DataFrame:
        """POIs and distinct families per station and radius."""
        return circle_counts_by_radius(dim if dim is not None else self.stations.dimension(),
                                       self.pois.silver(), self.families(), radii)

    def family_counts(self, dim: DataFrame | None = None, radii=FAMILY_RADII_KM) -> DataFrame:
        """POIs per station, radius and family."""
        return circle_counts_by_family(dim if dim is not None else self.stations.dimension(),
                                       self.pois.silver(), self.families(), radii)


# -------------------------------------------------------------------- jobs
def station_poi_proximity(spark: SparkSession, base_dir: str) -> DataFrame:
    return ProximityTables(spark, base_dir).pairs()


def poi_counts_by_radius(spark: SparkSession, base_dir: str) -> DataFrame:
    return ProximityTables(spark, base_dir).counts()


def poi_family_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return ProximityTables(spark, base_dir).family_counts()


def relative_poi_density(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = ProximityTables(spark, base_dir)
    dim = tables.stations.dimension()
    return relative_density(dim, tables.counts(dim, (5,)))

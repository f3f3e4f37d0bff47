"""Stations: registry, line list, ridership, assistance, punctuality, regions,
the station dimension and its facts.

All inputs are published station statistics; they arrive as text with
drifting quality, so every numeric read goes through the lenient casts.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from ferrovia.functions.dates import parse_month
from ferrovia.functions.lookups import DEPARTMENT_REGIONS, lookup_frame
from ferrovia.functions.numbers import (normalize_trigram, pad_uic, to_int_trunc, to_number,
                                        within_bounds)
from ferrovia.functions.text import normalize_place_name
from ferrovia.operators.columns import resolve_columns, union_keys
from ferrovia.operators.dedup import first_per_key
from ferrovia.operators.ranking import sequence_key
from ferrovia.tables import read_table

RIDERSHIP_YEARS = tuple(range(2015, 2025))


# -------------------------------------------------------------- registries
def clean_passenger_stations(registry: DataFrame) -> DataFrame:
    """Padded UIC, upper-case trigram, position split at commas, France only, one row per UIC."""
    pieces = F.split(F.col("position_geographique"), ",")
    base = registry.select(
        pad_uic("code_uic", trim=True).alias("uic"), "nom_gare",
        normalize_trigram("trigramme").alias("trigramme"), "segment_drg",
        to_number(F.get(pieces, 0)).alias("latitude"),
        to_number(F.get(pieces, 1)).alias("longitude"),
        "code_commune", F.col("id_gare").cast("long").alias("id_gare"))
    base = base.filter(within_bounds(F.col("latitude"), F.col("longitude")))
    return first_per_key(base, ["uic"], [F.col("id_gare").asc_nulls_last()])


def clean_station_list(listing: DataFrame) -> DataFrame:
    """Padded UIC, WGS84 coordinates (decimal comma accepted), France only, one row per UIC."""
    base = listing.select(
        "*", pad_uic("code_uic").alias("uic"),
        to_number("y_wgs84").alias("latitude"), to_number("x_wgs84").alias("longitude"))
    base = base.filter(within_bounds(F.col("latitude"), F.col("longitude")))
    order = [F.col(c).asc_nulls_last() for c in
             ("code_ligne", "libelle", "x_wgs84", "y_wgs84", "commune", "departemen", "fret",
              "voyageurs")]
    kept = first_per_key(base, ["uic"], order)
    return kept.select("uic", "libelle", "fret", "voyageurs", "code_ligne", "commune",
                       F.col("departemen").alias("departement"), "latitude", "longitude")


def unpivot_ridership(raw: DataFrame, years: Sequence[int] = RIDERSHIP_YEARS) -> DataFrame:
    """Long format (uic, annee, total_voyageurs), positive totals only, rows not deduplicated."""
    columns = {}
    for year in years:
        match = [c for c in raw.columns if str(year) in c.lower() and "voyageur" in c.lower()]
        if match:
            columns[year] = match[0]
    long = raw.select(pad_uic("code_uic").alias("uic"), F.explode(F.array(*[
        F.struct(F.lit(year).alias("annee"), F.col(col).alias("_raw"))
        for year, col in columns.items()])).alias("_y"))
    long = long.select("uic", F.col("_y.annee").cast("int").alias("annee"),
                       to_int_trunc(F.col("_y._raw"), default=0).alias("total_voyageurs"))
    return long.filter(F.col("total_voyageurs") > 0)


def clean_assistance(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("code_uic").alias("uic_raw"), pad_uic("code_uic").alias("uic"), "nom_gare",
        parse_month("date").alias("date_mensuel"),
        to_int_trunc("total_prestations", default=0).alias("total_pmr"),
        "prestations_arrivee", "prestations_depart")


def clean_punctuality(raw: DataFrame, service: str) -> DataFrame:
    """Monthly punctuality of one service (``TER`` or ``Intercites``), numbers parsed."""
    rows = raw.filter(F.col("service") == service)
    where = [F.col("region")] if service == "TER" else [F.col("gare_depart"), F.col("gare_arrivee")]
    return rows.select(
        parse_month("date").alias("date_mois"), *where,
        to_number("taux_regularite").alias("taux_regularite"),
        to_int_trunc("trains_programmes").alias("trains_programmes"),
        to_int_trunc("trains_circules").alias("trains_circules"),
        F.lit(service).alias("type_service"))


# ----------------------------------------------------------------- regions
def prefix_match(names: DataFrame, name_col: str, lookup: DataFrame, key_col: str,
                 value_col: str, rank_col: str) -> DataFrame:
    """For each distinct non-empty name: the exact lookup entry, else the best prefix entry.

    A prefix entry is one where either string is a prefix of the other; the
    best is the smallest ``rank_col``. Both directions run as equi-joins on
    generated prefixes, never as a comparison of every name with every entry.
    Returns (name_col, value_col).
    """
    distinct = names.select(name_col).filter(
        F.col(name_col).isNotNull() & (F.col(name_col) != "")).distinct()
    entries = lookup.select(F.col(key_col).alias("_key"), F.col(value_col).alias("_value"),
                            F.col(rank_col).alias("_rank"))
    exact = distinct.join(entries, distinct[name_col] == entries["_key"]).select(
        name_col, F.lit(0).alias("_inexact"), "_rank", "_value")

    def prefixes(df, col):
        return df.withColumn("_prefix", F.explode(F.transform(
            F.sequence(F.lit(1), F.length(col)), lambda k: F.substring(F.col(col), 1, k))))

    entry_is_prefix = prefixes(distinct, name_col).join(
        entries, F.col("_prefix") == F.col("_key")).select(
        name_col, F.lit(1).alias("_inexact"), "_rank", "_value")
    name_is_prefix = distinct.join(prefixes(entries, "_key"), F.col(name_col) == F.col("_prefix")).select(
        name_col, F.lit(1).alias("_inexact"), "_rank", "_value")
    candidates = exact.unionByName(entry_is_prefix).unionByName(name_is_prefix)
    best = candidates.groupBy(name_col).agg(
        F.min(F.struct("_inexact", "_rank", "_value")).alias("_best"))
    return best.select(name_col, F.col("_best._value").alias(value_col))


def department_lookup(spark: SparkSession) -> DataFrame:
    rows = [(name, region, i) for i, (name, region) in enumerate(DEPARTMENT_REGIONS)]
    return lookup_frame(spark, rows, "departement_norm string, region_admin string, position int")


def resolve_station_regions(spark: SparkSession, stations: DataFrame) -> DataFrame:
    """Present-day region of each station from its department name, exact then prefix."""
    normed = stations.select("uic", "departement",
                             normalize_place_name("departement").alias("departement_norm"))
    regions = prefix_match(normed, "departement_norm", department_lookup(spark),
                           "departement_norm", "region_admin", "position")
    return normed.join(regions, "departement_norm", "left").select(
        "uic", "departement", "departement_norm", "region_admin")


# ---------------------------------------------------------- station dimension
def build_station_dimension(passenger: DataFrame, listing: DataFrame, stops: DataFrame,
                            bikes: DataFrame) -> DataFrame:
    lst = listing.select("uic", F.col("latitude").alias("_l_lat"), F.col("longitude").alias("_l_lon"),
                         F.col("commune").alias("_l_commune"), F.col("departement").alias("_l_dept"))
    platform = (stops.filter(F.col("uic_from_parent").isNotNull())
                     .groupBy(F.col("uic_from_parent").alias("uic"))
                     .agg(F.min("stop_id").alias("gtfs_stop_id")))
    places = bikes.select("trigramme", F.col("places_dec_2024").alias("_places"))
    # All of these grow with the network, so none is copied to every task.
    joined = (passenger.hint("merge").join(lst, "uic", "left").hint("merge").join(platform, "uic", "left")
                       .hint("merge").join(places, "trigramme", "left"))
    dim = joined.select(
        "uic", "nom_gare", "trigramme", "segment_drg",
        F.coalesce("latitude", "_l_lat").alias("latitude"),
        F.coalesce("longitude", "_l_lon").alias("longitude"),
        F.coalesce("_l_commune", F.lit("")).alias("commune"),
        F.coalesce("_l_dept", F.lit("")).alias("departement"),
        "gtfs_stop_id", F.coalesce("_places", F.lit(0)).cast("int").alias("places_velo"))
    return sequence_key(dim, [F.col("uic").asc_nulls_last()], "gare_key")


def build_fact_ridership(ridership: DataFrame, dim: DataFrame) -> DataFrame:
    return ridership.join(dim.select("uic", "gare_key", "departement"), "uic").select(
        "uic", "annee", "total_voyageurs", "gare_key", "departement")


def build_fact_accessibility(dim: DataFrame, assistance: DataFrame) -> DataFrame:
    totals = assistance.groupBy("uic").agg(F.sum("total_pmr").alias("_pmr"))
    joined = dim.join(totals, "uic", "left")
    total = F.coalesce(F.col("_pmr"), F.lit(0)).cast("long")
    return joined.select(
        "gare_key", "uic", "nom_gare", "departement", "places_velo",
        total.alias("total_pmr_cumul"),
        F.when(total > 0, 1).otherwise(0).alias("a_offre_pmr"),
        F.when(F.col("places_velo") > 0, 1).otherwise(0).alias("a_velo"))


def build_fact_punctuality(ter: DataFrame, intercity: DataFrame) -> DataFrame:
    ter_rows = ter.select("date_mois", "type_service", F.col("region").alias("perimetre"), "region",
                          "taux_regularite", "trains_programmes", "trains_circules")
    ic_rows = intercity.select(
        "date_mois", "type_service",
        F.concat("gare_depart", F.lit(" -> "), "gare_arrivee").alias("perimetre"),
        F.lit(None).cast("string").alias("region"),
        "taux_regularite", "trains_programmes", "trains_circules")
    both = ter_rows.unionByName(ic_rows)
    return both.withColumns({"annee": F.year("date_mois"), "mois": F.month("date_mois")})


def build_peak_ridership(dim: DataFrame, fact: DataFrame) -> DataFrame:
    peak = fact.groupBy("gare_key").agg(F.max("total_voyageurs").alias("_peak"))
    return dim.select("gare_key", "uic").join(peak, "gare_key", "left").select(
        "gare_key", "uic", F.coalesce(F.col("_peak"), F.lit(0)).cast("long").alias("voyageurs"))


def unmatched_platform_codes(stops: DataFrame, dim: DataFrame) -> DataFrame:
    coded = stops.filter(F.col("uic_from_parent").isNotNull()).select(
        F.col("uic_from_parent").alias("uic"), "stop_id")
    missing = coded.join(dim.select("uic"), "uic", "left_anti")
    return missing.groupBy("uic").agg(F.count(F.lit(1)).alias("nb_stops"),
                                      F.min("stop_id").alias("gtfs_stop_id"))


def build_time_dimension(spark: SparkSession, years: Sequence[int] = RIDERSHIP_YEARS,
                         month_years: tuple[int, int] = (2013, 2026)) -> DataFrame:
    """Yearly rows (NULL month), then monthly rows, keyed 1, 2, 3 ... in that order."""
    yearly = spark.createDataFrame([(y, None, "annee") for y in years],
                                   "annee int, mois int, type_grain string")
    first, last = month_years
    monthly = (spark.range(first, last + 1).select(F.col("id").cast("int").alias("annee"))
                    .withColumn("mois", F.explode(F.sequence(F.lit(1), F.lit(12))))
                    .withColumn("type_grain", F.lit("mois")))
    both = yearly.withColumn("_grain", F.lit(0)).unionByName(monthly.withColumn("_grain", F.lit(1)))
    keyed = sequence_key(both, [F.col("_grain").asc(), F.col("annee").asc(),
                                F.col("mois").asc_nulls_first()], "temps_key")
    return keyed.drop("_grain")


# ---------------------------------------- auxiliary station-side lookups
LINE_LOOKUPS = ("REGION", "STATUT", "TYPE_LIGNE", "CATLIG", "LIB_LIGNE")


def clean_bike_parking(raw: DataFrame) -> DataFrame:
    """Bike places per trigram: the first two count headers are June and December 2024."""
    lowered = resolve_columns(raw, [(("code", "gare"), "trigramme")])
    counts = [c for c in lowered.columns if "places" in c or "nombre" in c][:2]
    june = to_int_trunc(F.col(counts[0]), default=0) if counts else F.lit(0).cast("long")
    december = to_int_trunc(F.col(counts[1]), default=0) if len(counts) > 1 else F.lit(0).cast("long")
    rows = lowered.select(normalize_trigram("trigramme").alias("trigramme"),
                          june.alias("places_juin_2024"), december.alias("places_dec_2024"))
    return first_per_key(rows, ["trigramme"], [F.col("places_dec_2024").desc(),
                                               F.col("places_juin_2024").desc()])


def clean_line_attribute(raw: DataFrame, value_col: str, by_region: bool = False) -> DataFrame:
    """A line lookup keyed by integer line code; bad codes dropped, one row per key."""
    code = to_int_trunc(F.col("CODE_LIGNE") if "CODE_LIGNE" in raw.columns else F.col("code_ligne"))
    rows = raw.select(code.cast("int").alias("code_ligne"), F.col(value_col).alias(value_col.lower()))
    rows = rows.filter(F.col("code_ligne").isNotNull())
    if by_region:
        return rows.distinct()
    return first_per_key(rows, ["code_ligne"], [F.col(value_col.lower()).asc_nulls_last()])


def build_line_dimension(region: DataFrame, status: DataFrame, kind: DataFrame,
                         category: DataFrame, name: DataFrame) -> DataFrame:
    """Every line code with its sorted regions (' | '), status, type, category and name."""
    codes = union_keys([region, status, kind, category, name], "code_ligne")
    regions = region.groupBy("code_ligne").agg(
        F.array_join(F.array_sort(F.collect_set("region")), " | ").alias("region"))
    dim = (codes.join(regions, "code_ligne", "left")
                .join(status, "code_ligne", "left").join(kind, "code_ligne", "left")
                .join(category, "code_ligne", "left").join(name, "code_ligne", "left"))
    dim = dim.withColumn("lib_ligne", F.coalesce(F.col("lib_ligne"),
                                                 F.concat(F.lit("Ligne "), F.col("code_ligne").cast("string"))))
    keyed = sequence_key(dim, [F.col("code_ligne").asc()], "ligne_key")
    return keyed.select("ligne_key", "code_ligne", F.col("lib_ligne").alias("nom_ligne"), "region",
                        F.col("statut"), F.col("type_ligne"), F.col("catlig").alias("categorie_ligne"))


def clean_opening_hours(raw: DataFrame) -> DataFrame:
    """Lower-cased headers and a padded UIC; rows published twice count once."""
    lowered = raw.toDF(*[c.lower() for c in raw.columns])
    uic_col = next(c for c in lowered.columns if "uic" in c)
    return lowered.withColumn("uic", pad_uic(F.col(uic_col), trim=True)).distinct()


# ----------------------------------------------------------------- table set
class StationTables:
    """Silver and gold station tables of one snapshot."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    def passenger(self) -> DataFrame:
        return clean_passenger_stations(self.raw("station_registry"))

    def listing(self) -> DataFrame:
        return clean_station_list(self.raw("station_listing"))

    def ridership(self) -> DataFrame:
        return unpivot_ridership(self.raw("station_ridership"))

    def assistance(self) -> DataFrame:
        return clean_assistance(self.raw("station_assistance"))

    def ter(self) -> DataFrame:
        return clean_punctuality(self.raw("punctuality_monthly"), "TER")

    def intercity(self) -> DataFrame:
        return clean_punctuality(self.raw("punctuality_monthly"), "Intercites")

    def lenient_stops(self) -> DataFrame:
        from ferrovia.plans.timetable import lenient_stops
        return lenient_stops(self.raw("gtfs_stops"))

    def bikes(self) -> DataFrame:
        return clean_bike_parking(self.raw("station_bike_parking"))

    def line_lookup(self, name: str) -> DataFrame:
        """One of the published line lookups: ``code_ligne`` and a column named like the lookup."""
        rows = self.raw("line_lookups").filter(F.col("LOOKUP") == name)
        return clean_line_attribute(rows.withColumnRenamed("VALEUR", name), name, by_region=name == "REGION")

    def dimension(self) -> DataFrame:
        return build_station_dimension(self.passenger(), self.listing(), self.lenient_stops(), self.bikes())

    def regions(self) -> DataFrame:
        return resolve_station_regions(self.spark, self.listing())

    def fact_ridership(self, dim: DataFrame | None = None) -> DataFrame:
        return build_fact_ridership(self.ridership(), dim if dim is not None else self.dimension())

    def fact_accessibility(self, dim: DataFrame | None = None) -> DataFrame:
        return build_fact_accessibility(dim if dim is not None else self.dimension(), self.assistance())

    def fact_punctuality(self) -> DataFrame:
        return build_fact_punctuality(self.ter(), self.intercity())


# -------------------------------------------------------------------- jobs
def passenger_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    return StationTables(spark, base_dir).passenger()


def station_list(spark: SparkSession, base_dir: str) -> DataFrame:
    return StationTables(spark, base_dir).listing()


def ridership_long(spark: SparkSession, base_dir: str) -> DataFrame:
    return StationTables(spark, base_dir).ridership()


def assistance_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return StationTables(spark, base_dir).assistance()


def punctuality_ter(spark: SparkSession, base_dir: str) -> DataFrame:
    return StationTables(spark, base_dir).ter()


def punctuality_intercity(spark: SparkSession, base_dir: str) -> DataFrame:
    return StationTables(spark, base_dir).intercity()


def station_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return StationTables(spark, base_dir).regions()


def dim_station(spark: SparkSession, base_dir: str) -> DataFrame:
    return StationTables(spark, base_dir).dimension()


def fact_ridership(spark: SparkSession, base_dir: str) -> DataFrame:
    return StationTables(spark, base_dir).fact_ridership()


def fact_accessibility(spark: SparkSession, base_dir: str) -> DataFrame:
    return StationTables(spark, base_dir).fact_accessibility()


def fact_punctuality(spark: SparkSession, base_dir: str) -> DataFrame:
    return StationTables(spark, base_dir).fact_punctuality()


def peak_ridership(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = StationTables(spark, base_dir)
    dim = tables.dimension()
    return build_peak_ridership(dim, tables.fact_ridership(dim))


def unmatched_gtfs_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = StationTables(spark, base_dir)
    return unmatched_platform_codes(tables.lenient_stops(), tables.dimension())


def bike_parking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bike places per station trigram; of repeated counts the largest December figure stays."""
    return StationTables(spark, base_dir).bikes()


def line_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    """All line lookups as ``attribute, code_ligne, value``: one value per line, or several for regions."""
    tables = StationTables(spark, base_dir)
    parts = [tables.line_lookup(name).select(F.lit(name.lower()).alias("attribute"), "code_ligne",
                                             F.col(name.lower()).alias("value")) for name in LINE_LOOKUPS]
    return reduce(DataFrame.unionByName, parts)


def dim_line(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line with its regions, status, type, category and name, keyed from 1."""
    tables = StationTables(spark, base_dir)
    return build_line_dimension(*[tables.line_lookup(name) for name in LINE_LOOKUPS])


def opening_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Opening hours per station and weekday."""
    return clean_opening_hours(read_table(spark, base_dir, "station_opening_hours"))

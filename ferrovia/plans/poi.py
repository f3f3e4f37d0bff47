"""Points of interest: bronze load, silver table, categories, dimensions, upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ferrovia.functions import geo
from ferrovia.functions.dates import parse_iso_timestamp
from ferrovia.functions.lookups import (DETAILED_FAMILIES, EXCLUDED_CATEGORIES, GOLD_FAMILIES,
                                        OTHER_FAMILY, map_values)
from ferrovia.functions.numbers import to_number, within_bounds
from ferrovia.operators.dedup import first_per_key
from ferrovia.operators.ranking import sequence_key
from ferrovia.sources.poi_documents import FLAT_COLUMNS, flatten_documents, load_counts
from ferrovia.session import materialize, new_run_dir, spread
from ferrovia.sources.snapshot import (latest_complete_run, mark_complete, new_run, read_current,
                                       write_snapshot)
from ferrovia.tables import read_table

SILVER_COLUMNS = ["poi_id", "nom_fr", "description_fr", "email", "telephone", "commune",
                  "code_postal", "adresse", "departement", "region", "latitude", "longitude",
                  "date_maj", "date_maj_datatourisme"]


class EmptyLoadError(RuntimeError):
    """A document load found no document at all."""


def clean_pois(flat: DataFrame) -> DataFrame:
    """Typed, France-only POI rows, before choosing one row per POI.

    Keeps ``type``, ``source_file`` and any delivery column for later steps.
    """
    extra = [c for c in flat.columns if c not in FLAT_COLUMNS]
    typed = flat.select(
        F.col("id").alias("poi_id"),
        F.trim("label_fr").alias("nom_fr"),
        F.col("comment_fr").alias("description_fr"),
        F.col("contact_email").alias("email"),
        F.col("contact_telephone").alias("telephone"),
        F.trim("address_locality").alias("commune"),
        F.col("address_postalcode").alias("code_postal"),
        F.trim("address_streetaddress").alias("adresse"),
        F.trim("department_fr").alias("departement"),
        F.trim("region_fr").alias("region"),
        to_number("latitude").alias("latitude"),
        to_number("longitude").alias("longitude"),
        parse_iso_timestamp("lastupdate").alias("date_maj"),
        parse_iso_timestamp("lastupdatedatatourisme").alias("date_maj_datatourisme"),
        "type", "source_file", *extra)
    return typed.filter(within_bounds(F.col("latitude"), F.col("longitude")))


def latest_per_poi(pois: DataFrame) -> DataFrame:
    """One row per POI: latest ``date_maj`` (NULLs last), then smallest source file."""
    return first_per_key(pois, ["poi_id"], [F.col("date_maj").desc_nulls_last(),
                                            F.col("source_file").asc_nulls_last()])


def explode_categories(pois: DataFrame) -> DataFrame:
    """One row per POI and cleaned category, with its detailed family label."""
    pieces = pois.select("poi_id", F.explode(F.split(F.col("type"), ";")).alias("_piece"))
    cleaned = pieces.select("poi_id", F.replace(F.trim("_piece"), F.lit("schema:"), F.lit(""))
                            .alias("categorie"))
    kept = cleaned.filter(~F.col("categorie").isin(*EXCLUDED_CATEGORIES)
                          & (F.length("categorie") > 2))
    labelled = kept.withColumn("categorie_fr",
                               map_values(F.col("categorie"), DETAILED_FAMILIES, keep_input=True))
    return labelled.distinct()


def build_category_dimension(categories: DataFrame) -> DataFrame:
    cats = categories.select("categorie").distinct().withColumn(
        "famille", map_values(F.col("categorie"), GOLD_FAMILIES, default=OTHER_FAMILY))
    return sequence_key(cats, [F.col("categorie").asc()], "categorie_key")


def build_region_dimension(pois: DataFrame) -> DataFrame:
    regions = pois.select(F.col("region").alias("region_nom")).filter(
        F.col("region_nom").isNotNull()).distinct()
    return sequence_key(regions, [F.col("region_nom").asc()], "region_key")


def poi_families(categories: DataFrame, dim: DataFrame) -> DataFrame:
    """Each POI's distinct non-Autre families; a POI with none has the single family Autre."""
    fam = (categories.select("poi_id", "categorie")
                     .join(dim.select("categorie", "famille"), "categorie")
                     .groupBy("poi_id")
                     .agg(F.collect_set(F.when(F.col("famille") != OTHER_FAMILY, F.col("famille")))
                          .alias("_fams")))
    return fam


def count_pois_by_family(categories: DataFrame, dim: DataFrame) -> DataFrame:
    joined = categories.select("poi_id", "categorie").join(dim.select("categorie", "famille"),
                                                           "categorie")
    return (joined.filter(F.col("famille") != OTHER_FAMILY)
                  .groupBy("famille").agg(F.countDistinct("poi_id").alias("nb_poi"))
                  .orderBy(F.col("nb_poi").desc(), F.col("famille").asc()))


def build_poi_points(flat: DataFrame) -> DataFrame:
    """Map points: id, name, main type, place and point geometry; coordinates required."""
    first_type = F.replace(F.trim(F.element_at(F.split(F.col("type"), ";"), 1)),
                           F.lit("schema:"), F.lit(""))
    pts = flat.select(
        F.col("id").alias("id_poi"), F.col("label_fr").alias("nom_poi"),
        F.when(F.col("type") != "", first_type).alias("type_principal"),
        F.col("address_locality").alias("commune"), F.col("address_postalcode").alias("code_postal"),
        F.col("department_fr").alias("departement"), F.col("region_fr").alias("region"),
        to_number("latitude").alias("latitude"), to_number("longitude").alias("longitude"))
    pts = pts.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return pts.withColumn("geom", geo.point("longitude", "latitude"))


def merge_pois(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Upsert: rows keyed by ``poi_id``; the latest delivery wins entirely.

    Both inputs carry the silver columns plus ``modified_at`` and
    ``source_file``. The winner per POI has the latest ``modified_at``, then
    the greatest ``source_file``, so merging the same delivery twice changes
    nothing and the order of merges does not matter.
    """
    rows = incoming if current is None else current.unionByName(incoming)
    return first_per_key(rows, ["poi_id"], [F.col("modified_at").desc_nulls_last(),
                                            F.col("source_file").desc_nulls_last()])


class PoiTables:
    """The POI tables of one snapshot of ``poi_documents``.

    With ``reuse`` the cleaned POI table is checkpointed the first time it is
    needed, for jobs that read it several times (proximity, categories,
    families).
    """

    def __init__(self, spark: SparkSession, base_dir: str, reuse: bool = False):
        self.spark = spark
        self.base_dir = base_dir
        self.reuse = reuse
        self._silver_full = None

    def documents(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "poi_documents")

    def flat(self) -> DataFrame:
        return flatten_documents(spread(self.documents().select("source_file", "content")))

    def silver_full(self) -> DataFrame:
        if self._silver_full is None:
            full = latest_per_poi(clean_pois(self.flat()))
            self._silver_full = materialize(full) if self.reuse else full
        return self._silver_full

    def silver(self) -> DataFrame:
        return self.silver_full().select(*SILVER_COLUMNS)

    def categories(self) -> DataFrame:
        return explode_categories(self.silver_full())

    def category_dim(self) -> DataFrame:
        return build_category_dimension(self.categories())


# ------------------------------------------------------------------ jobs
def poi_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flatten every readable document; fails when no document can be loaded."""
    flat = PoiTables(spark, base_dir).flat().select(*FLAT_COLUMNS)
    if not flat.limit(1).collect():
        raise EmptyLoadError("no POI document could be loaded")
    return flat


def poi_load_report(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = PoiTables(spark, base_dir)
    report = load_counts(tables.documents().select("content"))
    if report.first()["files"] == 0:
        raise EmptyLoadError("no POI document to load")
    return report


def silver_poi(spark: SparkSession, base_dir: str) -> DataFrame:
    return PoiTables(spark, base_dir).silver()


def poi_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    return PoiTables(spark, base_dir).categories()


def dim_poi_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return PoiTables(spark, base_dir).category_dim()


def dim_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_region_dimension(PoiTables(spark, base_dir).silver())


def poi_by_family(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = PoiTables(spark, base_dir)
    cats = tables.categories()
    return count_pois_by_family(cats, build_category_dimension(cats))


def poi_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_poi_points(PoiTables(spark, base_dir).flat())


def upsert_documents(spark: SparkSession, docs: DataFrame, store_dir: str | None = None) -> DataFrame:
    """Merge delivered documents into the stored POI table, newest delivery winning.

    ``docs`` has ``source_file``, ``content`` and ``modified_at``. With
    ``store_dir`` the current complete run there is the table merged into, and
    the result is written as a new complete run (so a re-delivery leaves the
    table unchanged and nothing is rewritten in place); without it the merge
    starts from an empty table. Returns the merged table with the silver
    columns plus ``modified_at`` and ``source_file``.
    """
    incoming = clean_pois(flatten_documents(spread(docs))).select(
        *SILVER_COLUMNS, "modified_at", "source_file")
    current = None
    if store_dir is not None and latest_complete_run(spark, store_dir) is not None:
        current = read_current(spark, store_dir, "silver_poi")
    merged = merge_pois(current, incoming)
    if store_dir is None:
        return merged
    run = new_run(store_dir)
    stored = write_snapshot(merged, f"{run}/silver_poi", stamp=None, sort_by=["poi_id"])
    mark_complete(spark, run)
    return stored


def poi_upsert(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """The POI table after merging every delivered document, newest delivery winning."""
    docs = PoiTables(spark, base_dir).documents().select("source_file", "content", "modified_at")
    store = store_dir or new_run_dir(spark, "poi-store")
    return upsert_documents(spark, docs, store).select(*SILVER_COLUMNS)

"""The emission-factor base as published: a Latin-1, ';'-separated CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

# Published headers of the kept columns and their names in the factor tables.
FACTOR_HEADERS = {
    "Identifiant de l'élément": "element_id",
    "Type Ligne": "type_ligne",
    "Statut de l'élément": "statut",
    "Nom base français": "nom_fr",
    "Nom attribut français": "attribut_fr",
    "Nom frontière français": "frontiere_fr",
    "Code de la catégorie": "code_categorie",
    "Unité français": "unite_fr",
    "Source": "source",
    "Période de validité": "periode_validite",
    "Total poste non décomposé": "valeur_totale",
}


def read_factor_csv(spark: SparkSession, path: str) -> DataFrame:
    """All-text rows with readable names; an empty field stays '' (never NULL)."""
    raw = (spark.read.option("header", True).option("sep", ";").option("encoding", "ISO-8859-1")
                .option("quote", '"').option("escape", '"').option("multiLine", True)
                .option("lineSep", "\n").option("inferSchema", False).csv(path))
    kept = [F.coalesce(F.col(f"`{h}`"), F.lit("")).alias(name)
            for h, name in FACTOR_HEADERS.items() if h in raw.columns]
    return raw.select(*kept)

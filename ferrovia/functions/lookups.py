"""Fixed lookup values of the domain and helpers to use them as small frames.

Every table here has a fixed, small size that does not grow with the data,
so broadcasting it is always safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

# GTFS route_type codes and their labels; any other code is "Autre".
ROUTE_TYPE_LABELS = {0: "Tramway", 1: "Metro", 2: "Ferroviaire", 3: "Bus", 4: "Ferry"}

# POI categories that describe nothing and are dropped.
EXCLUDED_CATEGORIES = ("PlaceOfInterest", "PointOfInterest", "Thing", "")

# Tourism family of a POI category, detailed map (43 entries) used to label
# the silver category table.
DETAILED_FAMILIES = {
    "Church": "Patrimoine religieux", "Chapel": "Patrimoine religieux",
    "ReligiousSite": "Patrimoine religieux", "Cathedral": "Patrimoine religieux",
    "Castle": "Chateaux & monuments", "Palace": "Chateaux & monuments",
    "RemarkableBuilding": "Chateaux & monuments", "Monument": "Chateaux & monuments",
    "Museum": "Musees & culture", "ArtGallery": "Musees & culture",
    "CulturalSite": "Musees & culture", "Library": "Musees & culture",
    "Landform": "Nature & paysage", "NaturalHeritage": "Nature & paysage",
    "ViewPoint": "Nature & paysage", "Cave": "Nature & paysage",
    "Beach": "Plages & littoral",
    "Park": "Parcs & jardins", "ParkAndGarden": "Parcs & jardins", "Garden": "Parcs & jardins",
    "SportsAndLeisurePlace": "Loisirs & sport", "ThemePark": "Loisirs & sport",
    "Zoo": "Loisirs & sport", "Aquarium": "Loisirs & sport",
    "WalkingTour": "Randonnee & velo", "HikingRoute": "Randonnee & velo",
    "CyclingRoute": "Randonnee & velo",
    "TechnicalHeritage": "Patrimoine technique", "Lighthouse": "Patrimoine technique",
    "RemembranceSite": "Memoire & histoire", "ArcheologicalSite": "Memoire & histoire",
    "CityHeritage": "Memoire & histoire",
    "Winery": "Vignobles & terroir", "Farm": "Vignobles & terroir", "Product": "Vignobles & terroir",
    "EntertainmentAndEvent": "Evenements & spectacles", "Festival": "Evenements & spectacles",
    "LocalTouristOffice": "Services touristiques", "LocalBusiness": "Services touristiques",
    "Accommodation": "Hebergement & restauration", "Hotel": "Hebergement & restauration",
    "Restaurant": "Hebergement & restauration", "FoodEstablishment": "Hebergement & restauration",
}

# Tourism family of a POI category, gold map (28 entries) used by the category
# dimension; categories outside it are "Autre".
GOLD_FAMILIES = {
    "Church": "Patrimoine religieux", "Chapel": "Patrimoine religieux",
    "ReligiousSite": "Patrimoine religieux",
    "Castle": "Chateaux & monuments", "RemarkableBuilding": "Chateaux & monuments",
    "Monument": "Chateaux & monuments",
    "Museum": "Musees & culture", "CulturalSite": "Musees & culture", "Library": "Musees & culture",
    "Landform": "Nature & paysage", "NaturalHeritage": "Nature & paysage", "ViewPoint": "Nature & paysage",
    "Beach": "Plages & littoral",
    "Park": "Parcs & jardins", "ParkAndGarden": "Parcs & jardins",
    "SportsAndLeisurePlace": "Loisirs & sport", "ThemePark": "Loisirs & sport",
    "WalkingTour": "Randonnee & velo", "HikingRoute": "Randonnee & velo",
    "TechnicalHeritage": "Patrimoine technique", "CityHeritage": "Memoire & histoire",
    "Winery": "Vignobles & terroir", "Product": "Vignobles & terroir",
    "EntertainmentAndEvent": "Evenements & spectacles",
    "LocalTouristOffice": "Services touristiques", "LocalBusiness": "Services touristiques",
    "Accommodation": "Hebergement & restauration", "Restaurant": "Hebergement & restauration",
}
OTHER_FAMILY = "Autre"

# Present-day region of each department, as normalised names, in the order
# prefix matching tries them (96 departments, 13 regions).
DEPARTMENT_REGIONS = [
    ("AIN", "Auvergne-Rhone-Alpes"), ("ALLIER", "Auvergne-Rhone-Alpes"),
    ("ARDECHE", "Auvergne-Rhone-Alpes"), ("CANTAL", "Auvergne-Rhone-Alpes"),
    ("DROME", "Auvergne-Rhone-Alpes"), ("ISERE", "Auvergne-Rhone-Alpes"),
    ("LOIRE", "Auvergne-Rhone-Alpes"), ("HAUTE LOIRE", "Auvergne-Rhone-Alpes"),
    ("PUY DE DOME", "Auvergne-Rhone-Alpes"), ("RHONE", "Auvergne-Rhone-Alpes"),
    ("SAVOIE", "Auvergne-Rhone-Alpes"), ("HAUTE SAVOIE", "Auvergne-Rhone-Alpes"),
    ("COTE D OR", "Bourgogne-Franche-Comte"), ("DOUBS", "Bourgogne-Franche-Comte"),
    ("JURA", "Bourgogne-Franche-Comte"), ("NIEVRE", "Bourgogne-Franche-Comte"),
    ("HAUTE SAONE", "Bourgogne-Franche-Comte"), ("SAONE ET LOIRE", "Bourgogne-Franche-Comte"),
    ("YONNE", "Bourgogne-Franche-Comte"), ("TERRITOIRE DE BELFORT", "Bourgogne-Franche-Comte"),
    ("COTES D ARMOR", "Bretagne"), ("FINISTERE", "Bretagne"),
    ("ILLE ET VILAINE", "Bretagne"), ("MORBIHAN", "Bretagne"),
    ("CHER", "Centre-Val de Loire"), ("EURE ET LOIR", "Centre-Val de Loire"),
    ("INDRE", "Centre-Val de Loire"), ("INDRE ET LOIRE", "Centre-Val de Loire"),
    ("LOIR ET CHER", "Centre-Val de Loire"), ("LOIRET", "Centre-Val de Loire"),
    ("CORSE DU SUD", "Corse"), ("HAUTE CORSE", "Corse"),
    ("ARDENNES", "Grand Est"), ("AUBE", "Grand Est"), ("MARNE", "Grand Est"),
    ("HAUTE MARNE", "Grand Est"), ("MEURTHE ET MOSELLE", "Grand Est"), ("MEUSE", "Grand Est"),
    ("MOSELLE", "Grand Est"), ("BAS RHIN", "Grand Est"), ("HAUT RHIN", "Grand Est"),
    ("VOSGES", "Grand Est"),
    ("AISNE", "Hauts-de-France"), ("NORD", "Hauts-de-France"), ("OISE", "Hauts-de-France"),
    ("PAS DE CALAIS", "Hauts-de-France"), ("SOMME", "Hauts-de-France"),
    ("PARIS", "Ile-de-France"), ("SEINE ET MARNE", "Ile-de-France"), ("YVELINES", "Ile-de-France"),
    ("ESSONNE", "Ile-de-France"), ("HAUTS DE SEINE", "Ile-de-France"),
    ("SEINE SAINT DENIS", "Ile-de-France"), ("VAL DE MARNE", "Ile-de-France"),
    ("VAL D OISE", "Ile-de-France"),
    ("CALVADOS", "Normandie"), ("EURE", "Normandie"), ("MANCHE", "Normandie"),
    ("ORNE", "Normandie"), ("SEINE MARITIME", "Normandie"),
    ("CHARENTE", "Nouvelle-Aquitaine"), ("CHARENTE MARITIME", "Nouvelle-Aquitaine"),
    ("CORREZE", "Nouvelle-Aquitaine"), ("CREUSE", "Nouvelle-Aquitaine"),
    ("DORDOGNE", "Nouvelle-Aquitaine"), ("GIRONDE", "Nouvelle-Aquitaine"),
    ("LANDES", "Nouvelle-Aquitaine"), ("LOT ET GARONNE", "Nouvelle-Aquitaine"),
    ("PYRENEES ATLANTIQUES", "Nouvelle-Aquitaine"), ("DEUX SEVRES", "Nouvelle-Aquitaine"),
    ("VIENNE", "Nouvelle-Aquitaine"), ("HAUTE VIENNE", "Nouvelle-Aquitaine"),
    ("ARIEGE", "Occitanie"), ("AUDE", "Occitanie"), ("AVEYRON", "Occitanie"),
    ("GARD", "Occitanie"), ("HAUTE GARONNE", "Occitanie"), ("GERS", "Occitanie"),
    ("HERAULT", "Occitanie"), ("LOT", "Occitanie"), ("LOZERE", "Occitanie"),
    ("HAUTES PYRENEES", "Occitanie"), ("PYRENEES ORIENTALES", "Occitanie"),
    ("TARN", "Occitanie"), ("TARN ET GARONNE", "Occitanie"),
    ("LOIRE ATLANTIQUE", "Pays de la Loire"), ("MAINE ET LOIRE", "Pays de la Loire"),
    ("MAYENNE", "Pays de la Loire"), ("SARTHE", "Pays de la Loire"), ("VENDEE", "Pays de la Loire"),
    ("ALPES DE HAUTE PROVENCE", "Provence-Alpes-Cote d'Azur"),
    ("HAUTES ALPES", "Provence-Alpes-Cote d'Azur"),
    ("ALPES MARITIMES", "Provence-Alpes-Cote d'Azur"),
    ("BOUCHES DU RHONE", "Provence-Alpes-Cote d'Azur"),
    ("VAR", "Provence-Alpes-Cote d'Azur"), ("VAUCLUSE", "Provence-Alpes-Cote d'Azur"),
]

# Published regional-train region names (exact spelling) and the present-day
# region each belongs to (31 names; Ile-de-France and Corse have none).
TER_REGIONS = {
    "Alsace": "Grand Est", "Lorraine": "Grand Est", "Champagne Ardenne": "Grand Est",
    "Grand Est": "Grand Est",
    "Bourgogne": "Bourgogne-Franche-Comte", "Franche Comté": "Bourgogne-Franche-Comte",
    "Bourgogne-Franche-Comté": "Bourgogne-Franche-Comte",
    "Auvergne": "Auvergne-Rhone-Alpes", "Rhône Alpes": "Auvergne-Rhone-Alpes",
    "Auvergne-Rhône-Alpes": "Auvergne-Rhone-Alpes",
    "Basse Normandie": "Normandie", "Haute Normandie": "Normandie", "Normandie": "Normandie",
    "Centre": "Centre-Val de Loire", "Centre Val-de-Loire": "Centre-Val de Loire",
    "Nord Pas de Calais": "Hauts-de-France", "Picardie": "Hauts-de-France",
    "Hauts-de-France": "Hauts-de-France", "Etoile Amiens": "Hauts-de-France",
    "Aquitaine": "Nouvelle-Aquitaine", "Limousin": "Nouvelle-Aquitaine",
    "Poitou Charentes": "Nouvelle-Aquitaine", "Nouvelle Aquitaine": "Nouvelle-Aquitaine",
    "Languedoc Roussillon": "Occitanie", "Midi Pyrénées": "Occitanie", "Occitanie": "Occitanie",
    "Provence Alpes Côte d'Azur": "Provence-Alpes-Cote d'Azur",
    "Sud Azur": "Provence-Alpes-Cote d'Azur",
    "Bretagne": "Bretagne", "Pays-de-la-Loire": "Pays de la Loire", "Loire Océan": "Pays de la Loire",
}

# The six curated emission factors: factor id, mode, label, category,
# distance basis and source year.
CURATED_FACTORS = [
    ("43256", "tgv", "TGV", "train", "rail", 2022),
    ("43272", "intercites", "Intercites", "train", "rail", 2022),
    ("43255", "ter", "TER", "train", "rail", 2022),
    ("43809", "voiture", "Voiture moyenne", "voiture", "road", 2023),
    ("48811", "avion", "Avion court-courrier", "avion", "great_circle", 2023),
    ("43740", "autocar", "Autocar (longue distance)", "autocar", "road", 2024),
]

# Modes a journey is compared with, in order, after its own mode.
COMPARISON_MODES = ("voiture", "autocar", "avion")


def map_values(c, mapping: dict, default=None, keep_input: bool = False) -> Column:
    """Recode a column through a fixed mapping (a literal map, no join)."""
    col = F.col(c) if isinstance(c, str) else c
    items = []
    for k, v in mapping.items():
        items += [F.lit(k), F.lit(v)]
    looked_up = F.try_element_at(F.create_map(*items), col)
    if keep_input:
        return F.coalesce(looked_up, col)
    if default is not None:
        return F.coalesce(looked_up, F.lit(default))
    return looked_up


def lookup_frame(spark: SparkSession, rows, schema: str) -> DataFrame:
    """A small fixed lookup table as a DataFrame, hinted for broadcast."""
    return F.broadcast(spark.createDataFrame(rows, schema))

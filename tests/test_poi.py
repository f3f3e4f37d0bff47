"""POI documents: parsing, flattening rules, categories, families and upserts."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from ferrovia.plans import poi
from ferrovia.plans.proximity import count_pois_by_radius, poi_family_sets
from ferrovia.sources.poi_documents import flatten_documents, load_counts

# Made-up JSON-LD documents for the tests.
GOOD = {
    "@id": "poi:1", "dc:identifier": "1", "@type": ["schema:Museum", "Museum", "PointOfInterest", "ab", "Spa"],
    "rdfs:label": {"fr": ["  Musée du test  "]}, "rdfs:comment": {"fr": ["Un musée."]},
    "hasContact": [{"schema:email": ["a@example.org", "b@example.org"], "schema:telephone": "0102030405"}],
    "isLocatedAt": [{"schema:address": [{"schema:addressLocality": " Lyon ", "schema:postalCode": "69001",
                                         "schema:streetAddress": ["1 rue A", "Bât B"],
                                         "hasAddressCity": {"isPartOfDepartment": {
                                             "rdfs:label": {"fr": ["Rhône"]},
                                             "isPartOfRegion": {"rdfs:label": {"fr": ["Auvergne-Rhône-Alpes"]}}}}}],
                     "schema:geo": {"schema:latitude": 45.76, "schema:longitude": "4,83"}}],
    "lastUpdate": "2024-01-02", "lastUpdateDatatourisme": "2024-01-02T10:00:00.000Z",
}
NO_CONTACT = {"@id": "poi:2", "@type": ["Cathedral"], "rdfs:label": {"fr": ["Cathédrale"]},
              "hasContact": [{}],
              "isLocatedAt": [{"schema:address": [], "schema:geo": {"schema:latitude": 0, "schema:longitude": 0}}]}


def docs(spark, rows):
    return spark.createDataFrame(rows, "source_file string, content string, modified_at timestamp")


def test_parse_and_reject(spark):
    d = docs(spark, [("a.json", json.dumps(GOOD), None), ("b.json", "[1, 2]", None),
                     ("c.json", '{"@id": "x", ', None), ("d.json", "", None)])
    counts = load_counts(d).first()
    assert (counts.files, counts.parsed, counts.rejected) == (4, 1, 3)
    assert [r.source_file for r in flatten_documents(d).collect()] == ["a.json"]


def test_flatten_rules(spark):
    d = docs(spark, [("a.json", json.dumps(GOOD), None), ("b.json", json.dumps(NO_CONTACT), None),
                     ("c.json", json.dumps({"@id": "poi:3"}), None)])
    rows = {r.id: r for r in flatten_documents(d).collect()}
    a, b, c = rows["poi:1"], rows["poi:2"], rows["poi:3"]
    assert a.type == "schema:Museum; Museum; PointOfInterest; ab; Spa"
    assert a.contact_email == "a@example.org; b@example.org" and a.contact_telephone == "0102030405"
    assert a.address_streetaddress == "1 rue A; Bât B" and a.department_fr == "Rhône"
    assert a.region_fr == "Auvergne-Rhône-Alpes" and a.latitude == "45.76" and a.longitude == "4,83"
    assert b.contact_email == "" and b.contact_telephone == "" and b.address_locality is None
    assert b.latitude == "0"
    assert c.contact_email is None and c.type == "" and c.label_fr is None


def test_silver_and_categories(spark):
    d = docs(spark, [("a.json", json.dumps(GOOD), None), ("b.json", json.dumps(NO_CONTACT), None)])
    silver = poi.latest_per_poi(poi.clean_pois(flatten_documents(d)))
    rows = silver.collect()
    assert [r.poi_id for r in rows] == ["poi:1"]  # (0, 0) lies outside France
    assert rows[0].nom_fr == "Musée du test" and rows[0].commune == "Lyon" and rows[0].longitude == 4.83
    cats = {(r.categorie, r.categorie_fr) for r in poi.explode_categories(silver).collect()}
    assert cats == {("Museum", "Musees & culture"), ("Spa", "Spa")}


def test_category_dimension_and_families(spark):
    cats = spark.createDataFrame([("p1", "Museum", "x"), ("p2", "Cathedral", "x"), ("p2", "Hotel", "x")],
                                 "poi_id string, categorie string, categorie_fr string")
    dim = {r.categorie: (r.categorie_key, r.famille) for r in poi.build_category_dimension(cats).collect()}
    assert dim == {"Cathedral": (1, "Autre"), "Hotel": (2, "Autre"), "Museum": (3, "Musees & culture")}
    fams = {(r.poi_id, r.famille) for r in poi_family_sets(cats, poi.build_category_dimension(cats)).collect()}
    assert fams == {("p1", "Musees & culture"), ("p2", "Autre")}


def test_counts_one_museum_one_cathedral_within_2km(spark):
    pairs = spark.createDataFrame([(1, "p1", 1, 1, 1, 1), (1, "p2", 1, 1, 1, 1)],
                                  "gare_key bigint, poi_id string, dans_2km int, dans_5km int, dans_20km int, dans_50km int")
    fams = spark.createDataFrame([("p1", "Musees & culture"), ("p2", "Autre")], "poi_id string, famille string")
    got = {(r.rayon_km, r.nb_poi, r.nb_familles) for r in count_pois_by_radius(pairs, fams).collect()}
    assert got == {(2, 2, 2), (5, 2, 2), (20, 2, 2), (50, 2, 2)}


def test_upsert_is_idempotent_and_order_free(spark):
    cols = "poi_id string, nom_fr string, modified_at timestamp, source_file string"
    import datetime as dt
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    first = spark.createDataFrame([("a", "old", t1, "f1"), ("b", "only", t1, "f1")], cols)
    second = spark.createDataFrame([("a", "new", t2, "f2")], cols)
    once = poi.merge_pois(poi.merge_pois(None, first), second)
    twice = poi.merge_pois(once, second)
    reverse = poi.merge_pois(poi.merge_pois(None, second), first)
    as_set = lambda df: {(r.poi_id, r.nom_fr) for r in df.collect()}
    assert as_set(once) == as_set(twice) == as_set(reverse) == {("a", "new"), ("b", "only")}


def test_upsert_into_store(spark, scratch):
    import datetime as dt
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    old = dict(GOOD, **{"rdfs:label": {"fr": ["Ancien nom"]}})
    first = docs(spark, [("a.json", json.dumps(old), t1), ("b.json", json.dumps(NO_CONTACT), t1)])
    poi.upsert_documents(spark, first, scratch)
    again = poi.upsert_documents(spark, first, scratch)
    assert [(r.poi_id, r.nom_fr) for r in again.collect()] == [("poi:1", "Ancien nom")]
    newer = docs(spark, [("c.json", json.dumps(GOOD), t2)])
    after = poi.upsert_documents(spark, newer, scratch)
    assert [(r.poi_id, r.nom_fr, r.source_file) for r in after.collect()] == [("poi:1", "Musée du test", "c.json")]

"""Text matching on skewed names: bounded groups, and the same pairs as comparing everything."""

from __future__ import annotations

from pyspark.sql import functions as F

from ferrovia.functions.text import contains_text
from ferrovia.operators.matching import gram_index, match_text


def test_frequent_grams_are_split(spark):
    names = spark.range(3000).select(F.concat(F.lit("Gare de Été "), F.col("id")).alias("name"))
    odd = [("",), (None,), ("ga",), ("Gare de Été 7",), ("100% _x",), ("İstanbul",)]
    names = names.union(spark.createDataFrame(odd, "name string"))
    index, sizes = gram_index(names, "name", part_rows=100)
    groups = index.groupBy("_gram", "_part").count()
    assert sizes.agg(F.max("_names")).first()[0] > 3000
    assert groups.agg(F.max("count")).first()[0] < 200
    texts = ["gare", "ÉTÉ 12", "été 29%9", "%", "_", "", "zzz", "gare de paris", "e d", "299", None, "GA", "100%"]
    requests = spark.createDataFrame(list(enumerate(texts)) + [(99, "299")], "id int, text string")
    found = match_text(requests, "text", names, "name", part_rows=100)
    every = requests.join(names, contains_text(F.col("name"), F.col("text")))

    def counted(pairs):
        return sorted(map(tuple, pairs.groupBy("id", "name").count().collect()))

    assert counted(found) == counted(every)


def test_smallest_match_only(spark):
    names = spark.createDataFrame([("Lyon B", 1), ("Lyon A", 2), ("Lyon A", 3), ("Paris", 4)], "name string, id int")
    texts = spark.createDataFrame([(1, "lyon"), (2, "PAR"), (3, "x")], "rid int, t string")
    assert {(r.rid, r.id) for r in match_text(texts, "t", names, "name", smallest=True).collect()} == {(1, 2), (1, 3), (2, 4)}

"""License notices in texts: exact phrases, and passages that contain most of a known notice.

The second is a set-similarity join of text blocks with a few templates. Blocks overlap and have twice
as many words as the longest notice, so each notice lies in one of them, wrapped or not. Template words
are ordered by their frequency in the corpus. A block that holds enough of a template
must hold one of its rarest words (prefix filter), have enough words (length filter) and
have enough words left after the shared one in both orders (positional filter); the
pairs left are counted exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrovia.tables import read_table

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Usual notices, in lower case and without punctuation, and their labels.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "you may not use this file except in compliance with the license": "apache-2.0",
    "licensed under the gnu general public license version 3": "gpl-3.0",
    "this program is free software you can redistribute it and or modify it under the terms": "gpl",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "subject to the terms of the mozilla public license": "mpl",
}


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit(_WORD), F.lit(0))


def _blocks(words: Column, size: int) -> Column:
    """Overlapping blocks of ``2 * size`` words: any ``size`` words in a row lie in one of them."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words), F.lit(1)), F.lit(size))
    return F.transform(starts, lambda start: F.slice(words, start, 2 * size))


def _places(words: Column, phrase: str) -> Column:
    """Word places at which a phrase starts."""
    parts = phrase.split()

    def start(word: Column, place: Column) -> Column:
        found = word == parts[0]
        for k, part in enumerate(parts[1:], 1):
            found = found & (F.get(words, place + k) == part)
        return F.when(found, place)

    return F.filter(F.transform(words, start), lambda place: place.isNotNull())


def _template_table(docs: DataFrame, notices: dict[str, str], threshold: float) -> tuple[dict[str, int], list[tuple]]:
    """Ranks of template words, rarest in the corpus first, and a row for each word of a template's prefix."""
    vocabulary = sorted({w for notice in notices for w in notice.split()})
    counts = {r["word"]: r["count"] for r in docs.select(F.explode_outer("words").alias("word"))
              .filter(F.col("word").isin(vocabulary)).groupBy("word").count().collect()}
    ranks = {w: i for i, w in enumerate(sorted(vocabulary, key=lambda w: (counts.get(w, 0), w)))}
    rows = []
    for notice, label in notices.items():
        own = sorted({ranks[w] for w in notice.split()})
        needed = math.ceil(threshold * len(own) - 1e-9)
        rows += [(rank, place, needed, own, label) for place, rank in enumerate(own[:len(own) - needed + 1])]
    return ranks, rows


def find_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                  threshold: float = 0.8, text_column: str = "text") -> DataFrame:
    """Scan whole texts for license phrases and notices.

    Keeps all columns but the text and adds ``n_words``; ``n_base``, the places where a phrase stands;
    ``first_word`` and ``last_word``, the first and last of them (else null); ``base_labels``;
    ``labels``, which adds those of notices of which a block of words holds ``threshold`` of the words; and ``score``, 1 with a phrase, else the largest share found of a notice (0: none that meets the
    threshold). Labels are distinct, sorted and joined by commas. A null text is an empty one. Columns
    of these names are replaced.
    """
    spark = docs.sparkSession
    made = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    kept = [c for c in docs.columns if c not in (text_column, *made)]
    text = F.coalesce(text_column, F.lit(""))
    ranks, rows = _template_table(docs.select(_words(text).alias("words")), notices, threshold)
    templates = F.broadcast(spark.createDataFrame(
        rows, "word int, place int, needed int, template array<int>, label string"))
    rank = F.create_map(*[F.lit(x) for pair in ranks.items() for x in pair])
    names = {r: w for w, r in ranks.items()}
    telling = F.array(*[F.lit(names[r]) for r in sorted({row[0] for row in rows})])

    def ranked(block: Column) -> Column:
        known = F.filter(F.array_distinct(block), lambda w: F.array_contains(F.map_keys(rank), w))
        return F.array_sort(F.transform(known, lambda w: rank[w]))

    longest = max((len(notice.split()) for notice in notices), default=1)
    last_words = sorted({p.split()[-1] for p in phrases})
    split = docs.select(F.monotonically_increasing_id().alias("scan_row"), F.struct(*kept).alias("scan_kept"),
                        _words(text).alias("words"))
    places = F.array(*[F.struct(_places(F.col("words"), p).alias("at"), F.lit(label).alias("label"))
                       for p, label in phrases.items()])
    found = split.select(
        "scan_row", "scan_kept", F.size("words").cast("long").alias("n_words"),
        F.when(F.arrays_overlap("words", F.array(*map(F.lit, last_words))),
               F.filter(places, lambda p: F.size(p["at"]) > 0)).alias("hits"),
        F.when(F.arrays_overlap("words", telling),
               F.filter(F.transform(_blocks(F.col("words"), longest), ranked), lambda b: F.size(b) > 0)).alias("blocks"))
    pairs = (found.withColumn("block", F.explode_outer("blocks")).drop("blocks")
             .select("*", F.posexplode_outer("block").alias("block_place", "word"))
             .join(templates, "word", "left"))
    left = F.least(F.size("template") - F.col("place"), F.size("block") - F.col("block_place"))
    overlap = F.when(left >= F.col("needed"), F.size(F.array_intersect("block", "template")))
    share = F.when(overlap >= F.col("needed"), overlap / F.size("template"))
    grouped = (pairs.withColumn("share", share).groupBy("scan_row").agg(
        F.first("scan_kept").alias("scan_kept"), F.first("n_words").alias("n_words"), F.first("hits").alias("hits"),
        F.collect_set(F.when(F.col("share").isNotNull(), F.col("label"))).alias("notice_labels"),
        F.max("share").alias("share")))
    hits = F.coalesce("hits", F.array().cast("array<struct<at:array<int>,label:string>>"))
    starts = F.flatten(F.transform(hits, lambda h: h["at"]))
    labels = F.transform(hits, lambda h: h["label"])
    return grouped.select(
        "scan_kept.*", "n_words", F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(labels)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(labels, "notice_labels")), ",").alias("labels"),
        F.when(F.size(starts) > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return find_licenses(read_table(spark, data_dir, "documents", ["doc_id", "text"]))

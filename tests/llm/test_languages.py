"""Accuracy on held-out documents, rejection, and odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from ferrovia.llm import languages


def test_held_out_accuracy(spark, sf001):
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    got = languages.document_languages(spark, sf001)
    assert got.count() == truth.count()
    unseen = got.filter("held_out").join(truth.filter("lang is not null"), "doc_id")
    assert unseen.count() > 250 and unseen.filter("lang = lang_pred").count() / unseen.count() > 0.97
    assert got.filter("score < 0 or score > 1 or score is null").count() == 0


def test_prediction_depends_on_the_text_alone_and_rejects(spark):
    rows = [("der die und schön", "de"), ("the and with that", "en"), ("the thing there", "en"), ("und nicht auch", "de"),
            (None, "de"), ("unlabelled", None)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    model = languages.fit_languages(docs)
    odd = spark.createDataFrame([("the that", 1), (None, 2), ("", 3), ("12 --", 4), ("漢字", 5), ("the that", 6),
                                 ("und die " * 50_000, 7)], "text string, score int").repartition(1)
    got = languages.identify_languages(odd, model).select("lang_pred", "accepted").collect()
    alone = languages.identify_languages(odd.repartition(7), model).select("lang_pred", "accepted").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, alone)) == sorted(
        [("en", True), ("en", True), ("de", True), ("und", False), ("und", False), ("und", False),
         next(tuple(r) for r in got if r.lang_pred != "und" and not r.accepted)])
    assert languages.identify_languages(odd.filter(F.lit(False)), model).collect() == []

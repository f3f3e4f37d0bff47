"""Held-out accuracy of toxicity grades, and odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from ferrovia.llm import toxicity


def test_unseen_documents(spark, data_root):
    learned = str(data_root / "sf0.1")
    model = toxicity.fit_toxicity(spark.read.parquet(f"{learned}/documents.parquet").filter("doc_id % 2 = 0"),
                                  spark.read.parquet(f"{learned}/labels.parquet"))
    unseen = spark.read.parquet(f"{learned}/documents.parquet").filter("doc_id % 2 = 1").select("doc_id", "text")
    labels = spark.read.parquet(f"{learned}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    got = toxicity.grade_toxicity(unseen, model).join(labels, "doc_id").toPandas()
    truth = got["label"] == 1
    # 2,000 labels teach most telling words; some labelled texts hold none at all.
    assert (got["toxic"] & truth).sum() / truth.sum() > 0.9
    assert (got["toxic"] & ~truth).sum() / (~truth).sum() < 0.015
    assert got["severity"].between(0, 2).all()


def test_odd_rows_and_missing_examples(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (None, "fine words", None), (2, "again", "z")],
                                 "doc_id long, text string, toxic string")
    none = spark.createDataFrame([(1, None), (2, 0)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, none)
    got = toxicity.grade_toxicity(docs, model).collect()
    assert len(got) == 4 and not any(r.toxic for r in got) and max(r.severity for r in got) < 1e-6
    assert toxicity.grade_toxicity(docs.filter("doc_id = 9"), model).collect() == []


def test_thresholds_order_the_grades():
    import numpy as np
    grades = np.repeat([0, 1, 2], 50)
    owner = np.flatnonzero(grades > 0)
    feature = np.where(grades[owner] == 2, 1, 0)
    weights, thresholds = toxicity._fit(owner, feature, np.array([2.0, 4.0]), grades)
    assert thresholds[0] <= thresholds[1] and 0 < weights[0] < weights[1]

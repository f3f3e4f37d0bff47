"""Repeated-passage removal against a direct search of all windows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ferrovia.llm.substrings import remove_repeated_passages


def brute_force(docs: list[tuple], window: int) -> dict:
    seen, out = set(), {}
    for key, text in sorted(docs, key=lambda d: d[0]):
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - window + 1):
            run = tuple(words[i:i + window])
            if run in seen:
                gone.update(range(i, i + window))
            seen.add(run)
        out[key] = (len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode())
    return out


def made_up_documents(rng: random.Random) -> list[tuple]:
    """Random words with copied passages, copies with changed words, and odd texts."""
    vocabulary = [f"w{i}é" for i in range(60)]
    passages = [rng.choices(vocabulary, k=rng.randint(15, 60)) for _ in range(5)]
    docs = []
    for key in range(150):
        words = rng.choices(vocabulary, k=rng.randint(0, 80))
        for _ in range(rng.randint(0, 2)):
            at = rng.randint(0, len(words))
            words[at:at] = rng.choice(passages)
        docs.append((key, rng.choice([" ", "\n", " \t"]).join(words)))
    docs += [(200 + i, docs[7][1]) for i in range(30)]
    return docs + [(300, None), (301, ""), (302, "un " * 100), (303, "un " * 40 + "deux " * 50), (304, "a b " * 30)]


def test_matches_direct_search(spark):
    docs = made_up_documents(random.Random(5))
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(7)
    for options in ({}, {"frequent_anchor": 2, "group_rows": 10}):
        got = {r.doc_id: (r.n_words, r.n_removed, r.text)
               for r in remove_repeated_passages(frame, respace=True, **options).collect()}
        assert got == brute_force(docs, 20)


def test_frequent_passages_with_many_batches_in_a_partition(spark):
    docs = made_up_documents(random.Random(6))
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(rows)
    spark.conf.set(rows, 4)
    try:
        for frequent_anchor in (6, 12, 24):
            got = {r.doc_id: (r.n_words, r.n_removed, r.text)
                   for r in remove_repeated_passages(frame, respace=True, frequent_anchor=frequent_anchor).collect()}
            assert got == brute_force(docs, 20)
    finally:
        spark.conf.set(rows, before)


def test_repeated_rows_null_ids_extra_columns_and_no_rows(spark):
    text = " ".join(f"x{i}" for i in range(30))
    rows = [(1, text, "a", 5), (1, text, "b", 6), (None, text, None, 7), (2, "short", "d", 8)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, id string, n_words int")
    got = sorted((r.id or "-", r.n_words, r.n_removed) for r in remove_repeated_passages(frame).collect())
    assert got == [("-", 30, 30), ("a", 30, 0), ("b", 30, 0), ("d", 1, 0)]
    spaced = spark.createDataFrame([(1, " a\n b "), (2, None)], "doc_id long, text string")
    assert sorted(r.text or "" for r in remove_repeated_passages(spaced).collect()) == ["", " a\n b "]
    assert remove_repeated_passages(frame.filter(F.lit(False))).collect() == []

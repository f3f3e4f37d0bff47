"""Components of similar documents against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ferrovia.llm.similar_texts import connected_components, document_components, keep_one_of_similar, similar_documents


def all_pairs(docs: list[tuple], size: int, percent: int) -> dict:
    sets = {}
    for key, text in docs:
        words = (text or "").encode().lower().split()
        sets[key] = ({tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if len(words) >= size
                     else {tuple(words)} if words else set())
    component = {key: key for key in sets}
    keys = sorted(sets)
    changed = True
    near = [(a, b) for i, a in enumerate(keys) for b in keys[i + 1:] if sets[a] and sets[b]
            and 10 * min(len(sets[a]), len(sets[b])) >= percent * max(len(sets[a]), len(sets[b])) / 10
            and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in near:
            low = min(component[a], component[b])
            changed |= component[a] != low or component[b] != low
            component[a] = component[b] = low
    return {key: (len(sets[key]), component[key]) for key in sets}


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_chains_copies_and_odd_texts(spark, size, percent):
    rng = random.Random(size)
    vocabulary = [f"W{i}" for i in range(300)]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(0, 120)))) for i in range(100)]
    for start in (100, 400):  # families of made-up copies, each a small change away from an earlier one
        family = [rng.choices(vocabulary, k=150)]
        for i in range(150):
            words = list(rng.choice(family))
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            family.append(words)
            docs.append((start + i, " ".join(words)))
    docs += [(900, None), (901, ""), (902, "one two"), (903, "ONE  two"), (904, "é " * 300), (905, "é é é é é é")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(frame, size, percent, group_rows=50).collect()}
    assert got == all_pairs(docs, size, percent)


def test_given_documents(spark, sf001):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in document_components(spark, sf001).collect()}
    assert got == all_pairs(docs, 3, 90)


def test_components_of_a_long_chain_and_kept_rows(spark):
    chain = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {r.component for r in connected_components(chain).collect()} == {0}
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(5, text, 1), (3, text + " end", 2), (3, text + " end", 3), (None, text, 4), (8, None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rep int")
    kept = keep_one_of_similar(docs).collect()
    assert sorted((r.doc_id or 0) for r in kept) == [0, 3, 8] and len(kept[0]) == 3
    assert keep_one_of_similar(docs.filter("rep > 9")).collect() == []

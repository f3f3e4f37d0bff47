"""Ranked search against direct scoring of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from ferrovia.llm.lexical_search import rank_documents


def _terms(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def direct(docs: list[tuple], items: list[tuple], top: int) -> list[tuple]:
    counted = [(i, Counter(_terms(text))) for i, text in docs if i is not None and _terms(text)]
    n_docs, n_terms = len(counted), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    asked: dict = {}
    for item, text in items:
        asked.setdefault(item, set()).update(_terms(text))
    result = []
    for item, terms in asked.items():
        scores = []
        for i, c in counted:
            m = 50 + 50 * c.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in terms if c[t])
            scores += [(-score, i)] if score else []
        result += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top], 1)]
    return result


def test_matches_direct_scores(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)] + ["É", "the", "42"]
    weights = [1 / (i + 1) for i in range(303)]
    texts = [" ".join(rng.choices(words, weights, k=rng.randrange(1, 60))) for _ in range(600)]
    docs = [(i, t) for i, t in enumerate(texts)] + [(1000 + i, texts[7]) for i in range(90)]
    docs += [(2000, None), (2001, ""), (2002, " -- "), (None, "w1 w2"), (5, texts[5]), (5, "w250 unlike the first"),
             (2003, "The-w3_W4\x7fé " * 4000)]
    items = [(i, " ".join(rng.choices(words, k=12)) + " the w1") for i in range(12)]
    items += [(20, texts[7]), (21, None), (22, "none known"), (23, ""), (3, "w0 w2"), (None, "W5 É")]
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, item_id string").repartition(3)
    asked = spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, term string")
    got = rank_documents(table, asked, top=10, block_rows=100, party_items=5, rare=(0.01, 0.1))
    key = str
    assert sorted(map(tuple, got.collect()), key=key) == sorted(direct(docs, items, 10), key=key)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert rank_documents(docs.limit(0), items).collect() == []
    assert rank_documents(docs, items.limit(0)).collect() == []

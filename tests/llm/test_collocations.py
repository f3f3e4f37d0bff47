"""Collocations against a direct count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

from ferrovia.llm.collocations import mine_collocations


def direct(rows: list[tuple], threshold: int, longest: int, top: int) -> list[tuple]:
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts.setdefault(lang, Counter()).update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= threshold}
        kept = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and 2 * b >= a and any(q[i:i + len(p)] == p for i in range(len(q)))
                   for q, b in frequent.items()):
                continue
            score, k = min((10**6 * a * a // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        result += [(lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
                   for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1)]
    return sorted(result)


def _rows(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    words = ["New", "york", "big", "É", "é", "the", "of", "apple", "z z", "\U0001F600"]
    texts = ["".join(rng.choices(words, [9, 9, 5, 1, 1, 9, 5, 3, 1, 1])[0] + rng.choice([" ", "  ", "\t", " ", ". ", "\r\n"])
                     for _ in range(rng.randrange(40))) for _ in range(150)]
    odd = [None, "", " . ", "the", "late words " * 30, "rare pair here\n" * 12]
    return [(rng.choice(["en", "fr", None, "und", ""]), t) for t in texts + texts[:30] + odd]


def test_matches_direct_count(spark):
    for seed, longest, shards, slots in [(1, 3, 2, 1 << 20), (2, 4, 3, 1 << 15)]:
        rows = _rows(seed)
        docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n int, phrase string").repartition(5)
        got = mine_collocations(docs, threshold=5, longest=longest, top=40, shards=shards, slots=slots)
        assert sorted(map(tuple, got.collect())) == direct(rows, 5, longest, 40)


def test_empty_table(spark):
    assert mine_collocations(spark.createDataFrame([], "lang string, text string")).collect() == []

"""License scans against a direct search in Python."""

from __future__ import annotations

import re

from ferrovia.llm.licenses import NOTICES, PHRASES, find_licenses


def direct(text: str | None) -> tuple:
    def words(part: str) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), part))

    own, starts, labels = words(text or ""), [], set()
    for phrase, label in PHRASES.items():
        parts = phrase.split()
        at = [i for i in range(len(own)) if own[i:i + len(parts)] == parts]
        starts += at
        labels |= {label} if at else set()
    longest = max(len(notice.split()) for notice in NOTICES)
    blocks = {frozenset(own[a:a + 2 * longest]) for a in range(0, len(own), longest)}
    noticed = {label for notice, label in NOTICES.items() for block in blocks
               if len(block & set(notice.split())) >= 0.8 * len(set(notice.split())) - 1e-9}
    return (len(own), len(starts), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(labels)), ",".join(sorted(labels | noticed)))


def test_matches_direct_search(spark, sf001):
    odd = [None, "", "MIT\nLicense mit license", "The İ MIT-License, apache  license. Apache License",
           "general public\tlicense GENERAL PUBLIC license", "Licensed under the ApacheX License, Version 2.0",
           "licensed under gnu public license version 3 the", "released under the MIT", "mit " * 5000 + "license",
           "Licensed under CC BY-NC 4.0. é²"]
    rows = [(i, t, "kept") for i, t in enumerate(odd)] + [(3, odd[3], None), (None, odd[2], "no id")]
    rows += [(r.doc_id, r.text, "file") for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string").withColumnRenamed("score", "labels_")
    got = find_licenses(docs).collect()
    fields = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels")
    key = str
    assert sorted(((r.doc_id, r.labels_, *(r[f] for f in fields)) for r in got), key=key) == sorted(
        ((i, other, *direct(t)) for i, t, other in rows), key=key)
    assert all(0 <= r.score <= 1 and (r.score > 0) == (r.labels != "") for r in got)
    assert find_licenses(docs.filter("doc_id = -1")).collect() == []


def test_wrapped_notices(spark):
    texts = ["Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided",
             " * Permission is hereby granted, free of\n * charge, to any person\n *\n * obtaining a copy of this software",
             "Redistribution and use\n" + "in other words\n" * 20 + "with or without modification are permitted"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.labels, r.score) for r in find_licenses(docs).collect()}
    assert got == {0: ("bsd", 1.0), 1: ("mit", 1.0), 2: ("", 0.0)}


def test_scattered_words_are_no_notice(spark):
    notice = next(notice for notice, label in NOTICES.items() if label == "bsd").split()
    far = " ".join(f"{word} " + "other words " * 100 for word in notice)
    near = "x " * 7 + " ".join(notice)
    docs = spark.createDataFrame([(1, far), (2, near), (3, near.replace(" ", "\n"))], "doc_id long, text string")
    got = {r.doc_id: r.labels for r in find_licenses(docs).collect()}
    assert got == {1: "", 2: NOTICES[" ".join(notice)], 3: NOTICES[" ".join(notice)]}

"""Packed sequences hold every token once, without gaps, in about as few sequences as possible."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ferrovia.llm import packing

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def tokenizer():
    found = Tokenizer.from_file(VOCABULARY)
    found.encode_special_tokens = True
    return found


def test_pieces_hold_the_tokenizer_ids(spark, tokenizer):
    texts = [None, "", "Don't stop, it's 12.5% off.", "É é İX ﬁ ,. a., b.. <|endoftext|>\x1c x", "a" * 5000,
             "word, " * 900, "日本語 текст ... \n\n\t'll ''s"]
    rows = list(enumerate(texts)) + [(2, texts[2]), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("length", F.lit("x"))
    got = defaultdict(list)
    for r in packing.token_pieces(docs, VOCABULARY, length=64, keep_ids=True).collect():
        assert zlib.crc32(np.array(r.ids, np.uint32).tobytes()) == r.ids_crc32 and len(r.ids) == r.length <= 64
        got[r.doc_id].append((r.piece, r.start, r.ids))
    assert len(got[2]) == 2 and len(got[None]) == 1
    for key, text in enumerate(texts):
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        pieces = sorted(got[key])[:None if key != 2 else 1]
        assert [p[1] for p in pieces] == list(range(0, len(expected), 64))
        assert [i for p in pieces for i in p[2]] == expected


def test_sequences_are_gapless_and_few(spark):
    rng = np.random.default_rng(2)
    sizes = np.minimum(rng.lognormal(6, 1, 3000).astype(int) + 1, 2048)
    frame = spark.createDataFrame([(i, int(s)) for i, s in enumerate(sizes)], "doc_id long, length long")
    packed = packing.pack_pieces(frame, 2048, shard_pieces=1000).toPandas().sort_values(["sequence_id", "offset"])
    assert sorted(packed["doc_id"]) == list(range(3000))
    for _, group in packed.groupby("sequence_id"):
        ends = group["length"].cumsum()
        assert group["offset"].tolist() == [0, *ends[:-1]] and ends.iloc[-1] <= 2048
    assert packed["sequence_id"].nunique() <= -(-sizes.sum() // 2048) + 3
    assert packing.pack_pieces(frame.filter("doc_id < 0")).collect() == []


def test_crossover_keeps_every_piece_within_capacity():
    rng = np.random.default_rng(3)
    lengths = rng.integers(300, 1400, 200)
    best = packing._evolve(lengths, [], 2048, 1, population=4, children=40)
    first = np.empty(200, dtype=np.int64)
    packing._best_fit(np.argsort(-lengths), lengths.tolist(), first, [], 2048)
    assert np.bincount(best, weights=lengths).max() <= 2048
    assert packing._quality(best, lengths) >= packing._quality(first, lengths)

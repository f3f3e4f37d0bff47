"""Encoding against the tiktoken library, and exact round trips."""

from __future__ import annotations

import base64
import os
import random
from pathlib import Path

import numpy as np
import pytest
import tiktoken

from ferrovia.llm import byte_pairs
from ferrovia.llm.words import RememberedIds, find_words

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def library():
    lines = Path(VOCABULARY).read_bytes().splitlines()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def made_up_texts(rng: random.Random) -> list[str]:
    """Random mixtures of what the split pattern tells apart, made up for this test."""
    parts = ["'", "'s", "'re", "'ll", "'v", " ", "  ", "\n", "\t ", " ", "é", "the", "Word", "12", "²", "...", "日本",
             "🙂", "l", "e", "　", "\x1c", "́", "s't", "aaaa", "<|endoftext|>", "\r\n", "ﬁ", "Ⅷ"]
    return ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(3000)]


def test_ids_equal_the_library(library):
    encoder = byte_pairs.ByteEncoder(Path(VOCABULARY).read_bytes())
    texts = [*made_up_texts(random.Random(1)), "", "a" * 3000, "ab" * 700, "x " * 2000, "Straßenbahnhaltestelle " * 30]
    for group in (texts[:1500], texts[1500:], texts[:3]):
        ids, ends = encoder.encode(group)
        for text, a, b in zip(group, [0, *ends.tolist()], ends.tolist()):
            assert ids[a:b].tolist() == library.encode_ordinary(text), repr(text)
            assert encoder.decode(ids[a:b]) == text.encode()


def test_columns_offsets_and_odd_rows(spark, library):
    rows = [(1, None, 5), (1, "", None), (None, "Don't  panic: 42 é", 7), (3, "Don't  panic: 42 é", 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded int")
    encoded = byte_pairs.encode_texts(docs, VOCABULARY, with_offsets=True)
    got = byte_pairs.decode_tokens(encoded, VOCABULARY).collect()
    assert [(r.doc_id, r.token_ids) for r in got] == [(k, library.encode_ordinary(t or "")) for k, t, _ in rows]
    assert [bytes(r.decoded) for r in got] == [(t or "").encode() for _, t, _ in rows]
    for r in got:
        parts = [library.decode_single_token_bytes(i) for i in r.token_ids]
        assert r.token_offsets == [sum(map(len, parts[:i])) for i in range(len(parts))]
    assert byte_pairs.encode_texts(docs.filter("doc_id = 9"), VOCABULARY).collect() == []


def test_remembered_pieces_stay_within_their_bytes():
    known, limit = RememberedIds(limit=4000), 4000
    for round_ in range(20):
        texts = [f"{round_}-{i}".encode() for i in range(30)] + [b"same"]
        joined, begins, lengths, hashes, _ = find_words(texts)
        ids, sizes = known.encode(joined, begins, lengths, hashes, lambda pieces: (
            np.array([len(p) for p in pieces]), np.frombuffer(b"".join(pieces), dtype=np.uint8).astype(np.uint32)))
        assert bytes(ids.tolist()) == b"".join(texts) and sizes.tolist() == list(map(len, texts))
        assert known.bytes_held() <= limit

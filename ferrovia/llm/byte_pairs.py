"""Byte-level BPE: whole texts to token ids and back.

Texts are split without a regular expression. Every character becomes a
transition function of a small automaton; functions compose associatively, so a
scan over blocks of characters gives the state before each one and with it all
piece boundaries at once. Distinct pieces are merged together, pair by pair, and
remembered by each worker.

The split is that of the pattern
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
"""

from __future__ import annotations

import base64
import os
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrovia.llm.words import RememberedIds, hash_runs, text_batches
from ferrovia.tables import read_table

# Characters by what they do to a piece. The last white space before a word is told apart:
# a space joins the word, another one stands alone.
LETTER, NUMBER, OTHER, SPACE, JOINING_SPACE, LONE_SPACE, SHORT_SUFFIX, LONG_SUFFIX = range(8)
# States between characters.
CLOSED, IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_SPACE, AFTER_SPACE, ONE_MORE, TWO_MORE = range(8)
_WHITE_SPACE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def _step(state: int, kind: int) -> tuple[int, bool]:
    """The state after a character and whether a piece begins at it."""
    if kind == LETTER and state in (ONE_MORE, TWO_MORE):
        return (CLOSED if state == ONE_MORE else ONE_MORE), False
    if kind in (LETTER, NUMBER, OTHER):
        own = (IN_LETTERS, IN_NUMBERS, IN_OTHERS)[kind]
        return own, state not in (own, AFTER_SPACE)
    if kind in (SHORT_SUFFIX, LONG_SUFFIX):
        if state in (IN_OTHERS, AFTER_SPACE):
            return IN_OTHERS, False
        return (ONE_MORE if kind == SHORT_SUFFIX else TWO_MORE), True
    if kind == SPACE:
        return IN_SPACE, state != IN_SPACE
    return (AFTER_SPACE if kind == JOINING_SPACE else CLOSED), True


@lru_cache(maxsize=1)
def _automaton():
    """Kinds of all code points; the transition functions, closed under composition, and their products."""
    kinds = np.full(sys.maxunicode + 1, OTHER, dtype=np.uint8)
    for code in range(sys.maxunicode + 1):
        major = unicodedata.category(chr(code))[0]
        if major in "LN":
            kinds[code] = LETTER if major == "L" else NUMBER
    kinds[_WHITE_SPACE] = SPACE
    plain = [tuple(_step(s, kind)[0] for s in range(8)) for kind in range(8)]
    starting = [(f[CLOSED],) * 8 for f in plain]  # a text's first character forgets what came before
    identity = tuple(range(8))
    functions = list(dict.fromkeys([identity, *plain, *starting]))
    for f in functions:  # grows while it is read
        for g in (*plain, *starting):
            both = tuple(g[s] for s in f)
            if both not in functions:
                functions.append(both)
    number = {f: i for i, f in enumerate(functions)}
    products = np.array([[number[tuple(g[s] for s in f)] for g in functions] for f in functions], dtype=np.uint8)
    assert len(functions) < 256
    return (kinds, np.array([number[f] for f in (*plain, *starting)], dtype=np.uint8), products,
            np.array(functions, dtype=np.uint8),
            np.array([[_step(s, kind)[1] for kind in range(8)] for s in range(8)]))


def _scan(steps: np.ndarray, products: np.ndarray, block: int = 128) -> np.ndarray:
    """Product of all functions before each place: within blocks side by side, then over the blocks."""
    count = len(steps)
    if count <= 1:
        return np.zeros(count, dtype=np.uint8)
    rows = -(-count // block)
    grid = np.zeros((block, rows), dtype=np.uint8)
    padded = np.zeros(rows * block, dtype=np.uint8)
    padded[:count] = steps
    by_place = np.ascontiguousarray(padded.reshape(rows, block).T)
    total = np.zeros(rows, dtype=np.uint8)
    for k in range(block):
        grid[k] = total
        total = products[total, by_place[k]]
    before = _scan(total, products, block) if rows > 1 else np.zeros(1, dtype=np.uint8)
    return products[before, grid].T.reshape(-1)[:count]


def piece_starts(codes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Whether a piece begins at each character; ``text_starts`` are the places of texts' first characters."""
    kinds, numbers, products, functions, begins = _automaton()
    kind = kinds[codes]
    first = np.zeros(len(codes) + 3, dtype=bool)
    first[text_starts] = True
    first[len(codes):] = True
    space = kind == SPACE
    followed = space & ~np.append(space[1:], True) & ~first[1:len(codes) + 1]
    kind[followed] = np.where(codes[followed] == 0x20, JOINING_SPACE, LONE_SPACE)
    marks = np.flatnonzero(codes == ord("'"))
    marks = marks[~first[marks + 1]]
    after = codes[marks + 1]
    kind[marks[np.isin(after, [ord(c) for c in "stmd"])]] = SHORT_SUFFIX
    marks, after = marks[~first[marks + 2]], after[~first[marks + 2]]
    second = codes[marks + 2]
    long = (np.isin(after, [ord("r"), ord("v")]) & (second == ord("e"))) | ((after == ord("l")) & (second == ord("l")))
    kind[marks[long]] = LONG_SUFFIX
    state = functions[_scan(numbers[kind + 8 * first[:len(codes)]], products), CLOSED]
    state[first[:len(codes)]] = CLOSED
    return begins[state, kind]


def token_bytes(vocabulary: bytes) -> np.ndarray:
    """The bytes of each token of a vocabulary file, by rank."""
    ranks = [(int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, vocabulary.splitlines())]
    tokens = np.array([b""] * (max(ranks)[0] + 1), dtype=object)
    for rank, token in ranks:
        tokens[rank] = token
    return tokens


class ByteEncoder:
    """Encodes by the ranks of a vocabulary file (a base64 token and its rank on each line)."""

    def __init__(self, vocabulary: bytes):
        self.tokens = token_bytes(vocabulary)
        self.ranks = {token: rank for rank, token in enumerate(self.tokens.tolist()) if token}
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        pairs = {self.ranks[token[:i]] << 32 | self.ranks[token[i:]]: rank for token, rank in self.ranks.items()
                 for i in range(1, len(token)) if token[:i] in self.ranks and token[i:] in self.ranks}
        self.pairs = np.array(sorted(pairs), dtype=np.int64)
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()], dtype=np.int64)
        self.never = len(self.tokens)
        self.known = RememberedIds()

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        place = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[place] == keys, self.merged[place], self.never)

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of ids, and the ids, of pieces: in each round every piece joins its pair of lowest rank."""
        whole = np.fromiter((self.ranks.get(p, -1) for p in pieces), dtype=np.int64, count=len(pieces))
        sizes = np.ones(len(pieces), dtype=np.int64)
        parts = np.flatnonzero(whole < 0)
        ids = self.bytes[np.frombuffer(b"".join([pieces[i] for i in parts]), dtype=np.uint8)]
        owner = np.repeat(parts, np.fromiter((len(pieces[i]) for i in parts), dtype=np.int64, count=len(parts)))
        done_ids, done_owner = [whole[whole >= 0]], [np.flatnonzero(whole >= 0)]
        rank = np.full(len(ids), self.never)
        same = np.flatnonzero(owner[1:] == owner[:-1])
        rank[same] = self._pair_ranks(ids[same], ids[same + 1])
        while len(ids):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            lengths = np.diff(starts, append=len(owner))
            lowest = np.minimum.reduceat(rank, starts)
            ended = np.repeat(lowest == self.never, lengths)
            if ended.any():
                done_ids.append(ids[ended])
                done_owner.append(owner[ended])
                ids, owner, rank, lowest = ids[~ended], owner[~ended], rank[~ended], np.repeat(lowest, lengths)[~ended]
            else:
                lowest = np.repeat(lowest, lengths)
            join = np.flatnonzero(rank == lowest)
            if not len(join):
                break
            run = np.flatnonzero(np.diff(join, prepend=-2) != 1)  # of "aaa", only the first two join
            odd = (np.arange(len(join)) - np.repeat(run, np.diff(run, append=len(join)))) % 2 == 1
            join = join[~odd]
            ids[join] = rank[join]
            keep = np.ones(len(ids), dtype=bool)
            keep[join + 1] = False
            changed = np.zeros(len(ids), dtype=bool)
            changed[join] = True
            ids, owner, rank, changed = ids[keep], owner[keep], rank[keep], changed[keep]
            changed[:-1] |= changed[1:]
            again = np.flatnonzero(changed)
            rank[again] = self.never
            again = again[again < len(ids) - 1]
            again = again[owner[again] == owner[again + 1]]
            rank[again] = self._pair_ranks(ids[again], ids[again + 1])
        owner = np.concatenate(done_owner)
        order = np.argsort(owner, kind="stable")
        sizes = np.bincount(owner, minlength=len(pieces))
        return sizes, np.concatenate(done_ids)[order].astype(np.uint32)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's end."""
        joined = "".join(texts)
        if not joined:
            return np.empty(0, dtype=np.uint32), np.zeros(len(texts), dtype=np.int64)
        codes = np.frombuffer(joined.encode("utf-32-le", "replace"), dtype=np.uint32)
        ends = np.cumsum(np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)))
        starts = np.r_[0, ends[:-1]]
        starts = starts[starts < len(codes)]
        begins = np.flatnonzero(piece_starts(codes, starts))
        width = 1 + (codes >= 0x80).astype(np.int64) + (codes >= 0x800) + (codes >= 0x10000)
        offsets = (np.cumsum(width) - width)[begins]
        data = joined.encode("utf-8", "replace")
        lengths = np.diff(offsets, append=len(data))
        ids, sizes = self.known.encode(data, offsets, lengths, hash_runs(np.frombuffer(data, dtype=np.uint8), offsets),
                                       self.merge)
        return ids, np.r_[0, np.cumsum(sizes)][np.searchsorted(begins, ends)]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(self.tokens[ids].tolist())


def encode_texts(docs: DataFrame, vocabulary_file: str, text_column: str = "text",
                 with_offsets: bool = False) -> DataFrame:
    """Add ``token_ids``, the ids of each whole text, and if asked ``token_offsets``, where each token's bytes start.

    A null text is an empty one and has no ids. The text column is replaced by the new ones, as are
    columns of their names; all other columns stay.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Path(vocabulary_file).read_bytes())
    made = ["token_ids", *["token_offsets"] * with_offsets]
    others = [c for c in docs.columns if c not in (text_column, "token_ids", "token_offsets")]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteEncoder(vocabulary.value)  # for this task alone, so that idle workers hold none
        for batch in text_batches(batches, text_column, 2 << 20):
            ids, ends = encoder.encode([t or "" for t in batch.column(text_column).to_pylist()])
            places = pa.array(np.r_[0, ends].astype(np.int32))
            columns = [pa.ListArray.from_arrays(places, pa.array(ids.view(np.int32)))]
            if with_offsets:
                lengths = np.fromiter(map(len, encoder.tokens), dtype=np.int64, count=len(encoder.tokens))[ids]
                before = np.cumsum(lengths) - lengths
                counts = np.diff(ends, prepend=0)
                first = np.append(before, 0)[np.r_[0, ends[:-1]]]
                columns.append(pa.ListArray.from_arrays(places, pa.array((before - np.repeat(first, counts)).astype(np.int32))))
            yield pa.RecordBatch.from_arrays([*map(batch.column, others), *columns], names=[*others, *made])

    kinds = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in others]
    return docs.select(*others, text_column).mapInArrow(rows, ", ".join(kinds + [f"{c} array<int>" for c in made]))


def decode_tokens(encoded: DataFrame, vocabulary_file: str) -> DataFrame:
    """Add ``decoded``, the bytes that ``token_ids`` stand for (null ids: none)."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(Path(vocabulary_file).read_bytes())
    others = [c for c in encoded.columns if c != "decoded"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_bytes(vocabulary.value)
        for batch in batches:
            decoded = [b"".join(tokens[ids.values.to_numpy()].tolist()) if ids.is_valid else b""
                       for ids in batch.column("token_ids")]
            yield pa.RecordBatch.from_arrays([*map(batch.column, others), pa.array(decoded, pa.binary())],
                                             names=[*others, "decoded"])

    kinds = [f"`{c}` {encoded.schema[c].dataType.simpleString()}" for c in others]
    return encoded.select(*others).mapInArrow(rows, ", ".join([*kinds, "decoded binary"]))


def byte_pair_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's number of tokens, and SHA-256 of its ids and of the bytes decoded from them."""
    vocabulary_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return decode_tokens(encode_texts(docs, vocabulary_file), vocabulary_file).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))

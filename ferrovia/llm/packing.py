"""Packing token sequences: documents share fixed-length sequences with as little padding as possible.

Documents become pieces of at most one sequence's length. Pieces are dealt
evenly to shards of bounded size, and each shard's grouping is improved by a
genetic algorithm: a child takes whole well-filled sequences from one parent,
loses those of the other parent that hold the same pieces, and the displaced
pieces go where they fit best. Several islands evolve per shard and pass their
best grouping on to the next island between epochs.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrovia.llm.words import RememberedIds, as_bytes, find_words, text_batches
from ferrovia.session import materialize
from ferrovia.tables import read_table


class _WordEncoder:
    """Token ids of words between ASCII white space.

    The tokenizer folds case, never joins characters across white space and never
    joins letters to other signs, so words can be encoded apart and remembered.
    Purely alphabetic ones go to it many at a time: each ends with an end-of-word token.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        names = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(names.values()) + 1, dtype=bool)
        self.ends_word[[i for name, i in names.items() if name.endswith("</w>")]] = True
        self.known = RememberedIds()

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype=np.uint32)
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        texts = [w.decode("utf-8", "replace").lower() for w in words]
        letters = np.fromiter(map(str.isalpha, texts), dtype=bool, count=len(texts))
        result: list = [None] * len(texts)
        joined = np.flatnonzero(letters)
        groups = [joined[i:i + 500] for i in range(0, len(joined), 500)]
        for group, ids in zip(groups, self._encode([" ".join([texts[i] for i in g]) for g in groups])):
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) != len(group):
                raise ValueError("the vocabulary does not mark word ends as expected")
            for i, a, b in zip(group.tolist(), [0, *ends.tolist()], ends.tolist()):
                result[i] = ids[a:b]
        apart = np.flatnonzero(~letters).tolist()
        for i, ids in zip(apart, self._encode([words[i].decode("utf-8", "replace") for i in apart])):
            result[i] = ids
        return np.fromiter(map(len, result), dtype=np.int64, count=len(result)), np.concatenate(result)

    def encode(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        """Token ids of each text."""
        joined, begins, lengths, hashes, counts = find_words([t.lower() for t in texts], split_marks=True)
        if not len(begins):
            return iter([np.empty(0, dtype=np.uint32)] * len(texts))
        ids, sizes = self.known.encode(joined, begins, lengths, hashes, self._encode_words)
        ends = np.r_[0, np.cumsum(sizes)][np.r_[0, np.cumsum(counts)]].tolist()
        return (ids[a:b] for a, b in zip(ends, ends[1:]))


def token_pieces(docs: DataFrame, vocabulary_file: str, length: int = 2048, end_id: int = 0,
                 id_column: str = "doc_id", text_column: str = "text", keep_ids: bool = False) -> DataFrame:
    """Tokenize whole texts, add ``end_id``, and cut what is longer than ``length`` into pieces.

    Returns ``id_column``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if asked for, the
    ``ids`` themselves. A null text is an empty one: a piece with the end id alone.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Path(vocabulary_file).read_text(encoding="utf-8"))
    end = np.uint32(end_id).tobytes()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _WordEncoder(vocabulary.value)  # for this task alone, so that idle workers hold none
        for batch in text_batches(batches):
            owner, piece, start, size, crc, kept = [], [], [], [], [], []
            for i, ids in enumerate(encoder.encode(as_bytes(batch.column("text")))):
                ids = ids.tobytes() + end
                for k, begin in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[begin:begin + 4 * length]
                    owner.append(i)
                    piece.append(k)
                    start.append(begin // 4)
                    size.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
                    if keep_ids:
                        kept.append(np.frombuffer(part, dtype=np.int32))
            columns = [batch.column("id").take(pa.array(owner)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                       pa.array(size, pa.int64()), pa.array(crc, pa.int64())]
            names = [id_column, "piece", "start", "length", "ids_crc32"]
            if keep_ids:
                columns.append(pa.array(kept, pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, names=names + ["ids"] * keep_ids)

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        rows, f"`{id_column}` {kind}, piece int, start long, length long, ids_crc32 long"
        + ", ids array<int>" * keep_ids)


def _best_fit(pieces: np.ndarray, lengths: list[int], groups: np.ndarray, room: list[int], length: int) -> None:
    """Put pieces, longest first, into the group with the least sufficient room; ``room`` grows by new groups."""
    by_room: dict[int, list[int]] = {}
    levels = 0  # bit r is set if a group has room r
    for g, r in enumerate(room):
        if r > 0:
            by_room.setdefault(r, []).append(g)
            levels |= 1 << r
    for p in pieces.tolist():
        size = lengths[p]
        fits = levels >> size
        if fits:
            r = size + (fits & -fits).bit_length() - 1
            g = by_room[r].pop()
            if not by_room[r]:
                levels ^= 1 << r
        else:
            g, r = len(room), length
            room.append(length)
        groups[p] = g
        room[g] = r - size
        if room[g]:
            by_room.setdefault(room[g], []).append(g)
            levels |= 1 << room[g]


def _quality(groups: np.ndarray, lengths: np.ndarray) -> tuple[int, float]:
    """Fewer sequences are better; among equals, uneven filling leaves more room to use."""
    filled = np.bincount(groups, weights=lengths)
    return -int((filled > 0).sum()), float((filled ** 2).sum())


def _cross(giver: np.ndarray, taker: np.ndarray, lengths: np.ndarray, length: int,
           rng: np.random.Generator) -> np.ndarray:
    """A child with whole well-filled groups of ``giver`` and the undisturbed groups of ``taker``."""
    filled = np.bincount(giver, weights=lengths)
    chosen = (filled >= length - 1) & (rng.random(len(filled)) < 0.5)
    given = chosen[giver]
    old = np.bincount(taker, weights=lengths)
    broken = np.zeros(len(old), dtype=bool)
    broken[taker[given]] = True
    broken |= (old < length) & (rng.random(len(old)) < 0.5)  # badly filled groups get another chance
    loose = ~given & broken[taker]
    child = np.where(given, giver + len(old), taker)
    fixed = ~loose
    names, child[fixed] = np.unique(child[fixed], return_inverse=True)
    room = (length - np.bincount(child[fixed], weights=lengths[fixed], minlength=len(names))).astype(int).tolist()
    order = np.flatnonzero(loose)
    noise = lengths[order] * rng.uniform(0.9, 1.0, len(order))
    _best_fit(order[np.argsort(-noise, kind="stable")], lengths.tolist(), child, room, length)
    return child


def _evolve(lengths: np.ndarray, guests: list[np.ndarray], length: int, seed: int,
            population: int, children: int) -> np.ndarray:
    """The best grouping after some crossovers; stops early when no better one can exist."""
    rng, least = np.random.default_rng(seed), -int(-(-lengths.sum() // length))
    members = list(guests)
    while len(members) < population:
        groups, room = np.empty(len(lengths), dtype=np.int64), []
        noise = rng.uniform(0.8 if members else 1.0, 1.0, len(lengths))
        _best_fit(np.argsort(-lengths * noise, kind="stable"), lengths.tolist(), groups, room, length)
        members.append(groups)
        if _quality(groups, lengths)[0] == least:
            return groups
    scored = sorted(((_quality(m, lengths), i, m) for i, m in enumerate(members)), reverse=True)
    for k in range(children):
        if scored[0][0][0] == least:
            break
        giver, taker = rng.choice(len(scored), 2, replace=False)
        child = _cross(scored[giver][2], scored[taker][2], lengths, length, rng)
        scored = sorted([*scored[:-1], (_quality(child, lengths), -1 - k, child)], reverse=True)
    return scored[0][2]


def pack_pieces(pieces: DataFrame, length: int = 2048, shard_pieces: int = 20_000, islands: int = 3,
                epochs: int = 2, population: int = 4, children: int = 12) -> DataFrame:
    """Give each piece a ``sequence_id`` and a gapless ``offset`` in it.

    ``pieces`` needs a column ``length`` of 1 to ``length``; its other columns are kept. Each
    shard of about ``shard_pieces`` pieces can leave one sequence partly empty. An empty table
    gives an empty result.
    """
    if not islands or not epochs or population < 2:
        raise ValueError("at least one island, one epoch and a population of two are needed")
    pieces = materialize(pieces.withColumn("pack_row", F.monotonically_increasing_id()), "pieces")
    spark = pieces.sparkSession
    count = pieces.count()
    shards = max(1, -(-count // shard_pieces))
    # Rows of one file follow each other, so the remainder deals every file evenly.
    items = pieces.groupBy(F.pmod(F.xxhash64("pack_row"), F.lit(shards)).alias("shard")).agg(
        F.sort_array(F.collect_list(F.struct("pack_row", F.col("length").alias("size")))).alias("items"))
    state = items.select("shard", F.col("items.pack_row").alias("rows"), F.col("items.size").alias("sizes"),
                         F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"),
                         F.array().cast("array<array<int>>").alias("guests"))
    fields = "shard long, island int, rows array<long>, sizes array<long>, best array<int>, sequences long, squares double"

    def evolve(epoch: int):
        def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                out = []
                for r in frame.itertuples():
                    sizes = np.asarray(r.sizes, dtype=np.int64)
                    best = _evolve(sizes, [np.asarray(g, dtype=np.int64) for g in r.guests], length,
                                   (r.shard * islands + r.island) * epochs + epoch, population, children)
                    fewer, squares = _quality(best, sizes)
                    out.append((r.shard, r.island, r.rows, r.sizes, best.astype(np.int32), -fewer, squares))
                yield pd.DataFrame(out, columns=["shard", "island", "rows", "sizes", "best", "sequences", "squares"])
        return rows

    spread = min(shards * islands, 4 * spark.sparkContext.defaultParallelism)
    for epoch in range(epochs):
        if epoch:
            travellers = state.select("shard", F.pmod(F.col("island") + 1, F.lit(islands)).alias("island"),
                                      F.col("best").alias("guest"))
            state = state.join(travellers, ["shard", "island"]).select(
                "shard", "island", "rows", "sizes", F.array_distinct(F.array("best", "guest")).alias("guests"))
        state = materialize(state.select("shard", "island", "rows", "sizes", "guests")
                            .repartition(spread, "shard", "island").mapInPandas(evolve(epoch), fields), "islands")
    best = state.groupBy("shard").agg(F.max_by(F.struct("rows", "sizes", "best"),
                                               F.struct(-F.col("sequences"), "squares", "island")).alias("b"))

    def offsets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for r in frame.itertuples():
                groups, sizes = np.asarray(r.best, dtype=np.int64), np.asarray(r.sizes, dtype=np.int64)
                order = np.argsort(groups, kind="stable")
                ends = np.cumsum(sizes[order])
                new = np.diff(groups[order], prepend=-1) != 0
                base = np.maximum.accumulate(np.where(new, ends - sizes[order], 0))
                yield pd.DataFrame({"pack_row": np.asarray(r.rows)[order], "sequence_id": (r.shard << 32) + groups[order],
                                    "offset": ends - sizes[order] - base})

    placed = best.select("shard", "b.*").mapInPandas(offsets, "pack_row long, sequence_id long, offset long")
    return pieces.drop("sequence_id", "offset").join(placed, "pack_row").drop("pack_row")


def pack_documents(docs: DataFrame, vocabulary_file: str, length: int = 2048, **options) -> DataFrame:
    """Tokenize documents and pack them: one row per piece with its place in a sequence."""
    return pack_pieces(token_pieces(docs, vocabulary_file, length, **options), length)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens, with a checksum of each piece's ids."""
    vocabulary_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, data_dir, "documents", ["doc_id", "text"]), vocabulary_file)

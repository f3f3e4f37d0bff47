"""Phrases whose words stand together more often than their parts suggest, by dynamic itemset counting.

The texts are dealt to a few shards, which are scanned in a cycle. Single words are counted from
the first shard on. A longer phrase joins in at the first shard after both phrases that are one
word shorter have reached the threshold, and leaves after one full cycle, when it has been counted
in every shard once. So lengths overlap, and phrases with a rare part are never counted.

Which phrases have reached the threshold is kept by hash slot, as the scan at which the slot was
first reached. These tables have a fixed size. Phrases that share a slot may start early, which
costs some work; every phrase is still counted in each shard exactly once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferrovia.llm.words import as_bytes, find_words, mix, text_batches
from ferrovia.session import materialize, new_run_dir, spread
from ferrovia.tables import read_table

_LOWER = bytes(range(65, 91)), bytes(range(97, 123))
_PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_TO_WORDS = bytes.maketrans(_LOWER[0] + _PIECE_ENDS + b"\t", _LOWER[1] + b"\n" * len(_PIECE_ENDS) + b" ")
_NEVER = 255
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BIG = pa.large_string()


class _Phrases:
    """All phrases of a batch of texts, as 64-bit keys of language and words, one for each place."""

    def __init__(self, batch: pa.RecordBatch):
        langs = batch.column("lang").dictionary_encode()
        salts = np.array([int.from_bytes(blake2b(lang.encode(), digest_size=8).digest(), "little")
                          for lang in langs.dictionary.to_pylist()], dtype=np.uint64)
        self.joined, begins, self.sizes, hashes, per_text = find_words(
            [t.translate(_TO_WORDS) + b"\n" for t in as_bytes(batch.column("text"))])
        data = np.frombuffer(self.joined, dtype=np.uint8)
        self.piece = np.searchsorted(np.flatnonzero(data == 10), begins)
        self.langs, self.lang = langs.dictionary, np.repeat(langs.indices.to_numpy(), per_text)
        self.single = mix(hashes ^ salts[self.lang])

    def by_length(self, reached: list[np.ndarray], longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Length, keys, and the scan from which on each phrase takes part."""
        keys, born = self.single, np.zeros(len(self.single), dtype=np.int16)
        yield 1, keys, born
        for length in range(2, min(longest, len(keys)) + 1):
            known = reached[length - 2][_slots(keys, reached)].astype(np.int16)
            keys = mix(keys[:-1] * _STEP + self.single[length - 1:])
            born = np.maximum(known[:-1], known[1:])
            born[self.piece[:len(born)] != self.piece[length - 1:]] = _NEVER
            yield length, keys, born

    def words(self) -> pa.Array:
        data = np.frombuffer(self.joined, dtype=np.uint8)
        ends = np.concatenate([[0], np.cumsum(self.sizes)]).astype(np.int64)
        return pa.LargeStringArray.from_buffers(
            len(self.sizes), pa.py_buffer(ends), pa.py_buffer(data[(data != 10) & (data != 32)]))


def _slots(keys: np.ndarray, reached: list[np.ndarray]) -> np.ndarray:
    return keys >> np.uint64(64 - int(np.log2(len(reached[0]))))


def _over_phrases(work: Callable, reached: list[np.ndarray]) -> Callable:
    """A task that applies ``work`` to the phrases of each batch; it carries the slot tables in compressed form."""
    slots, packed = len(reached[0]), [pa.compress(r, "zstd", asbytes=True) for r in reached]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [np.frombuffer(pa.decompress(p, slots, "zstd"), dtype=np.uint8) for p in packed]
        for batch in text_batches(batches):
            phrases = _Phrases(batch)
            if len(phrases.single):
                yield from work(phrases, tables)

    return rows


def _count(texts: DataFrame, scan: int, shards: int, reached: list[np.ndarray]) -> DataFrame:
    """Occurrences of the phrases that take part in a scan."""

    def work(phrases: _Phrases, tables: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        for length, keys, born in phrases.by_length(tables, len(tables)):
            active = (born <= scan) & (born > scan - shards)
            found, first, n = np.unique(keys[active], return_index=True, return_counts=True)
            kind = length * 256 + born[active][first].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), pa.array(kind), pa.array(n)], names=["key", "kind", "n"])

    return texts.mapInArrow(_over_phrases(work, reached), "key long, kind int, n long")


def _names(texts: DataFrame, reached: list[np.ndarray], wanted: list[np.ndarray]) -> DataFrame:
    """Languages and words of frequent phrases in the wanted slots."""

    def work(phrases: _Phrases, tables: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        words, longest = phrases.words(), len(tables) // 2
        for length, keys, born in phrases.by_length(tables, longest):
            frequent = np.flatnonzero((born < _NEVER) & (tables[longest + length - 1][_slots(keys, tables)] > 0))
            found, first = np.unique(keys[frequent], return_index=True)
            at = frequent[first]
            parts = [words.take(pa.array(at + k)) for k in range(length)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), phrases.langs.take(pa.array(phrases.lang[at])),
                 pc.binary_join_element_wise(*parts, pa.scalar(" ", _BIG)).cast(pa.string())],
                names=["key", "lang", "phrase"])

    return texts.mapInArrow(_over_phrases(work, [*reached, *wanted]), "key long, lang string, phrase string").distinct()


def _filled_slots(phrases: DataFrame, longest: int, slots: int) -> list[np.ndarray]:
    """For each length, which slots hold one of the phrases. A bit for each slot reaches the driver at most."""
    place = F.shiftrightunsigned("key", 64 - int(np.log2(slots))) + 1
    parts = (phrases.groupBy(F.floor(F.col("kind") / 256).alias("length"), F.bitmap_bucket_number(place).alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")))
    filled = [np.zeros(slots, dtype=np.uint8) for _ in range(longest)]
    for r in parts.collect():
        bits = np.unpackbits(np.frombuffer(r["bits"], dtype=np.uint8), bitorder="little")
        filled[r["length"] - 1][(r["part"] - 1) * 32768:r["part"] * 32768] = bits[:slots]
    return filled


def count_phrases(docs: DataFrame, threshold: int = 10, longest: int = 3, shards: int = 2,
                  slots: int = 1 << 23) -> DataFrame:
    """Exact numbers of occurrences of all phrases of up to ``longest`` words with ``threshold`` of them in a language.

    Takes columns ``lang`` and ``text`` and returns length, lang, phrase and n. ``slots`` (a power of two) is the
    size of the tables that say which phrases are frequent; with many more frequent phrases than slots more
    phrases are counted than need be, and the result stays the same. Phrases are told apart by 64-bit keys.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "phrase-shards")
    (spread(docs.select("lang", "text").filter(F.length("text") > 0))
     .withColumn("part", (F.monotonically_increasing_id() % (8 * shards)).cast("int"))
     .write.partitionBy("part").parquet(path))
    texts = spark.read.schema("lang string, text string, part int").parquet(path)
    reached = [np.full(slots, _NEVER, dtype=np.uint8) for _ in range(longest)]
    counts = None
    for scan in range(shards * longest):
        if scan >= shards and not any(((r < _NEVER) & (r > scan - shards)).any() for r in reached[:-1]):
            break  # every phrase has been through a full cycle
        found = _count(texts.filter(F.col("part") % shards == scan % shards).select("lang", "text"), scan, shards, reached)
        complete = F.col("kind") % 256 <= scan + 1 - shards
        counts = materialize(
            (found if counts is None else counts.unionByName(found))
            .groupBy("key", "kind").agg(F.sum("n").alias("n"))
            .filter((F.col("n") >= threshold) | ~complete), "phrase-counts")
        for own, filled in zip(reached, _filled_slots(counts.filter(F.col("n") >= threshold), longest, slots)):
            own[(filled > 0) & (own == _NEVER)] = scan + 1
    # Most phrases have their words from a small part of the texts, the others from the rest.
    part, rest = (texts.filter(where).select("lang", "text") for where in ("part = 0", "part > 0"))
    names = materialize(_names(part, reached, _filled_slots(counts, longest, slots)), "phrase-names")
    unnamed = _filled_slots(counts.join(names, "key", "left_anti"), longest, slots)
    names = names.unionByName(_names(rest, reached, unnamed)).distinct()
    return counts.join(names, "key").select(F.floor(F.col("kind") / 256).alias("length"), "lang", "phrase", "n")


def mine_collocations(docs: DataFrame, threshold: int = 10, longest: int = 3, top: int = 2000, cover_percent: int = 50,
                      shards: int = 2, slots: int = 1 << 23) -> DataFrame:
    """The ``top`` collocations of each language: lang, rank, phrase, a, l, r, n, score.

    Texts are lower-cased (A-Z) and cut at punctuation and line ends; no phrase goes across a cut. A phrase of
    2 to ``longest`` words with a >= ``threshold`` occurrences is cut in two where floor(10^6 a^2 / (l r)) is
    lowest (then at the earliest place), l and r being the occurrences of both parts; that is its score. A phrase
    within a longer one that has at least ``cover_percent`` of its occurrences is left out. n is the number of
    words of the language.

    A null language counts as ``und``. Null and empty texts have no phrases, repeated rows count each time, and an
    empty table gives no rows. Texts of any length are read whole. Other columns are not used.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counts = materialize(count_phrases(docs, threshold, longest, shards, slots), "phrases")
    totals = docs.mapInArrow(_word_totals, "lang string, n long").groupBy("lang").agg(F.sum("n").alias("n"))
    phrases = (counts.filter("length > 1")
               .select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words")))

    def part(begin, size):
        return F.array_join(F.slice("words", begin, size), " ")

    inner = (phrases.filter(F.size("words") > 2)
             .select("lang", "a", "words", F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("size"))
             .withColumn("at", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)))
             .groupBy("lang", part(F.col("at"), F.col("size")).alias("phrase")).agg(F.max("a").alias("longer")))
    kept = (phrases.join(inner, ["lang", "phrase"], "left")
            .filter(F.coalesce(100 * F.col("longer") < cover_percent * F.col("a"), F.lit(True))).drop("longer"))
    cuts = (kept.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
            .select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"),
                    part(F.col("k") + 1, F.size("words")).alias("right")))
    parts = counts.filter(F.col("length").between(1, longest - 1))
    scored = (cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
              .join(parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
              .withColumn("score", F.expr("(1000000 * cast(a as decimal(15)) * cast(a as decimal(15)))"
                                          " div (cast(l as decimal(19)) * cast(r as decimal(18)))"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    some = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*best)
    near = scored.withColumn("rank", F.row_number().over(some)).filter(F.col("rank") <= top)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")
    ranked = near.withColumn("rank", rank).filter(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _word_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of words of each text: the places where a word begins."""
    for batch in text_batches(batches):
        texts = [t.translate(_TO_WORDS).replace(b"\n", b" ") for t in as_bytes(batch.column("text"))]
        data = np.frombuffer(b" " + b" ".join(texts) + b" ", dtype=np.uint8) == 32
        begins = np.cumsum(data[:-1] & ~data[1:])
        ends = np.cumsum([len(t) + 1 for t in texts])
        n = np.diff(begins[ends - 1], prepend=0)
        yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(n)], names=["lang", "n"])


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words of each language."""
    return mine_collocations(read_table(spark, data_dir, "documents", ["lang", "text"]))

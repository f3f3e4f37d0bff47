"""Removal of word passages that already stand earlier in the corpus.

Every run of ``window`` consecutive words whose words also start earlier is
cut out. The index is a set of suffix subtrees, split by variable-length
prefixes so that each fits in memory:

1. Each window has an anchor, the ``gram``-word sequence of smallest hash inside
   it. Equal windows have equal anchors, so only windows around an anchor that
   occurs more than once in the corpus can repeat; anchors are one word in seven.
2. Those windows go to the group of their prefix: the anchor, or for very
   frequent anchors the window's whole length. Which anchors are frequent is counted
   once for all documents, so equal windows meet. Before that, a task settles the
   repeats among its own documents and passes on only the first of each, so a
   passage copied into a third of all documents sends one row per batch.
3. A group's suffixes are named level by level (1, 2, 4, ... words deep). A node
   at window depth with several leaves is a repeat; all but its first leaf go.

Documents are shuffled once, by id; all three readings use that exchange.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ferrovia.llm.words import as_bytes, hash_words, mix, ngram_hashes, text_batches
from ferrovia.tables import read_table

_RUN = "prefix long, id long, variant long, start int, windows int, words binary"
_RANGE = "id long, variant long, start int, stop int"


def _numbers(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).to_numpy(zero_copy_only=False)


def _anchors(grams: np.ndarray, span: int) -> np.ndarray:
    """Position of the smallest (leftmost at a tie) of each ``span`` consecutive gram hashes."""
    best, place, size = grams, np.arange(len(grams)), 1
    while size < span:
        step = min(size, span - size)
        right = best[step:] < best[:-step]
        best = np.where(right, best[step:], best[:-step])
        place = np.where(right, place[step:], place[:-step])
        size += step
    return place


def _windows(texts: list[bytes], window: int, gram: int):
    """Word hashes, each word's document and place, gram hashes, window starts and their anchors."""
    words, counts = hash_words(texts)
    owner = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
    grams = ngram_hashes(words, gram)
    if len(words) < window:
        return words, owner, place, grams, np.empty(0, int), np.empty(0, int)
    starts = np.flatnonzero(place[:len(words) - window + 1] + window <= counts[owner[:len(words) - window + 1]])
    return words, owner, place, grams, starts, _anchors(grams, window - gram + 1)[starts]


def _anchor_rows(window: int, gram: int):
    """One row per distinct anchor of a batch, plus one per document for anchors that already repeat there.

    The latter need no count from elsewhere; ``spread`` scatters them.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, "dedup_text"):
            ids = _numbers(batch, "dedup_id")
            _, owner, _, grams, _, anchors = _windows(as_bytes(batch.column("dedup_text")), window, gram)
            anchors = np.unique(anchors)
            if not len(anchors):
                continue
            values, first, inverse, times = np.unique(grams[anchors], return_index=True, return_inverse=True,
                                                      return_counts=True)
            again = times[inverse] > 1
            known = np.unique(np.stack([grams[anchors][again].view(np.int64), ids[owner[anchors[again]]]]), axis=1)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([values.view(np.int64), known[0]])),
                pa.array(np.concatenate([ids[owner[anchors[first]]], known[1]])),
                pa.array(np.concatenate([np.zeros(len(values), np.int16), (known[1] % 32749 + 1).astype(np.int16)])),
                pa.array(np.concatenate([np.minimum(times, 2), np.full(known.shape[1], 2)]).astype(np.int16)),
            ], names=["anchor", "id", "spread", "times"])
    return rows


def _ranges(ids, variants, starts, window: int) -> list[np.ndarray]:
    """Word ranges covered by windows; all arguments are sorted by document and start."""
    if not len(starts):
        return [ids, variants, starts.astype(np.int32), starts.astype(np.int32)]
    new = np.flatnonzero(np.r_[True, (np.diff(ids) != 0) | (np.diff(variants) != 0) | (np.diff(starts) > window)])
    last = np.r_[new[1:] - 1, len(starts) - 1]
    return [ids[new], variants[new], starts[new].astype(np.int32), (starts[last] + window).astype(np.int32)]


def _suspect_runs(window: int, gram: int):
    """Windows around repeated anchors as runs of text, and the repeats already settled within a batch.

    A settled repeat has no words; ``start`` and ``windows`` give its word range.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, "dedup_text"):
            ids, variants = _numbers(batch, "dedup_id"), _numbers(batch, "dedup_variant")
            _, order = np.unique(np.stack([ids, variants]), axis=1, return_index=True)  # repeated rows once
            ids, variants, texts = ids[order], variants[order], as_bytes(batch.column("dedup_text"))
            texts = [texts[i] for i in order]
            suspects = np.unique(batch.column("suspects").flatten().to_numpy()).view(np.uint64)
            frequent = np.unique(batch.column("frequent").flatten().to_numpy()).view(np.uint64)
            words, owner, place, grams, starts, anchors = _windows(texts, window, gram)
            keep = np.isin(grams[anchors], suspects)
            starts, anchors = starts[keep], anchors[keep]
            if not len(starts):
                continue
            whole = ngram_hashes(words, window)[starts]
            _, first, inverse = np.unique(whole, return_index=True, return_inverse=True)
            source = first[inverse]
            later = source < np.arange(len(starts))
            for k in range(window):  # the hash alone doesn't decide
                later &= words[starts + k] == words[starts[source] + k]
            doc = owner[starts[later]]
            gone = _ranges(ids[doc], variants[doc], place[starts[later]], window)
            starts, anchors, whole = starts[~later], anchors[~later], whole[~later]
            long_prefix = np.isin(grams[anchors], frequent)
            new = np.flatnonzero(np.r_[True, (np.diff(starts) != 1) | (np.diff(anchors) != 0) | long_prefix[1:]])
            sizes = np.diff(np.r_[new, len(starts)])
            doc, begin = owner[starts[new]], place[starts[new]]
            prefix = np.where(long_prefix[new], whole[new], grams[anchors[new]]).view(np.int64)
            pieces, current, split = [], -1, []
            for d, s, n in zip(doc.tolist(), begin.tolist(), sizes.tolist()):
                if d != current:
                    current, split = d, texts[d].split()
                pieces.append(b" ".join(split[s:s + n + window - 1]))
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([prefix, mix(gone[0].view(np.uint64)).view(np.int64)])),
                pa.array(np.concatenate([ids[doc], gone[0]])),
                pa.array(np.concatenate([variants[doc], gone[1]])),
                pa.array(np.concatenate([begin.astype(np.int32), gone[2]])),
                pa.array(np.concatenate([sizes.astype(np.int32), gone[3] - gone[2]])),
                pa.array(pieces + [None] * len(gone[0]), type=pa.binary()),
            ], names=["prefix", "id", "variant", "start", "windows", "words"])
    return rows


def _subtree_repeats(runs: pd.DataFrame, window: int) -> list[np.ndarray]:
    """Word ranges of all but the first leaf of each node at window depth, for one group of runs."""
    split = [r.split() for r in runs["words"]]
    lengths = np.fromiter(map(len, split), int, len(split))
    names = pd.factorize(np.array([w for run in split for w in run], dtype=object))[0].astype(np.int64)
    levels, depth = {1: names}, 1

    def deeper(upper: np.ndarray, lower: np.ndarray, by: int) -> np.ndarray:
        below = lower[by:]
        pair = upper[:len(below)] * (int(lower.max()) + 1) + below
        return np.unique(pair, return_inverse=True)[1]

    while depth * 2 <= window:
        levels[depth * 2] = deeper(levels[depth], levels[depth], depth)
        depth *= 2
    node = levels[depth]
    for size in sorted(levels, reverse=True):  # the rest of the window, by powers of two
        if depth + size <= window:
            node, depth = deeper(node, levels[size], depth), depth + size
    count = runs["windows"].to_numpy()
    run = np.repeat(np.arange(len(runs)), count)
    inner = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
    leaf = node[(np.cumsum(lengths) - lengths)[run] + inner]
    ids, variants = runs["id"].to_numpy()[run], runs["variant"].to_numpy()[run]
    starts = runs["start"].to_numpy()[run] + inner
    order = np.lexsort((starts, variants, ids, leaf))
    leaf, ids, variants, starts = leaf[order], ids[order], variants[order], starts[order]
    first = np.flatnonzero(np.r_[True, np.diff(leaf) != 0])
    source = np.repeat(first, np.diff(np.r_[first, len(leaf)]))
    later = (ids != ids[source]) | (variants != variants[source]) | (starts != starts[source])
    ids, variants, starts = ids[later], variants[later], starts[later]
    order = np.lexsort((starts, variants, ids))
    return _ranges(ids[order], variants[order], starts[order], window)


def _repeat_rows(window: int, group_rows: int):
    """Builds subtrees from runs sorted by prefix, some whole prefixes at a time."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(columns) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["id", "variant", "start", "stop"])

        waiting: list[pd.DataFrame] = []
        for batch in batches:
            part = batch.to_pandas()
            settled = part[part["words"].isna()]
            if len(settled):
                yield out([settled["id"].to_numpy(), settled["variant"].to_numpy(), settled["start"].to_numpy(),
                           (settled["start"] + settled["windows"]).to_numpy()])
            part = part[part["words"].notna()]
            if not len(part):
                continue
            waiting.append(part)
            if sum(map(len, waiting)) >= group_rows:
                held = pd.concat(waiting)
                last = held["prefix"].to_numpy() == held["prefix"].iloc[-1]  # may go on in the next batch
                if not last.all():
                    yield out(_subtree_repeats(held[~last], window))
                waiting = [held[last]]
        if waiting:
            yield out(_subtree_repeats(pd.concat(waiting), window))
    return rows


def _cut_rows(schema: pa.Schema, text: str, respace: bool):
    """Documents without their repeated word ranges."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, "dedup_text"):
            kept, totals, removed = [], [], []
            for raw, variant, ranges in zip(as_bytes(batch.column("dedup_text")),
                                            batch.column("dedup_variant").to_pylist(),
                                            batch.column("ranges").to_pylist()):
                words = raw.split()
                own = sorted((r["start"], r["stop"]) for r in ranges or () if r["variant"] == variant)
                left, at = [], 0
                for start, stop in own:
                    if start > at:
                        left += words[at:start]
                    at = max(at, stop)
                left = left + words[at:] if own else words
                kept.append(b" ".join(left) if own or respace else None)
                totals.append(len(words))
                removed.append(len(words) - len(left))
            cut = pa.array(kept, pa.binary()).cast(pa.string())
            made = {text: cut if respace else pc.coalesce(cut, batch.column("dedup_text")), "n_words": pa.array(totals, pa.int64()),
                    "n_removed": pa.array(removed, pa.int64())}
            yield pa.RecordBatch.from_arrays([made[f.name] if f.name in made else batch.column(f.name).cast(f.type)
                                              for f in schema], schema=schema)
    return rows


def remove_repeated_passages(docs: DataFrame, window: int = 20, id_column: str = "doc_id",
                             text_column: str = "text", respace: bool = False,
                             frequent_anchor: int = 1000, group_rows: int = 200_000) -> DataFrame:
    """Cut from each text all words covered by a window of words that also starts earlier.

    Earlier means in a document of smaller id, or earlier in the same document;
    windows are judged on the input. Returns all columns of ``docs`` with the kept
    words, joined by single spaces, as the text of documents that lose some, and
    ``n_words`` and ``n_removed`` (which replace columns of that name). Other texts
    stay as they are, unless ``respace`` asks for single spaces in them too.

    A null text has no words (with ``respace`` it becomes empty). A null id comes after all
    others. Rows that share id and text count as one document and get the same
    result; different texts under one id are ordered by their hash. An empty table
    gives an empty result. ``frequent_anchor`` is the number of batches from which
    an anchor's windows are grouped by their whole length; ``group_rows`` bounds the
    runs of one subtree build. Neither changes the result.
    """
    gram = max(1, window * 2 // 5)
    others = [c for c in docs.columns if c not in (text_column, "n_words", "n_removed")]
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = docs.select(
        F.coalesce(F.col(id_column).cast("long"), F.lit(2**63 - 1)).alias("dedup_id"),
        F.xxhash64(F.coalesce(text_column, F.lit(""))).alias("dedup_variant"),
        F.col(text_column).alias("dedup_text"), *others).repartition(partitions, "dedup_id")

    anchors = placed.mapInArrow(_anchor_rows(window, gram), "anchor long, id long, spread short, times short")
    seen = anchors.withColumn("seen", F.sum("times").over(Window.partitionBy("anchor", "spread")))
    frequent = seen.filter(F.col("seen") >= frequent_anchor).groupBy("anchor").agg(F.min("id").alias("frequent_in"))
    suspects = (seen.filter("seen > 1").join(frequent, "anchor", "left").groupBy(F.col("id").alias("dedup_id"))
                .agg(F.collect_set("anchor").alias("suspects"),
                     F.collect_set(F.when(F.col("frequent_in").isNotNull(), F.col("anchor"))).alias("frequent")))
    runs = placed.join(suspects, "dedup_id").mapInArrow(_suspect_runs(window, gram), _RUN)
    repeats = (runs.repartition(partitions, "prefix").sortWithinPartitions("prefix")
               .mapInArrow(_repeat_rows(window, group_rows), _RANGE)
               .groupBy(F.col("id").alias("dedup_id"))
               .agg(F.collect_list(F.struct("variant", "start", "stop")).alias("ranges")))
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in docs.schema if f.name in {*others, text_column}]
                          + [T.StructField(c, T.LongType()) for c in ("n_words", "n_removed")])
    return placed.join(repeats, "dedup_id", "left").mapInArrow(_cut_rows(to_arrow_schema(schema), text_column, respace), schema)


def passage_removal_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words removed as repeats of 20 words or more, and the kept text's SHA-256."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return remove_repeated_passages(docs, respace=True).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))

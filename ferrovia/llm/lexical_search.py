"""Ranked word search over whole texts by pipelined term partitioning.

The index holds, for each block of documents and each word that some item asks for, the places and
frequencies of the word. Words belong to owners, the rarest words to the first. For each block of
documents, bundles of items pass through the owners one after the other. A bundle carries the scores
gathered so far, and each owner adds the integer contributions of its words.

A bundle drops documents that can no longer reach the best ``top`` of their block, even if all words
still to come occurred without limit. So the ranking is exact, and bundles stay small.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferrovia.llm.words import as_bytes, hash_words, text_batches
from ferrovia.session import materialize, spread
from ferrovia.tables import read_table

_TERM_BYTES = [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]
_TO_TERMS = bytes((b + 32 if 65 <= b <= 90 else b) if b in set(_TERM_BYTES) else 32 for b in range(256))
_UNIT = 1_000_000  # no term adds more than its weight times this
_SLOT_BITS = 23


def _terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit keys of all terms of all texts, and the number of terms of each text."""
    return hash_words([t.translate(_TO_TERMS) for t in texts])


def _item_terms(items: DataFrame) -> DataFrame:
    """Each item's distinct terms."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            terms, counts = _terms(as_bytes(batch.column("text")))
            at = pa.array(np.repeat(np.arange(batch.num_rows), counts))
            yield pa.RecordBatch.from_arrays([batch.column("item_id").take(at), pa.array(terms.view(np.int64))],
                                             names=["item_id", "term"])

    kind = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", "text").mapInArrow(rows, f"item_id {kind}, term long").distinct()


def _asked_slots(terms: DataFrame) -> np.ndarray:
    """One bit for each slot of terms: whether an item asks for one of them. Its size does not depend on the items."""
    place = F.shiftrightunsigned("term", 64 - _SLOT_BITS) + 1
    asked = np.zeros((1 << _SLOT_BITS) // 8, dtype=np.uint8)
    for r in (terms.groupBy(F.bitmap_bucket_number(place).alias("part"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()):
        asked[(r["part"] - 1) * 4096:r["part"] * 4096] = np.frombuffer(r["bits"], dtype=np.uint8)
    return asked


def _index(docs: DataFrame, asked: np.ndarray, block_rows: int) -> DataFrame:
    """Postings of the asked terms, one row per block of documents and term.

    The row without a term lists the block's documents that have any terms, by ascending id.
    """
    packed = pa.compress(asked, "zstd", asbytes=True)

    def block_of(ids: list, terms: list, places: list, sizes: list, block: int) -> pa.RecordBatch:
        ids, sizes = np.concatenate(ids), np.concatenate(sizes)
        order = np.argsort(ids, kind="stable")
        rank = np.empty(len(ids), dtype=np.int64)
        rank[order] = np.arange(len(ids))
        pairs = np.empty(sum(map(len, terms)), dtype=[("term", np.int64), ("place", np.int64)])
        pairs["term"], pairs["place"] = np.concatenate(terms), rank[np.concatenate(places)]
        by = np.lexsort((pairs["place"], pairs["term"]))
        pairs = pairs[by]
        new = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])[:len(pairs)])
        often, pairs = np.diff(new, append=len(pairs)), pairs[new]
        first = np.flatnonzero(np.append(True, np.diff(pairs["term"]) != 0)[:len(pairs)])
        ends = pa.array(np.concatenate([[0], first, [len(pairs)]]).astype(np.int32))  # the first list is empty
        sorted_sizes = sizes[order]
        none = pa.nulls(len(first), pa.list_(pa.int64()))
        return pa.RecordBatch.from_arrays([
            pa.array(np.full(len(first) + 1, block)),
            pa.concat_arrays([pa.array([None], pa.int64()), pa.array(pairs["term"][first])]),
            *(pa.ListArray.from_arrays(ends, pa.array(values.astype(np.int32)))
              for values in (pairs["place"], often, sorted_sizes[pairs["place"]])),
            pa.concat_arrays([pa.array([ids[order]], pa.list_(pa.int64())), none]),
            pa.concat_arrays([pa.array([int(sizes.sum())]), pa.nulls(len(first), pa.int64())])],
            names=["block", "term", "places", "often", "sizes", "doc_ids", "n_terms"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(pa.decompress(packed, len(asked), "zstd"), dtype=np.uint8)
        block, held, parts = TaskContext.get().partitionId() << 32, 0, ([], [], [], [])
        for batch in text_batches(batches):
            keys, counts = _terms(as_bytes(batch.column("text")))
            slots = (keys >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
            wanted = (bits[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1
            used = counts > 0
            place = np.repeat(np.cumsum(used) - 1 + held, counts)
            for part, values in zip(parts, (batch.column("doc_id").to_numpy(zero_copy_only=False)[used],
                                            keys[wanted].view(np.int64), place[wanted], counts[used])):
                part.append(values)
            held += int(used.sum())
            if held >= block_rows:
                yield block_of(*parts, block)
                block, held, parts = block + 1, 0, ([], [], [], [])
        if held:
            yield block_of(*parts, block)

    return docs.mapInArrow(rows, "block long, term long, places array<int>, often array<int>, sizes array<int>, "
                                 "doc_ids array<long>, n_terms long")


def _best(scores: np.ndarray, top: int) -> int:
    """The score that a document needs to be among the best ``top`` (0: any)."""
    return int(np.partition(scores, len(scores) - top)[len(scores) - top]) if len(scores) >= top else 0


def _owner(top: int, n_docs: int, n_terms: int) -> Callable:
    """Adds the contributions of one owner's terms to the bundles of one block of documents."""

    def numbers(table: pa.Table, name: str, row: int) -> np.ndarray:
        return table.column(name)[row].values.to_numpy().astype(np.int64)

    def visit(key: tuple, bundles: pa.Table, postings: pa.Table) -> pa.Table:
        items = bundles.column("item_id").to_pylist()
        scored = {item: (numbers(bundles, "places", r), numbers(bundles, "scores", r)) for r, item in enumerate(items)}
        added: dict = {}
        for r in range(postings.num_rows):
            places, often, sizes = (numbers(postings, name, r) for name in ("places", "often", "sizes"))
            share = (1_000_000_000 * often) // (1000 * often + 20 * (50 + 50 * sizes * n_docs // n_terms))
            for asker in postings.column("askers")[r].as_py():
                weights = added.setdefault(asker["item_id"], (asker["open"], asker["left"], []))
                weights[2].append((places, asker["weight"] * share))
        for item, (still_open, left, parts) in added.items():
            places, scores = scored.get(item, (np.empty(0, dtype=np.int64),) * 2)
            last = max(int(at.max(initial=-1)) for at in (places, *(at for at, _ in parts)))
            total = np.zeros(last + 1, dtype=np.int64)
            total[places] = scores
            for at, more in parts:
                total[at] += more
            if still_open * _UNIT >= _best(scores, top):  # else no further document can reach the best
                places = np.flatnonzero(total)
            total = total[places]
            keep = total + left * _UNIT >= _best(total, top)
            scored[item] = places[keep], total[keep]
        scored = {item: found for item, found in scored.items() if len(found[0])}
        return pa.table({
            "block": pa.array([key[0].as_py()] * len(scored), pa.int64()),
            "party": pa.array([key[1].as_py()] * len(scored), pa.int64()),
            "item_id": pa.array(list(scored), bundles.schema.field("item_id").type),
            "places": pa.array([p.astype(np.int32) for p, _ in scored.values()], pa.list_(pa.int32())),
            "scores": pa.array([s for _, s in scored.values()], pa.list_(pa.int64()))})

    return visit


def _askers(terms: DataFrame, index: DataFrame, n_docs: int, n_items: int, rare: tuple[float, ...],
            party_items: int) -> DataFrame:
    """The items that ask for each term, in parties of bounded size, with the term's weight and owner."""
    found = index.filter("term is not null").groupBy("term").agg(F.sum(F.size("places")).alias("df"))
    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2 * F.col("df") + 1)))
    owner = sum((F.col("df") > share * n_docs).cast("int") for share in rare)
    own = Window.partitionBy("item_id", "owner")
    later = Window.partitionBy("item_id").orderBy(F.desc("owner")).rangeBetween(Window.unboundedPreceding, 0)
    return (terms.join(found, "term").select("term", "item_id", weight.alias("weight"), owner.alias("owner"))
            .withColumn("open", F.sum("weight").over(later))
            .withColumn("left", F.col("open") - F.sum("weight").over(own))
            .withColumn("party", F.pmod(F.xxhash64("item_id"), F.lit(-(-n_items // party_items))).cast("long"))
            .groupBy("term", "owner", "party")
            .agg(F.collect_list(F.struct("item_id", "weight", "open", "left")).alias("askers")))


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 50, block_rows: int = 8192, party_items: int = 256,
                   rare: tuple[float, ...] = (0.001, 0.01, 0.1)) -> DataFrame:
    """The ``top`` documents (doc_id, text) for each item (item_id, text): item_id, rank, doc_id, score.

    Terms are runs of ASCII letters and digits and of all other characters beyond ASCII; A-Z is lower-cased. Scores
    are integers: each term of the item adds its weight, larger for rarer terms, times a share that grows with the
    term's frequency in the document and shrinks with the document's length. Equal scores are ranked by ascending
    doc_id; documents without any of the terms are not returned. ``rare`` bounds the share of documents that hold
    the terms of each owner but the last. Terms are told apart by 64-bit keys.

    Documents without an id, a text or terms take no part, and items without terms get no rows. Rows that share an
    item_id are one item. Repeated rows of documents are ranked each. Texts of any length are read whole. Other columns
    are not used.
    """
    spark = docs.sparkSession
    terms = materialize(_item_terms(items), "item-terms")
    docs = spread(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id is not null"))
    index = materialize(_index(docs, _asked_slots(terms), block_rows), "postings")
    n_docs, n_terms = index.agg(F.sum(F.size("doc_ids")), F.sum("n_terms")).first()
    n_items = terms.agg(F.count_distinct("item_id")).first()[0]
    n_docs, n_terms, salts = n_docs or 0, n_terms or 1, 16
    askers = materialize(_askers(terms, index, n_docs, max(n_items, 1), rare, party_items), "askers")
    postings = (index.withColumn("salt", F.pmod(F.xxhash64("block"), F.lit(salts)).cast("int"))
                .join(askers.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))), ["term", "salt"])
                .select("block", "party", "owner", "places", "often", "sizes", "askers"))
    kind = items.schema["item_id"].dataType.simpleString()
    fields = f"block long, party long, item_id {kind}, places array<int>, scores array<long>"
    bundles = spark.createDataFrame([], fields)
    for owner in range(len(rare) + 1):
        own = postings.filter(F.col("owner") == owner)
        bundles = (bundles.groupBy("block", "party").cogroup(own.groupBy("block", "party"))
                   .applyInArrow(_owner(top, n_docs, n_terms), fields))
    found = bundles.select("block", "item_id", F.explode(F.arrays_zip("places", "scores")).alias("found"))
    found = found.select("block", "item_id", F.col("found.places").alias("place"), F.col("found.scores").alias("score"))
    near = Window.partitionBy("item_id", "block").orderBy(F.desc("score"), "place")
    ids = index.select("block", F.posexplode("doc_ids").alias("place", "doc_id"))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return (found.filter("score > 0").withColumn("rank", F.row_number().over(near)).filter(F.col("rank") <= top)
            .join(ids, ["block", "place"]).withColumn("rank", rank).filter(F.col("rank") <= top)
            .select("item_id", "rank", "doc_id", "score"))


def benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item."""
    return rank_documents(read_table(spark, data_dir, "documents", ["doc_id", "text"]),
                          read_table(spark, data_dir, "benchmark", ["item_id", "text"]))

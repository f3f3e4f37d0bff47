"""Groups of documents whose word shingles overlap strongly (a Jaccard similarity join).

1. Documents with the same set of shingles collapse into one.
2. Shingles have an order, rarest first. Two similar sets share one of their first few
   (prefix filter), so only sets under a common shingle meet. There, each set is a point: its shingles hashed into groups
   and counted. An R-tree of these points bounds overlaps by the summed minima of the counts and
   leaves the pairs that can be similar enough; they join documents into clusters.
3. Each document's shingles are compared exactly with those of one earlier document of its cluster.
   Where all members pass, the cluster is a component. Only the texts of other clusters come
   together, and their surviving pairs are counted until all links are known.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferrovia.llm.words import as_bytes, hash_words, mix, ngram_hashes, text_batches, with_text_columns
from ferrovia.session import materialize
from ferrovia.tables import read_table

_LEAST_GROUPS = 64
_GROUP_SHINGLES = 8
_RARITY_BITS = 20
_PAGE = 64


def shingle_sets(texts: list[bytes], size: int, distinct: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each (distinct) shingle, sorted if distinct; a shorter text is one shingle as a whole."""
    words, counts = hash_words([t.lower() for t in texts])
    ends = np.cumsum(counts)
    owner = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(words)) - np.repeat(ends - counts, counts)
    grams = ngram_hashes(words, size)
    whole = place[:len(grams)] + size <= counts[owner[:len(grams)]]
    short = np.flatnonzero((counts > 0) & (counts < size))
    hashes = np.concatenate([grams[whole], *[ngram_hashes(words[ends[i] - counts[i]:ends[i]], int(counts[i]))
                                             for i in short.tolist()]])
    owner = np.concatenate([owner[:len(grams)][whole], short])
    if not distinct:
        return owner, hashes
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.r_[True, (np.diff(owner) != 0) | (np.diff(hashes) != 0)][:len(owner)]
    return owner[new], hashes[new]


def _shingle_counts(texts: DataFrame, size: int) -> np.ndarray:
    """How often shingles occur in all texts, by the leading bits of their hashes.

    The table's size is fixed. It only orders shingles, so it needs no exact count of each.
    """
    part = 1 << 12

    def count(batches):
        total = np.zeros(1 << _RARITY_BITS, dtype=np.int64)
        for batch in text_batches(batches, limit=2 << 20):
            hashes = shingle_sets(as_bytes(batch.column("text")), size, distinct=False)[1]
            total += np.bincount((hashes >> np.uint64(64 - _RARITY_BITS)).astype(np.int64), minlength=len(total))
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total) // part, dtype=np.int32)),
                                              pa.array(list(total.reshape(-1, part)))], names=["part", "counts"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"part": rows["part"].iloc[:1], "counts": [np.sum(rows["counts"].to_list(), axis=0)]})

    table = np.zeros((1 << _RARITY_BITS) // part * part, dtype=np.int64)
    for row in (texts.mapInArrow(count, "part int, counts array<long>")
                .groupBy("part").applyInPandas(add, "part int, counts array<long>").toPandas().itertuples()):
        table[row.part * part:(row.part + 1) * part] = row.counts
    return table


def _widths(sizes: np.ndarray) -> np.ndarray:
    """Number of groups (a power of two) in which a set's shingles are counted: at most eight in each on average.

    Fuller groups would let unrelated long texts look alike.
    """
    return 1 << np.ceil(np.log2(np.maximum(sizes / _GROUP_SHINGLES, _LEAST_GROUPS))).astype(np.int64)


def _group_counts(owner: np.ndarray, hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Each set's counts by group, one set after the other."""
    widths = _widths(sizes)
    place = (np.cumsum(widths) - widths)[owner] + (hashes.view(np.int64) & (widths[owner] - 1))
    return np.minimum(np.bincount(place, minlength=int(widths.sum())), 255).astype(np.uint8)


class _Points:
    """The sets' counts as points. Sets of up to twice as many groups are folded to be compared with smaller ones."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray):
        self.sizes, self.widths = sizes, _widths(sizes)
        starts = np.cumsum(self.widths) - self.widths
        self.tables = {}
        for width in np.unique(self.widths).tolist():
            place, parts, filled = np.zeros(len(sizes), dtype=np.int64), [], 0
            for folds in (1, 2):
                members = np.flatnonzero(self.widths == width * folds)
                place[members] = filled + np.arange(len(members))
                filled += len(members)
                parts.append(sum(counts[starts[members][:, None] + np.arange(k * width, (k + 1) * width)].astype(np.uint16)
                                 for k in range(folds)))
            self.tables[width] = place, np.concatenate(parts)

    def of(self, members: np.ndarray, width: int) -> np.ndarray:
        place, table = self.tables[width]
        return table[place[members]]


def _profiles(size: int, percent: int, rarity):
    """Set size, fingerprint, counts by group and prefix of each text."""
    def compute(texts: list[bytes]):
        owner, hashes = shingle_sets(texts, size)
        sizes = np.bincount(owner, minlength=len(texts))
        first = np.cumsum(sizes) - sizes

        def total(values: np.ndarray) -> np.ndarray:
            return np.diff(np.r_[np.uint64(0), np.cumsum(values, dtype=np.uint64)][np.r_[first, len(values)]]).view(np.int64)

        counts = _group_counts(owner, hashes, sizes)
        ends = np.r_[0, np.cumsum(_widths(sizes))].astype(np.int32)
        length = np.where(sizes > 0, sizes - -(-percent * sizes // 100) + 1, 0)
        order = np.lexsort((hashes, rarity.value[hashes >> np.uint64(64 - _RARITY_BITS)], owner))
        prefix = hashes[order][np.arange(len(hashes)) - first[owner] < length[owner]].view(np.int64)
        return (sizes, total(mix(hashes)), total(mix(hashes ^ np.uint64(0x5851F42D4C957F2D))),
                pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ends), pa.py_buffer(counts)]),
                pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(length)].astype(np.int32)), pa.array(prefix)))
    return compute


class _Links:
    """Sets of linked members (union-find)."""

    def __init__(self, count: int):
        self.parent = list(range(count))

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def join(self, i: int, j: int) -> None:
        a, b = self.root(i), self.root(j)
        self.parent[max(a, b)] = min(a, b)


def _close_pairs(points: _Points, percent: int, links: _Links, members: np.ndarray, verify) -> None:
    """Link all members whose overlap can be, and by ``verify`` is, large enough.

    The R-tree has pages of points of similar size; a page is entered if its largest counts allow a match.
    """
    members = members[np.argsort(points.sizes[members], kind="stable")]
    widths = points.widths[members]
    for width in np.unique(widths).tolist():
        near = members[(widths == width) | (widths == 2 * width)]
        counts, size = points.of(near, width), points.sizes[near]
        starts = np.arange(0, len(near), _PAGE)
        high, least = np.maximum.reduceat(counts, starts), size[starts]
        roots = np.array([links.root(m) for m in near.tolist()])
        for i, member in enumerate(near[:int((widths == width).sum())].tolist()):
            if (roots == roots[0]).all():
                break
            pages = np.flatnonzero((np.minimum(high, counts[i]).sum(axis=1) * (100 + percent) >= percent * (size[i] + least))
                                   & (starts + _PAGE > i + 1))
            for page in pages.tolist():
                others = np.arange(max(starts[page], i + 1), min(starts[page] + _PAGE, len(near)))
                others = others[roots[others] != roots[i]]
                bound = np.minimum(counts[others], counts[i]).sum(axis=1) * (100 + percent)
                others = others[bound >= percent * (size[i] + size[others])]
                if len(others):
                    others = others[verify(member, near[others])]
                    for j in np.unique(roots[others]).tolist():
                        links.join(roots[i], j)
                        roots[roots == j] = roots[i]


def _candidate_edges(percent: int, group_rows: int):
    """Links that can hold between sets under a common shingle, as a spanning forest."""
    def edges(rows: pd.DataFrame) -> pa.RecordBatch:
        ids, first, member = np.unique(rows["rep"].to_numpy(), return_index=True, return_inverse=True)
        sizes = rows["n_shingles"].to_numpy()[first]
        points = _Points(np.frombuffer(b"".join(rows["counts"].iloc[first]), dtype=np.uint8), sizes)
        starts = np.flatnonzero(np.diff(rows["token"].to_numpy(), prepend=~rows["token"].iloc[0]))
        lengths = np.diff(starts, append=len(rows))
        links = _Links(len(ids))
        pairs = starts[lengths == 2]
        a, b = member[pairs], member[pairs + 1]
        width = np.minimum(points.widths[a], points.widths[b])
        for w in np.unique(width).tolist():
            i, j = a[width == w], b[width == w]
            alike = np.maximum(points.widths[i], points.widths[j]) <= 2 * w
            i, j = i[alike], j[alike]
            close = (np.minimum(points.of(i, w), points.of(j, w)).sum(axis=1) * (100 + percent)
                     >= percent * (sizes[i] + sizes[j]))
            for x, y in zip(i[close].tolist(), j[close].tolist()):
                links.join(x, y)
        for g in np.flatnonzero(lengths > 2).tolist():
            _close_pairs(points, percent, links, member[starts[g]:starts[g] + lengths[g]], lambda _, others: slice(None))
        roots = np.array([links.root(i) for i in range(len(ids))], dtype=np.int64)
        linked = np.flatnonzero(roots != np.arange(len(ids)))
        return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[roots[linked]])], names=["a", "b"])

    def rows(batches):
        waiting: list[pd.DataFrame] = []
        for batch in batches:
            if batch.num_rows:
                waiting.append(batch.to_pandas())
            if sum(map(len, waiting)) >= group_rows:
                held = pd.concat(waiting)
                last = held["token"].to_numpy() == held["token"].iloc[-1]  # may go on in the next batch
                if not last.all():
                    yield edges(held[~last])
                waiting = [held[last]]
        if waiting:
            yield edges(pd.concat(waiting))
    return rows


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest id) of all ends of edges ``a``, ``b``.

    Each round links every id's neighbours to their smallest one, first the larger, then the smaller
    neighbours, until nothing changes.
    """
    def state(frame: DataFrame):
        return frame.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = materialize(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "edges")
    before = None
    while before != (now := state(edges)):
        before = now
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        edges = materialize(larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                            .union(lowest).filter("a <> b").distinct(), "edges")
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())


def _compared(size: int, percent: int):
    """Whether each row's two texts are similar. Rows with the same earlier text follow each other."""
    def compare(batches):
        for batch in text_batches(batches, limit=2 << 20):
            earlier, first, other = np.unique(batch.column("earlier").to_numpy(), return_index=True, return_inverse=True)
            owner, hashes = shingle_sets(as_bytes(batch.column("text"))
                                         + as_bytes(batch.column("earlier_text").take(pa.array(first))), size)
            sets = np.split(hashes, np.searchsorted(owner, np.arange(1, batch.num_rows + len(earlier))))
            shared = [len(np.intersect1d(sets[i], sets[batch.num_rows + j], assume_unique=True)) * (100 + percent)
                      >= percent * (len(sets[i]) + len(sets[batch.num_rows + j])) for i, j in enumerate(other.tolist())]
            yield pa.RecordBatch.from_arrays([batch.column("rep"), batch.column("earlier"), pa.array(shared, pa.bool_())],
                                             names=["rep", "earlier", "linked"])
    return compare


def _verified(size: int, percent: int):
    """Exact components within one cluster of texts."""
    def components(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("rep")
        texts = rows["text"].to_list()
        parts = np.flatnonzero(np.diff(np.cumsum([len(t) for t in texts]) >> 20, prepend=-1)).tolist()
        found = [shingle_sets([t.encode() for t in texts[a:b]], size) for a, b in zip(parts, [*parts[1:], len(texts)])]
        owner = np.concatenate([o.astype(np.int32) + np.int32(a) for a, (o, _) in zip(parts, found)])
        hashes = np.concatenate([h for _, h in found])
        sizes = np.bincount(owner, minlength=len(rows))
        first = np.cumsum(sizes) - sizes
        points = _Points(_group_counts(owner, hashes, sizes), sizes)
        links = _Links(len(rows))

        def similar(member: int, others: np.ndarray) -> np.ndarray:
            own = hashes[first[member]:first[member] + sizes[member]]
            found = np.concatenate([hashes[first[o]:first[o] + sizes[o]] for o in others.tolist()])
            place = np.minimum(np.searchsorted(own, found), len(own) - 1)
            shared = np.add.reduceat((own[place] == found).astype(np.int64), np.cumsum(sizes[others]) - sizes[others])
            return shared * (100 + percent) >= percent * (sizes[member] + sizes[others])

        ids = rows["rep"].to_numpy()
        known = np.flatnonzero(rows["linked"].to_numpy())
        for i, j in zip(known.tolist(), np.searchsorted(ids, rows["earlier"].to_numpy()[known].astype(np.int64)).tolist()):
            links.join(i, j)
        _close_pairs(points, percent, links, np.arange(len(rows)), similar)
        return pd.DataFrame({"rep": ids, "component_id": ids[[links.root(i) for i in range(len(ids))]]})
    return components


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80, id_column: str = "doc_id",
                      text_column: str = "text", group_rows: int = 50_000) -> DataFrame:
    """Each document's number of distinct ``size``-word shingles and its component of similar documents.

    Two documents are linked if their shared shingles are at least ``percent`` of those of both. A text
    with fewer words is one shingle; one without words, or null, has none and stands alone.
    ``component_id`` is the smallest id reachable by links. Rows that share an id but not the text are
    judged by one of their texts where others link to them; a null id stays null and links nothing.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    rarity = docs.sparkSession.sparkContext.broadcast(_shingle_counts(texts.select("text"), size))
    profiles = materialize(with_text_columns(
        texts, "text", _profiles(size, percent, rarity),
        {"n_shingles": "long", "print_a": "long", "print_b": "long", "counts": "binary", "prefix": "array<long>"},
        keep_text=False), "profiles")
    prints = ["n_shingles", "print_a", "print_b"]
    sets = (profiles.filter("n_shingles > 0 and id is not null").groupBy(*prints)
            .agg(F.min("id").alias("rep")))
    distinct = materialize(profiles.join(sets, prints).filter("id = rep")
                           .select("rep", "n_shingles", "counts", "prefix").dropDuplicates(["rep"]), "sets")
    # Shingles with the same members count as one: near copies share many.
    same = Window.partitionBy("shingle")
    shared = (distinct.select("rep", F.explode("prefix").alias("shingle"))
              .select("rep", F.count("*").over(same).alias("uses"), F.bit_xor(F.xxhash64("rep")).over(same).alias("token"))
              .filter("uses > 1").select("rep", "token"))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = materialize(shared.repartition(partitions, "rep").distinct().join(distinct.drop("prefix"), "rep")
                        .repartition(partitions, "token").sortWithinPartitions("token", "rep")
                        .mapInArrow(_candidate_edges(percent, group_rows), "a long, b long"), "candidates")
    clusters = connected_components(edges).withColumnRenamed("id", "rep")
    texts = docs.select(F.col(id_column).cast("long").alias("rep"), F.col(text_column).alias("text"))
    members = materialize(texts.filter("text is not null").join(clusters, "rep").dropDuplicates(["rep"]), "members")
    pairs = (edges.groupBy(F.col("a").alias("rep")).agg(F.min("b").alias("earlier")).join(members, "rep")
             .join(members.select(F.col("rep").alias("earlier"), F.col("text").alias("earlier_text")), "earlier"))
    compared = materialize(pairs.select("rep", "earlier", "text", "earlier_text")
                           .mapInArrow(_compared(size, percent), "rep long, earlier long, linked boolean"), "compared")
    judged = clusters.join(compared, "rep", "left").withColumn("linked", F.coalesce("linked", F.lit(False)))
    unclear = judged.filter("not linked and rep <> component").select("component").distinct()
    exact = (judged.join(unclear, "component", "left_anti").select("rep", F.col("component").alias("component_id"))
             .union(judged.join(unclear, "component", "left_semi").join(members.select("rep", "text"), "rep")
                    .groupBy("component").applyInPandas(_verified(size, percent), "rep long, component_id long")))
    return (profiles.select("id", *prints).join(sets, prints, "left").join(exact, "rep", "left")
            .select(F.col("id").alias(id_column), "n_shingles",
                    F.when(F.col("id").isNotNull(), F.coalesce("component_id", "rep", "id")).alias("component_id")))


def keep_one_of_similar(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Documents without those similar to one of a smaller id, directly or through others.

    Of rows with the same id one stays; rows without an id all stay.
    """
    found = similar_documents(docs.select("doc_id", "text"), size, percent)
    kept = found.filter("doc_id = component_id").select("doc_id").distinct()
    one = Window.partitionBy("doc_id").orderBy("text")
    return (docs.join(kept, "doc_id", "left_semi").withColumn("similar_row", F.row_number().over(one))
            .filter("similar_row = 1").drop("similar_row").select(*docs.columns)
            .union(docs.filter("doc_id is null")))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share 90 % of their three-word shingles."""
    return similar_documents(read_table(spark, data_dir, "documents", ["doc_id", "text"]), size=3, percent=90)

"""Shards of nearly equal bytes by histogram sort.

Rows have a 63-bit sort key: the hash of the text, then the hash of the id, so that
copies of a text are neighbours. Each round counts the exact bytes in finer key
ranges around the wanted boundaries, until every splitter is within tolerance; then
rows move once. A group of copies is cut only where it is larger than the tolerance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferrovia.session import materialize
from ferrovia.tables import read_table

_ID_BITS = 23
_RANGE_BITS = (53, 43, 33, 23, 13, 3, 0)


def _sort_key(text: str, row_id: str) -> Column:
    high = F.shiftleft(F.shiftrightunsigned(F.xxhash64(F.coalesce(text, F.lit(""))), 24), _ID_BITS)
    return high + F.shiftrightunsigned(F.xxhash64(row_id), 64 - _ID_BITS)


def find_splitters(sizes: DataFrame, shards: int, tolerance: float = 0.01) -> list[int]:
    """Keys at which shards 1, 2, ... begin; ``sizes`` has the columns ``key`` and ``size``.

    A splitter's bytes below it differ from the wanted ones by at most half of ``tolerance`` times
    a shard's share, or half of the row at that place if that is larger. Each round brings at most
    1,024 sums per open splitter to the driver.
    """
    total = sizes.agg(F.sum("size")).first()[0] or 0
    wanted = {k: total * k / shards for k in range(1, shards)}
    splitters: dict[int, int] = {}
    ranges = {k: (0, 0) for k in wanted}  # for each open splitter: its range's number and the bytes below it
    wide = 63
    for narrow in _RANGE_BITS:
        if not ranges or not total:
            break
        prefix = F.shiftright("key", wide)
        counted = (sizes.filter(prefix.isin(sorted({r for r, _ in ranges.values()})))
                   .groupBy(F.shiftright("key", narrow).alias("range")).agg(F.sum("size").alias("bytes")).collect())
        inside: dict[int, list] = {}
        for row in sorted(counted, key=lambda r: r["range"]):
            inside.setdefault(row["range"] >> (wide - narrow), []).append(row)
        still_open = {}
        for k, (number, below) in ranges.items():
            for row in inside[number]:
                if below + row["bytes"] >= wanted[k]:
                    break
                below += row["bytes"]
            if row["bytes"] <= tolerance * total / shards or narrow == 0:
                after = below + row["bytes"] - wanted[k] < wanted[k] - below
                splitters[k] = row["range"] + after << narrow
            else:
                still_open[k] = row["range"], below
        ranges, wide = still_open, narrow
    return [splitters.get(k, 0) for k in range(1, shards)]


def _shard_of(key: Column, splitters: list[int], first: int = 0) -> Column:
    """The number of splitters at or below a key, by halving."""
    if not splitters:
        return F.lit(first)
    middle = len(splitters) // 2
    return F.when(key < splitters[middle], _shard_of(key, splitters[:middle], first)).otherwise(
        _shard_of(key, splitters[middle + 1:], first + middle + 1))


def shard_by_bytes(docs: DataFrame, shards: int = 40, row_overhead: int = 16, tolerance: float = 0.01,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Add ``size`` (UTF-8 bytes and ``row_overhead``), ``shard`` and ``slot`` (gapless from 0 in its shard).

    A null text has no bytes. Rows with the same id and text can't be told apart and share a shard.
    An empty table gives an empty result. Columns of the three names are replaced.
    """
    keyed = docs.drop("size", "shard", "slot").withColumns({
        "size": F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long") + row_overhead,
        "shard_key": _sort_key(text_column, id_column)})
    sizes = materialize(keyed.select(F.col("shard_key").alias("key"), "size"), "shard-keys")
    splitters = find_splitters(sizes, shards, tolerance)

    def place(key: Column) -> dict[str, Column]:
        # Id hashes spread each shard, whatever its texts, over 256 parts that are numbered side by side.
        return {"shard": _shard_of(key, splitters), "shard_part": F.pmod(key, F.lit(256)).cast("int")}

    parts = sizes.select(*[c.alias(n) for n, c in place(F.col("key")).items()]).groupBy("shard", "shard_part").count()
    starts = parts.select("shard", "shard_part", F.coalesce(F.sum("count").over(
        Window.partitionBy("shard").orderBy("shard_part").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("part_start"))  # at most 256 rows for each shard
    order = Window.partitionBy("shard", "shard_part").orderBy("shard_key", id_column)
    return (keyed.withColumns(place(F.col("shard_key"))).withColumn("slot", F.row_number().over(order) - 1)
            .join(F.broadcast(starts), ["shard", "shard_part"])
            .withColumn("slot", F.col("slot") + F.col("part_start"))
            .drop("shard_part", "part_start", "shard_key"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    checked = docs.withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit("")).cast("binary")))
    return shard_by_bytes(checked).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                                          F.lit(None).cast("int").alias("grown_shard"))

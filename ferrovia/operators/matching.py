"""Matching typed search text against names without comparing every pair.

A request matches a name when the name contains the text ignoring letter
case, with ``%`` and ``_`` as wildcards (``ilike '%text%'``). A substring
test cannot be a join key, so both sides are reduced to short n-grams first:
the request contributes the rarest n-gram of the longest literal piece of
its text, each name contributes all of its n-grams, and the two are
equi-joined; the exact ``ilike`` test then runs on the candidates only.
Every true match shares that n-gram, so nothing is lost. The names under a
frequent n-gram are split into parts, so no task gets more than some of them.

A text with no literal character (only wildcards) matches every name long
enough; it is keyed on the empty gram, which every name also carries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ferrovia.functions.text import contains_text

GRAM = 3
PART_ROWS = 10_000


def _request_grams(text: F.Column) -> F.Column:
    """All n-grams of the longest literal piece; a piece shorter than that is its own."""
    pieces = F.split(F.lower(text), "[%_]")
    longest = F.aggregate(pieces, F.lit(""),
                          lambda acc, p: F.when(F.length(p) > F.length(acc), p).otherwise(acc))
    starts = F.sequence(F.lit(1), F.greatest(F.length(longest) - (GRAM - 1), F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: longest.substr(i, F.lit(GRAM))))


def _name_grams(name: F.Column) -> F.Column:
    lowered = F.lower(name)
    n = F.length(lowered)
    grams = F.transform(
        F.sequence(F.lit(1), F.greatest(n * GRAM, F.lit(1))),
        lambda i: lowered.substr(((i - 1) % n) + 1, ((i - 1) / n).cast("int") + 1))
    grams = F.when(n > 0, grams).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.array_union(grams, F.array(F.lit(""))))


def gram_index(names: DataFrame, name_col: str, part_rows: int = PART_ROWS) -> tuple[DataFrame, DataFrame]:
    """Names by n-gram and part, and the number of names and parts of each n-gram.

    Parts hold about ``part_rows`` names each.
    """
    distinct_names = names.select(name_col).filter(F.col(name_col).isNotNull()).distinct()
    # A few long names make many n-grams, so they are dealt to all tasks first.
    tasks = names.sparkSession.sparkContext.defaultParallelism
    grams = (distinct_names.repartition(tasks, name_col).withColumn("_gram", F.explode(_name_grams(F.col(name_col))))
                           .filter(F.length("_gram") <= GRAM))
    sizes = grams.groupBy("_gram").agg(F.count(F.lit(1)).alias("_names")).withColumn(
        "_parts", F.ceil(F.col("_names") / part_rows).cast("int"))
    frequent = sizes.filter("_parts > 1").select("_gram", "_parts")
    part = F.pmod(F.xxhash64(name_col), F.coalesce("_parts", F.lit(1))).cast("int")
    return grams.join(F.broadcast(frequent), "_gram", "left").withColumn("_part", part).drop("_parts"), sizes


def match_text(requests: DataFrame, text_col: str, names: DataFrame, name_col: str,
               part_rows: int = PART_ROWS, smallest: bool = False) -> DataFrame:
    """Pairs of request rows and name rows where the name contains the request text.

    With ``smallest`` only the smallest matching name of each text counts. Requests with a NULL text match nothing. Column names of the two inputs
    must not overlap.
    """
    index, sizes = gram_index(names, name_col, part_rows)
    texts = requests.select(text_col).filter(F.col(text_col).isNotNull()).distinct()
    size = F.struct(F.coalesce("_names", F.lit(0)).alias("n"), "_gram", "_parts")
    rarest = (texts.withColumn("_gram", F.explode(_request_grams(F.col(text_col)))).join(sizes, "_gram", "left")
              .groupBy(text_col).agg(F.min(size).alias("_r"))
              .filter("_r.n > 0")  # else no name has the n-gram
              .select(text_col, "_r._gram", F.explode(F.sequence(F.lit(0), F.col("_r._parts") - 1)).alias("_part")))
    # There are few different n-grams of this length, however many names there are.
    wanted = F.broadcast(rarest.select("_gram").distinct())
    hits = rarest.join(index.join(wanted, "_gram", "left_semi"), ["_gram", "_part"]).filter(
        contains_text(F.col(name_col), F.col(text_col)))
    if smallest:
        hits = hits.groupBy(text_col).agg(F.min(name_col).alias(name_col))
    return requests.join(hits.select(text_col, name_col), text_col).join(names, name_col)

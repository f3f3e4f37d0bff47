"""Column-set operators: declared columns, drifting headers, missing references."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F


def align_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exactly ``columns`` in that order: missing ones are NULL text, extras dropped."""
    present = set(df.columns)
    return df.select(*[F.col(c) if c in present else F.lit(None).cast("string").alias(c)
                       for c in columns])


def resolve_columns(df: DataFrame, rules: Sequence[tuple[Sequence[str], str]]) -> DataFrame:
    """Lower-case every header, then rename the first header containing all given substrings.

    ``rules`` is a list of (substrings, new_name); a rule with no matching
    header is skipped. Headers already claimed by an earlier rule are not
    reused.
    """
    lowered = df.toDF(*[c.lower() for c in df.columns])
    renames: dict[str, str] = {}
    for needles, new_name in rules:
        for col in lowered.columns:
            if col in renames:
                continue
            if all(n.lower() in col for n in needles):
                renames[col] = new_name
                break
    return lowered.withColumnsRenamed(renames)


def missing_references(child: DataFrame, parent: DataFrame, child_key: str,
                       parent_key: str | None = None) -> DataFrame:
    """Distinct non-NULL ``child_key`` values that no parent row carries."""
    pk = parent_key or child_key
    parents = parent.select(F.col(pk).alias(child_key)).distinct()
    return (child.select(child_key).filter(F.col(child_key).isNotNull()).distinct()
                 .join(parents, child_key, "left_anti"))


def union_keys(frames, key: str) -> DataFrame:
    """Distinct non-NULL values of ``key`` across several tables."""
    parts = [f.select(key) for f in frames]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col(key).isNotNull()).distinct()

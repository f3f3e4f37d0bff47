"""Reading stored tables by name (whole or projected)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Scan ``<base_dir>/<name>.parquet``; a projection reaches the Parquet reader."""
    df = spark.read.parquet(table_path(base_dir, name))
    if columns:
        df = df.select(*columns)
    return df

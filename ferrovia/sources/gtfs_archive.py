"""GTFS feeds delivered as ZIP archives.

A ZIP archive is not splittable, so parallelism comes from archives and
members: each task opens one archive (read as a binary file) and streams one
member through pandas in chunks, emitting all-text rows. Only an empty field
is NULL; a missing member yields no rows.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

CHUNK_ROWS = 100_000


def _member_rows(member: str, columns: Sequence[str]):
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as archive:
                    names = [n for n in archive.namelist() if n.endswith(member)]
                    if not names:
                        continue
                    with archive.open(names[0]) as handle:
                        for chunk in pd.read_csv(handle, dtype=str, keep_default_na=False,
                                                 na_values=[""], chunksize=CHUNK_ROWS,
                                                 encoding="utf-8-sig"):
                            out = pd.DataFrame({c: chunk[c] if c in chunk.columns else None
                                                for c in columns})
                            out["source_archive"] = path
                            yield out.astype(object).where(out.notna(), None)
    return read


def read_gtfs_archive(spark: SparkSession, paths: str | Sequence[str], member: str,
                      columns: Sequence[str]) -> DataFrame:
    """Rows of the first member whose name ends with ``member`` in each archive, as text.

    ``columns`` are the declared columns: missing ones are NULL, extras are
    dropped. Adds ``source_archive``.
    """
    archives = spark.read.format("binaryFile").load(list(paths) if not isinstance(paths, str) else paths)
    schema = ", ".join(f"`{c}` string" for c in columns) + ", source_archive string"
    return archives.select("path", "content").mapInPandas(_member_rows(member, list(columns)), schema)

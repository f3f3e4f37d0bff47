"""From raw documents to packed training sequences, in stages that are stored one after the other.

Each stage takes all documents that the one before kept and returns them with the same
columns; the last returns the pieces of token sequences.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrovia.llm.languages import fit_languages, identify_languages
from ferrovia.llm.packing import pack_documents
from ferrovia.llm.similar_texts import keep_one_of_similar
from ferrovia.llm.substrings import remove_repeated_passages
from ferrovia.llm.toxicity import fit_toxicity, grade_toxicity
from ferrovia.session import materialize
from ferrovia.tables import read_table


def _apply(docs: DataFrame, operator: Callable[[DataFrame], DataFrame], keep: str | None = None) -> DataFrame:
    """Run an operator that adds columns, keep the rows that meet a condition, and return the columns of ``docs``.

    Columns besides ``doc_id`` and ``text`` get other names meanwhile, so that none is replaced.
    """
    names = {c: f"document_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")}
    result = operator(docs.withColumnsRenamed(names))
    return (result.filter(keep) if keep else result).select(*[F.col(names.get(c, c)).alias(c) for c in docs.columns])


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without letters and texts far from every language that the labelled ones teach."""
    model = fit_languages(docs)
    return _apply(docs, lambda d: identify_languages(d, model), "accepted")


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents, as the table ``labels`` teaches."""
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels", ["doc_id", "toxic"]))
    return _apply(docs, lambda d: grade_toxicity(d, model), "not toxic")


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return keep_one_of_similar(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that stand in an earlier document too."""
    return _apply(docs, remove_repeated_passages)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places of all documents' pieces in training sequences."""
    return pack_documents(docs.select("doc_id", "text"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("languages", known_languages),
    ("toxicity", without_toxic),
    ("near copies", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result is stored in the shared folder and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

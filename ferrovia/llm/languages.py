"""Language identification by the nearest of several centroids per language.

A text is a vector of its three-byte sequences (letters folded, other ASCII signs
as spaces), weighted by TF-IDF and scaled to length one. Labelled texts of a
language form a few clusters; a text belongs to the language of the centroid with
the largest cosine. Texts too far from every centroid are rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrovia.llm.words import with_text_columns
from ferrovia.tables import read_table

_SIZE = 8192
_FOLD = np.array([32 if b < 128 and not chr(b).isalpha() else ord(chr(b).lower()) if b < 128 else b
                  for b in range(256)], dtype=np.uint32)


def _counts(texts: list[bytes]) -> np.ndarray:
    """Hashed counts of three-byte sequences, one row per text; sequences end with their text."""
    counts = np.zeros(len(texts) * _SIZE, dtype=np.float32)
    lengths = np.fromiter((len(t) + 2 for t in texts), dtype=np.int64, count=len(texts))
    data = _FOLD[np.frombuffer(b"".join([b" " + t + b" " for t in texts]), dtype=np.uint8)]
    grams = (data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:]
    inside = np.ones(len(data), dtype=bool)
    ends = np.cumsum(lengths)
    inside[ends - 1] = inside[ends - 2] = False
    inside[:-2] &= grams != 0x202020
    grams = grams[inside[:-2]]
    owner = np.repeat(np.arange(len(texts)), lengths)[:-2][inside[:-2]]
    place = (grams * np.uint32(2654435761)) >> np.uint32(32 - 13)
    counts += np.bincount(owner * _SIZE + place, minlength=len(counts)).astype(np.float32)
    return counts.reshape(len(texts), _SIZE)


@dataclass
class LanguageModel:
    """Languages of the centroids, the centroids and the IDF weights; the size doesn't grow with the corpus."""

    languages: list[str]
    centroids: np.ndarray
    weights: np.ndarray

    def vectors(self, texts: list[bytes]) -> np.ndarray:
        vectors = np.log1p(_counts(texts)) * self.weights
        norm = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        return vectors / np.maximum(norm, 1e-12)[:, None]

    def predict(self, texts: list[bytes]) -> tuple[list[str], np.ndarray]:
        """Language and cosine of the nearest centroid; ``und`` and 0 without any letter."""
        names, scores = [], []
        for begin in range(0, len(texts), 256):
            part = texts[begin:begin + 256]
            cosines = self.vectors(part) @ self.centroids.T
            best = cosines.argmax(axis=1)
            for text, b, row in zip(part, best.tolist(), cosines):
                letter = any(map(str.isalpha, text.decode("utf-8", "replace")))
                names.append(self.languages[b] if letter else "und")
                scores.append(min(max(float(row[b]), 0.0), 1.0) if letter else 0.0)
        return names, np.array(scores, dtype=np.float64)


def _clusters(vectors: np.ndarray, count: int, rng: np.random.Generator) -> np.ndarray:
    """Centroids of unit vectors by spherical k-means."""
    centroids = vectors[rng.choice(len(vectors), min(count, len(vectors)), replace=False)]
    for _ in range(10):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        centroids = np.stack([vectors[nearest == k].sum(axis=0) if (nearest == k).any() else centroids[k]
                              for k in range(len(centroids))])
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1), 1e-12)[:, None]
    return centroids


def fit_languages(docs: DataFrame, sample_per_language: int = 500, clusters: int = 4, max_bytes: int = 1_000_000,
                  text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Learn from about ``sample_per_language`` labelled texts of each language, chosen by the text's hash.

    Only texts of up to ``max_bytes`` are learned from. Rows without a label or without a text are left out.
    """
    usable = docs.select(F.col(text_column).alias("text"), F.col(language_column).alias("lang")).filter(
        (F.length("text") > 0) & F.col("lang").isNotNull() & (F.octet_length("text") <= max_bytes))
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        raise ValueError("no labelled text to learn languages from")
    share = F.create_map(*[F.lit(x) for lang, n in sorted(counts.items())
                           for x in (lang, min(1.0, sample_per_language / n))])
    chance = F.pmod(F.xxhash64("text", F.lit(7)), F.lit(1_000_003)) / 1_000_003
    rows = usable.filter(chance < share[F.col("lang")]).collect()
    languages = sorted({r["lang"] for r in rows})
    model = LanguageModel([], np.empty((0, _SIZE), np.float32), np.ones(_SIZE, np.float32))
    texts = {lang: sorted(r["text"].encode() for r in rows if r["lang"] == lang) for lang in languages}
    present = sum(((_counts(texts[lang][i:i + 100]) > 0).sum(axis=0) for lang in languages
                   for i in range(0, len(texts[lang]), 100)), np.zeros(_SIZE))
    model.weights = np.log((1 + len(rows)) / (1 + present)).astype(np.float32) + np.float32(0.1)
    rng = np.random.default_rng(11)
    parts = []
    for lang in languages:
        vectors = np.concatenate([model.vectors(texts[lang][i:i + 100]) for i in range(0, len(texts[lang]), 100)])
        parts.append(_clusters(vectors, clusters, rng))
        model.languages += [lang] * len(parts[-1])
    model.centroids = np.concatenate(parts)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text",
                       min_similarity: float = 0.03) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine, 0 to 1) and ``accepted`` to every row.

    A null text or one without a letter is ``und`` with score 0. Rejected (not accepted) are those
    and texts less similar than ``min_similarity`` to every centroid. Columns of the three names are
    replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: list[bytes]):
        names, scores = shared.value.predict(texts)
        return names, scores, scores >= min_similarity

    return with_text_columns(docs, text_column, compute, {"lang_pred": "string", "score": "double", "accepted": "boolean"})


def held_out(doc_id: Column) -> Column:
    """The third of the documents that language models never learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    model = fit_languages(docs.filter(~held_out(F.col("doc_id"))))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")

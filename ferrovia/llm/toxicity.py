"""Toxicity grades by cumulative-link ordinal regression on sparse word features.

Grades are 0 (clean), 1 (mild) and 2 (severe). All thresholds share one weight per
feature: P(grade > k) = sigmoid(evidence - threshold k). The expected severity is
the sum of these probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrovia.llm.words import find_words, mix, with_text_columns
from ferrovia.tables import read_table

_PREFIXES = (4, 6)
_FOLD = bytes(32 if b < 128 and not chr(b).isalnum() else ord(chr(b).lower()) if b < 128 else b for b in range(256))


def _features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each word and of its first 4 and 6 bytes, which related forms share."""
    joined, begins, lengths, hashes, counts = find_words([t.translate(_FOLD) for t in texts])
    owner = np.repeat(np.arange(len(texts)), counts)
    data, owners, features = np.frombuffer(joined, dtype=np.uint8), [owner], [hashes]
    for size in _PREFIXES:
        long = lengths > size
        start, value = begins[long], np.full(int(long.sum()), size, dtype=np.uint64)
        for k in range(size):
            value = (value << np.uint64(8)) | data[start + k]
        owners.append(owner[long])
        features.append(mix(value))
    return np.concatenate(owners), np.concatenate(features)


@dataclass
class ToxicityModel:
    """Weights of known features (sorted by hash) and the ordered thresholds."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    cut: float = 0.5  # from this P(grade > 0) on, a text counts as toxic

    def __post_init__(self):
        self.likely = np.zeros(1 << 20, dtype=bool)  # most words are unknown; their leading bits tell so
        self.likely[self.features >> np.uint64(44)] = True

    def present(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Distinct pairs of text and known feature."""
        owner, features = _features(texts)
        likely = self.likely[features >> np.uint64(44)]
        owner, features = owner[likely], features[likely]
        place = np.minimum(np.searchsorted(self.features, features), max(len(self.features) - 1, 0))
        known = self.features[place] == features if len(self.features) else np.zeros(len(place), dtype=bool)
        pairs = np.unique(owner[known] * len(self.features) + place[known])
        return pairs // max(len(self.features), 1), pairs % max(len(self.features), 1)

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """P(grade > k) for each text and threshold."""
        owner, feature = self.present(texts)
        evidence = np.bincount(owner, weights=self.weights[feature], minlength=len(texts))
        return 1 / (1 + np.exp(np.clip(self.thresholds - evidence[:, None], -50, 50)))


def _fit(owner: np.ndarray, feature: np.ndarray, scale: np.ndarray, grades: np.ndarray,
         steps: int = 300, decay: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Weights (as multiples of ``scale``) and thresholds of least log loss, by Adam on all rows."""
    above = np.stack([grades > 0, grades > 1], axis=1).astype(float)
    values = np.concatenate([np.full(len(scale), 0.2), [1.0, 3.0]])
    first, second = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        evidence = np.bincount(owner, weights=(values[:-2] * scale)[feature], minlength=len(grades))
        error = 1 / (1 + np.exp(np.clip(values[-2:] - evidence[:, None], -50, 50))) - above
        slope = np.bincount(feature, weights=error.sum(axis=1)[owner], minlength=len(scale)) * scale / len(grades)
        gradient = np.concatenate([slope + decay * values[:-2], -error.mean(axis=0)])
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient ** 2
        values = values - 0.05 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        values[-1] = max(values[-1], values[-2])  # thresholds stay in order
    return values[:-2] * scale, values[-2:]


def _best_cut(above: np.ndarray, toxic: np.ndarray) -> float:
    """The P(grade > 0) that parts toxic from clean texts with the fewest errors; the lowest of equal ones."""
    odds = np.log(above) - np.log1p(-above)
    order = np.argsort(odds, kind="stable")
    odds, toxic = odds[order], toxic[order]
    errors = np.cumsum(toxic)[:-1] + np.cumsum(~toxic[::-1])[::-1][1:]
    errors = np.where(np.diff(odds) > 1e-9, errors, len(odds))
    best = int(np.argmin(errors))
    return float(1 / (1 + np.exp(-(odds[best] + odds[best + 1]) / 2)))


def _learn(owner: np.ndarray, feature: np.ndarray, count: int, toxic: np.ndarray, rows: np.ndarray,
           max_features: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights of all ``count`` features (0 for those that tell nothing) and thresholds, from some texts."""
    weights = np.zeros(count)
    if toxic[rows].all() or not toxic[rows].any():
        return weights, np.array([30.0, 30.0])
    use = rows[owner]
    owner, feature = (np.cumsum(rows) - 1)[owner[use]], feature[use]
    toxic = toxic[rows]
    with_it = np.bincount(feature[toxic[owner]], minlength=count)
    without = np.bincount(feature[~toxic[owner]], minlength=count)
    ratio = np.log((with_it + 0.5) / (toxic.sum() + 1)) - np.log((without + 0.5) / ((~toxic).sum() + 1))
    score = np.where((with_it + without >= 4) & (np.abs(ratio) > 1), np.abs(ratio) * np.sqrt(with_it + without), 0)
    kept = np.argsort(-score, kind="stable")[:max_features]
    kept = np.sort(kept[score[kept] > 0])
    place = np.full(count, -1)
    place[kept] = np.arange(len(kept))
    use = place[feature] >= 0
    owner, feature = owner[use], place[feature[use]]
    telling = np.bincount(owner, weights=ratio[kept][feature] > 2, minlength=len(toxic))
    grades = toxic.astype(int) + (toxic & (telling > np.median(telling[toxic])))
    weights[kept], thresholds = _fit(owner, feature, ratio[kept], grades)
    return weights, thresholds


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 6_000, max_features: int = 50_000,
                 max_bytes: int = 1_000_000) -> ToxicityModel:
    """Learn from about ``sample`` labelled documents, chosen by the hash of their ids.

    ``labels`` says of some ``doc_id`` whether they are toxic (1) or not (0). Toxic texts with more
    than the median number of telling features count as severe. Rows with nulls and texts over
    ``max_bytes`` aren't learned from. Without examples of both kinds no text is toxic.
    """
    labels = labels.select("doc_id", "toxic").dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, sample / max(labels.count(), 1))
    chosen = labels.filter(F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1_000_003)) / 1_000_003 < share)
    rows = (docs.select("doc_id", "text").filter(F.octet_length("text") <= max_bytes)
            .join(F.broadcast(chosen), "doc_id").select("text", "toxic").collect())
    rows.sort()  # the order of arrival must not matter
    toxic = np.array([r["toxic"] for r in rows], dtype=np.int64) > 0
    if toxic.all() or not toxic.any():
        return ToxicityModel(np.empty(0, np.uint64), np.zeros(0), np.array([50.0, 50.0]))
    texts = [r["text"].encode() for r in rows]
    owners, features = [], []
    for begin in range(0, len(texts), 500):  # distinct features of each text
        owner, found = _features(texts[begin:begin + 500])
        order = np.lexsort((found, owner))
        owner, found = owner[order], found[order]
        new = np.r_[True, (np.diff(owner) != 0) | (np.diff(found) != 0)][:len(owner)]
        owners.append(owner[new] + begin)
        features.append(found[new])
    owner, (names, feature) = np.concatenate(owners), np.unique(np.concatenate(features), return_inverse=True)
    above = np.empty(len(texts))
    half = np.arange(len(texts)) // 25 % 2  # rows are sorted by text, so copies mostly share a half
    for side in (0, 1):  # each half is judged by what the other one teaches
        weights, thresholds = _learn(owner, feature, len(names), toxic, half != side, max_features)
        evidence = np.bincount(owner, weights=weights[feature], minlength=len(texts))
        above[half == side] = 1 / (1 + np.exp(np.clip(thresholds[0] - evidence, -30, 30)))[half == side]
    weights, thresholds = _learn(owner, feature, len(names), toxic, half >= 0, max_features)
    known = weights != 0
    return ToxicityModel(names[known], weights[known], thresholds, _best_cut(above, toxic))


def grade_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """Add ``severity`` (expected grade, 0 to 2) and ``toxic`` (a grade above 0, by the
    cut that parts the labelled texts best).

    A null or empty text has no evidence and is clean. Columns of the two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: list[bytes]):
        above = shared.value.probabilities(texts)
        return above.sum(axis=1), above[:, 0] >= shared.value.cut

    return with_text_columns(docs, text_column, compute, {"severity": "double", "toxic": "boolean"})


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of every document, and whether it is toxic."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels", ["doc_id", "toxic"]))
    return grade_toxicity(docs, model).select("doc_id", "toxic", "severity")

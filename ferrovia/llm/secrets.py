"""Secrets in texts: fixed patterns, and strings in the format of credentials that those patterns found.

The patterns label credentials. From a bounded sample of them, one probabilistic automaton per kind is
inferred: the credentials form a prefix tree of character classes, and states whose continuations
do not differ significantly are merged. Ordinary long strings of the same texts give one
more automaton. Every other long string is then scored by how much likelier it is as a credential
than as an ordinary string.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferrovia.llm.words import as_bytes, text_batches, with_text_columns
from ferrovia.tables import read_table

KINDS = ["assign", "access", "hex"]
_KEYWORDS = [b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key"]
_ASSIGN = re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE)
_ACCESS, _HEX = re.compile(rb"AKIA[A-Z0-9]{16,}"), re.compile(rb"[0-9a-f]{24,}")
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_CLASSES = [b"0123456789", b"abcdef", b"ghijklmnopqrstuvwxyz", b"ABCDEF", b"GHIJKLMNOPQRSTUVWXYZ",
            b"+", b"/", b"_", b".", b"=", b"-"]
_CLASS = np.full(256, -1, dtype=np.int8)
for _place, _members in enumerate(_CLASSES):
    _CLASS[list(_members)] = _place
_SHORTEST, _LONGEST = 16, 256


@dataclass
class Automaton:
    """Next state and log-probability for each state and character class; the last column is the end of the string."""

    following: np.ndarray
    log_share: np.ndarray

    def score(self, strings: list[bytes]) -> np.ndarray:
        """Log-likelihood of each string."""
        lengths = np.fromiter(map(len, strings), dtype=np.int64, count=len(strings))
        order = np.argsort(-lengths, kind="stable")
        symbols = _CLASS[np.frombuffer(b"".join(strings), dtype=np.uint8)]
        begins = (np.cumsum(lengths) - lengths)[order]
        left = len(strings) - np.searchsorted(np.sort(lengths), np.arange(lengths.max(initial=0)), side="right")
        state, total = np.zeros(len(strings), dtype=np.int64), np.zeros(len(strings))
        together = int(np.count_nonzero(left > 8))
        for step, n in enumerate(left[:together].tolist()):
            symbol = symbols[begins[:n] + step]
            total[:n] += self.log_share[state[:n], symbol]
            state[:n] = self.following[state[:n], symbol]
        following, log_share = self.following.tolist(), self.log_share.tolist()
        for i in range(int(left[together]) if together < len(left) else 0):  # the few longest strings, one by one
            at, value = int(state[i]), float(total[i])
            for symbol in symbols[begins[i] + together:begins[i] + lengths[order[i]]].tolist():
                value += log_share[at][symbol]
                at = following[at][symbol]
            state[i], total[i] = at, value
        result = np.empty(len(strings))
        result[order] = total + self.log_share[state, -1]
        return result


def infer_automaton(strings: list[bytes], certainty: float = 0.95) -> Automaton:
    """Merge the states of the strings' prefix tree that do not differ at the given certainty."""
    edges: list[dict[int, list[int]]] = [{}]  # per state: class -> [next state, times taken]
    ends, visits = [0], [0]
    for string in strings:
        state = 0
        visits[0] += 1
        for symbol in _CLASS[list(string)].tolist():
            if symbol not in edges[state]:
                edges[state][symbol] = [len(edges), 0]
                edges.append({})
                ends.append(0)
                visits.append(0)
            edges[state][symbol][1] += 1
            state = edges[state][symbol][0]
            visits[state] += 1
        ends[state] += 1
    width = np.sqrt(0.5 * np.log(2 / (1 - certainty)))

    def alike(a: int, b: int) -> bool:
        bound = width * (visits[a] ** -0.5 + visits[b] ** -0.5)
        if abs(ends[a] / visits[a] - ends[b] / visits[b]) > bound:
            return False
        for symbol in edges[a].keys() | edges[b].keys():
            next_a, n_a = edges[a].get(symbol, (None, 0))
            next_b, n_b = edges[b].get(symbol, (None, 0))
            if abs(n_a / visits[a] - n_b / visits[b]) > bound or (n_a and n_b and not alike(next_a, next_b)):
                return False
        return True

    def merge(a: int, b: int) -> None:
        ends[a] += ends[b]
        visits[a] += visits[b]
        for symbol, (state, n) in edges[b].items():
            if symbol in edges[a]:
                edges[a][symbol][1] += n
                merge(edges[a][symbol][0], state)
            else:
                edges[a][symbol] = [state, n]

    final, waiting = [0], deque([(0, symbol) for symbol in sorted(edges[0])])
    settled = {0}
    while waiting:
        state, symbol = waiting.popleft()
        new = edges[state][symbol][0]
        if new in settled:
            continue
        same = next((old for old in final if alike(old, new)), None)
        if same is None:
            final.append(new)
            settled.add(new)
            waiting.extend((new, s) for s in sorted(edges[new]))
        else:
            edges[state][symbol][0] = same
            merge(same, new)
            waiting.extend((old, s) for old in final for s in sorted(edges[old]) if edges[old][s][0] not in settled)
    number = {state: i for i, state in enumerate(final)}
    counts = np.full((len(final), len(_CLASSES) + 1), 0.01)
    following = np.zeros((len(final), len(_CLASSES)), dtype=np.int64)
    for state, i in number.items():
        counts[i, -1] += ends[state]
        for symbol, (to, n) in edges[state].items():
            counts[i, symbol] += n
            following[i, symbol] = number[to]
    return Automaton(following, np.log(counts / counts.sum(axis=1, keepdims=True)))


def _scan(joined: bytes) -> tuple[list[tuple[int, int, int, bytes]], list[tuple[int, int]]]:
    """Pattern matches (begin, kind, end, credential) and all other strings of credential characters."""
    lowered = joined.translate(_LOWER)
    starts = []
    for word in _KEYWORDS:
        at = lowered.find(word)
        while at >= 0:
            starts.append(at)
            at = lowered.find(word, at + 1)
    found, end = [], 0
    for at in sorted(starts):
        match = _ASSIGN.match(joined, at) if at >= end else None
        if match:
            end = match.end()
            if len(match[1]) >= 6:
                found.append((at, 0, end, match[1]))
    inside = np.concatenate([[False], _CLASS[np.frombuffer(joined, dtype=np.uint8)] >= 0, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2)
    runs = edges[edges[:, 1] - edges[:, 0] >= _SHORTEST]
    for begin, end in runs[runs[:, 1] - runs[:, 0] >= 20].tolist():
        for kind, pattern in ((1, _ACCESS), (2, _HEX)):
            found += [(m.start(), kind, m.end(), m[0]) for m in pattern.finditer(joined, begin, end)]
    found.sort(key=lambda f: f[:2])
    begins, ends = np.array([f[0] for f in found]), np.sort([f[2] for f in found])
    free = np.searchsorted(begins, runs[:, 1]) == np.searchsorted(ends, runs[:, 0], side="right")  # no match overlaps
    others = []
    for begin, end in runs[free].tolist():
        string = joined[begin:end]
        begin, end = end - len(string.lstrip(b".=-/")), begin + len(string.rstrip(b".-/"))
        if end - begin >= _SHORTEST:
            others.append((begin, end))
    return found, others


@dataclass
class SecretFormats:
    """Automata of the kinds of credentials that were seen often enough, and of ordinary strings."""

    kinds: list[Automaton]
    ordinary: Automaton
    margin: float

    def accepts(self, strings: list[bytes]) -> np.ndarray:
        if not self.kinds or not strings:
            return np.zeros(len(strings), dtype=bool)
        return np.max([a.score(strings) for a in self.kinds], axis=0) - self.ordinary.score(strings) >= self.margin


def fit_secret_formats(docs: DataFrame, sample: int = 1000, fewest: int = 20, margin: float = 12.0) -> SecretFormats:
    """Infer the formats of credentials from up to ``sample`` distinct ones of each kind and as many ordinary strings.

    Formats are learned from strings of up to 256 characters; strings of any length are judged by them.
    Kinds with fewer than ``fewest`` credentials are left out. A string counts as a credential if it is e^``margin``
    times likelier as one.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, limit=2 << 20):
            joined = b"\n".join(as_bytes(batch.column("text")))
            found, others = _scan(joined)
            values = {(kind, value[:_LONGEST]) for _, kind, _, value in found} | {
                (3, joined[a:b]) for a, b in others if b - a <= _LONGEST}
            kinds, strings = zip(*values) if values else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.int32()), pa.array(strings, pa.binary())],
                                             names=["kind", "value"])

    by_hash = Window.partitionBy("kind").orderBy(F.xxhash64("value"))
    seen = (docs.select("text").mapInArrow(rows, "kind int, value binary").distinct()
            .withColumn("place", F.row_number().over(by_hash)).filter(F.col("place") <= sample).collect())
    values = [sorted(bytes(r["value"]) for r in seen if r["kind"] == kind) for kind in range(4)]
    kinds = [infer_automaton(v) for v in values[:3] if len(v) >= fewest]
    formats = SecretFormats(kinds, infer_automaton(values[3]), 0.0)
    for _ in range(3):  # credentials that no pattern found are not ordinary strings
        likely = formats.accepts(values[3])
        formats.ordinary = infer_automaton([v for v, yes in zip(values[3], likely) if not yes])
    formats.margin = margin
    return formats


def find_secrets(docs: DataFrame, formats: SecretFormats, text_column: str = "text") -> DataFrame:
    """Find secrets in whole texts.

    Keeps all columns but the text and adds ``n_assign``, ``n_access`` and ``n_hex``, the matches of the fixed patterns
    (a keyword with its value, an access key id, a long hexadecimal string); ``base_spans``, their places; and
    ``spans``, which adds strings in the format of a credential as ``format``. Places are kind:start:end in
    characters, the end exclusive, by start and then kind, joined by commas.

    A null text is an empty one, without matches. Repeated rows and an empty table are no special case. Texts of any
    length are read whole. Columns of the added names are replaced.
    """

    def compute(texts: list[bytes]) -> list[list]:
        joined = b"\n".join(texts)
        found, others = _scan(joined)
        accepted = formats.accepts([joined[a:b] for a, b in others])
        spans = sorted([f[:3] for f in found] + [(a, 3, b) for (a, b), yes in zip(others, accepted) if yes])
        begins = np.cumsum([0, *(len(t) + 1 for t in texts[:-1])])
        counts, base, every = np.zeros((len(texts), 4), dtype=np.int64), [[] for _ in texts], [[] for _ in texts]
        at = np.array([begin for begin, _, _ in spans], dtype=np.int64)
        text = np.searchsorted(begins, at, side="right") - 1
        if spans:  # a character begins at every byte that does not continue one
            characters = np.cumsum(np.frombuffer(joined, dtype=np.uint8) & 0xC0 != 0x80)
            at = characters[at] - characters[begins[text]]
        for i, start, (begin, kind, end) in zip(text.tolist(), at.tolist(), spans):
            place = f"{[*KINDS, 'format'][kind]}:{start}:{start + end - begin}"  # secrets are ASCII
            counts[i, kind] += 1
            every[i].append(place)
            if kind < 3:
                base[i].append(place)
        return [*counts.T[:3], [",".join(p) for p in base], [",".join(p) for p in every]]

    fields = {"n_assign": "bigint", "n_access": "bigint", "n_hex": "bigint", "base_spans": "string", "spans": "string"}
    return with_text_columns(docs, text_column, compute, fields, keep_text=False)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, with a digest of the places that the fixed patterns found."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return find_secrets(docs, fit_secret_formats(docs)).select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans")

"""Words of whole texts as arrays: the shared first step of the text operators.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Hashing works on whole byte arrays, in segments, so a
very long text needs little more memory than its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SEGMENT = 1 << 20
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_MARK, _PLAIN = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
_MARK[[44, 46]] = True
_PLAIN[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
_BYTE_VALUES = np.random.default_rng(1).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit of 64-bit values over all output bits (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _powers(count: int) -> np.ndarray:
    steps = np.full(count, _BASE, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def hash_runs(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """64-bit hashes of the runs of bytes that start at ``offsets`` (the first is 0) and follow each other."""
    cuts = np.unique(np.searchsorted(offsets, np.arange(0, len(data), _SEGMENT))).tolist()
    hashes = []
    for a, b in zip(cuts, [*cuts[1:], len(offsets)]):
        stop = int(offsets[b]) if b < len(offsets) else len(data)
        begins = offsets[a:b] - offsets[a:a + 1]
        part = data[int(offsets[a]) if a < b else stop:stop]
        if not len(part):
            continue
        lengths = np.diff(begins, append=len(part))
        place = np.arange(len(part)) - np.repeat(begins, lengths)
        values = _BYTE_VALUES[part] * _powers(int(lengths.max()))[place]
        hashes.append(mix(np.add.reduceat(values, begins) + lengths.astype(np.uint64)))
    return np.concatenate(hashes) if hashes else np.empty(0, dtype=np.uint64)


def find_words(texts: list[bytes], split_marks: bool = False):
    """All words of all texts: the joined bytes, each word's begin, length and hash, and words per text.

    With ``split_marks``, a full stop or comma between an ASCII letter or digit and a
    separator is a word of its own.
    """
    joined = b" ".join(texts) + b" "
    data = np.frombuffer(joined, dtype=np.uint8)
    hashes, begins, sizes, begin = [], [], [], 0
    while begin < len(data):
        end = min(begin + _SEGMENT, len(data))
        while not _SPACE[data[end - 1]]:  # a segment ends after a separator
            step = np.flatnonzero(_SPACE[data[end:end + _SEGMENT]])
            end = end + int(step[0]) + 1 if len(step) else min(end + _SEGMENT, len(data))
        part = data[begin:end]
        inside = ~_SPACE[part]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        if split_marks:
            first[1:-1] |= _MARK[part[1:-1]] & _PLAIN[part[:-2]] & ~inside[2:]
        if inside.any():
            offsets = np.flatnonzero(first[inside])
            hashes.append(hash_runs(part[inside], offsets))
            begins.append(np.flatnonzero(first) + begin)
            sizes.append(np.diff(offsets, append=int(inside.sum())))
        begin = end
    if not hashes:
        none = np.empty(0, dtype=np.int64)
        return joined, none, none, none.astype(np.uint64), np.zeros(len(texts), dtype=np.int64)
    text_ends = np.cumsum(np.fromiter((len(t) + 1 for t in texts), dtype=np.int64, count=len(texts)))
    starts = np.concatenate(begins)
    counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    return joined, starts, np.concatenate(sizes), np.concatenate(hashes), counts


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of all texts, in order, and each text's number of words."""
    return find_words(texts)[3:]


class RememberedIds:
    """Token ids of pieces of text, kept by the pieces' hashes in flat arrays.

    Holds up to ``limit`` bytes between calls; when more come, it starts anew.
    """

    def __init__(self, limit: int = 48 << 20):
        self.limit = limit
        self._clear()

    def _clear(self) -> None:
        self.keys = np.empty(0, dtype=np.uint64)
        self.starts = np.empty(0, dtype=np.int64)
        self.sizes = np.empty(0, dtype=np.int64)
        self.ids = np.empty(0, dtype=np.uint32)

    def bytes_held(self) -> int:
        return self.keys.nbytes + self.starts.nbytes + self.sizes.nbytes + self.ids.nbytes

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        place = np.searchsorted(self.keys, keys)
        found = place < len(self.keys)
        found[found] = self.keys[place[found]] == keys[found]
        return place, found

    def _add(self, keys: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> None:
        starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
        keys = np.concatenate([self.keys, keys])
        order = np.argsort(keys, kind="stable")
        self.sizes = np.concatenate([self.sizes, sizes])[order]
        self.keys, self.starts, self.ids = keys[order], starts[order], np.concatenate([self.ids, ids])

    def encode(self, joined: bytes, begins: np.ndarray, lengths: np.ndarray, hashes: np.ndarray,
               encode_new) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all given pieces in a row, and how many each has.

        ``encode_new`` gets a list of distinct pieces and returns their numbers of ids and the ids.
        """
        keys, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        place, found = self._find(keys)
        if not found.all():
            new = first[~found]
            pieces = [joined[b:e] for b, e in zip(begins[new].tolist(), (begins[new] + lengths[new]).tolist())]
            self._add(keys[~found], *encode_new(pieces))
            place, _ = self._find(keys)
        place = place[inverse]
        sizes = self.sizes[place]
        shift = self.starts[place] - (np.cumsum(sizes) - sizes)
        ids = self.ids[np.repeat(shift, sizes) + np.arange(int(sizes.sum()))]
        if self.bytes_held() > self.limit:
            self._clear()
        return ids, sizes


def ngram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each position on; the last ``size - 1`` positions have none."""
    total = np.zeros(max(len(words) - size + 1, 0), dtype=np.uint64)
    for k in range(size if len(total) else 0):
        total = total * np.uint64(_BASE) + words[k:k + len(total)]
    return mix(total)


def text_batches(batches: Iterator[pa.RecordBatch], text: str = "text",
                 limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Re-cut Arrow batches so that each holds about ``limit`` bytes of text (or one longer text)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def as_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of a string column; null becomes empty."""
    return pc.fill_null(column.cast(pa.binary() if column.type != pa.large_string() else pa.large_binary()), b"").to_pylist()


def with_text_columns(docs: DataFrame, text_column: str, compute, fields: dict[str, str],
                      keep_text: bool = True) -> DataFrame:
    """Add columns that ``compute`` derives from batches of whole texts.

    ``compute`` gets UTF-8 texts (null: empty) and returns one array per field; ``fields`` gives
    names and types. Columns of those names are replaced, all others stay as they are.
    """
    kept = [c for c in docs.columns if c not in fields and (keep_text or c != text_column)]
    source = "computed_from"
    while source in kept:
        source += "_"

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, source, 2 << 20):
            made = compute(as_bytes(batch.column(source)))
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), *map(pa.array, made)], names=[*kept, *fields])

    kinds = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept]
    return docs.select(*kept, F.col(text_column).alias(source)).mapInArrow(
        rows, ", ".join(kinds + [f"`{name}` {kind}" for name, kind in fields.items()]))

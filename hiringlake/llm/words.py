"""Words and word shingles of raw text, shared by the text operators.

Words are maximal runs of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, with ASCII letters in lower case. ``bytes.lower`` and
``bytes.split`` follow exactly this rule, so texts are handled as UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                         0xD6E8FEB86659FD93, 0xA0761D6478BD642F], dtype=np.uint64)


def words(text: bytes | None) -> list[bytes]:
    """The words of a text; a null text has none."""
    return text.lower().split() if text else []


class Memo(dict):
    """A dictionary that computes missing values and starts afresh when it is full."""

    def __init__(self, compute, limit: int = 1_000_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        value = self.compute(key)
        if len(self) >= self.limit:
            self.clear()
        self[key] = value
        return value


def word_hashes() -> Memo:
    """64-bit hashes of words, remembered between texts."""
    return Memo(xxhash.xxh3_64_intdigest)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def shingle_set(text: bytes | None, hashes: Memo, size: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's ``size``-word shingles.

    A text with fewer words is one shingle, its whole word sequence; one without words
    gives an empty set.
    """
    found = words(text)
    if not found:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))
    k = min(size, len(h))
    total = np.full(len(h) - k + 1, k, np.uint64)
    for i in range(k):
        total = mix(total) + h[i:len(h) - k + 1 + i] * _MULTIPLIERS[i % 5]
    return np.unique(mix(total))


def runs(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """One table for each run of rows with equal ``key``; runs may span batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            part = batch.slice(start, end - start)
            if held and held[-1].column(key)[0] != part.column(key)[0]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(part)
    if held:
        yield pa.Table.from_batches(held)

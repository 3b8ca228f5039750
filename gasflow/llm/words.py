"""Words, shingles and their 64-bit hashes for whole batches of texts at once.

A word is a run of bytes other than space and the control characters tab to
carriage return. Everything works on the UTF-8 bytes of an Arrow text column,
with one numpy operation per step instead of one Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
CHUNK_BYTES = 250_000

_PRIME = 0x9E3779B97F4A7C15
_PRIME_INVERSE = pow(_PRIME, -1, 2**64)
_BYTE = np.random.default_rng(20).integers(1, 2**64, 256, dtype=np.uint64)
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[65:91] = _BYTE[97:123]
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next call."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, CHUNK_BYTES), base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if n <= 2 * CHUNK_BYTES:
            _powers[base] = have
    return have[:n]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each begins (plus the
    end of the last). A null text counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    begins = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(begins):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[begins[0] : begins[-1]], begins - begins[0]


def chunks(batches: Iterator[pa.RecordBatch], column: str, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices whose texts together hold about ``size`` bytes
    (a longer text comes alone), so that working arrays stay small."""
    for batch in batches:
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def runs(member: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of set flags begins and ends; none spans two texts."""
    if not len(member):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    edge = np.zeros(len(member) + 1, bool)
    edge[begins] = True
    starts, ends = edge[:-1].copy(), edge[1:].copy()
    starts[1:] |= ~member[:-1]
    ends[:-1] |= ~member[1:]
    return np.flatnonzero(member & starts), np.flatnonzero(member & ends) + 1


def word_runs(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins and ends."""
    return runs(~IS_SPACE[data], begins)


def run_hashes(data: np.ndarray, first: np.ndarray, last: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of the bytes of each run ``first:last``, from prefix sums
    of a polynomial modulo 2**64. ``lower`` treats A-Z as a-z."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_BYTE_LOWER if lower else _BYTE)[data] * powers(_PRIME, len(data)), out=total[1:])
    return mix((total[last] - total[first]) * powers(_PRIME_INVERSE, len(data) + 1)[first])


def word_hashes(data: np.ndarray, begins: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, and the index of each text's first word (plus the
    number of words)."""
    first, last = word_runs(data, begins)
    return run_hashes(data, first, last, lower), np.searchsorted(first, begins)


def shingle_hashes(words: np.ndarray, begins: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each run of ``size`` words, and the index of each text's
    first one (plus their number). A text with fewer words has one shingle,
    its whole word sequence; a text without words has none."""
    counts = np.diff(begins)
    n = len(words)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(begins), np.int64)
    end = np.repeat(begins[1:], counts)
    at = np.arange(n)
    total = words.copy()
    for k in range(1, min(size, n)):
        inside = at[: n - k] + k < end[: n - k]
        total[: n - k] += np.where(inside, words[k:] * np.uint64(pow(_PRIME, k, 2**64)), np.uint64(0))
    whole = (at + size <= end) | (at == np.repeat(begins[:-1], counts))
    here = np.where(counts == 0, 0, np.maximum(counts - size + 1, 1))
    return mix(total[whole]), np.concatenate([[0], np.cumsum(here)])

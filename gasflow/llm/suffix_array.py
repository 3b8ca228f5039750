"""Suffix arrays by induced sorting, a bucket of equal first symbols at a time."""

from __future__ import annotations

import numpy as np

from gasflow.llm.words import mix, powers

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def _spread(buckets: list[list[np.ndarray]], symbols: np.ndarray, at: np.ndarray) -> None:
    """Append positions to the buckets of their symbols, in their order."""
    if not len(at):
        return
    order = np.argsort(symbols, kind="stable")
    found, first = np.unique(symbols[order], return_index=True)
    for symbol, part in zip(found.tolist(), np.split(at[order], first[1:]), strict=True):
        buckets[symbol].append(part)


def _join(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate(parts) if parts else np.zeros(0, np.int64)


def _induce(text: np.ndarray, lms: np.ndarray, size: int) -> np.ndarray:
    """The order of all suffixes from that of the leftmost smaller ones.

    A suffix larger than the next one follows from it in a pass over rising
    buckets, a smaller one in a pass over falling buckets."""
    given: list[list[np.ndarray]] = [[] for _ in range(size)]
    _spread(given, text[lms], lms)
    larger: list[list[np.ndarray]] = [[] for _ in range(size)]
    smaller: list[list[np.ndarray]] = [[] for _ in range(size)]
    for passed, direction in ((larger, 1), (smaller, -1)):
        for c in range(size)[::direction]:
            wave = _join(passed[c])
            passed[c] = [wave]
            while len(wave):  # runs of one symbol induce within their bucket
                wave = wave[wave > 0] - 1
                wave = wave[text[wave] == c]
                passed[c].append(wave)
            rest = given[c] if direction == 1 else [part[::-1] for part in larger[c][::-1]]
            before = _join([*passed[c], *rest])
            before = before[before > 0] - 1
            symbols = text[before]
            onward = symbols > c if direction == 1 else symbols < c
            if onward.any():
                _spread(passed, symbols[onward], before[onward])
    ends = [part for c in range(1, size) for part in (*larger[c], *(p[::-1] for p in smaller[c][::-1]))]
    return np.concatenate([[len(text) - 1], *ends]).astype(np.int64)


def suffix_array(text: np.ndarray, size: int, depth: int) -> np.ndarray:
    """Start positions of the suffixes of ``text`` in order of at least their
    first ``depth`` symbols. Symbols are below ``size``; the last is the only 0.
    """
    n = len(text)
    change = np.flatnonzero(np.append(text[1:] != text[:-1], True))
    following = change[np.searchsorted(change, np.arange(n))]  # end of the run of equal symbols
    rises = np.append(text[1:] > text[:-1], True)[following]
    lms = np.flatnonzero(rises & np.append(False, ~rises[:-1]))

    # Sort and name the substrings from each leftmost smaller suffix to the next.
    order = _induce(text, lms, size)
    total = np.append(np.uint64(0), np.cumsum((text.astype(np.uint64) + np.uint64(1)) * powers(_BASE, n)))
    end = np.minimum(np.append(lms[1:], n - 1) + 1, n)
    content = mix((total[end] - total[lms]) * powers(_BASE_INVERSE, n)[lms]) + (end - lms).astype(np.uint64)
    number = np.full(n, -1)
    number[lms] = np.arange(len(lms))
    sorted_lms = number[order]
    sorted_lms = sorted_lms[sorted_lms >= 0]
    name = np.empty(len(lms), np.int64)
    name[sorted_lms] = np.cumsum(np.append(0, content[sorted_lms[1:]] != content[sorted_lms[:-1]]))

    # The names form a shorter text, whose suffixes are ranked by the same
    # text at half the resolution, and so on until the depth is covered.
    step = 1
    while 2 * step < depth + 2 and name.max(initial=0) + 1 < len(name):
        later = np.append(name[step:] + 1, np.zeros(min(step, len(name)), np.int64))[: len(name)]
        name = np.unique(name * (len(name) + 1) + later, return_inverse=True)[1]
        step *= 2
    return _induce(text, lms[np.argsort(name, kind="stable")], size)


def common_prefixes(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """The permuted common prefixes of a byte text: for each position, how many
    bytes from there, up to ``length``, equal those of the suffix before it in
    the suffix array. The first suffix has none."""
    padded = np.append(text.astype(np.uint8), np.zeros(length + 8, np.uint8))
    eight = np.ndarray(len(text) + length, "<u8", padded, strides=(1,))
    before = np.empty(len(text), np.int64)
    before[order[1:]], before[order[0]] = order[:-1], order[0]
    equal = np.zeros(len(text), np.int64)
    going = np.flatnonzero(np.arange(len(text)) != order[0])
    for offset in range(0, length, 8):
        differ = eight[going + offset] ^ eight[before[going] + offset]
        lowest = differ & (~differ + np.uint64(1))  # the first bit that differs
        equal[going] += np.where(differ == 0, 8, np.log2(np.maximum(lowest, 1).astype(float)).astype(np.int64) // 8)
        going = going[differ == 0]
    return np.minimum(equal, length)

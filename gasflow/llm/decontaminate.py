"""Benchmark decontamination by greedy string tiling: the longest matches
between a document and a test item are marked first, each word at most once, so
that a test passage is found even if its parts stand in another order."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gasflow.llm.words import IS_SPACE, SHINGLE_WORDS, chunks, run_hashes, runs, shingle_hashes, text_bytes

# Least length of a tile in words, and least share of an item's words that tiles cover.
MIN_TILE = SHINGLE_WORDS
MIN_COVERAGE = 0.75
# Test items are sent to the tasks in blocks of at most about so many bytes of text.
BLOCK_BYTES = 8_000_000

LEAKS = "doc_id long, item_id long, coverage double, matched_words int, item_words int"

_WORD = ~IS_SPACE
_WORD[list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")] = False


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-case words without punctuation, and where each text's begin."""
    data, begins = text_bytes(pc.utf8_lower(column))
    first, last = runs(_WORD[data], begins)
    return run_hashes(data, first, last), np.searchsorted(first, begins)


def tile(at: np.ndarray, item_at: np.ndarray, item_words: int) -> int:
    """The item's words that tiles cover. ``at`` and ``item_at`` are the word
    positions of equal seeds of ``MIN_TILE`` words in document and item."""
    order = np.lexsort((at, at - item_at))
    at, item_at = at[order], item_at[order]
    ends = np.flatnonzero(np.append((np.diff(at) != 1) | (np.diff(item_at) != 1), True))
    starts = np.append(0, ends[:-1] + 1)
    matches = [(-(int(e - s) + MIN_TILE), int(at[s]), int(item_at[s])) for s, e in zip(starts, ends, strict=True)]
    heapq.heapify(matches)
    base, top = int(at.min()), int(at.max()) + MIN_TILE
    used, item_used = np.zeros(top - base, bool), np.zeros(item_words, bool)
    while matches:
        length, a, b = heapq.heappop(matches)
        taken = used[a - base : a - base - length] | item_used[b : b - length]
        if not taken.any():
            used[a - base : a - base - length] = item_used[b : b - length] = True
            continue
        free = np.flatnonzero(np.diff(np.concatenate([[True], taken, [True]])))  # begins and ends of unmarked stretches
        for s, e in zip(free[::2].tolist(), free[1::2].tolist(), strict=True):
            if e - s >= MIN_TILE:
                heapq.heappush(matches, (s - e, a + s, b + s))
    return int(item_used.sum())


class Items:
    """A block of test items with an index of their seeds' fingerprints."""

    def __init__(self, ids: list[int], texts: list[str | None]):
        words, begins = _words(pa.array(texts, pa.string()))
        self.ids, self.n_words = np.array(ids, np.int64), np.diff(begins)
        seeds, seed_begins = shingle_hashes(words, begins, MIN_TILE)
        item = np.repeat(np.arange(len(ids)), np.diff(seed_begins))
        place = np.arange(len(seeds)) - seed_begins[item]
        order = np.argsort(seeds, kind="stable")
        self.item, self.place = item[order], place[order]
        self.seeds, self.first, self.times = np.unique(seeds[order], return_index=True, return_counts=True)

    def leaks(self, column: pa.Array) -> list[tuple[int, int, int]]:
        """Row, item and covered words of each item found in a text."""
        words, begins = _words(column)
        seeds, seed_begins = shingle_hashes(words, begins, MIN_TILE)
        if not len(seeds) or not len(self.seeds):
            return []
        known = np.minimum(np.searchsorted(self.seeds, seeds), len(self.seeds) - 1)
        hits = np.flatnonzero(self.seeds[known] == seeds)
        times = self.times[known[hits]]
        entry = np.repeat(self.first[known[hits]] - np.cumsum(times) + times, times) + np.arange(times.sum())
        at = np.repeat(hits, times)
        row = np.searchsorted(seed_begins, at, "right") - 1
        pair = row * len(self.ids) + self.item[entry]
        order = np.argsort(pair, kind="stable")
        found = []
        for part in np.split(order, np.flatnonzero(np.diff(pair[order])) + 1):
            if not len(part):
                continue
            r, i = divmod(int(pair[part[0]]), len(self.ids))
            places, n = np.unique(self.place[entry[part]]), int(self.n_words[i])
            if n < MIN_TILE:  # its only seed is the whole item, found in a text of the same words
                found.append((r, i, n))
                continue
            in_seeds = MIN_TILE + int(np.minimum(np.diff(places), MIN_TILE).sum())
            if in_seeds < MIN_COVERAGE * n:  # tiles cover no other words
                continue
            covered = tile(at[part] - seed_begins[r], self.place[entry[part]], n)
            if covered >= MIN_COVERAGE * self.n_words[i]:
                found.append((r, i, covered))
        return found


def blocks(benchmark: DataFrame) -> Iterator[Items]:
    """All test items, block by block; the driver holds one at a time."""
    ids, texts, size = [], [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).toLocalIterator():
        ids.append(row["item_id"])
        texts.append(row["text"])
        size += len(row["text"] or "")
        if size >= BLOCK_BYTES:
            yield Items(ids, texts)
            ids, texts, size = [], [], 0
    yield Items(ids, texts)


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each document and test item of which tiles cover at least
    ``MIN_COVERAGE``, with the covered share and number of words.

    Null and empty texts match nothing. An item shorter than a tile matches
    documents of the same words and no others, as so few words are no evidence
    within a longer text.
    Repeated rows of either table repeat their matches. Other columns are
    ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def search(items: Items) -> DataFrame:
        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in chunks(batches, "text"):
                found = np.array(items.leaks(batch["text"]), np.int64).reshape(-1, 3)
                size = items.n_words[found[:, 1]]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].take(pa.array(found[:, 0])),
                        pa.array(items.ids[found[:, 1]]),
                        pa.array(found[:, 2] / size),
                        pa.array(found[:, 2].astype(np.int32)),
                        pa.array(size.astype(np.int32)),
                    ],
                    ["doc_id", "item_id", "coverage", "matched_words", "item_words"],
                )

        return texts.mapInArrow(rows, LEAKS)

    leaks = None
    for items in blocks(benchmark):
        leaks = search(items) if leaks is None else leaks.union(search(items))
    return leaks


def drop_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no test item, unchanged."""

    def without(items: Items, rest: DataFrame) -> DataFrame:
        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in chunks(batches, "text"):
                clean = np.ones(batch.num_rows, bool)
                clean[[row for row, _, _ in items.leaks(batch["text"])]] = False
                yield batch.filter(pa.array(clean))

        return rest.mapInArrow(rows, documents.schema)

    for items in blocks(benchmark):
        documents = without(items, documents)
    return documents

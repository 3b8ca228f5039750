"""Best-fit packing of tokenized documents into sequences of one length.

The packing is decided on the number of pieces of each length, which never
exceeds the capacity, and so is the same optimum for any number of documents:
large pieces are matched in pairs, small ones fill the tightest gaps. Each piece
then finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gasflow.llm.tokens import TextEncoder
from gasflow.llm.words import chunks
from gasflow.session import cut_lineage

CAPACITY = 1024
END_OF_DOCUMENT = 2


def tokenize(documents: DataFrame, capacity: int = CAPACITY, folder: str | None = None) -> DataFrame:
    """Each document's token ids and the end mark, in pieces of at most
    ``capacity``: doc_id, piece, start, length, ids (little-endian unsigned
    32-bit numbers).

    Only longer documents are cut; all their pieces but the first are full. A
    null text counts as empty and gives the end mark alone. Other columns are
    ignored; repeated rows give repeated pieces.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(folder)  # its words go when the task ends
        for batch in chunks(batches, "text"):
            out = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                ids = encoder.encode(text or "") + end
                n = len(ids) // 4
                cuts = [0, *range(n % capacity or capacity, n + 1, capacity)]
                out += [(doc_id, k, a, b - a, ids[4 * a : 4 * b]) for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*out, strict=True), kinds, strict=True)], names
            )

    names = ["doc_id", "piece", "start", "length", "ids"]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        rows, "doc_id long, piece int, start long, length long, ids binary"
    )


class Plan:
    """Where the pieces of each length go: runs of pieces with neighbouring
    ranks that take the same offset in neighbouring sequences."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = np.zeros(capacity + 1, np.int64)
        for length, n in counts.items():
            self.left[length] = n
        self.used = np.zeros(capacity + 1, np.int64)
        self.sequences = 0
        self.gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by room left: first sequence and number
        self.runs: list[tuple[int, int, int, int]] = []  # length, first rank, first sequence, offset
        self.match_large()
        self.fill_small()
        self.runs.sort()
        table = np.array(self.runs, np.int64).reshape(-1, 4)
        self.key = table[:, 0] << 44 | table[:, 1]
        self.rank, self.sequence, self.offset = table[:, 1], table[:, 2], table[:, 3]

    def put(self, length: int, sequence: int, n: int, offset: int) -> None:
        self.runs.append((length, int(self.used[length]), sequence, offset))
        self.used[length] += n
        self.left[length] -= n

    def open(self, n: int) -> int:
        self.sequences += n
        return self.sequences - n

    def match_large(self) -> None:
        """Pieces over a third of the capacity, at most two to a sequence:
        each takes the largest partner that fits, the largest piece first."""
        third = self.capacity // 3
        for length in range(self.capacity, third, -1):
            while n := int(self.left[length]):
                partners = np.flatnonzero(self.left[third + 1 : min(length, self.capacity - length) + 1])
                partner = int(partners[-1]) + third + 1 if len(partners) else 0
                if partner == length and n == 1:
                    partner = int(partners[-2]) + third + 1 if len(partners) > 1 else 0
                if partner:
                    n = n // 2 if partner == length else min(n, int(self.left[partner]))
                first = self.open(n)
                self.put(length, first, n, 0)
                if partner:
                    self.put(partner, first, n, length)
                self.gaps[self.capacity - length - partner].append((first, n))

    def fill_small(self) -> None:
        """The rest by falling length, each into the smallest gap that holds it."""
        for length in range(self.capacity // 3, 0, -1):
            while n := int(self.left[length]):
                gap = min((g for g, groups in self.gaps.items() if g >= length and groups), default=self.capacity)
                each = min(gap // length, n)
                if self.gaps[gap]:
                    first, there = self.gaps[gap].pop()
                else:
                    there = n // each
                    first = self.open(there)
                taken = min(there, n // each)
                if taken < there:
                    self.gaps[gap].append((first + taken, there - taken))
                for k in range(each):
                    self.put(length, first, taken, self.capacity - gap + k * length)
                self.gaps[gap - each * length].append((first, taken))

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        run = np.searchsorted(self.key, length << 44 | rank, "right") - 1
        return self.sequence[run] + rank - self.rank[run], self.offset[run]


def place(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to a table of pieces by their
    column ``length`` (1 to ``capacity``); sequences are filled from offset 0
    without holes. Repeated rows are placed each on its own."""
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in pieces.schema)}, _part int, _place long"

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count the pieces of each length within this task."""
        seen, part = np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            length = batch["length"].to_numpy()
            order = np.argsort(length, kind="stable")
            n = np.bincount(length, minlength=capacity + 1)
            place = np.empty(len(length), np.int64)
            place[order] = np.arange(len(length)) + np.repeat(seen - (np.cumsum(n) - n), n)
            seen += n
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(length), part, np.int32)), pa.array(place)],
                [*batch.schema.names, "_part", "_place"],
            )

    numbered = cut_lineage(pieces.mapInArrow(number, schema))
    each = numbered.groupBy("length", "_part").agg(F.count("*").alias("_n"))
    totals = {row["length"]: row["n"] for row in each.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    plan = Plan(totals, capacity)
    before = F.sum("_n").over(Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = each.select("length", "_part", F.coalesce(before, F.lit(0)).alias("_before"))

    @F.pandas_udf("sequence_id long, offset long")
    def find(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = plan.find(length.to_numpy(), rank.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    placed = numbered.join(starts, ["length", "_part"]).withColumn("_at", find("length", F.col("_place") + F.col("_before")))
    return placed.select(*(F.col(f"`{name}`") for name in pieces.columns), "_at.sequence_id", "_at.offset")


def pack(documents: DataFrame, capacity: int = CAPACITY, folder: str | None = None) -> DataFrame:
    """Documents tokenized and packed: the pieces of ``tokenize`` with their
    ``sequence_id`` and ``offset``."""
    return place(tokenize(documents, capacity, folder), capacity)

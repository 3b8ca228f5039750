"""Language identification by rank order: a document's most frequent
character n-grams are compared with each language's by out-of-place distance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gasflow.llm.words import chunks
from gasflow.session import broadcast_if_small, cut_lineage

PROFILE_SIZE = 400
# About this many documents of each language, chosen by a hash of their text, teach its profile.
SAMPLE_PER_LANGUAGE = 2000
UNDETERMINED = "und"

_BITS = 21  # of a code point


def _letters() -> np.ndarray:
    """For each code point, its lower-case letter, or a space."""
    table = np.full(0x110000, 32, np.int64)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


_table: list[np.ndarray] = []


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The 1- to 3-grams of a text's letters, with their counts. Runs of other
    characters become one space; n-grams begin or end with at most that one."""
    if not _table:
        _table.append(_letters())
    codes = _table[0][np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), np.uint32)]
    space = codes == 32
    codes = codes[~(space & np.append(False, space[:-1]))]
    if len(codes) < 2:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    pairs = codes[:-1] << _BITS | codes[1:]
    triples = pairs[:-1] << _BITS | codes[2:]
    middle = codes[1:-1] != 32  # a space in the middle joins two words
    return np.unique(np.concatenate([codes[codes != 32], pairs, triples[middle]]), return_counts=True)


def most_frequent(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The n-grams by falling count; ties by their value."""
    return grams[np.argsort(-counts, kind="stable")[:size]]


def learn_profiles(labelled: DataFrame, size: int = PROFILE_SIZE, sample: int = SAMPLE_PER_LANGUAGE) -> pd.DataFrame:
    """The ``size`` most frequent n-grams of each language, from columns text
    and lang: columns lang, gram and rank (from 0).

    Rows with a null text or language teach nothing. The sample keeps each
    text with a probability of ``sample`` over its language's documents.
    """
    known = labelled.select("text", "lang").where("text is not null and lang is not null")
    shares = known.groupBy("lang").agg((F.lit(float(sample)) / F.count("*")).alias("share"))
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    chosen = known.join(broadcast_if_small(cut_lineage(shares)), "lang").where(draw < F.col("share")).select("text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            frames = []
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
                grams, counts = ngrams(text)
                frames.append(pd.DataFrame({"lang": lang, "gram": grams, "n": counts}))
            yield pa.RecordBatch.from_pandas(
                pd.concat(frames).groupby(["lang", "gram"], as_index=False)["n"].sum(), preserve_index=False
            )

    counts = chosen.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1
    return counts.withColumn("rank", rank).where(F.col("rank") < size).select("lang", "gram", "rank").toPandas()


class Profiles:
    """All profiles in one table: a row for each known n-gram, a column of ranks for each language."""

    def __init__(self, learned: pd.DataFrame, size: int):
        self.size = size
        self.languages = sorted(learned["lang"].unique())
        self.grams, row = np.unique(learned["gram"].to_numpy(np.int64), return_inverse=True)
        self.ranks = np.full((len(self.grams) + 1, len(self.languages)), -1, np.int32)
        self.ranks[row, np.searchsorted(self.languages, learned["lang"])] = learned["rank"]

    def closest(self, text: str | None) -> tuple[str, float]:
        """The language at the least out-of-place distance (ties: the first by
        name), and one minus that distance over the largest possible one."""
        grams = most_frequent(*ngrams(text or ""), self.size)
        if not len(grams) or not self.languages or not (grams != 32).any() or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        row = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        ranks = self.ranks[np.where(self.grams[row] == grams, row, len(self.grams))]
        out_of_place = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(grams))[:, None]))
        distance = out_of_place.sum(axis=0)
        best = int(np.argmin(distance))
        return self.languages[best], 1.0 - float(distance[best]) / (self.size * len(grams))


def identify(documents: DataFrame, learned: pd.DataFrame, size: int = PROFILE_SIZE) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of each document, from
    its whole text alone.

    A text that is null or has no letter is ``und`` with score 0. Other
    columns are ignored; repeated rows give repeated results.
    """
    profiles = Profiles(learned, size)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            found = [profiles.closest(text) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch["doc_id"], "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]}
            )

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        rows, "doc_id long, lang_pred string, score double"
    )

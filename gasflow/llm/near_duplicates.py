"""Near-duplicate documents by MinHash with tensored banding.

A table key needs six equal minhashes. Instead of computing six for each of 120
tables, 16 tuples of three are computed, and every pair of tuples makes a key.
Documents that share a key are candidates; their full shingle sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gasflow.llm.components import components
from gasflow.llm.words import chunks, mix, shingle_hashes, text_bytes, word_hashes
from gasflow.session import Scratch

TUPLES, TUPLE_SIZE = 16, 3
# Least similarity of linked documents, in hundredths of their shingles' union.
MIN_SIMILARITY = 75
# The first turn that compares all pairs with a pivot. Turns with pivots go on
# while at least one in so many comparisons links; then all that is left is compared.
WHOLE_TURN, WORTHWHILE = 2, 10
PARITY_BITS = 1024

_SEEDS = np.random.default_rng(6).integers(1, 2**64, (TUPLES, TUPLE_SIZE), dtype=np.uint64)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, list[np.ndarray]]]:
    """Slices of rows with all shingle hashes, where each text's begin, and
    its sorted distinct ones."""
    for batch in chunks(batches, "text"):
        shingles, begins = shingle_hashes(*word_hashes(*text_bytes(batch["text"])))
        yield batch, shingles, begins, [np.unique(shingles[a:b]) for a, b in zip(begins, begins[1:], strict=False)]


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, shingles, begins, sets in _sets(batches):
        some = np.flatnonzero(np.diff(begins))
        tuples = np.zeros((batch.num_rows, TUPLES), np.uint64)
        for k in range(TUPLES if len(some) else 0):
            for seed in _SEEDS[k]:
                tuples[some, k] = mix(tuples[some, k] + np.minimum.reduceat(mix(shingles ^ seed), begins[some]))
            tuples[:, k] = mix(tuples[:, k] + np.uint64(k))
        yield pa.RecordBatch.from_pydict(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(s) for s in sets],
                "set_a": pa.array(np.array([s.sum() for s in sets], np.uint64).view(np.int64)),
                "set_b": pa.array(np.array([mix(s).sum() for s in sets], np.uint64).view(np.int64)),
                "tuples": pa.array(list(tuples.view(np.int64)), pa.list_(pa.int64())),
            }
        )


def parities(shingles: np.ndarray) -> np.ndarray:
    """Whether an odd number of shingles falls on each of ``PARITY_BITS``
    places, as 64-bit numbers. Two sets differ in at least as many shingles as
    these bits differ."""
    places = (shingles % np.uint64(PARITY_BITS)).astype(np.int64)
    return np.packbits(np.bincount(places, minlength=PARITY_BITS) & 1).view(np.int64)


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, _, _, sets in _sets(batches):
        shingles = pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))
        bits = pa.array([parities(s) for s in sets], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_pydict({"id": batch["doc_id"], "shingles": shingles, "bits": bits})


def similar(x: Column, y: Column) -> Column:
    """Whether two full shingle sets are similar enough to link."""
    common = F.size(F.array_intersect(x, y))
    return 100 * common >= MIN_SIMILARITY * (F.size(x) + F.size(y) - common)


def buckets(distinct: DataFrame) -> DataFrame:
    """``key``, ``id`` and ``n`` of all documents that share a table key.

    Tuples that only one document has can't be part of a shared key and are
    left out before keys are formed.
    """
    tuples = distinct.select("id", "n", F.explode("tuples").alias("tuple"))
    shared = tuples.groupBy("tuple").count().where("count > 1")
    kept = tuples.join(shared, "tuple", "left_semi").groupBy("id", "n").agg(F.sort_array(F.collect_list("tuple")).alias("t"))
    pairs = F.expr("flatten(transform(t, (u, i) -> transform(slice(t, i + 2, size(t)), v -> xxhash64(u, v))))")
    keys = kept.where(F.size("t") > 1).select(F.explode(pairs).alias("key"), "id", "n")
    return keys.join(keys.groupBy("key").count().where("count > 1"), "key", "left_semi")


def spanning(labelled: DataFrame) -> DataFrame:
    """The rows of buckets whose documents are not all in one component yet."""
    labels = labelled.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high"))
    return labelled.join(labels.where("low < high").select("key"), "key", "left_semi")


def candidates(labelled: DataFrame, turn: int) -> DataFrame:
    """Pairs a < b to compare, with the number of buckets that propose them
    (``votes``) and the document that met the pivot (``id``): in each bucket two
    pivots, from two components that change by turn, against all documents of
    other components."""
    member = F.struct(F.xxhash64("label", F.lit(turn)).alias("c"), F.xxhash64("id", F.lit(turn)).alias("h"), "id", "n", "label")
    pivots = labelled.groupBy("key").agg(F.min(member).alias("low"), F.max(member).alias("high")).where("low.c < high.c")
    met = labelled.join(pivots, "key").select("id", "n", "label", F.explode(F.array("low", "high")).alias("pivot"))
    sizes_allow = 100 * F.least("n", "pivot.n") >= MIN_SIMILARITY * F.greatest("n", "pivot.n")
    met = met.where((F.col("label") != F.col("pivot.label")) & sizes_allow)
    pairs = met.groupBy("id", F.col("pivot.id").alias("other")).agg(F.count("*").alias("votes"))
    return pairs.select("id", "votes", F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b"))


def remaining(labelled: DataFrame, bits: DataFrame) -> DataFrame:
    """Every pair a < b of a bucket from two components that can be similar:
    each document outside the bucket's largest component against all others.
    Sizes and parity bits rule out only pairs that are not similar. Two documents
    that share several buckets meet in the first of them alone."""
    sizes = labelled.groupBy("key", "label").count()
    largest = sizes.groupBy("key").agg(F.max(F.struct("count", "label"))["label"].alias("largest"))
    keys = labelled.groupBy("id").agg(F.collect_list("key").alias("keys"))
    members = labelled.join(largest, "key").join(bits, "id").join(keys, "id")
    x, y = members.where("label != largest").alias("x"), members.alias("y")
    differing = sum(F.bit_count(F.col("x.bits")[k].bitwiseXOR(F.col("y.bits")[k])) for k in range(PARITY_BITS // 64))
    total = F.col("x.n") + F.col("y.n")
    can_link = (
        (F.col("x.label") != F.col("y.label"))
        & ((F.col("y.label") == F.col("y.largest")) | (F.col("x.id") < F.col("y.id")))
        & (100 * F.least("x.n", "y.n") >= MIN_SIMILARITY * F.greatest("x.n", "y.n"))
        & ((100 + MIN_SIMILARITY) * differing <= (100 - MIN_SIMILARITY) * total)
        & (F.array_min(F.array_intersect("x.keys", "y.keys")) == F.col("x.key"))
    )
    pairs = x.join(y, (F.col("x.key") == F.col("y.key")) & can_link)
    return pairs.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))


def likeliest(pairs: DataFrame, turn: int) -> DataFrame:
    """The pairs to compare now: for each document those that most buckets
    propose, one at first, then more, and all from turn ``WHOLE_TURN`` on. Most
    documents of a large group are linked by their first comparison and need no
    other."""
    if turn >= WHOLE_TURN:
        return pairs.select("a", "b").distinct()
    order = Window.partitionBy("id").orderBy(F.desc("votes"), "a", "b")
    return pairs.withColumn("place", F.row_number().over(order)).where(F.col("place") <= 16**turn).select("a", "b").distinct()


def group(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id that
    links of similar documents reach) and ``kept`` (true for that one).

    Texts with equal shingle sets are one before any comparison. Texts that
    are null or have no word have no shingles and link with nothing; shorter
    ones than a shingle have one. Rows that repeat a doc_id share its result.
    Other columns are ignored.
    """
    scratch = Scratch(documents.sparkSession, "near-duplicates")
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketches = scratch.write(
        texts.mapInArrow(_sketch, "doc_id long, n_shingles long, set_a long, set_b long, tuples array<long>"), "sketches"
    )
    same = ["n_shingles", "set_a", "set_b"]
    distinct = sketches.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("id"), F.first("tuples").alias("tuples"))
    distinct = scratch.write(distinct.withColumn("n", F.col("n_shingles")), "distinct")
    shared = scratch.write(buckets(distinct), "buckets")
    labels = scratch.write(shared.select("id", F.col("id").alias("label")).distinct(), "labels")
    texts_compared = texts.withColumnRenamed("doc_id", "id").join(labels, "id", "left_semi").withColumnRenamed("id", "doc_id")
    sets = texts_compared.mapInArrow(_shingle_sets, "id long, shingles array<long>, bits array<long>")
    sets = scratch.write(sets.dropDuplicates(["id"]), "sets")
    left, right = sets.select("id", "shingles").toDF("a", "x"), sets.select("id", "shingles").toDF("b", "y")

    turn, last, compared = 0, False, None
    while True:
        shared = scratch.write(spanning(shared.drop("label").join(labels, "id")), "buckets")
        pairs = remaining(shared, sets.select("id", "bits")) if last else candidates(shared, turn)
        pairs = pairs if compared is None else pairs.join(compared, ["a", "b"], "left_anti")
        pairs = scratch.write(pairs if last else likeliest(pairs, turn), f"pairs-{turn}")
        compared = pairs if compared is None else compared.union(pairs)
        alike = pairs.join(left, "a").join(right, "b").where(similar(F.col("x"), F.col("y")))
        links = scratch.write(alike.select("a", "b"), "links")
        found = links.count()
        if found:
            ends = links.join(labels.toDF("a", "la"), "a").join(labels.toDF("b", "lb"), "b")
            roots = components(ends.select(F.col("la").alias("a"), F.col("lb").alias("b"))).withColumnRenamed("node", "label")
            moved = labels.join(roots, "label", "left").select("id", F.coalesce("root", "label").alias("label"))
            labels = scratch.write(moved, "labels")
        if last:
            break
        last = turn >= WHOLE_TURN and found * WORTHWHILE <= pairs.count()
        turn += 1
    scratch.drop("sets")

    moved = distinct.select(*same, "id").join(labels, "id", "left").select(*same, F.coalesce("label", "id").alias("root"))
    found = sketches.drop("tuples").join(moved, same, "left")
    component = F.coalesce("root", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """The documents without all but one of each group of near duplicates."""
    dropped = group(documents).where("not kept").select("doc_id")
    return documents.join(dropped.distinct(), "doc_id", "left_anti").select(documents.columns)

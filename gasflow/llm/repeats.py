"""Removes passages that repeat earlier documents, by suffix arrays.

The corpus can't be sorted in one place, so equal passages are brought together
first: every 50-byte window is filed under the smallest fingerprint of the short
strings inside it, which equal windows share. Neighbouring windows with one
fingerprint make a stretch of text. Only hashes of the stretches travel at first.
They tell which stretches an earlier document has as a whole, and which ones no
other document can share a window with. The text of the few others follows, and
suffix arrays find the equal windows in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gasflow.llm.suffix_array import common_prefixes, suffix_array
from gasflow.llm.words import chunks, mix, run_hashes, text_bytes
from gasflow.session import shuffle_partitions

LENGTH = 50  # bytes of the shortest repeat
SEED = 16  # bytes of a fingerprinted string
SHARD_BYTES = 1_500_000
GAP = 0xFF  # a byte that UTF-8 never uses

BLOCK_BYTES = 2_000_000  # of text whose hashes are sent together
BUCKET_BYTES = 32_000_000  # of text whose hashes one task compares
# Stretches of one fingerprint, beyond which each of their windows is filed by itself.
MANY = 20_000
# What is known about a stretch: an earlier document has all of it; some of its
# windows may be in one; the same, with too many stretches to compare at once.
WHOLE, PARTLY, CROWDED = 0, 1, 2
# Bytes sent of the fingerprint, the hash of the content, the doc_id and the start.
STRETCH = (5, 6, 8, 4)
# Bytes sent of a doc_id and of what is known about one of its stretches.
REPLY = (8, 8)


def stretches(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The runs of windows with one smallest fingerprint: that, the text's
    number, and where the first window starts and the last one stops in it."""
    n = len(data) - SEED + 1
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 4
    at = np.arange(n)
    smallest = run_hashes(data, at, at + SEED)
    reach, seeds = 1, LENGTH - SEED + 1
    while reach < seeds:  # the smallest of ever more neighbours
        step = min(reach, seeds - reach)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        reach += step
    at = at[: len(smallest)]
    doc = np.searchsorted(begins, at, "right") - 1
    inside = at + LENGTH <= begins[doc + 1]
    at, doc, smallest = at[inside], doc[inside], smallest[inside]
    if not len(at):
        return (np.zeros(0, np.int64),) * 4
    new = np.append(True, (smallest[1:] != smallest[:-1]) | (doc[1:] != doc[:-1]))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1
    return smallest[first].view(np.int64), doc[first], at[first] - begins[doc[first]], at[last] + LENGTH - begins[doc[first]]


def _content(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    return run_hashes(data, first, last) & np.uint64(2**48 - 1)


def pack(columns: list[np.ndarray], widths: tuple[int, ...]) -> bytes:
    """Columns of 64-bit numbers, of each only ``widths`` bytes, the lowest: the
    last bytes of all rows, then the ones before, which compresses well."""
    parts = [np.ascontiguousarray(c).view(np.uint8).reshape(-1, 8)[:, :width].T for c, width in zip(columns, widths, strict=True)]
    return np.concatenate(parts).tobytes()


def unpack(packed: bytes, widths: tuple[int, ...]) -> list[np.ndarray]:
    rows = np.frombuffer(packed, np.uint8).reshape(sum(widths), -1)
    columns, at = [], 0
    for width in widths:
        column = np.zeros((rows.shape[1], 8), np.uint8)
        column[:, :width] = rows[at : at + width].T
        columns.append(column.view(np.int64).ravel())
        at += width
    return columns


def firsts(fingerprint: np.ndarray, content: np.ndarray, doc_id: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each stretch, whether no smaller document has the same one; how many
    different ones share its fingerprint; and whether two documents have those."""
    order = np.lexsort((doc_id, content, fingerprint))
    f, c, d = fingerprint[order], content[order], doc_id[order]
    new_f = np.append(True, f[1:] != f[:-1])
    new_c = new_f | np.append(True, c[1:] != c[:-1])
    group, heads = np.cumsum(new_f) - 1, np.flatnonzero(new_f)
    lowest, highest = np.minimum.reduceat(d, heads), np.maximum.reduceat(d, heads)
    first, several, apart = np.empty(len(f), bool), np.empty(len(f), np.int64), np.empty(len(f), bool)
    first[order] = d == d[new_c][np.cumsum(new_c) - 1]
    several[order] = np.add.reduceat(new_c.astype(np.int64), heads)[group]
    apart[order] = (lowest < highest)[group]
    return first, several, apart


def _announce(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """The hashes of all stretches, packed by the bucket that compares them.
    Those that a smaller document of the same block has are marked as known."""
    for batch in chunks(batches, "text", BLOCK_BYTES):
        data, begins = text_bytes(batch["text"])
        fingerprint, doc, start, stop = stretches(data, begins)
        if not len(doc):
            continue
        content = _content(data, start + begins[doc], stop + begins[doc]).view(np.int64)
        doc_id = batch["doc_id"].to_numpy()[doc]
        known = ~firsts(fingerprint, content, doc_id)[0]
        bucket = ((fingerprint.view(np.uint64) >> np.uint64(40)) % np.uint64(buckets)).astype(np.int64)
        bucket[known] = bucket[0]
        order = np.argsort(2 * bucket + known, kind="stable")
        columns = [column[order] for column in (fingerprint, content, doc_id, start)]
        edges = np.flatnonzero(np.diff(2 * bucket[order] + known[order], prepend=-1, append=-1))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(bucket[order][edges[:-1]].astype(np.int32)),
                pa.array(known[order][edges[:-1]]),
                pa.array([pack([c[a:b] for c in columns], STRETCH) for a, b in zip(edges, edges[1:], strict=False)], pa.binary()),
            ],
            ["bucket", "known", "stretches"],
        )


def _reply(content: np.ndarray, doc_id: np.ndarray, start: np.ndarray, kind: np.ndarray, buckets: int) -> pa.RecordBatch:
    """What is known about stretches, packed by the bucket of their documents.
    Part of the content's hash tells apart texts of one doc_id."""
    bucket = (mix(doc_id.view(np.uint64)) % np.uint64(buckets)).astype(np.int32)
    order = np.lexsort((doc_id, bucket))
    bucket, columns = bucket[order], (doc_id[order], (content % 2**28 << 34 | start << 2 | kind)[order])
    edges = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1))
    packed = [pack([c[a:b] for c in columns], REPLY) for a, b in zip(edges, edges[1:], strict=False)]
    return pa.RecordBatch.from_arrays([pa.array(bucket[edges[:-1]]), pa.array(packed, pa.binary())], ["bucket", "replies"])


def _by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All that is known about each document of a bucket."""
    parts = [unpack(packed.as_buffer(), REPLY) for batch in batches for packed in batch["replies"]]
    if not parts:
        return
    doc_id, value = map(np.concatenate, zip(*parts, strict=True))
    parts.clear()
    order = np.argsort(doc_id, kind="stable")
    doc_id, value = doc_id[order], value[order]
    edges = np.append(np.flatnonzero(np.append(True, doc_id[1:] != doc_id[:-1])), len(doc_id))
    for at in range(0, len(edges) - 1, 1000):
        cut = edges[at : at + 1001]
        lists = pa.ListArray.from_arrays(pa.array((cut - cut[0]).astype(np.int32)), pa.array(value[cut[0] : cut[-1]]))
        yield pa.RecordBatch.from_arrays([pa.array(doc_id[cut[:-1]]), lists], ["doc_id", "found"])


def _judge(batches: Iterator[pa.RecordBatch], many: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Compares all stretches of a bucket by their hashes."""
    waiting = []
    for batch in batches:
        for known, packed in zip(batch["known"].to_pylist(), batch["stretches"], strict=True):
            columns = unpack(packed.as_buffer(), STRETCH)
            if known:
                yield _reply(*columns[1:], np.full(len(columns[0]), WHOLE), buckets)
            else:
                waiting.append(columns)
    if not waiting:
        return
    fingerprint, content, doc_id, start = map(np.concatenate, zip(*waiting, strict=True))
    waiting.clear()
    first, several, apart = firsts(fingerprint, content, doc_id)
    kind = np.where(first, np.where(several > many, CROWDED, PARTLY), WHOLE)
    told = ~first | (several > 1) & apart
    if told.any():
        yield _reply(content[told], doc_id[told], start[told], kind[told], buckets)


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The spans that repeat as a whole, without text, and the text of the
    stretches that may repeat in part, from documents with what is known."""
    for batch in chunks(batches, "text"):
        data, begins = text_bytes(batch["text"])
        lists = batch["found"]
        row, value = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy())), lists.flatten().to_numpy()
        shard, doc, start, stop = stretches(data, begins)
        if not len(value) or not len(doc):
            continue
        start, stop = start + begins[doc], stop + begins[doc]
        own = np.minimum(np.searchsorted(start, (value >> 2) % 2**32 + begins[row]), len(start) - 1)
        content = _content(data, start[own], stop[own]).view(np.int64)
        right = (doc[own] == row) & (content % 2**28 << 34 | start[own] - begins[row] << 2 | value & 3 == value)
        kind = np.full(len(start), -1)
        kind[own[right]] = value[right] & 3

        whole = np.flatnonzero(kind == WHOLE)
        new = np.append(True, (start[whole][1:] > stop[whole][:-1]) | (doc[whole][1:] != doc[whole][:-1]))[: len(whole)]
        ends = np.append(new[1:], True)[: len(whole)]
        spans = (doc[whole[new]], start[whole[new]], stop[whole[ends]])

        crowded = np.flatnonzero(kind == CROWDED)
        windows = stop[crowded] - start[crowded] - LENGTH + 1
        begin = np.repeat(start[crowded] - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
        alone = run_hashes(data, begin, begin + LENGTH).view(np.int64)
        partly = kind == PARTLY
        first = np.concatenate([start[partly], begin])
        length = np.concatenate([(stop - start)[partly], np.full(len(begin), LENGTH)])
        owner = np.concatenate([doc[partly], np.repeat(doc[crowded], windows)])
        ends = np.cumsum(length)
        text = data[np.repeat(first - ends + length, length) + np.arange(length.sum())]
        texts = pa.BinaryArray.from_buffers(
            pa.binary(), len(first), [None, pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(text)]
        )

        where = np.concatenate([spans[0], owner])
        doc_id, version = (batch[name].take(pa.array(where)) for name in ("doc_id", "version"))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate([mix(spans[1].astype(np.uint64)).view(np.int64), shard[partly], alone])),
                doc_id,
                version,
                pa.array(np.concatenate([spans[1], first]) - begins[where], pa.int64()),
                pa.array(np.concatenate([spans[2], first + length]) - begins[where], pa.int64()),
                pa.concat_arrays([pa.nulls(len(spans[0]), pa.binary()), texts]),
            ],
            ["shard", "doc_id", "version", "start", "stop", "text"],
        )


def repeated_windows(doc: np.ndarray, data: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """For each byte of the stretches ``data``, whether a window of ``LENGTH``
    bytes starts there that also starts in a smaller document."""
    stretch = np.repeat(np.arange(len(doc)), np.diff(begins))
    apart = np.full(len(data) + len(doc) + 1, GAP, np.uint8)
    place = np.arange(len(data)) + stretch
    apart[place] = data
    symbols = apart.astype(np.int64) + 1
    symbols[-1] = 0
    order = suffix_array(symbols, 257, LENGTH)
    owner = np.full(len(apart), np.iinfo(np.int64).max)
    owner[place] = doc[stretch]
    run = np.cumsum(common_prefixes(apart, order, LENGTH)[order] < LENGTH) - 1
    lowest = np.minimum.reduceat(owner[order], np.flatnonzero(np.append(True, np.diff(run) > 0)))
    repeated = np.zeros(len(apart), bool)
    repeated[order] = owner[order] > lowest[run]
    return repeated[place] & (np.arange(len(data)) + LENGTH <= begins[1:][stretch])


def _find(batches: Iterator[pa.RecordBatch], shard_bytes: int) -> Iterator[pa.RecordBatch]:
    """Where repeats lie, from stretches sorted by shard and document; spans
    without text are known to repeat.

    Whole shards are searched together, up to ``shard_bytes``. Of a shard that
    is longer, only stretches with a window not seen before are carried on, so
    the copies of a passage never pile up."""
    names = ["doc_id", "version", "start", "stop"]

    def search(table: pa.Table) -> tuple[pa.RecordBatch, pa.Table]:
        table = table.combine_chunks()
        data, begins = text_bytes(table["text"].chunk(0))
        doc, start = table["doc_id"].to_numpy(), table["start"].to_numpy()
        repeated = repeated_windows(doc, data, begins)
        stretch = np.repeat(np.arange(len(doc)), np.diff(begins))
        edge = np.diff(np.concatenate([[0], repeated.astype(np.int8), [0]]))
        edge_first, edge_last = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1
        within = stretch[edge_first]
        base = start[within] - begins[within]
        version = table["version"].to_numpy()[within]
        found = pa.RecordBatch.from_arrays(
            list(map(pa.array, (doc[within], version, base + edge_first, base + edge_last + LENGTH))), names
        )
        windows = np.diff(begins) - LENGTH + 1
        shard = table["shard"].to_numpy()
        fresh = (np.bincount(stretch[repeated], minlength=len(doc)) < windows) & (shard == shard[-1])
        return found, table.filter(pa.array(fresh))

    waiting, size = [], 0
    for batch in batches:
        has_text = batch["text"].is_valid()
        yield batch.filter(pc.invert(has_text)).select(names)
        batch = batch.filter(has_text)
        for at in range(0, batch.num_rows, 2000):
            part = batch.slice(at, 2000)
            waiting.append(pa.Table.from_batches([part]))
            size += int(pc.sum(pc.binary_length(part["text"])).as_py())
            if size >= shard_bytes:
                found, rest = search(pa.concat_tables(waiting))
                yield found
                waiting, size = [rest], 0
    if sum(table.num_rows for table in waiting):
        yield search(pa.concat_tables(waiting))[0]


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "text"):
        out = []
        for text, version, spans in zip(*(batch[name].to_pylist() for name in ("text", "version", "spans")), strict=True):
            data = (text or "").encode()
            at, kept, removed, runs = 0, [], 0, 0
            for start, stop in sorted((s["start"], s["stop"]) for s in spans or () if s["version"] == version):
                if start > at or not runs:
                    kept.append(data[at:start])
                    at, runs = start, runs + 1
                removed += max(0, stop - at)
                at = max(at, stop)
            out.append((len(data), removed, runs, b"".join([*kept, data[at:]])))
        columns = zip(*out, strict=True)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], *map(pa.array, columns)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_text"]
        )


def remove_repeats(documents: DataFrame, shard_bytes: int = SHARD_BYTES, many: int = MANY) -> DataFrame:
    """Each document without the bytes covered by a string of ``LENGTH`` bytes
    that also starts in a document with a smaller doc_id: ``kept_text`` (binary,
    as a cut may part a character), with ``n_bytes`` before, ``n_removed`` and
    ``n_spans``, the removed runs.

    Repeats inside one document stay, as do those between rows of one doc_id. A
    null text counts as empty; a document without a doc_id is neither cut nor
    compared. Other columns are ignored. A task searches about ``shard_bytes`` at
    once; of more than ``many`` stretches alike, each window is filed by itself.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(shuffle_partitions(documents.sparkSession), size // BUCKET_BYTES)
    hashes = rows.where("doc_id is not null").mapInArrow(
        lambda batches: _announce(batches, buckets), "bucket int, known boolean, stretches binary"
    )
    replies = hashes.repartitionById(buckets, "bucket").mapInArrow(
        lambda batches: _judge(batches, many, buckets), "bucket int, replies binary"
    )
    replies = replies.repartitionById(buckets, "bucket").mapInArrow(_by_document, "doc_id long, found array<long>")

    texts = rows.repartition("doc_id").withColumn("version", F.xxhash64("text"))
    # Both joins keep all texts, so that Spark shuffles these once for the two.
    told = texts.join(replies, "doc_id", "left").withColumn("found", F.coalesce("found", F.array().cast("array<long>")))
    cut = told.mapInArrow(
        _cut_out, "shard long, doc_id long, version long, start long, stop long, text binary"
    )
    sorted_cut = cut.repartition("shard").sortWithinPartitions("shard", "doc_id")
    spans = sorted_cut.mapInArrow(
        lambda batches: _find(batches, shard_bytes), "doc_id long, version long, start long, stop long"
    )
    per_document = spans.groupBy("doc_id").agg(F.collect_list(F.struct("version", "start", "stop")).alias("spans"))
    return texts.join(per_document, "doc_id", "left").mapInArrow(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_text binary"
    )

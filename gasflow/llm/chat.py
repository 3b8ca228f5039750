"""Chat formatting: conversations become marked-up training text whose bytes
are assembled column by column, with the spans a model is trained to produce."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gasflow.llm.words import chunks, text_bytes

START, END = "<|im_start|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"
# Inside texts, "<|" gets a backslash in the middle and "<\|" one more, so that
# only the template writes control strings and taking one out restores the text.
CONTROL, ESCAPED = r"<(\\*)\|", r"<\\\1|"
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)

FORMATTED = "conv_id long, part long, text string, loss_starts array<int>, loss_ends array<int>"
AUDIT = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def read_role(escaped: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(escaped))


def _header(role: str) -> bytes:
    plain = role.replace("\\", "\\\\").replace("\n", "\\n")
    return (START + re.sub(CONTROL, ESCAPED, plain) + "\n").encode()


def assemble(roles: pa.Array, texts: pa.Array, groups: np.ndarray) -> tuple[pa.Array, list[np.ndarray], list[np.ndarray]]:
    """One text for each group of neighbouring turns (``groups``: their first
    rows), and the code points where learned texts begin and end in it."""
    codes = pc.dictionary_encode(roles)
    headers = [_header(role) for role in codes.dictionary.to_pylist()]
    content, begins = text_bytes(pc.replace_substring_regex(texts, CONTROL, ESCAPED))
    fixed = b"".join([*headers, END.encode()])
    source = np.concatenate([np.frombuffer(fixed, np.uint8), content])

    role = codes.indices.to_numpy(zero_copy_only=False)
    header_length = np.array([len(h) for h in headers], np.int64)
    n = len(role)
    length = np.empty((n, 3), np.int64)  # of each turn's header, content and end mark
    length[:, 0], length[:, 1], length[:, 2] = header_length[role], np.diff(begins), len(END)
    origin = np.empty((n, 3), np.int64)  # and where they stand in the source
    origin[:, 0] = (np.cumsum(header_length) - header_length)[role]
    origin[:, 1] = len(fixed) + begins[:-1]
    origin[:, 2] = len(fixed) - len(END)

    length, origin = length.ravel(), origin.ravel()
    target = np.concatenate([[0], np.cumsum(length)])
    buffer = pa.allocate_buffer(int(target[-1]))
    out = np.frombuffer(buffer, np.uint8)
    np.take(source, np.repeat(origin - target[:-1], length) + np.arange(target[-1]), out=out)

    edges = np.append(groups, n)
    offsets = target[3 * edges]
    formatted = pa.LargeStringArray.from_buffers(len(groups), pa.py_buffer(offsets), buffer)
    chars = np.concatenate([[0], np.cumsum((out & 0xC0) != 0x80)])
    learned = np.flatnonzero(pc.equal(roles, LEARNED_ROLE).to_numpy(zero_copy_only=False))
    base = chars[offsets[np.searchsorted(groups, learned, "right") - 1]]
    cuts = np.searchsorted(learned, groups[1:])
    return (
        formatted,
        np.split(chars[target[3 * learned + 1]] - base, cuts),
        np.split(chars[target[3 * learned + 2]] - base, cuts),
    )


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Training text of each conversation, its turns in order of ``turn``
    (ties: role, then text), from columns conv_id, turn, role and text.

    A long conversation comes in several parts, each of whole turns, and many
    tasks share it. ``part`` grows in order of the turns, with gaps. ``loss_starts`` and ``loss_ends`` are the
    code points of the assistant's texts in a part. Null roles and texts count
    as empty; repeated rows are repeated turns; other columns are ignored.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32  # tasks are in order of their turns
        last, part = None, first
        for batch in chunks(batches, "text"):
            conv = batch["conv_id"].to_numpy(zero_copy_only=False)
            groups = np.flatnonzero(np.append(True, conv[1:] != conv[:-1]))
            parts = np.full(len(groups), first)
            part = part + 1 if conv[0] == last else first
            parts[0] = part
            last, part = conv[-1], int(parts[-1])
            text, starts, ends = assemble(batch["role"], batch["text"], groups)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(conv[groups], pa.int64()),
                    pa.array(parts),
                    text.cast(pa.string()),
                    pa.array(starts, pa.list_(pa.int32())),
                    pa.array(ends, pa.list_(pa.int32())),
                ],
                ["conv_id", "part", "text", "loss_starts", "loss_ends"],
            )

    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    turns = conversations.select(F.col("conv_id").cast("long"), "turn", text("role"), text("text"))
    # The start of a text is enough to deal out turns, and keeps the sampled bounds small.
    dealt = turns.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 64))
    ordered = dealt.sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.drop("turn").mapInArrow(rows, FORMATTED)


class Reader:
    """Digests of one conversation, gathered part by part."""

    def __init__(self, conv_id: int):
        self.conv_id, self.turns, self.learned, self.chars = conv_id, 0, 0, 0
        self.turns_digest, self.loss_digest = hashlib.sha256(), hashlib.sha256()

    def add(self, text: str, starts: list[int], ends: list[int]) -> None:
        self.chars += len(text)
        for role, content in TURN.findall(text):
            self.turns += 1
            self.turns_digest.update(f"{read_role(role)}\n{unescape(content)}\n".encode())
        for start, end in zip(starts, ends, strict=True):
            learned = unescape(text[start:end])
            self.learned += len(learned)
            self.loss_digest.update(learned.encode())

    def row(self) -> tuple:
        digests = self.turns_digest.hexdigest(), self.learned, self.loss_digest.hexdigest()
        return self.conv_id, self.turns, *digests, self.chars


def audit(formatted: DataFrame) -> DataFrame:
    """Reads formatted conversations back: per conversation its turns, a
    SHA-256 of their roles and texts, and the size and SHA-256 of all text
    under the loss mask, both as they were before formatting."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = None
        for batch in batches:
            done = []
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if reader is None or reader.conv_id != row[0]:
                    done += [reader.row()] if reader else []
                    reader = Reader(row[0])
                reader.add(*row[1:])
            if done:
                yield _table(done)
        if reader:
            yield _table([reader.row()])

    parts = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return parts.select("conv_id", "text", "loss_starts", "loss_ends").mapInArrow(rows, AUDIT)


def _table(rows: list[tuple]) -> pa.RecordBatch:
    names = [column.split()[0] for column in AUDIT.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows, strict=True)], names)

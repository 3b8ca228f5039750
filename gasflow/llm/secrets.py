"""Secret scans: known credential forms, and strings so random that a BPE
vocabulary needs nearly one token for each character."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gasflow.llm.tokens import rank_encoding, vocabulary_path
from gasflow.llm.words import chunks, runs, text_bytes

# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
MIN_ASSIGNED, MIN_ACCESS, MIN_HEX = 8, 16, 32

RANDOM = re.compile(r"[A-Za-z0-9+/_-]+={0,2}")
MIN_RANDOM = 20
# Random letters and digits need a token for every 1.1 to 1.7 characters, invented words one for every 2 or more.
MAX_CHARS_PER_TOKEN = 1.8
# Names in capitals can need many tokens, but not in small letters, where random ones need one for every 2.2 at most.
NAME_CHARS_PER_TOKEN = 2.25
DIGEST_LENGTHS = (32, 40, 56, 64, 96, 128)
DIGEST = re.compile(r"[0-9a-f]+|[0-9A-F]+")
UUID = re.compile(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", re.IGNORECASE | re.ASCII)

# Between the signs of a name stand words, numbers and codes of at most this length.
MAX_CODE = 5
SIGNS = re.compile(r"[+/_=-]+")

Span = tuple[int, int, int]  # start, index of the kind, end

_RUN = np.zeros(256, bool)
_RUN[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-")] = True


def known_forms(text: str) -> list[Span]:
    """Assigned passwords and cloud access keys."""
    lower = text.lower()
    spans: list[Span] = []
    if any(word in lower for word in ASSIGN_WORDS):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    return spans


def is_identifier(candidate: str, count_tokens: Callable[[str], int]) -> bool:
    """Digests, UUIDs, numbers, names made of words and single letters parted
    by signs: random-looking but no secrets. With digits, a name is a row of
    words, numbers and short codes, such as a time or a constant."""
    if DIGEST.fullmatch(candidate) and len(candidate) in DIGEST_LENGTHS or UUID.fullmatch(candidate):
        return True
    letters = sum(map(str.isalpha, candidate))
    if not letters:
        return True
    if any(map(str.isdigit, candidate)):
        return all(
            len(part) <= MAX_CODE
            or part.isdigit()
            or part.isalpha() and len(part) > NAME_CHARS_PER_TOKEN * count_tokens(part.lower())
            for part in SIGNS.split(candidate)
        )
    return 4 * letters < 3 * len(candidate) or len(candidate) > NAME_CHARS_PER_TOKEN * count_tokens(candidate.lower())


def token_inefficient(text: str, count_tokens: Callable[[str], int]) -> list[Span]:
    """Long strings of few characters per token that are no identifiers."""
    return [
        (m.start(), 3, m.end())
        for m in RANDOM.finditer(text)
        if m.end() - m.start() >= MIN_RANDOM
        and len(m[0]) <= MAX_CHARS_PER_TOKEN * count_tokens(m[0])
        and not is_identifier(m[0], count_tokens)
    ]


def find_secrets(text: str, has_long_run: bool, count_tokens: Callable[[str], int]) -> list[Span]:
    """All spans of a text, by start and kind. Random strings that overlap a
    known form are part of it and not listed again."""
    spans = known_forms(text)
    if has_long_run:
        spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text) if m.end() - m.start() >= MIN_HEX]
        spans += [s for s in token_inefficient(text, count_tokens) if all(s[2] <= o[0] or o[2] <= s[0] for o in spans)]
    return sorted(spans)


def listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scanned(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[tuple[pa.RecordBatch, list[str], list[list[Span]]]]:
    """Each slice of rows with its texts and their spans."""
    encoding = rank_encoding(vocabulary)
    for batch in chunks(batches, "text"):
        data, begins = text_bytes(batch["text"])
        first, last = runs(_RUN[data], begins)
        long_runs = np.bincount(np.searchsorted(begins, first[last - first >= MIN_RANDOM], "right") - 1, minlength=batch.num_rows)
        texts = [text or "" for text in batch["text"].to_pylist()]
        yield batch, texts, [
            find_secrets(text, bool(long_run), lambda s: len(encoding.encode_ordinary(s)))
            for text, long_run in zip(texts, long_runs, strict=True)
        ]


def scan(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The secrets of each document: ``spans`` lists ``kind:start:end`` (code
    points, end exclusive), ``known_spans`` those of the known forms.

    A null text counts as empty. Other columns are ignored; repeated rows give
    repeated results. ``vocabulary`` is a file of BPE ranks.
    """
    path = vocabulary or vocabulary_path("byte_bpe_50k.tiktoken")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, found in scanned(batches, path):
            counts = {f"n_{kind}": [sum(s[1] == k for s in spans) for spans in found] for k, kind in enumerate(KINDS)}
            known = [listed([s for s in spans if s[1] < 3]) for spans in found]
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch["doc_id"], **counts, "known_spans": known, "spans": list(map(listed, found))}
            )

    columns = ", ".join(f"n_{kind} long" for kind in KINDS)
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        rows, f"doc_id long, {columns}, known_spans string, spans string"
    )


def redact(documents: DataFrame, mark: str = "[SECRET]", vocabulary: str | None = None) -> DataFrame:
    """The same documents with every secret in ``text`` replaced by ``mark``;
    overlapping secrets become one mark. ``n_chars``, if there, is counted anew."""
    path = vocabulary or vocabulary_path("byte_bpe_50k.tiktoken")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts, found in scanned(batches, path):
            texts = [without(t, spans, mark) if spans else t for t, spans in zip(batch["text"].to_pylist(), found, strict=True)]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    out = documents.mapInArrow(rows, documents.schema)
    return out.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)) if "n_chars" in out.columns else out


def without(text: str, spans: list[Span], mark: str) -> str:
    kept, at = [], 0
    for start, _, end in spans:
        if start >= at:
            kept += [text[at:start], mark]
        at = max(at, end)
    return "".join([*kept, text[at:]])



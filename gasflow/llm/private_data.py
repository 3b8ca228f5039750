"""Personal data in texts: known forms, and spans that a model finds by their
checksums, shape and surroundings."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gasflow.llm.span_model import TYPES, SpanModel, luhn_valid, octets_valid
from gasflow.llm.span_training import trained_model
from gasflow.llm.words import chunks

# Kinds in the order in which spans with the same start are listed.
KNOWN = ("email", "ip", "card", "phone")

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+")
HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# No match can start within a number, so none is tried there.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
CARD_DIGITS, PHONE_DIGITS = (14, 19), (10, 15)

Span = tuple[int, int, int]  # start, index of the type, end


def emails(text: str) -> Iterator[Span]:
    """Addresses from left to right, looked for around each @ only."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and LOCAL_PART.match(text, start - 1, start):
            start -= 1
        host = HOST.match(text, at + 1) if start < at else None
        if host:
            done = host.end()
            yield start, 0, done
        at = text.find("@", max(done, at + 1))


def count_digits(text: str) -> int:
    return sum("0" <= c <= "9" for c in text)


def known_forms(text: str) -> list[Span]:
    """Addresses, IP addresses, payment cards and international phone numbers."""
    spans = list(emails(text))
    spans += [(m.start(), 1, m.end()) for m in IP.finditer(text) if octets_valid(m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= CARD_DIGITS[0]:
            digits = m[0].replace(" ", "").replace("-", "")
            if CARD_DIGITS[0] <= len(digits) <= CARD_DIGITS[1] and luhn_valid(digits):
                spans.append((m.start(), 2, m.end()))
    if "+" in text:
        spans += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if PHONE_DIGITS[0] <= count_digits(m[0]) <= PHONE_DIGITS[1]]
    return sorted(spans)


def find_private(text: str, model: SpanModel) -> tuple[list[Span], list[Span]]:
    """The known forms, and what the model adds: its spans that overlap none of
    them."""
    known = known_forms(text)
    added, at = [], 0
    for span in model.find(text):
        while at < len(known) and known[at][2] <= span[0]:
            at += 1
        near = takewhile(lambda other: other[0] < span[2], islice(known, at, None))
        if all(other[2] <= span[0] for other in near):
            added.append(span)
    return known, added


def listed(spans: list[Span]) -> str:
    return ",".join(f"{TYPES[kind]}:{start}:{end}" for start, kind, end in spans)


def scan(documents: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """The personal data of each document: ``spans`` lists ``kind:start:end``
    (code points, end exclusive), ``known_spans`` those of the known forms,
    which are counted by kind. ``n_added`` spans come from the model alone.

    A null text counts as empty. Other columns are ignored; repeated rows give
    repeated results. ``model`` is a trained span model, by default one trained
    on generated sentences.
    """
    model = model or trained_model()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            found = [find_private(text or "", model) for text in batch["text"].to_pylist()]
            counts = {f"n_{kind}": [sum(s[1] == k for s in known) for known, _ in found] for k, kind in enumerate(KNOWN)}
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], **counts,
                "known_spans": [listed(known) for known, _ in found],
                "spans": [listed(sorted(known + added)) for known, added in found],
                "n_added": [len(added) for _, added in found],
            })

    counts = ", ".join(f"n_{kind} long" for kind in KNOWN)
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        rows, f"doc_id long, {counts}, known_spans string, spans string, n_added long"
    )

"""Personal data against plain patterns and trying out all segmentations. All
names and numbers are made up."""

from __future__ import annotations

import random
import re

import pytest

from gasflow.llm import private_data
from gasflow.llm.span_model import TOKEN, TYPES, candidates
from gasflow.llm.span_training import Examples, trained_model

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


@pytest.fixture(scope="module")
def model():
    return trained_model()


def luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = [(m.start(), 0, m.end()) for m in EMAIL.finditer(text)]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(int(part) <= 255 for part in m[0].split("."))]
    found += [(m.start(), 2, m.end()) for m in CARD.finditer(text) if 14 <= len(digits(m)) <= 19 and luhn(digits(m))]
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(digits(m)) <= 15]
    return sorted(found)


def test_known_forms_equal_plain_patterns():
    pick = random.Random(2)
    pieces = ["a", "b.", "@", "%", "_", "1", "22", "333.", ".", "0", "-", " ", "(", ")", "+", "é", "\n", "٣", "4111 1111 1111 1111", "x@y.z", "1.2.3.4", "0000255."]
    for _ in range(6000):
        text = "".join(pick.choices(pieces, k=pick.randint(1, 25)))
        assert private_data.known_forms(text) == plain(text), text


def test_spans_of_held_out_sentences(model):
    examples, hits, wrong, missed = Examples(77), 0, 0, 0
    for _ in range(600):
        text, spans = examples.sentence()
        found = set(model.find(text))
        hits, wrong, missed = hits + len(found & set(spans)), wrong + len(found - set(spans)), missed + len(set(spans) - found)
    assert hits > 400
    assert wrong + missed < 0.04 * hits


def test_best_segmentation_of_all(model):
    examples = Examples(5)

    def score(chosen):
        total, at, last = 0.0, 0, 0
        for first, end, kind, value in [*chosen, (n, n, None, 0.0)]:
            for _ in range(at, first):
                total, last = total + model.moves[last, 0], 0
            if kind is not None:
                total, at, last = total + value + model.moves[last, kind + 1], end, kind + 1
        return total

    def segmentations(start):
        yield []
        for c in spans:
            if c.first >= start:
                for rest in segmentations(c.last):
                    for kind in range(len(TYPES)):
                        yield [(c.first, c.last, kind, model.scores(c.features)[kind]), *rest]

    tried = 0
    while tried < 25:
        text = examples.sentence()[0]
        tokens = [m.span() for m in TOKEN.finditer(text)]
        spans, n = candidates(text, tokens), len(tokens)
        if 0 < len(spans) <= 7:
            tried += 1
            best = max(segmentations(0), key=score)
            assert model.decode(text, tokens) == [(tokens[a][0], kind, tokens[b - 1][1]) for a, b, kind, _ in best]


def test_scan(spark, model):
    texts = [None, "", "Mail jo@mail.example.com, born 12.03.1984.", "phone: 0171 5557713, ip 10.0.0.1", "Version 2.0.1 of 12.03.1984", "7 " * 40000]
    rows = [(k, t, 1, "x") for k, t in enumerate(texts)] + [(2, texts[2], 1, "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_email int, spans string")
    found = {row["doc_id"]: row for row in private_data.scan(documents).collect()}
    assert [found[k]["spans"] for k in range(6)] == ["", "", "email:5:24,birth:31:41", "phone:7:19,ip:24:32", "", ""]
    assert (found[2]["n_email"], found[2]["known_spans"], found[2]["n_added"]) == (1, "email:5:24", 1)
    assert private_data.scan(documents).count() == 7
    assert private_data.scan(documents.where("doc_id > 9")).collect() == []

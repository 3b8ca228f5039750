"""Trains the span model on generated sentences: invented words around personal
data of all types, and around numbers that look like it. Nothing in them is real."""

from __future__ import annotations

import random
from collections.abc import Callable
from functools import lru_cache

import numpy as np

from gasflow.llm.layouts import Writer
from gasflow.llm.span_model import CUES, NAMES, TOKEN, TYPES, SpanModel, candidates, iban_valid, luhn_valid

SENTENCES, STEPS, RATE, SHRINK = 400, 60, 0.4, 0.02
NONE = len(TYPES)

Labelled = tuple[str, list[tuple[int, int, int]]]  # a text and its spans: start, index of the type, end


class Examples:
    """Sentences drawn at random, always the same ones for a seed."""

    def __init__(self, seed: int):
        self.pick, self.writer = random.Random(seed), Writer(seed)

    def digits(self, pattern: str) -> str:
        """``pattern`` with a digit for each 0 and one from 1 to 9 for each 1."""
        return "".join(self.pick.choice("123456789" if c == "1" else "0123456789") if c in "01" else c for c in pattern)

    def until(self, valid: Callable[[str], bool], *patterns: str) -> str:
        while True:
            text = self.digits(self.pick.choice(patterns))
            if valid(text):
                return text

    def date(self) -> str:
        day, month, year = self.pick.randint(1, 28), self.pick.randint(1, 12), self.pick.randint(1930, 2024)
        return self.pick.choice((f"{day}.{month}.{year}", f"{day:02}/{month:02}/{year}", f"{year}-{month:02}-{day:02}", f"{day:02}.{month:02}.{year}"))

    def word(self) -> str:
        return self.writer.words(1, 1)

    def iban(self, valid: bool) -> str:
        country = self.pick.choice(("DE", "FR", "ES", "GB", "NL"))
        plain = lambda text: text.replace(" ", "")
        text = self.until(lambda t: iban_valid(t) == valid, f"{country}00 0000 0000 0000 0000 00", f"{country}00 0000 0000 0000 0000 0000")
        return text if self.pick.random() < 0.5 else plain(text)

    def private(self) -> tuple[str, str, str]:
        """A type, the kind of word before it if it needs one, and its text."""
        host = f"{self.word()}.{self.pick.choice(('com', 'org', 'example.net'))}"
        person = self.word() + self.pick.choice(("", f".{self.word()}", self.digits("10")))
        card = self.until(lambda t: luhn_valid(t.replace(" ", "")), "1000000000000000", "1000 0000 0000 0000")
        octets = ".".join(str(self.pick.randint(0, 255)) for _ in range(4))
        return self.pick.choice((
            ("email", "", f"{person}@{host}"),
            ("email", "", f"{person} (at) {host}"),
            ("email", "", f"{person} [at] {host.replace('.', ' [dot] ')}"),
            ("ip", "", octets),
            ("card", "", card),
            ("phone", "", self.digits(self.pick.choice(("+1 (100) 100-0000", "+10 100 0000000", "+10-100-000-0000")))),
            ("phone", "", self.digits("(100) 100-0000")),
            ("phone", "phone", self.digits(self.pick.choice(("0110 1000000", "01 10 00 00 00", "100-000-0000", "0110/100000", "100 000 000")))),
            ("iban", self.pick.choice(("", "account")), self.iban(True)),
            ("birth", "birth", self.date()),
        ))

    def harmless(self) -> tuple[str, str]:
        """The kind of word before a harmless number, and the number."""
        other = self.pick.choice(("", "other"))
        return self.pick.choice((
            ("", self.date()), (other, self.date()), (other, self.digits("1.0")), (other, self.digits("1.0.10")), ("", self.digits("1,000.00")),
            (other, self.until(lambda t: not luhn_valid(t), "1000000000000000", "100000000000000000")),
            (other, self.digits("10000000")), (other, self.digits("100-000-000")), ("", self.digits("1000-1000")), ("", self.digits("10:00")),
            (other, self.digits("978-1-00-000000-0")), ("", self.iban(False)), (other, self.digits("100.000.000.900")), ("", self.digits("1000")),
            ("", self.digits("10 100 1000")), ("", f"{self.digits('1a0c00f0b1')}{self.digits('c0d00e')}"), ("", f"({self.digits('1000')})"),
        ))

    def sentence(self) -> Labelled:
        text, spans = self.writer.words(0, 3), []
        for _ in range(self.pick.randint(1, 2)):
            kind, (cue, content) = None, self.harmless()
            if self.pick.random() < 0.5:
                kind, cue, content = self.private()
            if cue:
                text += " " + self.pick.choice(CUES[cue].split()) + self.pick.choice((" ", ": ", f" {self.word()} "))
            text += self.pick.choice((" ", " ", ", ", " (" if content[0] != "(" else " "))
            text = text.lstrip()
            if kind:
                spans.append((len(text), TYPES.index(kind), len(text) + len(content)))
            text += content + self.pick.choice((" ", ", ", ". ", "\n")) + self.writer.words(0, 4)
        return text, spans


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = np.maximum(x.max(axis=axis, keepdims=True), -1e30)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class Lattice:
    """All candidates of all sentences, for sums over every segmentation."""

    def __init__(self, sentences: list[Labelled]):
        rows, self.lengths = [], np.zeros(len(sentences), np.int64)
        self.gold_moves = np.zeros((NONE + 1, NONE + 1))
        for k, (text, spans) in enumerate(sentences):
            tokens = [m.span() for m in TOKEN.finditer(text)]
            self.lengths[k] = len(tokens)
            labels = {(start, end): kind for start, kind, end in spans}
            taken = {}
            for c in candidates(text, tokens):
                kind = labels.get((c.start, c.end), NONE)
                rows.append((k, c.first, c.last, kind, c.features))
                if kind < NONE:
                    taken[c.first] = c.last, kind + 1
            at = last = 0
            while at < len(tokens):
                at, state = taken.get(at, (at + 1, 0))
                self.gold_moves[last, state] += 1
                last = state
        self.sentence, self.first, self.last, gold = (np.array(column) for column in list(zip(*rows, strict=True))[:4])
        self.features = np.zeros((len(rows), len(NAMES)))
        for k, row in enumerate(rows):
            self.features[k, list(row[4])] = 1
        self.gold = np.eye(NONE + 1)[gold][:, :NONE]
        self.ending = [np.flatnonzero(self.last == t) for t in range(self.lengths.max() + 1)]
        self.starting = [np.flatnonzero(self.first == t) for t in range(self.lengths.max() + 1)]

    def expected(self, scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each candidate has each type, and each type follows each,
        over all segmentations by their probability."""
        n, width = len(self.lengths), int(self.lengths.max())
        ahead = np.full((n, width + 1, NONE + 1), -1e30)
        ahead[:, 0, 0] = 0
        for t in range(1, width + 1):
            ahead[:, t, 0] = _log_sum(ahead[:, t - 1] + moves[:, 0], 1)
            if len(here := self.ending[t]):
                before = ahead[self.sentence[here], self.first[here]]
                into = _log_sum(before[:, :, None] + moves[None, :, 1:], 1) + scores[here]
                np.logaddexp.at(ahead[:, t, 1:], self.sentence[here], into)
        behind = np.full((n, width + 1, NONE + 1), -1e30)
        behind[np.arange(n), self.lengths] = 0
        for t in range(width - 1, -1, -1):
            on = self.lengths > t
            behind[on, t] = behind[on, t + 1, :1] + moves[:, 0]
            if len(here := self.starting[t]):
                out = _log_sum(moves[None, :, 1:] + (scores[here] + behind[self.sentence[here], self.last[here], 1:])[:, None], 2)
                np.logaddexp.at(behind[:, t], self.sentence[here], out)
        total = behind[:, 0, 0]
        after = scores + behind[self.sentence, self.last, 1:] - total[self.sentence, None]
        joint = np.exp(ahead[self.sentence, self.first][:, :, None] + moves[None, :, 1:] + after[:, None])
        follows = np.zeros((NONE + 1, NONE + 1))
        follows[:, 1:] = joint.sum(axis=0)
        alone = ahead[:, :-1] + moves[:, 0] + behind[:, 1:, :1] - total[:, None, None]
        follows[:, 0] = np.exp(alone).sum(axis=(0, 1))
        return joint.sum(axis=1), follows


@lru_cache(maxsize=1)
def trained_model(seed: int = 1) -> SpanModel:
    """The model with the greatest likelihood of the examples, by gradient steps."""
    examples = Examples(seed)
    lattice = Lattice([examples.sentence() for _ in range(SENTENCES)])
    sizes = (len(NAMES), NONE), (NONE + 1, NONE + 1)
    values, first, second = ([np.zeros(size) for size in sizes] for _ in range(3))
    for step in range(1, STEPS + 1):
        types, follows = lattice.expected(lattice.features @ values[0], values[1])
        slopes = lattice.features.T @ (lattice.gold - types), lattice.gold_moves - follows
        for k, slope in enumerate(slopes):
            slope = slope - SHRINK * values[k]
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.99 * second[k] + 0.01 * slope**2
            values[k] += RATE * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return SpanModel(*values)

"""A semi-Markov conditional random field over spans of personal data.

It scores whole candidate spans rather than single tokens, by features such as
checksums, the number of digits and words before them. Candidates have a
bounded number of tokens; boundaries and types are chosen together.
"""

from __future__ import annotations

import re
from functools import lru_cache
from typing import NamedTuple

import numpy as np

TYPES = ("email", "ip", "card", "phone", "iban", "birth")
MAX_TOKENS, MAX_CHARS = 18, 56

TOKEN = re.compile(r"[^\W_]+|[^\w\s]|_")
# What a candidate holds: a digit, or an "at" written out to disguise an address.
ANCHOR = re.compile(r"[0-9]|@|[(\[] ?at ?[)\]]")
DOTS = (" [dot]", " (dot)")  # more of a disguised address
REACH = 80  # characters around an anchor that can matter to it

CUES = {
    "birth": "born birth birthday birthdate dob geboren geburtsdatum geburtstag née né naissance nacido nacida nacimiento",
    "phone": "phone tel call mobile cell fax telephone telefon handy anrufen téléphone portable appelez teléfono móvil llame",
    "account": "iban account bank konto bankverbindung compte cuenta",
    "other": "order invoice version isbn page item number rechnung bestellung facture commande factura pedido",
}
CUE_OF = {word: cue for cue, words in CUES.items() for word in words.split()}

FORMS = {
    "address": re.compile(r"[\w.%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "disguised": re.compile(r"[\w.%+-]+ ?[(\[] ?at ?[)\]] ?[A-Za-z0-9-]+((\.| ?[(\[] ?dot ?[)\]] ?)[A-Za-z0-9-]+)+"),
    "dots": re.compile(r"[0-9]+(\.[0-9]+){3}"),
    "date": re.compile(r"(0?[1-9]|[12]\d|3[01])([./-])(0?[1-9]|[12]\d|3[01])\2(19|20)\d\d|(19|20)\d\d-(0[1-9]|1[0-2])-(0[1-9]|[12]\d|3[01])", re.ASCII),
    "iban": re.compile(r"[A-Z]{2}[0-9]{2}( ?[A-Z0-9]{4}){2,7}( ?[A-Z0-9]{1,3})?"),
    "plus": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
    "area": re.compile(r"\([0-9]{2,5}\) ?[0-9]{3,4}([ -]?[0-9]{2,4})+"),
    "trunk": re.compile(r"0[1-9][0-9]{0,3}([ /-][0-9]{2,8})+"),
    "digits": re.compile(r"[0-9]+"),
    "groups": re.compile(r"[0-9]+([ -][0-9]+)+"),
}
NAMES = (
    *FORMS, "luhn", "mod97", "octets", "glued", "beside", *(f"cue {cue}" for cue in CUES),
    *(f"date cue {cue}" for cue in CUES), *(f"groups cue {cue}" for cue in CUES),
    *(f"digits {low}" for low in (0, 4, 7, 10, 14, 20)), "tokens 1", "tokens 2", "any",
)
FEATURE = {name: k for k, name in enumerate(NAMES)}


class Candidate(NamedTuple):
    first: int  # token
    last: int  # token after the last one
    start: int  # character
    end: int
    features: tuple[int, ...]


def luhn_valid(digits: str) -> bool:
    """The check of payment card numbers."""
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def octets_valid(parts: list[str]) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in parts)


def iban_valid(text: str) -> bool:
    plain = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


@lru_cache(maxsize=50_000)
def span_features(span: str, cue: str | None, glued: bool, beside: bool) -> tuple[int, ...]:
    """The features of a whole span after a word of kind ``cue``: is it part of
    a longer word (``glued``), or next to a short number (``beside``)?"""
    found = ["any"] + [name for name, form in FORMS.items() if form.fullmatch(span)]
    digits = re.sub("[^0-9]", "", span)
    found.append(f"digits {max(low for low in (0, 4, 7, 10, 14, 20) if low <= len(digits))}")
    if "iban" in found and iban_valid(span):
        found.append("mod97")
    if "dots" in found and octets_valid(span.split(".")):
        found.append("octets")
    if 14 <= len(digits) <= 19 and ("digits" in found or "groups" in found) and luhn_valid(digits):
        found.append("luhn")
    found += ["glued"] * glued + ["beside"] * beside
    if cue:
        found.append(f"cue {cue}")
        found += [f"{form} cue {cue}" for form in ("date", "groups") if form in found]
    tokens = len(TOKEN.findall(span))
    found += [f"tokens {tokens}"] if tokens < 3 else []
    return tuple(FEATURE[name] for name in found)


def candidates(text: str, tokens: list[tuple[int, int]]) -> list[Candidate]:
    """Spans of up to ``MAX_TOKENS`` tokens on one line that may be personal
    data: numbers with their signs and short codes, and addresses."""
    words = [text[start:end] for start, end in tokens]
    numeric = [any("0" <= c <= "9" for c in word) for word in words]
    sign = [not word[0].isalnum() for word in words]
    ats = [k for k, word in enumerate(words) if word == "@" or word == "at" and 0 < k < len(words) - 1 and sign[k - 1] and sign[k + 1]]
    found, cue, cue_at, at = [], None, 0, 0

    def short_number(k: int, gap: str) -> bool:
        return gap == " " and 0 <= k < len(words) and numeric[k] and len(words[k]) <= 6

    for i, word in enumerate(words):
        if kind := CUE_OF.get(word.lower()):
            cue, cue_at = kind, i
        while at < len(ats) and ats[at] <= i:
            at += 1
        address = at < len(ats) and ats[at] - i <= 8 and not sign[i]
        opens = numeric[i] or word in "(+" and i + 1 < len(words) and numeric[i + 1]
        if not (address or opens):
            continue
        start = tokens[i][0]
        before = text[start - 1 : start]
        held = before.isalnum() or before in ("_", "@", "+") or before in (".", "-", "/", ":") and text[start - 2 : start - 1].isalnum()
        for j in range(i, min(i + MAX_TOKENS, len(words))):
            end = tokens[j][1]
            if end - start > MAX_CHARS or "\n" in text[tokens[j - 1][1] : tokens[j][0]] and j > i:
                break
            if not (numeric[j] or sign[j] or address):
                break
            if sign[j] or address and not opens and j <= ats[at]:
                continue
            tail = text[end : end + 2]
            if text[start] == "(" and ")" not in text[start:end]:
                continue
            glued = bool(held or text.startswith(DOTS, end) or tail[:1] in ("_", "@") or tail[:1] in (".", "-", "/", ":") and tail[1:].isalnum())
            near = cue if cue and i - cue_at <= 5 else None
            beside = short_number(i - 1, before) or short_number(j + 1, tail[:1])
            found.append(Candidate(i, j + 1, start, end, span_features(text[start:end], near, glued, beside)))
    return found


class SpanModel:
    """Weights of each feature and type, and of each type after another (0:
    anything outside a span)."""

    def __init__(self, weights: np.ndarray, moves: np.ndarray):
        self.weights, self.moves = weights, moves
        self.steps = moves.tolist()
        self.known: dict[tuple[int, ...], list[float]] = {}

    def scores(self, features: tuple[int, ...]) -> list[float]:
        """The score of each type for a span; there are few sets of features."""
        if features not in self.known:
            self.known[features] = self.weights[list(features)].sum(axis=0).tolist()
        return self.known[features]

    def decode(self, text: str, tokens: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
        """The best segmentation: its spans as start, index of the type, end."""
        ending: dict[int, list[Candidate]] = {}
        for candidate in candidates(text, tokens):
            ending.setdefault(candidate.last, []).append(candidate)
        # By token, for each type of the last segment: score and the way there.
        best: list[list[tuple[float, tuple | None]]] = [[(0.0, None)]]
        for at in range(1, len(tokens) + 1):
            states = [max(((s + self.steps[y][0], way) for y, (s, way) in enumerate(best[at - 1])), key=lambda x: x[0])]
            if at in ending:
                states += [(float("-inf"), None)] * len(TYPES)
                for c in ending[at]:
                    for y, score in enumerate(self.scores(c.features), 1):
                        total, way = max(((s + self.steps[x][y], way) for x, (s, way) in enumerate(best[c.first])), key=lambda x: x[0])
                        if total + score > states[y][0]:
                            states[y] = total + score, (way, c.start, y - 1, c.end)
            best.append(states)
        way = max(best[-1], key=lambda x: x[0])[1]
        spans = []
        while way:
            way, *span = way
            spans.append(tuple(span))
        return spans[::-1]

    def find(self, text: str) -> list[tuple[int, int, int]]:
        """The spans of a whole text. Only the surroundings of digits and "at"
        signs are looked at; nothing else can hold a candidate."""
        spans, start, end = [], 0, -1
        for anchor in ANCHOR.finditer(text):
            if anchor.start() - REACH > end:
                spans += self.region(text, start, end)
                start = max(anchor.start() - REACH, 0)
            end = anchor.end() + REACH
        return spans + self.region(text, start, end)

    def region(self, text: str, start: int, end: int) -> list[tuple[int, int, int]]:
        return self.decode(text, [m.span() for m in TOKEN.finditer(text, start, end)]) if end > 0 else []

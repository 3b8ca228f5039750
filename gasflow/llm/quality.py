"""Line-first cleaning: drop lines that are navigation, shouting, symbol noise,
stutter or boilerplate, then reject documents that lose too much text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gasflow.llm.words import IS_SPACE, chunks, mix, run_hashes, text_bytes, word_hashes, word_runs

MIN_WORDS = 50
# A document is rejected when more than this share of its word characters stood on failing lines.
MAX_LOST_SHARE = 0.3

SYMBOLS = b"#*$%&|<>"
# Marks that separate the entries of a menu when they stand alone between words.
SEPARATORS = ("|", "||", ">", ">>", "»", "›", "•", "·", "/", "::")
# Phrases of site furniture, lower case.
BOILERPLATE = (
    "all rights reserved", "accept all cookies", "we use cookies", "privacy policy", "terms of service",
    "terms of use", "enable javascript", "skip to content", "subscribe to our newsletter", "lorem ipsum",
    "click here to", "share on facebook",
)
# Last characters of a finished sentence.
SENTENCE_ENDS = ".!?:;\"')。！？…”»"

MEASURES = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, lost_chars long, base_failed boolean, kept boolean"


def _members(values: bytes | tuple[int, ...]) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(values)] = True
    return table


_SYMBOL = _members(SYMBOLS)
_END = np.array([int.from_bytes(mark.encode()) for mark in SENTENCE_ENDS])
_CONTINUES = _members(tuple(range(128, 192)))
_UPPER = _members(tuple(range(65, 91)))
_LOWER = _members(tuple(range(97, 123)))
_SEPARATOR = word_hashes(*text_bytes(pa.array(SEPARATORS)))[0]


def _sums(flags: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])


def characters_ending(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The UTF-8 bytes of the characters whose last bytes stand at ``at``, each
    as one number. Of characters of four bytes, the last three count."""
    value, going = data[at].astype(np.int64), data[at] >= 128
    for k in (1, 2):
        byte = data[np.maximum(at - k, 0)].astype(np.int64)
        value += np.where(going, byte << 8 * k, 0)
        going &= byte < 192
    return value


class Lines:
    """The lines of a chunk of texts, with the verdict on each."""

    def __init__(self, data: np.ndarray, begins: np.ndarray):
        self.data, self.begins = data, begins
        self.word_first, self.word_last = word_runs(data, begins)
        self.words = run_hashes(data, self.word_first, self.word_last)
        breaks = np.flatnonzero(data == 10) + 1
        starts = np.unique(np.concatenate([begins[:-1], breaks]))
        self.start = starts[starts < len(data)]
        end = np.append(self.start[1:], len(data))
        self.end = end - (data[end - 1] == 10) if len(end) else end
        self.doc = np.searchsorted(begins, self.start, "right") - 1
        self.first_word = np.searchsorted(self.word_first, self.start)
        self.n_words = np.diff(np.append(self.first_word, len(self.words)))
        self.char_sums = _sums(~IS_SPACE[data] & ~_CONTINUES[data])
        self.symbol_sums = _sums(_SYMBOL[data])

    def within(self, sums: np.ndarray) -> np.ndarray:
        return sums[self.end] - sums[self.start]

    def by_words(self, flags: np.ndarray) -> np.ndarray:
        sums = _sums(flags)
        return sums[self.first_word + self.n_words] - sums[self.first_word]

    def failed(self) -> np.ndarray:
        """Whether each line breaks a rule; lines without words never do."""
        n, data = self.n_words, self.data
        navigation = 5 * self.by_words(np.isin(self.words, _SEPARATOR)) >= n
        noise = 2 * self.within(self.symbol_sums) >= n
        shouting = 2 * self.within(_sums(data == 33)) >= n + 2
        upper, lower = self.within(_sums(_UPPER[data])), self.within(_sums(_LOWER[data]))
        capitals = (n >= 5) & (upper > 4 * lower)
        repeated = np.zeros(len(self.words), bool)
        repeated[1:] = self.words[1:] == self.words[:-1]
        repeated[self.first_word[n > 0]] = False
        stutter = (n >= 5) & (4 * self.by_words(repeated) >= n)
        last = np.zeros(len(n), np.int64)
        has = n > 0
        last[has] = self.word_last[(self.first_word + n)[has] - 1] - 1
        fragment = (n < 5) & ~np.isin(characters_ending(data, last), _END) if len(data) else n < 0
        return has & (navigation | noise | shouting | capitals | stutter | fragment | self.boilerplate())

    def boilerplate(self) -> np.ndarray:
        found = np.zeros(len(self.start), bool)
        text = self.data.tobytes().lower()
        for phrase in BOILERPLATE:
            wanted = phrase.encode()
            at = text.find(wanted)
            while at >= 0:
                line = np.searchsorted(self.start, at, "right") - 1
                found[line] |= at + len(wanted) <= self.end[line]
                at = text.find(wanted, at + len(wanted))
        return found

    def measures(self) -> dict[str, np.ndarray]:
        """The counts of each text and the verdict on it."""
        begins, n_texts = self.begins, len(self.begins) - 1
        word_begins = np.searchsorted(self.word_first, begins)
        chars = self.within(self.char_sums)
        lost = np.bincount(self.doc, np.where(self.failed(), chars, 0), n_texts) if len(chars) else np.zeros(n_texts)
        n_words, word_chars = np.diff(word_begins), np.diff(self.char_sums[begins])
        repeat_words = repeated_window_words(self.words, word_begins)
        base_failed = (n_words < MIN_WORDS) | (100 * repeat_words > 50 * n_words)
        return {
            "n_words": n_words,
            "word_chars": word_chars,
            "n_symbols": np.diff(self.symbol_sums[begins]),
            "n_dup_lines": self.repeated_lines(),
            "n_repeat_words": repeat_words,
            "lost_chars": lost.astype(np.int64),
            "base_failed": base_failed,
            "kept": ~base_failed & (lost <= MAX_LOST_SHARE * word_chars),
        }

    def repeated_lines(self) -> np.ndarray:
        """Lines with a word that equal an earlier line of their text."""
        some = self.n_words > 0
        doc = self.doc[some]
        key = mix(run_hashes(self.data, self.start[some], self.end[some]) + mix(doc.astype(np.uint64) + np.uint64(1)))
        first = np.unique(key, return_index=True)[1]
        n_texts = len(self.begins) - 1
        return np.bincount(doc, minlength=n_texts) - np.bincount(doc[first], minlength=n_texts)


def repeated_window_words(words: np.ndarray, begins: np.ndarray, size: int = 3) -> np.ndarray:
    """Per text, the words covered by ``size``-word windows that occur at
    least twice in that text."""
    n = len(words)
    counts = np.diff(begins)
    if n < size:
        return np.zeros(len(counts), np.int64)
    doc = np.repeat(np.arange(len(counts)), counts)
    key = mix(doc[: n - size + 1].astype(np.uint64) + np.uint64(1))
    for k in range(size):
        key = mix(key + words[k : n - size + 1 + k])
    at = np.flatnonzero(doc[: n - size + 1] == doc[size - 1 :])
    key = key[at]
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    twice = np.zeros(len(key), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    covered = np.zeros(n, bool)
    for k in range(size):
        covered[at[twice] + k] = True
    return np.bincount(doc[covered], minlength=len(counts))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "text"):
        yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], **Lines(*text_bytes(batch["text"])).measures()})


def measure(documents: DataFrame) -> DataFrame:
    """The counts behind the quality rules and the verdict, one row per document.

    ``lost_chars`` are the word characters on lines that fail a rule;
    ``base_failed`` marks documents of under 50 words, or with over half of
    their words in repeated windows. A null text counts as empty and fails.
    Other columns of ``documents`` are ignored; repeated rows give repeated
    results.
    """
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_measure, MEASURES)


def clean_documents(documents: DataFrame) -> DataFrame:
    """The documents that pass, all their columns unchanged but for the lines
    that failed a rule, which are gone from ``text``; ``n_chars``, if there,
    is counted anew."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            lines = Lines(*text_bytes(batch["text"]))
            kept = lines.measures()["kept"]
            bad: dict[int, list[slice]] = {}
            for k in np.flatnonzero(lines.failed() & kept[lines.doc]):
                bad.setdefault(int(lines.doc[k]), []).append(slice(int(lines.start[k]), int(lines.end[k])))
            texts = batch["text"].to_pylist()
            for doc, cuts in bad.items():
                base = int(lines.begins[doc])
                gone = {cut.start - base for cut in cuts}
                at, rest = 0, []
                for line in texts[doc].encode().split(b"\n"):
                    if at not in gone:
                        rest.append(line)
                    at += len(line) + 1
                texts[doc] = b"\n".join(rest).decode()
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type)).filter(pa.array(kept))

    out = documents.mapInArrow(clean, documents.schema)
    return out.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)) if "n_chars" in out.columns else out

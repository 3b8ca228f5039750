"""Public byte-level BPE vocabularies, loaded once per Python process."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACES = re.compile(r"\s\s")


def vocabulary_path(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def rank_encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a file of base64 tokens and their ranks."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


class TextEncoder:
    """Token ids of whole texts as little-endian unsigned 32-bit numbers.

    Tokens never cross a space that stands between other characters, so a text
    is encoded word by word, and each word's ids are kept for its next use.
    Texts with neighbouring white space or a special token are encoded whole
    by the tokenizers library.
    """

    KEPT_WORDS = 200_000

    def __init__(self, folder: str):
        self.whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
        self.special = tuple(token.content for token in self.whole.get_added_tokens_decoder().values())
        self.words = rank_encoding(os.path.join(folder, "byte_bpe_50k.tiktoken"))
        self.kept: dict[str, bytes] = {}

    def word(self, word: str) -> bytes:
        ids = self.kept.get(word)
        if ids is None:
            ids = np.array(self.words.encode_ordinary(word), "<u4").tobytes()
            if len(self.kept) < self.KEPT_WORDS:
                self.kept[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if _SPACES.search(text) or any(token in text for token in self.special):
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        first, *rest = text.split(" ")
        return self.word(first) + b"".join([self.word(" " + word) for word in rest])

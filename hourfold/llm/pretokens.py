"""Byte-level BPE encoding with a cache per pre-token.

A byte-level BPE tokenizer first splits a text into pre-tokens and then encodes each by itself, so
the ids of a text are those of its pre-tokens in order. Words repeat, and a dictionary lookup is
many times faster than the merges.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer

# The split pattern of byte-level BPE vocabularies. White space is the Unicode property: Python's \s has more.
PRETOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# The same for texts with characters below U+0100 only, which takes half the time.
_LETTERS, _DIGITS, _SPACES = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼½¾", "\t-\r \x85\xa0"
LATIN_PRETOKEN = re.compile(
    rf" ?[{_LETTERS}]++| ?[{_DIGITS}]++|'(?:s|t|re|ve|m|ll|d)| ?[^{_SPACES}{_LETTERS}{_DIGITS}]++"
    rf"|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+")
CACHED = 400_000

# Byte-level vocabularies write each byte as one printable character: itself, or one from U+0100 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_CHARACTERS = {byte: 0x100 + place for place, byte in enumerate(sorted(set(range(0x100)).difference(_PRINTABLE)))}


def pretokens(text: str) -> list[str]:
    """The text's pre-tokens in order."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return PRETOKEN.findall(text)
    return LATIN_PRETOKEN.findall(text)


class PretokenIds(dict):
    """Ids of each pre-token as little-endian unsigned 32-bit numbers, encoded when first asked for."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.merge = self.tokenizer.model.tokenize

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def merged(self, pretoken: str) -> array:
        """The ids of one pre-token, by the vocabulary's merges alone: there is nothing left to split."""
        characters = pretoken.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
        return array("I", [token.id for token in self.merge(characters)])

    def __missing__(self, pretoken: str) -> bytes:
        if len(self) >= CACHED:
            self.clear()
        self[pretoken] = ids = self.merged(pretoken).tobytes()
        return ids

    def has_special(self, text: str) -> bool:
        """Whether the text holds strings that the library reads as one token."""
        return any(s in text for s in self.special)

    def ids(self, text: str) -> bytes:
        """The ids of the whole text, as the library gives them."""
        if self.has_special(text):
            return self.encode(text)
        return b"".join(map(self.__getitem__, pretokens(text)))


@lru_cache(maxsize=2)
def pretoken_ids(path: str) -> PretokenIds:
    """The worker's cache for a tokenizer file, kept between tasks."""
    return PretokenIds(path)

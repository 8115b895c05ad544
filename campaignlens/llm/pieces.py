"""Cutting text where a byte-level tokenizer always cuts it.

The tokenizer's splitting pattern keeps a word together with one space before it. A space
after another character than white space therefore always starts a new piece, and a text
can be encoded word by word, each distinct word once.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

import regex

_S = r"\p{White_Space}"
PIECE = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_S}\p{{L}}\p{{N}}]+|{_S}+(?![^{_S}])|{_S}+")
# A space between white space, or between white space and the end, belongs to a longer run.
RUN_OF_SPACES = re.compile(r"\s (?:\s|\Z)")


class WordIds(dict):
    """Ids of words, remembered for at most ``limit`` words; ``encode`` is asked for new ones."""

    def __init__(self, encode: Callable[[str], Sequence[int] | bytes], before: str = "", limit: int = 400_000):
        super().__init__()
        self.encode, self.before, self.limit = encode, before, limit

    def __missing__(self, word: str) -> Sequence[int] | bytes:
        if len(self) >= self.limit:
            self.clear()
        ids = self.encode(self.before + word)
        if len(word) <= 64:
            self[word] = ids
        return ids


class WordwiseEncoder:
    """Encode whole texts through an encoder of short texts, with a memory of words."""

    def __init__(self, encode: Callable[[str], Sequence[int]], limit: int = 400_000):
        self.bare, self.spaced = WordIds(encode, limit=limit), WordIds(encode, " ", limit)

    def __call__(self, text: str) -> list[int]:
        ids: list[int] = []
        if RUN_OF_SPACES.search(text):
            for part in map(self.bare.__getitem__, PIECE.findall(text)):
                ids += part
            return ids
        words = text.split(" ")
        ids += self.bare[words[0]] if words[0] else ()
        for part in map(self.spaced.__getitem__, words[1:]):
            ids += part
        return ids

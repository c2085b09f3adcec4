"""Cut texts at spaces that no token of a byte-level vocabulary reaches across.

Byte-level vocabularies split text into words with their leading space,
numbers, punctuation and runs of white space. The first and the last space of
such a run always start a new piece, so a text can be cut there, and equal
parts need to be tokenised only once.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import regex

PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_INNER_SPACE = re.compile(r"\s (?:\s|\Z)")
_LAST_SPACE = re.compile(r" (?=\S)")


def parts_after_spaces(text: str) -> list[str]:
    """The text's parts; each but the first followed a space, which is left out."""
    return _LAST_SPACE.split(text) if _INNER_SPACE.search(text) else text.split(" ")


class Memo(dict):
    """Remembers a function's results, up to a number of keys; then it starts anew."""

    def __init__(self, function: Callable, limit: int = 400_000):
        super().__init__()
        self.function, self.limit = function, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.function(key)
        return value

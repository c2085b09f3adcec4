"""Read byte-pair vocabularies in the JSON layout of the `tokenizers` library."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from functools import lru_cache


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Vocabulary:
    """Token IDs, merge ranks (lower merges first) and the special strings found in raw text."""

    ids: dict[str, int]
    ranks: dict[tuple[str, str], int]
    specials: dict[str, int]


@lru_cache(maxsize=4)
def read_vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a file, read once per Python process.

    Special strings are matched as they stand, so flags that would stretch a
    match over neighbouring characters are refused.
    """
    with open(path, encoding="utf-8") as file:
        saved = json.load(file)
    for token in saved["added_tokens"]:
        if token["single_word"] or token["lstrip"] or token["rstrip"] or token["normalized"]:
            raise ValueError(f"special token {token['content']!r} of {path} uses an unsupported match flag")
    merges = (tuple(pair.split(" ")) if isinstance(pair, str) else tuple(pair) for pair in saved["model"]["merges"])
    return Vocabulary(
        ids=saved["model"]["vocab"],
        ranks={pair: rank for rank, pair in enumerate(merges)},
        specials={token["content"]: token["id"] for token in saved["added_tokens"]},
    )


@lru_cache(maxsize=1)
def byte_symbols() -> dict[int, str]:
    """The visible character that stands for each byte value in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others follow from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return {byte: chr(byte if byte in printable else next(others)) for byte in range(256)}


def as_symbols(piece: str) -> str:
    """A piece of text as its byte symbols."""
    return piece.encode("utf-8").decode("latin-1").translate(byte_symbols())

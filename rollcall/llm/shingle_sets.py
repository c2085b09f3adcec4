"""Sets of word shingles as sorted 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

from rollcall.llm.spaces import Memo

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_WORDS = Memo(xxhash.xxh64_intdigest)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    values = (values ^ (values >> np.uint64(31))) * _FACTOR
    return values ^ (values >> np.uint64(29))


def shingles(text: str, words: int = 4) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles of `words` words, A-Z in lower case.

    Words lie between ASCII white space. With fewer words the whole sequence is
    the only shingle; without words there is none.
    """
    found = text.encode("utf-8").lower().split()  # on bytes, both know only ASCII
    hashes = np.fromiter(map(_WORDS.__getitem__, found), np.uint64, len(found))
    width = min(words, len(hashes))
    if not width:
        return hashes
    made = np.full(len(hashes) - width + 1, width, dtype=np.uint64)
    for at in range(width):
        made = mix(made + hashes[at : at + len(made)])
    return np.unique(made)


def as_long(values: np.ndarray) -> np.ndarray:
    """The same bits as signed numbers, which Spark has."""
    return values.view(np.int64)


def set_id(hashes: np.ndarray) -> int:
    """One signed 64-bit number for a whole set."""
    return int(np.uint64(xxhash.xxh64_intdigest(hashes.tobytes())).view(np.int64))


def text_hash(text: str) -> int:
    """One signed 64-bit number for a text."""
    return int(np.uint64(xxhash.xxh64_intdigest(text.encode("utf-8"))).view(np.int64))

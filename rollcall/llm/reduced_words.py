"""Words in a reduced alphabet, and all that is one edit away from them, as 64-bit keys.

Letters are hashed to a few symbols, so a reduced word has far fewer one-edit
neighbours than the word itself. Two words one edit apart have reduced words that
are equal or one edit apart. A reduced word's key is a polynomial of its symbols,
so the key after an edit follows from the sums before and behind the place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))
# Letters handled at a time.
_CHUNK = 1 << 20


def _powers(count: int) -> np.ndarray:
    powers = np.full(count, _BASE, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _mixed(sums: np.ndarray) -> np.ndarray:
    """Spread the sums evenly and give them a sign, as Spark's numbers have."""
    spread = (sums ^ (sums >> np.uint64(29))) * np.uint64(_BASE)
    return (spread ^ (spread >> np.uint64(32))).view(np.int64)


def _by_length(words: list[str], symbols: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of words of one length, and their symbols (from 1) as rows."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths[lengths > 0]):
        same = np.flatnonzero(lengths == length)
        for at in np.array_split(same, -(-len(same) * length // _CHUNK)) if len(same) > 1 else [same]:
            letters = np.frombuffer("".join([words[i] for i in at]).encode("utf-32-le", "surrogatepass"), np.uint32)
            reduced = (letters * np.uint32(0x9E3779B1) >> np.uint32(16)) % np.uint32(symbols) + np.uint32(1)
            yield at, reduced.reshape(len(at), length).astype(np.uint64)


def word_keys(words: list[str], symbols: int) -> np.ndarray:
    """The key of each word's reduced form."""
    keys = np.zeros(len(words), np.int64)
    for at, reduced in _by_length(words, symbols):
        keys[at] = _mixed((reduced * _powers(reduced.shape[1])).sum(axis=1, dtype=np.uint64))
    return keys


def neighbour_keys(words: list[str], symbols: int, wanted) -> tuple[np.ndarray, np.ndarray]:
    """(place of a word, key) of every reduced word at most one edit from that word's, if `wanted` takes the key.

    Each pair comes once. `wanted` takes an array of keys and tells which to return.
    """
    places, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]

    def add(at: np.ndarray, sums: np.ndarray) -> None:
        keys = _mixed(sums)
        rows, columns = np.nonzero(wanted(keys))
        places.append(at[rows])
        found.append(keys[rows, columns])

    for at, reduced in _by_length(words, symbols):
        powers = _powers(reduced.shape[1] + 1)
        terms = reduced * powers[:-1]
        before = np.concatenate([np.zeros((len(at), 1), np.uint64), np.cumsum(terms, axis=1, dtype=np.uint64)], axis=1)
        whole = before[:, -1:]
        add(at, whole)
        add(at, before[:, :-1] + (whole - before[:, 1:]) * _INVERSE)
        moved = before + (whole - before) * np.uint64(_BASE)
        for symbol in range(1, symbols + 1):
            add(at, whole - terms + np.uint64(symbol) * powers[:-1])
            add(at, moved + np.uint64(symbol) * powers)
    pairs = np.unique(np.column_stack([np.concatenate(places), np.concatenate(found)]), axis=0)
    return pairs[:, 0], pairs[:, 1]

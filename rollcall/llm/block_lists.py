"""Posting lists in packed blocks, and the search for the best documents in them (Block-Max MaxScore)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BLOCK = 128
# Documents whose scores are added up at a time; the least score needed rises from one window to the next.
WINDOW = 8192


def _packed(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


@dataclass
class BlockList:
    """One term's postings: per block its first and last document, its largest value, and the packed postings."""

    first: np.ndarray
    last: np.ndarray
    largest: np.ndarray
    gaps: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, documents: np.ndarray, values: np.ndarray) -> BlockList:
        """A list from ascending document numbers and their values."""
        starts = np.arange(0, len(documents), BLOCK)
        ends = np.append(starts[1:], len(documents)) - 1
        gaps = np.diff(documents, prepend=documents[0])
        gaps[starts] = 0
        return cls(documents[starts], documents[ends], np.maximum.reduceat(values, starts), _packed(gaps), _packed(values))

    def unpack(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents and values of the named blocks."""
        documents, values = [], []
        for block in blocks:
            at = slice(block * BLOCK, (block + 1) * BLOCK)
            documents.append(self.first[block] + np.cumsum(self.gaps[at], dtype=np.int64))
            values.append(self.values[at].astype(np.int64))
        return np.concatenate(documents), np.concatenate(values)


def best_documents(lists: list[tuple[int, BlockList]], documents: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """(document, score) of the `count` highest scores above 0; equal scores go to the smaller document.

    `lists` holds a weight and the posting list of each term; a document's score is
    the sum of weight * value. Lists that can't lift a document above the least
    score needed are not essential: only documents found in the others are looked
    up in them, and only in blocks whose largest value could still matter.
    """
    bounds = np.array([weight * int(found.largest.max()) for weight, found in lists], np.int64)
    order = np.argsort(bounds, kind="stable")
    lists, below = [lists[i] for i in order], np.cumsum(bounds[order])
    top, scores, least = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
    for start in range(0, documents, WINDOW):
        essential = int(np.searchsorted(below, least, side="right"))
        if essential == len(lists):
            break
        total = np.zeros(min(WINDOW, documents - start), np.int64)
        end = start + len(total)
        for weight, found in lists[essential:]:
            blocks = np.arange(np.searchsorted(found.last, start), np.searchsorted(found.first, end))
            if len(blocks):
                at, values = found.unpack(blocks)
                inside = slice(*np.searchsorted(at, [start, end]))
                total[at[inside] - start] += weight * values[inside]
        near = np.flatnonzero(total)
        for i in range(essential - 1, -1, -1):
            weight, found = lists[i]
            others = below[i - 1] if i else 0
            block = np.minimum(np.searchsorted(found.last, near + start), len(found.last) - 1)
            there = (found.first[block] <= near + start) & (near + start <= found.last[block])
            possible = total[near] + np.where(there, weight * found.largest[block], 0) + others > least
            near, block, there = near[possible], block[possible], there[possible]
            if there.any():
                at, values = found.unpack(np.unique(block[there]))
                place = np.minimum(np.searchsorted(at, near + start), len(at) - 1)
                total[near] += np.where(at[place] == near + start, weight * values[place], 0)
        near = near[total[near] > least]
        top, scores = np.concatenate([top, near + start]), np.concatenate([scores, total[near]])
        best = np.lexsort((top, -scores))[:count]
        top, scores = top[best], scores[best]
        if len(top) == count:
            least = int(scores[-1])
    return top, scores

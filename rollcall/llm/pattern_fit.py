"""Plan how documents of given lengths share sequences of a fixed size.

Lengths are rounded up to a few classes. Patterns of few classes that fill a
sequence exactly are enumerated, and a non-negative least-squares fit finds how
often to repeat each one so that together they use up the histogram. The counts
are rounded down and filled with real lengths, the last of each pattern chosen
to leave the least room; what is left over is packed best-fit, longest first.
Everything works on counts per length, so the cost doesn't grow with the
number of documents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np


def full_patterns(total: int, parts: int, largest: int | None = None) -> list[tuple[int, ...]]:
    """All non-increasing tuples of at most `parts` positive numbers that sum to `total`."""
    if total == 0:
        return [()]
    if parts == 0:
        return []
    top = min(total, largest or total)
    return [(first, *rest) for first in range(top, 0, -1) for rest in full_patterns(total - first, parts - 1, first)]


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray, tolerance: float = 1e-8) -> np.ndarray:
    """The x >= 0 with the least |a x - b|, by the active-set method: free one variable at a time."""
    columns = a.shape[1]
    x, free = np.zeros(columns), np.zeros(columns, dtype=bool)
    scale = tolerance * max(1.0, float(np.abs(a.T @ b).max(initial=0)))
    for _ in range(3 * columns):
        gradient = np.where(free, -np.inf, a.T @ (b - a @ x))
        best = int(gradient.argmax())
        if gradient[best] <= scale:
            break
        free[best] = True
        while True:
            trial = np.zeros(columns)
            trial[free] = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            negative = free & (trial <= 0)
            if not negative.any():
                x = trial
                break
            step = (x[negative] / np.maximum(x[negative] - trial[negative], 1e-300)).min()
            x += step * (trial - x)
            free &= x > 1e-12
            x[~free] = 0
    return x


def best_fit(counts: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Sequences for counts of lengths, as (lengths, repeats): longest first, each into the least room that holds it."""
    rooms: list[int] = []
    open_groups: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)

    def add(room: int, lengths: tuple[int, ...], repeats: int) -> None:
        if not open_groups[room]:
            insort(rooms, room)
        open_groups[room].append((lengths, repeats))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                fit = size // length
                for repeats, each in ((left // fit, fit), (int(left % fit > 0), left % fit)):
                    if repeats:
                        add(size - each * length, (length,) * each, repeats)
                break
            room = rooms[at]
            lengths, repeats = open_groups[room].pop()
            if not open_groups[room]:
                rooms.pop(at)
            fit = min(room // length, left)
            used = min(repeats, left // fit)
            if repeats > used:
                add(room, lengths, repeats - used)
            add(room - fit * length, lengths + (length,) * fit, used)
            left -= used * fit
    return [group for groups in open_groups.values() for group in groups]


def fill_pattern(pattern: tuple[int, ...], repeats: int, left: np.ndarray, grain: int) -> list[tuple[tuple[int, ...], int]]:
    """Real lengths for up to `repeats` sequences of a class pattern, taken from `left` (documents per length)."""
    filled = []
    while repeats:
        room, lengths = len(left) - 1, []
        for place, of_class in enumerate(pattern):
            # The last document may be of any class, as long as it fits.
            low, high = ((of_class - 1) * grain, of_class * grain) if place < len(pattern) - 1 else (0, room)
            found = np.flatnonzero(left[low + 1 : high + 1])
            if not len(found):
                break
            lengths.append(low + 1 + int(found[-1]))
            left[lengths[-1]] -= 1
            room -= lengths[-1]
        np.add.at(left, lengths, 1)
        if len(lengths) < len(pattern):
            break
        times = min(repeats, *(int(left[length]) // lengths.count(length) for length in lengths))
        np.subtract.at(left, lengths, times)
        filled.append((tuple(lengths), times))
        repeats -= times
    return filled


def fit_patterns(
    histogram: dict[int, int], size: int, grain: int = 16, parts: int = 3
) -> list[tuple[tuple[int, ...], int]]:
    """Sequences for a histogram {length: documents}, as (lengths, repeats); every document has its place.

    Class k holds the lengths above (k-1)*grain up to k*grain; `size` is a multiple of `grain`.
    """
    classes = size // grain
    left = np.zeros(size + 1, dtype=np.int64)
    for length, documents in histogram.items():
        left[length] = documents
    counts = np.concatenate([[0], left[1:].reshape(classes, grain).sum(axis=1)])
    patterns = full_patterns(classes, parts)
    matrix = np.zeros((classes + 1, len(patterns)))
    for column, pattern in enumerate(patterns):
        np.add.at(matrix[:, column], list(pattern), 1)
    # Long documents are harder to place later, so their misfit weighs more.
    weight = np.sqrt(np.arange(classes + 1) / classes)
    repeats = nonnegative_least_squares(matrix * weight[:, None], counts * weight)
    plan = []
    for column in np.argsort(-repeats, kind="stable"):
        if repeats[column] < 1:
            break
        plan += fill_pattern(patterns[column], int(repeats[column]), left, grain)
    return plan + best_fit({int(length): int(left[length]) for length in np.flatnonzero(left)}, size)

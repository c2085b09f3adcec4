"""Fixed-size bitmaps of 64-bit keys: whether a key may be in a table, told without a join.

A bitmap never misses a key of its table. Other keys pass it more often the more
keys the table has, so what passes still has to be joined.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bits of a bitmap (8 MB), whatever the number of keys.
BITS = 1 << 26


def key_bits(table: DataFrame, key: str) -> np.ndarray:
    """Bitmap of the keys of a table, made by the cluster; at most BITS / 64 numbers come to the driver."""
    bit = F.pmod(F.col(key), F.lit(BITS))
    word = F.expr(f"shiftleft(1L, cast(pmod(`{key}`, {BITS}) % 64 as int))")
    found = table.groupBy(F.floor(bit / 64).alias("at")).agg(F.bit_or(word).alias("word")).toArrow()
    words = np.zeros(BITS // 64, np.int64)
    words[found["at"].to_numpy()] = found["word"].to_numpy()
    return words


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the signed keys may be in the bitmap's table."""
    at = keys & (BITS - 1)
    return (bits[at >> 6] >> (at & 63) & 1).astype(bool)

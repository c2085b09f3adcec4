"""Join helpers for tables of one row per school."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest table broadcast to every executor (rows); one row per school or per
# school and entity stays far below it.
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """A broadcast hint for `df` when it has at most `max_rows` rows.

    The rows are counted first (one small job over an aggregated table), so
    the hint only goes on a side whose size is known; a larger table is left
    to a shuffle join, where AQE can still split a skewed partition. Joins
    keyed by the school alone use this, so the rows of a school that holds a
    large share of the data are never gathered on one task.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def spread_null_key(key: str, row_id: str):
    """The join key, with a null replaced by a per-row value no real key can
    equal (it starts with U+0000).

    A null key never matches in an equi-join, but all null keys hash to one
    partition; rows without a key (a student with no family, say) would then
    meet on one task. Spreading them keeps outer and anti joins balanced
    without changing their result.
    """
    return F.coalesce(F.col(key), F.concat(F.lit("\u0000"), F.col(row_id).cast("string")))

"""Keyed deduplication in source order, and cardinality counts.

`last_wins` is a hash aggregate with `max_by`, so Spark combines rows map-side
before the shuffle; a key repeated millions of times costs one partial row per
task, not a sorted group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _order_struct(order: Sequence, values: Sequence[str]) -> Column:
    """The order tuple, then the row's values: rows that tie on `order` are
    ranked by their content, so the pick never depends on partitioning."""
    parts = [_as_col(c).alias(f"o{i}") for i, c in enumerate(order)]
    return F.struct(*parts, F.struct(*values).alias("_tie"))


def last_wins(df: DataFrame, keys: Sequence[str], order: Sequence, values: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the values of the row with the largest `order` tuple."""
    values = [c for c in (values or df.columns) if c not in keys]
    picked = F.max_by(F.struct(*values), _order_struct(order, values)).alias("_picked")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_picked.{c}").alias(c) for c in values])


def first_wins(df: DataFrame, keys: Sequence[str], order: Sequence, values: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the values of the row with the smallest `order` tuple."""
    values = [c for c in (values or df.columns) if c not in keys]
    picked = F.min_by(F.struct(*values), _order_struct(order, values)).alias("_picked")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_picked.{c}").alias(c) for c in values])

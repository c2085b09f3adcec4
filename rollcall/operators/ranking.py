"""Top-k per group spread into fixed slot columns.

`row_number() <= k` over a window is planned by Catalyst with a partial
WindowGroupLimit before the shuffle, so each task forwards at most k rows per
group; a family (or any key) with millions of rows does not land whole on one
task. The slots are then filled by a hash aggregate with conditional `max`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, partition: Sequence[str], order: Sequence[Column | str], k: int) -> DataFrame:
    """Rows ranked 1..k within each partition by `order`, with a `_rank` column."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k)


def spread_slots(ranked: DataFrame, keys: Sequence[str], slots: dict[str, tuple[int, str]]) -> DataFrame:
    """One row per key; `slots` maps output column -> (rank, source column)."""
    aggs = [F.max(F.when(F.col("_rank") == r, F.col(src))).alias(out) for out, (r, src) in slots.items()]
    present = [F.max(F.when(F.col("_rank") == r, F.lit(True))).alias(f"_has{r}") for r in sorted({r for r, _ in slots.values()})]
    return ranked.groupBy(*keys).agg(*aggs, *present)

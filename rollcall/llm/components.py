"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.session import shared_dir


def saved(table: DataFrame, purpose: str) -> DataFrame:
    path = shared_dir(table.sparkSession, purpose)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (columns a, b); the component is its smallest node.

    Every round ties each node's larger neighbours to its smallest one, then its
    smaller neighbours, until only stars are left. The number of rounds grows
    with the logarithm of the longest chain, and each round is kept as a table.
    """
    star = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = star.union(star.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.where("a != b").distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(smallest, "a")
        tied = smaller.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).where("a != b").distinct()
        tied = saved(tied, "links")
        changed = tied.exceptAll(star).limit(1).count() + star.exceptAll(tied).limit(1).count()
        star = tied
        if not changed:
            break
    return star.select(F.col("a").alias("node"), F.col("b").alias("component")).union(star.select("b", "b").distinct())

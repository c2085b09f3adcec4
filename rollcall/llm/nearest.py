"""Approximate nearest neighbours by inner product over sharded graphs.

Vectors are dealt evenly into shards of limited size, one graph each. Queries
travel in blocks to every shard, and the best answers of all shards are merged.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.neighbour_graph import build_graph, nearest


def is_usable(vector: Column) -> Column:
    """Whether a vector is there, not zero, and without nulls and non-finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Columns id, vector (double) and size, without null, zero and non-finite vectors."""
    vector = F.col(vector_col).cast("array<double>")
    return table.where(F.col(id_col).isNotNull() & is_usable(vector)).select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"), F.size(vector).alias("size"))


def packed(rows: DataFrame, group: str, build) -> DataFrame:
    """One row per size and group: what `build` makes of its IDs and vectors, as bytes."""

    def pack(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        made = build(frame["id"].to_numpy(np.int64), np.stack(frame["vector"].to_numpy()))
        return pd.DataFrame({"size": [key[0]], group: [key[1]], f"{group}_data": [pickle.dumps(made)]})

    return rows.groupBy("size", group).applyInPandas(pack, f"size int, {group} long, {group}_data binary")


def asked_once(ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each ID with its smallest vector."""
    order = np.lexsort((*vectors.T[::-1], ids))
    once, first = np.unique(ids[order], return_index=True)
    return once, vectors[order[first]]


def nearest_neighbours(
    table: DataFrame,
    is_query: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    count: int = 20,
    beam: int = 128,
    shard_rows: int = 5000,
    block_rows: int = 500,
) -> DataFrame:
    """The `count` nearest rows found for each query row: query_id, rank (from 1), ID, score.

    Nearness is the largest inner product, in double precision; ties go to the
    smaller ID; a query is never its own neighbour. Vectors that are null, zero,
    or hold nulls or non-finite numbers take no part, and vectors meet only
    those of their own number of dimensions. Rows that repeat an ID are further
    candidates; as a query, an ID is asked once for each number of dimensions,
    with its smallest vector. An empty table gives no rows; other columns are ignored.
    """
    rows = usable_vectors(table, id_col, vector_col)
    queries = usable_vectors(table.where(is_query), id_col, vector_col)
    shards, blocks = rows.count() // shard_rows + 1, queries.count() // block_rows + 1

    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)))
    graphs = packed(dealt, "shard", build_graph)
    asked = queries.withColumn("block", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)))
    sent = packed(asked, "block", asked_once).withColumn(
        "shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))
    )

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for graph_data, block_data in zip(frame["shard_data"], frame["block_data"]):
                graph, (ids, vectors) = pickle.loads(graph_data), pickle.loads(block_data)
                # More than asked for, as all rows with the query's own ID may be among them.
                own = np.unique(graph.ids[np.isin(graph.ids, ids)], return_counts=True)[1].max(initial=1)
                found = nearest(graph, vectors, count + int(own), beam)
                yield pd.DataFrame(
                    {
                        "query_id": np.repeat(ids, [len(near) for near, _ in found]),
                        "id": np.concatenate([near for near, _ in found]),
                        "score": np.concatenate([products for _, products in found]),
                    }
                )

    answers = sent.join(graphs, ["size", "shard"]).select("shard_data", "block_data")
    found = answers.mapInPandas(search, "query_id long, id long, score double").where("query_id != id")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= count)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )

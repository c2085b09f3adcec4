"""Link vectors whose cosine is high, found by Euclidean hashing.

Every table projects the normalised vectors on a few random directions and cuts
each projection into steps of one width. Vectors whose steps all agree share a
bucket; close vectors do so often, and several tables make a miss unlikely. In
a bucket all vectors are compared exactly, by blocks of a limited size, and only
counts and the links of a spanning forest leave it, never the pairs themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.components import connected_components, saved
from rollcall.llm.nearest import is_usable

# Width of a step; unrelated normalised vectors lie about 1.41 apart.
WIDTH = 2.0


def same_step(distance: float, width: float = WIDTH) -> float:
    """Chance that two vectors at a distance fall into the same step of a random projection."""
    steps = width / max(distance, 1e-9)
    return math.erf(steps / math.sqrt(2)) - math.sqrt(2 / math.pi) / steps * (1 - math.exp(-(steps**2) / 2))


def table_plan(rows: int, cosine: float, bucket_rows: int, missed: float) -> tuple[int, int]:
    """(directions per table, tables): about `bucket_rows` unrelated rows in a bucket, and a share `missed` of the
    links at exactly the least cosine lost."""
    directions = max(1, math.ceil(math.log(max(rows / bucket_rows, 1)) / -math.log(same_step(math.sqrt(2)))))
    shared = same_step(math.sqrt(2 - 2 * cosine)) ** directions
    return directions, max(1, math.ceil(math.log(missed) / math.log1p(-shared)) if shared < 1 else 1)


def hash_codes(vectors: np.ndarray, tables: int, directions: int) -> np.ndarray:
    """The bucket of each vector (rows) in each table (columns), as 32-bit codes."""
    draw = np.random.default_rng(vectors.shape[1])
    lines = draw.standard_normal((vectors.shape[1], tables * directions))
    shifts = draw.uniform(0, WIDTH, tables * directions)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    steps = np.floor((unit @ lines + shifts) / WIDTH).astype(np.int64).reshape(len(vectors), tables, directions)
    factors = draw.integers(1, 1 << 62, directions) | 1
    return ((steps * factors).sum(axis=2) >> 31).astype(np.int32)


def forest(linked: np.ndarray) -> np.ndarray:
    """The smallest place that each place of a symmetric link matrix reaches."""
    least = np.arange(len(linked))
    while True:
        near = np.minimum(least, np.where(linked, least, len(linked)).min(axis=1, initial=len(linked)))
        near = np.minimum(near, near[near])
        if (near == least).all():
            return least
        least = near


def bucket_links(
    ids: np.ndarray, many: np.ndarray, vectors: np.ndarray, codes: np.ndarray, parts: np.ndarray, table: int, cosine: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(ID, rows linked with it, smallest ID reached) of the vectors with links that this bucket is the first to find.

    If the vectors come from two parts of a bucket, only those of different parts are compared.
    """
    order = np.argsort(ids)
    ids, many, vectors, codes, parts = ids[order], many[order], vectors[order], codes[order], parts[order]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= cosine
    np.fill_diagonal(linked, False)
    if parts[0] != parts[-1] or (parts != parts[0]).any():
        linked &= parts[:, None] != parts
    some = np.flatnonzero(linked.any(axis=1))
    linked = linked[np.ix_(some, some)] & (codes[some, None, table] == codes[None, some, table])
    for earlier in range(table):
        linked &= codes[some, None, earlier] != codes[None, some, earlier]
    has = linked.any(axis=1)
    return ids[some][has], (linked @ many[some])[has], ids[some][forest(linked)][has]


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Rows with the same keys together; the batches are sorted by them."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        at = np.column_stack([batch.column(key).to_numpy() for key in keys])
        starts = [0, *(np.flatnonzero((at[1:] != at[:-1]).any(axis=1)) + 1), len(at)]
        for start, end in zip(starts, starts[1:]):
            if start == end:
                continue
            if held and tuple(at[start]) != last:
                yield pa.Table.from_batches(held)
                held = []
            last = tuple(at[start])
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def link_vectors(
    table: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    cosine: float = 0.9,
    bucket_rows: int = 1000,
    missed: float = 0.01,
    block_rows: int = 2000,
) -> DataFrame:
    """Links and groups of near vectors: ID, n_links, component_id, kept; one row per row of the table.

    Two rows link if the cosine of their vectors, in double precision, is at
    least `cosine` and they share a bucket. Rows with equal vectors always link.
    n_links counts the rows linked with a row, component_id is the smallest ID
    that links lead to, and kept marks the rows with that ID. Vectors that are
    null, zero, or hold nulls or non-finite numbers link with nothing, and neither
    do rows without an ID; vectors meet only those of their own number of dimensions. Rows that repeat an ID are
    rows of their own; an empty table gives no rows; other columns are ignored.
    Tables and directions follow the number of rows: more of them keep the
    buckets small and the share of missed links the same.
    """
    vector = F.col(vector_col).cast("array<double>")
    taken = F.col(id_col).isNotNull() & is_usable(vector)
    rows = table.select(F.col(id_col), F.when(taken, F.xxhash64(vector)).alias("node"), vector.alias("vector"))
    # Equal vectors are one node, compared once whatever their number.
    nodes = (
        rows.where("node is not null")
        .groupBy("node")
        .agg(F.min(id_col).alias("id"), F.count("*").alias("many"), F.first("vector").alias("vector"))
    )
    directions, tables = table_plan(table.count(), cosine, bucket_rows, missed)

    def add_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("vector").value_lengths().to_numpy()
            codes = np.zeros((len(sizes), tables), np.int32)
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                same = batch.column("vector").take(pa.array(at))
                codes[at] = hash_codes(same.flatten().to_numpy().reshape(len(at), size), tables, directions)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(codes), pa.list_(pa.int32()))], [*batch.schema.names, "codes"])

    fields = f"node long, id {table.schema[id_col].dataType.simpleString()}, many long, vector array<double>, codes array<int>"
    hashed = saved(nodes.mapInArrow(add_codes, fields), "hashed-vectors")

    size = F.size("vector").alias("size")
    placed = hashed.select("node", size, F.posexplode("codes").alias("table", "code"))
    bucket = ["size", "table", "code"]
    buckets = placed.groupBy(bucket).agg(F.count("*").alias("rows")).where("rows > 1")
    buckets = buckets.withColumn("blocks", F.ceil(F.col("rows") / block_rows).cast("int")).drop("rows")
    members = hashed.select("node", "many", "vector", "codes", size, F.posexplode("codes").alias("table", "code")).join(buckets, bucket)
    # Large buckets are compared by pairs of blocks: each row goes to all pairs that its own block is in.
    part = F.pmod(F.xxhash64("node", F.lit(7)), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = members.withColumn("part", part).withColumn("other", other)
    keys = [*bucket, "low", "high"]
    dealt = dealt.select(
        *bucket, F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "node", "many", "vector", "codes"
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, keys):
            if len(group) < 2:
                continue
            columns = [group[name].to_numpy() for name in ("node", "many")]
            found = bucket_links(
                *columns, _matrix(group["vector"]), _matrix(group["codes"]), group["part"].to_numpy(), group["table"][0].as_py(), cosine
            )
            if len(found[0]):
                yield pa.RecordBatch.from_arrays(list(map(pa.array, found)), ["node", "links", "least"])

    links = dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "node long, links long, least long")
    links = saved(links, "vector-links")
    counted = links.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(links.select(F.col("node").alias("a"), F.col("least").alias("b")))
    grouped = hashed.select("node", "id", "many").join(counted, "node", "left").join(groups, "node", "left")
    grouped = grouped.select("node", "id", "many", "links", F.coalesce("component", "node").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("id").alias("component_id"))
    answers = grouped.join(smallest, "component").select(
        "node", (F.col("many") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id"
    )
    component = F.coalesce("component_id", F.col(id_col))
    return rows.drop("vector").join(answers, "node", "left").select(
        id_col,
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col(id_col) == component, F.lit(True)).alias("kept"),
    )

"""Group documents whose shingle sets are nearly equal (Jaccard similarity).

The join is exact and size-aware. Equal sets are one node. A set's shingles are
put in a common order, the frequent ones last; two similar sets then share at
least one of their first shingles, and at least two of their first ones plus
one. Small sets enumerate the pairs of these first shingles, which few other
sets hold; large sets, for which that would be too many, are found through the
lists of single shingles. The boundary between the two is where their costs,
taken from the measured list lengths, are equal.

Groups of copies never lead to all their pairs. In each list all nodes are
compared with the first one only, which joins most copies, and the others in a
few rounds with nodes drawn from the list's largest component. Then only nodes of
different components that still meet in a list are compared, all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, LongType, StructField, StructType

from rollcall.llm.bitmaps import key_bits, may_hold
from rollcall.llm.components import connected_components, saved
from rollcall.llm.rows import TextFunction, map_texts
from rollcall.llm.shingle_sets import as_long, mix, set_id, shingles, text_hash

# Words of 64 bits in a set's parity sketch.
SKETCH_WORDS = 8


def first_count(size: int, percent: int) -> int:
    """How many first shingles of a set of `size` hold one of every similar set's first ones."""
    return size - -(-size * percent // 100) + 1


def subset_boundary(scan_length: float, percent: int) -> int:
    """The size below which pairs of first shingles cost less than scanning lists of `scan_length` nodes."""
    size = 1
    while (count := first_count(size, percent)) * (count + 1) / 2 <= count * (1 + scan_length):
        size += 1
    return size


def list_keys(
    hashes: np.ndarray, frequent: np.ndarray, boundary: int, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the lists that a set stands in, and how many shingles can be shared if none before the key's is."""
    at = np.minimum(np.searchsorted(frequent, hashes), max(0, len(frequent) - 1))
    common = frequent[at] == hashes if len(frequent) else np.zeros(len(hashes), bool)
    ordered = np.concatenate([hashes[~common], hashes[common]])
    count = first_count(len(hashes), percent)
    keys, rest = ordered[:count], len(hashes) - np.arange(min(count, len(hashes)))
    if len(hashes) >= boundary:
        return keys, rest
    left, right = np.triu_indices(min(count + 1, len(ordered)), 1)
    pairs = mix(mix(ordered[left]) + ordered[right])
    # Sets just below the boundary can be similar to large ones, which have lists of single shingles only.
    whole = np.full(len(pairs), len(hashes))
    if len(hashes) * 100 < boundary * percent:
        return pairs, whole
    return np.concatenate([pairs, keys]), np.concatenate([whole, rest])


def parity_sketch(hashes: np.ndarray) -> np.ndarray:
    """One bit per bucket: whether it holds an odd number of the set's shingles.

    Every bit in which two sketches differ stands for a shingle that only one of
    the two sets has, so their sets differ by at least as many shingles.
    """
    odd = np.bincount(hashes.view(np.int64) & (64 * SKETCH_WORDS - 1), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def least_difference(left: str, right: str) -> Column:
    """Number of bits in which two sketches differ."""
    return reduce(
        Column.__add__,
        [F.bit_count(F.get(F.col(left), F.lit(i)).bitwiseXOR(F.get(F.col(right), F.lit(i)))) for i in range(SKETCH_WORDS)],
    )


def _schema(**fields: DataType) -> StructType:
    return StructType([StructField(*field) for field in fields.items()])


def _nodes(docs: DataFrame, id_col: str, text_col: str, words: int, percent: int) -> DataFrame:
    """ID, n_shingles, node and sketch (null without shingles), text_hash, and the first shingles in the order of their hashes."""

    def start() -> TextFunction:
        def function(texts: list[str]) -> list[list]:
            sets = [shingles(text, words) for text in texts]
            return [
                list(map(len, sets)),
                [set_id(s) if len(s) else None for s in sets],
                [parity_sketch(s) if len(s) else None for s in sets],
                list(map(text_hash, texts)),
                [as_long(s[: first_count(len(s), percent)]) if len(s) else [] for s in sets],
            ]

        return function

    longs = ArrayType(LongType())
    fields = _schema(n_shingles=LongType(), node=LongType(), sketch=longs, text_hash=LongType(), _first=longs)
    return map_texts(docs, id_col, text_col, fields, start)


def _needed_sets(docs: DataFrame, id_col: str, text_col: str, words: int, hashes: DataFrame) -> DataFrame:
    """node, set of the texts with the given hashes; made from the texts anew, as few sets are ever compared."""
    bits = docs.sparkSession.sparkContext.broadcast(key_bits(hashes, "text_hash"))

    def start() -> TextFunction:
        def function(texts: list[str]) -> list[list]:
            needed = may_hold(bits.value, np.fromiter(map(text_hash, texts), np.int64, len(texts)))
            sets = [shingles(text, words) if need else None for text, need in zip(texts, needed)]
            return [[None if s is None else set_id(s) for s in sets], [None if s is None else s.tobytes() for s in sets]]

        return function

    made = map_texts(docs, id_col, text_col, _schema(node=LongType(), set=BinaryType()), start)
    return made.where("node is not null").select("node", "set").dropDuplicates(["node"])


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            similar = []
            for left, right in zip(frame["set_a"], frame["set_b"]):
                x, y = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                similar.append(100 * both >= percent * (len(x) + len(y) - both))
            yield frame.loc[similar, ["a", "b"]]

    left = sets.select(F.col("node").alias("a"), F.col("set").alias("set_a"))
    right = sets.select(F.col("node").alias("b"), F.col("set").alias("set_b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "set_a", "set_b").mapInPandas(compare, "a long, b long")


def join_similar(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = 4,
    percent: int = 85,
    frequent_from: int = 10,
    frequent_most: int = 1_000_000,
    rounds: int = 2,
) -> DataFrame:
    """Link documents by the Jaccard similarity of their shingle sets: ID, n_shingles, component_id.

    Two documents link if 100 * intersection >= `percent` * union; the component
    is the smallest ID that can be reached by links. Null and empty texts have
    no shingles and stand alone; equal texts are always linked; rows that repeat
    an ID each give a row; an empty table gives no rows; other columns are
    ignored. Shingles in at least `frequent_from` lists come last in the common
    order (`frequent_most` of them at most). This order and the number of `rounds`
    change the cost, never the result.
    """
    spark = docs.sparkSession
    nodes = saved(_nodes(docs, id_col, text_col, words, percent), "shingle-nodes")
    lists = nodes.select(F.explode("_first").alias("key"), "node").distinct().groupBy("key").agg(F.count("*").alias("many"))
    lists = saved(lists.where("many > 1"), "shingle-lists")
    frequent = lists.where(F.col("many") >= frequent_from).orderBy(F.desc("many"), "key").limit(frequent_most).toPandas()
    ordered = np.sort(frequent["key"].to_numpy(np.int64).view(np.uint64))
    usual = lists.where(F.col("many") < frequent_from).agg(F.sum(F.col("many") * F.col("many")), F.sum("many")).first()
    boundary = subset_boundary(usual[0] / usual[1] if usual[1] else 1.0, percent)
    shared = spark.sparkContext.broadcast(ordered)

    def start_keys() -> TextFunction:
        def function(texts: list[str]) -> list[list]:
            sets = [shingles(text, words) for text in texts]
            keys, rest = zip(*[list_keys(s, shared.value, boundary, percent) for s in sets]) if sets else ((), ())
            return [[set_id(s) for s in sets], list(map(len, sets)), list(map(as_long, keys)), list(rest)]

        return function

    longs = ArrayType(LongType())
    keyed = map_texts(docs, id_col, text_col, _schema(node=LongType(), size=LongType(), keys=longs, rests=longs), start_keys)
    # Equal sets meet here: one row per list and node, most copies already dropped where they lie.
    listed = keyed.select(F.explode(F.arrays_zip("keys", "rests")).alias("in"), "node", "size")
    member = listed.select(F.col("in.keys").alias("key"), "node", "size", F.col("in.rests").alias("rest")).distinct()
    first = member.groupBy("key").agg(F.min(F.struct("node", "size", "rest")).alias("first"), F.count("*").alias("many"))
    members = saved(member.join(first.where("many > 1"), "key").select("key", "node", "size", "rest", "first", "many"), "list-members")

    sketches = saved(nodes.where("node is not null").select("node", "sketch").dropDuplicates(["node"]), "sketches")

    def close(size: str, rest: str) -> Column:
        """Whether a row's node can be similar to the other one, if this list's shingle is the first that both have."""
        return F.least("rest", rest) * (100 + percent) >= (F.col("size") + F.col(size)) * percent

    def alike(size: str, rest: str, sketch: str) -> Column:
        """The same, and the two sketches don't rule it out either."""
        differ = least_difference("sketch", sketch) * (100 + percent)
        return close(size, rest) & (differ <= (F.col("size") + F.col(size)) * (100 - percent))

    def add_links(groups: DataFrame | None, pairs: DataFrame) -> DataFrame:
        """The groups after the similar ones among the pairs are linked."""
        pairs = saved(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "pairs")
        # Read back from the table, the few nodes of the pairs are small enough to be sent to all tasks.
        inside = saved(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "pair-nodes")
        hashes = nodes.select("node", "text_hash").join(inside, "node", "left_semi")
        links = _verified(pairs, _needed_sets(docs, id_col, text_col, words, hashes), percent)
        if groups is not None:
            links = links.union(groups.select("node", "component"))
        return saved(connected_components(links), "groups")

    def mixed_lists(groups: DataFrame) -> DataFrame:
        """Rows of the lists that hold more than one component, with their own and their list's largest one.

        In lists of two nodes, both have been compared already.
        """
        placed = members.where("many > 2").join(groups, "node", "left").select(
            "key", "node", "size", "rest", F.coalesce("component", "node").alias("component")
        )
        parts = placed.groupBy("key", "component").agg(F.count("*").alias("many"))
        main = parts.groupBy("key").agg(
            F.max_by("component", F.struct("many", "component")).alias("main"), F.count("*").alias("parts")
        )
        mixed = placed.join(main.where("parts > 1"), "key").drop("parts")
        return saved(mixed.join(sketches, "node"), "mixed-lists")

    with_first = members.where((F.col("node") != F.col("first.node")) & close("first.size", "first.rest"))
    firsts = sketches.select(F.col("node").alias("first_node"), F.col("sketch").alias("first_sketch"))
    with_first = with_first.join(sketches, "node").join(firsts, F.col("first.node") == F.col("first_node"))
    with_first = with_first.where(alike("first.size", "first.rest", "first_sketch"))
    groups = add_links(None, with_first.select(F.col("first_node").alias("a"), F.col("node").alias("b")))
    # Copies that differ from the first one by too much are mostly close to others: compare with any node of the main part.
    for turn in range(rounds):
        mixed = mixed_lists(groups)
        if mixed.isEmpty():
            break
        drawn = (
            mixed.where("component = main")
            .groupBy("key")
            .agg(F.min_by(F.struct("node", "size", "rest", "sketch"), F.xxhash64("node", "key", F.lit(turn))).alias("other"))
        )
        tried = mixed.where("component != main").join(drawn, "key").where(alike("other.size", "other.rest", "other.sketch"))
        groups = add_links(groups, tried.select(F.col("node").alias("a"), F.col("other.node").alias("b")))

    mixed = mixed_lists(groups)
    outside = mixed.where("component != main").select(
        "key",
        F.col("node").alias("a"),
        F.col("size").alias("size_a"),
        F.col("rest").alias("rest_a"),
        F.col("sketch").alias("sketch_a"),
        F.col("component").alias("component_a"),
    )
    across = outside.join(mixed, "key").where((F.col("component") != F.col("component_a")) & alike("size_a", "rest_a", "sketch_a"))
    groups = add_links(groups, across.select("a", F.col("node").alias("b")))

    labelled = nodes.select(id_col, "n_shingles", "node").join(groups, "node", "left").withColumn("_group", F.coalesce("component", "node"))
    smallest = labelled.where("node is not null").groupBy("_group").agg(F.min(id_col).alias("component_id"))
    return labelled.join(smallest, "_group", "left").select(
        id_col, "n_shingles", F.coalesce("component_id", id_col).alias("component_id")
    )

"""Rank all documents for a set of queries by the words they share.

One pass over the texts keeps, per document, only its length and how often it
holds the queries' terms. Tasks then build posting lists over shards of these
rows and answer every query in each shard; the shards' best answers are merged.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from rollcall.llm.block_lists import BlockList, best_documents
from rollcall.llm.components import saved
from rollcall.llm.rows import TextFunction, map_texts

# Letters and digits; all characters beyond ASCII count as letters.
TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SCALE = 1_000_000_000


def terms(text: str) -> list[str]:
    """The terms of a text, A-Z in lower case."""
    return TERMS.findall(text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass"))


def term_weight(documents: int, holding: int) -> int:
    """Weight of a term that `holding` of the documents have, in thousandths."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def term_counts(docs: DataFrame, id_col: str, text_col: str, numbers: dict[str, int]) -> DataFrame:
    """ID, length (all terms), and the numbers and counts of the terms listed in `numbers`."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def start() -> TextFunction:
        known = shared.value

        def function(texts: list[str]) -> list[list]:
            lengths, found, times = [], [], []
            for text in texts:
                words = terms(text)
                counts = Counter(filter(known.__contains__, words))
                lengths.append(len(words))
                found.append(list(map(known.__getitem__, counts)))
                times.append(list(counts.values()))
            return [lengths, found, times]

        return function

    fields = [("length", LongType()), ("terms", ArrayType(IntegerType())), ("times", ArrayType(IntegerType()))]
    return map_texts(docs, id_col, text_col, StructType([StructField(*field) for field in fields]), start)


def documents_holding(counted: DataFrame, terms_known: int) -> np.ndarray:
    """How many documents hold each term, added up by the tasks first."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms_known, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=terms_known)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["term", "holding"])

    found = counted.select("terms").mapInArrow(add_up, "term long, holding long").groupBy("term").agg(F.sum("holding").alias("holding"))
    holding = np.zeros(terms_known, np.int64)
    table = found.toArrow()
    holding[table["term"].to_numpy()] = table["holding"].to_numpy()
    return holding


def shard_lists(shard: pa.Table, documents: int, total_length: int, length_percent: int, saturation: int) -> dict[int, BlockList]:
    """Posting lists of a shard's rows; a value tells how much a term's count is worth in a document of that length."""
    times = shard["times"].combine_chunks()
    sizes = times.value_lengths().to_numpy()
    length = 100 - length_percent + length_percent * shard["length"].to_numpy() * documents // total_length
    row, term = np.repeat(np.arange(len(sizes)), sizes), shard["terms"].combine_chunks().flatten().to_numpy()
    count = times.flatten().to_numpy().astype(np.int64)
    value = SCALE * count // (1000 * count + saturation * length[row])
    order = np.argsort(term, kind="stable")
    starts = np.flatnonzero(np.diff(term[order], prepend=-1))
    return {
        int(term[at[0]]): BlockList.of(row[at], value[at]) for at in (np.split(order, starts[1:]) if len(order) else [])
    }


def _search_block(
    docs: DataFrame,
    items: list[tuple[object, list[str]]],
    id_col: str,
    text_col: str,
    count: int,
    length_percent: int,
    saturation: int,
    shard_postings: int,
) -> DataFrame:
    """The best answers of every shard: query (number of the item), ID, score."""
    numbers = {term: i for i, term in enumerate(sorted({term for _, words in items for term in words}))}
    counted = saved(term_counts(docs, id_col, text_col, numbers), "term-counts")
    totals = counted.agg(F.count_if(F.col("length") > 0).alias("documents"), F.sum("length").alias("length")).first()
    documents, total_length = totals["documents"], max(1, totals["length"] or 0)
    weights = [term_weight(documents, int(holding)) for holding in documents_holding(counted, len(numbers))]
    asked = [sorted({numbers[term] for term in words}) for _, words in items]
    queries = docs.sparkSession.sparkContext.broadcast((asked, weights))

    def answer(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = pa.Table.from_batches(held)
        shard = shard.take(pc.sort_indices(shard, [(id_col, "ascending")], null_placement="at_end"))
        lists = shard_lists(shard, documents, total_length, length_percent, saturation)
        asked, weights = queries.value
        for query, words in enumerate(asked):
            found = [(weights[term], lists[term]) for term in words if term in lists and weights[term] > 0]
            if found:
                rows, scores = best_documents(found, len(shard), count)
                ids = shard[id_col].combine_chunks().take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([pa.array([query] * len(rows), pa.int64()), ids, pa.array(scores)], ["query", id_col, "score"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, postings = [], 0
        for batch in batches:
            held.append(batch)
            postings += len(batch.column("terms").flatten())
            if postings >= shard_postings:
                yield from answer(held)
                held, postings = [], 0
        if held:
            yield from answer(held)

    kind = docs.schema[id_col].dataType.simpleString()
    return counted.mapInArrow(search, f"query long, `{id_col}` {kind}, score long")


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    count: int = 10,
    length_percent: int = 90,
    saturation: int = 8,
    shard_postings: int = 4_000_000,
    block_chars: int = 20_000_000,
) -> DataFrame:
    """The `count` documents with the highest scores for each item: item, rank (from 1), ID, score.

    A score adds up, over the item's distinct terms, the term's weight times how
    much its count is worth in a document of that length; all in whole numbers.
    `length_percent` is the part of the document length that counts and
    `saturation` (tenths) how slowly repeats of a term lose worth. Only scores
    above 0 are ranked; equal scores go to the smaller ID. Null and empty texts
    have no terms: such documents are never found, such items find nothing.
    Repeated documents are ranked each, repeated items are answered each; an
    empty table gives no rows; other columns are ignored. Items are asked in
    blocks of about `block_chars` characters, one pass over the documents each.
    """
    spark = docs.sparkSession
    asked = items.select(F.col(item_col).alias("item"), F.coalesce(F.col(item_text_col).cast("string"), F.lit("")).alias("text"))
    blocks = (asked.agg(F.sum(F.char_length("text"))).first()[0] or 0) // block_chars + 1
    kind = items.schema[item_col].dataType
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last(id_col))
    answers = []
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        found = _search_block(
            docs, [(row["item"], terms(row["text"])) for row in rows], id_col, text_col, count, length_percent, saturation, shard_postings
        )
        names = spark.createDataFrame(
            [(i, row["item"]) for i, row in enumerate(rows)], StructType([StructField("query", LongType()), StructField(item_col, kind)])
        )
        ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
        answers.append(ranked.join(names, "query").select(item_col, "rank", id_col, "score"))
    return reduce(DataFrame.unionAll, answers)

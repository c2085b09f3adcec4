"""Group the spelling variants of a corpus' words.

Words are counted over the whole corpus. Their letters are hashed to a few
symbols, each word generates the full one-edit neighbourhood of its reduced
word, and the neighbourhoods are joined with the reduced vocabulary. The words
that meet are then compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.bitmaps import key_bits, may_hold
from rollcall.llm.components import saved
from rollcall.llm.reduced_words import neighbour_keys, word_keys

LETTERS = r"[A-Za-zÀ-ÿ]+"


def count_words(docs: DataFrame, text_col: str = "text", min_length: int = 1, held: int = 300_000) -> DataFrame:
    """word, n: the runs of Latin letters in all texts, A-Z in lower case, with at least `min_length` letters.

    A task adds up its words and passes them on whenever it holds `held` of them.
    """
    runs = re.compile(LETTERS[:-1] + f"{{{min_length},}}")
    schema = pa.schema([("word", pa.string()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                # On bytes, only A-Z have a lower case.
                words.update(runs.findall(text.encode("utf-8").lower().decode("utf-8")))
                if len(words) >= held:
                    yield pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.string()), pa.array(words.values())], schema=schema)
                    words.clear()
        yield pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())], schema=schema)

    text = F.col(text_col).cast("string")
    counted = docs.select(text.alias("_text")).where("_text is not null").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def near_words(vocabulary: DataFrame, symbols: int) -> DataFrame:
    """word, near, near_n: every ordered pair of words that differ by one inserted, deleted or replaced letter."""

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.array(word_keys(batch.column("word").to_pylist(), symbols))
            yield pa.RecordBatch.from_arrays([*batch.columns, keys], ["word", "n", "key"])

    reduced = saved(vocabulary.select("word", "n").mapInArrow(add_keys, "word string, n long, key long"), "reduced-words")
    bits = vocabulary.sparkSession.sparkContext.broadcast(key_bits(reduced, "key"))

    def generate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column(0)
            places, keys = neighbour_keys(words.to_pylist(), symbols, lambda keys: may_hold(bits.value, keys))
            yield pa.RecordBatch.from_arrays([words.take(pa.array(places)), pa.array(keys)], ["word", "key"])

    generated = reduced.select("word").mapInArrow(generate, "word string, key long")
    met = generated.join(reduced.select("key", F.col("word").alias("near"), F.col("n").alias("near_n")), "key")
    return met.where(F.levenshtein("word", "near", 1) == 1).select("word", "near", "near_n")


def last_forms(forms: DataFrame) -> DataFrame:
    """word, root: where the chain of forms that starts at each word ends. Each round doubles the steps taken."""
    roots = saved(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        step = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        further = saved(roots.join(step, "root", "left"), "roots")
        if further.where("_next is not null").isEmpty():
            return roots
        roots = further.select("word", F.coalesce("_next", "root").alias("root"))


def group_variants(
    docs: DataFrame,
    text_col: str = "text",
    min_length: int = 7,
    min_count: int = 2,
    times: int = 10,
    symbols: int = 16,
) -> DataFrame:
    """The corpus' words with their usual spelling: word, n, n_near, form, form_n, root.

    Words have at least `min_length` letters and occur `min_count` times or more
    in all texts together. n_near counts the words one edit away. The most
    frequent of these (ties: the smallest by code point) is the word's form if it
    is at least `times` as frequent; root is the last word on the way from form
    to form, or the word itself. Null and empty texts have no words; repeated
    rows count each time; an empty table gives no rows; other columns are
    ignored. `times` must be above 1, so that no way leads back.
    """
    if times < 2:
        raise ValueError("times must be 2 or more")
    words = saved(count_words(docs, text_col, min_length).where(F.col("n") >= min_count), "words")
    near = near_words(words, symbols).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    is_form = -F.col("best.less") >= F.col("n") * times
    judged = words.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, -F.col("best.less")).alias("form_n"),
    )
    judged = saved(judged, "word-forms")
    roots = last_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))

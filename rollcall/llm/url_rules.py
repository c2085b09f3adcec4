"""Judge URLs by block and allow rules held in a cascade of Bloom filters.

A rule names a host and the start of a path and fits all subdomains. Every URL
has a few keys that a rule could have: one of its host's suffixes with a start
of its path. Filters alternately hold the rules' keys and the other keys of the
corpus that the filter before lets through by mistake, until no mistake is
left. Over the keys of the corpus the cascade then answers exactly, and no URL
is joined with a rule. Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.session import shared_dir

WORD = 64
HASHES = 3


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both '' if it is null or has no '://'."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^?#]*)", 1)
    host = F.substring_index(rest, "/", 1)
    path = F.substring(rest, F.char_length(host) + 1, F.char_length(rest))
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def _positions(key: Column, level: int, words: int) -> list[Column]:
    bits = F.lit(words * WORD)
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(seed)), bits) for seed in range(HASHES)]


def build_filter(keys: DataFrame, level: int, words: int) -> list[int]:
    """Bloom filter over the column `key`, as 64-bit words; set bits are merged where the keys lie."""
    bits = keys.select(F.explode(F.array(*_positions(F.col("key"), level, words))).alias("bit"))
    word = F.expr(f"shiftleft(1L, cast(bit % {WORD} as int))")
    rows = bits.groupBy(F.floor(F.col("bit") / WORD).alias("at")).agg(F.bit_or(word).alias("word")).collect()
    made = [0] * words
    for row in rows:  # at most `words` rows
        made[row["at"]] = row["word"]
    return made


def in_filter(key: Column, level: int, made: list[int]) -> Column:
    """Whether a key may be in the filter of a level."""
    # One constant, however long: Spark turns it into an array once, while it plans the query.
    table = F.split(F.lit(",".join(map(str, made))), ",").cast("array<bigint>")
    tests = [
        F.getbit(F.get(table, F.floor(at / WORD).cast("int")), (at % WORD).cast("int")) == 1
        for at in _positions(key, level, len(made))
    ]
    return reduce(Column.__and__, tests)


def filter_words(keys: int, max_words: int) -> int:
    """Words for a filter of `keys` keys: 16 bits each, a power of two up to the largest size."""
    return min(max_words, 1 << max(2, (max(keys, 1) * 16 // WORD).bit_length()))


def build_cascade(universe: DataFrame, listed: DataFrame, levels: int = 40, max_words: int = 1 << 20) -> list[list[int]]:
    """Filters that tell the `listed` keys from all other keys of the `universe` (both in column `key`).

    What each level lets through by mistake is kept as a table in the shared folder.
    """
    spark = universe.sparkSession
    inside, outside = listed, universe.join(listed, "key", "left_anti")
    cascade: list[list[int]] = []
    size = inside.count()
    while size:
        if len(cascade) == levels:
            raise ValueError(f"{size} keys are still mixed up after {levels} filters; raise max_words")
        level = len(cascade)
        cascade.append(build_filter(inside, level, filter_words(size, max_words)))
        path = shared_dir(spark, f"filter-level-{level}")
        outside.where(in_filter(F.col("key"), level, cascade[-1])).write.parquet(path)
        inside, outside = spark.read.schema("key string").parquet(path), inside
        size = inside.count()
    return cascade


def in_cascade(key: Column, cascade: list[list[int]]) -> Column:
    """Whether a key of the universe is listed: the first filter without it decides."""
    answer = F.lit(len(cascade) % 2 == 1)
    for level in reversed(range(len(cascade))):
        answer = F.when(in_filter(key, level, cascade[level]), answer).otherwise(F.lit(level % 2 == 1))
    return answer


def rule_keys(host: Column, path: Column, path_lengths: Sequence[int]) -> Column:
    """Keys that a rule fitting this URL can have: a suffix of the host's labels, then a start of the path."""
    labels = F.split(host, r"\.")
    suffixes = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    starts = F.array_compact(
        F.array(*[F.when(F.char_length(path) >= length, F.substring(path, 1, length)) for length in path_lengths])
    )
    return F.flatten(F.transform(suffixes, lambda suffix: F.transform(starts, lambda start: F.concat(suffix, start))))


def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str]],
    id_col: str = "page_id",
    url_col: str = "url",
    max_words: int = 1 << 20,
) -> DataFrame:
    """Judge every URL: ID, host, path, rule, verdict ('allow' or 'block').

    `rules` are (verdict, host and path start) such as ('block', 'example.com/shop/').
    A rule fits its host and all subdomains if the path starts with the rule's;
    of several the longest wins. URLs without a rule are allowed, and so are
    null URLs and texts without '://', whose host and path are ''. Repeated rows
    each give a row; an empty table gives no rows; other columns are ignored.
    A filter has at most `max_words` words of 64 bits (8 MB by default), enough
    for four million keys at a low rate of mistakes; more keys take more filters.
    """
    spark = pages.sparkSession
    host, path = split_url(F.col(url_col))
    split = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    if not rules:
        return split.select("*", F.lit(None).cast("string").alias("rule"), F.lit("allow").alias("verdict"))
    listed = spark.createDataFrame(list(rules), "verdict string, key string")
    keys = rule_keys(F.col("host"), F.col("path"), sorted({len(rule) - rule.index("/") for _, rule in rules}))
    universe = split.select("host", "path").distinct().select(F.explode(keys).alias("key")).distinct()
    known = build_cascade(universe, listed.select("key"), max_words=max_words)
    blocking = build_cascade(listed.select("key"), listed.where("verdict = 'block'").select("key"), max_words=max_words)
    fitting = F.transform(
        F.filter(keys, lambda key: in_cascade(key, known)), lambda key: F.struct(F.char_length(key).alias("n"), key.alias("key"))
    )
    return split.withColumn("rule", F.array_max(fitting)["key"]).withColumn(
        "verdict", F.when(F.col("rule").isNotNull() & in_cascade(F.col("rule"), blocking), "block").otherwise("allow")
    )

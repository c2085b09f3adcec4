"""Clean documents line by line, then drop those that lose too much text.

Only DataFrame functions: texts stay in the JVM. Per document, arrays of words
and lines are made once and everything else is derived from them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
# Signs that part menu entries. A middle dot inside a word is spelling, as in Catalan, and quotation marks are prose.
SEPARATORS = "|•·→"
SEPARATOR = r"[|•→]|(?<!\p{L})·|·(?!\p{L})"
# Longest mean entry of a menu, in characters.
MENU_ENTRY = 30
# How a line of prose ends: punctuation, closing brackets and quotation marks of any script.
LINE_END = r"[\p{Po}\p{Pe}\p{Pf}\p{Pi}&&[^#%&*/@\\·•\]}]]"
# Headings and menu entries are shorter; a longer line is prose, whatever its end.
SHORT_LINE = 50
# Line feeds, except those that wrap a sentence: after 30 characters or more without an end, before a small letter or
# one of a script without capitals.
LINE_BREAK = rf"\n(?!(?<=[^\n]{{30}}\n)(?<!{LINE_END}\r?\n)[ \t]*[\p{{Ll}}\p{{Lo}}])"
# Notices are lines of their own; a longer line with such a phrase is prose about it.
NOTICE_LINE = 100
# Lower-case phrases of notices that pages repeat around their text.
BOILERPLATE = [
    "all rights reserved",
    "licensed under",
    "released under the",
    "general public license",
    "privacy policy",
    "terms of use",
    "terms of service",
    "cookie policy",
    "accept cookies",
    "enable javascript",
    "subscribe to our newsletter",
    "sign up for our newsletter",
    "share on facebook",
    "share on twitter",
]


def _count_chars(text: Column, chars: str) -> Column:
    return F.char_length(text) - F.char_length(F.translate(text, chars, ""))


def named(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` of a value that is made once, however often `use` and the lambdas in it name it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a three-word window found twice or more.

    `words` is a column of the table, not an expression, so that it is made only once.
    Windows are sorted by hash, equal neighbours are repeats, and the words that
    their positions cover are added up.
    """
    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, i: F.struct(F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")),
    )

    def repeats(s: Column) -> Column:
        same = F.filter(
            s,
            lambda w, k: (w["h"] == F.get(s, k + 1)["h"]) | (w["h"] == F.get(s, k - 1)["h"]),
        )
        return F.sort_array(F.transform(same, lambda w: w["i"]))

    def covered(starts: Column) -> Column:
        step = F.transform(starts, lambda at, k: F.least(F.lit(3), F.coalesce(F.get(starts, k + 1) - at, F.lit(3))))
        return F.aggregate(step, F.lit(0), lambda total, words_in: total + words_in)

    return named(named(F.sort_array(windows), repeats), covered)


def has_word(line: Column) -> Column:
    """Whether a line holds more than white space."""
    return F.trim(line, F.lit(WHITE_SPACE)) != ""


def contains_any(text: Column, parts: Iterable[str]) -> Column:
    """Whether a text contains one of the parts."""
    return reduce(Column.__or__, [F.contains(text, F.lit(part)) for part in parts])


def failed_line(line: Column, has_symbols: Column, has_separators: Column) -> Column:
    """Whether a lower-case line is no prose: odd punctuation, navigation or boilerplate.

    Characters are counted only in lines of texts that hold such characters at all.
    """
    symbols = has_symbols & (_count_chars(line, SYMBOLS) * 10 > F.char_length(line))
    separators = F.regexp_count(line, F.lit(SEPARATOR))
    navigation = has_separators & (separators >= 3) & (separators * MENU_ENTRY >= F.char_length(line))
    unfinished = (F.char_length(line) < SHORT_LINE) & ~F.rtrim(line, F.lit(WHITE_SPACE)).rlike(f"{LINE_END}$")
    notice = (F.char_length(line) <= NOTICE_LINE) & contains_any(line, BOILERPLATE)
    return notice | navigation | symbols | unfinished


def clean_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_lost_percent: int = 50,
) -> DataFrame:
    """Judge every whole text; one row per row of `docs`.

    Returns the ID, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (too few words, or too many in repeated three-word windows),
    kept, and clean_text (the lines that passed, joined by line feeds). Wrapped
    lines are judged as the one line they make, and keep their breaks. A
    document is kept if it passes the base rules and its failed lines hold at
    most `max_lost_percent` of the characters of its lines. Null and empty texts
    have no words and fail; repeated rows each give a row; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    blanks = " " * len(WHITE_SPACE)
    made = docs.select(F.col(id_col), text.alias("_text")).select(
        id_col,
        "_text",
        F.array_remove(F.split(F.translate("_text", WHITE_SPACE, blanks), " "), "").alias("_words"),
        F.filter(F.split("_text", "\n"), has_word).alias("_lines"),
        F.filter(F.split("_text", LINE_BREAK), has_word).alias("_whole_lines"),
    )
    chars = lambda lines: F.aggregate(lines, F.lit(0), lambda total, line: total + F.char_length(line))
    about = F.struct(
        F.transform("_whole_lines", lambda line: F.lower(F.translate(line, "\n", " "))).alias("lower"),
        contains_any(F.col("_text"), SYMBOLS).alias("symbols"),
        contains_any(F.col("_text"), SEPARATORS).alias("separators"),
    )
    good = named(
        about,
        lambda t: F.filter(
            "_whole_lines", lambda _, i: named(F.get(t["lower"], i), lambda line: ~failed_line(line, t["symbols"], t["separators"]))
        ),
    )
    judged = made.select(
        id_col,
        F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.translate("_text", WHITE_SPACE, "")).cast("long").alias("word_chars"),
        _count_chars(F.col("_text"), SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("_words")).cast("long").alias("n_repeat_words"),
        chars(F.col("_whole_lines")).alias("_chars"),
        good.alias("_good"),
    )
    base_failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeat_percent)
    lost = (F.col("_chars") - chars(F.col("_good"))) * 100 > F.col("_chars") * max_lost_percent
    verdict = F.struct(
        id_col,
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & ~lost).alias("kept"),
        F.array_join("_good", "\n").alias("clean_text"),
    )
    # Unpacked from an array, so that a filter on the result isn't moved below it, where it would make every array anew.
    return judged.select(F.inline(F.array(verdict)))

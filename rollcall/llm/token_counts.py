"""Count a text's byte-pair tokens without making their IDs.

Every merge turns two symbols into one, so a piece has as many tokens as it
has bytes, less the merges that apply. The merges are found with a heap of
adjacent pairs, lowest rank first, over a linked list of symbols.
"""

from __future__ import annotations

import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rollcall.llm.rows import TextFunction, map_texts
from rollcall.llm.spaces import PIECES, Memo, parts_after_spaces
from rollcall.llm.vocabulary import as_symbols, read_vocabulary, tokenizer_path


def count_merges(symbols: str, ranks: dict[tuple[str, str], int]) -> int:
    """Number of merges that byte-pair encoding applies to a piece."""
    end = len(symbols)
    parts: list[str] = [*symbols, ""]
    after, before = list(range(1, end + 2)), list(range(-1, end))
    heap = [(rank, i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if (rank := ranks.get(pair)) is not None]
    heapify(heap)
    merges = 0
    while heap:
        _, i, (left, right) = heappop(heap)
        j = after[i]
        if parts[i] != left or parts[j] != right:
            continue  # one of the two has been merged with another neighbour
        merges += 1
        parts[i], parts[j] = left + right, ""
        after[i] = k = after[j]
        before[k] = i
        for at in (before[i], i):
            if at >= 0:
                pair = (parts[at], parts[after[at]])
                if (rank := ranks.get(pair)) is not None:
                    heappush(heap, (rank, at, pair))
    return merges


@lru_cache(maxsize=2)
def text_counter(path: str):
    """A function from a text to its number of tokens in the vocabulary file at `path`."""
    vocabulary = read_vocabulary(path)

    def of_piece(piece: str) -> int:
        symbols = as_symbols(piece)
        return len(symbols) - count_merges(symbols, vocabulary.ranks)

    def of_part(part: str) -> int:
        return sum(map(of_piece, PIECES.findall(part)))

    spaced = Memo(lambda part: of_part(" " + part))
    specials = re.compile("|".join(map(re.escape, vocabulary.specials)) or r"(?!)")

    def count(text: str) -> int:
        segments = specials.split(text)
        total = len(segments) - 1
        for segment in segments:
            first, *rest = parts_after_spaces(segment)
            total += of_part(first) + sum(map(spaced.__getitem__, rest))
        return total

    return count


def count_tokens(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None, limit: int = 1024
) -> DataFrame:
    """Tokens of every whole text: ID, n_bytes, n_tokens, over_limit (more than `limit` tokens).

    A special string inside a text counts as one token. Null and empty texts
    have 0 bytes and 0 tokens; repeated rows each give a row; an empty table
    gives no rows; other columns are ignored.
    """
    path = tokenizer or tokenizer_path("byte_bpe_50k.json")

    def start() -> TextFunction:
        count = text_counter(path)
        return lambda texts: ([len(text.encode("utf-8")) for text in texts], list(map(count, texts)))

    result = StructType([StructField("n_bytes", LongType()), StructField("n_tokens", LongType())])
    return map_texts(docs, id_col, text_col, result, start).withColumn("over_limit", F.col("n_tokens") > limit)

"""Pack tokenised documents into training sequences of a fixed size.

Texts are tokenised where they lie, and only a few numbers per piece travel on.
The plan (see `pattern_fit`) is made from the histogram of piece lengths, which
has at most as many rows as a sequence has tokens. Each piece then finds its
place in the plan by its rank among the pieces of its length; ranks are counted
in many small groups, so a common length is no hot spot.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType
from tokenizers import Tokenizer

from rollcall.llm.pattern_fit import fit_patterns
from rollcall.llm.rows import TextFunction, map_texts
from rollcall.llm.spaces import parts_after_spaces
from rollcall.llm.vocabulary import read_vocabulary, tokenizer_path
from rollcall.session import shared_dir

ID_BYTES = 4


class IdEncoder:
    """Texts to token IDs (little-endian unsigned 32-bit), each distinct part between spaces tokenised once."""

    def __init__(self, path: str, limit: int = 1_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core already
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.specials = list(read_vocabulary(path).specials)
        self.cut = re.compile("(" + "|".join(map(re.escape, self.specials)) + ")")
        vocabulary = read_vocabulary(path).ids
        # Bytes of each token, which is written with one symbol per byte.
        self.sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.limit = limit
        self.spaced: dict[str, bytes] = {}

    def ids(self, texts: list[str]) -> list[bytes]:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, np.uint32).tobytes() for encoding in encodings]

    def part_ids(self, parts: list[str], together: int = 500) -> list[bytes]:
        """IDs of parts that each follow a space; many are tokenised as one text, and cut where their bytes end."""
        if any(" " in special for special in self.specials):
            return self.ids([" " + part for part in parts])
        found = []
        for at in range(0, len(parts), together):
            some = parts[at : at + together]
            [ids] = self.ids([" " + " ".join(some)])
            ends = np.cumsum([len(part.encode("utf-8")) + 1 for part in some])
            cuts = np.searchsorted(np.cumsum(self.sizes[np.frombuffer(ids, np.uint32)]), ends) + 1
            places = [0, *(cuts * ID_BYTES).tolist()]
            found += [ids[start:end] for start, end in zip(places, places[1:])]
        return found

    def segments(self, text: str) -> list[str]:
        """The text cut around its special strings, which are tokenised as they stand."""
        return self.cut.split(text) if any(special in text for special in self.specials) else [text]

    def encode(self, texts: list[str]) -> list[bytes]:
        cut = list(map(self.segments, texts))
        split = [parts_after_spaces(segment) for segments in cut for segment in segments]
        # What begins a segment follows no space.
        firsts = self.ids([parts[0] for parts in split])
        for parts in split:
            parts[0] = ""
        parts = set().union(*split)
        parts.discard("")
        self.learn(parts)
        # An empty part is the space itself, except for the segment's first part.
        get = self.spaced.__getitem__
        encoded = iter([first + b"".join(map(get, parts[1:])) for first, parts in zip(firsts, split)])
        return [b"".join([next(encoded) for _ in segments]) for segments in cut]

    def learn(self, parts: set[str]) -> None:
        """Tokenise the parts that are not known yet, each after its space."""
        if len(self.spaced) + len(parts) > self.limit or not self.spaced:
            self.spaced = dict(zip([""], self.ids([" "])))
        new = list(parts - self.spaced.keys())
        self.spaced.update(zip(new, self.part_ids(new)))


@lru_cache(maxsize=2)
def id_encoder(path: str) -> IdEncoder:
    """The encoder of a vocabulary file, made once per Python process."""
    return IdEncoder(path)


def cut_pieces(ids: bytes, size: int) -> list[tuple[int, int, int]]:
    """(start, length, CRC-32) of a document's pieces; all but the first have `size` tokens."""
    total = len(ids) // ID_BYTES
    ends = range(total % size or size, total + 1, size)
    starts = [0, *ends[:-1]]
    return [(a, b - a, zlib.crc32(memoryview(ids)[a * ID_BYTES : b * ID_BYTES])) for a, b in zip(starts, ends)]


def tokenised_pieces(docs: DataFrame, id_col: str, text_col: str, path: str, size: int, end_id: int) -> DataFrame:
    """One row per piece: ID, piece, start, length, ids_crc32."""

    def start() -> TextFunction:
        encode = id_encoder(path).encode
        end = struct.pack("<I", end_id)
        return lambda texts: [[cut_pieces(ids + end, size) for ids in encode(texts)]]

    piece = StructType([StructField(name, LongType()) for name in ("start", "length", "ids_crc32")])
    rows = map_texts(docs, id_col, text_col, StructType([StructField("_pieces", ArrayType(piece))]), start)
    return rows.select(id_col, F.posexplode("_pieces").alias("piece", "_piece")).select(id_col, "piece", "_piece.*")


def rank_by_length(pieces: DataFrame, total: int, group_rows: int = 1000) -> DataFrame:
    """Adds `_rank`: numbers from 0 without gaps among the pieces of one length.

    Pieces of a length are dealt into groups of about `group_rows` at most;
    ranks inside a group follow on the sizes of the groups before it.
    """
    id_col = pieces.columns[0]
    group = F.pmod(F.xxhash64(id_col, "piece", "ids_crc32"), F.lit(total // group_rows + 1))
    grouped = pieces.withColumn("_group", group)
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        grouped.groupBy("length", "_group")
        .agg(F.count("*").alias("_rows"))
        .select("length", "_group", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    )
    within = Window.partitionBy("length", "_group").orderBy(id_col, "piece", "ids_crc32")
    ranked = grouped.withColumn("_within", F.row_number().over(within) - 1)
    return ranked.join(offsets, ["length", "_group"]).withColumn("_rank", F.col("_before") + F.col("_within"))


def pack_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer: str | None = None,
    size: int = 2048,
    end_id: int = 0,
) -> DataFrame:
    """Place all documents in as few sequences of `size` tokens as the plan finds.

    Returns per piece: ID, piece, start, length, ids_crc32, sequence_id, offset.
    Every document ends with `end_id`; only documents longer than a sequence are
    cut. Null and empty texts are the end ID alone; repeated rows are packed
    each; an empty table gives no rows; other columns are ignored. The pieces'
    numbers (not their tokens) are kept as a table in the shared folder, so that
    the texts are tokenised once.
    """
    spark = docs.sparkSession
    path = shared_dir(spark, "packed-pieces")
    made = tokenised_pieces(docs, id_col, text_col, tokenizer or tokenizer_path("byte_bpe_50k.json"), size, end_id)
    made.write.parquet(path)
    pieces = spark.read.schema(made.schema).parquet(path)
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}

    places, used, sequence = [], dict.fromkeys(histogram, 0), 0
    for lengths, repeats in fit_patterns(histogram, size) if histogram else []:
        offset = 0
        for length in lengths:
            places.append((length, used[length], used[length] + repeats, sequence, offset))
            used[length] += repeats
            offset += length
        sequence += repeats
    plan = spark.createDataFrame(places, "length long, _from long, _to long, _sequence long, offset long")

    in_place = (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to"))
    return (
        rank_by_length(pieces, sum(histogram.values()))
        .join(F.broadcast(plan), "length")
        .where(in_place)
        .select(
            id_col,
            "piece",
            "start",
            "length",
            "ids_crc32",
            (F.col("_sequence") + F.col("_rank") - F.col("_from")).alias("sequence_id"),
            "offset",
        )
    )

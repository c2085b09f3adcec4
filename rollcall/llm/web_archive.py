"""Write pages to WARC archives with a two-level capture index, and read them through it.

An archive is a folder in storage that all machines share:

* `records/*.warc.gz`: the records, one gzip member each;
* `index/*.cdx.gz`: one line per record, sorted by URL key, in compressed blocks;
  each file ends with its directory, the first key and the place of every block;
* `directory`: a table with the first key of every index file and the place of its directory.

A URL key is the host with its labels reversed, then the path, so a site's
pages stand together. To find a URL, the index file's directory is
binary-searched, one block is read by its range, and then the record by its own range.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.warc_records import compress, decompress, make_record, read_record

CAPTURE = "key string, page_id long, file string, offset long, length long"


def open_storage(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a URI or a local path."""
    return fs.FileSystem.from_uri(folder)


def url_key(url: str | None) -> str:
    """Sort key of a URL: reversed host labels, then path and query; '' for null."""
    rest = (url or "").partition("://")[2] or (url or "")
    host, slash, path = rest.partition("/")
    return ",".join(reversed(host.lower().split("."))) + ")" + slash + path if rest else ""


class RangeWriter:
    """Appends byte strings to one new file and tells where each one lies."""

    def __init__(self, folder: str, suffix: str):
        storage, path = open_storage(folder)
        storage.create_dir(path, recursive=True)
        # A task that is run again writes a file of its own; only files that the tables name count.
        self.name = f"{uuid.uuid4().hex}{suffix}"
        self.stream, self.offset = storage.open_output_stream(f"{path}/{self.name}", compression=None), 0

    def append(self, data: bytes) -> tuple[str, int, int]:
        place = (self.name, self.offset, len(data))
        self.stream.write(data)
        self.offset += len(data)
        return place


def pack_lines(lines: Iterable) -> bytes:
    """Index lines as one compressed block."""
    return compress("\n".join(map(json.dumps, lines)).encode("utf-8"))


def blocks_with(first_keys: list[str], key: str) -> range:
    """Positions of the sorted blocks that can hold a key; equal keys may begin in the block before the first that starts with it."""
    return range(max(0, bisect_left(first_keys, key) - 1), bisect_right(first_keys, key))


def unpack_lines(stream, offset: int, length: int) -> list[list]:
    """The index lines of one block, read by its range."""
    return list(map(json.loads, decompress(stream.read_at(length, offset)).decode("utf-8").split("\n")))


def with_first_copy(pages: DataFrame, id_col: str, url_col: str, html_col: str, min_bytes: int) -> DataFrame:
    """Every page's packed response record, with the smallest page ID of those with an equal payload."""
    html = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), html.alias("html"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            made = []
            for page_id, url, text in zip(frame["page_id"].astype(object), frame["url"], frame["html"]):
                payload, page_id = text.encode("utf-8"), None if pd.isna(page_id) else int(page_id)
                digest = hashlib.sha256(payload)
                record = make_record(page_id, url, date, digest.hexdigest(), len(payload), payload)
                made.append((page_id, url, digest.digest(), len(payload), record))
            yield pd.DataFrame(made, columns=["page_id", "url", "digest", "size", "record"]).astype({"page_id": "Int64"})

    packed = rows.mapInPandas(pack, "page_id long, url string, digest binary, size long, record binary")
    first = (
        rows.where(F.octet_length("html") >= min_bytes)
        .groupBy(F.sha2("html", 256).alias("hex"))
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
        .where("copies > 1")
        # A key made after the grouping: the join then shuffles both sides itself, and a frequent payload can be split.
        .select(F.unhex("hex").alias("digest"), "first_id")
    )
    return packed.join(first, "digest", "left").withColumn("date", F.lit(date))


def write_archive(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_bytes: int = 100,
    block_lines: int = 3000,
) -> None:
    """Write a record per page into a new archive, then its index.

    The payload is the whole HTML in UTF-8 (null: empty). Of pages with equal
    payloads of at least `min_bytes`, the one with the smallest ID is a response
    and the others revisit it; rows that repeat that ID are responses too.
    """
    spark = pages.sparkSession
    records, index = f"{folder}/records", f"{folder}/index"

    def write_records(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        writer = None
        for frame in frames:
            writer = writer or RangeWriter(records, ".warc.gz")
            rows = []
            for row in frame.astype({"page_id": object, "first_id": object}).itertuples():
                page_id = None if pd.isna(row.page_id) else int(row.page_id)
                member = row.record
                if not pd.isna(row.first_id) and row.first_id != page_id:
                    digest = row.digest.hex()
                    member = make_record(page_id, row.url, row.date, digest, row.size, None, int(row.first_id))
                rows.append((url_key(row.url), page_id, *writer.append(member)))
            yield pd.DataFrame(rows, columns=["key", "page_id", "file", "offset", "length"]).astype({"page_id": "Int64"})
        if writer:
            writer.stream.close()

    joined = with_first_copy(pages, id_col, url_col, html_col, min_bytes)
    # Kept as a table first: sorting by ranges reads its input twice, and records must be written once.
    joined.mapInPandas(write_records, CAPTURE).write.parquet(f"{folder}/captures")
    captures = spark.read.schema(CAPTURE).parquet(f"{folder}/captures")

    def write_blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        writer, lines, places = None, [], []

        def end_block() -> None:
            places.append((lines[0][0], *writer.append(pack_lines(lines))[1:]))
            lines.clear()

        for frame in frames:
            writer = writer or RangeWriter(index, ".cdx.gz")
            for row in frame.astype({"page_id": object}).itertuples(index=False):
                lines.append([row.key, None if pd.isna(row.page_id) else row.page_id, *row[2:]])
                if len(lines) == block_lines:
                    end_block()
        if lines:
            end_block()
        if places:
            yield pd.DataFrame([(places[0][0], *writer.append(pack_lines(places)))], columns=["first_key", "file", "offset", "length"])
        if writer:
            writer.stream.close()

    ranges = captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    places = ranges.mapInPandas(write_blocks, "first_key string, file string, offset long, length long")
    places.write.parquet(f"{folder}/directory")


def find_captures(spark: SparkSession, folder: str, urls: DataFrame, url_col: str = "url") -> DataFrame:
    """Index lines of all records of the given URLs: key, page_id, file, offset, length.

    Only one row per index file is collected and tells which files can hold a
    URL. The files' own directories then tell the blocks. Each block is read once
    for all its keys, and its lines are returned before the next one is read,
    however many records share a URL.
    """
    index = f"{folder}/index"
    rows = spark.read.parquet(f"{folder}/directory").collect()
    files = sorted((row.first_key, row.file, row.offset, row.length) for row in rows)
    key = F.pandas_udf(lambda urls: urls.map(url_key), "string")

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first_keys = [file[0] for file in files]
        for frame in frames:
            places = [(wanted, file) for wanted in frame["key"] for file in blocks_with(first_keys, wanted)]
            yield pd.DataFrame(places, columns=["key", "index_file"])

    def find_blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        storage, path = open_storage(index)
        at, blocks, first_keys = -1, [], []
        for frame in frames:
            for number, keys in frame.groupby("index_file")["key"]:
                _, file, offset, length = files[number]
                if number != at:
                    with storage.open_input_file(f"{path}/{file}") as stream:
                        at, blocks = number, unpack_lines(stream, offset, length)
                    first_keys = [block[0] for block in blocks]
                places = [(wanted, file, *blocks[block][1:]) for wanted in keys for block in blocks_with(first_keys, wanted)]
                yield pd.DataFrame(places, columns=["key", "file", "offset", "length"])

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        storage, path = open_storage(index)
        at, lines, keys = None, [], []
        for frame in frames:
            for block, wanted_keys in frame.groupby(["file", "offset", "length"])["key"]:
                if block != at:
                    file, offset, length = block
                    with storage.open_input_file(f"{path}/{file}") as stream:
                        at, lines = block, unpack_lines(stream, offset, length)
                    keys = [line[0] for line in lines]
                found = [line for key in wanted_keys for line in lines[bisect_left(keys, key) : bisect_right(keys, key)]]
                yield pd.DataFrame(found, columns=["key", "page_id", "file", "offset", "length"]).astype({"page_id": "Int64"})

    wanted = urls.select(F.col(url_col).alias("url")).distinct().select(key("url").alias("key")).distinct()
    placed = wanted.mapInPandas(place, "key string, index_file long").repartition("index_file").sortWithinPartitions("index_file")
    blocks = placed.mapInPandas(find_blocks, "key string, file string, offset long, length long").repartition("file", "offset")
    return blocks.sortWithinPartitions("file", "offset").mapInPandas(search, CAPTURE)


def read_captures(captures: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """Read the records of index lines by their ranges, each file in its order."""
    records = f"{folder}/records"
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", *["payload"] * with_payload]
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        storage, path = open_storage(records)
        name, stream = None, None
        for frame in frames:
            rows = []
            for file, offset, length in zip(frame["file"], frame["offset"], frame["length"]):
                if file != name:
                    if stream:
                        stream.close()
                    name, stream = file, storage.open_input_file(f"{path}/{file}")
                rows.append(read_record(stream.read_at(length, offset)))
            yield pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})
        if stream:
            stream.close()

    # Files are cut into ranges of a few thousand kilobytes, so that a large file is read by many tasks.
    place = F.floor(F.col("offset") / (4 << 20))
    ordered = captures.repartition("file", place).sortWithinPartitions("file", "offset")
    return ordered.mapInPandas(read, schema + ", payload binary" * with_payload)

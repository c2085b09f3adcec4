"""CSV feed files: one file per school (or folder) and feed, header first,
fixed column order, minimal quoting, empty text for null.

Layout of a written feed: `<out>/<group>/<name>.csv`, one file whatever its size.
Rows are shuffled once into ranges of (group, sort columns), so a large group is
sorted and formatted by many tasks. The tasks write the groups' files themselves.
Only a task's first and last group can have rows in other tasks too; their sorted
parts are appended to each other by tasks that only copy bytes. No data passes
through the driver.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import groupby
from operator import itemgetter

import pandas as pd
import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.session import shared_dir

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
COPY_BYTES = 4 << 20
# Stands for a missing group in its folder's name.
NO_GROUP = "__HIVE_DEFAULT_PARTITION__"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def write_group_csv(
    df: DataFrame,
    out_dir: str,
    name: str,
    group_col: str,
    columns: list[str],
    sort_cols: list[str] | None = None,
    headers: dict[str, str] | None = None,
    date_format: str = "yyyy-MM-dd",
    group_dir: str = "school_{}",
    empty_groups: list | None = None,
) -> DataFrame:
    """Write `columns` of df as `<out_dir>/<group_dir>/<name>.csv` per group value, sorted by `sort_cols`.

    Groups listed in `empty_groups` that have no rows get a header-only file.
    Returns the per-group row counts (group, rows) as a small DataFrame.
    """
    spark = df.sparkSession
    headers = headers or {}
    # The rows are needed three times (counts, range bounds, the write): store them
    # once in the shared checkpoint folder instead of computing the plan again.
    shared_dir(spark, "feeds")
    df = df.checkpoint()
    counts = df.groupBy(group_col).agg(F.count(F.lit(1)).alias("rows"))
    counted = counts.collect()
    names = [headers.get(c, c) for c in columns]
    sort_cols = sort_cols or []
    staged = df.select(
        F.coalesce(F.nullif(F.col(group_col).cast("string"), F.lit("")), F.lit(NO_GROUP)).alias("_g"),
        *[F.col(c).alias(n) for c, n in zip(columns, names)],
        *[F.col(c).alias(f"_s{i}") for i, c in enumerate(sort_cols)],
        # Ends the order, so that ranges can also divide rows that tie on the sort columns.
        F.xxhash64(*columns).alias("_row"),
    )
    order = [F.col("_g"), *[F.col(f"_s{i}").asc_nulls_last() for i in range(len(sort_cols))], F.col("_row")]
    # Rows without any value have no text in to_csv; the sign that ends each row is cut off again.
    line = F.to_csv(F.struct(*[staged[n] for n in names], F.lit(".")), {**CSV_OPTIONS, "dateFormat": date_format})
    line = F.left(line, F.char_length(line) - 2).alias("_line")
    lines = staged.repartitionByRange(*order).sortWithinPartitions(*order).select("_g", line)
    header = ",".join(map(_quote, names)) + "\n"
    fs, out = _fs(spark, out_dir)
    stage = spark._jvm.org.apache.hadoop.fs.Path(out, f"_staging-{name}-{uuid.uuid4().hex}")
    fs.mkdirs(stage)
    into, stage_uri = (fs.makeQualified(path).toUri().toString() for path in (out, stage))
    ends = write_groups(lines, into, stage_uri, f"{group_dir}/{name}.csv", header).collect()
    _publish(spark, ends, stage, out_dir)
    filled = {row[group_col] for row in counted}
    for group in empty_groups or []:
        if group not in filled:
            _write_small(spark, os.path.join(out_dir, group_dir.format(group), f"{name}.csv"), header)
    return spark.createDataFrame(counted, counts.schema) if counted else counts


def _quote(text: str) -> str:
    if any(ch in text for ch in ',"\r\n'):
        return '"' + text.replace('"', '""') + '"'
    return text


def _write_small(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file (a header line) through the Hadoop FileSystem API."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def write_groups(lines: DataFrame, into: str, stage: str, file_name: str, header: str) -> DataFrame:
    """Write sorted lines (group, line) as one file per group, named `file_name` in the folder `into` (URIs).

    The first and the last group of each task stay in the folder `stage`, as other
    tasks may have rows of them. Returns these parts: target, task, source. Every
    file gets its final name when it is whole, so a task can run again.
    """

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, str]]:
        for batch in batches:
            rows = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
            for group, run in groupby(rows, key=itemgetter(0)):
                yield group, "\n".join([line for _, line in run]) + "\n"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, folder = arrow_fs.FileSystem.from_uri(into)
        staged = arrow_fs.FileSystem.from_uri(stage)[1]
        ends: list[tuple[str, str]] = []
        for group, run in groupby(texts(batches), key=itemgetter(0)):
            part = f"part-{uuid.uuid4().hex}.csv"
            with storage.open_output_stream(f"{staged}/{part}", compression=None) as out:
                out.write(header.encode("utf-8"))
                for _, text in run:
                    out.write(text.encode("utf-8"))
            if len(ends) == 2:
                target, whole = ends.pop()
                storage.create_dir(os.path.dirname(f"{folder}/{target}"))
                storage.move(f"{staged}/{whole}", f"{folder}/{target}")
            ends.append((file_name.format(group), part))
        task = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_pylist([{"target": target, "task": task, "source": part} for target, part in ends], schema=result)

    result = pa.schema([("target", pa.string()), ("task", pa.int32()), ("source", pa.string())])
    return lines.mapInArrow(write, "target string, task int, source string")


def append_parts(parts: DataFrame) -> DataFrame:
    """Write each row's `sources` (URIs, in order) as one new file in the folder `into`: target, merged (its name).

    Every source has a header line, of which the first one is kept. A task that
    runs again writes a file of its own, so a half-written one is never used.
    """

    def append(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            merged = []
            for into, sources in zip(frame["into"], frame["sources"]):
                merged.append(f"merged-{uuid.uuid4().hex}.csv")
                storage, folder = arrow_fs.FileSystem.from_uri(into)
                with storage.open_output_stream(f"{folder}/{merged[-1]}", compression=None) as out:
                    for i, source in enumerate(sources):
                        with storage.open_input_stream(arrow_fs.FileSystem.from_uri(source)[1], compression=None) as part:
                            data = part.read(COPY_BYTES)
                            out.write(data if i == 0 else data.partition(b"\n")[2])
                            while data := part.read(COPY_BYTES):
                                out.write(data)
            yield pd.DataFrame({"target": frame["target"], "merged": merged})

    return parts.mapInPandas(append, "target string, merged string")


def _publish(spark: SparkSession, ends: list, stage, out_dir: str) -> None:
    """Give the groups at the ends of the tasks' ranges their final names and remove the staging folder."""
    fs, _ = _fs(spark, out_dir)
    path_of = spark._jvm.org.apache.hadoop.fs.Path
    found: dict[str, list[str]] = {}
    # Task numbers follow the ranges, so the parts are in the order of their rows.
    for row in sorted(ends, key=itemgetter("task")):
        found.setdefault(os.path.join(out_dir, row["target"]), []).append(row["source"])
    moves = [(path_of(stage, parts[0]), target) for target, parts in found.items() if len(parts) == 1]
    into = fs.makeQualified(stage).toUri().toString()
    spread = [(target, into, [f"{into}/{part}" for part in parts]) for target, parts in found.items() if len(parts) > 1]
    if spread:
        parts = spark.createDataFrame(spread, "target string, into string, sources array<string>")
        merged = append_parts(parts.repartition(len(spread), "target")).collect()
        moves += [(path_of(stage, row["merged"]), row["target"]) for row in merged]
    for target_dir in {os.path.dirname(target) for _, target in moves}:
        fs.mkdirs(path_of(target_dir))

    def move(pair):
        source, target = pair
        if not fs.rename(source, path_of(target)):
            raise OSError(f"could not move {source.toString()} to {target}")

    with ThreadPoolExecutor(max_workers=16) as pool:
        list(pool.map(move, moves))
    fs.delete(stage, True)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    else:
        writer.format(fmt).save(path)


def file_manifest(spark: SparkSession, out_dir: str) -> DataFrame:
    """What lies in the folders of a written feed: school_id, feed, file_name, rows (without the header) and bytes of each file.

    Only the folders are listed here; tasks list and read what is in them.
    """
    fs, out = _fs(spark, out_dir)
    uri = fs.makeQualified(out).toUri().toString()
    storage, top = arrow_fs.FileSystem.from_uri(uri)
    found = [info for info in storage.get_file_info(arrow_fs.FileSelector(top)) if info.type == arrow_fs.FileType.Directory]

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        storage, top = arrow_fs.FileSystem.from_uri(uri)
        for frame in frames:
            files = []
            for folder in frame["folder"]:
                for info in storage.get_file_info(arrow_fs.FileSelector(f"{top}/{folder}")):
                    if info.extension == "csv" and not info.base_name.startswith((".", "_")):
                        with storage.open_input_stream(info.path, compression=None) as lines:
                            files.append((folder, info.base_name, count_lines(lines) - 1, info.size))
            yield pd.DataFrame(files, columns=["folder", "file_name", "rows", "bytes"])

    folders = spark.createDataFrame([(info.base_name,) for info in found if not info.base_name.startswith((".", "_"))], "folder string")
    return folders.mapInPandas(count, "folder string, file_name string, rows long, bytes long").select(
        F.regexp_extract("folder", r"^school_(.+)$", 1).try_cast("bigint").alias("school_id"),
        F.regexp_replace("file_name", r"\.csv$", "").alias("feed"),
        "file_name",
        "rows",
        "bytes",
    )


def count_lines(stream) -> int:
    """Lines of a CSV file; line breaks inside quotation marks end none."""
    lines, quoted = 0, 0
    while data := stream.read(COPY_BYTES):
        pieces = data.split(b'"')
        lines += sum(piece.count(b"\n") for piece in pieces[quoted::2])
        quoted = (quoted + len(pieces) - 1) % 2
    return lines

"""Exported files as a table of (path, content, modified_at).

Jobs read either the landed `report_files` table or a folder of real files;
both give the same DataFrame, so the parsers and plans never care which.
Parsing of CSV text and HTML happens per file inside Python tasks
(`rollcall.sources.csvtext`, `rollcall.sources.html`), everything after that
is Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.sources.snapshot import read_table


def report_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "report_files")


def files_from_folder(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """All files below `folder` matching `glob`, paths relative to the folder."""
    raw = spark.read.text(folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter=glob)
    # Qualify the folder the way Spark reports file paths (scheme, absolute
    # path), then cut that prefix off each file's path.
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    qualified = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toUri().getPath()
    base = qualified.rstrip("/") + "/"
    # Spark reports paths percent-encoded; a plus sign in them stands for itself.
    file_path = F.url_decode(F.replace(F.expr("parse_url(_metadata.file_path, 'PATH')"), F.lit("+"), F.lit("%2B")))
    return raw.select(
        F.when(file_path.startswith(base), F.substring(file_path, len(base) + 1, 1 << 30)).otherwise(file_path).alias("path"),
        F.col("value").alias("content"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
    )


def file_name(path: str | Column = "path") -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return F.substring_index(p, "/", -1)


def parent_dir(path: str | Column = "path") -> Column:
    """The folder part of a path, with its trailing '/'."""
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"^(.*/)", 1)


def first_file_by_prefix(files: DataFrame, folder_pattern: str, prefix: str, suffix: str = ".csv") -> DataFrame:
    """Per folder matching `folder_pattern` (a regex on the folder part), the
    file whose name starts with `prefix` and ends with `suffix`, first by name.

    Adds `source_dir`. The choice is a per-folder min over file names, so
    listing order never decides which file is used.
    """
    named = files.select(
        "path", "content", parent_dir().alias("source_dir"), file_name().alias("_name")
    ).where(
        F.col("source_dir").rlike(folder_pattern)
        & F.col("_name").startswith(prefix)
        & F.col("_name").endswith(suffix)
    )
    first = named.groupBy("source_dir").agg(F.min("_name").alias("_name"))
    return named.join(first, ["source_dir", "_name"], "left_semi").drop("_name")

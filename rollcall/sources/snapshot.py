"""Read the saved entity snapshot: one Parquet table per entity, declared schemas.

A snapshot folder holds `<table>.parquet` for each table in `SNAPSHOT_SCHEMAS`.
Tables are read lazily and only once per `Snapshot`, so a plan that touches
four tables scans four tables, with Catalyst pruning columns and pushing
filters into each scan.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from rollcall.sources.schemas import SNAPSHOT_SCHEMAS


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One snapshot table read with its declared schema."""
    return spark.read.schema(SNAPSHOT_SCHEMAS[name]).parquet(table_path(root, name))


def _versions(spark: SparkSession, root: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(root, "_versions")
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def new_version() -> str:
    """Name of a reload; later ones sort last."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def version_path(root: str, version: str) -> str:
    """Folder of a reload: beside the snapshot's own, which is never overwritten."""
    return f"{root.rstrip('/')}.{version}"


def publish_version(spark: SparkSession, root: str, version: str) -> None:
    """Make a complete reload the one that later reads of `root` use."""
    fs, folder = _versions(spark, root)
    fs.create(spark._jvm.org.apache.hadoop.fs.Path(folder, version), False).close()


def current_snapshot(spark: SparkSession, root: str) -> str:
    """The folder that holds the snapshot's newest complete load: `root` itself, or its last reload."""
    fs, folder = _versions(spark, root)
    if not fs.exists(folder):
        return root
    return version_path(root, max(status.getPath().getName() for status in fs.listStatus(folder)))


class Snapshot:
    """Lazy accessor for the tables of a snapshot's newest complete load: `snap.students` etc."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = current_snapshot(spark, root)
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.root, name)
        return self._tables[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SNAPSHOT_SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

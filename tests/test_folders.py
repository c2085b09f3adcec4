"""Exported files read from a real folder give the same results as the landed table."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq

from rollcall.plans import conversion, csvsql, exams
from rollcall.sources.files import files_from_folder, report_files


def _materialise(data_root, folder):
    for row in pq.read_table(os.path.join(data_root, "sf0.01", "report_files.parquet")).to_pylist():
        path = os.path.join(folder, row["path"])
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write(row["content"])


def test_folder_and_table_agree(spark, data_root, tmp_path):
    folder = str(tmp_path / "files")
    _materialise(data_root, folder)
    from_folder = files_from_folder(spark, folder)
    from_table = report_files(spark, os.path.join(data_root, "sf0.01"))
    assert sorted(r.path for r in from_folder.select("path").collect()) == sorted(
        r.path for r in from_table.select("path").collect()
    )
    for plan in (exams.exam_scores_conversion, conversion.convert_students, csvsql.csv_batch_ingest):
        a = Counter(map(tuple, plan(from_folder).collect()))
        b = Counter(map(tuple, plan(from_table).collect()))
        assert a == b, plan.__name__


def test_relative_folder_gives_relative_paths(spark, data_root, tmp_path):
    folder = tmp_path / "files"
    _materialise(data_root, str(folder))
    # Relative paths resolve against the JVM's working directory.
    jvm_cwd = spark._jvm.java.lang.System.getProperty("user.dir")
    relative = os.path.relpath(str(folder), jvm_cwd)
    paths = sorted(r.path for r in files_from_folder(spark, relative).select("path").collect())
    assert paths and all(p.startswith(("exports/", "sql/", "merge/", "exams/")) for p in paths)

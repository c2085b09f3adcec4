"""Files as people really export them: marks, long fields, codes with zeros, names in any script.

All file contents are made up for the tests.
"""

from __future__ import annotations

from rollcall.jobs import clever_file_conversion_job
from rollcall.plans import csvsql
from rollcall.plans.exams import exam_scores_raw
from rollcall.sources.csvtext import parse_csv, select_columns
from rollcall.sources.files import files_from_folder


def _files(spark, contents: dict[str, str]):
    return spark.createDataFrame(list(contents.items()), "path string, content string")


def test_byte_order_mark_and_long_fields(spark):
    files = _files(spark, {"a.csv": "﻿Teacher_id,Note\r\n7," + "x" * 200_000})
    row = select_columns(parse_csv(files), ["Teacher_id", "Note"]).first()
    assert row["Teacher_id"] == "7" and len(row["Note"]) == 200_000


def test_table_names_in_any_script(spark):
    files = _files(spark, {"sql/Schüler_01.csv": "A\n1", "sql/Übersicht_02.csv": "A\n1"})
    assert {r["table_name"] for r in csvsql.csv_batch_ingest(files).collect()} == {"Schüler", "Übersicht"}


def test_merge_keeps_codes_as_written(spark):
    files = _files(
        spark,
        {
            "merge/school_1_grades.csv": "StudentCode,Grade,LastName\n0012,03,A\n0013,04,B",
            "merge/school_1_fees.csv": "StudentCode,FeeStatus,Balance\n0012,paid,1.50",
        },
    )
    rows = [tuple(r)[1:] for r in csvsql.school_merge(files, "left").collect()]
    assert rows == [("0012", "03", "A", "paid", 1.5), ("0013", "04", "B", None, None)]


def test_defaults_are_filled_before_the_merge(spark):
    left = spark.createDataFrame([("a", None), ("b", "y")], "k string, l string")
    right = spark.createDataFrame([("a", None)], "k string, r string")
    rows = csvsql.csv_merge(left, right, ["k"], general_default="none", sort_columns=["k"]).collect()
    assert [tuple(r) for r in rows] == [("a", "none", "none"), ("b", "y", None)]


def test_exam_report_without_headers_gives_no_rows(spark):
    table = "<table><tr><td>a</td></tr><tr><td>b</td></tr><tr><td>c</td></tr></table>"
    assert exam_scores_raw(_files(spark, {"exams/school_1/raw/r.html": table * 9})).count() == 0


def test_folder_names_with_spaces_and_its_own_root(spark, tmp_path):
    folder = tmp_path / "my exports+new" / "school_5"
    folder.mkdir(parents=True)
    (folder / "schools_20260101.csv").write_text("School_id,School_name\n5,Five\n")
    root = str(folder.parent)
    assert files_from_folder(spark, root).first()["path"] == "school_5/schools_20260101.csv"
    clever_file_conversion_job(spark, None, str(tmp_path / "out"), files_folder=root)
    written = [p for p in (tmp_path / "out").rglob("*.csv") if "Five" in p.read_text()]
    assert len(written) == 1

"""Queries against the plain-Python rules in `bruteforce`, on real and odd tables."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from rollcall import queries as Q
from tests import bruteforce as B


def rows_of(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def same(df, expected):
    got = Counter(tuple(r) for r in df.collect())
    want = Counter(tuple(r) for r in expected)
    assert got == want, f"extra {list(got - want)[:3]} missing {list(want - got)[:3]}"


def test_sds_users(spark, folder):
    exp = B.sds_users(
        rows_of(folder, "family_contacts"), rows_of(folder, "families"), rows_of(folder, "students"), rows_of(folder, "employees")
    )
    same(Q.sds_users(spark, folder), exp)


def test_sds_relationships(spark, folder):
    same(Q.sds_relationships(spark, folder), B.sds_relationships(rows_of(folder, "families"), rows_of(folder, "family_contacts")))


def test_family_directory(spark, folder):
    same(Q.family_directory(spark, folder), B.family_directory(rows_of(folder, "families"), rows_of(folder, "family_contacts")))


def test_registration_report(spark, folder):
    exp = B.registration_report(
        rows_of(folder, "students"),
        rows_of(folder, "student_classes"),
        rows_of(folder, "classes"),
        rows_of(folder, "employees"),
        rows_of(folder, "families"),
        rows_of(folder, "family_contacts"),
    )
    same(Q.registration_report(spark, folder), exp)


def test_class_roster(spark, folder):
    exp = B.class_roster(
        rows_of(folder, "classes"),
        rows_of(folder, "class_students"),
        rows_of(folder, "students"),
        rows_of(folder, "families"),
        rows_of(folder, "family_contacts"),
    )
    same(Q.class_roster(spark, folder), exp)


def test_entity_snapshot_load(spark, folder):
    same(Q.entity_snapshot_load(spark, folder), B.entity_records(rows_of(folder, "api_responses")))


def test_csv_batch_ingest(spark, folder):
    same(Q.csv_batch_ingest(spark, folder), B.csv_batch_ingest(rows_of(folder, "report_files")))


def test_contact_phone_normalization(spark, folder):
    same(Q.contact_phone_normalization(spark, folder), B.contact_phones(rows_of(folder, "family_contacts")))


def test_dq_family_contacts(spark, folder):
    exp = B.family_contact_problems(rows_of(folder, "families"), rows_of(folder, "family_contacts"))
    same(Q.dq_family_contacts(spark, folder), exp)


def test_account_address_clashes(spark, folder):
    got = Q.account_address_clashes(spark, folder).collect()
    got = [(r[0], r[1], tuple(r[2]), r[3]) for r in got]
    assert Counter(got) == Counter(B.address_clashes(rows_of(folder, "students")))


def test_convert_outputs(spark, folder):
    files = rows_of(folder, "report_files")
    same(Q.convert_teachers(spark, folder), B.convert_teachers(files))
    same(Q.convert_students(spark, folder), B.convert_students(files))
    same(Q.convert_users(spark, folder), B.convert_users(files))
    same(Q.convert_guardians(spark, folder), B.convert_guardians(files))


def test_dq_unmapped_values(spark, folder):
    exp = B.unmapped_values(rows_of(folder, "students"), rows_of(folder, "classes"), rows_of(folder, "family_contacts"))
    same(Q.dq_unmapped_values(spark, folder), exp)


def test_csv_merges(spark, folder):
    files = rows_of(folder, "report_files")
    same(Q.csv_merge_inner(spark, folder), B.school_merge(files, "inner"))
    same(Q.csv_merge_left(spark, folder), B.school_merge(files, "left"))


def test_sql_over_csv(spark, folder):
    same(Q.sql_over_csv(spark, folder), B.attendance_status_counts(rows_of(folder, "report_files")))


def test_convert_passthrough_outputs(spark, folder):
    files = rows_of(folder, "report_files")
    sections = ["Section_id", "School_id", "Teacher_id", "Name", "Term_name", "Term_start", "Term_end", "Course_name",
                "Subject", "Period"]
    same(Q.convert_sections(spark, folder), B.convert_simple(files, "sections", sections, ["Active"]))
    same(Q.convert_enrollments(spark, folder), B.convert_simple(files, "enrollments", ["School_id", "Section_id", "Student_id"]))
    schools = [
        (folder_, i, r[0], r[1], "1000", r[2], r[3], r[4], "principal@example.org")
        for folder_, i, *r in B.convert_simple(files, "schools", ["School_id", "School_name", "Low_grade", "High_grade", "Principal"])
    ]
    same(Q.convert_schools(spark, folder), schools)


def test_exam_scores(spark, folder):
    files = rows_of(folder, "report_files")
    same(Q.exam_scores_final(spark, folder), B.exam_final(files))
    same(Q.exam_scores_raw(spark, folder), B.exam_raw(files))


def test_clever_file_conversion_counts(spark, folder):
    from collections import Counter

    files = rows_of(folder, "report_files")
    tables = B.export_tables(files)
    outputs = {
        "schools": ("schools", [r[0] for r in B.convert_simple(files, "schools", [])]),
        "teachers": ("teachers", [r[0] for r in B.convert_teachers(files)]),
        "enrollments": ("enrollments", [r[0] for r in B.convert_simple(files, "enrollments", [])]),
        "sections": ("sections", [r[0] for r in B.convert_simple(files, "sections", [])]),
        "students": ("students", [r[0] for r in B.convert_students(files)]),
        "user": ("students", [r[0] for r in B.convert_users(files)]),
        "guardianrelationship": ("students", [r[0] for r in B.convert_guardians(files)]),
    }
    exp = []
    for name, (kind, folders) in outputs.items():
        counts = Counter(folders)
        for source_dir, k in tables:
            if k == kind:
                exp.append((source_dir, name, counts.get(source_dir, 0)))
    same(Q.clever_file_conversion(spark, folder), exp)


def test_html_table_cells(spark, folder):
    same(Q.html_table_cells(spark, folder), B.html_cells(rows_of(folder, "report_files")))


def test_exam_scores_conversion(spark, folder):
    files = rows_of(folder, "report_files")
    exp = [(r[0], r[1], "raw", *r[2:]) for r in B.exam_raw(files)] + [
        (r[0], r[1], "final", *r[2:]) for r in B.exam_final(files)
    ]
    same(Q.exam_scores_conversion(spark, folder), exp)

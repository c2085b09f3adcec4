"""Merges of any two files, SQL with skipped rows, unchanged enrollments, and exam results for parents. All rows are made up."""

from __future__ import annotations

import csv
from decimal import Decimal

from rollcall import jobs
from rollcall.plans import csvsql, exams
from rollcall.plans.phones import contact_phone_normalization


def read(path):
    with open(path, newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def files(spark, **contents):
    return spark.createDataFrame([(path.replace("__", "/") + ".csv", text) for path, text in contents.items()], "path string, content string")


def test_any_two_files_are_merged_in_the_asked_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text('Code,"Full, Name",Town\n0012,Zoe,\n,Ann,X\n0012,Bob,Y\n9,Cy,Z\n', encoding="utf-8")
    (tmp_path / "b.csv").write_text("Id,Town\n0012,T1\n0012,T2\n,T3\n", encoding="utf-8")
    out = str(tmp_path / "out")
    options = ["--keys", "Code", "--right-keys", "Id", "--key-defaults", "none", "--right-key-defaults", "none", "--default", "-", "--sort", "Full, Name", "Town_y"]
    assert jobs.main(["csv_file_merge", "--input", str(tmp_path / "a.csv"), "--right", str(tmp_path / "b.csv"), "--output", out, *options]) == 0
    assert read(f"{out}/merged/merged.csv") == [
        ["Code", "Full, Name", "Town_x", "Id", "Town_y"],
        ["none", "Ann", "X", "none", "T3"],
        ["0012", "Bob", "Y", "0012", "T1"],
        ["0012", "Bob", "Y", "0012", "T2"],
        ["9", "Cy", "Z", "", ""],
        ["0012", "Zoe", "-", "0012", "T1"],
        ["0012", "Zoe", "-", "0012", "T2"],
    ]


def test_rows_are_skipped_after_the_first_file_lost_its_repeats(spark):
    table = files(spark, sql__s__t_1="a\nx\ny\nx\nz\n", sql__s__t_2="b,a\n1,x\n2,x\n3,x\n")
    for skip, first, second in ((0, ["x", "y", "z"], ["x"] * 3), (1, ["y", "z"], ["x"] * 2), (2, ["z"], ["x"])):
        rows = csvsql.sql_over_csv(spark, table, "SELECT * FROM t", skip)
        assert rows.columns == ["a", "b"]
        assert sorted(row.a for row in rows.collect()) == sorted([*first, *second])


def test_fee_balance_is_exact(spark):
    late = "Family Code,Fee\r\nskipped,9\r\nA,0.1\r\nA,0.2\r\n,1.005\r\nB,free\r\n"
    paid = "Family Code,Amount\r\nskipped,9\r\nA,0.30\r\nC,-2.345\r\n"
    table = files(spark, sql__s__late_pickups_1=late, sql__s__q1_payments2026_1=paid)
    found = {tuple(row) for row in csvsql.sql_over_csv(spark, table, csvsql.FAMILY_FEE_BALANCE, 1).collect()}
    money = lambda *values: tuple(map(Decimal, values))
    assert found == {
        ("A", *money("0.30", "0.30", "0.00")),
        (None, *money("1.01", "0.00", "1.01")),
        ("B", *money("0.00", "0.00", "0.00")),
        ("C", *money("0.00", "-2.35", "2.35")),
    }


def test_enrollments_keep_every_column(spark, tmp_path):
    folder = tmp_path / "in" / "school_1"
    folder.mkdir(parents=True)
    text = "School_id,Section_id,Student_id,Note\n1,2,3,x\n1,2,4,\n"
    (folder / "enrollments_20260101.csv").write_text(text, encoding="utf-8")
    out = str(tmp_path / "out")
    jobs.clever_file_conversion_job(spark, None, out, files_folder=str(tmp_path / "in"))
    with open(f"{out}/exports/school_1/enrollments.csv", encoding="utf-8") as file:
        assert file.read() == text


def test_unclear_exam_results_carry_no_address(spark):
    names = [("Ada", "A"), ("Bo", "B"), ("Cy", "C"), (None, "D"), ("bo", "B")]
    columns = [c for c in exams.SCORE_COLUMNS if c != "Schule"]
    scores = spark.createDataFrame([(1, *name, *["5"] * (len(columns) - 2)) for name in names], f"school_id long, {', '.join(f'{c} string' for c in columns)}")
    students = [(1, " Ada ", "A", "s1", "c1", "f1"), (1, "Bo", "B", "s2", "c2", "f1"), (1, "Bo", "B\t", "s3", "c3", "f2"), (2, "Cy", "C", "s4", "c4", "f1")]
    students.append((1, None, "D", "s5", "c5", "f1"))
    known = spark.createDataFrame(students, "school_id long, FirstName string, LastName string, ID string, StudentCode string, FamilyID string")
    parents = spark.createDataFrame(
        [(1, "f1", "p@example.org", None, None)],
        "school_id long, family_id string, PrimaryParentEmail string, SecondaryParentEmail string, TertiaryParentEmail string",
    )
    found = exams.exam_parent_report(scores, known, parents).collect()
    assert {(row.StudentFirstName, row.n_students, row.student_id, row.StudentCode, row.PrimaryParentEmail) for row in found} == {
        ("Ada", 1, "s1", "c1", "p@example.org"),
        *((name, count, None, None, None) for name, count in (("Bo", 2), ("Cy", 0), (None, 0), ("bo", 0))),
    }


def test_a_repeated_contact_keeps_both_numbers(spark):
    rows = [(1, "f", "c", 0, "401 555 0100", None, ""), (1, "f", "c", 1, "401 555 0101", None, ""), (1, "f", "c", 2, "401 555 0101", None, "")]
    contacts = spark.createDataFrame(rows, "school_id long, families_id string, ID string, _pos long, CellPhone string, WorkPhone string, HomePhone string")
    assert sorted(row.raw for row in contact_phone_normalization(contacts).collect()) == ["401 555 0100", "401 555 0101"]

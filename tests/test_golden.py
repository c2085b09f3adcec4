"""Hand-derived cases for the rules' branches, on small tables built here.

All people, addresses and numbers below are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from rollcall.plans import accounts, csvsql, exams, quality, sds
from rollcall.sources.csvtext import parse_csv
from rollcall.sources.html import table_cells_of
from rollcall.sources.schemas import SNAPSHOT_SCHEMAS


def table(spark, name, rows):
    schema = SNAPSHOT_SCHEMAS[name]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def student(id_, school=1, first="Ann", last="Lee", grade="2nd", family="F1", pos=0, details=True, custom=None):
    d = None
    if details:
        d = {"FirstName": first, "LastName": last, "Grade": grade, "ExtID": "X", "DOB": "2015-3-1", "StateID": None,
             "Email": None, "Code": "F000001-1", "HomeroomTeacher": None}
    return {"ID": id_, "school_id": school, "FirstName": first, "LastName": last, "StudentCode": "F000001-1",
            "FamilyID": family, "_pos": pos, "details": d, "custom_fields": custom}


def employee(id_, school=1, position="Teacher", active=1, current=1, manager=None, email="t@example.org", pos=0):
    return {"ID": id_, "school_id": school, "FirstName": "Tom", "LastName": "Ray", "Email1": email,
            "Position": position, "Active": active, "Current": current, "ManagerID": manager or "boss", "_pos": pos}


def contact(id_, family="F1", school=1, primary=1, email="p@example.net", relation="Mother", pos=0, **phones):
    return {"ID": id_, "families_id": family, "school_id": school, "FirstName": "Pat", "LastName": "Lee",
            "Email": email, "Relation": relation, "PrimaryParent": primary, "CellPhone": phones.get("cell"),
            "WorkPhone": phones.get("work"), "HomePhone": phones.get("home"), "_pos": pos}


def family(id_="F1", school=1, students=("S1",), pos=0, code="F000001"):
    return {"ID": id_, "school_id": school, "Code": code, "Name": "Lee Family", "Address": "1 Main St",
            "Address2": None, "City": "Town", "State": "MA", "ZIP": "01234", "student_ids": list(students), "_pos": pos}


def test_invalid_first_phone_gives_null_without_fallback(spark):
    contacts = table(spark, "family_contacts", [contact("C1", cell="123", work="(617) 555-0100")])
    users = sds.sds_users(
        contacts, table(spark, "families", [family()]), table(spark, "students", []), table(spark, "employees", [])
    ).collect()
    assert users[0].phone is None


def test_surname_space_rule(spark):
    rows = [student("1", last="Smith Jones"), student("2", last="von Berg"), student("3", last="Wilde Smith")]
    found = quality.dq_surname_space(table(spark, "students", rows)).collect()
    assert [f.id for f in found] == ["1"]


def test_class_whose_only_student_takes_two_classes_is_empty(spark):
    students = table(spark, "students", [student("S1"), student("S2")])
    classes = table(
        spark,
        "classes",
        [
            {"ID": "K1", "school_id": 1, "Name": "Art", "_pos": 0},
            {"ID": "K2", "school_id": 1, "Name": "Music", "_pos": 1},
            {"ID": "K3", "school_id": 1, "Name": "Chess", "_pos": 2},
        ],
    )
    sc = table(
        spark,
        "student_classes",
        [
            {"students_id": "S1", "ID": "K1", "school_id": 1, "Name": "Art", "_pos": 0},
            {"students_id": "S1", "ID": "K2", "school_id": 1, "Name": "Music", "_pos": 1},
            {"students_id": "S2", "ID": "K3", "school_id": 1, "Name": "Chess", "_pos": 0},
        ],
    )
    empty = {r.id for r in quality.dq_empty_classes(classes, sc, students).collect()}
    assert empty == {"K1", "K2"}
    assert {r.id for r in quality.dq_empty_classes(classes, sc, students, count_all=True).collect()} == set()


def test_account_state_plan(spark):
    students = table(spark, "students", [student("1", first="Ann", last="Lee"), student("2", first="Bo", last="Kim")])
    roster = accounts.student_accounts(students)
    directory = spark.createDataFrame(
        [
            Row(Id="u1", ObjectType="user", UserPrincipalName="ann.lee@students.example.org", DisplayName="A", AccountEnabled=False),
            Row(Id="u2", ObjectType="user", UserPrincipalName="old.one@STUDENTS.example.org", DisplayName="O", AccountEnabled=True),
            Row(Id="u3", ObjectType="user", UserPrincipalName="x.y@example.org", DisplayName="X", AccountEnabled=True),
            Row(Id="g1", ObjectType="group", UserPrincipalName=None, DisplayName="Class 5A", AccountEnabled=None),
        ],
        SNAPSHOT_SCHEMAS["directory_objects"],
    )
    plan = {(r.Id, r.action) for r in accounts.plan_account_state(roster, directory).collect()}
    assert plan == {("u1", "enable"), ("u2", "disable")}
    create = [r.user_principal_name for r in accounts.plan_create_accounts(roster, directory).collect()]
    assert create == ["bo.kim@students.example.org"]
    with pytest.raises(ValueError):
        accounts.plan_group_deletes(directory, "")
    assert [r.Id for r in accounts.plan_group_deletes(directory, "Class ").collect()] == ["g1"]


def test_planning_again_after_applying_is_empty(spark):
    students = table(spark, "students", [student("1"), student("2", first="Bo", last="Kim")])
    roster = accounts.student_accounts(students)
    directory = spark.createDataFrame([], SNAPSHOT_SCHEMAS["directory_objects"])
    created = accounts.plan_create_accounts(roster, directory).collect()
    applied = spark.createDataFrame(
        [Row(Id=f"n{i}", ObjectType="user", UserPrincipalName=r.user_principal_name, DisplayName=r.display_name,
             AccountEnabled=True) for i, r in enumerate(created)],
        SNAPSHOT_SCHEMAS["directory_objects"],
    )
    assert accounts.plan_create_accounts(roster, applied).count() == 0
    assert accounts.plan_account_state(roster, applied).count() == 0


def test_empty_roster_is_an_error(spark):
    roster = accounts.student_accounts(table(spark, "students", []))
    directory = spark.createDataFrame([], SNAPSHOT_SCHEMAS["directory_objects"])
    with pytest.raises(accounts.EmptyRosterError):
        accounts.plan_password_resets(roster, directory)


def test_merge_null_keys_match_each_other(spark):
    left = spark.createDataFrame([(None, "a")], "k string, x string")
    right = spark.createDataFrame([(None, 1.0), (None, 2.0)], "k string, y double")
    assert csvsql.csv_merge(left, right, ["k"], how="inner").count() == 2
    assert csvsql.csv_merge(left, right, ["k"], how="left").count() == 2


def test_table_names_of_dated_exports(spark):
    files = spark.createDataFrame(
        [
            ("sql/s/orders_01-02-2024-101500.csv", "a,b\r\n1,2\r\n1,2\r\n", None),
            ("sql/s/q1_sales2024.csv", "Col A\r\nx\r\n", None),
        ],
        SNAPSHOT_SCHEMAS["report_files"],
    )
    rows = csvsql.csv_batch_ingest(files).collect()
    assert {r.table_name for r in rows} == {"orders", "q1_sales"}
    assert {r.column for r in rows if r.table_name == "q1_sales"} == {"ColA"}
    assert len([r for r in rows if r.table_name == "orders"]) == 2


def test_csv_parsing_quotes_and_line_breaks(spark):
    content = 'A,B\r\n"x, y","say ""hi"""\r\n"two\r\nlines",\r\n'
    files = spark.createDataFrame([("f.csv", content, None)], SNAPSHOT_SCHEMAS["report_files"])
    rows = parse_csv(files).orderBy("row_no").collect()
    assert [r.fields for r in rows] == [["x, y", 'say "hi"'], ["two\r\nlines", None]]


def test_html_cells_expand_spans_and_nested_tables():
    html = (
        "<table><tr><th colspan='2'>H</th></tr><tr><td rowspan='2'>a</td><td>b &amp; c"
        "<table><tr><td>inner</td></tr></table></td></tr><tr><td>d</td></tr></table>"
    )
    cells = table_cells_of(html)
    assert (0, 0, 0, True, "H") in cells and (0, 0, 1, True, "H") in cells
    assert (0, 2, 0, False, "a") in cells and (0, 2, 1, False, "d") in cells
    assert (1, 0, 0, False, "inner") in cells
    assert (0, 1, 1, False, "b & c") in cells


def test_raw_exam_scores(spark):
    filler = "".join(f"<table><tr><td>{i}</td></tr></table>" for i in range(7))
    results = (
        "<table><tr><th colspan='2'>Student data</th><th colspan='3'>Scores</th></tr>"
        "<tr><th>Student</th><th>Points (of 100)</th><th>Reading x</th><th>Listening y</th><th>2024 Level 2 Exam</th></tr>"
        "<tr><td>Lee, Ann</td><td>80</td><td>42/50</td><td>absent</td><td></td></tr>"
        "<tr><td>Kim</td><td>0</td><td>1/2/3</td><td>7/50</td><td></td></tr></table>"
    )
    files = spark.createDataFrame(
        [("exams/s/raw/r.html", "<html>" + filler + results + "</html>", None)], SNAPSHOT_SCHEMAS["report_files"]
    )
    rows = {r.row_no: r for r in exams.exam_scores_raw(files).collect()}
    assert (rows[1].StudentLastName, rows[1].StudentFirstName, rows[1].Reading, rows[1].Listening_and_Viewing) == (
        "Lee",
        "Ann",
        "42",
        "0",
    )
    assert rows[1].Level == "2" and rows[1].Points_out_of_100 == "80"
    assert (rows[2].StudentLastName, rows[2].StudentFirstName, rows[2].Reading) == ("Kim", None, "0")

"""Jobs write the files their consumers expect, and agree with the queries."""

from __future__ import annotations

import csv
import glob
import os

from pyspark.sql import functions as F

from rollcall import jobs, queries
from rollcall.plans import exams


def _read_csv(path):
    with open(path, newline="", encoding="utf-8") as fh:
        return list(csv.reader(fh))


def test_sds_feed_export_writes_one_file_per_school_and_feed(spark, small_dir, out_dir):
    counts = {(r.school_id, r.feed): r.rows for r in jobs.sds_feed_export_job(spark, small_dir, out_dir).collect()}
    expected = {(r.school_id, r.feed): r.rows for r in queries.sds_feed_export(spark, small_dir).collect()}
    assert counts == expected
    for (school, feed), rows in counts.items():
        path = os.path.join(out_dir, f"school_{school}", f"{feed}.csv")
        lines = _read_csv(path)
        assert len(lines) == rows + 1
    users = _read_csv(glob.glob(os.path.join(out_dir, "school_*", "users.csv"))[0])
    assert users[0] == [
        "sourcedId",
        "username",
        "familyName",
        "givenName",
        "activeDirectoryMatchId",
        "email",
        "phone",
        "sms",
        "userNumber",
    ]
    sessions = _read_csv(glob.glob(os.path.join(out_dir, "school_*", "academicSessions.csv"))[0])
    assert len(sessions[1][4]) == 10 and sessions[1][4][4] == "-"


def test_csv_keeps_padding_and_quotes_minimally(spark, small_dir, out_dir):
    jobs.sds_feed_export_job(spark, small_dir, out_dir)
    raw = open(glob.glob(os.path.join(out_dir, "school_*", "users.csv"))[0], encoding="utf-8").read()
    assert raw.startswith("sourcedId,username,")
    assert '\\"' not in raw


def test_clever_export_sorted_and_dated(spark, small_dir, out_dir):
    jobs.clever_feed_export_job(spark, small_dir, out_dir)
    for path in glob.glob(os.path.join(out_dir, "school_*", "students.csv")):
        rows = _read_csv(path)
        ids = [r[0] for r in rows[1:]]
        assert ids == sorted(ids)
        dob = [r[4] for r in rows[1:] if r[4]]
        assert all(len(d) == 10 and d[2] == "/" and d[5] == "/" for d in dob)
    user = _read_csv(glob.glob(os.path.join(out_dir, "school_*", "user.csv"))[0])
    assert user[0] == ["Email", "First Name", "Last Name", "Phone", "SIS ID"]


def test_file_conversion_and_exam_jobs(spark, small_dir, out_dir):
    counts = jobs.clever_file_conversion_job(spark, small_dir, out_dir).collect()
    assert {r.file for r in counts} == {"schools", "teachers", "enrollments", "sections", "students", "user", "guardianrelationship"}
    assert _read_csv(os.path.join(out_dir, "exports", "school_10000", "teachers.csv")) == [["Teacher_id", "School_id", "Teacher_email", "Username", "Title", "Last_name", "First_name"]]
    teacher_files = glob.glob(os.path.join(out_dir, "exports", "school_*", "sections.csv"))
    assert teacher_files
    assert _read_csv(teacher_files[0])[0][-1] == "Status"
    exam_out = out_dir + "-exams"
    jobs.exam_scores_conversion_job(spark, small_dir, exam_out)
    scores = _read_csv(os.path.join(exam_out, "exams", "scores.csv"))
    assert scores[0] == list(exams.SCORE_COLUMNS)


def test_snapshot_load_round_trip_and_reuse(spark, small_dir, out_dir):
    stored = jobs.entity_snapshot_load_job(spark, small_dir, out_dir, keep_going=True)
    n = stored.count()
    assert n == queries.entity_snapshot_load(spark, small_dir).count()
    students = spark.read.parquet(os.path.join(out_dir, "students.parquet"))
    assert set(students.columns) >= {"ID", "school_id", "FirstName", "_pos"}
    assert students.where(F.col("ID").isNull()).count() == 0
    again = jobs.entity_snapshot_load_job(spark, small_dir, out_dir)
    assert again.count() == n


def test_account_sync_job_writes_roster_and_plan(spark, small_dir, out_dir):
    plan = jobs.student_account_sync_job(spark, small_dir, out_dir)
    files = glob.glob(os.path.join(out_dir, "roster", "school_*", "students.csv"))
    assert files and all(_read_csv(f)[0] == ["EmailAddress", "SourceId", "LastName", "FirstName"] for f in files)
    assert sum(len(_read_csv(f)) - 1 for f in files) == queries.student_accounts(spark, small_dir).count()
    assert plan.count() == spark.read.parquet(os.path.join(out_dir, "plan")).count()


def test_feed_writer_round_trips_awkward_text(spark, tmp_path):
    """Made-up values with commas, quotes, line breaks and padding survive the CSV writer."""
    from rollcall.sources.csv_sink import write_group_csv

    values = ["plain", "a,b", 'say "hi"', "two\nlines", "  padded  ", "", None, "Müller; Ölçü"]
    df = spark.createDataFrame([(1, i, v) for i, v in enumerate(values)], "school_id bigint, n int, v string")
    out = str(tmp_path / "feeds")
    write_group_csv(df, out, "t", "school_id", ["n", "v"], sort_cols=["n"])
    rows = _read_csv(os.path.join(out, "school_1", "t.csv"))
    assert rows[0] == ["n", "v"]
    assert [r[1] for r in rows[1:]] == [v if v is not None else "" for v in values]
    raw = open(os.path.join(out, "school_1", "t.csv"), encoding="utf-8").read()
    assert "0,plain\n" in raw and '"a,b"' in raw and '"say ""hi"""' in raw


def test_group_written_by_several_tasks_is_one_sorted_file(spark, tmp_path):
    from rollcall.sources.csv_sink import write_group_csv

    df = spark.range(0, 2000).selectExpr("if(id % 20 = 0, 'b c/', 'a%/') AS folder", "CAST(1999 - id AS INT) AS n", "id % 3 AS part")
    out = str(tmp_path / "new feeds")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_group_csv(df, out, "t", "folder", ["n"], sort_cols=["part", "n"], group_dir="{}")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sorted(os.listdir(out)) == ["a%", "b c"]
    for folder, wanted in (("a%", range(0, 2000)), ("b c", range(0, 2000, 20))):
        assert [f for f in os.listdir(os.path.join(out, folder)) if not f.startswith(".")] == ["t.csv"]
        ids = [i for i in wanted if folder == "b c" or i % 20]
        rows = _read_csv(os.path.join(out, folder, "t.csv"))
        assert rows == [["n"], *[[str(1999 - i)] for i in sorted(ids, key=lambda i: (i % 3, 1999 - i))]]


def test_only_the_ends_of_tasks_are_left_to_be_put_together(spark, tmp_path):
    """However many groups there are, tasks finish all but their first and last one themselves."""
    from rollcall.sources.csv_sink import file_manifest, write_groups

    lines = spark.range(0, 300, 1, 3).selectExpr("CAST(id DIV 2 AS STRING) AS g", "concat(id, ',\"a\n\"') AS line")
    (tmp_path / "stage").mkdir()
    ends = write_groups(lines, tmp_path.as_uri(), (tmp_path / "stage").as_uri(), "school_{}/t.csv", "n,v\n").collect()
    assert sorted((row.task, row.target) for row in ends) == [(t, f"school_{g}/t.csv") for t, g in ((0, 0), (0, 49), (1, 50), (1, 99), (2, 100), (2, 149))]
    assert (tmp_path / "school_7" / "t.csv").read_text() == 'n,v\n14,"a\n"\n15,"a\n"\n'
    found = {row.school_id: (row.file_name, row.rows, row.bytes) for row in file_manifest(spark, str(tmp_path)).where("school_id IS NOT NULL").collect()}
    assert len(found) == 144 and found[7] == ("t.csv", 2, 20)


def test_missing_values_and_groups_are_written(spark, tmp_path):
    from rollcall.sources.csv_sink import write_group_csv

    df = spark.createDataFrame([(1, None), (1, ""), (1, "a"), (None, "b")], "school_id bigint, v string")
    write_group_csv(df, str(tmp_path), "t", "school_id", ["v"], sort_cols=["v"])
    assert (tmp_path / "school_1" / "t.csv").read_text() == "v\n\na\n\n"
    assert (tmp_path / "school___HIVE_DEFAULT_PARTITION__" / "t.csv").read_text() == "v\nb\n"


def test_a_reload_is_what_later_runs_use_and_pages_stay_apart(spark, tmp_path):
    """Made-up responses: two pages of students, then a reload in which one name has changed."""
    from rollcall.sources.schemas import SNAPSHOT_SCHEMAS
    from rollcall.sources.snapshot import Snapshot

    def land(name, second):
        fields = [f.name for f in SNAPSHOT_SCHEMAS["api_responses"].fields]
        rows = [
            {"response_id": i, "school_id": 1, "entity": "students", "url": f"/students?page={i}", "status": 200, "body": body}
            for i, body in enumerate(['[{"ID": "1", "FirstName": "Ada"}]', f'[{{"ID": "2", "FirstName": "{second}"}}]'])
        ]
        data = [tuple(row.get(field) for field in fields) for row in rows]
        folder = str(tmp_path / name)
        spark.createDataFrame(data, SNAPSHOT_SCHEMAS["api_responses"]).write.parquet(f"{folder}/api_responses.parquet")
        return folder

    def names():
        return sorted(row.FirstName for row in Snapshot(spark, out).students.collect())

    out = str(tmp_path / "snapshot")
    jobs.entity_snapshot_load_job(spark, land("old", "Bo"), out)
    assert names() == ["Ada", "Bo"]
    new = land("new", "Cy")
    jobs.entity_snapshot_load_job(spark, new, out)
    assert names() == ["Ada", "Bo"]
    jobs.entity_snapshot_load_job(spark, new, out, reload=True)
    assert names() == ["Ada", "Cy"]
    again = jobs.entity_snapshot_load_job(spark, new, out)
    assert {row.value for row in again.where("field = 'FirstName'").collect()} == {"Ada", "Cy"}


def test_command_line(spark, small_dir, tmp_path):
    out = str(tmp_path / "plans")
    assert jobs.main(["account_plans", "--input", small_dir, "--output", out, "--group-prefix", "Class "]) == 0
    assert sorted(os.listdir(out)) == ["account_state", "create_accounts", "group_deletes", "password_resets"]
    sql_out = str(tmp_path / "sql")
    statement = "SELECT Status, COUNT(*) AS n FROM attendance GROUP BY Status"
    assert jobs.main(["sql_over_csv", "--input", small_dir, "--output", sql_out, "--query", statement]) == 0
    result = spark.read.option("header", True).csv(os.path.join(sql_out, "result"))
    assert result.columns == ["Status", "n"]
    assert sum(int(r.n) for r in result.collect()) == queries.sql_over_csv(spark, small_dir).agg({"n": "sum"}).first()[0]


def test_exam_school_name_option(spark, small_dir, tmp_path):
    out = str(tmp_path / "exams")
    args = ["exam_scores_conversion", "--input", small_dir, "--output", out, "--exam-school-name", "Test School"]
    assert jobs.main(args) == 0
    rows = _read_csv(os.path.join(out, "exams", "scores.csv"))
    assert rows[1:] and all(r[-1] == "Test School" for r in rows[1:])

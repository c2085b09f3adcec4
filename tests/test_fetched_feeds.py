"""Loading all entities, previewing an upload, and the files of a feed export."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from rollcall import jobs
from rollcall.plans.sds import sds_feeds
from rollcall.plans.updates import FEED_KEYS, feed_upload_changes, updated_snapshot
from rollcall.sources.schemas import SNAPSHOT_SCHEMAS
from rollcall.sources.snapshot import Snapshot


def landed(spark, responses):
    """Made-up responses: (entity, parent, body), a body of None being an empty answer."""
    fields = SNAPSHOT_SCHEMAS["api_responses"].fieldNames()
    rows = []
    for i, (entity, parent, body) in enumerate(responses):
        row = {"response_id": i, "school_id": 1, "entity": entity, "parent_id": parent, "url": f"/{entity}/{parent}/{i}"}
        rows.append({**row, "status": 204 if body is None else 200, "body": body if body is None or isinstance(body, str) else json.dumps(body)})
    return spark.createDataFrame([tuple(row.get(name) for name in fields) for row in rows], SNAPSHOT_SCHEMAS["api_responses"])


def one_school(snap):
    """The smallest school with a teacher."""
    teaching = snap.employees.where("Position = 'Teacher' AND Active = 1 AND Current = 1").select("school_id")
    return snap.students.join(teaching, "school_id", "left_semi").groupBy("school_id").count().orderBy("count").first().school_id


def records(table, school, *nested):
    rows = table.where(F.col("school_id") == school).drop("school_id", "_pos", *nested).orderBy("ID").collect()
    return [row.asDict() for row in rows]


def test_an_unchanged_fetch_changes_no_feed_and_a_changed_one_what_differs(spark, small_dir):
    snap = Snapshot(spark, small_dir)
    school = one_school(snap)
    students = records(snap.students, school, "details", "custom_fields")
    employees = records(snap.employees, school)
    fetch = lambda *responses: landed(spark, responses).withColumn("school_id", F.lit(school).cast("long"))
    same = fetch(("students", None, students), ("employees", None, employees), ("families", None, "no json"), ("family_contacts", None, []))
    assert feed_upload_changes(snap, same).count() == 0
    gone, teacher = students[0]["ID"], next(e for e in employees if e["Position"] == "Teacher" and e["Active"] == e["Current"] == 1)
    changed = [{**e, "LastName": "Newname"} if e["ID"] == teacher["ID"] else {"ID": e["ID"]} for e in employees]
    later = fetch(("students", None, students[1:]), ("employees", None, changed))
    found = {(row.feed, row.id): (row.change, row.changed_columns) for row in feed_upload_changes(snap, later).collect()}
    before, after = sds_feeds(snap), sds_feeds(updated_snapshot(snap, later))
    wanted = {}
    for feed, keys in FEED_KEYS.items():
        columns = [c for c in before[feed].columns if c not in ("school_id", *keys)]
        old, new = ({tuple(row[k] for k in ("school_id", *keys)): row for row in side[feed].collect()} for side in (before, after))
        for key in old.keys() | new.keys():
            if key not in new or key not in old:
                wanted[feed, "|".join(key[1:])] = ("added" if key in new else "removed", None)
            elif differing := [c for c in columns if old[key][c] != new[key][c]]:
                wanted[feed, "|".join(key[1:])] = ("changed", differing)
    assert found == wanted and "familyName" in found["users", teacher["ID"]][1]
    assert gone not in {row.ID for row in updated_snapshot(snap, later).students.where(F.col("school_id") == school).collect()}


def test_contacts_go_with_their_removed_families(spark, small_dir):
    snap = Snapshot(spark, small_dir)
    school = one_school(snap)
    later = landed(spark, [("families", None, None)]).withColumn("school_id", F.lit(school).cast("long"))
    updated = updated_snapshot(snap, later)
    families = snap.families.where(F.col("school_id") == school).select(F.col("ID").alias("families_id"))
    assert snap.family_contacts.join(families, "families_id").count() > 0
    assert updated.family_contacts.join(families, "families_id").count() == 0


def test_responses_are_parsed_once_for_all_feeds(spark, small_dir):
    snap = Snapshot(spark, small_dir)
    plan = feed_upload_changes(snap, snap.api_responses)._jdf.queryExecution().optimizedPlan().toString()
    assert "from_json" not in plan and "api_responses" not in plan and "body#" not in plan


@pytest.fixture(scope="module")
def manifest(spark, small_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("feeds") / "out")
    return folder, jobs.feed_file_manifest_job(spark, small_dir, folder).collect()


def test_manifest_tells_what_the_files_hold(spark, small_dir, manifest):
    folder, rows = manifest
    assert len({(row.layout, row.school_id, row.feed) for row in rows}) == len(rows)
    for row in rows:
        assert os.path.getsize(f"{folder}/{row.layout}/school_{row.school_id}/{row.file_name}") == row.bytes
    assert spark.read.parquet(f"{folder}/_reports/differing_files").count() == 0


def test_file_sizes_follow_from_the_rows(spark, small_dir, manifest):
    """A field is quoted only if it holds a comma, a quotation mark or a line break."""
    found = {(row.school_id, row.feed): row.bytes for row in manifest[1] if row.layout == "sds"}

    def size(value):
        text = "" if value is None else str(value)
        quoted = any(sign in text for sign in ',"\r\n')
        return len(text.encode()) + (2 + text.count('"') if quoted else 0)

    expected: dict = {}
    for feed, df in sds_feeds(Snapshot(spark, small_dir)).items():
        header = len(",".join(c for c in df.columns if c != "school_id")) + 1
        for row in df.collect():
            key = (row.school_id, feed)
            expected[key] = expected.get(key, header) + sum(size(v) + 1 for c, v in row.asDict().items() if c != "school_id")
    assert found == expected

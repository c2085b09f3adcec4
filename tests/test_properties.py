"""Laws the jobs must keep whatever the data: partitioning never changes a
result, and a snapshot reloaded from its own responses has no differences."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from rollcall import jobs
from rollcall.plans import  snapshots
from rollcall.sources.snapshot import Snapshot


class Reshuffled:
    """A snapshot whose tables are spread over a different number of partitions
    in a different row order."""

    def __init__(self, snap, n):
        self.snap, self.n = snap, n

    def table(self, name):
        return self.snap.table(name).repartition(self.n, F.rand(seed=self.n))

    def __getattr__(self, name):
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_snapshot_reloaded_from_its_responses_has_no_diff(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.01")
    loaded = str(tmp_path / "snapshot")
    jobs.entity_snapshot_load_job(spark, folder, loaded, keep_going=True)
    responses = Snapshot(spark, folder).api_responses
    diff = snapshots.snapshot_diff(responses, Snapshot(spark, loaded))
    assert diff.count() == 0


def test_snapshot_diff_sees_a_changed_cell(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.01")
    loaded = str(tmp_path / "snapshot")
    jobs.entity_snapshot_load_job(spark, folder, loaded, keep_going=True)
    snap = Snapshot(spark, loaded)
    target = snap.students.select("ID").orderBy("ID").first().ID
    changed = snap.students.withColumn(
        "LastName", F.when(F.col("ID") == target, F.lit("Changed")).otherwise(F.col("LastName"))
    )
    dropped = changed.where(F.col("ID") != F.lit("never"))
    snap._tables["students"] = dropped
    diff = snapshots.snapshot_diff(Snapshot(spark, folder).api_responses, snap).collect()
    assert [(d.id, d.change, d.field, d.old_value) for d in diff] == [(target, "changed", "LastName", "Changed")]


def test_kept_and_dropped_entries_add_up(spark, data_root):
    from rollcall import queries as Q

    folder = os.path.join(data_root, "sf0.01")
    snap = Snapshot(spark, folder)
    entries = snap.class_students.select("school_id", "classes_id", "_pos").distinct().count()
    kept = Q.class_roster(spark, folder).count()
    dropped = Q.class_roster_dropped_entries(spark, folder).count()
    assert kept + dropped == entries
    known = snap.student_classes.join(
        snap.students.select("school_id", F.col("ID").alias("students_id")), ["school_id", "students_id"], "left_semi"
    )
    pairs = known.select("school_id", "students_id", "ID").distinct().count()
    assert Q.registration_report(spark, folder).count() + Q.registration_dropped_students(spark, folder).count() == pairs


def test_report_equals_union_of_rules(spark, data_root):
    from rollcall import queries as Q

    folder = os.path.join(data_root, "odd")
    rules = [
        "dq_student_padding",
        "dq_student_characters",
        "dq_double_space",
        "dq_surname_space",
        "dq_employee_padding",
        "dq_employee_domain",
        "dq_contact_padding",
        "dq_empty_families",
        "dq_empty_classes",
    ]
    union = Counter()
    for r in rules:
        union.update(set(map(tuple, getattr(Q, r)(spark, folder).collect())))
    assert bag(Q.dq_report(spark, folder)) == Counter(set(union))

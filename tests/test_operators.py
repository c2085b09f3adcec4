"""Defaults for nulls and the fetch operator, on small tables built here.

The rows and the fetch function below are made up for the tests.
"""

from __future__ import annotations

import json

from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.functions.codes import staff_role
from rollcall.operators.columns import fill_defaults


def test_fill_defaults_keeps_numeric_columns(spark):
    df = spark.createDataFrame([(None, None, None)], "k string, n bigint, d double")
    row = fill_defaults(df, {"k": "none"}, general_default="x").first()
    assert (row.k, row.n, row.d) == ("none", "x", "x")
    row = fill_defaults(df, {}, general_default=0).first()
    assert (row.k, row.n, row.d) == ("0", 0, 0.0)


def test_staff_role(spark):
    df = spark.createDataFrame([(" Teacher ",), ("Substitute",), (None,), ("Office",)], "p string")
    assert [r[0] for r in df.select(staff_role("p")).collect()] == ["teacher", "substitute", "teacher", "other"]


def test_api_source_reads_one_partition_per_school(spark):
    """The fetch function and documents below are made up for the test."""
    from rollcall.plans.snapshots import entity_snapshot_records
    from rollcall.sources.api_source import register_api_source

    def fetch(url):
        if url.endswith("/Students"):
            return 200, json.dumps([{"ID": "s" + url.split("/")[2], "FirstName": "Ann"}])
        if url.startswith("/School/") and url.count("/") == 2:
            return 200, json.dumps({"ID": int(url.split("/")[2]), "Name": "School " + url.split("/")[2]})
        return 204, None

    fmt = register_api_source(spark, fetch)
    df = spark.read.format(fmt).option("schools", "1,2,3").option("entities", "school,students,years").load()
    assert df.rdd.getNumPartitions() == 3
    rows = df.collect()
    assert len(rows) == 9 and {r.status for r in rows} == {200, 204}
    records = entity_snapshot_records(df.withColumn("response_id", F.monotonically_increasing_id()).withColumn(
        "fetched_at", F.current_timestamp()
    ))
    names = {(r.school_id, r.value) for r in records.where("entity = 'school' AND field = 'Name'").collect()}
    assert names == {(1, "School 1"), (2, "School 2"), (3, "School 3")}


def test_fetch_and_land_then_load(spark, tmp_path):
    """A made-up in-process API: two schools, one family each, one contact."""
    from rollcall.plans.snapshots import entity_snapshot_records
    from rollcall.sources.api_source import fetch_and_land

    def fetch(url):
        parts = url.split("/")
        if url.endswith("/Families"):
            return 200, json.dumps([{"ID": "f" + parts[2], "Code": "F0000" + parts[2]}])
        if url.startswith("/Family/") and url.endswith("/Contacts"):
            return 200, json.dumps([{"ID": "c-" + parts[2], "FirstName": "Pat"}])
        if url.startswith("/School/") and len(parts) == 3:
            return 200, json.dumps({"ID": int(parts[2]), "Name": "School " + parts[2]})
        return 204, None

    landed = fetch_and_land(spark, [1, 2], fetch, str(tmp_path / "landing"), parallelism=2)
    contacts = landed.where("entity = 'family_contacts'").select("parent_id", "url", "status").collect()
    assert sorted((r.parent_id, r.url, r.status) for r in contacts) == [
        ("f1", "/Family/f1/Contacts", 200),
        ("f2", "/Family/f2/Contacts", 200),
    ]
    records = entity_snapshot_records(landed).where("entity = 'family_contacts' AND field = 'ID'").collect()
    assert sorted(r.value for r in records) == ["c-f1", "c-f2"]

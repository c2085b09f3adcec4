"""Value spans against a plain walk over the fetches, and conversions with each school's own settings."""

from __future__ import annotations

import json
import os
import random
import re
from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from rollcall import jobs
from rollcall.config import DEFAULT
from rollcall.plans.conversion import converted_files
from rollcall.plans.history import record_history, records_at
from rollcall.plans.school_settings import SETTINGS, converted_rows, school_settings_conversion, schools_without_settings
from rollcall.sources.files import report_files
from rollcall.sources.schemas import SNAPSHOT_SCHEMAS

START = datetime(2026, 9, 1)
RESPONSES = SNAPSHOT_SCHEMAS["api_responses"]


def made_responses(count: int = 120) -> list[dict]:
    """Made-up fetches of three URLs: records come, go, change and repeat; some fetches fail or hold no JSON."""
    draw, rows = random.Random(5), []
    for i in range(count):
        records = [
            {"ID": draw.choice(["1", "2", "3", None]), "Name": draw.choice(["Ann", "Ben", None]), **({"Age": draw.choice([7, 8])} if draw.random() < 0.7 else {})}
            for _ in range(draw.randrange(4))
        ]
        at = START + timedelta(hours=draw.randrange(40))
        body = draw.choice([json.dumps(records)] * 8 + [None, "<html>", "[{", "7"])
        status = draw.choice([200] * 8 + [204, 500])
        row = {"response_id": i, "school_id": 1, "entity": "students", "url": f"/u{draw.randrange(3)}", "status": status, "body": body, "fetched_at": at, "landed_at": at}
        rows.append({name: row.get(name) for name in RESPONSES.fieldNames()})
    return rows


def records_by_fetch(rows: list[dict]) -> dict:
    """For each URL and time of a readable fetch, the fields of each record as text."""
    found: dict = {}
    for row in sorted(rows, key=lambda r: r["response_id"]):
        try:
            records = [] if row["status"] == 204 else json.loads(row["body"] or "")
        except ValueError:
            continue
        if row["status"] in (200, 204):
            named = [r for r in records if r["ID"] is not None] if isinstance(records, list) else []
            fields = {r["ID"]: {k: v if v is None else str(v) for k, v in r.items()} for r in named}
            found.setdefault(row["url"], {})[row["fetched_at"]] = fields
    return found


def plain_spans(fetches: dict) -> list[tuple]:
    spans = []
    for url, by_time in fetches.items():
        running: dict = {}
        for at in sorted(by_time):
            now = {(key, field): value for key, record in by_time[at].items() for field, value in record.items()}
            for cell, (value, since) in list(running.items()):
                if cell not in now or now[cell] != value:
                    spans.append((url, *cell, value, since, at))
                    del running[cell]
            for cell, value in now.items():
                running.setdefault(cell, (value, at))
        spans += [(url, *cell, value, since, None) for cell, (value, since) in running.items()]
    return sorted(spans, key=str)


def test_spans_match_a_walk_over_the_fetches(spark):
    rows = made_responses()
    expected = plain_spans(records_by_fetch(rows))
    for seed in (1, 2):
        random.Random(seed).shuffle(rows)
        landed = spark.createDataFrame([tuple(row.values()) for row in rows], RESPONSES).repartition(5)
        found = record_history(landed).select("url", "id", "field", "value", "valid_from", "valid_to").collect()
        assert sorted(map(tuple, found), key=str) == expected


def test_records_of_any_time_are_rebuilt(spark):
    rows = made_responses()
    fetches = records_by_fetch(rows)
    history = record_history(spark.createDataFrame([tuple(row.values()) for row in rows], RESPONSES)).cache()
    for hours in (-1, 0, 11.5, 25, 100):
        time = START + timedelta(hours=hours)
        expected = {}
        for url, by_time in fetches.items():
            last = max((at for at in by_time if at <= time), default=None)
            expected.update({(url, key): record for key, record in by_time.get(last, {}).items()})
        assert {(row["url"], row["id"]): row["record"] for row in records_at(history, time).collect()} == expected
    history.unpersist()


def test_no_fetches_give_no_history(spark):
    assert record_history(spark.createDataFrame([], RESPONSES)).count() == 0


def test_history_job_writes_spans_and_records(spark, small_dir, out_dir):
    spans = jobs.record_history_job(spark, small_dir, out_dir, datetime(2100, 1, 1))
    assert spans.where("valid_to is null").select("url", "id").distinct().count() == spark.read.parquet(f"{out_dir}/records").count() > 0


SETTINGS_SCHEMA = "school_id long, student_domain string, staff_domain string, school_number string, principal_email string"


def own_settings(school: int) -> tuple:
    return school, f"@p{school}.example.net", f"@t{school}.example.net", f"N{school}", f"head{school}@example.org"


@pytest.fixture(scope="module")
def exports(spark, data_root, tmp_path_factory):
    """Folder with the exported files of one school, repeated for two made-up ones, and the IDs of all three."""
    files = report_files(spark, os.path.join(data_root, "sf0.01")).where("path like 'exports/school_10000/%'")
    schools = [10000, 77, 78]
    folder = str(tmp_path_factory.mktemp("exports"))
    copies = [files.withColumn("path", F.replace("path", F.lit("10000"), F.lit(str(school)))) for school in schools]
    copies[0].union(copies[1]).union(copies[2]).write.parquet(f"{folder}/report_files.parquet")
    return folder, schools


def test_each_school_is_converted_with_its_own_settings(spark, exports):
    files, schools = report_files(spark, exports[0]), exports[1]
    settings = spark.createDataFrame([own_settings(school) for school in schools], SETTINGS_SCHEMA)
    found = school_settings_conversion(files, settings).cache()
    for school in schools:
        own = files.where(files["path"].startswith(f"exports/school_{school}/"))
        cfg = replace(DEFAULT, **dict(zip(SETTINGS, own_settings(school)[1:])))
        expected = converted_rows(converted_files(own, cfg))
        rows = found.where(f"school_id = {school}")
        assert rows.exceptAll(expected).count() == expected.exceptAll(rows).count() == 0 < rows.count()
    found.unpersist()


def test_unclear_settings_convert_nothing(spark, exports):
    files, schools = report_files(spark, exports[0]), exports[1]
    first, second, *rest = schools
    unclear = [own_settings(first), (first, *own_settings(second)[1:]), (second, None, *own_settings(second)[2:])]
    settings = spark.createDataFrame(unclear, SETTINGS_SCHEMA)
    assert school_settings_conversion(files, settings).count() == 0
    problems = {row["school_id"]: row["problem"] for row in schools_without_settings(files, settings).collect()}
    assert problems == {first: "incomplete or several", second: "incomplete or several", **dict.fromkeys(rest, "missing")}


def test_settings_job_writes_files_of_known_schools_only(spark, exports, tmp_path):
    school, other = exports[1][:2]
    spark.createDataFrame([own_settings(school)] * 2, SETTINGS_SCHEMA).write.parquet(str(tmp_path / "settings"))
    out = tmp_path / "out"
    jobs.school_settings_conversion_job(spark, exports[0], str(tmp_path / "settings"), str(out))
    assert len(list((out / "exports" / f"school_{school}").glob("*.csv"))) == 7
    assert not (out / "exports" / f"school_{other}").exists()
    assert f"head{school}@example.org" in (out / "exports" / f"school_{school}" / "schools.csv").read_text()
    assert other in {row["school_id"] for row in spark.read.parquet(str(out / "_reports" / "without_settings")).collect()}


def test_tasks_sort_a_limited_number_of_records(spark, monkeypatch):
    """Made-up fetches: the records are dealt into more parts when there are more of them."""
    from rollcall.plans import history

    monkeypatch.setattr(history, "TASK_RECORDS", 10)
    responses = spark.createDataFrame([tuple(row.values()) for row in made_responses()], RESPONSES)
    plan = record_history(responses)._jdf.queryExecution().executedPlan().toString()
    [parts] = {int(n) for n in re.findall(r"hashpartitioning\(url#\d+, id#\d+, (\d+)\), REPARTITION_BY_NUM", plan)}
    assert parts == 7  # for 60 to 69 records in the fetches that count

"""Job entry points: read an input location, compute, write to a new output location.

Run as `python -m rollcall <job> --input <folder> --output <new folder>`.
The input folder holds the snapshot tables (`<table>.parquet`); jobs over
exported files read `report_files` from it, or a real folder with
`--files-folder`. Outputs are written into a folder that must not exist yet,
so a rerun never mixes with an old result.
"""

from __future__ import annotations

import argparse
import os
import sys
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.config import DEFAULT, RosterConfig
from rollcall.plans import (
    accounts,
    checks,
    clever,
    conversion,
    csvsql,
    exams,
    history,
    households,
    quality,
    registration,
    resume,
    roster,
    school_settings,
    sds,
    updates,
)
from rollcall.plans.snapshots import load_snapshot
from rollcall.functions.text import strip
from rollcall.session import build_session, shared_dir
from rollcall.sources.api import failed_urls
from rollcall.sources.csv_sink import file_manifest, write_group_csv, write_table
from rollcall.sources.entities import LOADED_TABLES
from rollcall.sources.files import files_from_folder, report_files
from rollcall.sources.snapshot import Snapshot, current_snapshot, new_version, publish_version, table_path, version_path
from rollcall.streaming import responses as streams


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def _cardinality(snap: Snapshot) -> DataFrame:
    return checks.school_cardinality_check(snap.schools, snap.employees, snap.students, snap.families, snap.classes)


def sds_feed_export_job(
    spark: SparkSession, input_dir: str, output_dir: str, cfg: RosterConfig = DEFAULT, strict: bool = False
) -> DataFrame:
    """Eight SDS 2.1 CSV files per school; schools failing the one-school-row
    check are listed in `_reports/school_cardinality` and get no orgs file.
    With `strict`, such a school fails the run before anything is written."""
    snap = Snapshot(spark, input_dir)
    if strict:
        checks.require_single_school_records(_cardinality(snap))
    counts = []
    for feed, df in sds.sds_feeds(snap, cfg).items():
        cols = [c for c in df.columns if c != "school_id"]
        written = write_group_csv(df, output_dir, feed, "school_id", cols, date_format="yyyy-MM-dd")
        counts.append(written.select("school_id", F.lit(feed).alias("feed"), "rows"))
    write_table(_cardinality(snap).where(~F.col("ok")), os.path.join(output_dir, "_reports", "school_cardinality"))
    return _union(counts)


def clever_feed_export_job(
    spark: SparkSession, input_dir: str, output_dir: str, cfg: RosterConfig = DEFAULT, strict: bool = False
) -> DataFrame:
    """Seven Clever CSV files per school, sorted as the sync service expects.
    With `strict`, a school without one school record and one principal fails
    the run before anything is written."""
    snap = Snapshot(spark, input_dir)
    if strict:
        checks.require_single_school_records(_cardinality(snap))
    counts = []
    for name, df in clever.clever_files(snap, cfg).items():
        cols = [c for c in df.columns if c not in ("_school", "school_id")]
        written = write_group_csv(
            df,
            output_dir,
            name,
            "_school",
            cols,
            sort_cols=clever.CLEVER_SORT[name],
            headers=clever.CLEVER_HEADERS,
            date_format="MM/dd/yyyy",
        )
        counts.append(written.select(F.col("_school").alias("school_id"), F.lit(name).alias("file"), "rows"))
    return _union(counts)


def _files(spark: SparkSession, input_dir: str | None, files_folder: str | None, root: str) -> DataFrame:
    """The landed files, or those of a folder, which then takes the place of `root` among the landed ones."""
    if not files_folder:
        return report_files(spark, input_dir)
    files = files_from_folder(spark, files_folder)
    if files.isEmpty():
        raise FileNotFoundError(f"no file in {files_folder}")
    path = F.when(F.col("path").startswith(root), F.col("path")).otherwise(F.concat(F.lit(root), "path"))
    return files.withColumn("path", path)


def clever_file_conversion_job(
    spark: SparkSession, input_dir: str | None, output_dir: str, cfg: RosterConfig = DEFAULT, files_folder: str | None = None
) -> DataFrame:
    """Each exported folder converted into seven files under the same relative folder."""
    files = _files(spark, input_dir, files_folder, "exports/")
    # Parse every chosen export once; the checkpoint (in the cluster's shared
    # checkpoint folder) lets all seven outputs read it without re-parsing.
    shared_dir(spark, "conversion")
    parsed = conversion.parsed_exports(files).checkpoint()
    return _write_converted(files, parsed, conversion.converted_files(files, cfg, parsed), output_dir)


def _write_converted(files: DataFrame, parsed: DataFrame, outputs: dict[str, DataFrame], output_dir: str) -> DataFrame:
    """Write the seven files of every folder, also those without rows; returns the rows of each file."""
    counts = conversion.conversion_counts(files, outputs)
    folders: dict[str, list] = {}
    for r in counts.collect():
        folders.setdefault(r["file"], []).append(r["source_dir"])
    for name, df in outputs.items():
        if name == "enrollments":
            _copy_enrollments(parsed, output_dir, folders.get(name, []))
            continue
        cols = [c for c in df.columns if c not in ("source_dir", "row_no")]
        if "row_no" not in df.columns:
            df = df.withColumn("row_no", F.lit(0))
        write_group_csv(
            df,
            output_dir,
            name,
            "source_dir",
            cols,
            sort_cols=["row_no"],
            headers=clever.CLEVER_HEADERS,
            group_dir="{}",
            empty_groups=folders.get(name, []),
        )
    return counts


def school_settings_conversion_job(
    spark: SparkSession, input_dir: str | None, settings_path: str, output_dir: str, files_folder: str | None = None
) -> DataFrame:
    """Convert each school's exported folder with the school's own row of a settings table (Parquet).

    Schools without usable settings get no files and are listed in `_reports/without_settings`.
    """
    files, settings = _files(spark, input_dir, files_folder, "exports/"), spark.read.parquet(settings_path)
    counts = _write_converted(*school_settings.convert_with_settings(files, settings), output_dir)
    write_table(school_settings.schools_without_settings(files, settings), os.path.join(output_dir, "_reports", "without_settings"))
    return counts


def _copy_enrollments(parsed: DataFrame, output_dir: str, folders: list[str]) -> None:
    """Write the enrollments exports with every column that they have, whatever it is.

    Folders are written together by header, of which there are few.
    """
    rows = parsed.where(F.col("kind") == "enrollments")
    headers = [row["header"] for row in rows.select("header").distinct().collect()]
    filled = {row["source_dir"] for row in rows.select("source_dir").distinct().collect()}
    for header in headers or [["School_id", "Section_id", "Student_id"]]:
        names = {f"c{i}": name for i, name in enumerate(header)}
        cells = [F.get("fields", F.lit(i)).alias(f"c{i}") for i in range(len(header))]
        same = rows.where(F.col("header") == F.array(*map(F.lit, header))).select("source_dir", "row_no", *cells)
        empty = [folder for folder in folders if folder not in filled] if header == (headers or [header])[0] else []
        write_group_csv(
            same, output_dir, "enrollments", "source_dir", list(names), sort_cols=["row_no"], headers=names, group_dir="{}", empty_groups=empty
        )


def csv_file_merge_job(
    spark: SparkSession,
    left_file: str,
    right_file: str,
    output_dir: str,
    left_keys: list[str],
    right_keys: list[str] | None = None,
    how: str = "left",
    sort_columns: list[str] | None = None,
    left_key_defaults: list[str | None] | None = None,
    right_key_defaults: list[str | None] | None = None,
    general_default: str | None = None,
) -> DataFrame:
    """Join any two CSV files on chosen keys and write `merged/merged.csv` in the chosen order; all values stay text."""
    left, right = (csvsql.file_table(files_from_folder(spark, path)) for path in (left_file, right_file))
    merged = csvsql.csv_merge(
        left, right, left_keys, right_keys, how, None, left_key_defaults, right_key_defaults, general_default
    )
    write_group_csv(merged.withColumn("_all", F.lit("merged")), output_dir, "merged", "_all", merged.columns, sort_cols=sort_columns, group_dir="{}")
    return merged


def exam_parent_report_job(
    spark: SparkSession, input_dir: str, output_dir: str, cfg: RosterConfig = DEFAULT, files_folder: str | None = None
) -> DataFrame:
    """Write final exam results with the parents' emails, one file per school, and list the unclear ones."""
    snap = Snapshot(spark, input_dir)
    scores = exams.exam_scores_final(_files(spark, input_dir, files_folder, "exams/"), cfg).withColumn("school_id", exams.school_of_report())
    parents = registration.family_primary_parents(snap.families, snap.family_contacts)
    shared_dir(spark, "exam-report")
    report = exams.exam_parent_report(scores, snap.students, parents).checkpoint()
    columns = [c for c in report.columns if c != "school_id"]
    write_group_csv(report, output_dir, "exam_results", "school_id", columns, sort_cols=["StudentLastName", "StudentFirstName"])
    write_table(report.where("n_students != 1"), os.path.join(output_dir, "_reports", "unclear_students"))
    return report


def feed_upload_changes_job(spark: SparkSession, input_dir: str, output_dir: str, cfg: RosterConfig = DEFAULT) -> DataFrame:
    """Write which feed rows a later fetch would add, remove or change; the saved snapshot stays as it is."""
    snap = Snapshot(spark, input_dir)
    write_table(updates.feed_upload_changes(snap, snap.api_responses, cfg), os.path.join(output_dir, "changes"))
    return spark.read.parquet(os.path.join(output_dir, "changes"))


def load_resume_plan_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write the requests that a full load still needs, and per school whether its load is complete."""
    write_table(resume.load_resume_plan(Snapshot(spark, input_dir).api_responses), os.path.join(output_dir, "plan"))
    plan = spark.read.parquet(os.path.join(output_dir, "plan"))
    waiting = F.col("state").isin("missing", "failed")
    write_table(plan.where(waiting), os.path.join(output_dir, "next_requests"))
    schools = plan.groupBy("school_id").agg(F.count_if(waiting).alias("waiting")).withColumn("complete", F.col("waiting") == 0)
    write_table(schools, os.path.join(output_dir, "_reports", "schools"))
    return plan


def record_history_job(spark: SparkSession, input_dir: str, output_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Write every value that the fetched records had, with its time span, and the records as they were `as_of` a time."""
    write_table(history.record_history(Snapshot(spark, input_dir).api_responses), os.path.join(output_dir, "history"))
    spans = spark.read.parquet(os.path.join(output_dir, "history"))
    if as_of:
        write_table(history.records_at(spans, as_of), os.path.join(output_dir, "records"))
    return spans


def household_mailing_list_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write the mailing list, one row per household, and the households without an email."""
    snap = Snapshot(spark, input_dir)
    write_table(households.household_mailing_list(snap.families, snap.family_contacts), os.path.join(output_dir, "households"))
    listed = spark.read.parquet(os.path.join(output_dir, "households"))
    write_table(listed.where(F.size("emails") == 0), os.path.join(output_dir, "_reports", "without_email"))
    return listed


def feed_file_manifest_job(spark: SparkSession, input_dir: str, output_dir: str, cfg: RosterConfig = DEFAULT) -> DataFrame:
    """Write the files of both feed exports and, beside them, a manifest read back from the files.

    Files that hold another number of rows than their export counted are listed in `_reports`.
    """
    layouts = {"sds": sds_feed_export_job, "clever": clever_feed_export_job}
    counted, found = [], []
    for layout, export in layouts.items():
        folder = os.path.join(output_dir, layout)
        written = export(spark, input_dir, folder, cfg).toDF("school_id", "feed", "expected")
        counted.append(written.select(F.lit(layout).alias("layout"), F.col("school_id").cast("long"), "feed", "expected"))
        found.append(file_manifest(spark, folder).select(F.lit(layout).alias("layout"), "*"))
    write_table(_union(found), os.path.join(output_dir, "manifest"))
    manifest = spark.read.parquet(os.path.join(output_dir, "manifest"))
    key = ["layout", "school_id", "feed"]
    differing = manifest.join(_union(counted), key, "full").where(~F.col("rows").eqNullSafe(F.col("expected")))
    write_table(differing, os.path.join(output_dir, "_reports", "differing_files"))
    return manifest


def student_account_sync_job(
    spark: SparkSession, input_dir: str, output_dir: str, cfg: RosterConfig = DEFAULT
) -> DataFrame:
    """Write the student roster CSV and the planned directory actions (dry run)."""
    snap = Snapshot(spark, input_dir)
    roster_df = accounts.student_accounts(snap.students, cfg)
    write_group_csv(
        roster_df,
        os.path.join(output_dir, "roster"),
        "students",
        "school_id",
        ["EmailAddress", "SourceId", "LastName", "FirstName"],
        sort_cols=["EmailAddress", "SourceId"],
    )
    plan = accounts.student_account_sync(roster_df, snap.directory_objects, cfg)
    write_table(plan, os.path.join(output_dir, "plan"))
    return plan


def account_plans_job(
    spark: SparkSession, input_dir: str, output_dir: str, cfg: RosterConfig = DEFAULT, group_prefix: str | None = None
) -> dict[str, DataFrame]:
    """Write every directory plan as a table (dry run: the directory is not touched).

    The password-reset plan fails on an empty roster and is written, never printed.
    """
    snap = Snapshot(spark, input_dir)
    roster_df = accounts.student_accounts(snap.students, cfg)
    plans = {
        "create_accounts": accounts.plan_create_accounts(roster_df, snap.directory_objects, cfg, cfg.add_to_group),
        "account_state": accounts.plan_account_state(roster_df, snap.directory_objects, cfg),
        "password_resets": accounts.plan_password_resets(roster_df, snap.directory_objects, cfg),
        "group_deletes": accounts.plan_group_deletes(snap.directory_objects, group_prefix or cfg.group_prefix),
    }
    for name, df in plans.items():
        write_table(df, os.path.join(output_dir, name))
    return plans


def dq_report_job(spark: SparkSession, input_dir: str, output_dir: str, cfg: RosterConfig = DEFAULT) -> DataFrame:
    """Write all findings; the job succeeds whatever it finds."""
    findings = quality.dq_report(Snapshot(spark, input_dir), cfg)
    write_table(findings, os.path.join(output_dir, "findings"))
    return findings


def registration_report_job(spark: SparkSession, input_dir: str, output_dir: str, cfg: RosterConfig = DEFAULT) -> DataFrame:
    """Write the registration report per school (28 columns) and the students it leaves out."""
    s = Snapshot(spark, input_dir)
    report = registration.registration_report(
        s.students, s.student_classes, s.classes, s.employees, s.families, s.family_contacts, cfg
    )
    write_group_csv(report, output_dir, "registrations", "school_id", registration.REPORT_COLUMNS, sort_cols=["StudentName"])
    dropped = registration.registration_dropped_students(s.students, s.student_classes, s.classes, s.employees, s.families)
    write_table(dropped, os.path.join(output_dir, "_reports", "dropped_students"))
    return report


def class_roster_job(spark: SparkSession, input_dir: str, output_dir: str, cfg: RosterConfig = DEFAULT) -> DataFrame:
    """Write the class roster per school (25 columns), the entries it leaves out and classes without teacher or room."""
    s = Snapshot(spark, input_dir)
    out = roster.class_roster(s.classes, s.class_students, s.students, s.families, s.family_contacts, cfg)
    write_group_csv(out, output_dir, "roster", "school_id", roster.ROSTER_COLUMNS, sort_cols=["Class", "StudentName"])
    dropped = roster.class_roster_dropped_entries(s.classes, s.class_students, s.students, s.families, s.family_contacts)
    write_table(dropped, os.path.join(output_dir, "_reports", "dropped_entries"))
    write_table(quality.dq_missing_teacher(s.classes), os.path.join(output_dir, "_reports", "classes_without_teacher"))
    no_room = s.classes.where(F.coalesce(strip("details.Facility.Name"), F.lit("")) == "").select(
        "school_id", F.col("ID").alias("class_id"), "Name"
    )
    write_table(no_room, os.path.join(output_dir, "_reports", "classes_without_room"))
    return out


def exam_scores_conversion_job(
    spark: SparkSession, input_dir: str | None, output_dir: str, cfg: RosterConfig = DEFAULT, files_folder: str | None = None
) -> DataFrame:
    """Write all exam reports' scores as one CSV and list the reports without a results table."""
    files = _files(spark, input_dir, files_folder, "exams/")
    scores = exams.exam_scores_conversion(files, cfg).withColumn("_all", F.lit("exams"))
    write_group_csv(scores, output_dir, "scores", "_all", exams.SCORE_COLUMNS, group_dir="{}")
    write_table(exams.reports_without_results(files, cfg), os.path.join(output_dir, "_reports", "without_results"))
    return scores.drop("_all")


def sql_over_csv_job(
    spark: SparkSession, input_dir: str | None, output_dir: str, statement: str, files_folder: str | None = None, skip_rows: int = 0
) -> DataFrame:
    """Run one SQL statement over the ingested CSV tables and write the result with a header.

    `skip_rows` leaves out that many rows at the start of every file.
    """
    result = csvsql.sql_over_csv(spark, _files(spark, input_dir, files_folder, "sql/"), statement, skip_rows)
    write_table(result, os.path.join(output_dir, "result"), fmt="csv")
    return result


def csv_batch_ingest_job(spark: SparkSession, input_dir: str | None, output_dir: str, files_folder: str | None = None) -> DataFrame:
    """Write the ingested CSV tables (long form, by table) and register them for SQL."""
    files = _files(spark, input_dir, files_folder, "sql/")
    long = csvsql.csv_batch_ingest(files)
    write_table(long, os.path.join(output_dir, "tables"), partition_by=["table_name"])
    csvsql.register_tables(spark, files)
    return long


def csv_merge_job(spark: SparkSession, input_dir: str | None, output_dir: str, how: str, files_folder: str | None = None) -> DataFrame:
    """Write grades merged with fees per school, inner or left, null keys matching."""
    merged = csvsql.school_merge(_files(spark, input_dir, files_folder, "merge/"), how)
    cols = [c for c in merged.columns if c != "school_id"]
    write_group_csv(merged, output_dir, "merged", "school_id", cols, sort_cols=["StudentCode"])
    return merged


def entity_snapshot_load_job(
    spark: SparkSession, input_dir: str, output_dir: str, reload: bool = False, keep_going: bool = False
) -> DataFrame:
    """Parse landed responses into one snapshot table per entity.

    A complete snapshot in `output_dir` (every table with its _SUCCESS marker)
    is reused unless `reload`. A reload goes to a new folder beside it, which
    later runs and reads of `output_dir` use once it is complete. URLs without
    any successful response fail the load, or are written to
    `_reports/failed_urls` with `keep_going`.
    """
    current = current_snapshot(spark, output_dir)
    complete = all(_exists(spark, os.path.join(table_path(current, t), "_SUCCESS")) for t in LOADED_TABLES)
    if complete and not reload:
        return spark.read.parquet(os.path.join(current, "_records"))
    exists = _exists(spark, output_dir)
    if exists and not reload:
        raise FileExistsError(f"{output_dir} holds an incomplete snapshot; pass reload to rebuild it")
    version = new_version() if exists else None
    target = version_path(output_dir, version) if version else output_dir
    responses = Snapshot(spark, input_dir).api_responses
    failed = failed_urls(responses)
    if not failed.isEmpty():
        if not keep_going:
            raise RuntimeError("some URLs have no successful response; rerun with keep_going to report them")
        write_table(failed, os.path.join(target, "_reports", "failed_urls"))
    stored = load_snapshot(responses, target)
    if version:
        publish_version(spark, output_dir, version)
    return stored


def fetched_feed_export_job(
    spark: SparkSession, input_dir: str, output_dir: str, cfg: RosterConfig = DEFAULT, reload: bool = False, keep_going: bool = False
) -> DataFrame:
    """From landed responses to feed files: load a snapshot into `output_dir`/snapshot, then write its SDS 2.1 feeds.

    A complete snapshot is reused unless `reload` asks for a new one, so a later
    run makes new files without parsing again. Each run writes its files into a
    new folder `feeds-<time>` beside the snapshot.
    """
    snapshot = os.path.join(output_dir, "snapshot")
    entity_snapshot_load_job(spark, input_dir, snapshot, reload, keep_going)
    return sds_feed_export_job(spark, snapshot, os.path.join(output_dir, f"feeds-{new_version()}"), cfg)


def landed_response_latest_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Run the latest-response stream over everything landed so far and return its table."""
    table, ckpt = os.path.join(output_dir, "table"), os.path.join(output_dir, "checkpoint")
    streams.run_landed_response_latest(spark, table_path(input_dir, "api_responses"), table, ckpt)
    return streams.read_latest_responses(spark, table)


def fetch_status_daily_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Run the fetch-status stream over everything landed so far and return its table."""
    table, ckpt = os.path.join(output_dir, "table"), os.path.join(output_dir, "checkpoint")
    streams.run_fetch_status_daily(spark, table_path(input_dir, "api_responses"), table, ckpt)
    return streams.read_fetch_status(spark, table)


JOBS = {
    "sds_feed_export": sds_feed_export_job,
    "clever_feed_export": clever_feed_export_job,
    "clever_file_conversion": clever_file_conversion_job,
    "student_account_sync": student_account_sync_job,
    "dq_report": dq_report_job,
    "account_plans": account_plans_job,
    "registration_report": registration_report_job,
    "class_roster": class_roster_job,
    "exam_scores_conversion": exam_scores_conversion_job,
    "csv_batch_ingest": csv_batch_ingest_job,
    "entity_snapshot_load": entity_snapshot_load_job,
    "landed_response_latest": landed_response_latest_job,
    "fetch_status_daily": fetch_status_daily_job,
    "fetched_feed_export": fetched_feed_export_job,
    "feed_upload_changes": feed_upload_changes_job,
    "feed_file_manifest": feed_file_manifest_job,
    "exam_parent_report": exam_parent_report_job,
    "load_resume_plan": load_resume_plan_job,
    "household_mailing_list": household_mailing_list_job,
    "record_history": record_history_job,
    "school_settings_conversion": school_settings_conversion_job,
}


def main(argv: list[str] | None = None) -> int:
    """Command line: `python -m rollcall <job> --input <folder> --output <new folder>`."""
    parser = argparse.ArgumentParser(prog="rollcall", description="Roster data jobs on Spark")
    parser.add_argument("job", choices=sorted(JOBS) + ["sql_over_csv", "csv_merge", "csv_file_merge"])
    parser.add_argument("--input", required=True, help="folder with the snapshot tables")
    parser.add_argument("--output", required=True, help="new folder for the results")
    parser.add_argument("--files-folder", help="read exported files from this folder instead of report_files")
    parser.add_argument("--settings", help="Parquet table with a row per school, for school_settings_conversion")
    parser.add_argument("--as-of", type=datetime.fromisoformat, help="time whose records record_history rebuilds, such as 2026-09-01T00:00")
    parser.add_argument("--query", help="SQL statement for sql_over_csv")
    parser.add_argument("--skip-rows", type=int, default=0, help="rows left out at the start of every file, for sql_over_csv")
    parser.add_argument("--join", default="left", help="inner or left, for csv_merge and csv_file_merge")
    parser.add_argument("--right", help="second file of csv_file_merge; --input is the first")
    parser.add_argument("--keys", nargs="+", help="key columns of csv_file_merge")
    parser.add_argument("--right-keys", nargs="+", help="key columns of the second file, if they have other names")
    parser.add_argument("--sort", nargs="+", help="columns that the merged file is sorted by")
    parser.add_argument("--key-defaults", nargs="+", help="values for missing keys of the first file")
    parser.add_argument("--right-key-defaults", nargs="+", help="values for missing keys of the second file")
    parser.add_argument("--default", help="value for all other missing values of both files")
    parser.add_argument("--reload", action="store_true")
    parser.add_argument("--keep-going", action="store_true")
    parser.add_argument("--group-prefix", help="display-name prefix of groups to delete (account_plans)")
    parser.add_argument("--add-to-group", help="directory group for created accounts (account_plans)")
    parser.add_argument("--teacher-password", help="initial password of teachers in the Clever files")
    parser.add_argument("--exam-school-name", help="school name written into the exam score table")
    parser.add_argument("--student-domain", default=DEFAULT.student_domain, help="mail domain of student accounts, with its @")
    parser.add_argument("--staff-domain", default=DEFAULT.staff_domain, help="mail domain of staff accounts, with its @")
    parser.add_argument("--school-number", default=DEFAULT.school_number, help="school number of converted schools files")
    parser.add_argument("--principal-email", default=DEFAULT.principal_email, help="principal email of converted schools files")
    parser.add_argument("--strict", action="store_true", help="feed exports fail on a school without one record or principal")
    parser.add_argument("--master", help="Spark master; leave unset on a cluster")
    args = parser.parse_args(argv)
    spark = build_session(args.master, app_name=f"rollcall-{args.job}")
    cfg = replace(
        DEFAULT,
        group_prefix=args.group_prefix or DEFAULT.group_prefix,
        add_to_group=args.add_to_group,
        teacher_password=args.teacher_password,
        exam_school_name=args.exam_school_name,
        student_domain=args.student_domain,
        staff_domain=args.staff_domain,
        school_number=args.school_number,
        principal_email=args.principal_email,
    )
    if args.job == "sql_over_csv":
        sql_over_csv_job(spark, args.input, args.output, args.query, args.files_folder, args.skip_rows)
    elif args.job == "csv_file_merge":
        keys = {"left_keys": args.keys, "right_keys": args.right_keys, "sort_columns": args.sort}
        defaults = {"left_key_defaults": args.key_defaults, "right_key_defaults": args.right_key_defaults, "general_default": args.default}
        csv_file_merge_job(spark, args.input, args.right, args.output, how=args.join, **keys, **defaults)
    elif args.job == "csv_merge":
        csv_merge_job(spark, args.input, args.output, args.join, args.files_folder)
    elif args.job == "record_history":
        record_history_job(spark, args.input, args.output, args.as_of)
    elif args.job == "school_settings_conversion":
        school_settings_conversion_job(spark, args.input, args.settings, args.output, args.files_folder)
    elif args.job == "entity_snapshot_load":
        entity_snapshot_load_job(spark, args.input, args.output, args.reload, args.keep_going)
    elif args.job == "fetched_feed_export":
        fetched_feed_export_job(spark, args.input, args.output, cfg, args.reload, args.keep_going)
    elif args.job == "csv_batch_ingest":
        csv_batch_ingest_job(spark, args.input, args.output, files_folder=args.files_folder)
    elif args.job in ("clever_file_conversion", "exam_scores_conversion", "exam_parent_report"):
        JOBS[args.job](spark, args.input, args.output, cfg, files_folder=args.files_folder)
    elif args.job in ("sds_feed_export", "clever_feed_export"):
        JOBS[args.job](spark, args.input, args.output, cfg, strict=args.strict)
    elif args.job in ("landed_response_latest", "fetch_status_daily", "load_resume_plan", "household_mailing_list"):
        JOBS[args.job](spark, args.input, args.output)
    else:
        JOBS[args.job](spark, args.input, args.output, cfg)
    return 0


if __name__ == "__main__":
    sys.exit(main())

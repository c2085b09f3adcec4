"""Exam score tables from HTML reports.

Raw reports hold the results in one table with two header rows; final
reports in another table with one header row. Both become the same nine
standard score columns. Reports come from the long-form cells of
`rollcall.sources.html`; header detection and the pivot are conditional
aggregates per report and per data row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.config import DEFAULT, FINAL_EXAM_HEADERS, RosterConfig
from rollcall.functions.text import strip
from rollcall.session import shared_dir
from rollcall.sources.html import html_table_cells

SCORE_COLUMNS = [
    "StudentFirstName",
    "StudentLastName",
    "Listening_and_Viewing",
    "Reading",
    "Points_out_of_100",
    "Percentile",
    "Award",
    "Level",
    "Schule",
]

LEVEL_HEADER = r"^\d{4} Level (\d) \w"


def _exam_files(files: DataFrame, part: str) -> DataFrame:
    return files.where(F.col("path").contains(f"/{part}/") & F.col("path").endswith(".html"))


def score_before_slash(c) -> F.Column:
    """The text before '/' when the cell has exactly one '/', else '0'."""
    parts = F.split(F.col(c), "/")
    return F.when(F.size(parts) == 2, F.get(parts, 0)).otherwise(F.lit("0"))


def raw_score_layout(cells: DataFrame) -> DataFrame:
    """Per report: the grid column of each score and the exam level."""
    h = cells.where(F.col("row_no") == 1)
    t = F.col("text")
    is_points = t.startswith("Points")
    is_reading = ~is_points & t.contains("Reading")
    is_listen = ~is_points & ~t.contains("Reading") & t.contains("Listen")
    level = F.regexp_extract(t, LEVEL_HEADER, 1)
    return h.groupBy("path").agg(
        F.min(F.when(t == "Student", F.col("col_no"))).alias("c_student"),
        F.min(F.when(is_points, F.col("col_no"))).alias("c_points"),
        F.min(F.when(is_reading, F.col("col_no"))).alias("c_reading"),
        F.min(F.when(is_listen, F.col("col_no"))).alias("c_listen"),
        F.min_by(F.when(level != "", level), F.when(level != "", F.col("col_no"))).alias("level"),
    )


def exam_scores_raw(files: DataFrame, cfg: RosterConfig = DEFAULT, cells: DataFrame | None = None) -> DataFrame:
    """Score rows of raw reports: the results table with two header rows, mapped to the nine score columns."""
    cells = cells if cells is not None else html_table_cells(_exam_files(files, "raw"))
    table = cells.where(F.col("table_no") == cfg.raw_exam_table)
    # A report without all four headers has no results.
    layout = raw_score_layout(table).dropna(subset=["c_student", "c_points", "c_reading", "c_listen"])
    data = table.where(F.col("row_no") >= 2).join(layout, "path", "inner")

    def pick(c):
        return F.max(F.when(F.col("col_no") == F.col(c), F.col("text")))

    rows = data.groupBy("path", "row_no").agg(
        pick("c_student").alias("_student"),
        pick("c_points").alias("Points_out_of_100"),
        pick("c_reading").alias("_reading"),
        pick("c_listen").alias("_listen"),
        F.max("level").alias("_level"),
    )
    parts = F.split(F.col("_student"), ", ")
    return rows.select(
        "path",
        (F.col("row_no") - 1).cast("int").alias("row_no"),
        strip(F.get(parts, 1)).alias("StudentFirstName"),
        strip(F.get(parts, 0)).alias("StudentLastName"),
        score_before_slash("_listen").alias("Listening_and_Viewing"),
        score_before_slash("_reading").alias("Reading"),
        "Points_out_of_100",
        F.lit("na").alias("Percentile"),
        F.lit(" ").alias("Award"),
        F.coalesce(F.col("_level"), F.lit("0")).alias("Level"),
        F.lit(cfg.exam_school_name).cast("string").alias("Schule"),
    )


def exam_scores_final(files: DataFrame, cfg: RosterConfig = DEFAULT, cells: DataFrame | None = None) -> DataFrame:
    """Score rows of final reports: the results table with one header row, renamed to the score columns."""
    cells = cells if cells is not None else html_table_cells(_exam_files(files, "final"))
    table = cells.where(F.col("table_no") == cfg.final_exam_table)
    names = F.create_map(*[F.lit(x) for kv in FINAL_EXAM_HEADERS.items() for x in kv])
    headers = table.where(F.col("row_no") == 0).select(
        "path", "col_no", F.try_element_at(names, F.col("text")).alias("column")
    ).where(F.col("column").isNotNull())
    complete = (
        headers.groupBy("path")
        .agg(F.collect_set("column").alias("cols"))
        .where(F.array_contains("cols", "Award") & F.array_contains("cols", "Level"))
        .select("path")
    )
    data = table.where(F.col("row_no") >= 1).join(headers, ["path", "col_no"], "inner").join(complete, "path", "left_semi")
    value = F.when(F.col("text") != "", F.col("text"))
    out_cols = [c for c in SCORE_COLUMNS if c != "Schule"]
    rows = data.groupBy("path", "row_no").agg(
        *[F.max(F.when(F.col("column") == c, value)).alias(c) for c in out_cols]
    )
    return rows.select(
        "path",
        F.col("row_no").cast("int").alias("row_no"),
        *out_cols,
        F.lit(cfg.exam_school_name).cast("string").alias("Schule"),
    )


def exam_scores_conversion(files: DataFrame, cfg: RosterConfig = DEFAULT) -> DataFrame:
    """Raw and final reports anywhere below the exams folder, in one table."""
    html = files.where(F.col("path").startswith("exams/") & F.col("path").endswith(".html"))
    # Both kinds of report are parsed once, into the shared folder.
    shared_dir(files.sparkSession, "exam-cells")
    tables = F.col("table_no").isin(cfg.raw_exam_table, cfg.final_exam_table)
    cells = html_table_cells(html.where(F.col("path").rlike("/(raw|final)/"))).where(tables).checkpoint()
    raw = exam_scores_raw(html, cfg, cells.where(F.col("path").contains("/raw/")))
    final = exam_scores_final(html, cfg, cells.where(F.col("path").contains("/final/")))
    return raw.withColumn("source", F.lit("raw")).unionByName(final.withColumn("source", F.lit("final"))).select(
        "path", "row_no", "source", *SCORE_COLUMNS
    )


def exam_parent_report(scores: DataFrame, students: DataFrame, parents: DataFrame) -> DataFrame:
    """Exam results with the student and the parents' emails, for mailing them.

    `scores` has a school_id and the score columns, `parents` the primary parents
    per family. A result belongs to the student of its school whose first and
    last name are the reported ones. If there is none or more than one, ID, code
    and emails stay null, so that no result goes to a wrong family; n_students
    tells which of the two it was.
    """
    reported = [F.col("school_id"), F.col("StudentFirstName"), F.col("StudentLastName")]
    named = students.select("school_id", strip("FirstName").alias("_first"), strip("LastName").alias("_last"), "ID", "StudentCode", "FamilyID")
    known = named.groupBy("school_id", "_first", "_last").agg(
        F.count(F.lit(1)).alias("n_students"), F.min(F.struct("ID", "StudentCode", "FamilyID")).alias("student")
    )
    match = [F.col("s.school_id") == F.col("k.school_id"), F.col("StudentFirstName") == F.col("_first"), F.col("StudentLastName") == F.col("_last")]
    found = scores.alias("s").join(known.alias("k"), match, "left").select(
        "s.*", F.coalesce("n_students", F.lit(0)).cast("long").alias("n_students"), F.when(F.col("n_students") == 1, F.col("student")).alias("student")
    )
    emails = ["PrimaryParentEmail", "SecondaryParentEmail", "TertiaryParentEmail"]
    families = parents.select(F.col("school_id").alias("_school"), "family_id", *emails).dropDuplicates(["_school", "family_id"])
    # Results without a student have keys of their own, so that they don't meet on one task.
    family = F.coalesce("student.FamilyID", F.concat(F.lit("\u0000"), F.xxhash64(*reported).cast("string")))
    mailed = found.withColumn("_family", family).join(
        families, (F.col("school_id") == F.col("_school")) & (F.col("_family") == F.col("family_id")), "left"
    )
    return mailed.select(
        "school_id",
        *[c for c in SCORE_COLUMNS if c != "Schule"],
        "n_students",
        F.col("student.ID").alias("student_id"),
        F.col("student.StudentCode").alias("StudentCode"),
        *emails,
    )


def school_of_report(path: str = "path") -> F.Column:
    """The school in whose folder an exam report lies."""
    return F.regexp_extract(path, r"school_(\d+)/", 1).try_cast("bigint")


def reports_without_results(files: DataFrame, cfg: RosterConfig = DEFAULT) -> DataFrame:
    """Exam reports that lack the results table or its headers (they give no rows)."""
    html = files.where(F.col("path").startswith("exams/") & F.col("path").endswith(".html")).select("path", "content")
    conv = exam_scores_conversion(files, cfg).select("path").distinct()
    return html.select("path").join(conv, "path", "left_anti")

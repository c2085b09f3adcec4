"""Conversion of exported Clever CSV folders into the files the sync service accepts.

Every folder `exports/school_<id>/` holds one export per kind (schools,
teachers, sections, students, enrollments); the first file by name per kind
is used. All values stay text as read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.config import DEFAULT, RosterConfig
from rollcall.functions.codes import guardian_role
from rollcall.functions.text import split_last_token, staff_address, student_address
from rollcall.sources.csvtext import csv_column, parse_csv
from rollcall.sources.files import first_file_by_prefix

EXPORT_FOLDERS = r"^exports/school_[^/]+/$"

STUDENT_COLUMNS = [
    "Student_id",
    "School_id",
    "Student_number",
    "Dob",
    "Grade",
    "State_id",
    "Student_email",
    "First_name",
    "Last_name",
    "Middle_name",
    "Status",
]


EXPORT_KINDS = ("schools", "teachers", "sections", "students", "enrollments")


def parsed_exports(files: DataFrame) -> DataFrame:
    """Parsed records of every folder's chosen exports in one pass:
    (kind, source_dir, path, row_no, header, fields)."""
    chosen = None
    for kind in EXPORT_KINDS:
        part = first_file_by_prefix(files, EXPORT_FOLDERS, kind).withColumn("kind", F.lit(kind))
        chosen = part if chosen is None else chosen.unionByName(part)
    return parse_csv(chosen, keep=("source_dir", "kind"))


def export_rows(files: DataFrame, kind: str, parsed: DataFrame | None = None) -> DataFrame:
    """Parsed records of the `kind` export of each folder, with source_dir.

    Pass `parsed` (from `parsed_exports`) to reuse one parse for all outputs.
    """
    if parsed is not None:
        return parsed.where(F.col("kind") == kind)
    chosen = first_file_by_prefix(files, EXPORT_FOLDERS, kind)
    return parse_csv(chosen, keep=("source_dir",))


def _cols(names):
    return [csv_column(n).alias(n) for n in names]


def convert_schools(files: DataFrame, cfg: RosterConfig = DEFAULT, parsed: DataFrame | None = None) -> DataFrame:
    """Exported schools rows with the configured school number and principal email."""
    rows = export_rows(files, "schools", parsed)
    return rows.select(
        "source_dir",
        "row_no",
        *_cols(["School_id", "School_name"]),
        F.lit(cfg.school_number).alias("School_number"),
        *_cols(["Low_grade", "High_grade", "Principal"]),
        F.lit(cfg.principal_email).alias("Principal_email"),
    )


def convert_teachers(files: DataFrame, cfg: RosterConfig = DEFAULT, parsed: DataFrame | None = None) -> DataFrame:
    """Exported teachers rows whose email and new username become the staff address with domain."""
    rows = export_rows(files, "teachers", parsed)
    columns = _cols(["Teacher_id", "School_id", "Teacher_email", "Title", "Last_name", "First_name"])
    t = rows.select("source_dir", "row_no", *columns, F.lit(cfg.staff_domain).alias("domain"))
    address = staff_address("First_name", "Last_name", "Teacher_email", F.col("domain"), include_domain=True)
    return t.select(
        "source_dir",
        "row_no",
        "Teacher_id",
        "School_id",
        address.alias("Teacher_email"),
        address.alias("Username"),
        "Title",
        "Last_name",
        "First_name",
    )


def convert_enrollments(files: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Exported enrollments rows, unchanged."""
    rows = export_rows(files, "enrollments", parsed)
    return rows.select("source_dir", "row_no", *_cols(["School_id", "Section_id", "Student_id"]))


SECTION_COLUMNS = [
    "Section_id",
    "School_id",
    "Teacher_id",
    "Name",
    "Term_name",
    "Term_start",
    "Term_end",
    "Course_name",
    "Subject",
    "Period",
]


def convert_sections(files: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Exported sections rows: ten columns as read and a constant Active status."""
    rows = export_rows(files, "sections", parsed)
    return rows.select("source_dir", "row_no", *_cols(SECTION_COLUMNS), F.lit("Active").alias("Status"))


def convert_students(files: DataFrame, cfg: RosterConfig = DEFAULT, parsed: DataFrame | None = None) -> DataFrame:
    """One row per distinct student of the exported students file, with a generated username."""
    rows = export_rows(files, "students", parsed)
    distinct = rows.select("source_dir", *_cols(STUDENT_COLUMNS), F.lit(cfg.student_domain).alias("domain")).distinct()
    return distinct.select(
        "source_dir",
        "Student_id",
        "School_id",
        student_address("First_name", "Last_name", F.col("domain")).alias("Username"),
        "Student_number",
        "Dob",
        "Grade",
        "State_id",
        F.col("Student_email").alias("Secondary_email"),
        "First_name",
        "Last_name",
        "Middle_name",
        "Status",
    )


def convert_users(files: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Distinct contacts with an email from the exported students file, names split at the last space."""
    rows = export_rows(files, "students", parsed)
    contacts = (
        rows.select("source_dir", *_cols(["Contact_email", "Contact_name", "Contact_phone", "Contact_sis_id"]))
        .distinct()
        .where(F.col("Contact_email").isNotNull())
    )
    first, last = split_last_token("Contact_name")
    return contacts.select(
        "source_dir",
        F.col("Contact_email").alias("Email"),
        first.alias("First_Name"),
        last.alias("Last_Name"),
        F.col("Contact_phone").alias("Phone"),
        F.col("Contact_sis_id").alias("SIS_ID"),
    )


def convert_guardians(files: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Distinct (student, contact email, guardian role) rows from the exported students file."""
    rows = export_rows(files, "students", parsed)
    r = rows.select("source_dir", *_cols(["Student_id", "Contact_email", "Contact_relationship"]))
    return (
        r.where(F.col("Contact_email").isNotNull())
        .select(
            "source_dir",
            F.col("Student_id").alias("SIS_ID"),
            F.col("Contact_email").alias("Email"),
            guardian_role("Contact_relationship").alias("Role"),
        )
        .distinct()
    )


CONVERTED_FILES = ("schools", "teachers", "enrollments", "sections", "students", "user", "guardianrelationship")


def converted_files(files: DataFrame, cfg: RosterConfig = DEFAULT, parsed: DataFrame | None = None) -> dict[str, DataFrame]:
    """All seven outputs; with `parsed`, every output reads the same parsed records.

    A setting in `cfg` may also be a column of `parsed`, which then holds for its row.
    """
    return {
        "schools": convert_schools(files, cfg, parsed),
        "teachers": convert_teachers(files, cfg, parsed),
        "enrollments": convert_enrollments(files, parsed),
        "sections": convert_sections(files, parsed),
        "students": convert_students(files, cfg, parsed),
        "user": convert_users(files, parsed),
        "guardianrelationship": convert_guardians(files, parsed),
    }


# Export kind each output file is converted from.
OUTPUT_INPUTS = {
    "schools": "schools",
    "teachers": "teachers",
    "enrollments": "enrollments",
    "sections": "sections",
    "students": "students",
    "user": "students",
    "guardianrelationship": "students",
}


def conversion_counts(files: DataFrame, outputs: dict[str, DataFrame]) -> DataFrame:
    """(source_dir, file, rows) for every folder that has the output's input
    file; a header-only input gives rows = 0."""
    parts = []
    for name, df in outputs.items():
        folders = first_file_by_prefix(files, EXPORT_FOLDERS, OUTPUT_INPUTS[name]).select("source_dir")
        counts = df.groupBy("source_dir").agg(F.count(F.lit(1)).alias("rows"))
        parts.append(
            folders.join(counts, "source_dir", "left").select(
                "source_dir", F.lit(name).alias("file"), F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

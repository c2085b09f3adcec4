"""Named queries over a data folder: each takes (spark, folder) and returns a DataFrame.

The folder holds one Parquet table per snapshot table (see
`rollcall.sources.schemas`). These functions only wire tables to the plans in
`rollcall.plans`; jobs that also write files live in `rollcall.jobs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall import jobs
from rollcall.config import DEFAULT
from rollcall.plans import (
    accounts,
    conversion,
    csvsql,
    exams,
    households,
    phones,
    quality,
    registration,
    roster,
    sds,
    snapshots,
    updates,
)
from rollcall.sources import html
from rollcall.sources.files import report_files
from rollcall.session import apply_conf, shared_dir
from rollcall.sources.snapshot import Snapshot, table_path


def _snap(spark: SparkSession, root: str) -> Snapshot:
    apply_conf(spark)
    return Snapshot(spark, root)


# SDS 2.1 feed


def sds_orgs(spark: SparkSession, root: str) -> DataFrame:
    """SDS orgs feed: one row per school with a single school record."""
    return sds.sds_orgs(_snap(spark, root).schools)


def sds_users(spark: SparkSession, root: str) -> DataFrame:
    """SDS users feed: contacts, graded students and teachers, one row per school and user ID."""
    s = _snap(spark, root)
    return sds.sds_users(s.family_contacts, s.families, s.students, s.employees, DEFAULT)


def sds_roles(spark: SparkSession, root: str) -> DataFrame:
    """SDS roles feed: student and staff roles."""
    s = _snap(spark, root)
    return sds.sds_roles(s.students, s.employees)


def sds_classes(spark: SparkSession, root: str) -> DataFrame:
    """SDS classes feed: one row per class in the current session."""
    s = _snap(spark, root)
    return sds.sds_classes(s.classes, s.school_years)


def sds_enrollments(spark: SparkSession, root: str) -> DataFrame:
    """SDS enrollments feed: listed student-class pairs and primary teachers."""
    s = _snap(spark, root)
    return sds.sds_enrollments(s.students, s.student_classes, s.classes)


def sds_academic_sessions(spark: SparkSession, root: str) -> DataFrame:
    """SDS academic sessions feed: each school's current year."""
    return sds.sds_academic_sessions(_snap(spark, root).school_years)


def sds_courses(spark: SparkSession, root: str) -> DataFrame:
    """SDS courses feed: one course per class."""
    s = _snap(spark, root)
    return sds.sds_courses(s.classes, s.school_years)


def sds_relationships(spark: SparkSession, root: str) -> DataFrame:
    """SDS relationships feed: contact-student pairs of each family."""
    s = _snap(spark, root)
    return sds.sds_relationships(s.families, s.family_contacts)


def sds_feed_export(spark: SparkSession, root: str) -> DataFrame:
    """Row counts per school and SDS feed, as the feed export writes them."""
    return sds.feed_row_counts(sds.sds_feeds(_snap(spark, root), DEFAULT))


# Clever layout from the snapshot


# Student accounts and directory plans


def _roster(spark: SparkSession, root: str) -> DataFrame:
    return accounts.student_accounts(_snap(spark, root).students, DEFAULT)


def student_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Student account roster of graded students."""
    return _roster(spark, root)


def plan_create_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Planned directory accounts for roster addresses missing from the directory."""
    return accounts.plan_create_accounts(_roster(spark, root), _snap(spark, root).directory_objects, DEFAULT)


def plan_account_state(spark: SparkSession, root: str) -> DataFrame:
    """Planned enable/disable of student-domain directory users."""
    return accounts.plan_account_state(_roster(spark, root), _snap(spark, root).directory_objects, DEFAULT)


def plan_password_resets(spark: SparkSession, root: str) -> DataFrame:
    """Planned password resets for roster students found in the directory."""
    return accounts.plan_password_resets(_roster(spark, root), _snap(spark, root).directory_objects, DEFAULT)


def plan_group_deletes(spark: SparkSession, root: str) -> DataFrame:
    """Directory groups planned for deletion by display-name prefix."""
    return accounts.plan_group_deletes(_snap(spark, root).directory_objects, DEFAULT.group_prefix)


def student_account_sync(spark: SparkSession, root: str) -> DataFrame:
    """All planned creations and enable/disable changes, one row per action."""
    return accounts.student_account_sync(_roster(spark, root), _snap(spark, root).directory_objects, DEFAULT)


def account_address_clashes(spark: SparkSession, root: str) -> DataFrame:
    """Student-domain addresses generated for more than one roster row."""
    return accounts.account_address_clashes(_roster(spark, root), DEFAULT)


# Data-quality rules and consistency checks


def dq_student_padding(spark: SparkSession, root: str) -> DataFrame:
    """Findings: padded student names."""
    return quality.dq_student_padding(_snap(spark, root).students)


def dq_student_characters(spark: SparkSession, root: str) -> DataFrame:
    """Findings: unexpected characters in student names."""
    return quality.dq_student_characters(_snap(spark, root).students)


def dq_double_space(spark: SparkSession, root: str) -> DataFrame:
    """Findings: double spaces in student first names."""
    return quality.dq_double_space(_snap(spark, root).students)


def dq_surname_space(spark: SparkSession, root: str) -> DataFrame:
    """Findings: spaces in surnames without a particle."""
    return quality.dq_surname_space(_snap(spark, root).students)


def dq_employee_padding(spark: SparkSession, root: str) -> DataFrame:
    """Findings: padded names or emails of active employees."""
    return quality.dq_employee_padding(_snap(spark, root).employees)


def dq_employee_domain(spark: SparkSession, root: str) -> DataFrame:
    """Findings: active employee emails outside the staff domain."""
    return quality.dq_employee_domain(_snap(spark, root).employees, DEFAULT)


def dq_contact_padding(spark: SparkSession, root: str) -> DataFrame:
    """Findings: padded contact names or emails."""
    s = _snap(spark, root)
    return quality.dq_contact_padding(s.family_contacts, s.families)


def dq_empty_families(spark: SparkSession, root: str) -> DataFrame:
    """Findings: families no student points to."""
    s = _snap(spark, root)
    return quality.dq_empty_families(s.families, s.students)


def dq_empty_classes(spark: SparkSession, root: str) -> DataFrame:
    """Findings: classes counted as having no students."""
    s = _snap(spark, root)
    return quality.dq_empty_classes(s.classes, s.student_classes, s.students)


def dq_report(spark: SparkSession, root: str) -> DataFrame:
    """All registration-data findings in one table."""
    return quality.dq_report(_snap(spark, root), DEFAULT)


def dq_missing_teacher(spark: SparkSession, root: str) -> DataFrame:
    """Classes without a usable teacher name or staff ID."""
    return quality.dq_missing_teacher(_snap(spark, root).classes)


def dq_family_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Families without usable email or primary parent, or with more than two."""
    s = _snap(spark, root)
    return quality.dq_family_contacts(s.families, s.family_contacts)


def dq_unmapped_values(spark: SparkSession, root: str) -> DataFrame:
    """Values the feed mappings do not know, and records the feeds skip."""
    s = _snap(spark, root)
    return quality.dq_unmapped_values(s.students, s.classes, s.family_contacts)


def contact_phone_normalization(spark: SparkSession, root: str) -> DataFrame:
    """Every present contact phone with its E.164 form by shape."""
    return phones.contact_phone_normalization(_snap(spark, root).family_contacts)


# Registration report and class roster


def custom_field_values(spark: SparkSession, root: str) -> DataFrame:
    """The registration custom fields of every student."""
    return registration.custom_field_values(_snap(spark, root).students)


def shifted_student_codes(spark: SparkSession, root: str) -> DataFrame:
    """Reading-platform codes derived from student codes."""
    return registration.shifted_student_codes(_snap(spark, root).students)


def family_primary_parents(spark: SparkSession, root: str) -> DataFrame:
    """The first primary parents of every family in fixed slots."""
    s = _snap(spark, root)
    return registration.family_primary_parents(s.families, s.family_contacts)


def registration_report(spark: SparkSession, root: str) -> DataFrame:
    """Registration report: one row per student and class taught by a known employee."""
    s = _snap(spark, root)
    return registration.registration_report(
        s.students, s.student_classes, s.classes, s.employees, s.families, s.family_contacts, DEFAULT
    )


def family_directory(spark: SparkSession, root: str) -> DataFrame:
    """Per family code: two primary parents and three ranked emails."""
    s = _snap(spark, root)
    return roster.family_directory(s.families, s.family_contacts)


def family_mailing_address(spark: SparkSession, root: str) -> DataFrame:
    """Roster mailing address of every family."""
    return roster.family_mailing_address(_snap(spark, root).families)


def roster_student_address(spark: SparkSession, root: str) -> DataFrame:
    """Roster spelling of every student's school address."""
    return roster.roster_student_address_table(_snap(spark, root).students, DEFAULT)


def class_roster(spark: SparkSession, root: str) -> DataFrame:
    """Class roster: one row per class-directory entry."""
    s = _snap(spark, root)
    return roster.class_roster(s.classes, s.class_students, s.students, s.families, s.family_contacts, DEFAULT)


# Exported files: Clever folder conversion, SQL over CSV, merges, HTML reports


def _files(spark: SparkSession, root: str) -> DataFrame:
    apply_conf(spark)
    return report_files(spark, root)


def convert_schools(spark: SparkSession, root: str) -> DataFrame:
    """Converted schools file of every exported folder."""
    return conversion.convert_schools(_files(spark, root), DEFAULT)


def convert_teachers(spark: SparkSession, root: str) -> DataFrame:
    """Converted teachers file of every exported folder."""
    return conversion.convert_teachers(_files(spark, root), DEFAULT)


def convert_enrollments(spark: SparkSession, root: str) -> DataFrame:
    """Converted enrollments file of every exported folder."""
    return conversion.convert_enrollments(_files(spark, root))


def convert_sections(spark: SparkSession, root: str) -> DataFrame:
    """Converted sections file of every exported folder."""
    return conversion.convert_sections(_files(spark, root))


def convert_students(spark: SparkSession, root: str) -> DataFrame:
    """Converted students file of every exported folder."""
    return conversion.convert_students(_files(spark, root), DEFAULT)


def convert_users(spark: SparkSession, root: str) -> DataFrame:
    """Converted user file of every exported folder."""
    return conversion.convert_users(_files(spark, root))


def convert_guardians(spark: SparkSession, root: str) -> DataFrame:
    """Converted guardian relationships of every exported folder."""
    return conversion.convert_guardians(_files(spark, root))


def clever_file_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Row counts per exported folder and converted file."""
    files = _files(spark, root)
    shared_dir(spark, "conversion")
    parsed = conversion.parsed_exports(files).checkpoint()
    return conversion.conversion_counts(files, conversion.converted_files(files, DEFAULT, parsed))


def csv_batch_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Dated CSV exports as named tables, in long form."""
    return csvsql.csv_batch_ingest(_files(spark, root))


def sql_over_csv(spark: SparkSession, root: str) -> DataFrame:
    """Status counts over the ingested attendance table, as one SQL statement."""
    return csvsql.sql_over_csv(spark, _files(spark, root), csvsql.ATTENDANCE_STATUS_COUNT)


def csv_merge_inner(spark: SparkSession, root: str) -> DataFrame:
    """Grades joined with fees per school, null keys matching."""
    return csvsql.school_merge(_files(spark, root), "inner")


def csv_merge_any_files(spark: SparkSession, root: str) -> DataFrame:
    """Exported class sections merged with their teachers."""
    return csvsql.sections_with_teachers(_files(spark, root))


def family_fee_balance(spark: SparkSession, root: str) -> DataFrame:
    """Late-pickup fees against payments per family, without the first row of every file."""
    return csvsql.sql_over_csv(spark, _files(spark, root), csvsql.FAMILY_FEE_BALANCE, skip_rows=1)


def feed_file_manifest(spark: SparkSession, root: str) -> DataFrame:
    """File name, rows and bytes of every feed file, read back after both exports have written them."""
    apply_conf(spark)
    return jobs.feed_file_manifest_job(spark, root, shared_dir(spark, "feed-files"))


def csv_merge_left(spark: SparkSession, root: str) -> DataFrame:
    """Grades left-joined with fees per school, null keys matching."""
    return csvsql.school_merge(_files(spark, root), "left")


def html_table_cells(spark: SparkSession, root: str) -> DataFrame:
    """Every table cell of the HTML report files, by grid position."""
    files = _files(spark, root)
    return html.html_table_cells(files.where(files["path"].endswith(".html")))


def exam_scores_raw(spark: SparkSession, root: str) -> DataFrame:
    """Score rows of the raw exam reports."""
    return exams.exam_scores_raw(_files(spark, root), DEFAULT)


def exam_scores_final(spark: SparkSession, root: str) -> DataFrame:
    """Score rows of the final exam reports."""
    return exams.exam_scores_final(_files(spark, root), DEFAULT)


def exam_scores_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Score rows of all exam reports, raw and final."""
    return exams.exam_scores_conversion(_files(spark, root), DEFAULT)


# Landed API responses: snapshot load, fetch health, streaming monitors, diffs


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return _snap(spark, root).api_responses


def entity_snapshot_load(spark: SparkSession, root: str) -> DataFrame:
    """Records of the chosen API responses, one row per record field."""
    return snapshots.entity_snapshot_records(_responses(spark, root))


def failed_fetch_report(spark: SparkSession, root: str) -> DataFrame:
    """URLs that failed at least once, and whether they recovered."""
    return snapshots.failed_fetch_report(_responses(spark, root))


def snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Cell differences between the saved snapshot and the later fetch."""
    return snapshots.snapshot_diff(_responses(spark, root), _snap(spark, root))


def feed_upload_changes(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows that the later fetch would add, remove or change."""
    return updates.feed_upload_changes(_snap(spark, root), _responses(spark, root))


def household_mailing_list(spark: SparkSession, root: str) -> DataFrame:
    """Households with their families, students and emails."""
    s = _snap(spark, root)
    return households.household_mailing_list(s.families, s.family_contacts)


# Reports of records left out of the registration report and the class roster


def registration_dropped_students(spark: SparkSession, root: str) -> DataFrame:
    """Listed student-class pairs the registration report leaves out, with the reason."""
    s = _snap(spark, root)
    return registration.registration_dropped_students(s.students, s.student_classes, s.classes, s.employees, s.families)


def class_roster_dropped_entries(spark: SparkSession, root: str) -> DataFrame:
    """Class-directory entries the roster leaves out, with the reason."""
    s = _snap(spark, root)
    return roster.class_roster_dropped_entries(s.classes, s.class_students, s.students, s.families, s.family_contacts)

"""SDS 2.1 rostering feed: orgs, users, roles, classes, enrollments, sessions,
courses and relationships, for every school of a snapshot in one plan each.

Each function maps snapshot DataFrames to one feed DataFrame keyed by
`school_id` plus the feed's own key. Nothing is collected; writing is left to
`rollcall.sources.csv_sink`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.config import DEFAULT, SDS_COURSE_SUBJECT, STAFF_DOMAIN, STUDENT_DOMAIN, RosterConfig
from rollcall.functions.codes import has_staff_id, is_teaching, relationship_role, staff_role
from rollcall.functions.text import e164, present, section_title, staff_address, strip, student_address
from rollcall.operators.contacts import contact_student_pairs, is_feed_contact, with_family_pos
from rollcall.operators.dedup import last_wins
from rollcall.operators.joins import broadcast_if_small
from rollcall.operators.years import current_years
from rollcall.plans.sql import date_sql, e164_sql, present_sql, staff_address_sql, strip_sql, student_address_sql


def null_text():
    return F.lit(None).cast("string")


def null_date():
    return F.lit(None).cast("date")


USER_COLUMNS = [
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

# Branch order of the users and roles feeds: on equal IDs the larger wins.
CONTACT, STUDENT, TEACHER = 1, 2, 3
BRANCH_NAMES = {CONTACT: "contact", STUDENT: "student", TEACHER: "teacher"}


def graded_students(students: DataFrame) -> DataFrame:
    """Students the feeds include: details present and Grade not null ('' kept)."""
    return students.where(F.col("details").isNotNull() & F.col("details.Grade").isNotNull())


def active_teachers(employees: DataFrame) -> DataFrame:
    """Employees who teach: Position exactly Teacher or Substitute, Active = 1 and Current = 1."""
    return employees.where(is_teaching("Position", "Active", "Current"))


def unique_school_rows(schools: DataFrame) -> DataFrame:
    """Per school: the number of distinct school rows and, when it is one, the Name."""
    return (
        schools.distinct()
        .groupBy("school_id")
        .agg(F.count(F.lit(1)).alias("n_school_rows"), F.max("Name").alias("Name"))
    )


def sds_orgs(schools: DataFrame) -> DataFrame:
    """One organisation per school that has exactly one distinct school record."""
    per_school = unique_school_rows(schools).where(F.col("n_school_rows") == 1)
    return per_school.select(
        "school_id",
        F.col("school_id").cast("string").alias("sourcedId"),
        F.col("Name").alias("name"),
        F.lit("school").alias("type"),
        null_text().alias("parentSourcedId"),
    )


def feed_contact_phone(contacts: DataFrame) -> DataFrame:
    """The chosen phone of each contact: first present of cell, work, home."""
    chosen = F.coalesce(*[F.when(present(c), F.col(c)) for c in ("CellPhone", "WorkPhone", "HomePhone")])
    return contacts.withColumn("_phone_raw", chosen)


def user_branches(
    family_contacts: DataFrame, families: DataFrame, students: DataFrame, employees: DataFrame, cfg: RosterConfig
) -> DataFrame:
    """The three user populations in one schema, with branch and order columns."""
    contacts = feed_contact_phone(with_family_pos(family_contacts.where(is_feed_contact()), families))
    contact_rows = contacts.select(
        "school_id",
        F.col("ID").alias("sourcedId"),
        F.col("Email").alias("username"),
        strip("LastName").alias("familyName"),
        strip("FirstName").alias("givenName"),
        null_text().alias("activeDirectoryMatchId"),
        F.col("Email").alias("email"),
        e164("_phone_raw").alias("phone"),
        null_text().alias("sms"),
        null_text().alias("userNumber"),
        F.lit(CONTACT).alias("_branch"),
        F.col("_fam_pos").alias("_o1"),
        F.col("_pos").alias("_o2"),
    )
    s = graded_students(students)
    address = student_address("details.FirstName", "details.LastName", cfg.student_domain)
    student_rows = s.select(
        "school_id",
        F.col("ID").alias("sourcedId"),
        address.alias("username"),
        F.col("details.LastName").alias("familyName"),
        F.col("details.FirstName").alias("givenName"),
        address.alias("activeDirectoryMatchId"),
        address.alias("email"),
        null_text().alias("phone"),
        null_text().alias("sms"),
        F.col("ID").alias("userNumber"),
        F.lit(STUDENT).alias("_branch"),
        F.lit(None).cast("long").alias("_o1"),
        F.col("_pos").alias("_o2"),
    )
    t = active_teachers(employees)
    staff = staff_email(t, cfg)
    teacher_rows = t.select(
        "school_id",
        F.col("ID").alias("sourcedId"),
        staff.alias("username"),
        F.col("LastName").alias("familyName"),
        F.col("FirstName").alias("givenName"),
        staff.alias("activeDirectoryMatchId"),
        staff.alias("email"),
        null_text().alias("phone"),
        null_text().alias("sms"),
        F.col("ID").alias("userNumber"),
        F.lit(TEACHER).alias("_branch"),
        F.lit(None).cast("long").alias("_o1"),
        F.col("_pos").alias("_o2"),
    )
    return contact_rows.unionByName(student_rows).unionByName(teacher_rows)


def staff_email(employees: DataFrame, cfg: RosterConfig, include_domain: bool = True):
    """Staff address of employees: the kept staff email or a generated first.surname."""
    return staff_address("FirstName", "LastName", "Email1", cfg.staff_domain, include_domain)


def sds_users(
    family_contacts: DataFrame,
    families: DataFrame,
    students: DataFrame,
    employees: DataFrame,
    cfg: RosterConfig = DEFAULT,
) -> DataFrame:
    """Contacts, graded students and active teachers; one row per school and ID,
    teacher over student over contact, later contacts over earlier ones."""
    rows = user_branches(family_contacts, families, students, employees, cfg)
    return last_wins(rows, ["school_id", "sourcedId"], ["_branch", "_o1", "_o2"], USER_COLUMNS)


def sds_roles(students: DataFrame, employees: DataFrame) -> DataFrame:
    """A student role per graded student and a staff role per teaching employee; a teacher wins a shared ID."""
    student_rows = graded_students(students).select(
        "school_id", F.col("ID").alias("userSourcedId"), F.lit("student").alias("role"), F.lit(STUDENT).alias("_b")
    )
    teacher_rows = active_teachers(employees).select(
        "school_id", F.col("ID").alias("userSourcedId"), staff_role("Position").alias("role"), F.lit(TEACHER).alias("_b")
    )
    picked = last_wins(student_rows.unionByName(teacher_rows), ["school_id", "userSourcedId"], ["_b"], ["role"])
    return picked.select(
        "school_id",
        "userSourcedId",
        F.col("school_id").cast("string").alias("orgSourcedId"),
        "role",
        null_text().alias("sessionSourcedIds"),
        null_text().alias("grade"),
        null_text().alias("isPrimary"),
        null_date().alias("roleStartDate"),
        null_date().alias("roleEndDate"),
    )


def _with_current_year(classes: DataFrame, school_years: DataFrame) -> DataFrame:
    years = current_years(school_years).select("school_id", F.col("Name").alias("_year_name"))
    return classes.join(broadcast_if_small(years), "school_id", "left")


def sds_classes(classes: DataFrame, school_years: DataFrame) -> DataFrame:
    """One class per classes row, titled name-section, in the school's current session."""
    c = _with_current_year(classes, school_years)
    return c.select(
        "school_id",
        F.col("ID").alias("sourcedId"),
        F.col("school_id").cast("string").alias("orgSourcedId"),
        section_title("Name", "Section").alias("title"),
        F.col("_year_name").alias("sessionSourcedIds"),
        F.col("ID").alias("courseSourcedId"),
        F.col("ID").alias("code"),
    )


def sds_courses(classes: DataFrame, school_years: DataFrame) -> DataFrame:
    """One course per classes row in the school's current year, with the fixed course subject."""
    c = _with_current_year(classes, school_years)
    return c.select(
        "school_id",
        F.col("ID").alias("sourcedId"),
        F.col("school_id").cast("string").alias("orgSourcedId"),
        F.col("Name").alias("title"),
        F.col("ID").alias("code"),
        F.col("_year_name").alias("schoolYearSourcedId"),
        F.lit(SDS_COURSE_SUBJECT).alias("subject"),
        null_text().alias("grade"),
    )


def sds_academic_sessions(school_years: DataFrame) -> DataFrame:
    """The current school year of each school with its start and end dates."""
    y = current_years(school_years).where(F.col("has_details"))
    return y.select(
        "school_id",
        F.col("Name").alias("sourcedId"),
        F.col("Name").alias("title"),
        F.lit("schoolYear").alias("type"),
        F.year("q1_start").alias("schoolYear"),
        F.col("q1_start").alias("startDate"),
        F.col("end_date").alias("endDate"),
    )


def listed_enrollments(students: DataFrame, student_classes: DataFrame) -> DataFrame:
    """student_classes rows of known students (same school), any class ID."""
    known = students.select("school_id", F.col("ID").alias("students_id"))
    return student_classes.join(known, ["school_id", "students_id"], "left_semi")


def sds_enrollments(students: DataFrame, student_classes: DataFrame, classes: DataFrame) -> DataFrame:
    """Listed student-class pairs plus each class's primary teacher; a pair that is both is a teacher row."""
    student_rows = listed_enrollments(students, student_classes).select(
        "school_id",
        F.col("ID").alias("classSourcedId"),
        F.col("students_id").alias("userSourcedId"),
        F.lit(0).alias("_is_teacher"),
    )
    teacher_rows = classes.where(has_staff_id("PrimaryStaffID")).select(
        "school_id",
        F.col("ID").alias("classSourcedId"),
        F.col("PrimaryStaffID").alias("userSourcedId"),
        F.lit(1).alias("_is_teacher"),
    )
    both = student_rows.unionByName(teacher_rows)
    per_pair = both.groupBy("school_id", "classSourcedId", "userSourcedId").agg(F.max("_is_teacher").alias("t"))
    return per_pair.select(
        "school_id",
        "classSourcedId",
        "userSourcedId",
        F.when(F.col("t") == 1, F.lit("teacher")).otherwise(F.lit("student")).alias("role"),
    )


def sds_relationships(families: DataFrame, family_contacts: DataFrame) -> DataFrame:
    """Every eligible contact related to every student its family lists; the later contact wins a pair."""
    pairs = contact_student_pairs(families, family_contacts.where(is_feed_contact()))
    rows = pairs.select(
        "school_id",
        F.col("student_id").alias("userSourcedId"),
        F.col("ID").alias("relationshipUserSourcedId"),
        relationship_role("Relation").alias("relationshipRole"),
        "_fam_pos",
        "_pos",
    )
    return last_wins(
        rows,
        ["school_id", "userSourcedId", "relationshipUserSourcedId"],
        ["_fam_pos", "_pos"],
        ["relationshipRole"],
    )


SDS_FEEDS = (
    "orgs",
    "users",
    "roles",
    "classes",
    "enrollments",
    "academicSessions",
    "courses",
    "relationships",
)


def sds_feeds(snap, cfg: RosterConfig = DEFAULT) -> dict[str, DataFrame]:
    """All eight feeds of a snapshot, by file name."""
    return {
        "orgs": sds_orgs(snap.schools),
        "users": sds_users(snap.family_contacts, snap.families, snap.students, snap.employees, cfg),
        "roles": sds_roles(snap.students, snap.employees),
        "classes": sds_classes(snap.classes, snap.school_years),
        "enrollments": sds_enrollments(snap.students, snap.student_classes, snap.classes),
        "academicSessions": sds_academic_sessions(snap.school_years),
        "courses": sds_courses(snap.classes, snap.school_years),
        "relationships": sds_relationships(snap.families, snap.family_contacts),
    }


def feed_rows(feeds: dict[str, DataFrame]) -> DataFrame:
    """The rows of all feeds in one table: school_id, feed, and cells (the columns in feed order, as text)."""
    parts = [
        df.select(
            "school_id", F.lit(name).alias("feed"), F.array(*[F.col(c).cast("string") for c in df.columns if c != "school_id"]).alias("cells")
        )
        for name, df in feeds.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def feed_row_counts(feeds: dict[str, DataFrame], school_col: str = "school_id") -> DataFrame:
    """(school_id, feed, rows) for every school and feed with at least one row."""
    parts = [
        df.groupBy(F.col(school_col).cast("long").alias("school_id"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("school_id", F.lit(name).alias("feed"), "rows")
        for name, df in feeds.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# DuckDB statements over the same tables, used as independent checks.

CURRENT_YEAR_CTE = """cy AS (
    SELECT school_id, arg_min(details, _pos) AS d, arg_min(ID, _pos) AS year_id, count(*) AS n_flagged
    FROM school_years WHERE "Current" = '1' GROUP BY school_id)"""

SDS_ORGS_SQL = """
SELECT school_id, CAST(school_id AS VARCHAR) AS sourcedId, max(Name) AS name, 'school' AS type,
       CAST(NULL AS VARCHAR) AS parentSourcedId
FROM (SELECT DISTINCT school_id, Name FROM schools)
GROUP BY school_id HAVING count(*) = 1
"""

SDS_ROLES_SQL = """
WITH u AS (
    SELECT school_id, ID AS userSourcedId, 'student' AS role, 2 AS b FROM students
    WHERE details IS NOT NULL AND details.Grade IS NOT NULL
    UNION ALL
    SELECT school_id, ID, CASE Position WHEN 'Teacher' THEN 'teacher' ELSE 'substitute' END, 3 FROM employees
    WHERE Position IN ('Teacher', 'Substitute') AND Active = 1 AND "Current" = 1)
SELECT school_id, userSourcedId, CAST(school_id AS VARCHAR) AS orgSourcedId, arg_max(role, b) AS role,
       CAST(NULL AS VARCHAR) AS sessionSourcedIds, CAST(NULL AS VARCHAR) AS grade, CAST(NULL AS VARCHAR) AS isPrimary,
       CAST(NULL AS DATE) AS roleStartDate, CAST(NULL AS DATE) AS roleEndDate
FROM u GROUP BY school_id, userSourcedId
"""

SDS_CLASSES_SQL = f"""
WITH {CURRENT_YEAR_CTE}
SELECT c.school_id, c.ID AS sourcedId, CAST(c.school_id AS VARCHAR) AS orgSourcedId,
       CASE WHEN c.Section IS NOT NULL AND c.Section <> '' THEN c.Name || '-' || c.Section ELSE c.Name END AS title,
       cy.d.Name AS sessionSourcedIds, c.ID AS courseSourcedId, c.ID AS code
FROM classes c LEFT JOIN cy ON cy.school_id = c.school_id
"""

SDS_COURSES_SQL = f"""
WITH {CURRENT_YEAR_CTE}
SELECT c.school_id, c.ID AS sourcedId, CAST(c.school_id AS VARCHAR) AS orgSourcedId, c.Name AS title, c.ID AS code,
       cy.d.Name AS schoolYearSourcedId, '24039' AS subject, CAST(NULL AS VARCHAR) AS grade
FROM classes c LEFT JOIN cy ON cy.school_id = c.school_id
"""

SDS_ENROLLMENTS_SQL = """
WITH pairs AS (
    SELECT sc.school_id, sc.ID AS cls, sc.students_id AS usr, 0 AS t FROM student_classes sc
    WHERE EXISTS (SELECT 1 FROM students s WHERE s.school_id = sc.school_id AND s.ID = sc.students_id)
    UNION ALL
    SELECT school_id, ID, PrimaryStaffID, 1 FROM classes
    WHERE PrimaryStaffID IS NOT NULL AND PrimaryStaffID NOT IN ('', '0'))
SELECT school_id, cls AS classSourcedId, usr AS userSourcedId,
       CASE WHEN max(t) = 1 THEN 'teacher' ELSE 'student' END AS role
FROM pairs GROUP BY school_id, cls, usr
"""


SDS_ACADEMIC_SESSIONS_SQL = f"""
WITH {CURRENT_YEAR_CTE}
SELECT school_id, d.Name AS sourcedId, d.Name AS title, 'schoolYear' AS type,
       CAST(year({date_sql('d.Q1.StartDate')}) AS INTEGER) AS schoolYear,
       {date_sql('d.Q1.StartDate')} AS startDate, {date_sql('d.EndDate')} AS endDate
FROM cy WHERE d IS NOT NULL
"""

CURRENT_SCHOOL_YEAR_SQL = f"""
WITH {CURRENT_YEAR_CTE}
SELECT school_id, year_id, d.Name AS Name, {date_sql('d.Q1.StartDate')} AS q1_start,
       {date_sql('d.Q3.StartDate')} AS q3_start, {date_sql('d.EndDate')} AS end_date, n_flagged
FROM cy
"""

_FEED_CONTACT = """Email IS NOT NULL AND Email <> '' AND FirstName IS NOT NULL AND FirstName <> ''
      AND LastName IS NOT NULL AND LastName <> ''"""

SDS_RELATIONSHIPS_SQL = f"""
WITH fs AS (SELECT school_id, ID AS family_id, _pos AS fp, unnest(student_ids) AS sid FROM families),
c AS (SELECT *, {strip_sql('Relation')} AS r FROM family_contacts WHERE {_FEED_CONTACT}),
pairs AS (
    SELECT fs.school_id, fs.sid, c.ID AS cid, fs.fp, c._pos AS cp,
           CASE WHEN c.r IS NULL OR c.r = '' THEN 'parent'
                WHEN c.r IN ('Mother', 'Father', 'Stepmother', 'Stepfather', 'Parents') THEN 'parent'
                WHEN c.r IN ('Grandmother', 'Grandfather', 'Grandparents', 'Aunt', 'Uncle', 'Sibling', 'Relative')
                    THEN 'relative'
                WHEN c.r IN ('Nanny', 'DayCare Provider', 'Helper') THEN 'aide'
                WHEN c.r = 'Partner' THEN 'guardian'
                ELSE 'other' END AS role
    FROM fs JOIN c ON c.families_id = fs.family_id)
SELECT school_id, sid AS userSourcedId, cid AS relationshipUserSourcedId,
       first(role ORDER BY fp DESC NULLS LAST, cp DESC NULLS LAST, role DESC) AS relationshipRole
FROM pairs GROUP BY school_id, sid, cid
"""

SDS_USERS_SQL = f"""
WITH c AS (
    SELECT c.*, f._pos AS fp,
           coalesce(CASE WHEN {present_sql('c.CellPhone')} THEN c.CellPhone END,
                    CASE WHEN {present_sql('c.WorkPhone')} THEN c.WorkPhone END,
                    CASE WHEN {present_sql('c.HomePhone')} THEN c.HomePhone END) AS raw
    FROM family_contacts c LEFT JOIN families f ON f.school_id = c.school_id AND f.ID = c.families_id
    WHERE {present_sql('c.Email')} AND {present_sql('c.FirstName')} AND {present_sql('c.LastName')}),
s AS (SELECT *, {student_address_sql('details.FirstName', 'details.LastName', STUDENT_DOMAIN)} AS a FROM students
      WHERE details IS NOT NULL AND details.Grade IS NOT NULL),
t AS (SELECT *, {staff_address_sql('FirstName', 'LastName', 'Email1', STAFF_DOMAIN)} AS a FROM employees
      WHERE Position IN ('Teacher', 'Substitute') AND Active = 1 AND "Current" = 1),
u AS (
    SELECT school_id, ID AS sourcedId, Email AS username, {strip_sql('LastName')} AS familyName,
           {strip_sql('FirstName')} AS givenName, CAST(NULL AS VARCHAR) AS activeDirectoryMatchId, Email AS email,
           {e164_sql('raw')} AS phone, CAST(NULL AS VARCHAR) AS sms, CAST(NULL AS VARCHAR) AS userNumber,
           1 AS b, fp AS o1, _pos AS o2 FROM c
    UNION ALL
    SELECT school_id, ID, a, details.LastName, details.FirstName, a, a, NULL, NULL, ID, 2, NULL, _pos FROM s
    UNION ALL
    SELECT school_id, ID, a, LastName, FirstName, a, a, NULL, NULL, ID, 3, NULL, _pos FROM t),
w AS (
    SELECT school_id, sourcedId,
           first(struct_pack(username := username, familyName := familyName, givenName := givenName,
                             activeDirectoryMatchId := activeDirectoryMatchId, email := email, phone := phone,
                             sms := sms, userNumber := userNumber)
                 ORDER BY b DESC, o1 DESC NULLS LAST, o2 DESC NULLS LAST, username DESC NULLS LAST,
                          familyName DESC NULLS LAST, givenName DESC NULLS LAST, activeDirectoryMatchId DESC NULLS LAST,
                          email DESC NULLS LAST, phone DESC NULLS LAST, sms DESC NULLS LAST, userNumber DESC NULLS LAST) AS v
    FROM u GROUP BY school_id, sourcedId)
SELECT school_id, sourcedId, v.username, v.familyName, v.givenName, v.activeDirectoryMatchId, v.email, v.phone,
       v.sms, v.userNumber
FROM w
"""


def _count_per_school(feed: str, sql: str) -> str:
    return f"SELECT school_id, '{feed}' AS feed, count(*) AS rows FROM ({sql}) GROUP BY school_id"


SDS_FEED_EXPORT_SQL = "\nUNION ALL\n".join(
    _count_per_school(feed, sql)
    for feed, sql in (
        ("orgs", SDS_ORGS_SQL),
        ("users", SDS_USERS_SQL),
        ("roles", SDS_ROLES_SQL),
        ("classes", SDS_CLASSES_SQL),
        ("enrollments", SDS_ENROLLMENTS_SQL),
        ("academicSessions", SDS_ACADEMIC_SESSIONS_SQL),
        ("courses", SDS_COURSES_SQL),
        ("relationships", SDS_RELATIONSHIPS_SQL),
    )
)

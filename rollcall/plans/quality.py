"""Data-quality rules over the snapshot, as one findings table.

Each rule returns rows of (school_id, entity, id, rule, field, value, context).
Rules that check several fields of a record evaluate them in one pass:
an array of per-field findings is built per row and exploded, so each table
is scanned once per rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.config import (
    DEFAULT,
    GRADE_CODES,
    GUARDIAN_ROLES,
    OTHER_KNOWN_RELATIONS,
    RELATION_PRIORITY,
    RELATIONSHIP_ROLES,
    RosterConfig,
)
from rollcall.functions.codes import (
    contact_priority,
    has_staff_id,
    is_known_grade,
    is_known_relation,
)
from rollcall.functions.text import e164, is_padded, null_to_empty, present, strip
from rollcall.operators.contacts import is_feed_contact, is_primary
from rollcall.plans.sds import feed_contact_phone
from rollcall.plans.sql import e164_sql, strip_sql

FINDING_COLUMNS = ["school_id", "entity", "id", "rule", "field", "value", "context"]


def person_context(first: str = "FirstName", last: str = "LastName") -> Column:
    return F.concat(null_to_empty(first), F.lit(" "), null_to_empty(last))


def field_findings(df: DataFrame, entity: str, rule: str, checks: dict[str, Column], context: Column) -> DataFrame:
    """Findings for every (row, field) whose check is true, in one scan."""
    items = [
        F.when(cond, F.struct(F.lit(field).alias("field"), F.col(field).alias("value")))
        for field, cond in checks.items()
    ]
    exploded = df.select(
        "school_id",
        F.col("ID").alias("id"),
        context.alias("context"),
        F.explode(F.filter(F.array(*items), lambda x: x.isNotNull())).alias("f"),
    )
    return exploded.select(
        "school_id",
        F.lit(entity).alias("entity"),
        "id",
        F.lit(rule).alias("rule"),
        F.col("f.field").alias("field"),
        F.col("f.value").alias("value"),
        "context",
    ).distinct()


def dq_student_padding(students: DataFrame) -> DataFrame:
    """Student first or last names with leading or trailing whitespace."""
    checks = {c: is_padded(c) for c in ("FirstName", "LastName")}
    return field_findings(students, "students", "dq_student_padding", checks, person_context())


def dq_student_characters(students: DataFrame) -> DataFrame:
    """Student names containing brackets, commas, slashes or a spaced hyphen."""
    bad = r"[(),/]| - "
    checks = {c: F.coalesce(F.col(c).rlike(bad), F.lit(False)) for c in ("FirstName", "LastName")}
    return field_findings(students, "students", "dq_student_characters", checks, person_context())


def dq_double_space(students: DataFrame) -> DataFrame:
    """Student first names with two spaces in a row inside the trimmed name."""
    checks = {"FirstName": F.coalesce(strip("FirstName").contains("  "), F.lit(False))}
    return field_findings(students, "students", "dq_double_space", checks, person_context())


def dq_surname_space(students: DataFrame) -> DataFrame:
    """Student surnames with an inner space and no name particle."""
    low = F.lower("LastName")
    particle = low.contains("zu ") | low.contains("von ") | low.contains("van ") | low.contains("de ")
    fires = present("LastName") & strip("LastName").contains(" ") & ~particle
    checks = {"LastName": F.coalesce(fires, F.lit(False))}
    return field_findings(students, "students", "dq_surname_space", checks, person_context())


def active_employees(employees: DataFrame) -> DataFrame:
    """Employees with Active set and not 0."""
    return employees.where(F.col("Active").isNotNull() & (F.col("Active") != 0))


def dq_employee_padding(employees: DataFrame) -> DataFrame:
    """Padded names or email of active employees."""
    checks = {c: is_padded(c) for c in ("FirstName", "LastName", "Email1")}
    return field_findings(active_employees(employees), "employees", "dq_employee_padding", checks, person_context())


def dq_employee_domain(employees: DataFrame, cfg: RosterConfig = DEFAULT) -> DataFrame:
    """Active employees whose trimmed, lower-cased email is outside the staff domain."""
    e = active_employees(employees).where(present("Email1"))
    checks = {"Email1": ~F.lower(strip("Email1")).endswith(cfg.staff_domain.lower())}
    return field_findings(e, "employees", "dq_employee_domain", checks, person_context())


def dq_contact_padding(family_contacts: DataFrame, families: DataFrame) -> DataFrame:
    """Padded names or email of contacts of known families."""
    fam = families.select(F.col("school_id").alias("_fs"), F.col("ID").alias("_fid"), F.col("Name").alias("_fam_name"))
    c = family_contacts.join(
        fam, (family_contacts["school_id"] == fam["_fs"]) & (family_contacts["families_id"] == fam["_fid"]), "inner"
    )
    context = F.concat(person_context(), F.lit(" of family "), null_to_empty("_fam_name"))
    checks = {col: is_padded(col) for col in ("FirstName", "LastName", "Email")}
    return field_findings(c, "family_contacts", "dq_contact_padding", checks, context)


def _record_findings(df: DataFrame, entity: str, rule: str) -> DataFrame:
    return df.select(
        "school_id",
        F.lit(entity).alias("entity"),
        F.col("ID").alias("id"),
        F.lit(rule).alias("rule"),
        F.lit("Name").alias("field"),
        F.col("Name").alias("value"),
        F.col("Name").alias("context"),
    ).distinct()


def dq_empty_families(families: DataFrame, students: DataFrame) -> DataFrame:
    """Families that no student names as its family."""
    referenced = students.select(F.col("FamilyID").alias("ID")).where(F.col("ID").isNotNull()).distinct()
    empty = families.join(referenced, "ID", "left_anti")
    return _record_findings(empty, "families", "dq_empty_families")


def classes_with_students(students: DataFrame, student_classes: DataFrame, count_all: bool = False) -> DataFrame:
    """(school_id, ID) of classes that count as having students.

    By default only students with exactly one class row count (repeated rows
    count too); with count_all every class row of a known student counts.
    """
    known = students.select("school_id", F.col("ID").alias("students_id"))
    rows = student_classes.join(known, ["school_id", "students_id"], "left_semi")
    if count_all:
        return rows.select("school_id", "ID").distinct()
    single = (
        rows.groupBy("school_id", "students_id")
        .agg(F.count(F.lit(1)).alias("n"), F.max("ID").alias("ID"))
        .where(F.col("n") == 1)
    )
    return single.select("school_id", "ID").distinct()


def dq_empty_classes(
    classes: DataFrame, student_classes: DataFrame, students: DataFrame, count_all: bool = False
) -> DataFrame:
    """Classes without a student that has exactly one class row (or any class row with count_all)."""
    taken = classes_with_students(students, student_classes, count_all)
    empty = classes.join(taken, ["school_id", "ID"], "left_anti")
    return _record_findings(empty, "classes", "dq_empty_classes")


def rule_findings(df: DataFrame, entity: str, checks: list[tuple[str, str, Column]], context: Column) -> DataFrame:
    """Findings of several (rule, field, condition) checks over one table in one scan."""
    items = [
        F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(field).alias("field"), F.col(field).alias("value")))
        for rule, field, cond in checks
    ]
    exploded = df.select(
        "school_id",
        F.col("ID").alias("id"),
        context.alias("context"),
        F.explode(F.filter(F.array(*items), lambda x: x.isNotNull())).alias("f"),
    )
    return exploded.select(
        "school_id",
        F.lit(entity).alias("entity"),
        "id",
        F.col("f.rule").alias("rule"),
        F.col("f.field").alias("field"),
        F.col("f.value").alias("value"),
        "context",
    )


def student_checks() -> list[tuple[str, str, Column]]:
    low = F.lower("LastName")
    particle = low.contains("zu ") | low.contains("von ") | low.contains("van ") | low.contains("de ")
    surname = present("LastName") & strip("LastName").contains(" ") & ~particle
    out = [("dq_student_padding", c, is_padded(c)) for c in ("FirstName", "LastName")]
    out += [("dq_student_characters", c, F.coalesce(F.col(c).rlike(r"[(),/]| - "), F.lit(False))) for c in ("FirstName", "LastName")]
    out.append(("dq_double_space", "FirstName", F.coalesce(strip("FirstName").contains("  "), F.lit(False))))
    out.append(("dq_surname_space", "LastName", F.coalesce(surname, F.lit(False))))
    return out


def dq_report(snap, cfg: RosterConfig = DEFAULT, count_all: bool = False) -> DataFrame:
    """All nine registration-data rules; findings never fail the run.

    The four student rules share one scan of students and the two employee
    rules one scan of employees.
    """
    students = rule_findings(snap.students, "students", student_checks(), person_context())
    active = active_employees(snap.employees)
    domain = present("Email1") & ~F.lower(strip("Email1")).endswith(cfg.staff_domain.lower())
    employee_checks = [("dq_employee_padding", c, is_padded(c)) for c in ("FirstName", "LastName", "Email1")]
    employee_checks.append(("dq_employee_domain", "Email1", F.coalesce(domain, F.lit(False))))
    employees = rule_findings(active, "employees", employee_checks, person_context())
    parts = [
        students,
        employees,
        dq_contact_padding(snap.family_contacts, snap.families),
        dq_empty_families(snap.families, snap.students),
        dq_empty_classes(snap.classes, snap.student_classes, snap.students, count_all),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def dq_missing_teacher(classes: DataFrame) -> DataFrame:
    """Classes without a usable teacher name or staff ID, one row per reason."""
    no_name = F.coalesce(strip("PrimaryTeacher"), F.lit("")) == ""
    reasons = F.array(
        F.when(no_name, F.lit("no_teacher_name")),
        F.when(~has_staff_id("PrimaryStaffID"), F.lit("no_staff_id")),
    )
    return classes.select(
        "school_id",
        F.col("ID").alias("class_id"),
        "Name",
        F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"),
    )


def dq_family_contacts(families: DataFrame, family_contacts: DataFrame) -> DataFrame:
    """Families with no usable email, no primary parent, or more than two."""
    usable_email = (contact_priority("PrimaryParent", null_to_empty("Relation")) < 100) & F.coalesce(
        strip("Email").contains("@"), F.lit(False)
    )
    per_family = family_contacts.groupBy("school_id", "families_id").agg(
        F.count_if(usable_email).alias("n_email"),
        F.count_if(is_primary()).alias("n_primary"),
    )
    f = families.select("school_id", F.col("ID").alias("family_id"), "Code")
    joined = f.join(
        per_family.withColumnRenamed("families_id", "family_id"), ["school_id", "family_id"], "left"
    ).fillna(0, ["n_email", "n_primary"])
    problems = F.array(
        F.when(F.col("n_email") == 0, F.lit("no_email")),
        F.when(F.col("n_primary") == 0, F.lit("no_primary_parent")),
        F.when(F.col("n_primary") > 2, F.lit("too_many_primary_parents")),
    )
    return joined.select(
        "school_id",
        "family_id",
        "Code",
        F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("problem"),
        F.col("n_primary").cast("long").alias("n_primary"),
    )


def dq_unmapped_values(students: DataFrame, classes: DataFrame, family_contacts: DataFrame) -> DataFrame:
    """Values the feed mappings do not know, one row per distinct finding."""

    def rows(df, entity, id_col, kind, value):
        return df.select(
            "school_id",
            F.lit(entity).alias("entity"),
            F.col(id_col).alias("id"),
            F.lit(kind).alias("kind"),
            value.cast("string").alias("value"),
        )

    grade = F.col("details.Grade")
    grades = rows(students.where(grade.isNotNull() & ~is_known_grade(grade)), "students", "ID", "grade", grade)
    skipped = rows(
        students.where(F.col("details").isNull() | grade.isNull()), "students", "ID", "grade_missing", F.lit(None)
    )
    term = F.col("TermLength")
    terms = rows(
        classes.where(term.isNull() | ~term.isin("First", "Second", "Full Year")), "classes", "ID", "term", term
    )
    rel = strip("Relation")
    relations = rows(
        family_contacts.where(present(rel) & ~is_known_relation("Relation")),
        "family_contacts",
        "ID",
        "relation",
        F.col("Relation"),
    )
    chosen = feed_contact_phone(family_contacts.where(is_feed_contact()))
    phones = rows(
        chosen.where(F.col("_phone_raw").isNotNull() & e164("_phone_raw").isNull()),
        "family_contacts",
        "ID",
        "phone",
        F.col("_phone_raw"),
    )
    rooms = rows(
        classes.where(F.col("details").isNull() | F.col("details.Facility").isNull()),
        "classes",
        "ID",
        "room",
        F.lit(None),
    )
    out = grades
    for p in (skipped, terms, relations, phones, rooms):
        out = out.unionByName(p)
    return out.distinct()


# DuckDB statements over the same tables, used as independent checks.

DQ_EMPTY_FAMILIES_SQL = """
SELECT DISTINCT school_id, 'families' AS entity, ID AS id, 'dq_empty_families' AS rule, 'Name' AS field,
       Name AS value, Name AS context
FROM families f WHERE NOT EXISTS (SELECT 1 FROM students s WHERE s.FamilyID = f.ID)
"""

DQ_EMPTY_CLASSES_SQL = """
WITH single AS (
    SELECT sc.school_id, sc.students_id, max(sc.ID) AS cls FROM student_classes sc
    WHERE EXISTS (SELECT 1 FROM students s WHERE s.school_id = sc.school_id AND s.ID = sc.students_id)
    GROUP BY sc.school_id, sc.students_id HAVING count(*) = 1)
SELECT DISTINCT c.school_id, 'classes' AS entity, c.ID AS id, 'dq_empty_classes' AS rule, 'Name' AS field,
       c.Name AS value, c.Name AS context
FROM classes c WHERE NOT EXISTS (SELECT 1 FROM single WHERE single.school_id = c.school_id AND single.cls = c.ID)
"""

DQ_MISSING_TEACHER_SQL = f"""
SELECT school_id, ID AS class_id, Name, 'no_teacher_name' AS reason FROM classes
WHERE coalesce({strip_sql('PrimaryTeacher')}, '') = ''
UNION ALL
SELECT school_id, ID, Name, 'no_staff_id' FROM classes WHERE PrimaryStaffID IS NULL OR PrimaryStaffID IN ('', '0')
"""

DQ_EMPLOYEE_DOMAIN_SQL = f"""
SELECT DISTINCT school_id, 'employees' AS entity, ID AS id, 'dq_employee_domain' AS rule, 'Email1' AS field,
       Email1 AS value, coalesce(FirstName, '') || ' ' || coalesce(LastName, '') AS context
FROM employees
WHERE Active IS NOT NULL AND Active <> 0 AND Email1 IS NOT NULL AND Email1 <> ''
  AND NOT ends_with(lower({strip_sql('Email1')}), '@example.org')
"""

DQ_STUDENT_CHARACTERS_SQL = """
SELECT DISTINCT school_id, 'students' AS entity, ID AS id, 'dq_student_characters' AS rule, f.field, f.value,
       coalesce(FirstName, '') || ' ' || coalesce(LastName, '') AS context
FROM students, (SELECT 'FirstName' AS field, FirstName AS value UNION ALL SELECT 'LastName', LastName) f
WHERE regexp_matches(f.value, '[(),/]| - ')
"""


_PERSON_CONTEXT = "coalesce(t.FirstName, '') || ' ' || coalesce(t.LastName, '')"

DQ_STUDENT_PADDING_SQL = f"""
SELECT DISTINCT t.school_id, 'students' AS entity, t.ID AS id, 'dq_student_padding' AS rule, f.field, f.value,
       {_PERSON_CONTEXT} AS context
FROM students t, LATERAL (SELECT 'FirstName' AS field, t.FirstName AS value UNION ALL SELECT 'LastName', t.LastName) f
WHERE f.value IS NOT NULL AND f.value <> '' AND f.value <> {strip_sql('f.value')}
"""

DQ_EMPLOYEE_PADDING_SQL = f"""
SELECT DISTINCT t.school_id, 'employees' AS entity, t.ID AS id, 'dq_employee_padding' AS rule, f.field, f.value,
       {_PERSON_CONTEXT} AS context
FROM employees t, LATERAL (SELECT 'FirstName' AS field, t.FirstName AS value UNION ALL SELECT 'LastName', t.LastName
                           UNION ALL SELECT 'Email1', t.Email1) f
WHERE t.Active IS NOT NULL AND t.Active <> 0 AND f.value IS NOT NULL AND f.value <> '' AND f.value <> {strip_sql('f.value')}
"""

DQ_CONTACT_PADDING_SQL = f"""
SELECT DISTINCT t.school_id, 'family_contacts' AS entity, t.ID AS id, 'dq_contact_padding' AS rule, f.field, f.value,
       {_PERSON_CONTEXT} || ' of family ' || coalesce(fam.Name, '') AS context
FROM family_contacts t JOIN families fam ON fam.school_id = t.school_id AND fam.ID = t.families_id,
     LATERAL (SELECT 'FirstName' AS field, t.FirstName AS value UNION ALL SELECT 'LastName', t.LastName
              UNION ALL SELECT 'Email', t.Email) f
WHERE f.value IS NOT NULL AND f.value <> '' AND f.value <> {strip_sql('f.value')}
"""

DQ_DOUBLE_SPACE_SQL = f"""
SELECT DISTINCT t.school_id, 'students' AS entity, t.ID AS id, 'dq_double_space' AS rule, 'FirstName' AS field,
       t.FirstName AS value, {_PERSON_CONTEXT} AS context
FROM students t WHERE contains({strip_sql('t.FirstName')}, '  ')
"""

DQ_SURNAME_SPACE_SQL = f"""
SELECT DISTINCT t.school_id, 'students' AS entity, t.ID AS id, 'dq_surname_space' AS rule, 'LastName' AS field,
       t.LastName AS value, {_PERSON_CONTEXT} AS context
FROM students t
WHERE t.LastName IS NOT NULL AND t.LastName <> '' AND contains({strip_sql('t.LastName')}, ' ')
  AND NOT (contains(lower(t.LastName), 'zu ') OR contains(lower(t.LastName), 'von ')
           OR contains(lower(t.LastName), 'van ') OR contains(lower(t.LastName), 'de '))
"""

DQ_REPORT_SQL = "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT * FROM ({q})"
    for q in (
        DQ_STUDENT_PADDING_SQL,
        DQ_STUDENT_CHARACTERS_SQL,
        DQ_DOUBLE_SPACE_SQL,
        DQ_SURNAME_SPACE_SQL,
        DQ_EMPLOYEE_PADDING_SQL,
        DQ_EMPLOYEE_DOMAIN_SQL,
        DQ_CONTACT_PADDING_SQL,
        DQ_EMPTY_FAMILIES_SQL,
        DQ_EMPTY_CLASSES_SQL,
    )
) + ")"

_PRIORITY_SQL = "CASE WHEN PrimaryParent = 1 THEN 1 " + " ".join(
    f"WHEN coalesce(Relation, '') = '{k}' THEN {v}" for k, v in RELATION_PRIORITY.items()
) + " ELSE 100 END"

DQ_FAMILY_CONTACTS_SQL = f"""
WITH s AS (
    SELECT school_id, families_id,
           count(*) FILTER (WHERE {_PRIORITY_SQL} < 100 AND contains({strip_sql('Email')}, '@')) AS n_email,
           count(*) FILTER (WHERE PrimaryParent = 1) AS n_primary
    FROM family_contacts GROUP BY school_id, families_id),
f AS (SELECT f.school_id, f.ID AS family_id, f.Code, coalesce(s.n_email, 0) AS n_email, coalesce(s.n_primary, 0) AS n_primary
      FROM families f LEFT JOIN s ON s.school_id = f.school_id AND s.families_id = f.ID)
SELECT school_id, family_id, Code, 'no_email' AS problem, n_primary FROM f WHERE n_email = 0
UNION ALL SELECT school_id, family_id, Code, 'no_primary_parent', n_primary FROM f WHERE n_primary = 0
UNION ALL SELECT school_id, family_id, Code, 'too_many_primary_parents', n_primary FROM f WHERE n_primary > 2
"""

_KNOWN_RELATIONS_SQL = ", ".join(
    "'" + r + "'" for r in sorted(set(RELATIONSHIP_ROLES) | set(GUARDIAN_ROLES) | set(OTHER_KNOWN_RELATIONS))
)
_KNOWN_GRADES_SQL = ", ".join(f"'{g}'" for g in GRADE_CODES)

DQ_UNMAPPED_VALUES_SQL = f"""
SELECT DISTINCT * FROM (
    SELECT school_id, 'students' AS entity, ID AS id, 'grade' AS kind, details.Grade AS value FROM students
    WHERE details.Grade IS NOT NULL AND details.Grade NOT IN ({_KNOWN_GRADES_SQL})
    UNION ALL
    SELECT school_id, 'students', ID, 'grade_missing', NULL FROM students WHERE details IS NULL OR details.Grade IS NULL
    UNION ALL
    SELECT school_id, 'classes', ID, 'term', TermLength FROM classes
    WHERE TermLength IS NULL OR TermLength NOT IN ('First', 'Second', 'Full Year')
    UNION ALL
    SELECT school_id, 'family_contacts', ID, 'relation', Relation FROM family_contacts
    WHERE {strip_sql('Relation')} <> '' AND {strip_sql('Relation')} NOT IN ({_KNOWN_RELATIONS_SQL})
    UNION ALL
    SELECT school_id, 'family_contacts', ID, 'phone', raw FROM (
        SELECT *, coalesce(CASE WHEN CellPhone <> '' THEN CellPhone END, CASE WHEN WorkPhone <> '' THEN WorkPhone END,
                           CASE WHEN HomePhone <> '' THEN HomePhone END) AS raw
        FROM family_contacts
        WHERE Email <> '' AND FirstName <> '' AND LastName <> '')
    WHERE raw IS NOT NULL AND {e164_sql('raw')} IS NULL
    UNION ALL
    SELECT school_id, 'classes', ID, 'room', NULL FROM classes WHERE details IS NULL OR details.Facility IS NULL)
"""

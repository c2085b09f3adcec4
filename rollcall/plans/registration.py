"""Registration report: one row per student and class taught by a known employee,
with custom fields, room, teacher, family and the first primary parents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.config import DEFAULT, REGISTRATION_CUSTOM_FIELDS, STUDENT_DOMAIN, RosterConfig
from rollcall.functions.text import class_name, last_comma_first, shift_code, student_address
from rollcall.operators.contacts import is_primary
from rollcall.operators.joins import spread_null_key
from rollcall.operators.ranking import spread_slots, top_k
from rollcall.plans.sql import shift_sql, student_address_sql

REPORT_COLUMNS = [
    "StudentLastName",
    "StudentFirstName",
    "StudentName",
    "Allergies",
    "IEPor504",
    "Nikolaus",
    "PhotoRelease",
    "Class",
    "Room",
    "TeacherLastName",
    "TeacherFirstName",
    "TeacherName",
    "StudentSchoolEmail",
    "FamilyCode",
    "StudentCode",
    "AppPassword",
    "Parent1LastName",
    "Parent1FirstName",
    "Parent2LastName",
    "Parent2FirstName",
    "ParentNames",
    "StudentLastNameIfDifferent1",
    "StudentLastNameIfDifferent2",
    "PrimaryParentEmail",
    "SecondaryParentEmail",
    "TertiaryParentEmail",
    "StreetAddress",
    "CityStateZip",
]


def _name_is(name: str):
    def test(field):
        return field["Name"] == F.lit(name)

    return test


def custom_field_columns() -> list:
    """The four custom-field columns of a students row, first match by Name."""
    out = []
    for column, name, default in REGISTRATION_CUSTOM_FIELDS:
        match = F.get(F.filter("custom_fields", _name_is(name)), 0)
        out.append(F.when(match.isNull(), F.lit(default)).otherwise(match["Value"]).alias(column))
    return out


def custom_field_values(students: DataFrame) -> DataFrame:
    """The four registration custom fields of every student, with their defaults."""
    return students.select("school_id", F.col("ID").alias("student_id"), *custom_field_columns())


def shifted_student_codes(students: DataFrame) -> DataFrame:
    """Every student's code shifted one character up, as the reading-platform password."""
    return students.select(
        "school_id",
        F.col("ID").alias("student_id"),
        "StudentCode",
        shift_code("StudentCode").alias("AppPassword"),
    )


def contact_order() -> list:
    """Contact order within a family: _pos, then a fixed tie-break over the
    row's values so that rows sharing a _pos rank the same on every run."""
    return [F.col(c).asc_nulls_last() for c in ("_pos", "ID", "LastName", "FirstName", "Email")]


def family_primary_parents(families: DataFrame, family_contacts: DataFrame) -> DataFrame:
    """Per family, the first three primary parents (by _pos) in fixed slots."""
    f = families.select("school_id", F.col("ID").alias("family_id"))
    primary = family_contacts.where(is_primary()).withColumnRenamed("families_id", "family_id")
    counts = primary.groupBy("school_id", "family_id").agg(F.count(F.lit(1)).alias("n_primary"))
    ranked = top_k(primary, ["school_id", "family_id"], contact_order(), 3)
    slots = spread_slots(
        ranked,
        ["school_id", "family_id"],
        {
            "Parent1LastName": (1, "LastName"),
            "Parent1FirstName": (1, "FirstName"),
            "PrimaryParentEmail": (1, "Email"),
            "Parent2LastName": (2, "LastName"),
            "Parent2FirstName": (2, "FirstName"),
            "SecondaryParentEmail": (2, "Email"),
            "TertiaryParentEmail": (3, "Email"),
        },
    )
    out = f.join(slots, ["school_id", "family_id"], "left").join(counts, ["school_id", "family_id"], "left")
    return out.select(
        "school_id",
        "family_id",
        "Parent1LastName",
        "Parent1FirstName",
        "PrimaryParentEmail",
        "Parent2LastName",
        "Parent2FirstName",
        "SecondaryParentEmail",
        "TertiaryParentEmail",
        F.coalesce(F.col("n_primary"), F.lit(0)).cast("long").alias("n_primary"),
    )


def registration_report(
    students: DataFrame,
    student_classes: DataFrame,
    classes: DataFrame,
    employees: DataFrame,
    families: DataFrame,
    family_contacts: DataFrame,
    cfg: RosterConfig = DEFAULT,
) -> DataFrame:
    """One row per student and distinct listed class whose class has details and
    whose primary staff ID is an employee, for students of a known family."""
    listed = student_classes.groupBy("school_id", "students_id", F.col("ID").alias("class_id")).agg(
        F.max_by("Name", F.struct("_pos", "Name")).alias("_class_name")
    )
    s = students.select(
        "school_id",
        F.col("ID").alias("students_id"),
        "FirstName",
        "LastName",
        "StudentCode",
        "FamilyID",
        *custom_field_columns(),
    )
    k = classes.where(F.col("details").isNotNull()).select(
        "school_id",
        F.col("ID").alias("class_id"),
        "PrimaryStaffID",
        F.col("details.Facility.Name").alias("Room"),
    )
    e = employees.select(
        "school_id",
        F.col("ID").alias("PrimaryStaffID"),
        F.col("FirstName").alias("_t_first"),
        F.col("LastName").alias("_t_last"),
    )
    f = families.select(
        "school_id",
        F.col("ID").alias("FamilyID"),
        F.col("Code").alias("FamilyCode"),
        F.col("Name").alias("ParentNames"),
        F.col("Address").alias("StreetAddress"),
        F.concat(F.col("City"), F.lit(", "), F.col("State"), F.lit(" "), F.col("ZIP")).alias("CityStateZip"),
    )
    p = family_primary_parents(families, family_contacts).withColumnRenamed("family_id", "FamilyID")
    rows = (
        listed.join(s, ["school_id", "students_id"], "inner")
        .join(k, ["school_id", "class_id"], "inner")
        .join(e, ["school_id", "PrimaryStaffID"], "inner")
        .join(f, ["school_id", "FamilyID"], "inner")
        .join(p, ["school_id", "FamilyID"], "left")
    )
    n = F.coalesce(F.col("n_primary"), F.lit(0))
    last = F.col("LastName")
    return rows.select(
        "school_id",
        F.col("students_id").alias("student_id"),
        "class_id",
        last.alias("StudentLastName"),
        F.col("FirstName").alias("StudentFirstName"),
        last_comma_first("LastName", "FirstName").alias("StudentName"),
        "Allergies",
        "IEPor504",
        "Nikolaus",
        "PhotoRelease",
        class_name("_class_name").alias("Class"),
        "Room",
        F.col("_t_last").alias("TeacherLastName"),
        F.col("_t_first").alias("TeacherFirstName"),
        last_comma_first("_t_last", "_t_first").alias("TeacherName"),
        student_address("FirstName", "LastName", cfg.student_domain).alias("StudentSchoolEmail"),
        "FamilyCode",
        "StudentCode",
        shift_code("StudentCode").alias("AppPassword"),
        "Parent1LastName",
        "Parent1FirstName",
        "Parent2LastName",
        "Parent2FirstName",
        "ParentNames",
        F.when((n >= 1) & ~F.col("Parent1LastName").eqNullSafe(last), last).alias("StudentLastNameIfDifferent1"),
        F.when((n >= 2) & ~F.col("Parent2LastName").eqNullSafe(last), last).alias("StudentLastNameIfDifferent2"),
        "PrimaryParentEmail",
        "SecondaryParentEmail",
        "TertiaryParentEmail",
        "StreetAddress",
        "CityStateZip",
    )


# DuckDB statements over the same tables, used as independent checks.


def _custom_field_sql(column: str, name: str, default: str) -> str:
    match = f"list_filter(custom_fields, lambda x: x.Name = '{name}')"
    return f"CASE WHEN coalesce(len({match}), 0) = 0 THEN '{default}' ELSE {match}[1].Value END AS {column}"


CUSTOM_FIELD_VALUES_SQL = (
    "SELECT school_id, ID AS student_id, "
    + ", ".join(_custom_field_sql(c, n, d) for c, n, d in REGISTRATION_CUSTOM_FIELDS)
    + " FROM students"
)

FAMILY_PRIMARY_PARENTS_SQL = """
WITH p AS (
    SELECT school_id, families_id AS family_id, LastName, FirstName, Email,
           row_number() OVER (PARTITION BY school_id, families_id
                              ORDER BY _pos, ID, LastName, FirstName, Email NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY school_id, families_id) AS n
    FROM family_contacts WHERE PrimaryParent = 1)
SELECT f.school_id, f.ID AS family_id,
       max(CASE WHEN rn = 1 THEN LastName END) AS Parent1LastName,
       max(CASE WHEN rn = 1 THEN FirstName END) AS Parent1FirstName,
       max(CASE WHEN rn = 1 THEN Email END) AS PrimaryParentEmail,
       max(CASE WHEN rn = 2 THEN LastName END) AS Parent2LastName,
       max(CASE WHEN rn = 2 THEN FirstName END) AS Parent2FirstName,
       max(CASE WHEN rn = 2 THEN Email END) AS SecondaryParentEmail,
       max(CASE WHEN rn = 3 THEN Email END) AS TertiaryParentEmail,
       coalesce(max(n), 0) AS n_primary
FROM families f LEFT JOIN p ON p.school_id = f.school_id AND p.family_id = f.ID
GROUP BY f.school_id, f.ID
"""


def registration_dropped_students(
    students: DataFrame,
    student_classes: DataFrame,
    classes: DataFrame,
    employees: DataFrame,
    families: DataFrame,
) -> DataFrame:
    """Listed (student, class) pairs that the registration report leaves out,
    with the first reason: 'class' (unknown class or no class details),
    'teacher' (primary staff ID is not an employee) or 'family' (unknown family)."""
    listed = student_classes.select("school_id", "students_id", F.col("ID").alias("class_id")).distinct()
    s = students.select("school_id", F.col("ID").alias("students_id"), spread_null_key("FamilyID", "ID").alias("FamilyID"))
    k = classes.where(F.col("details").isNotNull()).select("school_id", F.col("ID").alias("class_id"), "PrimaryStaffID")
    e = employees.select("school_id", F.col("ID").alias("PrimaryStaffID"), F.lit(True).alias("_emp"))
    f = families.select("school_id", F.col("ID").alias("FamilyID"), F.lit(True).alias("_fam"))
    rows = (
        listed.join(s, ["school_id", "students_id"], "inner")
        .join(k.withColumn("_cls", F.lit(True)), ["school_id", "class_id"], "left")
        .join(e, ["school_id", "PrimaryStaffID"], "left")
        .join(f, ["school_id", "FamilyID"], "left")
    )
    reason = (
        F.when(F.col("_cls").isNull(), F.lit("class"))
        .when(F.col("_emp").isNull(), F.lit("teacher"))
        .when(F.col("_fam").isNull(), F.lit("family"))
    )
    return rows.select(
        "school_id", F.col("students_id").alias("student_id"), "class_id", reason.alias("reason")
    ).where(F.col("reason").isNotNull())

SHIFTED_STUDENT_CODES_SQL = f"""
SELECT school_id, ID AS student_id, StudentCode, {shift_sql('StudentCode')} AS AppPassword FROM students
"""

REGISTRATION_REPORT_SQL = f"""
WITH listed AS (
    SELECT school_id, students_id, ID AS class_id, first(Name ORDER BY _pos DESC, Name DESC NULLS LAST) AS nm
    FROM student_classes GROUP BY school_id, students_id, ID),
parents AS ({FAMILY_PRIMARY_PARENTS_SQL})
SELECT stu.school_id, stu.ID AS student_id, l.class_id, stu.LastName AS StudentLastName,
       stu.FirstName AS StudentFirstName, stu.LastName || ', ' || stu.FirstName AS StudentName,
       {", ".join(_custom_field_sql(c, n, d) for c, n, d in REGISTRATION_CUSTOM_FIELDS)},
       replace(CASE WHEN contains(l.nm, 'DSD I') THEN replace(l.nm, ' Jahr', 'J') ELSE l.nm END, '/', '.') AS Class,
       k.details.Facility.Name AS Room, e.LastName AS TeacherLastName, e.FirstName AS TeacherFirstName,
       e.LastName || ', ' || e.FirstName AS TeacherName,
       {student_address_sql('stu.FirstName', 'stu.LastName', STUDENT_DOMAIN)} AS StudentSchoolEmail,
       f.Code AS FamilyCode, stu.StudentCode, {shift_sql('stu.StudentCode')} AS AppPassword,
       p.Parent1LastName, p.Parent1FirstName, p.Parent2LastName, p.Parent2FirstName, f.Name AS ParentNames,
       CASE WHEN p.n_primary >= 1 AND p.Parent1LastName IS DISTINCT FROM stu.LastName THEN stu.LastName END
           AS StudentLastNameIfDifferent1,
       CASE WHEN p.n_primary >= 2 AND p.Parent2LastName IS DISTINCT FROM stu.LastName THEN stu.LastName END
           AS StudentLastNameIfDifferent2,
       p.PrimaryParentEmail, p.SecondaryParentEmail, p.TertiaryParentEmail, f.Address AS StreetAddress,
       f.City || ', ' || f.State || ' ' || f.ZIP AS CityStateZip
FROM listed l
JOIN students stu ON stu.school_id = l.school_id AND stu.ID = l.students_id
JOIN classes k ON k.school_id = l.school_id AND k.ID = l.class_id AND k.details IS NOT NULL
JOIN employees e ON e.school_id = k.school_id AND e.ID = k.PrimaryStaffID
JOIN families f ON f.school_id = stu.school_id AND f.ID = stu.FamilyID
LEFT JOIN parents p ON p.school_id = f.school_id AND p.family_id = f.ID
"""

REGISTRATION_DROPPED_STUDENTS_SQL = """
WITH listed AS (SELECT DISTINCT school_id, students_id, ID AS class_id FROM student_classes),
j AS (
    SELECT l.school_id, l.students_id, l.class_id, k.ID AS kid, e.ID AS eid, f.ID AS fid
    FROM listed l
    JOIN students s ON s.school_id = l.school_id AND s.ID = l.students_id
    LEFT JOIN classes k ON k.school_id = l.school_id AND k.ID = l.class_id AND k.details IS NOT NULL
    LEFT JOIN employees e ON e.school_id = l.school_id AND e.ID = k.PrimaryStaffID
    LEFT JOIN families f ON f.school_id = l.school_id AND f.ID = s.FamilyID)
SELECT school_id, students_id AS student_id, class_id,
       CASE WHEN kid IS NULL THEN 'class' WHEN eid IS NULL THEN 'teacher' ELSE 'family' END AS reason
FROM j WHERE kid IS NULL OR eid IS NULL OR fid IS NULL
"""

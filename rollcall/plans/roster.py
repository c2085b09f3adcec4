"""Class roster: one row per class-directory entry with the roster spellings of
names, school address, parents, family emails and mailing address.

Inputs are taken with nulls as '' (the roster's text convention).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.config import (
    DEFAULT,
    NIKOLAUS_STATISTIC_ID,
    RELATION_PRIORITY,
    STUDENT_DOMAIN,
    UNRANKED_PRIORITY,
    RosterConfig,
)
from rollcall.functions.codes import contact_priority
from rollcall.functions.text import (
    last_comma_first,
    null_to_empty,
    roster_student_address,
    shift_code,
    split_first_token,
    state_code,
    strip,
    title_words,
)
from rollcall.operators.dedup import last_wins
from rollcall.operators.ranking import spread_slots, top_k
from rollcall.plans.sql import roster_address_sql, shift_sql, state_code_sql, strip_sql, title_words_sql


def mailing_address_columns() -> list:
    """StreetAddress and CityStateZip of a families row, roster spelling."""
    a1 = title_words(strip(null_to_empty("Address")))
    a2 = title_words(strip(null_to_empty("Address2")))
    joined = F.array_join(F.filter(F.array(a1, a2), lambda x: strip(x) != ""), ", ")
    street = F.when(a1 == a2, a1).otherwise(joined)
    zip5 = strip(F.substring(null_to_empty("ZIP"), 1, 5))
    city = title_words(strip(null_to_empty("City")))
    csz = F.concat(city, F.lit(", "), state_code(null_to_empty("State")), F.lit(" "), zip5)
    return [street.alias("StreetAddress"), csz.alias("CityStateZip")]


def family_mailing_address(families: DataFrame) -> DataFrame:
    """Roster mailing address of every family: title-cased street lines and City, ST ZIP."""
    return families.select("school_id", F.col("ID").alias("family_id"), *mailing_address_columns())


def roster_student_address_table(students: DataFrame, cfg: RosterConfig = DEFAULT) -> DataFrame:
    """Roster spelling of every student's school address."""
    s = students.where(F.col("details").isNotNull())
    return s.select(
        "school_id",
        F.col("ID").alias("student_id"),
        roster_student_address("details.FirstName", "details.LastName", cfg.student_domain).alias("address"),
    )


# Contact ranking: priority, then _pos, then the row's values as a fixed tie-break.
_RANK_ORDER = ["_prio", "_pos", "_id", "_last", "_first", "_email"]


def _family_directory_full(families: DataFrame, family_contacts: DataFrame) -> DataFrame:
    """family_directory plus the chosen family's Name and mailing address."""
    fam = families.select(
        "school_id",
        null_to_empty("Code").alias("Code"),
        F.col("ID").alias("family_id"),
        "_pos",
        null_to_empty("Name").alias("_fam_name"),
        *mailing_address_columns(),
    )
    chosen = last_wins(fam, ["school_id", "Code"], ["_pos"])

    contacts = family_contacts.select(
        "school_id",
        F.col("families_id").alias("family_id"),
        "_pos",
        F.col("ID").alias("_id"),
        "PrimaryParent",
        contact_priority("PrimaryParent", null_to_empty("Relation")).alias("_prio"),
        strip(null_to_empty("Email")).alias("_email"),
        strip(null_to_empty("FirstName")).alias("_first"),
        strip(null_to_empty("LastName")).alias("_last"),
    )
    emails = contacts.where((F.col("_prio") < UNRANKED_PRIORITY) & F.col("_email").contains("@"))
    email_slots = spread_slots(
        top_k(emails, ["school_id", "family_id"], _RANK_ORDER, 3),
        ["school_id", "family_id"],
        {"PrimaryEmail": (1, "_email"), "_e2": (2, "_email"), "_e3": (3, "_email")},
    ).drop("_has1", "_has2", "_has3")
    parents = contacts.where(F.coalesce(F.col("PrimaryParent") == 1, F.lit(False)))
    parent_slots = spread_slots(
        top_k(parents, ["school_id", "family_id"], _RANK_ORDER, 2),
        ["school_id", "family_id"],
        {
            "Parent1FirstName": (1, "_first"),
            "Parent1LastName": (1, "_last"),
            "_p2first": (2, "_first"),
            "_p2last": (2, "_last"),
        },
    ).drop("_has1", "_has2")
    out = chosen.join(email_slots, ["school_id", "family_id"], "left").join(
        parent_slots, ["school_id", "family_id"], "left"
    )
    return out.select(
        "school_id",
        "Code",
        "family_id",
        "Parent1FirstName",
        "Parent1LastName",
        null_to_empty("_p2first").alias("Parent2FirstName"),
        null_to_empty("_p2last").alias("Parent2LastName"),
        "PrimaryEmail",
        null_to_empty("_e2").alias("SecondaryEmail"),
        null_to_empty("_e3").alias("TertiaryEmail"),
        "_fam_name",
        "StreetAddress",
        "CityStateZip",
    )


FAMILY_DIRECTORY_COLUMNS = [
    "school_id",
    "Code",
    "family_id",
    "Parent1FirstName",
    "Parent1LastName",
    "Parent2FirstName",
    "Parent2LastName",
    "PrimaryEmail",
    "SecondaryEmail",
    "TertiaryEmail",
]


def family_directory(families: DataFrame, family_contacts: DataFrame) -> DataFrame:
    """Per (school, family code): two primary parents and three ranked emails."""
    return _family_directory_full(families, family_contacts).select(*FAMILY_DIRECTORY_COLUMNS)


ROSTER_COLUMNS = [
    "StudentLastName",
    "StudentFirstName",
    "StudentName",
    "Class",
    "Room",
    "TeacherLastName",
    "TeacherFirstName",
    "TeacherName",
    "StudentSchoolEmail",
    "FamilyID",
    "StudentCode",
    "AppPassword",
    "Nikolaus",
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


def class_roster(
    classes: DataFrame,
    class_students: DataFrame,
    students: DataFrame,
    families: DataFrame,
    family_contacts: DataFrame,
    cfg: RosterConfig = DEFAULT,
) -> DataFrame:
    """One row per class-directory entry of a known student with details whose
    code's first seven characters name a family of the class's school."""
    listing = class_students.select(
        "school_id",
        F.col("classes_id").alias("class_id"),
        F.col("_pos").alias("pos"),
        strip("ID").alias("student_id"),
        null_to_empty("Code").alias("_code"),
    ).withColumn("FamilyID", F.substring("_code", 1, 7))
    k = classes.select(
        "school_id",
        F.col("ID").alias("class_id"),
        strip(F.replace(null_to_empty("Name"), F.lit("\\"), F.lit(""))).alias("Class"),
        F.coalesce(strip("details.Facility.Name"), F.lit("")).alias("Room"),
        "PrimaryTeacher",
    )
    nikolaus = F.get(F.filter("custom_fields", lambda f: f["ID"] == F.lit(NIKOLAUS_STATISTIC_ID)), 0)
    s = students.where(F.col("details").isNotNull()).select(
        "school_id",
        F.col("ID").alias("student_id"),
        strip(null_to_empty("details.FirstName")).alias("_first"),
        strip(null_to_empty("details.LastName")).alias("_last"),
        roster_student_address("details.FirstName", "details.LastName", cfg.student_domain).alias(
            "StudentSchoolEmail"
        ),
        F.coalesce(nikolaus["Value"], F.lit("")).alias("Nikolaus"),
    )
    fd = _family_directory_full(families, family_contacts).withColumnRenamed("Code", "FamilyID").drop("family_id")
    rows = (
        listing.join(k, ["school_id", "class_id"], "inner")
        .join(s, ["school_id", "student_id"], "inner")
        .join(fd, ["school_id", "FamilyID"], "inner")
    )
    t_first, t_last = split_first_token("PrimaryTeacher")
    rows = rows.withColumn("_t_first", t_first).withColumn("_t_last", t_last)
    student_last = F.col("_last")
    p1 = null_to_empty("Parent1LastName")
    p2 = null_to_empty("Parent2LastName")
    code = strip("_code")
    out = rows.select(
        "school_id",
        "class_id",
        "pos",
        student_last.alias("StudentLastName"),
        F.col("_first").alias("StudentFirstName"),
        last_comma_first("_last", "_first").alias("StudentName"),
        "Class",
        "Room",
        F.col("_t_last").alias("TeacherLastName"),
        F.col("_t_first").alias("TeacherFirstName"),
        last_comma_first("_t_last", "_t_first").alias("TeacherName"),
        "StudentSchoolEmail",
        "FamilyID",
        code.alias("StudentCode"),
        shift_code(code).alias("AppPassword"),
        "Nikolaus",
        "Parent1LastName",
        "Parent1FirstName",
        "Parent2LastName",
        "Parent2FirstName",
        strip("_fam_name").alias("ParentNames"),
        F.when(F.lower(student_last) != F.lower(strip(p1)), student_last)
        .otherwise(F.lit(""))
        .alias("StudentLastNameIfDifferent1"),
        F.when((strip(p2) != "") & (F.lower(student_last) != F.lower(strip(p2))), student_last)
        .otherwise(F.lit(""))
        .alias("StudentLastNameIfDifferent2"),
        F.col("PrimaryEmail").alias("PrimaryParentEmail"),
        F.col("SecondaryEmail").alias("SecondaryParentEmail"),
        F.col("TertiaryEmail").alias("TertiaryParentEmail"),
        "StreetAddress",
        "CityStateZip",
    )
    # A listing can repeat an entry (same class and position); keep one row per entry.
    return last_wins(out, ["school_id", "class_id", "pos"], [F.lit(0)], ROSTER_COLUMNS)


def class_roster_dropped_entries(
    classes: DataFrame, class_students: DataFrame, students: DataFrame, families: DataFrame, family_contacts: DataFrame
) -> DataFrame:
    """Class-directory entries the roster leaves out, with the first reason:
    'class' (unknown class), 'student' (unknown student or no details) or
    'family_code' (no family of the school has the code's first 7 characters)."""
    listing = class_students.select(
        "school_id",
        F.col("classes_id").alias("class_id"),
        F.col("_pos").alias("pos"),
        strip("ID").alias("student_id"),
        F.substring(null_to_empty("Code"), 1, 7).alias("FamilyID"),
    ).distinct()
    k = classes.select("school_id", F.col("ID").alias("class_id"), F.lit(True).alias("_cls"))
    s = students.where(F.col("details").isNotNull()).select(
        "school_id", F.col("ID").alias("student_id"), F.lit(True).alias("_stu")
    )
    codes = families.select("school_id", null_to_empty("Code").alias("FamilyID")).distinct().withColumn(
        "_fam", F.lit(True)
    )
    rows = (
        listing.join(k, ["school_id", "class_id"], "left")
        .join(s, ["school_id", "student_id"], "left")
        .join(codes, ["school_id", "FamilyID"], "left")
    )
    reason = (
        F.when(F.col("_cls").isNull(), F.lit("class"))
        .when(F.col("_stu").isNull(), F.lit("student"))
        .when(F.col("_fam").isNull(), F.lit("family_code"))
    )
    return rows.select(
        "school_id", "class_id", "pos", "student_id", F.col("FamilyID").alias("family_code"), reason.alias("reason")
    ).where(F.col("reason").isNotNull())


# DuckDB statements over the same tables, used as independent checks.

def _street_sql(prefix: str = "") -> str:
    a1 = title_words_sql(strip_sql(f"coalesce({prefix}Address, '')"))
    a2 = title_words_sql(strip_sql(f"coalesce({prefix}Address2, '')"))
    return (
        f"CASE WHEN {a1} = {a2} THEN {a1} ELSE array_to_string(list_filter([{a1}, {a2}], "
        f"lambda x: {strip_sql('x')} <> ''), ', ') END"
    )


FAMILY_MAILING_ADDRESS_SQL = f"""
SELECT school_id, ID AS family_id, {_street_sql()} AS StreetAddress,
       {title_words_sql(strip_sql("coalesce(City, '')"))} || ', ' || {state_code_sql("coalesce(State, '')")} || ' '
       || {strip_sql("left(coalesce(ZIP, ''), 5)")} AS CityStateZip
FROM families
"""

ROSTER_STUDENT_ADDRESS_SQL = f"""
SELECT school_id, ID AS student_id, {roster_address_sql('details.FirstName', 'details.LastName', STUDENT_DOMAIN)} AS address
FROM students WHERE details IS NOT NULL
"""

_PRIORITY_SQL = "CASE WHEN PrimaryParent = 1 THEN 1 " + " ".join(
    f"WHEN coalesce(Relation, '') = '{k}' THEN {v}" for k, v in RELATION_PRIORITY.items()
) + " ELSE 100 END"

FAMILY_DIRECTORY_SQL = f"""
WITH fam AS (SELECT school_id, coalesce(Code, '') AS Code, ID AS family_id, _pos FROM families),
chosen AS (SELECT school_id, Code, first(family_id ORDER BY _pos DESC, family_id DESC) AS family_id
           FROM fam GROUP BY school_id, Code),
c AS (
    SELECT school_id, families_id AS family_id, _pos, ID AS cid, PrimaryParent, {_PRIORITY_SQL} AS prio,
           {strip_sql("coalesce(Email, '')")} AS em, {strip_sql("coalesce(FirstName, '')")} AS fn,
           {strip_sql("coalesce(LastName, '')")} AS ln
    FROM family_contacts),
e AS (SELECT *, row_number() OVER (PARTITION BY school_id, family_id ORDER BY prio, _pos, cid, ln, fn, em) AS rn
      FROM c WHERE prio < 100 AND contains(em, '@')),
p AS (SELECT *, row_number() OVER (PARTITION BY school_id, family_id ORDER BY prio, _pos, cid, ln, fn, em) AS rn
      FROM c WHERE PrimaryParent = 1),
es AS (SELECT school_id, family_id, max(CASE WHEN rn = 1 THEN em END) AS e1, max(CASE WHEN rn = 2 THEN em END) AS e2,
              max(CASE WHEN rn = 3 THEN em END) AS e3 FROM e GROUP BY school_id, family_id),
ps AS (SELECT school_id, family_id, max(CASE WHEN rn = 1 THEN fn END) AS f1, max(CASE WHEN rn = 1 THEN ln END) AS l1,
              max(CASE WHEN rn = 2 THEN fn END) AS f2, max(CASE WHEN rn = 2 THEN ln END) AS l2
       FROM p GROUP BY school_id, family_id)
SELECT ch.school_id, ch.Code, ch.family_id, ps.f1 AS Parent1FirstName, ps.l1 AS Parent1LastName,
       coalesce(ps.f2, '') AS Parent2FirstName, coalesce(ps.l2, '') AS Parent2LastName, es.e1 AS PrimaryEmail,
       coalesce(es.e2, '') AS SecondaryEmail, coalesce(es.e3, '') AS TertiaryEmail
FROM chosen ch
LEFT JOIN es ON es.school_id = ch.school_id AND es.family_id = ch.family_id
LEFT JOIN ps ON ps.school_id = ch.school_id AND ps.family_id = ch.family_id
"""

CLASS_ROSTER_DROPPED_ENTRIES_SQL = f"""
WITH l AS (
    SELECT DISTINCT school_id, classes_id AS class_id, _pos AS pos, {strip_sql('ID')} AS student_id,
           left(coalesce(Code, ''), 7) AS family_code
    FROM class_students),
j AS (
    SELECT l.*,
           EXISTS (SELECT 1 FROM classes k WHERE k.school_id = l.school_id AND k.ID = l.class_id) AS has_class,
           EXISTS (SELECT 1 FROM students s WHERE s.school_id = l.school_id AND s.ID = l.student_id
                   AND s.details IS NOT NULL) AS has_student,
           EXISTS (SELECT 1 FROM families f WHERE f.school_id = l.school_id
                   AND coalesce(f.Code, '') = l.family_code) AS has_family
    FROM l)
SELECT school_id, class_id, pos, student_id, family_code,
       CASE WHEN NOT has_class THEN 'class' WHEN NOT has_student THEN 'student' ELSE 'family_code' END AS reason
FROM j WHERE NOT (has_class AND has_student AND has_family)
"""

_WS_RUN = r"[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+"


def _roster_row_sql() -> str:
    """One roster row per entry: the largest by its values, as the plan keeps it."""
    order = ", ".join(f"{c} DESC NULLS LAST" for c in ROSTER_COLUMNS)
    fields = ", ".join(f"{c} := {c}" for c in ROSTER_COLUMNS)
    return f"first(struct_pack({fields}) ORDER BY {order})"


CLASS_ROSTER_SQL = f"""
WITH dir AS ({FAMILY_DIRECTORY_SQL}),
fd AS (
    SELECT dir.*, coalesce(f.Name, '') AS fam_name,
           {_street_sql('f.')} AS StreetAddress,
           {title_words_sql(strip_sql("coalesce(f.City, '')"))} || ', ' || {state_code_sql("coalesce(f.State, '')")} || ' '
           || {strip_sql("left(coalesce(f.ZIP, ''), 5)")} AS CityStateZip
    FROM dir JOIN families f ON f.school_id = dir.school_id AND f.ID = dir.family_id),
l AS (SELECT school_id, classes_id AS class_id, _pos AS pos, {strip_sql('ID')} AS student_id,
             coalesce(Code, '') AS code FROM class_students),
k AS (SELECT school_id, ID AS class_id, {strip_sql("replace(coalesce(Name, ''), chr(92), '')")} AS Class,
             coalesce({strip_sql('details.Facility.Name')}, '') AS Room,
             {strip_sql("coalesce(PrimaryTeacher, '')")} AS teacher FROM classes),
st AS (SELECT school_id, ID AS student_id, {strip_sql("coalesce(details.FirstName, '')")} AS fn,
              {strip_sql("coalesce(details.LastName, '')")} AS ln,
              {roster_address_sql('details.FirstName', 'details.LastName', STUDENT_DOMAIN)} AS StudentSchoolEmail,
              coalesce(list_filter(custom_fields, lambda f: f.ID = '9255')[1].Value, '') AS Nikolaus
       FROM students WHERE details IS NOT NULL),
j AS (
    SELECT l.school_id, l.class_id, l.pos, st.ln AS StudentLastName, st.fn AS StudentFirstName,
           st.ln || ', ' || st.fn AS StudentName, k.Class, k.Room,
           CASE WHEN k.teacher = '' THEN '' ELSE array_to_string(string_split_regex(k.teacher, '{_WS_RUN}')[2:], ' ') END
               AS TeacherLastName,
           CASE WHEN k.teacher = '' THEN '' ELSE string_split_regex(k.teacher, '{_WS_RUN}')[1] END AS TeacherFirstName,
           st.StudentSchoolEmail, fd.Code AS FamilyID, {strip_sql('l.code')} AS StudentCode,
           {shift_sql(strip_sql('l.code'))} AS AppPassword, st.Nikolaus,
           fd.Parent1LastName, fd.Parent1FirstName, fd.Parent2LastName, fd.Parent2FirstName,
           {strip_sql('fd.fam_name')} AS ParentNames,
           CASE WHEN lower(st.ln) <> lower({strip_sql("coalesce(fd.Parent1LastName, '')")}) THEN st.ln ELSE '' END
               AS StudentLastNameIfDifferent1,
           CASE WHEN {strip_sql("coalesce(fd.Parent2LastName, '')")} <> ''
                 AND lower(st.ln) <> lower({strip_sql('fd.Parent2LastName')}) THEN st.ln ELSE '' END
               AS StudentLastNameIfDifferent2,
           fd.PrimaryEmail AS PrimaryParentEmail, fd.SecondaryEmail AS SecondaryParentEmail,
           fd.TertiaryEmail AS TertiaryParentEmail, fd.StreetAddress, fd.CityStateZip
    FROM l
    JOIN k ON k.school_id = l.school_id AND k.class_id = l.class_id
    JOIN st ON st.school_id = l.school_id AND st.student_id = l.student_id
    JOIN fd ON fd.school_id = l.school_id AND fd.Code = left(l.code, 7)),
t AS (SELECT *, TeacherLastName || ', ' || TeacherFirstName AS TeacherName FROM j),
picked AS (SELECT school_id, class_id, pos, {_roster_row_sql()} AS v FROM t GROUP BY school_id, class_id, pos)
SELECT school_id, class_id, pos, {", ".join(f"v.{c}" for c in ROSTER_COLUMNS)} FROM picked
"""

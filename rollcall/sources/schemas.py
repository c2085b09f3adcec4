"""Declared schemas of the snapshot tables.

Snapshots are read with these schemas instead of inferring them, so that a
changed upstream response cannot silently change a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


YEAR_DETAILS = _struct(
    ("Name", S),
    ("EndDate", S),
    ("Q1", _struct(("StartDate", S))),
    ("Q3", _struct(("StartDate", S))),
)

STUDENT_DETAILS = _struct(
    ("FirstName", S),
    ("LastName", S),
    ("Grade", S),
    ("ExtID", S),
    ("DOB", S),
    ("StateID", S),
    ("Email", S),
    ("Code", S),
    ("HomeroomTeacher", S),
)

CUSTOM_FIELD = _struct(("ID", S), ("Name", S), ("Value", S))

CLASS_DETAILS = _struct(("Facility", _struct(("Name", S))))

SNAPSHOT_SCHEMAS: dict[str, T.StructType] = {
    "schools": _struct(("school_id", L), ("Name", S)),
    "school_years": _struct(
        ("ID", S), ("school_id", L), ("Current", S), ("_pos", L), ("details", YEAR_DETAILS)
    ),
    "families": _struct(
        ("ID", S),
        ("school_id", L),
        ("Code", S),
        ("Name", S),
        ("Address", S),
        ("Address2", S),
        ("City", S),
        ("State", S),
        ("ZIP", S),
        ("student_ids", T.ArrayType(S)),
        ("_pos", L),
    ),
    "family_contacts": _struct(
        ("ID", S),
        ("families_id", S),
        ("school_id", L),
        ("FirstName", S),
        ("LastName", S),
        ("Email", S),
        ("Relation", S),
        ("PrimaryParent", I),
        ("CellPhone", S),
        ("WorkPhone", S),
        ("HomePhone", S),
        ("_pos", L),
    ),
    "students": _struct(
        ("ID", S),
        ("school_id", L),
        ("FirstName", S),
        ("LastName", S),
        ("StudentCode", S),
        ("FamilyID", S),
        ("_pos", L),
        ("details", STUDENT_DETAILS),
        ("custom_fields", T.ArrayType(CUSTOM_FIELD)),
    ),
    "student_classes": _struct(
        ("students_id", S), ("ID", S), ("school_id", L), ("Name", S), ("_pos", L)
    ),
    "classes": _struct(
        ("ID", S),
        ("school_id", L),
        ("Name", S),
        ("Section", S),
        ("PrimaryStaffID", S),
        ("PrimaryTeacher", S),
        ("TermLength", S),
        ("_pos", L),
        ("details", CLASS_DETAILS),
    ),
    "class_students": _struct(
        ("classes_id", S), ("ID", S), ("school_id", L), ("Code", S), ("_pos", L)
    ),
    "employees": _struct(
        ("ID", S),
        ("school_id", L),
        ("FirstName", S),
        ("LastName", S),
        ("Email1", S),
        ("Position", S),
        ("Active", I),
        ("Current", I),
        ("ManagerID", S),
        ("_pos", L),
    ),
    "directory_objects": _struct(
        ("Id", S),
        ("ObjectType", S),
        ("UserPrincipalName", S),
        ("DisplayName", S),
        ("AccountEnabled", T.BooleanType()),
    ),
    "api_responses": _struct(
        ("response_id", L),
        ("school_id", L),
        ("entity", S),
        ("parent_id", S),
        ("url", S),
        ("status", I),
        ("body", S),
        ("fetched_at", T.TimestampType()),
        ("landed_at", T.TimestampType()),
    ),
    "report_files": _struct(("path", S), ("content", S), ("modified_at", T.TimestampType())),
}

# Fields of each entity's REST records, as the later fetch delivers them, with
# their snapshot table and key. Used to type parsed records and to diff snapshots.
ENTITY_TABLES = {
    "school": "schools",
    "years": "school_years",
    "families": "families",
    "family_contacts": "family_contacts",
    "students": "students",
    "employees": "employees",
    "classes": "classes",
}

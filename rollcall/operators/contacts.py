"""Family contacts: eligibility rules, family order and family-student pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.text import present

PHONE_FIELDS = ("CellPhone", "WorkPhone", "HomePhone")


def is_feed_contact(df: DataFrame | None = None):
    """Email, first and last name present (raw; a lone space counts)."""
    return present("Email") & present("FirstName") & present("LastName")


def is_primary(col: str = "PrimaryParent"):
    return F.coalesce(F.col(col) == 1, F.lit(False))


def with_family_pos(contacts: DataFrame, families: DataFrame) -> DataFrame:
    """Contacts with `_fam_pos`, the _pos of their family (null if unknown).

    Contact order across families is (family _pos, contact _pos).
    """
    fam = families.select(
        F.col("school_id").alias("_fs"), F.col("ID").alias("_fid"), F.col("_pos").alias("_fam_pos")
    )
    joined = contacts.join(
        fam, (contacts["school_id"] == fam["_fs"]) & (contacts["families_id"] == fam["_fid"]), "left"
    )
    return joined.drop("_fs", "_fid")


def family_students(families: DataFrame) -> DataFrame:
    """(school_id, family_id, student_id, _fam_pos): one row per listed student ID."""
    return families.select(
        "school_id",
        F.col("ID").alias("family_id"),
        F.col("_pos").alias("_fam_pos"),
        F.explode("student_ids").alias("student_id"),
    )


def contact_student_pairs(families: DataFrame, contacts: DataFrame) -> DataFrame:
    """Every contact x every student ID listed under the same family.

    The join key is the family ID; a family lists a handful of students and
    contacts, so the output grows with (students + contacts), not their product
    over the school.
    """
    fs = family_students(families)
    c = contacts.withColumnRenamed("school_id", "_contact_school")
    return fs.join(c, fs["family_id"] == c["families_id"], "inner").drop("_contact_school")

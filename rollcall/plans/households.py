"""Families that share a child or a primary parent's email, joined into households."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.text import strip
from rollcall.operators.contacts import is_primary
from rollcall.session import shared_dir


def joined_groups(members: DataFrame) -> DataFrame:
    """school_id, node, group: the smallest node that each node reaches over shared keys.

    `members` has school_id, node and key. Every round hands the smallest group
    over each key, and then the group's own group, so that long chains close
    fast. Rounds are kept in the shared folder.
    """
    shared_dir(members.sparkSession, "groups")
    members = members.distinct().checkpoint()
    groups = members.select("school_id", "node", F.col("node").alias("group")).distinct()
    while True:
        by_key = members.join(groups, ["school_id", "node"]).groupBy("school_id", "key").agg(F.min("group").alias("group"))
        nearer = members.join(by_key, ["school_id", "key"]).groupBy("school_id", "node").agg(F.min("group").alias("near"))
        further = nearer.select("school_id", F.col("node").alias("near"), F.col("near").alias("far"))
        stepped = nearer.join(further, ["school_id", "near"], "left").join(groups, ["school_id", "node"])
        stepped = stepped.select("school_id", "node", F.coalesce("far", "near").alias("next"), "group").checkpoint()
        groups = stepped.select("school_id", "node", F.col("next").alias("group"))
        if stepped.where("next != group").isEmpty():
            return groups


def household_mailing_list(families: DataFrame, family_contacts: DataFrame) -> DataFrame:
    """One row per household with its families, students and primary parents' emails, each once and in order."""
    listed = families.select("school_id", F.col("ID").alias("node"), F.explode("student_ids").alias("value"))
    students = listed.where("value != ''").withColumn("kind", F.lit("student"))
    email = F.lower(strip("Email"))
    emails = family_contacts.where(is_primary()).select(F.col("families_id").alias("node"), email.alias("value")).where(F.contains("value", F.lit("@")))
    emails = families.select("school_id", F.col("ID").alias("node")).join(emails, "node").withColumn("kind", F.lit("email"))
    own = families.select("school_id", F.col("ID").alias("node"), F.col("ID").alias("value"), F.lit("family").alias("kind"))
    values = own.unionByName(students).unionByName(emails).distinct()
    groups = joined_groups(values.select("school_id", "node", F.concat_ws(":", "kind", "value").alias("key")))
    each = lambda kind: F.array_sort(F.collect_set(F.when(F.col("kind") == kind, F.col("value"))))
    return (
        values.join(groups, ["school_id", "node"])
        .groupBy("school_id", F.col("group").alias("household_id"))
        .agg(each("family").alias("family_ids"), each("student").alias("student_ids"), each("email").alias("emails"))
    )

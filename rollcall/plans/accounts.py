"""Student directory accounts: the roster and the planned directory changes.

Nothing here changes a directory. Each plan is a table of actions that an
administrator (or a separate apply step) carries out; planning again after the
actions are applied returns nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.config import ACCOUNT_AGE_GROUP, ACCOUNT_USAGE_LOCATION, DEFAULT, STUDENT_DOMAIN, RosterConfig
from rollcall.functions.text import student_address
from rollcall.operators.dedup import first_wins
from rollcall.plans.sds import graded_students
from rollcall.plans.sql import student_address_sql


class EmptyRosterError(ValueError):
    """The roster has no rows; a password reset over it would be meaningless."""


def student_accounts(students: DataFrame, cfg: RosterConfig = DEFAULT) -> DataFrame:
    """Distinct (school_id, EmailAddress, SourceId, LastName, FirstName) of graded students."""
    d = F.col("details")
    return (
        graded_students(students)
        .select(
            "school_id",
            student_address(d["FirstName"], d["LastName"], cfg.student_domain).alias("EmailAddress"),
            F.col("StudentCode").alias("SourceId"),
            d["LastName"].alias("LastName"),
            d["FirstName"].alias("FirstName"),
        )
        .distinct()
    )


def _roster_upns(roster: DataFrame, cfg: RosterConfig) -> DataFrame:
    upn = F.lower("EmailAddress")
    return roster.withColumn("upn", upn).where(F.col("upn").endswith(cfg.student_domain.lower()))


def directory_users(directory: DataFrame) -> DataFrame:
    return directory.where(F.col("ObjectType") == "user").withColumn("upn", F.lower("UserPrincipalName"))


def plan_create_accounts(
    roster: DataFrame, directory: DataFrame, cfg: RosterConfig = DEFAULT, add_to_group: str | None = None
) -> DataFrame:
    """Accounts to create: student-domain roster addresses missing from the directory.

    Several roster rows with one address give one account, from the row with
    the smallest (SourceId, LastName, FirstName); see `account_address_clashes`.
    """
    if add_to_group is not None:
        groups = directory.where((F.col("ObjectType") == "group") & (F.col("DisplayName") == add_to_group))
        if groups.isEmpty():
            raise ValueError(f"group {add_to_group!r} is not in the directory")
    existing = directory_users(directory).select("upn").where(F.col("upn").isNotNull())
    missing = _roster_upns(roster, cfg).join(existing, "upn", "left_anti")
    chosen = first_wins(missing, ["upn"], ["SourceId", "LastName", "FirstName"], ["SourceId", "LastName", "FirstName"])
    return chosen.select(
        F.col("upn").alias("user_principal_name"),
        F.col("FirstName").alias("given_name"),
        F.col("LastName").alias("surname"),
        F.concat(F.col("FirstName"), F.lit(" "), F.col("LastName")).alias("display_name"),
        F.substring_index("upn", "@", 1).alias("mail_nickname"),
        F.col("SourceId").alias("initial_password"),
        F.lit(ACCOUNT_AGE_GROUP).alias("age_group"),
        F.lit(ACCOUNT_USAGE_LOCATION).alias("usage_location"),
        F.lit(add_to_group).cast("string").alias("add_to_group"),
    )


def plan_account_state(roster: DataFrame, directory: DataFrame, cfg: RosterConfig = DEFAULT) -> DataFrame:
    """Enable exactly the roster's student-domain users, disable the others."""
    wanted = roster.select(F.lower("EmailAddress").alias("upn")).where(F.col("upn").isNotNull()).distinct()
    wanted = wanted.withColumn("target_enabled", F.lit(True))
    users = directory_users(directory).where(F.col("upn").endswith(cfg.student_domain.lower()))
    compared = users.join(wanted, "upn", "left").withColumn(
        "target_enabled", F.coalesce(F.col("target_enabled"), F.lit(False))
    )
    return compared.where(~F.col("AccountEnabled").eqNullSafe(F.col("target_enabled"))).select(
        "Id",
        F.col("UserPrincipalName").alias("user_principal_name"),
        F.col("AccountEnabled").alias("current_enabled"),
        "target_enabled",
        F.when(F.col("target_enabled"), F.lit("enable")).otherwise(F.lit("disable")).alias("action"),
    )


def plan_password_resets(roster: DataFrame, directory: DataFrame, cfg: RosterConfig = DEFAULT) -> DataFrame:
    """Roster students found in the directory get their code as new password.

    Raises EmptyRosterError on an empty roster. The plan holds passwords; it is
    written as a table and never printed.
    """
    if roster.isEmpty():
        raise EmptyRosterError("the student roster is empty")
    found = directory_users(directory).select("upn").where(F.col("upn").isNotNull()).distinct()
    found = found.withColumn("_found", F.lit(True))
    r = _roster_upns(roster.distinct(), cfg).join(found, "upn", "left")
    reset = F.coalesce(F.col("_found"), F.lit(False))
    return r.select(
        "school_id",
        F.col("upn").alias("user_principal_name"),
        "SourceId",
        "LastName",
        "FirstName",
        F.when(reset, F.lit("reset")).otherwise(F.lit("not_in_directory")).alias("status"),
        F.when(reset, F.col("SourceId")).alias("new_password"),
    )


def plan_group_deletes(directory: DataFrame, prefix: str) -> DataFrame:
    """Groups whose display name starts with the prefix (case-sensitive, untrimmed)."""
    if not prefix:
        raise ValueError("an empty group prefix would select every group")
    groups = directory.where((F.col("ObjectType") == "group") & F.col("DisplayName").startswith(prefix))
    return groups.select("Id", "DisplayName")


def student_account_sync(roster: DataFrame, directory: DataFrame, cfg: RosterConfig = DEFAULT) -> DataFrame:
    """Account creations plus enable/disable changes, one row per action."""
    create = plan_create_accounts(roster, directory, cfg).select(
        F.lit("create").alias("action"), "user_principal_name", F.lit(None).cast("string").alias("Id")
    )
    state = plan_account_state(roster, directory, cfg).select("action", "user_principal_name", "Id")
    return create.unionByName(state).distinct()


def account_address_clashes(roster: DataFrame, cfg: RosterConfig = DEFAULT) -> DataFrame:
    """Student-domain addresses generated for more than one roster row."""
    r = _roster_upns(roster.distinct(), cfg)
    per_upn = r.groupBy("upn").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.array_sort(F.collect_set("SourceId")).alias("source_ids"),
        F.min(F.struct("SourceId", "LastName", "FirstName")).alias("_first"),
    )
    return per_upn.where(F.col("n_rows") > 1).select(
        F.col("upn").alias("user_principal_name"),
        "n_rows",
        "source_ids",
        F.col("_first.SourceId").alias("chosen"),
    )


# DuckDB statement over the same tables, used as an independent check.

PLAN_GROUP_DELETES_SQL = """
SELECT Id, DisplayName FROM directory_objects WHERE ObjectType = 'group' AND starts_with(DisplayName, 'Class ')
"""

_ROSTER_SQL = f"""
SELECT DISTINCT school_id, {student_address_sql('details.FirstName', 'details.LastName', STUDENT_DOMAIN)} AS EmailAddress,
       StudentCode AS SourceId, details.LastName AS LastName, details.FirstName AS FirstName
FROM students WHERE details IS NOT NULL AND details.Grade IS NOT NULL
"""

STUDENT_ACCOUNTS_SQL = _ROSTER_SQL

_DOMAIN_UPNS = f"""r AS (SELECT *, lower(EmailAddress) AS upn FROM roster
       WHERE ends_with(lower(EmailAddress), '{STUDENT_DOMAIN.lower()}'))"""

_DIRECTORY_UPNS = """dir AS (SELECT DISTINCT lower(UserPrincipalName) AS upn FROM directory_objects
         WHERE ObjectType = 'user' AND UserPrincipalName IS NOT NULL)"""

PLAN_CREATE_ACCOUNTS_SQL = f"""
WITH roster AS ({_ROSTER_SQL}), {_DOMAIN_UPNS}, {_DIRECTORY_UPNS},
m AS (SELECT * FROM r WHERE upn NOT IN (SELECT upn FROM dir)),
c AS (SELECT upn, first(struct_pack(s := SourceId, l := LastName, f := FirstName)
                        ORDER BY SourceId NULLS FIRST, LastName NULLS FIRST, FirstName NULLS FIRST) AS v
      FROM m GROUP BY upn)
SELECT upn AS user_principal_name, v.f AS given_name, v.l AS surname, v.f || ' ' || v.l AS display_name,
       split_part(upn, '@', 1) AS mail_nickname, v.s AS initial_password, 'Minor' AS age_group,
       'US' AS usage_location, CAST(NULL AS VARCHAR) AS add_to_group
FROM c
"""

PLAN_ACCOUNT_STATE_SQL = f"""
WITH roster AS ({_ROSTER_SQL}),
wanted AS (SELECT DISTINCT lower(EmailAddress) AS upn FROM roster WHERE EmailAddress IS NOT NULL),
users AS (SELECT *, lower(UserPrincipalName) AS upn FROM directory_objects
          WHERE ObjectType = 'user' AND ends_with(lower(UserPrincipalName), '{STUDENT_DOMAIN.lower()}'))
SELECT u.Id, u.UserPrincipalName AS user_principal_name, u.AccountEnabled AS current_enabled,
       w.upn IS NOT NULL AS target_enabled, CASE WHEN w.upn IS NOT NULL THEN 'enable' ELSE 'disable' END AS action
FROM users u LEFT JOIN wanted w ON w.upn = u.upn
WHERE u.AccountEnabled IS DISTINCT FROM (w.upn IS NOT NULL)
"""

PLAN_PASSWORD_RESETS_SQL = f"""
WITH roster AS ({_ROSTER_SQL}), {_DOMAIN_UPNS}, {_DIRECTORY_UPNS}
SELECT DISTINCT r.school_id, r.upn AS user_principal_name, r.SourceId, r.LastName, r.FirstName,
       CASE WHEN d.upn IS NOT NULL THEN 'reset' ELSE 'not_in_directory' END AS status,
       CASE WHEN d.upn IS NOT NULL THEN r.SourceId END AS new_password
FROM r LEFT JOIN dir d ON d.upn = r.upn
"""

STUDENT_ACCOUNT_SYNC_SQL = f"""
SELECT DISTINCT * FROM (
    SELECT 'create' AS action, user_principal_name, CAST(NULL AS VARCHAR) AS Id FROM ({PLAN_CREATE_ACCOUNTS_SQL})
    UNION ALL
    SELECT action, user_principal_name, Id FROM ({PLAN_ACCOUNT_STATE_SQL}))
"""

ACCOUNT_ADDRESS_CLASHES_SQL = f"""
WITH roster AS ({_ROSTER_SQL}), {_DOMAIN_UPNS}
SELECT upn AS user_principal_name, count(*) AS n_rows, list_sort(list(DISTINCT SourceId)) AS source_ids,
       first(SourceId ORDER BY SourceId NULLS FIRST, LastName NULLS FIRST, FirstName NULLS FIRST) AS chosen
FROM r GROUP BY upn HAVING count(*) > 1
"""

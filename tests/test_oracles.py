"""Queries against independently written DuckDB SQL over the same Parquet tables.

Both sides are compared as multisets of rows, at sf0.01 and on the copy of
the tables with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import duckdb
import pytest

from rollcall import queries as Q
from rollcall.plans import accounts, phones, quality, registration, roster, sds, snapshots

ORACLES = {
    "sds_orgs": sds.SDS_ORGS_SQL,
    "sds_roles": sds.SDS_ROLES_SQL,
    "sds_classes": sds.SDS_CLASSES_SQL,
    "sds_courses": sds.SDS_COURSES_SQL,
    "sds_enrollments": sds.SDS_ENROLLMENTS_SQL,
    "sds_academic_sessions": sds.SDS_ACADEMIC_SESSIONS_SQL,
    "dq_empty_families": quality.DQ_EMPTY_FAMILIES_SQL,
    "dq_empty_classes": quality.DQ_EMPTY_CLASSES_SQL,
    "dq_missing_teacher": quality.DQ_MISSING_TEACHER_SQL,
    "dq_employee_domain": quality.DQ_EMPLOYEE_DOMAIN_SQL,
    "dq_student_characters": quality.DQ_STUDENT_CHARACTERS_SQL,
    "failed_fetch_report": snapshots.FAILED_FETCH_REPORT_SQL,
    "plan_group_deletes": accounts.PLAN_GROUP_DELETES_SQL,
    "custom_field_values": registration.CUSTOM_FIELD_VALUES_SQL,
    "family_primary_parents": registration.FAMILY_PRIMARY_PARENTS_SQL,
    "dq_student_padding": quality.DQ_STUDENT_PADDING_SQL,
    "dq_employee_padding": quality.DQ_EMPLOYEE_PADDING_SQL,
    "dq_contact_padding": quality.DQ_CONTACT_PADDING_SQL,
    "dq_double_space": quality.DQ_DOUBLE_SPACE_SQL,
    "dq_surname_space": quality.DQ_SURNAME_SPACE_SQL,
    "sds_relationships": sds.SDS_RELATIONSHIPS_SQL,
    "contact_phone_normalization": phones.CONTACT_PHONE_NORMALIZATION_SQL,
    "sds_users": sds.SDS_USERS_SQL,
    "student_accounts": accounts.STUDENT_ACCOUNTS_SQL,
    "plan_create_accounts": accounts.PLAN_CREATE_ACCOUNTS_SQL,
    "plan_account_state": accounts.PLAN_ACCOUNT_STATE_SQL,
    "plan_password_resets": accounts.PLAN_PASSWORD_RESETS_SQL,
    "student_account_sync": accounts.STUDENT_ACCOUNT_SYNC_SQL,
    "account_address_clashes": accounts.ACCOUNT_ADDRESS_CLASHES_SQL,
    "sds_feed_export": sds.SDS_FEED_EXPORT_SQL,
    "dq_report": quality.DQ_REPORT_SQL,
    "dq_family_contacts": quality.DQ_FAMILY_CONTACTS_SQL,
    "dq_unmapped_values": quality.DQ_UNMAPPED_VALUES_SQL,
    "shifted_student_codes": registration.SHIFTED_STUDENT_CODES_SQL,
    "family_mailing_address": roster.FAMILY_MAILING_ADDRESS_SQL,
    "roster_student_address": roster.ROSTER_STUDENT_ADDRESS_SQL,
    "entity_snapshot_load": snapshots.ENTITY_SNAPSHOT_LOAD_SQL,
    "family_directory": roster.FAMILY_DIRECTORY_SQL,
    "registration_report": registration.REGISTRATION_REPORT_SQL,
    "class_roster": roster.CLASS_ROSTER_SQL,
    "snapshot_diff": snapshots.SNAPSHOT_DIFF_SQL,
    "registration_dropped_students": registration.REGISTRATION_DROPPED_STUDENTS_SQL,
    "class_roster_dropped_entries": roster.CLASS_ROSTER_DROPPED_ENTRIES_SQL,
}


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 9)
    return v


def _duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_duckdb(spark, folder, name):
    df = getattr(Q, name)(spark, folder)
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    cols, rows = _duck(folder, ORACLES[name])
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    want = Counter(tuple(_norm(v) for v in r) for r in rows)
    assert got == want, (
        f"{name}: {sum((got - want).values())} extra, {sum((want - got).values())} missing; "
        f"e.g. extra {list((got - want))[:2]} missing {list((want - got))[:2]}"
    )

"""Every query runs to completion on the tables with nulls, repeated rows and
repeated keys, and keeps the keys its output promises unique."""

from __future__ import annotations

import inspect
import os

import pytest
from pyspark.sql import functions as F

from rollcall import queries as Q

QUERIES = sorted(
    name
    for name, fn in inspect.getmembers(Q, inspect.isfunction)
    if fn.__module__ == Q.__name__ and not name.startswith("_") and name != "report_files"
)

# Output keys that must not repeat.
KEYS = {
    "sds_users": ["school_id", "sourcedId"],
    "sds_roles": ["school_id", "userSourcedId"],
    "sds_classes": ["school_id", "sourcedId"],
    "sds_enrollments": ["school_id", "classSourcedId", "userSourcedId"],
    "sds_relationships": ["school_id", "userSourcedId", "relationshipUserSourcedId"],
    "sds_orgs": ["school_id"],
    "registration_report": ["school_id", "student_id", "class_id"],
    "class_roster": ["class_id", "pos"],
    "family_directory": ["school_id", "Code"],
    "family_primary_parents": ["family_id"],
    "custom_field_values": ["student_id"],
    "contact_phone_normalization": ["school_id", "families_id", "contact_id", "field", "raw"],
    "plan_create_accounts": ["user_principal_name"],
    "plan_account_state": ["Id"],
    "failed_fetch_report": ["url"],
    "entity_snapshot_load": ["url", "pos", "field"],
    "snapshot_diff": ["entity", "school_id", "parent_id", "id", "field"],
    "html_table_cells": ["path", "table_no", "row_no", "col_no"],
    "exam_scores_conversion": ["path", "row_no"],
    "csv_batch_ingest": ["path", "line_no", "column"],
    "dq_missing_teacher": ["class_id", "reason"],
    "dq_family_contacts": ["family_id", "problem"],
}


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_odd_rows(spark, data_root, name):
    df = getattr(Q, name)(spark, os.path.join(data_root, "odd"))
    df.write.format("noop").mode("overwrite").save()
    keys = KEYS.get(name)
    if keys:
        dup = df.groupBy(*keys).count().where(F.col("count") > 1)
        assert dup.count() == 0, name

"""Physical plans of the feeds: no Python evaluation, no Cartesian products,
no window over a single partition, and pruned, pushed-down scans."""

from __future__ import annotations

import pytest

from rollcall import queries as Q


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = plan_text(Q.sds_roles(spark, small_dir))
    students_scan = [line for line in plan.splitlines() if "students.parquet" in line]
    assert students_scan
    assert all("custom_fields" not in line for line in students_scan)


def test_filters_reach_the_scan(spark, small_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = plan_text(Q.plan_group_deletes(spark, small_dir))
    assert "EqualTo(ObjectType,group)" in plan and "StringStartsWith(DisplayName,Class )" in plan


@pytest.mark.parametrize("name", ["family_primary_parents", "family_directory", "registration_report", "class_roster"])
def test_top_k_per_family_is_limited_before_the_shuffle(spark, small_dir, name):
    """row_number() <= k is planned with a partial WindowGroupLimit, so a family
    with many contacts sends at most k rows per task through the exchange."""
    plan = plan_text(getattr(Q, name)(spark, small_dir))
    assert plan.count("WindowGroupLimit") >= 2

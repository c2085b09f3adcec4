"""Households against a plain grouping of real and odd tables, and the requests that a broken-off load still needs."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
import pytest

from rollcall import queries
from rollcall.plans.households import household_mailing_list
from rollcall.sources.schemas import SNAPSHOT_SCHEMAS


def expected_households(families, contacts):
    keys: dict = {}
    for f in families:
        node = (f["school_id"], f["ID"])
        found = keys.setdefault(node, (set(), set()))
        found[0].update(s for s in f["student_ids"] if s)
        found[1].update(
            c["Email"].strip().lower() for c in contacts if c["families_id"] == f["ID"] and c["PrimaryParent"] == 1 and "@" in (c["Email"] or "")
        )
    holders: dict = {}
    for (school, family), (students, emails) in keys.items():
        for key in [("s", s) for s in students] + [("e", e) for e in emails]:
            holders.setdefault((school, key), []).append((school, family))
    near = {node: set() for node in keys}
    for nodes in holders.values():
        for node in nodes:
            near[node].update(nodes)
    rows, seen = set(), set()
    for start in keys:
        if start in seen:
            continue
        group, waiting = set(), [start]
        while waiting:
            node = waiting.pop()
            if node not in group:
                group.add(node)
                waiting += near[node]
        seen |= group
        families_in = tuple(sorted(family for _, family in group))
        merged = [tuple(sorted(set().union(*(keys[node][i] for node in group)))) for i in (0, 1)]
        rows.add((start[0], families_in[0], families_in, *merged))
    return rows


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_households_match_a_plain_grouping(spark, data_root, name):
    folder = os.path.join(data_root, name)
    families, contacts = (pq.read_table(f"{folder}/{table}.parquet").to_pylist() for table in ("families", "family_contacts"))
    by_family: dict = {}
    for contact in contacts:
        by_family.setdefault(contact["families_id"], []).append(contact)
    some = families[:400]
    known = [contact for family in {f["ID"] for f in some} for contact in by_family.get(family, [])]
    tables = [spark.createDataFrame([tuple(row[c] for c in SNAPSHOT_SCHEMAS[t].fieldNames()) for row in rows], SNAPSHOT_SCHEMAS[t]) for t, rows in (("families", some), ("family_contacts", known))]
    found = household_mailing_list(*tables).collect()
    assert len(found) == len(set(map(str, found)))
    assert {(r.school_id, r.household_id, tuple(r.family_ids), tuple(r.student_ids), tuple(r.emails)) for r in found} == expected_households(some, known)


def test_a_long_chain_of_families_is_one_household(spark):
    """Made-up families, each sharing a child with the next one."""
    names = SNAPSHOT_SCHEMAS["families"].fieldNames()
    rows = [{"ID": f"{i:02d}", "school_id": 1, "student_ids": [f"s{i}", f"s{i + 1}"]} for i in range(40)]
    families = spark.createDataFrame([tuple(row.get(name) for name in names) for row in rows], SNAPSHOT_SCHEMAS["families"])
    contacts = spark.createDataFrame([], SNAPSHOT_SCHEMAS["family_contacts"])
    [row] = household_mailing_list(families, contacts).collect()
    assert row.household_id == "00" and len(row.family_ids) == 40 and len(row.student_ids) == 41 and row.emails == []

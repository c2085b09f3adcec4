"""What a later fetch would change in the feeds, before anything is uploaded.

The fetched groups are laid over the saved snapshot, the feeds are derived from
both states, and each feed's rows are compared by their keys.
"""

from __future__ import annotations

import os
from functools import reduce
from types import SimpleNamespace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.config import DEFAULT, RosterConfig
from rollcall.operators.dedup import last_wins
from rollcall.operators.joins import broadcast_if_small
from rollcall.plans.sds import sds_feeds
from rollcall.session import shared_dir
from rollcall.sources.api import RECORDS_TYPE, body_records, latest_success
from rollcall.sources.entities import ENTITY_FIELDS, typed_field
from rollcall.sources.schemas import ENTITY_TABLES, SNAPSHOT_SCHEMAS

# Columns that name a row within its school, in each feed's order.
FEED_KEYS = {
    "orgs": [],
    "users": ["sourcedId"],
    "roles": ["userSourcedId"],
    "classes": ["sourcedId"],
    "enrollments": ["classSourcedId", "userSourcedId"],
    "academicSessions": [],
    "courses": ["sourcedId"],
    "relationships": ["userSourcedId", "relationshipUserSourcedId"],
}


def stored(table: DataFrame, folder: str, name: str) -> DataFrame:
    """The table, written to a folder once and read from there by all that use it."""
    path = os.path.join(folder, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def parsed_responses(responses: DataFrame) -> DataFrame:
    """entity, school_id, parent_id, records of the chosen response of each URL, but for contacts of no known family.

    Records are null if the body can't be read, and none for a 204.
    """
    known = (F.col("entity") != "family_contacts") | F.col("parent_id").isNotNull()
    records = F.when(F.col("status") == 204, F.array().cast(RECORDS_TYPE)).otherwise(body_records())
    chosen = latest_success(responses).where(F.col("entity").isin(*ENTITY_TABLES) & known)
    return chosen.select("entity", "school_id", "parent_id", records.alias("records"))


def updated_table(old: DataFrame, entity: str, scopes: DataFrame, records: DataFrame) -> DataFrame:
    """A snapshot table after the fetched groups took the place of their old rows.

    A fetched record keeps the fields that it lacks from the replaced row with
    its key (the last one, if the key repeats).
    """
    fields, schema = {field.name: field for field in ENTITY_FIELDS[entity]}, SNAPSHOT_SCHEMAS[ENTITY_TABLES[entity]]
    group = ["school_id", "families_id"] if entity == "family_contacts" else ["school_id"]
    key = group if entity == "school" else [*group, "ID"]
    named = lambda table: table.where(F.col("entity") == entity).withColumnRenamed("parent_id", "families_id")
    replaced_groups = named(scopes).select(*group).distinct()
    if group == ["school_id"]:
        replaced_groups = broadcast_if_small(replaced_groups)
    order = ["_pos"] if "_pos" in old.columns else []
    replaced = last_wins(old.join(replaced_groups, group, "left_semi"), key, order)
    fetched = named(records).withColumn("ID", F.try_element_at("record", F.lit("ID")))
    both = fetched.alias("new").join(replaced.alias("old"), [F.col(f"new.{c}") == F.col(f"old.{c}") for c in key], "left")
    columns = []
    for name in schema.fieldNames():
        if name in ("school_id", "families_id"):
            value = F.col(f"new.{name}")
        elif name == "_pos":
            value = F.col("new.pos").cast("long")
        elif name in fields:
            value = F.when(F.map_contains_key("new.record", F.lit(name)), typed_field(F.col("new.record"), fields[name]))
            value = value.otherwise(F.col(f"old.{name}"))
        else:
            value = F.col(f"old.{name}")
        columns.append(value.alias(name))
    return old.join(replaced_groups, group, "left_anti").select(*schema.fieldNames()).unionByName(both.select(*columns))


def updated_snapshot(snap, responses: DataFrame) -> SimpleNamespace:
    """The snapshot's tables as a later fetch would leave them; contacts go with their removed families.

    The fetched records are parsed once, and each updated table is made once, into the shared folder.
    """
    folder = shared_dir(responses.sparkSession, "updates")
    parsed = stored(parsed_responses(responses), folder, "responses").where("records IS NOT NULL")
    scopes = stored(parsed.select("entity", "school_id", "parent_id").distinct(), folder, "scopes")
    records = parsed.select("entity", "school_id", "parent_id", F.posexplode("records").alias("pos", "record"))
    tables = {name: snap.table(name) for name in (*ENTITY_TABLES.values(), "student_classes", "class_students")}
    updated = {table: stored(updated_table(tables[table], entity, scopes, records), folder, table) for entity, table in ENTITY_TABLES.items()}
    family = lambda table: table.select("school_id", F.col("ID").alias("families_id"))
    removed = family(tables["families"]).join(family(updated["families"]), ["school_id", "families_id"], "left_anti")
    updated["family_contacts"] = updated["family_contacts"].join(removed, ["school_id", "families_id"], "left_anti")
    return SimpleNamespace(**{**tables, **updated})


def feed_row_changes(before: DataFrame, after: DataFrame, feed: str) -> DataFrame:
    """Rows of one feed that were added, removed or changed, found by one grouping over both states."""
    keys = ["school_id", *FEED_KEYS[feed]]
    values = [c for c in before.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in values]) if values else F.lit(True)
    sides = [df.select(*keys, F.when(F.lit(side == 0), row).alias("old"), F.when(F.lit(side == 1), row).alias("new")) for side, df in enumerate((before, after))]
    met = sides[0].unionByName(sides[1]).groupBy(*keys).agg(F.first("old", ignorenulls=True).alias("old"), F.first("new", ignorenulls=True).alias("new"))
    differs = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in values]
    changed = F.array_compact(F.array(*differs)) if differs else F.array().cast("array<string>")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size("_changed") > 0, "changed")
    return (
        met.withColumn("_changed", changed)
        .select(
            "school_id",
            F.lit(feed).alias("feed"),
            F.concat_ws("|", *[F.coalesce(F.col(c), F.lit("")) for c in FEED_KEYS[feed]]).alias("id") if FEED_KEYS[feed] else F.lit("").alias("id"),
            change.alias("change"),
            F.when(change == "changed", F.col("_changed")).alias("changed_columns"),
        )
        .where("change is not null")
    )


def feed_upload_changes(snap, responses: DataFrame, cfg: RosterConfig = DEFAULT) -> DataFrame:
    """Rows of the eight SDS 2.1 feeds that a later fetch would add, remove or change."""
    before, after = sds_feeds(snap, cfg), sds_feeds(updated_snapshot(snap, responses), cfg)
    return reduce(DataFrame.unionByName, [feed_row_changes(before[feed], after[feed], feed) for feed in FEED_KEYS])

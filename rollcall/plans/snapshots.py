"""Entity snapshots from landed responses, fetch health, and snapshot diffs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators.joins import broadcast_if_small
from rollcall.sources.api import is_success, latest_success, record_fields, response_records
from rollcall.sources.csv_sink import write_table
from rollcall.sources.entities import ENTITY_URLS, entity_table, snapshot_tables
from rollcall.sources.schemas import ENTITY_TABLES, SNAPSHOT_SCHEMAS
from rollcall.sources.snapshot import table_path


def entity_snapshot_records(responses: DataFrame) -> DataFrame:
    """(school_id, entity, parent_id, url, pos, field, value) of every record."""
    chosen = latest_success(responses)
    return record_fields(response_records(chosen)).select(
        "school_id", "entity", "parent_id", "url", "pos", "field", "value"
    )


def load_snapshot(responses: DataFrame, target: str) -> DataFrame:
    """Write a new snapshot of all sixteen entities to `target`; returns its records, one row per field.

    The chosen responses are parsed once. Every entity gets a table of its own in
    `_entities`, also without records, and the tables that the feeds and reports
    read are joined from these.
    """
    spark = responses.sparkSession

    def stored(table: DataFrame, *path: str) -> DataFrame:
        folder = os.path.join(target, *path)
        write_table(table, folder)
        return spark.read.schema(table.schema).parquet(folder)

    chosen = stored(latest_success(responses), "_responses")
    parsed = stored(response_records(chosen), "_parsed")
    entities = {name: stored(entity_table(parsed, name), "_entities", f"{name}.parquet") for name in ENTITY_URLS}
    for name, table in snapshot_tables(entities.__getitem__).items():
        write_table(table, table_path(target, name))
    return stored(record_fields(parsed), "_records")


def failed_fetch_report(responses: DataFrame) -> DataFrame:
    """URLs that failed at least once, and whether a later success recovered them."""
    err = ~is_success()
    per_url = responses.groupBy("url").agg(
        F.max("school_id").alias("school_id"),
        F.max("entity").alias("entity"),
        F.count_if(err).alias("n_errors"),
        F.max_by(
            F.when(err, F.struct("status", "fetched_at")),
            F.when(err, F.struct("fetched_at", "response_id")),
        ).alias("last_error"),
        F.max(F.when(~err, F.col("fetched_at"))).alias("_last_ok"),
    )
    return per_url.where(F.col("n_errors") > 0).select(
        "url",
        "school_id",
        "entity",
        "n_errors",
        F.col("last_error.status").alias("last_error_status"),
        F.col("last_error.fetched_at").alias("last_error_at"),
        F.coalesce(F.col("_last_ok") > F.col("last_error.fetched_at"), F.lit(False)).alias("recovered"),
    )


# Top-level scalar fields of each snapshot table that a record can carry.
def _scalar_columns(table: str) -> list[str]:
    schema = SNAPSHOT_SCHEMAS[table]
    return [
        f.name
        for f in schema.fields
        if f.dataType.typeName() in ("string", "long", "integer", "boolean") and not f.name.startswith("_")
    ]


def _with_scope(df: DataFrame) -> DataFrame:
    """Add `_p`, the parent ID with '' for none, so null parents join as equal."""
    return df.withColumn("_p", F.coalesce(F.col("parent_id"), F.lit("")))


KEY = ["entity", "school_id", "_p", "id"]


def old_records(snap, entity: str) -> DataFrame:
    """The saved snapshot of an entity as (entity, school_id, parent_id, _p, id,
    _order, entries): one row per stored record, fields as text entries."""
    table = ENTITY_TABLES[entity]
    df = snap.table(table)
    fields = [c for c in _scalar_columns(table) if c != "school_id"] if entity != "school" else ["Name"]
    parent = F.col("families_id") if entity == "family_contacts" else F.lit(None).cast("string")
    key = F.col("school_id").cast("string") if entity == "school" else F.col("ID")
    order = F.col("_pos") if "_pos" in df.columns else F.lit(0).cast("long")
    entries = F.array(*[F.struct(F.lit(c).alias("key"), F.col(c).cast("string").alias("value")) for c in fields])
    return _with_scope(
        df.select(
            F.lit(entity).alias("entity"),
            "school_id",
            parent.alias("parent_id"),
            key.alias("id"),
            order.cast("long").alias("_order"),
            entries.alias("entries"),
        ).where(F.col("id").isNotNull())
    )


def new_records(responses: DataFrame) -> DataFrame:
    """Records of the chosen responses as (entity, school_id, parent_id, _p, id, _order, entries)."""
    chosen = latest_success(responses).where(F.col("entity").isin(*ENTITY_TABLES))
    rec_id = F.when(F.col("entity") == "school", F.col("school_id").cast("string")).otherwise(F.col("record")["ID"])
    return _with_scope(
        response_records(chosen).select(
            "entity",
            "school_id",
            "parent_id",
            rec_id.alias("id"),
            F.col("pos").cast("long").alias("_order"),
            F.array_sort(F.map_entries("record")).alias("entries"),
        )
    ).where(F.col("id").isNotNull())


def marker(change: str):
    """A one-cell list for a key that exists on one side only."""
    none = F.lit(None).cast("string")
    return F.array(
        F.struct(F.lit(change).alias("change"), none.alias("field"), none.alias("old_value"), none.alias("new_value"))
    )


def snapshot_diff(responses: DataFrame, snap) -> DataFrame:
    """Cell differences between the saved snapshot and the later fetch.

    Only scopes (entity, school, parent) with a chosen response are compared;
    a 204 there means the scope has no records. Keys: ID (school_id for the
    school record), with the parent for family contacts; a repeated key keeps
    its last record. Compared fields are the new record's fields except ID.

    Old and new records meet in one aggregation per key (one shuffle keyed by
    the record ID); the changed fields are found inside the row with
    higher-order functions over the key's few fields.
    """
    # A scope has a chosen response exactly when it has a successful one, so
    # scopes come from a narrow scan without bodies. Scopes without a parent
    # are one row per school and entity and are broadcast after counting;
    # contact scopes (one per family) join on the family ID.
    scopes = _with_scope(
        responses.where(is_success() & F.col("entity").isin(*ENTITY_TABLES)).select("entity", "school_id", "parent_id")
    ).select("entity", "school_id", "_p").distinct()
    olds = None
    for entity in ENTITY_TABLES:
        part = old_records(snap, entity)
        olds = part if olds is None else olds.unionByName(part)
    scope_key = ["entity", "school_id", "_p"]
    contacts = F.col("entity") == "family_contacts"
    school_scopes = broadcast_if_small(scopes.where(~contacts))
    olds = (
        olds.where(~contacts)
        .join(school_scopes, scope_key, "left_semi")
        .unionByName(olds.where(contacts).join(scopes.where(contacts), scope_key, "left_semi"))
        .withColumn("_side", F.lit(0))
    )
    news = new_records(responses).withColumn("_side", F.lit(1))
    both = olds.unionByName(news)

    def latest(side):
        on = F.col("_side") == side
        return F.max_by(
            F.when(on, F.struct("parent_id", "entries")), F.when(on, F.struct("_order", "entries"))
        )

    per_key = both.groupBy(*KEY).agg(latest(0).alias("old"), latest(1).alias("new"))
    parent = F.coalesce(F.col("new.parent_id"), F.col("old.parent_id")).alias("parent_id")
    old_map = F.map_from_entries(F.col("old.entries"))
    changed_fields = F.filter(
        F.col("new.entries"),
        lambda e: (e["key"] != F.lit("ID")) & ~e["value"].eqNullSafe(F.try_element_at(old_map, e["key"])),
    )
    cells = F.transform(
        changed_fields,
        lambda e: F.struct(
            F.lit("changed").alias("change"),
            e["key"].alias("field"),
            F.try_element_at(old_map, e["key"]).alias("old_value"),
            e["value"].alias("new_value"),
        ),
    )
    rows = (
        F.when(F.col("old").isNull(), marker("added"))
        .when(F.col("new").isNull(), marker("removed"))
        .otherwise(cells)
    )
    return per_key.select("entity", "school_id", parent, "id", F.inline(rows)).select(
        "entity", "school_id", "parent_id", "id", "change", "field", "old_value", "new_value"
    )


# DuckDB statements over the same tables, used as independent checks.

FAILED_FETCH_REPORT_SQL = """
SELECT url, max(school_id) AS school_id, max(entity) AS entity,
       count(*) FILTER (WHERE status NOT IN (200, 204)) AS n_errors,
       first(status ORDER BY fetched_at DESC, response_id DESC) FILTER (WHERE status NOT IN (200, 204)) AS last_error_status,
       max(fetched_at) FILTER (WHERE status NOT IN (200, 204)) AS last_error_at,
       coalesce(max(fetched_at) FILTER (WHERE status IN (200, 204))
                > max(fetched_at) FILTER (WHERE status NOT IN (200, 204)), false) AS recovered
FROM api_responses GROUP BY url
HAVING count(*) FILTER (WHERE status NOT IN (200, 204)) > 0
"""

ENTITY_SNAPSHOT_LOAD_SQL = """
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM api_responses WHERE status IN (200, 204)),
chosen AS (SELECT * FROM ranked WHERE rn = 1 AND status = 200 AND body IS NOT NULL AND json_valid(body)),
arrays AS (
    SELECT school_id, entity, parent_id, url,
           CASE WHEN entity = 'classes' AND json_extract(body, '$.Period') IS NOT NULL THEN json_extract(body, '$.Period')
                WHEN json_type(body::JSON) = 'ARRAY' THEN body::JSON
                WHEN json_type(body::JSON) = 'OBJECT' THEN ('[' || body || ']')::JSON END AS arr
    FROM chosen),
lists AS (SELECT school_id, entity, parent_id, url, from_json(arr, '["JSON"]') AS lst FROM arrays WHERE arr IS NOT NULL),
recs AS (
    SELECT school_id, entity, parent_id, url, CAST(generate_subscripts(lst, 1) - 1 AS INTEGER) AS pos, unnest(lst) AS rec
    FROM lists),
fields AS (SELECT *, unnest(json_keys(rec)) AS field FROM recs)
SELECT school_id, entity, parent_id, url, pos, field,
       CASE json_type(json_extract(rec, '$."' || field || '"'))
            WHEN 'VARCHAR' THEN json_extract_string(rec, '$."' || field || '"')
            WHEN 'NULL' THEN NULL
            ELSE CAST(json_extract(rec, '$."' || field || '"') AS VARCHAR) END AS value
FROM fields
"""


def _old_side_sql() -> str:
    """Old snapshot records in long form, one statement per entity table."""
    parts = []
    for entity, table in ENTITY_TABLES.items():
        fields = [c for c in _scalar_columns(table) if c != "school_id"] if entity != "school" else ["Name"]
        parent = "families_id" if entity == "family_contacts" else "CAST(NULL AS VARCHAR)"
        key = "CAST(school_id AS VARCHAR)" if entity == "school" else "ID"
        order = "_pos" if "_pos" in SNAPSHOT_SCHEMAS[table].fieldNames() else "0"
        values = ", ".join(f"CAST({c} AS VARCHAR) AS v_{c}" for c in fields)
        tie = ", ".join(f"v_{c} DESC NULLS LAST" for c in fields)
        packed = ", ".join(f"{c} := v_{c}" for c in fields)
        unpivot = " UNION ALL ".join(f"SELECT '{c}' AS field, r.v.{c} AS old_value" for c in fields)
        parts.append(
            f"""SELECT '{entity}' AS entity, school_id, p, id, any_value(parent_id) AS parent_id, field, old_value FROM (
    SELECT school_id, p, id, parent_id, first(struct_pack({packed}) ORDER BY o DESC, {tie}) AS v
    FROM (SELECT school_id, {parent} AS parent_id, coalesce({parent}, '') AS p, {key} AS id, {order} AS o, {values}
          FROM {table}) WHERE id IS NOT NULL
    GROUP BY school_id, p, id, parent_id) r, LATERAL ({unpivot}) u
GROUP BY entity, school_id, p, id, field, old_value"""
        )
    return "\nUNION ALL\n".join(parts)


SNAPSHOT_DIFF_SQL = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM api_responses WHERE status IN (200, 204)),
scopes AS (SELECT DISTINCT entity, school_id, coalesce(parent_id, '') AS p FROM ranked
           WHERE rn = 1 AND entity IN ({", ".join("'" + e + "'" for e in ENTITY_TABLES)})),
cells AS ({ENTITY_SNAPSHOT_LOAD_SQL}),
recs AS (
    SELECT entity, school_id, parent_id, coalesce(parent_id, '') AS p, url, pos,
           CASE WHEN entity = 'school' THEN CAST(school_id AS VARCHAR)
                ELSE max(value) FILTER (WHERE field = 'ID') END AS id
    FROM cells WHERE entity IN ({", ".join("'" + e + "'" for e in ENTITY_TABLES)})
    GROUP BY entity, school_id, parent_id, url, pos),
latest AS (
    SELECT entity, school_id, p, id, any_value(parent_id) AS parent_id, arg_max(url, pos) AS url, max(pos) AS pos
    FROM recs WHERE id IS NOT NULL GROUP BY entity, school_id, p, id),
new_cells AS (
    SELECT l.entity, l.school_id, l.p, l.id, l.parent_id, c.field, c.value AS new_value
    FROM latest l JOIN cells c ON c.url = l.url AND c.pos = l.pos WHERE c.field <> 'ID'),
old_all AS ({_old_side_sql()}),
olds AS (SELECT o.* FROM old_all o JOIN scopes s ON s.entity = o.entity AND s.school_id = o.school_id AND s.p = o.p),
old_keys AS (SELECT DISTINCT entity, school_id, p, id, parent_id FROM olds),
new_keys AS (SELECT entity, school_id, p, id, parent_id FROM latest)
SELECT n.entity, n.school_id, n.parent_id, n.id, 'changed' AS change, n.field, o.old_value, n.new_value
FROM new_cells n
JOIN old_keys k ON k.entity = n.entity AND k.school_id = n.school_id AND k.p = n.p AND k.id = n.id
LEFT JOIN olds o ON o.entity = n.entity AND o.school_id = n.school_id AND o.p = n.p AND o.id = n.id AND o.field = n.field
WHERE o.old_value IS DISTINCT FROM n.new_value
UNION ALL
SELECT entity, school_id, parent_id, id, 'added', NULL, NULL, NULL FROM new_keys n
WHERE NOT EXISTS (SELECT 1 FROM old_keys k WHERE k.entity = n.entity AND k.school_id = n.school_id AND k.p = n.p AND k.id = n.id)
UNION ALL
SELECT entity, school_id, parent_id, id, 'removed', NULL, NULL, NULL FROM old_keys k
WHERE NOT EXISTS (SELECT 1 FROM new_keys n WHERE k.entity = n.entity AND k.school_id = n.school_id AND k.p = n.p AND k.id = n.id)
"""

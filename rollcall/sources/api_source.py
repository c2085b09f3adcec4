"""The student information system's REST API as a Spark data source.

`spark.read.format("roster_api").option("schools", "10000,10001").load()`
gives one row per fetched document, (school_id, entity, parent_id, url,
status, body): the same shape as the landed `api_responses` table, so the
snapshot loader and every plan read either. The source has one input
partition per school, so schools are fetched in parallel on the executors;
children of a parent (contacts per family) come from `fetch_responses`.

The fetch function (url -> (status, body)) is supplied by the caller when the
source is registered; an HTTP client with its credentials lives there, not in
this package.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from rollcall.plans.snapshots import entity_snapshot_records
from rollcall.sources.api import FETCHED_SCHEMA, child_requests, fetch_responses

# Root entities of a school and their API paths ({s} is the school ID).
SCHOOL_ENTITY_PATHS = {
    "school": "/School/{s}",
    "families": "/School/{s}/Families",
    "students": "/School/{s}/Students",
    "contacts": "/School/{s}/Contacts",
    "classes": "/School/{s}/Classes?quarter=0",
    "employees": "/School/{s}/Employees",
    "years": "/School/{s}/Years",
}


class SchoolPartition(InputPartition):
    def __init__(self, school_id: int):
        super().__init__(school_id)
        self.school_id = school_id


def api_source(fetch, name: str = "roster_api"):
    """A DataSource class bound to `fetch`; register it with
    `spark.dataSource.register(api_source(fetch))`."""

    class ApiReader(DataSourceReader):
        def __init__(self, options):
            self.schools = [int(s) for s in options.get("schools", "").split(",") if s.strip()]
            wanted = options.get("entities")
            self.entities = [e.strip() for e in wanted.split(",")] if wanted else list(SCHOOL_ENTITY_PATHS)

        def partitions(self):
            return [SchoolPartition(s) for s in self.schools]

        def read(self, partition):
            for entity in self.entities:
                url = SCHOOL_ENTITY_PATHS[entity].format(s=partition.school_id)
                status, body = fetch(url)
                yield (partition.school_id, entity, None, url, int(status), None if status == 204 else body)

    class ApiDataSource(DataSource):
        @classmethod
        def name(cls):
            return name

        def schema(self):
            return FETCHED_SCHEMA

        def reader(self, schema):
            return ApiReader(self.options)

    return ApiDataSource


def register_api_source(spark: SparkSession, fetch, name: str = "roster_api") -> str:
    """Register the API source for this session and return its format name."""
    spark.dataSource.register(api_source(fetch, name))
    return name


# Child entities: (child entity, parent entity, API path with {id} of the parent and {s} of its school).
CHILD_ENTITY_PATHS = (
    ("family_contacts", "families", "/Family/{id}/Contacts"),
    ("family_details", "families", "/Family/{id}"),
    ("family_students", "families", "/Family/{id}/Students"),
    ("student_classes", "students", "/Student/{id}/Classes?quarter=0&format=1"),
    ("student_details", "students", "/Student/{id}"),
    ("student_custom_fields", "students", "/Student/{id}/Statistics"),
    ("class_details", "classes", "/School/{s}/Classes/{id}"),
    ("class_students", "classes", "/Class/{id}/Directory"),
    ("years_details", "years", "/School/{s}/Years/{id}"),
)


def fetch_and_land(
    spark: SparkSession, schools: list[int], fetch, landing_dir: str, parallelism: int | None = None
):
    """Fetch every school's root entities, land them, then fetch and land the
    child documents of every parent record; return the landed responses in
    the shape of the `api_responses` table.

    Each step is written before the next reads it, so a lost executor never
    causes a document to be fetched twice. Parent IDs come from the landed
    root bodies; nothing passes through the driver but the school list.
    """
    fmt = register_api_source(spark, fetch)
    roots = spark.read.format(fmt).option("schools", ",".join(str(s) for s in schools)).load()
    stamped = roots.withColumn("fetched_at", F.current_timestamp())
    stamped.write.mode("errorifexists").parquet(os.path.join(landing_dir, "roots"))
    landed_roots = spark.read.parquet(os.path.join(landing_dir, "roots"))

    with_ids = landed_roots.withColumn("response_id", F.xxhash64("url", "fetched_at"))
    ids = entity_snapshot_records(with_ids).where(F.col("field") == "ID").select(
        "school_id", "entity", F.col("value").alias("ID")
    )
    requests = None
    for child, parent, template in CHILD_ENTITY_PATHS:
        part = child_requests(ids.where(F.col("entity") == parent), child, template)
        requests = part if requests is None else requests.unionByName(part)
    children = fetch_responses(requests, fetch, parallelism).withColumn("fetched_at", F.current_timestamp())
    children.write.mode("errorifexists").parquet(os.path.join(landing_dir, "children"))

    landed = spark.read.parquet(os.path.join(landing_dir, "roots")).unionByName(
        spark.read.parquet(os.path.join(landing_dir, "children"))
    )
    return landed.select(
        F.xxhash64("url", "fetched_at").alias("response_id"),
        "school_id",
        "entity",
        "parent_id",
        "url",
        "status",
        "body",
        "fetched_at",
        F.col("fetched_at").alias("landed_at"),
    )

"""The values that each API record had over all fetches, and the records as they were at any time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.session import shared_dir
from rollcall.sources.api import RECORDS_TYPE, body_records, is_success

RECORD = ["url", "id"]
# Records that one task splits into fields and sorts; few enough to do so in memory.
TASK_RECORDS = 20_000


def readable_fetches(responses: DataFrame) -> DataFrame:
    """school_id, entity, url, fetched_at, records of every fetch that tells what a URL held.

    A 204 and JSON without records tell that it held none. Failed fetches and
    bodies that are no JSON tell nothing. Of fetches at the same time the one
    with the largest response_id counts.
    """
    none = F.array().cast(RECORDS_TYPE)
    records = F.when(F.col("status") == 204, none).otherwise(
        F.coalesce(body_records(), F.when(F.try_parse_json("body").isNotNull(), none))
    )
    read = responses.where(is_success()).select("school_id", "entity", "url", "fetched_at", "response_id", records.alias("records"))
    fetch = F.struct("school_id", "entity", "records")
    # Unreadable fetches have no place in the order, so that the body is parsed once and not again for a filter.
    place = F.when(F.col("records").isNotNull(), F.struct("response_id", "school_id", "entity"))
    chosen = read.groupBy("url", "fetched_at").agg(F.max_by(fetch, place).alias("fetch"))
    return chosen.where("fetch is not null").select("url", "fetched_at", "fetch.*")


def record_history(responses: DataFrame) -> DataFrame:
    """One row per span of successive fetches in which a record's field had one value.

    Columns: school_id, entity, url, id, field, value, valid_from (the span's
    first fetch) and valid_to (the next fetch after it; null while it lasts). A
    span ends when the value changes, or when the record or the field is gone.
    Nulls equal nulls. Records without an ID are left out; of records that
    repeat an ID in one fetch the last counts. The order of landing has no effect.
    """
    shared_dir(responses.sparkSession, "history")
    fetches = readable_fetches(responses).checkpoint()
    # Only times are sorted by URL; the records join them afterwards.
    by_url = Window.partitionBy("url").orderBy("fetched_at")
    times = fetches.select(
        "url", "fetched_at", F.row_number().over(by_url).alias("fetch_no"), F.lead("fetched_at").over(by_url).alias("next_at")
    )
    timed = fetches.join(times, ["url", "fetched_at"])
    listed = timed.select("school_id", "entity", "url", "fetched_at", "fetch_no", "next_at", F.posexplode("records").alias("pos", "record"))
    named = listed.withColumn("id", F.try_element_at("record", F.lit("ID"))).where("id is not null")
    # Shuffled once by record; the last of repeated IDs and the spans are then found in place.
    total = fetches.agg(F.sum(F.size("records"))).first()[0] or 0
    records = named.repartition(total // TASK_RECORDS + 1, *RECORD)
    last = records.groupBy(*RECORD, "fetch_no", "fetched_at", "next_at", "school_id", "entity").agg(F.max_by("record", "pos").alias("record"))
    cells = last.select("*", F.explode("record").alias("field", "value")).drop("record")

    by_field = Window.partitionBy(*RECORD, "field").orderBy("fetch_no")
    goes_on = (F.lag("fetch_no").over(by_field) == F.col("fetch_no") - 1) & F.lag("value").over(by_field).eqNullSafe(F.col("value"))
    starts = cells.withColumn("starts", F.when(goes_on, 0).otherwise(1))
    spans = starts.withColumn("span", F.sum("starts").over(by_field)).groupBy(*RECORD, "field", "span")
    first = F.min(F.struct("fetch_no", "fetched_at", "school_id", "entity", "value"))
    found = spans.agg(first.alias("first"), F.max(F.struct("fetch_no", "next_at")).alias("last"))
    return found.select(
        "first.school_id",
        "first.entity",
        *RECORD,
        "field",
        "first.value",
        F.col("first.fetched_at").alias("valid_from"),
        F.col("last.next_at").alias("valid_to"),
    )


def records_at(history: DataFrame, time: datetime) -> DataFrame:
    """The records that the last fetches up to `time` held: school_id, entity, url, id and a map of their fields."""
    then = F.lit(time)
    valid = history.where((F.col("valid_from") <= then) & (F.col("valid_to").isNull() | (F.col("valid_to") > then)))
    fields = F.map_from_entries(F.collect_list(F.struct("field", "value")))
    return valid.groupBy("school_id", "entity", *RECORD).agg(fields.alias("record"))

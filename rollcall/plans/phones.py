"""Table-wide phone normalisation of family contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.text import e164, present
from rollcall.operators.contacts import PHONE_FIELDS
from rollcall.plans.sql import strip_sql


def contact_phone_normalization(family_contacts: DataFrame) -> DataFrame:
    """Every present contact phone with its E.164 form by shape (null if invalid).

    The shape rule stands in for per-country numbering metadata: it accepts
    North American numbers with valid area and exchange digits and
    international numbers of 8-15 digits after '+'. Repeated contacts give one
    row for each different number.
    """
    long = family_contacts.unpivot(
        ["school_id", "families_id", "ID"], list(PHONE_FIELDS), "field", "raw"
    ).where(present("raw"))
    one = long.distinct()
    normalised = e164("raw")
    return one.select(
        "school_id",
        "families_id",
        F.col("ID").alias("contact_id"),
        "field",
        "raw",
        normalised.alias("e164"),
        normalised.isNotNull().alias("valid"),
    )


# DuckDB statement over the same tables, used as an independent check.

_NANP = "regexp_full_match(right(d, 10), '[2-9][0-9]{2}[2-9][0-9]{6}')"

CONTACT_PHONE_NORMALIZATION_SQL = f"""
WITH p AS (
    SELECT school_id, families_id, ID, 'CellPhone' AS field, CellPhone AS raw FROM family_contacts
    UNION ALL SELECT school_id, families_id, ID, 'WorkPhone', WorkPhone FROM family_contacts
    UNION ALL SELECT school_id, families_id, ID, 'HomePhone', HomePhone FROM family_contacts),
l AS (
    SELECT DISTINCT school_id, families_id, ID AS contact_id, field, raw FROM p WHERE raw IS NOT NULL AND raw <> ''),
e AS (SELECT *, regexp_replace(raw, '[^0-9]', '', 'g') AS d, starts_with({strip_sql('raw')}, '+') AS plus FROM l),
v AS (
    SELECT *, CASE
        WHEN NOT plus AND (length(d) = 10 OR (length(d) = 11 AND left(d, 1) = '1')) AND {_NANP} THEN '+1' || right(d, 10)
        WHEN plus AND length(d) = 11 AND left(d, 1) = '1' AND {_NANP} THEN '+' || d
        WHEN plus AND regexp_matches(d, '^[02-9]') AND length(d) BETWEEN 8 AND 15 THEN '+' || d
        END AS e164
    FROM e)
SELECT school_id, families_id, contact_id, field, raw, e164, e164 IS NOT NULL AS valid FROM v
"""

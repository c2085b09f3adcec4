"""Dated CSV exports as named SQL tables, user SQL over them, and CSV merges.

Tables are named by the leading word of the file name ('attendance_09-15-2026-
101500.csv' is table `attendance`). Headers lose their spaces; values stay
text. The first file of a table is deduplicated; later files add all rows,
matched by column name. SQL runs in Spark's own dialect over temp views.
"""

from __future__ import annotations

import csv
import io

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.operators.columns import fill_defaults
from rollcall.operators.joins import broadcast_if_small
from rollcall.plans.conversion import EXPORT_FOLDERS, SECTION_COLUMNS, export_rows
from rollcall.session import shared_dir
from rollcall.sources.csvtext import parse_csv, select_columns
from rollcall.sources.files import file_name, first_file_by_prefix

# Longest leading run of letters, digits and '_' that starts and ends with a letter.
TABLE_NAME = r"^(\p{L}(?:[\p{L}\p{N}_]*\p{L})?)"


def sql_files(files: DataFrame, prefix: str = "sql/") -> DataFrame:
    return files.where(F.col("path").startswith(prefix) & F.col("path").endswith(".csv"))


def ingested_rows(files: DataFrame, skip_rows: int = 0) -> DataFrame:
    """Kept data lines: (table_name, path, line_no, header, fields).

    `skip_rows` drops that many leading data lines of every file; of the first
    one, after its repeated lines are gone.
    """
    # Table name and first-file flag are decided per file, before parsing, and
    # carried onto the parsed lines, so no line-level join on the table name.
    named = files.withColumn("table_name", F.regexp_extract(file_name("path"), TABLE_NAME, 1)).where(
        F.col("table_name") != ""
    )
    # One row per table goes to the files, so that their contents don't move.
    firsts = named.groupBy("table_name").agg(F.min("path").alias("_first"))
    tagged_files = named.join(broadcast_if_small(firsts), "table_name").withColumn("_is_first", F.col("path") == F.col("_first"))
    parsed = parse_csv(tagged_files, keep=("table_name", "_is_first")).withColumn(
        "header", F.transform("header", lambda h: F.replace(h, F.lit(" "), F.lit("")))
    )
    tagged = parsed.withColumnRenamed("row_no", "line_no")
    first_file = tagged.where("_is_first")
    # Deduplicate the first file on its values, keeping the earliest line.
    deduped = first_file.groupBy("table_name", "path", "header", "fields").agg(F.min("line_no").alias("line_no"))
    if skip_rows:
        place = F.row_number().over(Window.partitionBy("path").orderBy("line_no"))
        deduped = deduped.withColumn("_place", place).where(F.col("_place") > skip_rows).drop("_place")
    later = tagged.where(~F.col("_is_first") & (F.col("line_no") > skip_rows)).select("table_name", "path", "header", "fields", "line_no")
    return deduped.unionByName(later)


def csv_batch_ingest(files: DataFrame, skip_rows: int = 0) -> DataFrame:
    """Long form of the ingested tables: one row per kept line and column."""
    rows = ingested_rows(sql_files(files), skip_rows)
    cells = rows.select(
        "table_name",
        "path",
        "line_no",
        F.posexplode("header").alias("_i", "column"),
        "fields",
    )
    return cells.select(
        "table_name",
        "path",
        F.col("line_no").cast("int").alias("line_no"),
        "column",
        F.get(F.col("fields"), F.col("_i")).alias("value"),
    )


def register_tables(spark: SparkSession, files: DataFrame, skip_rows: int = 0) -> dict[str, DataFrame]:
    """Register one temp view per table; columns are the union of its files' headers.

    The column lists are metadata (one small row per table and header layout);
    the rows stay distributed. Columns stand in the order in which the files,
    by path, bring them. Files are parsed once, into the shared folder.
    """
    shared_dir(spark, "csv-tables")
    rows = ingested_rows(sql_files(files), skip_rows).checkpoint()
    layouts = rows.groupBy("table_name", "header").agg(F.min("path").alias("path")).collect()
    columns: dict[str, list[str]] = {}
    for r in sorted(layouts, key=lambda r: (r["path"], r["header"])):
        cols = columns.setdefault(r["table_name"], [])
        for c in r["header"]:
            if c not in cols:
                cols.append(c)
    views = {}
    for table, cols in columns.items():
        t = rows.where(F.col("table_name") == table)
        idx = {c: F.array_position("header", F.lit(c)) for c in cols}
        wide = t.select(*[F.when(idx[c] > 0, F.get("fields", (idx[c] - 1).cast("int"))).alias(c) for c in cols])
        wide.createOrReplaceTempView(table)
        views[table] = wide
    return views


def sql_over_csv(spark: SparkSession, files: DataFrame, statement: str, skip_rows: int = 0) -> DataFrame:
    """Run one SQL statement over the ingested tables (Spark SQL dialect)."""
    register_tables(spark, files, skip_rows)
    return spark.sql(statement)


# What each family was charged for late pickups, what it paid, and the difference, to the cent.
FAMILY_FEE_BALANCE = """
SELECT FamilyCode, CAST(sum(fee) AS DECIMAL(22, 2)) AS fees, CAST(sum(paid) AS DECIMAL(22, 2)) AS paid,
       CAST(sum(fee) - sum(paid) AS DECIMAL(22, 2)) AS balance
FROM (SELECT FamilyCode, coalesce(try_cast(Fee AS DECIMAL(22, 2)), 0) AS fee, CAST(0 AS DECIMAL(22, 2)) AS paid FROM late_pickups
      UNION ALL
      SELECT FamilyCode, CAST(0 AS DECIMAL(22, 2)), coalesce(try_cast(Amount AS DECIMAL(22, 2)), 0) FROM q1_payments)
GROUP BY FamilyCode
"""

ATTENDANCE_STATUS_COUNT = "SELECT Status, COUNT(*) AS n FROM attendance GROUP BY Status"


def csv_merge(
    left: DataFrame,
    right: DataFrame,
    left_keys: list[str],
    right_keys: list[str] | None = None,
    how: str = "left",
    sort_columns: list[str] | None = None,
    left_key_defaults: list | None = None,
    right_key_defaults: list | None = None,
    general_default=None,
) -> DataFrame:
    """Join two tables on keys where null matches null; then sort, nulls last.

    Key defaults fill null keys and `general_default` every other null of both
    sides before the join, so unmatched rows of a left join keep their nulls.
    Same-named key columns become one column; other shared names get _x, _y.
    Any `how` other than 'inner' is a left outer join.
    """
    right_keys = right_keys or left_keys
    left = fill_defaults(left, dict(zip(left_keys, left_key_defaults or [])), general_default)
    right = fill_defaults(right, dict(zip(right_keys, right_key_defaults or [])), general_default)
    same = {lk for lk, rk in zip(left_keys, right_keys) if lk == rk}
    shared = (set(left.columns) & set(right.columns)) - same

    def lname(c):
        return f"{c}_x" if c in shared else c

    def rname(c):
        return f"_r_{c}" if c in same else (f"{c}_y" if c in shared else c)

    l2 = left.select(*[F.col(c).alias(lname(c)) for c in left.columns])
    r2 = right.select(*[F.col(c).alias(rname(c)) for c in right.columns])
    cond = None
    for lk, rk in zip(left_keys, right_keys):
        c = l2[lname(lk)].eqNullSafe(r2[rname(rk)])
        cond = c if cond is None else (cond & c)
    out = l2.join(r2, cond, "inner" if how == "inner" else "left").drop(*[rname(k) for k in same])
    if sort_columns:
        out = out.orderBy(*[F.col(c).asc_nulls_last() for c in sort_columns])
    return out


TEACHER_COLUMNS = ["Teacher_id", "School_id", "Teacher_email", "Title", "Last_name", "First_name"]


def sections_with_teachers(files: DataFrame) -> DataFrame:
    """Each exported folder's sections with their teachers; sections without a known teacher stay."""
    sides = {}
    for kind, columns in (("sections", SECTION_COLUMNS), ("teachers", TEACHER_COLUMNS)):
        sides[kind] = select_columns(export_rows(files, kind), columns, keep=("source_dir",))
    # Only folders with both files are merged.
    folders = first_file_by_prefix(files, EXPORT_FOLDERS, "teachers").select("source_dir")
    left = sides["sections"].join(folders, "source_dir", "left_semi")
    keys = ["source_dir", "Teacher_id"]
    merged = csv_merge(
        left, sides["teachers"], keys, how="left", left_key_defaults=[None, "0"], right_key_defaults=[None, "-"], general_default="none"
    )
    school = F.regexp_extract("source_dir", r"school_([^/]+)/$", 1).try_cast("bigint")
    return merged.select(school.alias("school_id"), *[c for c in merged.columns if c != "source_dir"])


def file_table(files: DataFrame) -> DataFrame:
    """A file of CSV text as a table of text columns named by its header."""
    parsed = parse_csv(files)
    header = csv_header(files)
    return select_columns(parsed, header, keep=())


def csv_header(files: DataFrame) -> list[str]:
    """The header line of a single CSV file."""
    first = files.select(F.regexp_extract("content", r'(?s)^\ufeff?((?:[^"\r\n]|"[^"]*")*)', 1).alias("line")).head(2)
    if len(first) != 1:
        raise ValueError(f"expected one file, found {'several' if first else 'none'}")
    return next(csv.reader(io.StringIO(first[0]["line"], newline="")), [])


def school_merge(files: DataFrame, how: str) -> DataFrame:
    """Per school, grades joined with fees on StudentCode (null keys match)."""
    pattern = r"^merge/school_([^/_]+)_(grades|fees)\.csv$"
    merge_files = files.where(F.col("path").rlike(pattern))
    # Codes and grades stay text as written ('0012', '03'); only the balance is a number.
    names = ["StudentCode", "Grade", "LastName", "FeeStatus", "Balance"]
    typed = select_columns(parse_csv(merge_files.select("path", "content")), names)
    typed = typed.withColumn("school_id", F.regexp_extract("path", pattern, 1).cast("bigint")).withColumn(
        "_side", F.regexp_extract("path", pattern, 2)
    )
    left = typed.where(F.col("_side") == "grades").select("school_id", "StudentCode", "Grade", "LastName")
    right = typed.where(F.col("_side") == "fees").select("school_id", "StudentCode", "FeeStatus", "Balance")
    merged = csv_merge(left, right, ["school_id", "StudentCode"], how=how, sort_columns=["school_id", "StudentCode"])
    return merged.select(
        "school_id",
        "StudentCode",
        "Grade",
        "LastName",
        "FeeStatus",
        F.col("Balance").try_cast("double").alias("Balance"),
    )

"""Conversion of many schools' exports, each with the school's own mail domains, number and principal."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.config import DEFAULT
from rollcall.operators.joins import broadcast_if_small
from rollcall.plans.conversion import EXPORT_FOLDERS, converted_files, parsed_exports
from rollcall.session import shared_dir

SETTINGS = ["student_domain", "staff_domain", "school_number", "principal_email"]


def school_of_folder(path: str = "path") -> Column:
    """School ID of a path that starts with 'exports/school_<id>/'; null for other paths."""
    return F.regexp_extract(path, r"^exports/school_([0-9]+)/", 1).try_cast("long")


def usable_settings(settings: DataFrame) -> DataFrame:
    """The settings of each school that has exactly one set of them, with every value filled."""
    filled = reduce(Column.__and__, [F.col(name).isNotNull() for name in SETTINGS])
    sets = settings.select("school_id", *SETTINGS).distinct()
    counted = sets.groupBy("school_id").agg(F.count("*").alias("sets"), *[F.min(name).alias(name) for name in SETTINGS])
    return counted.where((F.col("sets") == 1) & filled).select("school_id", *SETTINGS)


def schools_without_settings(files: DataFrame, settings: DataFrame) -> DataFrame:
    """source_dir, school_id, problem: exported folders that can't be converted, as settings are missing or unclear."""
    folder = F.regexp_extract("path", r"^exports/school_[^/]+/", 0)
    folders = files.select(folder.alias("source_dir"), school_of_folder().alias("school_id")).where(F.col("source_dir").rlike(EXPORT_FOLDERS)).distinct()
    left = folders.join(broadcast_if_small(usable_settings(settings)), "school_id", "left_anti")
    known = settings.select("school_id", F.lit("incomplete or several").alias("problem")).distinct()
    return left.join(broadcast_if_small(known), "school_id", "left").select(
        "source_dir", "school_id", F.coalesce("problem", F.lit("missing")).alias("problem")
    )


def convert_with_settings(files: DataFrame, settings: DataFrame) -> tuple[DataFrame, DataFrame, dict[str, DataFrame]]:
    """Files of the schools with usable settings, their parsed records, and the seven outputs.

    Other schools' files aren't parsed at all, so no address is ever made with another school's settings.
    """
    usable = broadcast_if_small(usable_settings(settings))
    own = files.withColumn("school_id", school_of_folder()).join(usable.select("school_id"), "school_id", "left_semi").drop("school_id")
    shared_dir(files.sparkSession, "conversion")
    parsed = parsed_exports(own).withColumn("school_id", school_of_folder("source_dir")).join(usable, "school_id").checkpoint()
    return own, parsed, converted_files(own, replace(DEFAULT, **{name: F.col(name) for name in SETTINGS}), parsed)


def converted_rows(outputs: dict[str, DataFrame]) -> DataFrame:
    """Every row of every output file: school_id, file, and the cells in the file's order as text."""
    rows = []
    for name, table in outputs.items():
        cells = F.array(*[F.col(c).cast("string") for c in table.columns if c not in ("source_dir", "row_no")])
        rows.append(table.select(school_of_folder("source_dir").alias("school_id"), F.lit(name).alias("file"), cells.alias("cells")))
    return reduce(DataFrame.unionByName, rows)


def school_settings_conversion(files: DataFrame, settings: DataFrame) -> DataFrame:
    """The rows of all converted files, each school's made with its own settings.

    `settings` has a row per school: school_id, student_domain, staff_domain (both
    with their @), school_number and principal_email. Schools without settings, with
    an empty one or with several different ones give no rows.
    """
    return converted_rows(convert_with_settings(files, settings)[2])

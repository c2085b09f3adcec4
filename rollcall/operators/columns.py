"""Fill nulls of the CSV tools' tables with defaults."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fill_defaults(df: DataFrame, key_defaults: dict[str, object] | None = None, general_default=None) -> DataFrame:
    """Fill null keys with per-key defaults, then every other null with one default.

    A default whose type does not fit a column turns that column into text, so
    no column is silently skipped.
    """
    key_defaults = key_defaults or {}
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        default = key_defaults.get(f.name, general_default)
        if default is None:
            cols.append(c)
            continue
        fits = isinstance(f.dataType, T.StringType) or (
            isinstance(default, (int, float)) and isinstance(f.dataType, T.NumericType)
        )
        if fits:
            cols.append(F.coalesce(c, F.lit(default).cast(f.dataType)).alias(f.name))
        else:
            cols.append(F.coalesce(c.cast("string"), F.lit(str(default))).alias(f.name))
    return df.select(*cols)

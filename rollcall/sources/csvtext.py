"""CSV text of whole files parsed into records, one Arrow batch of files at a time.

Spark's CSV reader binds columns by position across files and cannot tell a
file's own header apart once files are mixed, so each file is parsed on its
own with Python's csv module (RFC 4180 quoting, CRLF, quoted line breaks) and
emitted as (path, row_no, header, fields) with arrays of text. Columns are then
picked by header name with `csv_column`, which keeps reordered or missing
columns correct.
"""

from __future__ import annotations

import csv
import io

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spreadsheet programs often put this mark before the first header.
BYTE_ORDER_MARK = "\ufeff"

PARSED_SCHEMA = "path string, row_no int, header array<string>, fields array<string>"


def _parser(keep: tuple[str, ...]):
    def parse(batches):
        csv.field_size_limit(2**31 - 1)  # a field may be as long as its file
        for pdf in batches:
            cols = {"path": [], "row_no": [], "header": [], "fields": [], **{k: [] for k in keep}}
            for i, (path, content) in enumerate(zip(pdf["path"], pdf["content"])):
                if content is None:
                    continue
                carried = {k: pdf[k].iloc[i] for k in keep}
                reader = csv.reader(io.StringIO(content.removeprefix(BYTE_ORDER_MARK), newline=""))
                header = None
                n = 0
                for record in reader:
                    if header is None:
                        header = record
                        continue
                    if not record:
                        continue
                    n += 1
                    cols["path"].append(path)
                    cols["row_no"].append(n)
                    cols["header"].append(header)
                    cols["fields"].append([v if v != "" else None for v in record])
                    for k in keep:
                        cols[k].append(carried[k])
            if cols["path"]:
                yield pd.DataFrame(cols)

    return parse


def parse_csv(files: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Data records of header CSV files: (path, row_no from 1, header, fields),
    plus the file-level columns named in `keep`, copied onto every record.

    Values stay text; an empty field is null and 'NA' stays the text 'NA'.
    """
    keep = tuple(keep)
    schema = PARSED_SCHEMA + "".join(f", {f.name} {f.dataType.simpleString()}" for f in files.select(*keep).schema.fields)
    # Spread whole files over tasks by path: a table of files can arrive in a
    # single Parquet split, and parsing is the CPU-heavy step.
    return files.select("path", "content", *keep).repartition("path").mapInPandas(_parser(keep), schema)


def csv_column(name: str, header: str = "header", fields: str = "fields") -> Column:
    """The field under header `name`, or null when the file has no such column."""
    idx = F.array_position(F.col(header), F.lit(name))
    return F.when(idx > 0, F.get(F.col(fields), (idx - 1).cast("int")))


def select_columns(parsed: DataFrame, names, keep=("path", "row_no")) -> DataFrame:
    return parsed.select(*keep, *[csv_column(n).alias(n) for n in names])

"""Run a Python function over the texts of a table, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

TextFunction = Callable[[list[str]], Sequence[Sequence]]


def map_texts(
    docs: DataFrame, id_col: str, text_col: str, result: StructType, start: Callable[[], TextFunction]
) -> DataFrame:
    """One row per row of `docs`: its ID and the columns that a function makes of its text.

    `start` runs once per task and returns the function, which takes a batch of
    texts (null as '') and returns one sequence of values per result column.
    Only the two named columns are read, so other columns never clash.
    """
    key = docs.schema[id_col]
    schema = StructType([StructField(id_col, key.dataType), *result.fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = start()
        for batch in batches:
            columns = function(batch.column(1).to_pylist())
            arrays = [pa.array(values, type=field.type) for values, field in zip(columns, list(arrow)[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(arrow[0].type), *arrays], schema=arrow)

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(F.col(id_col), text.alias("_text")).mapInArrow(run, schema)

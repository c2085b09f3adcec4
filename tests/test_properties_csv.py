"""CSV text written by Python's csv module parses back exactly.

The tables are generated for the test: text with commas, quotes, line
breaks, spaces and non-ASCII letters, and empty cells.
"""

from __future__ import annotations

import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rollcall.sources.csvtext import csv_column, parse_csv
from rollcall.sources.schemas import SNAPSHOT_SCHEMAS

CELL = st.text(alphabet=st.sampled_from(list('ab ,"\n\r;äß1-')), max_size=8)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(CELL, CELL, CELL), min_size=1, max_size=12), st.sampled_from(["\r\n", "\n"]))
def test_csv_round_trip(spark, rows, terminator):
    # A record whose cells are all empty is written as an empty line, which
    # readers treat as no record; keep at least one non-empty cell per row.
    rows = [r for r in rows if any(r)] or [("x", "", "")]
    buf = io.StringIO()
    writer = csv.writer(buf, lineterminator=terminator)
    writer.writerow(["A", "B C", "D"])
    writer.writerows(rows)
    files = spark.createDataFrame([("t/f.csv", buf.getvalue(), None)], SNAPSHOT_SCHEMAS["report_files"])
    parsed = parse_csv(files).orderBy("row_no")
    got = [tuple(r) for r in parsed.select(csv_column("A"), csv_column("B C"), csv_column("D")).collect()]
    want = [tuple(v if v != "" else None for v in r) for r in rows]
    assert got == want

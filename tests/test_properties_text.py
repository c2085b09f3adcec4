"""Column functions agree with the plain-Python rules on generated text.

The strings are generated for the test: letters, umlauts, quotes, digits,
several kinds of whitespace and the surname particles the rules look for.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rollcall.functions import text as X
from tests import bruteforce as B

PIECES = st.sampled_from(
    ["van ", "Von ", "von ", "de ", "De ", " zu ", " Nguyen", "Freiin von ", "ä", "ö", "ü", "ß", "'", '"', " ",
     "  ", "\t", "\xa0", "Ann", "lee", "Ö", "x", "-", "/", "(", ",", "9", "é"]
)
NAMES = st.lists(PIECES, min_size=0, max_size=6).map("".join)
PHONES = st.lists(st.sampled_from(list("0123456789+-() .")), min_size=0, max_size=16).map("".join)
CODES = st.text(alphabet=st.characters(min_codepoint=32, max_codepoint=0x2FF), max_size=10)

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def spark_values(spark, values, expr_fn):
    df = spark.createDataFrame([(v,) for v in values], "a string")
    return [r[0] for r in df.select(expr_fn("a")).collect()]


@SETTINGS
@given(st.lists(NAMES, min_size=1, max_size=30))
def test_name_parts(spark, names):
    assert spark_values(spark, names, X.surname_part) == [B.surname_part(n) for n in names]
    assert spark_values(spark, names, lambda c: X.surname_part(c, replace_umlauts=False)) == [
        B.surname_part(n, umlauts=False) for n in names
    ]
    assert spark_values(spark, names, X.first_name_part) == [B.first_part(n) for n in names]
    assert spark_values(spark, names, X.strip) == [n.strip() for n in names]


@SETTINGS
@given(st.lists(PHONES, min_size=1, max_size=30))
def test_e164(spark, phones):
    assert spark_values(spark, phones, X.e164) == [B.e164(p) for p in phones]


@SETTINGS
@given(st.lists(CODES, min_size=1, max_size=30))
def test_shift_code(spark, codes):
    assert spark_values(spark, codes, X.shift_code) == [B.shift(c) for c in codes]


@SETTINGS
@given(st.lists(NAMES, min_size=1, max_size=30))
def test_title_words_and_state(spark, values):
    assert spark_values(spark, values, X.title_words) == [B.title_words(v) for v in values]
    assert spark_values(spark, values, X.state_code) == [B.state_code(v) for v in values]


GRID_TEXT = st.text(alphabet=st.sampled_from(list("ab &<>\"'ä1 ")), max_size=6)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.lists(GRID_TEXT, min_size=3, max_size=3), min_size=1, max_size=6), st.integers(0, 3))
def test_html_grid_round_trip(grid, filler):
    import html

    from rollcall.sources.html import table_cells_of

    tables = "".join("<table><tr><td>x</td></tr></table>" for _ in range(filler))
    body = "".join("<tr>" + "".join(f"<td> {html.escape(c)}\n</td>" for c in row) + "</tr>" for row in grid)
    cells = table_cells_of(f"<html>{tables}<table>{body}</table></html>")
    got = {(r, c): t for n, r, c, _, t in cells if n == filler}
    want = {(r, c): v.strip() for r, row in enumerate(grid) for c, v in enumerate(row)}
    assert got == want

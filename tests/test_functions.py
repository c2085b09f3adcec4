"""Column functions against hand-derived cases, and against plain Python."""

from __future__ import annotations

import pytest

from rollcall.functions import text as X


def one(spark, expr, *values, schema="a string, b string, c string"):
    cols = schema.split(",")
    rows = [tuple(v) + (None,) * (len(cols) - len(v)) for v in values]
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr.alias("x")).collect()]


def test_strip_matches_python(spark):
    samples = ["  a ", "\tb\xa0", " c　", "d\x1c", "e", "", " ", "f  g", "\nh\r\n"]
    got = one(spark, X.strip("a"), *[(s,) for s in samples])
    assert got == [s.strip() for s in samples]


def test_present(spark):
    got = one(spark, X.present("a"), (None,), ("",), (" ",), ("x",))
    assert got == [False, False, True, True]


def test_first_and_last_name_parts(spark):
    assert one(spark, X.first_name_part("a"), ("Anna Lena",), ("Jörg",), (' O"Ma ',)) == [
        "AnnaLena",
        "Jörg",
        "OMa",
    ]
    cases = {
        "Müller": "Mueller",
        "Özil": "Özil",
        "O'Neil": "ONeil",
        "von der Au": "vonderAu",
        "Freiin von Berg Tal": "VonBerg-Tal",
        "Graf zu Stein": "GrafzuStein",
        "De La Cruz": "DeLaCruz",
        "Thi Nguyen": "ThiNguyen",
        "Smith Jones": "Smith-Jones",
        "Weiß": "Weiss",
    }
    got = one(spark, X.surname_part("a"), *[(k,) for k in cases])
    assert got == list(cases.values())


def test_student_address_null_name(spark):
    got = one(spark, X.student_address("a", "b"), ("Ann", "Lee"), (None, "Lee"))
    assert got == ["Ann.Lee@students.example.org", None]


def test_staff_address(spark):
    expr = X.staff_address("a", "b", "c", "@example.org")
    got = one(spark, expr, ("Ann", "Lee", " al@example.org "), ("Ann", "Lee", "al@EXAMPLE.org"), ("Ann", "Lee", None))
    assert got == ["al@example.org", "Ann.Lee@example.org", "Ann.Lee@example.org"]
    bare = X.staff_address("a", "b", "c", "@example.org", include_domain=False)
    assert one(spark, bare, ("Ann", "Lee", "al@example.org"), ("Ann", "Lee", "x")) == ["al", "Ann.Lee"]


def test_title_words_and_state(spark):
    assert one(spark, X.title_words("a"), ("12 o'NEIL st.",), ("a  b",)) == ["12 O Neil St.", "A  B"]
    got = one(spark, X.state_code("a"), (" massachusetts ",), ("New Hampshire",), ("ri",), ("",))
    assert got == ["MA", "NH", "RI", ""]


def test_clean_phone(spark):
    assert one(spark, X.clean_phone("a"), ("(617) 555-0100",), ("617.555.0100",)) == ["6175550100", "617.555.0100"]


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("(617) 555-0100", "+16175550100"),
        ("1-617-555-0100", "+16175550100"),
        ("123", None),
        ("(117) 555-0100", None),
        ("+49 30 572169", "+4930572169"),
        ("+1 617 555 0100", "+16175550100"),
        ("+1 117 555 0100", None),
        ("+0 1234 5678", "+012345678"),
        ("617 155 0100", None),
    ],
)
def test_e164(spark, raw, expected):
    assert one(spark, X.e164("a"), (raw,)) == [expected]


def test_shift_code(spark):
    samples = ["Abz9-Z", "F00001U-2", "é", "Ωz", None]
    got = one(spark, X.shift_code("a"), *[(s,) for s in samples])

    def py(s):
        if s is None:
            return None
        table = {"z": "a", "Z": "A", "9": "0", "-": "~"}
        return "".join(table.get(c, chr(ord(c) + 1)) for c in s)

    assert got == [py(s) for s in samples]
    assert got[0] == "Bca0~A"


def test_class_name_and_section(spark):
    assert one(spark, X.class_name("a"), ("DSD II 1. Jahr A/B",), ("Art 1. Jahr",)) == ["DSD II 1.J A.B", "Art 1. Jahr"]
    got = one(spark, X.section_title("a", "b"), ("Art", "2"), ("Art", ""), ("Art", None))
    assert got == ["Art-2", "Art", "Art"]


def test_name_splits(spark):
    first, rest = X.split_first_token("a")
    df = spark.createDataFrame([("Mary Ann Lee",), ("  ",), (None,)], "a string")
    assert [tuple(r) for r in df.select(first, rest).collect()] == [("Mary", "Ann Lee"), ("", ""), ("", "")]
    first, last = X.split_last_token("a")
    df = spark.createDataFrame([("Mary Ann Lee",), ("Lee",), ("",), (None,)], "a string")
    assert [tuple(r) for r in df.select(first, last).collect()] == [
        ("Mary Ann", "Lee"),
        ("", "Lee"),
        ("", ""),
        (None, None),
    ]


def test_functions_stay_in_jvm(spark):
    df = spark.createDataFrame([("x",)], "a string").select(X.shift_code("a"), X.e164("a"), X.surname_part("a"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan

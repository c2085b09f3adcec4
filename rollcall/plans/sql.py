"""Helpers for the DuckDB statements that state the same rules as the plans."""

from __future__ import annotations

# Python's str.strip whitespace as an RE2 class.
_WS = r"[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]"


def strip_sql(expr: str) -> str:
    """DuckDB expression removing leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def present_sql(expr: str) -> str:
    return f"({expr} IS NOT NULL AND {expr} <> '')"


def first_part_sql(expr: str) -> str:
    """Address part of a first name: stripped, spaces and quotes removed."""
    return f"""replace(replace(replace({strip_sql(expr)}, ' ', ''), '''', ''), '"', '')"""


def surname_part_sql(expr: str, umlauts: bool = True) -> str:
    """Address part of a surname: stripped, apostrophes removed, umlauts
    spelled out (unless `umlauts` is False), then the particle rules (first
    match wins)."""
    s = f"replace({strip_sql(expr)}, '''', '')"
    for a, b in (("ä", "ae"), ("ö", "oe"), ("ü", "ue"), ("ß", "ss")) if umlauts else ():
        s = f"replace({s}, '{a}', '{b}')"
    starts = " OR ".join(f"starts_with(s, '{p}')" for p in ("van ", "Van ", "von ", "Von "))
    has = " OR ".join(f"contains(s, '{p}')" for p in (" zu ", " Zu ", " Nguyen", " nguyen"))
    de = "starts_with(s, 'de ') OR starts_with(s, 'De ')"
    return f"""(SELECT CASE
        WHEN {starts} THEN replace(s, ' ', '')
        WHEN starts_with(s, 'Freiin von ') THEN 'Von' || replace(substr(s, 12), ' ', '-')
        WHEN {has} OR {de} THEN replace(s, ' ', '')
        ELSE replace(s, ' ', '-') END FROM (SELECT {s} AS s))"""


def student_address_sql(first: str, last: str, domain: str | None) -> str:
    tail = f" || '{domain}'" if domain else ""
    return f"({first_part_sql(first)} || '.' || {surname_part_sql(last)}{tail})"


def staff_address_sql(first: str, last: str, email: str, domain: str, include_domain: bool = True) -> str:
    e = strip_sql(email)
    kept = e if include_domain else f"replace({e}, '{domain}', '')"
    generated = student_address_sql(first, last, domain if include_domain else None)
    return f"(CASE WHEN coalesce(ends_with({e}, '{domain}'), false) THEN {kept} ELSE {generated} END)"


def e164_sql(expr: str) -> str:
    d = f"regexp_replace({expr}, '[^0-9]', '', 'g')"
    plus = f"starts_with({strip_sql(expr)}, '+')"
    nanp = f"regexp_full_match(right({d}, 10), '[2-9][0-9]{{2}}[2-9][0-9]{{6}}')"
    return f"""(CASE
        WHEN NOT {plus} AND (length({d}) = 10 OR (length({d}) = 11 AND left({d}, 1) = '1')) AND {nanp}
            THEN '+1' || right({d}, 10)
        WHEN {plus} AND length({d}) = 11 AND left({d}, 1) = '1' AND {nanp} THEN '+' || {d}
        WHEN {plus} AND regexp_matches({d}, '^[02-9]') AND length({d}) BETWEEN 8 AND 15 THEN '+' || {d}
        END)"""


def date_sql(expr: str) -> str:
    """Year-month-day text with one- or two-digit parts as a DATE, else null."""
    return (
        f"CAST(CASE WHEN regexp_full_match({expr}, '\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}') "
        f"THEN try_strptime({expr}, '%Y-%m-%d') END AS DATE)"
    )


def roster_address_sql(first: str, last: str, domain: str) -> str:
    """Class-roster spelling: nulls as '', double quotes kept, umlauts kept."""
    stripped = strip_sql(f"coalesce({first}, '')")
    f = f"replace(replace({stripped}, ' ', ''), '''', '')"
    surname = surname_part_sql(f"coalesce({last}, '')", umlauts=False)
    return f"({f} || '.' || {surname} || '{domain}')"


def shift_sql(expr: str) -> str:
    """Every character one code point up, except z->a, Z->A, 9->0, -->~."""
    return (
        f"array_to_string(list_transform(string_split({expr}, ''), lambda c: CASE c WHEN 'z' THEN 'a' "
        f"WHEN 'Z' THEN 'A' WHEN '9' THEN '0' WHEN '-' THEN '~' ELSE chr(unicode(c) + 1) END), '')"
    )


def title_words_sql(expr: str) -> str:
    spaced = f"regexp_replace({expr}, '[^A-Za-z0-9&#.\\-]', ' ', 'g')"
    return (
        f"array_to_string(list_transform(string_split({spaced}, ' '), "
        f"lambda w: upper(left(w, 1)) || lower(substr(w, 2))), ' ')"
    )


def state_code_sql(expr: str) -> str:
    s = strip_sql(expr)
    return (
        f"(CASE WHEN contains(lower({s}), 'massachusetts') THEN 'MA' WHEN contains(lower({s}), 'new hampshire') "
        f"THEN 'NH' WHEN contains(lower({s}), 'rhode island') THEN 'RI' ELSE upper({s}) END)"
    )

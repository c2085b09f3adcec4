"""Column expressions for names, addresses and codes.

All of these are built-in Spark expressions, so they run inside whole-stage
codegen and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollcall.config import STUDENT_DOMAIN

# Leading or trailing Unicode whitespace, as Python's str.strip removes it:
# Java's Unicode White_Space class plus the information separators \x1c-\x1f.
_EDGE_WS = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove leading and trailing Unicode whitespace (tabs, no-break spaces too)."""
    return F.regexp_replace(col(c), _EDGE_WS, "")


def present(c) -> Column:
    """Not null and not the empty string; a lone space is present."""
    c = col(c)
    return c.isNotNull() & (c != F.lit(""))


def blank_to_null(c) -> Column:
    c = col(c)
    return F.when(c != F.lit(""), c)


def null_to_empty(c) -> Column:
    return F.coalesce(col(c), F.lit(""))


def is_padded(c) -> Column:
    """Present and different from its stripped form."""
    c = col(c)
    return present(c) & (c != strip(c))


def first_name_part(c, keep_double_quotes: bool = False) -> Column:
    """Address part of a first name: stripped, spaces and quotes removed."""
    removed = " '" if keep_double_quotes else " '\""
    return F.translate(strip(c), removed, "")


def _replace_umlauts(c: Column) -> Column:
    for src, dst in (("ä", "ae"), ("ö", "oe"), ("ü", "ue"), ("ß", "ss")):
        c = F.replace(c, F.lit(src), F.lit(dst))
    return c


def surname_part(c, replace_umlauts: bool = True) -> Column:
    """Address part of a surname: stripped, apostrophes removed, particle rules.

    Rules, case-sensitive, first match wins:
    1. starts with 'van ', 'Van ', 'von ', 'Von ': remove all spaces;
    2. starts with 'Freiin von ': that prefix becomes 'Von', other spaces '-';
    3. contains ' zu ', ' Zu ', ' Nguyen', ' nguyen' or starts with 'de ', 'De ':
       remove all spaces;
    4. otherwise spaces become '-'.
    """
    s = F.replace(strip(c), F.lit("'"), F.lit(""))
    if replace_umlauts:
        s = _replace_umlauts(s)
    no_spaces = F.replace(s, F.lit(" "), F.lit(""))
    dashed = F.replace(s, F.lit(" "), F.lit("-"))
    freiin = F.concat(
        F.lit("Von"), F.replace(F.substring(s, len("Freiin von ") + 1, 1 << 30), F.lit(" "), F.lit("-"))
    )
    return (
        F.when(_any(s.startswith(p) for p in ("van ", "Van ", "von ", "Von ")), no_spaces)
        .when(s.startswith("Freiin von "), freiin)
        .when(
            _any(s.contains(p) for p in (" zu ", " Zu ", " Nguyen", " nguyen"))
            | _any(s.startswith(p) for p in ("de ", "De ")),
            no_spaces,
        )
        .otherwise(dashed)
    )


def _any(conds) -> Column:
    out = None
    for c in conds:
        out = c if out is None else (out | c)
    return out


def student_address(first, last, domain: str | Column | None = STUDENT_DOMAIN) -> Column:
    """first.surname@domain from raw names; a null name gives null."""
    parts = [first_name_part(first), F.lit("."), surname_part(last)]
    if domain is not None:
        parts.append(F.lit(domain))
    return F.concat(*parts)


def roster_student_address(first, last, domain: str = STUDENT_DOMAIN) -> Column:
    """Class-roster spelling: double quotes kept, umlauts kept, nulls as ''."""
    return F.concat(
        first_name_part(null_to_empty(first), keep_double_quotes=True),
        F.lit("."),
        surname_part(null_to_empty(last), replace_umlauts=False),
        F.lit(domain),
    )


def staff_address(first, last, email, domain: str | Column, include_domain: bool = True) -> Column:
    """The stripped email when it ends with the staff domain, else first.surname.

    Without the domain, every occurrence of the domain is removed from a kept
    email, and the generated address gets none.
    """
    e = strip(email)
    keep = F.coalesce(e.endswith(domain), F.lit(False))
    generated = student_address(first, last, domain if include_domain else None)
    kept = e if include_domain else F.replace(e, F.lit(domain), F.lit(""))
    return F.when(keep, kept).otherwise(generated)


def last_comma_first(last, first) -> Column:
    return F.concat(col(last), F.lit(", "), col(first))


def title_words(c) -> Column:
    """Every character outside A-Z a-z 0-9 & # . - becomes a space, then each
    space-separated word gets an upper-case first letter and lower-case rest."""
    return F.initcap(F.regexp_replace(col(c), r"[^A-Za-z0-9&#.\-]", " "))


def state_code(c) -> Column:
    s = strip(c)
    low = F.lower(s)
    return (
        F.when(low.contains("massachusetts"), F.lit("MA"))
        .when(low.contains("new hampshire"), F.lit("NH"))
        .when(low.contains("rhode island"), F.lit("RI"))
        .otherwise(F.upper(s))
    )


def clean_phone(c) -> Column:
    """Remove '-', '(', ')' and spaces, then strip; dots and '+' stay."""
    return strip(F.translate(col(c), "-() ", ""))


def e164(c) -> Column:
    """E.164 form by shape, or null.

    d is the value's ASCII digits. Without a leading '+': 10 digits, or 11
    starting with 1, whose last ten have area and exchange digits 2-9, give
    '+1' + those ten. With '+': 11 digits starting with 1 under the same test,
    or 8-15 digits starting with another digit, give '+' + d.
    """
    v = col(c)
    d = F.regexp_replace(v, "[^0-9]", "")
    n = F.length(d)
    plus = strip(v).startswith("+")
    last10 = F.substring(d, -10, 10)
    nanp = last10.rlike("^[2-9][0-9]{2}[2-9][0-9]{6}$")
    plain_ok = (n == 10) | ((n == 11) & d.startswith("1"))
    return (
        F.when(~plus & plain_ok & nanp, F.concat(F.lit("+1"), last10))
        .when(plus & (n == 11) & d.startswith("1") & nanp, F.concat(F.lit("+"), d))
        .when(plus & d.rlike("^[02-9]") & (n >= 8) & (n <= 15), F.concat(F.lit("+"), d))
    )


# Characters whose shift is not "one code point up".
_SHIFT_EXCEPTIONS = {"z": "a", "Z": "A", "9": "0", "-": "~"}
_LATIN1_FROM = "".join(chr(i) for i in range(1, 256))
_LATIN1_TO = "".join(_SHIFT_EXCEPTIONS.get(ch, chr(ord(ch) + 1)) for ch in _LATIN1_FROM)


def shift_code(c) -> Column:
    """Each character one code point up, except z->a, Z->A, 9->0 and -->~.

    Text inside U+0001-U+00FF (nearly all codes) uses one translate; other
    text shifts per character through its UTF-32 code point.
    """
    v = col(c)

    def shift_char(ch: Column) -> Column:
        cp = F.ascii(ch) + F.lit(1)
        as_text = F.decode(F.unhex(F.lpad(F.hex(cp), 8, "0")), "UTF-32")
        out = as_text
        for src, dst in _SHIFT_EXCEPTIONS.items():
            out = F.when(ch == src, F.lit(dst)).otherwise(out)
        return out

    slow = F.array_join(F.transform(F.split(v, ""), shift_char), "")
    return F.when(v.rlike("^[\\x01-\\xff]*$"), F.translate(v, _LATIN1_FROM, _LATIN1_TO)).otherwise(slow)


def class_name(c) -> Column:
    """Registration class name: ' Jahr' becomes 'J' in DSD I classes; '/' becomes '.'."""
    v = col(c)
    jahr = F.when(v.contains("DSD I"), F.replace(v, F.lit(" Jahr"), F.lit("J"))).otherwise(v)
    return F.replace(jahr, F.lit("/"), F.lit("."))


def section_title(name, section) -> Column:
    """name-section, or the name alone when the section is absent."""
    return F.when(present(section), F.concat(col(name), F.lit("-"), col(section))).otherwise(col(name))


def split_first_token(c):
    """(first, rest) of a name split on whitespace runs; blank gives ('', '')."""
    s = strip(null_to_empty(c))
    parts = F.split(s, r"(?U)\s+")
    first = F.when(s == "", F.lit("")).otherwise(F.get(parts, 0))
    rest = F.when(s == "", F.lit("")).otherwise(F.array_join(F.slice(parts, 2, 1 << 30), " "))
    return first, rest


def split_last_token(c):
    """(first, last) of a name split on single spaces: the last piece is the
    surname. One piece gives first ''; a blank name gives ('', ''); null gives nulls."""
    s = strip(c)
    parts = F.split(s, " ")
    n = F.size(parts)
    last = F.get(parts, n - 1)
    first = F.array_join(F.slice(parts, 1, F.greatest(n - 1, F.lit(0))), " ")
    first = F.when(n > 1, first).otherwise(F.lit(""))
    return F.when(s.isNotNull(), first), F.when(s.isNotNull(), last)

"""Lookups from student-information-system values to feed codes, as literal map expressions."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollcall import config
from rollcall.functions.text import col, strip


def literal_map(mapping: dict) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def lookup(mapping: dict, key) -> Column:
    """Value for the key, null when absent (or the key is null)."""
    return F.try_element_at(literal_map(mapping), col(key))


def grade_code(c) -> Column:
    """Mapped grade; unknown text passes unchanged, null stays null."""
    return F.coalesce(lookup(config.GRADE_CODES, c), col(c))


def is_known_grade(c) -> Column:
    return col(c).isin(list(config.GRADE_CODES))


def term_name(c) -> Column:
    return F.coalesce(lookup(config.TERM_NAMES, c), col(c))


def relationship_role(relation) -> Column:
    """SDS 2.1 role of a relation after stripping; null and '' are 'parent'."""
    r = strip(relation)
    return (
        F.when(r.isNull() | (r == ""), F.lit("parent"))
        .otherwise(F.coalesce(lookup(config.RELATIONSHIP_ROLES, r), F.lit("other")))
    )


def guardian_role(relation) -> Column:
    """Clever guardian role of a relation after stripping; default 'Parent'."""
    return F.coalesce(lookup(config.GUARDIAN_ROLES, strip(relation)), F.lit("Parent"))


def is_known_relation(relation) -> Column:
    known = list(config.RELATIONSHIP_ROLES) + list(config.GUARDIAN_ROLES) + list(config.OTHER_KNOWN_RELATIONS)
    return strip(relation).isin(sorted(set(known)))


def contact_priority(primary_parent, relation) -> Column:
    """1 for a primary parent, else the rank of the exact relation, else 100."""
    ranked = F.coalesce(lookup(config.RELATION_PRIORITY, relation), F.lit(config.UNRANKED_PRIORITY))
    return F.when(F.coalesce(col(primary_parent) == 1, F.lit(False)), F.lit(1)).otherwise(ranked)


def teacher_id(c) -> Column:
    """Staff ID, or '' when null, '' or '0'."""
    v = col(c)
    return F.when(v.isNull() | v.isin("", "0"), F.lit("")).otherwise(v)


def has_staff_id(c) -> Column:
    v = col(c)
    return v.isNotNull() & ~v.isin("", "0")


def is_teaching(position, active, current) -> Column:
    """Position exactly Teacher or Substitute, Active = 1 and Current = 1."""
    return (
        col(position).isin(list(config.TEACHING_POSITIONS))
        & F.coalesce(col(active) == 1, F.lit(False))
        & F.coalesce(col(current) == 1, F.lit(False))
    )


def staff_role(position) -> Column:
    """Role of an employee: stripped Teacher (or null) is 'teacher', Substitute
    'substitute', any other position 'other'."""
    p = strip(position)
    return F.when(p.isNull(), F.lit("teacher")).otherwise(
        F.coalesce(lookup(config.TEACHING_POSITIONS, p), F.lit("other"))
    )


def class_period(name) -> Column:
    return F.when(col(name).isin(list(config.ADULT_CLASS_NAMES)), F.lit("Adlt")).otherwise(F.lit("GP"))


def parse_date(c) -> Column:
    """Year-month-day text with one- or two-digit month and day; else null."""
    v = col(c)
    return F.when(v.rlike(r"^\d{4}-\d{1,2}-\d{1,2}$"), F.try_to_date(v, "yyyy-M-d"))

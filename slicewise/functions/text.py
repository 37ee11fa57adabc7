"""Column expressions for the free-text fields of order lines.

Change lists (``exclusions``, ``extras``) and recipe lists hold topping ids
as text such as ``'2, 6'``, ``'1,5'`` or ``' 4 , 4'``. "No change" is spelled
NULL, ``''`` or ``'null'`` in any letter case. All helpers are built from
Spark's own expressions so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a missing value once blanks are trimmed and the letter
# case is ignored.
MISSING_TOKENS = ("", "null")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """True when the value is NULL or, trimmed, ``''`` or ``'null'`` in any case."""
    c = _col(c)
    return c.isNull() | F.lower(F.trim(c)).isin(*MISSING_TOKENS)


def blank_missing(c: Column | str) -> Column:
    """Replace a missing value by ``''``; keep any other text exactly."""
    c = _col(c)
    return F.when(is_missing(c), F.lit("")).otherwise(c)


def list_tokens(c: Column | str) -> Column:
    """The non-empty, trimmed comma-separated tokens of a list, as strings.

    A NULL list gives an empty array, so later ``explode`` calls drop the row
    and ``size`` gives 0.
    """
    c = _col(c)
    parts = F.transform(F.split(F.coalesce(c, F.lit("")), ","), lambda t: F.trim(t))
    return F.filter(parts, lambda t: t != F.lit(""))


def id_list(c: Column | str) -> Column:
    """The whole-number ids of a list as ``array<bigint>``, repeats kept.

    Tokens that are not whole numbers (``'null'``, junk) are ignored.
    """
    digits = F.filter(list_tokens(c), lambda t: t.rlike("^[0-9]+$"))
    ids = F.transform(digits, lambda t: t.try_cast("bigint"))
    return F.filter(ids, lambda i: i.isNotNull())


def distinct_id_list(c: Column | str) -> Column:
    """Like :func:`id_list` but each id once, in first-seen order."""
    return F.array_distinct(id_list(c))


def has_change(c: Column | str) -> Column:
    """True when a change list is present (not missing)."""
    return ~is_missing(c)

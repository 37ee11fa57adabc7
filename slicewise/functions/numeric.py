"""Exact rounding for reported averages and rates.

Rounding a double such as 7.325 to two places depends on its binary
representation (it is really 7.32499999...). Reports here round
*half away from zero* on the exact decimal value, so the helpers carry
distances and durations as whole micro-units (BIGINT) and round ratios with
integer arithmetic. Partition order then cannot move a cent either.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICRO = 1_000_000


def to_micros(c: Column | str) -> Column:
    """A non-negative decimal measurement as whole millionths (BIGINT).

    Parsed distances and durations have at most a few decimals, so the
    double is first rounded to six places, which recovers the written value.
    """
    x = F.col(c) if isinstance(c, str) else c
    return F.round(x.cast("decimal(24,6)") * F.lit(MICRO)).cast("bigint")


def round_ratio_half_up(num: Column, den: Column, places: int = 2) -> Column:
    """``num / den`` rounded to ``places`` decimals, halves away from zero, as DOUBLE.

    ``num`` and ``den`` are exact integers (BIGINT) with ``num >= 0`` and
    ``den > 0``; the rounding uses integer arithmetic only. NULL when
    ``den`` is 0 or NULL.
    """
    scale = 10**places
    n = num.cast("decimal(38,0)") * F.lit(2 * scale)
    d = den.cast("decimal(38,0)")
    # floor((n + d) / 2d) computed exactly: subtract the remainder first so the
    # decimal division has nothing left to round.
    x = n + d
    m = d * F.lit(2)
    q = (x - x % m) / m
    return F.when(d != 0, q.cast("double") / F.lit(float(scale)))


def div_trunc(num: Column, den: Column) -> Column:
    """Integer division truncated toward zero, exact for any BIGINT operands (BIGINT result).

    The remainder (which takes the sign of ``num``) is removed before dividing,
    so the division is exact. NULL when ``den`` is 0.
    """
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    return F.when(d != 0, ((n - n % d) / d).cast("bigint"))

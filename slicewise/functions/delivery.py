"""Parsing the courier app's delivery text and classifying deliveries.

Raw deliveries carry the pickup time, distance and duration as text
(``'20km'``, ``'23.4 km'``, ``'32 minutes'``, ``'25mins'``...). The cleaning
rules are:

* a field is missing when NULL or, trimmed, ``''``/``'null'`` in any case;
  missing values become the sentinels ``1900-01-01 00:00:00`` and ``0.0``;
* the pickup time must be ``YYYY-MM-DD HH:MM:SS``;
* one trailing unit is removed (``km`` for distance; ``minutes``,
  ``minute`` or ``mins`` for duration, any case, blanks allowed before it)
  and what is left must be a plain decimal number;
* anything else present but unparseable (such as ``'12,5km'``) makes the
  row unparseable; such rows are quarantined, never guessed at.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from slicewise.functions.text import is_missing

# Sentinels written for missing values.
MISSING_PICKUP = "1900-01-01 00:00:00"
MISSING_NUMBER = 0.0

# Accepted shapes of the raw text: blanks, a plain decimal number, blanks, an
# optional unit (any letter case), blanks.
PICKUP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
DISTANCE_PATTERN = r"^[ ]*([0-9]+[.]?[0-9]*|[.][0-9]+)[ ]*(?i:km)?[ ]*$"
DURATION_PATTERN = r"^[ ]*([0-9]+[.]?[0-9]*|[.][0-9]+)[ ]*(?i:minutes|minute|mins)?[ ]*$"


def _parse_pickup(c: Column) -> Column:
    t = F.trim(c)
    return F.when(t.rlike(PICKUP_PATTERN), t.try_cast("timestamp_ntz"))


def _parse_number(c: Column, pattern: str) -> Column:
    # one regular expression both validates the text and extracts the number
    number = F.regexp_extract(c, pattern, 1)
    return F.when(number != "", number.cast("double"))


def pickup_time_value(c: Column | str) -> Column:
    """Parsed pickup time, the sentinel when missing, NULL when unparseable."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(is_missing(c), F.lit(MISSING_PICKUP).cast("timestamp_ntz")).otherwise(
        _parse_pickup(c)
    )


def distance_value(c: Column | str) -> Column:
    """Parsed distance in km, 0.0 when missing, NULL when unparseable."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(is_missing(c), F.lit(MISSING_NUMBER)).otherwise(
        _parse_number(c, DISTANCE_PATTERN)
    )


def duration_value(c: Column | str) -> Column:
    """Parsed duration in minutes, 0.0 when missing, NULL when unparseable."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(is_missing(c), F.lit(MISSING_NUMBER)).otherwise(
        _parse_number(c, DURATION_PATTERN)
    )


def is_cancelled(cancellation: Column | str) -> Column:
    """True when the cancellation text, trimmed, ends with 'cancellation' (any case)."""
    c = F.col(cancellation) if isinstance(cancellation, str) else cancellation
    return F.coalesce(F.lower(F.trim(c)).endswith("cancellation"), F.lit(False))


def line_price(pizza_id: Column | str, prices: dict[int, int] | None = None, default: int = 10) -> Column:
    """Fixed menu price of a pizza line: 12 for pizza 1, 10 for anything else.

    ``prices`` maps pizza ids to prices; ids not listed (and NULL) cost
    ``default``.
    """
    p = F.col(pizza_id) if isinstance(pizza_id, str) else pizza_id
    prices = {1: 12} if prices is None else prices
    expr = None
    for pid, price in prices.items():
        expr = F.when(p == pid, F.lit(price)) if expr is None else expr.when(p == pid, F.lit(price))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))

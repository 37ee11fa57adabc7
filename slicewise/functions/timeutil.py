"""Time arithmetic on zone-less timestamps.

Order and pickup times carry no time zone, so every helper works on the
recorded wall-clock values and never goes through the session time zone
(``date_trunc`` would, and shifts results across daylight-saving changes).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Whole minutes from ``start`` to ``end`` with both truncated to the minute.

    Counts minute boundaries crossed: 10:00:50 to 10:03:10 is 3. Negative
    when ``end`` is earlier. Result is BIGINT.
    """
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    days = F.datediff(e.cast("date"), s.cast("date")).cast("bigint")
    return (
        days * 1440
        + (F.hour(e) - F.hour(s)).cast("bigint") * 60
        + (F.minute(e) - F.minute(s)).cast("bigint")
    )


def day_of(ts: Column | str) -> Column:
    """Calendar date of a zone-less timestamp, as recorded."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return c.cast("date")


def micros_of(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 to a zone-less timestamp, as BIGINT."""
    c = F.col(ts) if isinstance(ts, str) else ts
    seconds = F.unix_date(c.cast("date")).cast("bigint") * 86400 + F.hour(c) * 3600 + F.minute(c) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("bigint")


def at_micros(micros: Column | str) -> Column:
    """The zone-less timestamp that :func:`micros_of` turned into ``micros``."""
    c = F.col(micros) if isinstance(micros, str) else micros
    seconds = (c.cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)

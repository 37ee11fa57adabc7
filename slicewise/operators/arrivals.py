"""How late rows arrive, to size streaming state and backfills."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicewise.functions.numeric import div_trunc
from slicewise.functions.timeutil import micros_of
from slicewise.operators.running import max_before

HOUR = 3_600_000_000


def late_arrival_report(arrivals: DataFrame) -> DataFrame:
    """Per source table and event day: rows, late rows and the largest lateness in whole seconds.

    A row is late if an earlier arrival of its table has a later event time;
    rows received at the same moment never make each other late. Rows without
    an event time are left out. Rows alike are counted first, so an upload of
    a whole day at one moment costs one row per event time.
    """
    counted = (
        arrivals.filter(F.col("event_time").isNotNull())
        .groupBy("source_table", "received_at", "event_time")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("source_table", "event_time", "_n", micros_of("received_at").alias("_at"), micros_of("event_time").alias("_event"))
    )
    seen = max_before(counted, "_event", "source_table", "_at", HOUR, "_latest")
    late = F.coalesce(F.col("_latest") > F.col("_event"), F.lit(False))
    seconds = div_trunc(F.col("_latest") - F.col("_event"), F.lit(1_000_000))
    return seen.groupBy("source_table", F.col("event_time").cast("date").alias("event_day")).agg(
        F.sum("_n").cast("bigint").alias("row_count"),
        F.sum(F.when(late, F.col("_n")).otherwise(0)).cast("bigint").alias("late_rows"),
        F.max(F.when(late, seconds).otherwise(0)).cast("bigint").alias("max_lateness_seconds"),
    )


# Reference SQL (DuckDB).
LATE_ARRIVAL_REPORT_SQL = """
WITH a AS (
  SELECT source_table, event_time,
         max(event_time) OVER (PARTITION BY source_table ORDER BY received_at
                               RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS latest
  FROM arrivals WHERE event_time IS NOT NULL)
SELECT source_table, CAST(event_time AS DATE) AS event_day, count(*) AS row_count,
       count(*) FILTER (WHERE latest > event_time) AS late_rows,
       coalesce(max(CASE WHEN latest > event_time THEN (epoch_us(latest) - epoch_us(event_time)) // 1000000 END), 0)
         AS max_lateness_seconds
FROM a GROUP BY 1, 2
"""

"""Cleaning and staging of raw order lines and deliveries.

* :func:`clean_order_lines` normalises the three spellings of "no change".
* :func:`parse_deliveries` types the courier app's text; :func:`clean_deliveries`
  keeps the parseable rows and :func:`quarantined_deliveries` the others,
  unchanged, so that the two together always account for every input row.
* :func:`number_order_lines` gives every pizza of an order a line number, the
  key that the ingredient staging tables share.

All of these are row-wise projections except the numbering, which needs one
shuffle on ``order_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slicewise.functions.delivery import (
    distance_value,
    duration_value,
    is_cancelled,
    pickup_time_value,
)
from slicewise.functions.text import blank_missing

ORDER_LINE_COLUMNS = ["order_id", "customer_id", "pizza_id", "exclusions", "extras", "order_time"]
DELIVERY_COLUMNS = ["order_id", "runner_id", "pickup_time", "distance", "duration", "cancellation"]
# Order in which the pizzas of one order are numbered. Lines equal in all of
# these columns are identical pizzas and interchangeable.
LINE_NUMBER_ORDER = ["pizza_id", "exclusions", "extras", "customer_id", "order_time"]


def clean_order_lines(customer_orders: DataFrame) -> DataFrame:
    """Order lines with missing change lists ('', NULL, 'null' in any case) set to ''.

    Every input row gives one output row; other values are copied exactly.
    """
    return customer_orders.select(
        "order_id",
        "customer_id",
        "pizza_id",
        blank_missing("exclusions").alias("exclusions"),
        blank_missing("extras").alias("extras"),
        "order_time",
    )


def parse_deliveries(runner_orders: DataFrame) -> DataFrame:
    """Raw deliveries with typed ``_pickup_time``/``_distance``/``_duration``/``_cancellation``
    and a ``_parseable`` flag, next to the untouched raw columns."""
    parsed = runner_orders.select(
        *DELIVERY_COLUMNS,
        pickup_time_value("pickup_time").alias("_pickup_time"),
        distance_value("distance").alias("_distance"),
        duration_value("duration").alias("_duration"),
        blank_missing("cancellation").alias("_cancellation"),
    )
    return parsed.withColumn(
        "_parseable",
        F.col("_pickup_time").isNotNull()
        & F.col("_distance").isNotNull()
        & F.col("_duration").isNotNull(),
    )


def _typed(parsed: DataFrame) -> DataFrame:
    return parsed.filter("_parseable").select(
        "order_id",
        "runner_id",
        F.col("_pickup_time").alias("pickup_time"),
        F.col("_distance").alias("distance"),
        F.col("_duration").alias("duration"),
        F.col("_cancellation").alias("cancellation"),
    )


def clean_deliveries(runner_orders: DataFrame) -> DataFrame:
    """Typed deliveries; rows whose present figures do not parse are left out.

    Missing pickup time, distance and duration become ``1900-01-01 00:00:00``,
    ``0.0`` and ``0.0``; a missing cancellation becomes ``''``. Repeats are kept.
    """
    return _typed(parse_deliveries(runner_orders))


def quarantined_deliveries(runner_orders: DataFrame) -> DataFrame:
    """The raw rows that :func:`clean_deliveries` leaves out, unchanged."""
    return parse_deliveries(runner_orders).filter(~F.col("_parseable")).select(*DELIVERY_COLUMNS)


def distinct_deliveries(runner_orders: DataFrame) -> DataFrame:
    """Cleaned deliveries with exact repeats (re-sent copies) counted once."""
    return clean_deliveries(runner_orders).distinct()


def delivery_status(deliveries: DataFrame) -> DataFrame:
    """Per order: whether it was delivered and whether it was cancelled.

    Takes cleaned deliveries. An order is delivered if any of its rows has a
    distance and no cancellation, and cancelled if any row's cancellation
    ends with 'cancellation'. One row per order; aggregated map-side first.
    """
    return deliveries.groupBy("order_id").agg(
        F.max((F.col("distance") != 0) & ~is_cancelled("cancellation")).alias("delivered"),
        F.max(is_cancelled("cancellation")).alias("cancelled"),
    )


def delivered_order_ids(deliveries: DataFrame) -> DataFrame:
    """Distinct ids of orders with a delivered row (see :func:`delivery_status`)."""
    return (
        deliveries.filter((F.col("distance") != 0) & ~is_cancelled("cancellation"))
        .select("order_id")
        .distinct()
    )


def number_order_lines(lines: DataFrame) -> DataFrame:
    """Cleaned order lines with ``pizza_num`` = 1, 2, ... within each order.

    Lines are numbered in ascending order of pizza_id (NULL first), then
    exclusions, extras, customer_id and order_time; identical lines are
    interchangeable. An order holds few lines, so each is numbered in one task.
    """
    within = Window.partitionBy("order_id").orderBy(*[F.col(c).asc_nulls_first() for c in LINE_NUMBER_ORDER])
    return lines.withColumn("pizza_num", F.row_number().over(within)).select(
        "order_id", "customer_id", "pizza_id", "pizza_num", "exclusions", "extras", "order_time"
    )


NUMBERED_LINE_COLUMNS = ["order_id", "customer_id", "pizza_id", "pizza_num", "exclusions", "extras"]


def missing_sql(col: str) -> str:
    """DuckDB test: value is NULL or, trimmed, '' or 'null' in any case."""
    return f"({col} IS NULL OR lower(trim({col})) IN ('', 'null'))"


def pickup_sql(col: str) -> str:
    """DuckDB expression: parsed pickup time, the sentinel when missing, NULL when unparseable."""
    return (
        f"CASE WHEN {missing_sql(col)} THEN TIMESTAMP '1900-01-01 00:00:00' "
        f"WHEN regexp_full_match(trim({col}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN TRY_CAST(trim({col}) AS TIMESTAMP) END"
    )


def number_sql(col: str, unit: str) -> str:
    """DuckDB expression: number left after removing the unit, 0.0 when missing, NULL when unparseable."""
    stripped = f"trim(regexp_replace(trim({col}), '{unit}', ''))"
    return (
        f"CASE WHEN {missing_sql(col)} THEN CAST(0.0 AS DOUBLE) "
        f"WHEN regexp_full_match({stripped}, '([0-9]+[.]?[0-9]*|[.][0-9]+)') "
        f"THEN TRY_CAST({stripped} AS DOUBLE) END"
    )


DISTANCE_UNIT_SQL = '(?i)[ ]*km$'
DURATION_UNIT_SQL = '(?i)[ ]*(minutes|minute|mins)$'

# Reference SQL (DuckDB) of the cleaned order lines.
CLEAN_ORDER_LINES_SQL = f"""
SELECT order_id, customer_id, pizza_id,
       CASE WHEN {missing_sql('exclusions')} THEN '' ELSE exclusions END AS exclusions,
       CASE WHEN {missing_sql('extras')} THEN '' ELSE extras END AS extras,
       order_time
FROM customer_orders
"""

# Reference SQL (DuckDB) of every raw delivery parsed, NULL where unparseable.
PARSED_DELIVERIES_SQL = f"""
SELECT order_id, runner_id,
       {pickup_sql('pickup_time')} AS pickup_time,
       {number_sql('distance', DISTANCE_UNIT_SQL)} AS distance,
       {number_sql('duration', DURATION_UNIT_SQL)} AS duration,
       CASE WHEN {missing_sql('cancellation')} THEN '' ELSE cancellation END AS cancellation
FROM runner_orders
"""

# Reference SQL (DuckDB) of the cleaned deliveries: parseable rows, repeats kept.
CLEAN_DELIVERIES_SQL = f"""
SELECT * FROM ({PARSED_DELIVERIES_SQL}) p
WHERE pickup_time IS NOT NULL AND distance IS NOT NULL AND duration IS NOT NULL
"""

# Reference SQL (DuckDB) of the numbered order lines.
NUMBERED_LINES_SQL = f"""
SELECT order_id, customer_id, pizza_id,
       CAST(row_number() OVER (PARTITION BY order_id
            ORDER BY pizza_id ASC NULLS FIRST, exclusions, extras, customer_id, order_time) AS INTEGER) AS pizza_num,
       exclusions, extras, order_time
FROM ({CLEAN_ORDER_LINES_SQL}) c
"""

# SQL fragment: a DuckDB list of the whole-number ids in text column ``col``.
def id_list_sql(col: str) -> str:
    return (
        f"list_filter(list_transform(list_filter(list_transform(string_split(coalesce({col}, ''), ','), "
        f"lambda t: trim(t)), lambda t: regexp_full_match(t, '[0-9]+')), lambda t: TRY_CAST(t AS BIGINT)), lambda i: i IS NOT NULL)"
    )

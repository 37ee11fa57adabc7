"""Data quality of orders: the format of raw text columns, and records that don't fit together.

Every value of the checked columns gets exactly one status:

* ``null``      - SQL NULL;
* ``null_text`` - the text 'null' in any case, after trimming blanks;
* ``empty``     - '' after trimming blanks;
* ``invalid``   - present but not in the column's format;
* ``valid``     - everything else.

The columns of a table are turned into (column, status) rows in one pass
(an ``explode`` of an array of structs) and counted with a map-side combined
aggregation, so the report costs one scan per table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicewise.functions.delivery import distance_value, duration_value, is_cancelled, pickup_time_value
from slicewise.operators.cleaning import (
    CLEAN_DELIVERIES_SQL,
    DISTANCE_UNIT_SQL,
    DURATION_UNIT_SQL,
    number_sql,
    parse_deliveries,
    pickup_sql,
)

# A list of whole numbers separated by commas, blanks allowed around them.
ID_LIST_PATTERN = r"^[ ]*[0-9]+[ ]*(,[ ]*[0-9]+[ ]*)*$"


def value_status(value: Column, valid: Column) -> Column:
    """The quality status of one raw text value given its format test."""
    t = F.trim(value)
    return (
        F.when(value.isNull(), F.lit("null"))
        .when(F.lower(t) == "null", F.lit("null_text"))
        .when(t == "", F.lit("empty"))
        .when(~F.coalesce(valid, F.lit(False)), F.lit("invalid"))
        .otherwise(F.lit("valid"))
    )


def _status_rows(df: DataFrame, table: str, checks: dict[str, Column]) -> DataFrame:
    items = F.array(
        *[
            F.struct(F.lit(name).alias("column_name"), value_status(F.col(name), valid).alias("status"))
            for name, valid in checks.items()
        ]
    )
    return df.select(F.lit(table).alias("table_name"), F.explode(items).alias("_c")).select(
        "table_name", "_c.column_name", "_c.status"
    )


def order_data_quality_report(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Counts per table, column and status of the raw change lists and delivery fields."""
    lines = _status_rows(
        customer_orders,
        "customer_orders",
        {
            "exclusions": F.col("exclusions").rlike(ID_LIST_PATTERN),
            "extras": F.col("extras").rlike(ID_LIST_PATTERN),
        },
    )
    deliveries = _status_rows(
        runner_orders,
        "runner_orders",
        {
            "pickup_time": pickup_time_value("pickup_time").isNotNull(),
            "distance": distance_value("distance").isNotNull(),
            "duration": duration_value("duration").isNotNull(),
            "cancellation": F.lit(True),
        },
    )
    return (
        lines.unionByName(deliveries)
        .groupBy("table_name", "column_name", "status")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def order_issues(customer_orders: DataFrame, runner_orders: DataFrame, runner_ratings: DataFrame) -> DataFrame:
    """One row per order and issue: where an order's lines, delivery records and ratings don't fit together.

    ``no_delivery``, ``no_lines``: the other side has no row.
    ``rating_without_delivery``: rated, but without an uncancelled delivery record.
    ``conflicting_lines``: several customers or order times.
    ``conflicting_deliveries``: parseable records with different values; the
    spelling of the cancellation doesn't matter.

    What each table says about an order is reduced to marks, minima and maxima
    of plain numbers, so a single hash aggregation over all three judges it.
    """
    parsed = parse_deliveries(runner_orders)
    # Only the few records of one order are compared by this hash.
    content = F.xxhash64(
        F.col("runner_id").isNull(), "runner_id", "_pickup_time", "_distance", "_duration", F.lower(F.trim("_cancellation"))
    )
    evidence = [
        customer_orders.select("order_id", F.lit(1).alias("lines"), "customer_id", "order_time"),
        parsed.select(
            "order_id",
            F.lit(1).alias("deliveries"),
            F.when(~is_cancelled("cancellation"), 1).alias("uncancelled"),
            F.when(F.col("_parseable"), content).alias("content"),
        ),
        runner_ratings.select("order_id", F.lit(1).alias("ratings")),
    ]
    united = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), evidence)
    marks = ["lines", "deliveries", "uncancelled", "ratings"]
    compared = ["customer_id", "order_time", "content"]
    orders = united.groupBy("order_id").agg(
        *[F.max(m).isNotNull().alias(m) for m in marks],
        *[F.coalesce(F.min(c) != F.max(c), F.lit(False)).alias(f"differs_{c}") for c in compared],
    )
    issues = {
        "no_delivery": F.col("lines") & ~F.col("deliveries"),
        "no_lines": F.col("deliveries") & ~F.col("lines"),
        "rating_without_delivery": F.col("ratings") & ~F.col("uncancelled"),
        "conflicting_lines": F.col("differs_customer_id") | F.col("differs_order_time"),
        "conflicting_deliveries": F.col("differs_content"),
    }
    found = F.array_compact(F.array(*[F.when(applies, F.lit(name)) for name, applies in issues.items()]))
    return orders.select("order_id", F.explode(found).alias("issue"))


ORDER_RECONCILIATION_SQL = f"""
WITH l AS (SELECT order_id, min(customer_id) <> max(customer_id) OR min(order_time) <> max(order_time) AS differs
           FROM customer_orders GROUP BY order_id),
     r AS (SELECT order_id, bool_or(cancellation IS NULL OR NOT (lower(trim(cancellation)) LIKE '%cancellation')) AS uncancelled
           FROM runner_orders GROUP BY order_id),
     c AS (SELECT order_id FROM (SELECT DISTINCT order_id, runner_id, pickup_time, distance, duration, lower(trim(cancellation))
                                 FROM ({CLEAN_DELIVERIES_SQL}) x) y GROUP BY order_id HAVING count(*) > 1)
SELECT order_id, 'no_delivery' AS issue FROM l WHERE order_id NOT IN (SELECT order_id FROM r)
UNION ALL SELECT order_id, 'no_lines' FROM r WHERE order_id NOT IN (SELECT order_id FROM l)
UNION ALL SELECT DISTINCT order_id, 'rating_without_delivery' FROM runner_ratings
          WHERE order_id NOT IN (SELECT order_id FROM r WHERE uncancelled)
UNION ALL SELECT order_id, 'conflicting_lines' FROM l WHERE differs
UNION ALL SELECT order_id, 'conflicting_deliveries' FROM c
"""


# Reference SQL (DuckDB) of the report.
def _status_sql(col: str, valid: str) -> str:
    return (
        f"CASE WHEN {col} IS NULL THEN 'null' WHEN lower(trim({col})) = 'null' THEN 'null_text' "
        f"WHEN trim({col}) = '' THEN 'empty' WHEN NOT coalesce({valid}, false) THEN 'invalid' ELSE 'valid' END"
    )


_LIST_OK = "regexp_matches({c}, '^[ ]*[0-9]+[ ]*(,[ ]*[0-9]+[ ]*)*$')"

ORDER_DATA_QUALITY_REPORT_SQL = f"""
WITH v AS (
  SELECT 'customer_orders' AS table_name, 'exclusions' AS column_name,
         {_status_sql('exclusions', _LIST_OK.format(c='exclusions'))} AS status FROM customer_orders
  UNION ALL
  SELECT 'customer_orders', 'extras', {_status_sql('extras', _LIST_OK.format(c='extras'))} FROM customer_orders
  UNION ALL
  SELECT 'runner_orders', 'pickup_time', {_status_sql('pickup_time', f"({pickup_sql('pickup_time')}) IS NOT NULL")}
  FROM runner_orders
  UNION ALL
  SELECT 'runner_orders', 'distance',
         {_status_sql('distance', f"({number_sql('distance', DISTANCE_UNIT_SQL)}) IS NOT NULL")}
  FROM runner_orders
  UNION ALL
  SELECT 'runner_orders', 'duration',
         {_status_sql('duration', f"({number_sql('duration', DURATION_UNIT_SQL)}) IS NOT NULL")}
  FROM runner_orders
  UNION ALL
  SELECT 'runner_orders', 'cancellation', {_status_sql('cancellation', 'true')} FROM runner_orders)
SELECT table_name, column_name, status, count(*) AS row_count FROM v GROUP BY 1, 2, 3
"""

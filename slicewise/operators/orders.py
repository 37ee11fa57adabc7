"""Order metrics over the pizza order lines.

One row of ``customer_orders`` is one pizza. Identical lines are separate
pizzas and always count. "Delivered" means the order has a cleaned delivery
row with a recorded distance and no cancellation.

Per-customer results aggregate map-side before the shuffle, so the corporate
account that holds a large share of all lines costs no more than any other
key. Joins between lines and deliveries are made on per-order aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slicewise.functions.delivery import line_price
from slicewise.functions.text import has_change
from slicewise.functions.timeutil import day_of
from slicewise.operators.cleaning import (
    CLEAN_DELIVERIES_SQL,
    clean_deliveries,
    delivered_order_ids,
    delivery_status,
    missing_sql,
)


def _changed():
    return has_change("exclusions") | has_change("extras")


def items_ordered(customer_orders: DataFrame) -> DataFrame:
    """Number of order lines (pizzas), whatever their state. 0 on an empty table."""
    return customer_orders.agg(F.count(F.lit(1)).alias("pizza_count"))


def unique_orders(customer_orders: DataFrame) -> DataFrame:
    """Number of distinct non-null order ids."""
    return customer_orders.agg(F.count_distinct("order_id").alias("unique_order_count"))


def successful_orders_by_runner(runner_orders: DataFrame) -> DataFrame:
    """Distinct raw delivery rows per runner whose cancellation does not end in ' cancellation'.

    Re-sent copies (identical raw rows) count once. Distance and duration play
    no part, so the raw table is used without parsing.
    """
    cancelled = F.coalesce(F.lower(F.trim("cancellation")).endswith(" cancellation"), F.lit(False))
    return (
        runner_orders.distinct()
        .filter(~cancelled & F.col("order_id").isNotNull())
        .groupBy("runner_id")
        .agg(F.count(F.lit(1)).alias("successful_order_count"))
    )


def items_by_type(customer_orders: DataFrame, pizza_names: DataFrame) -> DataFrame:
    """Lines per named pizza type, cancelled orders included."""
    return (
        customer_orders.join(pizza_names, "pizza_id")
        .groupBy("pizza_name")
        .agg(F.count(F.lit(1)).alias("order_count"))
    )


def customer_item_mix(customer_orders: DataFrame, first_id: int = 1, second_id: int = 2) -> DataFrame:
    """Per customer, lines of pizza 1 and of pizza 2 side by side (a two-value pivot)."""
    return customer_orders.groupBy("customer_id").agg(
        F.count_if(F.col("pizza_id") == first_id).alias("meatlovers_count"),
        F.count_if(F.col("pizza_id") == second_id).alias("vegetarian_count"),
    )


def largest_orders(customer_orders: DataFrame) -> DataFrame:
    """Orders with the most lines, every tie kept.

    The maximum is a one-row aggregate, so it is joined back by equality on
    the count (a broadcast of one row) rather than ranking all orders in a
    single partition.
    """
    counts = (
        customer_orders.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("total_pizza_count"))
    )
    top = counts.agg(F.max("total_pizza_count").alias("total_pizza_count"))
    return counts.join(F.broadcast(top), "total_pizza_count").select("order_id", "total_pizza_count")


def customer_change_counts(customer_orders: DataFrame) -> DataFrame:
    """Per customer, lines with any exclusion or extra against lines with none."""
    return customer_orders.groupBy("customer_id").agg(
        F.count_if(_changed()).alias("changed_pizza_count"),
        F.count_if(~_changed()).alias("unchanged_pizza_count"),
    )


def items_with_both_changes(customer_orders: DataFrame) -> DataFrame:
    """Lines with both an exclusion and an extra. NULL on an empty table."""
    both = has_change("exclusions") & has_change("extras")
    return customer_orders.agg(
        F.sum(F.when(both, F.lit(1)).otherwise(F.lit(0))).cast("bigint").alias("changed_pizza_count")
    )


def items_by_hour(customer_orders: DataFrame) -> DataFrame:
    """Lines per hour of day of the recorded order time; empty hours absent."""
    return customer_orders.groupBy(F.hour("order_time").alias("hour_num")).agg(
        F.count(F.lit(1)).alias("total_pizza_count")
    )


def orders_by_weekday(customer_orders: DataFrame) -> DataFrame:
    """Distinct orders per full English weekday name of the order time."""
    return customer_orders.groupBy(F.date_format("order_time", "EEEE").alias("week_day")).agg(
        F.count_distinct("order_id").alias("order_count")
    )


def _delivered_lines(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    return customer_orders.join(delivered_order_ids(clean_deliveries(runner_orders)), "order_id", "left_semi")


def delivered_items_by_type(customer_orders: DataFrame, runner_orders: DataFrame, pizza_names: DataFrame) -> DataFrame:
    """Lines of delivered orders per named pizza type."""
    return items_by_type(_delivered_lines(customer_orders, runner_orders), pizza_names)


def delivered_change_counts(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Per customer, changed against unchanged lines of delivered orders."""
    return customer_change_counts(_delivered_lines(customer_orders, runner_orders))


def largest_delivered_orders(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Delivered orders with the most lines, every tie kept."""
    return largest_orders(_delivered_lines(customer_orders, runner_orders))


def delivered_items_with_both_changes(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Lines of delivered orders with both an exclusion and an extra. NULL without delivered lines."""
    return items_with_both_changes(_delivered_lines(customer_orders, runner_orders))


def daily_operations_summary(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Per order day: orders, pizzas, delivered and cancelled orders, delivered revenue.

    Lines are first reduced to one row per day and order, then joined with
    one status row per order.
    """
    per_order = customer_orders.groupBy(day_of("order_time").alias("order_day"), "order_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum(line_price("pizza_id")).cast("bigint").alias("_revenue"),
    )
    status = delivery_status(clean_deliveries(runner_orders))
    j = per_order.join(status, "order_id", "left")
    delivered = F.coalesce(F.col("delivered"), F.lit(False))
    cancelled = F.coalesce(F.col("cancelled"), F.lit(False))
    return j.groupBy("order_day").agg(
        F.count("order_id").alias("order_count"),
        F.sum("_lines").cast("bigint").alias("pizza_count"),
        F.count_if(delivered & F.col("order_id").isNotNull()).alias("delivered_orders"),
        F.count_if(cancelled & F.col("order_id").isNotNull()).alias("cancelled_orders"),
        F.coalesce(F.sum(F.when(delivered, F.col("_revenue"))), F.lit(0)).cast("bigint").alias("revenue"),
    )


def pizza_customer_profile(customer_orders: DataFrame, runner_orders: DataFrame, runner_ratings: DataFrame) -> DataFrame:
    """One row per ordering customer: orders, pizzas, changes, delivered/cancelled orders,
    average valid rating (1-5) and first/last order time."""
    per_order = customer_orders.groupBy("customer_id", "order_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.count_if(_changed()).alias("_changed"),
        F.min("order_time").alias("_first"),
        F.max("order_time").alias("_last"),
    )
    status = delivery_status(clean_deliveries(runner_orders))
    ratings = (
        runner_ratings.distinct()
        .filter(F.col("rating").between(1, 5))
        .groupBy("order_id")
        .agg(F.sum("rating").cast("bigint").alias("_rsum"), F.count(F.lit(1)).alias("_rcnt"))
    )
    j = per_order.join(status, "order_id", "left").join(ratings, "order_id", "left")
    return j.groupBy("customer_id").agg(
        F.count("order_id").alias("order_count"),
        F.sum("_lines").cast("bigint").alias("pizza_count"),
        F.sum("_changed").cast("bigint").alias("changed_pizza_count"),
        F.count_if(F.coalesce(F.col("delivered"), F.lit(False))).alias("delivered_orders"),
        F.count_if(F.coalesce(F.col("cancelled"), F.lit(False))).alias("cancelled_orders"),
        (F.sum("_rsum") / F.sum("_rcnt")).cast("double").alias("avg_rating"),
        F.min("_first").alias("first_order_time"),
        F.max("_last").alias("last_order_time"),
    )


def _seconds_between(start, end):
    """Whole seconds from ``start`` to ``end`` on zone-less timestamps (no session time zone)."""
    def of_day(c):
        return F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)

    days = F.datediff(end.cast("date"), start.cast("date")).cast("bigint")
    return days * 86400 + (of_day(end) - of_day(start)).cast("bigint")


def repeat_order_intervals(customer_orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per ordering customer: orders, median and 90th-percentile days between consecutive orders,
    and the last order time.

    An order's time is the earliest time of its lines; orders are taken in
    time order (ties by order id). The predecessor of each order is found
    without putting a customer into one task: ``lag`` runs inside each of the
    customer's days, and the first order of a day takes the last time of the
    customer's previous day from a per-day table. Quantiles come from a
    mergeable sketch (``percentile_approx``, rank error below 1 /
    ``accuracy`` of the gaps); they are NULL for a customer with a single
    order.
    """
    orders = customer_orders.groupBy("customer_id", "order_id").agg(F.min("order_time").alias("_t"))
    dated = orders.withColumn("_day", F.col("_t").cast("date"))
    local = dated.withColumn("_prev", F.lag("_t").over(Window.partitionBy("customer_id", "_day").orderBy("_t", "order_id")))
    last_of_day = dated.groupBy("customer_id", "_day").agg(F.max("_t").alias("_last"))
    before = Window.partitionBy("customer_id").orderBy("_day")
    carried = last_of_day.select(
        F.col("customer_id").alias("_customer"), F.col("_day").alias("_on"), F.lag("_last").over(before).alias("_carried")
    )
    same_day = local["customer_id"].eqNullSafe(carried["_customer"]) & local["_day"].eqNullSafe(carried["_on"])
    linked = local.join(carried, same_day).withColumn("_prev", F.coalesce(F.col("_prev"), F.col("_carried")))
    gap_days = _seconds_between(F.col("_prev"), F.col("_t")).cast("double") / F.lit(86400.0)
    q = F.percentile_approx(gap_days, [0.5, 0.9], accuracy)
    return (
        linked.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("order_count"), q.alias("_q"), F.max("_t").alias("last_order_time"))
        .select(
            "customer_id",
            "order_count",
            F.col("_q")[0].alias("median_gap_days"),
            F.col("_q")[1].alias("p90_gap_days"),
            "last_order_time",
        )
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for each report, over tables registered by name.
# ---------------------------------------------------------------------------

_CHANGED = f"(NOT {missing_sql('exclusions')} OR NOT {missing_sql('extras')})"
_UNCANCELLED = "NOT (lower(trim(cancellation)) LIKE '%cancellation')"
_DELIVERED_IDS = (
    f"SELECT DISTINCT order_id FROM ({CLEAN_DELIVERIES_SQL}) d WHERE distance <> 0 AND {_UNCANCELLED}"
)
_STATUS = f"""
SELECT order_id,
       bool_or(distance <> 0 AND {_UNCANCELLED}) AS delivered,
       bool_or(lower(trim(cancellation)) LIKE '%cancellation') AS cancelled
FROM ({CLEAN_DELIVERIES_SQL}) d GROUP BY order_id
"""

ITEMS_ORDERED_SQL = "SELECT count(*) AS pizza_count FROM customer_orders"

UNIQUE_ORDERS_SQL = "SELECT count(DISTINCT order_id) AS unique_order_count FROM customer_orders"

SUCCESSFUL_ORDERS_BY_RUNNER_SQL = """
SELECT runner_id, count(*) AS successful_order_count
FROM (SELECT DISTINCT * FROM runner_orders) r
WHERE NOT coalesce(lower(trim(cancellation)) LIKE '% cancellation', false) AND order_id IS NOT NULL
GROUP BY runner_id
"""

ITEMS_BY_TYPE_SQL = """
SELECT n.pizza_name, count(*) AS order_count
FROM customer_orders c JOIN pizza_names n ON c.pizza_id = n.pizza_id
GROUP BY n.pizza_name
"""

CUSTOMER_ITEM_MIX_SQL = """
SELECT customer_id,
       count(*) FILTER (WHERE pizza_id = 1) AS meatlovers_count,
       count(*) FILTER (WHERE pizza_id = 2) AS vegetarian_count
FROM customer_orders GROUP BY customer_id
"""

LARGEST_ORDERS_SQL = """
WITH c AS (SELECT order_id, count(*) AS total_pizza_count FROM customer_orders
           WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT order_id, total_pizza_count FROM c
WHERE total_pizza_count = (SELECT max(total_pizza_count) FROM c)
"""

CUSTOMER_CHANGE_COUNTS_SQL = f"""
SELECT customer_id,
       count(*) FILTER (WHERE {_CHANGED}) AS changed_pizza_count,
       count(*) FILTER (WHERE NOT {_CHANGED}) AS unchanged_pizza_count
FROM customer_orders GROUP BY customer_id
"""

ITEMS_WITH_BOTH_CHANGES_SQL = f"""
SELECT CAST(sum(CASE WHEN NOT {missing_sql('exclusions')} AND NOT {missing_sql('extras')} THEN 1 ELSE 0 END)
            AS BIGINT) AS changed_pizza_count
FROM customer_orders
"""

ITEMS_BY_HOUR_SQL = """
SELECT CAST(hour(order_time) AS INTEGER) AS hour_num, count(*) AS total_pizza_count
FROM customer_orders GROUP BY 1
"""

ORDERS_BY_WEEKDAY_SQL = """
SELECT dayname(order_time) AS week_day, count(DISTINCT order_id) AS order_count
FROM customer_orders GROUP BY 1
"""

DELIVERED_ITEMS_BY_TYPE_SQL = f"""
SELECT n.pizza_name, count(*) AS order_count
FROM customer_orders c JOIN pizza_names n ON c.pizza_id = n.pizza_id
WHERE c.order_id IN ({_DELIVERED_IDS})
GROUP BY n.pizza_name
"""

LARGEST_DELIVERED_ORDERS_SQL = f"""
WITH c AS (SELECT order_id, count(*) AS total_pizza_count FROM customer_orders
           WHERE order_id IN ({_DELIVERED_IDS}) GROUP BY order_id)
SELECT order_id, total_pizza_count FROM c
WHERE total_pizza_count = (SELECT max(total_pizza_count) FROM c)
"""

DELIVERED_ITEMS_WITH_BOTH_CHANGES_SQL = f"""
{ITEMS_WITH_BOTH_CHANGES_SQL} WHERE order_id IN ({_DELIVERED_IDS})
"""

DELIVERED_CHANGE_COUNTS_SQL = f"""
SELECT customer_id,
       count(*) FILTER (WHERE {_CHANGED}) AS changed_pizza_count,
       count(*) FILTER (WHERE NOT {_CHANGED}) AS unchanged_pizza_count
FROM customer_orders
WHERE order_id IN ({_DELIVERED_IDS})
GROUP BY customer_id
"""

DAILY_OPERATIONS_SUMMARY_SQL = f"""
WITH s AS ({_STATUS}),
     l AS (SELECT CAST(order_time AS DATE) AS order_day, c.order_id, c.pizza_id,
                  coalesce(s.delivered, false) AS delivered, coalesce(s.cancelled, false) AS cancelled
           FROM customer_orders c LEFT JOIN s ON c.order_id = s.order_id)
SELECT order_day,
       count(DISTINCT order_id) AS order_count,
       count(*) AS pizza_count,
       count(DISTINCT CASE WHEN delivered THEN order_id END) AS delivered_orders,
       count(DISTINCT CASE WHEN cancelled THEN order_id END) AS cancelled_orders,
       CAST(coalesce(sum(CASE WHEN delivered THEN (CASE WHEN pizza_id = 1 THEN 12 ELSE 10 END) END), 0) AS BIGINT)
         AS revenue
FROM l GROUP BY order_day
"""

PIZZA_CUSTOMER_PROFILE_SQL = f"""
WITH s AS ({_STATUS}),
     r AS (SELECT order_id, sum(rating) AS rsum, count(*) AS rcnt
           FROM (SELECT DISTINCT * FROM runner_ratings) x WHERE rating BETWEEN 1 AND 5 GROUP BY order_id),
     o AS (SELECT customer_id, order_id, count(*) AS n,
                  count(*) FILTER (WHERE {_CHANGED}) AS ch,
                  min(order_time) AS f, max(order_time) AS l
           FROM customer_orders GROUP BY customer_id, order_id)
SELECT o.customer_id,
       count(o.order_id) AS order_count,
       CAST(sum(o.n) AS BIGINT) AS pizza_count,
       CAST(sum(o.ch) AS BIGINT) AS changed_pizza_count,
       count(*) FILTER (WHERE coalesce(s.delivered, false)) AS delivered_orders,
       count(*) FILTER (WHERE coalesce(s.cancelled, false)) AS cancelled_orders,
       CAST(sum(r.rsum) AS DOUBLE) / sum(r.rcnt) AS avg_rating,
       min(o.f) AS first_order_time,
       max(o.l) AS last_order_time
FROM o LEFT JOIN s ON o.order_id = s.order_id LEFT JOIN r ON o.order_id = r.order_id
GROUP BY o.customer_id
"""

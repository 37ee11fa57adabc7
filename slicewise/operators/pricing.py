"""Revenue, ratings report and runner pay.

Pizzas have fixed prices: 12 for pizza 1 and 10 for any other line,
including unknown and NULL pizzas. Revenue counts the lines of orders with
an uncancelled delivery row (cancellation text not ending in
'cancellation'); a re-sent copy of a delivery row counts once, while two
different rows for one order each pair with all of its lines.

Lines are summed per order before they meet the deliveries, so the join sees
one row per order on the line side.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicewise.functions.delivery import is_cancelled, line_price
from slicewise.functions.numeric import MICRO, round_ratio_half_up, to_micros
from slicewise.functions.text import blank_missing, is_missing, list_tokens
from slicewise.functions.timeutil import minutes_between
from slicewise.operators.cleaning import CLEAN_DELIVERIES_SQL, clean_deliveries, distinct_deliveries, missing_sql


def _uncancelled(runner_orders: DataFrame) -> DataFrame:
    return distinct_deliveries(runner_orders).filter(~is_cancelled("cancellation"))


def _order_amounts(customer_orders: DataFrame, amount: Column) -> DataFrame:
    return customer_orders.groupBy("order_id").agg(F.sum(amount).cast("bigint").alias("_amount"))


def _runner_totals(customer_orders: DataFrame, runner_orders: DataFrame, amount: Column) -> DataFrame:
    return (
        _uncancelled(runner_orders)
        .join(_order_amounts(customer_orders, amount), "order_id")
        .groupBy("runner_id")
        .agg(F.sum("_amount").cast("bigint").alias("_total"))
    )


def extras_character_fee(extras: Column, fee: int = 1) -> Column:
    """The extras charge per line: ``fee`` per character left once ', ' is removed
    from the list and trailing blanks are dropped (so '10' costs 2, '1,5' costs 3)."""
    chars = F.length(F.rtrim(F.replace(blank_missing(extras), F.lit(", "), F.lit(""))))
    return chars * F.lit(fee)


def revenue_by_runner(
    customer_orders: DataFrame,
    runner_orders: DataFrame,
    prices: Mapping[int, int] | None = None,
    default_price: int = 10,
) -> DataFrame:
    """Uncancelled revenue per runner as dollar text such as '$70'."""
    t = _runner_totals(customer_orders, runner_orders, line_price("pizza_id", prices, default_price))
    return t.select("runner_id", F.concat(F.lit("$"), F.col("_total").cast("string")).alias("earnings"))


def revenue_with_extras(
    customer_orders: DataFrame,
    runner_orders: DataFrame,
    extra_fee: int = 1,
    prices: Mapping[int, int] | None = None,
    default_price: int = 10,
) -> DataFrame:
    """:func:`revenue_by_runner` plus :func:`extras_character_fee` per line, as dollar text."""
    amount = line_price("pizza_id", prices, default_price) + extras_character_fee(F.col("extras"), extra_fee)
    t = _runner_totals(customer_orders, runner_orders, amount)
    return t.select("runner_id", F.concat(F.lit("$"), F.col("_total").cast("string")).alias("earnings"))


def price_with_extras(extra_fee: int = 1, prices: Mapping[int, int] | None = None, default_price: int = 10) -> Column:
    """Price of an order line with ``extra_fee`` for every non-empty token of its extras."""
    n_extras = F.when(is_missing("extras"), F.lit(0)).otherwise(F.size(list_tokens("extras")))
    return line_price("pizza_id", prices, default_price) + n_extras * F.lit(extra_fee)


def revenue_per_extra(
    customer_orders: DataFrame,
    runner_orders: DataFrame,
    extra_fee: int = 1,
    prices: Mapping[int, int] | None = None,
    default_price: int = 10,
) -> DataFrame:
    """Runner revenue with ``extra_fee`` per listed extra (every non-empty token counts), as numbers."""
    t = _runner_totals(customer_orders, runner_orders, price_with_extras(extra_fee, prices, default_price))
    return t.select("runner_id", F.col("_total").alias("earnings"))


def total_revenue(
    customer_orders: DataFrame,
    runner_orders: DataFrame,
    prices: Mapping[int, int] | None = None,
    default_price: int = 10,
) -> DataFrame:
    """Company-wide uncancelled revenue as one number; 0 when nothing qualifies."""
    gross = _order_amounts(customer_orders, line_price("pizza_id", prices, default_price))
    return (
        _uncancelled(runner_orders)
        .join(gross, "order_id")
        .agg(F.coalesce(F.sum("_amount"), F.lit(0)).cast("bigint").alias("total_earnings"))
    )


def net_revenue(
    customer_orders: DataFrame,
    runner_orders: DataFrame,
    pay_per_km: float = 0.30,
    prices: Mapping[int, int] | None = None,
    default_price: int = 10,
) -> DataFrame:
    """Revenue minus ``pay_per_km`` per km, over uncancelled delivery rows whose order has lines.

    Summed exactly in decimal and rounded to cents (half away from zero);
    NULL when no delivery qualifies.
    """
    gross = _order_amounts(customer_orders, line_price("pizza_id", prices, default_price))
    # Work in exact integers of 1e-12 dollars: km in micro-units times the
    # rate in micro-dollars per km.
    pay_micros = round(pay_per_km * MICRO)
    unit = 10**12
    net = F.col("_amount").cast("decimal(38,0)") * F.lit(unit) - to_micros("distance").cast(
        "decimal(38,0)"
    ) * F.lit(pay_micros)
    total = F.sum(net)
    half = F.abs(total) + F.lit(unit // 200)
    cents = (half - half % F.lit(unit // 100)) / F.lit(unit // 100)
    signed = F.when(total < 0, -cents).otherwise(cents)
    return (
        _uncancelled(runner_orders)
        .join(gross, "order_id")
        .agg((signed.cast("double") / F.lit(100.0)).alias("total_revenue"))
    )


def delivery_report(customer_orders: DataFrame, runner_orders: DataFrame, runner_ratings: DataFrame) -> DataFrame:
    """One wide row per uncancelled delivery, rating of its order and customer/order-time of its lines.

    A missing review is ''. Order time, pickup time and pickup minutes are NULL
    when the distance is 0 or the order has no lines; speed (km/h, 2 places)
    is NULL when the duration is 0.
    """
    return report_from_clean(customer_orders, clean_deliveries(runner_orders), runner_ratings)


def report_from_clean(lines: DataFrame, deliveries: DataFrame, runner_ratings: DataFrame) -> DataFrame:
    """:func:`delivery_report` from order lines and already cleaned deliveries."""
    customer_orders = lines
    d = deliveries.distinct().filter(~is_cancelled("cancellation"))
    ratings = runner_ratings.select("order_id", "rating", "review").distinct()
    # The count covers all of a customer's lines, whatever their times.
    groups = (
        customer_orders.groupBy("order_id", "customer_id")
        .agg(F.count(F.lit(1)).alias("pizza_count"), F.collect_set(F.struct("order_time")).alias("_times"))
        .select("order_id", "customer_id", "pizza_count", F.inline("_times"))
    )
    j = d.join(ratings, "order_id", "left").join(groups, "order_id", "left")
    timed = (F.col("distance") != 0) & F.col("pizza_count").isNotNull()
    return j.select(
        "customer_id",
        "order_id",
        "runner_id",
        "rating",
        F.coalesce(F.col("review"), F.lit("")).alias("review"),
        F.when(timed, F.col("order_time")).alias("order_time"),
        F.when(timed, F.col("pickup_time")).alias("pickup_time"),
        F.when(timed, minutes_between("order_time", "pickup_time")).alias("pickup_minutes"),
        "duration",
        "distance",
        F.when(
            F.col("duration") != 0,
            round_ratio_half_up(to_micros("distance") * F.lit(60), to_micros("duration")),
        ).alias("average_speed_kmh"),
        "pizza_count",
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for each report, over tables registered by name.
# ---------------------------------------------------------------------------

_UNCANCELLED_SQL = (
    f"SELECT DISTINCT * FROM ({CLEAN_DELIVERIES_SQL}) c WHERE NOT (lower(trim(cancellation)) LIKE '%cancellation')"
)
_PRICE = "CASE WHEN pizza_id = 1 THEN 12 ELSE 10 END"
_BLANK_EXTRAS = f"CASE WHEN {missing_sql('extras')} THEN '' ELSE extras END"

REVENUE_BY_RUNNER_SQL = f"""
SELECT d.runner_id, '$' || CAST(sum({_PRICE}) AS VARCHAR) AS earnings
FROM ({_UNCANCELLED_SQL}) d JOIN customer_orders c ON d.order_id = c.order_id
GROUP BY d.runner_id
"""

REVENUE_WITH_EXTRAS_SQL = f"""
SELECT d.runner_id,
       '$' || CAST(sum({_PRICE} + length(rtrim(replace({_BLANK_EXTRAS}, ', ', '')))) AS VARCHAR) AS earnings
FROM ({_UNCANCELLED_SQL}) d JOIN customer_orders c ON d.order_id = c.order_id
GROUP BY d.runner_id
"""

REVENUE_PER_EXTRA_SQL = f"""
SELECT d.runner_id,
       CAST(sum({_PRICE} + CASE WHEN {missing_sql('extras')} THEN 0
                ELSE len(list_filter(list_transform(string_split(extras, ','), lambda t: trim(t)), lambda t: t <> '')) END)
            AS BIGINT) AS earnings
FROM ({_UNCANCELLED_SQL}) d JOIN customer_orders c ON d.order_id = c.order_id
GROUP BY d.runner_id
"""

TOTAL_REVENUE_SQL = f"""
SELECT CAST(coalesce(sum({_PRICE}), 0) AS BIGINT) AS total_earnings
FROM ({_UNCANCELLED_SQL}) d JOIN customer_orders c ON d.order_id = c.order_id
"""

NET_REVENUE_SQL = f"""
WITH g AS (SELECT order_id, sum({_PRICE}) AS gross FROM customer_orders GROUP BY order_id)
SELECT CAST(round(sum(CAST(g.gross AS DECIMAL(38,6)) - CAST(d.distance AS DECIMAL(24,6)) * CAST(0.30 AS DECIMAL(12,6))), 2)
            AS DOUBLE) AS total_revenue
FROM ({_UNCANCELLED_SQL}) d JOIN g ON d.order_id = g.order_id
"""

DELIVERY_REPORT_SQL = f"""
WITH g AS (SELECT DISTINCT order_id, customer_id, order_time,
                  count(*) OVER (PARTITION BY order_id, customer_id) AS pizza_count
           FROM customer_orders),
     r AS (SELECT DISTINCT order_id, rating, review FROM runner_ratings)
SELECT g.customer_id, d.order_id, d.runner_id, r.rating, coalesce(r.review, '') AS review,
       CASE WHEN d.distance <> 0 AND g.pizza_count IS NOT NULL THEN g.order_time END AS order_time,
       CASE WHEN d.distance <> 0 AND g.pizza_count IS NOT NULL THEN d.pickup_time END AS pickup_time,
       CASE WHEN d.distance <> 0 AND g.pizza_count IS NOT NULL
            THEN date_diff('minute', g.order_time, d.pickup_time) END AS pickup_minutes,
       d.duration, d.distance,
       CASE WHEN d.duration <> 0 THEN
         CAST((CAST(round(CAST(d.distance AS DECIMAL(24,6)) * 1000000) AS HUGEINT) * 60 * 200
               + CAST(round(CAST(d.duration AS DECIMAL(24,6)) * 1000000) AS HUGEINT))
              // (2 * CAST(round(CAST(d.duration AS DECIMAL(24,6)) * 1000000) AS HUGEINT)) AS DOUBLE) / 100
       END AS average_speed_kmh,
       g.pizza_count
FROM ({_UNCANCELLED_SQL}) d
LEFT JOIN r ON d.order_id = r.order_id
LEFT JOIN g ON d.order_id = g.order_id
"""

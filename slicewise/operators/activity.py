"""How many restaurant customers are active, and how valuable each one is."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slicewise.operators.loyalty import daily_items
from slicewise.operators.running import sum_before

#: Distinct values of a measure that are ranked in one task.
VALUES_PER_SLICE = 10_000


def visit_gaps(purchases: DataFrame) -> DataFrame:
    """Customers counted by the day of a visit and the day of their next one (NULL: none yet).

    This is all that exact counts of distinct customers need. Someone who came
    between two dates has exactly one last visit in that time: the one whose
    next visit lies behind it. The table has at most one row per pair of days,
    however many customers there are. Purchases without a customer count
    nobody, but their days are listed.
    """
    following = F.lead("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    visits = purchases.filter(F.col("order_date").isNotNull()).select("customer_id", "order_date").distinct()
    return (
        visits.withColumn("next_date", following)
        .groupBy("order_date", "next_date")
        .agg(F.count("customer_id").alias("customers"))
    )


def active_customers_between(gaps: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One row: the exact number of customers with a purchase from ``first`` to ``last``, both included.

    ``gaps`` is the table of :func:`visit_gaps`; purchases are not read again.
    """
    last_visit = F.col("next_date").isNull() | (F.col("next_date") > F.lit(last))
    return gaps.filter(F.col("order_date").between(F.lit(first), F.lit(last)) & last_visit).agg(
        F.coalesce(F.sum("customers"), F.lit(0)).alias("active_customers")
    )


def active_customers_by_period(gaps: DataFrame, lengths: Sequence[int] = (1, 7, 30, 365)) -> DataFrame:
    """Exact number of different customers in the ``lengths`` days up to each purchase date.

    After a visit a customer is active until the next one or until the period
    has passed, whichever comes first. So each row of ``gaps`` adds its
    customers on one day and takes them away on another, and a running sum
    over the days gives the counts.
    """
    def change(day: Column, customers: Column, listed: bool) -> Column:
        return F.struct(day.alias("period_end"), customers.alias("change"), F.lit(listed).alias("listed"))

    per_length = F.explode(F.array(*[F.lit(n) for n in lengths])).alias("period_days")
    left = F.least("next_date", F.date_add("order_date", F.col("period_days")))  # least() skips NULL
    changes = gaps.select("*", per_length).select(
        "period_days",
        F.inline(F.array(change(F.col("order_date"), F.col("customers"), True), change(left, -F.col("customers"), False))),
    )
    daily = changes.groupBy("period_days", "period_end").agg(
        F.sum("change").alias("change"), F.bool_or("listed").alias("listed")
    )
    # One row per calendar day and length.
    so_far = Window.partitionBy("period_days").orderBy("period_end").rowsBetween(Window.unboundedPreceding, 0)
    return (
        daily.withColumn("active_customers", F.sum("change").over(so_far))
        .filter("listed")
        .select("period_end", "period_days", "active_customers")
    )


def customer_rfm_scores(purchases: DataFrame, menu: DataFrame, groups: int = 5) -> DataFrame:
    """Each customer's last purchase date, visit days and spending, each scored from 1 to ``groups`` (best).

    A score is 1 + ``groups`` x the share of customers with a lower value,
    rounded down; equal values score alike. Dishes missing from the menu add no
    spending. The scores come from the values at which each next score begins:
    one row, found on counts per distinct value, not by sorting the customers.
    """
    price = F.coalesce(F.col("price"), F.lit(0)).cast("bigint")
    customers = (
        daily_items(purchases.filter(F.col("customer_id").isNotNull()))
        .join(menu.select("product_id", "price"), "product_id", "left")
        .groupBy("customer_id", "order_date")
        .agg(F.sum(price * F.col("_n")).alias("_spent"))
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order_date"),
            F.count("order_date").alias("visit_days"),
            F.sum("_spent").alias("total_spent"),
        )
    )
    measures = {
        "recency_score": F.unix_date("last_order_date").cast("bigint"),
        "frequency_score": F.col("visit_days"),
        "spend_score": F.col("total_spent"),
    }
    values = F.array(*[F.struct(F.lit(name).alias("score"), value.alias("value")) for name, value in measures.items()])
    counted = customers.select(F.inline(values)).groupBy("score", "value").agg(F.count(F.lit(1)).alias("n"))
    totals = counted.groupBy("score").agg(F.sum("n").alias("all"))
    ranked = sum_before(counted, "n", "score", "value", VALUES_PER_SLICE, "lower").join(totals, "score")
    begins = ranked.agg(
        *[
            F.array(
                *[
                    F.min(F.when((F.col("score") == name) & (F.col("lower") * groups >= F.col("all") * step), F.col("value")))
                    for step in range(1, groups)
                ]
            ).alias(f"_{name}")
            for name in measures
        ]
    )

    def score(name: str) -> Column:
        return F.size(F.filter(f"_{name}", lambda start: start <= measures[name])) + 1

    return customers.join(F.broadcast(begins), F.lit(True)).select(  # one row
        "customer_id", "last_order_date", "visit_days", "total_spent", *[score(name).alias(name) for name in measures]
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for each report, over tables registered by name.
# ---------------------------------------------------------------------------

ACTIVE_CUSTOMERS_BY_PERIOD_SQL = """
WITH v AS (SELECT DISTINCT customer_id, order_date FROM purchases),
     e AS (SELECT DISTINCT order_date AS period_end FROM purchases),
     n AS (SELECT unnest([1, 7, 30, 365]) AS period_days)
SELECT e.period_end, n.period_days, count(DISTINCT v.customer_id) AS active_customers
FROM e CROSS JOIN n JOIN v ON v.order_date BETWEEN e.period_end - n.period_days + 1 AND e.period_end
GROUP BY 1, 2
"""

CUSTOMER_RFM_SCORES_SQL = """
WITH c AS (SELECT p.customer_id, max(order_date) AS last_order_date, count(DISTINCT order_date) AS visit_days,
                  CAST(coalesce(sum(m.price), 0) AS BIGINT) AS total_spent
           FROM purchases p LEFT JOIN menu m ON m.product_id = p.product_id
           WHERE p.customer_id IS NOT NULL GROUP BY p.customer_id)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY visit_days) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // count(*) OVER () AS spend_score
FROM c
"""

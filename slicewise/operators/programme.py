"""What the loyalty programme does for sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slicewise.operators.loyalty import daily_items, member_join_dates


def loyalty_programme_effect(purchases: DataFrame, members: DataFrame, menu: DataFrame, days: int = 90) -> DataFrame:
    """Per join month: members, and their visits and spending in the ``days`` days before and after joining.

    The join day opens the second window. Only members whose windows both lie
    within the dates of ``purchases`` count, also those who bought nothing. A
    visit is a member's day with any purchase; dishes missing from the menu
    add no spending.
    """
    span = F.broadcast(purchases.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last")))  # one row
    counted = member_join_dates(members).join(
        span, (F.date_sub("join_date", days) >= F.col("first")) & (F.date_add("join_date", days - 1) <= F.col("last"))
    )
    visits = (
        daily_items(purchases)
        .join(menu.select("product_id", "price"), "product_id", "left")
        .groupBy("customer_id", "order_date")
        .agg(F.sum(F.coalesce(F.col("price"), F.lit(0)).cast("bigint") * F.col("_n")).alias("spend"))
    )
    offset = F.datediff("order_date", "join_date")
    windows = {"before": (offset >= -days) & (offset < 0), "after": (offset >= 0) & (offset < days)}
    # First per member, on the partitioning of the join, then per month.
    per_member = (
        counted.join(visits, "customer_id", "left")
        .groupBy("customer_id", "join_date")
        .agg(
            *[F.count_if(inside).alias(f"visits_{name}") for name, inside in windows.items()],
            *[F.sum(F.when(inside, F.col("spend")).otherwise(0)).alias(f"spend_{name}") for name, inside in windows.items()],
        )
    )
    measures = [f"{what}_{name}" for what in ("visits", "spend") for name in windows]
    return per_member.groupBy(F.trunc("join_date", "month").alias("join_month")).agg(
        F.count(F.lit(1)).alias("members"), *[F.sum(m).cast("bigint").alias(m) for m in measures]
    )


def sales_rollup(purchases: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Items, revenue and distinct customers by month, dish and membership, with all subtotals.

    A column that a subtotal leaves out is NULL. Purchases of dishes missing
    from the menu are ignored; a purchase is a member's ('Y') from the join day
    on. Purchases are counted per customer, month and dish before the eight
    levels are formed. In each group of a level, a customer counts on the first
    of their rows, so no group's customers are ever held in memory.
    """
    joined = daily_items(purchases).join(menu.select("product_id", "price"), "product_id").join(
        member_join_dates(members), "customer_id", "left"
    )
    member = F.when(F.col("order_date") >= F.col("join_date"), "Y").otherwise("N")
    monthly = joined.groupBy(
        "customer_id", F.trunc("order_date", "month").alias("month_start"), "product_id", member.alias("member")
    ).agg(F.sum("_n").alias("items"), F.sum(F.col("price").cast("bigint") * F.col("_n")).alias("revenue"))
    columns = ["month_start", "product_id", "member"]
    known = F.col("customer_id").isNotNull()
    first = {0: known}  # by grouping id, which has a bit for each column left out
    for start in range(3):
        order = columns[start:] + columns[:start]  # the windows of one order share a sort
        for kept in range(1 if start else 0, 3):
            row = F.row_number().over(Window.partitionBy("customer_id", *order[:kept]).orderBy(*order[kept:]))
            level = sum(4 >> columns.index(c) for c in order[kept:])
            monthly = monthly.withColumn(f"_first_{level}", (row == 1) & known)
            first[level] = F.col(f"_first_{level}")
    customers = F.array(*[F.count_if(first[level]) for level in range(8)])
    levels = monthly.cube(*columns).agg(
        F.sum("items").cast("bigint").alias("items"),
        F.sum("revenue").cast("bigint").alias("revenue"),
        F.get(customers, F.grouping_id().cast("int")).alias("customers"),
    )
    return levels.join(menu.select("product_id", "product_name"), "product_id", "left").select(
        "month_start", "product_id", "product_name", "member", "items", "revenue", "customers"
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for each report, over tables registered by name.
# ---------------------------------------------------------------------------

LOYALTY_PROGRAMME_EFFECT_SQL = """
WITH r AS (SELECT min(order_date) AS lo, max(order_date) AS hi FROM purchases),
     j AS (SELECT customer_id, min(join_date) AS d FROM members WHERE join_date IS NOT NULL GROUP BY customer_id),
     e AS (SELECT j.* FROM j, r WHERE d - 90 >= lo AND d + 89 <= hi),
     p AS (SELECT e.customer_id, e.d, p.order_date, p.order_date < e.d AS before, m.price
           FROM e JOIN purchases p ON p.customer_id = e.customer_id AND p.order_date BETWEEN e.d - 90 AND e.d + 89
           LEFT JOIN menu m ON m.product_id = p.product_id),
     s AS (SELECT date_trunc('month', d) AS mon,
                  count(DISTINCT (customer_id, order_date)) FILTER (WHERE before) AS vb,
                  count(DISTINCT (customer_id, order_date)) FILTER (WHERE NOT before) AS va,
                  sum(price) FILTER (WHERE before) AS sb, sum(price) FILTER (WHERE NOT before) AS sa
           FROM p GROUP BY 1),
     n AS (SELECT date_trunc('month', d) AS mon, count(*) AS members FROM e GROUP BY 1)
SELECT CAST(n.mon AS DATE) AS join_month, n.members, coalesce(vb, 0) AS visits_before, coalesce(va, 0) AS visits_after,
       coalesce(sb, 0) AS spend_before, coalesce(sa, 0) AS spend_after
FROM n LEFT JOIN s ON n.mon = s.mon
"""

SALES_ROLLUP_SQL = """
WITH j AS (SELECT customer_id, min(join_date) AS d FROM members WHERE join_date IS NOT NULL GROUP BY customer_id),
     p AS (SELECT p.customer_id, CAST(date_trunc('month', p.order_date) AS DATE) AS month_start, p.product_id, m.price,
                  CASE WHEN p.order_date >= j.d THEN 'Y' ELSE 'N' END AS member
           FROM purchases p JOIN menu m ON p.product_id = m.product_id LEFT JOIN j ON j.customer_id = p.customer_id),
     c AS (SELECT month_start, product_id, member, count(*) AS items, sum(price) AS revenue,
                  count(DISTINCT customer_id) AS customers
           FROM p GROUP BY CUBE (month_start, product_id, member))
SELECT c.month_start, c.product_id, m.product_name, c.member, c.items, c.revenue, c.customers
FROM c LEFT JOIN menu m ON m.product_id = c.product_id
"""

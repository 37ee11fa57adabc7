"""Restaurant loyalty analytics over purchases, the menu and member enrolments.

Purchases are a bag: identical rows are separate items and always count.
A customer's join date is the earliest non-null ``join_date`` among their
enrolment rows (some customers enrolled twice). The menu is a small fixed
catalogue that Spark broadcasts by its own size check.

Skew: one loyalty card may hold a large share of all purchases. Per-customer
results are therefore built from aggregations (which combine map-side
before or right after the shuffle) rather than windows over raw purchases; the
only windows run over already-aggregated rows (per customer and product, or per
customer and day). Reports that only need totals count purchases per
customer, day and product before joining the members; the row-level
datasets (flagged and ranked purchases) rely on adaptive execution's
skew-join splitting for that join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Purchases that one task counts, on average: some tens of MB of memory for each of its steps.
ROWS_PER_PARTITION = 500_000


def member_join_dates(members: DataFrame) -> DataFrame:
    """One row per member: ``customer_id`` and the earliest non-null ``join_date``."""
    return (
        members.filter(F.col("join_date").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("join_date").alias("join_date"))
    )


def daily_items(purchases: DataFrame) -> DataFrame:
    """Purchases counted per customer, day and product (``_n``), each customer's rows in one partition.

    Reports that only need totals join this to the members instead of the raw
    purchases, so even the busiest loyalty card brings at most one row per day
    and product into the join. Few rows are alike, so counting them where they
    are read would hold nearly all of a task's rows in memory. They are dealt
    out by customer and day first, and the counts by customer, over partitions
    whose number follows the number of purchases. Joins and groupings by
    customer then need no further shuffle.
    """
    parts = 1 + purchases.count() // ROWS_PER_PARTITION
    counted = (
        purchases.repartition(parts, "customer_id", "order_date")
        .groupBy("customer_id", "order_date", "product_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return counted.repartition(parts, "customer_id")


def _prices(menu: DataFrame) -> DataFrame:
    return menu.select("product_id", "product_name", "price")


def purchase_points(price: Column, product_id: Column, rate: int, bonus_ids: Sequence[int], multiplier: int) -> Column:
    """Points of one purchase: price x ``rate``, times ``multiplier`` for the bonus products."""
    base = price.cast("bigint") * F.lit(rate)
    if not bonus_ids:
        return base
    return F.when(product_id.isin(*bonus_ids), base * F.lit(multiplier)).otherwise(base)


def customer_total_spend(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Total menu price of each customer's purchases (off-menu products ignored)."""
    return (
        purchases.join(_prices(menu), "product_id")
        .groupBy("customer_id")
        .agg(F.sum("price").cast("bigint").alias("total_spent"))
    )


def customer_visit_days(purchases: DataFrame) -> DataFrame:
    """Number of distinct purchase days per customer."""
    return purchases.groupBy("customer_id").agg(
        F.count_distinct("order_date").alias("total_days_visited")
    )


def _pick_item(items: DataFrame, latest: bool = False) -> DataFrame:
    """One product per customer: the earliest (or latest) day, then the smallest id, NULL last.

    Takes :func:`daily_items` or rows of it. Two hash aggregations with
    fixed-width buffers: the smallest product id per customer and day (NULL
    only when all are NULL), then ``min_by``/``max_by`` over the days. Returns
    ``customer_id, product_id``.
    """
    daily = items.groupBy("customer_id", "order_date").agg(F.min("product_id").alias("_pid"))
    pick = F.max_by if latest else F.min_by
    return daily.groupBy("customer_id").agg(pick("_pid", "order_date").alias("product_id"))


def customer_first_item(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Each customer's first item: earliest date, then smallest product id.

    The pick happens before the menu lookup, so a customer whose pick is not on
    the menu is absent.
    """
    return _pick_item(daily_items(purchases)).join(_prices(menu), "product_id").select("customer_id", "product_name")


def top_selling_item(purchases: DataFrame, menu: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` most purchased menu items; ties go to the smaller product id."""
    counts = (
        purchases.join(_prices(menu), "product_id")
        .groupBy("product_id", "product_name")
        .agg(F.count(F.lit(1)).alias("total_orders"))
    )
    return counts.orderBy(F.desc("total_orders"), F.asc("product_id")).limit(k)


def customer_favorite_items(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Each customer's most purchased products, all ties kept, menu items only."""
    counts = purchases.groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("total_orders"))
    top = counts.withColumn("_max", F.max("total_orders").over(Window.partitionBy("customer_id"))).filter(
        F.col("total_orders") == F.col("_max")
    )
    return top.join(_prices(menu), "product_id").select(
        "customer_id", "product_id", "product_name", "total_orders"
    )


def first_item_as_member(purchases: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Each member's first item bought on or after joining (as-of lookup forward)."""
    p = daily_items(purchases).join(member_join_dates(members), "customer_id").filter(
        F.col("order_date") >= F.col("join_date")
    )
    return _pick_item(p).join(_prices(menu), "product_id").select("customer_id", "product_name")


def last_item_before_joining(purchases: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Each member's last item bought strictly before joining (as-of lookup backward)."""
    p = daily_items(purchases).join(member_join_dates(members), "customer_id").filter(
        F.col("order_date") < F.col("join_date")
    )
    return _pick_item(p, latest=True).join(_prices(menu), "product_id").select("customer_id", "product_name")


def _before_joining(purchases: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    return (
        daily_items(purchases)
        .join(member_join_dates(members), "customer_id")
        .filter(F.col("order_date") < F.col("join_date"))
        .join(_prices(menu), "product_id")
    )


def spend_before_joining(purchases: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Each member's spend on menu items strictly before joining; members with none are absent."""
    return (
        _before_joining(purchases, members, menu)
        .groupBy("customer_id")
        .agg(F.sum(F.col("price").cast("bigint") * F.col("_n")).cast("bigint").alias("total_spent"))
    )


def spend_and_items_before_joining(purchases: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Each member's item count and spend strictly before joining."""
    return (
        _before_joining(purchases, members, menu)
        .groupBy("customer_id")
        .agg(
            F.sum("_n").cast("bigint").alias("total_items"),
            F.sum(F.col("price").cast("bigint") * F.col("_n")).cast("bigint").alias("total_spent"),
        )
    )


def loyalty_points(
    purchases: DataFrame,
    menu: DataFrame,
    rate: int = 10,
    bonus_ids: Sequence[int] = (1,),
    multiplier: int = 2,
) -> DataFrame:
    """Points per customer: price x ``rate``, times ``multiplier`` for the bonus dishes."""
    pts = purchase_points(F.col("price"), F.col("product_id"), rate, bonus_ids, multiplier)
    return (
        purchases.join(_prices(menu), "product_id")
        .groupBy("customer_id")
        .agg(F.sum(pts).cast("bigint").alias("total_points"))
    )


def _promo_points(promo_days: int, rate: int, bonus_ids: Sequence[int], multiplier: int) -> Column:
    """Points of one purchase joined with its price and the customer's join date, promotion included."""
    base = purchase_points(F.col("price"), F.col("product_id"), rate, bonus_ids, multiplier)
    promo = F.col("join_date").isNotNull() & F.col("order_date").between(
        F.col("join_date"), F.date_add("join_date", promo_days)
    )
    return F.when(promo, F.col("price").cast("bigint") * F.lit(rate * multiplier)).otherwise(base)


def loyalty_points_with_promo(
    purchases: DataFrame,
    members: DataFrame,
    menu: DataFrame,
    promo_days: int = 7,
    rate: int = 10,
    bonus_ids: Sequence[int] = (1,),
    multiplier: int = 2,
) -> DataFrame:
    """Points where everything earns ``multiplier`` x from the join date to ``promo_days`` later.

    Both ends are inclusive, so the default promotion spans eight days; the
    bonus-dish multiplier does not stack on it. Non-members earn the base rate.
    """
    pts = _promo_points(promo_days, rate, bonus_ids, multiplier)
    return (
        daily_items(purchases)
        .join(_prices(menu), "product_id")
        .join(member_join_dates(members), "customer_id", "left")
        .groupBy("customer_id")
        .agg(F.sum(pts * F.col("_n")).cast("bigint").alias("total_points"))
    )


def loyalty_statements(
    purchases: DataFrame,
    members: DataFrame,
    menu: DataFrame,
    promo_days: int = 7,
    rate: int = 10,
    bonus_ids: Sequence[int] = (1,),
    multiplier: int = 2,
) -> DataFrame:
    """Each member's opening balance, earned points and closing balance, per month with purchases from joining on.

    Points are those of :func:`loyalty_points_with_promo`. What was earned
    before the month of joining opens the first statement. Balances run over
    one row per member and month.
    """
    monthly = (
        daily_items(purchases)
        .join(_prices(menu), "product_id")
        .join(member_join_dates(members), "customer_id")
        .groupBy("customer_id", "join_date", F.trunc("order_date", "month").alias("month_start"))
        .agg(F.sum(_promo_points(promo_days, rate, bonus_ids, multiplier) * F.col("_n")).alias("earned_points"))
    )
    so_far = Window.partitionBy("customer_id").orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    closing = F.col("closing_points")
    return (
        monthly.withColumn("closing_points", F.sum("earned_points").over(so_far))
        .filter(F.col("month_start") >= F.trunc("join_date", "month"))
        .select("customer_id", "month_start", (closing - F.col("earned_points")).alias("opening_points"), "earned_points", closing)
    )


def member_points_at_cutoff(
    purchases: DataFrame,
    members: DataFrame,
    menu: DataFrame,
    as_of: str = "2021-01-31",
    promo_days: int = 7,
    rate: int = 10,
    bonus_ids: Sequence[int] = (1,),
    multiplier: int = 2,
) -> DataFrame:
    """Members' points up to ``as_of``, everything doubled for ``promo_days`` days from joining.

    The promotion covers the join date and the following ``promo_days - 1``
    days. Purchases after ``as_of`` earn nothing; non-members are absent.
    """
    base = purchase_points(F.col("price"), F.col("product_id"), rate, bonus_ids, multiplier)
    promo = F.col("order_date").between(F.col("join_date"), F.date_add("join_date", promo_days - 1))
    pts = F.when(promo, F.col("price").cast("bigint") * F.lit(rate * multiplier)).otherwise(base)
    return (
        daily_items(purchases.filter(F.col("order_date") <= F.lit(as_of).cast("date")))
        .join(_prices(menu), "product_id")
        .join(member_join_dates(members), "customer_id")
        .groupBy("customer_id")
        .agg(F.sum(pts * F.col("_n")).cast("bigint").alias("total_points"))
    )


def purchase_member_flag(purchases: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Every on-menu purchase with product name, price and member flag 'Y'/'N' for that day."""
    flagged = purchases.join(_prices(menu), "product_id").join(
        member_join_dates(members), "customer_id", "left"
    )
    member = F.when(
        F.col("join_date").isNotNull() & (F.col("order_date") >= F.col("join_date")), F.lit("Y")
    ).otherwise(F.lit("N"))
    return flagged.select("customer_id", "order_date", "product_name", "price", member.alias("member"))


def member_purchase_rank(purchases: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """:func:`purchase_member_flag` plus ``ranking`` of each customer's member purchases by date.

    Equal dates share a rank and gaps follow (``rank()`` semantics); 'N' rows
    have NULL. The rank of a date is 1 + the number of member purchases on
    earlier dates, so it is computed on per-day counts (built from purchases
    counted per customer, day and product) and joined back: a customer's
    window holds one row per day, not one per purchase.
    """
    flags = purchase_member_flag(purchases, members, menu)
    # member purchases per customer and day, from the pre-aggregated counts
    per_day = (
        daily_items(purchases)
        .join(_prices(menu).select("product_id"), "product_id")
        .join(member_join_dates(members), "customer_id")
        .filter(F.col("order_date") >= F.col("join_date"))
        .groupBy("customer_id", "order_date")
        .agg(F.sum("_n").alias("_n"))
    )
    earlier = Window.partitionBy("customer_id").orderBy("order_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = per_day.select(
        "customer_id",
        "order_date",
        F.lit("Y").alias("member"),
        (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) + 1).cast("int").alias("ranking"),
    )
    return flags.join(ranks, ["customer_id", "order_date", "member"], "left").select(
        "customer_id", "order_date", "product_name", "price", "member", "ranking"
    )


def monthly_member_sales(purchases: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Per month and member flag: items, revenue and distinct customers.

    Built from per-customer-day-product counts, so the join with members
    sees each customer at most once per day and product.
    """
    priced = daily_items(purchases).join(_prices(menu), "product_id").join(
        member_join_dates(members), "customer_id", "left"
    )
    member = F.when(
        F.col("join_date").isNotNull() & (F.col("order_date") >= F.col("join_date")), F.lit("Y")
    ).otherwise(F.lit("N"))
    return priced.groupBy(F.trunc("order_date", "month").alias("month_start"), member.alias("member")).agg(
        F.sum("_n").cast("bigint").alias("items"),
        F.sum(F.col("price").cast("bigint") * F.col("_n")).cast("bigint").alias("revenue"),
        F.count_distinct("customer_id").alias("customers"),
    )


def customer_loyalty_profile(
    purchases: DataFrame,
    members: DataFrame,
    menu: DataFrame,
    rate: int = 10,
    bonus_ids: Sequence[int] = (1,),
    multiplier: int = 2,
) -> DataFrame:
    """One row per customer: purchases, spend, visit days, points, join date, first/last date, member spend.

    Purchases are first summed per customer and day (map-side combine), so
    the join with members and the final aggregation see at most one row per
    customer-day even for the busiest card.
    """
    pts = purchase_points(F.col("price"), F.col("product_id"), rate, bonus_ids, multiplier)
    daily = (
        purchases.join(_prices(menu), "product_id", "left")
        .groupBy("customer_id", "order_date")
        .agg(
            F.count(F.lit(1)).alias("_items"),
            F.sum("price").cast("bigint").alias("_spent"),
            F.sum(pts).cast("bigint").alias("_points"),
        )
    )
    joined = daily.join(member_join_dates(members), "customer_id", "left")
    member_day = F.col("join_date").isNotNull() & (F.col("order_date") >= F.col("join_date"))
    return joined.groupBy("customer_id").agg(
        F.sum("_items").cast("bigint").alias("purchase_count"),
        F.coalesce(F.sum("_spent"), F.lit(0)).cast("bigint").alias("total_spent"),
        F.count("order_date").alias("total_days_visited"),
        F.coalesce(F.sum("_points"), F.lit(0)).cast("bigint").alias("total_points"),
        F.max("join_date").alias("join_date"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.coalesce(F.sum(F.when(member_day, F.col("_spent"))), F.lit(0)).cast("bigint").alias("member_spend"),
    )


def customer_retention_by_join_month(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Loyalty cohorts: per join month and months since joining, how many members bought.

    A member's cohort is the month of their (earliest) join date. For every
    month offset from 0 up, ``active_members`` counts cohort members with at
    least one purchase in that calendar month and ``retention`` divides it by
    the cohort size. Purchases are first reduced to distinct customer-months
    (map-side), so the join with members sees one row per customer and month.
    """
    cohorts = member_join_dates(members).select("customer_id", F.trunc("join_date", "month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months = purchases.select("customer_id", F.trunc("order_date", "month").alias("_month")).distinct()
    offset = (
        (F.year("_month") - F.year("cohort_month")) * 12 + F.month("_month") - F.month("cohort_month")
    ).cast("int")
    active = (
        months.join(cohorts, "customer_id")
        .select("cohort_month", offset.alias("month_offset"))
        .filter(F.col("month_offset") >= 0)
        .groupBy("cohort_month", "month_offset")
        .agg(F.count(F.lit(1)).alias("active_members"))
    )
    return active.join(sizes, "cohort_month").select(
        "cohort_month",
        "month_offset",
        "cohort_size",
        "active_members",
        (F.col("active_members") / F.col("cohort_size")).cast("double").alias("retention"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for each report, over tables registered by name.
# ---------------------------------------------------------------------------

_MEMBER_DATES = (
    "SELECT customer_id, min(join_date) AS join_date FROM members "
    "WHERE join_date IS NOT NULL GROUP BY customer_id"
)

CUSTOMER_TOTAL_SPEND_SQL = """
SELECT p.customer_id, CAST(sum(m.price) AS BIGINT) AS total_spent
FROM purchases p JOIN menu m ON p.product_id = m.product_id
GROUP BY p.customer_id
"""

CUSTOMER_VISIT_DAYS_SQL = """
SELECT customer_id, count(DISTINCT order_date) AS total_days_visited
FROM purchases GROUP BY customer_id
"""

CUSTOMER_FIRST_ITEM_SQL = """
WITH r AS (
  SELECT customer_id, product_id,
         row_number() OVER (PARTITION BY customer_id ORDER BY order_date, product_id ASC NULLS LAST) AS rn
  FROM purchases)
SELECT r.customer_id, m.product_name FROM r JOIN menu m ON r.product_id = m.product_id WHERE rn = 1
"""

TOP_SELLING_ITEM_SQL = """
SELECT p.product_id, m.product_name, count(*) AS total_orders
FROM purchases p JOIN menu m ON p.product_id = m.product_id
GROUP BY p.product_id, m.product_name
ORDER BY total_orders DESC, p.product_id
LIMIT 1
"""

CUSTOMER_FAVORITE_ITEMS_SQL = """
WITH c AS (SELECT customer_id, product_id, count(*) AS n FROM purchases GROUP BY customer_id, product_id),
     r AS (SELECT *, max(n) OVER (PARTITION BY customer_id) AS mx FROM c)
SELECT r.customer_id, r.product_id, m.product_name, r.n AS total_orders
FROM r JOIN menu m ON r.product_id = m.product_id
WHERE r.n = r.mx
"""

FIRST_ITEM_AS_MEMBER_SQL = f"""
WITH md AS ({_MEMBER_DATES}),
     r AS (
  SELECT p.customer_id, p.product_id,
         row_number() OVER (PARTITION BY p.customer_id ORDER BY p.order_date, p.product_id ASC NULLS LAST) AS rn
  FROM purchases p JOIN md ON p.customer_id = md.customer_id
  WHERE p.order_date >= md.join_date)
SELECT r.customer_id, m.product_name FROM r JOIN menu m ON r.product_id = m.product_id WHERE rn = 1
"""

LAST_ITEM_BEFORE_JOINING_SQL = f"""
WITH md AS ({_MEMBER_DATES}),
     r AS (
  SELECT p.customer_id, p.product_id,
         row_number() OVER (PARTITION BY p.customer_id ORDER BY p.order_date DESC, p.product_id ASC NULLS LAST) AS rn
  FROM purchases p JOIN md ON p.customer_id = md.customer_id
  WHERE p.order_date < md.join_date)
SELECT r.customer_id, m.product_name FROM r JOIN menu m ON r.product_id = m.product_id WHERE rn = 1
"""

SPEND_BEFORE_JOINING_SQL = f"""
WITH md AS ({_MEMBER_DATES})
SELECT p.customer_id, CAST(sum(m.price) AS BIGINT) AS total_spent
FROM purchases p JOIN md ON p.customer_id = md.customer_id JOIN menu m ON p.product_id = m.product_id
WHERE p.order_date < md.join_date
GROUP BY p.customer_id
"""

SPEND_AND_ITEMS_BEFORE_JOINING_SQL = f"""
WITH md AS ({_MEMBER_DATES})
SELECT p.customer_id, count(*) AS total_items, CAST(sum(m.price) AS BIGINT) AS total_spent
FROM purchases p JOIN md ON p.customer_id = md.customer_id JOIN menu m ON p.product_id = m.product_id
WHERE p.order_date < md.join_date
GROUP BY p.customer_id
"""

LOYALTY_POINTS_SQL = """
SELECT p.customer_id,
       CAST(sum(CASE WHEN p.product_id = 1 THEN m.price * 20 ELSE m.price * 10 END) AS BIGINT) AS total_points
FROM purchases p JOIN menu m ON p.product_id = m.product_id
GROUP BY p.customer_id
"""

LOYALTY_POINTS_WITH_PROMO_SQL = f"""
WITH md AS ({_MEMBER_DATES})
SELECT p.customer_id,
       CAST(sum(CASE WHEN md.join_date IS NOT NULL
                      AND p.order_date BETWEEN md.join_date AND md.join_date + INTERVAL 7 DAY
                     THEN m.price * 20
                     WHEN p.product_id = 1 THEN m.price * 20
                     ELSE m.price * 10 END) AS BIGINT) AS total_points
FROM purchases p JOIN menu m ON p.product_id = m.product_id
LEFT JOIN md ON p.customer_id = md.customer_id
GROUP BY p.customer_id
"""

LOYALTY_STATEMENTS_SQL = f"""
WITH md AS ({_MEMBER_DATES}),
     p AS (SELECT p.customer_id, md.join_date, CAST(date_trunc('month', p.order_date) AS DATE) AS month_start,
                  m.price * CASE WHEN p.product_id = 1 OR p.order_date BETWEEN md.join_date AND md.join_date + 7
                                 THEN 20 ELSE 10 END AS points
           FROM purchases p JOIN menu m ON p.product_id = m.product_id JOIN md ON p.customer_id = md.customer_id),
     s AS (SELECT DISTINCT customer_id, month_start FROM p WHERE month_start >= date_trunc('month', join_date))
SELECT s.customer_id, s.month_start,
       CAST(coalesce(sum(points) FILTER (WHERE p.month_start < s.month_start), 0) AS BIGINT) AS opening_points,
       CAST(sum(points) FILTER (WHERE p.month_start = s.month_start) AS BIGINT) AS earned_points,
       CAST(sum(points) AS BIGINT) AS closing_points
FROM s JOIN p ON p.customer_id = s.customer_id AND p.month_start <= s.month_start
GROUP BY 1, 2
"""

MEMBER_POINTS_AT_CUTOFF_SQL = f"""
WITH md AS ({_MEMBER_DATES})
SELECT p.customer_id,
       CAST(sum(CASE WHEN p.order_date BETWEEN md.join_date AND md.join_date + INTERVAL 6 DAY
                     THEN m.price * 20
                     WHEN p.product_id = 1 THEN m.price * 20
                     ELSE m.price * 10 END) AS BIGINT) AS total_points
FROM purchases p JOIN menu m ON p.product_id = m.product_id
JOIN md ON p.customer_id = md.customer_id
WHERE p.order_date <= DATE '2021-01-31'
GROUP BY p.customer_id
"""

PURCHASE_MEMBER_FLAG_SQL = f"""
WITH md AS ({_MEMBER_DATES})
SELECT p.customer_id, p.order_date, m.product_name, m.price,
       CASE WHEN md.join_date IS NOT NULL AND p.order_date >= md.join_date THEN 'Y' ELSE 'N' END AS member
FROM purchases p JOIN menu m ON p.product_id = m.product_id
LEFT JOIN md ON p.customer_id = md.customer_id
"""

MEMBER_PURCHASE_RANK_SQL = f"""
WITH f AS ({PURCHASE_MEMBER_FLAG_SQL})
SELECT customer_id, order_date, product_name, price, member,
       CASE WHEN member = 'Y'
            THEN CAST(rank() OVER (PARTITION BY customer_id, member ORDER BY order_date) AS INTEGER) END AS ranking
FROM f
"""

MONTHLY_MEMBER_SALES_SQL = f"""
WITH f AS ({PURCHASE_MEMBER_FLAG_SQL})
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start, member,
       count(*) AS items, CAST(sum(price) AS BIGINT) AS revenue, count(DISTINCT customer_id) AS customers
FROM f GROUP BY 1, 2
"""

CUSTOMER_LOYALTY_PROFILE_SQL = f"""
WITH md AS ({_MEMBER_DATES}),
     p AS (
  SELECT p.customer_id, p.order_date, p.product_id, m.price, md.join_date
  FROM purchases p LEFT JOIN menu m ON p.product_id = m.product_id
  LEFT JOIN md ON p.customer_id = md.customer_id)
SELECT customer_id,
       count(*) AS purchase_count,
       CAST(coalesce(sum(price), 0) AS BIGINT) AS total_spent,
       count(DISTINCT order_date) AS total_days_visited,
       CAST(coalesce(sum(CASE WHEN product_id = 1 THEN price * 20 ELSE price * 10 END), 0) AS BIGINT) AS total_points,
       max(join_date) AS join_date,
       min(order_date) AS first_order_date,
       max(order_date) AS last_order_date,
       CAST(coalesce(sum(CASE WHEN join_date IS NOT NULL AND order_date >= join_date THEN price END), 0) AS BIGINT)
         AS member_spend
FROM p GROUP BY customer_id
"""

CUSTOMER_RETENTION_BY_JOIN_MONTH_SQL = f"""
WITH md AS ({_MEMBER_DATES}),
     c AS (SELECT customer_id, CAST(date_trunc('month', join_date) AS DATE) AS cohort_month FROM md),
     s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month),
     m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS mo FROM purchases),
     a AS (SELECT c.cohort_month,
                  CAST((year(m.mo) - year(c.cohort_month)) * 12 + month(m.mo) - month(c.cohort_month) AS INTEGER)
                    AS month_offset
           FROM m JOIN c ON m.customer_id = c.customer_id)
SELECT a.cohort_month, a.month_offset, s.cohort_size, count(*) AS active_members,
       CAST(count(*) AS DOUBLE) / s.cohort_size AS retention
FROM a JOIN s ON a.cohort_month = s.cohort_month
WHERE a.month_offset >= 0
GROUP BY a.cohort_month, a.month_offset, s.cohort_size
"""

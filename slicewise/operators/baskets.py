"""Which dishes go together: on one visit, and in what customers buy over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Scores closer than this are the same but for rounding.
TIE = 1e-9


def dishes_bought_together(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Pairs of menu dishes that share a visit, with visits of each and both, and the lift.

    A visit is a customer's day; how often a dish was bought on it doesn't
    matter. ``lift`` says how many times more often the two meet than they
    would by chance. Purchases without a customer or a menu dish are ignored.
    Visits with the same dishes are counted as one kind of basket, and pairs
    are formed once per kind: a menu has far fewer of them than there are visits.
    """
    dishes = menu.select("product_id", "product_name")
    visits = (
        purchases.filter(F.col("customer_id").isNotNull())
        .join(dishes, "product_id", "left_semi")
        .groupBy("customer_id", "order_date")
        .agg(F.array_sort(F.collect_set("product_id")).alias("basket"))
    )
    baskets = visits.groupBy("basket").agg(F.count(F.lit(1)).alias("n"))
    per_dish = baskets.select(F.explode("basket").alias("id"), "n").groupBy("id").agg(F.sum("n").alias("visits"))
    pairs = F.flatten(
        F.transform(
            "basket",
            lambda a: F.transform(F.filter("basket", lambda b: b > a), lambda b: F.struct(a.alias("a"), b.alias("b"))),
        )
    )
    together = (
        baskets.select(F.explode(pairs).alias("pair"), "n")
        .groupBy("pair.a", "pair.b")
        .agg(F.sum("n").alias("visits_together"))
    )
    named = per_dish.join(dishes, F.col("id") == F.col("product_id"))
    first, second = (
        named.select(F.col("id").alias(c), F.col("product_name").alias(f"product_name_{c}"), F.col("visits").alias(f"visits_{c}"))
        for c in "ab"
    )
    total = F.broadcast(baskets.agg(F.sum("n").alias("total")))  # one row
    lift = F.col("visits_together").cast("double") * F.col("total") / (F.col("visits_a").cast("double") * F.col("visits_b"))
    return (
        together.join(first, "a")
        .join(second, "b")
        .join(total, F.lit(True))
        .select(
            F.col("a").alias("product_id_a"),
            F.col("b").alias("product_id_b"),
            "product_name_a",
            "product_name_b",
            "visits_a",
            "visits_b",
            "visits_together",
            lift.alias("lift"),
        )
    )


def dish_recommendations(purchases: DataFrame, menu: DataFrame, k: int = 3) -> DataFrame:
    """For each customer, the ``k`` dishes they never bought that are most like those they buy.

    Two dishes are alike if the same customers buy them (cosine similarity); a
    dish's score is its mean similarity to the dishes a customer knows. Scores
    less than :data:`TIE` apart are tied and go by product id. Dishes nobody
    bought are left out, and so are customers who know them all. The work is
    done once per set of known dishes, which many customers share.
    """
    dishes = menu.select("product_id", "product_name")
    customers = (
        purchases.filter(F.col("customer_id").isNotNull())
        .join(dishes, "product_id", "left_semi")
        .groupBy("customer_id")
        .agg(F.array_sort(F.collect_set("product_id")).alias("known"))
    )
    tastes = customers.groupBy("known").agg(F.count(F.lit(1)).alias("n"))
    buyers = tastes.select(F.explode("known").alias("id"), "n").groupBy("id").agg(F.sum("n").alias("buyers"))
    together = (
        tastes.select("known", F.explode("known").alias("a"), "n")
        .select("a", F.explode("known").alias("b"), "n")
        .filter("a != b")
        .groupBy("a", "b")
        .agg(F.sum("n").alias("both"))
    )
    alike = (
        together.join(buyers.select(F.col("id").alias("a"), F.col("buyers").alias("_a")), "a")
        .join(buyers.select(F.col("id").alias("b"), F.col("buyers").alias("_b")), "b")
        .select("a", "b", (F.col("both") / F.sqrt(F.col("_a").cast("double") * F.col("_b"))).alias("similarity"))
    )
    bought = buyers.agg(F.array_sort(F.collect_set("id"))).scalar()  # at most the menu
    # Every unknown dish starts at 0, so that one without any similarity still has a score.
    unknown = tastes.select("known", F.explode(F.array_except(bought, "known")).alias("b"), F.lit(0.0).alias("similarity"))
    similar = tastes.select("known", F.explode("known").alias("a")).join(alike, "a").filter(~F.array_contains("known", F.col("b")))
    scored = (
        unknown.union(similar.select("known", "b", "similarity"))
        .groupBy("known", F.col("b").alias("product_id"))
        .agg((F.sum("similarity") / F.size("known")).alias("score"))
    )
    per_taste = Window.partitionBy("known")
    by_score = per_taste.orderBy(F.desc("score"), "product_id")
    drop = F.coalesce(F.lag("score").over(by_score) - F.col("score") >= TIE, F.lit(False)).cast("int")
    best = (
        scored.withColumn("_drop", drop)
        .withColumn("_tier", F.sum("_drop").over(by_score.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("position", F.row_number().over(per_taste.orderBy("_tier", "product_id")))
        .filter(F.col("position") <= k)
        .join(dishes, "product_id")
        .groupBy("known")
        .agg(F.sort_array(F.collect_list(F.struct("position", "product_id", "product_name", "score"))).alias("best"))
    )
    return customers.join(best, "known").select("customer_id", F.inline("best"))


# Reference SQL (DuckDB).
DISHES_BOUGHT_TOGETHER_SQL = """
WITH v AS (SELECT DISTINCT p.customer_id, p.order_date, p.product_id, m.product_name
           FROM purchases p JOIN menu m ON p.product_id = m.product_id WHERE p.customer_id IS NOT NULL),
     d AS (SELECT product_id, count(*) AS n FROM v GROUP BY product_id),
     t AS (SELECT count(*) AS n FROM (SELECT DISTINCT customer_id, order_date FROM v))
SELECT a.product_id AS product_id_a, b.product_id AS product_id_b,
       any_value(a.product_name) AS product_name_a, any_value(b.product_name) AS product_name_b,
       any_value(da.n) AS visits_a, any_value(db.n) AS visits_b, count(*) AS visits_together,
       count(*) * CAST(any_value(t.n) AS DOUBLE) / (CAST(any_value(da.n) AS DOUBLE) * any_value(db.n)) AS lift
FROM v a JOIN v b ON a.customer_id = b.customer_id AND a.order_date = b.order_date AND a.product_id < b.product_id
JOIN d da ON da.product_id = a.product_id JOIN d db ON db.product_id = b.product_id CROSS JOIN t
GROUP BY 1, 2
"""

DISH_RECOMMENDATIONS_SQL = """
WITH v AS (SELECT DISTINCT p.customer_id, p.product_id
           FROM purchases p JOIN menu m ON p.product_id = m.product_id WHERE p.customer_id IS NOT NULL),
     d AS (SELECT product_id, count(*) AS n FROM v GROUP BY product_id),
     c AS (SELECT a.product_id AS a, b.product_id AS b,
                  count(*) / sqrt(CAST(any_value(da.n) AS DOUBLE) * any_value(db.n)) AS similarity
           FROM v a JOIN v b ON a.customer_id = b.customer_id
           JOIN d da ON da.product_id = a.product_id JOIN d db ON db.product_id = b.product_id GROUP BY 1, 2),
     s AS (SELECT v.customer_id, d.product_id, coalesce(sum(c.similarity), 0) / count(*) AS score
           FROM v CROSS JOIN d LEFT JOIN c ON c.a = v.product_id AND c.b = d.product_id
           WHERE (v.customer_id, d.product_id) NOT IN (SELECT (customer_id, product_id) FROM v) GROUP BY 1, 2),
     r AS (SELECT *, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY round(score, 9) DESC, product_id) AS INTEGER)
                     AS position FROM s)
SELECT r.customer_id, r.position, r.product_id, m.product_name, r.score
FROM r JOIN menu m ON m.product_id = r.product_id WHERE r.position <= 3
"""

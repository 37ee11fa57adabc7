"""What customers are charged for, pizza by pizza."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicewise.functions.delivery import is_cancelled
from slicewise.operators.cleaning import clean_order_lines, number_order_lines
from slicewise.operators.ingredients import CHANGE_LISTS_SQL, label_lines
from slicewise.operators.pricing import price_with_extras


def order_receipts(
    customer_orders: DataFrame,
    runner_orders: DataFrame,
    pizza_names: DataFrame,
    pizza_toppings: DataFrame,
    extra_fee: int = 1,
    prices: Mapping[int, int] | None = None,
    default_price: int = 10,
) -> DataFrame:
    """An itemised receipt per order and customer, for orders with a delivery that wasn't cancelled.

    Each pizza is charged once, however many delivery rows its order has, and
    takes one text line with its changes and price. Pizzas without a name in
    the catalogue are called 'Pizza'.
    """
    charged = runner_orders.filter(~is_cancelled("cancellation")).select("order_id")
    lines = number_order_lines(clean_order_lines(customer_orders.join(charged, "order_id", "left_semi")))
    priced = lines.withColumn("price", price_with_extras(extra_fee, prices, default_price))
    named = priced.join(pizza_names.select("pizza_id", "pizza_name"), "pizza_id", "left").withColumn(
        "pizza_name", F.coalesce("pizza_name", F.lit("Pizza"))
    )
    item = F.concat("order_name", F.lit(": $"), F.col("price").cast("string"))
    items = F.sort_array(F.collect_list(F.struct("pizza_num", item.alias("item"))))  # an order holds few lines
    return (
        label_lines(named, pizza_toppings)
        .groupBy("order_id", "customer_id")
        .agg(
            F.min("order_time").alias("order_time"),
            F.count(F.lit(1)).alias("pizza_count"),
            F.sum("price").alias("total"),
            F.array_join(items["item"], "\n").alias("receipt"),
        )
    )


# Reference SQL (DuckDB).
ORDER_RECEIPTS_SQL = f"""
WITH {CHANGE_LISTS_SQL},
     i AS (SELECT n.*, l.names AS without, x.names AS added, coalesce(m.pizza_name, 'Pizza') AS pizza_name,
                  CASE WHEN n.pizza_id = 1 THEN 12 ELSE 10 END
                  + len(list_filter(string_split(n.extras, ','), lambda t: trim(t) <> '')) AS price
           FROM n LEFT JOIN pizza_names m ON m.pizza_id = n.pizza_id
           LEFT JOIN l ON n.order_id = l.order_id AND n.pizza_num = l.pizza_num
           LEFT JOIN x ON n.order_id = x.order_id AND n.pizza_num = x.pizza_num)
SELECT order_id, customer_id, min(order_time) AS order_time, count(*) AS pizza_count, CAST(sum(price) AS BIGINT) AS total,
       string_agg(pizza_name || coalesce(' - Exclude ' || without, '') || coalesce(' - Extra ' || added, '')
                  || ': $' || price, chr(10) ORDER BY pizza_num) AS receipt
FROM i
WHERE order_id IN (SELECT order_id FROM runner_orders
                   WHERE cancellation IS NULL OR lower(trim(cancellation)) NOT LIKE '%cancellation')
GROUP BY order_id, customer_id
"""

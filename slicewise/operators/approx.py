"""Approximate reports for very large order tables.

Each estimate comes from a mergeable sketch that Spark builds per partition
and merges after the shuffle, so a partition sends one small sketch instead
of its rows or its distinct keys:

* distinct counts: an HLL sketch (``hll_sketch_agg``); with ``lg_k`` = 16 its
  relative standard error is 1.04 / 2**8 = 0.4 %, and 0.8 % with 14;
* quantiles: a Greenwald-Khanna summary (``percentile_approx``);
* heavy hitters: a frequent-items sketch (``approx_top_k``).

The default precisions are chosen so that the stated error bounds hold with
a wide margin (several standard errors).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicewise.operators.cleaning import distinct_deliveries


def _distinct_estimate(column: str, lg_k: int):
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k)), F.lit(0)).cast("double")


def approx_daily_unique_customers(customer_orders: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per order day, estimated distinct ordering customers (HLL sketch of 2**``lg_k`` buckets)."""
    return customer_orders.groupBy(F.col("order_time").cast("date").alias("order_day")).agg(
        _distinct_estimate("customer_id", lg_k).alias("estimated_customers")
    )


def approx_unique_orders(customer_orders: DataFrame, lg_k: int = 16) -> DataFrame:
    """Estimated number of distinct non-null order ids (HLL sketch of 2**``lg_k`` buckets)."""
    return customer_orders.agg(_distinct_estimate("order_id", lg_k).alias("estimated_orders"))


def approx_delivery_duration_quantiles(
    runner_orders: DataFrame, quantiles: tuple[float, float] = (0.5, 0.9), accuracy: int = 10_000
) -> DataFrame:
    """Per runner, the number of distinct timed deliveries and approximate duration quantiles.

    ``percentile_approx`` returns actual durations whose rank is within
    ``deliveries / accuracy`` of the exact rank.
    """
    d = distinct_deliveries(runner_orders).filter(F.col("duration") != 0)
    q = F.percentile_approx("duration", list(quantiles), accuracy)
    return (
        d.groupBy("runner_id")
        .agg(F.count(F.lit(1)).alias("deliveries"), q.alias("_q"))
        .select(
            "runner_id",
            "deliveries",
            F.col("_q")[0].cast("double").alias("p50_minutes"),
            F.col("_q")[1].cast("double").alias("p90_minutes"),
        )
    )


def approx_top_accounts(
    customer_orders: DataFrame,
    share: float = 0.005,
    lower_share: float = 0.004,
    max_items_tracked: int = 10_000,
) -> DataFrame:
    """Accounts holding more than ``share`` of all order lines, with estimated line counts.

    One pass: a frequent-items sketch of ``customer_id`` and the line count N
    are aggregated together. The sketch's error is at most about
    3.5 / (map size) x N, with the map size the power of two above
    ``max_items_tracked`` / 0.75 (about 0.0002 N by default), so reporting
    estimates above the midpoint of ``lower_share`` and ``share`` returns every
    account above ``share`` and none below ``lower_share``.
    """
    k = int(math.ceil(1 / lower_share))
    cut = (share + lower_share) / 2
    sketch = customer_orders.agg(
        F.expr(f"approx_top_k(customer_id, {k}, {max_items_tracked})").alias("_top"),
        F.count(F.lit(1)).alias("_n"),
    )
    items = sketch.select("_n", F.explode("_top").alias("_t"))
    return items.filter(F.col("_t.count") > F.col("_n") * F.lit(cut)).select(
        F.col("_t.item").cast("bigint").alias("customer_id"),
        F.col("_t.count").cast("double").alias("estimated_lines"),
    )

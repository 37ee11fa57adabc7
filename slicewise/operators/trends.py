"""Least-squares trend models fitted with Spark's regression aggregates.

``regr_slope``, ``regr_intercept`` and ``regr_r2`` keep running co-moments
that merge across partitions, so a fit over billions of observations is one
aggregation with map-side combine. Slopes are NULL when every x is equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicewise.operators.cleaning import CLEAN_DELIVERIES_SQL, distinct_deliveries
from slicewise.operators.deliveries import prep_observations


def _fit(x: str, y: str, with_r2: bool):
    flat = F.var_pop(x) == 0
    cols = [
        F.when(~flat, F.regr_slope(y, x)).alias("slope"),
        F.when(~flat, F.regr_intercept(y, x)).alias("intercept"),
    ]
    if with_r2:
        cols.append(F.when(~flat, F.regr_r2(y, x)).alias("r2"))
    return cols


def prep_time_trend_model(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """OLS line of minutes-to-pickup against pizzas in the order: n, slope, intercept, r2."""
    obs = prep_observations(customer_orders, runner_orders).select(
        F.col("pizza_count").cast("double").alias("x"), F.col("minutes").cast("double").alias("y")
    )
    return obs.agg(F.count(F.lit(1)).alias("n"), *_fit("x", "y", with_r2=True))


def speed_distance_trend_by_runner(runner_orders: DataFrame) -> DataFrame:
    """Per runner, OLS line of speed (km/h) against distance (km) over distinct moving deliveries."""
    d = distinct_deliveries(runner_orders).filter((F.col("duration") != 0) & (F.col("distance") != 0))
    obs = d.select("runner_id", F.col("distance").alias("x"), (F.col("distance") / (F.col("duration") / 60)).alias("y"))
    return obs.groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("y").alias("mean_speed_kmh"), *_fit("x", "y", with_r2=False)
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for each model, over tables registered by name.
# ---------------------------------------------------------------------------

PREP_TIME_TREND_MODEL_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM ({CLEAN_DELIVERIES_SQL}) c WHERE distance <> 0),
     o AS (SELECT order_id, order_time, count(*) AS pizza_count FROM customer_orders GROUP BY order_id, order_time),
     obs AS (SELECT CAST(o.pizza_count AS DOUBLE) AS x,
                    CAST(date_diff('minute', o.order_time, d.pickup_time) AS DOUBLE) AS y
             FROM d JOIN o ON d.order_id = o.order_id)
SELECT count(*) AS n,
       CASE WHEN var_pop(x) <> 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN var_pop(x) <> 0 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN var_pop(x) <> 0 THEN regr_r2(y, x) END AS r2
FROM obs
"""

SPEED_DISTANCE_TREND_BY_RUNNER_SQL = f"""
WITH obs AS (SELECT runner_id, distance AS x, distance / (duration / 60) AS y
             FROM (SELECT DISTINCT * FROM ({CLEAN_DELIVERIES_SQL}) c) d
             WHERE duration <> 0 AND distance <> 0)
SELECT runner_id, count(*) AS n, avg(y) AS mean_speed_kmh,
       CASE WHEN var_pop(x) <> 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN var_pop(x) <> 0 THEN regr_intercept(y, x) END AS intercept
FROM obs GROUP BY runner_id
"""

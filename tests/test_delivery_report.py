"""The delivery report counts all of a customer's pizzas in an order, at each of its order times."""

from __future__ import annotations

import datetime as dt

from slicewise.operators.pricing import delivery_report


def test_count_covers_all_order_times(spark):
    # made-up order: one customer, three pizzas, two order times
    noon, later = dt.datetime(2021, 1, 1, 12), dt.datetime(2021, 1, 1, 12, 5)
    lines = spark.createDataFrame(
        [(1, 7, 1, "", "", noon), (1, 7, 2, "", "", noon), (1, 7, 1, "", "", later)],
        "order_id BIGINT, customer_id BIGINT, pizza_id BIGINT, exclusions STRING, extras STRING, order_time TIMESTAMP_NTZ",
    )
    deliveries = spark.createDataFrame(
        [(1, 3, "2021-01-01 12:20:00", "10km", "20 mins", "")],
        "order_id BIGINT, runner_id BIGINT, pickup_time STRING, distance STRING, duration STRING, cancellation STRING",
    )
    ratings = spark.createDataFrame([], "order_id BIGINT, rating INT, review STRING")
    got = {(r.order_time, r.pickup_minutes, r.pizza_count) for r in delivery_report(lines, deliveries, ratings).collect()}
    assert got == {(noon, 20, 3), (later, 15, 3)}

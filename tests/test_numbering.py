"""Line numbering against a brute-force sort, including an order holding most of the lines."""

from __future__ import annotations

import datetime as dt
import random

from slicewise.operators.cleaning import number_order_lines


def brute_force(rows):
    """Expected (order_id, pizza_num) -> line, by sorting each order in Python."""
    def key(r):
        order_id, customer_id, pizza_id, exclusions, extras, order_time = r
        return (pizza_id is not None, pizza_id or 0, exclusions, extras, customer_id, order_time)

    by_order = {}
    for r in rows:
        by_order.setdefault(r[0], []).append(r)
    expected = {}
    for order_id, lines in by_order.items():
        for i, r in enumerate(sorted(lines, key=key), start=1):
            expected[(order_id, i)] = r
    return expected


def test_numbering_with_a_hot_order(spark):
    # made-up order lines: order 0 holds most of them (a placeholder id), with
    # repeated identical lines, NULL pizzas and several customers and times
    rng = random.Random(7)
    t0 = dt.datetime(2021, 1, 1, 12, 0, 0)
    rows = []
    for i in range(6000):
        pizza = rng.choice([1, 2, 3, None])
        rows.append((0, rng.randint(1, 40), pizza, rng.choice(["", "4", "2, 6"]), rng.choice(["", "1", "1, 5"]),
                     t0 + dt.timedelta(minutes=rng.randint(0, 500))))
    for order_id in range(1, 300):
        for _ in range(rng.randint(1, 4)):
            rows.append((order_id, 100 + order_id, rng.choice([1, 2]), "", rng.choice(["", "1"]), t0))
    rows += rows[:50]
    lines = spark.createDataFrame(
        rows,
        "order_id BIGINT, customer_id BIGINT, pizza_id BIGINT, exclusions STRING, extras STRING, order_time TIMESTAMP_NTZ",
    ).repartition(5)
    got = number_order_lines(lines).collect()
    expected = brute_force(rows)
    assert len(got) == len(rows)
    assert {(r.order_id, r.pizza_num) for r in got} == set(expected)
    for r in got:
        want = expected[(r.order_id, r.pizza_num)]
        assert (r.order_id, r.customer_id, r.pizza_id, r.exclusions, r.extras, r.order_time) == want

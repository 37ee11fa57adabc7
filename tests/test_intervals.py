"""Days between consecutive orders against a brute-force computation, with one very busy customer."""

from __future__ import annotations

import datetime as dt
import random

from slicewise.operators.orders import repeat_order_intervals


def test_intervals_with_a_hot_customer(spark):
    # made-up order lines: customer 1 places most orders, some lines of one
    # order carry different times, and some orders share a time
    rng = random.Random(3)
    t0 = dt.datetime(2021, 1, 1)
    rows = []
    order_id = 0
    for customer, n_orders in [(1, 4000)] + [(c, rng.randint(1, 6)) for c in range(2, 200)]:
        for _ in range(n_orders):
            order_id += 1
            t = t0 + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 700))
            for k in range(rng.randint(1, 3)):
                rows.append((order_id, customer, 1, "", "", t + dt.timedelta(seconds=k * 30)))
    lines = spark.createDataFrame(
        rows,
        "order_id BIGINT, customer_id BIGINT, pizza_id BIGINT, exclusions STRING, extras STRING, order_time TIMESTAMP_NTZ",
    ).repartition(4)
    got = {r.customer_id: r for r in repeat_order_intervals(lines).collect()}

    first_time = {}
    for oid, cust, _, _, _, t in rows:
        key = (cust, oid)
        first_time[key] = min(first_time.get(key, t), t)
    per_customer = {}
    for (cust, oid), t in first_time.items():
        per_customer.setdefault(cust, []).append((t, oid))
    assert set(got) == set(per_customer)
    for cust, orders in per_customer.items():
        orders.sort()
        r = got[cust]
        assert r.order_count == len(orders)
        assert r.last_order_time == orders[-1][0]
        gaps = sorted((b[0] - a[0]).total_seconds() / 86400 for a, b in zip(orders, orders[1:]))
        if not gaps:
            assert r.median_gap_days is None and r.p90_gap_days is None
            continue
        n = len(gaps)
        slack = max(1, int(0.01 * n))
        for q, v in ((0.5, r.median_gap_days), (0.9, r.p90_gap_days)):
            assert any(abs(v - g) < 1e-9 for g in gaps)
            rank = q * n
            assert gaps[max(0, int(rank) - slack - 1)] - 1e-9 <= v <= gaps[min(n - 1, int(rank) + slack)] + 1e-9

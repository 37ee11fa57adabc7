"""Approximate reports stay within their stated error of brute-force exact answers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sample_data import data_root
from slicewise.operators import approx, cleaning
from slicewise.sources.tables import RawTables


@pytest.fixture(scope="module")
def tables(spark):
    return RawTables(spark, os.path.join(data_root(), "sf0.01"))


def test_daily_unique_customers(tables):
    lines = tables.customer_orders
    exact = {
        r.order_day: r.n
        for r in lines.groupBy(F.col("order_time").cast("date").alias("order_day"))
        .agg(F.count_distinct("customer_id").alias("n"))
        .collect()
    }
    got = {r.order_day: r.estimated_customers for r in approx.approx_daily_unique_customers(lines).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_unique_orders(tables):
    exact = tables.customer_orders.agg(F.count_distinct("order_id")).collect()[0][0]
    got = approx.approx_unique_orders(tables.customer_orders).collect()[0][0]
    assert abs(got - exact) <= 0.02 * exact


def test_duration_quantiles(tables):
    d = cleaning.distinct_deliveries(tables.runner_orders).filter("duration != 0")
    values = {}
    for r in d.select("runner_id", "duration").collect():
        values.setdefault(r.runner_id, []).append(r.duration)
    result = approx.approx_delivery_duration_quantiles(tables.runner_orders).collect()
    assert {r.runner_id for r in result} == set(values)
    for r in result:
        xs = sorted(values[r.runner_id])
        n = len(xs)
        assert r.deliveries == n
        slack = max(1, int(0.01 * n))
        for q, v in ((0.5, r.p50_minutes), (0.9, r.p90_minutes)):
            assert v in xs
            rank = q * n
            lo = xs[max(0, int(rank) - slack - 1)]
            hi = xs[min(n - 1, int(rank) + slack)]
            assert lo <= v <= hi


def test_top_accounts(tables):
    lines = tables.customer_orders
    n = lines.count()
    exact = {r.customer_id: r["count"] for r in lines.groupBy("customer_id").count().collect()}
    got = {r.customer_id: r.estimated_lines for r in approx.approx_top_accounts(lines).collect()}
    for customer, count in exact.items():
        if count > 0.005 * n:
            assert customer in got
        if count < 0.004 * n:
            assert customer not in got
    for customer, estimate in got.items():
        assert abs(estimate - exact[customer]) <= 0.0005 * n

"""Activity, scores, recommendations, statements and receipts against values worked out by hand or by brute force."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from seed import SEED_ROWS, write_tables
from slicewise.operators import activity
from slicewise.plans import reports

D = dt.date


@pytest.fixture(scope="module")
def seed_dir(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("customers")), SEED_ROWS)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_statements_carry_the_balance_over(spark, seed_dir):
    assert rows(reports.loyalty_statements(spark, seed_dir)) == [
        ("A", D(2021, 1, 1), 0, 1370, 1370),
        ("B", D(2021, 1, 1), 0, 940, 940),
        ("B", D(2021, 2, 1), 940, 120, 1060),
    ]


def test_scores(spark, seed_dir):
    assert rows(reports.customer_rfm_scores(spark, seed_dir)) == [
        ("A", D(2021, 1, 11), 4, 76, 2, 2, 4),
        ("B", D(2021, 2, 1), 6, 74, 4, 4, 2),
        ("C", D(2021, 1, 7), 2, 36, 1, 1, 1),
    ]


def test_scores_do_not_depend_on_slices(spark, seed_dir, monkeypatch):
    expected = rows(reports.customer_rfm_scores(spark, seed_dir))
    monkeypatch.setattr(activity, "VALUES_PER_SLICE", 2)
    assert rows(reports.customer_rfm_scores(spark, seed_dir)) == expected


def test_recommended_dishes(spark, seed_dir):
    first, second = rows(reports.dish_recommendations(spark, seed_dir))  # A and B know every dish
    assert first[:4] == ("C", 1, 1, "sushi") and second[:4] == ("C", 2, 2, "curry")
    assert first[4] == pytest.approx(2 / 6**0.5) and second[4] == pytest.approx(2 / 6**0.5)


def test_receipts(spark, seed_dir):
    receipts = {r.order_id: r for r in reports.order_receipts(spark, seed_dir).collect()}
    assert sorted(receipts) == [1, 2, 3, 4, 5, 7, 8, 10]  # 6 and 9 were cancelled
    assert (receipts[10].pizza_count, receipts[10].total) == (2, 26)
    assert receipts[10].receipt == (
        "Meatlovers: $12\nMeatlovers - Exclude BBQ Sauce, Mushrooms - Extra Bacon, Cheese: $14"
    )


def test_active_customers_of_any_range(spark):
    # Made-up visits: one customer comes almost daily, some purchases have no customer.
    rng = random.Random(5)
    start = D(2022, 1, 1)
    visits = [("daily", start + dt.timedelta(d), 1) for d in range(0, 60) if d % 9]
    visits += [(rng.choice([None, *"abcdefgh"]), start + dt.timedelta(rng.randrange(60)), 1) for _ in range(80)]
    gaps = activity.visit_gaps(spark.createDataFrame(visits * 2, "customer_id STRING, order_date DATE, product_id LONG"))
    for first, last in [(0, 0), (0, 59), (9, 9), (10, 17), (30, 45), (58, 70), (70, 80), (5, 4)]:
        a, b = start + dt.timedelta(first), start + dt.timedelta(last)
        expected = len({c for c, day, _ in visits if c is not None and a <= day <= b})
        assert activity.active_customers_between(gaps, a, b).collect()[0][0] == expected

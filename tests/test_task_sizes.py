"""How reports deal their rows out over tasks."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from seed import SEED_ROWS, write_tables
from slicewise.operators import loyalty
from slicewise.plans import reports


@pytest.fixture(scope="module")
def seed_dir(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("sizes")), SEED_ROWS)


@pytest.mark.parametrize(
    "name",
    [
        "sales_rollup",
        "customer_rfm_scores",
        "monthly_member_sales",
        "loyalty_programme_effect",
        "customer_first_item",
    ],
)
def test_tasks_follow_the_number_of_purchases(spark, seed_dir, monkeypatch, capsys, name):
    report = getattr(reports, name)
    expected = sorted(report(spark, seed_dir).collect(), key=str)
    monkeypatch.setattr(loyalty, "ROWS_PER_PARTITION", 5)
    spread = report(spark, seed_dir)
    spread.explain()
    # 15 purchases; each day of a customer is counted only after they are dealt out.
    assert re.search(r"hashpartitioning\(customer_id#\d+, order_date#\d+, 4\)", capsys.readouterr().out)
    assert sorted(spread.collect(), key=str) == expected


def test_rollup_counts_customers_once_per_group(spark):
    from slicewise.operators.programme import sales_rollup

    # Made-up purchases: A becomes a member between two visits, one purchase has no customer.
    day = dt.date
    bought = [("A", day(2022, 1, 3), 1), ("A", day(2022, 1, 20), 1), ("A", day(2022, 2, 1), 2), ("B", day(2022, 1, 5), 2), (None, day(2022, 2, 2), 1)]
    members = spark.createDataFrame([("A", day(2022, 1, 10))], "customer_id STRING, join_date DATE")
    menu = spark.createDataFrame([(1, "soup", 5), (2, "stew", 7)], "product_id LONG, product_name STRING, price INT")
    rows = sales_rollup(spark.createDataFrame(bought, "customer_id STRING, order_date DATE, product_id LONG"), members, menu).collect()
    found = {(r.month_start and r.month_start.month, r.product_id, r.member): (r.items, r.customers) for r in rows}
    for (month, product, flag), (items, customers) in found.items():
        group = [
            c for c, d, p in bought
            if month in (None, d.month) and product in (None, p) and flag in (None, "Y" if c == "A" and d >= day(2022, 1, 10) else "N")
        ]
        assert (items, customers) == (len(group), len({*group} - {None}))
    assert len(found) == len(rows) == 24


def test_recipes_are_read_once_per_pizza(spark, seed_dir, capsys):
    reports.order_line_ingredients_applied(spark, seed_dir).explain()
    above_the_join = capsys.readouterr().out.split("BroadcastHashJoin")[0]
    assert "_plain" in above_the_join and "_recipe" not in above_the_join

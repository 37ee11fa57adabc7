"""Laws that tie reports together, and results that must not depend on partitioning."""

from __future__ import annotations

from collections import Counter

import pytest

from slicewise.operators import deliveries, ingredients, loyalty, orders, pricing
from slicewise.plans import reports
from slicewise.sources.tables import RawTables


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def total(df, col):
    return sum(r[col] for r in df.collect())


def test_line_counts_sum_to_items_ordered(spark, odd_dir):
    n = reports.items_ordered(spark, odd_dir).collect()[0][0]
    changes = reports.customer_change_counts(spark, odd_dir).collect()
    assert sum(r.changed_pizza_count + r.unchanged_pizza_count for r in changes) == n
    assert total(reports.items_by_hour(spark, odd_dir), "total_pizza_count") == n


def test_flagged_prices_sum_to_spend(spark, odd_dir):
    spend = {r.customer_id: r.total_spent for r in reports.customer_total_spend(spark, odd_dir).collect()}
    flagged = {}
    for r in reports.purchase_member_flag(spark, odd_dir).collect():
        flagged[r.customer_id] = flagged.get(r.customer_id, 0) + r.price
    assert flagged == spend


def test_promotion_never_lowers_points(spark, odd_dir):
    base = {r.customer_id: r.total_points for r in reports.loyalty_points(spark, odd_dir).collect()}
    promo = {r.customer_id: r.total_points for r in reports.loyalty_points_with_promo(spark, odd_dir).collect()}
    assert base.keys() == promo.keys()
    assert all(promo[c] >= base[c] for c in base)


def test_revenue_laws(spark, odd_dir):
    plain = {r.runner_id: int(r.earnings[1:]) for r in reports.revenue_by_runner(spark, odd_dir).collect()}
    extras = {r.runner_id: int(r.earnings[1:]) for r in reports.revenue_with_extras(spark, odd_dir).collect()}
    assert all(extras[k] >= plain[k] for k in plain)
    assert reports.total_revenue(spark, odd_dir).collect()[0][0] == sum(plain.values())


def test_signup_counts_sum_to_dated_runners(spark, odd_dir):
    runners = RawTables(spark, odd_dir).runners
    dated = runners.filter("registration_date IS NOT NULL").count()
    assert total(reports.runner_signups_by_week(spark, odd_dir), "registered_runner_count") == dated
    assert total(reports.runner_signups_calendar_weeks(spark, odd_dir), "registered_runner_count") == dated


def test_quality_counts_cover_every_row(spark, odd_dir):
    t = RawTables(spark, odd_dir)
    sizes = {"customer_orders": t.customer_orders.count(), "runner_orders": t.runner_orders.count()}
    per_column = {}
    for r in reports.order_data_quality_report(spark, odd_dir).collect():
        per_column[(r.table_name, r.column_name)] = per_column.get((r.table_name, r.column_name), 0) + r.row_count
    assert len(per_column) == 6
    assert all(count == sizes[table] for (table, _), count in per_column.items())


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_results_do_not_depend_on_partitioning(spark, odd_dir, partitions):
    t = RawTables(spark, odd_dir)
    purchases = t.purchases.repartition(partitions)
    lines = t.customer_orders.repartition(partitions)
    deliveries_raw = t.runner_orders.repartition(partitions)
    checks = [
        (loyalty.customer_first_item(purchases, t.menu), reports.customer_first_item(spark, odd_dir)),
        (loyalty.member_purchase_rank(purchases, t.members, t.menu),
         loyalty.member_purchase_rank(t.purchases, t.members, t.menu)),
        (orders.pizza_customer_profile(lines, deliveries_raw, t.runner_ratings),
         reports.pizza_customer_profile(spark, odd_dir)),
        (deliveries.avg_distance_by_customer(lines, deliveries_raw), reports.avg_distance_by_customer(spark, odd_dir)),
        (pricing.net_revenue(lines, deliveries_raw), reports.net_revenue(spark, odd_dir)),
        (ingredients.ingredient_usage(lines, t.pizza_recipes, t.pizza_toppings),
         ingredients.ingredient_usage(t.customer_orders, t.pizza_recipes, t.pizza_toppings)),
    ]
    for got, want in checks:
        assert bag(got) == bag(want)

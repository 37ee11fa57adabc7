"""Worked examples: every report on small illustrative tables against values computed by hand."""

from __future__ import annotations

import pytest

from seed import SEED_ROWS, write_tables
from slicewise.plans import reports


@pytest.fixture(scope="module")
def seed_dir(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("seed")), SEED_ROWS)


def rows(df, *cols):
    cols = cols or df.columns
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_customer_total_spend(spark, seed_dir):
    assert as_dict(reports.customer_total_spend(spark, seed_dir), "customer_id", "total_spent") == {
        "A": 76, "B": 74, "C": 36,
    }


def test_customer_visit_days(spark, seed_dir):
    assert as_dict(reports.customer_visit_days(spark, seed_dir), "customer_id", "total_days_visited") == {
        "A": 4, "B": 6, "C": 2,
    }


def test_customer_first_item_breaks_ties_by_product(spark, seed_dir):
    assert as_dict(reports.customer_first_item(spark, seed_dir), "customer_id", "product_name") == {
        "A": "sushi", "B": "curry", "C": "ramen",
    }


def test_top_selling_item(spark, seed_dir):
    assert rows(reports.top_selling_item(spark, seed_dir)) == [(3, "ramen", 8)]


def test_customer_favorite_items_keeps_ties(spark, seed_dir):
    got = rows(reports.customer_favorite_items(spark, seed_dir), "customer_id", "product_name", "total_orders")
    assert got == [
        ("A", "ramen", 3), ("B", "curry", 2), ("B", "ramen", 2), ("B", "sushi", 2), ("C", "ramen", 3),
    ]


def test_member_as_of_lookups(spark, seed_dir):
    assert as_dict(reports.first_item_as_member(spark, seed_dir), "customer_id", "product_name") == {
        "A": "curry", "B": "sushi",
    }
    assert as_dict(reports.last_item_before_joining(spark, seed_dir), "customer_id", "product_name") == {
        "A": "sushi", "B": "sushi",
    }


def test_spend_before_joining(spark, seed_dir):
    assert as_dict(reports.spend_before_joining(spark, seed_dir), "customer_id", "total_spent") == {"A": 25, "B": 40}
    got = rows(reports.spend_and_items_before_joining(spark, seed_dir))
    assert got == [("A", 2, 25), ("B", 3, 40)]


def test_points(spark, seed_dir):
    assert as_dict(reports.loyalty_points(spark, seed_dir), "customer_id", "total_points") == {
        "A": 860, "B": 940, "C": 360,
    }
    assert as_dict(reports.loyalty_points_with_promo(spark, seed_dir), "customer_id", "total_points") == {
        "A": 1370, "B": 1060, "C": 360,
    }
    assert as_dict(reports.member_points_at_cutoff(spark, seed_dir), "customer_id", "total_points") == {
        "A": 1370, "B": 820,
    }


def test_purchase_member_flag_and_rank(spark, seed_dir):
    flags = reports.purchase_member_flag(spark, seed_dir).collect()
    assert len(flags) == 15
    assert sum(1 for r in flags if r.customer_id == "A" and r.member == "Y") == 4
    assert sum(1 for r in flags if r.customer_id == "B" and r.member == "Y") == 3
    ranked = reports.member_purchase_rank(spark, seed_dir).collect()
    by_customer = {}
    for r in sorted(ranked, key=lambda r: (r.customer_id, r.order_date, r.ranking or 0)):
        by_customer.setdefault(r.customer_id, []).append(r.ranking)
    assert by_customer == {"A": [None, None, 1, 2, 3, 3], "B": [None, None, None, 1, 2, 3], "C": [None] * 3}


def test_cleaning(spark, seed_dir):
    lines = reports.clean_order_lines(spark, seed_dir).collect()
    assert len(lines) == 14
    assert sum(1 for r in lines if r.exclusions != "") == 5
    assert sum(1 for r in lines if r.extras != "") == 4
    deliveries = reports.clean_deliveries(spark, seed_dir).collect()
    assert len(deliveries) == 10
    sentinel = [r for r in deliveries if r.order_id in (6, 9)]
    assert all(str(r.pickup_time) == "1900-01-01 00:00:00" and r.distance == 0 and r.duration == 0 for r in sentinel)
    assert round(sum(r.distance for r in deliveries), 6) == 145.2
    assert sum(r.duration for r in deliveries) == 184


def test_staging_numbering(spark, seed_dir):
    numbered = reports.build_ingredient_staging(spark, seed_dir).collect()
    assert len(numbered) == 14
    order4 = sorted(r.pizza_num for r in numbered if r.order_id == 4)
    assert order4 == [1, 2, 3]
    order10 = {r.pizza_num: r.exclusions for r in numbered if r.order_id == 10}
    assert order10[1] == ""


def test_recipe_tables(spark, seed_dir):
    recipe = reports.recipe_ingredients(spark, seed_dir).collect()
    assert len(recipe) == 14
    assert sum(1 for r in recipe if r.pizza_id == 1) == 8
    assert as_dict(reports.standard_ingredients(spark, seed_dir), "pizza_id", "ingredients") == {
        1: "Bacon, BBQ Sauce, Beef, Cheese, Chicken, Mushrooms, Pepperoni, Salami",
        2: "Cheese, Mushrooms, Onions, Peppers, Tomatoes, Tomato Sauce",
    }


def test_line_splits(spark, seed_dir):
    excl = reports.line_exclusions(spark, seed_dir).collect()
    assert sorted(r.topping_name for r in excl) == ["BBQ Sauce", "Cheese", "Cheese", "Cheese", "Cheese", "Mushrooms"]
    extras = reports.line_extras(spark, seed_dir).collect()
    assert sorted(r.topping_name for r in extras) == ["Bacon", "Bacon", "Bacon", "Bacon", "Cheese", "Chicken"]
    lists = reports.line_exclusion_list(spark, seed_dir).collect()
    assert len(lists) == 14 and sum(1 for r in lists if r.exclusions is None) == 9
    assert "BBQ Sauce, Mushrooms" in {r.exclusions for r in lists if r.order_id == 10}
    extra_rows = reports.line_extra_list(spark, seed_dir).collect()
    assert len(extra_rows) == 16 and sum(1 for r in extra_rows if r.extras is None) == 10


def test_order_metrics(spark, seed_dir):
    assert reports.items_ordered(spark, seed_dir).collect()[0][0] == 14
    assert reports.unique_orders(spark, seed_dir).collect()[0][0] == 10
    assert as_dict(reports.successful_orders_by_runner(spark, seed_dir), "runner_id", "successful_order_count") == {
        1: 4, 2: 3, 3: 1,
    }
    assert as_dict(reports.items_by_type(spark, seed_dir), "pizza_name", "order_count") == {
        "Meatlovers": 10, "Vegetarian": 4,
    }
    assert rows(reports.customer_item_mix(spark, seed_dir)) == [
        (101, 2, 1), (102, 2, 1), (103, 3, 1), (104, 3, 0), (105, 0, 1),
    ]
    assert rows(reports.largest_orders(spark, seed_dir)) == [(4, 3)]
    assert rows(reports.customer_change_counts(spark, seed_dir)) == [
        (101, 0, 3), (102, 0, 3), (103, 4, 0), (104, 2, 1), (105, 1, 0),
    ]
    assert reports.items_with_both_changes(spark, seed_dir).collect()[0][0] == 2
    assert as_dict(reports.items_by_hour(spark, seed_dir), "hour_num", "total_pizza_count") == {
        11: 1, 13: 3, 18: 3, 19: 1, 21: 3, 23: 3,
    }
    assert as_dict(reports.orders_by_weekday(spark, seed_dir), "week_day", "order_count") == {
        "Wednesday": 5, "Thursday": 2, "Friday": 1, "Saturday": 2,
    }


def test_delivered_variants(spark, seed_dir):
    assert as_dict(reports.delivered_items_by_type(spark, seed_dir), "pizza_name", "order_count") == {
        "Meatlovers": 9, "Vegetarian": 3,
    }
    got = rows(reports.delivered_change_counts(spark, seed_dir))
    assert (101, 0, 2) in got and (103, 3, 0) in got


def test_runner_reports(spark, seed_dir):
    assert rows(reports.runner_signups_by_week(spark, seed_dir)) == [(1, 2), (2, 1), (3, 1)]
    assert as_dict(reports.avg_pickup_minutes(spark, seed_dir), "runner_id", "average_pickup_minutes") == {
        1: 14, 2: 20, 3: 10,
    }
    assert as_dict(reports.prep_time_by_order_size(spark, seed_dir), "pizza_count", "average_prep_minutes") == {
        1: 12, 2: 18, 3: 30,
    }
    assert as_dict(reports.avg_distance_by_customer(spark, seed_dir), "customer_id", "average_distance") == {
        101: 20.0, 102: 16.73, 103: 23.4, 104: 10.0, 105: 25.0,
    }
    assert as_dict(reports.avg_distance_per_order(spark, seed_dir), "customer_id", "average_distance")[102] == 18.4
    assert reports.delivery_time_spread(spark, seed_dir).collect()[0][0] == 30.0
    speeds = {r.order_id: (r.duration_hour, r.average_speed_kmh) for r in reports.delivery_speed(spark, seed_dir).collect()}
    assert speeds == {
        1: (0.53, 37.5), 2: (0.45, 44.44), 3: (0.33, 40.2), 4: (0.67, 35.1),
        5: (0.25, 40.0), 7: (0.42, 60.0), 8: (0.25, 93.6), 10: (0.17, 60.0),
    }
    assert as_dict(reports.runner_success_rate(spark, seed_dir), "runner_id", "success_pct") == {
        1: 100.0, 2: 75.0, 3: 50.0,
    }


def test_ingredient_reports(spark, seed_dir):
    assert rows(reports.top_extra(spark, seed_dir)) == [("Bacon", 4)]
    assert rows(reports.top_exclusion(spark, seed_dir)) == [("Cheese", 4)]
    labels = reports.order_line_labels(spark, seed_dir).collect()
    assert len(labels) == 16
    assert {r.order_name for r in labels if r.order_id == 9} == {
        "Meatlovers - Exclude Cheese - Extra Bacon",
        "Meatlovers - Exclude Cheese - Extra Chicken",
    }
    merged = reports.merged_order_line_labels(spark, seed_dir).collect()
    assert len(merged) == 14
    assert [r.order_name for r in merged if r.order_id == 9] == ["Meatlovers - Exclude Cheese - Extra Bacon, Chicken"]
    lists = {r.order_id: r.ingredient_list for r in reports.order_line_ingredients(spark, seed_dir).collect()}
    assert lists[9] == "Meatlovers - 2xBacon, BBQ Sauce, Beef, Cheese, 2xChicken, Mushrooms, Pepperoni, Salami"
    assert lists[7] == "Vegetarian - Cheese, Mushrooms, Onions, Peppers, Tomato Sauce, Tomatoes"
    usage = as_dict(reports.ingredient_usage(spark, seed_dir), "topping_name", "frequency")
    assert usage["Cheese"] == 15 and usage["Mushrooms"] == 14 and usage["Bacon"] == 13 and usage["Chicken"] == 11
    assert usage["Onions"] == 4 and usage["Salami"] == 10
    applied = {r.order_id: r.ingredient_list for r in reports.order_line_ingredients_applied(spark, seed_dir).collect()}
    assert applied[9] == "Meatlovers: 2xBacon, BBQ Sauce, Beef, 2xChicken, Mushrooms, Pepperoni, Salami"
    assert applied[7] == "Vegetarian: Bacon, Cheese, Mushrooms, Onions, Peppers, Tomato Sauce, Tomatoes"
    delivered = as_dict(reports.ingredient_usage_applied(spark, seed_dir), "topping_name", "frequency")
    assert delivered["Bacon"] == 12 and delivered["Mushrooms"] == 11 and delivered["Cheese"] == 10


def test_pricing(spark, seed_dir):
    assert as_dict(reports.revenue_by_runner(spark, seed_dir), "runner_id", "earnings") == {
        1: "$70", 2: "$56", 3: "$12",
    }
    assert as_dict(reports.revenue_with_extras(spark, seed_dir), "runner_id", "earnings") == {
        1: "$72", 2: "$57", 3: "$13",
    }
    assert reports.total_revenue(spark, seed_dir).collect()[0][0] == 138
    assert sum(as_dict(reports.revenue_per_extra(spark, seed_dir), "runner_id", "earnings").values()) == 142
    assert reports.net_revenue(spark, seed_dir).collect()[0][0] == 94.44
    ratings = reports.load_runner_ratings(spark, seed_dir).collect()
    assert len(ratings) == 8 and sum(r.rating for r in ratings) == 34
    assert sum(1 for r in ratings if r.review is None) == 2


def test_delivery_report(spark, seed_dir):
    report = reports.delivery_report(spark, seed_dir).collect()
    assert len(report) == 8
    got = {r.order_id: (r.pickup_minutes, r.pizza_count) for r in report}
    assert got == {1: (10, 1), 2: (10, 1), 3: (21, 2), 4: (30, 3), 5: (10, 1), 7: (10, 1), 8: (21, 1), 10: (16, 2)}
    assert {r.order_id for r in report if r.review == ""} == {2, 5}
    refreshed = reports.delivery_report_refresh(spark, seed_dir).collect()
    assert sorted(map(tuple, refreshed)) == sorted(map(tuple, report))


def test_catalogue_upsert(spark, seed_dir):
    first = rows(reports.upsert_all_toppings_item(spark, seed_dir))
    assert len(first) == 3
    assert first[2] == (3, "Supreme", "1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12")

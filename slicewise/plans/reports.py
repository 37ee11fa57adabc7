"""Ready-to-run reports: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding one ``<table>.parquet`` per raw table. These
functions only wire the raw tables (read with explicit schemas) into the
operators and jobs; all the logic lives in :mod:`slicewise.operators`,
:mod:`slicewise.plans.jobs` and :mod:`slicewise.streaming.jobs`.

Jobs that write tables put them in the session's table store
(:func:`slicewise.sources.store.store_root`); streaming jobs keep one
checkpoint per source folder there, so running one again resumes where it
stopped instead of reading everything twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from slicewise.operators import (
    activity,
    approx,
    arrivals,
    baskets,
    cleaning,
    deliveries,
    ingredients,
    loyalty,
    orders,
    pricing,
    programme,
    quality,
    trends,
)
from slicewise.plans import jobs
from slicewise.sources.schemas import CLEAN_DELIVERIES_SCHEMA, CLEAN_ORDER_LINES_SCHEMA
from slicewise.sources.store import read_current, source_tag, table_location
from slicewise.sources.tables import RawTables, read_raw_stream
from slicewise.streaming import jobs as streams


# --- restaurant loyalty -----------------------------------------------------

def customer_total_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total menu price of each customer's purchases (off-menu products ignored)."""
    t = RawTables(spark, data_dir)
    return loyalty.customer_total_spend(t.purchases, t.menu)


def customer_visit_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct purchase days per customer."""
    t = RawTables(spark, data_dir)
    return loyalty.customer_visit_days(t.purchases)


def customer_first_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's first item: earliest date, then smallest product id."""
    t = RawTables(spark, data_dir)
    return loyalty.customer_first_item(t.purchases, t.menu)


def top_selling_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``k`` most purchased menu items; ties go to the smaller product id."""
    t = RawTables(spark, data_dir)
    return loyalty.top_selling_item(t.purchases, t.menu)


def customer_favorite_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's most purchased products, all ties kept, menu items only."""
    t = RawTables(spark, data_dir)
    return loyalty.customer_favorite_items(t.purchases, t.menu)


def first_item_as_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's first item bought on or after joining (as-of lookup forward)."""
    t = RawTables(spark, data_dir)
    return loyalty.first_item_as_member(t.purchases, t.members, t.menu)


def last_item_before_joining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's last item bought strictly before joining (as-of lookup backward)."""
    t = RawTables(spark, data_dir)
    return loyalty.last_item_before_joining(t.purchases, t.members, t.menu)


def spend_before_joining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's spend on menu items strictly before joining; members with none are absent."""
    t = RawTables(spark, data_dir)
    return loyalty.spend_before_joining(t.purchases, t.members, t.menu)


def spend_and_items_before_joining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's item count and spend strictly before joining."""
    t = RawTables(spark, data_dir)
    return loyalty.spend_and_items_before_joining(t.purchases, t.members, t.menu)


def loyalty_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points per customer: price x ``rate``, times ``multiplier`` for the bonus dishes."""
    t = RawTables(spark, data_dir)
    return loyalty.loyalty_points(t.purchases, t.menu)


def loyalty_points_with_promo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points where everything earns ``multiplier`` x from the join date to ``promo_days`` later."""
    t = RawTables(spark, data_dir)
    return loyalty.loyalty_points_with_promo(t.purchases, t.members, t.menu)


def member_points_at_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members' points up to ``as_of``, everything doubled for ``promo_days`` days from joining."""
    t = RawTables(spark, data_dir)
    return loyalty.member_points_at_cutoff(t.purchases, t.members, t.menu)


def monthly_member_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and member flag: items, revenue and distinct customers."""
    t = RawTables(spark, data_dir)
    return loyalty.monthly_member_sales(t.purchases, t.members, t.menu)


def customer_loyalty_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer: purchases, spend, visit days, points, join date, first/last date, member spend."""
    t = RawTables(spark, data_dir)
    return loyalty.customer_loyalty_profile(t.purchases, t.members, t.menu)


def customer_retention_by_join_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loyalty cohorts: per join month and months since joining, how many members bought."""
    t = RawTables(spark, data_dir)
    return loyalty.customer_retention_by_join_month(t.purchases, t.members)


def loyalty_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each member's monthly points statements: opening balance, points earned, closing balance."""
    t = RawTables(spark, data_dir)
    return jobs.write_loyalty_statements(t.purchases, t.members, t.menu, table_location(spark, "loyalty_statements"))


def active_customers_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of different customers in the day, week, month and year up to each date."""
    return jobs.count_active_customers(RawTables(spark, data_dir).purchases, table_location(spark, "visit_gaps"))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer scored from 1 to 5 on how recently, how often and for how much they bought."""
    t = RawTables(spark, data_dir)
    return activity.customer_rfm_scores(t.purchases, t.menu)


def dish_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each customer, the three dishes they never bought that are most like those they buy."""
    t = RawTables(spark, data_dir)
    return baskets.dish_recommendations(t.purchases, t.menu)


# --- order metrics --------------------------------------------------------

def items_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of order lines (pizzas), whatever their state. 0 on an empty table."""
    return orders.items_ordered(RawTables(spark, data_dir).customer_orders)


def unique_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct non-null order ids."""
    return orders.unique_orders(RawTables(spark, data_dir).customer_orders)


def successful_orders_by_runner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw delivery rows per runner whose cancellation does not end in ' cancellation'."""
    return orders.successful_orders_by_runner(RawTables(spark, data_dir).runner_orders)


def items_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per named pizza type, cancelled orders included."""
    t = RawTables(spark, data_dir)
    return orders.items_by_type(t.customer_orders, t.pizza_names)


def customer_item_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, lines of pizza 1 and of pizza 2 side by side (a two-value pivot)."""
    return orders.customer_item_mix(RawTables(spark, data_dir).customer_orders)


def largest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with the most lines, every tie kept."""
    return orders.largest_orders(RawTables(spark, data_dir).customer_orders)


def customer_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, lines with any exclusion or extra against lines with none."""
    return orders.customer_change_counts(RawTables(spark, data_dir).customer_orders)


def items_with_both_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with both an exclusion and an extra. NULL on an empty table."""
    return orders.items_with_both_changes(RawTables(spark, data_dir).customer_orders)


def largest_delivered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders with the most lines, every tie kept."""
    t = RawTables(spark, data_dir)
    return orders.largest_delivered_orders(t.customer_orders, t.runner_orders)


def delivered_items_with_both_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of delivered orders with both an exclusion and an extra."""
    t = RawTables(spark, data_dir)
    return orders.delivered_items_with_both_changes(t.customer_orders, t.runner_orders)


def items_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per hour of day of the recorded order time; empty hours absent."""
    return orders.items_by_hour(RawTables(spark, data_dir).customer_orders)


def orders_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders per full English weekday name of the order time."""
    return orders.orders_by_weekday(RawTables(spark, data_dir).customer_orders)


def delivered_items_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of delivered orders per named pizza type."""
    t = RawTables(spark, data_dir)
    return orders.delivered_items_by_type(t.customer_orders, t.runner_orders, t.pizza_names)


def delivered_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, changed against unchanged lines of delivered orders."""
    t = RawTables(spark, data_dir)
    return orders.delivered_change_counts(t.customer_orders, t.runner_orders)


def daily_operations_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order day: orders, pizzas, delivered and cancelled orders, delivered revenue."""
    t = RawTables(spark, data_dir)
    return orders.daily_operations_summary(t.customer_orders, t.runner_orders)


def pizza_customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ordering customer: orders, pizzas, changes, delivered and cancelled orders, rating, dates."""
    t = RawTables(spark, data_dir)
    return orders.pizza_customer_profile(t.customer_orders, t.runner_orders, t.runner_ratings)


def repeat_order_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ordering customer: orders, median and 90th-percentile days between consecutive orders."""
    return orders.repeat_order_intervals(RawTables(spark, data_dir).customer_orders)


# --- runner and delivery performance ---------------------------------------

def runner_signups_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign-ups per ``days``-day bucket from ``origin``; non-empty buckets numbered 1, 2, ..."""
    return deliveries.runner_signups_by_week(RawTables(spark, data_dir).runners)


def runner_signups_calendar_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign-ups per calendar week from ``origin`` (week 1 starts on it), empty weeks kept as 0."""
    return deliveries.runner_signups_calendar_weeks(RawTables(spark, data_dir).runners)


def avg_pickup_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per runner, whole minutes from order to pickup averaged over orders, truncated toward zero."""
    t = RawTables(spark, data_dir)
    return deliveries.avg_pickup_minutes(t.customer_orders, t.runner_orders)


def prep_time_by_order_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average whole minutes from order to pickup by number of pizzas in the order (truncated)."""
    t = RawTables(spark, data_dir)
    return deliveries.prep_time_by_order_size(t.customer_orders, t.runner_orders)


def avg_distance_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean delivery distance per customer where a trip counts once per pizza (line-weighted)."""
    t = RawTables(spark, data_dir)
    return deliveries.avg_distance_by_customer(t.customer_orders, t.runner_orders)


def avg_distance_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean delivery distance per customer counting each delivered order (delivery row) once."""
    t = RawTables(spark, data_dir)
    return deliveries.avg_distance_per_order(t.customer_orders, t.runner_orders)


def delivery_time_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest minus shortest recorded (non-zero) duration, in minutes; NULL if none."""
    return deliveries.delivery_time_spread(RawTables(spark, data_dir).runner_orders)


def delivery_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct delivery with a duration: hours and km/h, both rounded to 2 places."""
    return deliveries.delivery_speed(RawTables(spark, data_dir).runner_orders)


def runner_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per runner, percentage of distinct delivery rows with a recorded distance."""
    return deliveries.runner_success_rate(RawTables(spark, data_dir).runner_orders)


def runner_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per runner: registration, assignments, success rate, pickup, speed, revenue, rating."""
    t = RawTables(spark, data_dir)
    return deliveries.runner_scorecard(t.runners, t.customer_orders, t.runner_orders, t.runner_ratings)


def runner_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per runner and order day: assigned and delivered orders, delivered km and busy minutes."""
    t = RawTables(spark, data_dir)
    return deliveries.runner_daily_load(t.customer_orders, t.runner_orders)


# --- pricing and ratings ----------------------------------------------------

def revenue_by_runner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncancelled revenue per runner as dollar text such as '$70'."""
    t = RawTables(spark, data_dir)
    return pricing.revenue_by_runner(t.customer_orders, t.runner_orders)


def revenue_with_extras(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`revenue_by_runner` plus :func:`extras_character_fee` per line, as dollar text."""
    t = RawTables(spark, data_dir)
    return pricing.revenue_with_extras(t.customer_orders, t.runner_orders)


def revenue_per_extra(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runner revenue with ``extra_fee`` per listed extra (every non-empty token counts), as numbers."""
    t = RawTables(spark, data_dir)
    return pricing.revenue_per_extra(t.customer_orders, t.runner_orders)


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company-wide uncancelled revenue as one number; 0 when nothing qualifies."""
    t = RawTables(spark, data_dir)
    return pricing.total_revenue(t.customer_orders, t.runner_orders)


def net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue minus ``pay_per_km`` per km, over uncancelled delivery rows whose order has lines."""
    t = RawTables(spark, data_dir)
    return pricing.net_revenue(t.customer_orders, t.runner_orders)


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per uncancelled delivery, rating of its order and customer/order-time of its lines."""
    t = RawTables(spark, data_dir)
    return pricing.delivery_report(t.customer_orders, t.runner_orders, t.runner_ratings)


# --- ingredients --------------------------------------------------------------

def _cleaned_lines(t: RawTables) -> DataFrame:
    return cleaning.clean_order_lines(t.customer_orders)


def _numbered_lines(t: RawTables) -> DataFrame:
    """Cleaned order lines numbered within each order."""
    return cleaning.number_order_lines(_cleaned_lines(t))


def recipe_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """One named row per topping id listed in each recipe; repeats kept, unknown ids dropped."""
    t = RawTables(spark, data_dir)
    return ingredients.recipe_ingredients(t.pizza_recipes, t.pizza_toppings)


def standard_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each recipe's topping names joined by ', ' in ascending topping id order."""
    t = RawTables(spark, data_dir)
    return ingredients.standard_ingredients(ingredients.recipe_ingredients(t.pizza_recipes, t.pizza_toppings))


def line_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each numbered line's distinct known excluded toppings, one named row each."""
    t = RawTables(spark, data_dir)
    return ingredients.line_exclusions(_numbered_lines(t), t.pizza_toppings)


def line_extras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each numbered line's distinct known extra toppings, one named row each."""
    t = RawTables(spark, data_dir)
    return ingredients.line_extras(_numbered_lines(t), t.pizza_toppings)


def line_exclusion_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per numbered line: its known excluded topping names (id order) or NULL."""
    t = RawTables(spark, data_dir)
    return ingredients.line_exclusion_list(_numbered_lines(t), t.pizza_toppings)


def line_extra_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per numbered line and known extra (id and name); one NULL row for a line without."""
    t = RawTables(spark, data_dir)
    return ingredients.line_extra_list(_numbered_lines(t), t.pizza_toppings)


def order_line_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """'Name - Exclude A, B - Extra C' per named line and known extra (one row per extra)."""
    t = RawTables(spark, data_dir)
    return ingredients.order_line_labels(_numbered_lines(t), t.pizza_toppings, t.pizza_names)


def merged_order_line_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One label per named line listing all its known exclusions and all its known extras."""
    t = RawTables(spark, data_dir)
    return ingredients.merged_order_line_labels(
        _numbered_lines(t), t.pizza_toppings, t.pizza_names
    )


def order_line_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per named line: 'Name - 2xBacon, Beef, ...' from the recipe plus known extras in it."""
    t = RawTables(spark, data_dir)
    return ingredients.order_line_ingredients(
        _numbered_lines(t), t.pizza_recipes, t.pizza_toppings, t.pizza_names
    )


def order_line_ingredients_applied(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per named line: 'Name: 2xBacon, Beef, ...' after removing exclusions and adding extras."""
    t = RawTables(spark, data_dir)
    return ingredients.order_line_ingredients_applied(
        _numbered_lines(t), t.pizza_recipes, t.pizza_toppings, t.pizza_names
    )


def ingredient_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total recipe-based quantity per topping over all lines, most used first."""
    t = RawTables(spark, data_dir)
    return ingredients.ingredient_usage(cleaning.clean_order_lines(t.customer_orders), t.pizza_recipes, t.pizza_toppings)


def ingredient_usage_applied(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total quantity per topping used in delivered pizzas after applying exclusions and extras."""
    t = RawTables(spark, data_dir)
    delivered = cleaning.delivered_order_ids(cleaning.clean_deliveries(t.runner_orders))
    return ingredients.ingredient_usage_applied(
        cleaning.clean_order_lines(t.customer_orders), delivered, t.pizza_recipes, t.pizza_toppings
    )


def topping_demand_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order day and topping: quantity needed for that day's pizzas after changes."""
    t = RawTables(spark, data_dir)
    return ingredients.topping_demand_by_day(
        cleaning.clean_order_lines(t.customer_orders), t.pizza_recipes, t.pizza_toppings
    )


def top_extra(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``k`` most added known toppings (a repeat within one list counts twice)."""
    t = RawTables(spark, data_dir)
    return ingredients.top_extra(t.customer_orders, t.pizza_toppings)


def top_exclusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``k`` most excluded known toppings (a repeat within one list counts twice)."""
    t = RawTables(spark, data_dir)
    return ingredients.top_exclusion(t.customer_orders, t.pizza_toppings)


# --- planning -----------------------------------------------------------------

def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source table and event day: rows, rows that came after later events, and the largest lateness."""
    return arrivals.late_arrival_report(RawTables(spark, data_dir).arrivals)


def peak_concurrent_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the most deliveries under way at once and when that number was first reached."""
    return deliveries.peak_concurrent_deliveries(RawTables(spark, data_dir).runner_orders)


def runner_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each runner's deliveries grouped into shifts that long breaks separate."""
    return deliveries.runner_shifts(RawTables(spark, data_dir).runner_orders)


def dishes_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of dishes bought on the same visit, and how much more often than by chance."""
    t = RawTables(spark, data_dir)
    return baskets.dishes_bought_together(t.purchases, t.menu)


def loyalty_programme_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members' visits and spending in the 90 days before and after joining, per join month."""
    t = RawTables(spark, data_dir)
    return programme.loyalty_programme_effect(t.purchases, t.members, t.menu)


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales by month, dish and membership, with every subtotal and the grand total."""
    t = RawTables(spark, data_dir)
    return programme.sales_rollup(t.purchases, t.members, t.menu)


# --- data quality, approximations and trend models ---------------------------

def order_data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per table, column and status of the raw change lists and delivery fields."""
    t = RawTables(spark, data_dir)
    return quality.order_data_quality_report(t.customer_orders, t.runner_orders)


def approx_daily_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order day, estimated distinct ordering customers (HLL sketch of 2**``lg_k`` buckets)."""
    return approx.approx_daily_unique_customers(RawTables(spark, data_dir).customer_orders)


def approx_unique_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct non-null order ids (HLL sketch of 2**``lg_k`` buckets)."""
    return approx.approx_unique_orders(RawTables(spark, data_dir).customer_orders)


def approx_delivery_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per runner, the number of distinct timed deliveries and approximate duration quantiles."""
    return approx.approx_delivery_duration_quantiles(RawTables(spark, data_dir).runner_orders)


def approx_top_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts holding more than ``share`` of all order lines, with estimated line counts."""
    return approx.approx_top_accounts(RawTables(spark, data_dir).customer_orders)


def prep_time_trend_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS line of minutes-to-pickup against pizzas in the order: n, slope, intercept, r2."""
    t = RawTables(spark, data_dir)
    return trends.prep_time_trend_model(t.customer_orders, t.runner_orders)


def speed_distance_trend_by_runner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per runner, OLS line of speed (km/h) against distance (km) over distinct moving deliveries."""
    return trends.speed_distance_trend_by_runner(RawTables(spark, data_dir).runner_orders)


# --- jobs that write tables (into the session's table store) -----------------

def purchase_member_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the flagged purchases as CSV for staff and returns the rows as written."""
    t = RawTables(spark, data_dir)
    return jobs.publish_browsable(
        spark,
        loyalty.purchase_member_flag(t.purchases, t.members, t.menu),
        table_location(spark, "browse", "purchase_member_flag"),
        "customer_id STRING, order_date DATE, product_name STRING, price INT, member STRING",
    )


def member_purchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the ranked purchases as CSV for staff and returns the rows as written."""
    t = RawTables(spark, data_dir)
    return jobs.publish_browsable(
        spark,
        loyalty.member_purchase_rank(t.purchases, t.members, t.menu),
        table_location(spark, "browse", "member_purchase_rank"),
        "customer_id STRING, order_date DATE, product_name STRING, price INT, member STRING, ranking INT",
    )


def clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw order lines and replace the table at ``path``; returns the stored rows."""
    t = RawTables(spark, data_dir)
    return jobs.write_clean_order_lines(spark, t.customer_orders, table_location(spark, "clean_order_lines"))


def clean_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw deliveries into the stored clean table; unparseable rows go, unchanged, to the quarantine."""
    t = RawTables(spark, data_dir)
    return jobs.write_clean_deliveries(
        spark,
        t.runner_orders,
        table_location(spark, "clean_deliveries"),
        table_location(spark, "delivery_quarantine"),
    )


def build_ingredient_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ingredient staging tables under ``out_dir`` and return the numbered lines."""
    t = RawTables(spark, data_dir)
    return jobs.build_ingredient_staging(
        spark, t.customer_orders, t.pizza_recipes, t.pizza_toppings, table_location(spark, "staging")
    )


def load_runner_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the typed ratings table at ``path`` with ``runner_ratings``; return it as stored."""
    t = RawTables(spark, data_dir)
    return jobs.load_runner_ratings(spark, t.runner_ratings, table_location(spark, "runner_ratings"))


def upsert_all_toppings_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace or insert pizza ``new_id`` whose recipe lists every topping of the other recipes."""
    t = RawTables(spark, data_dir)
    return jobs.upsert_catalog_item(
        spark,
        t.pizza_names,
        t.pizza_recipes,
        table_location(spark, "catalog", "pizza_names"),
        table_location(spark, "catalog", "pizza_recipes"),
    )


def delivery_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nightly job: clean and store lines and deliveries, then build, store and return the delivery report."""
    t = RawTables(spark, data_dir)
    return jobs.delivery_report_refresh(
        spark, t.customer_orders, t.runner_orders, t.runner_ratings, table_location(spark, "nightly")
    )


def order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table of orders whose lines, deliveries and ratings don't fit together, one row per issue."""
    t = RawTables(spark, data_dir)
    return jobs.reconcile_orders(
        t.customer_orders, t.runner_orders, t.runner_ratings, table_location(spark, "order_issues")
    )


def order_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an itemised receipt for every order with a delivery that wasn't cancelled."""
    t = RawTables(spark, data_dir)
    return jobs.write_order_receipts(
        t.customer_orders, t.runner_orders, t.pizza_names, t.pizza_toppings, table_location(spark, "order_receipts")
    )


# --- streaming jobs, run until caught up with the data folder -------------------

def _stream_dir(spark: SparkSession, name: str, data_dir: str, *tables: str) -> str:
    tags = [source_tag(spark, os.path.join(data_dir, f"{table}.parquet")) for table in tables]
    return table_location(spark, "streams", name, "-".join(tags))


def stream_clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append cleaned order lines (missing change lists set to '') to the table at ``table_path``."""
    base = _stream_dir(spark, "clean_order_lines", data_dir, "customer_orders")
    q = streams.stream_clean_order_lines(
        read_raw_stream(spark, data_dir, "customer_orders"), f"{base}/table", f"{base}/checkpoint"
    )
    streams.run_to_end(q)
    return spark.read.schema(CLEAN_ORDER_LINES_SCHEMA).parquet(f"{base}/table")


def stream_clean_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append parsed deliveries to ``table_path`` and unparseable raw rows to ``quarantine_path``."""
    base = _stream_dir(spark, "clean_deliveries", data_dir, "runner_orders")
    qs = streams.stream_clean_deliveries(
        read_raw_stream(spark, data_dir, "runner_orders"), f"{base}/table", f"{base}/quarantine", f"{base}/checkpoint"
    )
    streams.run_to_end(*qs)
    return spark.read.schema(CLEAN_DELIVERIES_SCHEMA).parquet(f"{base}/table")


def merge_delivery_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert arriving deliveries, cleaned, into a table keyed by ``order_id``."""
    base = _stream_dir(spark, "merge_delivery_updates", data_dir, "runner_orders")
    qs = streams.merge_delivery_updates(
        read_raw_stream(spark, data_dir, "runner_orders"), f"{base}/table", f"{base}/quarantine", f"{base}/checkpoint"
    )
    streams.run_to_end(*qs)
    return read_current(spark, f"{base}/table", ["order_id"]).select(*cleaning.DELIVERY_COLUMNS)


def stream_loyalty_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep a running points balance per customer as purchases arrive."""
    base = _stream_dir(spark, "loyalty_points", data_dir, "purchases")
    q = streams.stream_loyalty_points(
        read_raw_stream(spark, data_dir, "purchases"), RawTables(spark, data_dir).menu, f"{base}/table", f"{base}/checkpoint"
    )
    streams.run_to_end(q)
    return read_current(spark, f"{base}/table", ["customer_id"]).select("customer_id", "total_points")


def stream_runner_delivery_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-runner assigned and delivered counts and delivered km, re-sent rows counted once."""
    base = _stream_dir(spark, "runner_delivery_totals", data_dir, "runner_orders")
    qs = streams.stream_runner_delivery_totals(
        read_raw_stream(spark, data_dir, "runner_orders"), f"{base}/table", f"{base}/quarantine", f"{base}/checkpoint"
    )
    streams.run_to_end(*qs)
    totals = read_current(spark, f"{base}/table", ["runner_id"])
    return totals.select("runner_id", "assigned_orders", "delivered_orders", "total_km")


def stream_hourly_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pizzas and distinct orders per one-hour window of order time, late lines included."""
    base = _stream_dir(spark, "hourly_order_counts", data_dir, "customer_orders")
    qs = streams.stream_hourly_order_counts(
        read_raw_stream(spark, data_dir, "customer_orders"), f"{base}/table", f"{base}/checkpoint"
    )
    streams.run_to_end(*qs)
    return streams.read_hourly_order_counts(spark, f"{base}/table")


def stream_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live pizza count, order time and status of every order, whichever of its records comes first."""
    base = _stream_dir(spark, "order_status", data_dir, "customer_orders", "runner_orders")
    qs = streams.stream_order_status(
        read_raw_stream(spark, data_dir, "customer_orders"),
        read_raw_stream(spark, data_dir, "runner_orders"),
        f"{base}/table",
        f"{base}/quarantine",
        f"{base}/checkpoint",
    )
    streams.run_to_end(*qs)
    return read_current(spark, f"{base}/table", ["order_id"]).select("order_id", "pizza_count", "order_time", "status")

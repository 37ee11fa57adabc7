"""Jobs that write tables: cleaning, staging, ratings load, catalogue upsert, nightly report.

Every job takes input DataFrames and output paths, writes a new version of
each table (a rerun leaves one complete current version, never two copies)
and returns what it wrote, read back from storage. When a job's
later steps depend on an earlier table, they read the written table, which
both cuts the plan's lineage and guarantees that all tables share the same
values (for example one line numbering for every staging table).
"""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from slicewise.operators import activity, catalog, cleaning, ingredients, loyalty, pricing, quality, receipts
from slicewise.sources.store import new_version, replace_table

# How browsable CSV files spell NULL.
NULL_MARKER = "\\N"


def run_together(*steps: Callable[[], object]) -> list[object]:
    """Run independent steps as concurrent Spark jobs and return their results in order.

    Each step is submitted from its own driver thread, so the scheduler can
    run their stages side by side; the first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(steps))) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


def write_clean_order_lines(spark: SparkSession, customer_orders: DataFrame, path: str) -> DataFrame:
    """Clean raw order lines and replace the table at ``path``; returns the stored rows."""
    return replace_table(cleaning.clean_order_lines(customer_orders), path)


def write_clean_deliveries(
    spark: SparkSession, runner_orders: DataFrame, path: str, quarantine_path: str
) -> DataFrame:
    """Parse raw deliveries into the table at ``path``; unparseable rows go, unchanged,
    to ``quarantine_path``. Both tables are replaced; returns the stored clean rows.

    The writes run as concurrent jobs that each parse the rows as they read them.
    """
    clean, _ = run_together(
        lambda: replace_table(cleaning.clean_deliveries(runner_orders), path),
        lambda: replace_table(cleaning.quarantined_deliveries(runner_orders), quarantine_path),
    )
    return clean


def build_ingredient_staging(
    spark: SparkSession,
    customer_orders: DataFrame,
    pizza_recipes: DataFrame,
    pizza_toppings: DataFrame,
    out_dir: str,
) -> DataFrame:
    """Write the ingredient staging tables under ``out_dir`` and return the numbered lines.

    Tables: ``numbered_lines``, ``recipe_ingredients``, ``line_exclusions``,
    ``line_exclusion_list``, ``line_extras``, ``line_extra_list``. The numbered
    lines are written first and every other table is derived from the stored
    copy, so all of them share one line numbering; those five tables are
    written as concurrent jobs.
    """
    numbered = cleaning.number_order_lines(cleaning.clean_order_lines(customer_orders)).select(
        *cleaning.NUMBERED_LINE_COLUMNS
    )
    stored = replace_table(numbered, os.path.join(out_dir, "numbered_lines"))
    tables = {
        "recipe_ingredients": ingredients.recipe_ingredients(pizza_recipes, pizza_toppings),
        "line_exclusions": ingredients.line_exclusions(stored, pizza_toppings),
        "line_exclusion_list": ingredients.line_exclusion_list(stored, pizza_toppings),
        "line_extras": ingredients.line_extras(stored, pizza_toppings),
        "line_extra_list": ingredients.line_extra_list(stored, pizza_toppings),
    }
    run_together(
        *[lambda df=df, name=name: replace_table(df, os.path.join(out_dir, name)) for name, df in tables.items()]
    )
    return stored


def load_runner_ratings(spark: SparkSession, runner_ratings: DataFrame, path: str) -> DataFrame:
    """Replace the typed ratings table at ``path`` with ``runner_ratings``; return it as stored.

    Values are kept as given: ratings outside 1-5, NULLs and any review text.
    """
    typed = runner_ratings.selectExpr(
        "CAST(order_id AS BIGINT) AS order_id", "CAST(rating AS INT) AS rating", "CAST(review AS STRING) AS review"
    )
    return replace_table(typed, path)


def upsert_catalog_item(
    spark: SparkSession,
    pizza_names: DataFrame,
    pizza_recipes: DataFrame,
    names_path: str,
    recipes_path: str,
    new_id: int = 3,
    new_name: str = "Supreme",
) -> DataFrame:
    """Replace or insert pizza ``new_id`` whose recipe lists every topping of the other recipes.

    The stored names and recipes tables at the two paths are replaced by the
    updated catalogue; the inputs may be those very tables. Returns the joined
    catalogue read back from storage.
    """
    names, recipes = catalog.upsert_all_toppings_item(pizza_names, pizza_recipes, new_id, new_name)
    return catalog.catalogue(replace_table(names, names_path), replace_table(recipes, recipes_path))


def publish_browsable(spark: SparkSession, df: DataFrame, path: str, schema: str) -> DataFrame:
    """Write ``df`` as CSV with a header into a new folder under ``path`` for spreadsheet users,
    and return the rows read back with ``schema``. The newest folder sorts last.

    Blanks around values are kept exactly. NULL is written as ``\\N`` (the
    usual marker of bulk loaders) so that it stays distinct from ''.
    """
    options = {
        "header": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "nullValue": NULL_MARKER,
    }
    folder = os.path.join(path, new_version())
    df.write.options(**options).csv(folder)
    return spark.read.schema(schema).options(**options).csv(folder)


def delivery_report_refresh(
    spark: SparkSession,
    customer_orders: DataFrame,
    runner_orders: DataFrame,
    runner_ratings: DataFrame,
    out_dir: str,
) -> DataFrame:
    """Nightly job: clean lines and deliveries, store them (with the quarantine), then build,
    store and return the delivery report from the stored tables.

    Tables under ``out_dir``: ``clean_order_lines``, ``clean_deliveries``,
    ``delivery_quarantine`` and ``delivery_report``; each replaces its
    earlier version, so running the job twice gives the same tables.
    """
    lines, deliveries = run_together(
        lambda: write_clean_order_lines(spark, customer_orders, os.path.join(out_dir, "clean_order_lines")),
        lambda: write_clean_deliveries(
            spark,
            runner_orders,
            os.path.join(out_dir, "clean_deliveries"),
            os.path.join(out_dir, "delivery_quarantine"),
        ),
    )
    report = pricing.report_from_clean(lines, deliveries, runner_ratings)
    return replace_table(report, os.path.join(out_dir, "delivery_report"))


def reconcile_orders(
    customer_orders: DataFrame, runner_orders: DataFrame, runner_ratings: DataFrame, path: str
) -> DataFrame:
    """Replace the table at ``path`` with every order whose records don't fit together; returns the stored rows."""
    return replace_table(quality.order_issues(customer_orders, runner_orders, runner_ratings), path)


def count_active_customers(purchases: DataFrame, path: str) -> DataFrame:
    """Replace the table of visits at ``path`` and return the active customers per period, counted from it.

    ``activity.active_customers_between`` counts any other range of dates from the same table.
    """
    return activity.active_customers_by_period(replace_table(activity.visit_gaps(purchases), path))


def write_loyalty_statements(purchases: DataFrame, members: DataFrame, menu: DataFrame, path: str) -> DataFrame:
    """Replace all members' statements at ``path``, so that late purchases correct every month they touch."""
    return replace_table(loyalty.loyalty_statements(purchases, members, menu), path)


def write_order_receipts(
    customer_orders: DataFrame, runner_orders: DataFrame, pizza_names: DataFrame, pizza_toppings: DataFrame, path: str
) -> DataFrame:
    """Replace the receipts at ``path`` by those of all charged orders; returns the stored rows."""
    return replace_table(receipts.order_receipts(customer_orders, runner_orders, pizza_names, pizza_toppings), path)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) of what each job returns, over the raw tables.
# ---------------------------------------------------------------------------

BUILD_INGREDIENT_STAGING_SQL = (
    "SELECT order_id, customer_id, pizza_id, pizza_num, exclusions, extras FROM ("
    + cleaning.NUMBERED_LINES_SQL
    + ") n"
)

LOAD_RUNNER_RATINGS_SQL = "SELECT order_id, rating, review FROM runner_ratings"

DELIVERY_REPORT_REFRESH_SQL = pricing.DELIVERY_REPORT_SQL

CLEAN_ORDER_LINES_SQL = cleaning.CLEAN_ORDER_LINES_SQL

CLEAN_DELIVERIES_SQL = cleaning.CLEAN_DELIVERIES_SQL

UPSERT_ALL_TOPPINGS_ITEM_SQL = catalog.UPSERT_ALL_TOPPINGS_ITEM_SQL

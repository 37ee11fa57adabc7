"""Catalogue maintenance: add or replace a pizza whose recipe has every topping in use.

The pizza catalogue (names and recipes) is a small table that changes by
replacing rows. :func:`upsert_all_toppings_item` computes the new tables as
DataFrames; :mod:`slicewise.plans.jobs` stores them. Running the upsert on
its own output gives the same tables again, because the pizza's old rows are
removed before its recipe is derived from the remaining recipes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicewise.functions.text import list_tokens


def recipe_topping_ids(pizza_recipes: DataFrame) -> DataFrame:
    """Distinct whole-number topping ids used by the given recipes (``topping_id``)."""
    tokens = pizza_recipes.select(F.explode(list_tokens("toppings")).alias("_t"))
    return (
        tokens.filter(F.col("_t").rlike("^[0-9]+$"))
        .select(F.col("_t").try_cast("bigint").alias("topping_id"))
        .filter(F.col("topping_id").isNotNull())
        .distinct()
    )


def upsert_all_toppings_item(
    pizza_names: DataFrame, pizza_recipes: DataFrame, new_id: int = 3, new_name: str = "Supreme"
) -> tuple[DataFrame, DataFrame]:
    """Updated ``(pizza_names, pizza_recipes)`` with pizza ``new_id`` replaced or inserted.

    Its recipe lists the distinct ids of the other recipes in ascending
    numeric order joined by ', ' (ids unknown to the toppings table are kept).
    The list is one aggregate over the catalogue's distinct ids.
    """
    other = ~F.col("pizza_id").eqNullSafe(F.lit(new_id))
    names_kept = pizza_names.filter(other)
    recipes_kept = pizza_recipes.filter(other)
    ids = recipe_topping_ids(recipes_kept)
    listed = ids.agg(
        F.array_join(F.array_sort(F.collect_list("topping_id")), ", ").alias(
            "toppings"
        )
    )
    new_recipe = listed.select(F.lit(new_id).cast("bigint").alias("pizza_id"), F.coalesce("toppings", F.lit("")).alias("toppings"))
    new_name_row = listed.select(F.lit(new_id).cast("bigint").alias("pizza_id"), F.lit(new_name).alias("pizza_name"))
    names = names_kept.select("pizza_id", "pizza_name").unionByName(new_name_row)
    recipes = recipes_kept.select("pizza_id", "toppings").unionByName(new_recipe)
    return names, recipes


def catalogue(pizza_names: DataFrame, pizza_recipes: DataFrame) -> DataFrame:
    """Pizzas present in both tables: ``pizza_id, pizza_name, toppings``."""
    return pizza_names.join(pizza_recipes, "pizza_id").select("pizza_id", "pizza_name", "toppings")


# Reference SQL (DuckDB) of the catalogue after the upsert of pizza 3 'Supreme'.
UPSERT_ALL_TOPPINGS_ITEM_SQL = """
WITH n AS (SELECT pizza_id, pizza_name FROM pizza_names WHERE pizza_id IS DISTINCT FROM 3),
     r AS (SELECT pizza_id, toppings FROM pizza_recipes WHERE pizza_id IS DISTINCT FROM 3),
     ids AS (SELECT DISTINCT TRY_CAST(t AS BIGINT) AS id
             FROM (SELECT trim(unnest(string_split(toppings, ','))) AS t FROM r) x
             WHERE regexp_full_match(t, '[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL),
     lst AS (SELECT coalesce(string_agg(CAST(id AS VARCHAR), ', ' ORDER BY id), '') AS toppings FROM ids),
     n2 AS (SELECT * FROM n UNION ALL SELECT 3, 'Supreme'),
     r2 AS (SELECT * FROM r UNION ALL SELECT 3, toppings FROM lst)
SELECT n2.pizza_id, n2.pizza_name, r2.toppings FROM n2 JOIN r2 ON n2.pizza_id = r2.pizza_id
"""

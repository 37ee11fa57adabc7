"""Ingredient analytics: recipes, per-line exclusions and extras, labels and usage.

Topping lists are text (``'2, 6'``); :func:`slicewise.functions.id_list`
parses them. The catalogue tables (names, recipes, toppings) are tiny; Spark
broadcasts them by its own size check.

Scale: everything a line's label or ingredient list depends on is its
``(pizza_id, exclusions, extras)`` text. The heavy work (splitting lists,
looking up names, counting quantities, building text) is therefore done once
per *distinct combination* - a small, pre-aggregated table - and the result
is joined back to the lines, or weighted by the number of lines for usage
totals. Lines themselves are never exploded and regrouped, and hot
combinations (most pizzas have no change at all) cost nothing extra.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicewise.functions.text import distinct_id_list, id_list
from slicewise.operators.cleaning import CLEAN_DELIVERIES_SQL, NUMBERED_LINES_SQL, id_list_sql

LINE_KEY = ["order_id", "pizza_id", "pizza_num"]


def _null_safe_join(left: DataFrame, right: DataFrame, cols: list[str], how: str = "inner") -> DataFrame:
    """Join on ``cols`` treating NULL as equal to NULL, keeping one copy of each column."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols], *[c for c in right.columns if c not in cols])
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(r[f"_r_{c}"]) for c in cols])
    return left.join(r, cond, how).drop(*[f"_r_{c}" for c in cols])


def _toppings(pizza_toppings: DataFrame) -> DataFrame:
    return pizza_toppings.select("topping_id", "topping_name")


def _topping_names(pizza_toppings: DataFrame) -> Column:
    """The catalogue's names by topping id, as one map: its size does not grow with the orders."""
    entries = F.collect_set(F.struct("topping_id", "topping_name"))
    return pizza_toppings.filter("topping_id is not null").agg(F.map_from_entries(entries)).scalar()


def _known(column: str) -> Column:
    """Ids of a list column that the map ``_topping`` names, in order."""
    return F.array_sort(F.array_intersect(distinct_id_list(column), F.map_keys("_topping")))


def _name_list(column: str) -> Column:
    """Known topping names of a list column in id order joined by ', ', NULL if none."""
    names = F.transform(_known(column), lambda i: F.element_at("_topping", i))
    return F.when(F.size(names) > 0, F.array_join(names, ", "))


def _listagg(value: str, order: str) -> Column:
    return F.expr(f"listagg({value}, ', ') WITHIN GROUP (ORDER BY {order})")


def _entry(qty: Column, name: Column) -> Column:
    """'Name' for a quantity of 1, else '<n>xName'."""
    return F.when(qty == 1, name).otherwise(F.concat(qty.cast("string"), F.lit("x"), name))


# --- recipes ----------------------------------------------------------------

def recipe_ingredients(pizza_recipes: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """One named row per topping id listed in each recipe; repeats kept, unknown ids dropped."""
    ids = pizza_recipes.select("pizza_id", F.explode(id_list("toppings")).alias("topping_id"))
    return ids.join(_toppings(pizza_toppings), "topping_id").select("pizza_id", "topping_id", "topping_name")


def standard_ingredients(recipe_rows: DataFrame) -> DataFrame:
    """Each recipe's topping names joined by ', ' in ascending topping id order."""
    return recipe_rows.groupBy("pizza_id").agg(_listagg("topping_name", "topping_id").alias("ingredients"))


# --- exclusions and extras per numbered line ---------------------------------

def _line_split(numbered: DataFrame, pizza_toppings: DataFrame, column: str, id_name: str) -> DataFrame:
    exploded = numbered.select(*LINE_KEY, F.explode(distinct_id_list(column)).alias(id_name))
    names = _toppings(pizza_toppings).withColumnRenamed("topping_id", id_name)
    return exploded.join(names, id_name).select(*LINE_KEY, id_name, "topping_name")


def line_exclusions(numbered: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """Each numbered line's distinct known excluded toppings, one named row each."""
    return _line_split(numbered, pizza_toppings, "exclusions", "exclusion_id")


def line_extras(numbered: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """Each numbered line's distinct known extra toppings, one named row each."""
    return _line_split(numbered, pizza_toppings, "extras", "extra_id")


def line_exclusion_list(numbered: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """One row per numbered line: its known excluded topping names (id order) or NULL."""
    named = numbered.withColumn("_topping", _topping_names(pizza_toppings))
    return named.select(*LINE_KEY, _name_list("exclusions").alias("exclusions"))


def line_extra_list(numbered: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """One row per numbered line and known extra (id and name); one NULL row for a line without."""
    named = numbered.withColumn("_topping", _topping_names(pizza_toppings))
    return named.select(*LINE_KEY, "_topping", F.explode_outer(_known("extras")).alias("extra_id")).select(
        *LINE_KEY, "extra_id", F.element_at("_topping", F.col("extra_id")).alias("extras")
    )


def _names(pizza_names: DataFrame) -> DataFrame:
    return pizza_names.select("pizza_id", "pizza_name")


def _with_names(numbered: DataFrame, pizza_names: DataFrame) -> DataFrame:
    return numbered.join(_names(pizza_names), "pizza_id")


def _label(pizza_name: Column, exclusions: Column, extras: Column) -> Column:
    return F.concat_ws(
        "",
        pizza_name,
        F.concat(F.lit(" - Exclude "), exclusions),
        F.concat(F.lit(" - Extra "), extras),
    )


def order_line_labels(numbered: DataFrame, pizza_toppings: DataFrame, pizza_names: DataFrame) -> DataFrame:
    """'Name - Exclude A, B - Extra C' per named line and known extra (one row per extra)."""
    named = _with_names(numbered, pizza_names).withColumn("_topping", _topping_names(pizza_toppings))
    return named.select(
        *LINE_KEY, "pizza_name", "_topping", _name_list("exclusions").alias("exclusions"), F.explode_outer(_known("extras")).alias("_id")
    ).withColumn("extras", F.element_at("_topping", F.col("_id"))).select(
        *LINE_KEY, "exclusions", "extras", _label(F.col("pizza_name"), F.col("exclusions"), F.col("extras")).alias("order_name")
    )


def label_lines(named: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """Lines that carry a ``pizza_name``, their change lists as names, and ``order_name`` made of all three."""
    topped = named.withColumn("_topping", _topping_names(pizza_toppings))
    lists = topped.withColumns({"exclusions": _name_list("exclusions"), "extras": _name_list("extras")}).drop("_topping")
    return lists.withColumn("order_name", _label(F.col("pizza_name"), F.col("exclusions"), F.col("extras")))


def merged_order_line_labels(numbered: DataFrame, pizza_toppings: DataFrame, pizza_names: DataFrame) -> DataFrame:
    """One label per named line listing all its known exclusions and all its known extras."""
    return label_lines(_with_names(numbered, pizza_names), pizza_toppings).select(
        *LINE_KEY, "exclusions", "extras", "order_name"
    )


# --- quantities per combination ---------------------------------------------

def _recipe_quantities(combos: DataFrame, pizza_recipes: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """Recipe-based quantities as the menu report counts them.

    ``combos`` holds distinct ``(pizza_id, extras)``. For every topping name in
    the pizza's recipe: times listed, plus 1 if the name is among the combo's
    known extras. Extras outside the recipe and exclusions are ignored.
    Returns ``pizza_id, extras, topping_name, qty``.
    """
    recipe = recipe_ingredients(pizza_recipes, pizza_toppings).groupBy("pizza_id", "topping_name").agg(
        F.count(F.lit(1)).alias("_rc")
    )
    base = combos.join(recipe, "pizza_id")
    extra_names = (
        combos.select("pizza_id", "extras", F.explode(distinct_id_list("extras")).alias("topping_id"))
        .join(_toppings(pizza_toppings), "topping_id")
        .select("pizza_id", "extras", "topping_name", F.lit(1).alias("_extra"))
        .distinct()
    )
    q = base.join(extra_names, ["pizza_id", "extras", "topping_name"], "left")
    return q.select(
        "pizza_id", "extras", "topping_name", (F.col("_rc") + F.coalesce(F.col("_extra"), F.lit(0))).alias("qty")
    )


def _applied_quantities(combos: DataFrame, pizza_recipes: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """Quantities after applying a line's changes, per known topping.

    ``combos`` holds distinct ``(pizza_id, exclusions, extras)`` (pizza_id may
    be NULL). qty = times listed in the recipe, 0 if excluded, plus 1 if among
    the known extras (in the recipe or not). Only positive quantities are
    returned: ``pizza_id, exclusions, extras, topping_id, topping_name, qty``.
    """
    keys = ["pizza_id", "exclusions", "extras"]
    toppings = _toppings(pizza_toppings)
    recipe = (
        recipe_ingredients(pizza_recipes, pizza_toppings)
        .groupBy("pizza_id", "topping_id")
        .agg(F.count(F.lit(1)).alias("_rc"))
    )
    from_recipe = combos.join(recipe, "pizza_id").select(
        *keys, "topping_id", "_rc", F.lit(0).alias("_e")
    )
    from_extras = (
        combos.select(*keys, F.explode(distinct_id_list("extras")).alias("topping_id"))
        .join(toppings.select("topping_id"), "topping_id")
        .select(*keys, "topping_id", F.lit(0).cast("bigint").alias("_rc"), F.lit(1).alias("_e"))
    )
    excluded = combos.select(*keys, F.explode(distinct_id_list("exclusions")).alias("topping_id")).withColumn(
        "_x", F.lit(1)
    )
    per_topping = from_recipe.unionByName(from_extras).groupBy(*keys, "topping_id").agg(
        F.sum("_rc").alias("_rc"), F.max("_e").alias("_e")
    )
    j = _null_safe_join(per_topping, excluded, keys + ["topping_id"], "left")
    qty = F.when(F.col("_x").isNotNull(), F.lit(0)).otherwise(F.col("_rc")) + F.col("_e")
    return (
        j.select(*keys, "topping_id", qty.cast("bigint").alias("qty"))
        .filter(F.col("qty") > 0)
        .join(toppings, "topping_id")
    )


def order_line_ingredients(
    numbered: DataFrame, pizza_recipes: DataFrame, pizza_toppings: DataFrame, pizza_names: DataFrame
) -> DataFrame:
    """Per named line: 'Name - 2xBacon, Beef, ...' from the recipe plus known extras in it.

    Entries sort by lower-cased name; a pizza without recipe gives 'Name - '.
    """
    listed = recipe_ingredients(pizza_recipes, pizza_toppings).groupBy("pizza_id", "topping_name").agg(F.count("*").alias("n"))
    recipe = listed.groupBy("pizza_id").agg(
        F.sort_array(F.collect_list(F.struct(F.lower("topping_name").alias("key"), F.col("topping_name").alias("name"), "n"))).alias("_recipe")
    )
    named = _with_names(numbered, pizza_names).withColumn("_topping", _topping_names(pizza_toppings))
    extra = named.withColumn("_extra", F.transform(_known("extras"), lambda i: F.element_at("_topping", i)))
    entry = lambda t: _entry(t["n"] + F.coalesce(F.array_contains("_extra", t["name"]).cast("int"), F.lit(0)), t["name"])
    items = F.coalesce(F.array_join(F.transform("_recipe", entry), ", "), F.lit(""))
    return extra.join(recipe, "pizza_id", "left").select(
        *LINE_KEY, F.concat(F.col("pizza_name"), F.lit(" - "), items).alias("ingredient_list")
    )


def order_line_ingredients_applied(
    numbered: DataFrame, pizza_recipes: DataFrame, pizza_toppings: DataFrame, pizza_names: DataFrame
) -> DataFrame:
    """Per named line: 'Name: 2xBacon, Beef, ...' after removing exclusions and adding extras.

    How often a recipe lists each topping is counted once per pizza, and so is
    the text of a line without changes; only other lines are worked out one by one.
    """
    recipe = recipe_ingredients(pizza_recipes, pizza_toppings).groupBy("pizza_id").agg(F.collect_list("topping_id").alias("_recipe"))
    every = F.collect_set(F.struct(F.lower("topping_name").alias("key"), F.col("topping_name").alias("name"), F.col("topping_id").alias("id")))
    none = F.array().cast("array<bigint>")

    def listed(t: Column) -> Column:
        n = F.size(F.filter(F.coalesce("_recipe", none), lambda i: i == t["id"]))
        return F.struct(t["name"].alias("name"), t["id"].alias("id"), n.alias("n"))

    def text(counted: Column) -> Column:
        used = F.filter(counted, lambda t: t["n"] > 0)
        return F.concat(F.col("pizza_name"), F.lit(": "), F.array_join(F.transform(used, lambda t: _entry(t["n"], t["name"])), ", "))

    def changed(t: Column) -> Column:
        n = F.when(F.array_contains("_out", t["id"]), 0).otherwise(t["n"]) + F.array_contains("_in", t["id"]).cast("int")
        return F.struct(t["name"].alias("name"), n.alias("n"))

    pizzas = _names(pizza_names).join(recipe, "pizza_id", "left").withColumn("_toppings", pizza_toppings.agg(F.sort_array(every)).scalar())
    pizzas = pizzas.select("pizza_id", "pizza_name", F.transform("_toppings", listed).alias("_listed"))
    pizzas = F.broadcast(pizzas.withColumn("_plain", text(F.col("_listed"))))  # one row per pizza of the catalogue
    ids = {name: F.when(F.col(column) != "", distinct_id_list(column)).otherwise(none) for name, column in (("_out", "exclusions"), ("_in", "extras"))}
    lines = numbered.join(pizzas, "pizza_id").select(*LINE_KEY, "pizza_name", "_listed", "_plain", *[c.alias(name) for name, c in ids.items()])
    plain = (F.size("_out") == 0) & (F.size("_in") == 0)
    made = F.when(plain, F.col("_plain")).otherwise(text(F.transform("_listed", changed)))
    return lines.select(*LINE_KEY, made.alias("ingredient_list"))


def ingredient_usage(lines: DataFrame, pizza_recipes: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """Total recipe-based quantity per topping over all lines, most used first.

    Lines are counted per ``(pizza_id, extras)`` first; each combination's
    quantities are weighted by its number of lines.
    """
    combos = lines.groupBy("pizza_id", "extras").agg(F.count(F.lit(1)).alias("_m"))
    q = _recipe_quantities(combos.select("pizza_id", "extras"), pizza_recipes, pizza_toppings)
    used = combos.join(q, ["pizza_id", "extras"])
    return (
        used.groupBy("topping_name")
        .agg(F.sum(F.col("qty") * F.col("_m")).cast("bigint").alias("frequency"))
        .orderBy(F.desc("frequency"), "topping_name")
    )


def _applied_totals(lines: DataFrame, pizza_recipes: DataFrame, pizza_toppings: DataFrame, by: list[str]) -> DataFrame:
    keys = ["pizza_id", "exclusions", "extras"]
    counted = lines.groupBy(*by, *keys).agg(F.count(F.lit(1)).alias("_m"))
    q = _applied_quantities(counted.select(*keys).distinct(), pizza_recipes, pizza_toppings)
    # both sides are aggregates, small next to the lines
    used = _null_safe_join(counted, q, keys)
    return (
        used.groupBy(*by, "topping_name")
        .agg(F.sum(F.col("qty") * F.col("_m")).cast("bigint").alias("quantity"))
        .filter(F.col("quantity") > 0)
    )


def ingredient_usage_applied(
    lines: DataFrame, delivered_ids: DataFrame, pizza_recipes: DataFrame, pizza_toppings: DataFrame
) -> DataFrame:
    """Total quantity per topping used in delivered pizzas after applying exclusions and extras.

    ``delivered_ids`` holds the ``order_id`` of delivered orders.
    """
    delivered = lines.join(delivered_ids, "order_id", "left_semi")
    return _applied_totals(delivered, pizza_recipes, pizza_toppings, []).withColumnRenamed("quantity", "frequency")


def topping_demand_by_day(lines: DataFrame, pizza_recipes: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """Per order day and topping: quantity needed for that day's pizzas after changes."""
    dated = lines.withColumn("order_day", F.col("order_time").cast("date"))
    return _applied_totals(dated, pizza_recipes, pizza_toppings, ["order_day"]).select(
        "order_day", "topping_name", "quantity"
    )


def _top_listed(lines: DataFrame, pizza_toppings: DataFrame, column: str, out: str, k: int) -> DataFrame:
    ids = lines.select(F.explode(id_list(column)).alias("topping_id"))
    counts = ids.join(_toppings(pizza_toppings), "topping_id").groupBy("topping_name").agg(
        F.count(F.lit(1)).alias(out)
    )
    return counts.orderBy(F.desc(out), F.asc("topping_name")).limit(k)


def top_extra(customer_orders: DataFrame, pizza_toppings: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` most added known toppings (a repeat within one list counts twice)."""
    return _top_listed(customer_orders, pizza_toppings, "extras", "extras_count", k)


def top_exclusion(customer_orders: DataFrame, pizza_toppings: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` most excluded known toppings (a repeat within one list counts twice)."""
    return _top_listed(customer_orders, pizza_toppings, "exclusions", "exclusions_count", k)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for each report, over tables registered by name.
# ---------------------------------------------------------------------------

_IDS_EXCL = id_list_sql("exclusions")
_IDS_EXTRA = id_list_sql("extras")

RECIPE_INGREDIENTS_SQL = f"""
WITH r AS (SELECT pizza_id, unnest({id_list_sql('toppings')}) AS topping_id FROM pizza_recipes)
SELECT r.pizza_id, r.topping_id, t.topping_name FROM r JOIN pizza_toppings t ON r.topping_id = t.topping_id
"""

STANDARD_INGREDIENTS_SQL = f"""
SELECT pizza_id, string_agg(topping_name, ', ' ORDER BY topping_id) AS ingredients
FROM ({RECIPE_INGREDIENTS_SQL}) x GROUP BY pizza_id
"""

LINE_EXCLUSIONS_SQL = f"""
WITH n AS ({NUMBERED_LINES_SQL}),
     e AS (SELECT order_id, pizza_id, pizza_num, unnest(list_distinct({_IDS_EXCL})) AS exclusion_id FROM n)
SELECT e.order_id, e.pizza_id, e.pizza_num, e.exclusion_id, t.topping_name
FROM e JOIN pizza_toppings t ON e.exclusion_id = t.topping_id
"""

LINE_EXTRAS_SQL = f"""
WITH n AS ({NUMBERED_LINES_SQL}),
     e AS (SELECT order_id, pizza_id, pizza_num, unnest(list_distinct({_IDS_EXTRA})) AS extra_id FROM n)
SELECT e.order_id, e.pizza_id, e.pizza_num, e.extra_id, t.topping_name
FROM e JOIN pizza_toppings t ON e.extra_id = t.topping_id
"""

_EXCL_LIST = f"""
SELECT x.order_id, x.pizza_num, string_agg(t.topping_name, ', ' ORDER BY t.topping_id) AS names
FROM (SELECT order_id, pizza_num, unnest(list_distinct({_IDS_EXCL})) AS id FROM n) x
JOIN pizza_toppings t ON x.id = t.topping_id GROUP BY x.order_id, x.pizza_num
"""

_EXTRA_LIST = f"""
SELECT x.order_id, x.pizza_num, string_agg(t.topping_name, ', ' ORDER BY t.topping_id) AS names
FROM (SELECT order_id, pizza_num, unnest(list_distinct({_IDS_EXTRA})) AS id FROM n) x
JOIN pizza_toppings t ON x.id = t.topping_id GROUP BY x.order_id, x.pizza_num
"""

_EXTRA_ROWS = f"""
SELECT x.order_id, x.pizza_num, x.id AS extra_id, t.topping_name
FROM (SELECT order_id, pizza_num, unnest(list_distinct({_IDS_EXTRA})) AS id FROM n) x
JOIN pizza_toppings t ON x.id = t.topping_id
"""

LINE_EXCLUSION_LIST_SQL = f"""
WITH n AS ({NUMBERED_LINES_SQL}), l AS ({_EXCL_LIST})
SELECT n.order_id, n.pizza_id, n.pizza_num, l.names AS exclusions
FROM n LEFT JOIN l ON n.order_id = l.order_id AND n.pizza_num = l.pizza_num
"""

LINE_EXTRA_LIST_SQL = f"""
WITH n AS ({NUMBERED_LINES_SQL}), x AS ({_EXTRA_ROWS})
SELECT n.order_id, n.pizza_id, n.pizza_num, x.extra_id, x.topping_name AS extras
FROM n LEFT JOIN x ON n.order_id = x.order_id AND n.pizza_num = x.pizza_num
"""

ORDER_LINE_LABELS_SQL = f"""
WITH n AS ({NUMBERED_LINES_SQL}), l AS ({_EXCL_LIST}), x AS ({_EXTRA_ROWS})
SELECT n.order_id, n.pizza_id, n.pizza_num, l.names AS exclusions, x.topping_name AS extras,
       nm.pizza_name || coalesce(' - Exclude ' || l.names, '') || coalesce(' - Extra ' || x.topping_name, '')
         AS order_name
FROM n JOIN pizza_names nm ON n.pizza_id = nm.pizza_id
LEFT JOIN l ON n.order_id = l.order_id AND n.pizza_num = l.pizza_num
LEFT JOIN x ON n.order_id = x.order_id AND n.pizza_num = x.pizza_num
"""

# Names of the numbered lines' exclusions and extras, for reports that join them to other tables.
CHANGE_LISTS_SQL = f"n AS ({NUMBERED_LINES_SQL}), l AS ({_EXCL_LIST}), x AS ({_EXTRA_LIST})"

MERGED_ORDER_LINE_LABELS_SQL = f"""
WITH {CHANGE_LISTS_SQL}
SELECT n.order_id, n.pizza_id, n.pizza_num, l.names AS exclusions, x.names AS extras,
       nm.pizza_name || coalesce(' - Exclude ' || l.names, '') || coalesce(' - Extra ' || x.names, '')
         AS order_name
FROM n JOIN pizza_names nm ON n.pizza_id = nm.pizza_id
LEFT JOIN l ON n.order_id = l.order_id AND n.pizza_num = l.pizza_num
LEFT JOIN x ON n.order_id = x.order_id AND n.pizza_num = x.pizza_num
"""

_RECIPE_NAME_COUNTS = f"""
SELECT pizza_id, topping_name, count(*) AS rc FROM ({RECIPE_INGREDIENTS_SQL}) r GROUP BY pizza_id, topping_name
"""

_RECIPE_QTY = f"""
SELECT n.order_id, n.pizza_id, n.pizza_num, r.topping_name,
       r.rc + CASE WHEN x.topping_name IS NOT NULL THEN 1 ELSE 0 END AS qty
FROM n JOIN ({_RECIPE_NAME_COUNTS}) r ON n.pizza_id = r.pizza_id
LEFT JOIN (SELECT DISTINCT order_id, pizza_num, topping_name FROM ({_EXTRA_ROWS}) e) x
  ON n.order_id = x.order_id AND n.pizza_num = x.pizza_num AND r.topping_name = x.topping_name
"""

ORDER_LINE_INGREDIENTS_SQL = f"""
WITH n AS ({NUMBERED_LINES_SQL}),
     q AS ({_RECIPE_QTY}),
     s AS (SELECT order_id, pizza_num,
                  string_agg(CASE WHEN qty = 1 THEN topping_name ELSE CAST(qty AS VARCHAR) || 'x' || topping_name END,
                             ', ' ORDER BY lower(topping_name), topping_name) AS lst
           FROM q GROUP BY order_id, pizza_num)
SELECT n.order_id, n.pizza_id, n.pizza_num, nm.pizza_name || ' - ' || coalesce(s.lst, '') AS ingredient_list
FROM n JOIN pizza_names nm ON n.pizza_id = nm.pizza_id
LEFT JOIN s ON n.order_id = s.order_id AND n.pizza_num = s.pizza_num
"""

INGREDIENT_USAGE_SQL = f"""
WITH n AS ({NUMBERED_LINES_SQL}), q AS ({_RECIPE_QTY})
SELECT topping_name, CAST(sum(qty) AS BIGINT) AS frequency FROM q GROUP BY topping_name
"""

# Applied quantities per line (key order_id, pizza_num) of the lines in ``n``.
_APPLIED_QTY = f"""
SELECT k.order_id, k.pizza_num, k.topping_id, t.topping_name,
       CAST(CASE WHEN ex.id IS NOT NULL THEN 0 ELSE coalesce(rc.rc, 0) END
            + CASE WHEN ad.id IS NOT NULL THEN 1 ELSE 0 END AS BIGINT) AS qty
FROM (SELECT n.order_id, n.pizza_num, n.pizza_id, r.topping_id
      FROM n JOIN ({RECIPE_INGREDIENTS_SQL}) r ON n.pizza_id = r.pizza_id
      UNION
      SELECT order_id, pizza_num, pizza_id, unnest({_IDS_EXTRA}) AS topping_id FROM n) k
JOIN pizza_toppings t ON k.topping_id = t.topping_id
LEFT JOIN (SELECT r.pizza_id, r.topping_id, count(*) AS rc FROM ({RECIPE_INGREDIENTS_SQL}) r
           GROUP BY r.pizza_id, r.topping_id) rc
  ON k.pizza_id = rc.pizza_id AND k.topping_id = rc.topping_id
LEFT JOIN (SELECT DISTINCT order_id, pizza_num, unnest({_IDS_EXCL}) AS id FROM n) ex
  ON k.order_id = ex.order_id AND k.pizza_num = ex.pizza_num AND k.topping_id = ex.id
LEFT JOIN (SELECT DISTINCT order_id, pizza_num, unnest({_IDS_EXTRA}) AS id FROM n) ad
  ON k.order_id = ad.order_id AND k.pizza_num = ad.pizza_num AND k.topping_id = ad.id
"""

ORDER_LINE_INGREDIENTS_APPLIED_SQL = f"""
WITH n AS ({NUMBERED_LINES_SQL}),
     q AS ({_APPLIED_QTY}),
     s AS (SELECT order_id, pizza_num,
                  string_agg(CASE WHEN qty = 1 THEN topping_name ELSE CAST(qty AS VARCHAR) || 'x' || topping_name END,
                             ', ' ORDER BY lower(topping_name), topping_name) AS lst
           FROM q WHERE qty > 0 GROUP BY order_id, pizza_num)
SELECT n.order_id, n.pizza_id, n.pizza_num, nm.pizza_name || ': ' || coalesce(s.lst, '') AS ingredient_list
FROM n JOIN pizza_names nm ON n.pizza_id = nm.pizza_id
LEFT JOIN s ON n.order_id = s.order_id AND n.pizza_num = s.pizza_num
"""

INGREDIENT_USAGE_APPLIED_SQL = f"""
WITH n AS (
  SELECT * FROM ({NUMBERED_LINES_SQL}) a
  WHERE order_id IN (SELECT order_id FROM ({CLEAN_DELIVERIES_SQL}) d
                     WHERE distance <> 0 AND NOT (lower(trim(cancellation)) LIKE '%cancellation'))),
     q AS ({_APPLIED_QTY})
SELECT topping_name, CAST(sum(qty) AS BIGINT) AS frequency FROM q GROUP BY topping_name HAVING sum(qty) > 0
"""

TOPPING_DEMAND_BY_DAY_SQL = f"""
WITH n AS ({NUMBERED_LINES_SQL}),
     q AS ({_APPLIED_QTY})
SELECT CAST(n.order_time AS DATE) AS order_day, q.topping_name, CAST(sum(q.qty) AS BIGINT) AS quantity
FROM q JOIN n ON q.order_id = n.order_id AND q.pizza_num = n.pizza_num
GROUP BY 1, 2 HAVING sum(q.qty) > 0
"""

TOP_EXTRA_SQL = f"""
SELECT t.topping_name, count(*) AS extras_count
FROM (SELECT unnest({_IDS_EXTRA}) AS id FROM customer_orders) x JOIN pizza_toppings t ON x.id = t.topping_id
GROUP BY t.topping_name ORDER BY extras_count DESC, t.topping_name LIMIT 1
"""

TOP_EXCLUSION_SQL = f"""
SELECT t.topping_name, count(*) AS exclusions_count
FROM (SELECT unnest({_IDS_EXCL}) AS id FROM customer_orders) x JOIN pizza_toppings t ON x.id = t.topping_id
GROUP BY t.topping_name ORDER BY exclusions_count DESC, t.topping_name LIMIT 1
"""

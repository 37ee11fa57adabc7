"""Jobs that write tables: replace-on-rerun, quarantine accounting, shared numbering, round trips."""

from __future__ import annotations

import os
from collections import Counter, defaultdict


from slicewise.operators import catalog, cleaning, loyalty
from slicewise.plans import jobs, reports
from slicewise.sources.store import read_table
from slicewise.sources.tables import RawTables


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_clean_order_lines_rerun_and_idempotence(spark, odd_dir, scratch_dir):
    raw = RawTables(spark, odd_dir).customer_orders
    path = os.path.join(scratch_dir, "lines")
    first = bag(jobs.write_clean_order_lines(spark, raw, path))
    second = jobs.write_clean_order_lines(spark, raw, path)
    assert bag(second) == first
    assert sum(first.values()) == raw.count()
    again = cleaning.clean_order_lines(second)
    assert bag(again) == first
    assert all(r.exclusions.strip().lower() != "null" and r.extras is not None for r in second.collect())


def test_clean_deliveries_accounts_for_every_row(spark, odd_dir, scratch_dir):
    raw = RawTables(spark, odd_dir).runner_orders
    clean_path, bad_path = os.path.join(scratch_dir, "clean"), os.path.join(scratch_dir, "bad")
    for _ in range(2):
        clean = jobs.write_clean_deliveries(spark, raw, clean_path, bad_path)
    quarantine = read_table(spark, bad_path)
    assert clean.count() + quarantine.count() == raw.count()
    assert quarantine.count() > 0
    # quarantined rows are the raw rows, unchanged
    assert not Counter(tuple(r) for r in quarantine.collect()) - bag(raw)


def test_staging_tables_share_one_numbering(spark, odd_dir, scratch_dir):
    t = RawTables(spark, odd_dir)
    numbered = jobs.build_ingredient_staging(spark, t.customer_orders, t.pizza_recipes, t.pizza_toppings, scratch_dir)
    lines = {(r.order_id, r.pizza_num): r for r in numbered.collect()}
    assert len(lines) == t.customer_orders.count()
    per_order = defaultdict(list)
    for order, number in lines:
        per_order[order].append(number)
    assert all(sorted(numbers) == list(range(1, len(numbers) + 1)) for numbers in per_order.values())
    excl = read_table(spark, os.path.join(scratch_dir, "line_exclusions")).collect()
    for r in excl:
        line = lines[(r.order_id, r.pizza_num)]
        assert str(r.exclusion_id) in [x.strip() for x in line.exclusions.split(",")]
    extra_list = read_table(spark, os.path.join(scratch_dir, "line_extra_list")).collect()
    assert {(r.order_id, r.pizza_num) for r in extra_list} == set(lines)
    excl_list = read_table(spark, os.path.join(scratch_dir, "line_exclusion_list")).collect()
    assert len(excl_list) == len(lines)


def test_ratings_load_round_trip(spark, odd_dir, scratch_dir):
    raw = RawTables(spark, odd_dir).runner_ratings
    path = os.path.join(scratch_dir, "ratings")
    jobs.load_runner_ratings(spark, raw, path)
    stored = jobs.load_runner_ratings(spark, raw, path)
    assert bag(stored) == bag(raw)


def test_catalogue_upsert_is_idempotent(spark, odd_dir, scratch_dir):
    t = RawTables(spark, odd_dir)
    names_path, recipes_path = os.path.join(scratch_dir, "names"), os.path.join(scratch_dir, "recipes")
    first = bag(jobs.upsert_catalog_item(spark, t.pizza_names, t.pizza_recipes, names_path, recipes_path))
    names_1, recipes_1 = bag(read_table(spark, names_path)), bag(read_table(spark, recipes_path))
    # run on its own stored tables
    again = jobs.upsert_catalog_item(
        spark, read_table(spark, names_path), read_table(spark, recipes_path), names_path, recipes_path
    )
    assert bag(again) == first
    assert bag(read_table(spark, names_path)) == names_1
    assert bag(read_table(spark, recipes_path)) == recipes_1
    new = [k for k in first if k[0] == 3]
    assert len(new) == 1 and new[0][1] == "Supreme"
    ids = [int(x) for x in new[0][2].split(", ")]
    assert ids == sorted(set(ids))


def test_catalogue_upsert_without_recipes(spark):
    names = spark.createDataFrame([(3, "Old"), (None, "Unnamed")], "pizza_id BIGINT, pizza_name STRING")
    recipes = spark.createDataFrame([(3, "1, 2")], "pizza_id BIGINT, toppings STRING")
    new_names, new_recipes = catalog.upsert_all_toppings_item(names, recipes)
    assert bag(new_names) == Counter({(None, "Unnamed"): 1, (3, "Supreme"): 1})
    assert bag(new_recipes) == Counter({(3, ""): 1})


def test_browsable_dataset_round_trip(spark, odd_dir):
    t = RawTables(spark, odd_dir)
    expected = bag(loyalty.purchase_member_flag(t.purchases, t.members, t.menu))
    assert bag(reports.purchase_member_flag(spark, odd_dir)) == expected
    ranked = bag(loyalty.member_purchase_rank(t.purchases, t.members, t.menu))
    assert bag(reports.member_purchase_rank(spark, odd_dir)) == ranked


def test_browsable_keeps_blanks_and_nulls(spark, scratch_dir):
    # made-up rows exercising blanks, quotes, commas and NULL next to ''
    df = spark.createDataFrame(
        [("  A ", "x, \"y\"", 1), (None, "", 2), ("", None, None)], "a STRING, b STRING, c INT"
    )
    back = jobs.publish_browsable(spark, df, os.path.join(scratch_dir, "csv"), "a STRING, b STRING, c INT")
    assert bag(back) == bag(df)


def test_nightly_refresh_matches_report(spark, odd_dir):
    assert bag(reports.delivery_report_refresh(spark, odd_dir)) == bag(reports.delivery_report(spark, odd_dir))
    assert bag(reports.delivery_report_refresh(spark, odd_dir)) == bag(reports.delivery_report(spark, odd_dir))


def test_results_of_two_folders_can_both_be_read(spark, odd_dir, tiny_dir):
    odd, tiny = (reports.order_reconciliation(spark, folder) for folder in (odd_dir, tiny_dir))
    assert odd.count() != tiny.count()
    lines = [reports.clean_order_lines(spark, folder) for folder in (odd_dir, tiny_dir)]
    assert [df.count() for df in lines] == [RawTables(spark, folder).customer_orders.count() for folder in (odd_dir, tiny_dir)]

"""Ties for first place: top-k reports break them, tie-keeping reports keep them all."""

from __future__ import annotations

import datetime as dt

from seed import SEED_ROWS, write_tables
from slicewise.plans import reports


def test_ties(spark, tmp_path):
    # made-up rows: products 2 and 5 are bought equally often, toppings 'Basil'
    # and 'basil' are added equally often, orders 7 and 8 have the same size
    t = dt.datetime(2021, 3, 1, 12, 0)
    rows = dict(SEED_ROWS)
    rows["purchases"] = [("A", dt.date(2021, 3, 1), 5), ("B", dt.date(2021, 3, 2), 2),
                         ("A", dt.date(2021, 3, 3), 2), ("C", dt.date(2021, 3, 4), 5), ("C", dt.date(2021, 3, 4), None)]
    rows["menu"] = [(2, "curry", 15), (5, "gyoza", 8)]
    rows["pizza_toppings"] = [(1, "basil"), (2, "Basil"), (3, "Olives")]
    rows["customer_orders"] = [
        (7, 1, 1, "3", "1", t), (7, 1, 1, "3", "2", t),
        (8, 2, 2, "3, 3", "", t), (8, 2, 2, "", "1, 2", t),
    ]
    folder = write_tables(spark, str(tmp_path), rows)
    assert [tuple(r) for r in reports.top_selling_item(spark, folder).collect()] == [(2, "curry", 2)]
    assert [tuple(r) for r in reports.top_extra(spark, folder).collect()] == [("Basil", 2)]
    assert [tuple(r) for r in reports.top_exclusion(spark, folder).collect()] == [("Olives", 4)]
    assert sorted(tuple(r) for r in reports.largest_orders(spark, folder).collect()) == [(7, 2), (8, 2)]
    favourites = sorted(tuple(r) for r in reports.customer_favorite_items(spark, folder).collect())
    assert favourites == [("A", 2, "curry", 1), ("A", 5, "gyoza", 1), ("B", 2, "curry", 1), ("C", 5, "gyoza", 1)]

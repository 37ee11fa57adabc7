"""Small illustrative tables used by the worked examples in the tests.

The rows are published sample rows of a practice exercise, not real customers
or couriers. They are written as Parquet files with the raw schemas, so every report can be run on
them end to end and checked against values worked out by hand.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

from slicewise.sources.schemas import schema_of

D = dt.date
T = dt.datetime

SEED_ROWS = {
    "purchases": [
        ("A", D(2021, 1, 1), 1), ("A", D(2021, 1, 1), 2), ("A", D(2021, 1, 7), 2),
        ("A", D(2021, 1, 10), 3), ("A", D(2021, 1, 11), 3), ("A", D(2021, 1, 11), 3),
        ("B", D(2021, 1, 1), 2), ("B", D(2021, 1, 2), 2), ("B", D(2021, 1, 4), 1),
        ("B", D(2021, 1, 11), 1), ("B", D(2021, 1, 16), 3), ("B", D(2021, 2, 1), 3),
        ("C", D(2021, 1, 1), 3), ("C", D(2021, 1, 1), 3), ("C", D(2021, 1, 7), 3),
    ],
    "menu": [(1, "sushi", 10), (2, "curry", 15), (3, "ramen", 12)],
    "members": [("A", D(2021, 1, 7)), ("B", D(2021, 1, 9))],
    "runners": [(1, T(2021, 1, 1)), (2, T(2021, 1, 3)), (3, T(2021, 1, 8)), (4, T(2021, 1, 15))],
    "customer_orders": [
        (1, 101, 1, "", "", T(2020, 1, 1, 18, 5, 2)),
        (2, 101, 1, "", "", T(2020, 1, 1, 19, 0, 52)),
        (3, 102, 1, "", "", T(2020, 1, 2, 23, 51, 23)),
        (3, 102, 2, "", None, T(2020, 1, 2, 23, 51, 23)),
        (4, 103, 1, "4", "", T(2020, 1, 4, 13, 23, 46)),
        (4, 103, 1, "4", "", T(2020, 1, 4, 13, 23, 46)),
        (4, 103, 2, "4", "", T(2020, 1, 4, 13, 23, 46)),
        (5, 104, 1, "null", "1", T(2020, 1, 8, 21, 0, 29)),
        (6, 101, 2, "null", "null", T(2020, 1, 8, 21, 3, 13)),
        (7, 105, 2, "null", "1", T(2020, 1, 8, 21, 20, 29)),
        (8, 102, 1, "null", "null", T(2020, 1, 9, 23, 54, 33)),
        (9, 103, 1, "4", "1, 5", T(2020, 1, 10, 11, 22, 59)),
        (10, 104, 1, "null", "null", T(2020, 1, 11, 18, 34, 49)),
        (10, 104, 1, "2, 6", "1, 4", T(2020, 1, 11, 18, 34, 49)),
    ],
    "runner_orders": [
        (1, 1, "2020-01-01 18:15:34", "20km", "32 minutes", ""),
        (2, 1, "2020-01-01 19:10:54", "20km", "27 minutes", ""),
        (3, 1, "2020-01-03 00:12:37", "13.4km", "20 mins", None),
        (4, 2, "2020-01-04 13:53:03", "23.4", "40", None),
        (5, 3, "2020-01-08 21:10:57", "10", "15", None),
        (6, 3, "null", "null", "null", "Restaurant Cancellation"),
        (7, 2, "2020-01-08 21:30:45", "25km", "25mins", "null"),
        (8, 2, "2020-01-10 00:15:02", "23.4 km", "15 minute", "null"),
        (9, 2, "null", "null", "null", "Customer Cancellation"),
        (10, 1, "2020-01-11 18:50:20", "10km", "10minutes", "null"),
    ],
    "pizza_names": [(1, "Meatlovers"), (2, "Vegetarian")],
    "pizza_recipes": [(1, "1, 2, 3, 4, 5, 6, 8, 10"), (2, "4, 6, 7, 9, 11, 12")],
    "pizza_toppings": [
        (1, "Bacon"), (2, "BBQ Sauce"), (3, "Beef"), (4, "Cheese"), (5, "Chicken"), (6, "Mushrooms"),
        (7, "Onions"), (8, "Pepperoni"), (9, "Peppers"), (10, "Salami"), (11, "Tomatoes"), (12, "Tomato Sauce"),
    ],
    "runner_ratings": [
        (1, 4, "long way, so it had cooled down"),
        (2, 4, None),
        (3, 5, "arrived early"),
        (4, 2, "lukewarm at best"),
        (5, 5, None),
        (7, 4, "quick, though the toppings had slid off"),
        (8, 5, "better than last week"),
        (10, 5, "fine"),
    ],
}


def write_tables(spark: SparkSession, folder: str, rows: dict[str, list[tuple]]) -> str:
    """Write each table of ``rows`` as ``<folder>/<name>.parquet`` with its raw schema."""
    for name, data in rows.items():
        spark.createDataFrame(data, schema_of(name)).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder

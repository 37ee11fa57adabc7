"""Explicit schemas of the raw tables.

Every column is nullable: the source systems declare no keys and no NOT NULL
constraints, so the jobs must cope with nulls anywhere. Reading with these
schemas (instead of inferring) keeps the column types stable when a file is
written by a different tool, and lets streaming readers start without
sampling the data.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

RAW_SCHEMAS: dict[str, str] = {
    # restaurant loyalty programme
    "purchases": "customer_id STRING, order_date DATE, product_id BIGINT",
    "menu": "product_id BIGINT, product_name STRING, price INT",
    "members": "customer_id STRING, join_date DATE",
    # pizza delivery service
    "runners": "runner_id BIGINT, registration_date TIMESTAMP_NTZ",
    "customer_orders": (
        "order_id BIGINT, customer_id BIGINT, pizza_id BIGINT, "
        "exclusions STRING, extras STRING, order_time TIMESTAMP_NTZ"
    ),
    "runner_orders": (
        "order_id BIGINT, runner_id BIGINT, pickup_time STRING, "
        "distance STRING, duration STRING, cancellation STRING"
    ),
    "pizza_names": "pizza_id BIGINT, pizza_name STRING",
    "pizza_recipes": "pizza_id BIGINT, toppings STRING",
    "pizza_toppings": "topping_id BIGINT, topping_name STRING",
    "runner_ratings": "order_id BIGINT, rating INT, review STRING",
    # log of rows received into the tables above
    "arrivals": "source_table STRING, event_time TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ",
}

# Output schemas of the cleaned tables written by the cleaning jobs.
CLEAN_ORDER_LINES_SCHEMA = RAW_SCHEMAS["customer_orders"]
CLEAN_DELIVERIES_SCHEMA = (
    "order_id BIGINT, runner_id BIGINT, pickup_time TIMESTAMP_NTZ, "
    "distance DOUBLE, duration DOUBLE, cancellation STRING"
)


def schema_of(name: str) -> StructType:
    """Return the StructType of raw table ``name``."""
    return StructType.fromDDL(RAW_SCHEMAS[name])

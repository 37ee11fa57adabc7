"""Reports on zone-less times give the same rows whatever the session time zone."""

from __future__ import annotations

import os

import pytest

from sample_data import data_root
from oracle import assert_same
from slicewise.operators import deliveries, loyalty, orders, pricing
from slicewise.plans import reports
from slicewise.streaming import jobs as streams

CASES = [
    ("daily_operations_summary", orders.DAILY_OPERATIONS_SUMMARY_SQL),
    ("items_by_hour", orders.ITEMS_BY_HOUR_SQL),
    ("orders_by_weekday", orders.ORDERS_BY_WEEKDAY_SQL),
    ("delivery_report", pricing.DELIVERY_REPORT_SQL),
    ("avg_pickup_minutes", deliveries.AVG_PICKUP_MINUTES_SQL),
    ("runner_signups_calendar_weeks", deliveries.RUNNER_SIGNUPS_CALENDAR_WEEKS_SQL),
    ("purchase_member_flag", loyalty.PURCHASE_MEMBER_FLAG_SQL),
    ("stream_hourly_order_counts", streams.STREAM_HOURLY_ORDER_COUNTS_SQL),
]


@pytest.fixture
def new_york(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_same_rows_in_a_daylight_saving_zone(new_york, name, sql):
    folder = os.path.join(data_root(), "odd")
    assert_same(getattr(reports, name)(new_york, folder), folder, sql)

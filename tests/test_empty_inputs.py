"""Reports on empty tables: zero counts, NULL where a value is undefined, no rows where nothing qualifies."""

from __future__ import annotations

import pytest

from seed import write_tables
from slicewise.plans import reports
from slicewise.sources.schemas import RAW_SCHEMAS


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("empty")), {name: [] for name in RAW_SCHEMAS})


@pytest.mark.parametrize(
    "name,expected",
    [
        ("items_ordered", [(0,)]),
        ("unique_orders", [(0,)]),
        ("items_with_both_changes", [(None,)]),
        ("total_revenue", [(0,)]),
        ("net_revenue", [(None,)]),
        ("delivery_time_spread", [(None,)]),
        ("largest_orders", []),
        ("top_selling_item", []),
        ("customer_total_spend", []),
        ("runner_signups_by_week", []),
        ("runner_signups_calendar_weeks", []),
        ("delivery_report", []),
        ("order_line_labels", []),
        ("ingredient_usage", []),
        ("approx_top_accounts", []),
        ("runner_scorecard", []),
        ("prep_time_trend_model", [(0, None, None, None)]),
        ("approx_unique_orders", [(0.0,)]),
    ],
)
def test_empty_tables(spark, empty_dir, name, expected):
    assert [tuple(r) for r in getattr(reports, name)(spark, empty_dir).collect()] == expected

"""Every report with reference SQL gives the same rows as DuckDB running that SQL.

Run on the smallest sample and on the sample with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import importlib
import os

import pytest

from sample_data import data_root
from oracle import assert_same
from slicewise.plans import reports

SQL_MODULES = [
    "slicewise.operators.loyalty",
    "slicewise.operators.orders",
    "slicewise.operators.deliveries",
    "slicewise.operators.pricing",
    "slicewise.operators.ingredients",
    "slicewise.operators.quality",
    "slicewise.operators.trends",
    "slicewise.operators.activity",
    "slicewise.operators.arrivals",
    "slicewise.operators.baskets",
    "slicewise.operators.programme",
    "slicewise.operators.receipts",
    "slicewise.operators.catalog",
    "slicewise.plans.jobs",
    "slicewise.streaming.jobs",
]


def _cases():
    cases = {}
    for path in SQL_MODULES:
        module = importlib.import_module(path)
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                if hasattr(reports, name):
                    cases[name] = getattr(module, attr)
    return sorted(cases.items())


CASES = _cases()


def test_every_report_has_a_case():
    assert len(CASES) >= 70


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, name, sql, sample):
    folder = os.path.join(data_root(), sample)
    assert_same(getattr(reports, name)(spark, folder), folder, sql)

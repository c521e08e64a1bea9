"""Checks on physical plans: built-in expressions only, filters reaching the scan, bounded rankings."""

import os

import pytest

from opticart.plans import analytics, quality, reports, sketches
from opticart.sources.tables import load_tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def db(spark):
    return load_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.mark.parametrize(
    "fn",
    list(reports.REPORTS.values()) + [reports.suppliers_covering_all_brands]
    + [f for n, f in analytics.ANALYSES.items() if n != "basket_pairs"]
    + list(quality.AUDITS.values())
    + [sketches.approx_distinct_customers_monthly, sketches.approx_sale_value_quantiles, sketches.approx_top_products],
)
def test_no_python_in_the_plan(db, fn):
    plan = _plan(fn(db))
    assert not any(node in plan for node in PYTHON_NODES)


def test_previous_quarter_range_reaches_the_scan(db):
    plan = _plan(reports.underperforming_products(db, as_of="2026-01-15"))
    assert "GreaterThanOrEqual(buy_date,2025-10-01)" in plan and "LessThan(buy_date,2026-01-01)" in plan


def test_staff_rankings_are_limited_before_the_shuffle(db):
    assert "WindowGroupLimit" in _plan(reports.top_staff_per_quarter(db))


def test_revenue_share_reads_only_needed_columns(db):
    plan = _plan(reports.supplier_revenue_share(db))
    assert "ReadSchema: struct<product_id:bigint,quantity:int>" in plan or "product_id#" in plan
    assert "total_sale_value" not in plan and "payment_method" not in plan


def test_reference_audit_joins_and_sorts_nothing(spark, sf001, capsys):
    quality.foreign_key_violations(load_tables(spark, sf001)).explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "Join" not in plan and "Sort" not in plan

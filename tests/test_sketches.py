import math
import os

import duckdb
import pytest
from fixtures import d, make_db

from opticart.plans import sketches
from opticart.sources.tables import load_tables


@pytest.fixture(scope="module")
def db(spark):
    return load_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


def _exact(sql, tables_dir):
    return dict(duckdb.sql(sql.format(t=os.path.join(tables_dir, "buys_details.parquet"))).fetchall())


def test_distinct_customers_within_bounds(db):
    exact = _exact("select strftime(buy_date, '%Y-%m'), count(distinct cust_person_id) from '{t}' group by 1", db.tables_dir)
    got = {r.year_month: r.approx_customers for r in sketches.approx_distinct_customers_monthly(db).collect()}
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert got[k] == v if v < 100 else abs(got[k] - v) <= 0.05 * v


def test_product_buyers_within_bounds(db):
    exact = _exact("select product_id, count(distinct cust_person_id) from '{t}' group by 1", db.tables_dir)
    got = {r.product_id: r.approx_buyers for r in sketches.approx_product_buyers(db).collect()}
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert got[k] == v if v < 100 else abs(got[k] - v) <= 0.05 * v


def test_quantile_ranks_within_one_percent(db):
    rows = sketches.approx_sale_value_quantiles(db).collect()
    path = os.path.join(db.tables_dir, "buys_details.parquet")
    prod = os.path.join(db.tables_dir, "product.parquet")
    for r in rows:
        cond = "p.category IS NULL" if r.category is None else f"p.category = '{r.category}'"
        vals = sorted(x[0] for x in duckdb.sql(
            f"select b.total_sale_value from '{path}' b join '{prod}' p using (product_id) "
            f"where b.total_sale_value is not null and {cond}").fetchall())
        n = len(vals)
        assert n == r.lines
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_top_products_are_the_exact_heavy_hitters(db):
    exact = _exact("select product_id, count(*) from '{t}' group by 1", db.tables_dir)
    n = sum(exact.values())
    got = {r.product_id: r.approx_lines for r in sketches.approx_top_products(db).collect()}
    assert {p for p, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[p] >= 0.009 * n and abs(c - exact[p]) <= 0.001 * n for p, c in got.items())


def test_stratified_sample_size_and_repeatability(db):
    s = sketches.stratified_purchase_sample(db, 0.05, seed=7)
    per = {r.payment_method: r["count"] for r in s.groupBy("payment_method").count().collect()}
    full = {r.payment_method: r["count"] for r in db["buys_details"].groupBy("payment_method").count().collect()}
    for k, m in full.items():
        assert abs(per.get(k, 0) - 0.05 * m) <= 4 * math.sqrt(0.05 * m) + 1
    again = sketches.stratified_purchase_sample(db, 0.05, seed=7)
    assert s.exceptAll(again).count() == 0 and again.exceptAll(s).count() == 0


def test_sample_keeps_stored_rows_unchanged(spark):
    rows = [{"cust_person_id": 1, "product_id": 1, "buy_date": d("2024-01-01"), "payment_method": None, "quantity": 1}] * 50
    db = make_db(spark, buys_details=rows)
    out = sketches.stratified_sample(db["buys_details"], "payment_method", {None: 1.0}, seed=1)
    assert out.count() == 50

import os

import pytest
from compare import assert_same_rows, duck_rows
from fixtures import d, make_db, money

from opticart.plans import analytics
from opticart.plans.reference_sql import reference_sql
from opticart.sources.tables import load_tables

# basket_pairs and the approximate repeat_purchase_interval have their own tests below.
NAMES = [n for n in analytics.ANALYSES if n not in ("basket_pairs", "repeat_purchase_interval")]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_analysis_matches_reference_sql(spark, name, folder):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(tables_dir):
        pytest.skip("no such data folder")
    got = getattr(analytics, name)(load_tables(spark, tables_dir)).collect()
    _, want = duck_rows(reference_sql(name), tables_dir)
    assert_same_rows(got, want)


def test_basket_pairs_match_brute_force_self_join(spark):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = analytics.basket_pairs(load_tables(spark, tables_dir), min_baskets=3).collect()
    _, want = duck_rows(reference_sql("basket_pairs").replace(">= 20", ">= 3"), tables_dir)
    assert_same_rows(got, want)


def test_basket_pairs_small(spark):
    lines = []
    for cust in range(1, 5):  # four baskets hold products 1 and 2; one also holds 3
        lines.append({"cust_person_id": cust, "product_id": 1, "buy_date": d("2024-01-01"), "quantity": 1})
        lines.append({"cust_person_id": cust, "product_id": 2, "buy_date": d("2024-01-01"), "quantity": 1})
    lines.append(dict(lines[0]))  # exact repeat changes nothing
    lines.append({"cust_person_id": 1, "product_id": 3, "buy_date": d("2024-01-01"), "quantity": 1})
    lines.append({"cust_person_id": 9, "product_id": 3, "buy_date": d("2024-01-02"), "quantity": 1})
    rows = analytics.basket_pairs(make_db(spark, buys_details=lines), min_baskets=2).collect()
    assert [(r.product_a, r.product_b, r.baskets, r.support_a, r.support_b) for r in rows] == [(1, 2, 4, 4, 4)]
    assert rows[0].lift == pytest.approx(4 * 5 / 16)


def test_prescription_conversion_window_edges(spark):
    rx = [
        {"prescription_id": 1, "opti_emp_person_id": 7, "cust_person_id": 1, "issue_date": d("2024-01-01")},
        {"prescription_id": 2, "opti_emp_person_id": 7, "cust_person_id": 2, "issue_date": d("2024-01-01")},
        {"prescription_id": 3, "opti_emp_person_id": 7, "cust_person_id": 3, "issue_date": d("2024-01-01")},
        {"prescription_id": 4, "opti_emp_person_id": None, "cust_person_id": 1, "issue_date": d("2024-01-01")},
    ]
    buys = [
        {"cust_person_id": 1, "product_id": 1, "buy_date": d("2024-03-31"), "quantity": 1},  # day 90: converts
        {"cust_person_id": 2, "product_id": 1, "buy_date": d("2024-04-01"), "quantity": 1},  # day 91: too late
        {"cust_person_id": 3, "product_id": 1, "buy_date": d("2023-12-31"), "quantity": 1},  # before issue
        {"cust_person_id": 3, "product_id": 1, "buy_date": d("2024-01-01"), "quantity": 1},  # same day converts
    ]
    rows = analytics.prescription_conversion(make_db(spark, prescription=rx, buys_details=buys)).collect()
    assert [(r.opti_emp_person_id, r.prescriptions, r.converted) for r in rows] == [(7, 3, 2)]


def test_sale_value_discrepancy_zero_expected(spark):
    db = make_db(
        spark,
        product=[{"product_id": 1, "price": money(10)}],
        buys_details=[
            {"cust_person_id": 1, "product_id": 1, "buy_date": d("2024-01-01"), "quantity": 0, "total_sale_value": money(5)},
            {"cust_person_id": 2, "product_id": 1, "buy_date": d("2024-01-01"), "quantity": 2, "total_sale_value": money(15)},
            {"cust_person_id": 3, "product_id": 1, "buy_date": d("2024-01-01"), "quantity": 2, "total_sale_value": money(14.99)},
        ],
    )
    rows = analytics.sale_value_discrepancy(db).collect()
    assert sorted(r.cust_person_id for r in rows) == [1, 3]


def test_repeat_interval_median_within_rank_bound(spark):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = analytics.repeat_purchase_interval(load_tables(spark, tables_dir)).collect()
    sql = """
        WITH days AS (
            SELECT DISTINCT b.cust_person_id, coalesce(lower(trim(p.category)), 'unknown') AS category, b.buy_date
            FROM buys_details b JOIN product p ON p.product_id = b.product_id)
        SELECT category, date_diff('day', lag(buy_date) OVER (PARTITION BY cust_person_id, category ORDER BY buy_date), buy_date)
        FROM days"""
    _, gaps = duck_rows(sql, tables_dir)
    by_cat = {}
    for cat, gap in gaps:
        if gap is not None:
            by_cat.setdefault(cat, []).append(gap)
    assert {r.category for r in rows} == set(by_cat)
    for r in rows:
        values = sorted(by_cat[r.category])
        n = len(values)
        assert r.repeats == n and r.mean_days == pytest.approx(sum(values) / n)
        below = sum(1 for v in values if v < r.median_days)
        at_most = sum(1 for v in values if v <= r.median_days)
        assert below - 0.01 * n <= 0.5 * n <= at_most + 0.01 * n

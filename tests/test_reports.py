import pytest
from compare import assert_same_rows, duck_rows
from fixtures import d, make_db, money

from opticart.plans import reports
from opticart.plans.reference_sql import reference_sql
from opticart.sources.tables import load_tables

REPORT_NAMES = list(reports.REPORTS) + ["suppliers_covering_all_brands"]


@pytest.mark.parametrize("name", REPORT_NAMES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_reference_sql(spark, name, folder, request):
    import os

    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(tables_dir):
        pytest.skip("no such data folder")
    got = getattr(reports, name)(load_tables(spark, tables_dir)).collect()
    _, want = duck_rows(reference_sql(name), tables_dir)
    assert_same_rows(got, want, ordered=True)


FALLBACKS = {
    "brand_profitability": ("No data", 0, 0, 0, 0),
    "top_models_by_age": ("No data", 0),
    "top_staff_per_quarter": ("No data", None, "No data", 0, 0, None, None),
    "underperforming_products": (0, "No data", 0),
    "category_month_cube": ("No data", "No data", 0),
    "seasonal_sellouts": (0, "No data", "No data", 0, 0),
    "top_payment_method": ("No data", 0, 0),
    "optometrist_workload": (0, "No data", 0, 0),
    "supplier_revenue_share": (0, "No data", 0, 0),
    "warranty_rollup": ("No data", "No data", 0, 0),
    "peak_demand_months": ("No data", 0),
}


@pytest.mark.parametrize("name", list(FALLBACKS))
def test_empty_input_gives_fallback_row(spark, name):
    db = make_db(spark)
    rows = [tuple(r) for r in getattr(reports, name)(db).collect()]
    assert len(rows) == 1
    assert all(
        (a is None and b is None) or (a is not None and b is not None and (a == b or float(a) == float(b)))
        for a, b in zip(rows[0], FALLBACKS[name])
    )


def test_brand_margin_threshold_is_strict_and_cost_defaults_to_zero(spark):
    db = make_db(
        spark,
        product=[
            {"product_id": 1, "brand": "A", "price": money(10)},
            {"product_id": 2, "brand": "B", "price": money(10)},
            {"product_id": 3, "brand": "C", "price": money(10)},
        ],
        buys_details=[
            {"cust_person_id": 1, "product_id": 1, "buy_date": d("2024-01-01"), "quantity": 1},
            {"cust_person_id": 1, "product_id": 2, "buy_date": d("2024-01-01"), "quantity": 2},
            {"cust_person_id": 1, "product_id": 3, "buy_date": d("2024-01-01"), "quantity": 0},
        ],
        supplies_details=[
            {"supplier_id": 1, "product_id": 1, "supply_date": d("2024-01-01"), "unit_cost": money(8)},
            {"supplier_id": 2, "product_id": 1, "supply_date": d("2024-01-02"), "unit_cost": money(8)},
            {"supplier_id": 1, "product_id": 1, "supply_date": d("2024-01-03"), "unit_cost": None},
        ],
    )
    rows = reports.brand_profitability(db).collect()
    # A: margin exactly 0.20 is not kept; B: never supplied, cost 0; C: zero revenue drops.
    assert [r.brand for r in rows] == ["B"]
    assert rows[0].total_cost == 0.0 and rows[0].profit_margin == 1.0


def test_age_band_edges(spark):
    people = [
        {"person_id": 1, "dob": d("1996-01-15")},  # 30 on the day
        {"person_id": 2, "dob": d("1996-01-16")},  # 29, birthday tomorrow
        {"person_id": 3, "dob": d("1985-01-15")},  # 41 on the day
        {"person_id": 4, "dob": d("1985-01-16")},  # still 40
        {"person_id": 5, "dob": None},
    ]
    db = make_db(
        spark,
        person=people + [people[0]],
        shop_customer=[{"cust_person_id": i} for i in range(1, 6)],
        product=[{"product_id": i, "model": f"M{i}"} for i in range(1, 6)],
        buys_details=[
            {"cust_person_id": i, "product_id": i, "buy_date": d("2024-01-01"), "quantity": i} for i in range(1, 6)
        ],
    )
    rows = reports.top_models_by_age(db, as_of="2026-01-15", top_n=5).collect()
    assert {r.model: r.total_purchased for r in rows} == {"M1": 1, "M4": 4}


def test_top_staff_keeps_either_ranking(spark):
    product = [{"product_id": 1, "price": money(1)}, {"product_id": 2, "price": money(100)}]
    sales = []
    for emp in range(1, 5):  # employees 1-4 sell many cheap units
        sales.append({"emp_person_id": emp, "product_id": 1, "date_sold": d("2024-02-01"), "quantity": 10 + emp})
    for emp in range(5, 9):  # employees 5-8 sell few expensive units
        sales.append({"emp_person_id": emp, "product_id": 2, "date_sold": d("2024-02-01"), "quantity": emp - 4})
    db = make_db(
        spark,
        product=product,
        sells_details=sales,
        employee=[{"emp_person_id": e, "emp_id": f"E{e}"} for e in range(1, 9)],
    )
    rows = reports.top_staff_per_quarter(db).collect()
    assert len(rows) == 6
    assert {r.emp_person_id for r in rows if r.top_qty_flag} == {2, 3, 4}
    assert {r.emp_person_id for r in rows if r.top_value_flag} == {6, 7, 8}
    assert rows[0].quarter_label == "2024-Q1"


def test_division_with_empty_divisor_keeps_every_supplier(spark):
    db = make_db(
        spark,
        shop_supplier=[{"supplier_id": 1, "name": "a"}, {"supplier_id": 2, "name": "b"}],
        product=[{"product_id": 1, "brand": "X", "category": "Sunglasses"}],
    )
    assert [r.supplier_id for r in reports.suppliers_covering_all_brands(db).collect()] == [1, 2]

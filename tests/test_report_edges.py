"""Edge cases of the standing reports on small tables built here."""

from decimal import Decimal

from fixtures import d, make_db, money

from opticart.plans import reports


def _line(cust, product, day, qty=1, **kw):
    return dict(cust_person_id=cust, product_id=product, buy_date=d(day), quantity=qty, **kw)


def test_category_match_ignores_case_and_keeps_null_brand_apart_from_subtotal(spark):
    db = make_db(
        spark,
        product=[
            {"product_id": 1, "brand": "A", "category": "SUNGLASSES "},
            {"product_id": 2, "brand": None, "category": "Sports Sunglasses"},
            {"product_id": 3, "brand": "B", "category": "Eyeglasses"},
        ],
        buys_details=[_line(1, 1, "2024-01-05", 2), _line(1, 2, "2024-01-06", 3), _line(1, 3, "2024-01-07", 9),
                      _line(2, 1, "2024-03-01", 7)],
    )
    rows = [tuple(r) for r in reports.category_month_cube(db, top_n=None).collect()]
    assert rows[:3] == [("2024-01", "A", 2), ("2024-01", None, 3), ("2024-01", None, 5)]
    assert rows[-1] == (None, None, 12)
    peak = [tuple(r) for r in reports.peak_demand_months(db).collect()]
    assert peak == [("2024-03", 7), ("2024-01", 5)]  # the busiest month is not the earliest


def test_seasonal_sellout_counts_equality_and_pools_years(spark):
    db = make_db(
        spark,
        product=[{"product_id": 1, "model": "M"}],
        buys_details=[_line(1, 1, "2023-12-10", 2), _line(2, 1, "2025-01-10", 3)],
        supplies_details=[{"supplier_id": 1, "product_id": 1, "supply_date": d("2024-02-01"), "quantity": 5}],
    )
    assert [tuple(r) for r in reports.seasonal_sellouts(db).collect()] == [(1, "M", "Winter", 5, 5)]


def test_payment_method_ties_and_null_group(spark):
    db = make_db(spark, buys_details=[
        _line(1, 1, "2024-01-01", payment_method="Cash"), _line(1, 2, "2024-01-01", payment_method="Cash"),
        _line(2, 1, "2024-01-01", payment_method="Card"), _line(3, 1, "2024-01-01", payment_method="Card"),
        _line(4, 1, "2024-01-01"), _line(5, 1, "2024-01-01"),
    ])
    # Three methods tie at two lines; the text order puts Card first and the null group last.
    assert [tuple(r) for r in reports.top_payment_method(db, top_n=3).collect()] == [
        ("Card", 2, 2), ("Cash", 2, 1), (None, 2, 2)]


def test_workload_mean_rounds_half_up(spark):
    opts = [{"opti_emp_person_id": i, "opt_emp_id": f"O{i}"} for i in range(1, 9)]
    counts = [3, 2, 2, 1, 1, 0, 0, 0]  # mean 9 / 8 = 1.125
    rx, pid = [], 0
    for opt, n in zip(range(1, 9), counts):
        for _ in range(n):
            pid += 1
            rx.append({"prescription_id": pid, "opti_emp_person_id": opt, "cust_person_id": 1})
    rx.append({"prescription_id": 99, "opti_emp_person_id": None, "cust_person_id": 1})
    rows = reports.optometrist_workload(make_db(spark, optometrist=opts, prescription=rx)).collect()
    assert {r.avg_prescriptions_per_optometrist for r in rows} == {Decimal("1.13")}
    assert [r.num_prescriptions for r in rows] == sorted(counts, reverse=True)


def test_every_supplier_of_a_product_gets_its_revenue(spark):
    db = make_db(
        spark,
        product=[{"product_id": 1, "price": money(10)}, {"product_id": 2, "price": money(5)}],
        shop_supplier=[{"supplier_id": s, "name": f"S{s}"} for s in (1, 2)],
        supplies_details=[{"supplier_id": 1, "product_id": 1, "supply_date": d("2024-01-01")},
                          {"supplier_id": 2, "product_id": 1, "supply_date": d("2024-01-01")},
                          {"supplier_id": 2, "product_id": 2, "supply_date": d("2024-01-01")},
                          {"supplier_id": 3, "product_id": 2, "supply_date": d("2024-01-01")}],  # 3 is unknown
        buys_details=[_line(1, 1, "2024-01-02", 3), _line(1, 2, "2024-01-02", 2)],
    )
    rows = [tuple(r) for r in reports.supplier_revenue_share(db).collect()]
    assert rows == [(2, "S2", Decimal("40.00"), Decimal("57.14")), (1, "S1", Decimal("30.00"), Decimal("42.86"))]


def test_warranty_months_take_the_first_number_and_shared_plans_count_twice(spark):
    db = make_db(
        spark,
        warranty=[{"warr_no": "W1", "period": "2 years", "status": "Active"},
                  {"warr_no": "W2", "period": "lifetime", "status": "Active"}],
        buys_details=[_line(1, 1, "2024-01-02", warr_no="W1"), _line(2, 1, "2024-02-02", warr_no="W1"),
                      _line(3, 1, "2024-02-03", warr_no="W2"), _line(4, 1, "2024-02-04", warr_no="W9"),
                      _line(5, 1, "2024-02-05")],
    )
    rows = [tuple(r) for r in reports.warranty_rollup(db).collect()]
    assert rows[0] == (None, None, 3, Decimal("2.00"))
    assert ("2024 Q1", "Active", 3, Decimal("2.00")) in rows


def test_division_ignores_repeated_pairs(spark):
    db = make_db(
        spark,
        product=[{"product_id": 1, "brand": "X", "category": "Eyeglasses"},
                 {"product_id": 2, "brand": "Y", "category": "Eyeglasses"}],
        shop_supplier=[{"supplier_id": s, "name": f"S{s}"} for s in (1, 2)],
        supplies_details=[{"supplier_id": 1, "product_id": 1, "supply_date": d("2024-01-01")},
                          {"supplier_id": 1, "product_id": 1, "supply_date": d("2024-01-02")},
                          {"supplier_id": 1, "product_id": 2, "supply_date": d("2024-01-01")},
                          {"supplier_id": 2, "product_id": 1, "supply_date": d("2024-01-01")},
                          {"supplier_id": 2, "product_id": 1, "supply_date": d("2024-01-03")}],
    )
    assert [r.supplier_id for r in reports.suppliers_covering_all_brands(db).collect()] == [1]

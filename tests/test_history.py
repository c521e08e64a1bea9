"""Analyses over time: against their statements on sample tables, and edge cases on rows made up for the tests."""

import os
from decimal import Decimal

import pytest
from compare import assert_same_rows, duck_rows
from fixtures import d, make_db, money, ts

from opticart import jobs
from opticart.plans import customers, history, maintenance
from opticart.plans.reference_sql import reference_sql

NAMES = ["fifo_cost_of_sales", "month_close_restatement", "customer_cohort_retention", "prescription_changes", "employee_tenure_sales",
         "customer_master", "eye_exam_recall", "expire_warranties"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_job_matches_its_statement(spark, name, sf):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    job = getattr(maintenance if name == "expire_warranties" else jobs, name)
    assert_same_rows(job(spark, folder).collect(), duck_rows(reference_sql(name), folder)[1])


def buy(cust, product, day, quantity=1, at=None, **more):
    return dict(cust_person_id=cust, product_id=product, buy_date=d(day), quantity=quantity, recorded_at=ts(at or f"{day} 12:00:00"), **more)


def supply(product, day, quantity, cost):
    return dict(supplier_id=1, product_id=product, supply_date=d(day), quantity=quantity, unit_cost=None if cost is None else money(cost), recorded_at=ts(f"{day} 12:00:00"))


def test_oldest_stock_is_sold_first(spark):
    db = make_db(
        spark,
        buys_details=[buy(1, 1, "2024-01-05", 3), buy(2, 1, "2024-01-01", 2), buy(1, 1, "2024-02-01", 4), buy(1, 1, "2024-04-01", 9), buy(1, 1, "2024-03-01", 0),
                      buy(1, 2, "2024-01-01", 1), buy(1, 3, "2024-01-01", 2), buy(1, 3, "2024-01-01", None), buy(1, 3, "2024-02-01", -1)],
        supplies_details=[supply(1, "2023-12-01", 4, 1), supply(1, "2024-01-20", 2, 3), supply(1, "2024-01-20", 2, 2), supply(1, "2024-09-01", 1, 10),
                          supply(1, "2020-01-01", 5, None), supply(3, "2030-01-01", 100000, 7)])
    got = {tuple(r)[:2]: tuple(r)[2:] for r in history.fifo_cost_of_sales(db).collect()}
    assert got == {
        (1, "2024-01"): (5, 5, Decimal("6.00")),  # four at 1, one at 2
        (1, "2024-02"): (4, 4, Decimal("18.00")),  # 2, 3, 3 and, delivered later, 10
        (1, "2024-04"): (9, 0, Decimal("0.00")), (2, "2024-01"): (1, 0, Decimal("0.00")), (3, "2024-01"): (2, 2, Decimal("14.00"))}


def test_closed_months_keep_what_was_known(spark):
    db = make_db(spark, buys_details=[
        buy(1, 1, "2024-01-31", 1, "2024-02-05 23:59:59"), buy(1, 1, "2024-01-31", 2, "2024-02-06 00:00:00"),  # corrected at the close
        buy(2, 1, "2024-01-10", 5, "2024-01-10 10:00:00", warr_no="B"), buy(2, 1, "2024-01-10", 7, "2024-01-10 10:00:00"),  # recorded at once: nulls first
        buy(3, 1, "2024-02-10", 4, "2024-09-10 10:00:00")])
    got = {r.year_month: tuple(r)[1:] for r in history.month_close_restatement(db).collect()}
    assert got == {"2024-01": (2, 8, None, 2, 9, None, 1), "2024-02": (0, None, None, 1, 4, None, 0)}


def test_cohorts_have_rows_for_quarters_without_buyers(spark):
    db = make_db(spark, buys_details=[buy(1, 1, "2023-12-31"), buy(1, 2, "2023-12-31"), buy(2, 1, "2023-10-01"), buy(2, 1, "2024-04-01"), buy(3, 1, "2024-07-01")])
    got = sorted(tuple(r) for r in history.customer_cohort_retention(db).collect())
    assert got == [("2023-Q4", 0, 2, 2, 1.0), ("2023-Q4", 1, 0, 2, 0.0), ("2023-Q4", 2, 1, 2, 0.5), ("2023-Q4", 3, 0, 2, 0.0), ("2024-Q3", 0, 1, 1, 1.0)]
    assert history.customer_cohort_retention(make_db(spark)).count() == 0


def test_lens_details_are_read_in_any_spelling(spark):
    texts = ["SPH -1.25 CYL -0.50 AXIS 90", " sph+2cyl - 0.25", "SPH .5", "CYL -1.00", "SPH plano CYL -1.00", "", None, "SPH -3.00 CYL DS"]
    rows = [dict(prescription_id=i, cust_person_id=None if i == 3 else 1, issue_date=None if i == 4 else d("2024-01-01"), left_details=t) for i, t in enumerate(texts)]
    got = {r.prescription_id: r for r in history.prescription_changes(make_db(spark, prescription=rows)).collect()}
    assert [got[i].left_power and float(got[i].left_power) for i in range(8)] == [-1.5, 1.875, 0.5, None, None, None, None, -3.0]
    assert [got[i].previous_id for i in range(8)] == [None, 0, 1, None, None, 2, 5, 6] and got[1].left_change == Decimal("3.375")


def test_anniversaries_of_leap_days(spark):
    sold = ["2021-02-27", "2021-02-28", "2024-02-28", "2024-02-29", "2020-02-28"]
    db = make_db(spark, employee=[{"emp_person_id": 1, "hire_date": d("2020-02-29")}, {"emp_person_id": 2}],
                 sells_details=[dict(emp_person_id=e, product_id=1, date_sold=d(day), recorded_at=ts(f"{day} 12:00:00")) for e in (1, 2, 3) for day in sold])
    got = {(r.emp_person_id, r.tenure_years): (r.lines, r.units) for r in history.employee_tenure_sales(db).collect()}
    assert got == {(1, 0): (1, None), (1, 1): (1, None), (1, 3): (1, None), (1, 4): (1, None), (1, None): (1, None), (2, None): (5, None)}


def test_customer_records_are_clean(spark):
    person = dict(person_id=1, f_name="  éLODIE   anne-marie ", l_name="", dob=d("1900-01-01"), gender=" Female", street=" 1  Main St ", city="new YORK", state=" NY", zip=" 501-1234")
    db = make_db(
        spark, person=[person, person, dict(person_id=2, zip="123456", dob=d("2026-01-16"))], shop_customer=[{"cust_person_id": i, "cust_id": f" c{i}"} for i in (1, 2, 3)],
        person_contact=[dict(person_id=1, phone="1-555-123-4567 ext 9", email=None), dict(person_id=1, phone="(555) 999 0000", email=" B@X.ORG"), dict(person_id=3, phone="12", email="a@x.org")])
    got = {r.cust_person_id: tuple(r)[1:] for r in customers.customer_master(db).collect()}
    assert got == {1: (" c1", "Élodie Anne-marie", None, None, "F", "1 Main St", "New York", "NY", "00501", "5551234567", "b@x.org"),
                   2: (" c2", None, None, None, "unknown", None, None, None, None, None, None), 3: (" c3", *[None] * 10)}


def test_plans_end_on_the_last_day_of_short_months(spark):
    periods = {"A": "1 month", "B": "2  Years", "C": "lifetime", "D": "18", "E": None, "F": "6mo"}
    db = make_db(spark, warranty=[dict(warr_no=w, period=p) for w, p in periods.items()],
                 buys_details=[buy(1, 1, day, warr_no=w) for w in "ABCDE" for day in ("2024-01-31", "2024-03-01")])
    got = {r.warr_no: r.end_date for r in maintenance.plan_ends(db["warranty"], db["buys_details"]).collect()}
    assert got == {"A": d("2024-02-29"), "B": d("2026-01-31"), "C": None, "D": d("2025-07-31"), "E": None, "F": None}

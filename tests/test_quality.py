import os

import pytest
from compare import assert_same_rows, duck_rows
from fixtures import d, make_db, ts

from opticart.plans import quality
from opticart.plans.reference_sql import reference_sql
from opticart.sources import tables
from opticart.sources.tables import load_tables

FUNCS = dict(quality.AUDITS, record_summary=tables.record_summary, build_junction_tables=tables.build_junction_tables)


@pytest.mark.parametrize("name", list(FUNCS))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audit_matches_reference_sql(spark, name, folder):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(tables_dir):
        pytest.skip("no such data folder")
    got = FUNCS[name](load_tables(spark, tables_dir)).collect()
    _, want = duck_rows(reference_sql(name), tables_dir)
    assert_same_rows(got, want)


def test_primary_keys_null_part_and_exact_repeats(spark):
    row = {"cust_person_id": 1, "product_id": 2, "buy_date": d("2024-01-01"), "quantity": 1, "recorded_at": ts("2024-01-01 10:00:00")}
    changed = dict(row, quantity=2)
    null_key = dict(row, product_id=None)
    db = make_db(spark, buys_details=[row, row, changed, null_key])
    got = {r.key_text: (r.rows, r.distinct_rows, r.problem) for r in quality.primary_key_violations(db, ["buys_details"]).collect()}
    assert got == {"1|2|2024-01-01": (3, 2, "duplicate_key"), "1|NULL|2024-01-01": (1, 1, "null_key")}


def test_foreign_keys_ignore_null_references(spark):
    db = make_db(
        spark,
        employee=[{"emp_person_id": 1, "supervisor_emp_person_id": None}, {"emp_person_id": 2, "supervisor_emp_person_id": 9}],
        person=[{"person_id": 1}, {"person_id": 2}],
    )
    got = quality.foreign_key_violations(db).where("reference like 'employee.supervisor%'").collect()
    assert [(r.orphan_value, r.child_rows) for r in got] == [("9", 1)]


def test_normalise_contacts_formats(spark):
    # Phone numbers and addresses are made up for the test.
    rows = [
        {"person_id": 1, "phone": "(555) 123-4567", "email": " A@X.EXAMPLE "},
        {"person_id": 1, "phone": "+1 555 123 4567 ext. 12 (evenings)", "email": "b@x.example"},
        {"person_id": 1, "phone": "555-123", "email": None},
        {"person_id": 2, "phone": "5551234567", "email": ""},
    ]
    got = sorted(tuple(r) for r in quality.normalise_contacts(make_db(spark, person_contact=rows)).collect())
    assert got == [(1, "5551234567", "a@x.example", 2), (2, "5551234567", None, 1)]


def test_duplicate_fact_rows_counts(spark):
    row = {"emp_person_id": 1, "product_id": 2, "date_sold": d("2024-01-01"), "quantity": 1, "recorded_at": ts("2024-01-01 10:00:00")}
    db = make_db(spark, sells_details=[row, row, row, dict(row, quantity=5), dict(row, product_id=3)])
    (r,) = quality.duplicate_fact_rows(db, ["sells_details"]).collect()
    assert (r.rows, r.distinct_rows, r.surplus_copies, r.conflicting_keys, r.conflicting_rows) == (5, 3, 2, 1, 2)

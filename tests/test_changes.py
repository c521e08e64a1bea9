import os

import pytest
from compare import assert_same_rows, duck_rows
from fixtures import d, make_db, ts
from pyspark.sql import functions as F

from opticart.operators import changes
from opticart.plans import maintenance
from opticart.plans.reference_sql import reference_sql
from opticart.sources.schema import TABLES

NAMES = [
    "insert_purchase_rows", "update_product_by_key", "update_supplies_by_predicate", "delete_sales_of_employee",
    "delete_blockers", "delete_closure", "delete_persons_with_rules", "upsert_purchase_corrections",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_change_job_matches_reference_sql(spark, name, folder):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(tables_dir):
        pytest.skip("no such data folder")
    got = getattr(maintenance, name)(spark, tables_dir).collect()
    _, want = duck_rows(reference_sql(name), tables_dir)
    assert_same_rows(got, want)


def _line(cust, product, day, rec, **kw):
    return dict(cust_person_id=cust, product_id=product, buy_date=d(day), recorded_at=ts(rec), quantity=1, **kw)


def test_insert_statuses_and_rerun(spark):
    table = [_line(1, 1, "2024-01-01", "2024-01-01 10:00:00")]
    batch = [
        _line(1, 1, "2024-01-01", "2024-02-01 10:00:00"),  # key exists
        _line(2, 1, "2024-01-02", "2024-02-01 10:00:00"),
        _line(2, 1, "2024-01-02", "2024-02-01 10:00:00"),  # exact copy: both repeated
        _line(3, 1, "2024-01-02", "2024-02-01 10:00:00"),  # not a customer
        _line(1, 1, "2024-01-03", "2024-02-01 10:00:00", warr_no="W-NONE"),  # unknown plan
        _line(1, 1, "2024-01-04", "2024-02-01 10:00:00"),
        dict(_line(1, 1, "2024-01-04", "2024-02-01 10:00:00"), product_id=None),
    ]
    db = make_db(spark, shop_customer=[{"cust_person_id": 1}, {"cust_person_id": 2}], product=[{"product_id": 1}])
    spec = TABLES["buys_details"]
    t = spark.createDataFrame([tuple(r.get(c) for c in spec.column_names) for r in table], spec.schema)
    b = spark.createDataFrame([tuple(r.get(c) for c in spec.column_names) for r in batch], spec.schema)
    st = changes.insert_statuses(t, b, spec, db)
    assert sorted(r.status for r in st.collect()) == sorted(
        ["key_exists", "repeated_in_batch", "repeated_in_batch", "orphan", "orphan", "inserted", "null_key"]
    )
    grown = changes.insert_rows(t, st)
    assert grown.count() == 2
    again = changes.insert_statuses(grown, b, spec, db)
    assert "inserted" not in {r.status for r in again.collect()}


def test_update_refuses_too_long_value(spark):
    db = make_db(spark, product=[{"product_id": 1, "size_mm": "52"}])
    with pytest.raises(changes.ChangeRefused):
        changes.update_rows(db["product"], TABLES["product"], {"size_mm": "x" * 51}, F.col("product_id") == 1)


def test_update_null_predicate_never_matches(spark):
    db = make_db(spark, supplies_details=[
        {"supplier_id": 1, "product_id": None, "supply_date": d("2024-01-01"), "quantity": 5},
        {"supplier_id": 1, "product_id": 7, "supply_date": d("2024-01-01"), "quantity": 5},
    ])
    out = changes.update_rows(db["supplies_details"], TABLES["supplies_details"], {"quantity": 1}, F.col("product_id") == 7)
    assert sorted((r.product_id or 0, r.quantity) for r in out.collect()) == [(0, 5), (7, 1)]


def _people_db(spark, with_blocker: bool):
    sales = [{"emp_person_id": 2, "product_id": 1, "date_sold": d("2024-01-01"), "quantity": 1}] if with_blocker else []
    return make_db(
        spark,
        person=[{"person_id": i, "dob": d("1900-01-01") if i in (1, 2) else d("1980-01-01")} for i in range(1, 5)],
        person_contact=[{"person_id": 1, "phone": "555"}, {"person_id": 3, "phone": "556"}],
        shop_customer=[{"cust_person_id": 1}, {"cust_person_id": 3}],
        employee=[
            {"emp_person_id": 2, "supervisor_emp_person_id": None},
            {"emp_person_id": 4, "supervisor_emp_person_id": 2},
        ],
        optometrist=[{"opti_emp_person_id": 2}],
        prescription=[
            {"prescription_id": 10, "opti_emp_person_id": 2, "cust_person_id": 1},  # deleted with customer 1
            {"prescription_id": 11, "opti_emp_person_id": 2, "cust_person_id": 3},  # optometrist nulled
        ],
        sells_details=sales,
    )


def test_delete_persons_applies_cascade_and_set_null(spark):
    db = _people_db(spark, with_blocker=False)
    gone = db["person"].where(F.col("dob") < F.lit("1901-01-01").cast("date")).select("person_id")
    outcome = changes.delete_persons(db, gone)
    assert not outcome.blocked
    summary = {r.table_name: (r.rows_deleted, r.rows_nulled, r.blocking_rows) for r in outcome.summary.collect()}
    assert summary["person"] == (2, 0, 0)
    assert summary["employee"] == (1, 1, 0)
    assert summary["optometrist"] == (1, 0, 0)
    assert summary["prescription"] == (1, 1, 0)
    assert [r.supervisor_emp_person_id for r in outcome.tables["employee"].collect()] == [None]
    assert [(r.prescription_id, r.opti_emp_person_id) for r in outcome.tables["prescription"].collect()] == [(11, None)]
    closure = {(r.table_name, r.row_key, r.effect) for r in changes.delete_closure(db, gone).collect()}
    assert ("employee", "4", "set_null") in closure and ("prescription", "11", "set_null") in closure


def test_delete_persons_blocked_changes_nothing(spark):
    db = _people_db(spark, with_blocker=True)
    gone = db["person"].where(F.col("dob") < F.lit("1901-01-01").cast("date")).select("person_id")
    outcome = changes.delete_persons(db, gone)
    assert outcome.blocked and outcome.tables == {}
    summary = {r.table_name: (r.rows_deleted, r.rows_nulled, r.blocking_rows) for r in outcome.summary.collect()}
    assert summary["sells_details"] == (0, 0, 1) and summary["person"] == (0, 0, 0)


def test_latest_per_key_tie_break(spark):
    spec = TABLES["buys_details"]
    rows = [
        _line(1, 1, "2024-01-01", "2024-01-05 00:00:00", payment_method="b"),
        _line(1, 1, "2024-01-01", "2024-01-05 00:00:00", payment_method=None),
        _line(1, 1, "2024-01-01", "2024-01-04 00:00:00", payment_method="a"),
    ]
    df = spark.createDataFrame([tuple(r.get(c) for c in spec.column_names) for r in rows], spec.schema)
    (r,) = changes.latest_per_key(df, list(spec.key)).collect()
    assert r.payment_method is None and r.recorded_at == ts("2024-01-05 00:00:00")


@pytest.mark.parametrize("name", ["supervisor_hierarchy", "team_sales_rollup"])
def test_hierarchy_matches_recursive_sql(spark, name):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = getattr(maintenance, name)(spark, tables_dir).collect()
    _, want = duck_rows(reference_sql(name), tables_dir)
    assert_same_rows(got, want)


def test_hierarchy_statuses_on_a_long_chain_and_cycles(spark):
    from opticart.operators.hierarchy import supervisor_hierarchy

    chain = [{"emp_person_id": i, "supervisor_emp_person_id": i - 1 if i > 1 else None} for i in range(1, 40)]
    odd = [
        {"emp_person_id": 100, "supervisor_emp_person_id": 100},  # supervises themself
        {"emp_person_id": 101, "supervisor_emp_person_id": 102},
        {"emp_person_id": 102, "supervisor_emp_person_id": 101},
        {"emp_person_id": 103, "supervisor_emp_person_id": 101},  # leads into a cycle
        {"emp_person_id": 104, "supervisor_emp_person_id": 999},  # names nobody
        {"emp_person_id": 105, "supervisor_emp_person_id": 104},
    ]
    db = make_db(spark, employee=chain + odd)
    got = {r.emp_person_id: (r.status, r.depth, r.top_emp_person_id) for r in supervisor_hierarchy(db["employee"]).collect()}
    assert got[39] == ("ok", 38, 1) and got[1] == ("ok", 0, 1)
    assert got[100] == got[101] == got[103] == ("cycle", None, None)
    assert got[104] == ("dangling", 0, 104) and got[105] == ("dangling", 1, 104)

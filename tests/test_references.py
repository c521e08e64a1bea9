"""Declared references under inserts, updates and deletes, on small tables made up for the tests."""

import pytest
from fixtures import d, make_db, money, ts
from pyspark.sql import functions as F

from opticart.operators import changes, references
from opticart.plans import quality, suite
from opticart.sources.schema import JUNCTIONS, MODEL, MODEL_NAMES, MODEL_REFERENCES


def line(cust, product, day="2024-01-01", **more):
    return dict(cust_person_id=cust, product_id=product, buy_date=d(day), quantity=1, recorded_at=ts(f"{day} 10:00:00"), **more)


@pytest.fixture()
def db(spark):
    return make_db(
        spark, person=[{"person_id": i} for i in (1, 2, 3)], shop_customer=[{"cust_person_id": 1}, {"cust_person_id": 2}],
        employee=[{"emp_person_id": 3, "supervisor_emp_person_id": 3}], product=[{"product_id": 1, "price": money(5)}, {"product_id": 2}],
        warranty=[{"warr_no": "W1"}], buys_details=[line(1, 1, warr_no="W1"), line(2, 1), line(99, 1, "2024-01-03")])


@pytest.fixture()
def model(db):
    """The same tables with their junction tables."""
    pairs = {j: db[detail].select(party, product).distinct() for j, (detail, party, product) in JUNCTIONS.items()}
    return db.replace(**pairs)


def statuses(db, tmp_path, *batch):
    return [(s[3], s[4]) for s in suite.apply_changes(db, batch, str(tmp_path)).steps]


def rows(db, table, *new):
    spec = MODEL[table]
    return db.spark.createDataFrame([tuple(r.get(c) for c in spec.column_names) for r in new], spec.schema)


def test_dangling_changes_are_refused(db, tmp_path):
    of = lambda cust: F.col("cust_person_id") == cust
    assert statuses(
        db, tmp_path,
        suite.Insert("buys_details", rows(db, "buys_details", line(1, 7), line(1, 2, warr_no="W9"), line(7, 2), line(1, 2, "2024-02-01", warr_no="W1"))),
        suite.Update("product", {"product_id": 5}, F.col("product_id") == 1),  # lines name it
        suite.Update("buys_details", {"product_id": 7}, of(1)),  # nobody sells it
        suite.Update("buys_details", {"warr_no": "W9"}, of(2)),
        suite.Update("buys_details", {"warr_no": None}, of(1)),
        suite.Update("buys_details", {"quantity": 4}, of(99)),  # an old orphan does not forbid other changes
        suite.Update("buys_details", {"cust_person_id": 99}, of(99)),
        suite.Update("employee", {"emp_person_id": 3}, F.lit(True)),
        suite.Update("employee", {"supervisor_emp_person_id": 8}, F.lit(True)),
    ) == [(1, "applied"), (0, "refused"), (0, "refused"), (0, "refused"), (2, "applied"), (1, "applied"), (1, "applied"), (1, "applied"), (0, "refused")]


def test_rows_may_refer_to_themselves_only(db, tmp_path):
    staff = rows(db, "employee", {"emp_person_id": 1, "supervisor_emp_person_id": 1}, {"emp_person_id": 2, "supervisor_emp_person_id": 1})
    assert statuses(db, tmp_path, suite.Insert("employee", staff), suite.Insert("employee", staff)) == [(1, "applied"), (1, "applied")]


def test_details_need_their_pair(model, tmp_path):
    new = rows(model, "buys_details", line(1, 2))
    pair = rows(model, "buys", {"cust_person_id": 1, "product_id": 2})
    assert statuses(
        model, tmp_path, suite.Insert("buys_details", new), suite.Insert("buys", pair), suite.Insert("buys_details", new),
        suite.Update("buys", {"product_id": 1}, (F.col("cust_person_id") == 1) & (F.col("product_id") == 2)),
        suite.Delete("product", F.col("product_id") == 2), suite.Delete("buys", F.col("product_id") == 2), suite.Delete("product", F.col("product_id") == 2),
    ) == [(0, "applied"), (1, "applied"), (1, "applied"), (0, "refused"), (1, "blocked"), (1, "applied"), (1, "applied")]


def test_deleted_pairs_take_their_details(model):
    gone = changes.delete_by_rules(model, "buys", F.col("cust_person_id") == 2)
    assert (gone.deleted, gone.blocking) == (1, 0)
    assert sorted(r.cust_person_id for r in gone.tables["buys_details"].collect()) == [1, 99]


def test_audit_of_composite_references(model):
    broken = model.replace(buys=model["buys"].where("cust_person_id != 2"))
    found = {(r.reference, r.orphan_value, r.child_rows) for r in quality.foreign_key_violations(broken, MODEL_REFERENCES).collect()}
    assert found == {("buys_details.cust_person_id,product_id->buys.cust_person_id,product_id", "2|1", 1), ("buys.cust_person_id->shop_customer.cust_person_id", "99", 1)}


def test_each_delete_is_judged_alone(model):
    judged = {r.product_id: (r.blocking, r.cleared) for r in references.judge_deletes(model, "product", model["product"]).collect()}
    assert judged == {1: (3, 0), 2: (0, 0)}
    assert [tuple(r) for r in references.judge_deletes(model, "warranty", model["warranty"]).collect()] == [("W1", 0, 1)]
    with pytest.raises(ValueError):
        references.judge_deletes(model, "person", model["person"])


def test_parents_stand_before_children():
    at = {name: i for i, name in enumerate(MODEL_NAMES)}
    assert len(at) == 15 and set(at) == set(MODEL)
    assert all(at[r.parent] <= at[r.child] for r in MODEL_REFERENCES)

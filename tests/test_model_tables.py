"""The catalog's model tables and batch loads, on sample tables and on small ones made up for the tests."""

import os

import pytest
from compare import assert_same_rows, duck_rows
from fixtures import d, make_db, ts
from pyspark.sql import functions as F

from opticart.operators.references import find_parents
from opticart.plans import maintenance
from opticart.plans.reference_sql import model_counts_sql, reference_sql
from opticart.sources import model, tables
from opticart.sources.loader import Folders
from opticart.sources.schema import JUNCTIONS, MODEL, MODEL_NAMES, TABLE_NAMES


def folder(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture()
def namespace(spark):
    yield "store_test"
    model.drop_tables(spark, "store_test")
    spark.sql("DROP NAMESPACE IF EXISTS store_test CASCADE")
    spark.sql("DROP NAMESPACE IF EXISTS store_test_rejects CASCADE")


def test_create_write_read_and_drop_catalog_tables(spark, tmp_path, namespace):
    listing = model.create_tables(spark, namespace, str(tmp_path / "warehouse"))
    assert sorted(r.tableName for r in listing.collect()) == sorted(MODEL_NAMES)
    assert spark.table("store_test.product").schema == MODEL["product"].schema
    src = tables.load_tables(spark, folder("sf0.01"))
    src["product"].write.insertInto("store_test.product")
    assert spark.table("store_test.product").count() == src["product"].count()
    assert model.drop_tables(spark, namespace).count() == 0
    assert not list((tmp_path / "warehouse").rglob("*.parquet"))


def test_foreign_namespaces_are_left_alone(spark, tmp_path):
    spark.sql(f"CREATE NAMESPACE other_test LOCATION '{tmp_path}'")
    spark.sql("CREATE TABLE other_test.product (x int) USING parquet")
    for change in (lambda: model.drop_tables(spark, "other_test"), lambda: model.rebuild_model_tables(spark, folder("odd"), "other_test", str(tmp_path))):
        with pytest.raises(ValueError):
            change()
    assert spark.table("other_test.product").columns == ["x"]
    spark.sql("DROP NAMESPACE other_test CASCADE")


def test_rebuilt_tables_replace_the_old_ones(spark, tmp_path, namespace):
    space = str(tmp_path / "store")
    model.rebuild_model_tables(spark, folder("sf0.001"), namespace, space).collect()
    for _ in range(2):
        got = model.rebuild_model_tables(spark, folder("odd"), namespace, space).collect()
        assert_same_rows(got, duck_rows(model_counts_sql(TABLE_NAMES, JUNCTIONS), folder("odd"))[1])
    db = model.model_tables(spark, namespace)
    for name in MODEL_NAMES:
        assert db[name].groupBy(*MODEL[name].key).count().where("count > 1").isEmpty()
        rows, missing = find_parents(db[name], db, name)
        assert all(rows.where(m).isEmpty() for columns, m in missing.items()), name
    on_disk = sum(spark.read.parquet(str(p)).count() for p in (tmp_path / "store").glob("*/*") if list(p.glob("*.parquet")))
    rejects = sum(spark.table(f"store_test_rejects.{n}").count() for n in TABLE_NAMES)
    assert on_disk == rejects + sum(r.row_count for r in got) and rejects > 0


def line(cust, product, day, at, **more):
    return dict(cust_person_id=cust, product_id=product, buy_date=d(day), recorded_at=ts(at), **more)


def test_batches_append_once_and_keep_reasons(spark, tmp_path, namespace):
    old = line(1, 1, "2024-01-01", "2024-01-01 10:00:00", quantity=1)
    db = make_db(spark, shop_customer=[{"cust_person_id": 1}, {"cust_person_id": 2}], product=[{"product_id": 1}, {"product_id": 2}],
                 warranty=[{"warr_no": "W1"}], buys_details=[old])
    model.create_tables(spark, namespace, str(tmp_path / "store"))
    spark.sql("CREATE NAMESPACE store_test_rejects COMMENT 'opticart model'")
    store = model.Catalog(spark, namespace)
    for name in db:
        store.keep(name, db[name])
    store.keep("buys", db["buys_details"].select("cust_person_id", "product_id"))
    late = line(2, 1, "2024-02-01", "2024-02-03 10:00:00", quantity=9)
    batch = [
        dict(old, quantity=5, recorded_at=ts("2024-03-01 10:00:00")),  # a newer row does not replace a stored key
        late, dict(late, recorded_at=ts("2024-02-02 10:00:00"), quantity=3), dict(late, recorded_at=ts("2024-02-02 10:00:00"), quantity=3),
        line(1, 2, "2024-02-01", "2024-02-01 10:00:00", warr_no=""), line(1, 2, "2024-02-02", "2024-02-01 10:00:00", warr_no="W9"),
        line(7, 2, "2024-02-01", "2024-02-01 10:00:00"), line(1, None, "2024-02-01", "2024-02-01 10:00:00"),
        line(1, 1, "2024-02-09", "2024-02-09 10:00:00", warr_no="W1", quantity=100000),
    ]
    spec = MODEL["buys_details"]
    new = spark.createDataFrame([tuple(r.get(c) for c in spec.column_names) for r in batch], spec.schema)
    load = lambda: [tuple(r) for r in model.load_details(model.model_tables(spark, namespace), {"buys_details": new}, store).collect()]
    assert load() == [("buys_details", 9, 2, 7, 2)]
    reasons = {(r.broken_rule, r.quantity): r.copies for r in spark.table("store_test_rejects.buys_details").collect()}
    assert reasons == {("key_exists", 5): 1, ("later_version", 9): 1, ("later_version", 3): 1, ("orphan:warr_no", None): 1,
                       ("orphan:cust_person_id", None): 1, ("null_key", None): 1, ("out_of_range:quantity", 100000): 1}
    assert load() == [("buys_details", 9, 0, 9, 0)]
    stored = {(r.cust_person_id, r.product_id): r.quantity for r in spark.table("store_test.buys_details").collect()}
    assert stored == {(1, 1): 1, (2, 1): 3, (1, 2): None} and spark.table("store_test.buys").count() == 3


def test_rows_by_position_are_appended(spark, tmp_path):
    db = make_db(spark, person=[{"person_id": 1}, {"person_id": 2}], shop_customer=[{"cust_person_id": 1, "cust_id": "C1"}])
    rows = spark.createDataFrame([("2", "C2"), ("1", "C1-again"), ("9", "C9"), ("2", "C2")], "a string, b string")
    judged = model.append_rows(db, "shop_customer", rows, Folders(spark, str(tmp_path)))
    assert {r.cust_person_id: r.broken_rule for r in judged.collect()} == {2: None, 1: "key_exists", 9: "orphan:cust_person_id"}
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "shop_customer")).collect()] == [(2, "C2")]


@pytest.mark.parametrize("name", ["bulk_load", "purge_unused_catalogue"])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_job_matches_its_statement(spark, name, sf):
    got = getattr(maintenance, name)(spark, folder(sf)).collect()
    assert_same_rows(got, duck_rows(reference_sql(name), folder(sf))[1])


def test_purge_changes_only_what_it_may(spark, tmp_path, monkeypatch):
    db = make_db(
        spark, product=[{"product_id": 1}, {"product_id": 2}], shop_supplier=[{"supplier_id": 5}, {"supplier_id": 6}],
        warranty=[{"warr_no": "A", "status": " EXPIRED"}, {"warr_no": "B", "status": "Active"}, {"warr_no": "C"}],
        supplies_details=[{"supplier_id": 6, "product_id": 2, "supply_date": d("2024-01-01")}] * 2,
        buys_details=[line(1, 2, "2024-01-01", "2024-01-01 10:00:00", warr_no=w) for w in ("A", "A", "B", None)])
    for name in db:
        db[name].write.parquet(str(tmp_path / "raw" / f"{name}.parquet"))
    monkeypatch.setattr(maintenance, "work_dir", lambda spark, name: str(tmp_path / "out"))
    got = {(r.table_name, r.row_key): tuple(r)[2:] for r in maintenance.purge_unused_catalogue(spark, str(tmp_path / "raw")).collect()}
    assert got == {("product", "1"): ("deleted", 0, 0), ("product", "2"): ("blocked", 2, 0), ("shop_supplier", "5"): ("deleted", 0, 0),
                   ("shop_supplier", "6"): ("blocked", 1, 0), ("warranty", "A"): ("deleted", 0, 2)}
    read = lambda name: spark.read.parquet(str(tmp_path / "out" / name))
    assert sorted(str(r.warr_no) for r in read("buys_details").collect()) == ["B", "None", "None", "None"]
    assert [r.product_id for r in read("product").collect()] == [2] and [r.supplier_id for r in read("shop_supplier").collect()] == [6]
    assert read("warranty").where(F.col("warr_no") == "A").isEmpty() and read("warranty").count() == 2

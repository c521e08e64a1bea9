import os

from fixtures import d, make_db, money, ts

from opticart.plans import reports, suite
from opticart.sources.loader import load_raw_tables
from opticart.sources.tables import load_tables


def test_report_suite_counts_match_each_report(spark, tmp_path):
    db = load_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    counts = {r.report_name: r.row_count for r in suite.run_report_suite(db, str(tmp_path)).collect()}
    assert list(counts) == list(suite.SUITE_ORDER)
    for name in ("top_models_by_age", "optometrist_workload", "warranty_rollup"):
        assert counts[name] == reports.REPORTS[name](db).count()
        assert os.path.isdir(tmp_path / name)


def test_change_batch_steps_and_refused_update(spark, tmp_path):
    db = make_db(
        spark,
        product=[{"product_id": 1, "size_mm": "52", "price": money(10)}],
        shop_customer=[{"cust_person_id": 1}],
        buys_details=[{"cust_person_id": 1, "product_id": 1, "buy_date": d("2024-01-01"), "quantity": 1,
                       "recorded_at": ts("2024-01-01 10:00:00")}],
    )
    from pyspark.sql import functions as F

    new_line = db["buys_details"].withColumn("buy_date", F.lit("2024-02-01").cast("date"))
    batch = [
        suite.Insert("buys_details", new_line),
        suite.Insert("buys_details", new_line),  # the same batch again changes nothing
        suite.Update("product", {"size_mm": "x" * 60}, F.col("product_id") == 1),
        suite.Delete("buys_details", F.col("buy_date") == F.lit("2024-01-01").cast("date")),
    ]
    outcome = suite.apply_changes(db, batch, str(tmp_path))
    assert [(s[1], s[3], s[4]) for s in outcome.steps] == [
        ("insert", 1, "applied"), ("insert", 0, "applied"), ("update", 0, "refused"), ("delete", 1, "applied")]
    assert [r.buy_date for r in outcome.db["buys_details"].collect()] == [d("2024-02-01")]
    assert outcome.db["product"].first().size_mm == "52"


def test_load_quarantines_and_accounts_for_every_row(spark, tmp_path):
    raw = tmp_path / "raw"
    person = [{"person_id": 1, "f_name": "A"}, {"person_id": 1, "f_name": "A"},  # exact repeat
              {"person_id": 2, "f_name": "B"}, {"person_id": 2, "f_name": "C"},  # conflicting copies
              {"person_id": 3, "f_name": "x" * 101}]  # too long
    line = {"cust_person_id": 1, "product_id": 1, "buy_date": d("2024-01-01"), "quantity": 1}
    buys = [dict(line, recorded_at=ts("2024-01-01 10:00:00")), dict(line, recorded_at=ts("2024-01-02 10:00:00"), quantity=2),
            dict(line, cust_person_id=9, recorded_at=ts("2024-01-01 10:00:00"))]  # not a customer
    db = make_db(spark, person=person, shop_customer=[{"cust_person_id": 1}, {"cust_person_id": 2}],
                 product=[{"product_id": 1}], buys_details=buys)
    for name in db:
        db[name].write.parquet(str(raw / f"{name}.parquet"))
    counts = {r.table_name: (r.rows_read, r.rows_loaded, r.rows_quarantined)
              for r in load_raw_tables(spark, str(raw), str(tmp_path / "out")).collect()}
    assert counts["person"] == (5, 1, 3)
    assert counts["shop_customer"] == (2, 1, 1)  # person 2 was quarantined
    assert counts["buys_details"] == (3, 1, 2)  # newest copy kept; orphan quarantined
    loaded = spark.read.parquet(str(tmp_path / "out" / "buys_details")).collect()
    assert [r.quantity for r in loaded] == [2]


def test_load_counts_match_reference_sql(spark, tmp_path):
    from compare import assert_same_rows, duck_rows

    from opticart.plans.reference_sql import reference_sql

    for folder in ("sf0.01", "odd"):
        src = os.path.join(os.environ["TEST_DATA_DIR"], folder)
        got = load_raw_tables(spark, src, str(tmp_path / folder)).collect()
        _, want = duck_rows(reference_sql("load_raw_tables"), src)
        assert_same_rows(got, want)


def test_suite_and_change_batch_match_reference_sql(spark):
    from compare import assert_same_rows, duck_rows

    from opticart.plans.reference_sql import reference_sql, report_counts_sql

    src = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    for sql, job in ((report_counts_sql(suite.SUITE_ORDER), suite.report_suite_job), (reference_sql("apply_change_batch"), suite.apply_change_batch)):
        _, want = duck_rows(sql, src)
        assert_same_rows(job(spark, src).collect(), want)

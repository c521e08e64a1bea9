"""Declared delete rules, key changes, streams over folders and repeatable samples on small made-up tables."""

import os
import time

import pytest
from pyspark.sql import functions as F

from opticart.functions.expressions import as_date, ratio_half_up
from opticart.operators import changes
from opticart.plans import analytics, sketches, suite
from opticart.sources.schema import TABLES
from opticart.sources.tables import TableSet
from opticart.streaming import purchases


def table(spark, name, rows):
    spec = TABLES[name]
    return spark.createDataFrame([tuple(r.get(c) for c in spec.column_names) for r in rows], spec.schema)


@pytest.fixture()
def db(spark):
    day = F.lit("2024-01-01").cast("date")
    frames = {n: table(spark, n, []) for n in TABLES}
    frames["product"] = table(spark, "product", [{"product_id": 1}, {"product_id": 2}])
    frames["warranty"] = table(spark, "warranty", [{"warr_no": "W1"}, {"warr_no": "W2"}])
    lines = spark.createDataFrame([(7, 1, "W1"), (8, 1, None), (9, 1, "W2")], "cust_person_id long, product_id long, warr_no string")
    columns = {c.name: F.lit(None).cast(c.dtype) for c in TABLES["buys_details"].columns}
    columns |= {c: F.col(c) for c in lines.columns} | {"buy_date": day, "recorded_at": day.cast("timestamp_ntz")}
    frames["buys_details"] = lines.select(*(c.alias(n) for n, c in columns.items()))
    return TableSet(spark, None, frames)


def test_used_product_cannot_be_deleted(db):
    result = changes.delete_by_rules(db, "product", F.col("product_id") == 1)
    assert (result.blocking, result.tables) == (3, {})
    assert changes.delete_by_rules(db, "product", F.col("product_id") == 2).tables["product"].count() == 1


def test_deleted_warranty_clears_its_lines(db):
    result = changes.delete_by_rules(db, "warranty", F.col("warr_no") == "W1")
    assert {r.cust_person_id: r.warr_no for r in result.tables["buys_details"].collect()} == {7: None, 8: None, 9: "W2"}


def test_batch_refuses_repeated_keys_and_blocked_deletes(db, tmp_path):
    batch = [
        suite.Update("product", {"product_id": 1}, F.col("product_id") == 2),
        suite.Update("product", {"product_id": 3}, F.col("product_id") == 2),
        suite.Delete("product", F.col("product_id") == 1),
    ]
    assert [s[-1] for s in suite.apply_changes(db, batch, str(tmp_path)).steps] == ["refused", "applied", "blocked"]


def test_streams_read_folders_of_part_files_in_any_order(spark, tmp_path):
    source = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "buys_details.parquet"))
    source.repartitionByRange(4, F.desc("recorded_at")).write.parquet(str(tmp_path / "in" / "buys_details.parquet"))
    found = purchases.stream_dedupe_purchases(spark, str(tmp_path / "in"), str(tmp_path / "state"), max_files_per_trigger=1)
    assert found.count() == source.distinct().count()
    with pytest.raises(FileNotFoundError):
        purchases.stream_dedupe_purchases(spark, str(tmp_path / "none"), str(tmp_path / "other"))


def test_sample_does_not_depend_on_file_splits(spark):
    db = TableSet(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    found = []
    for size in ("128m", "16k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        found.append(sorted(map(str, sketches.stratified_purchase_sample(db, 0.05).collect())))
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found[0] == found[1] and found[0]


def test_many_events_of_one_party_take_linear_time(spark):
    day = F.date_add(F.lit("2020-01-01").cast("date"), (F.col("id") % 1500).cast("int"))
    events = spark.range(40_000).select(F.lit(1).alias("party"), day.alias("day"), "id")
    buys = spark.createDataFrame([(1,)], "party int").select("party", F.lit("2022-01-01").cast("date").alias("day"))
    began = time.time()
    found = analytics.next_purchase_day(events, buys, "party").groupBy("next_buy").count().collect()
    assert time.time() - began < 30
    assert {r["count"] for r in found if r.next_buy} == {events.where("day <= date'2022-01-01'").count()}


def test_negative_ratios_round_away_from_zero_and_run_date_is_default(spark):
    row = spark.range(1).select(ratio_half_up(F.lit(-9), F.lit(8)).alias("r"), (as_date(None) == F.current_date()).alias("today")).first()
    assert (str(row.r), row.today) == ("-1.13", True)

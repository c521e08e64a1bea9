"""Streaming jobs fed file by file, stopped half way and resumed, against the whole-table answer."""

import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from compare import assert_same_rows, duck_rows

from opticart.plans.reference_sql import reference_sql
from opticart.sources.tables import read_table
from opticart.streaming import purchases

PARTS = 4


def _split(table_path: str, out_dir: str, name: str, order: str | None, reverse: bool = False) -> list[str]:
    table = pq.read_table(table_path)
    if order:
        table = table.sort_by([(order, "descending" if reverse else "ascending")])
    n = table.num_rows
    paths = []
    for i in range(PARTS):
        part = table.slice(i * n // PARTS, (i + 1) * n // PARTS - i * n // PARTS)
        path = os.path.join(out_dir, f"{name}-{i:02d}.parquet")
        pq.write_table(part, path)
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def split_source(tmp_path_factory):
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    staged = tmp_path_factory.mktemp("staged")
    files = {}
    for name in ("buys_details", "supplies_details", "prescription"):
        order = "recorded_at" if name != "prescription" else "prescription_id"
        files[name] = _split(os.path.join(src, f"{name}.parquet"), str(staged), name, order)
    return src, files


JOBS = {
    "stream_daily_sales": lambda spark, src, state, _: purchases.stream_daily_sales(spark, src, state, max_files_per_trigger=1),
    "stream_dedupe_purchases": lambda spark, src, state, _: purchases.stream_dedupe_purchases(spark, src, state, max_files_per_trigger=1),
    "stream_late_purchase_alerts": lambda spark, src, state, _: purchases.stream_late_purchase_alerts(spark, src, state, max_files_per_trigger=1),
    "stream_payment_method_counts": lambda spark, src, state, _: purchases.stream_payment_method_counts(spark, src, state, max_files_per_trigger=1),
    "stream_weekly_category_units": lambda spark, src, state, product: purchases.stream_weekly_category_units(
        spark, src, state, product, max_files_per_trigger=1),
    "stream_customer_visits": lambda spark, src, state, _: purchases.stream_customer_visits(spark, src, state, max_files_per_trigger=1),
    "stream_prescriptions_monthly": lambda spark, src, state, _: purchases.stream_prescriptions_monthly(spark, src, state, max_files_per_trigger=1),
    "stream_stock_shortfalls": lambda spark, src, state, _: purchases.stream_stock_shortfalls(spark, src, state, max_files_per_trigger=1),
    "incremental_purchase_load": lambda spark, src, state, _: purchases.incremental_purchase_load(spark, src, state, max_files_per_trigger=1),
}


@pytest.mark.parametrize("name", list(JOBS))
def test_stream_resumes_without_loss_or_double_counting(spark, split_source, tmp_path, name):
    src, files = split_source
    landing = tmp_path / "landing"
    landing.mkdir()
    state = str(tmp_path / "state")
    product = read_table(spark, src, "product")
    for table, paths in files.items():  # the first half arrives, then the job stops
        for p in paths[: PARTS // 2]:
            shutil.copy(p, landing)
    JOBS[name](spark, str(landing), state, product).collect()
    for table, paths in files.items():  # the rest arrives and the job resumes from its checkpoint
        for p in paths[PARTS // 2:]:
            shutil.copy(p, landing)
    got = JOBS[name](spark, str(landing), state, product).collect()
    _, want = duck_rows(reference_sql(name), src)
    assert_same_rows(got, want)


def test_incremental_load_ignores_arrival_order(spark, tmp_path):
    src = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    landing = tmp_path / "landing"
    landing.mkdir()
    _split(os.path.join(src, "buys_details.parquet"), str(landing), "buys_details", "recorded_at", reverse=True)
    got = purchases.incremental_purchase_load(spark, str(landing), str(tmp_path / "state"), max_files_per_trigger=1).collect()
    _, want = duck_rows(reference_sql("incremental_purchase_load"), src)
    assert_same_rows(got, want)
    assert len({(r.cust_person_id, r.product_id, r.buy_date) for r in got}) == len(got)


def test_changelog_snapshots_keep_the_current_values(spark, tmp_path):
    from pyspark.sql import types as T

    from opticart.streaming.runner import Changelog

    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.LongType())])
    log = Changelog(str(tmp_path / "log"), ["k"], schema, compact_every=2)
    for batch_id in range(5):  # key 0 changes every batch, key batch_id appears once
        rows = [(0, batch_id), (batch_id + 10, batch_id)]
        log.write(spark.createDataFrame(rows, schema), batch_id)
    got = sorted(tuple(r) for r in log.current(spark).collect())
    assert got == [(0, 4), (10, 0), (11, 1), (12, 2), (13, 3), (14, 4)]
    assert os.path.isdir(tmp_path / "log" / "snapshots" / "v=000000000003")
    assert sorted(tuple(r) for r in log.current(spark, upto=2).collect()) == [(0, 2), (10, 0), (11, 1), (12, 2)]


def test_visits_are_drawn_after_one_shuffle(spark, sf001, tmp_path, capsys):
    purchases.stream_customer_visits(spark, sf001, str(tmp_path)).explain()
    assert capsys.readouterr().out.count("Exchange") == 1

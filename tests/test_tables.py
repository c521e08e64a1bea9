import os

from opticart.sources import tables
from opticart.sources import loader
from opticart.sources.schema import TABLES
from opticart.sources.tables import read_table
from opticart.sources.schema import TABLE_NAMES


def test_record_summary_counts_stored_rows(spark):
    src = tables.load_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    got = {r.table_name: r.row_count for r in tables.record_summary(src).collect()}
    assert list(got) == list(TABLE_NAMES)
    assert got["person"] == src["person"].count()


def test_command_line_lists_every_job():
    from opticart.__main__ import available

    names = set(available())
    assert {"brand_profitability", "load_raw_tables", "run_report_suite", "stream_daily_sales",
            "delete_persons_with_rules", "warranty_claim_model"} <= names
    assert "report_suite_job" not in names


def test_loader_shuffles_whole_rows_once(spark, sf001, capsys):
    spec = TABLES["buys_details"]
    loader.settle_table(read_table(spark, sf001, "buys_details"), spec, {}, ()).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_loader_gives_larger_tables_more_tasks(spark, sf001, monkeypatch):
    monkeypatch.setattr(loader, "TASK_ROWS", 100)
    rows = read_table(spark, sf001, "buys_details")
    settled = loader.settle_table(rows, TABLES["buys_details"], {}, ())
    assert settled.rdd.getNumPartitions() == 1 + rows.count() // 100

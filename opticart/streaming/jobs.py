"""Streaming entry points over a folder of table files: each takes ``(spark, tables_dir)``.

The folder is the landing folder the files arrive in; every call starts a fresh state folder under the
session's shared checkpoint folder, processes what is there and returns the result.  To resume a job
rather than start afresh, call the functions of ``opticart.streaming.purchases`` with a fixed state folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opticart.session import work_dir
from opticart.sources.tables import read_table
from opticart.streaming import purchases


def stream_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchases.stream_daily_sales(spark, tables_dir, work_dir(spark, "stream-daily-sales"))


def stream_dedupe_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchases.stream_dedupe_purchases(spark, tables_dir, work_dir(spark, "stream-dedupe"))


def stream_late_purchase_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchases.stream_late_purchase_alerts(spark, tables_dir, work_dir(spark, "stream-late-alerts"))


def stream_payment_method_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchases.stream_payment_method_counts(spark, tables_dir, work_dir(spark, "stream-methods"))


def stream_weekly_category_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    product = read_table(spark, tables_dir, "product")
    return purchases.stream_weekly_category_units(spark, tables_dir, work_dir(spark, "stream-weekly"), product)


def stream_customer_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchases.stream_customer_visits(spark, tables_dir, work_dir(spark, "stream-visits"))


def stream_prescriptions_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchases.stream_prescriptions_monthly(spark, tables_dir, work_dir(spark, "stream-prescriptions"))


def stream_stock_shortfalls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchases.stream_stock_shortfalls(spark, tables_dir, work_dir(spark, "stream-stock"))


def incremental_purchase_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchases.incremental_purchase_load(spark, tables_dir, work_dir(spark, "incremental-purchases"))


def too_late_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines the daily totals drop as recorded too late, per purchase day (their side output)."""
    state = work_dir(spark, "stream-daily-sales")
    purchases.stream_daily_sales(spark, tables_dir, state)
    return purchases.too_late_counts(spark, state)

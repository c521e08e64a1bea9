"""Streaming jobs over arriving purchase, delivery and prescription files.

Every job takes the folder the files arrive in and a state folder (checkpoints and sinks), processes all
files available now and returns its current result.  Running it again after more files arrived, or after a
stop at any point, continues from the checkpoint: nothing is lost or counted twice.  Results never depend
on how rows are split into micro-batches.

Aggregations keep their running totals in Spark's state store and emit changed groups in update mode to a
changelog.  Where the answer needs all rows of a customer or product in date order (visits, stock), the
stream maintains compact per-day state and the final sequencing runs on that state when it is read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from opticart.functions.expressions import fold_payment_method, year_month
from opticart.operators.changes import latest_per_key
from opticart.sources.schema import TABLES
from opticart.streaming.runner import (
    Changelog,
    changelog_sink,
    committed_versions,
    read_appended,
    read_stream,
    run_available,
)

BUYS = TABLES["buys_details"]


def _paths(state_dir: str) -> tuple[str, str]:
    return os.path.join(state_dir, "checkpoint"), os.path.join(state_dir, "output")


def lag_days() -> F.Column:
    """Whole days from the purchase date to the date the line was recorded."""
    return F.datediff(F.to_date(F.col("recorded_at")), F.col("buy_date"))


# Daily totals with a lateness limit -----------------------------------------------------------------------

DAILY_SCHEMA = T.StructType([
    T.StructField("buy_date", T.DateType()), T.StructField("lines", T.LongType()),
    T.StructField("units", T.LongType()), T.StructField("recorded_value", T.DecimalType(38, 2)),
    T.StructField("too_late", T.LongType()),
])


def stream_daily_sales(
    spark: SparkSession, source_dir: str, state_dir: str, max_late_days: int = 30, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per purchase day: lines, units and recorded value of lines recorded within ``max_late_days``.

    A line counts if recorded before midnight ending day ``buy_date + max_late_days``; later lines are
    dropped and counted per day in ``too_late_counts``.  The admission test depends on the row alone, so
    the totals do not depend on batching.
    """
    checkpoint, output = _paths(state_dir)
    lines = read_stream(spark, source_dir, "buys_details", max_files_per_trigger)
    admitted = F.col("recorded_at") < F.date_add(F.col("buy_date"), max_late_days + 1).cast("timestamp_ntz")
    totals = lines.groupBy("buy_date").agg(
        F.count(F.when(admitted, 1)).alias("lines"),
        F.sum(F.when(admitted, F.col("quantity"))).cast("long").alias("units"),
        F.sum(F.when(admitted, F.col("total_sale_value"))).cast("decimal(38,2)").alias("recorded_value"),
        F.count(F.when(~admitted, 1)).alias("too_late"),
    )
    log = Changelog(output, ["buy_date"], DAILY_SCHEMA)
    run_available(totals.writeStream.outputMode("update").foreachBatch(changelog_sink(log)), checkpoint)
    return log.current(spark).where(F.col("lines") > 0).select("buy_date", "lines", "units", "recorded_value")


def too_late_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Side output of ``stream_daily_sales``: lines dropped as too late, per purchase day."""
    log = Changelog(_paths(state_dir)[1], ["buy_date"], DAILY_SCHEMA)
    return log.current(spark).where(F.col("too_late") > 0).select("buy_date", "too_late")


# Exact repeats and late alerts ------------------------------------------------------------------------------

def stream_dedupe_purchases(
    spark: SparkSession, source_dir: str, state_dir: str, max_disorder: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Each distinct purchase line once, appended to a Parquet sink as it first arrives.

    By default every row seen stays in the state store on disk, so that files may arrive in any order.  Where
    they are known to arrive in load-time order, ``max_disorder`` bounds the state by a watermark on
    ``recorded_at``; rows that arrive later than that are then dropped.
    """
    checkpoint, output = _paths(state_dir)
    lines = read_stream(spark, source_dir, "buys_details", max_files_per_trigger)
    keys = list(BUYS.column_names)
    if max_disorder:
        # The watermark needs a zoned timestamp; the copy is a function of recorded_at, so it keys nothing new.
        lines = lines.withColumn("_loaded", F.col("recorded_at").cast("timestamp")).withWatermark("_loaded", max_disorder)
        keys.append("_loaded")
    distinct = lines.dropDuplicates(keys).select(*BUYS.column_names)
    run_available(distinct.writeStream.format("parquet").option("path", output).outputMode("append"), checkpoint)
    return read_appended(spark, output, BUYS.schema)


ALERT_SCHEMA = T.StructType([
    T.StructField("cust_person_id", T.LongType()), T.StructField("product_id", T.LongType()),
    T.StructField("buy_date", T.DateType()), T.StructField("recorded_at", T.TimestampNTZType()),
    T.StructField("lag_days", T.IntegerType()),
])


def stream_late_purchase_alerts(
    spark: SparkSession, source_dir: str, state_dir: str, alert_days: int = 7, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Lines recorded more than ``alert_days`` after their purchase date (a stateless filter to a file sink)."""
    checkpoint, output = _paths(state_dir)
    lines = read_stream(spark, source_dir, "buys_details", max_files_per_trigger)
    alerts = lines.select("cust_person_id", "product_id", "buy_date", "recorded_at", lag_days().alias("lag_days")).where(
        F.col("lag_days") > alert_days
    )
    run_available(alerts.writeStream.format("parquet").option("path", output).outputMode("append"), checkpoint)
    return read_appended(spark, output, ALERT_SCHEMA)


# Counts per payment method ------------------------------------------------------------------------------

METHOD_CUSTOMER_SCHEMA = T.StructType([
    T.StructField("method", T.StringType()), T.StructField("cust_person_id", T.LongType()), T.StructField("lines", T.LongType()),
])


def stream_payment_method_counts(
    spark: SparkSession, source_dir: str, state_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Lines and distinct customers per conformed payment method.

    Streaming aggregations cannot count distinct values, so the state is kept per (method, customer); the
    per-method answer is one aggregation over that state.
    """
    checkpoint, output = _paths(state_dir)
    lines = read_stream(spark, source_dir, "buys_details", max_files_per_trigger)
    per_pair = lines.groupBy(fold_payment_method(F.col("payment_method")).alias("method"), "cust_person_id").agg(
        F.count(F.lit(1)).alias("lines")
    )
    log = Changelog(output, ["method", "cust_person_id"], METHOD_CUSTOMER_SCHEMA)
    run_available(per_pair.writeStream.outputMode("update").foreachBatch(changelog_sink(log)), checkpoint)
    return log.current(spark).groupBy("method").agg(
        F.sum("lines").cast("long").alias("lines"), F.count("cust_person_id").alias("distinct_customers")
    )


# Sliding weekly units per category ------------------------------------------------------------------------

WEEKLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.DateType()), T.StructField("category", T.StringType()),
    T.StructField("lines", T.LongType()), T.StructField("units", T.LongType()),
])


def stream_weekly_category_units(
    spark: SparkSession, source_dir: str, state_dir: str, product: DataFrame, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Units and lines per conformed category over 7-day windows starting every day.

    A stream-static join attaches the category (the catalogue is small and fixed); Spark's sliding
    ``window`` assigns each line to the seven windows covering its day.  No lateness limit: every window
    stays open in the state store.
    """
    checkpoint, output = _paths(state_dir)
    lines = read_stream(spark, source_dir, "buys_details", max_files_per_trigger)
    categories = product.select(
        "product_id", F.coalesce(F.lower(F.trim(F.col("category"))), F.lit("unknown")).alias("category")
    )
    day = F.col("buy_date").cast("timestamp_ntz")
    weekly = lines.join(categories, "product_id").groupBy(F.window(day, "7 days", "1 day").alias("w"), "category").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("long").alias("units")
    ).select(F.to_date(F.col("w.start")).alias("window_start"), "category", "lines", "units")
    log = Changelog(output, ["window_start", "category"], WEEKLY_SCHEMA)
    run_available(weekly.writeStream.outputMode("update").foreachBatch(changelog_sink(log)), checkpoint)
    return log.current(spark).select(
        "window_start", F.date_add("window_start", 6).alias("window_end"), "category", "lines", "units"
    )


# Customer visits ------------------------------------------------------------------------------------------

CUSTOMER_DAY_SCHEMA = T.StructType([
    T.StructField("cust_person_id", T.LongType()), T.StructField("buy_date", T.DateType()),
    T.StructField("lines", T.LongType()), T.StructField("units", T.LongType()),
])


def sessions_by_gap(days: DataFrame, party: str, day: str, gap_days: int) -> DataFrame:
    """Runs of a party's days where consecutive days are at most ``gap_days`` apart.

    One sort per party over its distinct days (bounded by the calendar): a new run starts after a gap.
    """
    order = Window.partitionBy(party).orderBy(day)
    starts = F.when(F.datediff(F.col(day), F.lag(day).over(order)) <= gap_days, 0).otherwise(1)
    numbered = days.withColumn("_start", starts).withColumn(
        "_run", F.sum("_start").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered


def stream_customer_visits(
    spark: SparkSession, source_dir: str, state_dir: str, gap_days: int = 30, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Each customer's purchase days grouped into visits separated by more than ``gap_days`` days.

    The stream keeps lines and units per customer and day; a late line can bridge two visits, so the visit
    boundaries are drawn when the result is read, over that compact state, as if all rows were present.
    """
    checkpoint, output = _paths(state_dir)
    lines = read_stream(spark, source_dir, "buys_details", max_files_per_trigger)
    per_day = lines.groupBy("cust_person_id", "buy_date").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("long").alias("units")
    )
    log = Changelog(output, ["cust_person_id", "buy_date"], CUSTOMER_DAY_SCHEMA)
    run_available(per_day.writeStream.outputMode("update").foreachBatch(changelog_sink(log)), checkpoint)
    runs = sessions_by_gap(log.current(spark, together="cust_person_id"), "cust_person_id", "buy_date", gap_days)
    return runs.groupBy("cust_person_id", "_run").agg(
        F.min("buy_date").alias("visit_start"), F.max("buy_date").alias("visit_end"),
        F.sum("lines").cast("long").alias("lines"), F.sum("units").cast("long").alias("units"),
    ).drop("_run")


# Prescriptions per optometrist and month -------------------------------------------------------------------

RX_SCHEMA = T.StructType([
    T.StructField("opti_emp_person_id", T.LongType()), T.StructField("year_month", T.StringType()),
    T.StructField("cust_person_id", T.LongType()), T.StructField("prescriptions", T.LongType()),
])


def stream_prescriptions_monthly(
    spark: SparkSession, source_dir: str, state_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Prescriptions and distinct customers per optometrist in tumbling calendar months."""
    checkpoint, output = _paths(state_dir)
    rx = read_stream(spark, source_dir, "prescription", max_files_per_trigger).where(F.col("issue_date").isNotNull())
    per_customer = rx.groupBy(
        "opti_emp_person_id", year_month(F.col("issue_date")).alias("year_month"), "cust_person_id"
    ).agg(F.count(F.lit(1)).alias("prescriptions"))
    log = Changelog(output, ["opti_emp_person_id", "year_month", "cust_person_id"], RX_SCHEMA)
    run_available(per_customer.writeStream.outputMode("update").foreachBatch(changelog_sink(log)), checkpoint)
    return log.current(spark).groupBy("opti_emp_person_id", "year_month").agg(
        F.sum("prescriptions").cast("long").alias("prescriptions"), F.count("cust_person_id").alias("customers")
    )


# Stock shortfalls from two streams ------------------------------------------------------------------------

STOCK_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()), T.StructField("day", T.DateType()),
    T.StructField("delivered", T.LongType()), T.StructField("bought", T.LongType()),
])


def stream_stock_shortfalls(
    spark: SparkSession, source_dir: str, state_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Each product's first day on which cumulative purchases exceed cumulative deliveries.

    The delivery and purchase streams are unioned into one stream of per-day movements whose daily sums
    live in the state store; the running balance is taken over those daily sums, in day order per product.
    """
    checkpoint, output = _paths(state_dir)
    deliveries = read_stream(spark, source_dir, "supplies_details", max_files_per_trigger).select(
        "product_id", F.col("supply_date").alias("day"), F.col("quantity").alias("delivered"),
        F.lit(None).cast("int").alias("bought"),
    )
    purchases = read_stream(spark, source_dir, "buys_details", max_files_per_trigger).select(
        "product_id", F.col("buy_date").alias("day"), F.lit(None).cast("int").alias("delivered"),
        F.col("quantity").alias("bought"),
    )
    daily = deliveries.unionByName(purchases).groupBy("product_id", "day").agg(
        F.sum("delivered").cast("long").alias("delivered"), F.sum("bought").cast("long").alias("bought")
    )
    log = Changelog(output, ["product_id", "day"], STOCK_SCHEMA)
    run_available(daily.writeStream.outputMode("update").foreachBatch(changelog_sink(log)), checkpoint)
    return first_shortfall(log.current(spark))


def first_shortfall(daily: DataFrame) -> DataFrame:
    running = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stock = daily.where(F.col("product_id").isNotNull() & F.col("day").isNotNull()).withColumn(
        "stock", F.sum(F.coalesce("delivered", F.lit(0)) - F.coalesce("bought", F.lit(0))).over(running)
    )
    return stock.where(F.col("stock") < 0).groupBy("product_id").agg(
        F.min(F.struct("day", "stock")).alias("_first")
    ).select("product_id", F.col("_first.day").alias("first_short_date"), F.col("_first.stock").cast("long").alias("stock_that_day"))


# Incremental load of the current purchase table ------------------------------------------------------------

MANIFEST_SCHEMA = T.StructType([T.StructField("month", T.StringType()), T.StructField("version", T.LongType())])


def incremental_purchase_load(
    spark: SparkSession, source_dir: str, state_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep one current row per purchase key (newest ``recorded_at``) as files arrive.

    The current table is stored by purchase month, copy-on-write: a micro-batch is reduced to its newest row
    per key, merged only with the months it touches, and those months are written as a new version; a
    manifest per batch (one row per month, bounded by the calendar) names each month's current version.
    A key lives in one month, so it is written once per version.  A replayed batch rebuilds the same
    version from the previous manifest, and the merge rule is associative and commutative, so batch
    boundaries and arrival order do not change the result.
    """
    checkpoint, output = _paths(state_dir)
    key = list(BUYS.key)
    lines = read_stream(spark, source_dir, "buys_details", max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        manifest = _manifest(spark, output, before=batch_id)
        incoming = latest_per_key(batch, key).withColumn("month", year_month(F.col("buy_date"))).cache()
        touched = [r.month for r in incoming.select("month").distinct().collect()]
        merged = incoming
        previous = [m for m in touched if m in manifest]
        if previous:
            old = _read_months(spark, output, {m: manifest[m] for m in previous})
            merged = latest_per_key(old.unionByName(incoming.drop("month")), key).withColumn(
                "month", year_month(F.col("buy_date"))
            )
        merged.write.mode("overwrite").partitionBy("month").parquet(os.path.join(output, "parts", f"v={batch_id:012d}"))
        manifest.update({m: batch_id for m in touched})
        spark.createDataFrame(sorted(manifest.items()), MANIFEST_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(output, "manifest", f"v={batch_id:012d}")
        )
        incoming.unpersist()

    run_available(lines.writeStream.foreachBatch(merge), checkpoint)
    manifest = _manifest(spark, output)
    if not manifest:
        return spark.createDataFrame([], BUYS.schema)
    return _read_months(spark, output, manifest)


def _read_months(spark: SparkSession, output: str, versions: dict) -> DataFrame:
    paths = [os.path.join(output, "parts", f"v={v:012d}", f"month={m}") for m, v in versions.items()]
    return spark.read.schema(BUYS.schema).parquet(*paths)


def _manifest(spark: SparkSession, output: str, before: int | None = None) -> dict:
    """Month -> version of the newest committed manifest (older than ``before`` when given)."""
    root = os.path.join(output, "manifest")
    versions = [v for v in committed_versions(spark, root) if before is None or v < before]
    if not versions:
        return {}
    path = os.path.join(root, f"v={versions[-1]:012d}")
    return {r.month: r.version for r in spark.read.schema(MANIFEST_SCHEMA).parquet(path).collect()}

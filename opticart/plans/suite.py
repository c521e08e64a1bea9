"""Whole runs: the report suite, an ordered change batch, and reports before and after the changes."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opticart.operators import changes, references
from opticart.plans import reports
from opticart.plans.maintenance import placeholder_birth_persons, split_at_cutoff
from opticart.session import checkpoint_root, work_dir
from opticart.sources.loader import load_raw_tables
from opticart.sources.schema import MODEL
from opticart.sources.tables import TableSet, load_tables

SUITE_ORDER = (
    "brand_profitability", "top_models_by_age", "top_staff_per_quarter", "underperforming_products",
    "category_month_cube", "seasonal_sellouts", "top_payment_method", "optometrist_workload",
    "supplier_revenue_share", "warranty_rollup", "peak_demand_months",
)


class ReportFailed(RuntimeError):
    pass


def run_report_suite(db: Mapping[str, DataFrame], out_dir: str, as_of=reports.DEFAULT_AS_OF) -> DataFrame:
    """Write every report to ``out_dir/<report>``, part files in its stated order; one row per report with its row count.

    Reports run one after another; a failure stops the run and names the report.
    """
    spark = db.spark if isinstance(db, TableSet) else next(iter(db.values())).sparkSession
    counts = []
    for name in SUITE_ORDER:
        fn = reports.REPORTS[name]
        try:
            result = fn(db, as_of=as_of) if "as_of" in fn.__code__.co_varnames else fn(db)
            path = os.path.join(out_dir, name)
            result.write.mode("overwrite").parquet(path)
            counts.append((name, spark.read.parquet(path).count()))
        except Exception as exc:
            raise ReportFailed(f"report {name} failed: {exc}") from exc
    return spark.createDataFrame(counts, "report_name string, row_count bigint")


# Change batches -----------------------------------------------------------------------------------------

@dataclass
class Insert:
    table: str
    rows: DataFrame


@dataclass
class Update:
    table: str
    assignments: dict
    where: Column


@dataclass
class Delete:
    table: str
    where: Column


@dataclass
class DeletePersons:
    persons: DataFrame


@dataclass
class ChangeOutcome:
    db: TableSet
    steps: list = field(default_factory=list)

    def summary(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.steps, "step int, action string, table_name string, rows_affected bigint, status string")


def apply_changes(db: TableSet, batch: Sequence, out_dir: str) -> ChangeOutcome:
    """Apply an ordered batch of changes; each step sees the tables left by the previous one.

    Inserts keep only rows whose key is new and whose declared references resolve; updates are refused whole when
    a value does not fit its column, would repeat a key or would leave a reference without its parent, in the table
    itself or in one that refers to it; a delete applies cascade and set-null rules or, when any row
    blocks it, changes nothing.  Every changed table is written to ``out_dir`` and read back, so the next
    step's plan starts from files rather than from a growing lineage.
    """
    checkpoint_root(db.spark)
    outcome = ChangeOutcome(db)
    for step, change in enumerate(batch, start=1):
        current = outcome.db
        if isinstance(change, Insert):
            spec = MODEL[change.table]
            statuses = changes.insert_statuses(current[change.table], change.rows, spec, current)
            statuses = statuses.checkpoint(eager=True)
            accepted = statuses.where(F.col("status") == "inserted").count()
            new = changes.insert_rows(current[change.table], statuses)
            outcome.db = _store(current, {change.table: new}, out_dir, step)
            outcome.steps.append((step, "insert", change.table, accepted, "applied"))
        elif isinstance(change, Update):
            spec = MODEL[change.table]
            try:
                new = changes.update_rows(current[change.table], spec, change.assignments, change.where)
            except changes.ChangeRefused:
                outcome.steps.append((step, "update", change.table, 0, "refused"))
                continue
            if set(spec.key) & set(change.assignments) and changes.repeats_key(current[change.table], new, spec) or (
                    references.update_leaves_orphans(current, change.table, change.assignments, change.where, new)):
                outcome.steps.append((step, "update", change.table, 0, "refused"))
                continue
            hit = current[change.table].where(F.coalesce(change.where, F.lit(False))).count()
            outcome.db = _store(current, {change.table: new}, out_dir, step)
            outcome.steps.append((step, "update", change.table, hit, "applied"))
        elif isinstance(change, Delete):
            result = changes.delete_by_rules(current, change.table, change.where)
            if result.blocking:
                outcome.steps.append((step, "delete", change.table, result.blocking, "blocked"))
                continue
            outcome.db = _store(current, result.tables, out_dir, step)
            outcome.steps.append((step, "delete", change.table, result.deleted, "applied"))
        elif isinstance(change, DeletePersons):
            result = changes.delete_persons(current, change.persons)
            if result.blocked:
                blockers = sum(r.blocking_rows for r in result.summary.collect())
                outcome.steps.append((step, "delete_persons", "person", blockers, "blocked"))
            else:
                deleted = result.summary.where(F.col("table_name") == "person").first().rows_deleted
                outcome.db = _store(current, result.tables, out_dir, step)
                outcome.steps.append((step, "delete_persons", "person", deleted, "applied"))
        else:
            raise TypeError(f"unknown change {change!r}")
    return outcome


def _store(db: TableSet, frames: Mapping[str, DataFrame], out_dir: str, step: int) -> TableSet:
    written = {}
    for name, df in frames.items():
        path = os.path.join(out_dir, f"step{step:03d}", name)
        df.write.mode("overwrite").parquet(path)
        written[name] = db.spark.read.schema(MODEL[name].schema).parquet(path)
    return db.replace(**written)


def standard_change_batch(db: TableSet, cutoff: str = "2025-07-01 00:00:00") -> tuple[TableSet, list]:
    """The store's routine batch, derived from the tables themselves.

    The model starts from the purchase lines recorded before ``cutoff``; the batch then inserts the lines
    recorded since, corrects one product's size, resets one product's delivered quantities, deletes the
    sales of the smallest selling employee id and deletes the persons with placeholder birth dates.
    """
    before, after = split_at_cutoff(db["buys_details"], cutoff)
    start = db.replace(buys_details=before)
    first_seller = db["sells_details"].agg(F.min("emp_person_id")).first()[0]
    batch = [
        Insert("buys_details", after),
        Update("product", {"size_mm": "10 inches"}, F.col("product_id") == 100015),
        Update("supplies_details", {"quantity": 1}, F.col("product_id") == 100036),
        Delete("sells_details", F.col("emp_person_id") == F.lit(first_seller)),
        DeletePersons(placeholder_birth_persons(db)),
    ]
    return start, batch


def apply_change_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the routine change batch to the tables of ``tables_dir``; one row per step."""
    start, batch = standard_change_batch(load_tables(spark, tables_dir))
    outcome = apply_changes(start, batch, work_dir(spark, "change-batch"))
    return outcome.summary(spark)


def report_before_after_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole run: reports, the change batch, reports again, and per report what changed.

    One row per report: rows before and after, and rows present only before or only after (as multisets).
    """
    out = work_dir(spark, "before-after")
    start, batch = standard_change_batch(load_tables(spark, tables_dir))
    outcome = apply_changes(start, batch, os.path.join(out, "tables"))
    run_report_suite(start, os.path.join(out, "before"))
    run_report_suite(outcome.db, os.path.join(out, "after"))
    rows = []
    for name in SUITE_ORDER:
        before = spark.read.parquet(os.path.join(out, "before", name))
        after = spark.read.parquet(os.path.join(out, "after", name))
        rows.append((name, before.count(), after.count(), before.exceptAll(after).count(), after.exceptAll(before).count()))
    return spark.createDataFrame(
        rows, "report_name string, rows_before bigint, rows_after bigint, rows_only_before bigint, rows_only_after bigint"
    )


def report_suite_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the report suite on the tables of ``tables_dir`` into a new folder."""
    return run_report_suite(load_tables(spark, tables_dir), work_dir(spark, "report-suite"))


def load_raw_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load and quarantine the raw tables of ``tables_dir`` into a new folder."""
    return load_raw_tables(spark, tables_dir, work_dir(spark, "loaded"))


"""Table maintenance jobs: inserts, updates, deletes with their rules, and purchase merges.

Each job reads the raw tables of a folder, applies one change with the operators of
``opticart.operators.changes``, writes the changed table to a new folder under the session's shared
checkpoint folder (Parquet tables are never rewritten in place) and returns the rows the change produced.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opticart.functions.expressions import as_date
from opticart.operators import changes, hierarchy, references
from opticart.operators.relational import scalar, spread_nulls
from opticart.session import work_dir
from opticart.sources import model
from opticart.sources.loader import Folders
from opticart.sources.schema import EARLIEST_PLAUSIBLE_DOB, JUNCTIONS, TABLES
from opticart.sources.tables import load_tables

DEFAULT_CUTOFF = "2025-07-01 00:00:00"
PURCHASE_KEY = list(TABLES["buys_details"].key)


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _cutoff(value) -> F.Column:
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def split_at_cutoff(buys: DataFrame, cutoff=DEFAULT_CUTOFF) -> tuple[DataFrame, DataFrame]:
    """Purchase lines recorded before ``cutoff`` (the table) and at or after it (the new batch)."""
    at = _cutoff(cutoff)
    return buys.where(F.col("recorded_at") < at), buys.where(~(F.col("recorded_at") < at))


def insert_purchase_rows(spark: SparkSession, tables_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Insert the lines recorded from ``cutoff`` on beside the lines recorded before it.

    Returns every batch row with its status; the accepted rows go to a new folder, to be appended to the table,
    whose stored rows are not rewritten.
    """
    db = load_tables(spark, tables_dir)
    table, batch = split_at_cutoff(db["buys_details"], cutoff)
    out = work_dir(spark, "buys_details-inserted")
    statuses = changes.insert_statuses(table, batch, TABLES["buys_details"], db).checkpoint()
    statuses.where("status = 'inserted'").drop("status").write.parquet(os.path.join(out, "buys_details"))
    return statuses


def update_product_by_key(
    spark: SparkSession, tables_dir: str, product_id: int = 100015, column: str = "size_mm", value="10 inches"
) -> DataFrame:
    """Set one attribute of one product; the whole updated table is written to a new folder and returned."""
    db = load_tables(spark, tables_dir)
    updated = changes.update_rows(db["product"], TABLES["product"], {column: value}, F.col("product_id") == product_id)
    return _write(updated, os.path.join(work_dir(spark, "product-updated"), "product"))


def update_supplies_by_predicate(spark: SparkSession, tables_dir: str, product_id: int = 100036, quantity: int = 1) -> DataFrame:
    """Set the delivered quantity on every delivery row of one product."""
    db = load_tables(spark, tables_dir)
    updated = changes.update_rows(
        db["supplies_details"], TABLES["supplies_details"], {"quantity": quantity}, F.col("product_id") == product_id
    )
    return _write(updated, os.path.join(work_dir(spark, "supplies-updated"), "supplies_details"))


def delete_sales_of_employee(spark: SparkSession, tables_dir: str, emp_person_id: int | None = None) -> DataFrame:
    """Delete the sale rows of one employee (by default the smallest id that has sales)."""
    db = load_tables(spark, tables_dir)
    sales = db["sells_details"]
    target = F.lit(emp_person_id) if emp_person_id is not None else scalar(sales, F.min("emp_person_id"))
    remaining = changes.delete_rows(sales, F.col("emp_person_id") == target)
    return _write(remaining, os.path.join(work_dir(spark, "sells-deleted"), "sells_details"))


def placeholder_birth_persons(db: Mapping[str, DataFrame], before: str = EARLIEST_PLAUSIBLE_DOB) -> DataFrame:
    """Persons whose birth date is an implausible placeholder: the default set to delete."""
    return db["person"].where(F.col("dob") < F.lit(before).cast("date")).select("person_id").distinct()


def delete_blockers(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = load_tables(spark, tables_dir)
    return changes.delete_blockers(db, placeholder_birth_persons(db))


def delete_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = load_tables(spark, tables_dir)
    return changes.delete_closure(db, placeholder_birth_persons(db))


def delete_persons_with_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete the placeholder-birth persons with all rules; write the changed tables only if nothing blocks."""
    db = load_tables(spark, tables_dir)
    outcome = changes.delete_persons(db, placeholder_birth_persons(db))
    if not outcome.blocked:
        out = work_dir(spark, "persons-deleted")
        for name, df in outcome.tables.items():
            df.write.mode("overwrite").parquet(os.path.join(out, name))
    return outcome.summary


def upsert_purchase_corrections(spark: SparkSession, tables_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Merge the newest line per key recorded from ``cutoff`` on into the current lines recorded before it."""
    db = load_tables(spark, tables_dir)
    before, after = split_at_cutoff(db["buys_details"], cutoff)
    current = changes.latest_per_key(before, PURCHASE_KEY)
    batch = changes.latest_per_key(after, PURCHASE_KEY)
    merged_path = os.path.join(work_dir(spark, "buys_details-merged"), "buys_details")
    _write(changes.merge_by_key(current, batch, PURCHASE_KEY), merged_path)
    return changes.upsert_actions(current, batch, PURCHASE_KEY)


def supervisor_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each employee's chain status, depth and top supervisor."""
    return hierarchy.supervisor_hierarchy(load_tables(spark, tables_dir)["employee"])


def team_sales_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and value sold by each employee together with everyone below them."""
    db = load_tables(spark, tables_dir)
    return hierarchy.team_sales_rollup(db["employee"], db["sells_details"], db["product"])


def rebuild_model_tables(spark: SparkSession, tables_dir: str, namespace: str = "optical_store") -> DataFrame:
    """Rebuild the model's fifteen catalog tables from the raw files; one row per table with the rows it holds.

    A second run in the same catalog replaces the first one's tables and removes their files.
    """
    return model.rebuild_model_tables(spark, tables_dir, namespace, work_dir(spark, "model"))


def bulk_load(spark: SparkSession, tables_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Load the deliveries, staff sales and purchases recorded from ``cutoff`` on beside those recorded before it.

    The rows that load, the junction pairs they need and the rejects with their reasons go to a new folder.
    """
    db, stored, batches = load_tables(spark, tables_dir), {}, {}
    for detail, _, _ in JUNCTIONS.values():
        stored[detail], batches[detail] = split_at_cutoff(db[detail], cutoff)
    return model.load_details(db.replace(**stored), batches, Folders(spark, work_dir(spark, "bulk-load")))


def purge_unused_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete every product and supplier that nothing refers to and every expired warranty plan.

    Each delete is judged by itself under the declared rules: pairs of a party and a product block theirs, and
    purchase lines that name a deleted plan lose it.  The changed tables go to a new folder.  Returns one row per
    requested delete.
    """
    db = load_tables(spark, tables_dir)
    pairs = {j: db[detail].select(party, product).dropna().distinct() for j, (detail, party, product) in JUNCTIONS.items()}
    requests = {"product": db["product"], "shop_supplier": db["shop_supplier"],
                "warranty": db["warranty"].where(F.lower(F.trim("status")) == "expired")}
    out, outcomes = work_dir(spark, "catalogue-purged"), None
    for name, requested in requests.items():
        (key,) = TABLES[name].key
        judged = references.judge_deletes(db.replace(**pairs), name, requested).checkpoint()
        gone = judged.where("blocking = 0").select(key)
        db[name].join(gone, key, "left_anti").select(db[name].columns).write.parquet(os.path.join(out, name))
        part = judged.select(
            F.lit(name).alias("table_name"), F.col(key).cast("string").alias("row_key"), F.when(F.col("blocking") == 0, "deleted").otherwise("blocked").alias("outcome"),
            F.col("blocking").alias("blocking_pairs"), F.col("cleared").alias("lines_cleared"))
        outcomes = part if outcomes is None else outcomes.unionByName(part)
    lines = db["buys_details"].withColumn("_plan", spread_nulls("warr_no", PURCHASE_KEY))
    cleared = lines.join(gone.select(F.col("warr_no").alias("_plan"), F.lit(True).alias("_gone")), "_plan", "left")
    cleared.withColumn("warr_no", F.when(F.col("_gone").isNull(), F.col("warr_no"))).select(db["buys_details"].columns).write.parquet(
        os.path.join(out, "buys_details"))
    return outcomes


def plan_ends(warranty: DataFrame, buys: DataFrame) -> DataFrame:
    """Warranty plans with ``end_date``: their first purchase plus their period, which is free text.

    The first number counts years if a 'y' follows, else months; the end is null without a number or a purchase.
    """
    term = F.regexp_extract("period", r"([0-9]+)\s*([yY]?)", 1).try_cast("int") * F.when(F.regexp_extract("period", r"([0-9]+)\s*([yY]?)", 2) != "", 12).otherwise(1)
    starts = buys.where("warr_no IS NOT NULL").groupBy(F.col("warr_no").alias("_plan")).agg(F.min("buy_date").alias("_start"))
    return warranty.join(starts, F.col("warr_no") == F.col("_plan"), "left").withColumn("end_date", F.add_months("_start", term)).drop("_plan", "_start")


def expire_warranties(spark: SparkSession, tables_dir: str, as_of="2026-01-15") -> DataFrame:
    """Mark active warranty plans expired once their period since purchase has run out.

    Writes the updated warranty table to a new folder; returns every plan with its end, old and new status.
    """
    db = load_tables(spark, tables_dir)
    over = (F.lower(F.trim("status")) == "active") & (F.col("end_date") < as_date(as_of))
    plans = plan_ends(db["warranty"], db["buys_details"]).withColumn("new_status", F.when(over, "Expired").otherwise(F.col("status")))
    updated = plans.withColumn("status", F.col("new_status")).select(db["warranty"].columns)
    updated.write.parquet(os.path.join(work_dir(spark, "warranty-expired"), "warranty"))
    return plans.select("warr_no", "end_date", F.col("status").alias("old_status"), "new_status")

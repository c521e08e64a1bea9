"""Load the raw table files into typed tables, quarantining rows that break a declared rule.

Each table is read with its declared schema, empty text is conformed to null and exact repeats collapse
to one row.  A distinct row is quarantined when a key column is null, a text exceeds its declared length,
a number exceeds its declared range, another distinct row holds the same key (for the detail tables the
single newest load of a key is kept), or a reference names no loaded parent.  Parents are settled and
written first and read back for their children's checks, so every table's lineage starts at files.
Every row read is accounted for: loaded, quarantined, or a surplus exact copy.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from opticart.operators.relational import spread_nulls
from opticart.session import checkpoint_root, work_dir
from opticart.sources.schema import MODEL, QUANTITY_RANGE, TABLES, TableSpec
from opticart.sources.tables import read_table

#: So many values of a reference without a parent are sent to every task, rather than moving whole rows to them.
FEW_VALUES = 1_000_000

#: So many whole rows go to one task on average, so that it can group and sort them in its memory.
TASK_ROWS = 250_000

# Load order: parents before children; each reference names the loaded parent it is checked against.
LOAD_ORDER: tuple[tuple[str, tuple[tuple[str, str, str], ...]], ...] = (
    ("person", ()),
    ("person_contact", (("person_id", "person", "person_id"),)),
    ("shop_customer", (("cust_person_id", "person", "person_id"),)),
    ("employee", (("emp_person_id", "person", "person_id"),)),
    ("optometrist", (("opti_emp_person_id", "employee", "emp_person_id"),)),
    ("shop_supplier", ()),
    ("product", ()),
    ("warranty", ()),
    ("prescription", (("opti_emp_person_id", "optometrist", "opti_emp_person_id"),
                      ("cust_person_id", "shop_customer", "cust_person_id"))),
    ("buys_details", (("cust_person_id", "shop_customer", "cust_person_id"), ("product_id", "product", "product_id"),
                      ("warr_no", "warranty", "warr_no"))),
    ("sells_details", (("emp_person_id", "employee", "emp_person_id"), ("product_id", "product", "product_id"))),
    ("supplies_details", (("product_id", "product", "product_id"), ("supplier_id", "shop_supplier", "supplier_id"))),
)


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Empty text becomes null; other values are kept as read."""
    return df.select(*[
        F.when(F.col(c.name) != "", F.col(c.name)).alias(c.name) if isinstance(c.dtype, T.StringType) else F.col(c.name)
        for c in spec.columns
    ])


def type_problem(spec: TableSpec) -> Column:
    problem = F.lit(None).cast("string")
    for c in reversed(spec.columns):
        col = F.col(c.name)
        if isinstance(c.dtype, T.StringType) and c.max_len is not None:
            problem = F.when(F.length(col) > c.max_len, F.lit(f"too_long:{c.name}")).otherwise(problem)
        elif isinstance(c.dtype, T.IntegerType):
            lo, hi = QUANTITY_RANGE
            problem = F.when((col < lo) | (col > hi), F.lit(f"out_of_range:{c.name}")).otherwise(problem)
        elif isinstance(c.dtype, T.DecimalType):
            bound = 10 ** (c.dtype.precision - c.dtype.scale)
            problem = F.when(F.abs(col) >= bound, F.lit(f"out_of_range:{c.name}")).otherwise(problem)
    return problem


def _orphans(rows: DataFrame, column: str, parents: DataFrame, parent_column: str) -> DataFrame:
    """Values of ``column`` that no parent has, as text in ``_ref``; stored, and joined as a broadcast if they are few."""
    children = rows.select(F.col(column).cast("string").alias("_ref"), F.lit(False).alias("_known"))
    known = parents.select(F.col(parent_column).cast("string").alias("_ref"), F.lit(True).alias("_known"))
    values = children.union(known).where("_ref IS NOT NULL").groupBy("_ref").agg(F.max("_known").alias("_known"))
    found = values.where("NOT _known").select("_ref", F.lit(True).alias("_orphan")).checkpoint()
    return F.broadcast(found) if found.count() <= FEW_VALUES else found


def settle_table(rows: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame], refs) -> DataFrame:
    """Distinct conformed rows with a ``_problem`` column (null when the row loads).

    Whole rows are shuffled once, by their key; copies, versions of a key and its newest load are all told there.
    The number of tasks follows the number of rows: larger tables take more tasks, not larger ones that spill to disk.
    """
    key = list(spec.key)
    checkpoint_root(rows.sparkSession)
    conformed = conform(rows, spec)
    same_key = Window.partitionBy(*key)
    tasks = 1 + rows.count() // TASK_ROWS
    flagged = conformed.repartition(tasks, *key).groupBy(*spec.column_names).agg(F.count(F.lit(1)).alias("_copies")).withColumn(
        "_versions", F.count(F.lit(1)).over(same_key))
    null_key = F.greatest(*[F.col(k).isNull() for k in key]) if len(key) > 1 else F.col(key[0]).isNull()
    keep = F.col("_versions") == 1
    if spec.version_column:
        newest = F.col(spec.version_column) == F.col("_newest")
        flagged = flagged.withColumn("_newest", F.max(spec.version_column).over(same_key)).withColumn(
            "_ties", F.nullif(F.count(F.when(newest, 1)).over(same_key), F.lit(0)))
        keep = keep | (newest & (F.col("_ties") == 1))
    problem = (
        F.when(null_key, F.lit("null_key"))
        .when(type_problem(spec).isNotNull(), type_problem(spec))
        .when(~F.coalesce(keep, F.lit(True)), F.lit("duplicate_key"))
    )
    flagged = flagged.withColumn("_problem", problem)
    for column, parent, parent_column in refs:
        orphans = _orphans(conformed, column, parents[parent], parent_column)
        flagged = flagged.withColumn("_ref", spread_nulls(column, key)).join(orphans, "_ref", "left").withColumn(
            "_problem", F.when(F.col("_problem").isNull() & F.col("_orphan"), F.lit(f"orphan:{column}")).otherwise(F.col("_problem")),
        ).drop("_ref", "_orphan")
    return flagged.select(*spec.column_names, "_copies", "_problem")


def _supervisor_check(candidates: DataFrame) -> DataFrame:
    """Employees whose supervisor is not among the employees passing every other rule."""
    passing = candidates.where(F.col("_problem").isNull()).select(F.col("emp_person_id").alias("supervisor_emp_person_id")).withColumn("_sup_ok", F.lit(True))
    checked = candidates.join(passing, "supervisor_emp_person_id", "left")
    return checked.withColumn(
        "_problem",
        F.when(F.col("_problem").isNull() & F.col("supervisor_emp_person_id").isNotNull() & F.col("_sup_ok").isNull(),
               F.lit("orphan:supervisor_emp_person_id")).otherwise(F.col("_problem")),
    ).drop("_sup_ok")


class Folders:
    """Keeps each loaded table in its own folder of ``out_dir`` and rejects under ``_quarantine``."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark, self.out_dir = spark, out_dir

    def keep(self, name: str, rows: DataFrame) -> DataFrame:
        path = os.path.join(self.out_dir, name)
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(MODEL[name].schema).parquet(path)

    def reject(self, name: str, rows: DataFrame) -> None:
        rows.write.mode("overwrite").parquet(os.path.join(self.out_dir, "_quarantine", name))


def load_raw_tables(spark: SparkSession, raw_dir: str, out_dir: str) -> DataFrame:
    """Load every raw table of ``raw_dir`` into ``out_dir/<table>``, rejects into ``out_dir/_quarantine/<table>``.

    Returns one row per table: rows_read, rows_loaded and rows_quarantined.
    """
    return load_into(spark, raw_dir, Folders(spark, out_dir))


def load_into(spark: SparkSession, raw_dir: str, store) -> DataFrame:
    """Load every raw table of ``raw_dir``, parents before children.

    ``store.keep(name, rows)`` takes the rows that load and returns the stored table; ``store.reject(name, rows)``
    takes the others with their ``broken_rule`` and number of ``copies``.  Each table's judged rows are kept as Parquet
    in the session's shared folder, where they take a fraction of a checkpoint's room.
    """
    settled_dir = work_dir(spark, "settled")
    loaded: dict[str, DataFrame] = {}
    counts = []
    for name, refs in LOAD_ORDER:
        spec = TABLES[name]
        raw = read_table(spark, raw_dir, name)
        settled = settle_table(raw, spec, loaded, refs)
        if name == "employee":
            settled = _supervisor_check(settled)
        settled.write.parquet(f"{settled_dir}/{name}")
        settled = spark.read.parquet(f"{settled_dir}/{name}")
        loaded[name] = store.keep(name, settled.where(F.col("_problem").isNull()).select(*spec.column_names))
        store.reject(name, settled.where(F.col("_problem").isNotNull()).select(
            *spec.column_names, F.col("_problem").alias("broken_rule"), F.col("_copies").alias("copies")))
        counts.append(
            settled.agg(
                F.sum("_copies").alias("rows_read"),
                F.count(F.when(F.col("_problem").isNull(), 1)).alias("rows_loaded"),
                F.count(F.when(F.col("_problem").isNotNull(), 1)).alias("rows_quarantined"),
            ).select(F.lit(name).alias("table_name"), F.coalesce(F.col("rows_read"), F.lit(0)).cast("long").alias("rows_read"),
                     "rows_loaded", "rows_quarantined")
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out

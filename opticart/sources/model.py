"""The model's fifteen tables in the catalog: create, drop and rebuild them, and load batches into them.

The catalog manages the tables' data, so that dropping a table removes its files.  All functions work on one
namespace that this module created; in any other they refuse to drop anything.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opticart.operators.references import find_parents
from opticart.session import checkpoint_root
from opticart.sources.loader import conform, load_into, type_problem
from opticart.sources.schema import JUNCTIONS, MODEL, MODEL_NAMES
from opticart.sources.tables import record_summary

#: Suffix of the namespace that keeps the rows which a load rejected.
REJECTS = "_rejects"
OWNER = "opticart model"


def create_tables(spark: SparkSession, namespace: str, location: str) -> DataFrame:
    """Create the fifteen typed, empty tables in a namespace; a new one keeps its data at ``location``."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} COMMENT '{OWNER}' LOCATION '{location}'")
    for n in MODEL_NAMES:
        spark.catalog.createTable(f"{namespace}.{n}", source="parquet", schema=MODEL[n].schema)
    return spark.sql(f"SHOW TABLES IN {namespace}")


def drop_tables(spark: SparkSession, namespace: str) -> DataFrame:
    """Drop the tables of ``namespace`` with their data, children first."""
    described = {r.info_name: r.info_value for r in spark.sql(f"DESCRIBE NAMESPACE {namespace}").collect()}
    if described.get("Comment") != OWNER:
        raise ValueError(f"{namespace} was not created for the model")
    for n in reversed(MODEL_NAMES):
        spark.sql(f"DROP TABLE IF EXISTS {namespace}.{n}")
    return spark.sql(f"SHOW TABLES IN {namespace}")


class Catalog:
    """Keeps loaded rows in the namespace's tables and rejects, with the rule they broke, in a second namespace."""

    def __init__(self, spark: SparkSession, namespace: str):
        self.spark, self.namespace = spark, namespace

    def keep(self, name: str, rows: DataFrame) -> DataFrame:
        rows.select(*MODEL[name].column_names).write.insertInto(f"{self.namespace}.{name}")
        return self.spark.table(f"{self.namespace}.{name}")

    def reject(self, name: str, rows: DataFrame) -> None:
        rows.write.saveAsTable(f"{self.namespace}{REJECTS}.{name}", format="parquet", mode="append")


def rebuild_model_tables(spark: SparkSession, raw_dir: str, namespace: str, location: str) -> DataFrame:
    """Drop the model's old tables with their data, create all fifteen and load them from the raw files of ``raw_dir``.

    Parents load before their children, and the junction tables take the key pairs of the loaded details.  Rejected
    rows stay in ``<namespace>_rejects`` with the rule they broke, until the next rebuild.  Returns one row per
    table with the rows it holds.  ``location`` counts only when the namespace is new.
    """
    for space, folder in ((namespace, "model"), (namespace + REJECTS, "rejects")):
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {space} COMMENT '{OWNER}' LOCATION '{location}/{folder}'")
        drop_tables(spark, space)
    create_tables(spark, namespace, location)
    store = Catalog(spark, namespace)
    load_into(spark, raw_dir, store)
    for junction, (detail, party, product) in JUNCTIONS.items():
        store.keep(junction, spark.table(f"{namespace}.{detail}").select(party, product).distinct())
    return record_summary(model_tables(spark, namespace), MODEL_NAMES)


def model_tables(spark: SparkSession, namespace: str) -> dict[str, DataFrame]:
    return {n: spark.table(f"{namespace}.{n}") for n in MODEL_NAMES}


# Batches ------------------------------------------------------------------------------------------------

def judge_batch(existing: DataFrame, batch: DataFrame, db: Mapping[str, DataFrame], table: str) -> DataFrame:
    """The rows of ``batch``, empty text as null, with the rule each one breaks (``broken_rule``, null if it loads).

    A row breaks 'null_key', a type's bounds, 'key_exists' (in ``existing``) or 'orphan:<columns>' (``db`` holds no parent).  Of
    several sound rows with one key the earliest recorded loads, or else the smallest by the columns in order; the
    others are 'later_version'.  Equal rows stand as one with their number of ``copies``, of which one loads.
    """
    spec = MODEL[table]
    key, rest = list(spec.key), [c for c in spec.column_names if c not in spec.key]
    rows = conform(batch, spec).groupBy(*spec.column_names).agg(F.count(F.lit(1)).alias("copies"))
    rows, missing = find_parents(rows, db, table)
    orphan = reduce(lambda other, m: F.when(m[1], f"orphan:{m[0]}").otherwise(other), reversed(missing.items()), F.lit(None).cast("string"))
    known = existing.select(*key).dropna().distinct().withColumn("_known", F.lit(True))
    null_key = reduce(lambda a, b: a | b, (F.col(k).isNull() for k in key))
    broken = F.when(null_key, "null_key").when(F.col("_known"), "key_exists").otherwise(F.coalesce(type_problem(spec), orphan))
    order = ([spec.version_column] if spec.version_column else []) + rest
    place = F.row_number().over(Window.partitionBy(*key, F.col("broken_rule").isNull()).orderBy(*order))
    rows = rows.join(known, key, "left").withColumn("broken_rule", broken).withColumn("_place", place)
    return rows.select(
        *spec.column_names, "copies", F.when(F.col("broken_rule").isNull() & (F.col("_place") > 1), "later_version").otherwise(F.col("broken_rule")).alias("broken_rule"))


def _store(judged: DataFrame, table: str, store) -> None:
    sound = judged.where("broken_rule IS NULL")
    surplus = sound.where("copies > 1").withColumns({"copies": F.col("copies") - 1, "broken_rule": F.lit("later_version")})
    store.keep(table, sound.select(*MODEL[table].column_names))
    store.reject(table, judged.where("broken_rule IS NOT NULL").unionByName(surplus))


def append_rows(db: Mapping[str, DataFrame], table: str, rows: DataFrame, store) -> DataFrame:
    """Append rows given by position to one table of ``db``; returns them with the rule each breaks.

    ``rows`` has the table's columns in declared order under any names; they are renamed and cast.
    """
    spec = MODEL[table]
    typed = rows.toDF(*spec.column_names).select(*(F.col(c.name).cast(c.dtype).alias(c.name) for c in spec.columns))
    checkpoint_root(rows.sparkSession)
    judged = judge_batch(db[table], typed, db, table).checkpoint()
    _store(judged, table, store)
    return judged


def load_details(db: Mapping[str, DataFrame], batches: Mapping[str, DataFrame], store) -> DataFrame:
    """Load new rows into the detail tables of ``db``, each junction table's missing pairs before them.

    Nothing stored is rewritten: ``store.keep`` appends and ``store.reject`` takes what does not load.  As keys that
    exist are turned away, the same batch can be loaded again after a stop and adds only what is still missing.
    Parties and products have to exist in their own tables.  Returns one row per detail table: batch_rows, loaded,
    rejected and new_pairs.
    """
    parents, counts = {n: db[n] for n in db if n not in JUNCTIONS}, []
    for junction, (detail, party, product) in JUNCTIONS.items():
        if detail not in batches:
            continue
        checkpoint_root(batches[detail].sparkSession)
        judged = judge_batch(db[detail], batches[detail], parents, detail).checkpoint()
        pairs = db[junction if junction in db else detail].select(party, product)
        new = judged.where("broken_rule IS NULL").select(party, product).distinct().join(pairs, [party, product], "left_anti").checkpoint()
        store.keep(junction, new)
        _store(judged, detail, store)
        loaded = F.count(F.when(F.col("broken_rule").isNull(), 1))
        counts.append(judged.agg(F.coalesce(F.sum("copies"), F.lit(0)).alias("batch_rows"), loaded.alias("loaded")).select(
            F.lit(detail).alias("table_name"), "batch_rows", "loaded", (F.col("batch_rows") - F.col("loaded")).alias("rejected"),
            new.select(F.count(F.lit(1))).scalar().alias("new_pairs")))
    return reduce(DataFrame.unionByName, counts)

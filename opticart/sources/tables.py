"""Reading, writing and listing the store's tables.

A *db* is a mapping of table name to DataFrame.  Reading is lazy: a table is scanned only when a report
uses it, and Catalyst prunes its columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opticart.sources.schema import JUNCTIONS, TABLE_NAMES, TABLES


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema; no inference."""
    return spark.read.schema(TABLES[name].schema).parquet(table_path(tables_dir, name))


class TableSet(Mapping):
    """Lazily opened tables of one folder; other DataFrames can be laid over them."""

    def __init__(self, spark: SparkSession, tables_dir: str | None = None, overrides: dict | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.tables_dir is None or name not in TABLES:
                raise KeyError(name)
            self._frames[name] = read_table(self.spark, self.tables_dir, name)
        return self._frames[name]

    def __iter__(self) -> Iterator[str]:
        names = list(TABLE_NAMES) if self.tables_dir else []
        return iter(names + [n for n in self._frames if n not in names])

    def __len__(self) -> int:
        return len(list(iter(self)))

    def replace(self, **frames: DataFrame) -> "TableSet":
        """A new set with some tables replaced; the original is unchanged."""
        merged = {n: f for n, f in self._frames.items()}
        merged.update(frames)
        return TableSet(self.spark, self.tables_dir, merged)


def load_tables(spark: SparkSession, tables_dir: str) -> TableSet:
    return TableSet(spark, tables_dir)


def record_summary(db: Mapping[str, DataFrame], names: tuple[str, ...] = TABLE_NAMES) -> DataFrame:
    """Row count per table as stored, repeats and rows with nulls included."""
    parts = [db[n].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
             for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def junction_tables(db: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The sells, buys and supplies junction tables: distinct non-null key pairs of the detail tables."""
    out = {}
    for junction, (detail, party, product) in JUNCTIONS.items():
        out[junction] = (
            db[detail]
            .select(F.col(party).alias("party_id"), "product_id")
            .where(F.col("party_id").isNotNull() & F.col("product_id").isNotNull())
            .distinct()
        )
    return out


def build_junction_tables(db: Mapping[str, DataFrame], out_dir: str | None = None) -> DataFrame:
    """Derive (and optionally write) the junction tables; returns them stacked with a ``junction`` column."""
    frames = junction_tables(db)
    if out_dir is not None:
        for junction, df in frames.items():
            df.write.mode("overwrite").parquet(os.path.join(out_dir, junction))
        frames = {j: db_read(db, os.path.join(out_dir, j)) for j in frames}
    stacked = None
    for junction, df in frames.items():
        part = df.select(F.lit(junction).alias("junction"), "party_id", "product_id")
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked


def db_read(db: Mapping[str, DataFrame], path: str) -> DataFrame:
    spark = next(iter(db.values())).sparkSession if not isinstance(db, TableSet) else db.spark
    return spark.read.parquet(path)


def write_tables(db: Mapping[str, DataFrame], out_dir: str, names) -> dict[str, str]:
    """Write the named tables, each to its own folder, and return their paths."""
    paths = {}
    for n in names:
        p = os.path.join(out_dir, f"{n}.parquet")
        db[n].write.mode("overwrite").parquet(p)
        paths[n] = p
    return paths

"""Declared references between tables, checked alike for inserted, updated and deleted rows.

A reference of several columns holds if one parent row has all of its values; it passes if any of them is null.
Every check takes the references from the schema, so that no caller can forget one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opticart.sources.schema import MODEL, declared_references


def reference_values(df: DataFrame, columns: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Distinct complete values of ``columns``, under ``names``."""
    return df.select(*(F.col(c).alias(n) for c, n in zip(columns, names))).dropna().distinct()


def _all(conditions) -> Column:
    return reduce(lambda a, b: a & b, conditions)


def find_parents(rows: DataFrame, db: Mapping[str, DataFrame], table: str) -> tuple[DataFrame, dict[str, Column]]:
    """Look up every reference of ``table`` for ``rows``: the rows with helper columns, and per reference (its columns
    joined by commas) whether it names no parent.

    Incomplete references are dealt out by the row's own key, so that a column that is mostly null does not fill
    one task.  A row may refer to itself, but not to another one of ``rows``.
    """
    missing = {}
    for i, ref in enumerate(r for r in declared_references(db) if r.child == table):
        keys = [f"_reference{i}_{n}" for n in range(len(ref.columns))]
        complete = _all(F.col(c).isNotNull() for c in ref.columns)
        spread = F.concat(F.lit("incomplete "), F.xxhash64(*MODEL[table].key).cast("string"))
        parents = reference_values(db[ref.parent], ref.parent_columns, keys).withColumns({k: F.col(k).cast("string") for k in keys})
        rows = rows.withColumns({k: F.when(complete, F.col(c).cast("string")).otherwise(spread) for k, c in zip(keys, ref.columns)})
        rows = rows.join(parents.withColumn(f"_found{i}", F.lit(True)), keys, "left").drop(*keys)
        orphan = complete & F.col(f"_found{i}").isNull()
        if ref.parent == table:
            orphan = orphan & ~_all(F.col(c).eqNullSafe(F.col(p)) for c, p in zip(ref.columns, ref.parent_columns))
        missing[",".join(ref.columns)] = orphan
    return rows, missing


def update_leaves_orphans(db: Mapping[str, DataFrame], table: str, assignments: Mapping[str, object], where: Column, after: DataFrame) -> bool:
    """Whether an update makes a reference name no parent, in the changed rows or in rows that named their old keys.

    References that named nobody before the update, and still do, are not held against it.
    """
    before = db[table]
    hit = before.where(F.coalesce(where, F.lit(False)))
    new = lambda c: F.lit(assignments[c]).cast(before.schema[c].dataType) if c in assignments else F.col(c)
    for ref in declared_references(db):
        if ref.child == table and set(ref.columns) & set(assignments):
            moved = hit.where(~_all(new(c).eqNullSafe(F.col(c)) for c in ref.columns)).select(*(new(c).alias(c) for c in ref.columns))
            parents = reference_values(after if ref.parent == table else db[ref.parent], ref.parent_columns, ref.columns)
            if not moved.dropna().join(parents, list(ref.columns), "left_anti").isEmpty():
                return True
        if ref.parent == table and set(ref.parent_columns) & set(assignments):
            left = reference_values(after, ref.parent_columns, ref.columns)
            lost = reference_values(hit, ref.parent_columns, ref.columns).join(left, list(ref.columns), "left_anti")
            if not (after if ref.child == table else db[ref.child]).join(lost, list(ref.columns), "left_semi").isEmpty():
                return True
    return False


def judge_deletes(db: Mapping[str, DataFrame], table: str, requested: DataFrame) -> DataFrame:
    """Judge the delete of every row of ``requested`` (keys of ``table``) for itself, all in one pass.

    Returns the keys with ``blocking``, the rows that forbid the delete, and ``cleared``, the rows that would lose
    their reference.  Tables whose deletes cascade are refused, as one delete there can decide another.
    """
    key = list(MODEL[table].key)
    named = []
    for ref in (r for r in declared_references(db) if r.parent == table):
        if ref.on_delete == "cascade":
            raise ValueError(f"deletes from {table} cascade to {ref.child}")
        columns = dict(zip(ref.parent_columns, ref.columns))
        hits = db[ref.child].select(*(F.col(columns[k]).alias(k) for k in key)).dropna().groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
        named.append(hits.select(*key, *(F.when(F.lit(ref.on_delete == rule), F.col("n")).otherwise(0).alias(name)
                                         for rule, name in (("block", "blocking"), ("set_null", "cleared")))))
    counts = reduce(DataFrame.unionByName, named).groupBy(*key).agg(F.sum("blocking").alias("blocking"), F.sum("cleared").alias("cleared"))
    return requested.select(*key).distinct().join(counts, key, "left").na.fill(0, ["blocking", "cleared"])

"""Set-based table changes that honour the declared keys and delete rules.

Tables are immutable DataFrames: a change returns new frames and leaves its input alone.  Checks are joins
and aggregations over whole tables (never row-at-a-time), and a change that must be refused is refused
before anything is written.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opticart.plans.quality import key_text
from opticart.operators.references import find_parents
from opticart.operators.relational import spread_nulls
from opticart.sources.schema import MODEL, TABLES, TableSpec, declared_references


# Newest version per key --------------------------------------------------------------------------------

def latest_per_key(df: DataFrame, key: Sequence[str], version: str = "recorded_at") -> DataFrame:
    """One row per key: the greatest ``version``; ties go to the row smallest by the remaining columns
    in table order, nulls first.

    Two partial aggregations and no window or join: first the smallest row per (key, version), then the
    greatest version per key.  A key holding a large share of the rows is combined map-side like any other.
    """
    rest = [c for c in df.columns if c not in key and c != version]
    per_version = df.groupBy(*key, version).agg(F.min(F.struct(*rest)).alias("_best"))
    newest = per_version.groupBy(*key).agg(F.max(F.struct(F.col(version), F.col("_best"))).alias("_top"))
    cols = {c: F.col(f"_top.{version}") if c == version else
            (F.col(c) if c in key else F.col(f"_top._best.{c}")) for c in df.columns}
    return newest.select(*[cols[c].alias(c) for c in df.columns])


# Inserts ------------------------------------------------------------------------------------------------

def insert_statuses(table: DataFrame, batch: DataFrame, spec: TableSpec, db: Mapping[str, DataFrame]) -> DataFrame:
    """Every batch row with its status: 'null_key', 'key_exists', 'repeated_in_batch', 'orphan' or 'inserted'.

    Rules apply in that order; only 'inserted' rows may be appended.  ``db`` holds the tables that the declared
    references of ``spec`` name.  Applying the same batch again turns every inserted row into 'key_exists', so a
    rerun changes nothing.
    """
    key = list(spec.key)
    null_key = F.greatest(*[F.col(c).isNull() for c in key]) if len(key) > 1 else F.col(key[0]).isNull()
    existing = table.select(*key).dropna().distinct().withColumn("_exists", F.lit(True))
    repeats = batch.dropna(subset=key).groupBy(*key).agg((F.count(F.lit(1)) > 1).alias("_repeated"))
    flagged, missing = find_parents(batch.join(existing, key, "left").join(repeats, key, "left"), db, spec.name)
    status = (
        F.when(null_key, "null_key")
        .when(F.col("_exists").isNotNull(), "key_exists")
        .when(F.coalesce(F.col("_repeated"), F.lit(False)), "repeated_in_batch")
        .when(reduce(lambda a, b: a | b, missing.values(), F.lit(False)), "orphan")
        .otherwise("inserted")
    )
    return flagged.select(*batch.columns, status.alias("status"))


def insert_rows(table: DataFrame, statuses: DataFrame) -> DataFrame:
    """The table with the accepted batch rows appended, matched by column name."""
    accepted = statuses.where(F.col("status") == "inserted").drop("status")
    return table.unionByName(accepted, allowMissingColumns=True)


# Updates and deletes -----------------------------------------------------------------------------------

class ChangeRefused(ValueError):
    """A change that would break a declared type, length or key; nothing was changed."""


def check_value_fits(spec: TableSpec, column: str, value) -> None:
    col = spec.column(column)
    if value is None:
        if column in spec.key:
            raise ChangeRefused(f"{spec.name}.{column} is part of the key and cannot be null")
        return
    if isinstance(col.dtype, T.StringType):
        if not isinstance(value, str):
            raise ChangeRefused(f"{spec.name}.{column} takes text")
        if col.max_len is not None and len(value) > col.max_len:
            raise ChangeRefused(f"{spec.name}.{column} holds at most {col.max_len} characters")
    elif isinstance(col.dtype, T.IntegerType):
        if not isinstance(value, int) or not -99999 <= value <= 99999:
            raise ChangeRefused(f"{spec.name}.{column} takes whole numbers in -99999..99999")
    elif isinstance(col.dtype, T.DecimalType):
        bound = 10 ** (col.dtype.precision - col.dtype.scale)
        if abs(float(value)) >= bound:
            raise ChangeRefused(f"{spec.name}.{column} exceeds decimal({col.dtype.precision},{col.dtype.scale})")


def update_rows(df: DataFrame, spec: TableSpec, assignments: Mapping[str, object], where: Column) -> DataFrame:
    """Set columns to constants on rows where ``where`` is true (null counts as false).

    Every assignment reads the old row; values are checked against the declared type and length first.
    """
    for column, value in assignments.items():
        check_value_fits(spec, column, value)
    hit = F.coalesce(where, F.lit(False))
    changed = {
        c: F.when(hit, F.lit(v).cast(df.schema[c].dataType)).otherwise(F.col(c)) for c, v in assignments.items()
    }
    return df.withColumns(changed)


def delete_rows(df: DataFrame, where: Column) -> DataFrame:
    """Remove rows where ``where`` is true; rows where it is null stay."""
    return df.where(~F.coalesce(where, F.lit(False)))


@dataclass
class RuledDelete:
    """The tables a delete changes, how many rows it removes from its own table, and how many rows forbid it."""

    tables: dict[str, DataFrame]
    deleted: int
    blocking: int


def delete_by_rules(db: Mapping[str, DataFrame], table: str, where: Column) -> RuledDelete:
    """Delete the rows where ``where`` is true together with what the declared references ask for.

    Cascading references delete their rows in turn, set-null references are cleared, and one row behind a
    blocking reference refuses the whole delete (then ``tables`` is empty).
    """
    first = db[table].where(F.coalesce(where, F.lit(False)))
    new = {table: delete_rows(db[table], where)}
    gone, blocking = [(table, first)], 0
    while gone:
        parent, rows = gone.pop()
        for ref in (r for r in declared_references(db) if r.parent == parent):
            pairs = list(zip(ref.parent_columns, ref.columns))
            lost = rows.select(*(F.col(p).alias(c) for p, c in pairs)).dropna().distinct()
            child = new.get(ref.child, db[ref.child])
            hit = child.join(lost, list(ref.columns), "left_semi")
            if ref.on_delete == "block":
                blocking += hit.count()
            elif ref.on_delete == "cascade" and not hit.isEmpty():
                new[ref.child] = child.join(lost, list(ref.columns), "left_anti").select(child.columns)
                gone.append((ref.child, hit))
            elif ref.on_delete == "set_null":
                marked = child.withColumn("_ref", spread_nulls(ref.columns[0], MODEL[ref.child].key)).join(
                    lost.select(F.col(ref.columns[0]).cast("string").alias("_ref"), F.lit(True).alias("_lost")), "_ref", "left")
                new[ref.child] = marked.withColumns(
                    {c: F.when(F.col("_lost").isNull(), F.col(c)) for c in ref.columns}).select(child.columns)
    return RuledDelete({} if blocking else new, first.count(), blocking)


def repeats_key(before: DataFrame, after: DataFrame, spec: TableSpec) -> bool:
    """Whether a change made more rows share a key than before."""
    spare = lambda df: df.count() - df.select(*spec.key).distinct().count()
    return spare(after) > spare(before)


# Person deletes with cascade, set-null and blocking rules ----------------------------------------------

def _ids(df: DataFrame, column: str, name: str = "id") -> DataFrame:
    return df.select(F.col(column).alias(name)).where(F.col(name).isNotNull()).distinct()


@dataclass
class DeleteReach:
    """Keys a person delete reaches, as DataFrames of ids (nothing is collected)."""

    persons: DataFrame
    customers: DataFrame
    employees: DataFrame
    optometrists: DataFrame


def delete_reach(db: Mapping[str, DataFrame], persons: DataFrame) -> DeleteReach:
    """Follow the cascades from a set of person ids: person -> customer, employee; employee -> optometrist."""
    persons = persons.select(F.col(persons.columns[0]).alias("id")).where(F.col("id").isNotNull()).distinct()
    customers = _ids(db["shop_customer"], "cust_person_id").join(persons, "id", "left_semi")
    employees = _ids(db["employee"], "emp_person_id").join(persons, "id", "left_semi")
    optometrists = _ids(db["optometrist"], "opti_emp_person_id").join(employees, "id", "left_semi")
    return DeleteReach(persons, customers, employees, optometrists)


def _in(df: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    return df.join(ids.withColumnRenamed("id", column), column, "left_semi")


def _not_in(df: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    return df.join(ids.withColumnRenamed("id", column), column, "left_anti")


def delete_blockers(db: Mapping[str, DataFrame], persons: DataFrame) -> DataFrame:
    """Detail rows that forbid deleting ``persons``: purchases of deleted customers, sales of deleted staff."""
    reach = delete_reach(db, persons)
    buys = _in(db["buys_details"], "cust_person_id", reach.customers).select(
        F.lit("buys_details").alias("table_name"), F.col("cust_person_id").alias("person_id"), "product_id",
        F.col("buy_date").alias("business_date"),
    )
    sells = _in(db["sells_details"], "emp_person_id", reach.employees).select(
        F.lit("sells_details").alias("table_name"), F.col("emp_person_id").alias("person_id"), "product_id",
        F.col("date_sold").alias("business_date"),
    )
    return buys.unionByName(sells)


def _keyed(df: DataFrame, table: str, effect: str) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"), key_text(list(TABLES[table].key)).alias("row_key"), F.lit(effect).alias("effect")
    ).distinct()


def delete_closure(db: Mapping[str, DataFrame], persons: DataFrame) -> DataFrame:
    """Every row a person delete reaches through cascade and set-null rules, before any blocking check."""
    reach = delete_reach(db, persons)
    deleted_rx = _in(db["prescription"], "cust_person_id", reach.customers)
    surviving_rx = _not_in(db["prescription"], "cust_person_id", reach.customers)
    deleted_emp = _in(db["employee"], "emp_person_id", reach.employees)
    surviving_emp = _not_in(db["employee"], "emp_person_id", reach.employees)
    parts = [
        _keyed(_in(db["person"], "person_id", reach.persons), "person", "delete"),
        _keyed(_in(db["person_contact"], "person_id", reach.persons), "person_contact", "delete"),
        _keyed(_in(db["shop_customer"], "cust_person_id", reach.customers), "shop_customer", "delete"),
        _keyed(deleted_emp, "employee", "delete"),
        _keyed(_in(db["optometrist"], "opti_emp_person_id", reach.optometrists), "optometrist", "delete"),
        _keyed(deleted_rx, "prescription", "delete"),
        _keyed(_in(surviving_emp, "supervisor_emp_person_id", reach.employees), "employee", "set_null"),
        _keyed(_in(surviving_rx, "opti_emp_person_id", reach.optometrists), "prescription", "set_null"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


PERSON_TABLES = (
    "person", "person_contact", "shop_customer", "employee", "optometrist", "prescription", "buys_details", "sells_details",
)


@dataclass
class PersonDelete:
    """The outcome of a person delete: per-table counts, and the changed tables when nothing blocked."""

    summary: DataFrame
    tables: dict[str, DataFrame]
    blocked: bool


def delete_persons(db: Mapping[str, DataFrame], persons: DataFrame) -> PersonDelete:
    """Delete persons with the cascade, set-null and blocking rules.

    One small action decides whether anything blocks (the blocker count); everything else stays lazy.
    When blocked, no table changes and the summary lists the blockers per table.
    """
    reach = delete_reach(db, persons)
    blockers = delete_blockers(db, persons)
    per_table_blockers = {r["table_name"]: r["n"] for r in blockers.groupBy("table_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    blocked = bool(per_table_blockers)
    spark = next(iter(db.values())).sparkSession if not hasattr(db, "spark") else db.spark
    if blocked:
        rows = [(t, 0, 0, int(per_table_blockers.get(t, 0))) for t in PERSON_TABLES]
        summary = spark.createDataFrame(rows, "table_name string, rows_deleted bigint, rows_nulled bigint, blocking_rows bigint")
        return PersonDelete(summary, {}, True)

    new = {
        "person": _not_in(db["person"], "person_id", reach.persons),
        "person_contact": _not_in(db["person_contact"], "person_id", reach.persons),
        "shop_customer": _not_in(db["shop_customer"], "cust_person_id", reach.customers),
        "optometrist": _not_in(db["optometrist"], "opti_emp_person_id", reach.optometrists),
    }
    boss_gone = reach.employees.select(F.col("id").alias("supervisor_emp_person_id"), F.lit(True).alias("_gone"))
    employees = _not_in(db["employee"], "emp_person_id", reach.employees).join(boss_gone, "supervisor_emp_person_id", "left")
    new["employee"] = employees.select(
        *[F.when(F.col("_gone").isNotNull(), F.lit(None).cast("long")).otherwise(F.col(c)).alias(c) if c == "supervisor_emp_person_id"
          else F.col(c) for c in db["employee"].columns]
    )
    opt_gone = reach.optometrists.select(F.col("id").alias("opti_emp_person_id"), F.lit(True).alias("_gone"))
    rx = _not_in(db["prescription"], "cust_person_id", reach.customers).join(opt_gone, "opti_emp_person_id", "left")
    new["prescription"] = rx.select(
        *[F.when(F.col("_gone").isNotNull(), F.lit(None).cast("long")).otherwise(F.col(c)).alias(c) if c == "opti_emp_person_id"
          else F.col(c) for c in db["prescription"].columns]
    )

    def counted(table: str, deleted: DataFrame | None, nulled: DataFrame | None = None) -> DataFrame:
        flags = spark.createDataFrame([], "_d int, _n int")
        if deleted is not None:
            flags = flags.unionByName(deleted.select(F.lit(1).alias("_d"), F.lit(0).alias("_n")))
        if nulled is not None:
            flags = flags.unionByName(nulled.select(F.lit(0).alias("_d"), F.lit(1).alias("_n")))
        return flags.agg(
            F.coalesce(F.sum("_d"), F.lit(0)).cast("long").alias("rows_deleted"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows_nulled"),
        ).select(F.lit(table).alias("table_name"), "rows_deleted", "rows_nulled", F.lit(0).cast("long").alias("blocking_rows"))

    surviving_emp = _not_in(db["employee"], "emp_person_id", reach.employees)
    surviving_rx = _not_in(db["prescription"], "cust_person_id", reach.customers)
    parts = [
        counted("person", _in(db["person"], "person_id", reach.persons), None),
        counted("person_contact", _in(db["person_contact"], "person_id", reach.persons), None),
        counted("shop_customer", _in(db["shop_customer"], "cust_person_id", reach.customers), None),
        counted("employee", _in(db["employee"], "emp_person_id", reach.employees),
                _in(surviving_emp, "supervisor_emp_person_id", reach.employees)),
        counted("optometrist", _in(db["optometrist"], "opti_emp_person_id", reach.optometrists), None),
        counted("prescription", _in(db["prescription"], "cust_person_id", reach.customers),
                _in(surviving_rx, "opti_emp_person_id", reach.optometrists)),
        counted("buys_details", None),
        counted("sells_details", None),
    ]
    summary = parts[0]
    for p in parts[1:]:
        summary = summary.unionByName(p)
    return PersonDelete(summary, new, False)


# Merges -------------------------------------------------------------------------------------------------

def upsert_actions(current: DataFrame, batch: DataFrame, key: Sequence[str], ignore: Sequence[str] = ("recorded_at",)) -> DataFrame:
    """Per batch key: 'insert' (new key), 'update' (differs outside ``ignore``) or 'same'."""
    compare = [c for c in batch.columns if c not in key and c not in ignore]
    cur = current.select(*key, *[F.col(c).alias(f"_cur_{c}") for c in compare], F.lit(True).alias("_present"))
    joined = batch.join(cur, list(key), "left")
    differs = F.lit(False)
    for c in compare:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_cur_{c}"))
    action = F.when(F.col("_present").isNull(), "insert").when(differs, "update").otherwise("same")
    return joined.select(*key, action.alias("action"))


def merge_by_key(current: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Current rows replaced or added by the batch rows of the same key."""
    return current.join(batch.select(*key), list(key), "left_anti").unionByName(batch)

"""Audits of the raw tables: keys, references, declared types, repeats, load lateness and copied codes.

Each audit is one set-based job over whole tables.  Counting is done by aggregation with map-side
combining; where a check compares whole rows, rows are first reduced to distinct rows with their copy
counts, so a hot key is spread over many tasks before it is counted.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opticart.functions.expressions import year_month
from opticart.sources.schema import (
    BUSINESS_DATE,
    EARLIEST_PLAUSIBLE_DOB,
    LATEST_PLAUSIBLE_DATE,
    QUANTITY_RANGE,
    REFERENCES,
    TABLE_NAMES,
    TABLES,
)

DETAIL_TABLES = ("buys_details", "sells_details", "supplies_details")


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def key_text(cols: list[str]) -> Column:
    """Key values joined with '|', null as 'NULL', dates as yyyy-MM-dd."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in cols])


def distinct_rows_with_copies(df: DataFrame, key: list[str]) -> DataFrame:
    """Distinct whole rows (nulls equal nulls) with how many stored rows each stands for (``_copies``).

    Rows are compared by two 64-bit fingerprints within their key, so that only keys and fingerprints are shuffled
    and no long text is.
    """
    rest = [c for c in df.columns if c not in key]
    nulls = F.concat(*(F.when(F.col(c).isNull(), "1").otherwise("0") for c in rest)) if rest else F.lit("")
    return df.groupBy(*key, F.xxhash64(nulls, *rest).alias("_row"), F.xxhash64(*reversed(rest), nulls).alias("_row2")).agg(
        F.count(F.lit(1)).alias("_copies"))


def key_text_sql(cols: list[str]) -> str:
    """SQL form of :func:`key_text`."""
    return "concat_ws('|', " + ", ".join(f"coalesce(CAST(`{c}` AS STRING), 'NULL')" for c in cols) + ")"


def primary_key_violations(db: Mapping[str, DataFrame], tables=TABLE_NAMES) -> DataFrame:
    """Key values that have a null part or are held by more than one row, in every table."""
    parts = []
    for name in tables:
        key = list(TABLES[name].key)
        per_key = distinct_rows_with_copies(db[name], key).groupBy(*key).agg(
            F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
        )
        null_part = " OR ".join(f"`{c}` IS NULL" for c in key)
        parts.append(
            per_key.where(f"({null_part}) OR rows > 1").selectExpr(
                f"'{name}' AS table_name",
                f"{key_text_sql(key)} AS key_text",
                "CAST(rows AS BIGINT) AS rows",
                "CAST(distinct_rows AS BIGINT) AS distinct_rows",
                f"CASE WHEN {null_part} THEN 'null_key' ELSE 'duplicate_key' END AS problem",
            )
        )
    return _union_all(parts)


def foreign_key_violations(db: Mapping[str, DataFrame], references=REFERENCES) -> DataFrame:
    """Reference values that name no parent row, with how many child rows carry each.

    Values of a reference of several columns are joined with '|'; one with a null part passes.  Child and parent
    values are counted together in one aggregation, which holds each distinct value once and sorts nothing.
    """
    parts = []
    for ref in references:
        names = [f"_v{i}" for i in range(len(ref.columns))]
        renamed = lambda columns: [f"`{c}` AS {n}" for c, n in zip(columns, names)]
        children = db[ref.child].selectExpr(*renamed(ref.columns), "1L AS child_rows", "false AS known")
        parents = db[ref.parent].selectExpr(*renamed(ref.parent_columns), "0L AS child_rows", "true AS known")
        values = children.unionByName(parents).dropna(subset=names).groupBy(*names).agg(
            F.sum("child_rows").alias("child_rows"), F.max("known").alias("known"))
        parts.append(
            values.where("NOT known").selectExpr(
                f"'{ref.label}' AS reference",
                f"{key_text_sql(names)} AS orphan_value",
                "child_rows",
            )
        )
    return _union_all(parts)


def _type_rules(name: str) -> list[tuple[str, str, str]]:
    """(column, rule, violating condition as a SQL expression) for every declared rule of a table."""
    rules = []
    for col in TABLES[name].columns:
        c = f"`{col.name}`"
        if isinstance(col.dtype, T.StringType) and col.max_len is not None:
            rules.append((col.name, "too_long", f"length({c}) > {col.max_len}"))
        elif isinstance(col.dtype, T.IntegerType):
            lo, hi = QUANTITY_RANGE
            rules.append((col.name, "out_of_range", f"({c} < {lo} OR {c} > {hi})"))
        elif isinstance(col.dtype, T.DecimalType):
            bound = 10 ** (col.dtype.precision - col.dtype.scale)
            rules.append((col.name, "out_of_range", f"abs({c}) >= {bound}"))
        elif isinstance(col.dtype, T.DateType):
            bad = f"{c} > DATE'{LATEST_PLAUSIBLE_DATE}'"
            if col.name == "dob":
                bad += f" OR {c} < DATE'{EARLIEST_PLAUSIBLE_DOB}'"
            rules.append((col.name, "implausible_date", f"({bad})"))
    return rules


def type_violations(db: Mapping[str, DataFrame], tables=TABLE_NAMES) -> DataFrame:
    """Counts of values breaking declared lengths, numeric ranges or date sanity, per table, column and rule.

    One scan per table: every rule becomes a conditional count and a conditional minimum in a single
    aggregate, whose one row is then unpivoted with ``stack``.  The rules are written as SQL expressions,
    which keeps building the plan cheap for wide tables.
    """
    parts = []
    for name in tables:
        rules = _type_rules(name)
        if not rules:
            continue
        aggs = []
        for i, (col, _, bad) in enumerate(rules):
            hit = f"coalesce({bad}, false)"
            aggs += [f"count(CASE WHEN {hit} THEN 1 END) AS n{i}", f"CAST(min(CASE WHEN {hit} THEN `{col}` END) AS STRING) AS e{i}"]
        cells = ", ".join(f"'{col}', '{rule}', n{i}, e{i}" for i, (col, rule, _) in enumerate(rules))
        parts.append(
            db[name].selectExpr(*aggs).selectExpr(
                f"'{name}' AS table_name", f"stack({len(rules)}, {cells}) AS (column_name, rule, violations, example)"
            ).selectExpr("table_name", "column_name", "rule", "CAST(violations AS BIGINT) AS violations", "example")
            .where("violations > 0")
        )
    return _union_all(parts)


def normalise_contacts(db: Mapping[str, DataFrame]) -> DataFrame:
    """One row per person and ten-digit phone, with the smallest conformed email of the merged rows."""
    before_ext = F.regexp_replace(F.col("phone"), r"(?i)ext.*$", "")
    digits = F.regexp_replace(before_ext, r"[^0-9]", "")
    national = F.when((F.length(digits) == 11) & digits.startswith("1"), F.substring(digits, 2, 10)).otherwise(digits)
    email = F.lower(F.trim(F.col("email")))
    return (
        db["person_contact"]
        .select("person_id", national.alias("phone_digits"), F.when(email != "", email).alias("email"))
        .where(F.col("phone_digits").rlike(r"^[0-9]{10}$"))
        .groupBy("person_id", "phone_digits")
        .agg(F.min("email").alias("email"), F.count(F.lit(1)).alias("source_rows"))
    )


def duplicate_fact_rows(db: Mapping[str, DataFrame], tables=DETAIL_TABLES) -> DataFrame:
    """Exact repeats and conflicting versions of a key in the detail tables."""
    parts = []
    for name in tables:
        key = list(TABLES[name].key)
        distinct = distinct_rows_with_copies(db[name], key)
        per_key = distinct.groupBy(*key).agg(F.count(F.lit(1)).alias("versions"), F.sum("_copies").alias("rows"))
        parts.append(
            per_key.agg(
                F.sum("rows").alias("rows"),
                F.sum("versions").alias("distinct_rows"),
                F.count(F.when(F.col("versions") > 1, 1)).alias("conflicting_keys"),
                F.sum(F.when(F.col("versions") > 1, F.col("versions"))).alias("conflicting_rows"),
            ).select(
                F.lit(name).alias("table_name"),
                F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
                F.coalesce(F.col("distinct_rows"), F.lit(0)).cast("long").alias("distinct_rows"),
                F.coalesce(F.col("rows") - F.col("distinct_rows"), F.lit(0)).cast("long").alias("surplus_copies"),
                F.col("conflicting_keys").cast("long"),
                F.coalesce(F.col("conflicting_rows"), F.lit(0)).cast("long").alias("conflicting_rows"),
            )
        )
    return _union_all(parts)


def late_recorded_rows(db: Mapping[str, DataFrame], late_days: int = 7, tables=DETAIL_TABLES) -> DataFrame:
    """How late detail rows were loaded after their business date, per table and business month."""
    parts = []
    for name in tables:
        day = F.col(BUSINESS_DATE[name])
        lag = F.datediff(F.to_date(F.col("recorded_at")), day)
        parts.append(
            db[name].where(day.isNotNull())
            .select(year_month(day).alias("year_month"), lag.alias("lag_days"))
            .groupBy("year_month")
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.count(F.when(F.col("lag_days") > late_days, 1)).alias("late_rows"),
                F.max("lag_days").cast("int").alias("max_lag_days"),
            )
            .select(
                F.lit(name).alias("table_name"), "year_month", "rows", "late_rows", "max_lag_days",
                (F.col("late_rows") / F.col("rows")).alias("late_share"),
            )
        )
    return _union_all(parts)


def prescription_code_mismatches(db: Mapping[str, DataFrame]) -> DataFrame:
    """Prescriptions whose copied optometrist codes disagree with the optometrist's own."""
    opt = db["optometrist"].select(
        "opti_emp_person_id", F.col("opt_emp_id").alias("file_opt_emp_id"), F.col("opt_id").alias("file_opt_id")
    )
    return (
        db["prescription"].select("prescription_id", "opti_emp_person_id", "opt_emp_id", "opt_id")
        .join(opt, "opti_emp_person_id")
        .where(~F.col("opt_emp_id").eqNullSafe(F.col("file_opt_emp_id")) | ~F.col("opt_id").eqNullSafe(F.col("file_opt_id")))
        .select("prescription_id", "opti_emp_person_id", "opt_emp_id", "opt_id", "file_opt_emp_id", "file_opt_id")
    )


AUDITS = {
    "primary_key_violations": primary_key_violations,
    "foreign_key_violations": foreign_key_violations,
    "type_violations": type_violations,
    "normalise_contacts": normalise_contacts,
    "duplicate_fact_rows": duplicate_fact_rows,
    "late_recorded_rows": late_recorded_rows,
    "prescription_code_mismatches": prescription_code_mismatches,
}

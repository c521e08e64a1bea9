"""Relational building blocks the reports share: fallback rows, top-k, scalar totals, division."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def placeholder_row(df: DataFrame, values: Sequence) -> DataFrame:
    """One row of constants typed like ``df``'s columns."""
    spark = df.sparkSession
    cols = [
        F.lit(v).cast(field.dataType).alias(field.name)
        for v, field in zip(values, df.schema.fields, strict=True)
    ]
    return spark.range(1).select(*cols)


def with_fallback_row(df: DataFrame, values: Sequence) -> DataFrame:
    """``df`` itself, or a single placeholder row when ``df`` is empty.

    Lazy: the emptiness test is an uncorrelated EXISTS subquery planned with the query, so nothing runs
    while the report is being built.  Spark reuses the subquery's exchanges where the plans match.
    """
    return df.unionByName(placeholder_row(df, values).where(~df.exists()))


def rows_or_placeholder(df: DataFrame, placeholder: DataFrame) -> DataFrame:
    """A small result such as a rollup, or ``placeholder`` when it is empty, without computing the result twice.

    All rows meet in one task to be counted, so this is for results that do not grow with the data.
    """
    both = df.withColumn("_found", F.lit(1)).unionByName(placeholder.withColumn("_found", F.lit(0)))
    return both.withColumn("_any", F.max("_found").over(Window.partitionBy())).where("_found = _any").drop("_found", "_any")


def spread_nulls(column: str, by: Sequence[str]) -> Column:
    """A join key equal to ``column`` as text, with nulls spread over the tasks by a hash of ``by``.

    For left joins on references that most rows leave empty; a null still has to be told apart afterwards.
    """
    return F.coalesce(F.col(column).cast("string"), F.concat(F.lit("no reference "), F.xxhash64(*by).cast("string")))


def top_k(df: DataFrame, order: Sequence[Column], n: int | None) -> DataFrame:
    """First ``n`` rows under a total order (planned as a bounded top-k, not a full sort)."""
    ordered = df.orderBy(*order)
    return ordered if n is None else ordered.limit(n)


def rank_within(partition: Sequence, order: Sequence[Column]) -> Column:
    """Unique 1-based position within each partition."""
    return F.row_number().over(Window.partitionBy(*partition).orderBy(*order))


def scalar(df: DataFrame, expr: Column) -> Column:
    """A one-value aggregate of ``df`` as a column usable in another query (an uncorrelated scalar subquery)."""
    return df.select(expr).scalar()


def divide_all(
    pairs: DataFrame,
    divisor: DataFrame,
    by: Sequence[str],
    on: Sequence[str],
    entities: DataFrame | None = None,
) -> DataFrame:
    """Relational division: the ``by`` values related (through ``on``) to every row of ``divisor``.

    ``pairs`` holds (by..., on...) rows and ``divisor`` the ``on`` values to cover.  Pairs are kept only where
    ``on`` is in the divisor (a semi join) and reduced to distinct values; an entity qualifies when its count
    of covered values equals the divisor's size.  Candidates are ``entities`` (default: the ``by`` values of
    ``pairs``); with an empty divisor every candidate qualifies.  Nothing is collected: the divisor size is
    a scalar subquery and the counting is a partial aggregation per entity.
    """
    targets = divisor.select(*on).dropna().distinct()
    size = scalar(targets, F.count(F.lit(1)))
    covered = (
        pairs.select(*by, *on)
        .join(targets, list(on), "left_semi")
        .distinct()
        .groupBy(*by)
        .agg(F.count(F.lit(1)).alias("_covered"))
    )
    candidates = (entities if entities is not None else pairs).select(*by).distinct()
    return (
        candidates.join(covered, list(by), "left")
        .where(F.coalesce(F.col("_covered"), F.lit(0)) == size)
        .select(*by)
    )

"""Approximate answers with bounded error: distinct counts, quantiles, heavy hitters and samples.

Sketches are mergeable partial aggregates, so they combine map-side and a hot group (the cheap accessory,
the most common payment method) costs no more than any other.  Distinct counts use the DataSketches HLL
sketch built into Spark: below a few hundred values it keeps exact coupons, so small groups come out
exact, and at 2^14 buckets its relative standard error is about 0.8%.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opticart.functions.expressions import year_month
from opticart.operators.relational import scalar

HLL_LG_K = 14
QUANTILE_ACCURACY = 10_000  # rank error at most n / 10,000


def approx_distinct(col: str):
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), HLL_LG_K)).cast("long")


def approx_distinct_customers_monthly(db: Mapping[str, DataFrame]) -> DataFrame:
    """Estimated distinct buying customers per month, with the exact line count."""
    return (
        db["buys_details"]
        .groupBy(year_month(F.col("buy_date")).alias("year_month"))
        .agg(approx_distinct("cust_person_id").alias("approx_customers"), F.count(F.lit(1)).alias("lines"))
        .orderBy("year_month")
    )


def approx_product_buyers(db: Mapping[str, DataFrame]) -> DataFrame:
    """Estimated distinct customers per product over the whole history, with the exact line count."""
    return (
        db["buys_details"]
        .groupBy("product_id")
        .agg(approx_distinct("cust_person_id").alias("approx_buyers"), F.count(F.lit(1)).alias("lines"))
        .orderBy("product_id")
    )


def approx_sale_value_quantiles(db: Mapping[str, DataFrame]) -> DataFrame:
    """Approximate median and 90th percentile of recorded sale value per product category."""
    values = db["buys_details"].where(F.col("total_sale_value").isNotNull()).select("product_id", "total_sale_value").join(
        db["product"].select("product_id", "category"), "product_id"
    )
    q = F.percentile_approx("total_sale_value", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        values.groupBy("category")
        .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
        .select(
            "category", "lines",
            F.col("_q")[0].cast("decimal(10,2)").alias("p50"), F.col("_q")[1].cast("decimal(10,2)").alias("p90"),
        )
        .orderBy(F.asc_nulls_last("category"))
    )


def approx_top_products(db: Mapping[str, DataFrame], share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all purchase lines.

    The catalogue is bounded, so exact per-product counts (a partial aggregation to one row per product)
    are cheaper than a counting sketch and carry no error at all.
    """
    per_product = db["buys_details"].groupBy("product_id").agg(F.count(F.lit(1)).alias("approx_lines"))
    total = scalar(db["buys_details"], F.count(F.lit(1)))
    return per_product.where(F.col("approx_lines") >= total * F.lit(share)).orderBy(F.desc("approx_lines"), "product_id")


def stratified_sample(
    df: DataFrame, stratum: str, fractions: Mapping[object, float] | float, seed: int = 42, default: float | None = None,
    row: Sequence[str] | None = None,
) -> DataFrame:
    """Keep each row independently with its stratum's probability (a Bernoulli sample per stratum).

    ``fractions`` maps stratum values to probabilities (``None`` names the null stratum) or is one
    probability for every stratum.  A row's draw is a hash of the seed and the columns ``row`` that tell it
    apart (all columns by default, so that exact copies share their fate): the same seed and rows give the same
    sample, however they are split into tasks.
    """
    if isinstance(fractions, (int, float)):
        p = F.lit(float(fractions))
    else:
        p = F.lit(default).cast("double")
        for value, frac in fractions.items():
            cond = F.col(stratum).isNull() if value is None else (F.col(stratum) == F.lit(value))
            p = F.when(cond, F.lit(float(frac))).otherwise(p)
    drawn = F.xxhash64(F.lit(seed), *(row or df.columns))
    return df.where(F.shiftrightunsigned(drawn, 11) / F.lit(float(1 << 53)) < p)


def stratified_purchase_sample(db: Mapping[str, DataFrame], fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """About ``fraction`` of the purchase lines of every payment method, as stored.

    Lines are told apart by file and place in it, as exact copies are lines of their own.
    """
    return stratified_sample(db["buys_details"], "payment_method", fraction, seed, row=("_metadata.file_name", "_metadata.row_index"))

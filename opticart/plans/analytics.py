"""Further analyses of the store's facts: revenue rollups, customer and staff profiles, baskets, costs.

As in the standing reports, fact lines are aggregated to the product (or party) grain before they meet a
dimension, so the joins that follow move aggregates rather than lines.
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from opticart.functions.expressions import (
    completed_years,
    fold_gender,
    fold_payment_method,
    ten_year_band,
    year_month,
)
from opticart.operators.relational import rank_within, scalar
from opticart.plans.models import period_months
from opticart.plans.reports import DEFAULT_AS_OF


def quarterly_revenue_rollup(db: Mapping[str, DataFrame]) -> DataFrame:
    """List-price revenue and units by year and quarter, with yearly subtotals and a grand total."""
    per_product = (
        db["buys_details"]
        .groupBy("product_id", F.year("buy_date").alias("buy_year"), F.quarter("buy_date").alias("buy_quarter"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"))
        .join(db["product"].select("product_id", "price"), "product_id")
    )
    return (
        per_product.rollup("buy_year", "buy_quarter")
        .agg(
            F.sum("lines").cast("long").alias("lines"),
            F.sum("units").cast("long").alias("units"),
            F.sum(F.col("units") * F.col("price")).cast("decimal(38,2)").alias("revenue"),
        )
        .orderBy(F.asc_nulls_last("buy_year"), F.asc_nulls_last("buy_quarter"))
    )


def baskets(db: Mapping[str, DataFrame]) -> DataFrame:
    """One row per basket (customer and day) with its set of distinct products."""
    return (
        db["buys_details"]
        .where(F.col("product_id").isNotNull())
        .select("cust_person_id", "buy_date", "product_id")
        .distinct()
        .groupBy("cust_person_id", "buy_date")
        .agg(F.collect_list("product_id").alias("items"))
    )


def basket_pairs(db: Mapping[str, DataFrame], min_baskets: int = 20) -> DataFrame:
    """Pairs of products bought in at least ``min_baskets`` baskets, with support and lift.

    Exact frequent-pair mining with Spark's parallel FP-growth: each basket is split into conditional
    transactions per frequent item, so no task enumerates all pairs of a basket and no item's baskets are
    gathered in one place.  Baskets themselves are bounded by the catalogue.
    """
    from pyspark.ml.fpm import FPGrowth

    carts = baskets(db).cache()
    total = carts.count()
    if total == 0:
        carts.unpersist()
        return db["buys_details"].sparkSession.createDataFrame(
            [], "product_a bigint, product_b bigint, baskets bigint, support_a bigint, support_b bigint, lift double"
        )
    min_support = max(min_baskets - 0.5, 0.5) / total
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0).fit(carts)
    itemsets = model.freqItemsets.where(F.col("freq") >= min_baskets)
    singles = itemsets.where(F.size("items") == 1).select(
        F.col("items")[0].alias("product"), F.col("freq").alias("support")
    )
    pairs = itemsets.where(F.size("items") == 2).select(
        F.array_min("items").alias("product_a"), F.array_max("items").alias("product_b"), F.col("freq").alias("baskets")
    )
    result = (
        pairs.join(singles.withColumnRenamed("product", "product_a").withColumnRenamed("support", "support_a"), "product_a")
        .join(singles.withColumnRenamed("product", "product_b").withColumnRenamed("support", "support_b"), "product_b")
        .select(
            "product_a", "product_b",
            F.col("baskets").cast("long"), F.col("support_a").cast("long"), F.col("support_b").cast("long"),
            (F.col("baskets").cast("double") * F.lit(float(total))
             / (F.col("support_a").cast("double") * F.col("support_b").cast("double"))).alias("lift"),
        )
    )
    return result.orderBy("product_a", "product_b")


def payment_method_by_year(db: Mapping[str, DataFrame]) -> DataFrame:
    """Usage of each conformed payment method per year, with its share of the year's lines."""
    per_customer = db["buys_details"].groupBy(
        F.year("buy_date").alias("buy_year"), fold_payment_method(F.col("payment_method")).alias("method"), "cust_person_id"
    ).agg(F.count(F.lit(1)).alias("n"))
    usage = per_customer.groupBy("buy_year", "method").agg(
        F.sum("n").cast("long").alias("lines"), F.count("cust_person_id").alias("distinct_customers")
    )
    year_total = F.sum("lines").over(Window.partitionBy("buy_year"))
    return usage.select(
        "buy_year", "method", "lines", "distinct_customers", (F.col("lines") / year_total).cast("double").alias("share")
    ).orderBy("buy_year", "method")


def _customer_persons(db: Mapping[str, DataFrame], as_of) -> DataFrame:
    persons = db["person"].select(
        "person_id", completed_years(F.col("dob"), as_of).alias("age"), "gender"
    ).dropDuplicates(["person_id"])
    return persons.join(
        db["shop_customer"].select(F.col("cust_person_id").alias("person_id")), "person_id", "left_semi"
    )


def customer_age_gender_profile(db: Mapping[str, DataFrame], as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customers, buyers and spend by ten-year age band and conformed gender."""
    persons = _customer_persons(db, as_of).select(
        "person_id",
        F.when(F.col("age").between(0, 120), ten_year_band(F.col("age"))).otherwise(F.lit("unknown")).alias("age_band"),
        fold_gender(F.col("gender")).alias("gender"),
    )
    per_customer = db["buys_details"].groupBy(F.col("cust_person_id").alias("person_id")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("total_sale_value").alias("spend")
    )
    return (
        persons.join(per_customer, "person_id", "left")
        .groupBy("age_band", "gender")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count(F.when(F.col("lines") > 0, 1)).alias("buyers"),
            F.sum("spend").cast("decimal(38,2)").alias("spend"),
        )
        .orderBy("age_band", "gender")
    )


def supplier_cost_trend(db: Mapping[str, DataFrame]) -> DataFrame:
    """Delivered unit cost statistics and units per product and quarter."""
    both = F.col("quantity").isNotNull() & F.col("unit_cost").isNotNull()
    weight = F.sum(F.when(both, F.col("quantity")))
    return (
        db["supplies_details"]
        .groupBy("product_id", F.year("supply_date").alias("supply_year"), F.quarter("supply_date").alias("supply_quarter"))
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.sum("quantity").cast("long").alias("units"),
            (F.sum("unit_cost").cast("double") / F.count("unit_cost")).alias("mean_unit_cost"),
            F.when(weight != 0, F.sum(F.when(both, F.col("quantity") * F.col("unit_cost"))).cast("double") / weight)
            .alias("weighted_unit_cost"),
            F.min("unit_cost").alias("min_unit_cost"),
            F.max("unit_cost").alias("max_unit_cost"),
        )
        .orderBy("product_id", "supply_year", "supply_quarter")
    )


def best_sellers_by_age_band(db: Mapping[str, DataFrame], as_of=DEFAULT_AS_OF, top_n: int = 3) -> DataFrame:
    """The ``top_n`` most-bought models of each ten-year customer age band."""
    persons = _customer_persons(db, as_of).where(F.col("age").between(0, 120)).select(
        F.col("person_id").alias("cust_person_id"), ten_year_band(F.col("age")).alias("age_band")
    )
    per_model = (
        db["buys_details"].select("cust_person_id", "product_id", "quantity").join(persons, "cust_person_id")
        .groupBy("age_band", "product_id").agg(F.sum("quantity").alias("units"))
        .join(db["product"].select("product_id", "model"), "product_id")
        .groupBy("age_band", "model").agg(F.sum("units").cast("long").alias("units"))
    )
    ranked = per_model.withColumn(
        "rank", rank_within(["age_band"], [F.desc_nulls_last("units"), F.asc_nulls_last("model")])
    ).where(F.col("rank") <= top_n)
    return ranked.select("age_band", F.col("rank").cast("int"), "model", "units").orderBy("age_band", "rank")


def staff_sales_vs_target(db: Mapping[str, DataFrame]) -> DataFrame:
    """Each staff member's yearly sales value against their yearly target."""
    per_product = (
        db["sells_details"]
        .groupBy("emp_person_id", "product_id", F.year("date_sold").alias("sales_year"))
        .agg(F.sum("quantity").alias("units"))
        .join(db["product"].select("product_id", "price"), "product_id")
    )
    yearly = per_product.groupBy("emp_person_id", "sales_year").agg(
        F.sum("units").cast("long").alias("units"),
        F.sum(F.col("units") * F.col("price")).cast("decimal(38,2)").alias("sales_value"),
    )
    target = F.col("sales_target")
    return (
        yearly.join(db["employee"].select("emp_person_id", "emp_id", "sales_target"), "emp_person_id")
        .select(
            "emp_person_id", "emp_id", F.col("sales_year").cast("int"), "units", "sales_value", "sales_target",
            F.when(target != 0, F.col("sales_value").cast("double") / target.cast("double")).alias("attainment"),
        )
        .orderBy("emp_person_id", "sales_year")
    )


def _zero_if_null(name: str):
    return F.coalesce(F.col(name), F.lit(0)).cast("long")


def stock_balance_by_product(db: Mapping[str, DataFrame]) -> DataFrame:
    """Units delivered, bought by customers and sold by staff per catalogue product, and the balance."""
    supplied = db["supplies_details"].groupBy("product_id").agg(F.sum("quantity").alias("supplied"))
    bought = db["buys_details"].groupBy("product_id").agg(F.sum("quantity").alias("bought"))
    sold = db["sells_details"].groupBy("product_id").agg(F.sum("quantity").alias("sold_by_staff"))
    out = (
        db["product"].select("product_id", "model")
        .join(supplied, "product_id", "left")
        .join(bought, "product_id", "left")
        .join(sold, "product_id", "left")
    )
    return out.select(
        "product_id", "model", _zero_if_null("supplied").alias("supplied"), _zero_if_null("bought").alias("bought"),
        _zero_if_null("sold_by_staff").alias("sold_by_staff"), (_zero_if_null("supplied") - _zero_if_null("bought")).alias("balance"),
    ).orderBy("product_id")


def monthly_revenue_by_brand(db: Mapping[str, DataFrame]) -> DataFrame:
    """List-price revenue and recorded sale value per brand and month."""
    per_product = (
        db["buys_details"]
        .groupBy("product_id", year_month(F.col("buy_date")).alias("year_month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").alias("units"),
            F.sum("total_sale_value").alias("recorded_value"),
        )
        .join(db["product"].select("product_id", "brand", "price"), "product_id")
    )
    return (
        per_product.groupBy("year_month", "brand")
        .agg(
            F.sum("lines").cast("long").alias("lines"),
            F.sum("units").cast("long").alias("units"),
            F.sum(F.col("units") * F.col("price")).cast("decimal(38,2)").alias("list_revenue"),
            F.sum("recorded_value").cast("decimal(38,2)").alias("recorded_value"),
        )
        .orderBy("year_month", F.asc_nulls_last("brand"))
    )


def customer_lifetime_value(db: Mapping[str, DataFrame]) -> DataFrame:
    """Lines, units, spend, first and last purchase and distinct products of every customer."""
    per_product = db["buys_details"].groupBy("cust_person_id", "product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum("total_sale_value").alias("spend"),
        F.min("buy_date").alias("first_buy"),
        F.max("buy_date").alias("last_buy"),
    )
    per_customer = per_product.groupBy("cust_person_id").agg(
        F.sum("lines").alias("lines"),
        F.sum("units").cast("long").alias("units"),
        F.sum("spend").cast("decimal(38,2)").alias("spend"),
        F.min("first_buy").alias("first_buy"),
        F.max("last_buy").alias("last_buy"),
        F.count("product_id").alias("distinct_products"),
    )
    return (
        db["shop_customer"].select("cust_person_id", "cust_id")
        .join(per_customer, "cust_person_id", "left")
        .select(
            "cust_person_id", "cust_id", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"), "units", "spend",
            "first_buy", "last_buy", F.coalesce("distinct_products", F.lit(0)).cast("long").alias("distinct_products"),
        )
    )


def warranty_attach_rate(db: Mapping[str, DataFrame]) -> DataFrame:
    """Share of purchase lines carrying a warranty, per product category and year."""
    per_product = (
        db["buys_details"]
        .groupBy("product_id", F.year("buy_date").alias("buy_year"))
        .agg(F.count(F.lit(1)).alias("lines"), F.count("warr_no").alias("warranted"))
        .join(db["product"].select("product_id", "category"), "product_id")
    )
    return (
        per_product.groupBy("category", "buy_year")
        .agg(F.sum("lines").cast("long").alias("lines"), F.sum("warranted").cast("long").alias("warranted"))
        .withColumn("attach_rate", F.col("warranted") / F.col("lines"))
        .select("category", F.col("buy_year").cast("int"), "lines", "warranted", "attach_rate")
        .orderBy(F.asc_nulls_last("category"), "buy_year")
    )


def sale_value_discrepancy(db: Mapping[str, DataFrame], max_gap: float = 0.25) -> DataFrame:
    """Purchase lines whose recorded value differs from quantity x list price by more than ``max_gap``."""
    tolerance = F.lit(Decimal(str(max_gap)))
    lines = db["buys_details"].join(db["product"].select("product_id", "price"), "product_id").select(
        "cust_person_id", "product_id", "buy_date", "recorded_at", "quantity",
        (F.col("quantity") * F.col("price")).alias("expected"), "total_sale_value",
    )
    gap = F.col("total_sale_value") - F.col("expected")
    return lines.where(
        F.col("expected").isNotNull()
        & F.col("total_sale_value").isNotNull()
        & ((F.abs(gap) > tolerance * F.abs(F.col("expected"))) | ((F.col("expected") == 0) & (F.col("total_sale_value") != 0)))
    ).select(
        "cust_person_id", "product_id", "buy_date", "recorded_at", "quantity",
        F.col("expected").cast("decimal(21,2)"), "total_sale_value", gap.cast("decimal(22,2)").alias("gap"),
    )


def next_purchase_day(events: DataFrame, purchases: DataFrame, party: str) -> DataFrame:
    """``events`` (party, day, ...) with ``next_buy``: the party's first purchase day at or after the event's day.

    Events and distinct purchase days form one sequence per party, latest first; a running minimum carries the
    next purchase day along, in time proportional to the sequence.
    """
    days = purchases.select(party, "day").distinct().withColumn("next_buy", F.col("day"))
    both = events.withColumn("_event", F.lit(1)).unionByName(days, allowMissingColumns=True)
    later = Window.partitionBy(party).orderBy(F.desc("day"), F.desc_nulls_last("next_buy")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return both.withColumn("next_buy", F.min("next_buy").over(later)).where(F.col("_event") == 1).drop("_event")


def prescription_conversion(db: Mapping[str, DataFrame], days: int = 90) -> DataFrame:
    """Share of each optometrist's prescriptions followed by a purchase of the customer within ``days``.

    An as-of lookup without a range join (see ``next_purchase_day``); a purchase on the issue day counts.
    Prescriptions without a customer never convert and are counted apart from the lookup.
    """
    rx = db["prescription"].where(F.col("issue_date").isNotNull() & F.col("opti_emp_person_id").isNotNull())
    rx = rx.groupBy("cust_person_id", F.col("issue_date").alias("day"), "opti_emp_person_id").agg(F.count(F.lit(1)).alias("n"))
    bought = db["buys_details"].select("cust_person_id", F.col("buy_date").alias("day"))
    known = next_purchase_day(rx.where(F.col("cust_person_id").isNotNull()), bought, "cust_person_id")
    marked = known.unionByName(rx.where(F.col("cust_person_id").isNull()).withColumn("next_buy", F.lit(None).cast("date")))
    converted = F.col("next_buy") <= F.date_add(F.col("day"), days)
    return (
        marked.groupBy("opti_emp_person_id")
        .agg(F.sum("n").alias("prescriptions"), F.coalesce(F.sum(F.when(converted, F.col("n"))), F.lit(0)).alias("converted"))
        .withColumn("conversion_rate", F.col("converted") / F.col("prescriptions"))
        .orderBy("opti_emp_person_id")
    )




def warranty_claim_rate_by_period(db: Mapping[str, DataFrame]) -> DataFrame:
    """Claim rate of labelled warranty plans per conformed length in months (lifetime and unknown apart).

    A plan is labelled when its trimmed, lower-cased status is claimed, active or expired.
    """
    status = F.lower(F.trim(F.col("status")))
    text = F.lower(F.col("period"))
    length = (
        F.when(text.contains("lifetime"), F.lit("lifetime"))
        .when(period_months(F.col("period")).isNotNull(), period_months(F.col("period")).cast("int").cast("string"))
        .otherwise(F.lit("unknown"))
    )
    plans = db["warranty"].dropDuplicates(["warr_no"]).where(status.isin("claimed", "active", "expired"))
    return (
        plans.groupBy(length.alias("period_months"))
        .agg(F.count(F.lit(1)).alias("plans"), F.count(F.when(status == "claimed", 1)).alias("claimed"))
        .withColumn("claim_rate", F.col("claimed") / F.col("plans"))
        .orderBy("period_months")
    )


def stock_days_of_cover(db: Mapping[str, DataFrame], window_days: int = 90) -> DataFrame:
    """Per catalogue product: units on hand (all deliveries minus all purchases), the mean daily units
    bought over the last ``window_days`` days of purchase data, and how many days the stock would last.

    Days of cover is null when nothing was bought in the window or nothing is on hand.
    """
    last_day = F.lit(scalar(db["buys_details"], F.max("buy_date")))
    recent = db["buys_details"].where(F.col("buy_date") > F.date_sub(last_day, window_days)).groupBy("product_id").agg(
        F.sum("quantity").alias("recent")
    )
    supplied = db["supplies_details"].groupBy("product_id").agg(F.sum("quantity").alias("supplied"))
    bought = db["buys_details"].groupBy("product_id").agg(F.sum("quantity").alias("bought"))
    on_hand = F.coalesce(F.col("supplied"), F.lit(0)) - F.coalesce(F.col("bought"), F.lit(0))
    rate = F.coalesce(F.col("recent"), F.lit(0)) / F.lit(float(window_days))
    return (
        db["product"].select("product_id", "model")
        .join(supplied, "product_id", "left").join(bought, "product_id", "left").join(recent, "product_id", "left")
        .select(
            "product_id", "model", on_hand.cast("long").alias("on_hand"), rate.alias("daily_units"),
            F.when((rate > 0) & (on_hand > 0), on_hand / rate).alias("days_of_cover"),
        )
        .orderBy("product_id")
    )


def supplier_sell_through(db: Mapping[str, DataFrame]) -> DataFrame:
    """Per supplier: deliveries, how many were followed by a purchase of the product, and the mean and
    longest days from delivery to that product's next purchase (a purchase on the delivery day counts).

    The same as-of lookup as prescription conversion, on deliveries counted per supplier, product and day.
    """
    deliveries = db["supplies_details"].where(F.col("supply_date").isNotNull()).groupBy(
        "product_id", F.col("supply_date").alias("day"), "supplier_id").agg(F.count(F.lit(1)).alias("n"))
    marked = next_purchase_day(deliveries, db["buys_details"].select("product_id", F.col("buy_date").alias("day")), "product_id")
    days = F.datediff(F.col("next_buy"), F.col("day"))
    sold = F.coalesce(F.sum(F.when(F.col("next_buy").isNotNull(), F.col("n"))), F.lit(0))
    return (
        marked.groupBy("supplier_id")
        .agg(
            F.sum("n").alias("deliveries"),
            sold.alias("sold_after"),
            (F.sum(days * F.col("n")) / F.sum(F.when(F.col("next_buy").isNotNull(), F.col("n")))).alias("mean_days_to_sale"),
            F.max(days).cast("int").alias("max_days_to_sale"),
        )
        .orderBy("supplier_id")
    )


def repeat_purchase_interval(db: Mapping[str, DataFrame], accuracy: int = 10_000) -> DataFrame:
    """Per conformed category: how many repeat purchases there are and the days between a customer's
    consecutive purchase days in that category (approximate median, rank error at most 1/``accuracy``;
    exact mean).

    Gaps come from each customer's distinct purchase days per category, ordered within the customer (a
    sequence bounded by the calendar); the median is a mergeable quantile sketch, so a popular category is
    combined map-side like any other.
    """
    days = (
        db["buys_details"].select("cust_person_id", "product_id", "buy_date")
        .join(db["product"].select("product_id", F.coalesce(F.lower(F.trim("category")), F.lit("unknown")).alias("category")), "product_id")
        .select("cust_person_id", "category", "buy_date").distinct()
    )
    order = Window.partitionBy("cust_person_id", "category").orderBy("buy_date")
    gaps = days.select("category", F.datediff("buy_date", F.lag("buy_date").over(order)).alias("gap")).where(F.col("gap").isNotNull())
    return (
        gaps.groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("repeats"),
            F.percentile_approx("gap", 0.5, accuracy).cast("int").alias("median_days"),
            F.avg("gap").alias("mean_days"),
        )
        .orderBy("category")
    )


ANALYSES = {
    "quarterly_revenue_rollup": quarterly_revenue_rollup,
    "basket_pairs": basket_pairs,
    "payment_method_by_year": payment_method_by_year,
    "customer_age_gender_profile": customer_age_gender_profile,
    "supplier_cost_trend": supplier_cost_trend,
    "best_sellers_by_age_band": best_sellers_by_age_band,
    "staff_sales_vs_target": staff_sales_vs_target,
    "stock_balance_by_product": stock_balance_by_product,
    "monthly_revenue_by_brand": monthly_revenue_by_brand,
    "customer_lifetime_value": customer_lifetime_value,
    "warranty_attach_rate": warranty_attach_rate,
    "sale_value_discrepancy": sale_value_discrepancy,
    "prescription_conversion": prescription_conversion,
    "warranty_claim_rate_by_period": warranty_claim_rate_by_period,
    "stock_days_of_cover": stock_days_of_cover,
    "supplier_sell_through": supplier_sell_through,
    "repeat_purchase_interval": repeat_purchase_interval,
}

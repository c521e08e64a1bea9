"""The store's standing reports, as DataFrame functions over a *db* (table name -> DataFrame).

Each report returns its rows in its stated order; an empty result becomes a single 'No data' row.  Fact
tables are reduced to one row per product (or per party) before they meet the catalogue, so joins and
subtotals work on aggregates, not on purchase lines; the hot products and payment methods are absorbed by
the map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opticart.functions.expressions import (
    completed_years,
    leading_number,
    previous_quarter_bounds,
    quarter_label,
    ratio_half_up,
    season,
    year_month,
)
from opticart.operators.relational import divide_all, rank_within, rows_or_placeholder, scalar, top_k, with_fallback_row

DEFAULT_AS_OF = "2026-01-15"
NO_DATA = "No data"


def _units_per_product(buys: DataFrame, *extra: str) -> DataFrame:
    return buys.groupBy("product_id", *extra).agg(F.sum("quantity").alias("units"))


def _category_match(category: str):
    return F.lower(F.col("category")).contains(category.lower())


def brand_profitability(db: Mapping[str, DataFrame], min_margin: float = 0.20, top_n: int | None = None) -> DataFrame:
    """Revenue, cost, profit and margin per brand, for brands whose margin is strictly above ``min_margin``.

    ``top_n`` keeps that many brands, those with the highest margins.

    Cost is units bought times the product's unweighted mean delivered unit cost (0 if never costed).
    """
    mean_cost = (
        db["supplies_details"]
        .where(F.col("unit_cost").isNotNull())
        .groupBy("product_id")
        .agg((F.sum("unit_cost").cast("double") / F.count("unit_cost")).alias("mean_cost"))
    )
    per_product = (
        _units_per_product(db["buys_details"].select("product_id", "quantity"))
        .join(db["product"].select("product_id", "brand", "price"), "product_id")
        .join(mean_cost, "product_id", "left")
    )
    by_brand = per_product.groupBy("brand").agg(
        F.sum(F.col("units") * F.col("price")).alias("total_revenue"),
        F.sum(F.col("units") * F.coalesce(F.col("mean_cost"), F.lit(0.0))).alias("total_cost"),
    )
    revenue = F.col("total_revenue").cast("double")
    result = (
        by_brand.select(
            "brand",
            F.col("total_revenue").cast("decimal(38,2)").alias("total_revenue"),
            F.col("total_cost").cast("double").alias("total_cost"),
            (revenue - F.col("total_cost")).alias("total_profit"),
            F.when(revenue != 0, (revenue - F.col("total_cost")) / revenue).alias("profit_margin"),
        )
        .where(F.col("profit_margin") > F.lit(min_margin))
    )
    ranked = with_fallback_row(result, (NO_DATA, 0, 0, 0, 0)).orderBy(
        F.desc_nulls_last("profit_margin"), F.asc_nulls_last("brand")
    )
    return ranked if top_n is None else ranked.limit(top_n)


def eligible_customers(db: Mapping[str, DataFrame], as_of, min_age: int | None = None, max_age: int | None = None):
    """Distinct customer person ids with their completed age on ``as_of`` (null dob excluded)."""
    persons = db["person"].where(F.col("dob").isNotNull()).select(
        "person_id", completed_years(F.col("dob"), as_of).alias("age")
    )
    if min_age is not None:
        persons = persons.where(F.col("age") >= min_age)
    if max_age is not None:
        persons = persons.where(F.col("age") <= max_age)
    customers = db["shop_customer"].select(F.col("cust_person_id").alias("person_id"))
    return persons.distinct().join(customers, "person_id", "left_semi")


def top_models_by_age(
    db: Mapping[str, DataFrame],
    as_of=DEFAULT_AS_OF,
    min_age: int = 30,
    max_age: int = 40,
    top_n: int = 3,
) -> DataFrame:
    """The ``top_n`` most-bought models among customers aged ``min_age``..``max_age`` on ``as_of``."""
    people = eligible_customers(db, as_of, min_age, max_age).select(F.col("person_id").alias("cust_person_id"))
    lines = db["buys_details"].select("cust_person_id", "product_id", "quantity").join(people, "cust_person_id", "left_semi")
    by_model = (
        _units_per_product(lines)
        .join(db["product"].select("product_id", "model"), "product_id")
        .groupBy("model")
        .agg(F.sum("units").alias("total_purchased"))
    )
    best = top_k(by_model, [F.desc_nulls_last("total_purchased"), F.asc_nulls_last("model")], top_n)
    return with_fallback_row(best.select("model", F.col("total_purchased").cast("long")), (NO_DATA, 0)).orderBy(
        F.desc_nulls_last("total_purchased"), F.asc_nulls_last("model")
    )


def top_staff_per_quarter(db: Mapping[str, DataFrame], top_n: int = 3) -> DataFrame:
    """Per calendar quarter, the ``top_n`` sellers by units and the ``top_n`` by value (up to 2 x top_n rows)."""
    sales = db["sells_details"].select("emp_person_id", "product_id", "date_sold", "quantity").join(
        db["product"].select("product_id", "price"), "product_id"
    )
    per_seller = sales.groupBy("emp_person_id", quarter_label(F.col("date_sold")).alias("quarter_label")).agg(
        F.sum("quantity").alias("total_qty"),
        F.sum(F.col("quantity") * F.col("price")).alias("total_value"),
    )
    # Each ranking is filtered on its own rank, so Spark limits every quarter to top_n rows per task before
    # the shuffle (a window group limit); the two short lists are then matched on (quarter, seller).
    by_qty = per_seller.withColumn("qty_rank", rank_within(
        ["quarter_label"],
        [F.desc_nulls_first("total_qty"), F.desc_nulls_first("total_value"), F.asc("emp_person_id")],
    )).where(F.col("qty_rank") <= top_n)
    by_value = per_seller.withColumn("value_rank", rank_within(
        ["quarter_label"],
        [F.desc_nulls_first("total_value"), F.desc_nulls_first("total_qty"), F.asc("emp_person_id")],
    )).where(F.col("value_rank") <= top_n)
    ranked = by_qty.join(
        by_value.select("quarter_label", "emp_person_id", "value_rank",
                        F.col("total_qty").alias("_v_qty"), F.col("total_value").alias("_v_value")),
        ["quarter_label", "emp_person_id"], "full",
    ).select(
        "quarter_label", "emp_person_id",
        F.coalesce(F.col("total_qty"), F.col("_v_qty")).alias("total_qty"),
        F.coalesce(F.col("total_value"), F.col("_v_value")).alias("total_value"),
        "qty_rank", "value_rank",
    )
    result = ranked.join(db["employee"].select("emp_person_id", "emp_id"), "emp_person_id").select(
        "quarter_label",
        "emp_person_id",
        "emp_id",
        F.col("total_qty").cast("long").alias("total_qty"),
        F.col("total_value").cast("decimal(38,2)").alias("total_value"),
        F.when(F.col("qty_rank") <= top_n, F.lit(f"Top-{top_n}-by-qty")).alias("top_qty_flag"),
        F.when(F.col("value_rank") <= top_n, F.lit(f"Top-{top_n}-by-value")).alias("top_value_flag"),
    )
    return with_fallback_row(result, (NO_DATA, None, NO_DATA, 0, 0, None, None)).orderBy(
        F.asc_nulls_last("quarter_label"),
        F.desc_nulls_first("total_qty"),
        F.desc_nulls_first("total_value"),
        F.asc_nulls_last("emp_person_id"),
    )


def underperforming_products(db: Mapping[str, DataFrame], as_of=DEFAULT_AS_OF, top_n: int = 5) -> DataFrame:
    """Products whose units in the previous calendar quarter fall below that quarter's mean per selling product."""
    start, end = previous_quarter_bounds(as_of)
    in_window = db["buys_details"].where((F.col("buy_date") >= start) & (F.col("buy_date") < end))
    per_product = _units_per_product(in_window.select("product_id", "quantity")).withColumnRenamed("units", "total_qty")
    threshold = scalar(per_product, F.avg("total_qty"))
    below = per_product.where(F.col("total_qty") < threshold).join(
        db["product"].select("product_id", "model"), "product_id"
    )
    order = [F.asc_nulls_last("total_qty"), F.asc_nulls_last("product_id")]
    result = top_k(below, order, top_n).select("product_id", "model", F.col("total_qty").cast("long"))
    return with_fallback_row(result, (0, NO_DATA, 0)).orderBy(*order)


def category_month_cube(db: Mapping[str, DataFrame], category: str = "sunglasses", top_n: int | None = 5) -> DataFrame:
    """Units by month and brand for a category with every subtotal of the cube, earliest rows first."""
    products = db["product"].where(_category_match(category)).select("product_id", "brand")
    monthly = (
        _units_per_product(db["buys_details"].select("product_id", "quantity", year_month(F.col("buy_date")).alias("year_month")), "year_month")
        .join(products, "product_id")
    )
    cube = monthly.cube("year_month", "brand").agg(
        F.sum("units").cast("long").alias("total_sold"), F.grouping_id().alias("_gid")
    )
    order = [F.asc_nulls_last("year_month"), F.asc_nulls_last("brand"), F.asc("_gid")]
    result = top_k(cube, order, top_n)
    placeholder = result.sparkSession.range(1).select(
        F.lit(NO_DATA).alias("year_month"), F.lit(NO_DATA).alias("brand"),
        F.lit(0).cast("long").alias("total_sold"), F.lit(0).cast("long").alias("_gid"),
    )
    return rows_or_placeholder(result, placeholder).orderBy(*order).drop("_gid")


def peak_demand_months(db: Mapping[str, DataFrame], category: str = "sunglasses", top_n: int = 5) -> DataFrame:
    """Calendar months ranked by units sold in a category, busiest first."""
    products = db["product"].where(_category_match(category)).select("product_id")
    monthly = (
        _units_per_product(db["buys_details"].select("product_id", "quantity", year_month(F.col("buy_date")).alias("year_month")), "year_month")
        .join(products, "product_id", "left_semi")
        .groupBy("year_month")
        .agg(F.sum("units").cast("long").alias("total_sold"))
    )
    order = [F.desc_nulls_last("total_sold"), F.asc_nulls_last("year_month")]
    return with_fallback_row(top_k(monthly, order, top_n), (NO_DATA, 0)).orderBy(*order)


def seasonal_sellouts(db: Mapping[str, DataFrame]) -> DataFrame:
    """Products whose units bought in a season reach the units delivered in that season, years pooled."""
    sold = db["buys_details"].groupBy("product_id", season(F.col("buy_date")).alias("season")).agg(
        F.sum("quantity").alias("total_sold")
    )
    supplied = db["supplies_details"].groupBy("product_id", season(F.col("supply_date")).alias("season")).agg(
        F.sum("quantity").alias("total_supplied")
    )
    result = (
        sold.join(supplied, ["product_id", "season"])
        .where(F.col("total_sold") >= F.col("total_supplied"))
        .join(db["product"].select("product_id", "model"), "product_id")
        .select(
            "product_id", "model", "season",
            F.col("total_sold").cast("long"), F.col("total_supplied").cast("long"),
        )
    )
    return with_fallback_row(result, (0, NO_DATA, NO_DATA, 0, 0)).orderBy(
        F.asc_nulls_last("season"), F.asc_nulls_last("product_id")
    )


def top_payment_method(db: Mapping[str, DataFrame], top_n: int = 1) -> DataFrame:
    """The most used payment method (exact text) and how many distinct customers used it."""
    # Lines per (method, customer) first, then per method: two partial aggregations instead of the
    # row-duplicating expansion a distinct count beside a plain count would need.
    per_customer = db["buys_details"].groupBy("payment_method", "cust_person_id").agg(F.count(F.lit(1)).alias("n"))
    usage = per_customer.groupBy("payment_method").agg(
        F.sum("n").cast("long").alias("usage_count"),
        F.count("cust_person_id").alias("distinct_customers"),
    )
    order = [F.desc_nulls_last("usage_count"), F.asc_nulls_last("payment_method")]
    return with_fallback_row(top_k(usage, order, top_n), (NO_DATA, 0, 0)).orderBy(*order)


def optometrist_workload(db: Mapping[str, DataFrame]) -> DataFrame:
    """Prescriptions per optometrist, beside the mean per optometrist (rounded half up to 2 places)."""
    written = (
        db["prescription"].where(F.col("opti_emp_person_id").isNotNull())
        .groupBy("opti_emp_person_id").agg(F.count(F.lit(1)).alias("n"))
    )
    per_opt = db["optometrist"].select("opti_emp_person_id", "opt_emp_id").join(
        written, "opti_emp_person_id", "left"
    ).select("opti_emp_person_id", "opt_emp_id", F.coalesce("n", F.lit(0)).cast("long").alias("num_prescriptions"))
    mean = scalar(
        per_opt,
        ratio_half_up(F.sum("num_prescriptions"), F.count(F.lit(1))),
    )
    result = per_opt.withColumn("avg_prescriptions_per_optometrist", mean)
    return with_fallback_row(result, (0, NO_DATA, 0, 0)).orderBy(
        F.desc_nulls_last("num_prescriptions"), F.asc_nulls_last("opti_emp_person_id")
    )


def supplier_revenue_share(db: Mapping[str, DataFrame], top_n: int = 5) -> DataFrame:
    """Top suppliers by revenue of the products they supply; every supplier of a product gets all of it."""
    revenue = (
        _units_per_product(db["buys_details"].select("product_id", "quantity"))
        .join(db["product"].select("product_id", "price"), "product_id")
        .select("product_id", (F.col("units") * F.col("price")).alias("revenue"))
    )
    suppliers = db["shop_supplier"].select("supplier_id", "name")
    pairs = (
        db["supplies_details"].select("supplier_id", "product_id").distinct()
        .join(suppliers.select("supplier_id"), "supplier_id", "left_semi")
    )
    credited = pairs.join(revenue, "product_id").groupBy("supplier_id").agg(
        F.sum("revenue").cast("decimal(38,2)").alias("supplier_revenue")
    )
    total = scalar(credited, F.sum("supplier_revenue"))
    order = [F.desc_nulls_last("supplier_revenue"), F.asc_nulls_last("supplier_id")]
    best = top_k(credited, order, top_n).join(suppliers, "supplier_id").select(
        "supplier_id",
        "name",
        "supplier_revenue",
        ratio_half_up(F.col("supplier_revenue") * 100 * 100, total * 100, 2, 38).alias("pct_of_total"),
    )
    return with_fallback_row(best, (0, NO_DATA, 0, 0)).orderBy(*order)


def warranty_rollup(db: Mapping[str, DataFrame]) -> DataFrame:
    """Warranted purchase lines and mean warranty months by purchase quarter and status, with subtotals."""
    lines = db["buys_details"].where(F.col("warr_no").isNotNull()).select(
        "warr_no", quarter_label(F.col("buy_date"), " ").alias("year_quarter")
    )
    plans = db["warranty"].select("warr_no", "status", leading_number(F.col("period")).alias("months"))
    rolled = (
        lines.join(plans, "warr_no")
        .rollup("year_quarter", "status")
        .agg(
            F.count(F.lit(1)).alias("warranty_count"),
            ratio_half_up(F.sum("months"), F.count("months")).alias("avg_warranty_months"),
            F.grouping_id().alias("_gid"),
        )
    )
    order = [F.asc_nulls_first("year_quarter"), F.asc_nulls_last("status"), F.asc("_gid")]
    placeholder = rolled.sparkSession.range(1).select(
        F.lit(NO_DATA).alias("year_quarter"), F.lit(NO_DATA).alias("status"),
        F.lit(0).cast("long").alias("warranty_count"), F.lit(0).cast("decimal(10,2)").alias("avg_warranty_months"),
        F.lit(0).cast("long").alias("_gid"),
    )
    return rows_or_placeholder(rolled, placeholder).orderBy(*order).drop("_gid")


def suppliers_covering_all_brands(db: Mapping[str, DataFrame], category: str = "Eyeglasses") -> DataFrame:
    """Relational division: suppliers supplying at least one product of every brand of ``category``."""
    in_category = db["product"].where(F.col("category") == category).select("product_id", "brand")
    pairs = db["supplies_details"].select("supplier_id", "product_id").join(in_category, "product_id")
    suppliers = db["shop_supplier"].select("supplier_id", "name")
    covering = divide_all(pairs, in_category, by=["supplier_id"], on=["brand"], entities=suppliers)
    return covering.join(suppliers, "supplier_id").select("supplier_id", "name").orderBy("supplier_id")


REPORTS = {
    "brand_profitability": brand_profitability,
    "top_models_by_age": top_models_by_age,
    "top_staff_per_quarter": top_staff_per_quarter,
    "underperforming_products": underperforming_products,
    "category_month_cube": category_month_cube,
    "seasonal_sellouts": seasonal_sellouts,
    "top_payment_method": top_payment_method,
    "optometrist_workload": optometrist_workload,
    "supplier_revenue_share": supplier_revenue_share,
    "warranty_rollup": warranty_rollup,
    "peak_demand_months": peak_demand_months,
}

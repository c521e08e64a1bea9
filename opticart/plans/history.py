"""Analyses that follow stock, months, customers and eyes through time."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opticart.functions.expressions import year_month
from opticart.sources.schema import TABLES


def running_total(value: str, by: Sequence[str], order: Sequence[str]) -> Column:
    """Sum of ``value`` over the rows of a group up to and including each one."""
    return F.sum(value).over(Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))


def fifo_cost_of_sales(db: Mapping[str, DataFrame]) -> DataFrame:
    """Cost of the units bought per product and month, oldest stock first.

    The k-th unit bought costs what the k-th unit delivered did.  So a month costs the difference between what the
    first n units delivered had cost at its end and at its start.  Deliveries run on within a month and months
    run on within a product: no task holds more than a product's months or one month's deliveries, and no unit
    becomes a row.  Units beyond all deliveries have no cost.
    """
    product, month = "product_id", "month"
    bought = db["buys_details"].where("quantity >= 1").groupBy(product, F.trunc("buy_date", "MM").alias(month)).agg(F.sum("quantity").alias("units"))
    lots = db["supplies_details"].where("quantity >= 1 AND unit_cost IS NOT NULL").groupBy(
        product, F.trunc("supply_date", "MM").alias(month), "supply_date", "unit_cost").agg(F.sum("quantity").alias("units")).withColumn(
        "paid", (F.col("units") * F.col("unit_cost")).cast("decimal(38,2)"))
    months = lots.groupBy(product, month).agg(F.sum("units").alias("month_units"), F.sum("paid").alias("month_paid")).select(
        product, F.col(month).alias("lot_month"), (running_total("month_units", [product], [month]) - F.col("month_units")).alias("before"), "month_units",
        (running_total("month_paid", [product], [month]) - F.col("month_paid")).alias("paid_before"))
    delivered = months.groupBy(product).agg(F.sum("month_units").alias("delivered"))
    lots = lots.select(
        F.col(product).alias("lot_product"), F.col(month).alias("lot_month"), "unit_cost",
        running_total("units", [product, month], ["supply_date", "unit_cost"]).alias("lot_end"), F.col("units").alias("lot_units"),
        (running_total("paid", [product, month], ["supply_date", "unit_cost"]) - F.col("paid")).alias("lot_paid"))

    upto = F.least(running_total("units", [product], [month]), F.coalesce("delivered", F.lit(0)))
    ends = bought.join(delivered, product, "left").select(product, month, "units", upto.alias("upto"))
    # The lot that holds a month's last unit: first the month it was delivered in, then the lot within.
    held = ends.join(months, product).where("upto > before AND upto <= before + month_units").withColumn("into", F.col("upto") - F.col("before"))
    held = held.join(lots, (F.col(product) == F.col("lot_product")) & held["lot_month"].eqNullSafe(lots["lot_month"])).where(
        "into <= lot_end AND into > lot_end - lot_units")
    spent = held.select(product, month, (F.col("paid_before") + F.col("lot_paid") + (F.col("into") - F.col("lot_end") + F.col("lot_units")) * F.col("unit_cost")).alias("spent"))
    before = Window.partitionBy(product).orderBy(month)
    since = lambda c: F.coalesce(c, F.lit(0)) - F.coalesce(F.lag(c).over(before), F.lit(0))
    return ends.join(spent, [product, month], "left").select(
        product, year_month(F.col(month)).alias("year_month"), "units", since("upto").alias("costed_units"), since("spent").cast("decimal(38,2)").alias("cost"))


def month_close_restatement(db: Mapping[str, DataFrame], close_days: int = 5) -> DataFrame:
    """Sales per month as known when the month was closed and as known now.

    A line is a key of the purchase table, and its version at a moment is the row recorded last before it (among
    rows recorded at once the smallest by the other columns, nulls first).  A month closes ``close_days`` days after
    its end.  Both versions come out of the same two partial aggregations, so a line sent many times is reduced
    before it is shuffled.
    """
    spec = TABLES["buys_details"]
    key, recorded = list(spec.key), spec.version_column
    rest = [c for c in spec.column_names if c not in (*key, recorded)]
    close = F.date_add(F.add_months(F.trunc("buy_date", "MM"), 1), close_days).cast("timestamp_ntz")
    rows = db["buys_details"].groupBy(*key, recorded).agg(F.min(F.struct(*rest)).alias("row"))
    version = F.struct(recorded, "row")
    lines = rows.groupBy(*key).agg(F.max(version)["row"].alias("final"), F.max(F.when(F.col(recorded) < close, version))["row"].alias("closed"))
    figures = lambda name: [
        F.count(name).alias(f"{name}_lines"), F.sum(f"{name}.quantity").alias(f"{name}_units"),
        F.sum(f"{name}.total_sale_value").cast("decimal(38,2)").alias(f"{name}_value")]
    return lines.groupBy(year_month(F.col("buy_date")).alias("year_month")).agg(
        *figures("closed"), *figures("final"), F.count_if(F.col("closed").isNotNull() & ~F.col("closed").eqNullSafe(F.col("final"))).alias("revised_lines"))


def customer_cohort_retention(db: Mapping[str, DataFrame]) -> DataFrame:
    """Of the customers who first bought in a quarter, how many bought again in each later one, zeros included.

    A customer is reduced to the set of quarters with purchases, so one with very many lines stays small.
    """
    quarter = F.year("buy_date") * 4 + F.quarter("buy_date") - 1
    customers = db["buys_details"].groupBy("cust_person_id").agg(F.collect_set(quarter).alias("quarters"))
    active = customers.select(F.array_min("quarters").alias("first"), F.explode("quarters").alias("quarter")).groupBy(
        "first", (F.col("quarter") - F.col("first")).alias("quarters_since")).agg(F.count(F.lit(1)).alias("customers"))
    last = active.select(F.max(F.col("first") + F.col("quarters_since"))).scalar()
    grid = active.where("quarters_since = 0").select(
        "first", F.col("customers").alias("cohort_size"), F.explode(F.sequence(F.lit(0), last - F.col("first"))).alias("quarters_since"))
    return grid.join(active, ["first", "quarters_since"], "left").select(
        F.format_string("%d-Q%d", F.floor(F.col("first") / 4), F.col("first") % 4 + 1).alias("cohort"), "quarters_since",
        F.coalesce("customers", F.lit(0)).alias("customers"), "cohort_size",
        (F.coalesce("customers", F.lit(0)) / F.col("cohort_size")).alias("retention"))


def lens_power(details: Column) -> Column:
    """Spherical equivalent of a lens written like 'SPH -1.25 CYL -0.50 AXIS 90': the sphere plus half the cylinder."""
    number = lambda name: F.regexp_extract(F.upper(F.regexp_replace(details, r"\s", "")), name + r"([+-]?(?:\d+\.?\d*|\.\d+))", 1)
    sphere, cylinder = (number(name).try_cast("decimal(7,3)") for name in ("SPH", "CYL"))
    return (sphere + F.coalesce(cylinder / 2, F.lit(0))).cast("decimal(7,3)")


def prescription_changes(db: Mapping[str, DataFrame]) -> DataFrame:
    """Every prescription's lens powers and how they changed since the customer's previous one.

    Prescriptions without a customer or date have no previous one; they keep out of the ordering, where they would
    all meet in one task.
    """
    powers = db["prescription"].select(
        "prescription_id", "cust_person_id", "issue_date", lens_power(F.col("left_details")).alias("left_power"), lens_power(F.col("right_details")).alias("right_power"))
    known = F.col("cust_person_id").isNotNull() & F.col("issue_date").isNotNull()
    before = F.lag(F.struct("prescription_id", "issue_date", "left_power", "right_power")).over(
        Window.partitionBy("cust_person_id").orderBy("issue_date", "prescription_id"))
    ordered = powers.where(known).withColumn("previous", before)
    alone = powers.where(~known)
    change = lambda side: (F.col(f"{side}_power") - F.col(f"previous.{side}_power")).cast("decimal(8,3)").alias(f"{side}_change")
    return ordered.unionByName(alone, allowMissingColumns=True).select(
        "prescription_id", "left_power", "right_power", F.col("previous.prescription_id").alias("previous_id"),
        F.datediff("issue_date", "previous.issue_date").alias("days_since"), change("left"), change("right"))


def employee_tenure_sales(db: Mapping[str, DataFrame]) -> DataFrame:
    """Sale rows and units per employee by completed years since hire; null years where no hire date precedes the sale.

    Who was hired on 29 February completes a year on 28 February where there is no 29th.
    """
    years = F.year("date_sold") - F.year("hire_date")
    years = years - F.when(F.add_months("hire_date", years * 12) > F.col("date_sold"), 1).otherwise(0)
    days = db["sells_details"].groupBy("emp_person_id", "date_sold").agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"))
    return days.join(db["employee"].select("emp_person_id", "hire_date"), "emp_person_id").groupBy(
        "emp_person_id", F.when(F.col("hire_date") <= F.col("date_sold"), years).alias("tenure_years")).agg(
        F.sum("lines").alias("lines"), F.sum("units").alias("units"))

"""Entry points over a folder of raw tables: each takes ``(spark, tables_dir)`` and returns a DataFrame.

These are what a scheduler or a notebook calls.  Each opens the folder's tables lazily and hands them to
the library function of the same name with that function's default parameters.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from opticart.plans import analytics, customers, history, models, quality, reports, sketches
from opticart.session import work_dir
from opticart.sources import tables
from opticart.sources.tables import load_tables


def _over_folder(plan: Callable[..., DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """``plan``, which takes a set of tables, for the tables of a folder."""

    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return plan(load_tables(spark, tables_dir))

    job.__name__, job.__doc__ = plan.__name__, plan.__doc__
    return job


# Standing reports
brand_profitability = _over_folder(reports.brand_profitability)
top_models_by_age = _over_folder(reports.top_models_by_age)
top_staff_per_quarter = _over_folder(reports.top_staff_per_quarter)
underperforming_products = _over_folder(reports.underperforming_products)
category_month_cube = _over_folder(reports.category_month_cube)
seasonal_sellouts = _over_folder(reports.seasonal_sellouts)
top_payment_method = _over_folder(reports.top_payment_method)
optometrist_workload = _over_folder(reports.optometrist_workload)
supplier_revenue_share = _over_folder(reports.supplier_revenue_share)
warranty_rollup = _over_folder(reports.warranty_rollup)
peak_demand_months = _over_folder(reports.peak_demand_months)
suppliers_covering_all_brands = _over_folder(reports.suppliers_covering_all_brands)

# Further analyses
quarterly_revenue_rollup = _over_folder(analytics.quarterly_revenue_rollup)
basket_pairs = _over_folder(analytics.basket_pairs)
payment_method_by_year = _over_folder(analytics.payment_method_by_year)
customer_age_gender_profile = _over_folder(analytics.customer_age_gender_profile)
supplier_cost_trend = _over_folder(analytics.supplier_cost_trend)
best_sellers_by_age_band = _over_folder(analytics.best_sellers_by_age_band)
staff_sales_vs_target = _over_folder(analytics.staff_sales_vs_target)
stock_balance_by_product = _over_folder(analytics.stock_balance_by_product)
monthly_revenue_by_brand = _over_folder(analytics.monthly_revenue_by_brand)
customer_lifetime_value = _over_folder(analytics.customer_lifetime_value)
warranty_attach_rate = _over_folder(analytics.warranty_attach_rate)
sale_value_discrepancy = _over_folder(analytics.sale_value_discrepancy)
prescription_conversion = _over_folder(analytics.prescription_conversion)
warranty_claim_rate_by_period = _over_folder(analytics.warranty_claim_rate_by_period)
stock_days_of_cover = _over_folder(analytics.stock_days_of_cover)
supplier_sell_through = _over_folder(analytics.supplier_sell_through)
repeat_purchase_interval = _over_folder(analytics.repeat_purchase_interval)
fifo_cost_of_sales = _over_folder(history.fifo_cost_of_sales)
month_close_restatement = _over_folder(history.month_close_restatement)
customer_cohort_retention = _over_folder(history.customer_cohort_retention)
prescription_changes = _over_folder(history.prescription_changes)
employee_tenure_sales = _over_folder(history.employee_tenure_sales)
customer_master = _over_folder(customers.customer_master)
eye_exam_recall = _over_folder(customers.eye_exam_recall)

# Audits and table listings
primary_key_violations = _over_folder(quality.primary_key_violations)
foreign_key_violations = _over_folder(quality.foreign_key_violations)
type_violations = _over_folder(quality.type_violations)
normalise_contacts = _over_folder(quality.normalise_contacts)
duplicate_fact_rows = _over_folder(quality.duplicate_fact_rows)
late_recorded_rows = _over_folder(quality.late_recorded_rows)
prescription_code_mismatches = _over_folder(quality.prescription_code_mismatches)
record_summary = _over_folder(tables.record_summary)

# Approximate answers
approx_distinct_customers_monthly = _over_folder(sketches.approx_distinct_customers_monthly)
approx_sale_value_quantiles = _over_folder(sketches.approx_sale_value_quantiles)
approx_top_products = _over_folder(sketches.approx_top_products)
stratified_purchase_sample = _over_folder(sketches.stratified_purchase_sample)
approx_product_buyers = _over_folder(sketches.approx_product_buyers)

# Learned models
warranty_claim_model = _over_folder(models.warranty_claim_model)
product_demand_forecast = _over_folder(models.product_demand_forecast)
customer_segments = _over_folder(models.customer_segments)
customer_product_affinity = _over_folder(models.customer_product_affinity)
store_staffing_model = _over_folder(models.store_staffing_model)
forecast_backtest = _over_folder(models.forecast_backtest)
warranty_refund_exposure = _over_folder(models.warranty_refund_exposure)


def build_junction_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the three junction tables to a new folder and return them, read back, stacked."""
    return tables.build_junction_tables(load_tables(spark, tables_dir), work_dir(spark, "junctions"))

"""Entry points for running reports against an export folder."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.periods import REPORT_YEAR
from tillhouse.plans.fact import build_weighted_fact
from tillhouse.reports import (
    backlog,
    customer_activity,
    customer_value,
    estimates,
    identity,
    products,
    revenue,
    statuses,
)
from tillhouse.sources.export import Export
from tillhouse.sources.warehouse import Warehouse


def net_customer_ltv(spark: SparkSession, folder: str) -> DataFrame:
    """Compute customer lifetime value from amounts paid, excluding duplicates and cancelled orders."""
    return customer_value.net_lifetime_value(Export(spark, folder).raw)


def customer_revenue_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all customers by revenue, with the cumulative share to show revenue concentration."""
    return customer_value.revenue_ranking(
        build_weighted_fact(Export(spark, folder).raw, "customer_name")
    )


def top_customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 customers by revenue in each country."""
    return customer_value.top_customers_by_country(
        build_weighted_fact(Export(spark, folder).raw, "customer_name", "country")
    )


def rfm_scores(spark: SparkSession, folder: str, year: int = REPORT_YEAR) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customer_value.rfm_scores(Export(spark, folder).orders, year)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each monthly cohort that orders again in each subsequent month."""
    return customer_activity.cohort_retention(Export(spark, folder).orders)


def monthly_customer_flow(
    spark: SparkSession, folder: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Count new, retained, returning and lapsed customers per month."""
    return customer_activity.monthly_flow(Export(spark, folder).orders, year)


def repeat_purchase_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the number of days between purchases for each repeat customer."""
    return customer_activity.purchase_gaps(Export(spark, folder).orders)


def signup_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Report time to first order by signup month."""
    export = Export(spark, folder)
    return customer_activity.signup_conversion(export.customers, export.orders)


def near_duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Find merge candidates: accounts in the same country whose names are at most one edit apart."""
    return identity.find_near_duplicates(Export(spark, folder).customers)


def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group accounts that are linked, directly or transitively, by a shared email."""
    return identity.resolve_identity_groups(Export(spark, folder).customers)


def monthly_product_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Rank products by popularity per month, with the rank change from the previous month."""
    export = Export(spark, folder)
    return products.monthly_ranks(build_weighted_fact(export.raw), export.products)


def product_demand_classes(
    spark: SparkSession, folder: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Classify products by share of order value (ABC) and demand variability (XYZ)."""
    export = Export(spark, folder)
    return products.demand_classes(export.orders, export.products, year)


def product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return product pairs ordered by the same customer on the same day, with their lift."""
    export = Export(spark, folder)
    return products.same_day_pairs(export.orders, export.products)


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent itemsets of up to three products as candidates for bundles."""
    export = Export(spark, folder)
    return products.find_frequent_itemsets(export.orders, export.products)


def revenue_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate dashboard metrics for every combination of country, category and month, with subtotals."""
    export = Export(spark, folder)
    return revenue.revenue_cube(
        build_weighted_fact(export.raw, "country"), export.products
    )


def rolling_daily_revenue(
    spark: SparkSession, folder: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Build a gap-free daily series of rolling revenue and rolling distinct customer counts."""
    return revenue.rolling_revenue(build_weighted_fact(Export(spark, folder).raw), year)


def daily_revenue_anomalies(
    spark: SparkSession, folder: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Find days on which a category's revenue deviates sharply from its baseline for that weekday."""
    export = Export(spark, folder)
    return revenue.revenue_anomalies(export.orders, export.products, year)


def discount_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales, discount amounts and mean quantity by category and discount band."""
    export = Export(spark, folder)
    return revenue.discount_bands(export.sales, export.orders, export.products)


def monthly_tax_report(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate billed amounts and tax by month and customer country for financial reporting."""
    return revenue.tax_report(Export(spark, folder).raw)


def revenue_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile gold revenue to billed revenue per month, itemizing each adjustment."""
    return revenue.revenue_bridge(Export(spark, folder).raw)


def order_status_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return order counts by status and the cancellation rate for each product."""
    return statuses.status_mix(Export(spark, folder).orders)


def order_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count order status transitions and measure their duration in days."""
    return statuses.status_transitions(Export(spark, folder).orders)


def approx_unique_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Store a small sketch per day, and estimate distinct customers per day, month and overall."""
    table = Warehouse.scratch(spark).table("gold", "daily_customer_sketches")
    table.replace(estimates.daily_customer_sketches(Export(spark, folder).orders))
    return estimates.unique_customers(table.read())


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per category and month."""
    export = Export(spark, folder)
    return estimates.order_value_quantiles(export.orders, export.products)


def approx_frequent_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Find customer ids with a large share of order rows (heavy hitters), such as guest accounts and resellers."""
    return estimates.frequent_customers(Export(spark, folder).orders)


def open_order_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Report the daily backlog of orders awaiting shipment or delivery, by age and with their value."""
    return backlog.open_order_backlog(Export(spark, folder).orders)

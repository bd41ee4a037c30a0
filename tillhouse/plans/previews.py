"""Previews of the daily pipeline's intermediate results for an export folder.

Use these to trace an incorrect gold metric to the step that introduced it. None of them writes a table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import ORDERS, SALES
from tillhouse.functions.money import or_zero
from tillhouse.functions.parsing import MONEY_TYPE
from tillhouse.plans import gold, silver
from tillhouse.plans.fact import build_weighted_fact
from tillhouse.sources.export import Export


def customers_with_id(spark: SparkSession, folder: str) -> DataFrame:
    """Return typed customer rows with a non-null ID."""
    return silver.drop_null_ids(Export(spark, folder).customers)


def customers_in_upper_case(spark: SparkSession, folder: str) -> DataFrame:
    """Return all customer rows with the name converted to uppercase."""
    return silver.with_upper_name(Export(spark, folder).customers)


def customer_details(spark: SparkSession, folder: str) -> DataFrame:
    """Return cleaned customers with their columns renamed for the joins."""
    return silver.select_customer_details(
        silver.clean_customers(Export(spark, folder).customers)
    )


def customer_orders_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return typed orders before the joins, without lineage columns."""
    return silver.drop_lineage(ORDERS.typed(Export(spark, folder).orders))


def sales_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Return the wide fact table: each sale joined to its order and that order's customer."""
    return silver.build_wide_fact(Export(spark, folder).raw)


def normalized_discounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sale's discount as used in gold, with missing or unparseable values set to 0."""
    sales = SALES.typed(Export(spark, folder).sales)
    return sales.select(
        "sale_id",
        "order_id",
        or_zero(F.col("discount")).cast(MONEY_TYPE).alias("discount"),
    )


def customer_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the six per-customer metrics used to derive lifetime value."""
    return gold.compute_customer_metrics(
        build_weighted_fact(Export(spark, folder).raw, "customer_name")
    )


def customer_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's first and last order dates and the number of days between them."""
    return gold.with_days_active(customer_metrics(spark, folder)).select(
        "customer_id",
        "customer_name",
        "first_order_date",
        "last_order_date",
        "days_customer_active",
    )


def customer_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the columns of the top customers report for all customers."""
    return gold.select_report_columns(
        gold.customer_ltv(
            build_weighted_fact(Export(spark, folder).raw, "customer_name")
        )
    )


def product_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the four per-product metrics, before ranking."""
    export = Export(spark, folder)
    return gold.product_metrics(build_weighted_fact(export.raw), export.products)


def daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five metrics per order date, unsorted."""
    return gold.daily_metrics(build_weighted_fact(Export(spark, folder).raw))

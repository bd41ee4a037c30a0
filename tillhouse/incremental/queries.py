"""Incremental jobs that run against an export folder.

Each job loads the drops up to and including ``first_load`` into a scratch warehouse, applies the later ones
incrementally, and returns the stored table.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.incremental import customers, orders
from tillhouse.incremental.partials import customers_by_period
from tillhouse.incremental.retraction import retract_applied_files
from tillhouse.incremental.sales_fact import applied_files, refresh_sales_fact
from tillhouse.incremental.star import load_star, sales_with_dimensions
from tillhouse.incremental.summaries import (
    CUSTOMER_LTV,
    DAILY_SUMMARY,
    refresh_product_performance,
    refresh_summary,
)
from tillhouse.periods import FIRST_MERGE_THROUGH, LAST_MONTH_CLOSE, WITHDRAWN_DATE
from tillhouse.plans.silver import FACT_COLUMNS
from tillhouse.sources.export import Export
from tillhouse.sources.warehouse import Table, Warehouse


def customers_upsert(
    spark: SparkSession, folder: str, first_load: date = FIRST_MERGE_THROUGH
) -> DataFrame:
    """Upsert customers, keeping one current row per customer."""
    drops = Export(spark, folder).customers
    return customers.current_customers(
        _build_merged_table(
            "current_customers", customers.upsert_customers, drops, first_load
        )
    )


def customers_history(
    spark: SparkSession, folder: str, first_load: date = FIRST_MERGE_THROUGH
) -> DataFrame:
    """Maintain an SCD Type 2 history of each customer's name, email and country, with validity dates."""
    drops = Export(spark, folder).customers
    return customers.customer_history(
        _build_merged_table(
            "customer_history", customers.merge_history, drops, first_load
        )
    )


def orders_upsert(
    spark: SparkSession, folder: str, first_load: date = FIRST_MERGE_THROUGH
) -> DataFrame:
    """Upsert one row per order, never overwriting a known value with a blank or malformed one."""
    drops = Export(spark, folder).orders
    return orders.current_orders(
        _build_merged_table("current_orders", orders.upsert_orders, drops, first_load)
    )


def orders_customer_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Join each order row to the customer details as of its order date. Nothing is stored."""
    export = Export(spark, folder)
    return customers.join_customers_as_of(export.orders, export.customers)


def silver_sales_refresh(
    spark: SparkSession, folder: str, first_load: date = LAST_MONTH_CLOSE
) -> DataFrame:
    """Refresh the sales fact, correcting rows with a late-arriving order or customer."""
    return (
        _build_refreshed_warehouse(Export(spark, folder), first_load)
        .read("silver", "sales")
        .select(*FACT_COLUMNS)
    )


def daily_summary_refresh(
    spark: SparkSession, folder: str, first_load: date = LAST_MONTH_CLOSE
) -> DataFrame:
    """Refresh the daily summary, correcting earlier days affected by late-arriving rows."""
    warehouse = _build_refreshed_warehouse(
        Export(spark, folder),
        first_load,
        partial(refresh_summary, summary=DAILY_SUMMARY),
    )
    return warehouse.read("gold", DAILY_SUMMARY.name)


def customer_ltv_refresh(
    spark: SparkSession, folder: str, first_load: date = LAST_MONTH_CLOSE
) -> DataFrame:
    """Refresh the lifetime values of the customers affected by new drops."""
    warehouse = _build_refreshed_warehouse(
        Export(spark, folder),
        first_load,
        partial(refresh_summary, summary=CUSTOMER_LTV),
    )
    return warehouse.read("gold", CUSTOMER_LTV.name)


def product_performance_refresh(
    spark: SparkSession, folder: str, first_load: date = LAST_MONTH_CLOSE
) -> DataFrame:
    """Refresh the metrics of the products affected by new drops, and re-rank all products."""
    export = Export(spark, folder)
    warehouse = _build_refreshed_warehouse(
        export,
        first_load,
        partial(refresh_product_performance, products=export.products),
    )
    return warehouse.read("gold", "product_performance")


def unique_customers_by_period(
    spark: SparkSession, folder: str, first_load: date = LAST_MONTH_CLOSE
) -> DataFrame:
    """Count distinct customers exactly per day, week, month, quarter and year, from stored daily bitmaps."""
    warehouse = _build_refreshed_warehouse(
        Export(spark, folder),
        first_load,
        partial(refresh_summary, summary=DAILY_SUMMARY),
    )
    return customers_by_period(DAILY_SUMMARY.partials_in(warehouse).read())


def refresh_retraction(
    spark: SparkSession,
    folder: str,
    first_load: date = LAST_MONTH_CLOSE,
    withdrawn: date = WITHDRAWN_DATE,
) -> DataFrame:
    """Retract one day's files from the refreshed fact table without a full rebuild, and return the lifetime values."""
    export = Export(spark, folder)
    warehouse = _build_refreshed_warehouse(export, first_load)
    files_to_retract = applied_files(warehouse).where(
        F.col("source_file").contains(f"/{withdrawn}/")
    )
    retract_applied_files(warehouse, files_to_retract, export.raw)
    return warehouse.read("gold", CUSTOMER_LTV.name)


def sales_star_schema(
    spark: SparkSession, folder: str, first_load: date = LAST_MONTH_CLOSE
) -> DataFrame:
    """Load the star schema and return the sales fact joined to its customer, product and date dimensions."""
    export = Export(spark, folder)
    warehouse = Warehouse.scratch(spark)
    for batch_filter in (
        F.col("load_date") <= first_load,
        F.col("load_date") > first_load,
    ):
        load_star(warehouse, export.raw.where(batch_filter), export.products)
    return sales_with_dimensions(warehouse)


def _build_merged_table(
    name: str,
    merge: Callable[[Table, DataFrame], None],
    drops: DataFrame,
    first_load: date,
) -> Table:
    table = Warehouse.scratch(drops.sparkSession).table("silver", name)
    merge(table, drops.where(F.col("load_date") <= first_load))
    merge(table, drops.where(F.col("load_date") > first_load))
    return table


def _build_refreshed_warehouse(
    export: Export, first_load: date, *gold_steps: Callable[[Warehouse], None]
) -> Warehouse:
    warehouse = Warehouse.scratch(export.spark)
    for batch_filter in (
        F.col("load_date") <= first_load,
        F.col("load_date") > first_load,
    ):
        refresh_sales_fact(warehouse, export.raw.where(batch_filter))
        for step in gold_steps:
            step(warehouse)
    return warehouse

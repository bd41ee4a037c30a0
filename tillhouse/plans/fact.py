"""The pre-aggregated sales fact that aggregations read, with equivalent fact rows collapsed into one.

A *weighted fact* has ``order_id``, ``customer_id``, ``order_date``, ``product``, ``price`` and selected
customer attributes. ``copies`` is the number of fact rows that a row represents, and ``discount`` is
their total discount. An order that appears 1,000 times with 1,000 sales fans out to a million fact
rows, but only 1,000 weighted rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import ORDERS, SALES, RawTables
from tillhouse.functions.money import TOTAL_TYPE, or_zero, safe_divide
from tillhouse.operators.joins import hot_keys, hot_keys_by_column, salted_join
from tillhouse.plans.silver import clean_customers, select_customer_details
from tillhouse.runtime import run_concurrently


def build_weighted_fact(raw: RawTables, *customer_cols: str) -> DataFrame:
    """Build the weighted fact from raw tables, including the given customer columns.

    Sales and customers are pre-aggregated by join key, so neither is shuffled in full.
    """
    orders = ORDERS.typed(raw.orders).select(
        "order_id", "customer_id", "order_date", "product", "price"
    )
    customers = select_customer_details(clean_customers(raw.customers))
    sales_by_order = (
        SALES.typed(raw.sales)
        .groupBy("order_id")
        .agg(F.count("*").alias("sale_rows"), F.sum("discount").alias("discount"))
    )
    customer_counts = customers.groupBy("customer_id", *customer_cols).agg(
        F.count("*").alias("customer_rows")
    )
    if not customer_cols:
        # Only duplicate ids affect the result here, and the smaller input is more likely to avoid a shuffle.
        customer_counts = customer_counts.where(F.col("customer_rows") > 1)

    order_hot_keys, customer_hot_keys = run_concurrently(
        orders.sparkSession,
        lambda: hot_keys_by_column(orders, "order_id", "customer_id"),
        # Without customer columns there is at most one row per id, so this side has no hot keys.
        lambda: hot_keys(customers, "customer_id") if customer_cols else {},
    )
    sales_with_orders = salted_join(
        sales_by_order,
        orders,
        "order_id",
        hot_left={},
        hot_right=order_hot_keys["order_id"],
    )
    # Any number of sales may match no order and so have a null customer_id. Salting nulls replicates no right-side rows.
    sales_hot_keys = {**order_hot_keys["customer_id"], None: 1.0}
    fact = salted_join(
        sales_with_orders,
        customer_counts,
        "customer_id",
        hot_left=sales_hot_keys,
        hot_right=customer_hot_keys,
    )
    customer_rows = F.coalesce("customer_rows", F.lit(1))
    return fact.select(
        *orders.columns,
        *customer_cols,
        (F.col("sale_rows") * customer_rows).alias("copies"),
        (F.col("discount") * customer_rows).alias("discount"),
    )


def to_weighted_fact(silver_sales: DataFrame, measure: str = "price") -> DataFrame:
    """Convert the stored silver sales to a weighted fact.

    Revenue is the sum of ``measure``. The default is the unit price, regardless of quantity or
    status; use ``final_amount`` for billed revenue.
    """
    return silver_sales.withColumns(
        {"price": F.col(measure), "copies": F.lit(1).cast("bigint")}
    )


def revenue() -> Column:
    """Return a group's exact revenue, or null if all its prices are null."""
    return F.sum(F.col("price") * F.col("copies")).cast(TOTAL_TYPE)


def revenue_or_zero() -> Column:
    return or_zero(revenue()).cast(TOTAL_TYPE)


def mean_price() -> Column:
    return safe_divide(revenue(), _count_non_null("price"))


def order_count() -> Column:
    """Count a group's fact rows with a non-null ``order_id``. An order with two sales counts twice."""
    return _count_non_null("order_id")


def _count_non_null(column: str) -> Column:
    return or_zero(F.sum(F.when(F.col(column).isNotNull(), F.col("copies"))))

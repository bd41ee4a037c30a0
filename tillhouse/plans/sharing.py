"""Publish a pseudonymised copy of customers, orders and sales for analysts, preserving joins and revenue.

Columns are explicitly allowlisted, so any that a shop adds later cannot leak.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import CUSTOMERS, ORDERS, SALES, TABLE_NAMES, RawTables
from tillhouse.functions.money import TOTAL_TYPE, or_zero
from tillhouse.functions.tokens import tokenizer
from tillhouse.operators.joins import lookup_join, salted_join
from tillhouse.runtime import parallel_map, materialize
from tillhouse.sources.warehouse import Table, Warehouse

MIN_GROUP_SIZE = 5

Tokenizer = Callable[[Column], Column]


def publish_share(
    raw: RawTables,
    target: Warehouse,
    secret: str | bytes,
    min_group_size: int = MIN_GROUP_SIZE,
) -> None:
    """Write all rows of the three tables, without lineage, to ``silver.masked_{table}`` in the target.

    IDs and emails are tokenized with the secret, which is not stored. Names are dropped and signup dates are
    reduced to the year. Country and signup year are set to null when fewer than ``min_group_size`` customer IDs
    share that combination (null counts as a value). Dates and prices are typed; all other values are unchanged.
    """
    tokenize = tokenizer(target.spark, secret)
    mask_functions = {
        "customers": lambda: mask_customers(raw.customers, tokenize, min_group_size),
        "orders": lambda: masked_orders(raw.orders, tokenize),
        "sales": lambda: mask_sales(raw.sales, tokenize),
    }
    parallel_map(
        target.spark,
        lambda name: get_shared_table(target, name).replace(mask_functions[name]()),
        mask_functions,
    )


def get_shared_table(target: Warehouse, name: str) -> Table:
    return target.table("silver", f"masked_{name}")


def mask_customers(
    customers: DataFrame, tokenize: Tokenizer, min_group_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    group_key = F.to_json(
        F.struct("country", F.year("signup_date").alias("signup_year"))
    )
    typed_df = CUSTOMERS.typed(customers).select(
        "customer_id", "email", "country", "signup_date", group_key.alias("group")
    )
    group_sizes = materialize(
        typed_df.groupBy("group").agg(
            F.count_distinct("customer_id").alias("group_size")
        )
    )
    meets_min_size = F.col("group_size") >= min_group_size
    return lookup_join(typed_df, group_sizes, "group").select(
        tokenize(F.col("customer_id")).alias("customer_token"),
        tokenize(F.lower(F.trim("email"))).alias("email_token"),
        F.when(meets_min_size, F.col("country")).alias("country"),
        F.when(meets_min_size, F.year("signup_date")).alias("signup_year"),
    )


def masked_orders(orders: DataFrame, tokenize: Tokenizer) -> DataFrame:
    typed_columns = ORDERS.values(orders)
    return orders.select(
        tokenize(F.col("order_id")).alias("order_token"),
        tokenize(typed_columns["customer_id"]).alias("customer_token"),
        typed_columns["order_date"].alias("order_date"),
        "product",
        "quantity",
        typed_columns["price"].alias("price"),
        "order_status",
    )


def mask_sales(sales: DataFrame, tokenize: Tokenizer) -> DataFrame:
    return sales.select(
        tokenize(F.col("sale_id")).alias("sale_token"),
        tokenize(F.col("order_id")).alias("order_token"),
        SALES.values(sales)["sale_date"].alias("sale_date"),
        *("total_amount", "discount", "tax", "final_amount"),
    )


def shared_customer_revenue(target: Warehouse) -> DataFrame:
    """Return each masked customer row with its token's ``sale_rows`` and ``revenue``, using only the shared tables."""
    customers, orders, sales = (
        get_shared_table(target, name).read() for name in TABLE_NAMES
    )
    sale_counts = sales.groupBy("order_token").agg(F.count("*").alias("sale_rows"))
    billed_orders = salted_join(
        orders.select("order_token", "customer_token", "price"),
        sale_counts,
        "order_token",
        "inner",
    )
    customer_totals = billed_orders.groupBy("customer_token").agg(
        F.sum("sale_rows").alias("sale_rows"),
        F.sum(F.col("price") * F.col("sale_rows")).alias("revenue"),
    )
    metric_columns = {
        "sale_rows": or_zero("sale_rows"),
        "revenue": or_zero("revenue").cast(TOTAL_TYPE),
    }
    return salted_join(customers, customer_totals, "customer_token").withColumns(
        metric_columns
    )

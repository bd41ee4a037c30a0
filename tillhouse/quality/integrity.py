"""Cross-table integrity checks: orphan keys, join fan-out, mismatched amounts and unbilled orders."""

from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import ORDERS, SALES, RawTables
from tillhouse.functions.money import (
    MAX_DISCOUNT_RATE,
    TAX_RATE,
    TOTAL_TYPE,
    or_zero,
    order_value,
    total,
)
from tillhouse.functions.parsing import MONEY_TYPE, is_cancelled, parse
from tillhouse.operators.joins import salted_join
from tillhouse.operators.latest import get_latest_typed_rows, recency_key
from tillhouse.operators.ranking import exact_medians
from tillhouse.runtime import materialize

CENT = Decimal("0.01")


def find_orphan_keys(raw: RawTables) -> DataFrame:
    """Return foreign keys with no parent row in any drop. Null keys form one row per relationship."""

    def find_orphans(
        relationship: str, child_df: DataFrame, parent_df: DataFrame, join_key: str
    ) -> DataFrame:
        key_stats = child_df.groupBy(join_key).agg(
            F.count("*").alias("row_count"),
            F.min("load_date").alias("first_load_date"),
            F.max("load_date").alias("last_load_date"),
        )
        return key_stats.join(
            parent_df.select(join_key).distinct(), join_key, "anti"
        ).select(
            F.lit(relationship).alias("link_name"),
            F.col(join_key).cast("string").alias("key_value"),
            *key_stats.columns[1:]
        )

    return find_orphans(
        "order_customer", raw.orders, raw.customers, "customer_id"
    ).unionByName(find_orphans("sale_order", raw.sales, raw.orders, "order_id"))


def compute_join_fanout(raw: RawTables) -> DataFrame:
    """Return orders with multiple fact rows, and their revenue in excess of the latest price.

    Fact rows are counted by multiplying per-key row counts, without building the fact table.
    """
    orders = raw.orders.where(F.col("order_id").isNotNull())
    customer_counts = raw.customers.groupBy("customer_id").agg(
        F.count("*").alias("customer_rows")
    )
    customer_fanout = F.coalesce("customer_rows", F.lit(1))
    order_stats = (
        salted_join(
            orders, customer_counts.where(F.col("customer_rows") > 1), "customer_id"
        )
        .groupBy("order_id")
        .agg(
            F.count("*").alias("order_rows"),
            F.sum(customer_fanout).alias("rows_per_sale"),
            total(parse("price", MONEY_TYPE) * customer_fanout).alias(
                "revenue_per_sale"
            ),
            F.max(recency_key(ORDERS)).alias("latest"),
        )
    )
    sale_counts = raw.sales.groupBy("order_id").agg(F.count("*").alias("sale_rows"))
    fact_revenue = F.col("revenue_per_sale") * F.col("sale_rows")
    fanout_stats = order_stats.join(sale_counts, "order_id").select(
        "order_id",
        "sale_rows",
        "order_rows",
        (F.col("rows_per_sale") * F.col("sale_rows")).alias("fact_rows"),
        fact_revenue.cast(TOTAL_TYPE).alias("fact_revenue"),
        (fact_revenue - or_zero(parse("latest.price", MONEY_TYPE)))
        .cast(TOTAL_TYPE)
        .alias("excess_revenue"),
    )
    return fanout_stats.where(F.col("fact_rows") > 1)


def find_mismatched_sales(sales: DataFrame, orders: DataFrame) -> DataFrame:
    """Return sale rows that violate a pricing rule or do not match their order's latest row.

    Amounts are compared with a one-cent tolerance. A check is null if a required input is missing.
    """

    def is_within_tolerance(actual: Column, expected: Column) -> Column:
        return F.abs(actual - expected) <= F.lit(CENT)

    gross = F.col("total_amount")
    discount = or_zero("discount")
    tax = F.col("tax")
    max_discount = gross * F.lit(MAX_DISCOUNT_RATE) + F.lit(CENT)
    checks = {
        "total_ok": is_within_tolerance(gross, F.col("order_value")),
        "discount_ok": F.when(
            gross.isNotNull(), (discount >= 0) & (discount <= max_discount)
        ),
        "tax_ok": is_within_tolerance(tax, (gross - discount) * F.lit(TAX_RATE)),
        "final_ok": is_within_tolerance(F.col("final_amount"), gross - discount + tax),
        "date_ok": F.col("sale_date") == F.col("order_date"),
    }
    latest_orders = get_latest_typed_rows(orders, ORDERS).select(
        "order_id", "order_date", order_value().alias("order_value")
    )
    joined = salted_join(SALES.typed(sales), latest_orders, "order_id")
    check_results = joined.select(
        "sale_id",
        "order_id",
        "load_date",
        *(check.alias(name) for name, check in checks.items())
    )
    return check_results.where(reduce(or_, (~F.col(name) for name in checks)))


def unbilled_orders(orders: DataFrame, sales: DataFrame) -> DataFrame:
    """Return non-cancelled orders with no matching sale. These never reach the gold tables."""
    max_load_date = orders.agg(F.max("load_date")).scalar()
    unbilled = get_latest_typed_rows(orders, ORDERS).join(
        sales.select("order_id").distinct(), "order_id", "anti"
    )
    return unbilled.where(~is_cancelled()).select(
        "order_id",
        "customer_id",
        "order_date",
        "order_status",
        order_value().cast(TOTAL_TYPE).alias("order_value"),
        F.datediff(max_load_date, "order_date").alias("days_open"),
    )


def price_outliers(orders: DataFrame, factor: int = 2) -> DataFrame:
    """Return orders priced above ``median * factor`` or below ``median / factor``, using exact per-product medians."""
    order_prices = materialize(
        get_latest_typed_rows(orders, ORDERS)
        .select("order_id", "product", "price")
        .dropna()
    )
    medians = exact_medians(order_prices, "price", ["product"])
    joined = salted_join(order_prices, medians, "product", "inner")
    price, median = F.col("price"), F.col("median")
    return joined.where((price > median * factor) | (price * factor < median)).select(
        "order_id",
        "product",
        "price",
        median.cast("double").alias("median_price"),
        F.col("group_size").alias("product_orders"),
    )

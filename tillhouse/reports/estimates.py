"""Sketch-based approximations for aggregates that would otherwise require a full shuffle."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import ORDERS
from tillhouse.functions.dates import month_start
from tillhouse.functions.money import TOTAL_TYPE, or_zero, order_value
from tillhouse.operators.joins import broadcast_if_small, join_null_safe, with_products
from tillhouse.operators.latest import get_latest_typed_rows
from tillhouse.runtime import materialize, union_by_name

# 2^14 registers give a standard error of 0.8% at about 8 kB per daily sketch.
_SKETCH_BITS = 14
# A quantile's rank error is at most the number of values divided by this accuracy.
_QUANTILE_ACCURACY = 1000
_MERGE_TASKS = 500
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_customer_sketches(orders: DataFrame) -> DataFrame:
    """Return the row count and a HyperLogLog sketch of customer IDs for each order date."""
    customer_orders = ORDERS.typed(orders).select("order_date", "customer_id").dropna()
    return customer_orders.groupBy("order_date").agg(
        F.count("*").alias("order_rows"),
        F.hll_sketch_agg("customer_id", _SKETCH_BITS).alias("customers"),
    )


def unique_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per day, per month and overall by merging the daily sketches."""

    def merge_sketches(grain: str, *period_cols: Column) -> DataFrame:
        return sketches.groupBy(
            *(period_col.alias("period_start") for period_col in period_cols)
        ).agg(
            F.lit(grain).alias("grain"),
            or_zero(F.sum("order_rows")).alias("order_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "unique_customers"
            ),
        )

    rollups = [
        merge_sketches("day", F.col("order_date")),
        merge_sketches("month", month_start("order_date")),
        merge_sketches("all"),
    ]
    return union_by_name(rollups).select(
        "grain", "period_start", "order_rows", "unique_customers"
    )


def order_value_quantiles(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of order value (quantity times price) per category and month."""
    latest_orders = (
        get_latest_typed_rows(orders, ORDERS)
        .withColumn("value", order_value())
        .where(F.col("value").isNotNull())
    )
    group_cols = ["category", "order_month"]
    enriched_orders = with_products(latest_orders, products).withColumn(
        "order_month", month_start("order_date")
    )
    order_values = materialize(enriched_orders.select(*group_cols, "value"))
    value_as_double = F.col("value").cast("double")
    approx_quantiles = order_values.groupBy(*group_cols).agg(
        F.percentile_approx(
            value_as_double, list(QUANTILES.values()), _QUANTILE_ACCURACY
        )
    )
    approx_quantiles = broadcast_if_small(
        materialize(approx_quantiles.toDF(*group_cols, "quantiles"))
    )
    # The sketch stores doubles, which lose cent precision on large amounts. Map each estimate back to a source decimal.
    decimal_quantiles = (
        F.min(F.when(value_as_double == F.col("quantiles")[index], F.col("value")))
        .cast(TOTAL_TYPE)
        .alias(name)
        for index, name in enumerate(QUANTILES)
    )
    return (
        join_null_safe(order_values, approx_quantiles, group_cols)
        .groupBy(*group_cols)
        .agg(F.count("*").alias("order_count"), *decimal_quantiles)
    )


def frequent_customers(orders: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find customer IDs with more than ``min_share`` of the order rows, using frequent-items sketches.

    The estimation error is under a quarter of ``min_share``, so a threshold of ``0.75 * min_share``
    gives no false negatives and excludes every ID with less than half of ``min_share``.
    """
    top_k = math.ceil(10 / min_share)
    max_items_tracked = math.ceil(40 / min_share)
    customer_orders = orders.where(F.col("customer_id").isNotNull())
    # Each task builds a sketch. Merge them in groups so that no single task receives them all.
    partial_top_k = customer_orders.groupBy(F.spark_partition_id() % _MERGE_TASKS).agg(
        F.expr(f"approx_top_k(customer_id, {top_k}, {max_items_tracked})").alias("top")
    )
    estimated_counts = (
        partial_top_k.select(F.inline("top").alias("customer_id", "rows"))
        .groupBy("customer_id")
        .agg(F.sum("rows").alias("estimated_rows"))
        .withColumn("total_rows", customer_orders.agg(F.count("*")).scalar())
    )
    return estimated_counts.where(
        F.col("estimated_rows") > 0.75 * min_share * F.col("total_rows")
    )

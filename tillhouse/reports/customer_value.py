"""Customer lifetime value, revenue rankings and RFM scores."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import CUSTOMERS, ORDERS, SALES, RawTables
from tillhouse.functions.dates import year_bounds
from tillhouse.functions.money import lifetime_value, safe_divide, total
from tillhouse.functions.parsing import is_cancelled
from tillhouse.operators.joins import join_null_safe
from tillhouse.operators.latest import get_latest_typed_rows
from tillhouse.operators.ranking import (
    top_per_group,
    value_rank_ranges,
    with_running_totals,
)
from tillhouse.plans.fact import order_count, revenue_or_zero
from tillhouse.runtime import materialize


def net_lifetime_value(raw: RawTables) -> DataFrame:
    """Compute customer lifetime value from deduplicated sales after discount and tax, excluding cancelled orders."""
    order_payments = (
        get_latest_typed_rows(raw.sales, SALES)
        .groupBy("order_id")
        .agg(F.count("*").alias("sales"), F.sum("final_amount").alias("paid"))
    )
    orders = get_latest_typed_rows(raw.orders, ORDERS).where(
        F.col("customer_id").isNotNull() & ~is_cancelled()
    )
    totals = (
        order_payments.join(orders, "order_id")
        .groupBy("customer_id")
        .agg(
            total("paid").alias("net_revenue"),
            F.sum("sales").alias("sale_count"),
            F.count("*").alias("total_orders"),
        )
    )
    customer_names = get_latest_typed_rows(raw.customers, CUSTOMERS).select(
        "customer_id", F.upper("name").alias("customer_name")
    )
    return totals.join(customer_names, "customer_id", "left").select(
        "customer_id",
        "customer_name",
        *totals.columns[1:],
        lifetime_value("net_revenue", "total_orders").alias("clv"),
    )


def revenue_ranking(fact: DataFrame) -> DataFrame:
    """Rank all customers by revenue and compute the cumulative share of total revenue."""
    customers = fact.groupBy("customer_id", "customer_name").agg(
        revenue_or_zero().alias("total_revenue")
    )
    ranked = with_running_totals(
        customers,
        _revenue_sort_order(),
        {"revenue_rank": F.lit(1), "so_far": F.col("total_revenue")},
    )
    return ranked.select(
        *customers.columns,
        "revenue_rank",
        safe_divide("so_far", "so_far_total").alias("cumulative_share"),
    )


def top_customers_by_country(fact: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` customers by revenue in each country, with their share of its revenue."""
    customers = materialize(
        fact.groupBy("country", "customer_id", "customer_name").agg(
            revenue_or_zero().alias("total_revenue"),
            order_count().alias("total_orders"),
        )
    )
    top_customers = top_per_group(
        customers, "country_rank", _revenue_sort_order(), ["country"], k
    )
    country_totals = customers.groupBy("country").agg(
        F.sum("total_revenue").alias("country_revenue")
    )
    return join_null_safe(top_customers, country_totals, ["country"]).select(
        "country",
        "country_rank",
        *customers.columns[1:],
        safe_divide("total_revenue", "country_revenue").alias("country_share"),
    )


def rfm_measures(orders: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Compute days since the last order, order count and revenue per customer over an inclusive date range."""
    period_orders = get_latest_typed_rows(orders, ORDERS).where(
        F.col("customer_id").isNotNull()
        & F.col("order_date").between(start_date, end_date)
    )
    return period_orders.groupBy("customer_id").agg(
        F.datediff(F.lit(end_date), F.max("order_date")).alias("recency_days"),
        F.count("*").alias("order_count"),
        total("price").alias("revenue"),
    )


def rfm_scores(orders: DataFrame, year: int) -> DataFrame:
    """Score recency, frequency and revenue from 1 to 5, based on the share of customers who rank lower.

    Ties receive the same score. Scoring only needs the four quintile boundaries of each measure,
    which are computed exactly without ranking individual customers.
    """
    customers = materialize(rfm_measures(orders, *year_bounds(year)))
    measure_exprs = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("order_count"),
        "m_score": F.col("revenue"),
    }
    measure_values = customers.withColumns(measure_exprs).unpivot(
        [], list(measure_exprs), "score", "value"
    )

    # Customers above a value gain one point for each quintile boundary that falls on it.
    score_increment = F.expr(
        "5 * last_place div group_size - 5 * (first_place - 1) div group_size"
    )
    thresholds = value_rank_ranges(measure_values, "value", ["score"]).select(
        "score", "value", score_increment.alias("gain")
    )

    scores = dict.fromkeys(measure_exprs, F.lit(1))
    for threshold in thresholds.where(F.col("gain") > 0).collect():
        scores[threshold.score] += F.when(
            measure_exprs[threshold.score] > threshold.value, threshold.gain
        ).otherwise(0)
    return customers.withColumns(scores)


def _revenue_sort_order() -> list[Column]:
    return [
        F.desc("total_revenue"),
        F.asc_nulls_last("customer_id"),
        F.asc_nulls_last("customer_name"),
    ]

"""Customer activity reports: cohort retention, monthly flow, purchase gaps and time to first order.

Each customer's orders are aggregated into a set of days or months before the shuffle. The set's size
is bounded by the date range, regardless of how many orders the customer has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.entities import CUSTOMERS, ORDERS
from tillhouse.functions.arrays import array_median, adjacent_pairs
from tillhouse.functions.dates import month_start, year_bounds
from tillhouse.functions.money import or_zero


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    active_months = _collect_active_periods(orders, month_start("order_date")).select(
        F.col("periods")[0].alias("cohort_month"), F.explode("periods").alias("month")
    )
    months_since = F.months_between("month", "cohort_month").cast("int")
    cohort_counts = active_months.groupBy(
        "cohort_month", months_since.alias("months_since")
    ).agg(F.count("*").alias("active_customers"))
    # Every customer is active in their first month, so the maximum active count is the cohort size.
    with_cohort_size = cohort_counts.withColumn(
        "cohort_size",
        F.max("active_customers").over(Window.partitionBy("cohort_month")),
    )
    return with_cohort_size.withColumn(
        "retention", F.col("active_customers") / F.col("cohort_size")
    )


def monthly_flow(orders: DataFrame, year: int) -> DataFrame:
    """Count each month's new, retained and returning customers, and those who lapsed since the previous month."""
    start_date, end_date = year_bounds(year)
    months = F.explode(
        F.sequence(F.lit(start_date), F.lit(end_date), F.expr("interval 1 month"))
    ).alias("order_month")
    month = F.col("order_month")
    periods = F.col("periods")
    is_active = F.array_contains(periods, month)
    was_active = F.array_contains(periods, F.add_months(month, -1))
    is_new = periods[0] == month
    segments = {
        "active_customers": is_active,
        "new_customers": is_new,
        "retained_customers": is_active & was_active,
        "returning_customers": is_active & ~was_active & ~is_new,
        "lapsed_customers": was_active & ~is_active,
    }
    counts = (
        _collect_active_periods(orders, month_start("order_date"))
        .select("periods", months)
        .groupBy("order_month")
        .agg(
            *(F.count_if(condition).alias(name) for name, condition in segments.items())
        )
    )
    month_spine = orders.sparkSession.range(1).select(months)
    return month_spine.join(counts, "order_month", "left").withColumns(
        {name: or_zero(name) for name in segments}
    )


def purchase_gaps(orders: DataFrame) -> DataFrame:
    """Summarize the days between consecutive order dates for each customer with at least two distinct dates."""
    repeat_customers = _collect_active_periods(orders, F.col("order_date")).where(
        F.size("periods") > 1
    )
    gaps = F.transform(
        adjacent_pairs(F.col("periods")),
        lambda pair: F.datediff(pair.later, pair.earlier),
    )
    return repeat_customers.withColumn("gaps", gaps).select(
        "customer_id",
        F.size("periods").cast("bigint").alias("order_days"),
        F.array_max("periods").alias("last_order_date"),
        F.array_min("gaps").alias("min_gap"),
        F.array_max("gaps").alias("max_gap"),
        (
            F.datediff(F.array_max("periods"), F.array_min("periods")) / F.size("gaps")
        ).alias("mean_gap"),
        array_median(F.col("gaps")).alias("median_gap"),
    )


def signup_conversion(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Count customers per signup month who first ordered within 30 days, later, before signup or never."""

    def get_earliest_dates(df: DataFrame, date_col: str) -> DataFrame:
        return (
            df.select("customer_id", date_col)
            .groupBy("customer_id")
            .agg(F.min(date_col).alias(date_col))
            .dropna()
        )

    signups = get_earliest_dates(CUSTOMERS.typed(customers), "signup_date")
    first_orders = get_earliest_dates(ORDERS.typed(orders), "order_date")
    days_to_first_order = F.datediff("order_date", "signup_date")
    signup_cohorts = signups.join(first_orders, "customer_id", "left").groupBy(
        month_start("signup_date").alias("signup_month")
    )
    return signup_cohorts.agg(
        F.count("*").alias("customer_count"),
        F.count_if(days_to_first_order.isNull()).alias("never_ordered"),
        F.count_if(days_to_first_order < 0).alias("before_signup"),
        F.count_if(days_to_first_order.between(0, 30)).alias("within_30_days"),
        F.count_if(days_to_first_order > 30).alias("after_30_days"),
    ).withColumn("conversion_rate", F.col("within_30_days") / F.col("customer_count"))


def _collect_active_periods(orders: DataFrame, period: Column) -> DataFrame:
    """Collect the sorted, distinct ``periods`` in which each customer has an order row of any status."""
    customer_orders = ORDERS.typed(orders).where(F.col("customer_id").isNotNull())
    customer_periods = customer_orders.groupBy("customer_id").agg(
        F.sort_array(F.collect_set(period)).alias("periods")
    )
    return customer_periods.where(F.size("periods") > 0)

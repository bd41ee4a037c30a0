"""Forecast each category's daily revenue from its recent level, weekly seasonality and shop-wide growth.

All estimates use medians, so the forecast is robust to outliers such as promotion days and outages.
"""

from datetime import date, timedelta
from statistics import median

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import ORDERS
from tillhouse.functions.money import or_zero
from tillhouse.reports.revenue import BASELINE_WEEKS, daily_category_revenue
from tillhouse.runtime import materialize

# Cap on the absolute daily growth rate. Any excess is treated as a level shift and is not extrapolated.
_MAX_GROWTH = 0.003


def forecast_daily_revenue(
    orders: DataFrame, products: DataFrame, cutoff: date, horizon_days: int = 28
) -> DataFrame:
    """Return forecast and actual revenue per category for the days after ``cutoff``.

    ``baseline_revenue`` is the category's median for the same weekday over the last eight weeks, which is noisy.
    The forecast averages it with the category's level over that whole window times the shop-wide
    weekly seasonality, then extrapolates at the shop's growth rate. Once orders are aggregated
    by category and day, the size of every group is bounded by the length of the history.
    """
    earliest = ORDERS.typed(orders).agg(F.min("order_date")).first()[0] or cutoff
    start = min(earliest, cutoff - timedelta(weeks=BASELINE_WEEKS))
    end = cutoff + timedelta(days=horizon_days)
    age = F.datediff(F.lit(cutoff), "order_date")
    daily_revenue = materialize(
        daily_category_revenue(orders, products, start, end).withColumn("age", age)
    )
    revenue = F.col("revenue").cast("double")
    weekday = F.pmod("age", F.lit(7))
    history = daily_revenue.where(F.col("age") >= 0)
    daily_totals = history.groupBy("age").agg(
        F.sum("revenue").cast("double").alias("revenue")
    )
    seasonality, growth = _estimate_shop_trend(
        dict(daily_totals.where("revenue > 0").collect())
    )

    weekday_weight = F.get(F.lit(seasonality), weekday)
    window_days = 7 * BASELINE_WEEKS
    levels = (
        history.where(F.col("age") < window_days)
        .groupBy("category")
        .agg(
            or_zero(F.median(F.try_divide(revenue, weekday_weight))).alias("level"),
            F.array(
                *(F.median(F.when(weekday == day, revenue)) for day in range(7))
            ).alias("baselines"),
        )
    )
    baseline = F.get("baselines", weekday)
    forecast = (
        (baseline + F.col("level") * weekday_weight)
        / 2
        * F.pow(1 + growth, window_days / 2 - F.col("age"))
    )
    return (
        daily_revenue.where(F.col("age") < 0)
        .join(levels, "category")
        .select(
            "category",
            "order_date",
            F.col("revenue").alias("actual_revenue"),
            F.greatest(forecast, F.lit(0.0)).alias("forecast_revenue"),
            baseline.alias("baseline_revenue"),
        )
    )


def forecast_quality(forecasts: DataFrame) -> DataFrame:
    """Compute the total absolute error of the forecast and the baseline over the held-out days."""
    actual = F.col("actual_revenue").cast("double")
    return forecasts.agg(
        F.sum(F.abs(F.col("forecast_revenue") - actual)).alias("absolute_error"),
        F.sum(F.abs(F.col("baseline_revenue") - actual)).alias(
            "baseline_absolute_error"
        ),
    )


def _estimate_shop_trend(revenue_by_age: dict[int, float]) -> tuple[list[float], float]:
    """Return the shop's median revenue per weekday (indexed backward from the cutoff) and its daily growth rate.

    Uses all days with revenue. Growth is estimated by pairing each day in the later half of a weekday's
    history with the corresponding day in the earlier half.
    """
    seasonality, growth_rates = [], []
    for weekday in range(7):
        days = sorted(
            (age, revenue)
            for age, revenue in revenue_by_age.items()
            if age % 7 == weekday
        )
        seasonality.append(median([revenue for _, revenue in days] or [0.0]))
        pairs = zip(days, days[(len(days) + 1) // 2 :])
        growth_rates += [
            (later / earlier) ** (1 / (earlier_age - later_age)) - 1
            for (later_age, later), (earlier_age, earlier) in pairs
        ]
    return seasonality, max(
        -_MAX_GROWTH, min(_MAX_GROWTH, median(growth_rates or [0.0]))
    )

"""Predict each customer's churn and revenue for the next quarter.

Both models are trained on customer features as of one quarter before the cutoff, with labels from
the quarter that followed. They then score the same features computed as of the cutoff.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import ORDERS
from tillhouse.functions.money import safe_divide, total
from tillhouse.models.regression import (
    fit_logistic,
    fit_rate_factor,
    probability,
    rank_correlation,
    compute_roc_auc,
    squared_error,
)
from tillhouse.operators.latest import get_latest_typed_rows
from tillhouse.runtime import parallel_map, materialize, union_by_name

QUARTER_DAYS = 92

# Prior weights, in days and orders of extra history, that smooth a new customer's order rate and mean price.
_PRIOR_DAYS = 60
_PRIOR_ORDERS = 5
# The model is trained on typical customers. At this many orders, an account's own order rate gets equal weight.
_ORDERS_TO_TRUST = 300


def predict_churn(orders: DataFrame, cutoff: date) -> DataFrame:
    """Predict the probability of no order next quarter, for customers with a year-to-date order as of ``cutoff``."""
    training, customers = _build_snapshots(orders, cutoff)
    features = {
        "pace": F.log(_lifetime_order_rate()),
        "overdue": _log_missed_orders(),
        "last_month": F.log1p("orders_30d"),
        "last_quarter": F.log1p("orders_90d"),
        "recency": F.log1p("recency_days"),
    }
    churned = F.col("next_orders") == 0
    churn_prob = probability(fit_logistic(training, features, churned).score(features))
    return customers.select(
        "customer_id",
        "recency_days",
        churned.alias("churned"),
        churn_prob.alias("churn_probability"),
    )


def churn_quality(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC and mean squared error on the held-out quarter, with recency-only and best-constant baselines."""
    errors = predictions.agg(
        F.count("*").alias("customers"),
        squared_error(F.col("churn_probability"), F.col("churned")).alias(
            "squared_error"
        ),
        F.var_pop(F.col("churned").cast("double")).alias("constant_squared_error"),
    )
    metrics = union_by_name(
        [
            errors,
            compute_roc_auc(
                predictions, "churned", "churn_probability", "recency_days"
            ),
        ]
    )
    return metrics.agg(*(F.max(name).alias(name) for name in metrics.columns))


def forecast_revenue(orders: DataFrame, cutoff: date) -> DataFrame:
    """Forecast next quarter's revenue as expected orders times expected unit price.

    Covers the same customers as ``predict_churn``.
    """
    training, customers = _build_snapshots(orders, cutoff)
    features = {
        "overdue": _log_missed_orders(),
        "little_history": F.pow("orders", -0.5),
        "slowdown": F.log(_lifetime_order_rate() / _recent_order_rate()),
    }
    model = fit_rate_factor(
        training, features, F.col("next_orders"), _recent_order_rate()
    )
    mean_price = (
        customers.agg(safe_divide(F.sum("revenue"), F.sum("priced_orders"))).first()[0]
        or 0.0
    )
    price = safe_divide(
        F.col("revenue") + _PRIOR_ORDERS * mean_price,
        F.col("priced_orders") + _PRIOR_ORDERS,
    )
    correction = F.exp(
        model.score(features) * _ORDERS_TO_TRUST / (F.col("orders") + _ORDERS_TO_TRUST)
    )
    return customers.select(
        "customer_id",
        F.col("revenue").alias("past_revenue"),
        F.col("next_revenue").alias("actual_revenue"),
        (correction * _recent_order_rate() * F.greatest(price, F.lit(0.0))).alias(
            "predicted_revenue"
        ),
    )


def revenue_quality(forecasts: DataFrame, cutoff: date) -> DataFrame:
    """Compute rank correlation and MAE on the held-out quarter, with average past quarterly revenue as the baseline."""
    model_corr, baseline_corr = parallel_map(
        forecasts.sparkSession,
        lambda prediction_col: rank_correlation(
            forecasts, prediction_col, "actual_revenue"
        ),
        ("predicted_revenue", "past_revenue"),
    )
    actual = F.col("actual_revenue").cast("double")
    return forecasts.agg(
        F.count("*").alias("customers"),
        F.lit(model_corr).cast("double").alias("rank_correlation"),
        F.lit(baseline_corr).cast("double").alias("baseline_rank_correlation"),
        F.avg(F.abs(F.col("predicted_revenue") - actual)).alias("absolute_error"),
        F.avg(F.abs(F.col("past_revenue") * 3 / cutoff.month - actual)).alias(
            "baseline_absolute_error"
        ),
        safe_divide(F.sum("predicted_revenue"), F.sum(actual)).alias(
            "predicted_to_actual"
        ),
    )


def _build_snapshots(orders: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Build customer snapshots as of a quarter before the cutoff and as of the cutoff, with next-quarter labels."""
    training_date = cutoff - timedelta(days=QUARTER_DAYS)
    customer_orders = get_latest_typed_rows(orders, ORDERS).where(
        F.col("customer_id").isNotNull()
        & (F.col("order_date") >= date(cutoff.year, 1, 1))
    )
    age = F.datediff("as_of", "order_date")
    is_past = age >= 0
    is_next_quarter = age.between(-QUARTER_DAYS, -1)
    snapshots = materialize(
        customer_orders.withColumn(
            "as_of", F.explode(F.array(F.lit(training_date), F.lit(cutoff)))
        )
        .groupBy("customer_id", "as_of")
        .agg(
            F.count_if(is_past).alias("orders"),
            F.min(F.when(is_past, age)).alias("recency_days"),
            F.max(F.when(is_past, age)).alias("tenure_days"),
            *(
                F.sum(F.when(is_past, F.exp(-age / days))).alias(f"orders_{days}d")
                for days in (30, 90)
            ),
            F.count(F.when(is_past, F.col("price"))).alias("priced_orders"),
            total(F.when(is_past, F.col("price"))).alias("revenue"),
            F.count_if(is_next_quarter).alias("next_orders"),
            total(F.when(is_next_quarter, F.col("price"))).alias("next_revenue"),
        )
        .where(F.col("orders") > 0)
    )
    return snapshots.where(F.col("as_of") == training_date), snapshots.where(
        F.col("as_of") == cutoff
    )


def _lifetime_order_rate() -> Column:
    """Return the smoothed number of orders per quarter since the customer's first order."""
    return F.col("orders") / (F.col("tenure_days") + _PRIOR_DAYS) * QUARTER_DAYS


def _recent_order_rate() -> Column:
    """Return orders per quarter, weighted by exponential decay with a 90-day time constant."""
    exposure = 90 * (1 - F.exp(-(F.col("tenure_days") + 1) / 90))
    prior_exposure = _PRIOR_DAYS / F.col("orders")
    return (F.col("orders_90d") + 0.5) / (exposure + prior_exposure) * QUARTER_DAYS


def _log_missed_orders() -> Column:
    """Return log1p of the number of orders expected since the customer's last order, at their historical rate."""
    active_days = F.col("tenure_days") - F.col("recency_days") + _PRIOR_DAYS
    return F.log1p(F.col("recency_days") * F.col("orders") / active_days)

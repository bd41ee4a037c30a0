"""Train each predictive model, and write its predictions and holdout metrics to the gold layer."""

import logging
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.models import (
    cancellations,
    daily_forecast,
    next_quarter,
    recommendations,
)
from tillhouse.reports.products import get_purchases
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def publish_churn(warehouse: Warehouse, orders: DataFrame, cutoff: date) -> DataFrame:
    predictions = next_quarter.predict_churn(orders, cutoff)
    return _publish(
        warehouse, "churn_prediction", predictions, next_quarter.churn_quality
    )


def publish_clv_forecast(
    warehouse: Warehouse, orders: DataFrame, cutoff: date
) -> DataFrame:
    forecasts = next_quarter.forecast_revenue(orders, cutoff)
    return _publish(
        warehouse,
        "clv_forecast",
        forecasts,
        partial(next_quarter.revenue_quality, cutoff=cutoff),
    )


def publish_recommendations(
    warehouse: Warehouse, orders: DataFrame, products: DataFrame, cutoff: date
) -> DataFrame:
    customers = recommendations.split_purchases(get_purchases(orders, products), cutoff)
    predictions = recommendations.recommend(customers, products)
    evaluate = partial(recommendations.hit_rates, customers, products)
    return _publish(warehouse, "product_recommendations", predictions, evaluate)


def publish_daily_forecast(
    warehouse: Warehouse, orders: DataFrame, products: DataFrame, cutoff: date
) -> DataFrame:
    forecasts = daily_forecast.forecast_daily_revenue(orders, products, cutoff)
    return _publish(
        warehouse, "daily_revenue_forecast", forecasts, daily_forecast.forecast_quality
    )


def publish_cancellation_risk(
    warehouse: Warehouse, orders: DataFrame, products: DataFrame, cutoff: date
) -> DataFrame:
    predictions = cancellations.predict_cancellations(orders, products, cutoff)
    return _publish(
        warehouse,
        "order_cancellation_risk",
        predictions,
        cancellations.cancellation_quality,
    )


def _publish(
    warehouse: Warehouse,
    name: str,
    predictions: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Overwrite ``gold.{name}`` and its one-row ``gold.{name}_quality`` table, and return the stored predictions."""
    table = warehouse.table("gold", name)
    quality_table = warehouse.table("gold", f"{name}_quality")
    table.replace(predictions)
    quality_table.replace(evaluate(table.read()))
    if log.isEnabledFor(logging.INFO):
        log.info("%s on held-out data: %s", name, quality_table.read().first().asDict())
    return table.read()

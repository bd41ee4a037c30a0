"""Run the models on an export folder. Predictions and quality metrics are written to a scratch warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import publish
from tillhouse.models.discounts import discount_effects, offer_effects
from tillhouse.models.segments import segment_customers
from tillhouse.models.unusual_orders import review_yield, score_orders
from tillhouse.periods import FORECAST_CUTOFF, REPORT_YEAR, TRAINING_CUTOFF
from tillhouse.sources.export import Export
from tillhouse.sources.warehouse import Warehouse


def customer_segments(
    spark: SparkSession, folder: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Group customers into five segments by recency, order count and revenue (RFM)."""
    return segment_customers(Export(spark, folder).orders, year)


def churn_prediction(
    spark: SparkSession, folder: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return each customer's probability of placing no order next quarter, with the actual outcome."""
    return publish.publish_churn(
        Warehouse.scratch(spark), Export(spark, folder).orders, cutoff
    )


def clv_forecast(
    spark: SparkSession, folder: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return each customer's predicted and actual revenue for the next quarter."""
    return publish.publish_clv_forecast(
        Warehouse.scratch(spark), Export(spark, folder).orders, cutoff
    )


def product_recommendations(
    spark: SparkSession, folder: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend five products that each customer has not yet bought, based on other customers' co-purchases."""
    export = Export(spark, folder)
    return publish.publish_recommendations(
        Warehouse.scratch(spark), export.orders, export.products, cutoff
    )


def daily_revenue_forecast(
    spark: SparkSession, folder: str, cutoff: date = FORECAST_CUTOFF
) -> DataFrame:
    """Return four weeks of forecast and actual daily revenue per category."""
    export = Export(spark, folder)
    forecasts = publish.publish_daily_forecast(
        Warehouse.scratch(spark), export.orders, export.products, cutoff
    )
    return forecasts.drop("baseline_revenue")


def order_cancellation_risk(
    spark: SparkSession, folder: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return each new order's cancellation probability, with the actual outcome."""
    export = Export(spark, folder)
    predictions = publish.publish_cancellation_risk(
        Warehouse.scratch(spark), export.orders, export.products, cutoff
    )
    return predictions.drop("baseline_probability")


def discount_demand_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each product's lift in units from a 10% discount, and whether it breaks even."""
    export = Export(spark, folder)
    return discount_effects(export.sales, export.orders, export.products)


def offer_discount_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each product's causal lift in units per mailed offer from a 10% discount, and whether it breaks even."""
    export = Export(spark, folder)
    return offer_effects(export.offers, export.products)


def fraud_review_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much reported fraud a review of the most anomalous orders would catch at each score threshold."""
    export = Export(spark, folder)
    return review_yield(score_orders(export.raw), export.fraud_reports)


def unusual_order_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute anomaly scores for each order's price, quantity, discount and timing, for fraud review."""
    return score_orders(Export(spark, folder).raw)

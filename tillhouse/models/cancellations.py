"""Predict which new orders will be cancelled. The gold layer counts them as revenue, so this is revenue at risk."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import ORDERS, PRICE_RANGE, QUANTITY_RANGE
from tillhouse.functions.money import or_zero
from tillhouse.functions.parsing import is_cancelled
from tillhouse.models.regression import fit_logistic, probability, squared_error
from tillhouse.operators.joins import salted_join, with_products
from tillhouse.operators.latest import get_latest_typed_rows
from tillhouse.runtime import materialize

# Pseudocount added to a customer's observed and expected cancellations to shrink their ratio toward 1.
_PRIOR_CANCELLATIONS = 2.5


def predict_cancellations(
    orders: DataFrame, products: DataFrame, cutoff: date
) -> DataFrame:
    """Predict the cancellation probability of each order dated after ``cutoff``, training on earlier orders.

    A logistic regression on price, quantity and category gives the odds, which are then scaled by
    the customer's smoothed ratio of observed to expected cancellations. ``baseline_probability`` is
    the cancellation rate of the training orders.
    """
    labeled = (
        get_latest_typed_rows(orders, ORDERS)
        .where(F.col("order_date").isNotNull())
        .withColumn("cancelled", is_cancelled())
    )
    enriched = materialize(
        with_products(labeled, products).drop(
            "product", "product_id", "order_status", "load_date"
        )
    )
    training = enriched.where(F.col("order_date") <= cutoff)
    holdout = enriched.where(F.col("order_date") > cutoff)

    categories = sorted(
        row.category for row in products.select("category").distinct().collect()
    )
    features = {
        "price": _centered_clipped_log("price", *PRICE_RANGE),
        "quantity": _centered_clipped_log("quantity", *QUANTITY_RANGE),
    }
    for index, category in enumerate(categories):
        features[f"category_{index}"] = (
            F.col("category").eqNullSafe(category).cast("double")
        )
    log_odds = fit_logistic(training, features, F.col("cancelled")).score(features)

    observed = F.count_if(F.col("cancelled"))
    expected = F.sum(probability(log_odds))
    customer_offsets = training.groupBy("customer_id").agg(
        F.log(
            (observed + _PRIOR_CANCELLATIONS) / (expected + _PRIOR_CANCELLATIONS)
        ).alias("record")
    )
    base_rate = training.agg(F.avg(F.col("cancelled").cast("double"))).scalar()
    return salted_join(holdout, customer_offsets, "customer_id").select(
        "order_id",
        "cancelled",
        probability(log_odds + or_zero("record")).alias("cancel_probability"),
        base_rate.alias("baseline_probability"),
    )


def cancellation_quality(predictions: DataFrame) -> DataFrame:
    """Compute the mean squared error (Brier score) of the model and the baseline on the held-out orders."""
    return predictions.agg(
        F.count("*").alias("orders"),
        squared_error(F.col("cancel_probability"), F.col("cancelled")).alias(
            "squared_error"
        ),
        squared_error(F.col("baseline_probability"), F.col("cancelled")).alias(
            "baseline_squared_error"
        ),
    )


def _centered_clipped_log(column: str, low: int, high: int) -> Column:
    """Clip a column to ``[low, high]`` and return its log, centered on the bounds' geometric mean. Nulls map to 0."""
    clipped = (
        F.when(F.col(column) < low, low)
        .when(F.col(column) > high, high)
        .otherwise(F.col(column))
    )
    return or_zero(F.log(clipped / (low * high) ** 0.5))

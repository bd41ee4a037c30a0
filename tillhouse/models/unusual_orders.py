"""Anomaly scoring of orders against customer and product baselines, for fraud review."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.entities import CUSTOMERS, ORDERS, SALES, RawTables
from tillhouse.functions.money import TOTAL_TYPE, order_value, safe_divide, total
from tillhouse.operators.joins import (
    broadcast_if_small,
    hot_keys_by_column,
    salted_join,
)
from tillhouse.operators.latest import get_latest_typed_rows
from tillhouse.operators.ranking import with_running_totals
from tillhouse.runtime import materialize

# Prior weight that shrinks a product's baselines toward the shop's. The product's weight is its order count squared.
_PRIOR_PRODUCT_WEIGHT = 4
# Pseudo-count of orders that smooths a customer's mean quantity toward the product baseline.
_PRIOR_ORDERS = 3
# Minimum standard deviations: 2% in price, half a unit, two percentage points of discount.
_MIN_SPREAD = {"log_price": 0.02, "quantity": 0.5, "discount_rate": 0.02}
# Minimum timing score for an order dated before the account's signup, in standard deviations.
_BEFORE_SIGNUP_SCORE = 2.0
_MAX_SCORE_BAND = 10.0


def score_orders(raw: RawTables) -> DataFrame:
    """Return each order with four anomaly signals as z-scores, their combined ``score`` and the strongest as ``reason``.

    - price: the deviation from the product's median price, on a log scale;
    - quantity: the deviation from the quantity expected from the customer's other orders and the product;
    - discount: how far the rate exceeds the product's baseline or, if negative, falls below it;
    - timing: more orders that day than expected from the account's volume and the shop's traffic, or an
      order before signup.

    A signal is 0 if its inputs are missing. Guest accounts and sale days are compared with their own baselines.
    """
    orders = materialize(_build_order_facts(raw))
    hot = hot_keys_by_column(
        orders.select("*", _account_day_key()), "product", "customer_id", "account_day"
    )
    product_baselines = materialize(_compute_product_baselines(orders))
    shop_baselines = _compute_shop_baselines(product_baselines)
    dated_orders = orders.where(F.col("order_date").isNotNull())
    traffic = dated_orders.groupBy("order_date").agg(
        (F.count("*") / max(dated_orders.count(), 1)).alias("day_share")
    )

    account_days = materialize(_aggregate_account_days(orders))
    enriched = salted_join(
        orders, product_baselines, "product", hot_left=hot["product"]
    )
    enriched = salted_join(
        enriched,
        _aggregate_accounts(account_days, raw.customers),
        "customer_id",
        hot_left=hot["customer_id"],
    )
    day_counts = account_days.select(
        _account_day_key(), F.col("orders").alias("orders_that_day")
    ).dropna()
    enriched = salted_join(
        enriched.select("*", _account_day_key()),
        day_counts,
        "account_day",
        hot_left=hot["account_day"],
    )
    enriched = enriched.join(broadcast_if_small(traffic), "order_date", "left")

    def smoothed_stat(stat: str, name: str) -> Column:
        prior = F.lit(shop_baselines[f"{stat}_{name}"])
        weight = F.pow(f"orders_with_{name}", 2)
        product_weight = weight / (weight + _PRIOR_PRODUCT_WEIGHT)
        return F.coalesce(
            product_weight * F.col(f"{stat}_{name}") + (1 - product_weight) * prior,
            prior,
        )

    def baseline(name: str) -> Column:
        return smoothed_stat("usual", name)

    def z_score(name: str, expected: Column) -> Column:
        return (F.col(name) - expected) / F.greatest(
            smoothed_stat("spread", name), F.lit(_MIN_SPREAD[name])
        )

    # Use a leave-one-out mean so that an outlier does not shift its own baseline.
    expected_quantity = F.try_divide(
        F.col("account_units")
        - F.col("quantity")
        + _PRIOR_ORDERS * baseline("quantity"),
        F.col("account_counted") - 1 + _PRIOR_ORDERS,
    )
    discount_z = z_score("discount_rate", baseline("discount_rate"))
    other_daily_orders = F.col("orders_that_day") - 1
    expected_daily_orders = (F.col("account_dated") - 1) * F.col("day_share")
    # The Anscombe transform stabilizes the variance of a Poisson count.
    burst_z = 2 * (
        F.sqrt(other_daily_orders + 0.375) - F.sqrt(expected_daily_orders + 0.375)
    )
    signals = {
        "price": F.abs(z_score("log_price", baseline("log_price"))),
        "quantity": F.abs(
            z_score("quantity", F.coalesce(expected_quantity, baseline("quantity")))
        ),
        "discount": F.when(F.col("discount_rate") < 0, -discount_z).otherwise(
            discount_z
        ),
        "timing": F.greatest(
            burst_z,
            F.when(F.col("order_date") < F.col("signup_date"), _BEFORE_SIGNUP_SCORE),
        ),
    }
    scored = enriched.select(
        "order_id",
        "customer_id",
        "product",
        "order_date",
        order_value().cast(TOTAL_TYPE).alias("order_value"),
        *(
            F.greatest(signal, F.lit(0.0)).alias(f"{name}_score")
            for name, signal in signals.items()
        ),
    )
    signal_structs = (
        F.struct(F.col(f"{name}_score").alias("size"), F.lit(name).alias("name"))
        for name in signals
    )
    top_signal = F.greatest(*signal_structs)
    return scored.withColumns(
        {
            "score": F.sqrt(sum(F.pow(f"{name}_score", 2) for name in signals)),
            "reason": F.when(top_signal["size"] > 0, top_signal["name"]),
        }
    )


def review_yield(scores: DataFrame, fraud_reports: DataFrame) -> DataFrame:
    """Compute precision, recall and lift against reported fraud, at score thresholds in steps of 0.5."""
    reported = fraud_reports.select("order_id", F.lit(1).alias("reported")).distinct()
    threshold = (F.floor(F.least("score", F.lit(_MAX_SCORE_BAND)) * 2) / 2).alias(
        "least_score"
    )
    bands = scores.join(reported, "order_id", "left").groupBy(threshold)
    band_counts = bands.agg(
        F.count("*").alias("orders"), F.count("reported").alias("frauds")
    )
    amounts = {"reviewed": F.col("orders"), "caught": F.col("frauds")}
    totals = with_running_totals(
        materialize(band_counts), [F.desc("least_score")], amounts
    )
    precision = safe_divide("caught", "reviewed")
    base_rate = safe_divide("caught_total", "reviewed_total")
    return totals.select(
        *("least_score", "reviewed", "caught"),
        precision.alias("precision"),
        safe_divide("caught", "caught_total").alias("recall"),
        F.try_divide(precision, base_rate).alias("lift"),
    )


def _build_order_facts(raw: RawTables) -> DataFrame:
    """The latest row of each order, with the discount rate over its sales. Refunds are left out."""
    charges = get_latest_typed_rows(raw.sales, SALES).where(F.col("total_amount") > 0)
    rates = charges.groupBy("order_id").agg(
        safe_divide(total("discount"), total("total_amount")).alias("discount_rate")
    )
    # Clamp prices to at least one cent so that the log is defined for zero and negative values.
    log_price = F.when(
        F.col("price").isNotNull(),
        F.log(F.greatest(F.col("price").cast("double"), F.lit(0.01))),
    )
    orders = get_latest_typed_rows(raw.orders, ORDERS).drop("order_status", "load_date")
    return orders.join(rates, "order_id", "left").withColumn("log_price", log_price)


def _compute_product_baselines(orders: DataFrame) -> DataFrame:
    """Compute the median (``usual``) and robust standard deviation (``spread``) of each measure per product."""
    agg_exprs = []
    for name in _MIN_SPREAD:
        median, spread = _robust_centre_and_spread(name)
        order_count = F.count(name).alias(f"orders_with_{name}")
        agg_exprs += [
            median.alias(f"usual_{name}"),
            spread.alias(f"spread_{name}"),
            order_count,
        ]
    return orders.groupBy("product").agg(*agg_exprs)


def _compute_shop_baselines(products: DataFrame) -> Row:
    """Compute the median baselines across products, with a spread combining within- and between-product variation."""
    agg_exprs = []
    for name in _MIN_SPREAD:
        (median, between), (within, _) = _robust_centre_and_spread(
            f"usual_{name}"
        ), _robust_centre_and_spread(f"spread_{name}")
        agg_exprs += [
            median.alias(f"usual_{name}"),
            F.hypot(between, within).alias(f"spread_{name}"),
        ]
    return products.agg(*agg_exprs).first()


def _robust_centre_and_spread(column: str) -> tuple[Column, Column]:
    """Estimate a group's median and standard deviation from quantiles, which are robust to outliers."""
    # In a normal distribution, the 16th and 84th percentiles lie one standard deviation from the median.
    quantiles = F.percentile_approx(
        F.col(column).cast("double"), [0.16, 0.5, 0.84], 500
    )
    return quantiles[1], (quantiles[2] - quantiles[0]) / 2


def _account_day_key() -> Column:
    """Build a composite join key from order date and customer id; null if either is null."""
    return F.concat(
        F.col("order_date").cast("string"), F.col("customer_id").cast("string")
    ).alias("account_day")


def _aggregate_account_days(orders: DataFrame) -> DataFrame:
    return (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "order_date")
        .agg(
            F.count("*").alias("orders"),
            F.sum("quantity").alias("units"),
            F.count("quantity").alias("counted"),
        )
    )


def _aggregate_accounts(account_days: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each customer's total units, order counts and signup date."""
    has_date = F.col("order_date").isNotNull()
    accounts = account_days.groupBy("customer_id").agg(
        F.sum("units").alias("account_units"),
        F.sum("counted").alias("account_counted"),
        F.sum(F.when(has_date, F.col("orders"))).alias("account_dated"),
    )
    signups = (
        CUSTOMERS.typed(customers)
        .groupBy("customer_id")
        .agg(F.min("signup_date").alias("signup_date"))
    )
    return accounts.join(signups, "customer_id", "left")

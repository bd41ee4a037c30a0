"""Estimate the demand lift from a discount, and whether the discount breaks even."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import QUANTITY_RANGE
from tillhouse.functions.money import or_zero, safe_divide, total
from tillhouse.functions.parsing import MONEY_TYPE, is_cancelled, parse
from tillhouse.operators.joins import lookup_join, with_products
from tillhouse.reports.revenue import join_sales_to_orders
from tillhouse.runtime import materialize

# Effects are reported for a discount of this depth. To break even on revenue, units must rise by
# depth / (1 - depth).
DISCOUNT_DEPTH = 0.1
_BREAK_EVEN_LIFT = DISCOUNT_DEPTH / (1 - DISCOUNT_DEPTH)
# Prior weight, in rows, for shrinking a product's residual variance toward the pooled variance.
_PRIOR_ROWS = 10
_Z_95 = 1.96


def discount_effects(
    sales: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Estimate each catalog product's relative lift in units per order from a 10% discount.

    Promotion days have both deeper discounts and different buyers, so sales are stratified by day:
    the day's mean discount rate and quantity are subtracted before the slope is fitted. The estimate
    is causal only if discounts within a day are independent of the buyer. It does not capture extra
    orders attracted by a discount, because offers that did not convert are not recorded.

    ``own_lift`` is the product's unpooled estimate. ``lift`` and its 95% interval shrink it toward
    the overall effect, with more shrinkage for noisier estimates. ``verdict`` compares the interval
    with the break-even lift.
    """
    rate = safe_divide(or_zero("discount"), "total_amount")
    valid_sales = join_sales_to_orders(sales, orders).where(
        (F.col("total_amount") > 0)
        & rate.between(0, 1)
        & F.col("quantity").between(*QUANTITY_RANGE)
        & F.col("order_date").isNotNull()
        & ~is_cancelled()
    )
    catalog_sales = with_products(valid_sales, products, "inner")
    observations = catalog_sales.withColumns(
        {"stratum": F.col("order_date"), "rate": rate}
    )
    return _estimate_effects(
        observations.select("product_id", "stratum", "quantity", "discount", "rate"),
        products,
    )


def offer_effects(offers: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate each catalog product's relative lift in units per mailed offer from a 10% discount.

    Offers that did not convert count as zero units, so the lift includes buyers attracted by the discount.
    Discounts are randomized only within a campaign, so offers are stratified by campaign.
    Returns the columns of ``discount_effects``, with ``offer_count`` in place of ``sale_count``.
    """
    rate = F.col("discount_pct") / 100
    valid_offers = offers.dropDuplicates(["offer_id"]).dropna(
        subset=["campaign", "product_id", "discount_pct", "units"]
    )
    observations = valid_offers.select(
        "product_id",
        F.col("campaign").alias("stratum"),
        F.col("units").alias("quantity"),
        (parse("list_price", MONEY_TYPE) * F.col("units") * F.col("discount_pct") / 100)
        .cast(MONEY_TYPE)
        .alias("discount"),
        rate.alias("rate"),
    )
    return _estimate_effects(observations, products).withColumnRenamed(
        "sale_count", "offer_count"
    )


def _estimate_effects(observations: DataFrame, products: DataFrame) -> DataFrame:
    """Regress ``quantity`` on ``rate`` within strata. Products with no observations get the overall effect."""
    observations = materialize(observations)
    means = observations.groupBy("stratum").agg(
        *(F.avg(name).alias(f"usual_{name}") for name in ("rate", "quantity"))
    )
    x = F.col("rate") - F.col("usual_rate")
    y = F.col("quantity") - F.col("usual_quantity")
    stats = (
        lookup_join(observations, means, "stratum", "inner")
        .groupBy("product_id")
        .agg(
            F.count("*").alias("sale_count"),
            F.avg("rate").alias("mean_discount_rate"),
            F.avg("quantity").alias("mean_quantity"),
            total("discount").alias("discount_given"),
            F.var_pop(x).alias("x_variance"),
            F.var_pop(y).alias("y_variance"),
            F.covar_pop(x, y).alias("covariance"),
        )
    )
    catalog_stats = products.select("product_id", "product", "category").join(
        stats, "product_id", "left"
    )
    estimates = materialize(
        _unpooled_estimates(materialize(catalog_stats.fillna(0, "sale_count")))
    )
    return _with_verdict(_shrink_estimates(estimates)).select(
        *estimates.columns, "lift", "lift_low", "lift_high", "verdict"
    )


def _unpooled_estimates(stats: DataFrame) -> DataFrame:
    """Compute each product's least-squares lift and standard error. Both are null if its discount never varies."""
    x_variance = F.col("x_variance")
    count = F.col("sale_count")
    slope = F.when(x_variance > 1e-9, F.col("covariance") / x_variance)
    rss = count * (F.col("y_variance") - slope * F.col("covariance"))
    dof = F.when(slope.isNotNull(), count - 2)
    units = count * F.col("mean_quantity")
    pooled_var, mean_units = stats.agg(
        safe_divide(F.sum(rss), F.sum(dof)), safe_divide(F.sum(units), F.sum(count))
    ).first()
    residual_var = F.greatest(
        (rss + _PRIOR_ROWS * F.lit(pooled_var)) / (dof + _PRIOR_ROWS), F.lit(1e-9)
    )
    lift_scale = F.try_divide(
        DISCOUNT_DEPTH * (count + _PRIOR_ROWS), units + _PRIOR_ROWS * F.lit(mean_units)
    )
    return stats.select(
        *(
            "product_id",
            "product",
            "category",
            "sale_count",
            "mean_discount_rate",
            "mean_quantity",
            "discount_given",
        ),
        (slope * lift_scale).alias("own_lift"),
        F.when(
            slope.isNotNull(), F.sqrt(residual_var / count / x_variance) * lift_scale
        ).alias("own_error"),
    )


def _shrink_estimates(estimates: DataFrame) -> DataFrame:
    """Add ``lift`` and its ``variance`` by random-effects pooling (DerSimonian and Laird, 1986)."""
    lift = F.col("own_lift")
    within_var = F.pow("own_error", 2)
    count, weight_sum, weight_sq_sum, weighted_lift_sum, weighted_lift_sq_sum = (
        estimates.agg(
            F.count(lift),
            F.sum(1 / within_var),
            F.sum(F.pow(within_var, -2)),
            F.sum(lift / within_var),
            F.sum(lift * lift / within_var),
        ).first()
    )
    if count < 2:
        return estimates.withColumns({"lift": lift, "variance": within_var})
    cochran_q = weighted_lift_sq_sum - weighted_lift_sum**2 / weight_sum
    between_var = max(
        0.0,
        (cochran_q - count + 1) / max(weight_sum - weight_sq_sum / weight_sum, 1e-12),
    )

    precision, pooled_lift_sum = estimates.agg(
        F.sum(1 / (within_var + between_var)), F.sum(lift / (within_var + between_var))
    ).first()
    reliability = or_zero(between_var / (within_var + between_var))
    return estimates.withColumns(
        {
            "lift": reliability * or_zero(lift)
            + (1 - reliability) * (pooled_lift_sum / precision),
            "variance": (1 - reliability) * between_var
            + F.pow(1 - reliability, 2) / precision,
        }
    )


def _with_verdict(effects: DataFrame) -> DataFrame:
    margin = _Z_95 * F.sqrt("variance")
    low = F.col("lift") - margin
    high = F.col("lift") + margin
    verdict = (
        F.when(low > _BREAK_EVEN_LIFT, "pays")
        .when(high < _BREAK_EVEN_LIFT, "does not pay")
        .otherwise("unclear")
    )
    return effects.withColumns({"lift_low": low, "lift_high": high, "verdict": verdict})

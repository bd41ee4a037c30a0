"""Generate sales records from orders."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import ORDERS
from tillhouse.functions.money import MAX_DISCOUNT_RATE, order_value, sale_amounts


def bill_orders(orders: DataFrame, discount_rate: Decimal | float | str) -> DataFrame:
    """Create one sale with a new UUID for every order row, regardless of status.

    All four amounts are null where quantity or price cannot be parsed.
    """
    rate = Decimal(str(discount_rate))
    if not 0 <= rate <= MAX_DISCOUNT_RATE or rate != round(rate, 6):
        raise ValueError(
            f"the discount rate must be from 0 to {MAX_DISCOUNT_RATE}, with at most six decimals"
        )
    amounts = sale_amounts(order_value(), F.lit(rate))
    return ORDERS.typed(orders).select(
        F.expr("uuid()").alias("sale_id"),
        "order_id",
        F.col("order_date").alias("sale_date"),
        *(amount.alias(name) for name, amount in amounts.items()),
    )

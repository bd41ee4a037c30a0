"""Exact monetary arithmetic. Amounts are decimals and are cast to double only to compute ratios."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(38,2)"
RATE_TYPE = "decimal(7,6)"

# Business rules for pricing.
TAX_RATE = Decimal("0.1")
MAX_DISCOUNT_RATE = Decimal("0.2")


def or_zero(amount: Column | str) -> Column:
    """Coalesce a null amount to 0."""
    return F.coalesce(amount, F.lit(0))


def total(amount: Column | str) -> Column:
    """Return the exact sum of a group's amounts, or 0 if there are no non-null values."""
    return or_zero(F.sum(amount)).cast(TOTAL_TYPE)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    operands = [
        F.col(operand) if isinstance(operand, str) else operand
        for operand in (numerator, denominator)
    ]
    return F.try_divide(*(operand.cast("double") for operand in operands))


def order_value() -> Column:
    """Return quantity times unit price for a typed order row."""
    return F.col("quantity") * F.col("price")


def lifetime_value(revenue: Column | str, order_count_col: str) -> Column:
    """Return mean revenue per order, smoothed by adding 1 to the order count to down-weight single purchases."""
    return safe_divide(revenue, F.col(order_count_col) + 1)


def sale_amounts(total_amount: Column, discount_rate: Column) -> dict[str, Column]:
    """Compute a sale's total, discount, tax and final amount. Discount and tax are each rounded to cents."""
    discount = F.round(total_amount * discount_rate.cast(RATE_TYPE), 2)
    tax = F.round((total_amount - discount) * F.lit(TAX_RATE), 2)
    amounts = {
        "total_amount": total_amount,
        "discount": discount,
        "tax": tax,
        "final_amount": total_amount - discount + tax,
    }
    return {name: amount.cast(TOTAL_TYPE) for name, amount in amounts.items()}

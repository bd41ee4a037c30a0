"""Partial aggregates of the sales fact, updated incrementally without rescanning the fact table.

Each group has one row per word of its distinct-count bitmap, and its sums are spread across those
rows. This keeps skewed groups, such as a guest account or a promotion day, from ending up in a single task.

A removed fact row is subtracted from the sums through its negative sign. The bitmap and the first and last
day need no correction: a row with a pending order never contributed to them, and a row with a pending
customer is reinserted in the same refresh with the same day, product and customer id. Every name recorded
for a customer id is joined to all rows of that id.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import bitmaps
from tillhouse.functions.money import TOTAL_TYPE, or_zero, safe_divide
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import with_rank
from tillhouse.runtime import materialize, run_sql, create_literal_df, run_concurrently
from tillhouse.sources.warehouse import Warehouse

# The calendar grains that daily partial aggregates can be rolled up to.
GRAINS = ("day", "week", "month", "quarter", "year")

_SUM_COLUMN_TYPES = {
    "fact_rows": "bigint",
    "order_rows": "bigint",
    "priced_rows": "bigint",
    "prices": TOTAL_TYPE,
    "discounts": TOTAL_TYPE,
}


def to_partial_aggregates(
    changes: DataFrame, group_columns: Sequence[str], distinct_column: str | None
) -> DataFrame:
    """Convert each fact row to a partial aggregate weighted by its ``sign``.

    ``distinct_column`` is an integer column whose distinct values are counted.
    """
    sign = F.col("sign")
    sums = {
        "fact_rows": sign,
        "order_rows": F.when(F.col("order_id").isNotNull(), sign),
        "priced_rows": F.when(F.col("price").isNotNull(), sign),
        "prices": sign * F.col("price"),
        "discounts": sign * F.col("discount"),
    }
    columns = bitmaps.singleton_bitmap(distinct_column or "NULL")
    columns |= {
        name: or_zero(sums[name]).cast(data_type)
        for name, data_type in _SUM_COLUMN_TYPES.items()
    }
    columns |= dict.fromkeys(("first_day", "last_day"), F.col("order_date"))
    return changes.select(
        *group_columns, *(column.alias(name) for name, column in columns.items())
    )


def combine_sql(group_columns: Sequence[str]) -> str:
    """Return the SQL that a ``MergeSpec`` uses to combine partial aggregates."""
    keys = ", ".join([*group_columns, "word"])
    sums = ", ".join(f"sum({name}) AS {name}" for name in _SUM_COLUMN_TYPES)
    date_bounds = "min(first_day) AS first_day, max(last_day) AS last_day"
    return f"SELECT {keys}, bit_or(bits) AS bits, {sums}, {date_bounds} FROM sent GROUP BY {keys}"


def group_totals(combined: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Reduce combined partial aggregates to one row per group: sums, date range and distinct count (``members``)."""
    return combined.groupBy(*group_columns).agg(
        bitmaps.cardinality().alias("members"),
        *(F.sum(name).alias(name) for name in _SUM_COLUMN_TYPES),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )


def revenue() -> Column:
    """Return the revenue of a ``group_totals`` row, or null if the group has no priced rows."""
    return F.when(F.col("priced_rows") > 0, F.col("prices")).cast("double")


def mean_price() -> Column:
    return safe_divide("prices", "priced_rows")


def with_product_codes(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Add ``product_code``, an integer encoding of the product name that can be stored in a bitmap.

    The mapping is stored in ``silver.product_codes``. New products get the next codes in descending order of
    frequency, which keeps most of a customer's products within a few bitmap words.
    """
    table = warehouse.table("silver", "product_codes")
    existing_codes = (
        table.read()
        if table.exists
        else create_literal_df(
            warehouse.spark, [], "product string, product_code bigint"
        )
    )
    product_counts = df.where(F.col("product").isNotNull()).groupBy("product").count()
    new_products, next_code = run_concurrently(
        warehouse.spark,
        lambda: materialize(product_counts.join(existing_codes, "product", "anti")),
        existing_codes.count,
    )
    if not table.exists or not new_products.isEmpty():
        ranked = with_rank(new_products, "rank", [F.desc("count"), F.asc("product")])
        table.append(
            ranked.select(
                "product", (F.col("rank") + next_code - 1).alias("product_code")
            ),
            f"from-{next_code}",
        )
    return lookup_join(df.drop("product_code"), table.read(), "product")


def customers_by_period(daily_partials: DataFrame) -> DataFrame:
    """Roll up daily partial aggregates to exact distinct customers, orders and revenue for each of the ``GRAINS``.

    Weeks start on Monday. Undated orders count only in the grain ``all``, whose ``period_start`` is null.
    """
    day = F.col("order_date")
    starts = (
        {"day": day}
        | {grain: F.trunc(day, grain) for grain in GRAINS[1:]}
        | {"all": F.lit(None).cast("date")}
    )
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts.items()
    ]
    exploded = daily_partials.select("*", F.inline(F.array(*periods))).where(
        day.isNotNull() | (F.col("grain") == "all")
    )
    group_columns = ("grain", "period_start")
    totals = group_totals(
        run_sql(combine_sql(group_columns), sent=exploded), group_columns
    ).where(F.col("fact_rows") > 0)
    counts = F.col("members").alias("unique_customers"), F.col("order_rows").alias(
        "order_count"
    )
    return totals.select(*group_columns, *counts, revenue().alias("revenue"))

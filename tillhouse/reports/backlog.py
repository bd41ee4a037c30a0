"""Daily point-in-time snapshots of orders awaiting shipment or delivery."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.entities import ORDERS
from tillhouse.functions.dates import explode_date_range
from tillhouse.functions.money import TOTAL_TYPE, or_zero, order_value
from tillhouse.functions.parsing import trim_upper
from tillhouse.operators.latest import get_latest_rows

OPEN_STATUSES = ("PLACED", "SHIPPED")
# Inclusive lower bound of each age band, in days.
AGE_BANDS = (0, 7, 14, 30)


def open_order_backlog(
    orders: DataFrame, age_bands: Sequence[int] = AGE_BANDS
) -> DataFrame:
    """Return the count and value of open orders per day, status and age band, through the last load date.

    Each snapshot uses an order's latest row as of that day, with age measured from its first load date.
    To avoid exploding orders into daily rows, each order emits a positive delta when it enters a band
    and a negative delta when it leaves. The backlog is the running total of these deltas.
    """
    max_load_date = orders.agg(F.max("load_date")).first()[0]
    end_date_exclusive = F.date_add(F.lit(max_load_date).cast("date"), 1)

    # Orders are deduplicated per load date, so window partition size is bounded by the number of days.
    order_window = Window.partitionBy("order_id").orderBy("load_date")
    order_history = ORDERS.typed(
        get_latest_rows(orders, ORDERS, per=["load_date"])
    ).select(
        trim_upper("order_status").alias("order_status"),
        or_zero(order_value()).alias("value"),
        F.first("load_date").over(order_window).alias("first_landed"),
        F.col("load_date").alias("known_from"),
        F.coalesce(F.lead("load_date").over(order_window), end_date_exclusive).alias(
            "known_until"
        ),
    )
    lower_bounds = sorted(set(age_bands))
    bands = (
        F.struct(
            F.lit(lower).alias("age_from_days"),
            F.lit(upper).cast("int").alias("age_until"),
        )
        for lower, upper in zip(lower_bounds, [*lower_bounds[1:], None])
    )
    entry_date = F.greatest("known_from", F.date_add("first_landed", "age_from_days"))
    exit_date = F.least("known_until", F.date_add("first_landed", "age_until"))
    band_intervals = order_history.where(
        F.col("order_status").isin(*OPEN_STATUSES)
    ).select("*", F.inline(F.array(*bands)))

    group_cols = ("order_status", "age_from_days")
    sign = F.col("sign")
    delta_events = F.stack(F.lit(2), entry_date, F.lit(1), exit_date, F.lit(-1)).alias(
        "day", "sign"
    )
    daily_deltas = (
        band_intervals.where(entry_date < exit_date)
        .select(*group_cols, "value", delta_events)
        .groupBy(*group_cols, "day")
    )
    band_window = Window.partitionBy(*group_cols).orderBy("day")
    running_totals = daily_deltas.agg(
        F.sum(sign).alias("orders"), F.sum(sign * F.col("value")).alias("value")
    ).select(
        *group_cols,
        "day",
        F.date_sub(F.lead("day").over(band_window), 1).alias("last_day"),
        F.sum("orders").over(band_window).alias("order_count"),
        F.sum("value").over(band_window).cast(TOTAL_TYPE).alias("order_value"),
    )
    snapshot_date = explode_date_range(F.col("day"), F.col("last_day")).alias(
        "snapshot_date"
    )
    return running_totals.where(F.col("order_count") > 0).select(
        snapshot_date, *group_cols, "order_count", "order_value"
    )

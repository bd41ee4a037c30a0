"""Order status distribution and transition reports. Statuses are trimmed and uppercased before comparison."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import ORDERS, STATUSES
from tillhouse.functions.arrays import adjacent_pairs
from tillhouse.functions.money import total
from tillhouse.functions.parsing import trim_upper
from tillhouse.operators.latest import get_latest_typed_rows


def status_mix(orders: DataFrame) -> DataFrame:
    """Count each product's orders by latest status, with its cancellation rate and cancelled revenue."""
    status = F.col("status")
    latest_orders = get_latest_typed_rows(orders, ORDERS).withColumn(
        "status", trim_upper("order_status")
    )
    return latest_orders.groupBy("product").agg(
        *(F.count_if(status == name).alias(name.lower()) for name in STATUSES),
        F.count_if(status.isNull() | ~status.isin(*STATUSES)).alias("other_status"),
        (F.count_if(status == "CANCELLED") / F.count("*")).alias("cancel_rate"),
        total(F.when(status == "CANCELLED", F.col("price"))).alias("cancelled_revenue"),
    )


def status_transitions(orders: DataFrame) -> DataFrame:
    """Count orders per status transition, including backward ones, with the mean and maximum duration in days.

    An order enters a status on the earliest load date on which it has that status.
    """
    status_history = orders.where(F.col("order_id").isNotNull()).withColumn(
        "status", trim_upper("order_status")
    )
    first_seen_dates = status_history.groupBy("order_id").agg(
        *(
            F.min(F.when(F.col("status") == name, F.col("load_date"))).alias(name)
            for name in STATUSES
        )
    )
    status_events = [
        F.struct(
            F.col(name).alias("day"),
            F.lit(position).alias("place"),
            F.lit(name).alias("status"),
        )
        for position, name in enumerate(STATUSES)
    ]
    sorted_events = F.sort_array(
        F.filter(F.array(*status_events), lambda event: event.day.isNotNull())
    )
    transitions = first_seen_dates.select(sorted_events.alias("path")).select(
        F.inline(adjacent_pairs(F.col("path")))
    )
    duration_days = F.datediff("later.day", "earlier.day")
    return transitions.groupBy(
        F.col("earlier.status").alias("from_status"),
        F.col("later.status").alias("to_status"),
    ).agg(
        F.count("*").alias("order_count"),
        F.avg(duration_days).alias("mean_days"),
        F.max(duration_days).alias("max_days"),
    )

"""Streaming jobs over raw orders: enrichment and stalled-order alerts."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.entities import CUSTOMERS, ORDERS
from tillhouse.functions.dates import days_until
from tillhouse.functions.parsing import trim_upper
from tillhouse.operators.joins import hot_keys, salted_join, with_products
from tillhouse.operators.latest import get_latest_rows
from tillhouse.runtime import cached, materialize, union_by_name
from tillhouse.streaming.runner import Runner, append_batch

DAYS_TO_CLOSE = 14


def start_enrichment(
    runner: Runner, orders: DataFrame, customers: DataFrame, products: DataFrame
) -> list[StreamingQuery]:
    """Enrich each order row with its product id and latest customer details, appending to ``silver.live_orders``.

    Customers are deduplicated when the job starts, so duplicate ids cannot fan out the join.
    """
    customer_lookup_df = materialize(
        get_latest_rows(customers, CUSTOMERS).select(
            "customer_id",
            F.upper("name").alias("customer_name"),
            "country",
            F.lit(True).alias("known_customer"),
        )
    )
    passthrough_cols = ("order_id", "customer_id", "order_date", "price", "load_date")
    typed_orders_df = ORDERS.typed(orders).select(*passthrough_cols, "product")

    def enrich_batch(batch_df: DataFrame) -> DataFrame:
        customer_hot_keys = hot_keys(batch_df, "customer_id")
        return salted_join(
            with_products(batch_df, products),
            customer_lookup_df,
            "customer_id",
            hot_left=customer_hot_keys,
        ).select(
            *passthrough_cols,
            "product_id",
            "customer_name",
            "country",
            F.col("known_customer").isNotNull().alias("known_customer"),
        )

    return [
        runner.append_to(
            runner.warehouse.table("silver", "live_orders"),
            typed_orders_df,
            enrich_batch,
        )
    ]


def start_stall_alerts(
    runner: Runner, orders: DataFrame, days_to_close: int = DAYS_TO_CLOSE
) -> list[StreamingQuery]:
    """Append each order that is not delivered or cancelled by its due date to ``silver.stalled_orders``.

    Streaming state tracks each order's first load date, so a row resent months later does not reset
    its due date. Orders that are not yet due are buffered in ``silver.watched_orders`` and checked once,
    when the latest load date passes their due date. Rows must arrive in load date order.
    """
    alerts_table = runner.warehouse.table("silver", "stalled_orders")
    pending_table = runner.warehouse.table("silver", "watched_orders")

    def min_load_date_when(condition: Column) -> Column:
        return F.min(F.when(condition, F.col("load_date")))

    status = trim_upper("order_status")
    # Rows with a null id form a group too: they raise no alert, but still advance the load date watermark.
    milestones_df = orders.groupBy("order_id").agg(
        F.min("load_date").alias("first_load_date"),
        min_load_date_when(status == "SHIPPED").alias("shipped_on"),
        min_load_date_when(status.isin("DELIVERED", "CANCELLED")).alias("closed_on"),
        F.max("load_date").alias("last_load_date"),
    )
    milestone_cols = ("first_load_date", "shipped_on", "closed_on")
    due_date = F.date_add("first_load_date", days_to_close)

    def is_reached_by_due_date(milestone_col: str) -> Column:
        return (F.col(milestone_col) <= due_date).eqNullSafe(True)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as updates_df:
            # Always read the batch first, even on a retry: Spark only commits state for a fully consumed batch.
            max_load_date = updates_df.agg(F.max("last_load_date")).first()[0]
            metadata = pending_table.notes
            if metadata.get("batch") != batch_id:
                prev_watermark = (
                    date.fromisoformat(metadata["today"]) if metadata else date.min
                )
                unchecked_df = updates_df.where(
                    F.col("order_id").isNotNull()
                    & (days_until(prev_watermark, due_date) <= 0)
                )
                emit_alerts(
                    union_by_name(
                        [unchecked_df, *([pending_table.read()] if metadata else [])]
                    ),
                    max(prev_watermark, max_load_date or prev_watermark),
                    batch_id,
                )

    def emit_alerts(candidates_df: DataFrame, watermark: date, batch_id: int) -> None:
        is_overdue = days_until(watermark, due_date) > 0
        with cached(
            candidates_df.groupBy("order_id").agg(
                *(F.min(name).alias(name) for name in milestone_cols)
            )
        ) as pending_df:
            stalled_df = pending_df.where(
                is_overdue & ~is_reached_by_due_date("closed_on")
            ).select(
                "order_id",
                "first_load_date",
                due_date.alias("due_date"),
                is_reached_by_due_date("shipped_on").alias("was_shipped"),
            )
            append_batch(alerts_table, stalled_df, batch_id)
            pending_table.replace(
                pending_df.where(~is_overdue),
                notes={"batch": batch_id, "today": watermark.isoformat()},
            )

    return [runner.start(alerts_table.name, milestones_df, process_batch, "update")]

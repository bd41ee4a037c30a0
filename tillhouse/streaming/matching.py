"""Join a sales stream to an orders stream, where either side may arrive first.

Spark's stream-stream join processes all rows for a key in one task and does a state store lookup per
row. This job instead buffers the last two weeks in ``silver.match_window``, so each micro-batch
is a regular join that can salt its hot keys. The table is partitioned by join side and load
date: a batch writes only its own dates, and expired partitions are dropped without being read.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.entities import SALES
from tillhouse.functions.dates import days_until
from tillhouse.operators.joins import hot_keys, salted_join
from tillhouse.operators.merge import repartition_for_write, partition_labels
from tillhouse.runtime import parallel_map, union_by_name
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import Runner, append_batch

MATCH_WINDOW_DAYS = 7

_SALE_COLUMNS = ("sale_id", "order_id", "final_amount", "sale_load_date")
_ORDER_COLUMNS = ("customer_id", "order_status", "order_load_date")
# Sales and orders are unioned into one stream. The non-null load date column identifies a row's side.
_LOAD_DATE_COLUMNS = {"sales": "sale_load_date", "orders": "order_load_date"}


def start_order_match(
    runner: Runner, sales: DataFrame, orders: DataFrame
) -> list[StreamingQuery]:
    """Join each sale to every row of its order loaded within a week, appending to ``silver.matched_sales``.

    A match is emitted as soon as both rows have arrived. A sale that is still unmatched once the orders
    stream is more than a week past it is emitted with null order columns. Each stream must be in load
    date order, but one may run ahead of the other.
    """
    matched_table = runner.warehouse.table("silver", "matched_sales")
    window_table = runner.warehouse.table("silver", "match_window")

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        metadata = window_table.notes
        if metadata.get("batch") == batch_id:
            return
        partition_expr = _partition_label()
        batch_labels = partition_labels(batch_df, partition_expr)
        watermarks = {
            side: max(
                [
                    metadata.get(side, str(date.min)),
                    *_get_partition_dates(side, batch_labels),
                ]
            )
            for side in _LOAD_DATE_COLUMNS
        }
        candidates_df = batch_df.withColumn("is_new", F.lit(True))
        if metadata:
            candidates_df = union_by_name(
                [candidates_df, window_table.read().withColumn("is_new", F.lit(False))]
            )
        is_expired = (
            days_until(watermarks["orders"], "sale_load_date") > MATCH_WINDOW_DAYS
        )
        append_batch(
            matched_table, _compute_match_results(candidates_df, is_expired), batch_id
        )

        expired_labels = {
            name
            for name in window_table.partitions | batch_labels
            if not _is_in_match_window(name, watermarks)
        }
        updated_labels = batch_labels - expired_labels
        retained_df = union_by_name(
            [
                batch_df.where(partition_expr.isin(*updated_labels)),
                *([window_table.read(updated_labels)] if metadata else []),
            ]
        )
        window_table.replace_partitions(
            repartition_for_write(retained_df, partition_expr),
            partition_expr,
            updated_labels | expired_labels,
            {"batch": batch_id, **watermarks},
        )

    combined_df = union_by_name(
        [
            SALES.typed(sales)
            .withColumnRenamed("load_date", "sale_load_date")
            .select(*_SALE_COLUMNS),
            orders.withColumnRenamed("load_date", "order_load_date").select(
                "order_id", *_ORDER_COLUMNS
            ),
        ]
    )
    return [runner.start(matched_table.name, combined_df, match_batch)]


def close_order_match(warehouse: Warehouse) -> None:
    """Flush the remaining unmatched sales once both streams have ended."""
    window_table = warehouse.table("silver", "match_window")
    metadata = window_table.notes
    if not metadata or metadata.get("closed"):
        return
    buffered_df = window_table.read()
    unmatched_df = _compute_match_results(
        buffered_df.withColumn("is_new", F.lit(False)), given_up=F.lit(True)
    )
    warehouse.table("silver", "matched_sales").append(
        unmatched_df, f"closing-{metadata['batch']}"
    )
    window_table.drop_partitions(
        {name for name in window_table.partitions if name.startswith("sales_")},
        metadata | {"closed": True},
    )


def _partition_label() -> Column:
    """Build a row's partition label in the match window table, such as ``orders_2024-03-05``."""
    return F.coalesce(
        *(
            F.concat(F.lit(f"{side}_"), F.col(date_col).cast("string"))
            for side, date_col in _LOAD_DATE_COLUMNS.items()
        )
    )


def _get_partition_dates(side: str, labels: set[str]) -> list[str]:
    return [
        label.removeprefix(f"{side}_")
        for label in labels
        if label.startswith(f"{side}_")
    ]


def _is_in_match_window(label: str, watermarks: dict[str, str]) -> bool:
    """Return whether a partition's rows can still match, given each stream's latest load date."""
    side, load_date = label.split("_")
    lag_days = {
        stream: (date.fromisoformat(watermark) - date.fromisoformat(load_date)).days
        for stream, watermark in watermarks.items()
    }
    if side == "sales":
        return lag_days["orders"] <= MATCH_WINDOW_DAYS
    # Retain an order while it can still match a buffered or future sale.
    return (
        lag_days["orders"] <= 2 * MATCH_WINDOW_DAYS
        or lag_days["sales"] <= MATCH_WINDOW_DAYS
    )


def _compute_match_results(df: DataFrame, given_up: Column) -> DataFrame:
    """Return matches that involve a new row, plus expired (``given_up``) sales that never matched."""
    sales = df.where(F.col("sale_load_date").isNotNull()).select(
        *_SALE_COLUMNS, F.col("is_new").alias("new_sale")
    )
    orders = df.where(F.col("order_load_date").isNotNull()).select(
        "order_id", *_ORDER_COLUMNS, "is_new"
    )
    sales_hot_keys, orders_hot_keys = parallel_map(
        df.sparkSession, lambda side_df: hot_keys(side_df, "order_id"), (sales, orders)
    )
    within_window = (
        F.abs(F.datediff("sale_load_date", "order_load_date")) <= MATCH_WINDOW_DAYS
    )
    # Skip pairs of previously buffered rows, which were joined in an earlier batch.
    join_inputs = (
        (sales.where("new_sale"), orders),
        (sales.where("NOT new_sale"), orders.where("is_new")),
    )
    skew_kwargs = {"hot_left": sales_hot_keys, "hot_right": orders_hot_keys}
    matched_dfs = [
        salted_join(
            left, right, "order_id", "inner", **skew_kwargs, condition=within_window
        )
        for left, right in join_inputs
    ]
    order_dates_df = orders.select("order_id", "order_load_date").distinct()
    unmatched_df = salted_join(
        sales.where(given_up),
        order_dates_df,
        "order_id",
        "anti",
        hot_left=sales_hot_keys,
        condition=within_window,
    )
    return union_by_name([*matched_dfs, unmatched_df]).select(
        *_SALE_COLUMNS, *_ORDER_COLUMNS
    )

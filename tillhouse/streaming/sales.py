"""Streaming jobs over raw sales: deduplication and daily totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.entities import SALES
from tillhouse.functions.money import total
from tillhouse.streaming.runner import Runner

DAYS_OPEN = 7


def start_first_arrivals(runner: Runner, sales: DataFrame) -> list[StreamingQuery]:
    """Deduplicate sales by id, casting the first row of each and appending it to ``silver.unique_sales``.

    ``dropDuplicates`` would keep an arbitrary row within a batch. A ``min`` aggregate is deterministic and
    collapses duplicates before the shuffle. Rows with a null id go to ``silver.keyless_sales``.
    """
    has_id = F.col("sale_id").isNotNull()
    first_seen_df = (
        sales.where(has_id)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy("sale_id")
        .agg(
            F.min(F.struct("batch_time", "load_date", *SALES.attributes)).alias(
                "first"
            ),
            F.max("batch_time").alias("last_seen"),
        )
    )

    def select_new_sales(batch_df: DataFrame) -> DataFrame:
        new_sales_df = batch_df.where(
            F.col("first.batch_time") == F.col("last_seen")
        ).select("sale_id", "first.*")
        return SALES.typed(new_sales_df).select(*SALES.columns, "load_date")

    return [
        runner.append_to(
            runner.warehouse.table("silver", "unique_sales"),
            first_seen_df,
            select_new_sales,
            "update",
        ),
        runner.append_to(
            runner.warehouse.table("silver", "keyless_sales"), sales.where(~has_id)
        ),
    ]


def start_daily_totals(
    runner: Runner, sales: DataFrame, days_open: int = DAYS_OPEN
) -> list[StreamingQuery]:
    """Maintain ``gold.live_daily_sales``: daily totals of rows loaded within ``days_open`` days of their sale date.

    Late rows only add to ``late_count``, and rows with a null or future date are excluded. Both are quarantined in
    ``silver.set_aside_sales``. Lateness depends on a row's sale and load dates, not a watermark, so batch
    boundaries cannot affect the totals. The state holds one row per day.
    """
    lag_days = F.datediff("load_date", SALES.values(sales)["sale_date"])
    arrival_status = (
        F.when(lag_days.between(0, days_open), "on_time")
        .when(lag_days > days_open, "late")
        .otherwise("rejected")
    )
    classified_df = sales.withColumn("verdict", arrival_status)
    is_on_time = F.col("verdict") == "on_time"
    daily_totals_df = (
        SALES.typed(classified_df.where(F.col("verdict") != "rejected"))
        .groupBy("sale_date")
        .agg(
            F.count_if(is_on_time).alias("sale_count"),
            total(F.when(is_on_time, F.col("discount"))).alias("total_discount"),
            total(F.when(is_on_time, F.col("final_amount"))).alias("total_final"),
            F.count_if(~is_on_time).alias("late_count"),
        )
        .withColumn("open_through", F.date_add("sale_date", days_open))
    )
    totals_table = runner.warehouse.table("gold", "live_daily_sales")
    return [
        runner.start(
            totals_table.name,
            daily_totals_df,
            lambda batch_df, _: totals_table.replace(batch_df),
            "complete",
        ),
        runner.append_to(
            runner.warehouse.table("silver", "set_aside_sales"),
            classified_df.where(~is_on_time),
        ),
    ]

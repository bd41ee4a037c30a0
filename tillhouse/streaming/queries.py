"""Replay the streaming jobs over an export folder.

Each replay feeds in the rows loaded on or before ``pause_after``, runs the job to completion, feeds in
the rest, and resumes the job from its checkpoint. It returns the output table.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.periods import FIRST_MERGE_THROUGH
from tillhouse.runtime import parallel_map, new_scratch_path
from tillhouse.sources.export import Export
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.line_archive import archived_path, restore_archive
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import matching, orders, sales, top_customers
from tillhouse.streaming.feed import Feed
from tillhouse.streaming.ingest import start_bronze_ingest
from tillhouse.streaming.runner import Runner, await_queries


def stream_bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest order files into bronze over two runs, splitting the files by path hash rather than by date."""
    lines_df = Export(spark, folder).landing_lines.where(
        F.col("file_path").startswith("raw/orders/")
    )
    zone = LandingZone(spark, new_scratch_path(spark, "landing"))
    runner = Runner(Warehouse.scratch(spark))
    in_first_run = F.xxhash64("file_path") < 0
    for run_filter in (in_first_run, ~in_first_run):
        restore_archive(lines_df.where(run_filter), zone)
        await_queries(start_bronze_ingest(runner, zone))
    bronze_df = runner.warehouse.read("bronze", "streamed_orders")
    return bronze_df.withColumn("source_file", archived_path(F.col("source_file")))


def stream_sales_once(
    spark: SparkSession, folder: str, pause_after: date = FIRST_MERGE_THROUGH
) -> DataFrame:
    """Deduplicate sales, emitting each exactly once no matter how often or how late it is resent."""
    warehouse = _replay(
        sales.start_first_arrivals, [Export(spark, folder).sales], pause_after
    )
    return warehouse.read("silver", "unique_sales")


def stream_daily_sales(
    spark: SparkSession, folder: str, pause_after: date = FIRST_MERGE_THROUGH
) -> DataFrame:
    """Maintain running totals per sale date, finalizing each date after a week."""
    warehouse = _replay(
        sales.start_daily_totals, [Export(spark, folder).sales], pause_after
    )
    return warehouse.read("gold", "live_daily_sales").drop("open_through")


def stream_sales_order_match(
    spark: SparkSession, folder: str, pause_after: date = FIRST_MERGE_THROUGH
) -> DataFrame:
    """Join sales to orders within a one-week window, where either side may arrive first."""
    export = Export(spark, folder)
    warehouse = _replay(
        matching.start_order_match, [export.sales, export.orders], pause_after
    )
    matching.close_order_match(warehouse)
    return warehouse.read("silver", "matched_sales")


def stream_orders_enriched(
    spark: SparkSession, folder: str, pause_after: date = FIRST_MERGE_THROUGH
) -> DataFrame:
    """Enrich incoming orders with current customer details and the product id."""
    export = Export(spark, folder)
    warehouse = _replay(
        lambda runner, stream_df: orders.start_enrichment(
            runner, stream_df, export.customers, export.products
        ),
        [export.orders],
        pause_after,
    )
    return warehouse.read("silver", "live_orders")


def stream_high_value_customers(
    spark: SparkSession, folder: str, pause_after: date = FIRST_MERGE_THROUGH
) -> DataFrame:
    """Maintain the top twenty customers, applying retractions for corrected and cancelled orders."""
    warehouse = _replay(
        top_customers.start_top_customers, [Export(spark, folder).orders], pause_after
    )
    return warehouse.read("gold", "live_top_customers")


def stream_stalled_orders(
    spark: SparkSession, folder: str, pause_after: date = FIRST_MERGE_THROUGH
) -> DataFrame:
    """Emit one alert for each order that is still open two weeks after its first load date."""
    warehouse = _replay(
        orders.start_stall_alerts, [Export(spark, folder).orders], pause_after
    )
    return warehouse.read("silver", "stalled_orders")


def _replay(
    start: Callable[..., list[StreamingQuery]],
    tables: Sequence[DataFrame],
    pause_after: date,
) -> Warehouse:
    spark = tables[0].sparkSession
    runner = Runner(Warehouse.scratch(spark))
    feeds = [Feed(spark, new_scratch_path(spark, "feed"), df.schema) for df in tables]
    in_first_run = F.col("load_date") <= pause_after
    for run_filter in (in_first_run, ~in_first_run):
        parallel_map(
            spark,
            lambda feed_and_df: Feed.deliver(*feed_and_df),
            zip(feeds, [df.where(run_filter) for df in tables]),
        )
        await_queries(start(runner, *(feed.stream() for feed in feeds)))
    return runner.warehouse

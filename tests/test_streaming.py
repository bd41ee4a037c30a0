"""Streaming jobs must produce the same tables regardless of crashes or micro-batch boundaries."""

from datetime import date
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.builders import ORDERS_CSV, write_landing_file, make_raw_df
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tillhouse.entities import ORDERS, SALES
from tillhouse.plain_sql import build_statement
from tillhouse.runtime import new_scratch_path
from tillhouse.sources.export import Export
from tillhouse.sources.warehouse import Table
from tillhouse.streaming import matching, orders, sales, top_customers
from tillhouse.streaming.feed import Feed
from tillhouse.streaming.ingest import start_bronze_ingest
from tillhouse.streaming.runner import Runner, await_queries

ORDERED_BATCH_FILTERS = [
    "load_date <= '2024-07-01'",
    "load_date BETWEEN '2024-07-02' AND '2024-07-14'",
    "load_date > '2024-07-14'",
]


@pytest.fixture
def runner(warehouse) -> Runner:
    return Runner(warehouse)


@pytest.fixture
def crash_after(monkeypatch):
    """Return a function that injects a crash after a table's next write, before Spark commits the batch."""
    tables_to_crash = set()
    original_publish = Table.publish

    def publish_and_crash(table: Table, version) -> None:
        original_publish(table, version)
        if table.name in tables_to_crash:
            tables_to_crash.remove(table.name)
            raise OSError("power cut")

    monkeypatch.setattr(Table, "publish", publish_and_crash)
    return tables_to_crash.add


def assert_matches_reference_sql(df, query_name: str, data_dir: str) -> None:
    assert_matches_sql(df, build_statement(f"streaming/{query_name}"), data_dir)


def make_feed(df) -> Feed:
    return Feed(df.sparkSession, new_scratch_path(df.sparkSession, "feed"), df.schema)


def run_with_crashes(
    start_queries, df, batch_filters, crash_after, *table_names: str
) -> None:
    """Process one batch per filter. The second batch crashes once after writing each named table."""
    feed = make_feed(df)
    for batch_index, batch_filter in enumerate(batch_filters):
        feed.deliver(df.where(batch_filter))
        for table_name in table_names if batch_index == 1 else ():
            crash_after(table_name)
            with pytest.raises(StreamingQueryException, match="power cut"):
                await_queries(start_queries(feed.stream()))
        await_queries(start_queries(feed.stream()))


def test_sales_are_deduplicated(spark, awkward, runner, crash_after):
    raw_df = Export(spark, awkward).sales
    run_with_crashes(
        partial(sales.start_first_arrivals, runner),
        raw_df,
        ORDERED_BATCH_FILTERS,
        crash_after,
        "unique_sales",
    )
    assert_matches_reference_sql(
        runner.warehouse.read("silver", "unique_sales"), "stream_sales_once", awkward
    )
    assert collect_sorted_rows(
        runner.warehouse.read("silver", "keyless_sales")
    ) == collect_sorted_rows(raw_df.where(F.col("sale_id").isNull()))


def test_daily_totals_and_quarantined_rows_reconcile_with_input(
    spark, awkward, runner, crash_after
):
    raw_df = Export(spark, awkward).sales
    run_with_crashes(
        partial(sales.start_daily_totals, runner),
        raw_df,
        ORDERED_BATCH_FILTERS,
        crash_after,
        "live_daily_sales",
    )
    totals_df = runner.warehouse.read("gold", "live_daily_sales").drop("open_through")
    assert_matches_reference_sql(totals_df, "stream_daily_sales", awkward)
    quarantine_counts = dict(
        runner.warehouse.read("silver", "set_aside_sales")
        .groupBy("verdict")
        .count()
        .collect()
    )
    on_time_count, late_count = totals_df.agg(
        F.sum("sale_count"), F.sum("late_count")
    ).first()
    assert quarantine_counts == {
        "late": late_count,
        "rejected": raw_df.count() - on_time_count - late_count,
    }


def test_top_customers_handles_out_of_order_rows(spark, awkward, runner, crash_after):
    batch_filters = [ORDERED_BATCH_FILTERS[1], ORDERED_BATCH_FILTERS[2], "true"]
    run_with_crashes(
        partial(top_customers.start_top_customers, runner),
        Export(spark, awkward).orders,
        batch_filters,
        crash_after,
        "customer_changes",
        "live_customer_totals",
    )
    top_df = runner.warehouse.read("gold", "live_top_customers")
    assert_matches_reference_sql(top_df, "stream_high_value_customers", awkward)


def test_top_customers_scans_all_totals_only_when_candidates_are_insufficient(
    spark, runner, crash_after, monkeypatch
):
    feed = Feed(spark, new_scratch_path(spark, "feed"), ORDERS.raw_schema)
    original_read = Table.read
    full_scans = []

    def read_and_track_scans(table: Table, partitions=None):
        full_scans.extend([table.name] * (partitions is None))
        return original_read(table, partitions)

    def process_batch(day: int, *order_rows: tuple) -> tuple[list[tuple], bool]:
        columns = ("order_id", "customer_id", "price", "order_status")
        rows = (
            {"load_date": date(2024, 1, day), **dict(zip(columns, order))}
            for order in order_rows
        )
        feed.deliver(make_raw_df(spark, ORDERS, *rows))
        full_scans.clear()
        await_queries(
            top_customers.start_top_customers(
                runner, feed.stream(), k=1, leaders_per_place=2
            )
        )
        used_full_scan = bool(full_scans)
        top_df = runner.warehouse.read("gold", "live_top_customers")
        return (
            collect_sorted_rows(top_df.select("customer_id", "total_revenue")),
            used_full_scan,
        )

    monkeypatch.setattr(Table, "read", read_and_track_scans)
    assert process_batch(
        1, ("a", 1, "100"), ("b", 2, "90"), ("c", 3, "20"), ("d", 4, "10")
    )[0] == [(1, 100)]
    # The top customer's order is reassigned to the runner-up; a non-candidate gains too little to affect the top k.
    assert process_batch(2, ("a", 2, "5"), ("e", 4, "30")) == ([(2, 95)], False)
    crash_after("live_customer_totals")
    with pytest.raises(StreamingQueryException, match="power cut"):
        process_batch(3, ("b", 2, "90", "CANCELLED"))
    # A stale update is ignored.
    assert process_batch(1, ("b", 2, "999")) == ([(4, 40)], False)
    assert process_batch(4, ("f", 5, "41")) == ([(5, 41)], True)


def test_order_match_batch_writes_only_its_own_date_partitions(spark, runner):
    feeds = [
        Feed(spark, new_scratch_path(spark, "feed"), entity.raw_schema)
        for entity in (SALES, ORDERS)
    ]
    window_table = runner.warehouse.table("silver", "match_window")

    def process_day_and_list_files(day: int) -> set[str]:
        for feed, entity in zip(feeds, (SALES, ORDERS)):
            feed.deliver(
                make_raw_df(
                    spark, entity, {"order_id": "o", "load_date": date(2024, 1, day)}
                )
            )
        await_queries(
            matching.start_order_match(runner, *(feed.stream() for feed in feeds))
        )
        return set(window_table.read().inputFiles())

    assert process_day_and_list_files(1) < process_day_and_list_files(8)
    process_day_and_list_files(16)
    assert window_table.partitions == {
        "orders_2024-01-08",
        "orders_2024-01-16",
        "sales_2024-01-16",
    }
    assert runner.warehouse.read("silver", "matched_sales").count() == 5


def test_each_stalled_order_is_alerted_once(spark, awkward, runner, crash_after):
    run_with_crashes(
        partial(orders.start_stall_alerts, runner),
        Export(spark, awkward).orders,
        ORDERED_BATCH_FILTERS,
        crash_after,
        "stalled_orders",
        "watched_orders",
    )
    assert_matches_reference_sql(
        runner.warehouse.read("silver", "stalled_orders"),
        "stream_stalled_orders",
        awkward,
    )


@pytest.mark.parametrize("ahead", ["sales", "orders"])
def test_order_match_handles_lagging_stream(spark, awkward, runner, crash_after, ahead):
    export = Export(spark, awkward)
    leading_df, lagging_df = (
        (export.sales, export.orders)
        if ahead == "sales"
        else (export.orders, export.sales)
    )
    leading_feed = make_feed(leading_df)
    leading_feed.deliver(leading_df)

    def start_queries(lagging_stream):
        streams = (leading_feed.stream(), lagging_stream)
        return matching.start_order_match(
            runner, *(streams if ahead == "sales" else streams[::-1])
        )

    run_with_crashes(
        start_queries,
        lagging_df,
        ORDERED_BATCH_FILTERS,
        crash_after,
        "matched_sales" if ahead == "sales" else "match_window",
    )
    for _ in range(2):
        matching.close_order_match(runner.warehouse)
    assert_matches_reference_sql(
        runner.warehouse.read("silver", "matched_sales"),
        "stream_sales_order_match",
        awkward,
    )


def test_running_job_processes_new_batches_and_preserves_session_config(
    spark, awkward, warehouse
):
    raw_df = Export(spark, awkward).sales
    original_conf = spark.conf.getAll
    feed = make_feed(raw_df)
    queries = sales.start_daily_totals(
        Runner(warehouse, every="1 second"), feed.stream()
    )
    try:
        for batch_filter in ORDERED_BATCH_FILTERS:
            feed.deliver(raw_df.where(batch_filter))
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert_matches_reference_sql(
        warehouse.read("gold", "live_daily_sales").drop("open_through"),
        "stream_daily_sales",
        awkward,
    )
    assert spark.conf.getAll == original_conf


def test_files_are_ingested_exactly_once_including_late_arrivals(
    zone, runner, crash_after
):
    await_queries(start_bronze_ingest(runner, zone))
    assert runner.warehouse.read("bronze", "streamed_orders").isEmpty()

    write_landing_file(zone, "orders", "2024-03-05", ORDERS_CSV)
    crash_after("streamed_orders")
    with pytest.raises(StreamingQueryException, match="power cut"):
        await_queries(start_bronze_ingest(runner, zone))
    write_landing_file(zone, "orders", "2024-03-01", ORDERS_CSV)
    write_landing_file(
        zone, "orders", "2024-03-05", ORDERS_CSV.replace("price", "Price"), "b.csv"
    )
    await_queries(start_bronze_ingest(runner, zone))

    rows_per_file_df = (
        runner.warehouse.read("bronze", "streamed_orders")
        .groupBy("source_file")
        .count()
    )
    assert dict(rows_per_file_df.collect()) == {
        "raw/orders/2024-03-01/a.csv": 7,
        "raw/orders/2024-03-05/a.csv": 7,
    }
    rejected_df = runner.warehouse.read("bronze", "rejected_orders_files")
    assert collect_sorted_rows(rejected_df.select("source_file")) == [
        ("raw/orders/2024-03-05/b.csv",)
    ]

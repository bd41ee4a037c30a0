"""Stored tables must be independent of input batching, arrival order and replays."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.builders import make_raw_df
from tests.comparison import assert_matches_sql
from tillhouse.entities import CUSTOMERS, ORDERS, SALES, RawTables
from tillhouse.incremental import customers, orders
from tillhouse.incremental.sales_fact import refresh_sales_fact
from tillhouse.incremental.star import DIMENSIONS, load_star, sales_with_dimensions
from tillhouse.incremental.summaries import refresh_all
from tillhouse.plain_sql import build_statement
from tillhouse.plans.silver import FACT_COLUMNS
from tillhouse.sources.export import Export
from tillhouse.sources.synthetic import default_products

MERGES = {
    "customers_upsert": (
        "customers",
        customers.upsert_customers,
        customers.current_customers,
    ),
    "customers_history": (
        "customers",
        customers.merge_history,
        customers.customer_history,
    ),
    "orders_upsert": ("orders", orders.upsert_orders, orders.current_orders),
}
JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


@pytest.mark.parametrize("name", MERGES)
def test_merge_is_order_independent_and_idempotent(spark, awkward, warehouse, name):
    source, merge, read = MERGES[name]
    source_df = getattr(Export(spark, awkward), source)
    table = warehouse.table("silver", name)
    in_second_half = F.month("load_date") >= 7
    in_first_file = F.col("source_file").endswith("a.csv")
    for batch_filter in (
        in_second_half & in_first_file,
        ~in_second_half,
        in_second_half & ~in_first_file,
        ~in_second_half,
    ):
        merge(table, source_df.where(batch_filter))
    assert_matches_sql(read(table), build_statement(f"incremental/{name}"), awkward)


def test_order_upsert_does_not_rewrite_unaffected_partitions(spark, warehouse):
    table = warehouse.table("silver", "orders")
    initial_rows = [
        {"order_id": "old", "load_date": JANUARY},
        {"order_id": "new", "price": "5", "load_date": FEBRUARY},
    ]
    orders.upsert_orders(table, make_raw_df(spark, ORDERS, *initial_rows))
    january_files = table.read(["2024-01"]).inputFiles()
    orders.upsert_orders(
        table,
        make_raw_df(
            spark, ORDERS, {"order_id": "new", "price": "n/a", "load_date": MARCH}
        ),
    )

    assert table.read(["2024-01"]).inputFiles() == january_files
    merged = table.read(["2024-02"]).first()
    assert (merged.price, merged.last_load_date) == (5, MARCH)


@pytest.mark.parametrize("name", MERGES)
def test_single_day_merge_writes_only_that_day(
    spark, awkward, warehouse, monkeypatch, name
):
    # In this tiny export, two days of data exceed the default compaction threshold.
    monkeypatch.setattr("tillhouse.operators.merge.COMPACT_AT_SHARE", 0.6)
    source, merge, read = MERGES[name]
    source_df = getattr(Export(spark, awkward), source)
    table = warehouse.table("silver", name)
    day_filters = [
        F.col("load_date") == day for day in (date(2024, 12, 31), date(2024, 3, 5))
    ]
    merge(table, source_df.where(~day_filters[0] & ~day_filters[1]))
    initial_folders = table.version.folders
    merge(table, source_df.where(day_filters[0]))

    version = table.version
    assert initial_folders.items() < version.folders.items()
    assert (
        0
        < version.only(*version.waiting).stored(spark).count()
        <= source_df.where(day_filters[0]).count()
    )
    merge(table, source_df.where(day_filters[1]))
    assert len(table.version.waiting) == 2
    for df in (read(table), spark.table(table.sql_name)):
        assert_matches_sql(df, build_statement(f"incremental/{name}"), awkward)
    merge(table, source_df)
    assert not table.version.waiting
    assert_matches_sql(
        spark.table(table.sql_name), build_statement(f"incremental/{name}"), awkward
    )


def test_late_file_for_processed_date_updates_all_tables(spark, warehouse):
    order = {
        "order_id": "o",
        "customer_id": 1,
        "order_date": str(JANUARY),
        "price": "10",
    }
    sales = [{"order_id": "o", "source_file": name} for name in ("a.csv", "b.csv")]
    for landed_sales in (sales[:1], sales):
        raw = RawTables(
            make_raw_df(spark, CUSTOMERS),
            make_raw_df(spark, ORDERS, order),
            make_raw_df(spark, SALES, *landed_sales),
        )
        refresh_all(warehouse, raw)

    assert warehouse.read("silver", "sales").count() == 2
    assert warehouse.read("gold", "daily_sales_summary").first().daily_revenue == 20
    assert warehouse.read("gold", "customer_ltv").first().total_revenue == 20


def test_star_load_preserves_surrogate_keys_and_updates_fact_references(
    spark, awkward, warehouse
):
    export = Export(spark, awkward)
    in_first_half = F.month("load_date") < 7
    raw = export.raw

    def get_surrogate_keys() -> set:
        return {
            row[key]
            for name, key in DIMENSIONS.items()
            for row in warehouse.read("gold", name).collect()
        }

    load_star(
        warehouse,
        RawTables(
            raw.customers.where(in_first_half),
            raw.orders.where(in_first_half),
            raw.sales,
        ),
        export.products,
    )
    initial_keys = get_surrogate_keys()
    load_star(
        warehouse,
        RawTables(raw.customers, raw.orders.where(~in_first_half), raw.sales.limit(0)),
        export.products,
    )
    assert initial_keys < get_surrogate_keys()
    assert_matches_sql(
        sales_with_dimensions(warehouse),
        build_statement("incremental/sales_star_schema"),
        awkward,
    )


def test_late_batch_that_backdates_or_merges_scd_versions_preserves_keys(
    spark, warehouse
):
    def load_customer_versions(*versions: tuple[str, date]) -> dict:
        rows = (
            {"customer_id": 1, "name": name, "load_date": day} for name, day in versions
        )
        customers_df = make_raw_df(spark, CUSTOMERS, *rows)
        orders_df = make_raw_df(spark, ORDERS, {"order_id": "o", "customer_id": 1})
        sales_df = make_raw_df(
            spark, SALES, {"sale_id": "s", "order_id": "o", "sale_date": str(MARCH)}
        )
        load_star(
            warehouse,
            RawTables(customers_df, orders_df, sales_df),
            default_products(spark),
        )
        dim_rows = (
            warehouse.read("gold", "dim_customer").where("customer_id = 1").collect()
        )
        return {row.customer_key: (row.name, row.valid_from) for row in dim_rows}

    initial = load_customer_versions(("b", FEBRUARY), ("a", MARCH))
    assert len(initial) == 2 and load_customer_versions(
        ("b", JANUARY), ("b", MARCH)
    ) == dict.fromkeys(initial, ("b", JANUARY))
    assert [row.version_no for row in sales_with_dimensions(warehouse).collect()] == [1]


def test_refresh_resolves_unmatched_rows_without_rewriting_matched_rows(
    spark, warehouse
):
    def make_order(order_id: str, customer_id: int, load_date: date) -> dict:
        return {
            "order_id": order_id,
            "customer_id": customer_id,
            "order_date": str(JANUARY),
            "load_date": load_date,
        }

    customer_rows = [
        {"customer_id": 1, "name": "a"},
        {"customer_id": 2, "name": "b", "load_date": MARCH},
    ]
    raw = RawTables(
        make_raw_df(spark, CUSTOMERS, *customer_rows),
        make_raw_df(
            spark,
            ORDERS,
            make_order("prompt", 1, JANUARY),
            make_order("early", 2, JANUARY),
            make_order("late", 1, MARCH),
        ),
        make_raw_df(
            spark,
            SALES,
            *({"order_id": order_id} for order_id in ("prompt", "early", "late")),
        ),
    )

    def get_gold_customers_and_dates() -> tuple[set, set]:
        ltv, daily = (
            warehouse.read("gold", name).collect()
            for name in ("customer_ltv", "daily_sales_summary")
        )
        customer_totals = {
            (row.customer_id, row.customer_name, row.total_orders) for row in ltv
        }
        return customer_totals, {row.order_date for row in daily}

    refresh_all(warehouse, raw.where(F.col("load_date") < MARCH))
    assert get_gold_customers_and_dates() == (
        {(1, "A", 1), (2, None, 1), (None, None, 1)},
        {JANUARY, None},
    )
    settled_files = (
        warehouse.table("silver", "sales").read(["settled-000001"]).inputFiles()
    )

    refresh_all(warehouse, raw)
    assert get_gold_customers_and_dates() == ({(1, "A", 2), (2, "B", 1)}, {JANUARY})
    assert settled_files and set(settled_files) < set(
        warehouse.read("silver", "sales").inputFiles()
    )

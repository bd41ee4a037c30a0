"""Incremental refreshes must scale with the size of the new batch and stay correct after crashes and erasures."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import local, write_daily_files, write_landing_file
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.spark_work import counted_rows
from tillhouse.cli import main
from tillhouse.entities import RawTables
from tillhouse.functions import bitmaps
from tillhouse.incremental.sales_fact import (
    fact_changes,
    refresh_sales_fact,
    read_unapplied_files,
)
from tillhouse.incremental.summaries import refresh_all
from tillhouse.plans import gold
from tillhouse.plans.drills import SimulatedCrash
from tillhouse.plans.erasure import erase_customers
from tillhouse.plans.fact import to_weighted_fact
from tillhouse.plans.silver import build_wide_fact
from tillhouse.runtime import create_literal_df
from tillhouse.sources.warehouse import Table, Warehouse

MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)


def assert_gold_matches_rebuild(fact_df, warehouse: Warehouse) -> None:
    for name, rebuild in (
        ("daily_sales_summary", gold.daily_metrics),
        ("customer_ltv", gold.customer_ltv),
    ):
        stored_df = warehouse.spark.table(warehouse.table("gold", name).sql_name)
        assert_same_rows(
            collect_sorted_rows(stored_df),
            collect_sorted_rows(rebuild(to_weighted_fact(fact_df))),
        )


def make_raw_batch(spark, ids: range, day: date) -> RawTables:
    """Build a customer, an order and a sale for each id. Every tenth order and sale is an orphan record."""
    df = spark.range(ids.start, ids.stop, numPartitions=1)
    lineage_cols = f"DATE'{day}' AS load_date", "'a.csv' AS source_file"
    order_cols = (
        "date_add(DATE'2020-01-01', int(id div 5)) AS order_date",
        "'p' || id % 7 AS product",
        "'9.5' AS price",
    )
    return RawTables(
        df.selectExpr("id AS customer_id", "'n' || id AS name", *lineage_cols),
        df.selectExpr(
            "'o' || id AS order_id",
            "if(id % 10 = 9, id + 1000000, id) AS customer_id",
            *order_cols,
            *lineage_cols,
        ),
        df.selectExpr(
            "'s' || id AS sale_id",
            "if(id % 10 = 8, 'lost', 'o') || id AS order_id",
            *lineage_cols,
        ),
    )


def test_bitmaps_support_full_64_bit_range(spark):
    values = [0, 63, 64, -1, -64, -65, 2**63 - 1, -(2**63), 63, None]
    df = create_literal_df(
        spark, [(value,) for value in values], "id bigint"
    ).withColumns(bitmaps.singleton_bitmap("id"))
    assert (
        df.groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
        .agg(bitmaps.cardinality())
        .first()[0]
        == 8
    )


def test_daily_shuffle_and_write_volume_does_not_grow_with_history(spark):
    daily_batch = make_raw_batch(spark, range(-5, 5), TUESDAY)
    metrics = []
    for history_size in (2000, 4000):
        warehouse, history = Warehouse.scratch(spark), make_raw_batch(
            spark, range(history_size), MONDAY
        )
        refresh_all(warehouse, history)
        # Corrupt the fact table's settled partition so the refresh fails if it reads those files.
        for path in (
            warehouse.table("silver", "sales").read(["settled-000001"]).inputFiles()
        ):
            local(path).write_text("spoilt for the test")
        with counted_rows(spark) as row_counts:
            refresh_all(warehouse, daily_batch)
        metrics.append(row_counts)

    assert 0 < metrics[0]["written"] == metrics[1]["written"] < 400
    assert 0 < metrics[1]["shuffled"] <= 1.1 * metrics[0]["shuffled"] < 1500
    combined_raw = RawTables(
        *(old.unionByName(new) for (_, old), (_, new) in zip(history, daily_batch))
    )
    assert_gold_matches_rebuild(build_wide_fact(combined_raw), warehouse)


def test_landed_files_are_applied_exactly_once_after_crash_and_erasure(
    spark, zone, warehouse, monkeypatch
):
    write_daily_files(zone, MONDAY)
    refresh_all(warehouse, read_unapplied_files(warehouse, zone))
    assert (
        erase_customers(
            warehouse, create_literal_df(spark, [(1002,)], "customer_id bigint")
        )
        == []
    )
    stored_text = "".join(
        str(pq.read_table(path).to_pydict())
        for path in local(warehouse.root).rglob("part-*.parquet")
    )
    assert "ANA SILVA" in stored_text and not any(
        pii in stored_text.lower() for pii in ("bo chen", "cy diaz", "bo@example")
    )

    def simulate_crash(*_) -> None:
        raise SimulatedCrash

    write_landing_file(
        zone,
        "orders",
        TUESDAY,
        "order_id,customer_id,order_date,product,price\no404,1002,2024-03-01,Gift,7\n",
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Table, "replace_partitions", simulate_crash)
        refresh_sales_fact(warehouse, read_unapplied_files(warehouse, zone))
    write_landing_file(
        zone, "customers", MONDAY, "name,customer_id\nLate Comer,9999\n", "b.csv"
    )
    assert [
        len(df.inputFiles()) for _, df in read_unapplied_files(warehouse, zone)
    ] == [1, 1, 0]
    assert (
        main(
            [
                "refresh",
                "--landing",
                zone.root,
                "--warehouse",
                warehouse.root,
                "--name",
                warehouse.name,
            ]
        )
        == 0
    )

    changes = collect_sorted_rows(
        fact_changes(warehouse, since=1).select("sale_id", "sign", "customer_name")
    )
    assert changes == [
        ("s4", -1, None),
        ("s4", 1, "LATE COMER"),
        ("s8", -1, None),
        ("s8", 1, None),
        ("s8", 1, None),
    ]
    assert_gold_matches_rebuild(warehouse.read("silver", "sales"), warehouse)
    erased_df = warehouse.read("gold", "high_value_customers").where(
        "customer_id = 1002"
    )
    assert collect_sorted_rows(
        erased_df.select("customer_name", "total_revenue", "unique_products_bought")
    ) == [(None, 414.0, 2)]

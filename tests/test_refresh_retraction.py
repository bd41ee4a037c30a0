"""After a retraction, a refreshed warehouse must match one that never ingested the retracted files."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.builders import write_daily_files, write_landing_file
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.test_refresh import (
    MONDAY,
    TUESDAY,
    assert_gold_matches_rebuild,
    make_raw_batch,
)
from tillhouse.cli import main
from tillhouse.entities import RawTables
from tillhouse.incremental import retraction
from tillhouse.incremental.retraction import retract_applied_files
from tillhouse.incremental.sales_fact import (
    get_history_table,
    refresh_sales_fact,
    get_rollback_points,
    read_unapplied_files,
)
from tillhouse.incremental.summaries import refresh_all
from tillhouse.plans.drills import SimulatedCrash
from tillhouse.plans.erasure import erase_customers
from tillhouse.plans.silver import FACT_COLUMNS, build_wide_fact
from tillhouse.runtime import create_literal_df, union_by_name
from tillhouse.sources import bucketed
from tillhouse.sources.landing import DropRejected

WEDNESDAY = date(2024, 3, 6)


def make_source_files_df(spark, *files: str):
    return create_literal_df(spark, [(name,) for name in files], "source_file string")


def test_retraction_survives_crash_and_preserves_erasure(
    spark, zone, warehouse, monkeypatch, tmp_path
):
    fact = warehouse.table("silver", "sales")
    bad_file = f"raw/orders/{TUESDAY}/a.csv"
    write_daily_files(zone, MONDAY)
    refresh_sales_fact(warehouse, read_unapplied_files(warehouse, zone))
    monday_rows = collect_sorted_rows(fact.read().select(*FACT_COLUMNS))
    write_landing_file(
        zone,
        "orders",
        TUESDAY,
        "order_id,customer_id,order_date,product,price\no404,1001,2024-04-01,Gift,7\n",
    )
    refresh_sales_fact(warehouse, read_unapplied_files(warehouse, zone))
    write_landing_file(
        zone, "customers", WEDNESDAY, "customer_id,name,country\n9999,Late Comer,Fiji\n"
    )
    write_landing_file(zone, "sales", WEDNESDAY, "sale_id,order_id\ns9,o404\ns10,o4\n")
    refresh_all(warehouse, read_unapplied_files(warehouse, zone))
    erase_customers(
        warehouse, create_literal_df(spark, [(9999,)], "customer_id bigint")
    )
    settled_folder = fact.version.folders["settled-000001"]

    def simulate_crash(*_) -> None:
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(retraction, "refresh_all", simulate_crash)
        retract_applied_files(warehouse, make_source_files_df(spark, bad_file), zone)
    assert collect_sorted_rows(fact.read().select(*FACT_COLUMNS)) == monday_rows

    (tmp_path / "wrong.txt").write_text(bad_file)
    location_args = [
        "--landing",
        zone.root,
        "--warehouse",
        warehouse.root,
        "--name",
        warehouse.name,
    ]
    assert (
        main(["refresh", *location_args, "--retract", str(tmp_path / "wrong.txt")]) == 0
    )
    affected_df = (
        fact.read()
        .where("order_id IN ('o4', 'o404')")
        .select("sale_id", "product", "country", "customer_name")
    )
    matched = ("Tablet", "Fiji", None)
    unmatched = (None, None, None)
    assert_same_rows(
        collect_sorted_rows(affected_df),
        [("s4", *matched), ("s10", *matched), ("s8", *unmatched), ("s9", *unmatched)],
    )
    assert (
        fact.read().count() == len(monday_rows) + 2
        and fact.version.folders["settled-000001"] == settled_folder
    )
    assert_gold_matches_rebuild(fact.read(), warehouse)
    assert not any(df.inputFiles() for _, df in read_unapplied_files(warehouse, zone))


def test_compacted_batches_roll_back_together_and_require_all_source_files(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(bucketed, "FOLD_AT_BATCHES", 2)
    days = (MONDAY, TUESDAY, WEDNESDAY)
    source_file = F.col("source_file")
    batches = [
        make_raw_batch(spark, range(8 * i, 8 * i + 10), day)
        for i, day in enumerate(days)
    ]
    tables = (
        union_by_name(df for _, df in entity_batches)
        for entity_batches in zip(*batches)
    )
    raw = RawTables(
        *(
            df.withColumn("source_file", F.col("load_date").cast("string"))
            for df in tables
        )
    )
    for day in days:
        refresh_sales_fact(warehouse, raw.where(source_file == str(day)), buckets=3)
    assert get_rollback_points(warehouse) == {0, 2}

    version_before = warehouse.table("silver", "sales").version
    bad_files_df = make_source_files_df(spark, str(TUESDAY), "never sent")
    with pytest.raises(DropRejected, match=str(MONDAY)):
        retract_applied_files(
            warehouse, bad_files_df, raw.where(source_file != str(MONDAY))
        )
    assert warehouse.table("silver", "sales").version == version_before
    assert not warehouse.table("bronze", "retracted_files").exists

    assert retract_applied_files(warehouse, bad_files_df, raw) == 0
    expected_df = build_wide_fact(raw.where(source_file != str(TUESDAY))).select(
        *FACT_COLUMNS
    )
    assert_same_rows(
        collect_sorted_rows(warehouse.read("silver", "sales").select(*FACT_COLUMNS)),
        collect_sorted_rows(expected_df),
    )
    assert (
        get_history_table(warehouse, "sales", "order_id").table.version.buckets["count"]
        == 3
    )
    assert retract_applied_files(warehouse, bad_files_df, raw) is None
    assert_gold_matches_rebuild(expected_df, warehouse)

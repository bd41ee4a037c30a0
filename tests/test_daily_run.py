from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    CUSTOMERS_CSV,
    ORDERS_CSV,
    SALES_CSV,
    write_daily_files,
    write_landing_file,
)
from tests.comparison import assert_same_rows, collect_sorted_rows
from tillhouse.plans import gold, silver
from tillhouse.plans.backfill import backfill, gold_history
from tillhouse.plans.bronze import ingest
from tillhouse.plans.daily_run import STEPS, run_day
from tillhouse.plans.fact import to_weighted_fact
from tillhouse.runtime import new_scratch_path
from tillhouse.sources.landing import DropRejected, LandingZone
from tillhouse.sources.synthetic import default_products
from tillhouse.sources.warehouse import Warehouse

DAY = date(2024, 3, 21)
NEXT_DAY = date(2024, 3, 22)
MARCH_1, MARCH_5, MARCH_11 = (date(2024, 3, day) for day in (1, 5, 11))
ONE_SALE = "\n".join(SALES_CSV.splitlines()[:2])


@pytest.fixture(scope="module")
def finished(spark) -> Warehouse:
    zone = LandingZone(spark, new_scratch_path(spark, "landing"))
    warehouse = Warehouse.scratch(spark)
    write_daily_files(zone, DAY)
    write_daily_files(zone, NEXT_DAY, sales=ONE_SALE)
    assert run_day(zone, warehouse, DAY, default_products(spark)) == list(STEPS)
    return warehouse


def test_row_counts_and_lineage(finished):
    assert [finished.read(*step).count() for step in STEPS] == [
        6,
        7,
        8,
        5,
        8,
        9,
        6,
        5,
        4,
        6,
    ]
    assert {dtype for _, dtype in finished.read("bronze", "orders").dtypes} == {
        "string"
    }
    assert finished.read("silver", "customers").columns[-2:] == [
        "load_date",
        "source_file",
    ]
    assert finished.read("silver", "sales").columns == list(silver.FACT_COLUMNS)


def test_customer_ltv(finished):
    assert_same_rows(
        collect_sorted_rows(finished.read("gold", "customer_ltv")),
        [
            (1001, "ANA SILVA", 2500.5, 833.5, 3, MARCH_11, MARCH_1, 2, 10, 625.125),
            (9999, None, 300.0, 300.0, 1, MARCH_11, MARCH_11, 1, 0, 150.0),
            (1002, "BO CHEN", 200.0, 200.0, 1, MARCH_1, MARCH_1, 1, 0, 100.0),
            (1002, "CY DIAZ", 200.0, 200.0, 1, MARCH_1, MARCH_1, 1, 0, 100.0),
            (None, None, 120.0, 120.0, 2, MARCH_5, MARCH_5, 1, 0, 40.0),
            (1003, None, 100.25, 100.25, 1, MARCH_5, MARCH_5, 1, 0, 50.125),
        ],
    )


def test_high_value_customers_breaks_ties_by_name(finished):
    top_customers_df = gold.high_value_customers(
        finished.read("gold", "customer_ltv"), k=3
    )
    assert [row.customer_name for row in top_customers_df.collect()] == [
        "ANA SILVA",
        None,
        "BO CHEN",
    ]


def test_product_performance(finished):
    assert_same_rows(
        collect_sorted_rows(finished.read("gold", "product_performance")),
        [
            (1, "Laptop", 2100.25, 3, 2100.25 / 3, 310.0, 1),
            (2, "Phone", 900.5, 3, 900.5 / 3, 120.0, 2),
            (3, "Tablet", 300.0, 1, 300.0, 0.0, 3),
            (5, "Headphones", 120.0, 1, 120.0, 12.0, 4),
            (None, None, None, 1, None, 5.0, 5),
        ],
    )


def test_daily_summary_sorted_by_date_descending(finished):
    assert [
        tuple(row)
        for row in gold.sort_by_date_desc(
            finished.read("gold", "daily_sales_summary")
        ).collect()
    ] == [
        (MARCH_11, 800.5, 2, 2, 400.25, 0.0),
        (MARCH_5, 220.25, 2, 1, 110.125, 22.0),
        (MARCH_1, 2400.0, 4, 2, 600.0, 420.0),
        (None, None, 1, 0, None, 5.0),
    ]


def test_revenue_can_use_final_amount(finished):
    billed_df = gold.daily_metrics(
        to_weighted_fact(finished.read("silver", "sales"), "final_amount")
    )
    assert (
        billed_df.where(F.col("order_date") == MARCH_11).first().daily_revenue == 880.55
    )


def test_unknown_columns_pass_through_despite_name_collisions(zone, warehouse):
    def append_csv_columns(csv_text: str, names: str, values: str) -> str:
        header, *records = csv_text.splitlines()
        return "\n".join(
            [f"{header},{names}", *(f"{record},{values}" for record in records)]
        )

    write_daily_files(
        zone,
        DAY,
        customers=append_csv_columns(
            CUSTOMERS_CSV, "tier.name,Channel,price", "gold,fair,list"
        ),
        orders=append_csv_columns(ORDERS_CSV, "channel,country", "web,Shipping Land"),
        sales=append_csv_columns(SALES_CSV, "CHANNEL,Product", "till,box"),
    )
    ingest(zone, warehouse, DAY)
    silver.build_silver(warehouse)
    sale = (
        warehouse.read("silver", "sales")
        .where(F.col("sale_id") == "s1")
        .first()
        .asDict()
    )
    assert (sale["country"], sale["product"], sale["price"]) == (
        "Portugal",
        "Laptop",
        1000,
    )
    extra_values = {
        value for name, value in sale.items() if name not in silver.FACT_COLUMNS
    }
    assert extra_values == {
        "gold",
        "fair",
        "list",
        "web",
        "Shipping Land",
        "till",
        "box",
    }


@pytest.mark.parametrize("fault", ["missing", "reordered", "shorter"])
def test_rejected_drop_leaves_tables_unchanged(spark, zone, warehouse, fault):
    write_daily_files(zone, DAY)
    ingest(zone, warehouse, DAY)
    write_daily_files(zone, NEXT_DAY, sales=None if fault == "missing" else SALES_CSV)
    if fault != "missing":
        mismatched_csv = SALES_CSV.replace(
            "discount,tax", "tax,discount" if fault == "reordered" else "tax"
        )
        write_landing_file(zone, "sales", NEXT_DAY, mismatched_csv, "b.csv")

    with pytest.raises(DropRejected):
        run_day(zone, warehouse, NEXT_DAY, default_products(spark))
    assert {
        (table.layer, table.read().first().load_date) for table in warehouse.tables()
    } == {("bronze", str(DAY))}


def test_crashed_run_resumes_from_persisted_state(spark, zone, warehouse, monkeypatch):
    products_df = default_products(spark)
    write_daily_files(zone, DAY)
    write_daily_files(zone, NEXT_DAY, sales=ONE_SALE)
    run_day(zone, warehouse, DAY, products_df)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        patch.setattr(
            silver,
            "enrich_sales",
            lambda sales_df, *_: sales_df.where(F.raise_error("disk full").isNull()),
        )
        run_day(zone, warehouse, NEXT_DAY, products_df)
    assert warehouse.read("silver", "sales").count() == 9

    reopened = Warehouse(spark, warehouse.root, f"{warehouse.name}_again")
    assert run_day(zone, reopened, NEXT_DAY, products_df, resume=True) == list(
        STEPS[5:]
    )
    assert {table.notes["load_date"] for table in reopened.tables()} == {str(NEXT_DAY)}
    assert [tuple(row)[1:] for row in gold.control_totals(reopened).collect()] == [
        (1, 1000.0, 1)
    ] * 4

    # With nothing left to resume, a new run starts and picks up the corrected files.
    write_landing_file(zone, "sales", NEXT_DAY, SALES_CSV)
    assert run_day(zone, reopened, NEXT_DAY, products_df, resume=True) == list(STEPS)
    assert reopened.read("silver", "sales").count() == 9


def test_backfill_overwrites_only_replayed_dates(spark, zone, warehouse):
    def get_revenue_by_date() -> dict:
        history_df = gold_history(warehouse, "high_value_customers").read()
        return dict(
            history_df.groupBy("load_date").agg(F.sum("total_revenue")).collect()
        )

    write_daily_files(zone, MARCH_1, orders=None)
    write_daily_files(zone, MARCH_5)
    write_landing_file(zone, "sales", MARCH_5, SALES_CSV.replace("tax", "TAX"), "b.csv")
    # Duplicate and blank column names are valid as long as all files in a drop have the same header.
    write_daily_files(
        zone,
        DAY,
        sales=SALES_CSV.replace("tax", "Discount").replace(
            "final_amount", "final_amount,"
        ),
    )
    write_daily_files(zone, NEXT_DAY)
    report_df = backfill(zone, warehouse, default_products(spark))
    assert [tuple(row) for row in report_df.collect()] == [
        (MARCH_1, False, None, None, None, None, None),
        (MARCH_5, False, None, None, None, None, None),
        (DAY, True, 5, 7, 8, 9, 3420.75),
        (NEXT_DAY, True, 5, 7, 8, 9, 3420.75),
    ]

    write_landing_file(zone, "sales", NEXT_DAY, ONE_SALE)
    backfill(zone, warehouse, default_products(spark), [NEXT_DAY])
    assert get_revenue_by_date() == {DAY: 3420.75, NEXT_DAY: 1000.0}
    assert len(warehouse.tables()) == 4

"""Tests for control totals, file retraction and masked data sharing, using handwritten sample files."""

import hmac
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    CUSTOMERS_CSV,
    ORDERS_CSV,
    SALES_CSV,
    local,
    write_daily_files,
    write_landing_file,
    make_raw_df,
)
from tests.comparison import collect_sorted_rows
from tillhouse.cli import main
from tillhouse.entities import CUSTOMERS, ORDERS, TABLE_NAMES, RawTables
from tillhouse.functions.tokens import tokenizer
from tillhouse.plans import gold, retraction
from tillhouse.plans.audit import (
    DAILY_TABLES,
    GOLD_TABLES,
    TotalsMismatch,
    audit_report,
)
from tillhouse.plans.daily_run import run_day
from tillhouse.plans.drills import SimulatedCrash
from tillhouse.plans.retraction import retract_files
from tillhouse.plans.sharing import (
    mask_customers,
    publish_share,
    shared_customer_revenue,
)
from tillhouse.reports.backlog import open_order_backlog
from tillhouse.runtime import create_literal_df
from tillhouse.sources.synthetic import default_products
from tillhouse.sources.warehouse import Table, TableNotFound, Warehouse

DAY = date(2024, 3, 20)
# Dummy secret for tests only.
SECRET = "not a real secret"


def delete_one_stored_row(df) -> None:
    """Simulate data loss by deleting the first row of the Parquet file with the most rows."""
    path = max(
        map(local, df.inputFiles()), key=lambda file: pq.read_metadata(file).num_rows
    )
    pq.write_table(pq.read_table(path).slice(1), path)
    path.with_name(f".{path.name}.crc").unlink()


def reference_hmac_token(value: object, secret: str = SECRET) -> str:
    return hmac.new(secret.encode(), str(value).encode(), "sha256").hexdigest()


def test_gold_is_not_published_on_control_total_mismatch(
    spark, zone, warehouse, monkeypatch
):
    products_df = default_products(spark)
    write_daily_files(zone, DAY)
    run_day(zone, warehouse, DAY, products_df)
    published_versions = [warehouse.table("gold", name).version for name in GOLD_TABLES]
    expected_totals = {
        "row_count": "9",
        "revenue": "3420.75",
        "order_count": "9",
        "billed": "6406.13",
    }
    assert warehouse.table("silver", "sales").version.totals == expected_totals

    def stage_and_delete_row(table: Table, *args, **kwargs):
        version = original_stage(table, *args, **kwargs)
        delete_one_stored_row(version.read(spark))
        return version

    original_stage = Table.stage
    with monkeypatch.context() as patch, pytest.raises(
        TotalsMismatch, match="row_count of daily_sales_summary was 4"
    ):
        patch.setattr(Table, "stage", stage_and_delete_row)
        gold.publish_gold(warehouse, products_df, ["daily_sales_summary"])

    original_daily_metrics = gold.daily_metrics
    revenue = F.col("daily_revenue")
    inflated_revenue = F.when(
        F.col("order_date") == "2024-03-01", revenue + 0.01
    ).otherwise(revenue)
    with monkeypatch.context() as patch, pytest.raises(
        TotalsMismatch, match="revenue differs.*3420.76"
    ):
        patch.setattr(
            gold,
            "daily_metrics",
            lambda fact_df: original_daily_metrics(fact_df).withColumn(
                "daily_revenue", inflated_revenue
            ),
        )
        gold.publish_gold(warehouse, products_df)

    delete_one_stored_row(warehouse.read("silver", "sales"))
    with pytest.raises(TotalsMismatch, match="order_count differs"):
        gold.publish_gold(
            warehouse, products_df, ["customer_ltv"], measure="final_amount"
        )
    assert [
        warehouse.table("gold", name).version for name in GOLD_TABLES
    ] == published_versions
    assert {row[:2] for row in audit_report(warehouse).collect() if not row.agrees} == {
        ("silver", "sales")
    }


def test_batched_retraction_recovers_from_crash_and_matches_clean_run(
    spark, zone, warehouse, monkeypatch
):
    def make_files_df(*tables: str):
        return create_literal_df(
            spark,
            [(f"raw/{table}/{DAY}/wrong.csv",) for table in tables],
            "source_file string",
        )

    def simulate_crash(*_) -> None:
        raise SimulatedCrash

    products_df = default_products(spark)
    clean_warehouse = Warehouse.scratch(spark)
    with pytest.raises(TableNotFound):
        retract_files(clean_warehouse, make_files_df("sales"))
    assert clean_warehouse.tables() == []
    write_daily_files(zone, DAY)
    run_day(zone, clean_warehouse, DAY, products_df)

    write_landing_file(
        zone, "customers", DAY, CUSTOMERS_CSV + "9999,Wrong Person,,,\n", "wrong.csv"
    )
    write_landing_file(
        zone,
        "orders",
        DAY,
        ORDERS_CSV + "o404,1001,2024-03-20,Monitor,1,50,PLACED\n",
        "wrong.csv",
    )
    write_landing_file(zone, "sales", DAY, SALES_CSV, "wrong.csv")
    run_day(zone, warehouse, DAY, products_df, buckets=2)

    gold_tables = [("gold", name) for name in GOLD_TABLES]
    assert retract_files(warehouse, make_files_df("sales", "nowhere")) == [
        ("bronze", "sales"),
        ("silver", "sales"),
        *gold_tables,
    ]
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(retraction, "republish_gold", simulate_crash)
        retract_files(warehouse, make_files_df("customers", "orders"))
    assert retract_files(warehouse, make_files_df()) == gold_tables
    assert retract_files(warehouse, make_files_df(*TABLE_NAMES)) == []

    assert warehouse.table("silver", "orders").version.buckets["count"] == 2
    for table_id in DAILY_TABLES:
        assert collect_sorted_rows(warehouse.read(*table_id)) == collect_sorted_rows(
            clean_warehouse.read(*table_id)
        )


@pytest.mark.parametrize("secret", [SECRET, "ü" * 32, "longer than a block " * 4])
def test_tokens_match_standard_hmac_and_query_plan_hides_key(spark, secret):
    values = ["", "Zoë 😀", None]
    values_df = create_literal_df(
        spark, [(value,) for value in values], "value string"
    ).repartition(1)
    tokens_df = values_df.select(
        "value", tokenizer(spark, secret)(F.col("value")).alias("token")
    )
    assert dict(tokens_df.collect()) == {
        value: None if value is None else reference_hmac_token(value, secret)
        for value in values
    }
    assert "0x" not in tokens_df._jdf.queryExecution().toString()


def test_suppresses_country_and_signup_year_for_small_groups(spark):
    records = [
        (1, "Peru", "2021-05-05"),
        (2, "Peru", "2021-01-01"),
        (3, "Peru", "2022-01-01"),
        (3, "Peru", "2022-02-02"),
    ]
    records += [
        (None, "Peru", "2022-01-01"),
        (4, "peru", "2021-01-01"),
        (5, "Chile", "bad"),
        (6, "Chile", None),
    ]
    customers_df = make_raw_df(
        spark,
        CUSTOMERS,
        *(dict(zip(("customer_id", "country", "signup_date"), row)) for row in records),
    )
    masked_rows = mask_customers(
        customers_df, lambda value: value, min_group_size=2
    ).collect()
    unsuppressed = {
        (row.customer_token, row.country, row.signup_year)
        for row in masked_rows
        if row.country or row.signup_year
    }
    assert len(masked_rows) == 8 and unsuppressed == {
        (1, "Peru", 2021),
        (2, "Peru", 2021),
        (5, "Chile", None),
        (6, "Chile", None),
    }


def test_share_preserves_joins_and_revenue_without_storing_pii(zone, warehouse):
    write_daily_files(
        zone,
        DAY,
        customers=CUSTOMERS_CSV.replace("ana@", " ANA@").replace("\n", ",phone\n"),
    )
    publish_share(
        RawTables(*(zone.read_drop(name, DAY) for name in TABLE_NAMES)),
        warehouse,
        SECRET,
        min_group_size=1,
    )
    report = {
        row.email_token: row for row in shared_customer_revenue(warehouse).collect()
    }
    assert report[reference_hmac_token("ana@example.com")][2:] == (
        "Portugal",
        2024,
        3,
        Decimal("2500.50"),
    )
    assert {
        report[reference_hmac_token(f"{name}@example.com")].customer_token
        for name in ("bo", "cy")
    } == {reference_hmac_token(1002)}
    assert (
        report[reference_hmac_token("nokey@example.com")][2:] == (None, None, 0, 0)
        and len(report) == 6
    )

    files = [path for path in local(warehouse.root).rglob("[!._]*") if path.is_file()]
    stored_text = str(
        [
            (
                pq.read_table(path).to_pydict()
                if path.suffix == ".parquet"
                else path.read_text()
            )
            for path in files
        ]
    )
    assert "Laptop" in stored_text
    sensitive_values = (
        SECRET,
        "Silva",
        "example.com",
        "'1001'",
        "'o1'",
        "'s1'",
        "'phone'",
        ".csv",
    )
    assert not any(value in stored_text for value in sensitive_values)


def test_share_and_retract_commands(spark, awkward, zone, warehouse, tmp_path, capsys):
    warehouse_args = ["--warehouse", warehouse.root, "--name", warehouse.name]
    (tmp_path / "secret").write_text(f"{SECRET}\n")
    assert (
        main(
            [
                "share",
                "--export",
                awkward,
                *warehouse_args,
                "--secret-file",
                str(tmp_path / "secret"),
            ]
        )
        == 0
    )
    assert reference_hmac_token("o7") in {
        row.order_token
        for row in spark.table(f"{warehouse.name}_silver.masked_orders").collect()
    }

    write_daily_files(zone, DAY)
    run_day(zone, warehouse, DAY, products=None)
    (tmp_path / "files").write_text(f"raw/orders/{DAY}/a.csv\n")
    assert main(["retract", *warehouse_args, "--files", str(tmp_path / "files")]) == 0
    assert "3420.75" in capsys.readouterr().out
    assert collect_sorted_rows(
        warehouse.read("gold", "product_performance").select("product", "order_count")
    ) == [(None, 8)]


def test_backlog_tracks_order_reopened_after_delivery(spark):
    def make_order(
        day: int, status: str, order_id: str | None = "o", price: str = "10"
    ) -> dict:
        fields = {
            "order_id": order_id,
            "order_status": status,
            "quantity": "2",
            "price": price,
        }
        return fields | {"load_date": date(2024, 1, day)}

    records = [
        make_order(1, " placed"),
        make_order(1, " placed"),
        make_order(3, "SHIPPED", price="11"),
        make_order(4, "DELIVERED"),
        make_order(7, "SHIPPED"),
    ]
    orders_df = make_raw_df(
        spark,
        ORDERS,
        *records,
        make_order(7, "SHIPPED", "p", price="n/a"),
        make_order(9, "PLACED", None),
    )
    assert sorted(
        (row[0].day, *row[1:]) for row in open_order_backlog(orders_df).collect()
    ) == [
        *(
            (1, "PLACED", 0, 1, 20),
            (2, "PLACED", 0, 1, 20),
            (3, "SHIPPED", 0, 1, 22),
            (7, "SHIPPED", 0, 2, 20),
        ),
        *(
            (8, "SHIPPED", 0, 1, 0),
            (8, "SHIPPED", 7, 1, 20),
            (9, "SHIPPED", 0, 1, 0),
            (9, "SHIPPED", 7, 1, 20),
        ),
    ]

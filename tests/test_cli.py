import pytest

from tillhouse.cli import main, named_queries
from tillhouse.sources.warehouse import Warehouse

pytestmark = pytest.mark.usefixtures("spark")


def test_pipeline_runs_end_to_end_on_generated_data(spark, tmp_path, capsys):
    landing_args = ["--landing", str(tmp_path / "landing")]
    warehouse_args = ["--warehouse", str(tmp_path / "tables"), "--name", "from_cli"]
    assert (
        main(
            [
                "generate",
                *landing_args,
                "--date",
                "2024-05-06",
                "--unique-ids",
                "--sales",
                "700",
            ]
        )
        == 0
    )
    assert (
        main(["run-day", *landing_args, *warehouse_args, "--date", "2024-05-06"]) == 0
    )
    assert "product_performance" in capsys.readouterr().out
    totals_df = spark.sql(
        "SELECT count(product_id), sum(order_count) FROM from_cli_gold.product_performance"
    )
    assert totals_df.first() == (5, 700)
    assert main(["audit", *warehouse_args]) == main(["recover", *landing_args]) == 0

    assert (
        main(["run-day", *landing_args, *warehouse_args, "--date", "2024-05-07"]) == 1
    )
    assert main(["watch", *landing_args, *warehouse_args, "--table", "sales"]) == 0
    assert (
        Warehouse(spark, warehouse_args[1]).read("bronze", "streamed_sales").count()
        == 700
    )

    assert (
        main(
            [
                "generate",
                *landing_args,
                "--date",
                "2024-05-08",
                "--unique-ids",
                "--sales",
                "10",
            ]
        )
        == 0
    )
    assert main(["changes", *landing_args, *warehouse_args]) == 0
    change_count_sql = (
        "SELECT count(*) FROM from_cli_silver.export_changes WHERE table_name = 'sales'"
    )
    assert spark.sql(change_count_sql).first()[0] == 700 + 10

    capsys.readouterr()
    assert main(["erase", *warehouse_args, "--dormant-since", "2024-06-01"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == 6
    assert (
        spark.sql("SELECT count(customer_name) FROM from_cli_silver.sales").first()[0]
        == 0
    )


def test_query_command_writes_result(spark, awkward, tmp_path):
    assert (
        main(
            [
                "query",
                "monthly_customer_flow",
                "--export",
                awkward,
                "--out",
                str(tmp_path / "flow"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "flow")).count() == 12


def test_list_command_prints_every_query(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        named_queries()
    )

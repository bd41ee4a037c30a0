"""Tests for external catalogs, source-provided product IDs, full-export change logs and customer erasure."""

import csv
from collections import defaultdict
from datetime import date

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.builders import ORDERS_CSV, local, write_daily_files, write_landing_file
from tests.comparison import assert_same_rows, collect_sorted_rows
from tillhouse.entities import TABLE_NAMES
from tillhouse.plans.daily_run import run_day
from tillhouse.plans.erasure import erase_customers, erasure_report
from tillhouse.plans.from_catalog import build_layers, layer_report
from tillhouse.quality import queries as quality
from tillhouse.quality.changes import log_changes
from tillhouse.runtime import create_literal_df
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.export import Export
from tillhouse.sources.synthetic import default_products
from tillhouse.sources.warehouse import Warehouse

FIRST, SECOND, THIRD = (date(2024, 3, day) for day in (1, 2, 9))


def test_build_layers_reads_and_writes_plain_catalog_tables(spark, zone, tmp_path):
    write_daily_files(zone, FIRST)
    catalog_options = {"prefix": "their_shop", "root": str(tmp_path / "catalog")}
    for name in TABLE_NAMES:
        zone.read_drop(name, FIRST).write.saveAsTable(
            f"{Catalog(spark, **catalog_options).create_layer('bronze')}.{name}"
        )

    for table_format in ("parquet", "orc"):
        catalog = Catalog(spark, table_format=table_format, **catalog_options)
        build_layers(catalog, default_products(spark))
        report = {
            (row.layer, row.table_name): row[2:]
            for row in layer_report(catalog).collect()
        }
        assert report["silver", "customers"] == (table_format, 5, None)
        assert report["silver", "sales"] == (table_format, 9, 3420.75)
        assert report["gold", "daily_sales_summary"] == (table_format, 4, 3420.75)
    assert (
        spark.sql("SELECT count(*) FROM their_shop_gold.product_performance").first()[0]
        == 5
    )


def test_uses_product_ids_from_orders(zone, warehouse):
    product_id_column = ["product_id", " 7 ", "7", "8", "x", "7", "9", ""]
    write_daily_files(
        zone,
        FIRST,
        orders="\n".join(
            map(",".join, zip(ORDERS_CSV.splitlines(), product_id_column))
        ),
    )
    run_day(zone, warehouse, FIRST, products=None)

    ranked_df = warehouse.read("gold", "product_performance").orderBy("popularity_rank")
    assert list(
        map(tuple, ranked_df.select("product_id", "product", "order_count").collect())
    ) == [
        *((7, "Laptop", 3), (8, "Phone", 2), (7, "Phone", 1)),
        *((None, "Headphones", 1), (None, "Tablet", 1), (None, None, 1)),
    ]
    assert (
        warehouse.read("gold", "customer_ltv")
        .where("customer_id = 1001")
        .first()
        .unique_products_bought
        == 1
    )


def test_erasure_removes_pii_from_all_files_and_preserves_revenue(
    spark, zone, warehouse
):
    products_df = default_products(spark)
    write_daily_files(zone, FIRST)
    run_day(zone, warehouse, FIRST, products_df)
    customer_ids_df = create_literal_df(spark, [(1002,), (None,)], "customer_id bigint")
    assert erase_customers(warehouse, customer_ids_df) == []

    stored_text = "".join(
        str(pq.read_table(path).to_pydict())
        for path in local(warehouse.root).rglob("part-*.parquet")
    )
    assert "ANA SILVA" in stored_text and not any(
        value in stored_text.lower() for value in ("bo chen", "cy diaz", "bo@example")
    )
    ltv_df = warehouse.read("gold", "customer_ltv")
    assert collect_sorted_rows(
        ltv_df.where("customer_id = 1002").select("customer_name", "total_revenue")
    ) == [(None, 400.0)]
    assert ltv_df.agg(F.sum("total_revenue")).first()[0] == 3420.75

    # A second run changes nothing and only reports the directories it did not write itself.
    report = collect_sorted_rows(erasure_report(warehouse))
    reopened = Warehouse(spark, warehouse.root, warehouse.name)
    assert ("bronze_customers", True, 2, 1, 0, 0) in report
    remaining_paths = erase_customers(reopened, customer_ids_df.limit(0))
    assert (
        collect_sorted_rows(erasure_report(reopened)) == report
        and len(remaining_paths) == 6
        and all(local(path).exists() for path in remaining_paths)
    )


def test_logs_changes_between_exports_and_reruns_single_date(zone, warehouse):
    write_landing_file(
        zone,
        "sales",
        FIRST,
        "sale_id,tax,discount\ns1,1,\ns2,2,2\ns2,1,3\ns3,3,3\n,9,9\n",
    )
    write_landing_file(
        zone, "sales", SECOND, 'discount,sale_id,tax\n"",s1,1\n3,s2,1\n4,s4,4\n'
    )
    write_landing_file(zone, "sales", THIRD, "sale_id,tax\ns1,1\ns2, 1\n")
    write_landing_file(
        zone, "sales", THIRD, "sale_id,tax,discount\ns3,3,3\ns4,4,4\n", "b.csv"
    )
    change_log = warehouse.table("silver", "export_changes")
    log_changes(zone, change_log)

    second_changes = [
        ("sales", SECOND, "s3", "deleted", None),
        ("sales", SECOND, "s4", "inserted", None),
    ]
    third_changes = [
        ("sales", THIRD, "s2", "changed", "discount,tax"),
        ("sales", THIRD, "s3", "inserted", None),
    ]
    assert_same_rows(
        collect_sorted_rows(change_log.read().drop("old_values", "new_values")),
        second_changes + third_changes,
    )
    changed_row = change_log.read().where("change_type = 'changed'").first()
    assert (changed_row.old_values["tax"], changed_row.new_values["tax"]) == ("1", " 1")

    files = change_log.read([str(SECOND)]).inputFiles()
    write_landing_file(zone, "sales", THIRD, "sale_id,tax,discount\ns1,1,\ns2,1,3\n")
    log_changes(zone, change_log, [THIRD])
    assert change_log.read([str(SECOND)]).inputFiles() == files
    assert_same_rows(
        collect_sorted_rows(change_log.read().drop("old_values", "new_values")),
        second_changes + third_changes[1:],
    )


def test_compares_source_columns_that_collide_with_lineage_columns(zone, warehouse):
    write_landing_file(
        zone, "sales", FIRST, "sale_id,source_file,load_date\ns1,till,x\ns2,till,x\n"
    )
    write_landing_file(
        zone, "sales", SECOND, "sale_id,source_file,load_date\ns1,till,x\ns2,web,x\n"
    )
    change_log = warehouse.table("silver", "export_changes")
    log_changes(zone, change_log)
    assert collect_sorted_rows(change_log.read().drop("old_values", "new_values")) == [
        ("sales", SECOND, "s2", "changed", "source_file")
    ]


def test_change_log_matches_brute_force(spark, shop):
    lines_by_path = defaultdict(list)
    snapshots = defaultdict(lambda: defaultdict(dict))
    for path, _, line in sorted(Export(spark, shop).export_lines.collect()):
        lines_by_path[path] += [line] if line.strip() else []
    for path, lines in lines_by_path.items():
        _, table, day, *name_parts = path.split("/")
        for record in (
            csv.DictReader(lines)
            if len(name_parts) == 1 and path.endswith(".csv")
            else ()
        ):
            values = {
                column: record[column] or ""
                for column in sorted(record.keys() - {None})
            }
            rows_by_key, key = (
                snapshots[table][date.fromisoformat(day)],
                values[f"{table[:-1]}_id"],
            )
            rows_by_key[key] = max(
                values, rows_by_key.get(key, {}), key=lambda row: list(row.values())
            )

    expected = []
    for table, snapshots_by_day in snapshots.items():
        for previous_day, day in zip(
            sorted(snapshots_by_day), sorted(snapshots_by_day)[1:]
        ):
            old, new = snapshots_by_day[previous_day], snapshots_by_day[day]
            for key in (old.keys() | new.keys()) - {""}:
                if key not in old or key not in new:
                    expected.append(
                        (table, day, key, "inserted" if key in new else "deleted", None)
                    )
                elif changed_columns := [
                    column
                    for column in new[key]
                    if new[key][column] != old[key][column]
                ]:
                    expected.append(
                        (table, day, key, "changed", ",".join(changed_columns))
                    )
    assert_same_rows(collect_sorted_rows(quality.export_changes(spark, shop)), expected)

"""A retraction rejoins only the affected orders and still matches a full rebuild."""

from tests.builders import make_raw_df
from tests.comparison import collect_sorted_rows
from tests.spark_work import counted_rows
from tillhouse.entities import CUSTOMERS, ORDERS, SALES, TABLE_NAMES, RawTables
from tillhouse.plans.audit import audit_report
from tillhouse.plans.gold import publish_gold
from tillhouse.plans.retraction import retract_files
from tillhouse.plans.silver import build_silver, build_wide_fact
from tillhouse.runtime import create_literal_df
from tillhouse.sources.warehouse import Warehouse

ROWS = 2000
BAD_FILE_LINEAGE = {"source_file": "wrong.csv"}


def write_bronze_tables(warehouse: Warehouse, rows_by_entity: dict) -> None:
    for entity, rows in rows_by_entity.items():
        rows = make_raw_df(
            warehouse.spark,
            entity,
            *({"source_file": "right.csv"} | row for row in rows),
        )
        warehouse.table("bronze", entity.name).replace(rows)


def write_all_layers(warehouse: Warehouse, rows_by_entity: dict) -> None:
    write_bronze_tables(warehouse, rows_by_entity)
    build_silver(warehouse)
    publish_gold(warehouse, None)


def retract_bad_file(warehouse: Warehouse) -> None:
    retract_files(
        warehouse,
        create_literal_df(warehouse.spark, [("wrong.csv",)], "source_file string"),
    )


def assert_fact_matches_rebuild(warehouse: Warehouse) -> None:
    bronze = RawTables(*(warehouse.read("bronze", name) for name in TABLE_NAMES))
    assert collect_sorted_rows(
        warehouse.read("silver", "sales")
    ) == collect_sorted_rows(build_wide_fact(bronze))


def test_retraction_shuffles_only_affected_orders(spark, warehouse, as_if_large):
    customers = [{"customer_id": 1}, {"customer_id": 2, "name": "kept"}]
    customers += [
        {"customer_id": 2, "name": "again"} | BAD_FILE_LINEAGE,
        {"customer_id": 3, "name": "gone"} | BAD_FILE_LINEAGE,
    ]
    customer_by_order = {f"o{n}": 1 for n in range(ROWS)} | {"a": 2, "b": 3, None: 3}
    orders = [
        {"order_id": order_id, "customer_id": customer_id, "price": "1"}
        for order_id, customer_id in customer_by_order.items()
    ]
    orders += [
        orders[0] | BAD_FILE_LINEAGE,
        {"order_id": "c", "customer_id": 1} | BAD_FILE_LINEAGE,
    ]
    sales = [{"order_id": order_id} for order_id in [*customer_by_order, "c"]]
    write_all_layers(
        warehouse,
        {
            CUSTOMERS: customers,
            ORDERS: orders,
            SALES: [*sales, sales[1] | BAD_FILE_LINEAGE, BAD_FILE_LINEAGE],
        },
    )

    with counted_rows(spark) as row_counts:
        retract_bad_file(warehouse)
    assert row_counts["shuffled"] < ROWS / 2
    assert [warehouse.read("silver", name).count() for name in TABLE_NAMES] == [
        2,
        len(customer_by_order),
        len(sales),
    ]
    assert_fact_matches_rebuild(warehouse)
    assert all(row.agrees for row in audit_report(warehouse).collect())


def test_retraction_fully_rebuilds_stale_silver(warehouse):
    write_all_layers(
        warehouse,
        {
            CUSTOMERS: [{"customer_id": 1}],
            ORDERS: [{"order_id": "a"}],
            SALES: [{"order_id": "a"}],
        },
    )
    write_bronze_tables(
        warehouse,
        {
            ORDERS: [
                {"order_id": "a", "customer_id": 1, "price": "2"},
                {"order_id": "b"} | BAD_FILE_LINEAGE,
            ]
        },
    )
    retract_bad_file(warehouse)
    assert collect_sorted_rows(
        warehouse.read("silver", "sales").select("order_id", "customer_id", "price")
    ) == [("a", 1, 2)]

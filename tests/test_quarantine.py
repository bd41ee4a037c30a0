import pytest
from pyspark.sql import functions as F

from tests.builders import make_raw_df
from tillhouse.entities import CUSTOMERS, ORDERS, SALES, RawTables
from tillhouse.quality import quarantine


@pytest.fixture
def raw(spark) -> RawTables:
    valid_order = {
        "order_id": "o1",
        "customer_id": 1,
        "quantity": " 5 ",
        "price": "2000.004",
    }
    invalid_order = {
        "order_id": "o2",
        "quantity": "6",
        "price": "n/a",
        "product": "Phone",
    }
    return RawTables(
        make_raw_df(spark, CUSTOMERS),
        make_raw_df(spark, ORDERS, valid_order, invalid_order),
        make_raw_df(spark, SALES, {}),
    )


def test_valid_rows_are_cast_and_invalid_rows_are_quarantined_intact(raw, warehouse):
    quarantine.validate(raw, warehouse)
    (accepted,) = warehouse.read("silver", "accepted_orders").collect()
    assert list(accepted.asDict()) == raw.orders.columns
    assert (accepted.order_id, accepted.quantity, accepted.price) == ("o1", 5, 2000)
    assert warehouse.read("silver", "accepted_sales").isEmpty()

    (quarantined,) = (
        warehouse.read("silver", "quarantine")
        .where(F.col("table_name") == "orders")
        .collect()
    )
    assert (
        quarantined.raw_row.keys() == set(raw.orders.columns)
        and quarantined.raw_row["product"] == "Phone"
    )
    assert [tuple(violation) for violation in quarantined.faults] == [
        ("customer_id", "missing_key", None),
        ("quantity", "out_of_range", "6"),
        ("price", "unreadable", "n/a"),
    ]


def test_row_count_mismatch_prevents_publishing(raw, warehouse, monkeypatch):
    original_fn = quarantine._judged
    monkeypatch.setattr(
        quarantine, "_judged", lambda df, entity: original_fn(df, entity).limit(1)
    )
    with pytest.raises(quarantine.RowCountMismatch):
        quarantine.validate(raw, warehouse)
    assert warehouse.tables() == []

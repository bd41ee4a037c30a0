"""Merges and star schema loads shuffle and write only the necessary rows, even with too many keys to broadcast."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.builders import make_raw_df
from tests.comparison import collect_sorted_rows
from tests.spark_work import counted_rows
from tillhouse.entities import CUSTOMERS, ORDERS, SALES, RawTables
from tillhouse.incremental.star import (
    DIMENSIONS,
    UNKNOWN_MEMBER,
    load_star,
    sales_with_dimensions,
    count_unresolved_keys,
)
from tillhouse.operators import key_filter
from tillhouse.operators.merge import MergeSpec, key_bucket, latest_by_key_sql
from tillhouse.runtime import create_literal_df
from tillhouse.sources.synthetic import default_products

ROWS = 2000
LATEST_BY_ID_MERGE = MergeSpec(
    "id", lambda: key_bucket("id", 2), latest_by_key_sql("load", "id")
)


def make_load_df(spark, num_rows: int, load_id: int):
    """Build a batch with the ids below ``num_rows``, replacing id 0 with null."""
    return spark.range(num_rows).select(
        F.nullif("id", F.lit(0)).alias("id"), F.lit(load_id).alias("load")
    )


def expected_after_second_load(changed: int) -> dict:
    return {row_id or None: 2 if row_id < changed else 1 for row_id in range(ROWS)}


def test_merge_on_read_does_not_shuffle_unchanged_rows(spark, warehouse, as_if_large):
    table = warehouse.table("silver", "merged")
    LATEST_BY_ID_MERGE.apply(table, make_load_df(spark, ROWS, 1))
    LATEST_BY_ID_MERGE.apply(table, make_load_df(spark, 10, 2))
    assert table.version.waiting
    with counted_rows(spark) as row_counts:
        merged = table.read().collect()
    assert len(merged) == ROWS and dict(merged) == expected_after_second_load(10)
    assert row_counts["shuffled"] <= 30


@pytest.mark.parametrize("changed", [20, ROWS // 2])
def test_key_filter_false_positives_do_not_drop_rows(
    spark, warehouse, monkeypatch, changed
):
    monkeypatch.setattr(key_filter, "WORDS", 1 + changed // 20)
    table = warehouse.table("silver", "merged")
    LATEST_BY_ID_MERGE.apply(table, make_load_df(spark, ROWS, 1))
    LATEST_BY_ID_MERGE.apply(table, make_load_df(spark, changed, 2))
    assert bool(table.version.waiting) == (changed == 20)
    for merged in (table.read().collect(), spark.table(table.sql_name).collect()):
        assert len(merged) == ROWS and dict(merged) == expected_after_second_load(
            changed
        )


def test_star_load_writes_each_sale_and_order_once(spark, warehouse):
    day, ids = date(2024, 1, 1), range(ROWS)
    sale_rows = [
        {
            "sale_id": f"s{n}",
            "order_id": f"o{n}",
            "sale_date": str(day),
            "load_date": day,
        }
        for n in ids
    ]
    corrected_sale = sale_rows[0] | {"final_amount": "5", "load_date": date(2024, 1, 2)}
    raw = RawTables(
        make_raw_df(
            spark, CUSTOMERS, {"customer_id": 1, "country": "Peru", "load_date": day}
        ),
        make_raw_df(
            spark,
            ORDERS,
            *({"order_id": f"o{n}", "customer_id": 1, "load_date": day} for n in ids),
        ),
        make_raw_df(spark, SALES, *sale_rows, corrected_sale),
    )
    with counted_rows(spark) as row_counts:
        load_star(warehouse, raw, default_products(spark))
    assert (
        2 * ROWS <= row_counts["written"] < 2.5 * ROWS
        and row_counts["shuffled"] < 6 * ROWS
    )

    sales_df = sales_with_dimensions(warehouse).select(
        "sale_id", "country", "final_amount"
    )
    assert sorted(collect_sorted_rows(sales_df)) == sorted(
        (f"s{n}", "Peru", None if n else 5) for n in ids
    )
    key_schema = ", ".join(f"{key} string" for key in DIMENSIONS.values())
    assert count_unresolved_keys(
        warehouse,
        create_literal_df(
            spark, [("stray", UNKNOWN_MEMBER, UNKNOWN_MEMBER)], key_schema
        ),
    ) == {"dim_customer": 1}

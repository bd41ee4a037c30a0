"""Tests comparing approximate aggregations with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.comparison import query_duckdb
from tillhouse.reports import estimates, queries


@pytest.fixture(params=["shop", "awkward"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_unique_customers(spark, folder):
    customers_by_period = defaultdict(list)
    for day, customer_id in query_duckdb(
        folder, "SELECT order_date, customer_id FROM typed_orders"
    ):
        if day and customer_id is not None:
            for period in (("day", day), ("month", day.replace(day=1)), ("all", None)):
                customers_by_period[period].append(customer_id)

    estimated = queries.approx_unique_customers(spark, folder).collect()
    actual = {(grain, start): counts for grain, start, *counts in estimated}
    assert actual.keys() == customers_by_period.keys()
    for period, customer_ids in customers_by_period.items():
        assert actual[period] == [
            len(customer_ids),
            pytest.approx(len(set(customer_ids)), rel=0.05, abs=2),
        ]


def test_order_value_quantiles(spark, folder):
    values_by_group = defaultdict(list)
    for category, month, value in query_duckdb(
        folder,
        "SELECT category, date_trunc('month', order_date)::DATE, quantity * price::DECIMAL(28, 2) AS amount"
        " FROM latest_orders LEFT JOIN product_list USING (product) WHERE amount IS NOT NULL ORDER BY amount",
    ):
        values_by_group[category, month].append(value)

    estimated = queries.approx_order_value_quantiles(spark, folder).collect()
    actual = {(row.category, row.order_month): row for row in estimated}
    assert actual.keys() == values_by_group.keys()
    for group, values in values_by_group.items():
        count, row = len(values), actual[group]
        assert row.order_count == count and row.p50 <= row.p90 <= row.p99
        for name, quantile in estimates.QUANTILES.items():
            ranks = range(
                bisect_left(values, row[name]) + 1, bisect_right(values, row[name]) + 1
            )
            assert any(
                abs(rank - quantile * count) <= 0.005 * count + 1 for rank in ranks
            )


def test_frequent_customers_when_cardinality_exceeds_sketch_capacity(
    spark, as_if_large
):
    row_id = F.col("id")
    customer_id = (
        F.when(row_id % 3 == 0, -1)
        .when(row_id % 660 == 1, -2)
        .when(row_id % 2100 == 2, -3)
        .when(row_id % 50 > 0, row_id)
    )
    orders_df = spark.range(600_000, numPartitions=3).select(
        customer_id.alias("customer_id")
    )
    exact_counts = Counter(orders_df.dropna().toArrow()["customer_id"].to_pylist())
    actual = estimates.frequent_customers(orders_df).collect()

    assert {row.customer_id for row in actual} == {-1, -2}
    for row_id in actual:
        assert row_id.total_rows == exact_counts.total()
        assert row_id.estimated_rows == pytest.approx(
            exact_counts[row_id.customer_id], abs=0.0005 * exact_counts.total()
        )


def test_frequent_customers_is_empty_for_empty_input(spark):
    assert (
        estimates.frequent_customers(spark.range(0).toDF("customer_id")).collect() == []
    )


def test_all_customers_are_frequent_in_small_table(spark, awkward):
    exact_counts = query_duckdb(
        awkward,
        "SELECT customer_id, count(*) FROM raw_orders WHERE customer_id IS NOT NULL GROUP BY ALL",
    )
    assert {
        row[0]: row[1]
        for row in queries.approx_frequent_customers(spark, awkward).collect()
    } == dict(exact_counts)

"""Test reports and data quality checks against hand-calculated results for a small sample dataset."""

import math
from datetime import date, timedelta
from decimal import Decimal
from functools import partial

import pytest

from tests.builders import make_raw_df
from tests.comparison import assert_same_rows, collect_sorted_rows
from tillhouse.entities import CUSTOMERS, ORDERS, SALES, RawTables
from tillhouse.incremental.customers import join_customers_as_of
from tillhouse.plans.fact import build_weighted_fact
from tillhouse.quality import arrivals, drift, files, integrity
from tillhouse.quality.profile import profile_columns
from tillhouse.reports import (
    customer_activity,
    customer_value,
    estimates,
    products,
    revenue,
    statuses,
)
from tillhouse.runtime import create_literal_df
from tillhouse.sources.export import LINE_ARCHIVE_SCHEMA
from tillhouse.sources.synthetic import default_products

day = partial(date, 2024)

# The last field is the load date. Customer 2 and order o1 appear twice; customer 9 and order "lost" are orphan keys.
SAMPLE_ROWS = {
    CUSTOMERS: [
        (1, "ann", None, " pt ", None, day(1, 1)),
        (2, "bo", None, "CL", None, day(1, 1)),
        (2, "Bob", None, "cl", None, day(2, 1)),
    ],
    ORDERS: [
        ("o1", 1, "2024-01-10", "Laptop", "1", "100", "PLACED", day(1, 10)),
        ("o1", 1, "2024-01-10", "Laptop", "1", "110", "SHIPPED", day(1, 13)),
        ("o2", 1, "2024-01-10", "Phone", "2", "50", " cancelled", day(1, 10)),
        ("o3", 1, "2024-02-09", "Phone", "1", "60", "DELIVERED", day(2, 9)),
        ("o4", 1, "2024-04-09", "Laptop", "3", "200", "PLACED", day(4, 9)),
        ("o5", 2, "2024-02-01", "Phone", "1", "70", "PLACED", day(2, 1)),
        ("o6", 9, "soon", "Tablet", "1", "n/a", None, day(4, 19)),
    ],
    SALES: [
        ("s1", "o1", "2024-01-10", "110", "10", "10", "110", day(1, 10)),
        ("s2", "o2", "2024-01-10", "100", None, "10", "110", day(1, 10)),
        ("s3", "o5", "2024-02-01", "70", "0", "7", "77", day(2, 1)),
        ("s4", "o5", "2024-02-02", "-70", "0", "-7", "-77", day(2, 2)),
        ("s5", "lost", "2024-02-03", "10", "0", "1", "11", day(2, 3)),
    ],
}


def to_decimals(*amounts: int) -> tuple[Decimal, ...]:
    return tuple(Decimal(f"{amount}.00") for amount in amounts)


@pytest.fixture(scope="module")
def raw(spark) -> RawTables:
    def make_entity_df(entity, rows):
        return make_raw_df(
            spark,
            entity,
            *(dict(zip([*entity.columns, "load_date"], row)) for row in rows),
        )

    return RawTables(
        *(make_entity_df(entity, rows) for entity, rows in SAMPLE_ROWS.items())
    )


def assert_result_rows(result_df, *expected: tuple) -> None:
    assert_same_rows(collect_sorted_rows(result_df), list(expected))


def test_cohort_retention(raw):
    january = [(day(1, 1), month_offset, 1, 1, 1.0) for month_offset in (0, 1, 3)]
    assert_result_rows(
        customer_activity.cohort_retention(raw.orders),
        *january,
        (day(2, 1), 0, 1, 1, 1.0),
    )


def test_monthly_flow(raw):
    flows = [
        (1, 1, 0, 0, 0),
        (2, 1, 1, 0, 0),
        (0, 0, 0, 0, 2),
        (1, 0, 0, 1, 0),
        (0, 0, 0, 0, 1),
        *[(0,) * 5] * 7,
    ]
    assert_result_rows(
        customer_activity.monthly_flow(raw.orders, 2024),
        *((day(month, 1), *flow) for month, flow in enumerate(flows, 1)),
    )


def test_purchase_gaps(raw):
    assert_result_rows(
        customer_activity.purchase_gaps(raw.orders),
        (1, 3, day(4, 9), 30, 60, 45.0, 45.0),
    )


def test_net_lifetime_value(raw):
    assert_result_rows(
        customer_value.net_lifetime_value(raw),
        (1, "ANN", *to_decimals(110), 1, 1, 55.0),
        (2, "BOB", *to_decimals(0), 2, 1, 0.0),
    )


def test_status_transitions(raw):
    assert_result_rows(
        statuses.status_transitions(raw.orders), ("PLACED", "SHIPPED", 1, 3.0, 3)
    )


def test_product_pairs(spark, raw):
    assert_result_rows(
        products.same_day_pairs(raw.orders, default_products(spark)),
        (1, 2, 1, 2, 3, 4 / 6),
    )


def test_tax_report(raw):
    assert_result_rows(
        revenue.tax_report(raw),
        (day(1, 1), "PT", 2, 0, *to_decimals(210, 10, 20, 220)),
        (day(2, 1), "CL", 2, 1, *to_decimals(0, 0, 0, 0)),
        (day(2, 1), None, 1, 0, *to_decimals(10, 0, 1, 11)),
    )


def test_orphan_keys(raw):
    orphans = ("order_customer", "9", 1, day(4, 19), day(4, 19)), (
        "sale_order",
        "lost",
        1,
        day(2, 3),
        day(2, 3),
    )
    assert_result_rows(integrity.find_orphan_keys(raw), *orphans)


def test_join_fanout(raw):
    assert_result_rows(
        integrity.compute_join_fanout(raw),
        ("o1", 1, 2, 2, *to_decimals(210, 100)),
        ("o5", 2, 1, 4, *to_decimals(280, 210)),
    )


def test_unbilled_orders(raw):
    assert_result_rows(
        integrity.unbilled_orders(raw.orders, raw.sales),
        ("o3", 1, day(2, 9), "DELIVERED", *to_decimals(60), 70),
        ("o4", 1, day(4, 9), "PLACED", *to_decimals(600), 10),
        ("o6", 9, None, None, None, None),
    )


def test_revenue_ranking(raw):
    assert_result_rows(
        customer_value.revenue_ranking(build_weighted_fact(raw, "customer_name")),
        (1, "ANN", *to_decimals(260), 1, 260 / 540),
        (2, "BO", *to_decimals(140), 2, 400 / 540),
        (2, "BOB", *to_decimals(140), 3, 1.0),
        (None, None, *to_decimals(0), 4, 1.0),
    )


def test_top_customers_by_country(raw):
    assert_result_rows(
        customer_value.top_customers_by_country(
            build_weighted_fact(raw, "customer_name", "country")
        ),
        (" pt ", 1, 1, "ANN", *to_decimals(260), 3, 1.0),
        ("CL", 1, 2, "BO", *to_decimals(140), 2, 1.0),
        ("cl", 1, 2, "BOB", *to_decimals(140), 2, 1.0),
        (None, 1, None, None, *to_decimals(0), 1, None),
    )


def test_rfm_scores(raw):
    scores = (1, 266, 4, *to_decimals(420), 3, 3, 3), (
        2,
        334,
        1,
        *to_decimals(70),
        1,
        1,
        1,
    )
    assert_result_rows(customer_value.rfm_scores(raw.orders, 2024), *scores)


def test_monthly_product_ranks(spark, raw):
    assert_result_rows(
        products.monthly_ranks(build_weighted_fact(raw), default_products(spark)),
        (day(1, 1), 1, 2, *to_decimals(210), 1, None, None),
        (day(1, 1), 2, 1, *to_decimals(50), 2, None, None),
        (day(2, 1), 2, 4, *to_decimals(280), 1, 2, 1),
    )


def test_revenue_cube_monthly_subtotals_and_grand_total(spark, raw):
    assert_result_rows(
        revenue.revenue_cube(
            build_weighted_fact(raw, "country"), default_products(spark)
        ).where("rolled_up >= 6"),
        (6, None, None, day(1, 1), *to_decimals(260, 20), 3, 1),
        (6, None, None, day(2, 1), *to_decimals(280, 0), 4, 1),
        (6, None, None, None, *to_decimals(0, 0), 1, 0),
        (7, None, None, None, *to_decimals(540, 20), 8, 2),
    )


def test_rolling_revenue_at_window_boundaries(raw):
    metrics_by_date = {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            revenue.rolling_revenue(build_weighted_fact(raw), 2024)
        )
    }
    assert len(metrics_by_date) == 366
    assert metrics_by_date[day(1, 16)] == (*to_decimals(0, 260, 260, 260), 1, None)
    assert metrics_by_date[day(1, 17)] == (*to_decimals(0, 0, 260, 260), 1, -1.0)
    assert metrics_by_date[day(2, 6)] == (*to_decimals(0, 280, 540, 540), 2, None)
    assert metrics_by_date[day(2, 7)] == (*to_decimals(0, 280, 280, 540), 1, None)


def test_discount_bands(spark, raw):
    assert_result_rows(
        revenue.discount_bands(raw.sales, raw.orders, default_products(spark)),
        ("Laptop", 5, 1, *to_decimals(110, 10), 1.0),
        ("Phone", 0, 2, *to_decimals(170, 0), 1.5),
        (None, 0, 1, *to_decimals(10, 0), None),
    )


def test_status_mix(raw):
    assert_result_rows(
        statuses.status_mix(raw.orders),
        ("Laptop", 1, 1, 0, 0, 0, 0.0, *to_decimals(0)),
        ("Phone", 1, 0, 1, 1, 0, 1 / 3, *to_decimals(50)),
        ("Tablet", 0, 0, 0, 0, 1, 0.0, *to_decimals(0)),
    )


def test_signup_conversion_includes_day_30(spark, raw):
    signups = [
        (1, "2023-12-11"),
        (1, "2024-01-05"),
        (2, "2023-12-31"),
        (3, "2023-12-01"),
        (9, "2024-01-01"),
        (4, "?"),
    ]
    customers = make_raw_df(
        spark,
        CUSTOMERS,
        *(
            {"customer_id": customer_id, "signup_date": signup_date}
            for customer_id, signup_date in signups
        ),
    )
    december = (date(2023, 12, 1), 3, 1, 0, 1, 1, 1 / 3)
    january = (day(1, 1), 1, 1, 0, 0, 0, 0.0)
    assert_result_rows(
        customer_activity.signup_conversion(customers, raw.orders), december, january
    )


def test_only_refund_fails_reconciliation(raw):
    assert_result_rows(
        integrity.find_mismatched_sales(raw.sales, raw.orders),
        ("s4", "o5", day(2, 2), False, False, True, True, False),
    )


def test_prices_at_half_and_twice_median_are_not_outliers(spark):
    prices = ("10", "12.5", "20", "30", "50", "61")
    orders = make_raw_df(
        spark,
        ORDERS,
        *({"order_id": price, "product": "Phone", "price": price} for price in prices),
    )
    assert_result_rows(
        integrity.price_outliers(orders),
        ("10", "Phone", *to_decimals(10), 25.0, 6),
        ("61", "Phone", *to_decimals(61), 25.0, 6),
    )


def test_arrival_lags_use_earliest_load_date(spark, raw):
    order_loads = [
        ("a", day(1, 4)),
        ("b", day(1, 8)),
        ("b", day(3, 1)),
        ("c", day(1, 8)),
        (None, day(1, 9)),
    ]
    rows = (
        {"order_id": order_id, "order_date": "2024-01-05", "load_date": load_date}
        for order_id, load_date in order_loads
    )
    lags = ("orders", -1, 1, 1 / 3), ("orders", 3, 2, 1.0), ("sales", 0, 5, 1.0)
    assert_result_rows(
        arrivals.arrival_lags(make_raw_df(spark, ORDERS, *rows), raw.sales), *lags
    )


def test_drop_completeness_reports_missing_days_and_duplicates(spark):
    order_loads = [
        ("a", 1, "a.csv"),
        ("a", 1, "b.csv"),
        ("a", 3, "c.csv"),
        ("b", 3, "c.csv"),
    ]
    rows = (
        {"order_id": order_id, "load_date": day(1, load_day), "source_file": filename}
        for order_id, load_day, filename in order_loads
    )
    raw_tables = RawTables(
        make_raw_df(spark, CUSTOMERS),
        make_raw_df(spark, ORDERS, *rows),
        make_raw_df(spark, SALES),
    )
    assert_result_rows(
        arrivals.drop_completeness(raw_tables),
        ("orders", day(1, 1), 2, 2, 1, 1, False),
        ("orders", day(1, 2), 0, 0, 0, 0, True),
        ("orders", day(1, 3), 1, 2, 1, 1, False),
        *(
            (table, day(1, load_day), 0, 0, 0, 0, True)
            for table in ("customers", "sales")
            for load_day in (1, 2, 3)
        ),
    )


def test_customer_column_profile(raw):
    assert_result_rows(
        profile_columns(raw).where("table_name = 'customers'").drop("table_name"),
        ("customer_id", 3, 0, 2, 1, "2", 2),
        ("name", 3, 0, 3, 3, "Bob", 1),
        ("email", 3, 3, 0, None, None, 0),
        ("country", 3, 0, 3, 4, " pt ", 1),
        ("signup_date", 3, 3, 0, None, None, 0),
    )


def test_quantiles_preserve_decimal_precision_for_large_values(spark):
    orders = make_raw_df(
        spark,
        ORDERS,
        {"order_id": "o", "quantity": "3", "price": "1234567890123456.78"},
    )
    quantiles = estimates.order_value_quantiles(orders, default_products(spark))
    assert_result_rows(
        quantiles, (None, None, 1, *[Decimal("3703703670370370.34")] * 3)
    )


def test_resent_order_restates_published_daily_totals(raw):
    assert_result_rows(
        arrivals.find_restated_days(raw, day(1, 10)),
        (day(1, 10), *to_decimals(150, 260, 110), 2, 3),
    )


def test_as_of_join_uses_customer_attributes_at_order_date(spark, raw):
    earlier_order = make_raw_df(
        spark, ORDERS, {"order_id": "o7", "customer_id": 2, "order_date": "2024-01-31"}
    )
    joined_df = join_customers_as_of(
        raw.orders.where("customer_id > 1").union(earlier_order), raw.customers
    )
    result_df = joined_df.select("order_id", "customer_name", "customer_load_date")
    assert_result_rows(
        result_df, ("o5", "BOB", day(2, 1)), ("o6", None, None), ("o7", "BO", day(1, 1))
    )


def test_revenue_bridge(raw):
    assert_result_rows(
        revenue.revenue_bridge(raw),
        (day(1, 1), *to_decimals(260, -100, -50, 0, -10, 10, 0, 0, 110)),
        (day(2, 1), *to_decimals(280, -140, 0, -140, 0, 0, 0, 0, 0)),
        (None, *to_decimals(0, 0, 0, 0, 0, 0, 0, 11, 11)),
    )


def make_orders_df(spark, columns: str, *rows: tuple):
    records = (
        dict(zip(columns.split(), row), order_id=str(index))
        for index, row in enumerate(rows)
    )
    return make_raw_df(spark, ORDERS, *records)


def test_frequent_itemsets_require_at_least_two_customers(spark):
    baskets = {
        1: "Laptop Phone Tablet",
        2: "Laptop Phone Tablet Monitor Monitor",
        3: "Laptop Gift",
    }
    orders = make_orders_df(
        spark,
        "customer_id product",
        *(
            (customer_id, product)
            for customer_id in baskets
            for product in baskets[customer_id].split()
        ),
    )
    two_customer_itemsets = [
        (2, None, None),
        (3, None, None),
        (1, 2, None),
        (1, 3, None),
        (2, 3, None),
        (1, 2, 3),
    ]
    result_df = products.find_frequent_itemsets(orders, default_products(spark))
    assert_result_rows(
        result_df,
        (1, None, None, 3, 1.0),
        *((*ids, 2, 2 / 3) for ids in two_customer_itemsets),
    )


def test_revenue_anomalies_exclude_twice_baseline_and_flag_days_without_orders(spark):
    tuesdays = [str(day(10, 15) + timedelta(weeks=week)) for week in range(12)]
    prices = [*["100"] * 8, "200", "201", None, "50"]
    order_rows = (
        (tuesday, "Phone", price) for tuesday, price in zip(tuesdays, prices) if price
    )
    orders = make_orders_df(spark, "order_date product price", *order_rows)
    result_df = revenue.revenue_anomalies(orders, default_products(spark), 2024)
    assert_result_rows(
        result_df,
        ("Phone", day(12, 17), *to_decimals(201), 100.0, "high"),
        ("Phone", day(12, 24), *to_decimals(0), 100.0, "low"),
    )


def test_demand_classes(spark):
    mondays = [str(day(1, 1) + timedelta(weeks=week)) for week in range(52)]
    order_rows = [(monday, "Laptop", "1", "100") for monday in mondays] + [
        (mondays[0], "Tablet", "1", "20")
    ]
    order_rows += [(monday, "Phone", "2", "10") for monday in mondays[:39]]
    orders = make_orders_df(spark, "order_date product quantity price", *order_rows)
    assert_result_rows(
        products.demand_classes(orders, default_products(spark).limit(4), 2024),
        (1, "Laptop", 52, *to_decimals(5200), 0.0, "A", "X"),
        (2, "Phone", 78, *to_decimals(780), math.sqrt(1 / 3), "B", "Y"),
        (3, "Tablet", 1, *to_decimals(20), math.sqrt(51), "C", "Z"),
        (4, "Monitor", 0, *to_decimals(0), None, "C", "Z"),
    )


def make_line_archive_df(spark, file_contents: dict[str, str]):
    lines = [
        (f"raw/customers/{path}", *line)
        for path in file_contents
        for line in enumerate(file_contents[path].split("\n"), 1)
    ]
    return create_literal_df(spark, lines, LINE_ARCHIVE_SCHEMA)


def test_check_files(spark):
    file_contents = {
        "2024-01-01/a.csv": ",".join(CUSTOMERS.columns)
        + '\n1,"Lee, Ann",,,\n\n2,x\n3,,,,,',
        "2024-01-01/b.csv": " \n" + ",".join(reversed(CUSTOMERS.columns)),
        "2024-01-01/c.csv": "",
        "2024-02-30/a.csv": "customer_id\n1",
    }
    assert_result_rows(
        files.check_files(make_line_archive_df(spark, file_contents)).drop(
            "file_path", "table_name"
        ),
        ("ok", day(1, 1), 3, 1, 1),
        ("reordered", day(1, 1), 0, 0, 0),
        ("changed", day(1, 1), 0, 0, 0),
        ("ignored", None, None, None, None),
    )


def test_header_changes(spark):
    file_contents = {
        "2024-01-01/a.csv": "a,b,c",
        "2024-01-05/a.csv": "a,c,d,e",
        "2024-01-05/b.csv": "a,c,d",
    }
    assert_result_rows(
        drift.detect_header_changes(make_line_archive_df(spark, file_contents)).drop(
            "table_name"
        ),
        (day(1, 5), "b", "removed", 2, None),
        (day(1, 5), "c", "moved", 3, 2),
        (day(1, 5), "d", "added", None, 3),
        (day(1, 5), "e", "inconsistent", None, 4),
    )


def test_value_drift_detects_price_unit_change_to_cents(spark):
    orders = make_orders_df(
        spark, "price load_date", *[("150", day(1, 9)), ("15000", day(2, 9))] * 4
    )
    drifted_df = drift.compute_value_drift(orders, default_products(spark)).where(
        "has_drifted"
    )
    # With additive smoothing of 0.5 per bin, the proportions shift from (0.9, 0.1) to (0.1, 0.9).
    assert_result_rows(
        drifted_df,
        *((day(month, 1), "price", 4, 2 * 0.8 * math.log(9), True) for month in (1, 2)),
    )

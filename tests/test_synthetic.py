import uuid
from collections import Counter
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tests.comparison import collect_sorted_rows
from tillhouse.cli import main
from tillhouse.entities import STATUSES
from tillhouse.sources import queries
from tillhouse.sources.export import Export
from tillhouse.sources.synthetic import PRODUCTS, Generator, default_products

TODAY = date(2024, 2, 10)


def test_generated_orders_use_catalog_products(spark, awkward):
    catalog_products = {
        row.product for row in Export(spark, awkward).products.collect()
    }
    assert {
        order.product for order in queries.generate_orders(spark, awkward).collect()
    } == catalog_products


def test_generated_batch_satisfies_business_rules(spark):
    raw = Generator(TODAY).drop(spark, customers=1000, orders=2000, sales=2500)
    customers, orders, sales = (df.collect() for _, df in raw)
    assert [len(customers), len(orders), len(sales)] == [1000, 2000, 2500]
    assert [df.columns for _, df in raw] == [entity.columns for entity, _ in raw]

    customer_ids = {customer.customer_id for customer in customers}
    assert (
        900 < len(customer_ids) < 1000
        and min(customer_ids) >= 1000
        and max(customer_ids) <= 9999
    )
    assert {order.customer_id for order in orders} <= customer_ids
    assert {order.product for order in orders} == set(PRODUCTS)
    assert {order.order_status for order in orders} == set(STATUSES)
    assert {order.quantity for order in orders} == {1, 2, 3, 4, 5}
    assert all(100 <= order.price <= 2000 for order in orders)
    order_dates = {order.order_date for order in orders}
    assert (min(order_dates), max(order_dates)) == (date(2024, 1, 1), TODAY)

    orders_by_id = {order.order_id: order for order in orders}
    assert Counter(Counter(sale.order_id for sale in sales).values()) == {
        1: 1500,
        2: 500,
    }
    assert (
        len({sale.sale_id for sale in sales if uuid.UUID(sale.sale_id).version == 4})
        == 2500
    )
    for sale in sales:
        order, net_amount = (
            orders_by_id[sale.order_id],
            sale.total_amount - sale.discount,
        )
        assert (sale.sale_date, sale.total_amount) == (
            order.order_date,
            order.quantity * order.price,
        )
        assert 0 <= sale.discount <= sale.total_amount / 5 + Decimal("0.005")
        assert sale.tax == (net_amount / 10).quantize(Decimal("0.01"), ROUND_HALF_UP)
        assert sale.final_amount == net_amount + sale.tax


def test_customer_ids_are_unique_without_account_number_range(spark):
    customers_df = Generator(TODAY, account_numbers=None).customers(spark, 20_000)
    assert customers_df.select("customer_id").distinct().count() == 20_000


def test_rows_depend_on_seed_not_partitioning(spark, as_if_large):
    customers_df = Generator(TODAY).customers(spark, 50)
    customers_df = customers_df.union(customers_df.limit(5))
    baseline_rows = collect_sorted_rows(
        Generator(TODAY).orders(customers_df.coalesce(1), 300)
    )
    assert baseline_rows == collect_sorted_rows(
        Generator(TODAY).orders(customers_df.repartition(7), 300)
    )
    assert baseline_rows != collect_sorted_rows(
        Generator(TODAY, seed=1).orders(customers_df, 300)
    )
    assert len(baseline_rows) == 300


def test_order_ids_do_not_overlap_across_days(spark):
    today_df, tomorrow_df = (
        Generator(day).drop(spark).orders for day in (TODAY, TODAY + timedelta(days=1))
    )
    assert today_df.join(tomorrow_df, "order_id").isEmpty()


def test_generating_child_rows_requires_parent_rows(spark):
    with pytest.raises(ValueError, match="no rows"):
        Generator(TODAY).orders(Generator(TODAY).customers(spark, 0), 1)
    with pytest.raises(ValueError, match="sales need orders"):
        Generator(TODAY).drop(spark, orders=0)


def test_synthetic_rows_preserve_source_join_keys(spark, awkward):
    export = Export(spark, awkward)
    synthetic_customers_df = queries.generate_customers(spark, awkward)
    preserved_columns = ["customer_id", "country"]
    assert collect_sorted_rows(
        synthetic_customers_df.select(preserved_columns)
    ) == collect_sorted_rows(export.customers.select(preserved_columns))
    assert synthetic_customers_df.where(
        ~F.col("email").endswith("@example.com")
    ).isEmpty()

    orders_df = queries.generate_orders(spark, awkward)
    assert (
        orders_df.join(export.customers, "customer_id", "semi").count()
        == export.orders.count()
    )
    sales_df = queries.generate_sales(spark, awkward)
    assert collect_sorted_rows(sales_df.select("order_id")) == collect_sorted_rows(
        export.orders.select("order_id")
    )


@pytest.fixture(scope="module")
def long_list(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("products") / "list")
    products_df = spark.range(1_000_000).selectExpr(
        "id AS product_id", "'item, no. ' || id AS product", "'x' AS category"
    )
    products_df.write.parquet(path)
    return path


def test_large_product_catalog_is_not_collected_or_inlined_in_plan(
    spark, long_list, monkeypatch
):
    products_df = spark.read.parquet(long_list)
    collect_results = []
    original_collect = type(products_df).collect
    monkeypatch.setattr(
        type(products_df),
        "collect",
        lambda df: collect_results.append(original_collect(df)) or collect_results[-1],
    )
    orders_df = (
        Generator(TODAY)
        .selling(products_df)
        .orders(Generator(TODAY).customers(spark, 10), 5000)
    )

    assert (
        sum(map(len, collect_results)) < 20
        and "item, no." not in orders_df._jdf.queryExecution().toString()
    )
    sampled_ids = [
        int(order.product.removeprefix("item, no. ")) for order in orders_df.collect()
    ]
    decile_counts = Counter(product_id // 100_000 for product_id in sampled_ids)
    assert (
        len(sampled_ids) == 5000
        and sorted(decile_counts) == list(range(10))
        and min(decile_counts.values()) > 400
    )


def test_generate_like_export_uses_only_products_from_large_catalog(
    spark, awkward, long_list, zone
):
    options = [
        "--landing",
        zone.root,
        "--date",
        str(TODAY),
        "--like",
        awkward,
        "--products",
        long_list,
    ]
    assert main(["generate", *options]) == 0
    export = Export(spark, awkward)
    orders_df = zone.read_drop("orders", TODAY)
    assert (
        orders_df.join(spark.read.parquet(long_list), "product").count()
        == orders_df.count()
        == export.orders.count()
    )
    assert (
        zone.read_drop("sales", TODAY).join(orders_df, "order_id").count()
        == export.sales.count()
    )


def test_default_or_empty_products_df_yields_same_orders_as_builtin_list(spark):
    expected = collect_sorted_rows(Generator(TODAY).drop(spark, orders=200).orders)
    for products_df in (
        default_products(spark).repartition(3),
        default_products(spark).limit(0),
    ):
        assert (
            collect_sorted_rows(
                Generator(TODAY).selling(products_df).drop(spark, orders=200).orders
            )
            == expected
        )

"""Gold layer: four summary tables built from the sales fact. Null grouping keys always form their own group.

Product ids are looked up in the ``products`` list. If it is None, products are identified by the
source ``product_id`` on the orders.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import lifetime_value, total
from tillhouse.operators.joins import with_products
from tillhouse.operators.ranking import with_rank
from tillhouse.plans.audit import GOLD_TABLES, validate_gold_totals, control_measures
from tillhouse.plans.fact import to_weighted_fact, mean_price, order_count, revenue
from tillhouse.runtime import parallel_map, union_by_name
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.warehouse import Warehouse

TOP_CUSTOMERS_LIMIT = 20


def compute_customer_metrics(fact: DataFrame, product: str = "product") -> DataFrame:
    """Aggregate revenue, orders, first and last order dates and distinct products by customer id and name."""
    return fact.groupBy("customer_id", "customer_name").agg(
        revenue().cast("double").alias("total_revenue"),
        mean_price().alias("avg_order_value"),
        order_count().alias("total_orders"),
        F.max("order_date").alias("last_order_date"),
        F.min("order_date").alias("first_order_date"),
        F.count_distinct(product).alias("unique_products_bought"),
    )


def with_days_active(metrics: DataFrame) -> DataFrame:
    """Add the number of days between the first and last order; 0 if both are on the same date."""
    return metrics.withColumn(
        "days_customer_active",
        F.datediff("last_order_date", "first_order_date").cast("bigint"),
    )


def customer_ltv(fact: DataFrame, product: str = "product") -> DataFrame:
    """Return customer metrics with days active and ``clv``, defined as revenue / (orders + 1)."""
    metrics = with_days_active(compute_customer_metrics(fact, product))
    return metrics.withColumn("clv", lifetime_value("total_revenue", "total_orders"))


def product_metrics(fact: DataFrame, products: DataFrame | None) -> DataFrame:
    """Aggregate revenue, orders, mean price and discounts by exact product name. Unlisted products get a null id."""
    metrics = fact.groupBy(
        *(["product_id"] if products is None else []), "product"
    ).agg(
        revenue().cast("double").alias("total_revenue"),
        order_count().alias("order_count"),
        mean_price().alias("avg_sale_price"),
        total("discount").cast("double").alias("total_discounts"),
    )
    return metrics if products is None else with_product_ids(metrics, products)


def with_product_ids(metrics: DataFrame, products: DataFrame) -> DataFrame:
    return with_products(metrics, products).select("product_id", *metrics.columns)


def product_performance(fact: DataFrame, products: DataFrame | None) -> DataFrame:
    return with_popularity_rank(product_metrics(fact, products))


def with_popularity_rank(metrics: DataFrame) -> DataFrame:
    """Rank product metrics by order count. Product names are free text, so cardinality may be high."""
    order_by = [
        F.desc("order_count"),
        F.asc_nulls_last("product_id"),
        F.asc_nulls_last("product"),
    ]
    return with_rank(metrics, "popularity_rank", order_by)


def daily_metrics(fact: DataFrame) -> DataFrame:
    """Aggregate revenue, orders, customers, mean price and discounts by order date (not sale date)."""
    return fact.groupBy("order_date").agg(
        revenue().cast("double").alias("daily_revenue"),
        order_count().alias("daily_orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
        mean_price().alias("avg_order_price"),
        total("discount").cast("double").alias("total_discount_amount"),
    )


def sort_by_date_desc(daily: DataFrame) -> DataFrame:
    """Sort the daily summary newest first. Applied on read, since stored tables do not preserve row order."""
    return daily.orderBy(F.desc_nulls_last("order_date"))


def select_report_columns(ltv: DataFrame) -> DataFrame:
    return ltv.select(
        "customer_id",
        "customer_name",
        "total_revenue",
        "total_orders",
        "clv",
        "unique_products_bought",
    )


def high_value_customers(ltv: DataFrame, k: int = TOP_CUSTOMERS_LIMIT) -> DataFrame:
    """Return the top ``k`` rows of ``customer_ltv`` by revenue, breaking ties by id, then name."""
    order_by = [
        F.desc_nulls_last("total_revenue"),
        F.asc_nulls_last("customer_id"),
        F.asc_nulls_last("customer_name"),
    ]
    return select_report_columns(ltv.orderBy(*order_by).limit(k))


def store_gold(
    fact: DataFrame,
    products: DataFrame | None,
    write_table: Callable[[str, DataFrame], None],
    read_ltv: Callable[[], DataFrame],
    tables: Sequence[str] = tuple(GOLD_TABLES),
) -> None:
    """Compute the gold tables in parallel and pass each to ``write_table``.

    The top customers are computed last, from ``read_ltv``, to avoid aggregating the fact again.
    """
    if products is None and "product_id" not in fact.columns:
        fact = fact.withColumn("product_id", F.lit(None).cast("bigint"))
    builders = {
        "customer_ltv": lambda: customer_ltv(
            fact, "product_id" if products is None else "product"
        ),
        "product_performance": lambda: product_performance(fact, products),
        "daily_sales_summary": lambda: daily_metrics(fact),
    }
    parallel_map(
        fact.sparkSession,
        lambda name: write_table(name, builders[name]()),
        builders.keys() & set(tables),
    )
    if "high_value_customers" in tables:
        write_table("high_value_customers", high_value_customers(read_ltv()))


def publish_gold(
    warehouse: Warehouse | Catalog,
    products: DataFrame | None,
    tables: Sequence[str] = tuple(GOLD_TABLES),
    notes: dict | None = None,
    measure: str = "price",
) -> None:
    """Rebuild and publish the gold tables from the stored silver sales.

    A ``Warehouse`` uses write-audit-publish: all tables are staged with control totals and published only if they
    pass ``audit.validate_gold_totals``. Otherwise ``TotalsMismatch`` is raised and readers still see the old tables.
    """
    warehouse.create_layer("gold")
    if isinstance(warehouse, Catalog):
        store_gold(
            to_weighted_fact(warehouse.read("silver", "sales"), measure),
            products,
            lambda name, df: warehouse.table("gold", name).replace(df),
            lambda: warehouse.read("gold", "customer_ltv"),
            tables,
        )
        return

    spark = warehouse.spark
    fact_version = warehouse.table("silver", "sales").version
    staged = {}
    notes = (notes or {}) | {"measure": measure, "sent_ids": products is None}

    def stage_table(name: str, df: DataFrame) -> None:
        staged[name] = warehouse.table("gold", name).stage(
            df, notes=notes, totals=control_measures("gold", name)
        )

    def read_ltv() -> DataFrame:
        return (
            staged.get("customer_ltv")
            or warehouse.table("gold", "customer_ltv").version
        ).read(spark)

    store_gold(
        to_weighted_fact(fact_version.read(spark), measure),
        products,
        stage_table,
        read_ltv,
        tables,
    )
    validate_gold_totals(spark, staged, fact_version, measure)
    # Publish the top customers last, since that marks the run as complete.
    for names in (
        staged.keys() - {"high_value_customers"},
        staged.keys() & {"high_value_customers"},
    ):
        parallel_map(
            spark,
            lambda name: warehouse.table("gold", name).publish(staged[name]),
            names,
        )


def republish_gold(
    warehouse: Warehouse,
    tables: Sequence[str] = tuple(GOLD_TABLES),
    notes: dict | None = None,
) -> None:
    """Rebuild published gold tables after rows or values are removed from silver, using only the stored layers.

    The published measure, product ids and notes are preserved, and ``notes`` is merged in.
    """
    performance_table = warehouse.table("gold", "product_performance")
    published_products = performance_table.read().select(
        "product_id", "product", F.lit(None).cast("string").alias("category")
    )
    products = (
        None
        if performance_table.notes["sent_ids"]
        else published_products.where(F.col("product_id").isNotNull())
    )
    notes = warehouse.table("gold", tables[-1]).notes | (notes or {})
    publish_gold(warehouse, products, tables, notes, performance_table.notes["measure"])


def control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count, revenue and order count of each stored gold table. The three full tables must reconcile."""

    def compute_totals(name: str) -> DataFrame:
        measures = control_measures("gold", name)
        return warehouse.read("gold", name).agg(
            F.lit(name).alias("table_name"),
            measures["row_count"].alias("row_count"),
            measures["revenue"].cast("double").alias("revenue"),
            measures["order_count"].alias("order_count"),
        )

    return union_by_name(map(compute_totals, GOLD_TABLES))

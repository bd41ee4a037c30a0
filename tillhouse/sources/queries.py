"""Queries that exercise the landing zone, warehouse and data generator against an export folder.

They show how a shop's own data round-trips through each reader and writer. All output is written
to scratch space.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import LINEAGE_COLUMNS, ORDERS, TABLE_NAMES
from tillhouse.periods import LOAD_DATE
from tillhouse.runtime import new_scratch_path, union_by_name
from tillhouse.sources.export import Export
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.line_archive import archived_path, restore_to_scratch
from tillhouse.sources.synthetic import Generator
from tillhouse.sources.warehouse import LAYERS, Warehouse


def drop_with_lineage(
    spark: SparkSession, folder: str, table: str = "sales", load_date: date = LOAD_DATE
) -> DataFrame:
    """Return one drop's records as strings, with their load date and source file."""
    records_df = restore_to_scratch(
        Export(spark, folder).landing_lines, [load_date]
    ).read_drop(table, load_date)
    return records_df.withColumn("source_file", archived_path(F.col("source_file")))


def drop_records(
    spark: SparkSession, folder: str, table: str = "orders", load_date: date = LOAD_DATE
) -> DataFrame:
    """Return one drop's records as strings, with column names from its header."""
    return drop_with_lineage(spark, folder, table, load_date).drop(*LINEAGE_COLUMNS)


def landed_orders(
    spark: SparkSession, folder: str, load_date: date = LOAD_DATE
) -> DataFrame:
    """Write all orders as one CSV drop and read it back."""
    zone = LandingZone(spark, new_scratch_path(spark, "landing"))
    zone.land_drop("orders", Export(spark, folder).orders, load_date)
    return zone.read_drop("orders", load_date).drop("source_file")


def catalog_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Register the raw orders as a bronze table and read it by its catalog name."""
    warehouse = Warehouse.scratch(spark)
    warehouse.table("bronze", "orders").adopt(Export(spark, folder).path("raw_orders"))
    return spark.table(f"{warehouse.name}_bronze.orders")


def retyped_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw orders to a table, then overwrite it from itself with typed columns and no lineage."""
    table = Warehouse.scratch(spark).table("silver", "orders")
    table.replace(Export(spark, folder).orders)
    table.replace(ORDERS.typed(table.read()).drop(*LINEAGE_COLUMNS))
    return table.read()


def warehouse_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Create the three layers, register the export as bronze tables, and return each table's row count."""
    export = Export(spark, folder)
    warehouse = Warehouse.scratch(spark)
    for layer in LAYERS:
        warehouse.create_layer(layer)
    for name in TABLE_NAMES:
        warehouse.table("bronze", name).adopt(export.path(f"raw_{name}"))
    return union_by_name(
        table.read().agg(
            F.lit(table.layer).alias("layer"),
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
        )
        for table in warehouse.tables()
    )


def generate_customers(
    spark: SparkSession, folder: str, today: date = LOAD_DATE
) -> DataFrame:
    """Generate a synthetic customer for each real customer row, preserving its ID and country."""
    return Generator(today).stand_ins(Export(spark, folder).customers)


def generate_orders(
    spark: SparkSession, folder: str, today: date = LOAD_DATE
) -> DataFrame:
    """Generate synthetic orders for the export's customers and products, matching its order count."""
    export = Export(spark, folder)
    customers = export.customers.where(F.col("customer_id").isNotNull())
    return (
        Generator(today)
        .selling(export.products)
        .orders(customers, export.orders.count())
    )


def generate_sales(
    spark: SparkSession, folder: str, today: date = LOAD_DATE
) -> DataFrame:
    """Generate a synthetic sale with a random discount for each real order row."""
    orders = Export(spark, folder).orders
    return Generator(today).sales(ORDERS.typed(orders), orders.count())


def land_dataset(
    spark: SparkSession, folder: str, today: date = LOAD_DATE
) -> DataFrame:
    """Write a synthetic version of the export as one day's drops and count the records read back."""
    export = Export(spark, folder)
    zone = LandingZone(spark, new_scratch_path(spark, "landing"))
    zone.land_day(Generator(today).selling(export.products).twin(export.raw), today)
    return union_by_name(
        zone.read_drop(name, today).agg(
            F.lit(name).alias("table_name"),
            F.lit(today).alias("load_date"),
            F.count("*").alias("row_count"),
        )
        for name in TABLE_NAMES
    )

"""Daily pipeline jobs that run against an export folder.

Each job uses an isolated landing zone and warehouse in scratch space, and returns results read
back from storage.
"""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import ENTITIES, LINEAGE_COLUMNS, ORDERS, TABLE_NAMES, Entity
from tillhouse.operators.joins import column_named
from tillhouse.periods import (
    DORMANT_CUTOFF,
    LAST_MONTH_CLOSE,
    LOAD_DATE,
    PREVIOUS_LOAD_DATE,
)
from tillhouse.plans import gold
from tillhouse.plans.audit import audit_report
from tillhouse.plans.backfill import backfill
from tillhouse.plans.billing import bill_orders
from tillhouse.plans.bronze import register_export_as_bronze, ingest
from tillhouse.plans.daily_run import run_day
from tillhouse.plans.drills import landing_drill, replace_drill
from tillhouse.plans.erasure import (
    find_dormant_customers,
    erase_customers,
    erasure_report,
)
from tillhouse.plans.fact import build_weighted_fact
from tillhouse.plans.retraction import loss_report, retract_files, snapshot_table_totals
from tillhouse.plans.sharing import (
    MIN_GROUP_SIZE,
    publish_share,
    shared_customer_revenue,
)
from tillhouse.plans.silver import (
    CUSTOMER_DETAILS,
    FACT_COLUMNS,
    build_silver,
    clean_customers,
    enrich_orders,
    look_up_orders,
)
from tillhouse.runtime import parallel_map, materialize, new_scratch_path, union_by_name
from tillhouse.sources.export import Export
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.line_archive import archived_path, restore_to_scratch
from tillhouse.sources.warehouse import Warehouse


def land_daily_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Land all drops as CSV, rerun the latest load date, and return statistics for each folder."""
    raw = Export(spark, folder).raw
    zone = LandingZone(spark, new_scratch_path(spark, "landing"))
    zone.land_history(raw)
    latest_date = (
        union_by_name(df.select("load_date") for _, df in raw)
        .agg(F.max("load_date"))
        .first()[0]
    )
    if latest_date:
        zone.land_history(raw, [latest_date])

    def compute_drop_stats(entity: Entity, df: DataFrame) -> DataFrame:
        column_names = df.drop(*LINEAGE_COLUMNS).columns
        columns = [column_named(name) for name in column_names]
        drops = zone.read_table(entity.name, column_names).groupBy(
            F.lit(entity.name).alias("table_name"), F.col("load_date").cast("date")
        )
        return drops.agg(
            F.count("*").alias("row_count"),
            F.sum(sum(column.isNull().cast("int") for column in columns)).alias(
                "empty_fields"
            ),
            F.sum(F.length(F.concat_ws("", *columns))).alias("char_count"),
        )

    return union_by_name(compute_drop_stats(*table) for table in raw)


def bronze_ingest(
    spark: SparkSession, folder: str, load_date: date = LOAD_DATE
) -> DataFrame:
    """Ingest one day's drops and return the union of the three bronze tables."""
    warehouse = Warehouse.scratch(spark)
    ingest(
        restore_to_scratch(Export(spark, folder).landing_lines, [load_date]),
        warehouse,
        load_date,
    )
    bronze_df = union_by_name(
        warehouse.read("bronze", name).withColumn("table_name", F.lit(name))
        for name in TABLE_NAMES
    )
    known_columns = dict.fromkeys(
        name for entity in ENTITIES for name in entity.columns
    )
    return bronze_df.select(
        "table_name",
        *(
            (
                name
                if name in bronze_df.columns
                else F.lit(None).cast("string").alias(name)
            )
            for name in known_columns
        ),
        "load_date",
        archived_path(F.col("source_file")).alias("source_file"),
    )


def bronze_schema_change(
    spark: SparkSession,
    folder: str,
    load_dates: Sequence[date] = (LOAD_DATE, PREVIOUS_LOAD_DATE),
) -> DataFrame:
    """Overwrite bronze with successive loads that have different schemas, and profile the final columns."""
    zone = restore_to_scratch(Export(spark, folder).landing_lines, load_dates)
    warehouse = Warehouse.scratch(spark)
    for load_date in load_dates:
        ingest(zone, warehouse, load_date)

    def profile_columns(table_name: str) -> DataFrame:
        df = warehouse.read("bronze", table_name)
        non_null_counts = F.array(*(F.count(column_named(name)) for name in df.columns))
        counts = df.agg(
            F.count("*").alias("row_count"), non_null_counts.alias("filled")
        )
        return counts.select(
            "row_count", F.posexplode("filled").alias("index", "filled_count")
        ).select(
            F.lit(table_name).alias("table_name"),
            (F.col("index") + 1).alias("column_position"),
            F.get(F.lit(df.columns), "index").alias("column_name"),
            "row_count",
            "filled_count",
        )

    return union_by_name(map(profile_columns, TABLE_NAMES))


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Write cleaned customers with non-null IDs, uppercase names, typed dates and lineage columns."""
    return _write_and_read_table(
        "silver", "customers", clean_customers(Export(spark, folder).customers)
    )


def orders_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Write silver orders, enriched with customer details."""
    export = Export(spark, folder)
    orders = _write_and_read_table(
        "silver",
        "orders",
        enrich_orders(export.orders, clean_customers(export.customers)),
    )
    return orders.select(
        "customer_id", "order_id", *ORDERS.columns[2:], *CUSTOMER_DETAILS
    )


def silver_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the three silver tables from the export's full history and return the sales fact table."""
    return (
        _build_silver_warehouse(Export(spark, folder))
        .read("silver", "sales")
        .select(*FACT_COLUMNS)
    )


def bucketed_silver_build(
    spark: SparkSession, folder: str, first_load: date = LAST_MONTH_CLOSE
) -> DataFrame:
    """Write bucketed silver orders and join sales to them in batches, without shuffling unrelated orders."""
    export = Export(spark, folder)
    warehouse = Warehouse.scratch(spark)
    register_export_as_bronze(warehouse, export)
    build_silver(
        warehouse,
        ["customers", "orders"],
        buckets=spark.sparkContext.defaultParallelism,
    )
    fact_table = warehouse.table("silver", "sales")
    is_initial_load = F.col("load_date") <= first_load
    for label, batch_filter in (
        ("first", is_initial_load),
        ("later", ~is_initial_load),
    ):
        fact_table.append(
            look_up_orders(warehouse, export.sales.where(batch_filter)), label
        )
    return fact_table.read().select(*FACT_COLUMNS)


def gold_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the four gold tables from stored silver sales, and return their control totals."""
    export = Export(spark, folder)
    warehouse = _build_silver_warehouse(export)
    gold.publish_gold(warehouse, export.products)
    return gold.control_totals(warehouse)


def control_total_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the stored silver and gold files against the control totals observed at write time."""
    export = Export(spark, folder)
    warehouse = _build_silver_warehouse(export)
    gold.publish_gold(warehouse, export.products)
    return audit_report(warehouse)


def customer_ltv(spark: SparkSession, folder: str) -> DataFrame:
    """Write revenue, orders, activity span and a simple lifetime value per customer."""
    fact = build_weighted_fact(Export(spark, folder).raw, "customer_name")
    return _write_and_read_table("gold", "customer_ltv", gold.customer_ltv(fact))


def product_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Write revenue, orders, mean price, discounts and popularity rank per product."""
    export = Export(spark, folder)
    return _write_and_read_table(
        "gold",
        "product_performance",
        gold.product_performance(build_weighted_fact(export.raw), export.products),
    )


def daily_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Write revenue, orders, customers, mean price and discounts per order date, and return them newest first."""
    daily_df = gold.daily_metrics(build_weighted_fact(Export(spark, folder).raw))
    return gold.sort_by_date_desc(
        _write_and_read_table("gold", "daily_sales_summary", daily_df)
    )


def high_value_customers(
    spark: SparkSession, folder: str, k: int = gold.TOP_CUSTOMERS_LIMIT
) -> DataFrame:
    """Write the top ``k`` customers by revenue."""
    ltv = gold.customer_ltv(
        build_weighted_fact(Export(spark, folder).raw, "customer_name")
    )
    return _write_and_read_table(
        "gold", "high_value_customers", gold.high_value_customers(ltv, k)
    )


def sale_amounts(
    spark: SparkSession, folder: str, discount_rate: Decimal = Decimal("0.125")
) -> DataFrame:
    """Bill every order row: its sale with total, discount, tax and final amount."""
    return bill_orders(Export(spark, folder).orders, discount_rate)


def landing_to_gold(
    spark: SparkSession, folder: str, load_date: date = LOAD_DATE
) -> DataFrame:
    """Build all ten tables from one day's files and return the stored customer lifetime values."""
    export = Export(spark, folder)
    warehouse = Warehouse.scratch(spark)
    run_day(
        restore_to_scratch(export.landing_lines, [load_date]),
        warehouse,
        load_date,
        export.products,
    )
    return warehouse.read("gold", "customer_ltv")


def landing_to_gold_sent_ids(
    spark: SparkSession, folder: str, load_date: date = LOAD_DATE
) -> DataFrame:
    """Run the daily pipeline on orders with source-provided product IDs and return the stored product table."""
    warehouse = Warehouse.scratch(spark)
    run_day(
        restore_to_scratch(Export(spark, folder).export_lines, [load_date]),
        warehouse,
        load_date,
        products=None,
    )
    return warehouse.read("gold", "product_performance")


def landing_to_gold_restart(
    spark: SparkSession,
    folder: str,
    previous: date = PREVIOUS_LOAD_DATE,
    load_date: date = LOAD_DATE,
) -> DataFrame:
    """Recovery drill: interrupt a daily run during the silver build, resume it, and return the daily summary."""
    export = Export(spark, folder)
    warehouse = Warehouse.scratch(spark)
    zone = restore_to_scratch(export.landing_lines, [previous, load_date])
    run_day(zone, warehouse, previous, export.products)
    run_day(
        zone, warehouse, load_date, export.products, stop_before=("silver", "sales")
    )

    reopened_warehouse = Warehouse(spark, warehouse.root, warehouse.name)
    run_day(
        LandingZone(spark, zone.root),
        reopened_warehouse,
        load_date,
        export.products,
        resume=True,
    )
    return gold.sort_by_date_desc(
        reopened_warehouse.read("gold", "daily_sales_summary")
    )


def backfill_load_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill all load dates, retaining each date's gold tables, and report the dates that fail."""
    export = Export(spark, folder)
    return backfill(
        restore_to_scratch(export.landing_lines),
        Warehouse.scratch(spark),
        export.products,
    )


def customer_erasure(
    spark: SparkSession, folder: str, cutoff: date = DORMANT_CUTOFF
) -> DataFrame:
    """Build all ten tables, erase dormant customers' names and emails, and report the remaining counts."""
    warehouse = _build_full_warehouse(Export(spark, folder))
    erase_customers(warehouse, find_dormant_customers(warehouse, cutoff))
    return erasure_report(warehouse)


def source_file_retraction(
    spark: SparkSession,
    folder: str,
    suffix: str = "_retry.csv",
    load_date: date = LAST_MONTH_CLOSE,
) -> DataFrame:
    """Build all ten tables, retract the retry files and one day's drops, and report totals before and after."""
    warehouse = _build_full_warehouse(Export(spark, folder))
    source_file = F.col("source_file")
    totals_before = materialize(snapshot_table_totals(warehouse))
    ingested_files = union_by_name(
        warehouse.read("bronze", table).select(source_file) for table in TABLE_NAMES
    )
    retract_files(
        warehouse,
        ingested_files.where(
            source_file.endswith(suffix) | source_file.contains(f"/{load_date}/")
        ),
    )
    return loss_report(totals_before, snapshot_table_totals(warehouse))


def masked_data_share(
    spark: SparkSession,
    folder: str,
    secret: str = "share-2024",
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Publish a pseudonymised copy of the three tables and compute customer revenue using only that copy.

    The default secret is public and is only suitable for demos and testing.
    """
    share_warehouse = Warehouse.scratch(spark)
    publish_share(Export(spark, folder).raw, share_warehouse, secret, min_group_size)
    return shared_customer_revenue(share_warehouse)


def atomic_table_replace(
    spark: SparkSession,
    folder: str,
    previous: date = PREVIOUS_LOAD_DATE,
    load_date: date = LOAD_DATE,
) -> DataFrame:
    """Recovery drill: report what SQL readers see while the bronze data and schema are being replaced."""
    zone = restore_to_scratch(
        Export(spark, folder).landing_lines, [previous, load_date]
    )
    return replace_drill(zone, Warehouse.scratch(spark), previous, load_date)


def landing_crash_recovery(
    spark: SparkSession,
    folder: str,
    old_through: date = LAST_MONTH_CLOSE,
    previous: date = PREVIOUS_LOAD_DATE,
    load_date: date = LOAD_DATE,
) -> DataFrame:
    """Recovery drill: report what readers see for a landed date while the job rewriting it repeatedly crashes."""
    raw = Export(spark, folder).raw
    root = new_scratch_path(spark, "landing")
    return landing_drill(
        spark,
        root,
        raw.where(F.col("load_date") <= old_through),
        raw,
        previous,
        load_date,
    )


def _write_and_read_table(layer: str, name: str, df: DataFrame) -> DataFrame:
    table = Warehouse.scratch(df.sparkSession).table(layer, name)
    table.replace(df)
    return table.read()


def _build_silver_warehouse(export: Export) -> Warehouse:
    warehouse = Warehouse.scratch(export.spark)
    register_export_as_bronze(warehouse, export)
    build_silver(warehouse)
    return warehouse


def _build_full_warehouse(export: Export) -> Warehouse:
    """Build all ten tables, copying the export into bronze so that jobs can safely rewrite that layer."""
    warehouse = Warehouse.scratch(export.spark)
    parallel_map(
        export.spark,
        lambda table: warehouse.table("bronze", table[0].name).replace(table[1]),
        export.raw,
    )
    build_silver(warehouse)
    gold.publish_gold(warehouse, export.products)
    return warehouse

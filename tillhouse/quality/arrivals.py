"""Data arrival checks: missing drops, duplicate rows, late-arriving rows and the metrics they restate."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.entities import (
    LINEAGE_COLUMNS,
    ORDERS,
    SALES,
    TABLE_NAMES,
    Entity,
    RawTables,
)
from tillhouse.functions.dates import explode_date_range
from tillhouse.functions.money import TOTAL_TYPE, or_zero, total
from tillhouse.operators.joins import column_named
from tillhouse.plans.fact import build_weighted_fact
from tillhouse.runtime import parallel_map, union_by_name


def drop_completeness(raw: RawTables) -> DataFrame:
    """Count files and total, new and duplicate rows per table and load date, and flag missing drops."""

    def get_first_load_dates(entity: Entity, df: DataFrame) -> DataFrame:
        data_columns = map(column_named, df.drop(*LINEAGE_COLUMNS).columns)
        first_seen_df = df.groupBy(*data_columns).agg(
            F.min("load_date").alias("load_date")
        )
        return first_seen_df.select(F.lit(entity.name).alias("table_name"), "load_date")

    group_keys = ["table_name", "load_date"]
    lineage = union_by_name(
        df.select(F.lit(entity.name).alias("table_name"), *LINEAGE_COLUMNS)
        for entity, df in raw
    )
    arrival_counts = lineage.groupBy(group_keys).agg(
        F.count_distinct("source_file").alias("file_count"),
        F.count("*").alias("row_count"),
    )
    new_row_counts = (
        union_by_name(get_first_load_dates(*table) for table in raw)
        .groupBy(group_keys)
        .agg(F.count("*").alias("new_rows"))
    )
    date_spine = (
        lineage.agg(F.min("load_date").alias("first"), F.max("load_date").alias("last"))
        .select(explode_date_range(F.col("first"), F.col("last")).alias("load_date"))
        .withColumn("table_name", F.explode(F.lit(list(TABLE_NAMES))))
    )
    return (
        date_spine.join(arrival_counts, group_keys, "left")
        .join(new_row_counts, group_keys, "left")
        .select(
            *group_keys,
            *(
                or_zero(name).alias(name)
                for name in ("file_count", "row_count", "new_rows")
            ),
        )
        .withColumns(
            {
                "repeated_rows": F.col("row_count") - F.col("new_rows"),
                "is_missing": F.col("row_count") == 0,
            }
        )
    )


def arrival_lags(orders: DataFrame, sales: DataFrame) -> DataFrame:
    """Return the distribution of days between event date and first load date for orders and sales."""

    def compute_lags(entity: Entity, df: DataFrame, date_column: str) -> DataFrame:
        grouped_by_key = (
            entity.typed(df).where(F.col(entity.key).isNotNull()).groupBy(entity.key)
        )
        lag_df = grouped_by_key.agg(
            F.datediff(F.min("load_date"), F.min(date_column)).alias("lag_days")
        ).dropna()
        return lag_df.select(F.lit(entity.name).alias("table_name"), "lag_days")

    all_lags = compute_lags(ORDERS, orders, "order_date").unionByName(
        compute_lags(SALES, sales, "sale_date")
    )
    counts = all_lags.groupBy("table_name", "lag_days").agg(
        F.count("*").alias("id_count")
    )
    # There is one row per distinct lag, so the date range bounds the size of each window partition.
    table_window = Window.partitionBy("table_name")
    cumulative_share = F.sum("id_count").over(table_window.orderBy("lag_days")) / F.sum(
        "id_count"
    ).over(table_window)
    return counts.withColumn("cumulative_share", cumulative_share)


def find_restated_days(raw: RawTables, published_on: date) -> DataFrame:
    """Find order dates up to ``published_on`` whose revenue or fact row count was changed by later drops."""
    snapshots = {"old": raw.where(F.col("load_date") <= published_on), "new": raw}

    def build_snapshot_fact(version: str) -> DataFrame:
        tables = snapshots[version]
        orders = ORDERS.typed(tables.orders).where(F.col("order_date") <= published_on)
        fact = build_weighted_fact(RawTables(tables.customers, orders, tables.sales))
        return fact.where(F.col("order_date").isNotNull()).select(
            "order_date",
            (F.col("price") * F.col("copies")).alias(f"{version}_revenue"),
            F.col("copies").alias(f"{version}_orders"),
        )

    daily_totals = (
        union_by_name(
            parallel_map(raw.orders.sparkSession, build_snapshot_fact, snapshots)
        )
        .groupBy("order_date")
        .agg(
            *(
                total(f"{version}_revenue").alias(f"{version}_revenue")
                for version in snapshots
            ),
            *(
                or_zero(F.sum(f"{version}_orders")).alias(f"{version}_orders")
                for version in snapshots
            ),
        )
    )
    revenue_change = (F.col("new_revenue") - F.col("old_revenue")).cast(TOTAL_TYPE)
    return daily_totals.where(
        (revenue_change != 0) | (F.col("old_orders") != F.col("new_orders"))
    ).select(
        "order_date",
        "old_revenue",
        "new_revenue",
        revenue_change.alias("revenue_change"),
        "old_orders",
        "new_orders",
    )

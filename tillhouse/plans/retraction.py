"""Retract source files that were sent in error from the daily pipeline's ten tables.

Deleting rows from a bronze table sets a new retraction marker in the same write. Each silver and gold table
records the markers of its upstream bronze tables and is rebuilt when they differ. As a result, only
downstream tables are rewritten, and an interrupted retraction can be completed by rerunning it.

Silver orders and sales are rebuilt incrementally, rejoining only the affected order IDs. A table that
was already stale, for example after an interrupted retraction, is rebuilt in full.
"""

import uuid
from functools import partial
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import (
    CUSTOMERS,
    ENTITIES,
    ORDERS,
    SALES,
    TABLE_NAMES,
    Entity,
    RawTables,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.key_filter import KeyFilter
from tillhouse.plans.audit import DAILY_TABLES, GOLD_TABLES, control_measures
from tillhouse.plans.gold import republish_gold
from tillhouse.plans.silver import (
    build_silver,
    rebuild_silver_incrementally,
    is_up_to_date,
    drop_null_ids,
)
from tillhouse.runtime import parallel_map, union_by_name
from tillhouse.sources.warehouse import Table, TableNotFound, Warehouse

_RETRACTION_MARKER = "retractions"
_RETRACTION_LOG_TABLE = ("bronze", "retracted_files")


def retract_files(warehouse: Warehouse, files: DataFrame) -> list[tuple[str, str]]:
    """Delete the rows of each ``source_file`` from bronze, then rebuild silver and gold from the stored layers.

    Identical rows from other files are retained, and unknown files have no effect. The files are first
    logged in ``bronze.retracted_files``, then every logged file is retracted. Returns the layer and name of
    each rewritten table. Raises ``TableNotFound`` before any write if any of the ten tables is missing.
    """
    if missing_tables := [
        ".".join(table_id)
        for table_id in DAILY_TABLES
        if not warehouse.table(*table_id).exists
    ]:
        raise TableNotFound(
            f"files are withdrawn from the tables of a daily run, but {missing_tables} are not stored"
        )
    retracted_files = log_retracted_files(warehouse, files)

    bronze_tables = [warehouse.table("bronze", name) for name in TABLE_NAMES]
    retracted_rows = RawTables(
        *(
            lookup_join(table.read(), retracted_files, "source_file", "semi")
            for table in bronze_tables
        )
    )
    up_to_date_entities = list(takewhile(partial(is_up_to_date, warehouse), ENTITIES))
    rewrite_flags = parallel_map(
        warehouse.spark,
        lambda table: _delete_file_rows(table, retracted_files),
        bronze_tables,
    )
    rewritten_tables = [
        ("bronze", table.name)
        for table, was_rewritten in zip(bronze_tables, rewrite_flags)
        if was_rewritten
    ]

    markers, bucket_spec = [], warehouse.table("silver", "orders").version.buckets
    num_buckets = bucket_spec and bucket_spec["count"]
    for entity, source in zip(ENTITIES, bronze_tables):
        # Each silver table depends on its own bronze table and all preceding ones.
        markers = markers + source.notes.get(_RETRACTION_MARKER, [])
        if (notes := warehouse.table("silver", source.name).notes).get(
            _RETRACTION_MARKER, []
        ) != markers:
            if entity is not CUSTOMERS and entity in up_to_date_entities:
                affected_orders = _find_affected_orders(
                    warehouse, retracted_rows, entity
                )
                rebuild_silver_incrementally(
                    warehouse,
                    entity,
                    affected_orders,
                    notes | {_RETRACTION_MARKER: markers},
                    num_buckets,
                )
            else:
                build_silver(
                    warehouse,
                    [source.name],
                    notes | {_RETRACTION_MARKER: markers},
                    num_buckets,
                )
            rewritten_tables.append(("silver", source.name))
    if stale_tables := [
        name
        for name in GOLD_TABLES
        if warehouse.table("gold", name).notes.get(_RETRACTION_MARKER, []) != markers
    ]:
        republish_gold(warehouse, stale_tables, {_RETRACTION_MARKER: markers})
    return rewritten_tables + [("gold", name) for name in stale_tables]


def get_all_retracted_files(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Return the distinct, non-null ``source_file`` values from ``files`` and the retraction log."""
    log_table = warehouse.table(*_RETRACTION_LOG_TABLE)
    return (
        union_by_name([files, *([log_table.read()] if log_table.exists else [])])
        .select("source_file")
        .dropna()
        .distinct()
    )


def log_retracted_files(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Add the files to ``bronze.retracted_files`` and return the full log."""
    warehouse.table(*_RETRACTION_LOG_TABLE).replace(
        get_all_retracted_files(warehouse, files)
    )
    return warehouse.read(*_RETRACTION_LOG_TABLE)


def exclude_retracted_rows(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Filter out rows whose ``source_file`` has been retracted."""
    log_table = warehouse.table(*_RETRACTION_LOG_TABLE)
    return (
        lookup_join(df, log_table.read(), "source_file", "anti").to(df.schema)
        if log_table.exists
        else df
    )


def snapshot_table_totals(warehouse: Warehouse) -> DataFrame:
    """Snapshot ``rows`` and ``revenue`` for each of the ten tables. Later writes don't change the result."""

    def compute_totals(layer: str, name: str) -> DataFrame:
        revenue = (
            control_measures(layer, name)
            .get("revenue", F.lit(None))
            .cast("double")
            .alias("revenue")
        )
        table_id_columns = F.lit(layer).alias("layer"), F.lit(name).alias("table_name")
        return warehouse.read(layer, name).agg(
            *table_id_columns, F.count("*").alias("rows"), revenue
        )

    return union_by_name(compute_totals(*table_id) for table_id in DAILY_TABLES)


def loss_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Join two ``snapshot_table_totals`` results to compare row counts and revenue per table."""
    snapshots = {"before": before, "after": after}
    left, right = (
        df.toDF("layer", "table_name", f"rows_{suffix}", f"revenue_{suffix}")
        for suffix, df in snapshots.items()
    )
    metric_columns = (
        f"{metric}_{suffix}" for metric in ("rows", "revenue") for suffix in snapshots
    )
    return left.join(right, ["layer", "table_name"]).select(
        "layer", "table_name", *metric_columns
    )


def _find_affected_orders(
    warehouse: Warehouse, retracted_rows: RawTables, entity: Entity
) -> KeyFilter:
    """Return a filter for the order IDs whose silver orders or sales rows depend on a retracted bronze row."""
    customer_filter = KeyFilter.of(
        drop_null_ids(retracted_rows.customers), "customer_id"
    )
    customer_orders = customer_filter.candidates(
        ORDERS.typed(warehouse.read("bronze", "orders")), "customer_id"
    )
    affected_dfs = [
        customer_orders,
        ORDERS.typed(retracted_rows.orders),
        *([SALES.typed(retracted_rows.sales)] if entity is SALES else []),
    ]
    return KeyFilter.of(
        union_by_name(df.select("order_id") for df in affected_dfs), "order_id"
    )


def _delete_file_rows(table: Table, files: DataFrame) -> bool:
    """Delete the files' rows from a bronze table. If none match, skip the rewrite and return False."""
    df = table.read()
    if df.select("source_file").distinct().join(files, "source_file", "semi").isEmpty():
        return False
    remaining_df = lookup_join(df, files, "source_file", "anti").to(df.schema)
    table.replace(
        remaining_df, notes=table.notes | {_RETRACTION_MARKER: [uuid.uuid4().hex]}
    )
    return True

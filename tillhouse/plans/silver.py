"""Silver layer: typed customers, orders enriched with customer details, and the wide sales fact table.

Both joins are left joins and nothing is deduplicated, so duplicate keys cause join fan-out. Gold metrics
include that fan-out by definition; ``quality.integrity.compute_join_fanout`` measures how much it adds.
"""

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import (
    CUSTOMERS,
    ENTITIES,
    LINEAGE_COLUMNS,
    ORDERS,
    SALES,
    TABLE_NAMES,
    Entity,
    RawTables,
)
from tillhouse.functions.parsing import parse
from tillhouse.operators.joins import (
    HotKeys,
    column_named,
    hot_keys,
    hot_keys_by_column,
    salted_join,
)
from tillhouse.operators.key_filter import KeyFilter
from tillhouse.plans.audit import control_measures
from tillhouse.runtime import parallel_map, run_concurrently
from tillhouse.sources.bucketed import BucketedTable
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.warehouse import Warehouse

CUSTOMER_DETAILS = ("customer_name", "customer_email", "country", "signup_date")
FACT_COLUMNS = (
    "order_id",
    "sale_id",
    *SALES.columns[2:],
    *ORDERS.attributes,
    *CUSTOMER_DETAILS,
)
# Join key columns for each table.
JOIN_KEYS = {
    "customers": ("customer_id",),
    "orders": ("order_id", "customer_id"),
    "sales": ("order_id",),
}

# Metadata key in a silver table's notes that lists the source folders it was built from.
_SOURCES_KEY = "built_from"

# Hot keys indexed by table name, then column name.
HotJoinKeys = dict[str, dict[str, HotKeys]]


def drop_null_ids(customers: DataFrame) -> DataFrame:
    """Return typed customer rows with a non-null ID. Orders and sales are never filtered."""
    return CUSTOMERS.typed(customers).where(F.col("customer_id").isNotNull())


def with_upper_name(customers: DataFrame) -> DataFrame:
    """Convert ``name`` to uppercase using full Unicode case mapping, without trimming."""
    return customers.withColumn("name", F.upper("name"))


def clean_customers(customers: DataFrame) -> DataFrame:
    """Build silver customers, the only silver table that retains its lineage columns."""
    return _reorder_columns(with_upper_name(drop_null_ids(customers)), CUSTOMERS)


def select_customer_details(customers: DataFrame) -> DataFrame:
    """Drop lineage from cleaned customers and rename their columns for the joined tables."""
    details = _prefix_conflicting_columns(
        drop_lineage(customers), CUSTOMERS, FACT_COLUMNS
    )
    return details.withColumnsRenamed(
        {"name": "customer_name", "email": "customer_email"}
    )


def drop_lineage(rows: DataFrame) -> DataFrame:
    return rows.drop(*LINEAGE_COLUMNS)


def enrich_orders(
    orders: DataFrame, customers: DataFrame, hot: HotJoinKeys | None = None
) -> DataFrame:
    """Build silver orders by left-joining raw orders to cleaned customers. Duplicate keys fan out."""
    hot_key_pair = (
        (hot["orders"]["customer_id"], hot["customers"]["customer_id"]) if hot else ()
    )
    return _join_parents(
        _prepare_for_join(orders, ORDERS),
        select_customer_details(customers),
        CUSTOMERS,
        hot_key_pair,
    )


def enrich_sales(
    sales: DataFrame, orders: DataFrame, hot: HotJoinKeys | None = None
) -> DataFrame:
    """Build silver sales by left-joining raw sales to silver orders. Duplicate keys fan out."""
    # Hot keys from raw orders also apply to silver orders, unless a hot customer key causes fan-out.
    hot_key_pair = (
        (hot["sales"]["order_id"], hot["orders"]["order_id"])
        if hot and not hot["customers"]["customer_id"]
        else ()
    )
    return _join_parents(_prepare_for_join(sales, SALES), orders, ORDERS, hot_key_pair)


def look_up_customers(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    """Enrich new raw orders from bucketed silver customers, without shuffling unrelated customers."""
    customers_table = BucketedTable(
        warehouse.table("silver", "customers"), "customer_id"
    )
    return enrich_orders(orders, customers_table.having(ORDERS.typed(orders)))


def look_up_orders(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    """Enrich new raw sales from bucketed silver orders, without shuffling unrelated orders."""
    return enrich_sales(
        sales,
        BucketedTable(warehouse.table("silver", "orders"), "order_id").having(sales),
    )


def find_hot_join_keys(tables: Iterable[tuple[Entity, DataFrame]]) -> HotJoinKeys:
    """Find hot join keys in the raw tables, running one scan per table concurrently."""
    typed_dfs = {
        entity.name: drop_null_ids(df) if entity is CUSTOMERS else entity.typed(df)
        for entity, df in tables
    }
    scans = [
        partial(hot_keys_by_column, df, *JOIN_KEYS[name])
        for name, df in typed_dfs.items()
    ]
    return dict(
        zip(
            typed_dfs,
            run_concurrently(next(iter(typed_dfs.values())).sparkSession, *scans),
        )
    )


def build_wide_fact(raw: RawTables, hot: HotJoinKeys | None = None) -> DataFrame:
    """Build silver sales directly from the raw tables, without writing intermediate results."""
    hot = hot or find_hot_join_keys(raw)
    return enrich_sales(
        raw.sales, enrich_orders(raw.orders, clean_customers(raw.customers), hot), hot
    )


def build_silver(
    warehouse: Warehouse | Catalog,
    tables: Sequence[str] = TABLE_NAMES,
    notes: dict | None = None,
    buckets: int | None = None,
) -> None:
    """Rebuild the silver tables from the stored bronze tables. Each depends on the preceding silver table.

    A warehouse records each table's control totals at write time. If ``buckets`` is set, customers and
    orders are written into that many buckets by key, for ``look_up_customers`` and ``look_up_orders``.
    """
    warehouse.create_layer("silver")
    read_bronze = partial(warehouse.read, "bronze")
    read_silver = partial(warehouse.read, "silver")
    write_silver = partial(_write_silver_table, warehouse, notes=notes, buckets=buckets)

    required_entities = ENTITIES[: max(map(TABLE_NAMES.index, tables), default=0) + 1]
    hot_join_keys, _ = run_concurrently(
        warehouse.spark,
        lambda: find_hot_join_keys(
            (entity, read_bronze(entity.name)) for entity in required_entities
        ),
        lambda: (
            write_silver(CUSTOMERS, clean_customers(read_bronze("customers")))
            if "customers" in tables
            else None
        ),
    )
    if "orders" in tables:
        write_silver(
            ORDERS,
            enrich_orders(
                read_bronze("orders"), read_silver("customers"), hot_join_keys
            ),
        )
    if "sales" in tables:
        write_silver(
            SALES,
            enrich_sales(read_bronze("sales"), read_silver("orders"), hot_join_keys),
        )


def rebuild_silver_incrementally(
    warehouse: Warehouse,
    entity: Entity,
    changed_keys: KeyFilter,
    notes: dict | None = None,
    buckets: int | None = None,
) -> None:
    """Rebuild silver orders or sales when source changes are limited to the order IDs in ``changed_keys``.

    Only those rows are rejoined. All other rows are copied from the existing table without a shuffle.
    """
    read_silver = partial(warehouse.read, "silver")
    changed_df = changed_keys.candidates(
        entity.typed(warehouse.read("bronze", entity.name)), "order_id"
    )
    if entity is ORDERS:
        enriched_df = enrich_orders(
            changed_df,
            KeyFilter.of(changed_df, "customer_id").candidates(
                read_silver("customers"), "customer_id"
            ),
        )
    else:
        enriched_df = enrich_sales(
            changed_df, changed_keys.candidates(read_silver("orders"), "order_id")
        )
    _write_silver_table(
        warehouse,
        entity,
        enriched_df.unionByName(
            changed_keys.others(read_silver(entity.name), "order_id")
        ),
        notes,
        buckets,
    )


def is_up_to_date(warehouse: Warehouse, entity: Entity) -> bool:
    """Return whether a silver table was built from the current versions of its sources."""
    return warehouse.table("silver", entity.name).notes.get(
        _SOURCES_KEY
    ) == _get_source_paths(warehouse, entity)


def _get_source_paths(warehouse: Warehouse, entity: Entity) -> list[str]:
    """Return the data folders of the entity's bronze table and its parent silver table, if any."""
    parent_names = TABLE_NAMES[: ENTITIES.index(entity)][-1:]
    tables = [
        warehouse.table("bronze", entity.name),
        *(warehouse.table("silver", name) for name in parent_names),
    ]
    return sorted(
        folder for table in tables for folder in table.version.folders.values()
    )


def _write_silver_table(
    warehouse: Warehouse | Catalog,
    entity: Entity,
    rows: DataFrame,
    notes: dict | None,
    buckets: int | None,
) -> None:
    table = warehouse.table("silver", entity.name)
    if isinstance(warehouse, Warehouse):
        notes = (notes or {}) | {_SOURCES_KEY: _get_source_paths(warehouse, entity)}
    target = (
        BucketedTable(table, entity.key, buckets)
        if buckets and entity is not SALES
        else table
    )
    target.replace(rows, notes=notes, totals=control_measures("silver", entity.name))


def _prepare_for_join(rows: DataFrame, entity: Entity) -> DataFrame:
    if entity is ORDERS and ("product_id", "string") in rows.dtypes:
        rows = rows.withColumn("product_id", parse("product_id", "bigint"))
    return _prefix_conflicting_columns(
        _reorder_columns(drop_lineage(entity.typed(rows)), entity), entity, FACT_COLUMNS
    )


def _reorder_columns(rows: DataFrame, entity: Entity) -> DataFrame:
    extra_columns = [
        name for name in rows.columns if name.lower() not in entity.columns
    ]
    return rows.select(*entity.columns, *map(column_named, extra_columns))


def _prefix_conflicting_columns(
    rows: DataFrame, entity: Entity, reserved_names: Sequence[str]
) -> DataFrame:
    """Prefix columns outside the entity's schema with the table name if they collide with ``reserved_names``."""
    reserved_names = {name.lower() for name in reserved_names} - set(entity.columns)
    renames = {
        name: f"{entity.name}_{name}"
        for name in rows.columns
        if name.lower() in reserved_names
    }
    return rows.withColumnsRenamed(renames) if renames else rows


def _join_parents(
    children: DataFrame, parents: DataFrame, entity: Entity, hot: Sequence[HotKeys] = ()
) -> DataFrame:
    """Left-join children to parents on the parent key. If both have the same extra column, keep both values."""
    join_key = entity.key
    parents = _prefix_conflicting_columns(parents, entity, children.columns)
    hot_left, hot_right = hot or parallel_map(
        parents.sparkSession, partial(hot_keys, column=join_key), (children, parents)
    )
    return salted_join(
        children, parents, join_key, hot_left=hot_left, hot_right=hot_right
    )

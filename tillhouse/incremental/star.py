"""Sales star schema for dashboards: one fact table with customer, product and date dimensions.

A surrogate key is a hash of the member's natural key, so tasks need no shared sequence. A customer
version's key is derived from the id and a date on which it is valid: its start date when the key is assigned.
Members are only inserted or updated, never deleted. Unmatched dimension lookups resolve to ``UNKNOWN_MEMBER``.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.entities import ORDERS, SALES, Entity, RawTables
from tillhouse.functions.dates import month_label
from tillhouse.functions.parsing import parse
from tillhouse.incremental.customers import customer_history, merge_history
from tillhouse.operators.joins import (
    MAX_BROADCAST_KEYS,
    hot_keys,
    lookup_join,
    salted_join,
)
from tillhouse.operators.key_filter import KeyFilter
from tillhouse.operators.latest import recency_key
from tillhouse.operators.merge import MergeSpec, key_bucket, latest_by_key_sql
from tillhouse.runtime import (
    parallel_map,
    materialize,
    create_literal_df,
    union_by_name,
    run_concurrently,
)
from tillhouse.sources.warehouse import Table, Warehouse

UNKNOWN_MEMBER = "unknown"
DIMENSIONS = {
    "dim_customer": "customer_key",
    "dim_product": "product_key",
    "dim_date": "date_key",
}


def load_star(warehouse: Warehouse, drops: RawTables, products: DataFrame) -> None:
    """Incrementally load drops into the gold star schema. Drops may arrive out of order or more than once.

    Only the members in the drops are merged, and dimension keys are recomputed only for stored facts whose sale,
    order or customer is in the drops. Raises ``ValueError``, before the fact table changes, if any
    new key does not match exactly one dimension member.
    """
    spark = warehouse.spark
    fact = warehouse.table("gold", "fact_sales")
    history = warehouse.table("silver", "star_customers")
    orders = warehouse.table("silver", "star_orders")
    load = 1 + max(
        warehouse.table("gold", name).notes.get("load", 0) for name in DIMENSIONS
    )

    def merge_customers() -> None:
        merge_history(history, drops.customers)
        versions = _build_customer_dimension(
            warehouse, customer_history(history), drops.customers
        )
        _upsert_dimension(warehouse, "dim_customer", versions, load)

    def merge_orders() -> None:
        merge = _build_latest_merge(ORDERS)
        merge.publish(
            orders,
            merge.stage(
                orders,
                _deduplicate_latest(_prepare_updates(drops.orders, ORDERS), ORDERS),
            ),
        )

    def get_latest_sales() -> DataFrame:
        updates = _prepare_updates(drops.sales, SALES)
        if fact.exists:
            updates = updates.unionByName(
                materialize(
                    _find_affected_facts(fact.read(), drops).select(*updates.columns)
                )
            )
        return _deduplicate_latest(updates, SALES)

    product_members = products.select(
        _surrogate_key("product_id").alias("product_key"),
        "product_id",
        "product",
        "category",
    )
    merge_products = partial(
        _upsert_dimension, warehouse, "dim_product", product_members, load
    )
    sales, *_ = run_concurrently(
        spark, get_latest_sales, merge_customers, merge_orders, merge_products
    )

    merge = MergeSpec(
        "sale_id",
        _first_load_month,
        latest_by_key_sql("load", "sale_id"),
        key_gives_partition=False,
    )
    staged = merge.stage(
        fact,
        _build_fact_rows(warehouse, sales, orders, fact.exists).withColumn(
            "load", F.lit(load)
        ),
    )
    staged_facts = staged.stored(spark)
    _upsert_dimension(warehouse, "dim_date", _build_date_dimension(staged_facts), load)
    if unresolved_counts := count_unresolved_keys(warehouse, staged_facts):
        raise ValueError(
            f"keys of the sales fact without exactly one member: {unresolved_counts}"
        )
    merge.publish(fact, staged)


def count_unresolved_keys(
    warehouse: Warehouse, facts: DataFrame | None = None
) -> dict[str, int]:
    """Count the foreign keys that match zero or multiple members, omitting dimensions without violations.

    ``facts`` defaults to the whole fact table.
    """
    facts = warehouse.read("gold", "fact_sales") if facts is None else facts

    def count_violations(name: str) -> int:
        key = DIMENSIONS[name]
        fact_keys = materialize(facts.select(key).distinct())
        members = KeyFilter.of(fact_keys, key).candidates(
            warehouse.read("gold", name).select(key), key
        )
        flagged_keys = union_by_name(
            [
                fact_keys.withColumn("is_used", F.lit(True)),
                members.withColumn("is_member", F.lit(True)),
            ]
        )
        per_key = flagged_keys.groupBy(key).agg(
            F.max("is_used").alias("is_used"), F.count("is_member").alias("members")
        )
        return per_key.where("is_used AND members != 1").count()

    return {
        name: count
        for name, count in zip(
            DIMENSIONS, parallel_map(warehouse.spark, count_violations, DIMENSIONS)
        )
        if count
    }


def sales_with_dimensions(warehouse: Warehouse) -> DataFrame:
    fact = warehouse.table("gold", "fact_sales").version
    # Detect hot keys from the stored files: they show the same skew as the view, without merging the changes first.
    hot_customers = hot_keys(fact.stored(warehouse.spark), "customer_key")
    customers = warehouse.read("gold", "dim_customer")
    joined = salted_join(
        fact.read(warehouse.spark),
        customers,
        "customer_key",
        "inner",
        hot_left=hot_customers,
    )
    for name in ("dim_product", "dim_date"):
        joined = lookup_join(
            joined, warehouse.read("gold", name), DIMENSIONS[name], "inner"
        )
    dimension_columns = (
        "sale_date",
        "customer_id",
        "version_no",
        "country",
        "product_id",
        "category",
    )
    return joined.select("sale_id", *dimension_columns, "quantity", "final_amount")


def _first_load_month() -> Column:
    return month_label("first_load_date")


def _prepare_updates(df: DataFrame, entity: Entity) -> DataFrame:
    keyed = df.where(F.col(entity.key).isNotNull())
    return keyed.select(
        entity.key,
        recency_key(entity).alias("latest"),
        F.col("load_date").alias("first_load_date"),
    )


def _build_latest_merge(entity: Entity) -> MergeSpec:
    aggregates = "max(latest) AS latest, min(first_load_date) AS first_load_date"
    combine_sql = f"SELECT {entity.key}, {aggregates} FROM sent GROUP BY {entity.key}"
    return MergeSpec(
        entity.key, _first_load_month, combine_sql, key_gives_partition=False
    )


def _deduplicate_latest(updates: DataFrame, entity: Entity) -> DataFrame:
    """Return the latest row per key. Only possible duplicates are shuffled in full; other rows shuffle just a key hash."""
    hashed = updates.withColumn("key_hash", F.xxhash64(entity.key))
    duplicate_filter = KeyFilter.of(
        hashed.groupBy("key_hash").count().where("count > 1"), "key_hash"
    )
    deduplicated = _build_latest_merge(entity).combined(
        duplicate_filter.candidates(hashed, "key_hash")
    )
    return deduplicated.unionByName(
        duplicate_filter.others(hashed, "key_hash").drop("key_hash")
    )


def _filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    return lookup_join(df, keys, keys.columns[0], "semi", MAX_BROADCAST_KEYS)


def _find_affected_facts(fact: DataFrame, drops: RawTables) -> DataFrame:
    """Return the stored facts whose sale, order or buyer is in ``drops``. Rows are prefiltered before the lookup joins."""
    buyers = drops.customers.withColumnRenamed("customer_id", "buyer_id")
    incoming = {"sale_id": drops.sales, "order_id": drops.orders, "buyer_id": buyers}
    incoming = {
        key: df.select(F.col(key).cast(fact.schema[key].dataType)).dropna()
        for key, df in incoming.items()
    }
    flags = [f"sent_{key}" for key in incoming]
    for (key, keys), flag in zip(incoming.items(), flags):
        fact = KeyFilter.of(keys, key).flagged(fact, key, flag)
    fact = materialize(
        fact.where(" OR ".join(flags)).select(*incoming, "latest", "first_load_date")
    )
    for (key, keys), flag in zip(incoming.items(), flags):
        keys = materialize(keys.distinct().withColumn(flag, F.lit(True)))
        fact = lookup_join(fact, keys, key, "left", MAX_BROADCAST_KEYS)
    return fact.where(" OR ".join(flags))


def _surrogate_key(*natural_key: Column | str) -> Column:
    """Hash the natural key columns, returning null if the first one is null."""
    return F.when(F.isnotnull(natural_key[0]), F.md5(F.concat_ws("|", *natural_key)))


def _build_customer_dimension(
    warehouse: Warehouse, history: DataFrame, updates: DataFrame
) -> DataFrame:
    """Build the dimension rows for every version of the customers in ``updates``.

    A version keeps every key whose ``key_date`` it covers, so keys stay stable when a late drop moves its start date.
    When versions have been merged into one, facts reference the earliest key and the others remain as aliases.
    """
    versions = history
    table = warehouse.table("gold", "dim_customer")
    key_date = F.col("key_date")
    if table.exists:
        customer_ids = materialize(updates.select("customer_id").distinct())
        versions = _filter_by_keys(history, customer_ids)
        existing_keys = _filter_by_keys(table.read(), customer_ids).select(
            F.col("customer_id").alias("given_to"), key_date
        )
        in_valid_range = (F.col("valid_from") <= key_date) & (
            F.col("valid_to").isNull() | (key_date < F.col("valid_to"))
        )
        versions = versions.join(
            existing_keys,
            (F.col("customer_id") == F.col("given_to")) & in_valid_range,
            "left",
        ).drop("given_to")
    dated_versions = versions.withColumn(
        "key_date",
        F.coalesce(key_date, "valid_from") if table.exists else F.col("valid_from"),
    )
    is_alias = key_date > F.min(key_date).over(
        Window.partitionBy("customer_id", "version_no")
    )
    return dated_versions.select(
        _surrogate_key("customer_id", key_date).alias("customer_key"),
        "*",
        is_alias.alias("is_alias"),
    )


def _build_date_dimension(facts: DataFrame) -> DataFrame:
    day = F.col("sale_date")
    dates = (
        facts.select(parse("latest.sale_date", "date").alias("sale_date"))
        .dropna()
        .distinct()
    )
    calendar_columns = (
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        F.month(day).alias("month"),
    )
    return dates.select(
        _surrogate_key(day).alias("date_key"),
        day,
        *calendar_columns,
        F.weekday(day).alias("weekday"),
    )


def _upsert_dimension(
    warehouse: Warehouse, name: str, members: DataFrame, load: int
) -> None:
    table = warehouse.table("gold", name)
    key = DIMENSIONS[name]
    updates = union_by_name(
        [
            members,
            create_literal_df(warehouse.spark, [(UNKNOWN_MEMBER,)], f"{key} string"),
        ]
    )
    partition = (
        partial(key_bucket, key) if name == "dim_customer" else partial(F.lit, "all")
    )
    merge = MergeSpec(
        key,
        partition,
        latest_by_key_sql("load", key),
        "SELECT * EXCEPT (load) FROM merged",
    )
    merge.apply(table, updates.withColumn("load", F.lit(load)), {"load": load})


def _build_fact_rows(
    warehouse: Warehouse, sales: DataFrame, orders: Table, is_incremental: bool
) -> DataFrame:
    """Build fact rows with keys and measures, keeping the raw sale and buyer so later loads can find and re-key them.

    Each sale is shuffled twice, only in its raw form. If ``is_incremental``, the batch is assumed to be small
    and orders are prefiltered by its order ids before the join.
    """
    spark = warehouse.spark
    sales_df = sales.withColumn("order_id", F.col("latest.order_id").cast("string"))
    orders_df = ORDERS.typed(orders.read().select("order_id", "latest.*"))
    orders_df = orders_df.selectExpr(
        "order_id", "customer_id AS buyer_id", "product", "quantity"
    )
    if is_incremental:
        sales_df = materialize(sales_df)
        orders_df = KeyFilter.of(sales_df, "order_id").candidates(orders_df, "order_id")
    hot_orders, hot_buyers = run_concurrently(
        spark,
        lambda: hot_keys(sales_df, "order_id"),
        lambda: hot_keys(
            ORDERS.typed(orders.version.stored(spark).select("latest.customer_id")),
            "customer_id",
        ),
    )
    joined = salted_join(sales_df, orders_df, "order_id", hot_left=hot_orders)
    if hot_orders:
        # An order with many sales makes its buyer a hot key as well.
        hot_order_buyers = (
            orders_df.where(F.col("order_id").isin(list(hot_orders)))
            .select("order_id", "buyer_id")
            .collect()
        )
        for order_id, buyer_id in hot_order_buyers:
            hot_buyers[buyer_id] = min(
                1.0, hot_buyers.get(buyer_id, 0) + hot_orders[order_id]
            )

    sale_date = F.col("sale_date")
    valid_from = F.col("valid_from")
    in_valid_range = (valid_from <= sale_date) & (
        F.col("valid_to").isNull() | (sale_date < F.col("valid_to"))
    )
    use_first_version = (F.col("version_no") == 1) & (
        sale_date.isNull() | (sale_date < valid_from)
    )
    versions = (
        warehouse.read("gold", "dim_customer")
        .where("NOT is_alias")
        .selectExpr(
            "customer_id AS buyer_id",
            "customer_key",
            "version_no",
            "valid_from",
            "valid_to",
        )
    )
    joined = joined.withColumn("sale_date", parse("latest.sale_date", "date"))
    # Any number of sales may have no order and therefore a null buyer. Salting nulls replicates no dimension rows.
    hot_buyers[None] = 1.0
    joined = salted_join(
        joined,
        versions,
        "buyer_id",
        hot_left=hot_buyers,
        condition=in_valid_range | use_first_version,
    )
    amount_columns = ("total_amount", "discount", "tax", "final_amount")
    joined = SALES.typed(
        joined.select("*", *(f"latest.{name}" for name in amount_columns))
    )
    joined = lookup_join(
        joined,
        warehouse.read("gold", "dim_product").select("product", "product_key"),
        "product",
    )
    keys = (
        F.coalesce(key, F.lit(UNKNOWN_MEMBER)).alias(key) for key in DIMENSIONS.values()
    )
    source_columns = ("order_id", "buyer_id", "latest", "first_load_date")
    return joined.withColumn("date_key", _surrogate_key(sale_date)).select(
        "sale_id", *keys, "quantity", *amount_columns, *source_columns
    )

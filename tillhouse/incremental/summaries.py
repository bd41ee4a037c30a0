"""Incrementally refresh gold tables from sales fact changes, with the same result as a full rebuild.

Inserted and deleted fact rows are applied to the partial aggregates in ``silver.{table}_partials``. The
affected groups are then finalized and merged into the gold table. Both tables commit the fact's metadata
(``notes``), including its revision, together with their rows, so no change is applied twice.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import RawTables
from tillhouse.functions.dates import month_label
from tillhouse.functions.money import lifetime_value
from tillhouse.incremental import partials
from tillhouse.incremental.sales_fact import (
    REVISION_COLUMN,
    fact_changes,
    refresh_sales_fact,
)
from tillhouse.operators.joins import MAX_BROADCAST_KEYS, lookup_join
from tillhouse.operators.merge import (
    MergeSpec,
    key_bucket,
    latest_by_key_sql,
    partition_labels,
)
from tillhouse.plans import gold
from tillhouse.runtime import materialize, run_concurrently
from tillhouse.sources.warehouse import Table, Warehouse


@dataclass(frozen=True)
class SummarySpec:
    """Definition of a gold table aggregated by ``groups``, with an optional distinct count of the ``member`` column."""

    name: str
    groups: tuple[str, ...]
    member: str | None
    partition: Callable[[str], Column]
    measures: Callable[[], dict[str, Column]]

    @property
    def key(self) -> str:
        return self.groups[0]

    @property
    def adding(self) -> MergeSpec:
        return MergeSpec(
            self.key,
            partial(self.partition, self.key),
            partials.combine_sql(self.groups),
        )

    @property
    def replacing(self) -> MergeSpec:
        """Upsert spec for the gold table. A group with no fact rows left is a tombstone that hides earlier versions."""
        view_sql = f"SELECT * EXCEPT (fact_rows, {REVISION_COLUMN}) FROM merged WHERE fact_rows > 0"
        return MergeSpec(
            self.key,
            partial(self.partition, self.key),
            latest_by_key_sql(REVISION_COLUMN, *self.groups),
            view_sql,
        )

    def partials_in(self, warehouse: Warehouse) -> Table:
        return warehouse.table("silver", f"{self.name}_partials")

    def finished(self, combined_df: DataFrame, revision: int) -> DataFrame:
        measures = (column.alias(name) for name, column in self.measures().items())
        totals_df = partials.group_totals(combined_df, self.groups)
        return totals_df.select(
            *self.groups, *measures, "fact_rows", F.lit(revision).alias(REVISION_COLUMN)
        )


def _daily_measures() -> dict[str, Column]:
    return {
        "daily_revenue": partials.revenue(),
        "daily_orders": F.col("order_rows"),
        "unique_customers": F.col("members"),
        "avg_order_price": partials.mean_price(),
        "total_discount_amount": F.col("discounts").cast("double"),
    }


def _customer_measures() -> dict[str, Column]:
    return {
        "total_revenue": partials.revenue(),
        "avg_order_value": partials.mean_price(),
        "total_orders": F.col("order_rows"),
        "last_order_date": F.col("last_day"),
        "first_order_date": F.col("first_day"),
        "unique_products_bought": F.col("members"),
        "days_customer_active": F.datediff("last_day", "first_day").cast("bigint"),
        "clv": lifetime_value(partials.revenue(), "order_rows"),
    }


def _product_measures() -> dict[str, Column]:
    return {
        "total_revenue": partials.revenue(),
        "order_count": F.col("order_rows"),
        "avg_sale_price": partials.mean_price(),
        "total_discounts": F.col("discounts").cast("double"),
    }


PRODUCT_METRICS = SummarySpec(
    "product_metrics", ("product",), None, key_bucket, _product_measures
)
DAILY_SUMMARY = SummarySpec(
    "daily_sales_summary", ("order_date",), "customer_id", month_label, _daily_measures
)
CUSTOMER_LTV = SummarySpec(
    "customer_ltv",
    ("customer_id", "customer_name"),
    "product_code",
    key_bucket,
    _customer_measures,
)


def refresh_summary(
    warehouse: Warehouse, summary: SummarySpec, rebuild: bool = False
) -> None:
    """Sync a gold table with the stored sales fact, dropping empty groups. ``rebuild`` forces a full refresh."""
    fact_metadata = warehouse.table("silver", "sales").notes
    partials_table = summary.partials_in(warehouse)
    if REVISION_COLUMN not in fact_metadata:
        raise ValueError("silver.sales was not stored by refresh_sales_fact")

    def compute_partial_deltas(since_revision: int) -> DataFrame:
        changes_df = fact_changes(warehouse, since_revision)
        encoded_df = (
            partials.with_product_codes(warehouse, changes_df)
            if summary.member == "product_code"
            else changes_df
        )
        return partials.to_partial_aggregates(
            encoded_df, summary.groups, summary.member
        )

    def finalize_changed_groups(since_revision: int) -> DataFrame:
        if not since_revision:
            return summary.finished(
                partials_table.read(), fact_metadata[REVISION_COLUMN]
            )
        affected_df = summary.adding.combined(
            _read_affected_partials(
                partials_table, summary, fact_changes(warehouse, since_revision)
            )
        )
        return materialize(
            summary.finished(affected_df, fact_metadata[REVISION_COLUMN])
        )

    gold_table = warehouse.table("gold", summary.name)
    steps = (partials_table, summary.adding, compute_partial_deltas), (
        gold_table,
        summary.replacing,
        finalize_changed_groups,
    )
    for table, merge_spec, compute_updates in steps:
        if rebuild or table.notes.get("history") != fact_metadata["history"]:
            merge_spec.start(table, compute_updates(0), fact_metadata)
        elif table.notes != fact_metadata:
            merge_spec.apply(
                table, compute_updates(table.notes[REVISION_COLUMN]), fact_metadata
            )


def refresh_top_customers(warehouse: Warehouse, rebuild: bool = False) -> None:
    ltv_table = warehouse.table("gold", CUSTOMER_LTV.name)
    top_customers_table = warehouse.table("gold", "high_value_customers")
    if rebuild or top_customers_table.notes != ltv_table.notes:
        top_customers_table.replace(
            gold.high_value_customers(ltv_table.read()), notes=ltv_table.notes
        )


def refresh_product_performance(warehouse: Warehouse, products: DataFrame) -> None:
    """Refresh ``gold.product_metrics`` and recompute all product ranks.

    Ranking is not incremental because one sale can shift every rank and the product list can change.
    """
    refresh_summary(warehouse, PRODUCT_METRICS)
    metrics_table = warehouse.table("gold", PRODUCT_METRICS.name)
    ranked_df = gold.with_popularity_rank(
        gold.with_product_ids(metrics_table.read(), products)
    )
    warehouse.table("gold", "product_performance").replace(
        ranked_df, notes=metrics_table.notes
    )


def refresh_all(
    warehouse: Warehouse,
    raw_tables: RawTables,
    products: DataFrame | None = None,
    buckets: int | None = None,
) -> None:
    """Apply new raw data to the sales fact and gold tables. Product tables are refreshed only if ``products`` is given."""
    refresh_sales_fact(warehouse, raw_tables, buckets)
    jobs = [
        partial(refresh_summary, warehouse, summary)
        for summary in (DAILY_SUMMARY, CUSTOMER_LTV)
    ]
    if products is not None:
        jobs.append(partial(refresh_product_performance, warehouse, products))
    run_concurrently(warehouse.spark, *jobs)
    refresh_top_customers(warehouse)


def _read_affected_partials(
    partials_table: Table, summary: SummarySpec, changes_df: DataFrame
) -> DataFrame:
    """Read the uncombined partial aggregates for the keys in ``changes_df``. Null keys also match."""
    join_key = F.concat_ws("", summary.key).alias("_key")
    keys_df = materialize(changes_df.select(summary.key, join_key).distinct())
    version = partials_table.version
    partitions = (
        partition_labels(keys_df, summary.partition(summary.key)) | version.waiting
    )
    partials_df = version.only(*partitions).stored(keys_df.sparkSession)
    return lookup_join(
        partials_df.select("*", join_key),
        keys_df.select("_key"),
        "_key",
        "semi",
        MAX_BROADCAST_KEYS,
    )

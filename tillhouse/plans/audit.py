"""Reconcile control totals to verify that no rows or revenue were lost between layers or in storage.

The totals of a silver or gold table are observed during the write, which avoids an extra scan, and are
recorded with the table version. Gold is published only if its files match the observed totals and those
reconcile with the fact table. ``audit_report`` rechecks the stored files against them at any later time.
"""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import TABLE_NAMES
from tillhouse.functions.money import TOTAL_TYPE, or_zero
from tillhouse.runtime import create_literal_df, union_by_name
from tillhouse.sources.warehouse import Version, Warehouse

# Maps each gold table to its revenue column and order count column.
GOLD_TABLES = {
    "customer_ltv": ("total_revenue", "total_orders"),
    "product_performance": ("total_revenue", "order_count"),
    "daily_sales_summary": ("daily_revenue", "daily_orders"),
    "high_value_customers": ("total_revenue", "total_orders"),
}
# The (layer, name) of the daily run's ten tables, in build order.
DAILY_TABLES = (
    *((layer, name) for layer in ("bronze", "silver") for name in TABLE_NAMES),
    *(("gold", name) for name in GOLD_TABLES),
)

_REPORT_SCHEMA = f"layer string, table_name string, measure string, observed {TOTAL_TYPE}, stored {TOTAL_TYPE}, agrees boolean"
# Maps each column that gold can use as revenue to the fact table's matching control total.
_FACT_TOTALS = {"price": "revenue", "final_amount": "billed"}
# Gold stores revenue as doubles. This bounds the relative error of values too large for cent precision.
_DOUBLE_ROUNDING = Decimal(2) ** -51


class TotalsMismatch(Exception):
    """Raised when stored data does not match its write-time control totals or those of its source."""


def control_measures(layer: str, name: str) -> dict[str, Column]:
    """Return the control total aggregates for a table of the daily run. All are independent of row order."""
    measures = {"row_count": F.count("*")}
    if layer == "gold":
        revenue, orders = map(F.col, GOLD_TABLES[name])
        measures |= {
            "revenue": F.sum(revenue.cast(TOTAL_TYPE)),
            "order_count": or_zero(F.sum(orders)),
        }
        measures["unsigned_revenue"] = F.sum(F.abs(revenue.cast(TOTAL_TYPE)))
    elif layer == "silver" and name != "customers":
        measures |= {
            "revenue": F.sum("price").cast(TOTAL_TYPE),
            "order_count": F.count("order_id"),
        }
        if name == "sales":
            measures["billed"] = F.sum("final_amount").cast(TOTAL_TYPE)
    return measures


def validate_gold_totals(
    spark: SparkSession,
    staged: Mapping[str, Version],
    fact_version: Version,
    measure: str = "price",
) -> None:
    """Raise ``TotalsMismatch`` if the staged gold tables fail reconciliation.

    Each table is read back and must match its write-time totals. Tables that cover the whole fact table must
    also match its revenue and order count, or each other's if the fact table has no such totals recorded.
    """
    comparison_df = _compare_totals(
        spark, {("gold", name): version for name, version in staged.items()}
    )
    errors = [
        f"{row.measure} of {row.table_name} was {row.observed} when written, but is {row.stored} in its files"
        for row in comparison_df.collect()
        if not row.agrees
    ]
    full_table_totals = {
        name: staged[name].totals
        for name in GOLD_TABLES
        if name in staged and name != "high_value_customers"
    }
    max_abs_revenue = max(
        (
            Decimal(totals["unsigned_revenue"] or 0)
            for totals in full_table_totals.values()
        ),
        default=0,
    )
    checks = (
        ("order_count", "order_count", 0),
        ("revenue", _FACT_TOTALS.get(measure), 2 * max_abs_revenue * _DOUBLE_ROUNDING),
    )
    for gold_key, fact_key, tolerance in checks:
        totals_by_table = (
            {"silver sales": fact_version.totals[fact_key]}
            if fact_key in fact_version.totals
            else {}
        )
        totals_by_table |= {
            name: totals[gold_key] for name, totals in full_table_totals.items()
        }
        values = [Decimal(total or 0) for total in totals_by_table.values()]
        if values and max(values) - min(values) > tolerance:
            errors.append(f"{gold_key} differs between tables: {totals_by_table}")
    if errors:
        raise TotalsMismatch("; ".join(errors))


def audit_report(warehouse: Warehouse) -> DataFrame:
    """Report each control total of the daily run: as ``observed``, as ``stored`` now, and whether it ``agrees``."""
    tables = {table_key: warehouse.table(*table_key) for table_key in DAILY_TABLES}
    return _compare_totals(
        warehouse.spark,
        {
            table_key: table.version
            for table_key, table in tables.items()
            if table.exists
        },
    )


def _compare_totals(
    spark: SparkSession, versions: Mapping[tuple[str, str], Version]
) -> DataFrame:
    def compare_table(layer: str, name: str, version: Version) -> DataFrame:
        pairs = (
            F.struct(
                F.lit(key).alias("measure"),
                F.lit(version.totals[key]).cast(TOTAL_TYPE),
                total.cast(TOTAL_TYPE),
            )
            for key, total in control_measures(layer, name).items()
        )
        totals_df = version.read(spark).agg(F.array(*pairs).alias("pairs"))
        exploded_df = totals_df.select(F.lit(layer), F.lit(name), F.inline("pairs"))
        report_df = exploded_df.toDF(
            "layer", "table_name", "measure", "observed", "stored"
        )
        return report_df.withColumn(
            "agrees", F.col("observed").eqNullSafe(F.col("stored"))
        )

    comparisons = [
        compare_table(*table_key, version)
        for table_key, version in versions.items()
        if version.totals
    ]
    return (
        union_by_name(comparisons)
        if comparisons
        else create_literal_df(spark, [], _REPORT_SCHEMA)
    )

"""Erase customer PII (names and emails) from the stored tables, preserving all rows and revenue."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.entities import CUSTOMERS, ORDERS
from tillhouse.functions.parsing import parse
from tillhouse.incremental.sales_fact import REVISION_COLUMN
from tillhouse.incremental.summaries import (
    CUSTOMER_LTV,
    refresh_summary,
    refresh_top_customers,
)
from tillhouse.operators.joins import MAX_BROADCAST_KEYS, column_named, lookup_join
from tillhouse.plans.gold import republish_gold
from tillhouse.runtime import parallel_map, union_by_name
from tillhouse.sources.warehouse import Table, Warehouse

# Maps each table of the daily run that contains PII to its name and email columns.
PII_COLUMNS = {
    ("bronze", "customers"): ("name", "email"),
    ("silver", "customers"): ("name", "email"),
    ("silver", "orders"): ("customer_name", "customer_email"),
    ("silver", "sales"): ("customer_name", "customer_email"),
    ("gold", "customer_ltv"): ("customer_name", None),
    ("gold", "high_value_customers"): ("customer_name", None),
}

_PII_FIELDS = {name for names in PII_COLUMNS.values() for name in names if name}
_TABLES_GROUPED_BY_NAME = ("customer_ltv", "high_value_customers")


def find_dormant_customers(warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Return the ids of known customers with no customer record or order landed on or after ``cutoff``."""
    activity_df = union_by_name(
        entity.typed(warehouse.read("bronze", entity.name)).select(
            "customer_id",
            F.col("load_date").cast("date"),
            F.lit(entity is CUSTOMERS).alias("is_account"),
        )
        for entity in (CUSTOMERS, ORDERS)
    )
    is_dormant = F.bool_or("is_account") & (F.max("load_date") < cutoff)
    flagged_df = (
        activity_df.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(is_dormant.alias("is_dormant"))
    )
    return flagged_df.where("is_dormant").select("customer_id")


def erase_customers(warehouse: Warehouse, customer_ids: DataFrame) -> list[str]:
    """Set the given customers' names and emails to null in every table with ``customer_id`` and a PII column.

    This covers the daily run, refreshes, merges, backfills and the star schema. Each table keeps its layout, so
    its job is unaffected. Lifetime values and top customers are rebuilt, since an id's per-name groups merge.

    The ids are first added to the ``silver.erased_customers`` log, and every logged id is then erased, so
    the operation is idempotent and a rerun completes an interrupted run. Old table versions are deleted
    if this warehouse instance wrote them. The directories of the others are returned: erasure is
    complete only once a retention job has removed them, along with any landed or adopted files.
    """
    erasure_log = warehouse.table("silver", "erased_customers")
    erasure_log.replace(
        union_by_name(
            [customer_ids, *([erasure_log.read()] if erasure_log.exists else [])]
        )
        .select("customer_id")
        .dropna()
        .distinct()
    )

    def redact_table(table: Table) -> None:
        table.rewrite(
            lambda df: _with_erased_flag(df, erasure_log)
            .withColumns(_redact_pii_columns(table))
            .drop("_erased")
        )

    pii_tables = [table for table in warehouse.tables() if _redact_pii_columns(table)]
    ltv_notes = warehouse.table("gold", "customer_ltv").notes
    is_refreshed = (
        REVISION_COLUMN in ltv_notes
        and REVISION_COLUMN in warehouse.table("silver", "sales").notes
    )
    is_published = "measure" in ltv_notes
    tables_to_rebuild = _TABLES_GROUPED_BY_NAME if is_refreshed or is_published else ()
    tables_to_redact = [
        table
        for table in pii_tables
        if table.layer != "gold" or table.name not in tables_to_rebuild
    ]
    parallel_map(warehouse.spark, redact_table, tables_to_redact)
    if is_refreshed:
        refresh_summary(warehouse, CUSTOMER_LTV, rebuild=True)
        refresh_top_customers(warehouse, rebuild=True)
    elif is_published:
        republish_gold(warehouse, _TABLES_GROUPED_BY_NAME)
    return [directory for table in pii_tables for directory in table.purge()]


def redact_erased_customers(warehouse: Warehouse, customers: DataFrame) -> DataFrame:
    """Parse reloaded raw customer rows and redact the names and emails of previously erased customers."""
    erasure_log = warehouse.table("silver", "erased_customers")
    typed_df = CUSTOMERS.typed(customers)
    redacted_columns = {
        name: F.when(~F.col("_erased"), F.col(name))
        for name in PII_COLUMNS["bronze", "customers"]
    }
    return (
        _with_erased_flag(typed_df, erasure_log)
        .withColumns(redacted_columns)
        .drop("_erased")
        if erasure_log.exists
        else typed_df
    )


def erasure_report(warehouse: Warehouse) -> DataFrame:
    """Count the rows, customer ids, names and emails in each PII table, split by erased and other customers."""

    def count_pii(layer: str, name: str) -> DataFrame:
        df = _with_erased_flag(
            warehouse.read(layer, name), warehouse.table("silver", "erased_customers")
        )
        pii_cols = (
            F.col(column) if column in df.columns else F.lit(None)
            for column in PII_COLUMNS[layer, name]
        )
        return df.groupBy(
            F.lit(f"{layer}_{name}").alias("table_name"),
            F.col("_erased").alias("dormant"),
        ).agg(
            F.count("*").alias("row_count"),
            F.count_distinct(_parse_customer_id(df)).alias("customer_count"),
            *(
                F.count(pii_col).alias(f"{kind}_count")
                for kind, pii_col in zip(("name", "email"), pii_cols)
            ),
        )

    return union_by_name(count_pii(*table_key) for table_key in PII_COLUMNS)


def _redact_pii_columns(table: Table) -> dict[str, Column]:
    """Return an expression for each stored PII column that nulls the names and emails in ``_erased`` rows."""
    schema = StructType.fromJson(table.version.schema)
    redacted_columns = {}
    for field in schema if "customer_id" in schema.names else ():
        column = column_named(field.name)
        if field.name.lower() in _PII_FIELDS:
            redacted_columns[field.name] = F.when(~F.col("_erased"), column)
        for name in _PII_FIELDS.intersection(getattr(field.dataType, "names", ())):
            redacted_value = F.when(~F.col("_erased"), column[name])
            redacted_columns[field.name] = redacted_columns.get(
                field.name, column
            ).withField(name, redacted_value)
    return redacted_columns


def _parse_customer_id(df: DataFrame) -> Column:
    return (
        parse("customer_id", "bigint")
        if dict(df.dtypes)["customer_id"] == "string"
        else F.col("customer_id")
    )


def _with_erased_flag(df: DataFrame, erasure_log: Table) -> DataFrame:
    """Add an ``_erased`` column that flags rows whose customer is in the erasure log."""
    erased_df = erasure_log.read().select(
        F.col("customer_id").alias("_id"), F.lit(True).alias("_erased")
    )
    flagged_df = lookup_join(
        df.withColumn("_id", _parse_customer_id(df)),
        erased_df,
        "_id",
        "left",
        MAX_BROADCAST_KEYS,
    )
    return flagged_df.select(
        *map(column_named, df.columns), F.col("_erased").isNotNull().alias("_erased")
    )

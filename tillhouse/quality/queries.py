"""Entry points for running data quality checks on an export folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.periods import LAST_MONTH_CLOSE
from tillhouse.quality import arrivals, drift, integrity, quarantine
from tillhouse.quality.changes import log_changes
from tillhouse.quality.files import check_files
from tillhouse.quality.profile import profile_columns
from tillhouse.sources.export import Export
from tillhouse.sources.line_archive import restore_to_scratch
from tillhouse.sources.warehouse import Warehouse


def landing_file_check(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each landed file's path, header and field counts before ingestion."""
    return check_files(Export(spark, folder).landing_lines)


def export_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Log each full export's inserts, updates and deletes, and return them without the old and new values."""
    change_log = Warehouse.scratch(spark).table("silver", "export_changes")
    log_changes(restore_to_scratch(Export(spark, folder).export_lines), change_log)
    return change_log.read().drop("old_values", "new_values")


def silver_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Split raw rows into accepted and quarantine tables, and return each invalid cell with its failure reason."""
    warehouse = Warehouse.scratch(spark)
    quarantine.validate(Export(spark, folder).raw, warehouse)
    return quarantine.get_invalid_cells(warehouse)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the null count, distinct count, maximum length and mode of every raw column."""
    return profile_columns(Export(spark, folder).raw)


def orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the foreign keys of orders with no matching customer and sales with no matching order."""
    return integrity.find_orphan_keys(Export(spark, folder).raw)


def join_fanout_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders that fan out in the sales fact due to duplicate keys, with the excess revenue."""
    return integrity.compute_join_fanout(Export(spark, folder).raw)


def sale_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales whose amounts or date do not match the pricing rules or their order."""
    export = Export(spark, folder)
    return integrity.find_mismatched_sales(export.sales, export.orders)


def unbilled_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return non-cancelled orders with no matching sale."""
    export = Export(spark, folder)
    return integrity.unbilled_orders(export.orders, export.sales)


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders whose unit price is far from the product median and therefore distorts revenue."""
    return integrity.price_outliers(Export(spark, folder).orders)


def drop_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each daily drop arrived, its file count, and how much of its data was redelivered."""
    return arrivals.drop_completeness(Export(spark, folder).raw)


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Report the arrival lag of orders and sales in days, to help decide how long to wait for late data."""
    export = Export(spark, folder)
    return arrivals.arrival_lags(export.orders, export.sales)


def gold_restatements(
    spark: SparkSession, folder: str, published_on: date = LAST_MONTH_CLOSE
) -> DataFrame:
    """Return the days in the daily summary whose metrics changed after publication."""
    return arrivals.find_restated_days(Export(spark, folder).raw, published_on)


def header_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the columns added, removed or moved in each landed drop relative to the previous drop."""
    return drift.detect_header_changes(Export(spark, folder).landing_lines)


def order_value_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each month's drift in product, quantity, price and status against all other months."""
    export = Export(spark, folder)
    return drift.compute_value_drift(export.orders, export.products)

"""Reader for a shop's export: a folder containing its full history as Parquet tables."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillhouse.entities import CUSTOMERS, ORDERS, SALES, RawTables

PRODUCT_LIST_SCHEMA = "product_id bigint, product string, category string"
LINE_ARCHIVE_SCHEMA = "file_path string, line_no bigint, line_text string"
OFFER_SCHEMA = (
    "offer_id bigint, customer_id bigint, product_id bigint, campaign string, offer_date date, list_price string,"
    " discount_pct int, units int"
)
FRAUD_REPORT_SCHEMA = (
    "report_id bigint, order_id string, report_date date, reported_by string"
)


class Export:
    """Lazily loaded tables of an export folder.

    ``raw_customers``, ``raw_orders`` and ``raw_sales`` contain every ingested batch, with lineage columns.
    ``product_list`` maps products to ids and categories. ``landing_lines`` archives the lines of files
    not yet ingested, and ``export_lines`` those from a shop that sends full table snapshots.
    ``discount_offers`` contains mailed offers, redeemed or not, and ``fraud_reports`` the orders reported as fraud.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    @cached_property
    def customers(self) -> DataFrame:
        return self._read("raw_customers", CUSTOMERS.raw_schema)

    @cached_property
    def orders(self) -> DataFrame:
        return self._read("raw_orders", ORDERS.raw_schema)

    @cached_property
    def sales(self) -> DataFrame:
        return self._read("raw_sales", SALES.raw_schema)

    @cached_property
    def raw(self) -> RawTables:
        return RawTables(self.customers, self.orders, self.sales)

    @cached_property
    def products(self) -> DataFrame:
        return self._read("product_list", PRODUCT_LIST_SCHEMA)

    @cached_property
    def landing_lines(self) -> DataFrame:
        return self._read("landing_lines", LINE_ARCHIVE_SCHEMA)

    @cached_property
    def export_lines(self) -> DataFrame:
        return self._read("export_lines", LINE_ARCHIVE_SCHEMA)

    @cached_property
    def offers(self) -> DataFrame:
        return self._read("discount_offers", OFFER_SCHEMA)

    @cached_property
    def fraud_reports(self) -> DataFrame:
        return self._read("fraud_reports", FRAUD_REPORT_SCHEMA)

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))

"""Store layers as regular catalog tables, for deployments where the catalog already manages storage.

``build_silver`` and ``publish_gold`` accept a ``Catalog`` in place of a ``Warehouse``. Overwrite atomicity
then depends on the table format, and no checkpoints are stored from which a run could resume.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.warehouse import validate_name, quote_sql_string


@dataclass(frozen=True)
class Catalog:
    """Access to tables named ``{catalog}.{prefix}_{layer}.{table}``. Namespaces are created under ``root``, if set."""

    spark: SparkSession
    catalog: str = "spark_catalog"
    prefix: str = "commercial"
    table_format: str = "parquet"
    root: str | None = None

    def namespace(self, layer: str) -> str:
        return f"{validate_name(self.catalog)}.{validate_name(self.prefix)}_{validate_name(layer)}"

    def create_layer(self, layer: str) -> str:
        location = (
            f"LOCATION {quote_sql_string(f'{self.root}/{layer}')}" if self.root else ""
        )
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.namespace(layer)} {location}"
        )
        return self.namespace(layer)

    def table(self, layer: str, name: str) -> "CatalogTable":
        return CatalogTable(self, f"{self.namespace(layer)}.{validate_name(name)}")

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.table(self.table(layer, name).full_name)


@dataclass(frozen=True)
class CatalogTable:
    catalog: Catalog
    full_name: str

    def replace(
        self, df: DataFrame, notes: dict | None = None, totals: Mapping | None = None
    ) -> None:
        """Overwrite the table's data and schema. Unlike in a warehouse, ``notes`` and ``totals`` are ignored."""
        writer = df.write.format(self.catalog.table_format).option(
            "overwriteSchema", True
        )
        writer.saveAsTable(self.full_name, mode="overwrite")

    def stored_format(self) -> str:
        """Return the table format (provider) reported by the catalog, in lowercase."""
        details = self.catalog.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.full_name}"
        ).collect()
        return [row.data_type for row in details if row.col_name == "Provider"][
            -1
        ].lower()

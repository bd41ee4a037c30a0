"""Build silver and gold from bronze tables that another tool manages in the user's catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import TOTAL_TYPE
from tillhouse.plans.gold import GOLD_TABLES, publish_gold
from tillhouse.plans.silver import build_silver
from tillhouse.runtime import materialize, union_by_name
from tillhouse.sources.catalog import Catalog

_REVENUE_COLUMNS = {
    ("silver", "customers"): None,
    ("silver", "orders"): "price",
    ("silver", "sales"): "price",
    **{("gold", name): revenue_col for name, (revenue_col, _) in GOLD_TABLES.items()},
}


def build_layers(catalog: Catalog, products: DataFrame | None) -> None:
    """Overwrite the seven tables in the catalog's format. Bronze is read-only, and gold reads silver by table name."""
    build_silver(catalog)
    publish_gold(catalog, products)


def layer_report(catalog: Catalog) -> DataFrame:
    """Report the current format, row count and revenue of the seven silver and gold tables."""
    totals_df = union_by_name(
        catalog.read(layer, name).agg(
            F.lit(layer).alias("layer"),
            F.lit(name).alias("table_name"),
            F.lit(catalog.table(layer, name).stored_format()).alias("table_format"),
            F.count("*").alias("row_count"),
            F.sum((F.col(revenue_col) if revenue_col else F.lit(None)).cast(TOTAL_TYPE))
            .cast("double")
            .alias("revenue"),
        )
        for (layer, name), revenue_col in _REVENUE_COLUMNS.items()
    )
    # Materialize the report because the next run overwrites the tables in place.
    return materialize(totals_df)

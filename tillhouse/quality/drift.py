"""Detect schema drift in source file headers and distribution drift in column values."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.entities import ORDERS, PRICE_RANGE, QUANTITY_RANGE, STATUSES
from tillhouse.functions.csv_text import split_fields, is_blank
from tillhouse.functions.dates import month_start
from tillhouse.functions.money import or_zero
from tillhouse.operators.joins import with_products
from tillhouse.runtime import materialize
from tillhouse.sources.landing import with_drop_metadata

# By convention, a population stability index (PSI) above this threshold indicates drift.
DRIFT_THRESHOLD = 0.1
_PRICE_BIN_WIDTH = 200


def detect_header_changes(lines: DataFrame) -> DataFrame:
    """Return the header changes between consecutive drops of each table in a line archive.

    ``change`` is ``added``, ``removed`` or ``moved``. It is ``inconsistent`` when files in the same
    drop disagree on the column, which also causes the drop to be rejected. Positions are 1-based.
    """
    header_lines = (
        lines.where(~is_blank(F.col("line_text")))
        .groupBy("file_path")
        .agg(F.min_by("line_text", "line_no").alias("line"))
    )
    files = with_drop_metadata(header_lines, F.col("file_path")).where(
        F.col("load_date").isNotNull()
    )
    drop_keys = ["table_name", "load_date"]
    headers = materialize(
        files.groupBy(*drop_keys, split_fields(F.col("line")).alias("header")).agg(
            F.count("*").alias("files")
        )
    )

    table_window = Window.partitionBy("table_name").orderBy("load_date")
    drops = headers.groupBy(drop_keys).agg(F.sum("files").alias("all_files"))
    drops = drops.withColumns(
        {
            "previous": F.lag("load_date").over(table_window),
            "next": F.lead("load_date").over(table_window),
        }
    )
    current_columns = (
        headers.select(
            *drop_keys, "files", F.posexplode("header").alias("index", "column_name")
        )
        .groupBy(*drop_keys, "column_name")
        .agg(
            (F.min("index") + 1).alias("position"),
            (F.max("index") + 1).alias("last"),
            F.sum("files").alias("files"),
        )
        .join(drops, drop_keys)
    )
    previous_columns = current_columns.where(F.col("next").isNotNull()).select(
        "table_name",
        F.col("next").alias("load_date"),
        "column_name",
        F.col("position").alias("previous_position"),
    )
    position = F.col("position")
    previous_position = F.col("previous_position")
    change_type = (
        F.when(position.isNull(), "removed")
        .when(
            (position != F.col("last")) | (F.col("files") != F.col("all_files")),
            "inconsistent",
        )
        .when(previous_position.isNull() & F.col("previous").isNotNull(), "added")
        .when(position != previous_position, "moved")
    )
    joined = current_columns.join(previous_columns, [*drop_keys, "column_name"], "full")
    return joined.select(
        *drop_keys,
        "column_name",
        change_type.alias("change"),
        previous_position,
        position,
    ).dropna(subset=["change"])


def compute_value_drift(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Measure each order column's drift per load month, using all other months as the baseline.

    Values are binned, with one bin for all null, unparseable or invalid values, so format and unit
    changes are detected as well as changes in buying behaviour. ``stability_index`` is the
    population stability index over these bins; it is null when there is only one month.
    """
    quantity = F.col("quantity")
    price = F.col("price")
    status = F.col("order_status")
    bin_exprs = {
        "product": F.col("category"),
        "quantity": F.when(quantity.between(*QUANTITY_RANGE), quantity),
        "price": F.when(price.between(*PRICE_RANGE), F.floor(price / _PRICE_BIN_WIDTH)),
        "order_status": F.when(status.isin(*STATUSES), status),
    }
    binned = with_products(ORDERS.typed(orders), products).select(
        month_start("load_date").alias("load_month"),
        *(
            F.coalesce(expr.cast("string"), F.lit("")).alias(name)
            for name, expr in bin_exprs.items()
        ),
    )
    bin_counts = materialize(
        binned.unpivot("load_month", list(bin_exprs), "column_name", "bin")
        .groupBy("load_month", "column_name", "bin")
        .agg(F.count("*").alias("rows"))
    )
    bin_totals = bin_counts.groupBy("column_name", "bin").agg(
        F.sum("rows").alias("rows_overall")
    )
    month_totals = bin_counts.groupBy("load_month", "column_name").agg(
        F.sum("rows").alias("row_count")
    )
    dense_counts = month_totals.join(bin_totals, "column_name").join(
        bin_counts, ["load_month", "column_name", "bin"], "left"
    )

    # Additive smoothing (0.5 per bin) keeps the logarithm finite for empty bins.
    month_window = Window.partitionBy("load_month", "column_name")
    month_count = or_zero("rows") + 0.5
    baseline_count = F.col("rows_overall") - or_zero("rows") + 0.5
    proportions = dense_counts.withColumns(
        {
            "inside": month_count / F.sum(month_count).over(month_window),
            "outside": baseline_count / F.sum(baseline_count).over(month_window),
        }
    )
    psi = F.sum(
        (F.col("inside") - F.col("outside")) * F.log(F.col("inside") / F.col("outside"))
    )
    return (
        proportions.groupBy("load_month", "column_name", "row_count")
        .agg(
            F.when(F.sum("rows_overall") > F.col("row_count"), psi).alias(
                "stability_index"
            )
        )
        .withColumn("has_drifted", F.col("stability_index") > DRIFT_THRESHOLD)
    )

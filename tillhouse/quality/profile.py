"""Profile raw columns. The most frequent value of a key column shows how skewed it is."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import LINEAGE_COLUMNS, RawTables
from tillhouse.functions.money import or_zero
from tillhouse.operators.joins import column_named
from tillhouse.runtime import create_literal_df, union_by_name


def profile_columns(raw: RawTables) -> DataFrame:
    """Compute the null count, exact distinct count, maximum length and mode of every raw column.

    Ties for the mode resolve to the lowest value. Each table is scanned once, and value counts
    are partially aggregated before the shuffle.
    """
    column_metadata, unpivoted_dfs = [], []
    for entity, df in raw:
        column_names = df.drop(*LINEAGE_COLUMNS).columns
        values = F.array(*(column_named(name).cast("string") for name in column_names))
        exploded = df.select(F.posexplode(values).alias("place", "value"))
        unpivoted_dfs.append(
            exploded.select(
                (F.col("place") + len(column_metadata)).alias("column_no"), "value"
            )
        )
        column_metadata += [
            (len(column_metadata) + index, entity.name, name)
            for index, name in enumerate(column_names)
        ]

    value_counts = (
        union_by_name(unpivoted_dfs)
        .groupBy("column_no", "value")
        .agg(F.count("*").alias("rows"))
    )
    is_not_null = F.col("value").isNotNull()
    profiles = value_counts.groupBy("column_no").agg(
        F.sum("rows").alias("row_count"),
        F.sum(F.when(~is_not_null, F.col("rows"))).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.max(F.length("value")).alias("max_length"),
        F.min(
            F.when(is_not_null, F.struct((-F.col("rows")).alias("minus_rows"), "value"))
        ).alias("top"),
    )
    metadata_df = create_literal_df(
        raw.orders.sparkSession,
        column_metadata,
        "column_no int, table_name string, column_name string",
    )
    return metadata_df.join(profiles, "column_no", "left").select(
        "table_name",
        "column_name",
        *(
            or_zero(name).alias(name)
            for name in ("row_count", "null_count", "distinct_count")
        ),
        "max_length",
        F.col("top.value").alias("top_value"),
        or_zero(-F.col("top.minus_rows")).alias("top_count"),
    )

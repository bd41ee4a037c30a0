"""Check landed files before they are ingested."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.entities import ENTITIES
from tillhouse.functions.csv_text import field_count, split_fields, is_blank
from tillhouse.functions.money import or_zero
from tillhouse.sources.landing import with_drop_metadata


def check_files(lines: DataFrame) -> DataFrame:
    """Validate the header of each file in a line archive and count records with too few or too many fields.

    ``verdict`` is ``ignored`` for files outside any drop, ``ok`` if the header matches the expected
    columns, ``reordered`` if only their order differs, and ``changed`` otherwise.
    """
    files = with_drop_metadata(_compute_file_stats(lines), F.col("file_path"))

    headers_by_table = F.create_map(
        *(F.lit(item) for entity in ENTITIES for item in (entity.name, entity.columns))
    )
    actual_header = split_fields(F.col("header"))
    expected_header = F.try_element_at(headers_by_table, F.col("table_name"))
    in_drop = F.col("load_date").isNotNull()
    status = (
        F.when(~in_drop, "ignored")
        .when(actual_header == expected_header, "ok")
        .when(F.sort_array(actual_header) == F.sort_array(expected_header), "reordered")
        .otherwise("changed")
    )
    detail_cols = (
        "table_name",
        "load_date",
        "record_count",
        "short_records",
        "long_records",
    )
    return files.select(
        "file_path",
        status.alias("verdict"),
        *(F.when(in_drop, F.col(name)).alias(name) for name in detail_cols)
    )


def _compute_file_stats(lines: DataFrame) -> DataFrame:
    """Return each file's header and record counts in one scan, shuffling one row per file and field count."""
    text = F.col("line_text")
    line_counts = lines.groupBy(
        "file_path", F.when(~is_blank(text), field_count(text)).alias("width")
    ).agg(
        F.count("*").alias("lines"),
        F.min(F.struct("line_no", "line_text")).alias("first"),
    )
    is_non_blank = F.col("width").isNotNull()
    header = F.min(F.when(is_non_blank, F.struct("first", "width"))).over(
        Window.partitionBy("file_path")
    )

    def count_lines_where(condition: Column) -> Column:
        return or_zero(F.sum(F.when(condition, F.col("lines"))))

    return (
        line_counts.withColumn("header", header)
        .groupBy("file_path")
        .agg(
            F.min("header.first.line_text").alias("header"),
            F.greatest(count_lines_where(is_non_blank) - 1, F.lit(0)).alias(
                "record_count"
            ),
            count_lines_where(F.col("width") < F.col("header.width")).alias(
                "short_records"
            ),
            count_lines_where(F.col("width") > F.col("header.width")).alias(
                "long_records"
            ),
        )
    )

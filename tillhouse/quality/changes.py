"""Change data capture between full exports: log the rows that each drop inserts, updates or deletes."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.entities import ENTITIES, Entity
from tillhouse.operators.joins import column_named
from tillhouse.runtime import parallel_map, create_literal_df, union_by_name
from tillhouse.sources.landing import LandingZone, build_string_schema
from tillhouse.sources.scans import lineage_columns
from tillhouse.sources.warehouse import Table

_CHANGE_LOG_SCHEMA = (
    "table_name string, load_date date, row_key string, change_type string, changed_columns string,"
    " old_values map<string,string>, new_values map<string,string>"
)


def log_changes(
    zone: LandingZone, log_table: Table, load_dates: Collection[date] | None = None
) -> None:
    """Diff each drop (or only those in ``load_dates``) against its table's previous drop and write the changes.

    Values are compared as strings by column name, using each file's own header; missing columns are null.
    Records with a null key are ignored, and duplicate keys within a drop resolve to the greatest record.
    The log is partitioned by load date, and only the partitions of the compared dates are overwritten.
    """
    results = parallel_map(
        zone.spark,
        lambda entity: _compute_table_changes(zone, entity, load_dates),
        ENTITIES,
    )
    changes = union_by_name(
        [
            create_literal_df(zone.spark, [], _CHANGE_LOG_SCHEMA),
            *(df for _, change_dfs in results for df in change_dfs),
        ]
    )
    partition_labels = {
        str(day) for compared_dates, _ in results for day in compared_dates
    }
    log_table.replace_partitions(
        changes, F.col("load_date").cast("string"), partition_labels
    )


def _compute_table_changes(
    zone: LandingZone, entity: Entity, load_dates: Collection[date] | None
) -> tuple[list[date], list[DataFrame]]:
    """Return the compared dates and a list of change DataFrames, which is empty if no file has the key column."""
    files_by_date = {
        day: paths
        for day in zone.load_dates(entity.name)
        if (paths := zone.drop_files(entity.name, day))
    }
    drop_dates = sorted(files_by_date)
    date_pairs = [
        pair
        for pair in zip(drop_dates, drop_dates[1:])
        if load_dates is None or pair[1] in load_dates
    ]
    required_dates = sorted({day for pair in date_pairs for day in pair})
    compared_dates = [later_date for _, later_date in date_pairs]

    paths_by_header = zone.by_header(
        [path for day in required_dates for path in files_by_date[day]]
    )
    valid_paths_by_header = {
        header: paths
        for header, paths in paths_by_header.items()
        if entity.key in header
    }
    if not valid_paths_by_header:
        return compared_dates, []

    column_names = sorted(
        {
            name
            for header in valid_paths_by_header
            for name in build_string_schema(header).names
        }
    )
    records = union_by_name(
        _read_record_values(zone, paths, header, entity.key, column_names)
        for header, paths in valid_paths_by_header.items()
    )
    changes = _diff_records(
        records.where(F.col("row_key").isNotNull()), required_dates, column_names
    )
    return compared_dates, [
        changes.where(F.col("load_date").isin(compared_dates)).withColumn(
            "table_name", F.lit(entity.name)
        )
    ]


def _read_record_values(
    zone: LandingZone,
    paths: list[str],
    header: Sequence[str],
    key: str,
    column_names: list[str],
) -> DataFrame:
    """Read each record as its key, its load date, and an array of its values in ``column_names`` order."""
    header_columns = build_string_schema(header).names
    values = (
        column_named(name) if name in header_columns else F.lit(None).cast("string")
        for name in column_names
    )
    # Select the drop's date instead of adding it to the records, which may have their own ``load_date`` column.
    load_date = lineage_columns()["load_date"].alias("load_date")
    return zone.records(paths, header).select(
        F.col(key).alias("row_key"), F.array(*values).alias("values"), load_date
    )


def _diff_records(
    records: DataFrame, load_dates: list[date], column_names: list[str]
) -> DataFrame:
    """Diff all dates at once. A key has at most one row per drop, so the date count bounds its window size."""
    drop_index_expr = (
        F.array_position(F.lit([str(day) for day in load_dates]), F.col("load_date"))
        .cast("int")
        .alias("drop")
    )
    versions = records.groupBy("row_key", drop_index_expr).agg(
        F.max("values").alias("values")
    )
    key_window = Window.partitionBy("row_key").orderBy("drop")
    drop_index = F.col("drop")
    windowed_df = versions.withColumns(
        {
            "before": F.when(
                F.lag("drop").over(key_window) == drop_index - 1,
                F.lag("values").over(key_window),
            ),
            "stays": F.lead("drop").over(key_window).eqNullSafe(drop_index + 1),
        }
    )
    # Each version emits a transition for its own drop, plus a delete if the key is missing from the next drop.
    transitions = windowed_df.selectExpr(
        "row_key",
        "stack(2, drop, before, values, drop + 1, if(stays, NULL, values), NULL) AS (drop, old, new)",
    )
    old, new = F.col("old"), F.col("new")
    changed_columns = F.filter(
        F.lit(column_names), lambda _, index: ~old[index].eqNullSafe(new[index])
    )
    return transitions.where(~old.eqNullSafe(new)).select(
        F.try_element_at(F.lit(load_dates), drop_index).alias("load_date"),
        "row_key",
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .otherwise("changed")
        .alias("change_type"),
        F.when(
            old.isNotNull() & new.isNotNull(), F.array_join(changed_columns, ",")
        ).alias("changed_columns"),
        *(
            F.map_from_arrays(F.lit(column_names), side).alias(f"{side}_values")
            for side in ("old", "new")
        ),
    )

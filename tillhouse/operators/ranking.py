"""Exact ranks, running totals and medians, without sorting a whole group in one task.

A window over all rows, or over one huge group, runs in a single task. These operators range-partition
the rows instead, sum each partition independently, and offset it by the totals of the preceding partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillhouse.functions.money import or_zero
from tillhouse.operators.joins import join_null_safe
from tillhouse.runtime import materialize, create_literal_df

_RANGE_COLUMN = "_range"


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column],
    amounts: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add each amount's running total as ``name`` and its group total as ``name_total``.

    Totals restart for every ``by`` group. ``order_by`` must uniquely order the rows within a group.
    """
    # Range bounds are sampled, so materialize the result: every use below must see the same partitioning.
    partitioned_df = materialize(
        df.repartitionByRange(*by, *order_by).withColumn(
            _RANGE_COLUMN, F.spark_partition_id()
        )
    )
    num_ranges = (partitioned_df.agg(F.max(_RANGE_COLUMN)).first()[0] or 0) + 1

    range_window = Window.partitionBy(_RANGE_COLUMN, *by).orderBy(*order_by)
    running_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {}
    for name, amount in amounts.items():
        totals |= {
            name: F.sum(amount).over(running_window),
            f"{name}_total": F.sum(amount).over(full_window),
        }
    # Use one task per range; hash partitioning on the range id would put several ranges in one task.
    totals_df = partitioned_df.repartitionById(num_ranges, _RANGE_COLUMN).withColumns(
        totals
    )

    if num_ranges > 1:
        totals_df = join_null_safe(
            totals_df,
            F.broadcast(_compute_range_offsets(partitioned_df, amounts, by)),
            [_RANGE_COLUMN, *by],
            "left",
        )
        for name in amounts:
            totals_df = totals_df.withColumns(
                {
                    name: F.col(name) + or_zero(f"_before_{name}"),
                    f"{name}_total": F.coalesce(f"_all_{name}", f"{name}_total"),
                }
            )
    return totals_df.select(*df.columns, *totals)


def _compute_range_offsets(
    partitioned_df: DataFrame, amounts: Mapping[str, Column], by: Sequence[str]
) -> DataFrame:
    """Return each range's starting offsets and the group totals, for groups that span multiple ranges.

    Only one group can cross each range boundary, so the result averages fewer than two rows per range.
    """
    subtotals_df = partitioned_df.groupBy(*by, _RANGE_COLUMN).agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    groups_df = subtotals_df.groupBy(*by).agg(
        F.sort_array(F.collect_list(F.struct(_RANGE_COLUMN, *amounts))).alias("parts")
    )
    records = []
    for *group_key, subtotals in groups_df.where(F.size("parts") > 1).collect():
        group_totals = [
            sum(subtotal[name] or 0 for subtotal in subtotals) for name in amounts
        ]
        offsets = [0] * len(amounts)
        for subtotal in subtotals:
            records.append(
                (*group_key, subtotal[_RANGE_COLUMN], *offsets, *group_totals)
            )
            offsets = [
                offset + (subtotal[name] or 0) for offset, name in zip(offsets, amounts)
            ]
    types = {field.name: field.dataType for field in subtotals_df.schema}
    fields = [StructField(name, types[name]) for name in (*by, _RANGE_COLUMN)]
    fields += [
        StructField(f"_{kind}_{name}", types[name])
        for kind in ("before", "all")
        for name in amounts
    ]
    return create_literal_df(partitioned_df.sparkSession, records, StructType(fields))


def with_rank(
    df: DataFrame, name: str, order_by: Sequence[Column], by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based rank within each ``by`` group, with no gaps or ties."""
    return with_running_totals(df, order_by, {name: F.lit(1)}, by).drop(f"{name}_total")


def top_per_group(
    df: DataFrame, name: str, order_by: Sequence[Column], by: Sequence[str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based rank.

    Spark applies the limit in every task before the shuffle, so a skewed group is never shuffled in full.
    """
    ranked_df = df.withColumn(
        name, F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked_df.where(F.col(name) <= k)


def value_rank_ranges(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Return each distinct value per group with the range of ranks it occupies in sorted order.

    The range runs from ``first_place`` to ``last_place``. Ranks start at 1 and end at ``group_size``.
    """
    counts_df = df.groupBy(*by, value_col).agg(F.count("*").alias("_rows"))
    cumulative_df = with_running_totals(
        counts_df, [F.asc(value_col)], {"last_place": F.col("_rows")}, by
    )
    return cumulative_df.select(
        *by,
        value_col,
        (F.col("last_place") - F.col("_rows") + 1).alias("first_place"),
        "last_place",
        F.col("last_place_total").alias("group_size"),
    )


def exact_medians(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Return the exact ``median`` of a non-null column and the ``group_size`` for each group.

    Spark's built-in ``median`` holds all distinct values of a group in one task's memory.
    """
    lower_middle = F.expr("(group_size + 1) div 2")
    upper_middle = F.expr("group_size div 2 + 1")
    middle_df = value_rank_ranges(df, value_col, by).where(
        (F.col("first_place") <= upper_middle) & (F.col("last_place") >= lower_middle)
    )
    return middle_df.groupBy(*by).agg(
        ((F.min(value_col) + F.max(value_col)) / 2).alias("median"),
        F.max("group_size").alias("group_size"),
    )

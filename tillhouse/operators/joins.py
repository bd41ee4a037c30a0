"""Joins that handle data skew from hot keys, such as a guest account with a third of all orders.

Adaptive query execution splits a skewed partition only when both join sides come directly from a
shuffle, and never splits the right side of a left join. Most joins here have an aggregated side, so the
few hot keys are detected up front and salted. All other keys are joined normally.
"""

import math
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.runtime import shuffle_partitions

# Maps each hot key to its share of the rows.
HotKeys = Mapping[Any, float]

SALT_COLUMN = "_salt"
MIN_HOT_ROWS = 10_000
MAX_BROADCAST_ROWS = 100_000
# Broadcast limit for tables that contain only ids.
MAX_BROADCAST_KEYS = 2_000_000

# Keys are counted in a sample that holds about this many rows of the smallest hot key.
_SAMPLED_HOT_ROWS = 100
# Salts are hash-partitioned, so an even distribution needs several per partition.
_SALTS_PER_PARTITION = 8


def hot_keys(rows: DataFrame, column: str) -> HotKeys:
    """Find the values of a column, including null, that would overload a shuffle partition."""
    return hot_keys_by_column(rows, column)[column]


def hot_keys_by_column(rows: DataFrame, *columns: str) -> dict[str, HotKeys]:
    """Estimate the hot keys of several columns in a single scan of only those columns.

    A key is hot if it has at least half as many rows as an average partition. A column therefore has at most
    twice as many hot keys as there are partitions, and no other key can double a task's input.
    """
    fraction = min(1.0, _SAMPLED_HOT_ROWS / MIN_HOT_ROWS)
    groups = (
        rows.select(*columns)
        .sample(fraction, seed=0)
        .groupingSets([[name] for name in columns] + [[]], *columns)
    )
    counts = groups.agg(
        F.array(*map(F.grouping, columns)).alias("summed_over"),
        F.count("*").alias("rows"),
    )
    frequent = counts.where(F.col("rows") >= MIN_HOT_ROWS * fraction)
    max_hot_keys = 2 * shuffle_partitions(rows.sparkSession)
    top_groups = frequent.orderBy(F.desc("rows")).take(len(columns) * max_hot_keys + 1)

    hot = {name: {} for name in columns}
    for group in top_groups:
        # The largest count is the grand total.
        share = group.rows / top_groups[0].rows
        for name, is_aggregated in zip(columns, group.summed_over):
            if share >= 1 / max_hot_keys and not is_aggregated:
                hot[name][group[name]] = share
    return hot


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "left",
    *,
    hot_left: HotKeys | None = None,
    hot_right: HotKeys | None = None,
    condition: Column | None = None,
) -> DataFrame:
    """Join like ``left.join(right, key, how)``, salting hot keys to distribute them across partitions.

    Rows with a key in ``hot_left`` or ``hot_right`` are each assigned a salt, and the matching rows on the
    other side are replicated for every salt. Hot keys only affect performance: wrong or stale ones give the
    same result. If ``hot_left`` is omitted, the left side is scanned to detect them, so when that side is
    expensive to compute, pass the hot keys of its source table. ``condition`` is an additional join predicate.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"unsupported join type: {how}")
    if hot_right and how != "inner" and (how != "left" or condition is not None):
        raise ValueError(
            "hot_right needs an inner join, or a left join without a further condition"
        )

    hot_left = hot_keys(left, key) if hot_left is None else hot_left
    hot_right = {
        value: share
        for value, share in _drop_null_key(hot_right or {}).items()
        if value not in hot_left
    }
    if hot_right and how == "left":
        # Unmatched replicas of left rows are dropped below. That is only correct for keys
        # that have a match under at least one salt.
        matched_keys = (
            right.where(_isin_null_safe(key, hot_right)).select(key).distinct()
        )
        hot_right = {value: hot_right[value] for (value,) in matched_keys.collect()}

    join_keys = [key]
    if hot_left or hot_right:
        left = with_salt(left, key, scattered=hot_left, repeated=hot_right)
        right = with_salt(
            right, key, scattered=hot_right, repeated=_drop_null_key(hot_left)
        )
        join_keys.append(SALT_COLUMN)

    right_aliases = {name: f"_partner_{name}" for name in join_keys}
    predicates = [F.col(name) == F.col(right_aliases[name]) for name in join_keys]
    if condition is not None:
        predicates.append(condition)
    joined = left.join(
        right.withColumnsRenamed(right_aliases), reduce(and_, predicates), how
    )
    if hot_right and how == "left":
        joined = joined.where(
            F.col(right_aliases[key]).isNotNull() | ~_isin_null_safe(key, hot_right)
        )
    non_key_cols = [
        name
        for name in joined.columns
        if name not in (*join_keys, *right_aliases.values())
    ]
    return joined.select(key, *map(column_named, non_key_cols))


def _drop_null_key(hot: HotKeys) -> HotKeys:
    return {value: share for value, share in hot.items() if value is not None}


def _isin_null_safe(key: str, values: Collection) -> Column:
    """Check whether the key is in ``values``, which may include null. The result is never null."""
    non_null_values = [value for value in values if value is not None]
    return F.when(F.col(key).isNull(), None in values).otherwise(
        F.col(key).isin(non_null_values)
    )


def with_salt(
    rows: DataFrame,
    key: str,
    scattered: HotKeys,
    repeated: HotKeys,
    num_partitions: int = 0,
) -> DataFrame:
    """Add ``SALT_COLUMN`` to the rows.

    Rows with a ``scattered`` key get one of that key's salts, rows with a ``repeated`` key are replicated
    once per salt, and all other rows get 0.
    """
    num_partitions = num_partitions or shuffle_partitions(rows.sparkSession)
    salt = F.lit(0)
    if scattered:
        # Hashing the first non-key column, usually an id, distributes rows evenly, and the input position
        # separates duplicate rows. Unlike a random salt, both are deterministic across task retries.
        hash_cols = [column_named(name) for name in rows.columns if name != key][:1]
        hashed_salt = F.pmod(
            F.hash(*_input_position(rows), *hash_cols),
            _salt_count(key, scattered, num_partitions),
        )
        salt = F.coalesce(hashed_salt, salt)
    if repeated:
        all_salts = F.sequence(F.lit(0), _salt_count(key, repeated, num_partitions) - 1)
        salt = F.explode(F.coalesce(all_salts, F.array(salt)))
    return rows.withColumn(SALT_COLUMN, salt)


def _input_position(rows: DataFrame) -> list[Column]:
    """Return the partition id, plus the file row index if the rows come directly from a single Parquet scan."""
    plan = rows._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    metadata = plan.metadataOutput() if plan.nodeName() == "LogicalRelation" else None
    has_row_index = (
        metadata
        and metadata.nonEmpty()
        and "row_index" in metadata.head().dataType().catalogString()
    )
    has_row_index = has_row_index and "_metadata" not in rows.columns
    return [
        F.spark_partition_id(),
        *([F.col("_metadata.row_index")] if has_row_index else []),
    ]


def _salt_count(key: str, hot: HotKeys, num_partitions: int) -> Column:
    """Return the number of salts for a row's key, proportional to its share; null if the key is not hot.

    Shares sum to at most one, so replication is bounded by the number of partitions, however many
    keys are hot. Counts are rounded up to powers of two, so only a few sets of keys need to be checked.
    """
    keys_by_count = defaultdict(list)
    for value, share in hot.items():
        min_salts = math.ceil(share * num_partitions * _SALTS_PER_PARTITION)
        keys_by_count[1 << (min_salts - 1).bit_length()].append(value)
    return F.coalesce(
        *(
            F.when(_isin_null_safe(key, values), count)
            for count, values in keys_by_count.items()
        )
    )


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint if the DataFrame has at most ``max_rows`` rows; otherwise return it unchanged."""
    return F.broadcast(rows) if _has_at_most(rows, max_rows) else rows


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "left",
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Use a broadcast join if a count shows that ``right`` is small; otherwise fall back to a salted join."""
    if _has_at_most(right, max_rows):
        return left.join(F.broadcast(right), key, how)
    return salted_join(left, right, key, how)


def _has_at_most(rows: DataFrame, max_rows: int) -> bool:
    return rows.limit(max_rows + 1).count() <= max_rows


def with_products(rows: DataFrame, products: DataFrame, how: str = "left") -> DataFrame:
    """Add ``product_id`` and ``category`` from the product catalog, matching on exact product name."""
    catalog = products.select("product", "product_id", "category")
    return lookup_join(rows.drop("product_id", "category"), catalog, "product", how)


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality, so that null keys match each other."""
    right_aliases = {name: f"_partner_{name}" for name in on}
    condition = reduce(
        and_, (F.col(name).eqNullSafe(F.col(right_aliases[name])) for name in on)
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def column_named(name: str) -> Column:
    """Reference a column by its quoted name, since CSV headers may contain dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")

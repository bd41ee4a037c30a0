"""Deduplicate rows by key, keeping the latest."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import Entity


def recency_key(entity: Entity) -> Column:
    """Return a struct that orders raw rows by load date, then by raw attribute values, nulls first.

    The attribute values break ties within a load date, so the result is independent of file and row order.
    """
    return F.struct("load_date", *entity.attributes)


def get_latest_rows(
    df: DataFrame, entity: Entity, per: Sequence[str] = ()
) -> DataFrame:
    """Return the latest raw row for each non-null key, or for each combination of key and ``per`` columns.

    Uses an aggregate rather than a window, so each task reduces a key to one row before the shuffle.
    """
    keyed_df = df.where(F.col(entity.key).isNotNull())
    latest = keyed_df.groupBy(entity.key, *per).agg(
        F.max(recency_key(entity)).alias("latest")
    )
    return latest.select(entity.key, "latest.*")


def get_latest_typed_rows(df: DataFrame, entity: Entity) -> DataFrame:
    """Return the latest row for each non-null key, cast to the entity's column types."""
    return entity.typed(get_latest_rows(df, entity))

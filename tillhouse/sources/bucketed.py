"""Tables bucketed and sorted by a join key, so daily batches can be joined without shuffling the stored data.

A join shuffles each side by the join key unless it is already partitioned that way. With years of orders
bucketed, only the daily batch's keys are shuffled, each to the task that reads its bucket.

Each bucket is read by a single task, so hot keys are salted to avoid skew, and rows are bucketed by
key and salt. Hot keys are recorded in the table metadata, and lookups replicate them across all their salts.
"""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import (
    SALT_COLUMN,
    HotKeys,
    column_named,
    hot_keys,
    with_salt,
)
from tillhouse.runtime import union_by_name
from tillhouse.sources.warehouse import PARTITION_COLUMN, Table, Version, validate_name

# Each batch adds one file per bucket, so batches are compacted into one once this many accumulate.
FOLD_AT_BATCHES = 60

_COMPACTED_PREFIX = "folded-"


@dataclass(frozen=True)
class BucketedTable:
    """A table bucketed by a string or integer ``key``.

    The bucket count is fixed at creation: ``buckets`` if set, otherwise one per cluster core.
    """

    table: Table
    key: str
    buckets: int | None = None

    @property
    def hot(self) -> HotKeys:
        """The keys that were hot in any batch, mapped to their maximum share of rows."""
        return dict(self._layout()["hot"])

    def replace(
        self,
        df: DataFrame,
        hot: HotKeys | None = None,
        label: str | None = None,
        **metadata: Any,
    ) -> None:
        """Overwrite the table. Pass a batch ``label`` if appends will follow. Accepts ``notes`` and ``totals``."""
        num_buckets = self.buckets or df.sparkSession.sparkContext.defaultParallelism
        staged = self._stage(
            df,
            {"key": validate_name(self.key), "count": num_buckets, "hot": []},
            hot,
            **metadata,
        )
        self.table.publish(staged.labelled(label) if label else staged)

    def append(self, df: DataFrame, label: str, hot: HotKeys | None = None) -> None:
        """Append a batch, allowing missing or new columns. Reusing the latest label overwrites that batch."""
        if not self.table.exists:
            self.replace(df, hot, label)
            return
        uncompacted_labels = {
            name
            for name in self.table.partitions - {label}
            if not name.startswith(_COMPACTED_PREFIX)
        }
        if len(uncompacted_labels) >= FOLD_AT_BATCHES:
            self._fold(uncompacted_labels)
        if (empty_df := self.table.read([])).columns != df.columns:
            df = union_by_name([empty_df, df])
        self.table.publish_partition(self._stage(df, self._layout(), hot), label)

    def having(self, keys: DataFrame, batch_column: str | None = None) -> DataFrame:
        """Semi join the table to ``keys`` on the bucket key. Null keys never match.

        The table is neither shuffled nor sorted: each bucket probes a hash table built from its partition of
        the distinct keys. If ``batch_column`` is set, a column of that name is added with each row's batch label.
        """
        num_buckets = self._layout()["count"]
        bucketed_df = self.table.laid_out()
        lookup_keys = (
            keys.select(F.col(self.key).cast(bucketed_df.schema[self.key].dataType))
            .dropna()
            .distinct()
        )
        # Without hot keys the salt is a constant. Explode it so the optimizer does not drop it from the join keys.
        salted_keys = with_salt(
            lookup_keys, self.key, {}, self.hot, num_buckets
        ).withColumn(SALT_COLUMN, F.explode(F.array(SALT_COLUMN)))
        columns = [
            column_named(name)
            for name in bucketed_df.columns
            if name not in (SALT_COLUMN, PARTITION_COLUMN)
        ]
        matched_df = bucketed_df.join(
            salted_keys.repartition(num_buckets, self.key, SALT_COLUMN).hint(
                "shuffle_hash"
            ),
            [self.key, SALT_COLUMN],
            "semi",
        )
        return matched_df.select(
            *columns,
            *([F.col(PARTITION_COLUMN).alias(batch_column)] if batch_column else []),
        )

    def _layout(self) -> dict:
        bucket_spec = self.table.version.buckets
        if not bucket_spec or bucket_spec["key"] != self.key:
            raise ValueError(
                f"{self.table.layer}.{self.table.name} is not stored in buckets of {self.key}"
            )
        return bucket_spec

    def _stage(
        self, df: DataFrame, bucket_spec: dict, hot: HotKeys | None, **metadata: Any
    ) -> Version:
        # Keep the maximum share: its salts are a superset of a smaller share's, so lookups still match earlier batches.
        hot_key_shares = dict(bucket_spec["hot"])
        for value, share in (hot_keys(df, self.key) if hot is None else hot).items():
            hot_key_shares[value] = max(share, hot_key_shares.get(value, 0))
        salted_df = with_salt(df, self.key, hot_key_shares, {}, bucket_spec["count"])
        return self.table.stage(
            salted_df,
            buckets=bucket_spec | {"hot": list(hot_key_shares.items())},
            **metadata,
        )

    def _fold(self, labels: set[str]) -> None:
        df = (
            self.table.laid_out()
            .where(F.col(PARTITION_COLUMN).isin(labels))
            .drop(PARTITION_COLUMN)
        )
        compacted_label = _COMPACTED_PREFIX + max(labels)
        self.table.publish_over(
            self.table.stage(df, buckets=self._layout()).labelled(compacted_label),
            labels | {compacted_label},
        )

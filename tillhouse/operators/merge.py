"""Incrementally merge changes into a partitioned table, at a cost that scales with the changes, not the table."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import MAX_BROADCAST_KEYS, lookup_join
from tillhouse.operators.key_filter import (
    KeyFilter,
    bloom_filter_sql,
    might_contain_sql,
)
from tillhouse.runtime import materialize, run_sql, union_by_name, run_concurrently
from tillhouse.sources.warehouse import CHANGES_PREFIX, Table, Version

# Compact once pending changes reach this fraction of the table or this many batches.
COMPACT_AT_SHARE = 0.2
COMPACT_AT_BATCHES = 60
KEY_BUCKETS = 16


def key_bucket(key: str, buckets: int = KEY_BUCKETS) -> Column:
    """Return a hash-bucket partition label, for tables whose keys are not time-ordered."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("string")


def partition_labels(df: DataFrame, partition: Column) -> set[str]:
    """Collect the distinct partition labels. Cardinality is low: months, or a fixed number of buckets."""
    return {label for (label,) in df.select(partition).distinct().collect()}


def repartition_for_write(df: DataFrame, partition: Column) -> DataFrame:
    """Rebalance by partition to avoid small files, while still writing large partitions in parallel."""
    return df.withColumn("_label", partition).hint("rebalance", "_label").drop("_label")


def latest_by_key_sql(order_by: str, *keys: str) -> str:
    """Return ``combine`` SQL that deduplicates on ``keys``, keeping the row with the greatest ``order_by``."""
    return f"SELECT newest.* FROM (SELECT max_by(struct(*), {order_by}) AS newest FROM sent GROUP BY {', '.join(keys)})"


@dataclass(frozen=True)
class MergeSpec:
    """Defines how changes are merged into a table.

    ``combine`` is SQL that reduces the ``sent`` relation, which has the table's schema, to the rows to store.
    It must work per key, be independent of row order, and leave its input unchanged if given only stored rows.
    If ``key_gives_partition`` is false, stored rows are looked up by key, and a combined row must stay in the
    partition of one of its input rows.
    ``shown`` is SQL over the ``merged`` relation that defines what readers see.

    Small batches are appended as pending changes. The table is published as a merge-on-read view, so
    all readers, including SQL queries, see them immediately. Once enough have accumulated, compaction
    rewrites the affected partitions. Either way, a merge is committed atomically together with its notes.
    """

    key: str
    partition: Callable[[], Column]
    combine: str
    shown: str = "SELECT * FROM merged"
    key_gives_partition: bool = True

    def combined(self, df: DataFrame) -> DataFrame:
        return run_sql(self.combine, sent=df)

    def start(self, table: Table, df: DataFrame, notes: dict | None = None) -> None:
        """Create or overwrite the table with the combined rows of ``df``."""
        table.publish(self._staged(table, self.combined(df), notes))

    def apply(
        self, table: Table, changes: DataFrame, notes: dict | None = None
    ) -> None:
        if not table.exists:
            self.start(table, changes, notes)
        elif not self._compact_if_due(table, changes, notes):
            self._append(table, self.stage(table, self.combined(changes), notes))

    def stage(
        self, table: Table, combined: DataFrame, notes: dict | None = None
    ) -> Version:
        """Stage already ``combined`` changes without a shuffle. They can be read before ``publish``."""
        return (
            table.stage(combined, notes=notes)
            if table.exists
            else self._staged(table, combined, notes)
        )

    def publish(self, table: Table, staged: Version) -> None:
        """Commit staged changes. They are rewritten only if they trigger a compaction."""
        if not table.exists:
            table.publish(staged)
        elif not self._compact_if_due(
            table, staged.stored(table.warehouse.spark), staged.notes
        ):
            self._append(table, staged)

    def _append(self, table: Table, staged: Version) -> None:
        label = f"{CHANGES_PREFIX}{len(table.version.waiting):03d}"
        table.publish_partition(replace(staged, view=self._view_of_changes()), label)

    def _compact_if_due(
        self, table: Table, changes: DataFrame, notes: dict | None
    ) -> bool:
        spark = changes.sparkSession
        version = table.version
        pending = union_by_name([changes, version.only(*version.waiting).stored(spark)])
        pending_count, base_count = run_concurrently(
            spark, pending.count, _without_pending_batches(version).stored(spark).count
        )
        if (
            is_due := len(version.waiting) >= COMPACT_AT_BATCHES
            or pending_count >= COMPACT_AT_SHARE * base_count
        ):
            self._compact(table, pending, notes)
        return is_due

    def _compact(self, table: Table, pending: DataFrame, notes: dict | None) -> None:
        """Rewrite only the partitions affected by pending changes. Unchanged rows are copied as is."""
        spark = pending.sparkSession
        version = table.version
        affected_rows = pending
        key_filter = KeyFilter.of(pending, self.key)
        if not self.key_gives_partition:
            keys = materialize(pending.select(self.key).distinct())
            candidates = key_filter.candidates(
                _without_pending_batches(version).stored(spark), self.key
            )
            affected_rows = union_by_name(
                [
                    pending,
                    lookup_join(candidates, keys, self.key, "semi", MAX_BROADCAST_KEYS),
                ]
            )
        affected_partitions = partition_labels(affected_rows, self.partition())
        stored = version.only(*affected_partitions).stored(spark)
        combined = self.combined(
            union_by_name([key_filter.candidates(stored, self.key), pending])
        )
        compacted = union_by_name([combined, key_filter.others(stored, self.key)])
        table.publish_over(
            self._staged(table, compacted, notes), affected_partitions | version.waiting
        )

    def _staged(self, table: Table, combined: DataFrame, notes: dict | None) -> Version:
        staged = table.stage(combined, self.partition(), notes)
        return replace(
            staged, view=f"WITH merged AS (SELECT * FROM stored) {self.shown}"
        )

    def _view_of_changes(self) -> str:
        """Return SQL for the merge-on-read view.

        Only rows that match a Bloom filter of the changed keys are combined. The rest are never shuffled.
        """
        select_sql = "SELECT /*+ BROADCAST(changed) */ * FROM stored"
        join_sql = f"JOIN changed ON {might_contain_sql(self.key)}"
        return f"""
            WITH changed AS ({bloom_filter_sql(self.key, "waiting")}),
            sent AS ({select_sql} SEMI {join_sql} UNION ALL SELECT * FROM waiting),
            merged AS ({select_sql} ANTI {join_sql} UNION ALL SELECT * FROM ({self.combine}))
            {self.shown}
        """


def _without_pending_batches(version: Version) -> Version:
    return version.only(*version.folders.keys() - version.waiting)

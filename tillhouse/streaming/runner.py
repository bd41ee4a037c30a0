"""Start streaming queries that write to a warehouse, and await their termination."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.runtime import default_settings, is_local
from tillhouse.sources.warehouse import Table, Warehouse
from tillhouse.streaming.feed import Feed

BATCHES_PER_PARTITION = 200

_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"


@dataclass(frozen=True)
class Runner:
    """Runs queries with the ``availableNow`` trigger, or at the interval ``every`` if set, e.g. ``"5 minutes"``."""

    warehouse: Warehouse
    every: str | None = None

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``write_batch`` with each micro-batch and its id. The last batch may be replayed after a restart."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        with default_settings(
            stream_df.sparkSession, _get_state_store_config(stream_df.sparkSession)
        ):
            return (
                stream_df.writeStream.queryName(f"{self.warehouse.name}_{name}")
                .outputMode(mode)
                .option(
                    "checkpointLocation", f"{self.warehouse.root}/checkpoints/{name}"
                )
                .trigger(**trigger)
                .foreachBatch(write_batch)
                .start()
            )

    def append_to(
        self,
        table: Table,
        stream_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
        mode: str = "append",
    ) -> StreamingQuery:
        """Apply ``transform`` to each micro-batch and append the result exactly once."""
        return self.start(
            table.name,
            stream_df,
            lambda batch_df, number: append_batch(table, transform(batch_df), number),
            mode,
        )

    def relay(
        self,
        name: str,
        stream_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> tuple[StreamingQuery, DataFrame]:
        """Write each transformed micro-batch to an intermediate stream, at least once. Return the query and that stream.

        With the ``availableNow`` trigger, this blocks until the query finishes so the downstream query sees all rows.
        """
        feed = Feed(
            stream_df.sparkSession,
            f"{self.warehouse.root}/feeds/{name}",
            transform(stream_df).schema,
        )
        query = self.start(
            name, stream_df, lambda batch_df, _: feed.deliver(transform(batch_df))
        )
        if not self.every:
            await_queries([query])
        return query, feed.stream()


def batch_label(number: int) -> str:
    return f"batch-{number:09d}"


def append_batch(table: Table, df: DataFrame, number: int) -> None:
    """Append a micro-batch as its own partition, so that a retry overwrites it.

    Earlier batches are never replayed, so they are periodically compacted into one partition. This stops
    a long-running stream from accumulating small files; each row is rewritten only once.
    """
    label = batch_label(number)
    table.append(df, label)
    previous_labels = {
        name for name in table.partitions if name.startswith("batch-")
    } - {label}
    if len(previous_labels) >= BATCHES_PER_PARTITION:
        table.fold(previous_labels, into=f"before-{label}")


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()


def _get_state_store_config(spark: SparkSession) -> dict[str, object]:
    """Return RocksDB state store settings. State grows with the number of orders or sales, so it is kept off the heap."""
    settings = {
        f"{_STATE_STORE_CONF_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
        # Tracking the row count costs a lookup before every write.
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
    }
    if is_local(spark):
        # Every state partition is committed in every batch, so the default of 200 is wasteful in local mode.
        settings["spark.sql.shuffle.partitions"] = spark.sparkContext.defaultParallelism
    return settings

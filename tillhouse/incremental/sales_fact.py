"""Incrementally keep ``silver.sales`` equal to a full rebuild, shuffling and writing only what new files add or update.

Raw data is append-only, so a fact row that has matched both its order and its customer is final (*settled*) and
goes to an immutable partition. A row still *waiting* for either match is removed when that match
arrives, and is then logged in ``silver.sales_removed``. Only the partitions that lose rows are rewritten.

New rows are joined to earlier rows through history tables bucketed by join key.
``silver.sales_files`` tracks the files applied by each revision, so late-arriving files for an earlier
date are also detected; files are assumed to arrive complete. The fact table is published last and records its revision.
An interrupted refresh is retried under the same revision, overwriting its partial output in the other tables.
Since every partition belongs to one revision, ``roll_back`` can also restore the fact table to an earlier revision.
"""

import uuid
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import ENTITIES, LINEAGE_COLUMNS, TABLE_NAMES, Entity, RawTables
from tillhouse.operators.joins import (
    MAX_BROADCAST_KEYS,
    broadcast_if_small,
    lookup_join,
)
from tillhouse.operators.merge import partition_labels
from tillhouse.plans.retraction import exclude_retracted_rows
from tillhouse.plans.silver import (
    JOIN_KEYS,
    HotJoinKeys,
    find_hot_join_keys,
    build_wide_fact,
    drop_lineage,
)
from tillhouse.runtime import (
    parallel_map,
    materialize,
    create_literal_df,
    union_by_name,
    run_concurrently,
)
from tillhouse.sources.bucketed import BucketedTable
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.scans import source_file
from tillhouse.sources.warehouse import PARTITION_COLUMN, Table, Warehouse

# The sequence number of the refresh that built a fact row.
REVISION_COLUMN = "revision"

_FILES_SCHEMA = "table_name string, load_date date, source_file string"
_STATES = ("settled", "waiting")
# Per-table flag for whether a fact row's source row is new; null where the join found no match.
_IS_NEW_COLUMNS = {name: f"new_in_{name}" for name in TABLE_NAMES}


def refresh_sales_fact(
    warehouse: Warehouse, raw: RawTables, buckets: int | None = None
) -> None:
    """Load the unapplied files in ``raw`` into the fact table. Previously applied files may be included or omitted.

    The first refresh fixes the number of ``buckets`` in the history tables; the default is one per core.
    Retracted files are skipped.
    """
    spark = warehouse.spark
    fact = warehouse.table("silver", "sales")
    files = warehouse.table("silver", "sales_files")
    metadata = (
        fact.notes
        if REVISION_COLUMN in fact.notes
        else {REVISION_COLUMN: 0, "history": uuid.uuid4().hex}
    )
    revision = metadata[REVISION_COLUMN] + 1
    metadata, label = metadata | {REVISION_COLUMN: revision}, _label(revision)

    raw = RawTables(*(exclude_retracted_rows(warehouse, df) for _, df in raw))
    raw = RawTables(
        *(
            entity.typed(df).withColumn("load_date", F.to_date("load_date"))
            for entity, df in raw
        )
    )
    input_files_df = union_by_name(
        df.select(F.lit(entity.name).alias("table_name"), *LINEAGE_COLUMNS)
        for entity, df in raw
    ).distinct()
    if revision == 1:
        hot_keys = find_hot_join_keys(raw)
        flagged_tables = RawTables(
            *(_with_is_new_flag(entity.name, df, True) for entity, df in raw)
        )
        staged_fact, *_ = run_concurrently(
            spark,
            lambda: fact.stage(
                _new_fact_rows(flagged_tables, hot_keys, revision),
                _partition_label(),
                metadata,
            ),
            lambda: files.append(input_files_df, label),
            lambda: _append_history(warehouse, raw, hot_keys, revision, buckets),
        )
        fact.publish(staged_fact)
        return

    for table in _history_tables(warehouse):
        if stale_batches := {
            batch for batch in table.partitions if _parse_revision(batch) >= revision
        }:
            table.drop_partitions(stale_batches)
    staged_files = files.stage(input_files_df.subtract(applied_files(warehouse)))
    if (new_data := _materialize_file_rows(raw, staged_files.read(spark))) is None:
        return
    hot_keys = find_hot_join_keys(new_data)
    added_df, (affected_partitions, unresolved_df), *_ = run_concurrently(
        spark,
        lambda: _new_fact_rows(
            _with_matching_history(warehouse, new_data, label),
            _with_stored_hot_keys(warehouse, hot_keys),
            revision,
        ),
        lambda: _remove_resolved_rows(warehouse, new_data, label),
        lambda: files.publish_partition(staged_files, label),
        lambda: _append_history(warehouse, new_data, hot_keys, revision),
    )
    replaced_partitions = {
        *affected_partitions,
        *(_label(revision, state) for state in _STATES),
    }
    fact.replace_partitions(
        union_by_name([added_df, unresolved_df]),
        _partition_label(),
        replaced_partitions,
        metadata,
    )


def roll_back(warehouse: Warehouse, revision: int) -> None:
    """Atomically restore the fact table to a revision returned by ``get_rollback_points``.

    Later partitions are dropped without being read, and only rows that were waiting at that revision are rewritten. The
    next refresh treats the later files as new and rebuilds the gold tables.
    """
    if revision not in get_rollback_points(warehouse):
        raise ValueError(f"silver.sales cannot go back to revision {revision}")
    fact = warehouse.table("silver", "sales")
    removal_log = warehouse.table("silver", "sales_removed")
    later_partitions = {
        label for label in fact.partitions if _parse_revision(label) > revision
    }
    metadata = fact.notes | {REVISION_COLUMN: revision, "history": uuid.uuid4().hex}
    if not revision:
        fact.drop_partitions(later_partitions, metadata)
        return
    restored_df = removal_log.read(
        map(_label, range(revision + 1, fact.notes[REVISION_COLUMN] + 1))
    )
    restored_df = restored_df.where(F.col(REVISION_COLUMN) <= revision)
    affected_partitions = partition_labels(restored_df, _partition_label())
    fact.replace_partitions(
        union_by_name([fact.read(affected_partitions), restored_df]),
        _partition_label(),
        later_partitions | affected_partitions,
        metadata,
    )


def get_rollback_points(warehouse: Warehouse) -> set[int]:
    """Return 0 and the earlier revisions that end a history batch. Compacted batches can only be rolled back together."""
    batch_ends = set.intersection(
        *(
            set(map(_parse_revision, table.partitions))
            for table in _history_tables(warehouse)
        )
    )
    return (batch_ends | {0}).intersection(
        range(warehouse.table("silver", "sales").notes.get(REVISION_COLUMN, 0))
    )


def fact_changes(warehouse: Warehouse, since: int) -> DataFrame:
    """Return the fact rows inserted (``sign`` 1) and deleted (``sign`` -1) after revision ``since``.

    No other rows are read. With ``since=0``, this returns the entire fact table.
    """
    fact = warehouse.table("silver", "sales")
    later_revisions = range(since + 1, fact.notes[REVISION_COLUMN] + 1)
    inserted_df = fact.read(
        _label(revision, state) for revision in later_revisions for state in _STATES
    ).withColumn("sign", F.lit(1))
    if not since or not later_revisions:
        return inserted_df
    deleted_df = (
        warehouse.table("silver", "sales_removed")
        .read(map(_label, later_revisions))
        .where(F.col(REVISION_COLUMN) <= since)
    )
    return union_by_name([inserted_df, deleted_df.withColumn("sign", F.lit(-1))])


def applied_files(warehouse: Warehouse) -> DataFrame:
    """Return the ``table_name``, ``load_date`` and ``source_file`` of every file applied to the fact table."""
    if revision := warehouse.table("silver", "sales").notes.get(REVISION_COLUMN):
        return warehouse.table("silver", "sales_files").read(
            map(_label, range(1, revision + 1))
        )
    return create_literal_df(warehouse.spark, [], _FILES_SCHEMA)


def file_revisions(warehouse: Warehouse) -> DataFrame:
    """Return the ``source_file`` of every applied file, with the ``revision`` that applied it."""
    revision = (
        F.substring_index(PARTITION_COLUMN, "-", -1).cast("int").alias(REVISION_COLUMN)
    )
    files_df = (
        warehouse.table("silver", "sales_files")
        .laid_out()
        .select("source_file", revision)
    )
    return files_df.where(
        F.col(REVISION_COLUMN)
        <= warehouse.table("silver", "sales").notes[REVISION_COLUMN]
    )


def read_unapplied_files(warehouse: Warehouse, zone: LandingZone) -> RawTables:
    """Read the landing zone files not yet applied to the fact table, parsing each with its own header.

    Files are selected from a directory listing, so applied and retracted files are never opened.
    """

    def read_entity(entity: Entity) -> DataFrame:
        load_dates = zone.load_dates(entity.name)
        paths = [
            (source_file(path), path)
            for load_date in load_dates
            for path in zone.drop_files(entity.name, load_date)
        ]
        files_df = exclude_retracted_rows(
            warehouse,
            create_literal_df(zone.spark, paths, "source_file string, path string"),
        )
        new_paths = [
            row.path
            for row in files_df.join(
                applied_files(warehouse), "source_file", "anti"
            ).collect()
        ]
        paths_by_header = zone.by_header(new_paths) or {tuple(entity.columns): []}
        return union_by_name(
            zone.read_files(group, header) for header, group in paths_by_header.items()
        )

    return RawTables(*parallel_map(zone.spark, read_entity, ENTITIES))


def get_history_table(
    warehouse: Warehouse, table_name: str, key: str, buckets: int | None = None
) -> BucketedTable:
    """Return the history table of typed rows from a source table's applied files, bucketed by one of its ``JOIN_KEYS``."""
    return BucketedTable(
        warehouse.table("silver", f"{table_name}_by_{key}"), key, buckets
    )


def _history_tables(warehouse: Warehouse) -> list[Table]:
    return [
        get_history_table(warehouse, name, key).table
        for name, keys in JOIN_KEYS.items()
        for key in keys
    ]


def _parse_revision(label: str) -> int:
    return int(label.rpartition("-")[2])


def _label(revision: int, kind: str = REVISION_COLUMN) -> str:
    return f"{kind}-{revision:06d}"


def _partition_label() -> Column:
    return F.format_string(
        "%s-%06d",
        F.when(F.col("waits_for").isNull(), _STATES[0]).otherwise(_STATES[1]),
        REVISION_COLUMN,
    )


def _materialize_file_rows(raw: RawTables, files_df: DataFrame) -> RawTables | None:
    """Materialize the rows from the files in ``files_df``, or return None if it is empty."""
    # A literal date filter lets the scan prune files from other dates. The list is bounded at one entry per day.
    load_dates, file_lookup_df = run_concurrently(
        files_df.sparkSession,
        lambda: [
            load_date
            for (load_date,) in files_df.select("load_date").distinct().collect()
        ],
        lambda: broadcast_if_small(files_df, MAX_BROADCAST_KEYS),
    )

    def materialize_table(table: tuple[Entity, DataFrame]) -> DataFrame:
        entity, df = table
        entity_files_df = file_lookup_df.where(F.col("table_name") == entity.name)
        return materialize(
            drop_lineage(
                df.where(F.col("load_date").isin(load_dates)).join(
                    entity_files_df, list(LINEAGE_COLUMNS), "semi"
                )
            )
        )

    return (
        RawTables(*parallel_map(files_df.sparkSession, materialize_table, raw))
        if load_dates
        else None
    )


def _append_history(
    warehouse: Warehouse,
    new_data: RawTables,
    hot_keys: HotJoinKeys,
    revision: int,
    buckets: int | None = None,
) -> None:
    def write_history_batch(name: str, key: str) -> None:
        table = get_history_table(warehouse, name, key, buckets)
        df = drop_lineage(getattr(new_data, name))
        # Orders bucketed by customer serve only as an index from customer ID to order IDs.
        df = (
            df.select(key, "order_id")
            if (name, key) == ("orders", "customer_id")
            else df
        )
        store = table.replace if revision == 1 else table.append
        store(
            df.where(F.col(key).isNotNull()),
            label=_label(revision),
            hot=hot_keys[name][key],
        )

    run_concurrently(
        warehouse.spark,
        *(
            partial(write_history_batch, name, key)
            for name, keys in JOIN_KEYS.items()
            for key in keys
        ),
    )


def _with_stored_hot_keys(warehouse: Warehouse, hot_keys: HotJoinKeys) -> HotJoinKeys:
    return {
        name: {
            key: get_history_table(warehouse, name, key).hot | hot_keys[name][key]
            for key in hot_keys[name]
        }
        for name in hot_keys
    }


def _with_matching_history(
    warehouse: Warehouse, new_data: RawTables, label: str
) -> RawTables:
    """Return the new rows together with the historical rows that join to them."""

    def union_with_history(name: str, key: str, keys_df: DataFrame) -> DataFrame:
        # Exclude this revision's batch, which this run or an interrupted attempt may already have written.
        matched_df = (
            get_history_table(warehouse, name, key)
            .having(keys_df, "_batch")
            .where(F.col("_batch") != label)
            .drop("_batch")
        )
        return union_by_name(
            [
                _with_is_new_flag(name, getattr(new_data, name), True),
                _with_is_new_flag(name, matched_df, False),
            ]
        )

    affected_order_ids_df = materialize(
        union_with_history("orders", "customer_id", new_data.customers).select(
            "order_id"
        )
    )
    orders_df = materialize(
        union_with_history(
            "orders",
            "order_id",
            affected_order_ids_df.union(new_data.sales.select("order_id")),
        )
    )
    return RawTables(
        union_with_history("customers", "customer_id", orders_df),
        orders_df,
        union_with_history("sales", "order_id", affected_order_ids_df),
    )


def _remove_resolved_rows(
    warehouse: Warehouse, new_data: RawTables, label: str
) -> tuple[set[str], DataFrame]:
    """Log waiting rows resolved by a new order or customer. Return the affected partitions and their remaining rows."""
    fact = warehouse.table("silver", "sales")
    removal_log = warehouse.table("silver", "sales_removed")
    new_keys_df = new_data.orders.select(_pending_reference("order_id")).union(
        new_data.customers.select(_pending_reference("customer_id"))
    )
    new_keys_df = materialize(new_keys_df.distinct())
    join_new_keys = partial(
        lookup_join, right=new_keys_df, key="waits_for", max_rows=MAX_BROADCAST_KEYS
    )

    waiting_df = fact.read(
        name for name in fact.partitions if name.startswith(_STATES[1])
    )
    removal_log.append(join_new_keys(waiting_df, how="semi"), label)
    affected_partitions = partition_labels(
        removal_log.read([label]), _partition_label()
    )
    return affected_partitions, join_new_keys(
        fact.read(affected_partitions), how="anti"
    )


def _with_is_new_flag(name: str, df: DataFrame, is_new: bool) -> DataFrame:
    return df.withColumn(_IS_NEW_COLUMNS[name], F.lit(is_new))


def _pending_reference(key: str) -> Column:
    """Build the ``waits_for`` reference to an order or customer. A null key yields null, so it is never pending."""
    return F.concat(F.lit(f"{key}="), F.col(key).cast("string")).alias("waits_for")


def _new_fact_rows(
    flagged_tables: RawTables, hot_keys: HotJoinKeys, revision: int
) -> DataFrame:
    """Build the fact rows that have at least one new source row."""
    is_new_customer, is_new_order, is_new_sale = map(F.col, _IS_NEW_COLUMNS.values())
    waits_for = F.when(is_new_order.isNull(), _pending_reference("order_id"))
    waits_for = waits_for.when(
        is_new_customer.isNull(), _pending_reference("customer_id")
    )
    fact_df = build_wide_fact(flagged_tables, hot_keys).where(
        is_new_sale | is_new_order | is_new_customer
    )
    return fact_df.withColumns(
        {"waits_for": waits_for, REVISION_COLUMN: F.lit(revision)}
    ).drop(*_IS_NEW_COLUMNS.values())

"""Retract files that were delivered in error from an incrementally refreshed warehouse.

The fact table is rolled back to a revision before the first retracted file, and the other files since then are
replayed. Errors are usually noticed within days, so only those days are rejoined, however long the history.
Values cannot be removed from the bitmaps, so the gold tables are rebuilt from the corrected fact table.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import TABLE_NAMES, RawTables
from tillhouse.incremental.sales_fact import (
    REVISION_COLUMN,
    file_revisions,
    get_history_table,
    roll_back,
    get_rollback_points,
    read_unapplied_files,
)
from tillhouse.incremental.summaries import refresh_all
from tillhouse.plans.erasure import redact_erased_customers
from tillhouse.plans.retraction import get_all_retracted_files, log_retracted_files
from tillhouse.runtime import create_literal_df, union_by_name
from tillhouse.sources.landing import DropRejected, LandingZone
from tillhouse.sources.scans import source_file
from tillhouse.sources.warehouse import Warehouse


def retract_applied_files(
    warehouse: Warehouse,
    files: DataFrame,
    source: RawTables | LandingZone,
    products: DataFrame | None = None,
) -> int | None:
    """Retract the files listed in ``source_file`` and refresh from ``source``. Later refreshes also exclude them.

    Returns the revision the fact table was rolled back to, or None if it contained none of the files. Readers
    see that revision until the refresh is published, and an interrupted retraction can be completed by
    rerunning it. Erased customers stay erased. Raises ``DropRejected``, before any write, if a file that must
    be replayed is missing from ``source``.
    """
    if REVISION_COLUMN not in warehouse.table("silver", "sales").notes:
        raise ValueError("silver.sales was not stored by refresh_sales_fact")
    if products is None and warehouse.table("gold", "product_performance").exists:
        raise ValueError(
            "gold.product_performance cannot be corrected without the product list"
        )

    revision = _last_valid_revision(
        warehouse, get_all_retracted_files(warehouse, files), source
    )
    log_retracted_files(warehouse, files)
    if revision is not None:
        roll_back(warehouse, revision)
    raw = (
        read_unapplied_files(warehouse, source)
        if isinstance(source, LandingZone)
        else source
    )
    buckets = get_history_table(warehouse, "orders", "order_id").table.version.buckets[
        "count"
    ]
    refresh_all(
        warehouse,
        replace(raw, customers=redact_erased_customers(warehouse, raw.customers)),
        products,
        buckets,
    )
    return revision


def _last_valid_revision(
    warehouse: Warehouse, retracted_files: DataFrame, source: RawTables | LandingZone
) -> int | None:
    applied = file_revisions(warehouse)
    first_invalid_revision = (
        applied.join(retracted_files, "source_file", "semi")
        .agg(F.min(REVISION_COLUMN))
        .first()[0]
    )
    if first_invalid_revision is None:
        return None
    revision = max(
        point
        for point in get_rollback_points(warehouse)
        if point < first_invalid_revision
    )
    files_to_replay = applied.where(F.col(REVISION_COLUMN) > revision).join(
        retracted_files, "source_file", "anti"
    )
    if missing := files_to_replay.join(
        _list_source_files(source), "source_file", "anti"
    ).first():
        raise DropRejected(
            f"{missing.source_file} has to be applied again, but is no longer there"
        )
    return revision


def _list_source_files(source: RawTables | LandingZone) -> DataFrame:
    if isinstance(source, RawTables):
        return union_by_name(df.select("source_file") for _, df in source).distinct()
    drops = (
        source.drop_files(name, day)
        for name in TABLE_NAMES
        for day in source.load_dates(name)
    )
    return create_literal_df(
        source.spark,
        [(source_file(path),) for paths in drops for path in paths],
        "source_file string",
    )

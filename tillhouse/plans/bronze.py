"""Bronze layer: one day's CSV drops as all-string tables with lineage columns. Nothing is filtered or cleaned."""

from collections.abc import Sequence
from datetime import date

from tillhouse.entities import TABLE_NAMES
from tillhouse.runtime import parallel_map
from tillhouse.sources.export import Export
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.warehouse import Table, Version, Warehouse


def ingest(
    zone: LandingZone,
    warehouse: Warehouse,
    load_date: date,
    tables: Sequence[str] = TABLE_NAMES,
    notes: dict | None = None,
) -> None:
    """Overwrite the data and schema of the bronze tables with the drops for ``load_date``.

    Raises ``DropRejected`` if a drop is missing or its files have mismatched headers. No table is
    published until all are staged, so a rejected load leaves every table unchanged.
    """
    for table, version in stage_drops(zone, warehouse, load_date, tables, notes):
        table.publish(version)


def stage_drops(
    zone: LandingZone,
    warehouse: Warehouse,
    load_date: date,
    tables: Sequence[str] = TABLE_NAMES,
    notes: dict | None = None,
) -> list[tuple[Table, Version]]:
    """Run the staging phase of ``ingest`` and return each bronze table with its new, unpublished version."""
    warehouse.create_layer("bronze")
    drops = dict(
        zip(
            tables,
            parallel_map(
                zone.spark, lambda name: zone.read_drop(name, load_date), tables
            ),
        )
    )

    def stage_table(name: str) -> tuple[Table, Version]:
        table = warehouse.table("bronze", name)
        return table, table.stage(drops[name], notes=notes)

    return parallel_map(zone.spark, stage_table, tables)


def register_export_as_bronze(warehouse: Warehouse, export: Export) -> None:
    """Register an export's full history as the bronze layer, without copying its files."""
    warehouse.create_layer("bronze")
    parallel_map(
        warehouse.spark,
        lambda name: warehouse.table("bronze", name).adopt(export.path(f"raw_{name}")),
        TABLE_NAMES,
    )

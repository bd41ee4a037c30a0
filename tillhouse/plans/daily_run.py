"""The daily run: process one load date's drops through bronze, silver and gold, ten tables in total."""

import uuid
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame

from tillhouse.plans.audit import DAILY_TABLES
from tillhouse.plans.bronze import ingest
from tillhouse.plans.gold import publish_gold
from tillhouse.plans.silver import build_silver
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.warehouse import Warehouse

STEPS = DAILY_TABLES


def run_day(
    zone: LandingZone,
    warehouse: Warehouse,
    load_date: date,
    products: DataFrame | None,
    resume: bool = False,
    stop_before: tuple[str, str] | None = None,
    buckets: int | None = None,
) -> list[tuple[str, str]]:
    """Build the ten tables for ``load_date`` and return the (layer, name) of each table written.

    Every table is replaced atomically and tagged with a run marker. With ``resume``, an interrupted
    run for the same date is completed using only these markers; if there is none, a new run
    starts. ``stop_before`` ends the run before the given entry of ``STEPS``. A missing or
    rejected drop raises ``DropRejected`` before any table changes. If ``products`` is None, products
    are identified by the ids on the orders. ``buckets`` is passed to ``build_silver``.
    """
    run_marker = _find_unfinished_run(warehouse, load_date) if resume else None
    run_marker = run_marker or {"load_date": str(load_date), "run": uuid.uuid4().hex}
    requested_steps = STEPS[: STEPS.index(stop_before)] if stop_before else STEPS
    pending_steps = [
        step
        for step in requested_steps
        if _get_run_marker(warehouse, step) != run_marker
    ]

    if tables := _tables_in_layer("bronze", pending_steps):
        ingest(zone, warehouse, load_date, tables, run_marker)
    if tables := _tables_in_layer("silver", pending_steps):
        build_silver(warehouse, tables, run_marker, buckets)
    if tables := _tables_in_layer("gold", pending_steps):
        publish_gold(warehouse, products, tables, run_marker)
    return pending_steps


def _find_unfinished_run(warehouse: Warehouse, load_date: date) -> dict | None:
    """Return the latest run's marker if that run is for this date and did not write the last table."""
    first_marker, last_marker = (
        _get_run_marker(warehouse, step) for step in (STEPS[0], STEPS[-1])
    )
    return (
        first_marker
        if first_marker.get("load_date") == str(load_date)
        and first_marker != last_marker
        else None
    )


def _get_run_marker(warehouse: Warehouse, step: tuple[str, str]) -> dict:
    """Return the marker of the run that wrote a table, ignoring notes added by other jobs."""
    return {
        key: value
        for key, value in warehouse.table(*step).notes.items()
        if key in ("load_date", "run")
    }


def _tables_in_layer(layer: str, steps: Iterable[tuple[str, str]]) -> list[str]:
    return [name for step_layer, name in steps if step_layer == layer]

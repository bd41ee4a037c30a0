"""Command-line interface: ``python -m tillhouse COMMAND``. Root locations can be any path or URI Spark can access."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import ENTITIES, TABLE_NAMES
from tillhouse.incremental import queries as incremental
from tillhouse.incremental.retraction import retract_applied_files
from tillhouse.incremental.sales_fact import read_unapplied_files
from tillhouse.incremental.summaries import refresh_all
from tillhouse.models import queries as models
from tillhouse.plans import previews
from tillhouse.plans import queries as plans
from tillhouse.plans.audit import TotalsMismatch, audit_report
from tillhouse.plans.backfill import backfill
from tillhouse.plans.bronze import ingest
from tillhouse.plans.daily_run import run_day
from tillhouse.plans.erasure import find_dormant_customers, erase_customers
from tillhouse.plans.from_catalog import build_layers, layer_report
from tillhouse.plans.gold import control_totals
from tillhouse.plans.retraction import loss_report, retract_files, snapshot_table_totals
from tillhouse.plans.sharing import MIN_GROUP_SIZE, publish_share
from tillhouse.quality import queries as quality
from tillhouse.quality.changes import log_changes
from tillhouse.reports import queries as reports
from tillhouse.runtime import materialize, create_spark_session
from tillhouse.sources import queries as sources
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.export import Export
from tillhouse.sources.landing import DropRejected, LandingZone
from tillhouse.sources.synthetic import ACCOUNT_NUMBERS, Generator, default_products
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import queries as streaming
from tillhouse.streaming.ingest import start_bronze_ingest
from tillhouse.streaming.runner import Runner, await_queries

log = logging.getLogger(__name__)

_PREVIEW_ROWS = 20


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries that run on an export directory, keyed by name."""
    return {
        name: query
        for module in (
            plans,
            previews,
            sources,
            quality,
            incremental,
            reports,
            streaming,
            models,
        )
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return exit code 1 if a file drop is missing or rejected, or control totals do not match."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        options.run(options)
    except (DropRejected, TotalsMismatch) as exc:
        log.error("%s", exc)
        return 1
    return 0


def _generate(options: argparse.Namespace) -> None:
    """Write synthetic customers, orders and sales to the landing zone for one load date."""
    generator = Generator(
        options.date, options.seed, None if options.unique_ids else ACCOUNT_NUMBERS
    )
    generator = generator.selling(_load_products(options) if options.products else None)
    if options.like:
        raw = generator.twin(Export(create_spark_session(), options.like).raw)
    else:
        raw = generator.drop(
            create_spark_session(), options.customers, options.orders, options.sales
        )
    _get_landing_zone(options).land_day(raw, options.date)


def _land(options: argparse.Namespace) -> None:
    """Write an export's raw tables to the landing zone as daily CSV drops."""
    _get_landing_zone(options).land_history(
        Export(create_spark_session(), options.export).raw, options.dates
    )


def _recover(options: argparse.Namespace) -> None:
    """Complete landing zone writes that were interrupted while replacing a file drop."""
    log.info(
        "finished the landings of: %s",
        ", ".join(_get_landing_zone(options).recover()) or "no table",
    )


def _ingest(options: argparse.Namespace) -> None:
    """Overwrite the bronze tables with the data for one load date."""
    ingest(
        _get_landing_zone(options),
        _get_warehouse(options),
        options.date,
        options.tables,
    )


def _run_day(options: argparse.Namespace) -> None:
    """Run the bronze, silver and gold pipeline for one load date."""
    warehouse = _get_warehouse(options)
    products = None if options.sent_ids else _load_products(options)
    written_tables = run_day(
        _get_landing_zone(options),
        warehouse,
        options.date,
        products,
        options.resume,
        buckets=options.buckets,
    )
    log.info("stored %s", ", ".join(".".join(table_id) for table_id in written_tables))
    control_totals(warehouse).show(truncate=False)


def _backfill(options: argparse.Namespace) -> None:
    """Reprocess historical load dates, retaining the gold tables for each date."""
    report = backfill(
        _get_landing_zone(options),
        _get_warehouse(options),
        _load_products(options),
        options.dates,
    )
    report.show(report.count(), truncate=False)
    if failed_dates := [
        str(row.load_date) for row in report.where("NOT succeeded").collect()
    ]:
        raise DropRejected(f"incomplete or rejected drops on {', '.join(failed_dates)}")


def _refresh(options: argparse.Namespace) -> None:
    """Incrementally update the sales fact and gold tables with new files from a landing zone or export."""
    warehouse = _get_warehouse(options)
    if options.retract:
        source = (
            _get_landing_zone(options)
            if options.landing
            else Export(create_spark_session(), options.export).raw
        )
        files_df = create_spark_session().read.text(options.retract).toDF("source_file")
        retract_applied_files(warehouse, files_df, source, _load_products(options))
        return
    raw = (
        read_unapplied_files(warehouse, _get_landing_zone(options))
        if options.landing
        else Export(create_spark_session(), options.export).raw
    )
    filtered_raw = (
        raw.where(F.col("load_date") >= options.since) if options.since else raw
    )
    refresh_all(warehouse, filtered_raw, _load_products(options), options.buckets)


def _audit(options: argparse.Namespace) -> None:
    """Reconcile the silver and gold data files against the control totals recorded at write time."""
    report = materialize(audit_report(_get_warehouse(options)))
    report.show(report.count(), truncate=False)
    if mismatched_tables := sorted(
        {
            f"{row.layer}.{row.table_name}"
            for row in report.where("NOT agrees").collect()
        }
    ):
        raise TotalsMismatch(
            f"changed since they were written: {', '.join(mismatched_tables)}"
        )


def _retract(options: argparse.Namespace) -> None:
    """Retract files sent in error from bronze, silver and gold, and report the impact on each table."""
    warehouse = _get_warehouse(options)
    totals_before = snapshot_table_totals(warehouse)
    retract_files(
        warehouse, create_spark_session().read.text(options.files).toDF("source_file")
    )
    loss_report(totals_before, snapshot_table_totals(warehouse)).show(truncate=False)


def _share(options: argparse.Namespace) -> None:
    """Publish a pseudonymised copy of an export's tables to a warehouse for analysts."""
    secret = Path(options.secret_file).read_bytes().rstrip(b"\r\n")
    publish_share(
        Export(create_spark_session(), options.export).raw,
        _get_warehouse(options),
        secret,
        options.min_group_size,
    )


def _from_catalog(options: argparse.Namespace) -> None:
    """Build silver and gold from bronze tables that are already in the catalog."""
    catalog = Catalog(
        create_spark_session(), options.catalog, options.prefix, options.format
    )
    build_layers(catalog, _load_products(options))
    layer_report(catalog).show(truncate=False)


def _changes(options: argparse.Namespace) -> None:
    """Record the inserts, updates and deletes from each full export in silver.export_changes."""
    log_changes(
        _get_landing_zone(options),
        _get_warehouse(options).table("silver", "export_changes"),
        options.dates,
    )


def _erase(options: argparse.Namespace) -> None:
    """Erase the names and emails of dormant or listed customers, and print the superseded directories to delete."""
    warehouse = _get_warehouse(options)
    customer_ids = (
        create_spark_session().read.parquet(options.ids)
        if options.ids
        else find_dormant_customers(warehouse, options.dormant_since)
    )
    for folder in erase_customers(warehouse, customer_ids):
        print(folder)


def _watch(options: argparse.Namespace) -> None:
    """Stream a table's files from the landing zone, appending them to bronze as they arrive."""
    entity = ENTITIES[TABLE_NAMES.index(options.table)]
    await_queries(
        start_bronze_ingest(
            Runner(_get_warehouse(options), options.every),
            _get_landing_zone(options),
            entity,
        )
    )


def _query(options: argparse.Namespace) -> None:
    """Run a named query on an export and either preview the result or write it in full as Parquet."""
    result_df = named_queries()[options.query](create_spark_session(), options.export)
    if options.out:
        result_df.write.parquet(options.out)
    else:
        result_df.show(_PREVIEW_ROWS, truncate=40)


def _unused(options: argparse.Namespace) -> None:
    """Print directories no longer referenced by any table, so a retention job can delete them."""
    for table in _get_warehouse(options).tables():
        for folder in table.unused_folders():
            print(folder)


def _list(_: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in named_queries().items():
        print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")


def _get_landing_zone(options: argparse.Namespace) -> LandingZone:
    return LandingZone(create_spark_session(), options.landing)


def _get_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(create_spark_session(), options.warehouse, options.name)


def _load_products(options: argparse.Namespace) -> DataFrame:
    return (
        create_spark_session().read.parquet(options.products)
        if options.products
        else default_products(create_spark_session())
    )


def _build_parser() -> argparse.ArgumentParser:
    shared_options = {
        "landing": {"required": True, "help": "root of the landing zone"},
        "warehouse": {"required": True, "help": "root of the stored tables"},
        "name": {"default": "shop", "help": "prefix of the catalog's namespaces"},
        "export": {"required": True, "help": "folder with the raw tables as Parquet"},
        "products": {
            "help": "Parquet product list; by default the generator's five products"
        },
        "date": {
            "type": date.fromisoformat,
            "default": date.today(),
            "help": "load date; by default today",
        },
        "dates": {
            "type": date.fromisoformat,
            "nargs": "+",
            "help": "load dates; by default all",
        },
        "buckets": {
            "type": int,
            "help": "number of buckets for the tables that later rows are joined to",
        },
    }
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None], *options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(f"--{option}", **shared_options[option])
        return subparser

    generate_parser = add_command("generate", _generate, "landing", "date", "products")
    for table, count in zip(TABLE_NAMES, (1000, 5000, 5000)):
        generate_parser.add_argument(
            f"--{table}", type=int, default=count, help=f"number of {table}"
        )
    generate_parser.add_argument(
        "--like",
        metavar="EXPORT",
        help="take the sizes, customer ids and countries from an export",
    )
    generate_parser.add_argument("--seed", type=int, default=42)
    generate_parser.add_argument(
        "--unique-ids",
        action="store_true",
        help="never repeat a customer id; for large runs",
    )

    add_command("land", _land, "export", "landing", "dates")
    add_command("recover", _recover, "landing")
    add_command("ingest", _ingest, "landing", "warehouse", "name", "date").add_argument(
        "--tables", nargs="+", default=TABLE_NAMES
    )
    run_day_parser = add_command(
        "run-day",
        _run_day,
        "landing",
        "warehouse",
        "name",
        "date",
        "products",
        "buckets",
    )
    run_day_parser.add_argument(
        "--resume",
        action="store_true",
        help="finish this date's stopped run instead of starting over",
    )
    run_day_parser.add_argument(
        "--sent-ids",
        action="store_true",
        help="identify products by the ids that the orders bring",
    )
    add_command(
        "backfill", _backfill, "landing", "warehouse", "name", "dates", "products"
    )
    add_command("audit", _audit, "warehouse", "name")
    add_command("changes", _changes, "landing", "warehouse", "name", "dates")

    refresh_parser = add_command(
        "refresh", _refresh, "warehouse", "name", "products", "buckets"
    )
    source_group = refresh_parser.add_mutually_exclusive_group(required=True)
    for option in ("landing", "export"):
        source_group.add_argument(f"--{option}", help=shared_options[option]["help"])
    scope_group = refresh_parser.add_mutually_exclusive_group()
    scope_group.add_argument(
        "--since",
        type=date.fromisoformat,
        help="look only at drops from this load date on",
    )
    scope_group.add_argument(
        "--retract",
        help="text file with the source_file of one file to withdraw on each line",
    )

    add_command("retract", _retract, "warehouse", "name").add_argument(
        "--files",
        required=True,
        help="text file with the source_file of one withdrawn file on each line",
    )
    share_parser = add_command("share", _share, "export", "warehouse", "name")
    share_parser.add_argument(
        "--secret-file",
        required=True,
        help="local file that holds the secret of the tokens",
    )
    share_parser.add_argument(
        "--min-group-size",
        type=int,
        default=MIN_GROUP_SIZE,
        help="ids per country and signup year",
    )

    from_catalog_parser = add_command("from-catalog", _from_catalog, "products")
    for option, default in (
        ("catalog", "spark_catalog"),
        ("prefix", "commercial"),
        ("format", "parquet"),
    ):
        from_catalog_parser.add_argument(
            f"--{option}", default=default, help=f"by default {default}"
        )

    erase_target_group = add_command(
        "erase", _erase, "warehouse", "name"
    ).add_mutually_exclusive_group(required=True)
    erase_target_group.add_argument(
        "--dormant-since",
        type=date.fromisoformat,
        help="those of whom nothing landed from this day on",
    )
    erase_target_group.add_argument(
        "--ids", help="Parquet table with a customer_id column"
    )

    watch_parser = add_command("watch", _watch, "landing", "warehouse", "name")
    watch_parser.add_argument("--table", choices=TABLE_NAMES, default="orders")
    watch_parser.add_argument(
        "--every", help="keep running, e.g. '5 minutes'; by default stop once caught up"
    )

    query_parser = add_command("query", _query, "export")
    query_parser.add_argument(
        "query", choices=named_queries(), metavar="QUERY", help="see the list command"
    )
    query_parser.add_argument("--out", help="new folder for the result")
    add_command("unused", _unused, "warehouse", "name")
    add_command("list", _list)
    return parser

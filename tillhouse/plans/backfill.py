"""Backfill past load dates into gold tables partitioned by load date."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import TABLE_NAMES, RawTables
from tillhouse.plans.fact import revenue, build_weighted_fact
from tillhouse.plans.gold import store_gold
from tillhouse.plans.silver import drop_null_ids
from tillhouse.runtime import (
    parallel_map,
    materialize,
    create_literal_df,
    union_by_name,
)
from tillhouse.sources.landing import DropRejected, LandingZone
from tillhouse.sources.warehouse import Table, Version, Warehouse

_REPORT_SCHEMA = (
    "load_date date, succeeded boolean, customer_rows bigint, order_rows bigint, sale_rows bigint,"
    " fact_rows bigint, total_revenue double"
)


def backfill(
    zone: LandingZone,
    warehouse: Warehouse,
    products: DataFrame,
    load_dates: Iterable[date] | None = None,
) -> DataFrame:
    """Write the gold tables for ``load_dates`` (default: all landed dates) and return a report row per date.

    A date fails if one of its three drops is missing or fails header validation. A failed date
    writes nothing and doesn't stop the others. Partitions of dates that are not replayed are unchanged.
    """
    days = sorted(_landed_dates(zone) if load_dates is None else set(load_dates))
    # Process the dates in parallel, but publish sequentially: a table allows only one writer at a time.
    results = parallel_map(
        zone.spark, lambda day: _replay_load_date(zone, warehouse, products, day), days
    )
    report = []
    for day, (staged, totals) in zip(days, results):
        for name, version in staged.items():
            gold_history(warehouse, name).publish_partition(version, str(day))
        report.append((day, bool(staged), *totals))
    return create_literal_df(zone.spark, report, _REPORT_SCHEMA)


def gold_history(warehouse: Warehouse, name: str) -> Table:
    """Return the gold history table, which has a ``load_date`` column and one partition per replayed date."""
    return warehouse.table("gold", f"{name}_by_load_date")


def _landed_dates(zone: LandingZone) -> set[date]:
    return {
        day
        for table in TABLE_NAMES
        for day in zone.load_dates(table)
        if zone.drop_files(table, day)
    }


def _replay_load_date(
    zone: LandingZone, warehouse: Warehouse, products: DataFrame, load_date: date
) -> tuple[dict[str, Version], tuple]:
    """Stage one date's gold tables and return them with its customer, order, sale and fact row counts and revenue."""
    try:
        drops = [zone.read_drop(name, load_date) for name in TABLE_NAMES]
    except DropRejected:
        return {}, (None,) * 5
    # The drops and the fact are each read several times; materialize them to parse and join the CSV only once.
    raw = RawTables(*parallel_map(zone.spark, materialize, drops))
    fact = materialize(build_weighted_fact(raw, "customer_name"))
    staged = {}

    def stage_table(name: str, df: DataFrame) -> None:
        staged[name] = gold_history(warehouse, name).stage(
            df.withColumn("load_date", F.lit(load_date))
        )

    store_gold(
        fact, products, stage_table, lambda: staged["customer_ltv"].read(zone.spark)
    )
    tables = {
        "customers": drop_null_ids(raw.customers),
        "orders": raw.orders,
        "sales": raw.sales,
    }
    tagged_dfs = [df.select(F.lit(name).alias("part")) for name, df in tables.items()]
    totals_df = union_by_name([*tagged_dfs, fact.select("copies", "price")]).agg(
        *(F.count_if(F.col("part") == name) for name in tables),
        F.coalesce(F.sum("copies"), F.lit(0)),
        revenue().cast("double"),
    )
    return staged, tuple(totals_df.first())

"""Recovery drills: inject crashes into a real job at critical points and record what readers see.

The drills verify the warehouse and landing zone guarantees on a team's own storage and catalog.
A crashed job performs no cleanup, and each attempt starts from persisted state only.
"""

from contextlib import suppress
from datetime import date
from typing import NoReturn

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import LINEAGE_COLUMNS, TABLE_NAMES, RawTables
from tillhouse.functions.money import or_zero
from tillhouse.operators.joins import column_named
from tillhouse.plans.bronze import ingest, stage_drops
from tillhouse.runtime import parallel_map, create_literal_df, union_by_name
from tillhouse.sources.files import FileSystem
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.warehouse import Table, Warehouse

_REPLACE_REPORT_SCHEMA = "table_name string, moment string, column_names string, row_count bigint, filled_cells bigint"
_LANDING_REPORT_SCHEMA = (
    "table_name string, rows_after_write_crash bigint, rows_after_swap_crash bigint, final_rows bigint,"
    " final_chars bigint, other_date_rows bigint"
)


class SimulatedCrash(Exception):
    """Raised to simulate a job failure during a drill."""


def replace_drill(
    zone: LandingZone, warehouse: Warehouse, old_date: date, new_date: date
) -> DataFrame:
    """Overwrite one date's bronze tables with another's, querying them by SQL name in four phases.

    The phases are ``before``; ``failed``, after an attempt crashes mid-write; ``pending``, once the retry has
    staged its data; and ``after``, once it has published. Only the last phase should show the new date.
    """

    def profile_table(name: str, phase: str) -> DataFrame:
        df = warehouse.spark.table(warehouse.table("bronze", name).sql_name)
        non_null_count = sum(map(F.count, _data_columns(df)), F.lit(0))
        return df.agg(
            F.lit(name),
            F.lit(phase),
            F.lit(",".join(df.columns)),
            F.count("*"),
            non_null_count,
        ).toDF(*report_columns)

    def collect_profiles(phase: str) -> list:
        return union_by_name(
            profile_table(name, phase) for name in TABLE_NAMES
        ).collect()

    report_columns = create_literal_df(zone.spark, [], _REPLACE_REPORT_SCHEMA).columns
    ingest(zone, warehouse, old_date)
    report = collect_profiles("before")
    with suppress(SimulatedCrash):
        ingest(
            zone,
            _CrashingWarehouse(zone.spark, warehouse.root, warehouse.name),
            new_date,
        )
    report += collect_profiles("failed")
    staged = stage_drops(zone, warehouse, new_date)
    report += collect_profiles("pending")
    for table, version in staged:
        table.publish(version)
    return create_literal_df(
        zone.spark, report + collect_profiles("after"), _REPLACE_REPORT_SCHEMA
    )


def landing_drill(
    spark: SparkSession,
    root: str,
    old_tables: RawTables,
    new_tables: RawTables,
    other_date: date,
    load_date: date,
) -> DataFrame:
    """Land ``old_tables`` for two dates, overwrite the second with ``new_tables``, and count what ingest would read.

    The first attempt crashes while writing records. The second crashes mid-swap, after the old drop has left
    its directory but before the new one is moved in. The third succeeds.
    """

    def measure_drops(day: date) -> list[tuple[int, int]]:
        def count_rows_and_chars(name: str) -> tuple[int, int]:
            df = LandingZone(spark, root).read_drop(name, day)
            return df.agg(
                F.count("*"),
                or_zero(F.sum(F.length(F.concat_ws("", *_data_columns(df))))),
            ).first()

        return parallel_map(spark, count_rows_and_chars, TABLE_NAMES)

    for day in (other_date, load_date):
        LandingZone(spark, root).land_day(old_tables, day)
    sizes_by_attempt = []
    for zone_cls in (_CrashOnWriteZone, _CrashOnSwapZone, LandingZone):
        with suppress(SimulatedCrash):
            zone_cls(spark, root).land_day(new_tables, load_date)
        sizes_by_attempt.append(measure_drops(load_date))
    report = [
        (name, after_write[0], after_swap[0], *final, other[0])
        for name, after_write, after_swap, final, other in zip(
            TABLE_NAMES, *sizes_by_attempt, measure_drops(other_date)
        )
    ]
    return create_literal_df(spark, report, _LANDING_REPORT_SCHEMA)


def _data_columns(df: DataFrame) -> list[Column]:
    return [column_named(name) for name in df.columns if name not in LINEAGE_COLUMNS]


def _sample_half(df: DataFrame) -> DataFrame:
    return df.where(F.monotonically_increasing_id() % 2 == 0)


class _CrashingTable(Table):
    def stage(self, df: DataFrame, *args, **kwargs) -> NoReturn:
        super().stage(_sample_half(df), *args, **kwargs)
        raise SimulatedCrash


class _CrashingWarehouse(Warehouse):
    def table(self, layer: str, name: str) -> Table:
        return _CrashingTable(self, layer, name)


class _CrashOnWriteZone(LandingZone):
    def write_records(
        self, df: DataFrame, directory: str, *partition_by: str
    ) -> NoReturn:
        super().write_records(_sample_half(df), directory, *partition_by)
        raise SimulatedCrash


class _CrashOnMoveFileSystem(FileSystem):
    def move(self, source: str, target: str) -> None:
        if target.startswith(f"{self.root}/raw/"):
            raise SimulatedCrash
        super().move(source, target)


class _CrashOnSwapZone(LandingZone):
    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.files = _CrashOnMoveFileSystem(spark, root)

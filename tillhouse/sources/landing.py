"""The landing zone: CSV files with header rows under ``raw/{table}/{YYYY-MM-DD}/``.

A table's *drop* for a load date is the set of ``.csv`` files directly in that date's folder.
If an overwrite is in progress or was interrupted, readers see the previous drop; see ``swaps``.
"""

import csv
import re
import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillhouse.entities import LINEAGE_COLUMNS, TABLE_NAMES, Entity, RawTables
from tillhouse.functions.parsing import parse
from tillhouse.operators.joins import column_named
from tillhouse.runtime import parallel_map
from tillhouse.sources.files import FileSystem
from tillhouse.sources.scans import (
    read_first_nonblank_lines,
    lineage_columns,
    load_paths,
)
from tillhouse.sources.swaps import DropFolders

# Matches a drop file's path relative to the root, capturing the table name and load date.
_DROP_FILE_PATTERN = rf"\Araw/({'|'.join(TABLE_NAMES)})/([0-9-]+)/[^/]*\.csv\z"

# Quotes inside quoted fields are escaped by doubling, and whitespace is preserved.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class DropRejected(Exception):
    """Raised when a drop is missing or its files do not share a single header."""


Header = tuple[str, ...]


class LandingZone:
    """Reads and writes the drops under a root folder.

    By default each record is one line, so files are splittable and writing a value with a line
    break fails. ``multi_line`` supports such values, but each file is then read by a single task.
    """

    def __init__(self, spark: SparkSession, root: str, multi_line: bool = False):
        self.spark = spark
        self.multi_line = multi_line
        self.files = FileSystem(spark, root)
        self.root = self.files.root

    def folder(self, table: str, load_date: date | str) -> str:
        return f"{self.root}/raw/{table}/{load_date}"

    def load_dates(self, table: str) -> list[date]:
        """Return the table's load dates, skipping folder names that are not valid dates."""
        days = map(parse_day, DropFolders(self.files, table).days())
        return [day for day in days if day]

    def drop_files(self, table: str, load_date: date) -> list[str]:
        """Return a drop's file paths, or an empty list if it has not landed."""
        return [
            path
            for path in DropFolders(self.files, table).paths(str(load_date))
            if path.endswith(".csv")
        ]

    def headers(self, paths: Sequence[str]) -> dict[str, Header | None]:
        """Read each file's column names verbatim on the executors. Files with only blank lines map to None."""
        lines = read_first_nonblank_lines(self.spark, paths)
        return {
            path: tuple(next(csv.reader([lines[path]]))) if path in lines else None
            for path in paths
        }

    def by_header(self, paths: Sequence[str]) -> dict[Header, list[str]]:
        """Group file paths by header, skipping files with only blank lines."""
        groups = {}
        for path, header in self.headers(paths).items():
            if header:
                groups.setdefault(header, []).append(path)
        return groups

    def read_drop(self, table: str, load_date: date) -> DataFrame:
        """Read one drop as string columns with lineage.

        Raises ``DropRejected`` if the drop has no header or its files' headers differ (case-sensitive).
        """
        paths = self.drop_files(table, load_date)
        if not paths:
            raise DropRejected(f"no {table} files in {self.folder(table, load_date)}")
        headers = self.by_header(paths)
        if len(headers) != 1:
            raise DropRejected(
                f"the {table} files of {load_date} have {len(headers)} different headers"
            )
        return self.read_files(paths, *headers)

    def read_table(self, table: str, header: Sequence[str]) -> DataFrame:
        """Read every drop of a table, assuming all files have the given header."""
        pending_days = DropFolders(self.files, table).unfinished_days()
        paths = []
        for day in self.load_dates(table):
            paths += (
                self.drop_files(table, day)
                if str(day) in pending_days
                else [self.folder(table, day)]
            )
        return self.read_files(paths, header)

    def read_files(self, paths: Sequence[str], header: Sequence[str]) -> DataFrame:
        """Read files with the given header using ``records`` and add lineage columns."""
        return with_lineage(self.records(paths, header))

    def records(self, paths: Sequence[str], header: Sequence[str]) -> DataFrame:
        """Read records as strings. Empty fields become null, short records are padded and long ones truncated."""
        line_options = {"multiLine": True, "lineSep": "\n"} if self.multi_line else {}
        reader = self.spark.read.format("csv").options(
            **_CSV_DIALECT, **line_options, pathGlobFilter="*.csv"
        )
        return load_paths(self.spark, reader.schema(build_string_schema(header)), paths)

    def land_drop(self, table: str, df: DataFrame, load_date: date) -> None:
        """Write all rows as the drop for one date, replacing that date's existing files.

        The overwrite is atomic: even if interrupted, readers see the complete old or new drop.
        """
        staging_dir = self.incoming_folder()
        self.write_records(df.drop(*LINEAGE_COLUMNS), staging_dir)
        DropFolders(self.files, table).swap_in({str(load_date): staging_dir})

    def land_day(self, raw: RawTables, load_date: date) -> None:
        """Write customers, orders and sales as the drops for one date."""
        parallel_map(
            self.spark,
            lambda table: self.land_drop(table[0].name, table[1], load_date),
            raw,
        )

    def land_history(
        self, raw: RawTables, load_dates: Sequence[date] | None = None
    ) -> None:
        """Write rows partitioned by ``load_date``, optionally filtered to ``load_dates``.

        One job per table writes all its dates. Dates with no input rows are left unchanged.
        """

        def land_table(table: tuple[Entity, DataFrame]) -> None:
            entity, df = table
            staging_dir = self.incoming_folder()
            self.write_records(df.drop("source_file"), staging_dir, "load_date")
            drops = {
                name.removeprefix("load_date="): f"{staging_dir}/{name}"
                for name in self.files.folders_in(staging_dir)
            }
            DropFolders(self.files, entity.name).swap_in(drops)

        parallel_map(
            self.spark,
            land_table,
            (
                raw
                if load_dates is None
                else raw.where(F.col("load_date").isin(load_dates))
            ),
        )

    def recover(self) -> list[str]:
        """Complete interrupted swaps of fully staged drops and return the affected table names."""
        return [
            table for table in TABLE_NAMES if DropFolders(self.files, table).finish()
        ]

    def write_records(self, df: DataFrame, folder: str, *partition_cols: str) -> None:
        """Write CSV files with headers to a new folder, optionally partitioned by ``partition_cols``."""
        validated_df = self._readable(df)
        writer = (
            validated_df.hint("rebalance", *partition_cols).write.partitionBy(
                *partition_cols
            )
            if partition_cols
            else validated_df.write
        )
        writer.csv(folder, emptyValue="", **_CSV_DIALECT)

    def incoming_folder(self) -> str:
        """Return a unique hidden staging path for in-progress writes."""
        return f"{self.root}/_incoming/{uuid.uuid4().hex}"

    def _readable(self, df: DataFrame) -> DataFrame:
        """In single-line mode, add a check that fails the write before any swap if a value has a line break."""
        if self.multi_line:
            return df
        text = F.concat_ws(
            "", *(column_named(name) for name, dtype in df.dtypes if dtype == "string")
        )
        is_single_line = ~(text.contains("\n") | text.contains("\r"))
        return df.where(
            F.assert_true(
                is_single_line, "a value holds a line break; use a multi_line zone"
            ).isNull()
        )


def with_lineage(df: DataFrame) -> DataFrame:
    """Add ``load_date`` and ``source_file`` string columns to a scan of drop files."""
    return df.withColumns(lineage_columns())


def with_drop_metadata(files_df: DataFrame, path: Column) -> DataFrame:
    """Add ``table_name`` and ``load_date`` from a root-relative path. The date is null for paths outside a drop."""
    metadata_cols = {
        name: F.regexp_extract(path, _DROP_FILE_PATTERN, group)
        for group, name in ((1, "table_name"), (2, "load_date"))
    }
    return files_df.withColumns(metadata_cols).withColumn(
        "load_date", parse("load_date", "date")
    )


def parse_day(text: str) -> date | None:
    """Parse a ``YYYY-MM-DD`` folder name, returning None if it is not a valid date."""
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text)
            else None
        )
    except ValueError:
        return None


def build_string_schema(header: Sequence[str]) -> StructType:
    """Build an all-string schema. Blank or duplicate (case-insensitive) header names get positional names."""
    names = {}
    for position, name in enumerate(header):
        while not name.strip() or name.lower() in names:
            name = f"_c{position}" if f"_c{position}" not in names else f"_{name}_"
        names[name.lower()] = name
    return StructType([StructField(name, StringType()) for name in names.values()])

"""Scan drop files for row lineage and header lines without opening any file on the driver."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.csv_text import is_blank
from tillhouse.runtime import default_settings, parallel_map, union_by_name
from tillhouse.sources.files import escape_glob

# Up to this size, reading a whole file is cheaper than planning a separate scan that stops early.
SMALL_FILE_BYTES = 16 << 20

# Captures the first line after any byte order mark and leading blank lines.
_FIRST_LINE_PATTERN = r"\A\x{FEFF}?+(?:[\x00-\x20]*[\r\n])?+([^\r\n]*)"
_SCANS_PER_JOB = 64


def load_paths(
    spark: SparkSession, reader: DataFrameReader, paths: Sequence[str]
) -> DataFrame:
    """Load any number of files or folders by literal path, without glob expansion."""
    # Cap listing parallelism, since by default Spark starts one task per path.
    parallelism = spark.sparkContext.defaultParallelism
    with default_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    ):
        return reader.load([escape_glob(path) for path in paths])


def lineage_columns() -> dict[str, Column]:
    """Return the ``load_date`` and ``source_file`` string columns for a scan of drop files."""
    # Spark reports the path as a URI, where a plus sign is literal and must not be decoded as a space.
    relative_path = F.substring_index(F.col("_metadata.file_path"), "/", -4)
    decoded_path = F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B")))
    return {
        "load_date": F.substring(F.substring_index(relative_path, "/", -2), 1, 10),
        "source_file": F.when(relative_path.contains("%"), decoded_path).otherwise(
            relative_path
        ),
    }


def source_file(path: str) -> str:
    """Return a drop file's root-relative path, as reported by ``lineage_columns``."""
    return "/".join(path.split("/")[-4:])


def read_first_nonblank_lines(
    spark: SparkSession, paths: Sequence[str]
) -> dict[str, str]:
    """Return the first non-blank line of each drop file that has one, keyed by path.

    Small files are read in full in a single job. Each larger file gets a scan that stops at that line.
    """
    paths_by_name = {source_file(path): path for path in paths}
    lines = dict(_scan_small_file_headers(spark, paths).collect())
    remaining_paths = [
        path for name, path in paths_by_name.items() if name not in lines
    ]
    batches = [
        remaining_paths[start : start + _SCANS_PER_JOB]
        for start in range(0, len(remaining_paths), _SCANS_PER_JOB)
    ]
    for header_rows in parallel_map(
        spark,
        lambda batch: union_by_name(
            _scan_large_file_header(spark, path) for path in batch
        ).collect(),
        batches,
    ):
        lines |= dict(header_rows)
    return {paths_by_name[name]: line for name, line in lines.items() if line}


def _scan_small_file_headers(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    files_df = load_paths(spark, spark.read.format("binaryFile"), paths).where(
        F.col("length") <= SMALL_FILE_BYTES
    )
    line = F.regexp_extract(
        F.col("content").cast("string"), _FIRST_LINE_PATTERN, 1
    ).alias("line")
    first_lines_df = files_df.select(
        lineage_columns()["source_file"].alias("source_file"), line
    )
    return first_lines_df.select(
        "source_file", F.when(~is_blank(F.col("line")), F.col("line"))
    )


def _scan_large_file_header(spark: SparkSession, path: str) -> DataFrame:
    lines_df = spark.read.text(escape_glob(path)).where(
        "_metadata.file_block_start = 0"
    )
    header_df = lines_df.where(~is_blank(F.col("value"))).coalesce(1).limit(1)
    return header_df.select(F.lit(source_file(path)).alias("source_file"), "value")

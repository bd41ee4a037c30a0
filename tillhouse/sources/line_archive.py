"""Line archives: text files stored as a table of ``file_path``, ``line_no`` and ``line_text``."""

from collections.abc import Iterable
from datetime import date
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.csv_text import is_blank
from tillhouse.runtime import parallel_map, new_scratch_path
from tillhouse.sources.landing import LandingZone

LINES_PER_CHUNK = 250_000

# Restrict folder names to prevent path traversal. All valid drop paths match.
_SAFE_PATH_PATTERN = r"\A(?:[A-Za-z0-9][\w.=-]*/)*[^/]+\z"
_CHUNK_PREFIX_PATTERN = r"piece-[0-9]+~"


def restore_archive(
    lines_df: DataFrame, zone: LandingZone, lines_per_piece: int = LINES_PER_CHUNK
) -> None:
    """Restore archived files to a landing zone without exposing partially written files.

    Each file is written by one task, so large files are split into chunks that each start with the
    header. Later chunks, and files whose names Spark would not read, are stored as
    ``piece-{n}~{name}``; ``archived_path`` recovers the original path.
    """
    chunked_df = lines_df.where(
        F.col("file_path").rlike(_SAFE_PATH_PATTERN)
    ).withColumn(
        "piece", F.expr(f"greatest(line_no - 1, 0) div {int(lines_per_piece)}")
    )
    staging_dir = zone.incoming_folder()
    (
        chunked_df.unionByName(_replicate_headers(chunked_df))
        .repartition("file_path", "piece")
        .sortWithinPartitions("file_path", "piece", "line_no")
        .select("file_path", "piece", "line_text")
        .write.partitionBy("file_path", "piece")
        .option("maxRecordsPerFile", 0)
        .text(staging_dir, compression="none")
    )

    def publish_chunks(file_partition: str) -> None:
        path = unquote(file_partition.removeprefix("file_path="))
        for chunk_partition in zone.files.folders_in(f"{staging_dir}/{file_partition}"):
            chunk_dir = f"{staging_dir}/{file_partition}/{chunk_partition}"
            (part_file,) = zone.files.files_in(chunk_dir)
            chunk_index = int(chunk_partition.removeprefix("piece="))
            zone.files.move(
                f"{chunk_dir}/{part_file}",
                f"{zone.root}/{_build_chunk_path(path, chunk_index)}",
            )

    parallel_map(zone.spark, publish_chunks, zone.files.folders_in(staging_dir))


def restore_to_scratch(
    lines_df: DataFrame, load_dates: Iterable[date] | None = None
) -> LandingZone:
    """Restore the archive to a new scratch landing zone, optionally filtered to ``load_dates``."""
    if load_dates is not None:
        date_pattern = "|".join(str(day) for day in load_dates)
        lines_df = lines_df.where(
            F.col("file_path").rlike(rf"\Araw/[^/]+/(?:{date_pattern})/")
        )
    zone = LandingZone(
        lines_df.sparkSession, new_scratch_path(lines_df.sparkSession, "landing")
    )
    restore_archive(lines_df, zone)
    return zone


def archived_path(source_file: Column) -> Column:
    """Map a restored file's path back to its original path in the archive."""
    original_path = F.url_decode(
        F.regexp_replace(source_file, f"/{_CHUNK_PREFIX_PATTERN}(?=[^/]*\\z)", "/")
    )
    return F.when(source_file.contains("/piece-"), original_path).otherwise(source_file)


def _replicate_headers(chunked_df: DataFrame) -> DataFrame:
    """Return a copy of each file's header for every non-blank chunk after the one containing it."""
    nonblank_df = chunked_df.where(~is_blank(F.col("line_text")))
    first_lines_df = nonblank_df.groupBy("file_path", "piece").agg(
        F.min(F.struct("line_no", "line_text")).alias("line")
    )
    with_header_df = first_lines_df.withColumn(
        "header", F.min("line").over(Window.partitionBy("file_path"))
    )
    return with_header_df.where(F.col("line") != F.col("header")).select(
        "file_path", "piece", "header.*"
    )


def _build_chunk_path(path: str, chunk_index: int) -> str:
    folder, slash, name = path.rpartition("/")
    encoded = quote(name, safe="")
    if (
        chunk_index == 0
        and encoded == name
        and not name.startswith(("_", ".", "piece-"))
    ):
        return path
    return f"{folder}{slash}piece-{chunk_index}~{encoded}"

"""Incrementally ingest landing files into bronze, including late arrivals in an earlier date's folder."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.entities import LINEAGE_COLUMNS, ORDERS, Entity
from tillhouse.runtime import create_literal_df
from tillhouse.sources.files import escape_glob
from tillhouse.sources.landing import (
    LandingZone,
    build_string_schema,
    with_drop_metadata,
)
from tillhouse.streaming.feed import MAX_FILE_AGE
from tillhouse.streaming.runner import Runner, append_batch

FILES_PER_BATCH = 10_000

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_REJECTED_SCHEMA = "load_date string, source_file string, header array<string>"


def start_bronze_ingest(
    runner: Runner, zone: LandingZone, entity: Entity = ORDERS
) -> list[StreamingQuery]:
    """Append each of an entity's landing files to ``bronze.streamed_{table}`` exactly once.

    A file whose header does not exactly match the expected columns is rejected in full and recorded in
    ``bronze.rejected_{table}_files``. The stream itself carries only the paths of new files; their
    records are then read in parallel, as in a batch load.
    """
    spark = zone.spark
    bronze_table = runner.warehouse.table("bronze", f"streamed_{entity.name}")
    rejected_table = runner.warehouse.table("bronze", f"rejected_{entity.name}_files")
    bronze_table.create(build_string_schema([*entity.columns, *LINEAGE_COLUMNS]))

    def ingest_batch(new_files_df: DataFrame, batch_id: int) -> None:
        paths = [f"{zone.root}/{path}" for (path,) in new_files_df.collect()]
        if not paths:
            return
        headers = zone.headers(paths)
        valid_paths = [path for path in paths if headers[path] == tuple(entity.columns)]
        rejected_files = [
            (
                path.split("/")[-2],
                path.removeprefix(f"{zone.root}/"),
                headers[path] and list(headers[path]),
            )
            for path in sorted(set(paths) - set(valid_paths))
        ]
        append_batch(
            rejected_table,
            create_literal_df(spark, rejected_files, _REJECTED_SCHEMA),
            batch_id,
        )
        if valid_paths:
            append_batch(
                bronze_table, zone.read_files(valid_paths, entity.columns), batch_id
            )

    files_df = (
        spark.readStream.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .options(
            recursiveFileLookup=True,
            maxFilesPerTrigger=FILES_PER_BATCH,
            maxFileAge=MAX_FILE_AGE,
        )
        .load(f"{escape_glob(zone.root)}/raw/{entity.name}/*")
    )
    relative_path = F.substring("path", len(zone.root) + 2, F.length("path"))
    dated_files_df = with_drop_metadata(files_df, relative_path).where(
        F.col("load_date").isNotNull()
    )
    return [
        runner.start(
            bronze_table.name, dated_files_df.select(relative_path), ingest_batch
        )
    ]

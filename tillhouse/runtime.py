"""Spark session utilities: shared scratch space, concurrent jobs and configuration."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from functools import reduce
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

# Hexadecimal ids make up most of the stored bytes. Zstandard halves their size, while Snappy does not compress them.
PARQUET_CODEC = "zstd"


def create_spark_session(app_name: str = "tillhouse") -> SparkSession:
    """Get or create a session for the CLI. Master, memory and shuffle settings are left to ``spark-submit``."""
    # Recording the Python call site of every column expression makes plans several times slower to build.
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, str(settings[key]))
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete each job's shuffle files as soon as it finishes. Intended for jobs that write out their results."""
    return default_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """The path of a new folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/tillhouse-{sc.applicationId}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a DataFrame as Parquet to a new folder, by default in shared scratch space, and read it back.

    Intended for results that are reused. Unlike a cache, the files survive executor loss and give
    the optimizer accurate size statistics.
    """
    folder = folder or new_scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(folder, compression=PARQUET_CODEC)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame and unpersist it on exit. Intended for streaming micro-batches, which must not leave files."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def parallel_map(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to a small number of items in a thread pool, so independent Spark jobs share the cluster."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run the jobs concurrently and return their results in argument order."""
    return parallel_map(spark, lambda job: job(), jobs)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_literal_df(
    spark: SparkSession, records: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation in the query plan, so reading it needs no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    row_dicts = [dict(zip(schema.names, record)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def run_sql(sql: str, **tables: DataFrame) -> DataFrame:
    """Run a SQL query, exposing each DataFrame as a table named after its keyword argument."""
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    escaped_sql = sql.replace("{", "{{").replace("}", "}}")
    return next(iter(tables.values())).sparkSession.sql(
        f"WITH {ctes} SELECT * FROM ({escaped_sql})", **tables
    )

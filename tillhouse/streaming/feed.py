"""A streaming source backed by a folder of Parquet batches."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.sources.files import FileSystem, escape_glob

# By default, Spark ignores files more than a week older than the newest one.
MAX_FILE_AGE = "36500d"


class Feed:
    """A file-based queue: a producer writes batches, and a streaming query reads each one once."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType | str):
        self.spark, self.schema = spark, schema
        self.files = FileSystem(spark, folder)
        self.files.make_folder(self.files.root)

    def deliver(self, df: DataFrame) -> None:
        """Append ``df`` to the feed. Its files appear atomically, so they are never split across micro-batches."""
        name = uuid.uuid4().hex
        df.write.parquet(f"{self.files.root}/_{name}")
        self.files.move(f"{self.files.root}/_{name}", f"{self.files.root}/{name}")

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.schema(self.schema).options(
            recursiveFileLookup=True, maxFileAge=MAX_FILE_AGE
        )
        return reader.parquet(escape_glob(self.files.root))

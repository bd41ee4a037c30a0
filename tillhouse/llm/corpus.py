"""Shared helpers for the text operators: corpus readers, held-out splits and size-bounded batching."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_HELD_OUT_FOLD = 2
# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
_ROW_BYTES = 64


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{corpus_dir}/documents.parquet")


def read_pages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the pages table: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(f"{corpus_dir}/pages.parquet")


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def is_held_out(folds: int) -> Column:
    """Return whether a document is in the one fold out of ``folds`` excluded from training. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(_HELD_OUT_FOLD)


def text_hash() -> Column:
    """Hash the text to distinguish rows with a duplicate or null ``doc_id``."""
    return F.xxhash64(null_to_empty("text"))


def filter_by_doc_keys(docs_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one row of ``docs_df``, with all columns, per matching ``(doc_id, text_hash)`` in ``keys_df``."""
    # A single non-null join key lets the window reuse the join's partitioning, so texts are shuffled only once.
    keyed_df = docs_df.select(
        F.concat_ws(":", "doc_id", text_hash()).alias("key"), F.struct("*").alias("row")
    )
    matched_df = keyed_df.join(
        keys_df.select(F.concat_ws(":", "doc_id", "text_hash").alias("key")),
        "key",
        "semi",
    )
    row_num = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return matched_df.withColumn("repeat", row_num).where("repeat = 1").select("row.*")


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch a partition into blocks of about ``block_bytes`` of non-null ``text``. Texts are never split."""
    buffer, remaining_bytes = [], block_bytes
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + _ROW_BYTES
        )
        start = consumed_bytes = 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(end_offsets, consumed_bytes + remaining_bytes)) + 1,
                len(batch),
            )
            buffer.append(batch.slice(start, stop - start))
            remaining_bytes -= end_offsets[stop - 1] - consumed_bytes
            start = stop
            consumed_bytes = end_offsets[stop - 1]
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining_bytes = [], block_bytes
    if buffer:
        yield pa.concat_batches(buffer)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash (the SplitMix64 finalizer) to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))

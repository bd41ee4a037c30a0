"""Exact deduplication with an extendible hash index on shared storage, using only DataFrame operations.

Each text is keyed by its hash, and the key's leading bits select a directory slot. The directory
doubles while any bucket is over capacity; only those buckets split, and the others are shared by
more slots. Each partition (``owner``) gets the buckets of one key range. Hash collisions are resolved
by chaining and comparing texts byte for byte, so a hash match alone never marks a duplicate.

Identical texts share a key, so adding bits cannot split them. A hot key that exceeds one page is
salted across overflow pages in other partitions, and only each page's representative texts are
compared afterwards.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.corpus import filter_by_doc_keys, null_to_empty, text_hash
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.runtime import (
    materialize,
    shuffle_cleanup,
    new_scratch_path,
    shuffle_partitions,
)

TARGET_PARTITION_BYTES = 128 << 20

# Matches any run of ASCII whitespace except a single space, which is already normalized.
_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
_ENTRY_BYTES = 64
_BUCKETS_PER_PARTITION = 2
_PAGES_PER_BUCKET = 4
_MAX_DOUBLINGS = 8
_MAX_BROADCAST_SLOTS = 1 << 23

DUPLICATE_GROUPS_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM normalised WINDOW same AS (PARTITION BY text)
"""


@dataclass(frozen=True)
class HashIndex:
    """The two materialized tables of an extendible hash index.

    ``directory`` has ``2 ** depth`` slots, each with its ``bucket``, that bucket's ``local_depth``
    and its ``owner`` partition. ``entries`` has one row per document and one file per partition, sorted
    by ``key`` and ``link``, the text's position in the key's collision chain.
    """

    depth: int
    directory: DataFrame
    entries: DataFrame


def find_duplicates(
    docs_df: DataFrame, index_path: str | None = None, key_bits: int = 62
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``, ``text_hash``.

    Texts are duplicates if they match after collapsing each run of ASCII whitespace to one space; null
    is treated as the empty string. Exactly one row per group is ``kept``, even if rows are repeated: the
    one with the smallest id, nulls last. Empty input gives empty output. The index is written to
    ``index_path``, a new directory that defaults to scratch space. Lowering ``key_bits`` lengthens the
    collision chains but does not change the result. Long texts are compared in full.
    """
    entries_df = build_index(docs_df, index_path, key_bits).entries

    text_window = Window.partitionBy("key", "text")
    ordered_window = text_window.orderBy(F.asc_nulls_last("doc_id"), "owner")
    overflow_df = entries_df.where("overflows AND kept").select(
        "owner",
        "key",
        "link",
        F.first("doc_id").over(ordered_window).alias("overall_id"),
        F.sum("group_size").over(text_window).alias("overall_size"),
        (F.row_number().over(ordered_window) == 1).alias("best_page"),
    )
    # Each page holds a bounded share of its key's rows, so this join has no hot key.
    merged_df = entries_df.drop("text").join(
        broadcast_if_small(materialize(overflow_df)), ["owner", "key", "link"], "left"
    )
    return merged_df.select(
        "doc_id",
        F.coalesce("overall_id", "keep_id").alias("keep_id"),
        F.coalesce("overall_size", "group_size").alias("group_size"),
        (F.col("kept") & F.coalesce("best_page", F.lit(True))).alias("kept"),
        "text_sha256",
        "text_hash",
    )


def deduplicate(docs_df: DataFrame) -> DataFrame:
    """Return the rows that ``find_duplicates`` marks as kept, unchanged and with all their columns."""
    return filter_by_doc_keys(docs_df, find_duplicates(docs_df).where("kept"))


def build_index(
    docs_df: DataFrame, index_path: str | None = None, key_bits: int = 62
) -> HashIndex:
    """Build the hash index. Texts are scanned twice (for the directory and for the entries) and shuffled once."""
    spark = docs_df.sparkSession
    index_path = index_path or new_scratch_path(spark, "hash-index")
    normalized_df = docs_df.select(
        "doc_id",
        text_hash().alias("text_hash"),
        F.regexp_replace(null_to_empty("text"), _WHITESPACE_PATTERN, " ").alias("text"),
    )
    keyed_df = normalized_df.withColumn(
        "key", F.shiftrightunsigned(F.xxhash64("text"), 64 - key_bits)
    )

    with shuffle_cleanup(spark):
        size_bytes = F.sum(F.octet_length("text") + _ENTRY_BYTES).alias("load")
        key_stats_df = materialize(
            keyed_df.groupBy("key").agg(size_bytes, F.count("*").alias("rows"))
        )
        total_bytes = key_stats_df.agg(F.sum("load")).first()[0] or 1
        num_partitions = max(
            shuffle_partitions(spark), math.ceil(total_bytes / TARGET_PARTITION_BYTES)
        )
        page_bytes = math.ceil(
            total_bytes / (num_partitions * _BUCKETS_PER_PARTITION * _PAGES_PER_BUCKET)
        )

        depth, directory_df = _grow_directory(
            key_stats_df, key_bits, num_partitions, page_bytes
        )
        directory_df = materialize(directory_df, f"{index_path}/directory")
        num_pages = F.least(
            F.ceil(F.col("load") / page_bytes), "rows", F.lit(num_partitions)
        )
        hot_keys_df = key_stats_df.select("key", num_pages.alias("pages")).where(
            "pages > 1"
        )

        routed_df = (
            keyed_df.withColumn("slot", F.shiftright("key", key_bits - depth))
            .join(
                broadcast_if_small(directory_df, _MAX_BROADCAST_SLOTS), "slot", "left"
            )
            .join(broadcast_if_small(hot_keys_df, _MAX_BROADCAST_SLOTS), "key", "left")
        )
        salt = F.coalesce(F.pmod(F.xxhash64("doc_id"), "pages"), F.lit(0))
        routed_df = routed_df.withColumn(
            "owner", F.pmod(F.col("owner") + salt, F.lit(num_partitions)).cast("int")
        )
        entries_df = materialize(
            _group_identical_texts(routed_df.repartitionById(num_partitions, "owner")),
            f"{index_path}/entries",
        )
    return HashIndex(depth, directory_df, entries_df)


def _grow_directory(
    key_stats_df: DataFrame, key_bits: int, num_partitions: int, page_bytes: int
) -> tuple[int, DataFrame]:
    """Return the global depth and the directory, grown from about one over-capacity bucket per partition."""
    depth = min(num_partitions.bit_length() - 1, key_bits)
    max_depth = min(depth + _MAX_DOUBLINGS, key_bits)
    by_prefix = key_stats_df.groupBy(
        F.shiftright("key", key_bits - max_depth).alias("prefix")
    )
    prefix_sizes_df = materialize(
        by_prefix.agg(F.sum(F.least("load", F.lit(page_bytes))).alias("load"))
    )

    slot = F.col("slot")
    directory_df = key_stats_df.sparkSession.range(1 << depth).select(
        F.col("id").alias("slot"), F.lit(depth).alias("local_depth")
    )
    while depth < max_depth:
        bucket_sizes_df = prefix_sizes_df.groupBy(
            F.shiftright("prefix", max_depth - depth).alias("slot")
        ).agg(F.sum("load").alias("load"))
        oversized_df = bucket_sizes_df.where(
            F.col("load") > page_bytes * _PAGES_PER_BUCKET
        )
        if oversized_df.isEmpty():
            break
        directory_df = directory_df.join(oversized_df, "slot", "left").select(
            F.explode(F.array(slot * 2, slot * 2 + 1)).alias("slot"),
            (F.col("local_depth") + F.col("load").isNotNull().cast("int")).alias(
                "local_depth"
            ),
        )
        depth += 1

    # A bucket is identified by its first slot.
    bucket = F.expr(
        f"shiftleft(shiftright(slot, {depth} - local_depth), {depth} - local_depth)"
    )
    return depth, directory_df.withColumns(
        {"bucket": bucket, "owner": F.shiftright(bucket * num_partitions, depth)}
    )


def _group_identical_texts(partitioned_df: DataFrame) -> DataFrame:
    """Within each partition, sort each key's texts by their bytes and group the identical ones."""
    key_window = Window.partitionBy("owner", "key").orderBy("text")
    ranked_df = partitioned_df.withColumn("link", F.dense_rank().over(key_window))
    ordered_window = Window.partitionBy("owner", "key", "link").orderBy(
        F.asc_nulls_last("doc_id")
    )
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_hot_key = F.col("pages").isNotNull()
    grouped_df = ranked_df.select(
        *("owner", "bucket", "key", "link", "doc_id", "text_hash"),
        is_hot_key.alias("overflows"),
        F.sha2("text", 256).alias("text_sha256"),
        F.when(is_hot_key, F.col("text")).alias("text"),
    ).withColumns(
        {
            "keep_id": F.first("doc_id").over(unbounded_window),
            "group_size": F.count("*").over(unbounded_window),
            "kept": F.row_number().over(ordered_window) == 1,
        }
    )
    # Only the first row of each group on an overflow page is compared again, so null out the other texts.
    return grouped_df.withColumn("text", F.when(F.col("kept"), F.col("text")))

"""Exact top-k maximum inner product search.

Queries are partitioned into blocks and the corpus into shards, both of bounded size. Each (block, shard)
pair is a *tile*: one task multiplies its two matrices, one row panel at a time, and selects each query's
top k without a full sort. The per-tile hit lists are then merged by tree reduction, so each step handles
only a few lists per query, regardless of the number of shards. No vectors are collected to the driver.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.vectors import (
    BIGINT,
    as_matrix,
    max_abs_value,
    filter_complete_vectors,
)
from tillhouse.runtime import parallel_map, materialize

# Vector components per side of a tile, equivalent to 65,536 vectors of dimension 64.
TILE_COMPONENTS = 1 << 22
FAN_IN = 16

_PANEL_SCORES = 1 << 21
# A hit's cost is the bitwise complement of its score, so an ascending sort puts the best first and breaks ties by id.
_HIT_LIST_SCHEMA = (
    "query_id bigint, shard int, hits array<struct<cost: bigint, vec_id: bigint>>"
)
_INTEGER_BITS = {"tinyint": 7, "smallint": 15, "int": 31, "bigint": 63}


def search(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    exclude_self: bool = True,
    tile_components: int = TILE_COMPONENTS,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return up to ``k`` best matches per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``, as produced by ``vectors.quantize``; other columns
    are ignored. Ties go to the smaller id. With ``exclude_self``, a query never matches its own id.

    Rows with a null id, vector or component are dropped, and the result is empty if either input is. Rows are
    deduplicated by id, keeping the greatest vector. Shorter vectors, including empty ones, are zero-padded.
    Scores are clamped to the ``bigint`` range. ``tile_components`` and ``fan_in`` only affect performance.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1, and fan_in at least 2")
    spark = corpus.sparkSession
    query_side, corpus_side = parallel_map(spark, _Side.of, (queries, corpus))
    width = max(query_side.width, corpus_side.width, 1)
    # Account for the size of each query's hit list as well as its vector.
    n_blocks = max(math.ceil(query_side.count * max(width, 2 * k) / tile_components), 1)
    n_shards = max(
        math.ceil(corpus_side.count * width / tile_components),
        spark.sparkContext.defaultParallelism // n_blocks,
        1,
    )

    def partition_by_tile(df: DataFrame, block: Column, shard: Column) -> DataFrame:
        assigned_df = df.withColumns({"block": block}).withColumns({"shard": shard})
        tiled_df = assigned_df.withColumn(
            "tile", F.col("block") * n_shards + F.col("shard")
        ).drop("block")
        return tiled_df.repartitionById(n_blocks * n_shards, "tile")

    left = partition_by_tile(
        query_side.rows, _assign_partition(n_blocks), _explode_partitions(n_shards)
    ).groupBy("tile")
    right = partition_by_tile(
        corpus_side.rows, _explode_partitions(n_blocks), _assign_partition(n_shards)
    ).groupBy("tile")
    search_tile = partial(_search_tile, width=width, k=k, exclude_self=exclude_self)
    tile_hits_df = left.cogroup(right).applyInArrow(
        lambda block, shard: search_tile(block, shard), _HIT_LIST_SCHEMA
    )

    hits_df = merge_hit_lists(tile_hits_df, n_shards, k, fan_in).select(
        "query_id", F.posexplode("hits").alias("place", "hit")
    )
    score = F.bitwise_not("hit.cost").alias("score")
    return hits_df.select(
        "query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", score
    )


def merge_hit_lists(
    hits_df: DataFrame, n_shards: int, k: int, fan_in: int = FAN_IN
) -> DataFrame:
    """Merge per-shard hit lists into one list per query, combining ``fan_in`` adjacent shards at each tree level."""
    while n_shards > 1:
        top_k = F.slice(F.sort_array(F.flatten(F.collect_list("hits"))), 1, k)
        hits_df = hits_df.groupBy(
            "query_id", F.expr(f"shard div {fan_in}").alias("shard")
        ).agg(top_k.alias("hits"))
        n_shards = math.ceil(n_shards / fan_in)
    return hits_df


def top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's ``k`` highest scores, best first. Ties go to the lower index."""
    threshold = np.partition(scores, -k, axis=1)[:, -k, None]
    is_selected = scores >= threshold
    excess_ties = np.count_nonzero(is_selected, axis=1) - k
    for row in np.flatnonzero(excess_ties):
        is_selected[
            row, np.flatnonzero(scores[row] == threshold[row])[-excess_ties[row] :]
        ] = False
    indices = (np.flatnonzero(is_selected) % scores.shape[1]).reshape(-1, k)
    order = np.argsort(
        -np.take_along_axis(scores, indices, axis=1), axis=1, kind="stable"
    )
    return np.take_along_axis(indices, order, axis=1)


@dataclass(frozen=True)
class _Side:
    """Query or corpus vectors, deduplicated by id.

    Vectors are downcast to the narrowest integer type that fits, because they are replicated across tiles.
    """

    rows: DataFrame
    count: int
    width: int

    @classmethod
    def of(cls, vectors: DataFrame) -> "_Side":
        df = materialize(
            filter_complete_vectors(vectors)
            .dropna()
            .groupBy("vec_id")
            .agg(F.max("vector").alias("vector"))
        )
        magnitude = F.greatest(
            F.array_max("vector"), F.bitwise_not(F.array_min("vector"))
        )
        count, width, max_magnitude = df.agg(
            F.count("*"), F.max(F.size("vector")), F.max(magnitude)
        ).first()
        element_type = next(
            name
            for name, bits in _INTEGER_BITS.items()
            if (max_magnitude or 0).bit_length() <= bits
        )
        return cls(
            df.withColumn("vector", F.col("vector").cast(f"array<{element_type}>")),
            count,
            width or 0,
        )


def _assign_partition(n_partitions: int) -> Column:
    """Hash partition by id, so that many identical vectors do not cause skew."""
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions)).cast("int")


def _explode_partitions(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))


def _search_tile(
    block: pa.Table, shard: pa.Table, width: int, k: int, exclude_self: bool
) -> pa.Table:
    block = block if len(shard) else block.slice(0, 0)
    shard = shard.sort_by("vec_id")
    query_ids = block["vec_id"].to_numpy()
    corpus_ids = shard["vec_id"].to_numpy()
    # Select one extra candidate in case a self-match has to be dropped.
    n_candidates = min(k + exclude_self, len(shard))
    candidate_ids, scores = np.zeros((2, len(block), n_candidates), np.int64)
    for row_slice, panel in _iter_score_panels(
        as_matrix(block["vector"], width), as_matrix(shard["vector"], width)
    ):
        indices = top_k_indices(panel, n_candidates)
        candidate_ids[row_slice], scores[row_slice] = corpus_ids[
            indices
        ], np.take_along_axis(panel, indices, axis=1)

    is_hit = (candidate_ids != query_ids[:, None]) | (not exclude_self)
    is_hit &= is_hit.cumsum(axis=1) <= k
    hits = pa.StructArray.from_arrays(
        [~scores[is_hit], candidate_ids[is_hit]], ["cost", "vec_id"]
    )
    offsets = np.concatenate([[0], is_hit.sum(axis=1).cumsum()]).astype(np.int32)
    return pa.table(
        {
            "query_id": query_ids,
            "shard": block["shard"],
            "hits": pa.ListArray.from_arrays(offsets, hits),
        }
    )


def _iter_score_panels(
    queries: np.ndarray, shard: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield scores for one batch of queries at a time, using the fastest dtype that keeps all partial sums exact."""
    bound = queries.shape[1] * max_abs_value(queries) * max_abs_value(shard)
    dtype = (
        np.float32
        if bound <= 2**24
        else np.float64 if bound <= 2**53 else np.int64 if bound < 2**63 else object
    )
    shard_t = shard.astype(dtype).T
    batch_size = max(_PANEL_SCORES // max(len(shard), 1), 1)
    for start in range(0, len(queries), batch_size):
        panel = queries[start : start + batch_size].astype(dtype) @ shard_t
        yield slice(start, start + batch_size), (
            panel.clip(BIGINT.min, BIGINT.max) if dtype is object else panel
        )

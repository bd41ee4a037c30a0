"""K-means on integer vectors, with exact distances computed from bit planes.

Plane ``b`` of a vector holds bit ``b`` of every component, packed 64 components per machine word. In two's
complement its weight is ``2**b``, negated for the sign plane. The dot product of two vectors is then
the sum, over all pairs of their planes, of both weights times the popcount of the planes' bitwise
AND. There is no rounding error, so the clusters do not depend on partitioning.

The planes are packed and materialized once. Each iteration reads them and shuffles only each task's partial
sums per cluster, so large clusters cause no skew, and only the centroids are collected to the driver.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.vectors import BIGINT, as_matrix, filter_complete_vectors
from tillhouse.runtime import materialize, create_literal_df, run_concurrently

_PACKED_SCHEMA = "vec_id bigint, planes binary"
_EXACT_SUM_TYPE = "decimal(38,0)"
# Number of distances computed at once, kept small enough to fit in the CPU cache.
_DISTANCES_PER_BLOCK = 1 << 16


@dataclass(frozen=True)
class ClusteringResult:
    """The ``centroids`` matrix (one per row) and the assignments in ``members``: ``vec_id``, ``cluster``, squared ``distance``."""

    centroids: np.ndarray
    members: DataFrame

    def summary(self) -> DataFrame:
        """Return one row per ``cluster`` with its ``centroid``, centroid hash, ``size`` and inertia.

        ``cluster_inertia`` sums squared distances within the cluster and ``inertia`` across all clusters.
        Each is null if it overflows a bigint.
        """
        distance = F.coalesce(
            F.col("distance").cast(_EXACT_SUM_TYPE),
            F.lit(BIGINT.max).cast(_EXACT_SUM_TYPE) + 1,
        )
        totals = (
            self.members.groupBy("cluster").agg(F.count("*"), F.sum(distance)).collect()
        )
        sizes, inertias = (
            {row.cluster: int(row[col_index]) for row in totals} for col_index in (1, 2)
        )
        total_inertia = _bigint_or_none(sum(inertias.values()))
        records = [
            (
                cluster_id,
                centroid,
                _hash_centroid(centroid),
                sizes.get(cluster_id, 0),
                _bigint_or_none(inertias.get(cluster_id, 0)),
                total_inertia,
            )
            for cluster_id, centroid in enumerate(self.centroids.tolist())
        ]
        base_schema = (
            "cluster int, centroid array<bigint>, centroid_sha256 string, size bigint"
        )
        return create_literal_df(
            self.members.sparkSession,
            records,
            f"{base_schema}, cluster_inertia bigint, inertia bigint",
        )


def cluster(
    vectors_df: DataFrame, k: int, rounds: int, dimensions: int = 64, seed: int = 0
) -> ClusteringResult:
    """Cluster rows of ``vec_id`` and integer ``vector``, as produced by ``vectors.quantize``. Other columns are ignored.

    Centroids are initialized to the ``k`` vectors with the smallest SHA-256 of ``{seed}:{vec_id}``, in that order.
    Each iteration assigns every vector to its nearest centroid, breaking ties by lowest index, and updates each
    centroid to the floor of its cluster's mean. Empty clusters keep their centroid. A final pass reassigns all vectors.

    Vectors that are null, contain a null or do not have exactly ``dimensions`` components are skipped. Duplicate
    rows each count, and a null id is hashed as the empty string. Fewer than ``k`` rows give one centroid per
    row, and empty input gives none. A distance that overflows a bigint is compared exactly but reported as null.
    """
    if k < 1 or dimensions < 1:
        raise ValueError("k and dimensions must be at least 1")
    valid_df = _filter_by_dimensions(vectors_df, dimensions)
    sample_hash = F.sha2(F.concat_ws("", F.lit(f"{seed}:"), "vec_id"), 256)
    packed_df, initial_rows = run_concurrently(
        valid_df.sparkSession,
        lambda: materialize(
            valid_df.mapInArrow(partial(_pack_bit_planes, dimensions), _PACKED_SCHEMA)
        ),
        lambda: valid_df.withColumn("draw", sample_hash)
        .orderBy("draw", "vector")
        .take(k),
    )
    centroids = np.array([row.vector for row in initial_rows], np.int64).reshape(
        -1, dimensions
    )
    for _ in range(rounds if initial_rows else 0):
        centroids = _update_centroids(packed_df, centroids)
    return ClusteringResult(
        centroids, materialize(_compute_assignments(packed_df, centroids))
    )


def assign_clusters(vectors_df: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Assign new vectors to existing centroids using the same rules as ``cluster``.

    The result has the schema of ``ClusteringResult.members`` and is empty if there are no centroids.
    """
    valid_df = _filter_by_dimensions(vectors_df, centroids.shape[1]).where(
        F.lit(len(centroids) > 0)
    )
    return _compute_assignments(
        valid_df.mapInArrow(
            partial(_pack_bit_planes, centroids.shape[1]), _PACKED_SCHEMA
        ),
        centroids,
    )


def bit_planes(matrix: np.ndarray) -> np.ndarray:
    """Return ``planes[row, bit, word]``, with enough planes for the largest component plus a sign bit."""
    num_bits = (
        max(int(matrix.max(initial=0)), ~int(matrix.min(initial=0))).bit_length() + 1
    )
    padded = np.pad(matrix, ((0, 0), (0, -matrix.shape[1] % 64)))
    planes = [
        np.packbits((padded >> bit & 1).astype(bool), axis=1, bitorder="little")
        for bit in range(num_bits)
    ]
    return np.stack(planes, axis=1).view("<u8")


def dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact dot products of bit planes shaped ``[..., bit, word]``, broadcasting over the leading axes."""
    left_bits = left.shape[-2]
    right_bits = right.shape[-2]
    num_words = left.shape[-1]
    dtype = _narrowest_integer_type(64 * num_words << left_bits + right_bits)
    products = np.zeros(np.broadcast_shapes(left.shape[:-2], right.shape[:-2]), dtype)
    for word in range(num_words):
        for left_bit, left_weight in enumerate(_bit_weights(left_bits)):
            for right_bit, right_weight in enumerate(_bit_weights(right_bits)):
                popcount = np.bitwise_count(
                    left[..., left_bit, word] & right[..., right_bit, word]
                )
                products += popcount.astype(dtype) * (left_weight * right_weight)
    return products


def squared_distances(planes: np.ndarray, centroid_planes: np.ndarray) -> np.ndarray:
    """Return ``distances[row, centroid]``, computed as the sum of squared norms minus twice the dot product."""
    dtype = _narrowest_integer_type(
        64 * planes.shape[2] << 2 * max(planes.shape[1], centroid_planes.shape[1])
    )
    # Fortran order makes the row axis contiguous, so each AND and popcount runs as one long vectorized loop.
    rows = np.asfortranarray(planes)
    centroids = centroid_planes[:, None]
    squared_norms = dot_products(centroids, centroids).astype(dtype) + dot_products(
        rows, rows
    ).astype(dtype)
    return (squared_norms - 2 * dot_products(centroids, rows).astype(dtype)).T


def _filter_by_dimensions(vectors_df: DataFrame, dimensions: int) -> DataFrame:
    return filter_complete_vectors(vectors_df).where(F.size("vector") == dimensions)


def _update_centroids(packed_df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    schema = f"cluster bigint, component bigint, size bigint, total {_EXACT_SUM_TYPE}"
    partial_sums_df = packed_df.select("planes").mapInArrow(
        partial(_sum_by_cluster, centroids), schema
    )
    new_centroids = centroids.copy()
    for cluster_id, component, size, total in (
        partial_sums_df.groupBy("cluster", "component").sum("size", "total").collect()
    ):
        new_centroids[cluster_id, component] = int(total) // size
    return new_centroids


def _compute_assignments(packed_df: DataFrame, centroids: np.ndarray) -> DataFrame:
    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _, cluster_ids, distances in _iter_assigned_blocks(
            batches, centroids
        ):
            distance_array = pa.array(
                (
                    map(_bigint_or_none, distances)
                    if distances.dtype == object
                    else distances
                ),
                pa.int64(),
            )
            yield pa.record_batch(
                {
                    "vec_id": block["vec_id"],
                    "cluster": cluster_ids.astype(np.int32),
                    "distance": distance_array,
                }
            )

    return packed_df.mapInArrow(
        assign_batches, "vec_id bigint, cluster int, distance bigint"
    )


def _pack_bit_planes(
    dimensions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        planes = bit_planes(as_matrix(batch["vector"], dimensions))
        packed = pa.Array.from_buffers(
            pa.binary(planes[0].nbytes),
            len(planes),
            [None, pa.py_buffer(planes.tobytes())],
        )
        yield pa.record_batch(
            {"vec_id": batch["vec_id"], "planes": packed.cast(pa.binary())}
        )


def _iter_assigned_blocks(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray
) -> Iterator[tuple]:
    """Yield ``(block, planes, cluster_ids, distances)`` for blocks of rows with the same number of bit planes."""
    centroid_planes = bit_planes(centroids)
    block_size = max(_DISTANCES_PER_BLOCK // max(centroids.shape), 1)
    for batch in batches:
        sizes = pc.binary_length(batch["planes"])
        for same_size_batch in (
            batch.filter(pc.equal(sizes, size)) for size in sizes.unique()
        ):
            for block in (
                same_size_batch.slice(start, block_size)
                for start in range(0, len(same_size_batch), block_size)
            ):
                words = np.frombuffer(
                    b"".join(block["planes"].to_numpy(zero_copy_only=False)), "<u8"
                )
                planes = words.reshape(len(block), -1, centroid_planes.shape[2])
                distances = squared_distances(planes, centroid_planes)
                yield block, planes, distances.argmin(axis=1), distances.min(axis=1)


def _sum_by_cluster(
    centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's vector count and component sums per cluster. Each sum is a weighted count of set bits."""
    sizes = np.zeros(len(centroids), np.int64)
    totals = np.zeros(centroids.shape, object)
    for _, planes, cluster_ids, _ in _iter_assigned_blocks(batches, centroids):
        bits = np.unpackbits(
            planes.view(np.uint8), axis=2, count=centroids.shape[1], bitorder="little"
        )
        weights = np.array(
            _bit_weights(planes.shape[1]),
            _narrowest_integer_type(len(planes) << planes.shape[1]),
        )
        sizes += np.bincount(cluster_ids, minlength=len(sizes))
        for cluster_id in np.unique(cluster_ids):
            bit_counts = bits[cluster_ids == cluster_id].sum(axis=0, dtype=np.int32)
            totals[cluster_id] += (weights @ bit_counts).astype(object)
    cluster_id, component = np.nonzero(np.broadcast_to(sizes[:, None], totals.shape))
    total = pa.array(totals[cluster_id, component].tolist(), pa.decimal128(38, 0))
    yield pa.record_batch(
        {
            "cluster": cluster_id,
            "component": component,
            "size": sizes[cluster_id],
            "total": total,
        }
    )


def _bit_weights(num_bits: int) -> list[int]:
    return [*(1 << bit for bit in range(num_bits - 1)), -(1 << num_bits - 1)]


def _narrowest_integer_type(bound: int) -> type:
    """Return the narrowest dtype (int32, int64 or object) that can hold values up to ``bound``."""
    return np.int32 if bound < 2**31 else np.int64 if bound < 2**63 else object


def _bigint_or_none(value: int) -> int | None:
    return value if value <= BIGINT.max else None


def _hash_centroid(centroid: list[int]) -> str:
    return hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()

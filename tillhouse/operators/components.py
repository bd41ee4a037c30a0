"""Distributed connected components for graphs of any size and topology."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import salted_join
from tillhouse.runtime import materialize

_BATCHES_PER_MERGE = 50


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with its ``component``, identified by one member's id.

    In each iteration, every task contracts each of its local components into one root. Only the
    edges between roots carry over to the next iteration. Roots are chosen by hash, so even a long chain
    shrinks by a constant factor and the number of iterations is logarithmic.
    """
    label_history = []
    while True:
        roots = materialize(_find_local_roots(edges, seed=len(label_history)))
        label_history.append(
            roots.where("is_first").select("node", F.col("root").alias("component"))
        )
        edges = (
            roots.where(F.col("local_root") != F.col("root"))
            .selectExpr("local_root AS a", "root AS b")
            .distinct()
        )
        if edges.isEmpty():
            break

    labels = label_history.pop()
    for previous_labels in reversed(label_history):
        root_mapping = labels.select(
            F.col("node").alias("component"), F.col("component").alias("merged_into")
        )
        joined = salted_join(previous_labels, root_mapping, "component")
        labels = materialize(
            joined.select(
                "node", F.coalesce("merged_into", "component").alias("component")
            )
        )
    return labels


def _find_local_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's ``local_root`` in every task that processed it, and the lowest-ranked of those as ``root``."""
    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (a, b)")
    # Any partitioning is correct. Rebalancing co-locates a node's edges but splits skewed partitions.
    ranked = symmetric_edges.hint("rebalance", "a").select(
        "a",
        "b",
        *(
            F.xxhash64(endpoint, F.lit(seed)).alias(f"{endpoint}_rank")
            for endpoint in "ab"
        ),
    )
    local_roots = ranked.sortWithinPartitions("a").mapInArrow(
        _merge_batches, "node bigint, local_root bigint"
    )
    rank_window = Window.partitionBy("node").orderBy(
        F.xxhash64("local_root", F.lit(seed)), "local_root"
    )
    return local_roots.withColumns(
        {
            "root": F.first("local_root").over(rank_window),
            "is_first": F.row_number().over(rank_window) == 1,
        }
    )


def _merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge edges in chunks so that memory use is bounded regardless of partition size."""
    while chunk := list(islice(batches, _BATCHES_PER_MERGE)):
        nodes, roots = merge_nodes(
            *(column.to_numpy() for column in pa.Table.from_batches(chunk).columns)
        )
        yield pa.record_batch({"node": nodes, "local_root": roots})


def merge_nodes(
    a: np.ndarray, b: np.ndarray, a_rank: np.ndarray, b_rank: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run union-find on in-memory edges. Return the nodes and, for each, the lowest-ranked node in its component."""
    nodes, first_indices, endpoint_indices = np.unique(
        np.concatenate([a, b]), return_index=True, return_inverse=True
    )
    rank_order = np.argsort(
        np.concatenate([a_rank, b_rank])[first_indices], kind="stable"
    )
    nodes, (left, right) = nodes[rank_order], np.argsort(rank_order)[
        endpoint_indices
    ].reshape(2, -1)

    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root != root[root]).any():
            root = root[root]
    return nodes, nodes[root]

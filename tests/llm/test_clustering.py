import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.samples import random_vectors, make_vectors_df
from tillhouse.llm import queries
from tillhouse.llm.clustering import (
    assign_clusters,
    bit_planes,
    cluster,
    dot_products,
    squared_distances,
)
from tillhouse.llm.vectors import read_embeddings


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_kmeans(
    rows: list[tuple], k: int, rounds: int, seed: int = 0
) -> tuple[list, list[tuple]]:
    """Run k-means in pure Python and return the centroids and each row's (id, cluster, squared distance)."""

    def find_nearest_centroid(vector: list[int]) -> tuple[int, int]:
        distances = [
            sum((x - y) ** 2 for x, y in zip(vector, centroid))
            for centroid in centroids
        ]
        return distances.index(min(distances)), min(distances)

    sorted_by_hash = sorted(
        (sha256(f"{seed}:{'' if vec_id is None else vec_id}"), vector)
        for vec_id, vector in rows
    )
    centroids = [vector for _, vector in sorted_by_hash[:k]]
    for _ in range(rounds):
        labels = [find_nearest_centroid(vector)[0] for _, vector in rows]
        for cluster_id in set(labels):
            members = [
                vector
                for (_, vector), label in zip(rows, labels)
                if label == cluster_id
            ]
            centroids[cluster_id] = [
                sum(component) // len(members) for component in zip(*members)
            ]
    return centroids, [
        (vec_id, *find_nearest_centroid(vector)) for vec_id, vector in rows
    ]


def assert_matches(result, centroids: list, members: list[tuple]) -> None:
    assert result.centroids.tolist() == centroids
    assert Counter(map(tuple, result.members.collect())) == Counter(members)


def test_bit_plane_holds_one_bit_per_component():
    assert bit_planes(np.array([[1, 2, 3, -1]])).tolist() == [
        [[0b1101], [0b1110], [0b1000]]
    ]


@pytest.mark.parametrize("size", [1, 64, 130])
@pytest.mark.parametrize(
    "bounds",
    [(0, 0), (255, 3), (2047, 2047), (2**27, 2**20), (2**63 - 1, 1), (2**63 - 1,) * 2],
)
def test_popcount_dot_products_and_distances_are_exact(size, bounds):
    left, right = (
        np.array(
            [vector for _, vector in random_vectors(5, size, bound, seed)]
            + [[bound] * size, [~bound] * size]
        )
        for seed, bound in enumerate(bounds)
    )
    exact_left = left.astype(object)
    exact_right = right.astype(object)
    assert (
        dot_products(bit_planes(left)[:, None], bit_planes(right))
        == exact_left @ exact_right.T
    ).all()
    distances = ((exact_left[:, None] - exact_right) ** 2).sum(axis=2)
    assert (squared_distances(bit_planes(left), bit_planes(right)) == distances).all()


def test_handles_ties_and_empty_clusters_from_duplicate_vectors(spark):
    rows = [
        (vec_id, vector if vec_id % 3 else [-2, 1, 0])
        for vec_id, vector in random_vectors(300, 3, 2)
    ]
    result = cluster(
        make_vectors_df(spark, rows).repartition(7), k=12, rounds=3, dimensions=3
    )
    assert_matches(result, *reference_kmeans(rows, 12, 3))
    assert 0 in [row.size for row in result.summary().collect()]
    assert Counter(
        assign_clusters(make_vectors_df(spark, rows), result.centroids).collect()
    ) == Counter(result.members.collect())


def test_handles_edge_case_rows_and_empty_input(spark):
    valid_rows = [
        (1, [0, 0]),
        (1, [0, 0]),
        (1, [-7, 2]),
        (None, [5, 5]),
        (2, [2**25, -3]),
    ]
    rows = [*valid_rows, (3, None), (4, []), (5, [1]), (6, [1, None]), (7, [1] * 5000)]
    assert_matches(
        cluster(make_vectors_df(spark, rows), k=9, rounds=1, dimensions=2),
        *reference_kmeans(valid_rows, 9, 1),
    )
    assert_matches(
        cluster(make_vectors_df(spark, rows), k=2, rounds=2, dimensions=2),
        *reference_kmeans(valid_rows, 2, 2),
    )

    empty_result = cluster(make_vectors_df(spark, []), k=3, rounds=2, dimensions=2)
    assert empty_result.members.isEmpty() and empty_result.summary().isEmpty()
    assert assign_clusters(
        make_vectors_df(spark, rows), empty_result.centroids
    ).isEmpty()


def test_distances_are_null_on_int64_overflow(spark):
    result = cluster(
        make_vectors_df(spark, [(1, [2**63 - 1]), (2, [2**63 - 1]), (3, [2])]),
        k=1,
        rounds=1,
        dimensions=1,
    )
    assert_matches(result, [[2**64 // 3]], [(1, 0, None), (2, 0, None), (3, 0, None)])
    assert result.summary().select("size", "inertia").first() == (3, None)


def test_embedding_clusters_match_reference(spark, shop):
    embeddings = read_embeddings(spark, shop).collect()
    rows = [
        (row.vec_id, [math.floor(256 * x) for x in row.embedding]) for row in embeddings
    ]
    centroids, members = reference_kmeans(rows, k=40, rounds=5, seed=2)
    inertias = [
        sum(distance for _, label, distance in members if label == cluster_id)
        for cluster_id in range(40)
    ]
    digests = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    expected = [
        (*member, inertias[member[1]], sum(inertias), digests[member[1]])
        for member in members
    ]
    assert sorted(
        map(tuple, queries.embedding_clusters(spark, shop).collect())
    ) == sorted(expected)

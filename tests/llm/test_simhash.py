import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text
from tillhouse.llm import queries
from tillhouse.llm.corpus import read_documents
from tillhouse.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    simhash,
    find_spanning_edges,
)
from tillhouse.runtime import create_literal_df


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components |= dict.fromkeys(components[b], components[a])
    return {node: min(members) for node, members in components.items()}


def reference_near_pairs(fingerprints, max_distance: int) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


@pytest.mark.parametrize(
    "text", [row[1] for row in EDGE_CASE_ROWS if row[0] != 4] + ["Two WORDS", "a b c d"]
)
def test_simhash_matches_reference(text):
    assert simhash((text or "").encode()) == reference_simhash(text)


@pytest.mark.parametrize("distance", [0, 2, 3])
def test_splitting_oversized_buckets_preserves_connected_components(spark, distance):
    rng = random.Random(distance)
    centers = [rng.getrandbits(64) for _ in range(150)]
    perturbed = (
        center ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for center in centers * 3
    )
    dense_cluster = (
        centers[0] ^ sum(1 << bit for bit in rng.sample(range(40), rng.randint(1, 4)))
        for _ in range(300)
    )
    fingerprints = (
        np.unique(np.array([*perturbed, *dense_cluster], np.uint64))
        .view(np.int64)
        .tolist()
    )

    fingerprints_df = create_literal_df(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint bigint"
    )
    edges = collect_sorted_rows(
        find_spanning_edges(fingerprints_df, distance, cell_size=60)
    )
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, reference_near_pairs(fingerprints, distance)
    )


def test_handles_edge_case_rows(spark):
    docs = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (9, EDGE_CASE_ROWS[3][1] + " more"),
            (10, generate_text(7, 40).upper()),
        ],
        clashing=True,
    )
    groups = collect_sorted_rows(
        near_duplicate_groups(docs).select("doc_id", "component_id")
    )
    self_labeled = [(doc_id, doc_id) for doc_id in (1, 4, 5, 6, 6, 10, None, -(2**63))]
    assert_same_rows(groups, [*self_labeled, (2, 1), (3, 1), (9, 4), (None, 10)])

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_same_rows(
        collect_sorted_rows(deduplicated_df.select("doc_id")),
        [(doc_id,) for doc_id in (1, 4, 5, 6, 10, None, -(2**63))],
    )
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_corpus_near_duplicates_match_reference(spark, shop):
    fingerprints = {
        row.doc_id: simhash(row.text.encode())
        for row in read_documents(spark, shop).collect()
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in reference_connected_components(
            fingerprints, edges
        ).items()
    ]
    assert_same_rows(
        collect_sorted_rows(queries.near_duplicates(spark, shop)), expected
    )

import math
from operator import mul

import numpy as np
import pytest

from tests.llm.samples import random_vectors, make_vectors_df
from tillhouse.llm import queries
from tillhouse.llm.top_k_search import top_k_indices, search
from tillhouse.llm.vectors import quantize, read_embeddings
from tillhouse.runtime import create_literal_df


def reference_top_k(
    query_rows: list[tuple], corpus: list[tuple], k: int, exclude_self: bool = True
) -> list[tuple]:
    results = []
    for query_id, query in query_rows:
        candidates = [row for row in corpus if not exclude_self or row[0] != query_id]
        scored = [
            (max(min(sum(map(mul, query, vector)), 2**63 - 1), -(2**63)), vec_id)
            for vec_id, vector in candidates
        ]
        top_hits = sorted(scored, key=lambda hit: (-hit[0], hit[1]))[:k]
        results += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(top_hits, 1)
        ]
    return sorted(results)


def collect_search_results(
    spark, query_rows: list[tuple], corpus: list[tuple], k: int, **options
) -> list[tuple]:
    return sorted(
        map(
            tuple,
            search(
                make_vectors_df(spark, query_rows),
                make_vectors_df(spark, corpus),
                k,
                **options
            ).collect(),
        )
    )


def test_top_k_indices_breaks_ties_by_lowest_index():
    scores = np.array([[1, 5, 5, 5, 9], [0, 0, 0, 0, 0], [4, 3, 2, 1, 7]])
    assert top_k_indices(scores, 3).tolist() == [[4, 1, 2], [0, 1, 2], [4, 0, 1]]


@pytest.mark.parametrize("exclude_self", [True, False])
def test_search_with_many_tiles_deep_merge_tree_and_duplicate_vectors(
    spark, exclude_self
):
    corpus = [
        (vec_id - 50, vector if vec_id % 3 else [2] * 4)
        for vec_id, vector in random_vectors(300, 4, 2)
    ]
    actual = collect_search_results(
        spark,
        corpus[::7],
        corpus,
        5,
        exclude_self=exclude_self,
        tile_components=200,
        fan_in=2,
    )
    assert actual == reference_top_k(corpus[::7], corpus, 5, exclude_self)


@pytest.mark.parametrize("bound", [127, 2**15, 2**29, 2**63 - 1])
def test_scores_are_exact_across_integer_ranges(spark, bound):
    corpus = random_vectors(60, 8, bound)
    assert collect_search_results(spark, corpus[:9], corpus, 4) == reference_top_k(
        corpus[:9], corpus, 4
    )


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, [3]),
        (3, []),
        (4, [0, -1, 7]),
        (-(2**63), [1, 1]),
        (5, [1] * 5000),
    ]
    rows = [
        *valid_rows,
        (1, [1, 2]),
        (1, [0, 9]),
        (None, [9, 9]),
        (6, None),
        (7, [9, None]),
    ]
    assert collect_search_results(spark, rows, rows, 20) == reference_top_k(
        valid_rows, valid_rows, 20
    )
    assert (
        collect_search_results(spark, rows[:1], rows[:1], 3)
        == collect_search_results(spark, [], rows, 3)
        == collect_search_results(spark, rows, [], 3)
        == []
    )


def test_quantize_rounds_down_and_drops_invalid_embeddings(spark):
    invalid_embeddings = [None, [None], [1.0, math.nan], [math.inf], [-math.inf]]
    embeddings_df = create_literal_df(
        spark,
        enumerate([[0.99, -0.01, 1e30], [], *invalid_embeddings]),
        "vec_id bigint, embedding array<float>",
    )
    assert list(map(tuple, quantize(embeddings_df, 64).collect())) == [
        (0, [63, -1, 2**63 - 1]),
        (1, []),
    ]


def test_corpus_embedding_search_matches_reference(spark, shop):
    embeddings = read_embeddings(spark, shop).collect()
    corpus = [
        (row.vec_id, [math.floor(64 * x) for x in row.embedding]) for row in embeddings
    ]
    matches_df = queries.best_matches(spark, shop)
    assert matches_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert sorted(map(tuple, matches_df.collect())) == reference_top_k(
        [row for row in corpus if row[0] % 20 == 0], corpus, 20
    )

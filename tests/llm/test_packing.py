import math
import os
import random
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.samples import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tillhouse.llm import queries
from tillhouse.llm.packing import (
    best_fit,
    bin_completion,
    get_sequence_count_and_bound,
    lower_bound,
    pack,
    assemble_sequences,
)
from tillhouse.llm.tokenizing import tokenize_documents
from tillhouse.runtime import create_literal_df


def optimal_bin_count(lengths: list[int], capacity: int) -> int:
    @cache
    def search(placed_mask: int, remaining_capacity: int) -> int:
        unplaced = [
            (1 << n, length)
            for n, length in enumerate(lengths)
            if not placed_mask >> n & 1
        ]
        bin_counts = (
            (
                search(placed_mask | bit, remaining_capacity - length)
                if length <= remaining_capacity
                else 1 + search(placed_mask | bit, capacity - length)
            )
            for bit, length in unplaced
        )
        return min(bin_counts, default=0)

    return search(0, 0)


def assert_gapless(rows: list, capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity, and return the number of sequences."""
    by_sequence = defaultdict(list)
    for row in rows:
        by_sequence[row.sequence_id].append((row.offset, row.length))
    for spans in map(sorted, by_sequence.values()):
        assert [offset for offset, _ in spans] == [
            0,
            *np.cumsum([length for _, length in spans])[:-1],
        ]
        assert sum(spans[-1]) <= capacity
    return len(by_sequence)


def test_bin_completion_is_optimal_on_small_inputs():
    rng, num_improved = random.Random(0), 0
    for _ in range(300):
        capacity = rng.choice((20, 31, 100))
        lengths = [
            rng.randint(capacity // 6, capacity * rng.choice((5, 5, 9)) // 10)
            for _ in range(9)
        ]
        bins = bin_completion(lengths, capacity)
        assert (
            sorted(sum(bins, ())) == sorted(lengths) and max(map(sum, bins)) <= capacity
        )
        assert (
            lower_bound(lengths, capacity)
            <= len(bins)
            == optimal_bin_count(lengths, capacity)
        )
        num_improved += len(bins) < len(best_fit(lengths, capacity))
    assert num_improved


def test_bin_completion_beats_best_fit_on_large_input_and_handles_low_step_limit():
    rng = random.Random(1)
    lengths = [rng.randint(400, 900) for _ in range(3000)]
    assert len(bin_completion(lengths, 2048)) < 0.97 * len(best_fit(lengths, 2048))
    step_limited_bins = bin_completion(lengths, 2048, max_steps=50)
    assert sorted(sum(step_limited_bins, ())) == sorted(lengths) and len(
        step_limited_bins
    ) <= len(best_fit(lengths, 2048))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_documents_round_trip_through_packed_sequences(spark, name):
    path = str(Path(os.environ["TOKENIZER_DIR"], name))
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    whitespace_cases = ["a  b \n\n c\n", " 's  <|endoftext|> it's\t   x ", "ends ", "x"]
    rng = random.Random(0)
    whitespace_cases += [
        "".join(rng.choices([*"ab'st.,!1 \n\té漢\xad\x85\u2003", "'ll", "  "], k=60))
        for _ in range(100)
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(whitespace_cases, 20)]
    packed_df = pack(
        tokenize_documents(documents(spark, rows, clashing=True), path, max_tokens=500),
        500,
        group_pieces=40,
    )

    chunks = packed_df.collect()
    expected = []
    for doc_id, text, *_ in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        boundaries = [0, *range(len(token_ids) % 500 or 500, len(token_ids) + 1, 500)]
        expected += [
            (doc_id, n, start, end - start, token_ids[start:end].tobytes())
            for n, (start, end) in enumerate(zip(boundaries, boundaries[1:]))
        ]
    assert Counter((*row[:4], bytes(row.ids)) for row in chunks) == Counter(expected)

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == assert_gapless(chunks, 500)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in chunks
    )


def test_exhausted_step_budget_is_reported_and_unlimited_search_is_optimal(spark):
    lengths_df = create_literal_df(
        spark, [(length,) for length in (12, 12, 7, 7, 7, 5, 25)], "length bigint"
    )
    lengths_df = lengths_df.union(
        create_literal_df(
            spark, [(length,) for length in (11, 11, 8, 8, 6, 6)], "length bigint"
        )
    )
    min_bins = optimal_bin_count([row.length for row in lengths_df.collect()], 25)
    limited_df, unlimited_df = (
        pack(lengths_df, 25, steps_per_piece=steps) for steps in (0, math.inf)
    )
    assert {row.is_optimal for row in limited_df.where("length < 25").collect()} == {
        False
    }
    assert all(row.is_optimal for row in unlimited_df.collect())
    assert (
        get_sequence_count_and_bound(limited_df, 25),
        get_sequence_count_and_bound(unlimited_df, 25),
    ) == ((min_bins + 1, min_bins), (min_bins, min_bins))


def test_handles_invalid_lengths_and_empty_input(spark):
    lengths_df = create_literal_df(
        spark, [(length,) for length in (None, 0, 11, 10, 5, 5, 5, 5)], "length bigint"
    )
    packed_df = pack(
        with_conflicting_columns(lengths_df.toDF("size"))
        .drop("length")
        .withColumnRenamed("size", "length"),
        10,
    )
    actual = packed_df.collect()
    assert {row.length for row in actual if row.sequence_id is None} == {None, 0, 11}
    assert (
        assert_gapless([row for row in actual if row.sequence_id is not None], 10) == 3
    )
    assert pack(tokenize_documents(documents(spark, []))).count() == 0


def test_corpus_packs_within_one_sequence_of_lower_bound(spark, shop):
    rows = queries.packed_pieces(spark, shop).collect()
    assert (
        assert_gapless(rows, 2048)
        <= lower_bound([row.length for row in rows], 2048) + 1
    )

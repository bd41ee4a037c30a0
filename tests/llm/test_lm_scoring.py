import math
import random
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text
from tillhouse.llm import lm_scoring, queries
from tillhouse.llm.lm_scoring import UNIGRAM_SCORES_SQL, fit, score_documents

HELD_OUT_PREDICATE = "doc_id % 5 = 0"


def reference_tokenize(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), "end"]


def reference_trigram_scores(rows: list[tuple], weights: np.ndarray) -> list[tuple]:
    """Compute trigram scores from in-memory n-gram counts using the given mixture weights."""

    def ngrams_per_token(text: str | None) -> list[list[tuple]]:
        padded = ["start", "start", *reference_tokenize(text)]
        return [
            [tuple(padded[end - n : end]) for n in (1, 2, 3)]
            for end in range(3, len(padded) + 1)
        ]

    def is_held_out(doc_id: int | None) -> bool:
        return doc_id is not None and doc_id % 5 == 0

    train_ngrams = [
        ngram
        for doc_id, text, *_ in rows
        if not is_held_out(doc_id)
        for ngrams in ngrams_per_token(text)
        for ngram in ngrams
    ]
    ngram_counts = Counter(train_ngrams)
    context_counts = Counter(ngram[:-1] for ngram in train_ngrams)
    total_tokens = context_counts[()]
    vocab_size = sum(len(ngram) == 1 for ngram in ngram_counts)

    def interpolated_probability(ngrams: list[tuple]) -> float:
        usable = [ngram for ngram in ngrams if context_counts[ngram[:-1]]]
        bucket = 64 * len(usable) + (
            context_counts[usable[-1][:-1]].bit_length() if len(usable) > 1 else 0
        )
        estimates = [
            1 / (vocab_size + 1),
            *(ngram_counts[ngram] / context_counts[ngram[:-1]] for ngram in usable),
        ]
        return sum(
            weight * estimate for weight, estimate in zip(weights[bucket], estimates)
        )

    expected = []
    for doc_id, text, *_ in rows:
        unigram_counts = [ngram_counts[ngrams[0]] for ngrams in ngrams_per_token(text)]
        base_score = sum(
            math.log10((count + 1) / (total_tokens + vocab_size + 1))
            for count in unigram_counts
        )
        score = sum(
            math.log10(interpolated_probability(ngrams))
            for ngrams in ngrams_per_token(text)
        )
        expected.append(
            (
                doc_id,
                is_held_out(doc_id),
                len(unigram_counts),
                sum(map(bool, unigram_counts)),
                total_tokens,
                base_score,
                score,
            )
        )
    return expected


@pytest.mark.parametrize("through_relays", [False, True])
def test_scores_match_reference_on_edge_cases_across_blocks(
    spark, monkeypatch, through_relays
):
    if through_relays:
        monkeypatch.setattr(lm_scoring, "TOKENS_PER_SHARD", 300)
        monkeypatch.setattr(lm_scoring, "MAX_FAN_OUT", 2)
        monkeypatch.setattr(lm_scoring, "_MAX_TASKS", 4)
    rows = [
        *EDGE_CASE_ROWS,
        *((n, generate_text(n % 30, 50).title()) for n in range(10, 70)),
    ]
    model = fit(
        documents(spark, rows, clashing=True),
        F.expr(HELD_OUT_PREDICATE),
        block_bytes=2000,
    )

    assert model.blocks.count() > 10 and np.allclose(model.weights.sum(axis=1), 1)
    assert_same_rows(
        collect_sorted_rows(model.scores().drop("perplexity")),
        reference_trigram_scores(rows, model.weights),
    )


def test_sort_distinguishes_hashes_differing_only_in_low_bits():
    hashes = np.array([2**63 + 1, 5, 2**63, 4, 5, 2**63 + 1, 4], np.uint64)
    order, is_first = lm_scoring._sort_and_mark_runs(hashes)
    assert order.tolist() == [3, 6, 1, 4, 2, 0, 5] and np.flatnonzero(
        is_first
    ).tolist() == [0, 2, 4, 5]


def test_mixture_weights_reflect_ngram_order_of_training_data(spark):
    rng = random.Random(0)

    def generate_markov_text(state: int = 0) -> str:
        return " ".join(
            f"w{(state := (state * 7 + rng.choice((1, 2))) % 41)}" for _ in range(200)
        )

    def fit_mean_weights(texts: list[str]) -> np.ndarray:
        weights = fit(
            documents(spark, enumerate(texts)), F.lit(False), order=2
        ).weights[128:]
        return weights[weights[:, 0] != weights[:, 1]].mean(axis=0)

    random_texts = [
        " ".join(f"w{rng.randrange(41)}" for _ in range(200)) for _ in range(40)
    ]
    assert fit_mean_weights([generate_markov_text() for _ in range(40)])[2] > 0.9
    assert fit_mean_weights(random_texts)[2] < 0.2


def test_empty_training_set_empty_input_and_invalid_order(spark):
    (row,) = score_documents(
        documents(spark, [(1, "a b")]), F.lit(True), order=1
    ).collect()
    assert tuple(row) == (1, True, 3, 0, 0, 0.0, 0.0, 1.0)
    assert score_documents(documents(spark, []), F.lit(None), order=1).count() == 0
    with pytest.raises(ValueError, match="order"):
        score_documents(documents(spark, []), F.lit(False), order=0)


def test_corpus_scores_match_sql_and_beat_unigram_baseline_on_held_out_set(spark, shop):
    scores = queries.language_model_scores(spark, shop).collect()
    held_out = [row for row in scores if zlib.crc32(str(row.doc_id).encode()) % 7 == 2]
    with duckdb.connect() as connection:
        held_out_ids = [row.doc_id for row in held_out]
        split_sql = f"SELECT *, doc_id IN {held_out_ids} AS held_out FROM '{shop}/documents.parquet'"
        connection.execute(f"CREATE VIEW documents AS {split_sql}")
        assert_same_rows(
            [row[:6] for row in scores],
            connection.execute(UNIGRAM_SCORES_SQL).fetchall(),
        )
    assert sum(row.score for row in held_out) > 0.95 * sum(
        row.base_score for row in held_out
    )

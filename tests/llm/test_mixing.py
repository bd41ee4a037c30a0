import itertools
import json
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import EDGE_CASE_ROWS, documents
from tests.spark_work import counted_rows
from tillhouse.llm import mixing, queries, raking
from tillhouse.llm.corpus import read_documents
from tillhouse.runtime import create_literal_df


def cells(spark, *rows: tuple):
    return create_literal_df(spark, rows, "source string, lang string, tokens bigint")


def expected_tokens_by_stratum(mix: mixing.Mix) -> dict:
    return {
        tuple(json.loads(row.cell)): row.tokens * row.probability
        for row in mix.cells.collect()
    }


def probabilities(mix: mixing.Mix) -> list[float]:
    return [row.probability for row in mix.cells.collect()]


def test_raking_matches_both_marginals_and_preserves_odds_ratio(spark):
    strata_df = cells(
        spark, ("a", "en", 800), ("a", "fr", 100), ("b", "en", 200), ("b", "fr", 100)
    )
    mix = mixing.calibrate(
        strata_df,
        F.col("tokens"),
        {"source": {"a": 1, "b": 1}, "lang": {"en": 1, "fr": 1}},
        budget=120,
    )
    # With equal marginals, an odds ratio of 4 puts twice as many tokens on the diagonal as off it.
    assert expected_tokens_by_stratum(mix) == pytest.approx(
        {("a", "en"): 40, ("a", "fr"): 20, ("b", "en"): 20, ("b", "fr"): 40}, rel=1e-4
    )


def test_raking_three_marginals_matches_reference(spark):
    tokens = np.random.default_rng(0).integers(100, 9000, (3, 3, 3))
    target_shares = {
        "source": [0.2, 0.3, 0.5],
        "lang": [0.6, 0.3, 0.1],
        "topic": [0.1, 0.1, 0.8],
    }
    expected = tokens.astype(float)
    for _, (axis, shares) in itertools.product(
        range(100), enumerate(target_shares.values())
    ):
        axis_view = np.moveaxis(expected, axis, -1)
        axis_view *= 200 * np.array(shares) / axis_view.sum(axis=(0, 1))

    rows = [(*map(str, stratum), int(size)) for stratum, size in np.ndenumerate(tokens)]
    strata_df = create_literal_df(
        spark, rows, "source string, lang string, topic string, tokens bigint"
    )
    targets = {
        column: dict(zip("012", shares)) for column, shares in target_shares.items()
    }
    actual = expected_tokens_by_stratum(
        mixing.calibrate(strata_df, F.col("tokens"), targets, budget=200)
    )
    assert actual == pytest.approx(
        {tuple(map(str, stratum)): size for stratum, size in np.ndenumerate(expected)},
        rel=1e-4,
    )


def test_conflicting_default_targets_are_reconciled(spark):
    rows = [(n, "word " * 99, "en", f"site{n}") for n in range(10)] + [
        (10, "mot " * 999, "fr", "journal")
    ]
    actual = mixing.draw_mix(documents(spark, rows)).collect()
    # In isolation, the source targets would sample English at 1.0 and French at 0.6,
    # while the language and topic targets would sample both at 0.8.
    assert actual[0].mix_error < mixing.MAX_ERROR
    assert {row.lang: row.probability for row in actual} == pytest.approx(
        {"en": 1, "fr": 2.2 / 2.6}, abs=0.002
    )


def test_no_budget_gives_largest_mix_without_oversampling(spark):
    strata_df = cells(
        spark, ("a", "en", 800), ("a", "fr", 100), ("b", "en", 200), ("b", "fr", 100)
    )
    mix = mixing.calibrate(
        strata_df,
        F.col("tokens"),
        {"source": {"a": 1, "b": 1}, "lang": {"en": 1, "fr": 1}},
    )
    assert max(probabilities(mix)) <= 1 and mix.error < 1e-3
    assert sum(expected_tokens_by_stratum(mix).values()) == pytest.approx(400, rel=0.02)


def test_values_without_a_target_and_targets_without_tokens(spark):
    strata_df = cells(
        spark, ("a", "en", 100), ("b", "en", 50), (None, "en", 30), ("c", "en", None)
    )
    mix = mixing.calibrate(
        strata_df,
        F.col("tokens"),
        {"source": {"a": 1, "absent": 5, "c": 1, mixing.OTHER: 0}},
    )
    assert expected_tokens_by_stratum(mix) == pytest.approx(
        {("a",): 100, ("c",): 0, (mixing.OTHER,): 0}
    )


def test_infeasible_targets_are_reported_in_mix_error(spark):
    strata_df = cells(spark, ("a", "en", 100), ("b", "fr", 100))
    mix = mixing.calibrate(
        strata_df,
        F.col("tokens"),
        {"source": {"a": 9, "b": 1}, "lang": {"en": 1, "fr": 1}},
    )
    assert (
        mix.error == pytest.approx(0.4)
        and 0 < min(probabilities(mix)) <= max(probabilities(mix)) <= 1
    )


def test_temperature_targets_cover_all_values_and_are_capped_at_available_tokens(spark):
    strata_df = cells(
        spark, ("a", "en", 9000), ("b", "en", 1000), ("c", "en", 1), (None, "en", 3)
    )
    targets = mixing.compute_temperature_targets(
        strata_df, F.col("tokens"), {"source": 0.0}, keep=0.5
    )
    assert dict(targets["source"].collect()) == pytest.approx(
        {"a": 3998, "b": 1000, "c": 1, mixing.OTHER: 3}
    )


def test_long_tail_sources_get_individual_targets(spark):
    large_sources = [(f"large{n}", "en", 1_000_000) for n in range(200)]
    strata_df = cells(
        spark, *large_sources, *((f"small{n}", "en", 1000) for n in range(10_000))
    )
    targets = mixing.compute_temperature_targets(
        strata_df, F.col("tokens"), {"source": 0.5, "lang": 0.7}
    )
    # Of the 168M tokens retained, the small sources contribute all of their 10M and the large sources 158M.
    expected = {(f"large{n}", "en"): 790_000 for n in range(200)} | {
        (f"small{n}", "en"): 1000 for n in range(10_000)
    }
    assert expected_tokens_by_stratum(
        mixing.calibrate(strata_df, F.col("tokens"), targets)
    ) == pytest.approx(expected)


def test_equal_sized_sources_have_equal_sampling_probability(spark):
    sizes = [99] * 150 + [0] * 300
    docs = documents(
        spark, [(n, "word " * size, "en", f"site{n}") for n, size in enumerate(sizes)]
    )
    actual = {row.doc_id: row.probability for row in mixing.draw_mix(docs).collect()}
    assert actual == pytest.approx(
        {n: 0.796 if size else 1 for n, size in enumerate(sizes)}
    )


@pytest.mark.parametrize("values_in_memory", [0, 100])
def test_distributed_raking_matches_in_memory_raking(
    spark, monkeypatch, values_in_memory
):
    strata_df = cells(
        spark,
        ("a", "en", 800),
        ("a", "fr", 100),
        ("b", "en", 100),
        ("b", "fr", 100),
        ("c", "en", 9),
    )
    targets = {"source": {"a": 3, "b": 1}, "lang": {"en": 3, "fr": 1}}
    # The two implementations agree at every iteration, so a few iterations are enough.
    monkeypatch.setattr(raking, "_RAKING_ROUNDS", 2)
    monkeypatch.setattr(raking, "_HALVINGS", 2)
    in_memory_mix = mixing.calibrate(strata_df, F.col("tokens"), targets, budget=620)
    monkeypatch.setattr(raking, "IN_MEMORY_CELLS", 0)
    monkeypatch.setattr(raking, "IN_MEMORY_VALUES", values_in_memory)
    distributed_mix = mixing.calibrate(strata_df, F.col("tokens"), targets, budget=620)
    assert expected_tokens_by_stratum(distributed_mix) == pytest.approx(
        expected_tokens_by_stratum(in_memory_mix), rel=1e-9
    )
    assert (
        distributed_mix.error == pytest.approx(in_memory_mix.error, abs=1e-9)
        and max(probabilities(distributed_mix)) <= 1
    )


def test_extra_distributed_raking_rounds_write_nothing_and_shuffle_only_marginals(
    spark, monkeypatch
):
    dimension_exprs = (
        "string(id % 20) AS source",
        "string(id div 20 % 20) AS lang",
        "string(id div 400) AS topic",
    )
    strata_df = spark.range(4000).selectExpr(
        *dimension_exprs, "1 + pmod(hash(id), 900) AS tokens"
    )
    targets = {
        column: {str(n): n + 1 for n in range(20)}
        for column in ("source", "lang", "topic")
    }

    def calibrate_with_metrics(rounds: int) -> tuple[mixing.Mix, Counter]:
        monkeypatch.setattr(raking, "_RAKING_ROUNDS", rounds)
        with counted_rows(spark) as row_counts:
            mix = mixing.calibrate(strata_df, F.col("tokens"), targets, budget=1000)
        return mix, row_counts

    in_memory_mix, _ = calibrate_with_metrics(2)
    monkeypatch.setattr(raking, "IN_MEMORY_CELLS", 0)
    (_, one_round_counts), (mix, two_round_counts) = calibrate_with_metrics(
        1
    ), calibrate_with_metrics(2)
    assert expected_tokens_by_stratum(mix) == pytest.approx(
        expected_tokens_by_stratum(in_memory_mix), rel=1e-9
    )
    assert (
        two_round_counts["written"] == one_round_counts["written"]
        and 0
        < two_round_counts["shuffled"] - one_round_counts["shuffled"]
        <= 3 * 4 * 50
    )


def test_keyword_topic_matches_whole_words_only(spark):
    texts = ["The LICENSE.", "tokens of courtesy", "server and court", None]
    topics = (
        documents(spark, enumerate(texts))
        .select(mixing.keyword_topic(), mixing.count_words())
        .collect()
    )
    assert list(map(tuple, topics)) == [
        ("law", 3),
        ("general", 4),
        ("software", 4),
        ("general", 1),
    ]


def test_exponent_of_one_preserves_custom_topic_shares(spark, shop):
    exponents = mixing.EXPONENTS | {"topic": 1.0}
    rows = mixing.draw_mix(
        read_documents(spark, shop), exponents, topic=mixing.keyword_topic()
    ).collect()
    tokens_before, tokens_after = np.array(
        [(row.n_tokens, row.n_tokens * row.probability) for row in rows]
    ).T
    is_law = [row.topic == "law" for row in rows]
    assert any(is_law)
    assert tokens_after[is_law].sum() / tokens_after.sum() == pytest.approx(
        tokens_before[is_law].sum() / tokens_before.sum(), abs=1e-3
    )


def test_handles_edge_case_rows(spark):
    docs = documents(spark, EDGE_CASE_ROWS, clashing=True)
    draws = mixing.draw_mix(docs).collect()
    assert len(draws) == len(EDGE_CASE_ROWS) and all(
        0 < row.probability <= 1 for row in draws
    )

    sampled_df = mixing.sample_mix(docs.repartition(3))
    sampled_keys = {(row.doc_id, row.text_hash) for row in draws if row.sampled}
    assert sampled_df.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in sampled_df.collect()) == Counter(
        doc_id for doc_id, _ in sampled_keys
    )
    assert mixing.sample_mix(documents(spark, [])).count() == 0


def test_corpus_is_rebalanced_and_sampled_at_expected_rate(spark, shop):
    rows = queries.source_mix(spark, shop).collect()

    def share(column: str, value: str, weight_fn) -> float:
        return sum(weight_fn(row) for row in rows if row[column] == value) / sum(
            map(weight_fn, rows)
        )

    tokens_before = lambda row: row.n_tokens
    tokens_after = lambda row: row.n_tokens * row.probability
    assert share("lang", "en", tokens_after) < share("lang", "en", tokens_before) - 0.03
    largest_topic = max(
        {row.topic for row in rows},
        key=lambda topic: share("topic", topic, tokens_before),
    )
    assert (
        share("topic", largest_topic, tokens_after) + 0.01
        < share("topic", largest_topic, tokens_before)
        < 0.5
    )
    assert rows[0].mix_error < mixing.MAX_ERROR
    assert sum(row.sampled for row in rows) == pytest.approx(
        sum(row.probability for row in rows), rel=0.06
    )

import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from tests.llm.samples import EDGE_CASE_ROWS, SYLLABLES, documents, generate_text
from tillhouse.llm import language_id, queries
from tillhouse.llm.corpus import read_documents

LABELLED_ROWS = [
    (n, generate_text(n, 300, lang), lang)
    for n, lang in enumerate([*SYLLABLES] * 10, 100)
]


@pytest.fixture(scope="module")
def model(spark):
    noisy_rows = [
        (1, f"{generate_text(1, 300, 'en')} {generate_text(2, 30, 'de')}", "en"),
        (2, None, "xx"),
        (3, "zzz", None),
    ]
    return language_id.train_language_filter(
        documents(spark, LABELLED_ROWS + noisy_rows, clashing=True)
    )


def predict_languages(spark, model, texts: list) -> list[tuple]:
    predictions_df = model.with_guess(documents(spark, enumerate(texts), clashing=True))
    return [
        tuple(prediction)
        for _, prediction in sorted(predictions_df.select("doc_id", "guess").collect())
    ]


def test_identifies_unseen_texts_case_insensitively(spark, model):
    predictions = predict_languages(
        spark, model, [generate_text(7, 12, lang).title() for lang in SYLLABLES]
    )
    assert model.languages == ("de", "en", "fr")
    assert [lang for lang, _ in predictions] == list(SYLLABLES) and all(
        score > 0.6 for _, score in predictions
    )


def test_prediction_uses_full_text(spark, model):
    ((lang, _),) = predict_languages(
        spark,
        model,
        [f"{generate_text(1, 100_000, 'fr')} {generate_text(2, 250_000, 'de')}"],
    )
    assert lang == "de"


def test_texts_without_letters_are_undetermined(spark, model):
    assert (
        predict_languages(spark, model, [None, "", " \n", "12 + 3 😀"])
        == [("und", 0.0)] * 4
    )
    assert predict_languages(spark, model, ["x"])[0][0] in model.languages


def test_scores_correct_for_false_positives_in_undersized_filter(spark, monkeypatch):
    monkeypatch.setattr(language_id, "_SLOTS_PER_NGRAM", 1)
    undersized_model = language_id.train_language_filter(
        documents(spark, LABELLED_ROWS), max_filter_bytes=4096
    )
    cyrillic_text = " ".join(
        chr(0x430 + n % 31) + chr(0x430 + n % 29) + chr(0x430 + n % 23)
        for n in range(3000)
    )
    (lang, score), (_, cyrillic_score) = predict_languages(
        spark, undersized_model, [generate_text(7, 200, "fr"), cyrillic_text]
    )
    assert undersized_model.false_positive_rates().min() > 0.3
    assert lang == "fr" and score > 0.7 and cyrillic_score < 0.1


def reference_ngrams(text: str) -> list[str]:
    normalized = " ".join(["", *re.findall(r"[^\W\d_]+", text.lower()), ""])
    return [
        normalized[start : start + size]
        for size in (3, 5)
        for start in range(len(normalized) - size + 1)
    ]


def test_oversized_filter_matches_exact_set_membership(spark, monkeypatch):
    counts = defaultdict(Counter)
    for _, text, lang in LABELLED_ROWS:
        counts[lang].update(reference_ngrams(text))
    totals = {lang: counts[lang].total() for lang in sorted(counts)}

    def is_in_profile(ngram: str, lang: str) -> bool:
        frequencies = {
            name: counts[name][ngram] / total for name, total in totals.items()
        }
        return frequencies[lang] >= 0.2 * max(frequencies.values()) > 0

    def reference_predict(text: str) -> tuple:
        ngrams = reference_ngrams(text)
        scores = {
            lang: sum(is_in_profile(ngram, lang) for ngram in ngrams) / len(ngrams)
            for lang in totals
        }
        return max(scores, key=scores.get), pytest.approx(
            max(scores.values()), abs=0.005
        )

    rng = random.Random(0)
    texts = [
        ", ".join(
            generate_text(rng.random(), rng.randint(5, 60), lang) for lang in SYLLABLES
        )
        for _ in range(40)
    ]
    monkeypatch.setattr(language_id, "_SLOTS_PER_NGRAM", 1024)
    oversized_model = language_id.train_language_filter(
        documents(spark, LABELLED_ROWS), max_filter_bytes=None
    )
    assert predict_languages(spark, oversized_model, texts) == list(
        map(reference_predict, texts)
    )


def test_high_cardinality_language_keeps_all_ngrams_without_misclassifying_others(
    spark,
):
    rng = random.Random(0)
    phrase = "今天天气很好我们去公园"
    noise = "".join(chr(0x4E00 + rng.randrange(5000)) for _ in range(400_000))
    docs = documents(
        spark, [*LABELLED_ROWS, (1, noise, "zh"), (2, f"{phrase} " * 9, "zh")]
    )
    sharded = language_id.train_language_filter(docs, max_filter_bytes=1 << 18)
    assert (
        sharded.n_slots > sharded.shard_slots == 1 << 18
        and sharded.false_positive_rates().max() < 0.015
    )

    languages = [*SYLLABLES] * 40
    predictions = predict_languages(
        spark,
        sharded,
        [
            *(generate_text(n, 4, lang) for n, lang in enumerate(languages)),
            phrase,
            noise,
        ],
    )
    assert [lang for lang, _ in predictions] == [
        *languages,
        "zh",
        "zh",
    ] and predictions[-1][1] == 1


def test_sharding_does_not_affect_predictions(spark):
    greek_rows = [
        (n, f"{chr(0x3B1 + n) * 5} {chr(0x3B1 + n) * 2}", f"l{n:02}") for n in range(9)
    ]
    chinese_text = "".join(chr(0x4E00 + n * n % 4999 + n % 7) for n in range(9000))
    docs = documents(spark, [*LABELLED_ROWS, *greek_rows, (50, chinese_text, "zh")])
    unsharded, sharded = (
        language_id.train_language_filter(docs, max_filter_bytes=size)
        for size in (None, 1)
    )
    assert isinstance(sharded, language_id.ShardedFilter)

    duplicates = [generate_text(3, 30, "fr")] * 40
    texts = [
        *(row[1] for row in EDGE_CASE_ROWS + greek_rows),
        *duplicates,
        chinese_text[:50],
        generate_text(5, 250_000, "de"),
    ]
    assert predict_languages(spark, sharded, texts) == predict_languages(
        spark, unsharded, texts
    )
    assert predict_languages(spark, sharded, []) == []


def test_sharding_does_not_affect_cross_validated_filtering(spark, monkeypatch):
    monkeypatch.setattr(language_id, "_SLOTS_PER_NGRAM", 128)
    # The last text is synthetic gibberish.
    docs = documents(
        spark,
        [*LABELLED_ROWS, *EDGE_CASE_ROWS, (302, "qxjv zkqp vvxq jjzk pqzx", "fr")],
        clashing=True,
    )
    unsharded_df, sharded_df = (
        language_id.filter_cross_validated(docs, max_filter_bytes=size)
        for size in (None, 1)
    )
    row_counts = Counter(sharded_df.collect())
    assert sharded_df.dtypes == docs.dtypes and row_counts == Counter(
        unsharded_df.collect()
    )
    assert (
        302
        not in {row.doc_id for row in row_counts}
        >= {row[0] for row in LABELLED_ROWS}
    )


def test_ties_are_broken_alphabetically_by_language(spark):
    tied_model = language_id.train_language_filter(
        documents(spark, [(1, "same words", "nn"), (2, "same words", "nb")])
    )
    assert predict_languages(spark, tied_model, ["same words"]) == [("nb", 1.0)]


def test_supports_more_than_eight_languages(spark):
    texts = [f"{chr(0x3B1 + n) * 5} {chr(0x3B1 + n) * 2}" for n in range(11)]
    multilingual_model = language_id.train_language_filter(
        documents(spark, [(n, text, f"l{n:02}") for n, text in enumerate(texts)])
    )
    assert [
        lang for lang, _ in predict_languages(spark, multilingual_model, texts)
    ] == [f"l{n:02}" for n in range(11)]


def test_filter_identified_handles_edge_case_rows(spark, model):
    docs = documents(spark, EDGE_CASE_ROWS[:-1], clashing=True)
    filtered_df = language_id.filter_identified(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert [(row.doc_id, row.lang) for row in filtered_df.collect()] == [
        (doc_id, "en") for doc_id in (4, 6, 6, None, None)
    ]


def test_handles_empty_training_set_and_empty_input(spark):
    empty_model = language_id.train_language_filter(documents(spark, []))
    assert (
        predict_languages(spark, empty_model, ["text"]) == [("und", 0.0)]
        and predict_languages(spark, empty_model, []) == []
    )
    assert (
        language_id.filter_identified(
            documents(spark, [(1, "text"), (2, "42"), (3, None)]), empty_model
        ).count()
        == 1
    )


def test_held_out_accuracy(spark, shop):
    rows = (
        queries.languages(spark, shop)
        .join(read_documents(spark, shop), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0

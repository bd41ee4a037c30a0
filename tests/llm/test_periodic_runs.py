import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text
from tests.spark_work import counted_rows
from tillhouse.llm.corpus import read_documents
from tillhouse.llm.periodic_runs import (
    collapse_runs,
    merge_fragments,
    build_tiles,
    z_function,
)
from tillhouse.llm.queries import run_report
from tillhouse.operators import key_filter
from tillhouse.runtime import create_literal_df


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_runs(
    words: list[str], min_length: int = 12
) -> list[tuple[int, int, int]]:
    """Find periodic runs by comparing the words at every shift, keeping the smallest period for each span."""
    word_ids = {word: index for index, word in enumerate(words)}
    encoded = np.array([word_ids[word] for word in words], np.int32)
    period_by_span = {}
    for period in range(1, len(words) // 2 + 1):
        boundaries = np.flatnonzero(
            np.diff(encoded[period:] == encoded[:-period], prepend=False, append=False)
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        for i in np.flatnonzero(lengths >= max(min_length, 2 * period)):
            period_by_span.setdefault((int(starts[i]), int(lengths[i])), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_collapse_runs(words: list[str], runs: list[tuple]) -> str:
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return " ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )


def reference_report(words: list[str]) -> tuple:
    runs = reference_runs(words)
    longest_run = max(runs, key=lambda run: run[1], default=None)
    texts = "".join(
        ",".join(map(str, run)) + "\n" for run in runs
    ), reference_collapse_runs(words, runs)
    metrics = (
        (*longest_run, 1000 * longest_run[1] // longest_run[2]) if runs else (None,) * 4
    )
    return (
        len(runs),
        *metrics,
        *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
    )


def assert_matches_brute_force(docs, min_length: int = 12, **layout) -> None:
    expected = []
    for row in docs.collect():
        runs = reference_runs(words := reference_tokenize(row.text), min_length)
        expected.append((row.doc_id, tuple(runs), reference_collapse_runs(words, runs)))
    actual = collapse_runs(docs, min_length, **layout).collect()
    assert Counter(
        (row.doc_id, tuple(map(tuple, row.runs)), row.text) for row in actual
    ) == Counter(expected)


def repetitive(seed: int) -> str:
    """Generate synthetic text with nested repeats and random noise from a small vocabulary."""
    rng, words = random.Random(seed), []
    alphabet = "abcdefgh"[: rng.choice((2, 2, 3, 8))]
    while len(words) < 400:
        unit = (
            words[-rng.randint(1, 90) :]
            if rng.random() < 0.5
            else rng.choices(alphabet, k=rng.randint(1, 20))
        )
        words += (unit * 5)[: rng.randint(0, 5 * len(unit))] + rng.choices(
            alphabet, k=rng.randint(0, 2)
        )
    return " ".join(words[: rng.randint(1, len(words))])


def fibonacci_text(steps: int) -> str:
    previous, current = "b", "a"
    for _ in range(steps):
        previous, current = current, f"{current} {previous}"
    return current


def test_collapses_repeated_phrase(spark):
    text = "Buy now:\n" + "cheap  cheap\tpills " * 5 + "cheap today"
    (row,) = collapse_runs(documents(spark, [(1, text)])).collect()
    assert list(map(tuple, row.runs)) == [(2, 16, 3)]
    assert row.text == "Buy now: cheap cheap pills today"


def test_z_function():
    assert z_function(list("aabxaab")) == [7, 1, 0, 0, 3, 1, 0] and z_function([]) == []


@pytest.mark.parametrize(
    ("min_length", "layout"),
    [
        (12, {}),
        (12, {"tile_words": 1, "spread_bytes": 300}),
        (1, {"tile_words": 7}),
        (41, {"tile_words": 16}),
    ],
)
def test_finds_nested_and_overlapping_runs_regardless_of_tiling(
    spark, min_length, layout
):
    edge_cases = [
        "x " * 11,
        "x " * 12,
        "x " * 700,
        "x y " * 6,
        "a b c d e f g " * 2,
        "x " * 40 + "y " + "x " * 40,
    ]
    texts = [*map(repetitive, range(150)), fibonacci_text(14), *edge_cases]
    assert_matches_brute_force(documents(spark, enumerate(texts)), min_length, **layout)


def test_tiles_overlap_and_grow_with_period_range(spark):
    docs = create_literal_df(
        spark, [("d", generate_text(1, 1000))], "document string, text string"
    )
    tiles = build_tiles(docs, tile_words=100).collect()
    expected_tile_counts = dict.fromkeys((1, 2, 4, 8, 16), 10) | {
        32: 8,
        64: 4,
        128: 2,
        256: 1,
    }
    assert Counter(tile.lowest_period for tile in tiles) == expected_tile_counts
    (tile,) = (
        tile for tile in tiles if (tile.lowest_period, tile.first_owned) == (16, 300)
    )
    assert (tile.first_held, len(tile.words) // 4) == (284, 164)


def test_fragments_merge_only_when_overlapping_by_a_full_period(spark):
    fragments = [
        ("d", 3, 0, 9),
        ("d", 3, 6, 15),
        ("d", 3, 6, 15),
        ("d", 3, 13, 30),
        ("d", 4, 0, 11),
        ("e", 3, 9, 20),
    ]
    runs_df = merge_fragments(
        create_literal_df(
            spark, fragments, "document string, period bigint, start bigint, end bigint"
        )
    )
    assert sorted(map(tuple, runs_df.collect())) == [("d", 3, 0, 15), ("d", 3, 13, 30)]


def test_large_document_with_very_long_and_single_word_periods(spark):
    unit = " ".join(f"w{i}" for i in range(100_000))
    (row,) = collapse_runs(
        documents(spark, [(1, f"{unit} {unit} {'x ' * 30_000}")])
    ).collect()
    assert list(map(tuple, row.runs)) == [(0, 200_000, 100_000), (200_000, 30_000, 1)]
    assert row.text == f"{unit} x"


def test_handles_edge_case_rows(spark):
    repetitive_rows = [(7, "é 😀 x " * 9)] * 2 + [
        (7, "b " * 20),
        (None, "c\x0bC\x0c" * 8),
        (None, "d\x1cd\x85 " * 13),
    ]
    assert_matches_brute_force(
        documents(spark, [*EDGE_CASE_ROWS, *repetitive_rows], clashing=True)
    )
    assert run_report(collapse_runs(documents(spark, []))).collect() == []


def generate_texts_with_repeats(count: int, loops: int) -> list[tuple]:
    """Generate synthetic (doc_id, text) rows, the first ``loops`` of which end in a periodic run."""
    return [
        (
            doc_id,
            generate_text(doc_id, 30)
            + "\n"
            + "buy now " * (8 if doc_id < loops else 1),
        )
        for doc_id in range(count)
    ]


def test_texts_without_runs_are_not_shuffled(spark, as_if_large):
    with counted_rows(spark) as row_counts:
        assert_matches_brute_force(
            documents(spark, generate_texts_with_repeats(2000, loops=10))
        )
    assert 0 < row_counts["shuffled"] <= 100


def test_key_filter_false_positives_are_not_collapsed(spark, monkeypatch):
    monkeypatch.setattr(key_filter, "WORDS", 2)
    rows = generate_texts_with_repeats(300, loops=60)
    null_id_rows = [(None, text) for _, text in rows[50:70]]
    assert_matches_brute_force(
        documents(spark, [*rows, *rows[50:70], *null_id_rows, (0, None), (1, "")])
    )


def test_corpus_run_report_matches_reference(spark, shop):
    docs = read_documents(spark, shop).unionByName(
        documents(spark, [(-n, repetitive(n)) for n in range(1, 30)])
    )
    expected = [
        (row.doc_id, *reference_report(reference_tokenize(row.text)))
        for row in docs.collect()
    ]
    assert sorted(map(tuple, run_report(collapse_runs(docs)).collect())) == sorted(
        expected
    )

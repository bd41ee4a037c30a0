import random

import pytest

from tests.llm.samples import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_text
from tillhouse.llm.piecewise_hashing import (
    fingerprint,
    fingerprint_similarity,
    piecewise_hash,
)
from tillhouse.runtime import create_literal_df

TEXT = generate_text(1, 900)


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def reference_similarity(left: str, right: str) -> float:
    def parse_signatures(fingerprint: str) -> dict[int, str]:
        size, fine, coarse = fingerprint.split(":")
        return {int(size): fine, 2 * int(size): coarse}

    a = parse_signatures(left)
    b = parse_signatures(right)
    similarities = (
        1 - edit_distance(a[size], b[size]) / max(len(a[size]), len(b[size]), 1)
        for size in a.keys() & b.keys()
    )
    return max(similarities, default=0.0)


def compute_similarities(spark, pairs: list[tuple]) -> list[tuple]:
    fingerprints_df = create_literal_df(spark, pairs, "a string, b string").select(
        *(fingerprint(column).alias(column) for column in "ab")
    )
    return list(
        map(
            tuple,
            fingerprints_df.withColumn(
                "likeness", fingerprint_similarity("a", "b")
            ).collect(),
        )
    )


def test_similarity_reflects_content_overlap_and_matches_reference(spark):
    quarter = len(TEXT) // 4
    cases = {
        "equal": (TEXT, 1, 1),
        "word put in front": (f"word {TEXT}", 0.9, 1),
        "last quarter replaced": (
            TEXT[:-quarter] + generate_text(2, 900)[:quarter],
            0.6,
            0.9,
        ),
        "twice as long": (f"{TEXT} {generate_text(3, 900)}", 0.3, 0.7),
        "unrelated": (generate_text(4, 900), 0, 0.25),
        "no common block size": (TEXT[:100], 0, 0),
    }
    actual = compute_similarities(
        spark, [(TEXT, variant) for variant, _, _ in cases.values()]
    )
    for (name, (_, min_score, max_score)), (left, right, score) in zip(
        cases.items(), actual
    ):
        assert min_score <= score <= max_score, name
        assert score == pytest.approx(reference_similarity(left, right))


@pytest.mark.parametrize(
    "text",
    [LONG_TEXT, "a" * 500_000, "ab! " * 100_000],
    ids=["prose", "constant", "periodic"],
)
def test_signature_has_bounded_length_and_covers_entire_text(text):
    data = text.encode()
    assert 8 <= len(piecewise_hash(data).split(":")[1]) <= 400
    assert piecewise_hash(
        data[:-20_000] + random.Random(0).randbytes(20_000)
    ) != piecewise_hash(data)


def test_handles_edge_case_rows(spark):
    actual = (
        documents(spark, EDGE_CASE_ROWS, clashing=True)
        .withColumn("fingerprint", fingerprint("text"))
        .collect()
    )
    assert [row.fingerprint for row in actual] == [
        piecewise_hash((row[1] or "").encode()) for row in EDGE_CASE_ROWS
    ]
    assert compute_similarities(spark, [(None, ""), ("", "text")])[0] == (
        "2::",
        "2::",
        1.0,
    )
    assert documents(spark, []).select(fingerprint("text")).count() == 0

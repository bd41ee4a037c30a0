"""Small synthetic corpora for testing the text operators."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.runtime import create_literal_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PAGES_SCHEMA = "page_id bigint, url string, html string"

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMNS = (
    "key row repeat kept keep_id fingerprint score guess topic probability sampled cell draw spans length"
    " number offset sequence_id content original text_hash"
).split()

SYLLABLES = {
    "en": "th er ing wh ou ly sh ea nd st".split(),
    "fr": "eau é oi aux ier ç è que ment ê".split(),
    "de": "sch ung ß ü keit tz pf ö lich ä".split(),
}


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], clashing: bool = False
) -> DataFrame:
    """Build a multi-partition DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    rows_with_defaults = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    docs = create_literal_df(
        spark,
        [(*row, len(row[1] or "")) for row in rows_with_defaults],
        DOCUMENTS_SCHEMA,
    )
    return with_conflicting_columns(docs) if clashing else docs


def make_pages_df(
    spark: SparkSession, rows: Iterable[tuple], clashing: bool = False
) -> DataFrame:
    pages_df = create_literal_df(spark, list(rows), PAGES_SCHEMA)
    return (
        with_conflicting_columns(pages_df, "text", "n_chars") if clashing else pages_df
    )


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.selectExpr(
        "*",
        *(f"'extra' AS `{name}`" for name in (*CONFLICTING_COLUMNS, *extra_columns)),
    )


LONG_TEXT = generate_text(99, 60_000)

# Covers null, empty, blank and very long texts, non-Latin scripts, a duplicate row, and null ids and labels.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, LONG_TEXT),
    (5, "Ünï ÇODE 😀 漢字 x y"),
    (6, generate_text(6, 40)),
    (6, generate_text(6, 40)),
    (None, generate_text(7, 40)),
    (None, generate_text(8, 40), None, None),
    (-(2**63), "one"),
]


def make_vectors_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of ids and integer vectors, plus columns whose names collide with the vector operators'."""
    vectors_df = create_literal_df(
        spark, list(rows), "vec_id bigint, vector array<bigint>"
    )
    return with_conflicting_columns(
        vectors_df,
        *"tile block shard hits rank query_id planes cluster distance".split(),
    )


def random_vectors(
    count: int, dimensions: int, bound: int, seed: int = 0
) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (vec_id, [rng.randint(-bound - 1, bound) for _ in range(dimensions)])
        for vec_id in range(count)
    ]

import math
import random
import string
from collections import Counter

import pytest
import xxhash

from tests.llm.samples import EDGE_CASE_ROWS, SYLLABLES, documents, generate_text
from tillhouse.llm import topics
from tillhouse.runtime import materialize


def generate_topic_text(seed: int, lang: str, topic_id: int) -> str:
    """Generate synthetic text with a quarter of its words drawn from a topic-specific vocabulary."""
    vocabulary = [
        "".join(random.Random(f"{topic_id} {n}").choices(string.ascii_lowercase, k=7))
        for n in range(25)
    ]
    return f"{generate_text(seed, 150, lang)} {' '.join(random.Random(seed).choices(vocabulary, k=50))}"


def collect_topics(docs, num_topics: int = topics.NUM_TOPICS) -> list:
    return topics.with_topics(
        materialize(docs.withColumn("terms", topics.term_vector())), num_topics
    ).collect()


def plain_vector(text: str | None) -> list[float] | None:
    words = (
        word.decode().lower().strip(string.punctuation)
        for word in (text or "").encode().split()
    )
    vector = [0.0] * topics.DIMENSIONS
    for term, count in Counter(
        word for word in words if word.isalpha() and len(word) >= 4
    ).items():
        term_hash = xxhash.xxh32_intdigest(term.encode())
        vector[term_hash % topics.DIMENSIONS] += (1 + math.log(count)) * (
            -1 if term_hash >> 31 else 1
        )
    return (
        [60 * weight / math.hypot(*vector) for weight in vector]
        if any(vector)
        else None
    )


def test_term_vectors_match_reference(spark):
    texts = [
        *(row[1] for row in EDGE_CASE_ROWS),
        "Word, WORD word! (words) 1234 a-b-c",
        "no to be",
    ]
    actual = documents(spark, enumerate(texts)).select(topics.term_vector()).collect()
    for (vector,), expected in zip(actual, map(plain_vector, texts), strict=True):
        assert vector == (expected and pytest.approx(expected, abs=0.5001))


def test_clusters_by_topic_not_language_regardless_of_partitioning(spark):
    rows = [
        (n, generate_topic_text(n, lang, n % 4), lang)
        for n, lang in enumerate([*SYLLABLES] * 80)
    ]
    topic_by_id = {
        row.doc_id: row.topic for row in collect_topics(documents(spark, rows))
    }

    def purity(label_fn) -> float:
        labels_per_cluster = (
            [label_fn(n) for n in topic_by_id if topic_by_id[n] == topic]
            for topic in set(topic_by_id.values())
        )
        return sum(
            max(Counter(labels).values()) for labels in labels_per_cluster
        ) / len(topic_by_id)

    assert purity(lambda n: n % 4) >= 0.95 and purity(lambda n: rows[n][2]) < 0.6
    assert {
        row.doc_id: row.topic
        for row in collect_topics(documents(spark, rows[::-1]).repartition(7))
    } == topic_by_id


def test_handles_edge_case_rows(spark):
    actual = collect_topics(documents(spark, EDGE_CASE_ROWS, clashing=True))
    assert len(actual) == len(EDGE_CASE_ROWS) and {row.row for row in actual} == {
        "extra"
    }
    assert all(
        (row.topic is None) == (plain_vector(row.text) is None) for row in actual
    )
    assert len({row.topic for row in actual if row.doc_id == 6}) == 1
    assert [
        row.topic for row in collect_topics(documents(spark, EDGE_CASE_ROWS[:3]))
    ] == [None] * 3
    assert collect_topics(documents(spark, [])) == []

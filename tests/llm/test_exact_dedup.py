import hashlib
import re
from collections import Counter, defaultdict

import duckdb
import pytest

from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text
from tillhouse.llm import queries
from tillhouse.llm.exact_dedup import (
    DUPLICATE_GROUPS_SQL,
    build_index,
    deduplicate,
    find_duplicates,
)

# A third of the rows are duplicates of one text, differing only in whitespace.
SKEWED_ROWS = [
    (n, "hot" + " \n\t"[n % 3] * (1 + n % 2) + "text " * 9) for n in range(100, 200)
]
SKEWED_ROWS += [(n, generate_text(n % 150, 12)) for n in range(200, 400)]


def reference_dedup(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    expected = []
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected += [
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        ]
    return expected


@pytest.mark.parametrize("key_bits", [62, 2])
def test_duplicate_groups_match_reference_despite_hash_collisions(spark, key_bits):
    rows = [
        *EDGE_CASE_ROWS[:3],
        *EDGE_CASE_ROWS[4:],
        *SKEWED_ROWS,
        (None, "one"),
        (7, " one"),
        (8, "One"),
    ]
    result_df = find_duplicates(
        documents(spark, rows, clashing=True), key_bits=key_bits
    )
    assert_same_rows(
        collect_sorted_rows(result_df.drop("text_hash")), reference_dedup(rows)
    )


def test_index_doubles_hash_directory_and_distributes_hot_key(spark):
    index = build_index(documents(spark, SKEWED_ROWS))
    slots = index.directory.collect()
    entries = index.entries.collect()

    assert index.depth > 2 and sorted(slot.slot for slot in slots) == list(
        range(2**index.depth)
    )
    slots_per_bucket = Counter((slot.bucket, slot.local_depth) for slot in slots)
    assert all(
        count == 2 ** (index.depth - depth)
        for (_, depth), count in slots_per_bucket.items()
    )
    assert len({entry.owner for entry in entries if entry.doc_id < 200}) == 4


def test_deduplicate_removes_duplicates_and_preserves_all_columns(spark):
    docs = documents(spark, EDGE_CASE_ROWS, clashing=True)
    deduplicated_df = deduplicate(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_same_rows(
        collect_sorted_rows(deduplicated_df),
        [row for row in set(collect_sorted_rows(docs)) if row[0] != 2],
    )


def test_handles_empty_input(spark):
    assert deduplicate(documents(spark, [])).count() == 0


def test_exact_copies_query_matches_duckdb_without_python_udfs(spark, shop):
    result_df = queries.exact_copies(spark, shop)
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW documents AS FROM '{shop}/documents.parquet'")
        assert_same_rows(
            collect_sorted_rows(result_df),
            connection.execute(DUPLICATE_GROUPS_SQL).fetchall(),
        )
    assert not re.search(
        "Python|Pandas|Arrow", result_df._jdf.queryExecution().executedPlan().toString()
    )

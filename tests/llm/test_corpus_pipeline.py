import pytest

import corpus_pipeline
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text
from tillhouse.runtime import materialize

CLEAN_DOCS = [
    (n, generate_text(n, 400, lang), lang, f"site{n % 4}")
    for n, lang in enumerate(["en", "en", "fr", "de"] * 12, 100)
]
# Synthetic duplicates of clean documents, and texts in none of the training languages.
DIRTY_DOCS = [
    (200, CLEAN_DOCS[0][1].replace(" ", " \n")),
    (201, CLEAN_DOCS[1][1].upper()),
    (202, "1234 5678 !!!"),
    (203, "это не один из известных языков", None),
]


def test_each_stage_drops_only_expected_rows(spark):
    docs = documents(
        spark,
        [*EDGE_CASE_ROWS[:4], *EDGE_CASE_ROWS[5:-1], *CLEAN_DOCS, *DIRTY_DOCS],
        clashing=True,
    )
    ids = [[row.doc_id for row in docs.collect()]]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, "unused"))
        assert output_df.dtypes == docs.dtypes
        ids.append([row.doc_id for row in output_df.collect()])
        docs = output_df

    dropped_ids = [set(before) - set(after) for before, after in zip(ids, ids[1:])]
    assert dropped_ids[:3] == [{1, 2, 3, 202, 203}, {200}, {201}]
    assert (ids[1].count(6), ids[2].count(6), ids[3].count(None)) == (2, 1, 2)
    assert ids[4] and set(ids[4]) <= set(ids[3])

    chunks = corpus_pipeline.STAGES[-1][1](spark, docs, "unused").collect()
    assert sum(row.piece == 0 for row in chunks) == len(ids[4]) and {
        row.doc_id for row in chunks
    } == set(ids[4])


def test_language_id_avoids_label_leakage(spark):
    # Synthetic cases: a mislabelled text and its duplicate, gibberish, and low-resource languages.
    russian = "это не один из известных языков"
    greek = "αυτό είναι ένα ελληνικό κείμενο"
    mislabelled_rows = [
        (300, russian, "en"),
        (301, f" {russian.upper()}", "en"),
        (302, "qxjv zkqp vvxq jjzk pqzx", "fr"),
    ]
    chinese_rows = [
        (305, "今天天气很好", "zh"),
        (306, "我们明天去图书馆看书", "zh"),
        (307, "这家餐厅的菜非常好吃", "zh"),
    ]
    docs = documents(
        spark,
        [
            *CLEAN_DOCS,
            *mislabelled_rows,
            *chinese_rows,
            (303, greek, "el"),
            (304, generate_text(1, 40, "de"), None),
        ],
    )
    actual_labels = {
        row.doc_id: row.lang
        for row in corpus_pipeline.identify_languages(spark, docs, "unused").collect()
    }
    clean_labels = {doc_id: lang for doc_id, _, lang, _ in CLEAN_DOCS}
    assert actual_labels == clean_labels | {
        303: "el",
        304: "de",
        305: "zh",
        306: "zh",
        307: "zh",
    }


@pytest.mark.parametrize("rows", [[], CLEAN_DOCS], ids=["no rows", "clean rows"])
def test_pipeline_end_to_end(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    chunks = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len(rows) / 2 <= len({row.doc_id for row in chunks}) <= 0.95 * len(rows)
    assert all(
        row.offset + row.length <= 2048 and len(row.ids) == 4 * row.length
        for row in chunks
    )

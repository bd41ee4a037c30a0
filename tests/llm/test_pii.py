"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import EDGE_CASE_ROWS, documents
from tillhouse.llm import pii, queries
from tillhouse.llm.boosting import fit_boosted_trees, platt_scale, sigmoid
from tillhouse.llm.corpus import read_documents
from tillhouse.llm.pii_candidates import BASE_GENERATORS, LOOSE_GENERATORS, find_matches
from tillhouse.llm.pii_examples import generate_synthetic_examples


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def passes_luhn(number: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10)) for i, digit in enumerate(number[::-1])
        )
        % 10
        == 0
    )


STRICT_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_pii_report(text: str | None) -> tuple:
    spans = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, is_valid)) in enumerate(STRICT_PII_RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    serialized = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)
    )
    return (
        *(sum(span[2] == kind for span in spans) for kind in STRICT_PII_RULES),
        hashlib.sha256(serialized.encode()).hexdigest(),
    )


@pytest.fixture(scope="module")
def model(spark):
    return pii.train_default_model(spark)


def test_strict_formats_match_reference_on_edge_cases_and_fuzzed_text(spark, model):
    rng = random.Random(0)
    fragments = [
        *"@@..  -+(_😀\n",
        "a",
        "b.c",
        "1",
        "25",
        "0256",
        "1.2.3.4",
        "4111111111111111",
        "+1 555 0100 234",
    ]
    fuzzed_texts = ["".join(rng.choices(fragments, k=30)) for _ in range(300)]
    pathological_texts = [
        "a@b.c_d@e.f",
        "1" * 50_000,
        "a@" + "b." * 30_000 + "c",
        "é 1.2.3.4, x@y.zz " * 700,
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(fuzzed_texts + pathological_texts, 10)]

    report = queries.span_report(
        pii.with_spans(documents(spark, rows, clashing=True), model)
    ).collect()
    assert [row[:6] for row in report] == [
        (doc_id, *reference_pii_report(text)) for doc_id, text, *_ in rows
    ]
    assert queries.span_report(pii.with_spans(documents(spark, []), model)).count() == 0


def test_detection_uses_context_and_redaction_merges_overlapping_spans(spark, model):
    cases = {
        "😀 call 4155550134 today": "😀 call <PHONE> today",
        "order 4155550134 shipped": None,
        "write to jane [at] example [dot] org.": "write to <EMAIL>.",
        "or (415) 555-0134, SSN 219-09-9999": "or <PHONE>, SSN <NATIONAL_ID>",
        "+1 (314) 555-6532 4111111111111111 both": "<PHONE> <CARD> both",
        "db password=3f9a0c77b1e2d4a586 set": "db password=<SECRET> set",
        "mail 1.2.3.4@example.com now": "mail <EMAIL> now",
        "on 2021-03-15 at 12:30:45, ISBN 978-3-161-48410-0, version 2.0.": None,
        "": None,
        None: None,
    }
    spans_df = pii.with_spans(documents(spark, enumerate(cases)), model)
    redacted = [
        row[0]
        for row in spans_df.select(pii.redact(F.col("text"), F.col("spans"))).collect()
    ]
    assert redacted == [expected or text for text, expected in cases.items()]


def test_held_out_precision_and_recall(spark, model):
    examples_df = generate_synthetic_examples(spark, 1500, seed=1).withColumnRenamed(
        "spans", "truth"
    )
    rows = pii.with_spans(examples_df, model).collect()
    is_true_positive = [
        any(span.kind == row.truth[0].kind for span in row.spans)
        for row in rows
        if row.truth
    ]
    is_true_negative = [
        all(span.base for span in row.spans) for row in rows if not row.truth
    ]
    assert np.mean(is_true_positive) > 0.9 and np.mean(is_true_negative) > 0.95


def test_prefilter_does_not_drop_candidates(spark):
    obfuscated_emails = [
        f"email jane{at}example.com today" for at in (" at ", " At ", "[aT]", "{AT}")
    ]
    texts_df = (
        generate_synthetic_examples(spark, 300)
        .select("text")
        .union(documents(spark, enumerate(obfuscated_emails)).select("text"))
    )
    generators = (*BASE_GENERATORS, *LOOSE_GENERATORS)
    unfiltered_generators = tuple(
        generator._replace(signs=("",)) for generator in generators
    )
    rows = texts_df.select(
        *(
            find_matches(F.col("text"), variant)
            for variant in (generators, unfiltered_generators)
        )
    ).collect()
    assert all(prefiltered == unfiltered for prefiltered, unfiltered in rows) and all(
        row[0] for row in rows[-4:]
    )


def test_classifies_hand_written_sentences(spark, model):
    pii_texts = [
        "Ring me on 07700 900123 after six.",
        "If it still fails, the password is hunter2!",
        "Her mobile, should you need it, is (202) 555-0147.",
        "Questions go to sam (at) example (dot) net please",
        "export API_TOKEN=9f8e7d6c5b4a39281706f5e4d3c2b1a0",
        "Please wire it to GB33 BUKB 2020 1555 5555 55 by Friday.",
        "He gave 078-05-1120 as his SSN.",
        "The request came from 2001:db8:85a3::8a2e:370:7334 last night.",
        "Charge my Visa 4012.8888.8888.1881, thanks",
        "Tel. 030 5550 1234, Mo-Fr",
    ]
    non_pii_texts = [
        "The key: understanding the problem",
        "primary key: customer_id",
        "token = tokenizer(text)",
        "The key is patience, she said.",
        "Between 1914-1918 some 8,500,000 soldiers died.",
        "We met at noon.Then we left.",
        "Fixed in commit 4e1243bd22c66e76c2ba9eddc1f91394e57f9f83.",
        "Invoice 20240117 is due on 17.02.2024 at 09:30:00.",
        "Pi is about 3.14159265358.",
        "See https://example.org/docs/12 for more.",
    ]
    rows = pii.with_spans(
        documents(spark, enumerate(pii_texts + non_pii_texts)), model
    ).collect()
    misclassified = [
        row.text for row in rows if bool(row.spans) != (row.text in pii_texts)
    ]
    assert len(misclassified) <= 1, misclassified


def test_untrained_model_detects_only_strict_formats(spark):
    untrained_model = pii.train(generate_synthetic_examples(spark, 0))
    (row,) = pii.with_spans(
        documents(spark, [(1, "call 415-555-0134 or a@b.org")]), untrained_model
    ).collect()
    assert [(span.kind, span.base) for span in row.spans] == [("email", True)]


def test_boosted_trees_learn_feature_interaction_with_calibrated_probabilities():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 8, (6000, 3))
    in_region = (features[:, 0] > 3) & (features[:, 1] < 5)
    labels = rng.random(6000) < np.where(in_region, 0.8, 0.1)
    margins = sum(
        tree.predict(features[3000:])
        for tree in fit_boosted_trees(features[:3000], labels[:3000], trees=10, depth=2)
    )
    slope, intercept = platt_scale(margins, labels[3000:])
    assert sigmoid(slope * margins + intercept)[
        in_region[3000:]
    ].mean() == pytest.approx(0.8, abs=0.04)


def test_corpus_scan_uses_no_python_udfs_or_shuffles(spark, shop, model):
    docs = read_documents(spark, shop)
    report_df = queries.span_report(pii.with_spans(docs, model))
    text_by_id = {row.doc_id: row.text for row in docs.collect()}
    for row in report_df.collect():
        assert row[1:6] == reference_pii_report(text_by_id[row.doc_id])
        assert not row.spans or re.search(
            r"\d{3}|@|\d\.\d+\.\d|AKIA|password=", text_by_id[row.doc_id]
        )
    assert not re.search(
        "Python|Pandas|Arrow|Exchange",
        report_df._jdf.queryExecution().executedPlan().toString(),
    )

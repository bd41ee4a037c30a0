"""PII detection and redaction using gradient boosting over candidate spans.

Strict formats (``pii_candidates.BASE_GENERATORS``) are always reported. Loose generators produce additional,
overlapping candidates, which boosted trees score by format and context. The scores are calibrated
on held-out examples, and each PII kind uses the lowest threshold that meets the target precision.

The trees are fitted on a bounded sample and compiled into SQL. Detection is then a projection of
built-in functions: it needs no shuffle and runs no Python on the executors.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.boosting import Tree, fit_boosted_trees, platt_scale, sigmoid
from tillhouse.llm.corpus import bind_once, null_to_empty
from tillhouse.llm.pii_candidates import (
    BASE_GENERATORS,
    KINDS,
    LOOSE_GENERATORS,
    extract_features,
    find_matches,
    passes_base_check,
    exclusive_scan,
)
from tillhouse.llm.pii_examples import (
    generate_synthetic_examples,
    generate_injected_examples,
)

MAX_TRAINING_CANDIDATES = 20_000
TARGET_PRECISION = 0.98

_SYNTHETIC_EXAMPLES = 6000
_INJECTED_EXAMPLES = 6000
_CALIBRATION_FOLDS = 3
_MIN_OVERLAP = 0.8
_MIN_PROBABILITY = 0.5


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees with their Platt scaling parameters and a probability threshold for each PII kind."""

    trees: Sequence[Tree]
    slope: float
    intercept: float
    thresholds: Mapping[str, float]

    def probability_sql(self, features: str) -> str:
        margin = " + ".join(tree.sql(features) for tree in self.trees)
        return (
            f"1 / (1 + exp(-({self.slope:.6f}D * ({margin}) + {self.intercept:.6f}D)))"
        )


def train_default_model(spark: SparkSession) -> SpanModel:
    """Train a model on synthetic examples. Training on annotated text from the target corpus gives a better fit."""
    return train(generate_synthetic_examples(spark, _SYNTHETIC_EXAMPLES))


def train_corpus_model(
    docs: DataFrame, max_injected: int = _INJECTED_EXAMPLES
) -> SpanModel:
    """Train on the default examples plus values injected into passages from up to ``max_injected`` documents.

    This adapts the trees and thresholds to the corpus's vocabulary and punctuation. If no passage is
    usable, the result is the default model.
    """
    return train(
        generate_synthetic_examples(docs.sparkSession, _SYNTHETIC_EXAMPLES).union(
            generate_injected_examples(docs, max_injected)
        )
    )


def train(
    labelled_df: DataFrame,
    max_candidates: int = MAX_TRAINING_CANDIDATES,
    precision: float = TARGET_PRECISION,
) -> SpanModel:
    """Train on ``text`` and ground-truth ``spans`` (structs of ``kind``, ``start``, ``end``; null means no spans).

    At most ``max_candidates`` candidate spans, sampled by hash, are collected to the driver. Candidates from a
    third of the texts are held out for calibration and threshold selection. A kind that never reaches
    ``precision`` on that set gets no loose matches, so with no examples only strict formats are detected.
    """
    matches = bind_once(
        null_to_empty("text"), lambda text: find_matches(text, LOOSE_GENERATORS)
    )
    candidates_df = labelled_df.select(
        "spans", F.xxhash64("text").alias("hash"), F.explode(matches).alias("match")
    )
    match = F.col("match")

    def is_match(span: Column) -> Column:
        intersection = F.least(span.end, match.end) - F.greatest(
            span.start, match.start
        )
        union = F.greatest(span.end, match.end) - F.least(span.start, match.start)
        return (span.kind == match.kind) & (intersection >= _MIN_OVERLAP * union)

    features_df = candidates_df.select(
        F.xxhash64("hash", "match.generator", "match.start").alias("draw"),
        (F.pmod("hash", F.lit(_CALIBRATION_FOLDS)) == 0).alias("held_out"),
        F.exists("spans", is_match).eqNullSafe(True).alias("label"),
        "match.kind",
        extract_features(match).alias("features"),
    )
    rows = features_df.orderBy("draw").take(max_candidates)
    if not rows:
        return SpanModel([Tree()], 0.0, 0.0, {})
    _, held_out, labels, kinds, features = map(np.array, zip(*rows))

    trees = fit_boosted_trees(features[~held_out], labels[~held_out])
    margins, labels, kinds = (
        sum(tree.predict(features[held_out]) for tree in trees),
        labels[held_out],
        kinds[held_out],
    )
    slope, intercept = platt_scale(margins, labels)
    probabilities = sigmoid(slope * margins + intercept)
    thresholds = {
        kind: _find_threshold(
            probabilities[kinds == kind], labels[kinds == kind], precision
        )
        for kind in KINDS
    }
    return SpanModel(
        trees,
        slope,
        intercept,
        {kind: threshold for kind, threshold in thresholds.items() if threshold},
    )


def _find_threshold(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float | None:
    for threshold in np.arange(_MIN_PROBABILITY, 1, 0.01).tolist():
        selected_labels = labels[probabilities >= threshold]
        if len(selected_labels) and selected_labels.mean() >= precision:
            return threshold
    return None


def with_spans(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add or replace a ``spans`` column with the PII in the full ``text``, keeping all rows and other columns.

    A span has ``start`` and ``end`` (code points, end exclusive), ``kind``, a ``base`` flag for strict
    formats, and a ``probability`` (1 for base spans). Spans are ordered by start, then by kind as in
    ``KINDS``. Loose spans nested in another span are dropped; for equal ranges, the most probable is kept.
    Null or empty text has no spans, duplicate rows get identical spans, and empty input returns no rows.
    """
    scoring_sql = f"transform(spans.loose, m -> struct(m AS match, {model.probability_sql('m.features')} AS probability))"
    thresholds = F.create_map(
        *(
            F.lit(part)
            for kind in KINDS
            for part in (kind, model.thresholds.get(kind, 2.0))
        )
    )
    accepted = F.filter(
        F.expr(scoring_sql),
        lambda candidate: candidate.probability >= thresholds[candidate.match.kind],
    )
    spans = F.concat(
        F.transform("spans.base", lambda match: _build_span(match, True, F.lit(1.0))),
        F.transform(
            accepted,
            lambda candidate: _build_span(
                candidate.match, False, candidate.probability
            ),
        ),
    )
    final_spans = _sort_spans(
        bind_once(_sort_by_start_widest_first(spans), _drop_nested_spans),
        lambda span: (span.start, _kind_rank(span.kind), span.end),
    )
    return docs.withColumn(
        "spans", bind_once(null_to_empty("text"), _find_candidates)
    ).withColumn("spans", final_spans)


def _find_candidates(text: Column) -> Column:
    loose = F.transform(
        find_matches(text, LOOSE_GENERATORS),
        lambda match: match.withField("features", extract_features(match)),
    )
    return F.struct(
        F.filter(find_matches(text, BASE_GENERATORS), passes_base_check).alias("base"),
        loose.alias("loose"),
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder such as ``<EMAIL>``. Overlapping spans are merged; null text stays null."""

    def replace_spans(utf32: Column, ordered: Column) -> Column:
        # UTF-32 uses four bytes per code point, so slicing does not need to scan from the start of the text.
        def slice_text(start: Column, end: Column) -> Column:
            return F.decode(F.substr(utf32, start * 4 + 1, (end - start) * 4), "UTF-32")

        def redact_segment(span: Column, previous_end: Column) -> Column:
            placeholder = F.concat(F.lit("<"), F.upper(span.kind), F.lit(">"))
            return F.when(
                span.start >= previous_end,
                F.concat(slice_text(previous_end, span.start), placeholder),
            )

        body = F.array_join(
            F.zip_with(
                ordered, exclusive_scan(ordered.end, F.greatest), redact_segment
            ),
            "",
        )
        return F.concat(body, slice_text(F.array_max(ordered.end), F.length(text)))

    redacted = bind_once(
        F.encode(text, "UTF-32"),
        lambda utf32: bind_once(
            _sort_by_start_widest_first(spans), partial(replace_spans, utf32)
        ),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


def _build_span(match: Column, is_base: bool, probability: Column) -> Column:
    fields = (match[name].alias(name) for name in ("start", "end", "kind"))
    return F.struct(
        *fields, F.lit(is_base).alias("base"), probability.alias("probability")
    )


def _kind_rank(kind: Column) -> Column:
    return F.array_position(F.lit(list(KINDS)), kind)


def _sort_spans(spans: Column, key: Callable[[Column], tuple[Column, ...]]) -> Column:
    keyed = F.transform(
        spans,
        lambda span: F.struct(F.struct(*key(span)).alias("key"), span.alias("span")),
    )
    return F.transform(F.sort_array(keyed), lambda entry: entry.span)


def _sort_by_start_widest_first(spans: Column) -> Column:
    return _sort_spans(
        spans, lambda span: (span.start, -span.end, ~span.base, -span.probability)
    )


def _drop_nested_spans(ordered: Column) -> Column:
    """Drop non-base spans contained in an earlier span. Input must be sorted by ``_sort_by_start_widest_first``."""
    previous_ends = exclusive_scan(ordered.end, F.greatest)
    return F.array_compact(
        F.zip_with(
            ordered,
            previous_ends,
            lambda span, end: F.when(span.base | (span.end > end), span),
        )
    )

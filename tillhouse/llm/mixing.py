"""Sample a corpus to target token proportions using iterative proportional fitting (raking).

Tokens are summed per cell, a combination of source, language and topic. The cell weights are then
raked: scaled to each column's marginal targets in turn, until all are met. A cell's weight divided
by its token count is the sampling probability of its documents. Sampling is without replacement, so
probabilities never exceed 1, and the mix is the largest for which the targets can be met.

Targets and cells are DataFrames, so every value of a column has its own target, regardless of
cardinality. Nulls are treated as ``OTHER``.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import raking, topics
from tillhouse.llm.corpus import filter_by_doc_keys, bind_once, null_to_empty, text_hash
from tillhouse.operators.joins import lookup_join
from tillhouse.runtime import parallel_map, materialize, create_literal_df

OTHER = "(other)"
# Temperature sampling exponents that downweight large sources, languages and topics.
EXPONENTS = {"source": 0.5, "lang": 0.7, "topic": 0.8}
KEEP_FRACTION = 0.8
# A fit error above this threshold indicates conflicting targets.
MAX_ERROR = 0.001

# Weights for a column's values, which need not sum to one: either a DataFrame of ``value`` and ``weight``,
# or a mapping in which ``OTHER`` covers all unlisted values.
Weights = DataFrame | Mapping[str, float]
Targets = Mapping[str, Weights]

# Keywords are matched as whole words; the first matching topic takes precedence.
TOPIC_KEYWORDS = {
    "software": (
        "api",
        "compiler",
        "database",
        "function",
        "password",
        "server",
        "software",
        "token",
    ),
    "law": (
        "contract",
        "copyright",
        "court",
        "lawsuit",
        "liability",
        "license",
        "licensed",
        "statute",
    ),
    "science": (
        "equation",
        "experiment",
        "hypothesis",
        "molecule",
        "physics",
        "protein",
        "theorem",
    ),
    "business": (
        "customer",
        "investor",
        "invoice",
        "market",
        "profit",
        "revenue",
        "shareholder",
    ),
}
GENERAL_TOPIC = "general"


@dataclass(frozen=True)
class Mix:
    """A fitted mix. ``cells`` has ``cell`` (a JSON list in ``targets`` order), ``tokens`` and ``probability``.

    ``error`` is the largest fraction of the expected mix that would have to change category to meet a
    column's targets. It is close to 0 unless the corpus lacks the combinations that the targets need.
    """

    targets: Targets
    cells: DataFrame
    error: float


def count_words(text: Column | str = "text") -> Column:
    """Estimate tokens as the words split on ASCII whitespace plus one end token. Null is treated as empty."""
    return (
        F.regexp_count(null_to_empty(text), F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint")
        + 1
    )


def keyword_topic(
    text: Column | str = "text", keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> Column:
    """Return the first topic with a keyword in the text, else ``general``, as an alternative to learned topics."""

    def match_topic(lower_text: Column) -> Column:
        topic_matches = []
        for topic, words in keywords.items():
            # A cheap substring prefilter skips the regex for nearly all texts.
            has_substring = reduce(or_, (lower_text.contains(word) for word in words))
            topic_matches.append(
                F.when(
                    has_substring
                    & lower_text.rlike(rf"\b(?:{'|'.join(map(re.escape, words))})\b"),
                    topic,
                )
            )
        return F.coalesce(*topic_matches, F.lit(GENERAL_TOPIC))

    return bind_once(F.lower(null_to_empty(text)), match_topic)


def profile_documents(docs: DataFrame, topic: Column | None = None) -> DataFrame:
    """Materialize the per-document metadata needed for mixing, so the texts are scanned only once.

    If ``topic`` is omitted, topics are learned from the texts.
    """
    columns = (
        "doc_id",
        "source",
        "lang",
        text_hash().alias("text_hash"),
        count_words().alias("n_tokens"),
    )
    if topic is not None:
        return materialize(docs.select(*columns, topic.alias("topic")))
    docs_with_topics = topics.with_topics(
        materialize(docs.select(*columns, topics.term_vector().alias("terms")))
    )
    topic_name = F.coalesce(
        F.concat(F.lit("topic_"), F.col("topic").cast("string")), F.lit(GENERAL_TOPIC)
    )
    return materialize(docs_with_topics.withColumn("topic", topic_name).drop("terms"))


def draw_mix(
    docs: DataFrame,
    exponents: Mapping[str, float] = EXPONENTS,
    seed: int = 0,
    topic: Column | None = None,
) -> DataFrame:
    """Return the ``profile_documents`` rows with a temperature sampling ``probability`` and a ``sampled`` flag.

    If the columns' targets conflict, they are replaced using ``reconcile_targets``.
    ``mix_error`` is the residual ``Mix.error``. Long texts are counted in full.

    A null source or language maps to ``OTHER``, and a null or empty text is one token of the general
    topic. Duplicate rows are counted separately but sampled together. Empty input gives empty output.
    """
    profiles = profile_documents(docs, topic)
    tokens = F.col("n_tokens")
    mix = calibrate(
        profiles, tokens, compute_temperature_targets(profiles, tokens, exponents)
    )
    if mix.error > MAX_ERROR:
        mix = calibrate(
            profiles, tokens, reconcile_targets(profiles, tokens, mix.targets)
        )
    return with_sampling_columns(profiles, mix, seed).withColumn(
        "mix_error", F.lit(mix.error)
    )


def sample_mix(
    docs: DataFrame,
    exponents: Mapping[str, float] = EXPONENTS,
    seed: int = 0,
    topic: Column | None = None,
) -> DataFrame:
    """Return the rows sampled by ``draw_mix``, deduplicated and with all their original columns."""
    return filter_by_doc_keys(
        docs, draw_mix(docs, exponents, seed, topic).where("sampled")
    )


def compute_temperature_targets(
    docs: DataFrame,
    tokens: Column,
    exponents: Mapping[str, float],
    keep: float = KEEP_FRACTION,
) -> Targets:
    """Compute targets proportional to a power of each value's token count: 1 keeps the distribution, 0 flattens it.

    Targets sum to the fraction ``keep`` of all tokens and are capped at each value's available tokens;
    otherwise a tiny source would shrink the whole mix.
    """

    def compute_column_targets(column: str) -> DataFrame:
        token_totals = docs.groupBy(_value_or_other(column).alias("value")).agg(
            F.sum(tokens).alias("tokens")
        )
        token_totals = materialize(token_totals.where("tokens > 0"))
        scaled_weight = F.pow("tokens", exponents[column]) * _solve_scale_factor(
            token_totals, exponents[column], keep
        )
        return token_totals.select(
            "value", F.least("tokens", scaled_weight).alias("weight")
        )

    return dict(
        zip(
            exponents,
            parallel_map(docs.sparkSession, compute_column_targets, exponents),
        )
    )


def reconcile_targets(
    docs: DataFrame, tokens: Column, targets: Mapping[str, DataFrame]
) -> Targets:
    """Make conflicting ``compute_temperature_targets`` results feasible, e.g. when a language has one source.

    Each column's targets define a mix on their own. The new targets are the marginals of the mean of these mixes.
    """
    aliases = {column: f"value_{index}" for index, column in enumerate(targets)}
    cells = docs.groupBy(
        *(_value_or_other(column).alias(alias) for column, alias in aliases.items())
    )
    cell_rates = cells = materialize(
        cells.agg(F.sum(tokens).alias("tokens")).withColumn("kept", F.lit(0.0))
    )
    for column, alias in aliases.items():
        totals = cells.groupBy(F.col(alias).alias("value")).agg(
            F.sum("tokens").alias("total")
        )
        rates = totals.join(targets[column], "value").selectExpr(
            f"value AS {alias}", "weight / total AS rate"
        )
        cell_rates = (
            lookup_join(cell_rates, materialize(rates), alias)
            .withColumn("kept", F.expr("kept + rate"))
            .drop("rate")
        )
    weight = F.sum(F.col("tokens") * F.col("kept") / len(aliases)).alias("weight")
    return {
        column: cell_rates.groupBy(F.col(alias).alias("value")).agg(weight)
        for column, alias in aliases.items()
    }


def calibrate(
    docs: DataFrame, tokens: Column, targets: Targets, budget: float | None = None
) -> Mix:
    """Rake the cell weights to the targets, giving the largest feasible mix of at most ``budget`` tokens.

    A value with a missing or zero target is never sampled. The target of a value with no tokens is
    redistributed among the others. Null or negative token counts are treated as 0.
    """
    token_totals = docs.groupBy(_cell_key(targets).alias("values")).agg(
        F.sum(F.greatest(tokens, F.lit(0))).alias("tokens")
    )
    cells = token_totals.withColumn("cell", F.to_json("values"))
    margins = [(f"value_{index}", f"target_{index}") for index in range(len(targets))]
    for index, ((value_col, target_col), weights) in enumerate(
        zip(margins, targets.values())
    ):
        if not isinstance(weights, DataFrame):
            weights = create_literal_df(
                docs.sparkSession, weights.items(), "value string, weight double"
            )
        column_targets = weights.select("value", F.col("weight").cast("double")).toDF(
            value_col, target_col
        )
        cells = (
            cells.withColumn(value_col, F.col("values")[index])
            .join(column_targets, value_col, "left")
            .fillna(0.0, target_col)
        )
    return Mix(
        targets, *raking.rake(materialize(cells.drop("values")), margins, budget)
    )


def with_sampling_columns(docs: DataFrame, mix: Mix, seed: int = 0) -> DataFrame:
    """Add the ``probability`` of each row's cell and a ``sampled`` flag, keeping all rows and columns.

    Existing columns with these names are replaced. Sampling hashes ``doc_id``, ``text_hash`` and the
    seed, so it is deterministic across runs, duplicate rows and task retries. Null ids are sampled
    like any other, and rows whose cell is missing from the mix get probability 0.
    """
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64("doc_id", "text_hash", F.lit(seed)), 11) / 2**53
    )
    keyed_docs = docs.select(
        uniform_draw.alias("draw"),
        F.struct("*").alias("row"),
        F.to_json(_cell_key(mix.targets)).alias("cell"),
    )
    joined = lookup_join(
        keyed_docs, mix.cells.select("cell", "probability"), "cell"
    ).fillna(0.0, "probability")
    row = F.col("row").withField("probability", F.col("probability"))
    return joined.select(
        row.withField("sampled", F.col("draw") < F.col("probability")).alias("row")
    ).select("row.*")


def _value_or_other(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(OTHER))


def _category(column: str, weights: Weights) -> Column:
    value = _value_or_other(column)
    return (
        value
        if isinstance(weights, DataFrame)
        else F.when(value.isin(list(weights)), value).otherwise(OTHER)
    )


def _cell_key(targets: Targets) -> Column:
    return F.array(*(_category(column, weights) for column, weights in targets.items()))


def _solve_scale_factor(token_totals: DataFrame, exponent: float, keep: float) -> float:
    """Solve for the factor on ``tokens ** exponent`` that makes the capped targets sum to ``keep`` of all tokens."""
    # Grouping by token count keeps the collect small: n tokens give fewer than sqrt(2 n) distinct counts.
    histogram = token_totals.groupBy("tokens").count().toArrow()
    sizes, counts = (column.to_numpy().astype(float) for column in histogram.columns)
    order = np.lexsort([sizes, sizes ** (1 - exponent)])
    available = (sizes * counts)[order]
    weights = (sizes**exponent * counts)[order]
    # Water-filling: values hit their cap in order of tokens per weight, and the rest share the remaining budget.
    remaining_budget = keep * available.sum() - (np.cumsum(available) - available)
    return float(np.max(remaining_budget / np.cumsum(weights[::-1])[::-1], initial=0.0))

"""Generalized linear models on column expressions, and their evaluation metrics."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import hot_keys, salted_join
from tillhouse.operators.ranking import value_rank_ranges

_RIDGE_PENALTY = 1e-3


@dataclass(frozen=True)
class LinearModel:
    intercept: float
    weights: dict[str, float]

    def score(self, features: Mapping[str, Column]) -> Column:
        """Return the linear predictor as a column expression, so that scoring needs no model on the executors."""
        return sum(
            (features[name] * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )


def fit_logistic(
    df: DataFrame, features: Mapping[str, Column], label: Column
) -> LinearModel:
    """Fit a logistic regression for the log odds of a boolean label.

    If either class is missing, return an intercept-only model of the smoothed positive rate.
    """
    train_df = _build_training_data(df, features, label=label)
    count, positives = train_df.agg(
        F.count("*"), F.count_if(F.col("label") > 0)
    ).first()
    if positives in (0, count):
        return LinearModel(math.log((positives + 1) / (count - positives + 1)), {})
    return _fit(train_df, features, family="binomial")


def fit_rate_factor(
    df: DataFrame, features: Mapping[str, Column], events: Column, expected: Column
) -> LinearModel:
    """Fit a Poisson regression for the log ratio of observed to ``expected`` event counts.

    Rows with more than ten expected events are down-weighted to ten, so that one large account cannot dominate the fit.
    """
    weight = F.least(F.lit(1.0), 10 / expected)
    train_df = _build_training_data(
        df, features, label=events, offset=F.log(expected), weight=weight
    )
    if train_df.where(F.col("label") > 0).isEmpty():
        return LinearModel(0.0, {})
    return _fit(
        train_df, features, family="poisson", offsetCol="offset", weightCol="weight"
    )


def probability(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def squared_error(predicted: Column, label: Column) -> Column:
    """Return the mean squared error of a predicted probability against a boolean label (Brier score)."""
    return F.avg(F.pow(predicted - label.cast("double"), 2))


def compute_roc_auc(df: DataFrame, label_col: str, *score_cols: str) -> DataFrame:
    """Return one row with the area under the ROC curve of each score column, as ``{score}_auc``.

    Scores are rounded to four decimals to limit the number of rows that the window has to sort.
    """
    rounded = df.select(
        label_col,
        *(F.round(F.col(name).cast("double"), 4).alias(name) for name in score_cols),
    )
    bins = (
        rounded.unpivot(label_col, list(score_cols), "name", "score")
        .groupBy("name", "score")
        .agg(
            F.count_if(F.col(label_col)).cast("double").alias("positives"),
            F.count_if(~F.col(label_col)).cast("double").alias("negatives"),
        )
    )
    negatives_below = (
        F.sum("negatives").over(Window.partitionBy("name").orderBy("score"))
        - F.col("negatives") / 2
    )
    aucs = (
        bins.withColumn("beaten", negatives_below)
        .groupBy("name")
        .agg(
            F.try_divide(
                F.sum(F.col("positives") * F.col("beaten")),
                F.sum("positives") * F.sum("negatives"),
            ).alias("area")
        )
    )
    return aucs.agg(
        *(
            F.max(F.when(F.col("name") == name, F.col("area"))).alias(f"{name}_auc")
            for name in score_cols
        )
    )


def rank_correlation(df: DataFrame, x: str, y: str) -> float | None:
    """Compute Spearman's correlation of two non-null columns, using average ranks for ties."""
    ranked = df.select(x, y)
    for name in (x, y):
        rank_ranges = value_rank_ranges(df, name, by=[])
        ranks = rank_ranges.select(
            name,
            ((F.col("first_place") + F.col("last_place")) / 2).alias(f"{name}_rank"),
        )
        ranked = salted_join(ranked, ranks, name, hot_left=hot_keys(df, name))
    x_rank = F.col(f"{x}_rank")
    y_rank = F.col(f"{y}_rank")
    return ranked.agg(
        F.try_divide(
            F.covar_pop(x_rank, y_rank), F.stddev_pop(x_rank) * F.stddev_pop(y_rank)
        )
    ).first()[0]


def _build_training_data(
    df: DataFrame, features: Mapping[str, Column], **extra_cols: Column
) -> DataFrame:
    return df.select(
        *(
            column.cast("double").alias(name)
            for name, column in {**features, **extra_cols}.items()
        )
    )


def _fit(
    train_df: DataFrame, features: Mapping[str, Column], **glm_params
) -> LinearModel:
    assembled = (
        VectorAssembler(inputCols=list(features), outputCol="features")
        .transform(train_df)
        .drop(*features)
    )
    assembled.persist()
    try:
        model = GeneralizedLinearRegression(
            regParam=_RIDGE_PENALTY, tol=1e-5, **glm_params
        ).fit(assembled)
    finally:
        assembled.unpersist()
    return LinearModel(
        model.intercept, dict(zip(features, map(float, model.coefficients)))
    )

"""Iterative proportional fitting (raking) of a cell table, with each cell capped at its available tokens.

A fit can take thousands of iterations, so the implementation is chosen by table size to minimize data movement.
Small tables are raked in memory. Larger ones are materialized once and rescanned, updating only a scaling factor
per margin value. If the margin values do not fit in memory either, the cells are joined to their marginal totals.
All three implementations run the same algorithm and produce the same result.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.runtime import (
    materialize,
    shuffle_cleanup,
    new_scratch_path,
    union_by_name,
)

IN_MEMORY_CELLS = 1_000_000
# Limit on distinct values across all margins. Their scaling factors are broadcast, at eight bytes each.
IN_MEMORY_VALUES = 2_000_000

# One pair of column names per margin: the cell's value and that value's target weight.
Margins = Sequence[tuple[str, str]]

_RAKING_ROUNDS = 200
_HALVINGS = 14
_TOLERANCE = 1e-4


def rake(
    cells: DataFrame, margins: Margins, budget: float | None = None
) -> tuple[DataFrame, float]:
    """Return each ``cell`` with its ``tokens`` and sampling ``probability``, along with the fit error.

    The error is the total variation distance between target and achieved shares for the worst margin.
    Unlike the maximum absolute difference, it does not vanish when tokens are spread over many small values.
    """
    is_eligible = reduce(
        and_, (F.col(target_col) > 0 for _, target_col in margins), F.col("tokens") > 0
    )
    eligible_df = cells.where(is_eligible)
    excluded_df = cells.where(~is_eligible).select("cell", "tokens")
    excluded_df = excluded_df.withColumn("probability", F.lit(0.0))
    if not (count := eligible_df.count()):
        return excluded_df, 0.0
    with shuffle_cleanup(cells.sparkSession):
        table = _build_cell_table(eligible_df, margins, count)
        weights = _find_largest_feasible_mix(table, budget)
        return materialize(
            union_by_name([table.probabilities(weights), excluded_df])
        ), table.error(weights, capped=True)


class _InMemoryTable:
    """Cell table that holds both cells and weights as arrays on the driver."""

    def __init__(self, cells: DataFrame, margins: Margins):
        self.spark = cells.sparkSession
        self.cells = cells.toArrow().sort_by("cell")
        self.tokens = self.cells["tokens"].to_numpy().astype(float)
        self.margins = []
        for value_col, target_col in margins:
            codes = (
                self.cells[value_col]
                .combine_chunks()
                .dictionary_encode()
                .indices.to_numpy()
                .astype(np.intp)
            )
            shares = np.zeros(codes.max() + 1)
            shares[codes] = self.cells[target_col].to_numpy()
            self.margins.append((codes, shares / shares.sum()))

    def start(self, total: float) -> np.ndarray:
        return self.tokens * total / self.tokens.sum()

    def raked(self, weights: np.ndarray, total: float, capped: bool) -> np.ndarray:
        for codes, shares in self.margins:
            marginals = np.bincount(codes, self._drawn(weights, capped))
            factors = np.divide(
                shares * total,
                marginals,
                out=np.zeros(len(shares)),
                where=marginals > 0,
            )
            weights = weights * factors[codes]
        return weights

    def error(self, weights: np.ndarray, capped: bool) -> float:
        sampled = self._drawn(weights, capped)
        total = sampled.sum() or 1.0
        l1_errors = (
            np.abs(np.bincount(codes, sampled) / total - shares).sum()
            for codes, shares in self.margins
        )
        return float(max(l1_errors)) / 2

    def bounds(self, free: np.ndarray) -> tuple[float, float]:
        high = min(
            np.min(np.bincount(codes, self.tokens) / shares)
            for codes, shares in self.margins
        )
        return float(1 / np.max(free / self.tokens)), float(high)

    def scaled(self, weights: np.ndarray, factor: float) -> np.ndarray:
        return weights * factor

    def discard(self, weights: np.ndarray) -> None:
        """Do nothing; arrays are garbage collected."""

    def probabilities(self, weights: np.ndarray) -> DataFrame:
        probability = pa.array(np.minimum(weights / self.tokens, 1))
        result = self.cells.select(["cell", "tokens"]).append_column(
            "probability", probability
        )
        return self.spark.createDataFrame(result)

    def _drawn(self, weights: np.ndarray, capped: bool) -> np.ndarray:
        return np.minimum(weights, self.tokens) if capped else weights


class _FactorizedTable:
    """Materialized cell table with integer-encoded margin values and one scaling factor per value.

    A cell's weight is its token count times the factors of its values. The ``weights`` arrays hold
    log factors, because conflicting targets would make the raw factors overflow or underflow.
    """

    def __init__(self, cells: DataFrame, margins: Margins):
        self.spark = cells.sparkSession
        self.margins = []
        self.scanned = (None, None, None)
        encoded_df = cells
        code_cols = [f"number_{i}" for i in range(len(margins))]
        offset = 0
        for code_col, (value_col, target_col) in zip(code_cols, margins):
            value_stats = (
                cells.groupBy(value_col)
                .agg(F.max(target_col), F.sum("tokens"))
                .toArrow()
                .sort_by(value_col)
            )
            shares, tokens = (
                column.to_numpy().astype(float) for column in value_stats.columns[1:]
            )
            codes = np.arange(offset, offset := offset + len(value_stats))
            self.margins.append((codes, shares / shares.sum(), tokens))
            lookup_df = self.spark.createDataFrame(
                pa.table({value_col: value_stats[value_col], code_col: codes})
            )
            encoded_df = lookup_join(encoded_df, materialize(lookup_df), value_col)
        # Range partition by the highest-cardinality margin so each task emits partial sums for only a few of its values.
        partition_col = code_cols[
            np.argmax([len(codes) for codes, _, _ in self.margins])
        ]
        self.cells = materialize(
            encoded_df.select("cell", "tokens", *code_cols).repartitionByRange(
                partition_col, "cell"
            )
        )
        self.values, self.tokens = offset, tokens.sum()

    def start(self, total: float) -> np.ndarray:
        return self.scaled(np.zeros(self.values), total / self.tokens)

    def raked(self, weights: np.ndarray, total: float, capped: bool) -> np.ndarray:
        for margin_idx, (codes, shares, _) in enumerate(self.margins):
            marginals = self._reached(weights, capped)[codes]
            factors = np.divide(
                shares * total,
                marginals,
                out=np.zeros(len(shares)),
                where=marginals > 0,
            )
            weights = self.scaled(weights, factors, margin_idx)
        return weights

    def error(self, weights: np.ndarray, capped: bool) -> float:
        marginals = self._reached(weights, capped)
        total = marginals.sum() / len(self.margins) or 1.0
        return (
            float(
                max(
                    np.abs(marginals[codes] / total - shares).sum()
                    for codes, shares, _ in self.margins
                )
            )
            / 2
        )

    def bounds(self, free: np.ndarray) -> tuple[float, float]:
        high = min(np.min(tokens / shares) for _, shares, tokens in self.margins)
        return 1 / self._rated(free).agg(F.max("rate")).first()[0], float(high)

    def scaled(
        self, weights: np.ndarray, factor: float | np.ndarray, margin_idx: int = 0
    ) -> np.ndarray:
        weights = weights.copy()
        with np.errstate(divide="ignore"):
            weights[self.margins[margin_idx][0]] += np.log(factor)
        return weights

    def discard(self, weights: np.ndarray) -> None:
        """Do nothing; arrays are garbage collected."""

    def probabilities(self, weights: np.ndarray) -> DataFrame:
        return self._rated(weights).select(
            "cell", "tokens", F.least("rate", F.lit(1.0)).alias("probability")
        )

    def _rated(self, weights: np.ndarray) -> DataFrame:
        schema = self.cells.select(
            "cell", "tokens", F.lit(None).cast("double").alias("rate")
        ).schema
        return self.cells.mapInArrow(partial(_with_rates, weights), schema)

    def _reached(self, weights: np.ndarray, capped: bool) -> np.ndarray:
        """Return the sampled token total for each margin value.

        The last result is cached, so an iteration's error check and the next iteration's first step share one scan.
        """
        if self.scanned[0] is not weights or self.scanned[1] != capped:
            weights_bc = self.spark.sparkContext.broadcast(weights)
            sums_df = self.cells.drop("cell").mapInArrow(
                partial(_sum_margins, weights_bc, capped), "number bigint, drawn double"
            )
            codes, sampled = (
                column.to_numpy()
                for column in sums_df.groupBy("number").sum("drawn").toArrow().columns
            )
            weights_bc.destroy()
            self.scanned = weights, capped, np.bincount(codes, sampled, self.values)
        return self.scanned[2]


def _compute_rates(weights: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    """Compute each cell's weight per token from the log factors."""
    return np.exp(
        sum(
            weights[batch[name].to_numpy()]
            for name in batch.schema.names
            if name.startswith("number_")
        )
    )


def _with_rates(
    weights: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.select(["cell", "tokens"]).append_column(
            "rate", pa.array(_compute_rates(weights, batch))
        )


def _sum_margins(
    weights: Broadcast, capped: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum the sampled tokens per margin value within one partition."""
    sums = np.zeros(len(weights.value))
    for batch in batches:
        tokens, *margin_codes = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        sampled = tokens.astype(float) * np.minimum(
            _compute_rates(weights.value, batch), 1 if capped else np.inf
        )
        for codes in margin_codes:
            np.add.at(sums, codes, sampled)
    yield pa.record_batch({"number": np.flatnonzero(sums), "drawn": sums[sums != 0]})


class _DistributedTable:
    """Cell table backed by a DataFrame. Weights are the cells plus a ``weight`` column, materialized each iteration."""

    def __init__(self, cells: DataFrame, margins: Margins):
        self.margins = margins
        self.tokens = cells.agg(F.sum("tokens")).first()[0]
        sums = {
            target: cells.select(value, target).distinct().agg(F.sum(target))
            for value, target in margins
        }
        self.cells = cells.withColumns(
            {
                target: F.col(target) / sum_df.first()[0]
                for target, sum_df in sums.items()
            }
        )
        self.folders: dict[DataFrame, str] = {}

    def start(self, total: float) -> DataFrame:
        return self.cells.withColumn(
            "weight", F.col("tokens") * float(total) / self.tokens
        )

    def raked(self, weights: DataFrame, total: float, capped: bool) -> DataFrame:
        for value_col, share_col in self.margins:
            marginals_df = weights.groupBy(value_col).agg(
                F.sum(self._drawn(capped)).alias("reached")
            )
            factor = F.when(
                F.col("reached") > 0, F.col(share_col) * total / F.col("reached")
            ).otherwise(0.0)
            weights = (
                weights.join(marginals_df, value_col)
                .withColumn("weight", F.col("weight") * factor)
                .drop("reached")
            )
        scratch_path = new_scratch_path(weights.sparkSession, "weights")
        materialized_df = materialize(weights, scratch_path)
        self.folders[materialized_df] = scratch_path
        return materialized_df

    def error(self, weights: DataFrame, capped: bool) -> float:
        total = weights.agg(F.sum(self._drawn(capped))).first()[0] or 1.0
        abs_error = F.abs(F.sum(self._drawn(capped)) / total - F.max("share"))
        errors_df = (
            self._by_value(weights, abs_error.alias("gap"))
            .groupBy("margin")
            .agg(F.sum("gap").alias("gap"))
        )
        return errors_df.agg(F.max("gap")).first()[0] / 2

    def bounds(self, free: DataFrame) -> tuple[float, float]:
        totals_df = self._by_value(
            free, (F.sum("tokens") / F.max("share")).alias("total")
        )
        return (
            1 / free.agg(F.max(F.col("weight") / F.col("tokens"))).first()[0],
            totals_df.agg(F.min("total")).first()[0],
        )

    def scaled(self, weights: DataFrame, factor: float) -> DataFrame:
        return weights.withColumn("weight", F.col("weight") * factor)

    def discard(self, weights: DataFrame) -> None:
        """Delete the scratch directory ``raked`` created for these weights, if any, to keep disk usage bounded."""
        if scratch_path := self.folders.pop(weights, None):
            spark = weights.sparkSession
            path = spark._jvm.org.apache.hadoop.fs.Path(scratch_path)
            path.getFileSystem(
                spark._jsparkSession.sessionState().newHadoopConf()
            ).delete(path, True)

    def probabilities(self, weights: DataFrame) -> DataFrame:
        return weights.select(
            "cell",
            "tokens",
            (self._drawn(capped=True) / F.col("tokens")).alias("probability"),
        )

    def _drawn(self, capped: bool) -> Column:
        return F.least("weight", "tokens") if capped else F.col("weight")

    def _by_value(self, weights: DataFrame, measure: Column) -> DataFrame:
        """Aggregate ``measure`` by ``margin`` and ``value``. It may reference the value's target ``share``."""
        entries = [
            F.struct(F.col(value).alias("value"), F.col(share).alias("share"))
            for value, share in self.margins
        ]
        exploded_df = weights.select(
            "tokens", "weight", F.posexplode(F.array(*entries)).alias("margin", "entry")
        )
        return (
            exploded_df.select("*", "entry.*").groupBy("margin", "value").agg(measure)
        )


_CellTable = _InMemoryTable | _FactorizedTable | _DistributedTable


def _build_cell_table(cells: DataFrame, margins: Margins, count: int) -> _CellTable:
    if count <= IN_MEMORY_CELLS:
        return _InMemoryTable(cells, margins)
    n_values = sum(
        cells.agg(*(F.count_distinct(value_col) for value_col, _ in margins)).first()
    )
    return (_FactorizedTable if n_values <= IN_MEMORY_VALUES else _DistributedTable)(
        cells, margins
    )


def _find_largest_feasible_mix(
    table: _CellTable, budget: float | None
) -> np.ndarray | DataFrame:
    """Return the cell weights for the largest feasible token total, found by bisection."""
    uncapped_weights, uncapped_error = _fit_margins(table, 1.0, capped=False)
    low, high = table.bounds(uncapped_weights)
    high = high if budget is None else min(high, budget)
    if high <= low:
        return table.scaled(uncapped_weights, high)

    best_weights = table.scaled(uncapped_weights, low)
    total = high
    for _ in range(_HALVINGS):
        weights, error = _fit_margins(table, total, capped=True)
        if error <= uncapped_error + _TOLERANCE:
            table.discard(best_weights)
            best_weights, low = weights, total
        else:
            table.discard(weights)
            high = total
        if low == high:
            break
        total = (low + high) / 2
    return best_weights


def _fit_margins(
    table: _CellTable, total: float, capped: bool
) -> tuple[np.ndarray | DataFrame, float]:
    """Iteratively scale the weights to each margin and return them with the fit error.

    With ``capped``, a cell contributes at most its token count, and other cells cover the shortfall.
    """
    weights = table.start(total)
    for _ in range(_RAKING_ROUNDS):
        previous_weights = weights
        weights = table.raked(weights, total, capped)
        table.discard(previous_weights)
        if (error := table.error(weights, capped)) < _TOLERANCE / 100:
            break
    return weights, error

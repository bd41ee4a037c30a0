"""Pack token pieces into as few training sequences as possible using bin completion.

Pieces are hash-partitioned into groups of bounded size, which are solved in parallel. Best-fit
decreasing gives each group's initial incumbent. Branch and bound then fills one sequence at a time
around the largest remaining piece, trying only undominated completions, fullest first. A branch is
pruned when its wasted capacity rules out using fewer sequences than the incumbent. A branch that
ends at a new maximum depth is completed with best fit, which may improve the incumbent.

The search stops when it reaches the lower bound, exhausts the search space, or uses up a step budget
proportional to the group size, which callers can raise or disable. Every piece is placed in all cases.
Grouping itself wastes about half a sequence per group. Use ``get_sequence_count_and_bound`` to bound
the optimality gap caused by grouping and the step budget.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.tokenizing import SEQUENCE_TOKENS
from tillhouse.runtime import materialize, shuffle_partitions

GROUP_PIECES = 16_384
STEPS_PER_PIECE = 10

_MIN_BUDGETED_PIECES = 2000
_BEST_FIT_FINISHES = 8
_PLACEMENT_COLUMNS = ("sequence_id", "offset", "is_optimal")

BinContents = tuple[int, ...]


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    group_pieces: int = GROUP_PIECES,
    steps_per_piece: float = STEPS_PER_PIECE,
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset``, placing pieces contiguously from offset 0.

    ``is_optimal`` is false if the search for a piece's group exhausted its step budget. Setting
    ``steps_per_piece`` to ``math.inf`` removes the limit, but runtime may be exponential in ``group_pieces``.

    Only ``length`` is read and passed to the search. Existing columns with the three output names are
    replaced. Equal or duplicate pieces are placed separately; a piece whose length is null or outside
    1 to ``capacity`` gets a null placement. Empty input gives empty output.
    """
    rows = pieces.drop(*_PLACEMENT_COLUMNS).select(
        F.struct("*").alias("row"), F.col("length").cast("bigint")
    )
    # Materialize so the generated ids stay stable across task retries.
    pieces_with_ids = materialize(
        rows.withColumn("number", F.monotonically_increasing_id())
    )
    lengths = pieces_with_ids.select("number", "length")

    # A full-length piece is already a sequence. Each sequence takes the id of its first piece.
    full_placements = lengths.where(F.col("length") == capacity).selectExpr(
        "number", "number", "0L", "true"
    )
    full_placements = full_placements.toDF("number", *_PLACEMENT_COLUMNS)
    short_pieces = lengths.where(F.col("length").between(1, capacity - 1))
    n_groups = max(1, math.ceil(short_pieces.count() / group_pieces))
    bucketed = short_pieces.withColumn(
        "group", F.pmod(F.xxhash64("number"), F.lit(n_groups)).cast("int")
    )
    partitioned = bucketed.repartitionById(
        max(n_groups, shuffle_partitions(pieces.sparkSession)), "group"
    )
    short_placements = partitioned.groupBy("group").applyInArrow(
        lambda group: _pack_group(capacity, steps_per_piece, group),
        full_placements.schema,
    )
    return pieces_with_ids.join(
        short_placements.union(full_placements), "number", "left"
    ).select("row.*", *_PLACEMENT_COLUMNS)


def get_sequence_count_and_bound(
    packed: DataFrame, capacity: int = SEQUENCE_TOKENS
) -> tuple[int, int]:
    """Return a packing's sequence count and a lower bound for any packing of the same pieces."""
    pieces_by_length = packed.where("sequence_id IS NOT NULL").groupBy("length")
    counts, n_sequences = [0] * (capacity + 1), 0
    for length, count, n_starts in pieces_by_length.agg(
        F.count("*"), F.count_if(F.col("offset") == 0)
    ).collect():
        counts[length], n_sequences = count, n_sequences + n_starts
    return n_sequences, _lower_bound_from_counts(counts)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``length``, ``doc_ids`` and concatenated token ``ids``."""
    pieces_by_sequence = packed.where("sequence_id IS NOT NULL").groupBy("sequence_id")
    return pieces_by_sequence.agg(
        F.sum("length").alias("length"),
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
            "parts"
        ),
    ).select(
        "sequence_id",
        "length",
        F.col("parts.doc_id").alias("doc_ids"),
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
    )


def _pack_group(capacity: int, steps_per_piece: float, group: pa.Table) -> pa.Table:
    ids_by_length = defaultdict(list)
    for piece_id, length in sorted(
        zip(group["number"].to_pylist(), group["length"].to_pylist()), reverse=True
    ):
        ids_by_length[length].append(piece_id)
    placements = []
    bins, is_optimal = _search_packing(
        group["length"].to_pylist(), capacity, _step_budget(len(group), steps_per_piece)
    )
    for bin_contents in bins:
        piece_ids = [ids_by_length[length].pop() for length in bin_contents]
        offset = 0
        for piece_id, length in zip(piece_ids, bin_contents):
            placements.append((piece_id, piece_ids[0], offset))
            offset += length
    return pa.table(
        [
            *np.array(placements, np.int64).T.copy(),
            pa.repeat(is_optimal, len(placements)),
        ],
        ["number", *_PLACEMENT_COLUMNS],
    )


def _step_budget(n_pieces: int, steps_per_piece: float = STEPS_PER_PIECE) -> float:
    return steps_per_piece * max(n_pieces, _MIN_BUDGETED_PIECES)


def best_fit(lengths: Sequence[int], capacity: int) -> list[BinContents]:
    """Pack by best-fit decreasing: place each length, longest first, in the fullest bin that fits it."""
    bins = []
    bins_by_residual = defaultdict(list)
    residuals = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(residuals, length)
        if index == len(residuals):
            residual, target_bin = capacity, []
            bins.append(target_bin)
        else:
            residual = residuals[index]
            target_bin = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del residuals[index]
        target_bin.append(length)
        if not bins_by_residual[residual - length]:
            insort(residuals, residual - length)
        bins_by_residual[residual - length].append(target_bin)
    return list(map(tuple, bins))


def lower_bound(lengths: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count from the total length plus unavoidable waste beside long pieces."""
    return _lower_bound_from_counts(
        np.bincount(np.asarray(lengths, np.int64), minlength=capacity + 1).tolist()
    )


def _lower_bound_from_counts(counts: list[int]) -> int:
    capacity = len(counts) - 1
    total_length = sum(length * count for length, count in enumerate(counts))
    waste = carry = 0
    # Fill residual capacities in ascending order, using pieces that fit and were not used in a smaller one.
    for residual in range((capacity + 1) // 2):
        carry += (counts[residual] - counts[capacity - residual]) * residual
        waste = waste + max(-carry, 0)
        carry = max(carry, 0)
    return -(-(total_length + waste) // capacity)


def bin_completion(
    lengths: Sequence[int], capacity: int, max_steps: float | None = None
) -> list[BinContents]:
    """Pack lengths into bins. The result is never worse than best fit, and optimal if the step budget suffices."""
    return _search_packing(lengths, capacity, max_steps or _step_budget(len(lengths)))[
        0
    ]


def _search_packing(
    lengths: Sequence[int], capacity: int, steps: float
) -> tuple[list[BinContents], bool]:
    """Return the best packing found by branch and bound, and whether it is proven optimal."""
    incumbent = best_fit(lengths, capacity)
    min_bins = lower_bound(lengths, capacity)
    total_length = sum(lengths)
    unpacked = _RemainingPieces(lengths, capacity, steps)
    # Search stack: the current branch's bins, and the number of completions tried at each depth.
    bins, tried_counts = [], [0]
    waste = 0
    max_depth = 0
    best_fit_runs_left = _BEST_FIT_FINISHES
    while len(incumbent) > min_bins:
        max_waste = (len(incumbent) - 1) * capacity - total_length - waste
        completion = next(
            islice(unpacked.fillings(max_waste), tried_counts[-1], None), None
        )
        if completion:
            tried_counts[-1] += 1
            bins.append(completion)
            tried_counts.append(0)
            waste += capacity - sum(completion)
            unpacked.take(completion)
            continue

        if not unpacked.lengths or (len(bins) > max_depth and best_fit_runs_left):
            max_depth = len(bins)
            best_fit_runs_left = max(best_fit_runs_left - 1, 0)
            incumbent = min(
                incumbent, bins + best_fit(unpacked.remaining(), capacity), key=len
            )
        if not bins or unpacked.steps <= 0:
            break
        tried_counts.pop()
        waste -= capacity - sum(bins[-1])
        unpacked.put_back(bins.pop())
    return incumbent, len(incumbent) == min_bins or unpacked.steps > 0


class _RemainingPieces:
    """The lengths not yet assigned to a bin. Sets of lengths and subset sums are stored as integer bitsets."""

    def __init__(self, lengths: Sequence[int], capacity: int, steps: float):
        self.capacity, self.steps = capacity, steps
        self.counts = [0] * (capacity + 1)
        self.lengths = []
        self.present = 0
        self.put_back(lengths)

    def put_back(self, lengths: Sequence[int]) -> None:
        for length in lengths:
            if not self.counts[length]:
                insort(self.lengths, length)
                self.present |= 1 << length
            self.counts[length] += 1

    def take(self, lengths: Sequence[int]) -> None:
        for length in lengths:
            self.counts[length] -= 1
            if not self.counts[length]:
                del self.lengths[bisect_left(self.lengths, length)]
                self.present ^= 1 << length

    def remaining(self) -> list[int]:
        return [length for length in self.lengths for _ in range(self.counts[length])]

    def fillings(self, max_waste: int) -> Iterator[BinContents]:
        """Yield undominated bins containing the largest piece that waste at most ``max_waste``, fullest first."""
        if not self.lengths or max_waste < 0:
            return
        self.steps -= 1
        largest = self.lengths[-1]
        residual = self.capacity - largest
        if self.counts[residual] > (residual == largest):
            # A single piece that fits exactly dominates every other completion.
            yield largest, residual
            return

        candidates = self.lengths[: bisect_right(self.lengths, residual)]
        counts = [self.counts[length] - (length == largest) for length in candidates]
        subset_sums = _subset_sums(candidates, counts, residual)
        for waste in range(min(max_waste, residual) + 1):
            if not subset_sums[-1] >> residual - waste & 1:
                continue
            for subset in _iter_subsets(
                candidates, counts, subset_sums, residual - waste, len(candidates)
            ):
                self.steps -= 1
                if self.steps <= 0:
                    return
                if not self._is_dominated(largest, subset, waste):
                    yield largest, *subset

    def _is_dominated(self, largest: int, subset: BinContents, waste: int) -> bool:
        """Return whether an excluded piece could be added, or replace part of ``subset`` without adding waste."""
        excluded = self.present
        for length in {largest, *subset}:
            if self.counts[length] == subset.count(length) + (length == largest):
                excluded ^= 1 << length
        single_sums = multi_sums = 0
        for length in subset:
            multi_sums |= (multi_sums | single_sums) << length
            single_sums |= 1 << length
        # Mark lengths that exceed a replaceable sum by 1 to ``waste``. Each pass doubles the range covered.
        improving_lengths = (1 | single_sums | multi_sums) << 1 if waste else 0
        covered = 1
        while covered < waste:
            improving_lengths |= improving_lengths << min(covered, waste - covered)
            covered *= 2
        return bool(excluded & (multi_sums | improving_lengths))


def _subset_sums(
    lengths: Sequence[int], counts: Sequence[int], max_sum: int
) -> list[int]:
    """Return, for each ``i``, a bitset of the sums up to ``max_sum`` reachable with the first ``i`` lengths."""
    mask = (2 << max_sum) - 1
    reachable = 1
    subset_sums = [1]
    for length, available in zip(lengths, counts):
        available = min(available, max_sum // length)
        copies = 1
        while available:
            reachable |= reachable << length * copies & mask
            available -= copies
            copies = min(2 * copies, available)
        subset_sums.append(reachable)
    return subset_sums


def _iter_subsets(
    lengths: list[int],
    counts: list[int],
    subset_sums: list[int],
    target: int,
    limit: int,
) -> Iterator[BinContents]:
    """Yield the multisets of the first ``limit`` lengths that sum to ``target``, longest pieces first."""
    if not target:
        yield ()
        return
    for index in reversed(range(bisect_right(lengths, target, hi=limit))):
        if not subset_sums[index + 1] >> target & 1:
            return
        length = lengths[index]
        for copies in range(min(counts[index], target // length), 0, -1):
            remainder = target - copies * length
            if subset_sums[index] >> remainder & 1:
                for suffix in _iter_subsets(
                    lengths, counts, subset_sums, remainder, index
                ):
                    yield (length,) * copies + suffix

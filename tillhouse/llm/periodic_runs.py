"""Detect periodic repetitions in text, such as looping model output and keyword stuffing.

A *run* is a maximal sequence of words with smallest period ``q`` (words ``q`` apart are identical) and a
length of at least ``max(min_length, 2 * q)`` words.

Periods are searched one octave at a time: 1, then 2 to 3, then 4 to 7. For each octave, a document is
split into overlapping tiles that are processed independently. Boundaries within a tile are spaced so
that every run in the octave crosses one, and two Z-functions per boundary give the left and right
extent of the repetition for all periods at once. The resulting fragments are shuffled by document and
period, then merged into complete runs. The total cost is O(n log n) in the number of words.
Only texts that may contain a run are shuffled for the final join; all other rows skip the shuffle.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.corpus import bind_once, null_to_empty, iter_text_blocks, text_hash
from tillhouse.operators.key_filter import KeyFilter
from tillhouse.runtime import materialize, union_by_name

MIN_LENGTH = 12
TILE_WORDS = 2048
# Tiles of texts above this size are repartitioned. For smaller texts, the shuffle costs more than the search.
SPREAD_BYTES = 1 << 20

_TILE_SCHEMA = (
    "document string, lowest_period bigint, reach bigint, first_owned bigint, owned bigint, first_held bigint,"
    " words binary"
)
_FRAGMENT_SCHEMA = "document string, period bigint, start bigint, end bigint"
_BLOCK_BYTES = 1 << 20
# Every run has a boundary followed by this many repeated words. Other boundaries can skip the Z-function.
_PROBE_WORDS = 3


def words(text: Column | str) -> Column:
    """Split text on ASCII whitespace. Null text returns an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(r"[^\x20\x09-\x0D]+"), 0)


def collapse_runs(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    tile_words: int = TILE_WORDS,
    spread_bytes: int = SPREAD_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, its ``runs``, and its ``text`` with repetitions removed.

    ``runs`` holds ``start``, ``length`` and ``period`` in words, ordered by start and then period. A word is
    removed if it falls in any run after the first period. The remaining words are joined by single spaces.

    There is exactly one output row per input row, including duplicates and rows with a null id. Null, empty
    or blank text has no runs and becomes an empty string. Long texts are searched in full, for periods up
    to half their length. Other columns are ignored. ``tile_words`` and ``spread_bytes`` only affect performance.
    """
    keyed_df = docs.select(
        "doc_id", "text", F.concat_ws(":", "doc_id", text_hash()).alias("document")
    )
    is_long = F.octet_length("text") > spread_bytes
    long_tiles = build_tiles(
        keyed_df.where(is_long), min_length, tile_words
    ).repartition("document", "lowest_period", "first_owned")
    short_fragments = keyed_df.where(~is_long).mapInArrow(
        lambda batches: _find_fragments(
            _split_into_tiles(min_length, tile_words, batches)
        ),
        _FRAGMENT_SCHEMA,
    )
    fragments = short_fragments.union(
        long_tiles.mapInArrow(_find_fragments, _FRAGMENT_SCHEMA)
    )
    joined_df = _join_runs(
        keyed_df,
        materialize(_group_runs_by_document(merge_fragments(fragments, min_length))),
    )

    def drop_repeated_words(all_words: Column) -> Column:
        gap_words = F.transform(
            "gaps", lambda gap: F.slice(all_words, gap.start + 1, gap.length)
        )
        trailing_words = F.slice(all_words, F.col("last_end") + 1, F.size(all_words))
        return F.coalesce(F.concat(F.flatten(gap_words), trailing_words), all_words)

    text = F.array_join(bind_once(words("text"), drop_repeated_words), " ")
    return joined_df.select(
        "doc_id", F.coalesce("runs", F.array()).alias("runs"), text.alias("text")
    )


def build_tiles(
    df: DataFrame, min_length: int = MIN_LENGTH, tile_words: int = TILE_WORDS
) -> DataFrame:
    """Return one row per ``document``, octave and tile, with ``words`` encoded as 32-bit ids.

    An octave covers periods from ``lowest_period`` up to twice that (exclusive), and each of its runs has at
    least ``reach`` repeated words. A tile is responsible for ``owned`` words starting at ``first_owned``.
    Its data starts at ``first_held`` and includes the overlap with adjacent tiles.
    """
    texts = df.select("document", null_to_empty("text").alias("text"))
    return texts.mapInArrow(
        partial(_split_into_tiles, min_length, tile_words), _TILE_SCHEMA
    )


def merge_fragments(fragments: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Merge fragments that overlap by at least one period into complete runs."""
    window = Window.partitionBy("document", "period").orderBy("start", "end")
    previous_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_run_start = F.coalesce(
        previous_end - F.col("start") < F.col("period"), F.lit(True)
    )
    # Duplicate rows produce identical fragments, so deduplicate first to keep window partitions small.
    numbered = fragments.distinct().withColumn(
        "run", F.count_if(is_run_start).over(window)
    )
    runs = numbered.groupBy("document", "period", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return runs.where(
        F.col("end") - F.col("start")
        >= F.greatest(F.lit(min_length), 2 * F.col("period"))
    ).drop("run")


def z_function(items: list) -> list[int]:
    """Return the longest common prefix length of ``items`` and each of its suffixes, in linear time."""
    size = len(items)
    z, left, right = [size] * size, 0, 0
    for i in range(1, size):
        length = min(z[i - left], right - i) if i < right else 0
        while i + length < size and items[length] == items[i + length]:
            length += 1
        z[i] = length
        if i + length > right:
            left, right = i, i + length
    return z


def _group_runs_by_document(runs: DataFrame) -> DataFrame:
    """Collect each document's runs (fewer than its word count) and the ``gaps`` between the removed ranges."""
    first_dropped = F.col("start") + F.col("period")
    preceding_window = (
        Window.partitionBy("document")
        .orderBy(first_dropped)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = runs.withColumn(
        "kept_from", F.coalesce(F.max("end").over(preceding_window), F.lit(0))
    )
    gap = F.struct(
        F.col("kept_from").alias("start"),
        (first_dropped - F.col("kept_from")).alias("length"),
    )
    run = F.struct("start", (F.col("end") - F.col("start")).alias("length"), "period")
    return offsets_df.groupBy("document").agg(
        F.sort_array(F.collect_list(run)).alias("runs"),
        F.sort_array(F.collect_list(F.when(gap.length > 0, gap))).alias("gaps"),
        F.max("end").alias("last_end"),
    )


def _join_runs(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Left join runs on ``document``, using a Bloom filter to shuffle only the rows that may have a match."""
    # A semi join would be pushed below the text hash projection and recompute the hash for each filter bit.
    flagged_df = KeyFilter.of(runs, "document").flagged(df, "document", "may_repeat")
    # A hash join avoids sorting and spilling texts. Runs are not broadcast: they are far larger in memory than on disk.
    joined_df = flagged_df.where("may_repeat").join(
        runs.hint("shuffle_hash"), "document", "left"
    )
    return union_by_name([joined_df, flagged_df.where("NOT may_repeat")])


def _split_into_tiles(
    min_length: int, tile_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        # Dictionary encoding gives two words the same id if and only if they are identical.
        tokens = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(block["text"]))
        word_ids = pc.dictionary_encode(tokens.values).indices.to_numpy()
        encoded_texts = [
            word_ids[start:end] for start, end in pairwise(tokens.offsets.to_pylist())
        ]
        documents, min_period = (
            list(zip(block["document"].to_pylist(), encoded_texts)),
            1,
        )
        while documents := [
            (doc_key, ids)
            for doc_key, ids in documents
            if len(ids) >= max(min_length, 2 * min_period)
        ]:
            reach = max(
                min_period, (min_length + 1) // 2, min_length - 2 * min_period + 1
            )
            tile_size = max(tile_words, 4 * min_period)
            rows = []
            for doc_key, ids in documents:
                for tile_start in range(0, len(ids) - min_period, tile_size):
                    tile_slice = slice(
                        max(tile_start - reach, 0),
                        tile_start + tile_size + 2 * min_period + reach,
                    )
                    rows.append(
                        (
                            doc_key,
                            min_period,
                            reach,
                            tile_start,
                            tile_size,
                            tile_slice.start,
                            ids[tile_slice].tobytes(),
                        )
                    )
            yield _to_record_batch(rows, _TILE_SCHEMA)
            min_period *= 2


def _find_fragments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    renamed_batches = (batch.rename_columns({"words": "text"}) for batch in batches)
    for block in iter_text_blocks(renamed_batches, _BLOCK_BYTES):
        octaves = (
            block.filter(pc.equal(block["lowest_period"], min_period))
            for min_period in block["lowest_period"].unique()
        )
        if fragments := [
            fragment
            for octave in octaves
            for fragment in _find_octave_fragments(octave)
        ]:
            yield _to_record_batch(fragments, _FRAGMENT_SCHEMA)


def _to_record_batch(rows: list, schema: str) -> pa.RecordBatch:
    return pa.record_batch(
        list(map(pa.array, zip(*rows))),
        [field.split()[0] for field in schema.split(",")],
    )


def _find_octave_fragments(block: pa.RecordBatch) -> list[list]:
    """Find the fragments in one octave's tiles, merging those from adjacent boundaries before the shuffle."""
    min_period = block["lowest_period"][0].as_py()
    reach = block["reach"][0].as_py()
    tiles = list(map(partial(np.frombuffer, dtype=np.int32), block["text"].to_pylist()))
    tile_offsets = block["first_held"].to_numpy()
    owned_starts = block["first_owned"].to_numpy() - tile_offsets

    fragments, last_fragments = [], {}
    for tile_index, boundary in _find_candidate_boundaries(
        tiles, owned_starts, owned_starts + block["owned"].to_numpy(), min_period, reach
    ):
        for period, start, end in _find_boundary_repeats(
            tiles[tile_index], boundary, min_period, reach
        ):
            start = start + int(tile_offsets[tile_index])
            end = end + int(tile_offsets[tile_index])
            if (previous := last_fragments.get((tile_index, period))) and previous[
                -1
            ] - start >= period:
                previous[-1] = end
            else:
                last_fragments[tile_index, period] = [
                    block["document"][tile_index].as_py(),
                    period,
                    start,
                    end,
                ]
                fragments.append(last_fragments[tile_index, period])
    return fragments


def _find_candidate_boundaries(
    tiles: list[np.ndarray],
    owned_starts: np.ndarray,
    owned_ends: np.ndarray,
    min_period: int,
    reach: int,
) -> Iterator[tuple[int, int]]:
    """Return the tile index and position of each boundary whose probe words repeat at a period in the octave.

    Boundaries are spaced so that any ``reach`` repeated words contain a boundary and its probe words.
    """
    probe_size = min(_PROBE_WORDS, reach)
    stride = reach - probe_size + 1
    sizes = np.array([len(tile) for tile in tiles])
    counts = -((owned_starts - np.minimum(owned_ends, sizes - min_period)) // stride)
    tile_indices = np.repeat(np.arange(len(tiles)), counts)
    positions = owned_starts[tile_indices] + stride * (
        np.arange(len(tile_indices)) - (np.cumsum(counts) - counts)[tile_indices]
    )

    # A window that extends into the next tile can only cause a false positive.
    flat = np.concatenate([*tiles, np.full(2 * min_period + probe_size, -1, np.int32)])
    windows = np.lib.stride_tricks.sliding_window_view(flat, min_period)
    offsets = positions + (np.cumsum(sizes) - sizes)[tile_indices]
    boundary, shift = np.nonzero(windows[offsets + min_period] == flat[offsets, None])
    for step in range(1, probe_size):
        is_match = (
            flat[offsets[boundary] + step]
            == flat[offsets[boundary] + min_period + shift + step]
        )
        boundary = boundary[is_match]
        shift = shift[is_match]
    candidates = np.unique(boundary)
    return zip(tile_indices[candidates].tolist(), positions[candidates].tolist())


def _find_boundary_repeats(
    tile: np.ndarray, boundary: int, min_period: int, reach: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(period, start, end)`` for each repetition crossing a boundary, extended up to ``reach`` words each way."""
    after = tile[boundary : boundary + 2 * min_period + reach].tolist()
    z_forward = z_function(after)
    periods = []
    root_length = 1
    for period in range(min_period, min(2 * min_period, len(after))):
        if z_forward[period]:
            # Find the smallest period of the first ``period`` words. If it divides ``period``, it is the run's true period.
            while root_length + z_forward[root_length] < period:
                root_length += 1
            if root_length == period or period % root_length:
                periods.append(period)
    if not periods:
        return

    before = tile[max(boundary - reach, 0) : boundary][::-1].tolist()
    z_backward = z_function([*before, None, *after[periods[-1] - 1 :: -1], *before, -1])
    for period in periods:
        left_length = z_backward[len(before) + 1 + periods[-1] - period]
        right_length = min(z_forward[period], reach)
        if left_length + right_length >= reach:
            yield period, boundary - left_length, boundary + right_length + period

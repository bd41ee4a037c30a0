"""Near-duplicate detection using SimHash and pivot-based candidate filtering.

By the triangle inequality, the Hamming distance between two fingerprints is at least the difference
between their distances to any pivot. A table of distances to many pivots therefore prunes most pairs
by their largest coordinate difference, and only the remaining candidates are verified.

Pivot filtering alone would leave a fixed fraction of all pairs, so fingerprints are first bucketed into
cells. Fingerprints within ``d`` bits match on at least one of any ``d + 1`` disjoint bit blocks, and those
that match on a block share a cell. Oversized cells are split recursively on their remaining bits. No
match is missed, and no cell exceeds ``cell_size``, regardless of the number of near-duplicates.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import filter_by_doc_keys, null_to_empty, mix64, text_hash
from tillhouse.operators.components import connected_components, merge_nodes
from tillhouse.operators.joins import broadcast_if_small, salted_join
from tillhouse.runtime import materialize, union_by_name

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SHINGLE_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 16
_CELL_KEY = ("free", "fixed")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    n_pivots: int = 32,
    cell_size: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (bigint), ``component_id`` and ``text_hash`` for each document.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id in the connected component. Null or blank text has fingerprint
    zero. Duplicate rows are preserved. Documents with a null id are linked as usual but never label a
    component, so ``component_id`` is null if all its ids are null. Empty input produces empty output.
    ``n_pivots`` and ``cell_size`` only affect performance.
    """
    fingerprints_df = materialize(compute_fingerprints(docs, shingle_words))
    # Deduplicate identical fingerprints into a single graph node.
    nodes_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges_df = materialize(
        find_spanning_edges(
            nodes_df.select("fingerprint"), max_distance, n_pivots, cell_size
        )
    )

    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "fingerprint"
    )
    linked_df = materialize(nodes_df.join(components_df, "fingerprint"))
    min_ids_df = linked_df.groupBy("component").agg(
        F.min("first_id").alias("linked_id")
    )
    labeled_df = salted_join(linked_df, min_ids_df, "component").select(
        "fingerprint", "linked_id"
    )
    groups_df = nodes_df.join(labeled_df, "fingerprint", "left").select(
        "fingerprint", F.coalesce("linked_id", "first_id").alias("component_id")
    )
    members_df = salted_join(fingerprints_df, materialize(groups_df), "fingerprint")
    return members_df.select("doc_id", "fingerprint", "component_id", "text_hash")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one copy of the row with the smallest id in each near-duplicate group, preserving all columns.

    Distinct texts are all kept if they share that id or belong to a group with only null ids.
    """
    groups_df = near_duplicate_groups(docs, shingle_words, max_distance)
    return filter_by_doc_keys(
        docs, groups_df.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the ``simhash`` of the full text as ``fingerprint``."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = np.array(
                [simhash(text.as_py(), shingle_words) for text in batch["text"]],
                np.uint64,
            )
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(fingerprints.view(np.int64))
            )

    df = docs.select(
        "doc_id",
        text_hash().alias("text_hash"),
        null_to_empty("text").cast("binary").alias("text"),
    )
    return df.mapInArrow(
        fingerprint_batches,
        df.drop("text").withColumn("fingerprint", F.expr("bigint(NULL)")).schema,
    )


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a fingerprint from the bits set in more than half of the XXH64 hashes of the text's word shingles.

    The text is split on ASCII whitespace and only A-Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SHINGLE_SEED)), "<u8"
    )
    bit_counts = sum(
        np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        .reshape(-1, 64)
        .sum(0, np.uint32)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little"
    )


def find_spanning_edges(
    nodes_df: DataFrame, max_distance: int, n_pivots: int = 32, cell_size: int = 1024
) -> DataFrame:
    """Return edges ``(a, b)`` over distinct fingerprints that give the same components as all near-duplicate pairs."""
    pivots = mix64(np.arange(1, n_pivots + 1, dtype=np.uint64))
    cells_df = (
        _assign_cells(nodes_df, max_distance, cell_size)
        .repartition(*_CELL_KEY)
        .sortWithinPartitions(*_CELL_KEY)
    )
    search_partition = partial(
        _search_cells, references=pivots, max_distance=max_distance
    )
    return cells_df.select("fingerprint", *_CELL_KEY).mapInArrow(
        search_partition, "a bigint, b bigint"
    )


def _assign_cells(nodes_df: DataFrame, max_distance: int, cell_size: int) -> DataFrame:
    """Assign each fingerprint to several cells. Members of a cell share the ``fixed`` bits outside the ``free`` mask."""
    split_cells = partial(_split_by_bit_blocks, blocks=max_distance + 1)
    members_df = nodes_df.select("fingerprint", F.lit(-1).cast("bigint").alias("free"))
    completed_dfs = []
    while True:
        members_df = members_df.select("fingerprint", "free").mapInArrow(
            split_cells, "fingerprint bigint, free bigint"
        )
        members_df = materialize(
            members_df.withColumn("fixed", F.expr("fingerprint & ~free"))
        )
        needs_split = (F.col("count") > cell_size) & (
            F.bit_count("free") > max_distance
        )
        oversized_df = materialize(
            members_df.groupBy(*_CELL_KEY).count().where(needs_split).select(*_CELL_KEY)
        )
        if oversized_df.isEmpty():
            return union_by_name([*completed_dfs, members_df])
        oversized_df = broadcast_if_small(oversized_df)
        completed_dfs.append(members_df.join(oversized_df, list(_CELL_KEY), "anti"))
        members_df = members_df.join(oversized_df, list(_CELL_KEY), "semi")


def _split_by_bit_blocks(
    batches: Iterator[pa.RecordBatch], blocks: int
) -> Iterator[pa.RecordBatch]:
    """Split the free bits into blocks round-robin and emit each row once per block, with that block cleared in ``free``."""
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        masks = batch["free"].to_numpy().view(np.uint64)
        for mask in np.unique(masks).tolist():
            members = fingerprints[masks == mask]
            free_bits = [
                1 << position for position in range(64) if mask >> position & 1
            ]
            submasks = np.array(
                [mask - sum(free_bits[block::blocks]) for block in range(blocks)],
                np.uint64,
            )
            yield pa.record_batch(
                {
                    "fingerprint": np.tile(members, blocks),
                    "free": np.repeat(submasks.view(np.int64), len(members)),
                }
            )


def _search_cells(
    batches: Iterator[pa.RecordBatch], references: np.ndarray, max_distance: int
) -> Iterator[pa.RecordBatch]:
    for fingerprints, cell_ids in _iter_complete_cells(batches):
        non_singleton = np.bincount(cell_ids)[cell_ids] > 1
        a, b = find_near_pairs(
            fingerprints[non_singleton].view(np.uint64),
            cell_ids[non_singleton],
            references,
            max_distance,
        )
        if len(a):
            # A dense group has far more pairs than members; one edge per member preserves connectivity.
            nodes, roots = (
                endpoints.view(np.int64) for endpoints in merge_nodes(a, b, a, b)
            )
            yield pa.record_batch(
                {"a": nodes[nodes != roots], "b": roots[nodes != roots]}
            )


def _iter_complete_cells(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield arrays of fingerprints and cell ids from sorted batches, never splitting a cell across yields."""
    buffered_rows = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [buffered_rows, [column.to_numpy() for column in batch.columns]]
        )
        cell_ids = np.concatenate(
            [[0], np.cumsum((rows[1:, 1:] != rows[1:, :-1]).any(axis=0))]
        )
        last_cell_start = np.searchsorted(cell_ids, cell_ids[-1])
        yield rows[0, :last_cell_start], cell_ids[:last_cell_start]
        buffered_rows = rows[:, last_cell_start:]
    yield buffered_rows[0], np.zeros(buffered_rows.shape[1], np.int64)


def find_near_pairs(
    fingerprints: np.ndarray,
    cell_ids: np.ndarray,
    references: np.ndarray,
    max_distance: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs of fingerprints that share a cell and differ in at most ``max_distance`` bits."""
    distances = np.bitwise_count(fingerprints[:, None] ^ references).astype(np.int8)
    order = np.lexsort((distances[:, 0], cell_ids))
    fingerprints = fingerprints[order]
    cell_ids = cell_ids[order]
    distances = distances[order]

    # Each cell is sorted by distance to the first pivot, so a row's scan can stop once that pivot rules out a pair.
    left = np.arange(len(fingerprints))
    matches = [np.empty((2, 0), np.uint64)]
    for lag in count(1):
        left = left[left + lag < len(fingerprints)]
        left = left[
            (cell_ids[left + lag] == cell_ids[left])
            & (distances[left + lag, 0] - distances[left, 0] <= max_distance)
        ]
        if not len(left):
            return tuple(np.hstack(matches))
        candidates = left[
            np.abs(distances[left + lag] - distances[left]).max(axis=1) <= max_distance
        ]
        pairs = np.stack([fingerprints[candidates], fingerprints[candidates + lag]])
        matches.append(pairs[:, np.bitwise_count(pairs[0] ^ pairs[1]) <= max_distance])

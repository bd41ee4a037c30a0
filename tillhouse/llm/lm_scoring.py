"""Score documents with a word n-gram model smoothed by deleted interpolation.

A token's probability interpolates the uniform distribution and the maximum-likelihood estimates of
every order. The weights depend on the context's bucket: the length of its longest suffix seen in
training, and the binary logarithm of that suffix's count. Each bucket's weights are fitted by
expectation-maximisation (EM) on leave-one-out counts: every training document in turn is removed
from the counts and predicted from the rest.

Nothing is pruned, so the counts grow with the corpus and are never broadcast. Documents are stored
in blocks. A block sends each of its distinct n-grams once, as a 64-bit hash with its count, to the
shard that owns the hash, and gets the corpus totals back in the same order. This pre-aggregation
limits skew: a very frequent word costs one entry per block.

The numbers of blocks and shards both grow with the corpus, so the message count would grow
quadratically. Above ``MAX_FAN_OUT`` shards, messages go through relays, each of which aggregates one
hash range for a subset of blocks. Fan-out and fan-in then drop to about the square root of the shard
count, and a very frequent word costs one entry per relay of its range. Both paths give the same totals.
"""

import math
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillhouse.llm.corpus import null_to_empty, mix64, iter_text_blocks
from tillhouse.runtime import (
    materialize,
    shuffle_cleanup,
    shuffle_partitions,
    union_by_name,
)

MAX_ORDER = 5
BLOCK_BYTES = 4 << 20
TOKENS_PER_SHARD = 1 << 20
MAX_FAN_OUT = 1 << 13

# Words never contain whitespace, so whitespace characters are safe to use as sentinel tokens.
_START = xxhash.xxh3_64_intdigest(b"\t")
_END = xxhash.xxh3_64_intdigest(b"\n")
_BUCKETS_PER_ORDER = 64
# Leave-one-out estimates are quantized to log2 steps below the token's highest estimate.
_STEP_BITS, _MAX_STEPS, _ZERO_STEPS = 5, 24, 31
_EM_ITERATIONS = 200
_MAX_TASKS = 1 << 17
# Header of a compressed integer array: element count and bytes per element.
_HEADER_FORMAT = "<IB"

_BLOCKS_SCHEMA = (
    "block bigint, doc_ids array<bigint>, train array<boolean>, lengths binary, words binary, vocabulary binary, "
    "tokens bigint, train_tokens bigint, train_docs bigint"
)
_COUNTS_SCHEMA = "shard int, block bigint, keys binary, counts binary"
_TOTALS_SCHEMA = "shard int, block bigint, n int, totals binary, distinct bigint"
_SCORES_SCHEMA = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double"

UNIGRAM_SCORES_SQL = r"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM (
        SELECT doc_id, held_out,
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
        FROM documents
    )
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
       (SELECT coalesce(sum(c), 0) FROM counts)::BIGINT AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (SELECT coalesce(sum(c), 0) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""


@dataclass(frozen=True)
class CorpusStats:
    """The n-gram order of a model and the size of its training set."""

    order: int
    documents: int
    tokens: int
    distinct_tokens: int


@dataclass(frozen=True)
class InterpolatedModel:
    """Materialized document blocks, their n-gram training counts, and the fitted interpolation weights.

    ``weights`` has a row per bucket, and a column for the uniform distribution and for each order.
    """

    corpus: CorpusStats
    blocks: DataFrame
    totals: DataFrame
    weights: np.ndarray

    def scores(self) -> DataFrame:
        scored = _apply_per_block(
            self.blocks,
            self.totals,
            partial(_score_block, self.corpus, self.weights),
            _SCORES_SCHEMA,
        )
        return scored.select(
            *("doc_id", "held_out", "n_tokens", "n_known"),
            F.lit(self.corpus.tokens).cast("bigint").alias("train_tokens"),
            *("base_score", "score"),
            F.pow(10.0, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
        )


def score_documents(
    docs: DataFrame, held_out: Column, order: int = 3, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Train on the documents where ``held_out`` is false or null, and score every row.

    Text is split on ASCII whitespace, A-Z is lowercased, and one end token is appended; a null or
    empty text has only the end token. The result has ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (the log10 probability
    under an add-one unigram baseline), ``score`` (the log10 probability under this model) and
    ``perplexity``. Duplicate rows are counted and scored separately, and null ids are preserved. With
    no training data, every token is unknown and all scores are 0. Empty input gives empty output.
    Long texts are never split or truncated: each is counted and scored by a single task.
    """
    return fit(docs, held_out, order, block_bytes).scores()


def fit(
    docs: DataFrame, held_out: Column, order: int = 3, block_bytes: int = BLOCK_BYTES
) -> InterpolatedModel:
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 1 to {MAX_ORDER}")
    spark = docs.sparkSession
    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        (~held_out.eqNullSafe(True)).alias("train"),
        null_to_empty("text").alias("text"),
    )
    # Count one order at a time, so only that order's shuffle files are on disk.
    with shuffle_cleanup(spark):
        blocks = materialize(
            texts.mapInArrow(partial(_tokenize, block_bytes), _BLOCKS_SCHEMA)
        )
        sizes = blocks.agg(
            *map(F.sum, ("tokens", "train_docs", "train_tokens"))
        ).first()
        total_tokens, train_docs, train_tokens = (size or 0 for size in sizes)
        shards = max(
            shuffle_partitions(spark), math.ceil(total_tokens / TOKENS_PER_SHARD)
        )

        totals = [materialize(_count(blocks, n, shards)) for n in range(1, order + 1)]
        corpus = CorpusStats(
            order,
            train_docs,
            train_tokens,
            totals[0].agg(F.sum("distinct")).first()[0] or 0,
        )
        return InterpolatedModel(
            corpus,
            blocks,
            union_by_name(totals),
            _fit_interpolation_weights(corpus, blocks, union_by_name(totals)),
        )


def _count(blocks: DataFrame, n: int, shards: int) -> DataFrame:
    """Compute the corpus totals of each block's n-grams, in chunks to be concatenated in ``shard`` order."""

    def count_per_block(n_partitions: int) -> DataFrame:
        return blocks.mapInArrow(
            partial(_count_block_ngrams, n, n_partitions), _COUNTS_SCHEMA
        )

    def sum_per_shard(counts: DataFrame) -> DataFrame:
        return _group_by_partition_id(counts, "shard", shards).applyInArrow(
            lambda messages: _sum_shard_counts(n, messages), _TOTALS_SCHEMA
        )

    if shards <= MAX_FAN_OUT:
        return sum_per_shard(count_per_block(shards))
    n_ranges = math.isqrt(shards)
    relay_id = F.col("shard") * n_ranges + F.pmod(
        F.xxhash64("block"), F.lit(n_ranges)
    ).cast("int")
    counts_by_relay = _group_by_partition_id(
        count_per_block(n_ranges).withColumn("relay", relay_id), "relay", n_ranges**2
    )
    shard_totals = materialize(
        sum_per_shard(
            counts_by_relay.applyInArrow(
                lambda messages: _relay_counts(shards, messages), _COUNTS_SCHEMA
            )
        )
    )
    totals_by_relay = _group_by_partition_id(
        shard_totals.withColumn("relay", F.col("block").cast("int")),
        "relay",
        n_ranges**2,
    )
    return counts_by_relay.cogroup(totals_by_relay).applyInArrow(
        lambda messages, replies: _relay_totals(n, messages, replies), _TOTALS_SCHEMA
    )


def _group_by_partition_id(df: DataFrame, owner: str, n_partitions: int) -> GroupedData:
    return df.repartitionById(min(n_partitions, _MAX_TASKS), owner).groupBy(owner)


def _fit_interpolation_weights(
    corpus: CorpusStats, blocks: DataFrame, totals: DataFrame
) -> np.ndarray:
    """Fit each bucket's weights, collecting only the weights to the driver. Empty buckets get uniform weights."""
    events = _apply_per_block(
        blocks,
        totals,
        partial(_count_leave_one_out_estimates, corpus),
        "bucket int, steps bigint, tokens bigint",
    )
    event_counts = events.groupBy("bucket", "steps").agg(
        F.sum("tokens").alias("tokens")
    )
    fitted_weights = event_counts.groupBy("bucket").applyInArrow(
        lambda histogram: _fit_bucket_weights_em(corpus.order, histogram),
        "bucket int, weights array<double>",
    )
    weights = np.array(
        [
            _uniform_weights(corpus.order, b)
            for b in range((corpus.order + 1) * _BUCKETS_PER_ORDER)
        ]
    )
    for bucket, bucket_weights in fitted_weights.collect():
        weights[bucket] = bucket_weights
    return weights


def _apply_per_block(
    blocks: DataFrame, totals: DataFrame, step: partial, schema: str
) -> DataFrame:
    cogrouped = blocks.groupBy("block").cogroup(
        totals.drop("distinct").groupBy("block")
    )
    return cogrouped.applyInArrow(
        lambda block_row, replies: step(_TokenBlock(block_row), replies), schema
    )


class _TokenBlock:
    """A block of documents, decoded into flat token arrays."""

    def __init__(self, row: pa.Table | pa.RecordBatch):
        self.id = row["block"][0].as_py()
        self.doc_ids = row["doc_ids"][0].values
        self.train = row["train"][0].values.to_numpy(zero_copy_only=False)
        self.lengths = _decompress_ints(row["lengths"][0].as_py()).astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.tokens = _decompress_ints(row["vocabulary"][0].as_py()).astype(np.uint64)[
            _decompress_ints(row["words"][0].as_py())
        ]

    @cached_property
    def documents(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def ngrams(self, n: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each token."""
        return (
            self.tokens
            if n == 1
            else mix64(self.previous(self.ngrams(n - 1), _START)) + self.tokens
        )

    def previous(self, values: np.ndarray, start_value: int) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[self.starts] = start_value
        return shifted

    def training_counts(self, n: int, replies: pa.Table, deleted: bool) -> np.ndarray:
        """Return the training count of the n-gram ending at each token, excluding its own document if ``deleted``."""
        totals = _concat_shard_totals(replies.filter(pc.equal(replies["n"], n)))
        order, is_run_start = _sort_and_mark_runs(self.ngrams(n))
        counts = totals[np.cumsum(is_run_start) - 1]
        if deleted:
            # Within a run of equal n-grams, occurrences from the same document are contiguous.
            doc_indices = self.documents[order]
            is_run_start[1:] |= doc_indices[1:] != doc_indices[:-1]
            in_doc_counts = np.diff(np.flatnonzero(is_run_start), append=len(order))
            counts -= np.repeat(
                in_doc_counts * self.train[doc_indices[is_run_start]], in_doc_counts
            )
        return _restore_order(counts, order)


def _sort_and_mark_runs(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a stable argsort of the hashes and a mask marking the start of each run of equal sorted values."""
    # Sorting values is several times faster than argsort, so pack each index into its hash's low bits.
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        # Some hashes differ only in the overwritten bits, so re-sort on the full hash.
        correction = np.argsort(sorted_hashes, kind="stable")
        order = order[correction]
        sorted_hashes = sorted_hashes[correction]
    return order, np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])


def _restore_order(values: np.ndarray, order: np.ndarray) -> np.ndarray:
    restored = np.empty_like(values)
    restored[order] = values
    return restored


def _tokenize(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block_index, rows in enumerate(iter_text_blocks(batches, block_bytes)):
        split = pc.ascii_split_whitespace(pc.ascii_lower(rows["text"]))
        is_word = pc.greater(pc.binary_length(split.flatten()), 0)
        words = split.flatten().filter(is_word).cast(pa.binary()).dictionary_encode()
        n_words = np.bincount(
            split.value_parent_indices().filter(is_word).to_numpy(), minlength=len(rows)
        )
        vocabulary = np.array(
            [*map(xxhash.xxh3_64_intdigest, words.dictionary.to_pylist()), _END],
            np.uint64,
        )
        token_ids = np.insert(
            words.indices.to_numpy(), np.cumsum(n_words), len(vocabulary) - 1
        )
        is_train = rows["train"].to_numpy(zero_copy_only=False)
        yield pa.record_batch(
            {
                "block": [TaskContext.get().partitionId() << 32 | block_index],
                "doc_ids": pa.ListArray.from_arrays([0, len(rows)], rows["doc_id"]),
                "train": pa.ListArray.from_arrays([0, len(rows)], rows["train"]),
                "lengths": [_compress_ints(n_words + 1)],
                "words": [_compress_ints(token_ids)],
                "vocabulary": [_compress_ints(vocabulary)],
                "tokens": [len(token_ids)],
                "train_tokens": [int((n_words + 1)[is_train].sum())],
                "train_docs": [int(is_train.sum())],
            }
        )


def _count_block_ngrams(
    n: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's distinct n-grams and training counts, partitioned into one hash range per shard."""
    for block in (
        _TokenBlock(batch.slice(row_index, 1))
        for batch in batches
        for row_index in range(len(batch))
    ):
        ngrams = block.ngrams(n)
        keys, counts = np.unique(ngrams, return_counts=True)
        held_out_keys, held_out_counts = np.unique(
            ngrams[~np.repeat(block.train, block.lengths)], return_counts=True
        )
        counts[np.searchsorted(keys, held_out_keys)] -= held_out_counts
        yield _build_shard_messages(block.id, keys, counts, shards)


def _build_shard_messages(
    sender_id: int, keys: np.ndarray, counts: np.ndarray, shards: int
) -> pa.RecordBatch:
    """Range-partition sorted keys and their counts into one row per non-empty shard."""
    shard_ids = (keys >> np.uint64(1)) // np.uint64(2**63 // shards + 1)
    split_indices = np.flatnonzero(shard_ids[1:] != shard_ids[:-1]) + 1
    return pa.record_batch(
        {
            "shard": shard_ids[np.append(0, split_indices)].astype(np.int32),
            "block": np.full(len(split_indices) + 1, sender_id),
            "keys": [
                _compress_ints(np.diff(chunk, prepend=np.uint64(0)))
                for chunk in np.split(keys, split_indices)
            ],
            "counts": [
                _compress_ints(chunk) for chunk in np.split(counts, split_indices)
            ],
        }
    )


class _MergedCounts:
    """Messages aggregated by key: the distinct ``keys`` in ascending order and their summed ``counts``."""

    def __init__(self, messages: pa.Table):
        key_chunks = [
            np.cumsum(_decompress_ints(deltas), dtype=np.uint64)
            for deltas in messages["keys"].to_pylist()
        ]
        self.rows = messages
        self.cuts = np.cumsum([len(chunk) for chunk in key_chunks])[:-1]
        keys = np.concatenate(key_chunks)
        order, is_run_start = _sort_and_mark_runs(keys)
        self.keys = keys[order[is_run_start]]
        self.numbers = _restore_order(np.cumsum(is_run_start) - 1, order)
        counts = np.concatenate(
            [_decompress_ints(chunk) for chunk in messages["counts"].to_pylist()]
        )
        self.counts = np.bincount(self.numbers, counts).astype(np.int64)

    def answers(self, n: int, totals: np.ndarray, distinct: int) -> pa.Table:
        """Build one reply per sender with its keys' totals. Only the first carries the distinct n-gram count."""
        return pa.table(
            {
                "shard": self.rows["shard"],
                "block": self.rows["block"],
                "n": np.full(len(self.rows), n, np.int32),
                "totals": [
                    _compress_ints(chunk)
                    for chunk in np.split(totals[self.numbers], self.cuts)
                ],
                "distinct": [distinct] + [0] * (len(self.rows) - 1),
            }
        )


def _sum_shard_counts(n: int, messages: pa.Table) -> pa.Table:
    merged = _MergedCounts(messages)
    return merged.answers(n, merged.counts, int(np.count_nonzero(merged.counts)))


def _relay_counts(shards: int, messages: pa.Table) -> pa.Table:
    """Merge a relay's counts and forward them to the shards, using the relay id as the block id."""
    merged = _MergedCounts(messages)
    return pa.table(
        _build_shard_messages(
            messages["relay"][0].as_py(), merged.keys, merged.counts, shards
        )
    )


def _relay_totals(n: int, messages: pa.Table, replies: pa.Table) -> pa.Table:
    return _MergedCounts(messages).answers(
        n, _concat_shard_totals(replies), pc.sum(replies["distinct"]).as_py()
    )


def _concat_shard_totals(replies: pa.Table) -> np.ndarray:
    return np.concatenate(
        [
            _decompress_ints(chunk)
            for chunk in replies.sort_by("shard")["totals"].to_pylist()
        ]
    ).astype(np.int64)


def _estimate_token_probabilities(
    corpus: CorpusStats, block: _TokenBlock, replies: pa.Table, deleted: bool
) -> tuple[np.ndarray, ...]:
    """Return each token's bucket, probability estimates (uniform in row 0, order n in row n) and unigram count."""
    estimates = np.zeros((corpus.order + 1, len(block.tokens)))
    estimates[0] = 1 / (corpus.distinct_tokens + 1)
    buckets = np.zeros(len(block.tokens), np.int64)
    context_counts = np.repeat(corpus.tokens - deleted * block.lengths, block.lengths)
    for n in range(1, corpus.order + 1):
        counts = block.training_counts(n, replies, deleted)
        is_seen = context_counts > 0
        np.divide(counts, context_counts, out=estimates[n], where=is_seen)
        buckets[is_seen] = n * _BUCKETS_PER_ORDER + (
            np.frexp(context_counts[is_seen])[1] if n > 1 else 0
        )
        if n == 1:
            unigram_counts = counts
        # An n-gram that precedes a token always has a successor, so its count is the next order's context count.
        context_counts = block.previous(counts, corpus.documents - deleted)
    return buckets, estimates, unigram_counts


def _count_leave_one_out_estimates(
    corpus: CorpusStats, block: _TokenBlock, replies: pa.Table
) -> pa.Table:
    """Count training tokens by bucket and quantized estimates, predicting each without its own document."""
    buckets, estimates, _ = _estimate_token_probabilities(
        corpus, block, replies, deleted=True
    )
    event_keys = buckets
    max_estimate = estimates.max(axis=0)
    for estimate in estimates:
        log2_steps = np.rint(
            np.log2(max_estimate / np.maximum(estimate, max_estimate / 2**_MAX_STEPS))
        ).astype(np.int64)
        event_keys = event_keys << _STEP_BITS | np.where(
            estimate > 0, log2_steps, _ZERO_STEPS
        )
    event_keys, token_counts = np.unique(
        event_keys[block.train[block.documents]], return_counts=True
    )
    buckets, steps = np.divmod(event_keys, 1 << _STEP_BITS * len(estimates))
    return pa.table(
        {"bucket": buckets.astype(np.int32), "steps": steps, "tokens": token_counts}
    )


def _uniform_weights(order: int, bucket: int) -> np.ndarray:
    is_usable = np.arange(order + 1) <= bucket // _BUCKETS_PER_ORDER
    return is_usable / is_usable.sum()


def _fit_bucket_weights_em(order: int, histogram: pa.Table) -> pa.Table:
    """Fit one bucket's weights by EM. One pseudocount, split evenly, keeps every usable weight above zero."""
    histogram = histogram.sort_by("steps")
    steps = (
        histogram["steps"].to_numpy()[:, None] >> _STEP_BITS * np.arange(order, -1, -1)
        & _ZERO_STEPS
    )
    estimates = np.where(steps == _ZERO_STEPS, 0, 0.5**steps)
    token_counts = histogram["tokens"].to_numpy()
    weights = prior = _uniform_weights(order, histogram["bucket"][0].as_py())
    for _ in range(_EM_ITERATIONS):
        expected_counts = (
            weights * ((token_counts / (estimates @ weights)) @ estimates) + prior
        )
        weights = expected_counts / expected_counts.sum()
    return pa.table({"bucket": histogram["bucket"][:1], "weights": [weights.tolist()]})


def _score_block(
    corpus: CorpusStats, weights: np.ndarray, block: _TokenBlock, replies: pa.Table
) -> pa.Table:
    buckets, estimates, unigram_counts = _estimate_token_probabilities(
        corpus, block, replies, deleted=False
    )
    interpolated_probs = sum(
        weights[:, n][buckets] * estimate for n, estimate in enumerate(estimates)
    )
    add_one_probs = (unigram_counts + 1) / (corpus.tokens + corpus.distinct_tokens + 1)
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "held_out": ~block.train,
            "n_tokens": block.lengths,
            "n_known": np.add.reduceat(
                (unigram_counts > 0).astype(np.int64), block.starts
            ),
            "base_score": np.add.reduceat(np.log10(add_one_probs), block.starts),
            "score": np.add.reduceat(np.log10(interpolated_probs), block.starts),
        }
    )


def _compress_ints(values: np.ndarray) -> bytes:
    """Downcast non-negative integers to the narrowest unsigned type, then byte-shuffle and compress with zstd."""
    width = next(size for size in (1, 2, 4, 8) if int(values.max()) < 256**size)
    byte_planes = values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
    return struct.pack(_HEADER_FORMAT, len(values), width) + pa.compress(
        byte_planes.tobytes(), "zstd", asbytes=True
    )


def _decompress_ints(compressed: bytes) -> np.ndarray:
    (size, width), payload = (
        struct.unpack_from(_HEADER_FORMAT, compressed),
        compressed[struct.calcsize(_HEADER_FORMAT) :],
    )
    byte_planes = np.frombuffer(
        pa.decompress(payload, size * width, "zstd"), np.uint8
    ).reshape(width, size)
    return np.stack(byte_planes, axis=1).view(f"<u{width}").ravel()

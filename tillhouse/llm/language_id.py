"""Language identification using a single bit-sliced Bloom filter of character n-grams.

Each filter slot stores one bit per language, so a few probes return every language that contains an
n-gram. A text's n-gram hits are counted per language and corrected for the expected false positives
of that language's slice. The language with the highest corrected count is the prediction.

Labelled web text often quotes other languages, so an n-gram is assigned to a language only if its
relative frequency there is not far below its highest relative frequency in any language.

The filter stores all n-grams and is sized for a false positive rate of at most about 1.4% per language.
A small filter is shipped to every task. A filter too large for one task is sharded on shared storage,
and the n-grams are shuffled to the matching shards. Both strategies produce the same predictions.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.corpus import null_to_empty, mix64, iter_text_blocks
from tillhouse.operators.joins import salted_join
from tillhouse.runtime import (
    materialize,
    shuffle_partitions,
    create_literal_df,
    union_by_name,
    run_concurrently,
)

UNDETERMINED = "und"
MIN_SCORE = 0.25
MAX_FILTER_BYTES = 64 << 20
MAX_LANGUAGES = 1024

_NGRAM_LENGTHS = (3, 5)
_NUM_PROBES = 2
_SLOTS_PER_NGRAM = 16
_MIN_RELATIVE_RATE = 0.2
# How far below its label's baseline a text must score to be rejected.
_REJECTION_MARGIN = 0.5
_BLOCK_BYTES = 1 << 20
_MAX_BUFFERED_NGRAMS = 1 << 21
# All probes for an n-gram fall within one segment of this many slots, so a lookup needs only one shard.
_SLOTS_PER_ROW = 1 << 16
_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BITS_OF_MASK = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)
_PREDICTION_SCHEMA = "lang string, score double"
_PROBE_SCHEMA = (
    "shard bigint, lane bigint, keys array<string>, sizes array<bigint>, ngrams binary"
)


@dataclass(frozen=True)
class LanguageFilter:
    """In-memory Bloom filter. ``slices[k, slot]`` holds the bits for languages ``8 * k`` to ``8 * k + 7``, LSB first."""

    languages: tuple[str, ...]
    slices: np.ndarray

    def false_positive_rates(self) -> np.ndarray:
        bit_counts = [
            np.count_nonzero(self.slices[n // 8] & 1 << n % 8)
            for n in range(len(self.languages))
        ]
        return (np.array(bit_counts) / self.slices.shape[1]) ** _NUM_PROBES

    def guess(self, text: Column | str) -> Column:
        """Predict the language as a struct of ``lang`` and ``score``, the corrected n-gram hit rate.

        The prediction depends only on the full text. Returns ``und`` with score 0 if the text is null
        or has no letters, or if the model has no languages. Ties go to the first language by name.
        """
        fp_rates = self.false_positive_rates()

        def predict_batch(texts: pa.Array) -> pa.Array:
            blocks = iter_text_blocks([pa.record_batch({"text": texts})], _BLOCK_BYTES)
            return pa.concat_arrays(
                [self._guess_block(block["text"], fp_rates) for block in blocks]
            )

        return F.arrow_udf(predict_batch, _PREDICTION_SCHEMA)(null_to_empty(text))

    def with_guess(
        self, rows: DataFrame, text: Column | str = "text", name: str = "guess"
    ) -> DataFrame:
        """Add each text's language prediction as column ``name``, replacing any existing column with that name."""
        return rows.withColumn(name, self.guess(text))

    def _guess_block(self, texts: pa.Array, fp_rates: np.ndarray) -> pa.StructArray:
        hits = np.zeros((len(texts), 8 * len(self.slices)))
        total = np.zeros(len(texts))
        for ngrams, text_indices in _hash_ngrams(texts):
            total += np.bincount(text_indices, minlength=len(texts))
            hits += _count_hits(
                self.slices,
                _probe_slots(ngrams, self.slices.shape[1]),
                text_indices,
                len(texts),
            )
        return _select_best_language(self.languages, fp_rates, hits, total)


@dataclass(frozen=True)
class ShardedFilter:
    """Sharded Bloom filter. Each task holds at most one shard of ``shard_slots`` slots; the driver holds none.

    ``stretches`` is a materialized table of the flattened slices, with each segment's offset (``first``) and ``masks``.
    """

    languages: tuple[str, ...]
    stretches: DataFrame
    n_slots: int
    shard_slots: int

    def false_positive_rates(self) -> np.ndarray:
        partial_counts = self.stretches.mapInArrow(
            partial(_count_bits, self.n_slots), "number bigint, bits bigint"
        )
        bit_counts = dict(partial_counts.groupBy("number").sum("bits").collect())
        return (
            np.array([bit_counts.get(n, 0) for n in range(len(self.languages))])
            / self.n_slots
        ) ** _NUM_PROBES

    def with_guess(
        self, rows: DataFrame, text: Column | str = "text", name: str = "guess"
    ) -> DataFrame:
        """Return the same result as ``LanguageFilter.with_guess``. The input is scanned more than once."""
        languages = self.languages
        fp_rates = self.false_positive_rates()
        join_key = F.md5(null_to_empty(text))

        def predict_from_counts(counts: pa.Array) -> pa.Array:
            matrix = (
                counts.flatten().to_numpy().reshape(len(counts), 1 + len(languages))
            )
            return _select_best_language(
                languages, fp_rates, matrix[:, 1:], matrix[:, 0]
            )

        # Duplicate texts are summed under the same key, which leaves their hit rates unchanged.
        partial_counts = self._tallies(
            rows.select(join_key.alias("key"), null_to_empty(text).alias("text"))
        )
        sums = F.array(*(F.sum(F.col("tally")[i]) for i in range(1 + len(languages))))
        totals = partial_counts.groupBy("key").agg(sums.alias("tally"))
        predictions = materialize(
            totals.select(
                "key",
                F.arrow_udf(predict_from_counts, _PREDICTION_SCHEMA)("tally").alias(
                    "guess"
                ),
            )
        )

        joined_df = salted_join(
            rows.select(join_key.alias("key"), F.struct("*").alias("row")),
            predictions,
            "key",
        )
        prediction = F.coalesce(
            "guess",
            F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score")),
        )
        return joined_df.select(
            F.col("row").withField(name, prediction).alias("row")
        ).select("row.*")

    def _tallies(self, texts: DataFrame) -> DataFrame:
        """Return partial counts per ``key``. Each ``tally`` holds the n-gram count followed by the hits per language."""
        n_shards = self.n_slots // self.shard_slots
        # Replicate each shard per lane (a salt value) to keep full parallelism when there are few shards.
        lanes = -(-shuffle_partitions(texts.sparkSession) // n_shards)
        shard = F.expr(f"first % {self.n_slots} div {self.shard_slots}").alias("shard")
        replicas = self.stretches.select(
            "*", shard, F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane")
        )
        probes = texts.mapInArrow(
            partial(_route_to_shards, self.n_slots, self.shard_slots, lanes),
            _PROBE_SCHEMA,
        )
        partitioned_df = union_by_name([replicas, probes]).repartition(
            n_shards * lanes, "shard", "lane"
        )
        sorted_df = partitioned_df.sortWithinPartitions(
            "shard", F.col("first").asc_nulls_last()
        )
        probe_partition = partial(
            _probe_shards, self.n_slots, self.shard_slots, len(self.languages)
        )
        return sorted_df.mapInArrow(probe_partition, "key string, tally array<bigint>")


Filter = LanguageFilter | ShardedFilter


def train_language_filter(
    docs: DataFrame, max_filter_bytes: int | None = MAX_FILTER_BYTES
) -> Filter:
    """Train a filter on the n-gram counts of all rows with non-null ``text`` and ``lang``, including duplicates.

    A filter larger than ``max_filter_bytes`` (minimum 64 KiB per eight languages) is split into shards of
    that size; None disables sharding. Sharding affects the query plan but not the predictions. Empty input
    yields a filter with no languages. More than ``MAX_LANGUAGES`` distinct labels raises ``ValueError``.
    """
    labelled_df = docs.select("lang", "text").dropna()
    partial_counts = labelled_df.mapInArrow(
        _count_ngrams, "lang string, ngram bigint, count bigint"
    )
    counts = materialize(
        partial_counts.groupBy("ngram", "lang").agg(F.sum("count").alias("count"))
    )
    return _build_filter(counts, max_filter_bytes)


def filter_cross_validated(
    docs: DataFrame,
    min_score: float = MIN_SCORE,
    max_filter_bytes: int | None = MAX_FILTER_BYTES,
) -> DataFrame:
    """Apply ``filter_identified`` to the training data itself, using leave-one-out scoring to avoid leakage.

    Labelled texts are scored against n-grams found in at least two distinct texts of a language. For a
    text's own language, this is equivalent to leaving it out. Texts that differ only in case or whitespace
    count as one. A text is dropped only if it scores both below ``min_score`` and well below its label's
    leave-one-out baseline, so a language with few texts and little n-gram overlap loses no rows.
    Unlabelled texts are excluded from training and scored against all n-grams.
    """
    schema = "lang string, ngram bigint, count bigint, first bigint, last bigint"
    partial_counts = (
        docs.select("lang", "text")
        .dropna()
        .mapInArrow(_count_ngrams_with_text_hashes, schema)
    )
    hash_bounds = F.min("first").alias("first"), F.max("last").alias("last")
    counts = materialize(
        partial_counts.groupBy("ngram", "lang").agg(
            F.sum("count").alias("count"), *hash_bounds
        )
    )
    in_multiple_texts = F.col("first") < F.col("last")
    leave_one_out_model, full_model, baselines = run_concurrently(
        docs.sparkSession,
        lambda: _build_filter(counts, max_filter_bytes, in_multiple_texts),
        lambda: _build_filter(counts, max_filter_bytes),
        lambda: _baseline_scores(counts, in_multiple_texts),
    )
    if not full_model.languages:
        return filter_identified(docs, full_model, min_score)
    # Both models run on every row, so null out the texts that each one should not score.
    is_labelled = F.col("row.lang").isNotNull()
    text = F.col("row.text")
    scored_df = leave_one_out_model.with_guess(
        _wrap_in_struct(docs), F.when(is_labelled, text), "by_others"
    )
    scored_df = full_model.with_guess(scored_df, F.when(~is_labelled, text), "by_all")
    predictions = scored_df.select(
        "row",
        F.when(is_labelled, F.col("by_others"))
        .otherwise(F.col("by_all"))
        .alias("guess"),
    )
    label_baseline = F.map_from_arrays(
        F.lit(list(baselines)), F.lit(list(baselines.values()))
    )[F.col("row.lang")]
    return _filter_predictions(
        predictions, F.least(F.lit(min_score), label_baseline - _REJECTION_MARGIN)
    )


def _baseline_scores(counts: DataFrame, in_multiple_texts: Column) -> dict[str, float]:
    """Return the fraction of each language's n-grams found in multiple texts, discounted for small samples."""
    overlap_ratio = F.sum(
        F.when(in_multiple_texts, F.col("count")).otherwise(0)
    ) / F.sum("count")
    return dict(
        counts.groupBy("lang")
        .agg(overlap_ratio * (1 - 1 / F.sqrt(F.count_distinct("first"))))
        .take(MAX_LANGUAGES)
    )


def _build_filter(
    counts: DataFrame, max_filter_bytes: int | None, is_eligible: Column | None = None
) -> Filter:
    """Build a filter from the n-grams matching ``is_eligible`` (default: all). Rates use the unfiltered totals."""
    is_eligible = F.lit(True) if is_eligible is None else is_eligible
    stats_df = counts.groupBy("lang").agg(
        F.sum("count").alias("total"), F.count_if(is_eligible).alias("ngrams")
    )
    language_stats = stats_df.orderBy("lang").take(MAX_LANGUAGES + 1)
    if len(language_stats) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values, so it is no language label"
        )
    languages = tuple(stats.lang for stats in language_stats)
    slot_bytes = _bytes_per_slot(len(language_stats))
    n_slots = (
        1
        << (
            _SLOTS_PER_NGRAM * max([1, *(stats.ngrams for stats in language_stats)])
        ).bit_length()
    )

    lookup_rows = [
        (stats.lang, index, stats.total) for index, stats in enumerate(language_stats)
    ]
    language_lookup = create_literal_df(
        counts.sparkSession, lookup_rows, "lang string, number int, total bigint"
    )
    candidates = counts.where(is_eligible).join(F.broadcast(language_lookup), "lang")
    rates_df = candidates.withColumn("rate", F.col("count") / F.col("total"))
    max_rate = F.max("rate").over(Window.partitionBy("ngram"))
    members = rates_df.withColumn("highest", max_rate).where(
        F.col("rate") >= _MIN_RELATIVE_RATE * F.col("highest")
    )

    set_bits = members.select("ngram", "number").mapInArrow(
        partial(_set_bits, n_slots), "place bigint, bit int"
    )
    masks = set_bits.groupBy("place").agg(F.bit_or("bit").alias("mask"))
    by_segment = masks.withColumn(
        "stretch", F.floor(F.col("place") / _SLOTS_PER_ROW)
    ).groupBy("stretch")
    segments = by_segment.applyInArrow(_to_dense_masks, "first bigint, masks binary")
    if max_filter_bytes is not None:
        shard_slots = (
            1 << max(max_filter_bytes // slot_bytes, _SLOTS_PER_ROW).bit_length() - 1
        )
        if n_slots > shard_slots:
            return ShardedFilter(languages, materialize(segments), n_slots, shard_slots)

    flat_masks = np.zeros(slot_bytes * n_slots + _SLOTS_PER_ROW, np.uint8)
    for offset, segment in segments.collect():
        flat_masks[offset : offset + _SLOTS_PER_ROW] = np.frombuffer(segment, np.uint8)
    return LanguageFilter(
        languages, flat_masks[: slot_bytes * n_slots].reshape(slot_bytes, n_slots)
    )


def _bytes_per_slot(n_languages: int) -> int:
    """Return the slot size in bytes."""
    return max(-(-n_languages // 8), 1)


def filter_identified(
    docs: DataFrame, model: Filter, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows scoring at least ``min_score``, preserving all columns and filling null ``lang`` with the prediction.

    Texts that are null or have no letters are always dropped. A model with no languages drops nothing else.
    """
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return _filter_predictions(
        model.with_guess(_wrap_in_struct(docs), "row.text"), F.lit(min_score)
    )


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    return docs.select(F.struct("*").alias("row"))


def _filter_predictions(rows: DataFrame, min_score: Column) -> DataFrame:
    predictions = rows.select("row", "guess", min_score.alias("min_score"))
    # The generator blocks predicate pushdown, which would otherwise compute the prediction twice.
    flattened_df = predictions.select("row", "min_score", F.inline(F.array("guess")))
    identified_df = flattened_df.where(
        (F.col("lang") != UNDETERMINED) & (F.col("score") >= F.col("min_score"))
    )
    return identified_df.select(
        F.col("row").withField("lang", F.coalesce("row.lang", "lang")).alias("row")
    ).select("row.*")


def _hash_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-gram hashes and their text indices, after normalizing to lowercase letters with single spaces around words."""
    padded = [f" {text} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    text_indices = np.repeat(np.arange(len(padded)), list(map(len, padded)))
    char_map = np.full(code_points.max() + 1, _SPACE, np.uint64)
    for code_point in np.flatnonzero(np.bincount(code_points)).tolist():
        if chr(code_point).isalpha():
            char_map[code_point] = ord(chr(code_point).lower()[0])
    chars = char_map[code_points]
    keep_mask = np.concatenate(
        [
            [True],
            (chars[1:] != _SPACE)
            | (chars[:-1] != _SPACE)
            | (text_indices[1:] != text_indices[:-1]),
        ]
    )
    chars = chars[keep_mask]
    text_indices = text_indices[keep_mask]

    for start in range(0, len(chars), _BLOCK_BYTES):
        stop = start + _BLOCK_BYTES + max(_NGRAM_LENGTHS) - 1
        chunk = chars[start:stop]
        chunk_text_indices = text_indices[start:stop]
        hashes = chunk
        for length in range(2, max(_NGRAM_LENGTHS) + 1):
            hashes = hashes[:-1] * _HASH_MULTIPLIER + chunk[length - 1 :]
            if length in _NGRAM_LENGTHS:
                ngram_text_indices = chunk_text_indices[: len(hashes)]
                valid_starts = np.flatnonzero(
                    (ngram_text_indices == chunk_text_indices[length - 1 :])[
                        :_BLOCK_BYTES
                    ]
                )
                yield hashes[valid_starts], ngram_text_indices[valid_starts]


def _probe_slots(ngrams: np.ndarray, n_slots: int) -> list[np.ndarray]:
    """Return two probe slots per n-gram: one from the hash's low bits, and one in the same segment from its high bits."""
    hashes = mix64(ngrams).view(np.int64)
    first_slots = hashes & n_slots - 1
    return [
        first_slots,
        first_slots ^ (hashes >> 48 & min(n_slots, _SLOTS_PER_ROW) - 1),
    ]


def _count_hits(
    slices: np.ndarray, slots: list[np.ndarray], text_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    """Count the n-grams whose probes all hit, per text and language."""
    hits = []
    for byte_plane in slices:
        masks = np.bitwise_and.reduce([byte_plane[probe] for probe in slots])
        hits.append(
            np.bincount(text_indices * 256 + masks, minlength=256 * n_texts).reshape(
                -1, 256
            )
            @ _BITS_OF_MASK
        )
    return np.hstack(hits)


def _select_best_language(
    languages: tuple[str, ...],
    fp_rates: np.ndarray,
    hits: np.ndarray,
    total: np.ndarray,
) -> pa.StructArray:
    """Select each text's best language by hit rate (``hits / total``), corrected for expected false positives."""
    total = total[:, None]
    hit_rates = (
        hits[:, : len(fp_rates)] / np.maximum(total, 1) - fp_rates
    ) / np.maximum(1 - fp_rates, 1e-9)
    # Append a column for "und", which is selected only when there is nothing to score.
    hit_rates = np.hstack([hit_rates, np.where(total > 0, -np.inf, np.inf)])
    best_indices = hit_rates.argmax(axis=1)
    scores = np.where(
        best_indices < len(fp_rates), hit_rates.max(axis=1).clip(0, 1), 0.0
    )
    labels = pa.array([*languages, UNDETERMINED]).take(best_indices)
    return pa.StructArray.from_arrays([labels, pa.array(scores)], ["lang", "score"])


def _route_to_shards(
    n_slots: int, shard_slots: int, lanes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the n-grams to probe, grouped by text block and shard. ``sizes[i]`` is the n-gram count for ``keys[i]``."""
    for block_index, block in enumerate(iter_text_blocks(batches, _BLOCK_BYTES)):
        lane = (int(block["key"][0].as_py(), 16) + block_index) % lanes
        for ngrams, text_indices in _hash_ngrams(block["text"]):
            shards = _probe_slots(ngrams, n_slots)[0] // shard_slots
            order = np.argsort(shards, kind="stable")
            unique_shards, starts = np.unique(shards[order], return_index=True)
            for shard, ngram_indices in zip(
                unique_shards.tolist(), np.split(order, starts[1:])
            ):
                key_indices, sizes = np.unique(
                    text_indices[ngram_indices], return_counts=True
                )
                key_columns = {
                    "keys": [block["key"].take(key_indices).to_pylist()],
                    "sizes": [sizes],
                }
                yield pa.record_batch(
                    {
                        "shard": [shard],
                        "lane": [lane],
                        **key_columns,
                        "ngrams": [ngrams[ngram_indices].tobytes()],
                    }
                )


def _probe_shards(
    n_slots: int, shard_slots: int, n_languages: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count n-gram hits, loading one shard at a time. Each shard's segment rows must precede its probe rows."""
    current_shard = None
    slices = np.zeros((_bytes_per_slot(n_languages), shard_slots), np.uint8)
    for row in (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    ):
        if row["shard"] != current_shard:
            current_shard, slices[:] = row["shard"], 0
        if row["masks"] is not None:
            byte_index = row["first"] // n_slots
            start = row["first"] % shard_slots
            slices[byte_index, start : start + _SLOTS_PER_ROW] = np.frombuffer(
                row["masks"], np.uint8
            )
            continue
        text_indices = np.repeat(np.arange(len(row["keys"])), row["sizes"])
        slots = _probe_slots(np.frombuffer(row["ngrams"], np.uint64), shard_slots)
        hits = _count_hits(slices, slots, text_indices, len(row["keys"]))[
            :, :n_languages
        ]
        counts = np.column_stack([row["sizes"], hits]).astype(np.int64)
        yield pa.record_batch({"key": row["keys"], "tally": list(counts)})


def _count_bits(
    n_slots: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset, masks in zip(batch["first"].to_pylist(), batch["masks"]):
            bit_counts = (
                np.bincount(np.frombuffer(masks.as_py(), np.uint8), minlength=256)
                @ _BITS_OF_MASK
            )
            yield pa.record_batch(
                {
                    "number": offset // n_slots * 8 + np.arange(8),
                    "bits": bit_counts.astype(np.int64),
                }
            )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate n-gram counts within a partition, flushing whenever the buffer exceeds its limit."""
    buffer, n_buffered = [], 0
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        for lang in block["lang"].unique():
            for ngrams, _ in _hash_ngrams(
                block["text"].filter(pc.equal(block["lang"], lang))
            ):
                unique_ngrams, counts = np.unique(
                    ngrams.view(np.int64), return_counts=True
                )
                buffer.append(
                    pa.table(
                        {
                            "lang": pa.repeat(lang, len(unique_ngrams)),
                            "ngram": unique_ngrams,
                            "count": counts,
                        }
                    )
                )
                n_buffered += len(unique_ngrams)
        if n_buffered > _MAX_BUFFERED_NGRAMS:
            yield from _sum_counts(buffer)
            buffer, n_buffered = [], 0
    if buffer:
        yield from _sum_counts(buffer)


def _sum_counts(counts: list[pa.Table]) -> list[pa.RecordBatch]:
    sums = (
        pa.concat_tables(counts)
        .group_by(["lang", "ngram"], use_threads=False)
        .aggregate([("count", "sum")])
    )
    return (
        sums.select(["lang", "ngram", "count_sum"])
        .rename_columns(["lang", "ngram", "count"])
        .to_batches()
    )


def _count_ngrams_with_text_hashes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate n-gram counts within a partition, with the min and max hash of the texts containing each n-gram."""
    buffer, n_buffered = [], 0
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        for lang in block["lang"].unique():
            texts = block["text"].filter(pc.equal(block["lang"], lang))
            text_hashes = np.array(
                [
                    zlib.crc32("".join(text.casefold().split()).encode())
                    for text in texts.to_pylist()
                ]
            )
            for ngrams, text_indices in _hash_ngrams(texts):
                ngram_hashes = ngrams.view(np.int64)
                source_hashes = text_hashes[text_indices]
                rows = pa.table(
                    {
                        "ngram": ngram_hashes,
                        "count": np.ones_like(ngram_hashes),
                        "first": source_hashes,
                        "last": source_hashes,
                    }
                )
                merged = _merge_counts([rows], ["ngram"])
                buffer.append(
                    merged.add_column(0, "lang", pa.repeat(lang, len(merged)))
                )
                n_buffered += len(merged)
        if n_buffered > _MAX_BUFFERED_NGRAMS // 2:
            yield from _merge_counts(buffer, ["lang", "ngram"]).to_batches()
            buffer, n_buffered = [], 0
    if buffer:
        yield from _merge_counts(buffer, ["lang", "ngram"]).to_batches()


def _merge_counts(counts: list[pa.Table], keys: list[str]) -> pa.Table:
    aggregations = {"count": "sum", "first": "min", "last": "max"}
    merged = (
        pa.concat_tables(counts)
        .group_by(keys, use_threads=False)
        .aggregate(list(aggregations.items()))
    )
    return merged.select([*keys, *map("_".join, aggregations.items())]).rename_columns(
        [*keys, *aggregations]
    )


def _set_bits(
    n_slots: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        byte_index, bit_index = np.divmod(batch["number"].to_numpy(), 8)
        for slots in _probe_slots(batch["ngram"].to_numpy().view(np.uint64), n_slots):
            yield pa.record_batch(
                {
                    "place": byte_index.astype(np.int64) * n_slots + slots,
                    "bit": 1 << bit_index,
                }
            )


def _to_dense_masks(rows: pa.Table) -> pa.Table:
    segment_ids, offsets = np.divmod(rows["place"].to_numpy(), _SLOTS_PER_ROW)
    masks = np.zeros(_SLOTS_PER_ROW, np.uint8)
    masks[offsets] = rows["mask"].to_numpy()
    return pa.table(
        {"first": segment_ids[:1] * _SLOTS_PER_ROW, "masks": [masks.tobytes()]}
    )

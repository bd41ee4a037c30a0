"""Assign topics to an unlabeled corpus by clustering documents with similar vocabulary.

Term counts are mapped to a short, fixed-length vector by signed feature hashing. Each vector is then
centered on the mean of its language, which removes words common to that language and keeps the clusters
from simply reproducing the languages. Finally, k-means is run over all documents.

The vectors are integers, so the topics do not depend on partitioning. Terms are split on whitespace,
so scripts written without it should be segmented first.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import clustering
from tillhouse.llm.corpus import null_to_empty, iter_text_blocks
from tillhouse.operators.joins import lookup_join
from tillhouse.runtime import materialize

NUM_TOPICS = 12
DIMENSIONS = 128

_ROUNDS = 6
_VECTOR_NORM = 60
# Shorter words are mostly stop words.
_MIN_LETTERS = 4
_BLOCK_BYTES = 2 << 20


def term_vector(text: Column | str = "text") -> Column:
    """Return the hashed, log-scaled term frequencies of the full text, or null if it is null or has no terms."""

    def vectorize(texts: pa.Array) -> pa.Array:
        blocks = iter_text_blocks([pa.record_batch({"text": texts})], _BLOCK_BYTES)
        return pa.concat_arrays([_term_vectors(block["text"]) for block in blocks])

    return F.arrow_udf(vectorize, "array<tinyint>")(null_to_empty(text))


def with_topics(df: DataFrame, n_topics: int = NUM_TOPICS, seed: int = 0) -> DataFrame:
    """Add a ``topic`` id to a DataFrame with ``doc_id``, ``lang`` and a ``term_vector`` column named ``terms``.

    Any existing ``topic`` column is replaced and all others are preserved. The topic is null for rows without
    terms. A null language is treated as its own language. Duplicate rows each count and get the same topic.
    Ties go to the lowest topic id. Empty input produces empty output. The input is scanned several times,
    so materialize it first.
    """
    keyed_df = df.select(
        F.struct("*").alias("row"), null_to_empty("lang").alias("lang"), "terms"
    )
    with_mean_df = lookup_join(keyed_df, materialize(_mean_vectors(keyed_df)), "lang")
    centered_df = with_mean_df.select(
        "row", F.zip_with("terms", "mean", lambda x, mean: x - mean).alias("vector")
    )
    vectors_df = centered_df.select(
        F.xxhash64("row.doc_id", "row.terms").alias("vec_id"), "vector"
    )
    centroids = clustering.cluster(
        materialize(vectors_df), n_topics, _ROUNDS, DIMENSIONS, seed
    ).centroids

    def find_nearest_centroid(vectors: pa.Array) -> pa.Array:
        is_null = vectors.is_null().to_numpy(zero_copy_only=False)
        topic_ids = np.zeros(len(vectors), np.int32)
        if not is_null.all():
            dot_products = (
                vectors.flatten().to_numpy().reshape(-1, DIMENSIONS) @ centroids.T
            )
            topic_ids[~is_null] = (
                (centroids**2).sum(axis=1) - 2 * dot_products
            ).argmin(axis=1)
        return pa.array(topic_ids, mask=is_null)

    topic = F.arrow_udf(find_nearest_centroid, "int")("vector")
    return centered_df.select(
        F.col("row").withField("topic", topic).alias("row")
    ).select("row.*")


def _mean_vectors(df: DataFrame) -> DataFrame:
    components_df = df.select("lang", F.posexplode("terms").alias("place", "weight"))
    means_df = components_df.groupBy("lang", "place").agg(
        F.round(F.avg("weight")).cast("bigint").alias("mean")
    )
    return means_df.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("place", "mean")))["mean"].alias("mean")
    )


def _term_vectors(texts: pa.Array) -> pa.ListArray:
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    # Normalize and hash only the distinct words in the block.
    terms = pc.ascii_trim(
        pc.utf8_lower(words.dictionary), string.punctuation
    ).dictionary_encode()
    is_term = pc.match_substring_regex(
        terms.dictionary, rf"^[\pL\pM]{{{_MIN_LETTERS},}}$"
    ).to_numpy(False)
    hashes = np.fromiter(
        map(xxhash.xxh32_intdigest, terms.dictionary.cast(pa.binary()).to_numpy(False)),
        np.int64,
    )

    term_idx = terms.indices.to_numpy()[words.indices.to_numpy()]
    doc_idx = pc.list_parent_indices(word_lists).to_numpy().astype(np.int64)
    doc_term_keys, counts = np.unique(
        (doc_idx << 32 | hashes[term_idx])[is_term[term_idx]], return_counts=True
    )
    weights = (1 + np.log(counts)) * np.where(doc_term_keys >> 31 & 1, -1, 1)
    flat_idx = (doc_term_keys >> 32) * DIMENSIONS + doc_term_keys % DIMENSIONS
    vectors = np.bincount(flat_idx, weights, len(texts) * DIMENSIONS).reshape(
        -1, DIMENSIONS
    )

    norms = np.linalg.norm(vectors, axis=1)
    quantized = np.rint(
        vectors * _VECTOR_NORM / np.maximum(norms, 1e-9)[:, None]
    ).astype(np.int8)
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * DIMENSIONS
    return pa.ListArray.from_arrays(
        offsets, quantized.ravel(), mask=pa.array(norms == 0)
    )

"""Utilities for integer-quantized embeddings, which make scores exact and reproducible on any cluster."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BIGINT = np.iinfo(np.int64)


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table, with columns ``vec_id`` and ``embedding``."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantizing each component ``x`` of ``embedding`` to ``floor(scale * x)``.

    Embeddings that are null or contain a null, NaN or infinite component are dropped. Values are
    clamped to the ``bigint`` range. Other columns are ignored.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.where(is_finite).select("vec_id", vector.alias("vector"))


def filter_complete_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``vector`` for rows whose vector is non-null and contains no nulls."""
    is_complete = F.forall("vector", lambda x: x.isNotNull())
    return df.where(is_complete).select(F.col("vec_id").cast("bigint"), "vector")


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to a matrix with one row per vector, zero-padded to ``width``."""
    values = pc.list_flatten(vectors).to_numpy()
    lengths = pc.list_value_length(vectors).to_numpy()
    if len(values) == len(lengths) * width:
        return values.reshape(len(lengths), width)
    matrix = np.zeros((len(lengths), width), values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def max_abs_value(matrix: np.ndarray) -> int:
    """Return the largest absolute value in the matrix."""
    return max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))

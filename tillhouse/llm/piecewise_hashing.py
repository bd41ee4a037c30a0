"""Document fingerprinting with context-triggered piecewise hashing.

A rolling hash over the last eight bytes ends a chunk whenever it reaches a threshold, which happens
once per block size on average. Each chunk contributes one character to the signature. An edit
changes only the chunks it touches, so the edit distance between two signatures measures how much
content the texts share (Kornblum, "Identifying almost identical files using context triggered piecewise
hashing", 2006).

The fingerprint format is ``block size:signature:signature at twice the block size``. The block size grows
with the text, so that a signature of a few dozen characters covers all of it.
"""

import string
import zlib
from bisect import bisect_left
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.llm.corpus import null_to_empty

_BASE64_ALPHABET = (
    string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
)
_WINDOW_BYTES = 8
_MIN_BLOCK = 2
_MAX_BLOCKS = 96
# Clamp chunk lengths to these multiples of the block size, so that periodic text also gets a usable signature.
_SHORTEST, _LONGEST = 1 / 4, 6
# Fibonacci hashing: the odd number nearest to 2 ** 64 divided by the golden ratio mixes a window into the high bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def fingerprint(text: Column | str) -> Column:
    """Return the ``piecewise_hash`` of the full text. Null is hashed as an empty string, giving ``2::``.

    The result depends only on the text, so identical texts and duplicate rows get the same fingerprint.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array([piecewise_hash(text.as_py()) for text in texts], pa.string())

    return F.arrow_udf(hash_batch, "string")(null_to_empty(text).cast("binary"))


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the similarity of two fingerprints from 0 to 1, or null if either is null.

    The score is ``1 - edit distance / longer signature length``, maximized over the block sizes the
    fingerprints share. Fingerprints with no common block size score 0, and identical ones score 1.
    """
    (left_size, left_fine, left_coarse), (right_size, right_fine, right_coarse) = (
        _parse_fingerprint(left),
        _parse_fingerprint(right),
    )
    return (
        F.when(
            left_size == right_size,
            F.greatest(
                _edit_similarity(left_fine, right_fine),
                _edit_similarity(left_coarse, right_coarse),
            ),
        )
        .when(left_size * 2 == right_size, _edit_similarity(left_coarse, right_fine))
        .when(left_size == right_size * 2, _edit_similarity(left_fine, right_coarse))
        .when(left_size != right_size, 0.0)
    )


def _parse_fingerprint(fingerprint: Column | str) -> tuple[Column, Column, Column]:
    size, fine, coarse = (
        F.split_part(fingerprint, F.lit(":"), F.lit(index)) for index in (1, 2, 3)
    )
    return size.cast("bigint"), fine, coarse


def _edit_similarity(left: Column, right: Column) -> Column:
    return 1 - F.levenshtein(left, right) / F.greatest(
        F.length(left), F.length(right), F.lit(1)
    )


def piecewise_hash(data: bytes) -> str:
    block_size = _MIN_BLOCK
    while block_size * _MAX_BLOCKS < len(data):
        block_size *= 2
    # The window slides one byte at a time, so a single strided view of the bytes provides all windows.
    windows = np.ndarray(len(data), "<u8", bytes(_WINDOW_BYTES - 1) + data, strides=1)
    rolling_hashes = windows * _HASH_MULTIPLIER
    triggers = np.flatnonzero(rolling_hashes >= np.uint64(2**64 - 2**64 // block_size))
    coarse_triggers = triggers[
        rolling_hashes[triggers] >= np.uint64(2**64 - 2**63 // block_size)
    ]
    return f"{block_size}:{_signature(data, triggers + 1, block_size)}:{_signature(data, coarse_triggers + 1, 2 * block_size)}"


def _signature(data: bytes, triggers: np.ndarray, block_size: int) -> str:
    candidates = [*triggers.tolist(), len(data)]
    min_chunk_size = max(int(block_size * _SHORTEST), 1)
    max_chunk_size = block_size * _LONGEST
    boundaries, index = [0], 0
    while boundaries[-1] < len(data):
        index = bisect_left(
            candidates, boundaries[-1] + min_chunk_size, index, len(candidates) - 1
        )
        boundaries.append(min(candidates[index], boundaries[-1] + max_chunk_size))
    return "".join(
        [
            _BASE64_ALPHABET[zlib.crc32(data[start:end]) % len(_BASE64_ALPHABET)]
            for start, end in pairwise(boundaries)
        ]
    )

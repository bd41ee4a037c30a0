"""Sparse bitmaps of 64-bit integers, for exact distinct counts that can be stored and merged.

A bitmap has one row per non-empty ``word`` (64 consecutive integers), with membership stored in ``bits``.
Bitmaps are unioned with ``bit_or`` per word, so a large bitmap is distributed across tasks like any other rows.
Spark's built-in bitmaps take 4 KB each and would be almost empty for sparse account numbers.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def singleton_bitmap(column: str) -> dict[str, Column]:
    """Return the ``word`` and ``bits`` of a bitmap containing only the column's value. Null yields an empty bitmap."""
    return {
        "word": F.expr(f"shiftright(bigint({column}), 6)"),
        "bits": F.expr(f"coalesce(shiftleft(1L, int({column} & 63)), 0L)"),
    }


def cardinality() -> Column:
    """Count the set bits in a group's bitmap. The group must have one row per word."""
    return F.sum(F.bit_count("bits"))

"""Bloom filter that splits a table into possible matches and definite non-matches for a key set, without a shuffle.

An exact semi join shuffles the whole table once the key set is too large to broadcast. A Bloom filter can be
broadcast for any number of keys: it is a table of at most ``WORDS`` rows, in which each key sets three bits of one word.
There are no false negatives, and null is treated as a regular key. The false positive rate is about 1% at four million
keys and grows beyond that, so use this only where processing extra rows is harmless.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.runtime import materialize, run_sql

WORDS = 1 << 20


def bloom_filter_sql(key: str, source: str) -> str:
    """Return SQL that builds a Bloom filter from the keys in a relation."""
    return f"SELECT {_word(key)} AS _word, bit_or({_bitmask_sql(key)}) AS _bits FROM {source} GROUP BY 1"


def might_contain_sql(key: str) -> str:
    """Return a SQL join condition that is true if the Bloom filter might contain the row's key."""
    return (
        f"_word = {_word(key)} AND (_bits & {_bitmask_sql(key)}) = {_bitmask_sql(key)}"
    )


@dataclass(frozen=True)
class KeyFilter:
    """A materialized Bloom filter. Rows with the same key are either all ``candidates`` or all ``others``."""

    words: DataFrame

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "KeyFilter":
        return cls(
            materialize(
                run_sql(
                    bloom_filter_sql("wanted", "keys"),
                    keys=df.select(F.col(key).alias("wanted")),
                )
            )
        )

    def candidates(self, df: DataFrame, key: str) -> DataFrame:
        return df.join(F.broadcast(self.words), F.expr(might_contain_sql(key)), "semi")

    def others(self, df: DataFrame, key: str) -> DataFrame:
        return df.join(F.broadcast(self.words), F.expr(might_contain_sql(key)), "anti")

    def flagged(self, df: DataFrame, key: str, flag_col: str) -> DataFrame:
        """Add a boolean ``flag_col`` that is true if the filter might contain the row's key."""
        joined = df.join(
            F.broadcast(self.words), F.expr(might_contain_sql(key)), "left"
        )
        return joined.withColumn(flag_col, F.col("_word").isNotNull()).drop(
            *self.words.columns
        )


def _hash_sql(key: str) -> str:
    """Return SQL that hashes the key as a string, so that equal integers of different widths hash the same."""
    return f"xxhash64(string({key}))"


def _word(key: str) -> str:
    return f"pmod({_hash_sql(key)}, {WORDS})"


def _bitmask_sql(key: str) -> str:
    # shiftleft uses only the lowest six bits of the shift amount, so no masking is needed.
    bits = (
        f"shiftleft(1L, int(shiftright({_hash_sql(key)}, {offset})))"
        for offset in (40, 46, 52)
    )
    return f"({' | '.join(bits)})"

"""HMAC-based pseudonymisation. Tokens can be used as join keys and cannot be reproduced without the secret."""

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillhouse.runtime import create_literal_df

# The block size of SHA-256, and the inner and outer pad bytes of HMAC (RFC 2104).
_BLOCK_BYTES = 64
_HMAC_PADS = {"inner_key": 0x36, "outer_key": 0x5C}


def tokenizer(spark: SparkSession, secret: str | bytes) -> Callable[[Column], Column]:
    """Return a function that computes the lowercase hex HMAC-SHA-256 of a column cast to string, preserving nulls.

    Only built-in Spark functions are used. The key is passed through a scalar subquery rather than as a
    literal, so it does not appear in printed query plans.
    """
    key = secret.encode() if isinstance(secret, str) else secret
    if not key:
        raise ValueError("the secret is empty")
    key_block = (
        hashlib.sha256(key).digest() if len(key) > _BLOCK_BYTES else key
    ).ljust(_BLOCK_BYTES, b"\0")
    padded_keys = tuple(
        bytes(byte ^ pad for byte in key_block) for pad in _HMAC_PADS.values()
    )
    keys_df = create_literal_df(
        spark, [padded_keys], ", ".join(f"{name} binary" for name in _HMAC_PADS)
    )
    inner_key, outer_key = (keys_df.select(name).scalar() for name in _HMAC_PADS)

    def tokenize(value: Column) -> Column:
        inner_digest = F.unhex(
            F.sha2(F.concat(inner_key, value.cast("string").cast("binary")), 256)
        )
        return F.sha2(F.concat(outer_key, inner_digest), 256)

    return tokenize

"""Deterministic pseudo-random numbers derived from a hash of the row key.

Unlike ``rand``, they are stable across row order, partitioning and task retries, and any engine with MD5 can
reproduce them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, conv, lit, md5, substring

DEFAULT_SEED = 101


def hash_to_uniform(key: Column, seed: int = DEFAULT_SEED) -> Column:
    """Hash the key to a uniform value in [0, 1): the first 32 bits of the MD5 of ``<seed>:<key>``, divided by 2^32."""
    digest = md5(concat_ws(":", lit(str(seed)), key.cast("string")))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint") / float(2**32)

"""Deterministic pseudorandom values generated by hashing row keys.

Unlike ``rand()``, the values do not depend on partitioning, row order or task retries. The
``salt`` keeps values for different uses independent under the same seed.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64

DEFAULT_SEED = 42


def random_key(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a uniform 64-bit integer. Keys that differ only in a trailing bigint never collide."""
    return xxhash64(lit(f"{salt}:{seed}"), *key_cols)


def uniform(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a uniform double in [0, 1)."""
    return shiftrightunsigned(random_key(seed, salt, *key_cols), 11) / float(2**53)


def uniform_index(
    size: Column | int, seed: int, salt: str, *key_cols: Column | str
) -> Column:
    """Return a uniform integer from 0 to ``size - 1``, inclusive."""
    return pmod(random_key(seed, salt, *key_cols), lit(size))

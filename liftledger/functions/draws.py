"""Deterministic pseudo-random values derived from a row's key instead of its position.

``rand`` and ``sample`` depend on the partitioning. Hashing the key gives the same value across reruns,
executor failures and changes to the table layout.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def random_bits(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return 64 pseudo-random bits per key. Different salts give independent values."""
    return F.xxhash64(F.lit(f"{seed}:{salt}"), *key_cols)


def uniform(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a uniformly distributed value in ``[0, 1)`` per key."""
    return F.shiftrightunsigned(random_bits(seed, salt, *key_cols), 11) / float(2**53)


def random_index(
    size: Column | int, seed: int, salt: str, *key_cols: Column | str
) -> Column:
    """Return a pseudo-random integer from 0 to ``size - 1`` per key."""
    return F.floor(uniform(seed, salt, *key_cols) * size).cast("int")

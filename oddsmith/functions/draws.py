"""Deterministic pseudo-random values derived from a seed and a row key.

``rand()`` depends on partitioning and row order, so a retried task may produce different values. Hashing
the key gives the same value on every run, and ``purpose`` salts the hash to keep uses of one seed independent.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DOUBLE_PRECISION_BITS = 53


def lot(seed: int, purpose: str, *keys: Column | str) -> Column:
    """Return a uniformly distributed 64-bit hash. Distinct values of a single bigint key never collide."""
    return F.xxhash64(F.lit(f"{seed}:{purpose}"), *keys)


def uniform(seed: int, purpose: str, *keys: Column | str) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    bits = F.shiftrightunsigned(lot(seed, purpose, *keys), 64 - DOUBLE_PRECISION_BITS)
    return bits / float(2**DOUBLE_PRECISION_BITS)


def uniform_int(
    max_value: Column | int, seed: int, purpose: str, *keys: Column | str
) -> Column:
    """Return a uniformly distributed integer from 1 to ``max_value``, inclusive."""
    return F.pmod(lot(seed, purpose, *keys), F.lit(max_value)) + 1

"""Deterministic pseudo-random values computed by hashing a seed and a row's key.

Unlike ``rand()``, they do not depend on partitioning or row order, so a task retried after
executor loss produces the same values. ``namespace`` keeps draws with the same seed independent.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def random_bits(namespace: str, seed: int, *keys: Column | str) -> Column:
    """Return 64 uniformly random bits."""
    return F.xxhash64(F.lit(f"{namespace}:{seed}"), *keys)


def random_index(
    size: Column | int, namespace: str, seed: int, *keys: Column | str
) -> Column:
    """Return a uniformly random integer in ``[0, size)``."""
    return F.pmod(random_bits(namespace, seed, *keys), F.lit(size))


def random_fraction(namespace: str, seed: int, *keys: Column | str) -> Column:
    """Return a uniformly random double in ``[0, 1)``."""
    return F.shiftrightunsigned(random_bits(namespace, seed, *keys), 11) / float(2**53)

"""Deterministic pseudorandom numbers derived from a seed and a row key.

``rand()`` depends on partitioning, so a task retried after an executor failure can produce
different values. Hashing the key gives the same value on every run and every cluster.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64

DEFAULT_SEED = 42


def _seeded_hash(seed: int, namespace: str, keys: tuple[Column | str, ...]) -> Column:
    return xxhash64(lit(f"{namespace}:{seed}"), *keys)


def uniform(seed: int, namespace: str, *keys: Column | str) -> Column:
    """Return a uniform value in [0, 1). Different namespaces give independent values."""
    return shiftrightunsigned(_seeded_hash(seed, namespace, keys), 11) / float(2**53)


def seeded_randint(
    upper_bound: Column | int, seed: int, namespace: str, *keys: Column | str
) -> Column:
    """Return an integer from 0 (inclusive) to ``upper_bound`` (exclusive)."""
    return pmod(_seeded_hash(seed, namespace, keys), lit(upper_bound))

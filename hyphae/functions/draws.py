"""Deterministic pseudorandom values derived by hashing a row's key.

Unlike `rand()`, the values are stable across repartitioning and task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

SEED = 42


def draw(key_cols: Sequence[str], salt: str, seed: int = SEED) -> Column:
    """Hash the key columns to a uniform 64-bit integer. Different salts give independent values.

    Distinct values of a single bigint key never collide.
    """
    return xxhash64(lit(f"{salt}:{seed}"), *key_cols)


def uniform(key_cols: Sequence[str], salt: str, seed: int = SEED) -> Column:
    """Hash the key columns to a uniform double in [0, 1)."""
    return shiftrightunsigned(draw(key_cols, salt, seed), 11) / float(2**53)

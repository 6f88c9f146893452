"""Deterministic train/test and holdout splits.

A row's split depends only on its key. ``randomSplit`` depends on partitioning and row order, so a
retried task could move rows between the training and test sets.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    conv,
    lit,
    md5,
    pmod,
    substring,
    when,
    xxhash64,
)

HASH_HEX_DIGITS = 15
UNIFORM_RESOLUTION = 2**53


def hash_bucket(key: Column, num_buckets: int) -> Column:
    """Assign a zero-based bucket from the MD5 of the key as a string, so any SQL engine can reproduce it."""
    hex_prefix = substring(md5(key.cast("string")), 1, HASH_HEX_DIGITS)
    return (conv(hex_prefix, 16, 10).cast("bigint") % num_buckets).cast("int")


def hash_uniform(key: Column, seed: int) -> Column:
    """Hash the key and seed to a deterministic uniform value in [0, 1)."""
    return pmod(xxhash64(lit(seed), key), lit(UNIFORM_RESOLUTION)) / UNIFORM_RESOLUTION


def train_test_split(key: Column, test_size: float = 0.2, seed: int = 42) -> Column:
    """Label approximately a ``test_size`` fraction of keys ``'test'`` and the rest ``'train'``."""
    return when(hash_uniform(key, seed) < test_size, "test").otherwise("train")


def holdout_split(conditions: Mapping[str, Column], rest: str = "unused") -> Column:
    """Return the name of the first split whose condition is true, defaulting to ``rest``."""
    return coalesce(
        *(when(condition, name) for name, condition in conditions.items()), lit(rest)
    )

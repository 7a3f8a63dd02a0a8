"""Keyed random splits: holdout membership and cross-validation folds.

Membership is a seeded 64-bit hash of the row's key columns, so it is
random with respect to every value, identical on every run over the same
rows, and independent of partitioning, task retries and executor loss.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

HOLDOUT_SEED = 20170101
FOLD_SEED = 20170102


def _bucket(keys: Sequence[str], seed: int, buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]), F.lit(buckets))


def is_test(keys: Sequence[str], fraction: float = 0.1, seed: int = HOLDOUT_SEED) -> Column:
    """True for about ``fraction`` of the keys (resolution 1/10000)."""
    return _bucket(keys, seed, 10000) < F.lit(int(round(fraction * 10000)))


def fold(keys: Sequence[str], folds: int = 3, seed: int = FOLD_SEED) -> Column:
    """Fold number 0..folds-1 of each key, about equal in size."""
    return _bucket(keys, seed, folds).cast("int")

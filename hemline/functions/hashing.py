"""Seeded key hashing that makes splits and folds independent of row order and partitioning."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, lit, md5, substring

PRODUCT_SEED = 42
ROW_SEED = 1234
HOLDOUT_SHARE = 0.2
FOLDS = 5

_HOLDOUT_BUCKETS = 10_000


def split_hash(key: Column, seed: int = PRODUCT_SEED) -> Column:
    """Return the first 15 hex digits of MD5('<seed>:<key>') as a long, reproducible in any SQL engine."""
    digest = md5(concat(lit(f"{seed}:"), key.cast("string")))
    return conv(substring(digest, 1, 15), 16, 10).cast("long")


def is_held_out(
    key: Column, fraction: float = HOLDOUT_SHARE, seed: int = PRODUCT_SEED
) -> Column:
    """Flag about ``fraction`` of all keys as holdout. A flagged key stays flagged at any larger fraction."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"The held-out share must lie between 0 and 1, not {fraction}")
    return split_hash(key, seed) % _HOLDOUT_BUCKETS < round(fraction * _HOLDOUT_BUCKETS)


def assign_fold(key: Column, n_folds: int = FOLDS, seed: int = PRODUCT_SEED) -> Column:
    """Return the zero-based cross-validation fold for a key."""
    return (split_hash(key, seed) % n_folds).cast("int")

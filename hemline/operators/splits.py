"""Holdout splits and cross-validation folds that keep all rows of a product together."""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from hemline.functions.hashing import (
    FOLDS,
    HOLDOUT_SHARE,
    PRODUCT_SEED,
    is_held_out,
    split_hash,
)
from hemline.operators.lookup import Lookup
from hemline.operators.ranking import with_position
from hemline.workspace import materialize


class Split(NamedTuple):
    """A training set and its holdout set."""

    training: DataFrame
    held_out: DataFrame


def split_by_product(
    df: DataFrame, fraction: float = HOLDOUT_SHARE, seed: int = PRODUCT_SEED
) -> Split:
    """Hold out about ``fraction`` of the products, without a shuffle. Rows with a null id are dropped."""
    in_holdout = is_held_out(col("id"), fraction, seed)
    return Split(df.filter(~in_holdout), df.filter(in_holdout))


def count_split_products(
    df: DataFrame, fraction: float = HOLDOUT_SHARE, seed: int = PRODUCT_SEED
) -> DataFrame:
    """Return one row with the distinct training and holdout product counts of ``split_by_product``."""
    in_holdout = is_held_out(col("id"), fraction, seed)
    return (
        df.select("id")
        .distinct()
        .agg(
            count_if(~in_holdout).alias("n_training_products"),
            count_if(in_holdout).alias("n_held_out_products"),
        )
    )


def _rank_products_randomly(df: DataFrame, seed: int) -> tuple[DataFrame, int]:
    """Return each distinct ``id`` with its 1-based ``shuffle_rank``, and the product count."""
    products_df = materialize(df.select("id").dropna().distinct())
    hashed_df = products_df.withColumn("hash", split_hash(col("id"), seed))
    return (
        with_position(hashed_df, "shuffle_rank", [], ["hash", "id"]).drop("hash"),
        products_df.count(),
    )


def split_by_holdout_ids(df: DataFrame, holdout_ids_df: DataFrame) -> Split:
    """Hold out the weekly rows of the products whose ``id`` is in ``holdout_ids_df``."""
    holdout_lookup = Lookup.of(
        holdout_ids_df.select("id", lit(True).alias("_listed")).distinct(), "id"
    )
    flagged_df = holdout_lookup.attach(
        df.filter(col("id").isNotNull()), spread_by=col("row_id")
    )
    in_holdout = col("_listed").isNotNull()
    return Split(
        *(
            flagged_df.filter(condition).select(df.columns)
            for condition in (~in_holdout, in_holdout)
        )
    )


def split_by_exact_fraction(
    df: DataFrame, fraction: float = HOLDOUT_SHARE, seed: int = PRODUCT_SEED
) -> Split:
    """Hold out the weekly rows of exactly ``fraction`` of the products, rounded up.

    Unlike with ``split_by_product``, adding a product can move another between training and holdout.
    """
    ranked_df, n_products = _rank_products_randomly(df, seed)
    n_held_out = math.ceil(round(fraction * n_products, 6))
    return split_by_holdout_ids(df, ranked_df.filter(col("shuffle_rank") <= n_held_out))


def assign_balanced_folds(
    df: DataFrame, n_folds: int = FOLDS, seed: int = PRODUCT_SEED
) -> DataFrame:
    """Assign each product a ``shuffle_rank`` and ``fold``, with fold sizes differing by at most one.

    Folds are contiguous ranges of the random ranking, with the larger folds first.
    """
    ranked_df, n_products = _rank_products_randomly(df, seed)
    fold_size, remainder = divmod(n_products, n_folds)
    upper_bounds = [
        fold * fold_size + min(fold, remainder) for fold in range(1, n_folds)
    ]
    fold = sum(
        ((col("shuffle_rank") > bound).cast("int") for bound in upper_bounds), lit(0)
    )
    return ranked_df.withColumn("fold", fold)

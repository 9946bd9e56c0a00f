"""Demand forecasts and features based on each product's nearest neighbors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, explode, lit, try_divide

from hemline.functions.metrics import ErrorMetrics
from hemline.functions.numbers import non_negative, truncate_to_units
from hemline.neighbors.search import (
    ANY_PRODUCT,
    OTHER_PRODUCTS,
    Eligibility,
    Search,
    exact_neighbors,
    with_vectors,
)
from hemline.operators.rollup import past_products

FEATURE_NEIGHBORS = 20
FORECAST_NEIGHBORS = 10
SWEEP_SIZES = (1, 5, 10, 20, 50)

_WEIGHT_EPSILON = 1e-6


def past_photos(panel_df: DataFrame, *attributes: str) -> DataFrame:
    """Build the search corpus: each historical product's ``id``, ``demand``, ``vector`` and ``attributes``."""
    return with_vectors(past_products(panel_df, ["image_embedding", *attributes]))


def new_photos(catalog_df: DataFrame) -> DataFrame:
    """Build the search queries: each new product's ``id`` and ``vector``."""
    return with_vectors(catalog_df.select("id", "image_embedding"))


def with_neighbor_features(
    products_df: DataFrame,
    corpus: DataFrame | None = None,
    k: int = FEATURE_NEIGHBORS,
    search: Search = exact_neighbors,
) -> DataFrame:
    """Add similarity and demand aggregates over each product's ``k`` nearest neighbors in ``corpus``.

    Without a corpus, searches within ``products_df`` and excludes self-matches; a single-row input
    falls back to its own demand. In all other cases, products with no neighbors get zeros.
    """
    if corpus is None:
        neighbors_df = search(products_df, products_df, k, OTHER_PRODUCTS)
        is_single_product = len(products_df.select("id").head(2)) == 1
    else:
        neighbors_df = search(products_df, corpus, k)
        is_single_product = False
    zero = lit(0.0)
    default_demand = col("demand") if is_single_product else zero
    similarity = col("similarity")
    demand = col("neighbor_demand")
    weighted_demand = try_divide(
        F.sum(demand * similarity), F.sum(similarity) + _WEIGHT_EPSILON
    )
    features = {
        "embedding_mean_sim_topk": (avg(similarity), zero),
        "embedding_max_sim_topk": (F.max(similarity), zero),
        "neighbor_mean_demand_topk": (avg(demand), default_demand),
        "neighbor_demand_sim_weighted": (weighted_demand, default_demand),
    }
    neighbor_stats_df = neighbors_df.groupBy("id").agg(
        *(expr.alias(name) for name, (expr, _) in features.items())
    )
    return products_df.join(neighbor_stats_df, "id", "left").withColumns(
        {name: coalesce(name, default) for name, (_, default) in features.items()}
    )


def photo_forecast(
    products_df: DataFrame,
    corpus: DataFrame,
    k: int = FORECAST_NEIGHBORS,
    eligible: Eligibility = ANY_PRODUCT,
    search: Search = exact_neighbors,
) -> DataFrame:
    """Drop ``vector`` and add ``n_neighbors`` and ``prediction`` (mean neighbor demand, null if no neighbors)."""
    neighbor_stats_df = (
        search(products_df, corpus, k, eligible)
        .groupBy("id")
        .agg(
            count("*").cast("int").alias("n_neighbors"),
            avg("neighbor_demand").alias("prediction"),
        )
    )
    return (
        products_df.drop("vector")
        .join(neighbor_stats_df, "id", "left")
        .fillna({"n_neighbors": 0})
    )


def photo_plan(
    products_df: DataFrame,
    corpus: DataFrame,
    k: int = FORECAST_NEIGHBORS,
    search: Search = exact_neighbors,
) -> DataFrame:
    """Return each product's k-NN ``prediction`` (0 if no neighbors) and ``production`` in whole units."""
    forecasts_df = photo_forecast(products_df, corpus, k, search=search).fillna(
        {"prediction": 0.0}
    )
    production = truncate_to_units(non_negative(col("prediction")))
    return forecasts_df.select("id", "prediction", production.alias("production"))


def score_neighbor_counts(
    holdout_df: DataFrame,
    corpus: DataFrame,
    k_values: Sequence[int] = SWEEP_SIZES,
    search: Search = exact_neighbors,
) -> DataFrame:
    """Compute k-NN forecast error metrics for each ``k`` in ``k_values`` from a single search."""
    metrics = ErrorMetrics()
    return (
        search(holdout_df, corpus, max(k_values))
        .withColumn("k", explode(lit(list(k_values))))
        .filter(col("neighbor_rank") <= col("k"))
        .groupBy("id", "k")
        .agg(avg("neighbor_demand").alias("prediction"))
        .join(holdout_df.select("id", "demand"), "id")
        .groupBy("k")
        .agg(
            metrics.n_products(),
            metrics.mae(),
            metrics.rmse(),
            metrics.inventory_score(),
        )
    )

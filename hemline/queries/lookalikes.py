"""Product image similarity queries and k-nearest-neighbor (k-NN) demand forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hemline.functions.hashing import assign_fold
from hemline.functions.vectors import (
    cosine_similarity,
    is_nonzero_vector,
    parse_embedding,
)
from hemline.jobs.backtests import backtest_photo_forecast
from hemline.jobs.planning import plan_from_photos
from hemline.neighbors.approximate import approximate_neighbors
from hemline.neighbors.forecast import (
    FEATURE_NEIGHBORS,
    new_photos,
    past_photos,
    photo_forecast,
    score_neighbor_counts,
    with_neighbor_features,
)
from hemline.neighbors.search import (
    EARLIER_SEASONS,
    OTHER_FOLDS,
    OTHER_PRODUCTS,
    exact_neighbors,
)
from hemline.operators.rollup import past_products
from hemline.operators.splits import split_by_product
from hemline.sources.tables import get_input_paths, new_products, weekly_panel
from hemline.workspace import new_scratch_path


def _load_new_and_past_embeddings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return new_photos(new_products(spark, data_dir)), past_photos(
        weekly_panel(spark, data_dir)
    )


def _filter_valid_embeddings(products: DataFrame) -> DataFrame:
    return products.filter(is_nonzero_vector(col("vector")))


def similar_past_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each past product's 20 nearest past products by image similarity, excluding itself."""
    past_df = past_photos(weekly_panel(spark, data_dir))
    return exact_neighbors(past_df, past_df, FEATURE_NEIGHBORS, OTHER_PRODUCTS)


def new_product_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each new product's 20 nearest past products by image similarity."""
    return exact_neighbors(
        *_load_new_and_past_embeddings(spark, data_dir), FEATURE_NEIGHBORS
    )


def approx_similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``similar_past_products`` on valid embeddings, without comparing every pair."""
    past_df = _filter_valid_embeddings(past_photos(weekly_panel(spark, data_dir)))
    neighbors_df = approximate_neighbors(
        past_df, past_df, FEATURE_NEIGHBORS, OTHER_PRODUCTS
    )
    return neighbors_df.drop("neighbor_demand")


def approx_new_product_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``new_product_neighbors`` on valid embeddings, without comparing every pair."""
    new_df, past_df = map(
        _filter_valid_embeddings, _load_new_and_past_embeddings(spark, data_dir)
    )
    return approximate_neighbors(new_df, past_df, FEATURE_NEIGHBORS).drop(
        "neighbor_demand"
    )


def past_neighbor_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute k-NN similarity and demand features (k=20) for past products, excluding self-matches."""
    past_df = past_photos(weekly_panel(spark, data_dir))
    return with_neighbor_features(past_df).drop("demand", "vector")


def new_neighbor_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute similarity and demand features from each new product's 20 nearest past products."""
    return with_neighbor_features(*_load_new_and_past_embeddings(spark, data_dir)).drop(
        "vector"
    )


def knn_production_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a production plan based on the mean demand of the 10 nearest past products."""
    return plan_from_photos(
        spark, *get_input_paths(data_dir), new_scratch_path(spark, "plans")
    ).plan


def image_knn_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the image k-NN forecast on holdout products, weighting under-forecast errors 3x."""
    history_path = get_input_paths(data_dir).history
    output_dir = new_scratch_path(spark, "backtest")
    return backtest_photo_forecast(spark, history_path, output_dir).results


def knn_out_of_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each past product's demand from its nearest neighbors in the other four folds."""
    past_df = past_photos(weekly_panel(spark, data_dir)).withColumn(
        "fold", assign_fold(col("id"))
    )
    forecasts_df = photo_forecast(past_df, past_df, eligible=OTHER_FOLDS)
    return forecasts_df.select("id", "fold", "demand", "prediction")


def knn_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout error metrics for the image k-NN forecast with k = 1, 5, 10, 20 and 50."""
    train_df, holdout_df = split_by_product(past_photos(weekly_panel(spark, data_dir)))
    return score_neighbor_counts(holdout_df, train_df)


def season_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest of the image k-NN forecast, using only earlier seasons."""
    past_df = past_photos(weekly_panel(spark, data_dir), "id_season").dropna(
        subset="id_season"
    )
    forecasts_df = photo_forecast(past_df, past_df, eligible=EARLIER_SEASONS)
    return forecasts_df.select("id", "id_season", "demand", "n_neighbors", "prediction")


def reissue_photo_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return past demand and old-to-new image similarity for new products that reuse a past id.

    Low similarity suggests the id was reassigned, so its history is a poor predictor of demand.
    """
    past_df = past_products(weekly_panel(spark, data_dir), ["image_embedding"])
    new_df = new_products(spark, data_dir).select(
        "id", col("image_embedding").alias("new_photo")
    )
    vector_exprs = {
        name: parse_embedding(col(name)) for name in ("image_embedding", "new_photo")
    }
    similarity = cosine_similarity(col("image_embedding"), col("new_photo"))
    # Embeddings are far larger in memory than on disk, so use a sort-merge join to avoid a broadcast.
    return (
        new_df.join(past_df.hint("merge"), "id")
        .withColumns(vector_exprs)
        .select(
            "id", col("demand").alias("past_demand"), similarity.alias("similarity")
        )
    )

"""Queries for row-level features, fitted encodings, and model input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from hemline.functions.calendar import calendar_columns
from hemline.functions.colors import color_flag_columns, rgb_columns
from hemline.functions.hashing import assign_fold
from hemline.functions.reach import (
    distribution_capacity,
    interaction_columns,
    reach_columns,
)
from hemline.functions.vectors import (
    embedding_status,
    l2_norm,
    l2_normalize,
    fill_null_vector,
    parse_embedding,
)
from hemline.jobs.model_inputs import export_indicators, export_wide_design
from hemline.models.features import FeatureModel, assemble_embedding, indicator_table
from hemline.models.forecaster import catalogue_products, history_products
from hemline.neighbors.approximate import approximate_neighbors
from hemline.operators import encoders
from hemline.operators.cleaning import with_phase_dates
from hemline.operators.encoders import LABEL_ENCODED, TARGET_ENCODED
from hemline.operators.rollup import past_products
from hemline.operators.scalers import BoxCox, RobustScaler
from hemline.operators.splits import split_by_product
from hemline.schema import CATEGORICALS, PHASE_DATES
from hemline.sources.tables import (
    get_input_paths,
    new_products,
    union_with_label,
    weekly_panel,
)
from hemline.workspace import materialize, new_scratch_path

SKEWED_ATTRIBUTES = ("price", "num_stores", "num_sizes", "life_cycle_length")


def _union_past_and_new(
    past_df: DataFrame, catalogue_df: DataFrame, *columns: str
) -> DataFrame:
    return union_with_label(
        "source",
        past=past_df.select("id", *columns),
        new=catalogue_df.select("id", *columns),
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each history row's phase-in and phase-out dates, with months, quarter and season flags."""
    dates_df = with_phase_dates(
        weekly_panel(spark, data_dir).select("row_id", *PHASE_DATES)
    )
    return dates_df.withColumns(calendar_columns(col("phase_in"), col("phase_out")))


def color_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each history row's RGB channels and flags for the seven main colours."""
    features = {
        **rgb_columns(col("color_rgb")),
        **color_flag_columns(col("color_name")),
    }
    return (
        weekly_panel(spark, data_dir).withColumns(features).select("row_id", *features)
    )


def price_reach_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each history row's log features, distribution capacity, and price and store interactions."""
    features = {**reach_columns(), **interaction_columns()}
    return (
        weekly_panel(spark, data_dir).withColumns(features).select("row_id", *features)
    )


def embedding_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parse status, L2 norm and unit vector of every product's image embedding."""
    raw_embedding = col("image_embedding")
    vector = col("vector")
    past_df = past_products(weekly_panel(spark, data_dir), ["image_embedding"])
    return (
        _union_past_and_new(past_df, new_products(spark, data_dir), "image_embedding")
        .withColumn("vector", parse_embedding(raw_embedding))
        .withColumns(
            {
                "status": embedding_status(raw_embedding, vector),
                "vector": fill_null_vector(vector),
            }
        )
        .withColumn("norm", l2_norm(vector))
        .withColumn("unit_vector", l2_normalize(vector, col("norm")))
        .select("source", "id", "status", "norm", "unit_vector")
    )


def wide_design_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the design table with a column per embedding dimension, and return it with those as an array."""
    design = export_wide_design(
        spark, get_input_paths(data_dir).history, new_scratch_path(spark, "design")
    )
    return assemble_embedding(design.table)


def label_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the integer code and frequency of every level of the twelve label-encoded attributes."""
    return encoders.label_vocabulary(
        past_products(weekly_panel(spark, data_dir), LABEL_ENCODED)
    )


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the catalogue's categorical columns with an encoder fitted on past products."""
    encoder = encoders.LabelEncoder.fit(
        past_products(weekly_panel(spark, data_dir), LABEL_ENCODED)
    )
    catalogue_df = new_products(spark, data_dir).select("id", *LABEL_ENCODED)
    return encoder.transform(catalogue_df).drop(*LABEL_ENCODED)


def one_hot_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each history row as RGB channels and a sparse one-hot vector."""
    history_df = weekly_panel(spark, data_dir).select(
        "row_id", "color_rgb", *CATEGORICALS
    )
    encoded_df = indicator_table(history_df, encoders.OneHotEncoder.fit(history_df))
    return encoded_df.select("row_id", "r", "g", "b", "n_indicators", "active")


def dense_indicator_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write dense one-hot history and catalogue tables, and return each row's indicators as an array."""
    tables = export_indicators(
        spark,
        *get_input_paths(data_dir),
        new_scratch_path(spark, "indicators"),
        dense=True,
    )
    indicators_sql = ", ".join(
        name
        for name in tables["history"].columns
        if name.startswith(encoders.INDICATOR_PREFIX)
    )
    columns = (
        "r",
        "g",
        "b",
        f"cast(array({indicators_sql}) AS array<int>) AS indicators",
    )
    return union_with_label(
        "source",
        panel=tables["history"].selectExpr("row_id AS record_id", *columns),
        new=tables["catalogue"].selectExpr("id AS record_id", *columns),
    )


def one_hot_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature name for every vector index of ``one_hot_indicators``."""
    return encoders.OneHotEncoder.fit(weekly_panel(spark, data_dir)).names()


def target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode eight attributes of all products using past products' smoothed mean demand."""
    past_df = materialize(past_products(weekly_panel(spark, data_dir), TARGET_ENCODED))
    products_df = _union_past_and_new(
        past_df, new_products(spark, data_dir), *TARGET_ENCODED
    )
    return (
        encoders.TargetEncoder.fit(past_df).transform(products_df).drop(*TARGET_ENCODED)
    )


def target_encode_out_of_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode past products out of fold to avoid target leakage in training."""
    past_df = past_products(weekly_panel(spark, data_dir), TARGET_ENCODED)
    folds_df = materialize(past_df.withColumn("fold", assign_fold(col("id"))))
    return encoders.target_encode_out_of_fold(folds_df).drop("demand", *TARGET_ENCODED)


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale all products' numeric features by the median and interquartile range of past products."""
    capacity = {"distribution_capacity": distribution_capacity()}
    columns = [*SKEWED_ATTRIBUTES, *capacity]
    past_df = past_products(weekly_panel(spark, data_dir), SKEWED_ATTRIBUTES)
    past_df = materialize(past_df.withColumns(capacity))
    products_df = _union_past_and_new(
        past_df, new_products(spark, data_dir).withColumns(capacity), *columns
    )
    return (
        RobustScaler.fit(past_df, columns)
        .transform(products_df, "_scaled")
        .drop(*columns)
    )


def box_cox_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each past product's skewed attributes before and after the fitted Box-Cox transform."""
    past_df = materialize(
        past_products(weekly_panel(spark, data_dir), SKEWED_ATTRIBUTES)
    )
    model = BoxCox.fit(past_df, SKEWED_ATTRIBUTES)
    attribute_structs = (
        struct(
            lit(name).alias("column_name"),
            col(name).cast("double").alias("raw_value"),
            model.exponent(name).alias("exponent"),
            model.transformed(name).alias("transformed"),
        )
        for name in SKEWED_ATTRIBUTES
    )
    return past_df.select("id", inline(array(*attribute_structs)))


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the demand model's training table without leaking a product's demand into its features."""
    _, features_df = FeatureModel.fit_transform(
        history_products(weekly_panel(spark, data_dir))
    )
    return features_df


def approx_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``training_features`` with approximate neighbours, for histories too large for exact search."""
    products_df = history_products(weekly_panel(spark, data_dir))
    _, features_df = FeatureModel.fit_transform(
        products_df, search=approximate_neighbors
    )
    return features_df


def catalogue_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build demand model inputs for new products with a feature model fitted on the history."""
    feature_model = FeatureModel.fit(history_products(weekly_panel(spark, data_dir)))
    return feature_model.transform(catalogue_products(new_products(spark, data_dir)))


def holdout_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build demand model inputs for the holdout set with a feature model fitted on the training set."""
    training_df, holdout_df = split_by_product(
        history_products(weekly_panel(spark, data_dir))
    )
    return FeatureModel.fit(training_df).transform(holdout_df)

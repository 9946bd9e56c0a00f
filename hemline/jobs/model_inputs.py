"""Jobs that export model inputs for use outside this library. Output paths must not already exist."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from hemline.models.features import (
    FeatureModel,
    design_table,
    indicator_table,
    inputs_by_type,
    model_inputs,
    expand_embedding,
)
from hemline.models.forecaster import catalogue_products, history_products
from hemline.neighbors.search import Search, exact_neighbors
from hemline.operators.encoders import OneHotEncoder
from hemline.operators.rollup import past_products
from hemline.sources.exports import DECIMAL_COMMA, DECIMAL_POINT, Dialect
from hemline.sources.folders import atomic_publish, write_json
from hemline.sources.ingest import read_catalogue, read_history
from hemline.sources.tables import publish_tables


def export_features(
    spark: SparkSession,
    history_path: str,
    catalogue_path: str,
    output_path: str,
    *,
    search: Search = exact_neighbors,
    dialect: Dialect = DECIMAL_COMMA,
) -> FeatureModel:
    """Write the demand model's feature tables for historical and new products.

    The output contains the ``training`` and ``catalogue`` tables, the ``fitted`` feature model and
    ``inputs.json``, which lists the feature columns available for training.
    """
    catalogue_df = catalogue_products(
        read_catalogue(spark, catalogue_path, dialect, output_path)
    )
    history_df = history_products(
        read_history(spark, history_path, dialect, output_path)
    )
    feature_model, training_df = FeatureModel.fit_transform(history_df, search=search)
    with atomic_publish(spark, output_path) as staging:
        training_df.write.parquet(f"{staging}/training")
        feature_model.transform(catalogue_df).write.parquet(f"{staging}/catalogue")
        feature_model.save(f"{staging}/fitted")
        write_json(
            spark, f"{staging}/inputs.json", {"inputs": model_inputs(training_df)}
        )
    return feature_model


def export_indicators(
    spark: SparkSession,
    history_path: str,
    catalogue_path: str,
    output_path: str,
    *,
    dense: bool = False,
    dialect: Dialect = DECIMAL_POINT,
) -> dict[str, DataFrame]:
    """Write the history and catalogue with colour channels and one-hot indicators, plus the indicator names.

    Indicators are stored as a list of active indices or, if ``dense``, as one 0/1 column each.
    """
    panel = read_history(spark, history_path, dialect, output_path)
    catalogue_df = read_catalogue(spark, catalogue_path, dialect, output_path)
    encoder = OneHotEncoder.fit(panel)
    tables = {
        "history": indicator_table(panel, encoder, dense),
        "catalogue": indicator_table(catalogue_df, encoder, dense),
        "names": encoder.wide_names() if dense else encoder.names(),
    }
    return publish_tables(spark, output_path, tables)


class WideDesign(NamedTuple):
    """The exported design table and the names of its feature columns."""

    table: DataFrame
    text_inputs: list[str]
    numeric_inputs: list[str]


def export_wide_design(
    spark: SparkSession,
    history_path: str,
    output_path: str,
    *,
    dialect: Dialect = DECIMAL_POINT,
) -> WideDesign:
    """Write one row per product with raw categories and one column per photo embedding dimension."""
    wide_df = expand_embedding(
        design_table(
            past_products(read_history(spark, history_path, dialect, output_path))
        )
    )
    text_inputs, numeric_inputs = inputs_by_type(wide_df)
    with atomic_publish(spark, output_path) as staging:
        wide_df.write.parquet(staging)
        write_json(
            spark,
            f"{staging}/_inputs.json",
            {"text": text_inputs, "numeric": numeric_inputs},
        )
    return WideDesign(
        spark.read.schema(wide_df.schema).parquet(output_path),
        text_inputs,
        numeric_inputs,
    )

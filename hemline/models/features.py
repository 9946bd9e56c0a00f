"""Feature engineering for the demand models, from DataFrames with one row per product."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hemline.functions.calendar import calendar_columns
from hemline.functions.colors import color_flag_columns, rgb_columns
from hemline.functions.reach import reach_columns
from hemline.functions.vector_batches import parse_in_batches
from hemline.functions.vectors import fill_null_vector
from hemline.models.extra_inputs import chosen_extras, extra_names
from hemline.neighbors.approximate import CellIndex, approximate_neighbors
from hemline.neighbors.forecast import FEATURE_NEIGHBORS, with_neighbor_features
from hemline.neighbors.search import OTHER_PRODUCTS, Search, exact_neighbors
from hemline.operators.cleaning import with_phase_dates
from hemline.operators.encoders import LABEL_ENCODED, LabelEncoder, OneHotEncoder
from hemline.operators.levels import LevelTable
from hemline.schema import CATEGORICALS, EMBEDDING_SIZE, PHASE_DATES
from hemline.sources.folders import exists, read_json, write_json

# Identifier and label columns that must never be used as features.
NON_FEATURE_COLUMNS = ("id", "id_season", "demand_total")

PASSTHROUGH_FEATURES = (
    "life_cycle_length",
    "num_stores",
    "num_sizes",
    "extended_sizes",
    "price",
)

# Source columns that the features are derived from.
SOURCE_ATTRIBUTES = (
    "id_season",
    *PASSTHROUGH_FEATURES,
    *PHASE_DATES,
    *LABEL_ENCODED,
    "color_name",
    "image_embedding",
)

# Placeholder category for nulls in the wide design table.
MISSING = "missing"


def model_inputs(features_df: DataFrame) -> list[str]:
    """Return the feature column names, excluding identifiers and the label."""
    return [name for name in features_df.columns if name not in NON_FEATURE_COLUMNS]


@dataclass(frozen=True)
class FeatureModel:
    """Fitted feature transformer that stores the training vocabularies, vectors and demand.

    Expects products from ``with_vectors``. Use ``fit_transform`` for the training table: passing the
    training products to ``transform`` would make each its own neighbor and cause target leakage.
    """

    encoder: LabelEncoder
    corpus: DataFrame
    k: int = FEATURE_NEIGHBORS
    search: Search = exact_neighbors
    extras: tuple[str, ...] = ()

    @classmethod
    def fit(
        cls,
        products_df: DataFrame,
        k: int = FEATURE_NEIGHBORS,
        search: Search = exact_neighbors,
    ) -> "FeatureModel":
        """Fit on products with known ``demand``. For approximate search, the index is built once here."""
        corpus = products_df.select("id", "vector", "demand")
        if search is approximate_neighbors:
            search = CellIndex.fit(corpus, corpus, k, OTHER_PRODUCTS)
        return cls(
            LabelEncoder.fit(products_df),
            corpus,
            k,
            search,
            tuple(extra_names(products_df)),
        )

    @classmethod
    def fit_transform(
        cls,
        products_df: DataFrame,
        k: int = FEATURE_NEIGHBORS,
        search: Search = exact_neighbors,
    ) -> tuple["FeatureModel", DataFrame]:
        """Return the fitted model and training features, excluding self-matches to avoid target leakage."""
        model = cls.fit(products_df, k, search)
        return model, model._features(products_df, corpus=None)

    def transform(self, products_df: DataFrame) -> DataFrame:
        """Build features for unseen products, renaming ``demand`` to ``demand_total`` if present."""
        return self._features(products_df, self.corpus)

    def _features(self, products_df: DataFrame, corpus: DataFrame | None) -> DataFrame:
        enriched_df = with_neighbor_features(
            products_df, corpus, self.k, self.search
        ).drop("vector")
        neighbor_cols = [
            name for name in enriched_df.columns if name not in products_df.columns
        ]
        derived_features = {
            **calendar_columns(col("phase_in"), col("phase_out")),
            **{
                f"{name}_encoded": col(f"{name}_encoded")
                for name in self.encoder.columns
            },
            **color_flag_columns(col("color_name")),
            **reach_columns(),
        }
        label_cols = (
            [col("demand").alias("demand_total")]
            if "demand" in products_df.columns
            else []
        )
        return with_phase_dates(self.encoder.transform(enriched_df)).select(
            "id",
            "id_season",
            *label_cols,
            *PASSTHROUGH_FEATURES,
            *(expr.alias(name) for name, expr in derived_features.items()),
            *neighbor_cols,
            *chosen_extras(products_df, self.extras),
        )

    def save(self, path: str) -> None:
        """Save the fitted model to a new directory."""
        self.encoder.codes.values.write.parquet(f"{path}/vocabulary")
        self.corpus.write.parquet(f"{path}/corpus")
        if isinstance(self.search, CellIndex):
            self.search.save(self.corpus.sparkSession, f"{path}/cells")
        settings = {
            "encoded_columns": self.encoder.columns,
            "neighbors": self.k,
            "extras": self.extras,
        }
        write_json(self.corpus.sparkSession, f"{path}/features.json", settings)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, search: Search = exact_neighbors
    ) -> "FeatureModel":
        """Load a model written by ``save``."""
        settings = read_json(spark, f"{path}/features.json")
        codes = LevelTable.of(spark.read.parquet(f"{path}/vocabulary"))
        encoder = LabelEncoder(tuple(settings["encoded_columns"]), codes)
        if search is approximate_neighbors and exists(spark, f"{path}/cells"):
            search = CellIndex.load(spark, f"{path}/cells")
        corpus = spark.read.parquet(f"{path}/corpus")
        return cls(
            encoder, corpus, settings["neighbors"], search, tuple(settings["extras"])
        )


def indicator_table(
    df: DataFrame, encoder: OneHotEncoder, dense: bool = False
) -> DataFrame:
    """Split ``color_rgb`` into channels and one-hot encode the categoricals (sparse unless ``dense``)."""
    rgb_df = df.withColumns(rgb_columns(col("color_rgb"))).drop("color_rgb")
    if dense:
        return encoder.transform_wide(rgb_df)
    return encoder.transform(rgb_df).drop(*encoder.columns)


def design_table(products_df: DataFrame, size: int = EMBEDDING_SIZE) -> DataFrame:
    """Prepare products for models that take raw categorical features and image embeddings.

    Casts the season to a string category, fills null categories with 'missing', and parses the image
    embedding into the array column ``embedding``, using a zero vector if it is missing or invalid.
    """
    embedding = fill_null_vector(parse_in_batches(col("image_embedding"), size), size)
    return (
        products_df.withColumn("id_season", col("id_season").cast("string"))
        .fillna(MISSING, ["id_season", *CATEGORICALS])
        .withColumn("embedding", embedding)
        .drop("image_embedding")
    )


def expand_embedding(design_df: DataFrame, size: int = EMBEDDING_SIZE) -> DataFrame:
    """Replace the ``embedding`` array with one column per dimension: ``emb_0``, ``emb_1`` and so on."""
    components = (f"embedding[{index}] AS emb_{index}" for index in range(size))
    return design_df.selectExpr("* EXCEPT (embedding)", *components)


def assemble_embedding(wide_df: DataFrame, size: int = EMBEDDING_SIZE) -> DataFrame:
    """Combine the ``emb_*`` columns into an ``embedding`` array. Inverse of ``expand_embedding``."""
    components = ", ".join(f"emb_{index}" for index in range(size))
    return wide_df.selectExpr(
        f"* EXCEPT ({components})", f"array({components}) AS embedding"
    )


def inputs_by_type(design_df: DataFrame) -> tuple[list[str], list[str]]:
    """Split a design table's feature column names into string and numeric lists."""
    feature_dtypes = design_df.drop("id", "demand").dtypes
    return (
        [name for name, dtype in feature_dtypes if dtype == "string"],
        [name for name, dtype in feature_dtypes if dtype != "string"],
    )

"""Numeric encodings of categorical predictors of any cardinality, for tree learners.

MLlib's trees distinguish at most ``bins`` values per feature. Levels are therefore target-encoded by
the demand of their training rows, so they can be binned like any numeric feature. Every level gets its
own encoding, however rare it is, and the encoding table stays distributed.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, least, lit, struct

from hemline.functions.hashing import FOLDS, assign_fold
from hemline.functions.literals import constant
from hemline.models.mllib import TreeInputs
from hemline.operators.encoders import TargetEncoder, target_encode_out_of_fold
from hemline.operators.levels import LevelTable, stack_levels
from hemline.operators.ranking import with_position
from hemline.sources.folders import read_json, write_json
from hemline.workspace import materialize

# Differs from the seeds of the holdout split and the scoring folds, so the encoding folds are independent of both.
_ENCODING_SEED = 7


def text_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the names of the string-typed columns among ``columns``."""
    return [name for name, dtype in df.select(*columns).dtypes if dtype == "string"]


@dataclass(frozen=True)
class LevelScale:
    """Encodes each categorical level as its ``mean`` demand and an ordinal ``band``.

    A column's levels are sorted by mean and divided into ``n_bands[column]`` equal-sized bands, with
    one level per band if there are enough bins. A tree can split on any threshold of the mean or on
    any subset of bands, which captures levels that matter only within a branch.
    """

    table: LevelTable | None
    n_bands: dict[str, int]
    overall_mean: float | None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        predictors: Sequence[str],
        demand: Column,
        weight: Column,
        bins: int,
    ) -> "LevelScale":
        """Compute the weighted mean demand and band for each level of the string columns in ``predictors``."""
        string_cols = text_columns(df, predictors)
        if not string_cols:
            return cls(None, {}, None)
        weighted_df = df.select(
            *string_cols, (demand * weight).alias("_total"), weight.alias("_weight")
        )
        stacked_df = stack_levels(
            weighted_df, string_cols, keep=["_total", "_weight"]
        ).dropna(subset="level")
        sums = (F.sum(name).alias(name) for name in ("_total", "_weight"))
        levels_df = materialize(stacked_df.groupBy("column_name", "level").agg(*sums))
        # Round to single precision so that summation order cannot change the model.
        mean = (
            (F.sum("_total") / F.sum("_weight"))
            .cast("float")
            .cast("double")
            .alias("mean")
        )
        column_stats = (
            levels_df.groupBy("column_name")
            .agg(count("*").alias("n_levels"), mean)
            .collect()
        )
        cardinalities = {row.column_name: row.n_levels for row in column_stats}

        means_df = levels_df.groupBy("column_name", "level").agg(mean)
        ranked_df = with_position(
            means_df, "position", ["column_name"], ["mean", "level"]
        )
        n_levels = constant(cardinalities, "map<string,long>")[col("column_name")]
        band = floor((col("position") - 1) * least(n_levels, lit(bins)) / n_levels)
        table = LevelTable.of(
            ranked_df.withColumn("value", struct("mean", band.alias("band")))
        )
        n_bands = {name: min(bins, cardinalities.get(name, 0)) for name in string_cols}
        return cls(table, n_bands, column_stats[0].mean if column_stats else None)

    def attach(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add ``<column>_mean`` and ``<column>_band`` for the string ``columns``; null for null or unseen levels."""
        temp_cols = {name: f"_{name}_place" for name in columns if name in self.n_bands}
        if not temp_cols:
            return df
        exprs = {
            f"{name}_{field}": col(temp_cols[name])[field]
            for name in temp_cols
            for field in ("mean", "band")
        }
        return (
            self.table.attach(df, temp_cols)
            .withColumns(exprs)
            .drop(*temp_cols.values())
        )

    def attach_or_typical(self, df: DataFrame) -> DataFrame:
        """Encode all fitted columns, imputing the overall mean and middle band for null and unseen levels."""
        defaults = {f"{name}_mean": self.overall_mean or 0.0 for name in self.n_bands}
        defaults |= {
            f"{name}_band": n_bands // 2 for name, n_bands in self.n_bands.items()
        }
        return self.attach(df, list(self.n_bands)).fillna(defaults) if defaults else df

    def inputs(self, encoded_df: DataFrame, predictors: Sequence[str]) -> TreeInputs:
        """Build the tree inputs for ``predictors``. ``encoded_df`` must have all mean and band columns."""
        columns = [
            column
            for name in predictors
            for column in (
                [f"{name}_band", f"{name}_mean"] if name in self.n_bands else [name]
            )
        ]
        return TreeInputs.fit(
            encoded_df, columns, {f"{name}_band": n for name, n in self.n_bands.items()}
        )


@dataclass(frozen=True)
class LevelMeans:
    """Smoothed target encoding of categorical levels, for boosting.

    The mean of a rare level leaks a row's own target, which hundreds of trees would exploit. Training
    rows therefore get out-of-fold means, and only rows being scored get means from the full training set.
    """

    encoder: TargetEncoder

    @classmethod
    def fit_transform(
        cls, df: DataFrame, columns: Sequence[str], target: Column
    ) -> tuple["LevelMeans", DataFrame]:
        """Return the fitted encoder and the out-of-fold encoded training data. ``df`` must have a unique ``id``."""
        fold = assign_fold(col("id"), FOLDS, _ENCODING_SEED)
        labelled_df = materialize(
            df.select("id", *columns, target.alias("demand"), fold.alias("fold"))
        )
        encoded_df = _replace_with_encoded(
            target_encode_out_of_fold(labelled_df, columns), columns
        ).select("id", *columns)
        return cls(TargetEncoder.fit(labelled_df, columns)), materialize(
            df.drop(*columns).join(encoded_df, "id")
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each level with its target mean. Null and unseen levels get the overall mean."""
        return _replace_with_encoded(self.encoder.transform(df), self.encoder.columns)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the fitted means and their metadata to a new directory."""
        self.encoder.means.values.write.parquet(path)
        metadata = {
            "columns": self.encoder.columns,
            "overall_mean": self.encoder.overall_mean,
        }
        write_json(spark, f"{path}/_means.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LevelMeans":
        """Load an encoder written by ``save``."""
        metadata = read_json(spark, f"{path}/_means.json")
        means = LevelTable.of(spark.read.parquet(path))
        return cls(
            TargetEncoder(tuple(metadata["columns"]), means, metadata["overall_mean"])
        )


def _replace_with_encoded(encoded_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return encoded_df.drop(*columns).withColumnsRenamed(
        {f"{name}_target_enc": name for name in columns}
    )

"""Categorical encoders that are fitted on historical products and applied to others without refitting."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    sort_array,
    try_divide,
    when,
)

from hemline.functions.hashing import FOLDS
from hemline.functions.literals import constant
from hemline.functions.numbers import total
from hemline.operators.levels import LevelTable, level_counts, stack_levels
from hemline.operators.ranking import with_position
from hemline.schema import CATEGORICALS
from hemline.sources.tables import create_small_df

# Placeholder level for missing and unseen values.
UNKNOWN = "unknown"

# Attributes passed to the demand model as integer codes.
LABEL_ENCODED = (
    "aggregated_family",
    "family",
    "category",
    "fabric",
    "length_type",
    "silhouette_type",
    "waist_type",
    "neck_lapel_type",
    "sleeve_length_type",
    "print_type",
    "archetype",
    "moment",
)

# Attributes that can be target-encoded with the mean demand per level.
TARGET_ENCODED = (
    "aggregated_family",
    "family",
    "category",
    "fabric",
    "length_type",
    "silhouette_type",
    "print_type",
    "moment",
)

# Weight of the overall mean in each level's mean demand, as a pseudo-count of products.
SMOOTHING = 10.0

# Dense indicator columns are named by position, since names derived from levels could collide.
INDICATOR_PREFIX = "indicator_"


def label_vocabulary(
    products: DataFrame, columns: Sequence[str] = LABEL_ENCODED
) -> DataFrame:
    """Return each column's levels plus 'unknown', with ``code`` (in code point order) and ``n_products``."""
    unpivoted_df = (
        stack_levels(products, columns)
        .fillna({"level": UNKNOWN})
        .withColumn("n", lit(1))
    )
    unknown_df = create_small_df(
        products.sparkSession,
        [(name, UNKNOWN, 0) for name in columns],
        "column_name string, level string, n int",
    )
    levels_df = (
        unpivoted_df.unionByName(unknown_df)
        .groupBy("column_name", "level")
        .agg(F.sum("n").alias("n_products"))
    )
    return with_position(levels_df, "position", ["column_name"], ["level"]).select(
        "column_name",
        "level",
        (col("position") - 1).cast("int").alias("code"),
        "n_products",
    )


@dataclass(frozen=True)
class LabelEncoder:
    """Encodes each level as its index in a sorted vocabulary."""

    columns: tuple[str, ...]
    codes: LevelTable

    @classmethod
    def fit(
        cls, products: DataFrame, columns: Sequence[str] = LABEL_ENCODED
    ) -> "LabelEncoder":
        """Learn the vocabularies of ``columns``."""
        vocabulary_df = label_vocabulary(products, columns).withColumnRenamed(
            "code", "value"
        )
        return cls(tuple(columns), LevelTable.of(vocabulary_df))

    def transform(self, products: DataFrame) -> DataFrame:
        """Add ``<column>_encoded``; missing and unseen values get the code of 'unknown'."""
        unknown_df = self.codes.values.filter(col("level") == UNKNOWN)
        unknown_codes = dict(unknown_df.select("column_name", "value").collect())
        output_cols = {name: f"{name}_encoded" for name in self.columns}
        encoded_df = self.codes.attach(products, output_cols)
        return encoded_df.fillna(
            {
                output_col: unknown_codes[name]
                for name, output_col in output_cols.items()
            }
        )


@dataclass(frozen=True)
class OneHotEncoder:
    """Encodes each level as an indicator named ``<column>_<level>``, indexed in name order."""

    columns: tuple[str, ...]
    positions: LevelTable
    size: int

    @staticmethod
    def _name() -> Column:
        return concat_ws("_", "column_name", "level").alias("name")

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str] = CATEGORICALS
    ) -> "OneHotEncoder":
        """Learn the levels of ``columns`` without dropping a reference level."""
        levels_df = level_counts(df, columns).select(
            "column_name", "level", cls._name()
        )
        ranked_df = with_position(levels_df, "position", [], ["name", "column_name"])
        positions = LevelTable.of(
            ranked_df.withColumn("value", (col("position") - 1).cast("int"))
        )
        return cls(tuple(columns), positions, positions.values.count())

    def names(self) -> DataFrame:
        """Return the ``position`` and ``name`` of each indicator."""
        return self.positions.values.select(
            col("value").alias("position"), self._name()
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a sparse vector as its size, ``n_indicators``, and its ascending ``active`` positions."""
        output_cols = {name: f"_{name}_position" for name in self.columns}
        active_positions = sort_array(array_compact(array(*output_cols.values())))
        return (
            self.positions.attach(df, output_cols)
            .withColumns({"n_indicators": lit(self.size), "active": active_positions})
            .drop(*output_cols.values())
        )

    def wide_columns(self) -> list[str]:
        """Return the column names added by ``transform_wide``, ordered by position."""
        return [f"{INDICATOR_PREFIX}{position}" for position in range(self.size)]

    def wide_names(self) -> DataFrame:
        """Return ``names`` plus ``stored_column``, each indicator's column in the ``transform_wide`` output."""
        return self.names().withColumn(
            "stored_column", concat(lit(INDICATOR_PREFIX), "position")
        )

    def transform_wide(self, df: DataFrame) -> DataFrame:
        """Replace the input columns with one 0/1 column per indicator, for tools that need dense input."""
        exprs = (
            f"int(array_contains(active, {n})) AS {name}"
            for n, name in enumerate(self.wide_columns())
        )
        sparse_df = self.transform(df).drop("n_indicators", *self.columns)
        return sparse_df.selectExpr("* EXCEPT (active)", *exprs)


def _smoothed_mean(demand: Column, prior: float | None, smoothing: float) -> Column:
    smoothed_sum = total(demand) + smoothing * lit(prior).cast("double")
    return try_divide(smoothed_sum, count(demand) + smoothing)


def _aggregate_by_level(unpivoted_df: DataFrame, agg_expr: Column) -> LevelTable:
    non_null_df = unpivoted_df.filter(col("level").isNotNull())
    return LevelTable.of(
        non_null_df.groupBy("column_name", "level").agg(agg_expr.alias("value"))
    )


def _target_output_names(columns: Sequence[str]) -> dict[str, str]:
    return {name: f"{name}_target_enc" for name in columns}


@dataclass(frozen=True)
class TargetEncoder:
    """Encodes each level as the mean demand of its products, smoothed toward the overall mean."""

    columns: tuple[str, ...]
    means: LevelTable
    overall_mean: float | None

    @classmethod
    def fit(
        cls,
        products: DataFrame,
        columns: Sequence[str] = TARGET_ENCODED,
        smoothing: float = SMOOTHING,
    ) -> "TargetEncoder":
        """Learn the smoothed mean ``demand`` of every level."""
        overall_mean = products.agg(avg("demand")).first()[0]
        means = _aggregate_by_level(
            stack_levels(products, columns, keep=["demand"]),
            _smoothed_mean(col("demand"), overall_mean, smoothing),
        )
        return cls(tuple(columns), means, overall_mean)

    def transform(self, products: DataFrame) -> DataFrame:
        """Add ``<column>_target_enc``; missing and unseen values get the overall mean."""
        output_cols = _target_output_names(self.columns)
        return self.means.attach(products, output_cols).withColumns(
            {
                name: coalesce(name, lit(self.overall_mean))
                for name in output_cols.values()
            }
        )


def target_encode_out_of_fold(
    products: DataFrame,
    columns: Sequence[str] = TARGET_ENCODED,
    smoothing: float = SMOOTHING,
    n_folds: int = FOLDS,
) -> DataFrame:
    """Target-encode each product using only products outside its ``fold``, to prevent target leakage.

    A single aggregation computes an array of per-fold encodings for every level.
    """
    oof_demand = [when(col("fold") != fold, col("demand")) for fold in range(n_folds)]
    priors = list(products.agg(*map(avg, oof_demand)).first())
    means = _aggregate_by_level(
        stack_levels(products, columns, keep=["demand", "fold"]),
        array(
            *(
                _smoothed_mean(oof_demand[fold], priors[fold], smoothing)
                for fold in range(n_folds)
            )
        ),
    )
    output_cols = _target_output_names(columns)
    fold = col("fold")
    prior = constant(priors, "array<double>")[fold]
    return means.attach(products, output_cols).withColumns(
        {name: coalesce(col(name)[fold], prior) for name in output_cols.values()}
    )

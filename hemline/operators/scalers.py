"""Scalers and power transforms for numeric columns, fitted on past products."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expm1,
    lit,
    log,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)

from hemline.functions.literals import constant
from hemline.functions.numbers import finite_or_null
from hemline.operators.quantiles import describe_columns
from hemline.workspace import materialize

MAX_EXPONENT = 5.0

# Each grid search pass tries this many steps on either side of the best exponent, then reduces the step size.
_GRID_STEPS = 20
_GRID_PASSES = 3


@dataclass(frozen=True)
class RobustScaler:
    """Centres columns on their median and divides by their interquartile range."""

    medians: dict[str, float | None]
    spreads: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "RobustScaler":
        """Fit using exact quartiles. A column with a zero interquartile range is only centred."""
        medians = dict.fromkeys(columns)
        spreads = dict.fromkeys(columns, 1.0)
        for row in describe_columns(df, list(columns)).collect():
            medians[row.column_name] = row.p50
            spreads[row.column_name] = (row.p75 - row.p25) or 1.0
        return cls(medians, spreads)

    def scaled(self, name: str) -> Column:
        """Return the scaled column ``name``, or null if it had no values at fit time."""
        return (col(name) - lit(self.medians[name]).cast("double")) / self.spreads[name]

    def transform(self, df: DataFrame, suffix: str = "") -> DataFrame:
        """Scale every fitted column, replacing it or, if ``suffix`` is given, adding a new column."""
        return df.withColumns(
            {name + suffix: self.scaled(name) for name in self.medians}
        )


def _box_cox_from_log(log_value: Column, exponent: Column) -> Column:
    """Compute (x^L - 1) / L from ln x. Numerically stable for L near 0."""
    return when(exponent == 0, log_value).otherwise(
        try_divide(expm1(exponent * log_value), exponent)
    )


def _weighted_mean(value: Column) -> Column:
    return F.sum(value * col("n")) / F.sum("n")


def _lookup_by_column(values: dict[str, float]) -> Column:
    return try_element_at(constant(values, "map<string,double>"), col("column_name"))


def _refine_exponents(
    log_values_df: DataFrame, best_exponents: dict[str, float], step: float
) -> dict[str, float]:
    """Find each column's maximum-likelihood exponent on a grid around ``best_exponents``.

    Because the log values are centred, this is the exponent that minimizes the transformed variance.
    """
    offsets = explode(sequence(lit(-_GRID_STEPS), lit(_GRID_STEPS)))
    transformed = _box_cox_from_log(col("centred"), col("exponent"))
    variance = (
        _weighted_mean(transformed * transformed) - _weighted_mean(transformed) ** 2
    )
    return dict(
        log_values_df.withColumn("offset", offsets)
        .withColumn(
            "exponent",
            F.round(_lookup_by_column(best_exponents) + col("offset") * step, 9),
        )
        .filter(F.abs("exponent") <= MAX_EXPONENT)
        .groupBy("column_name", "exponent")
        .agg(coalesce(finite_or_null(variance), lit(math.inf)).alias("variance"))
        .groupBy("column_name")
        .agg(F.min(struct("variance", "exponent"))["exponent"])
        .collect()
    )


@dataclass(frozen=True)
class BoxCox:
    """Power transform that brings each column's positive values closest to a normal distribution."""

    exponents: dict[str, float | None]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "BoxCox":
        """Fit exponents by maximum likelihood; None for fewer than two distinct positive values.

        The likelihood is unimodal, so a coarse-to-fine grid search over the value counts finds
        the optimum to within 0.001, for all columns at once.
        """
        counts_df = materialize(
            df.select(*(col(name).cast("double") for name in columns))
            .unpivot([], list(columns), "column_name", "value")
            .filter(col("value") > 0)
            .groupBy("column_name", "value")
            .agg(count("*").alias("n"))
        )
        summary_df = counts_df.groupBy("column_name").agg(
            _weighted_mean(log("value")), count("*")
        )
        mean_logs = {
            name: mean
            for name, mean, n_distinct in summary_df.collect()
            if n_distinct > 1
        }
        log_values_df = counts_df.withColumn(
            "centred", log("value") - _lookup_by_column(mean_logs)
        )
        best_exponents, step = dict.fromkeys(mean_logs, 0.0), MAX_EXPONENT
        for _ in range(_GRID_PASSES):
            step /= _GRID_STEPS
            best_exponents = _refine_exponents(log_values_df, best_exponents, step)
        return cls({name: best_exponents.get(name) for name in columns})

    def exponent(self, name: str) -> Column:
        """Return the fitted exponent of the column ``name``."""
        return lit(self.exponents[name]).cast("double")

    def transformed(self, name: str) -> Column:
        """Return the Box-Cox transform of the column ``name``. Non-positive values become null."""
        return _box_cox_from_log(log(name), self.exponent(name))

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace every fitted column with its Box-Cox transform."""
        return df.withColumns({name: self.transformed(name) for name in self.exponents})

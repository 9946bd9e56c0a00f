"""Type casting, null imputation and column pruning for the history and catalogue before modelling."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add, or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, every, lit, struct

from hemline.functions.calendar import parse_day_month_year
from hemline.functions.numbers import non_negative
from hemline.operators.levels import level_counts
from hemline.schema import ATTRIBUTES, PHASE_DATES

# The most common print, length and silhouette, used to impute missing values.
DEFAULT_FILL_VALUES = {
    "print_type": "Sin Estampado",
    "length_type": "Standard",
    "silhouette_type": "Straight",
}

# Attributes with too many nulls to be worth imputing.
SPARSE_ATTRIBUTES = (
    "waist_type",
    "neck_lapel_type",
    "sleeve_length_type",
    "heel_shape_type",
    "toecap_type",
    "woven_structure",
    "knit_structure",
    "archetype",
)

MAX_NULL_RATE = 0.3

CLEAN_ATTRIBUTES = tuple(name for name in ATTRIBUTES if name not in SPARSE_ATTRIBUTES)


def with_phase_dates(df: DataFrame) -> DataFrame:
    """Parse ``phase_in`` and ``phase_out`` as dates if they are still strings."""
    string_cols = [
        name for name, dtype in df.dtypes if name in PHASE_DATES and dtype == "string"
    ]
    return df.withColumns(
        {name: parse_day_month_year(col(name)) for name in string_cols}
    )


def clean_catalogue(
    catalogue: DataFrame, fill_values: Mapping[str, str] = DEFAULT_FILL_VALUES
) -> DataFrame:
    """Parse dates, fill nulls from ``fill_values``, and drop sparse and unnamed columns."""
    return (
        with_phase_dates(catalogue)
        .fillna(dict(fill_values))
        .select("id", *CLEAN_ATTRIBUTES)
    )


def clean_history(
    history: DataFrame, fill_values: Mapping[str, str] = DEFAULT_FILL_VALUES
) -> DataFrame:
    """Clean the history like the catalogue, also keeping ``row_id`` and weekly demand floored at 0."""
    demand = non_negative(col("weekly_demand")).alias("weekly_demand")
    filled_df = with_phase_dates(history).fillna(dict(fill_values))
    return filled_df.select("row_id", "id", *CLEAN_ATTRIBUTES, demand)


def rows_missing_any(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows where at least one of ``columns`` is null."""
    return df.filter(reduce(or_, (col(name).isNull() for name in columns)))


def product_null_mask(
    history: DataFrame, columns: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Flag each product's all-null columns as ``<column>_missing`` and count them in ``n_missing``."""
    mask_df = (
        history.filter(col("id").isNotNull())
        .groupBy("id")
        .agg(*(every(col(name).isNull()).alias(f"{name}_missing") for name in columns))
    )
    flags = (col(f"{name}_missing").cast("int") for name in columns)
    return mask_df.withColumn("n_missing", reduce(add, flags))


def fit_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return the mode of each string column, skipping all-null columns and breaking ties by lowest value."""
    mode = F.min(struct((-col("n")).alias("rarity"), "level"))["level"]
    return dict(level_counts(df, columns).groupBy("column_name").agg(mode).collect())


def fill_and_count(df: DataFrame, fill_values: Mapping[str, str]) -> DataFrame:
    """Fill nulls from ``fill_values`` and record the number of replacements per row in ``n_filled``."""
    n_filled = sum((col(name).isNull().cast("int") for name in fill_values), lit(0))
    filled_cols = {
        name: coalesce(name, lit(value)) for name, value in fill_values.items()
    }
    return df.withColumn("n_filled", n_filled).withColumns(filled_cols)


def null_rates(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the fraction of nulls in each column; the rates are None for an empty DataFrame."""
    rates = (avg(col(name).isNull().cast("double")).alias(name) for name in columns)
    return df.agg(*rates).first().asDict()

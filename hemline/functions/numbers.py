"""Numeric expressions with consistent null handling across all jobs."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exp, lit, log1p, when

_LONG_LIMIT = 2.0**63


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # Spark orders NaN above infinity, so one comparison excludes NaN and both infinities.
    return when(F.abs(value) < math.inf, value)


def non_negative(value: Column) -> Column:
    """Clip negative values to 0. Unlike ``greatest``, this preserves nulls."""
    return when(value < 0, 0).otherwise(value)


def total(value: Column | str) -> Column:
    """Return the sum of a group, or 0 if it has no non-null values."""
    return coalesce(F.sum(value), lit(0))


def truncate_to_units(forecast: Column) -> Column:
    """Truncate a forecast toward zero, returning null if it overflows a 64-bit integer."""
    return when(F.abs(forecast) < _LONG_LIMIT, forecast.try_cast("long"))


def log_demand(demand: Column) -> Column:
    """Return the training target ln(1 + demand), treating negative demand (net returns) as 0."""
    return log1p(non_negative(demand))


def forecast_in_units(prediction: Column, is_log: Column) -> Column:
    """Convert a prediction to demand units: invert the log transform where ``is_log``, then floor at 0."""
    return non_negative(when(is_log, exp(prediction) - 1).otherwise(prediction))

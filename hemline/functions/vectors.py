"""Parsing, norms and similarity for photo embeddings."""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_repeat,
    btrim,
    coalesce,
    exists,
    forall,
    greatest,
    lit,
    split,
    sqrt,
    transform,
    when,
    zip_with,
)

from hemline.schema import EMBEDDING_SIZE

ENCLOSING_CHARS = " []()"
# Spark's cast also accepts 'NaN', '1f' and hexadecimal, so restrict its input to plain decimals.
DECIMAL_CHARS_PATTERN = r"\A[-+.,0-9eE ]*\z"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row however often ``body`` references it."""
    return transform(array(value), body)[0]


def parse_embedding(text: Column, size: int = EMBEDDING_SIZE) -> Column:
    """Parse comma-separated text into a vector. Return null unless it has exactly ``size`` finite numbers."""

    def nullify_invalid(vector: Column) -> Column:
        all_finite = forall(vector, lambda x: F.abs(x) < math.inf)
        return when((F.size(vector) == size) & all_finite, vector)

    trimmed = btrim(text, lit(ENCLOSING_CHARS))
    tokens = when(trimmed.rlike(DECIMAL_CHARS_PATTERN), split(trimmed, ","))
    return _let(tokens.try_cast("array<double>"), nullify_invalid)


def embedding_status(text: Column, vector: Column) -> Column:
    """Return 'missing', 'malformed' or 'ok', given the raw text and its ``parse_embedding`` result."""
    return (
        when(text.isNull(), "missing")
        .when(vector.isNull(), "malformed")
        .otherwise("ok")
    )


def fill_null_vector(vector: Column, size: int = EMBEDDING_SIZE) -> Column:
    """Replace a null vector with a zero vector."""
    return coalesce(vector, array_repeat(lit(0.0), size))


def _max_abs(vector: Column) -> Column:
    return greatest(F.abs(array_max(vector)), F.abs(array_min(vector)))


def is_nonzero_vector(vector: Column) -> Column:
    """Return false for null and all-zero vectors, which have no meaningful similarity to any vector."""
    return coalesce(exists(vector, lambda x: x != 0), lit(False))


def l2_norm(vector: Column) -> Column:
    """Return the Euclidean norm, scaling before squaring to avoid overflow and underflow."""

    def compute_norm(scale: Column) -> Column:
        sum_of_squares = aggregate(
            vector, lit(0.0), lambda acc, x: acc + (x / scale) * (x / scale)
        )
        return when(scale == 0, 0.0).otherwise(scale * sqrt(sum_of_squares))

    return _let(_max_abs(vector), compute_norm)


def l2_normalize(vector: Column, norm: Column | None = None) -> Column:
    """Scale a vector to unit length, leaving zero vectors unchanged. Pass ``norm`` if it is precomputed."""
    return _let(
        l2_norm(vector) if norm is None else norm,
        lambda n: when(n == 0, vector).otherwise(transform(vector, lambda x: x / n)),
    )


def cosine_similarity(left: Column, right: Column) -> Column:
    """Return the row-wise cosine similarity of two vectors, or 0 if either is null or all zeros."""
    products = zip_with(l2_normalize(left), l2_normalize(right), lambda a, b: a * b)
    return coalesce(aggregate(products, lit(0.0), lambda acc, x: acc + x), lit(0.0))

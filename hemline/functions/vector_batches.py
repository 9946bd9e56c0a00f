"""Vectorized parsing of photo embeddings, for jobs that need every product's vector."""

import sys
from contextlib import suppress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from hemline.functions.vectors import ENCLOSING_CHARS, DECIMAL_CHARS_PATTERN

# Number of strings parsed per chunk, sized so that their values fit in a CPU core's cache.
_TEXT_CACHE_SIZE = 64

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _numbers(tokens: pa.ListArray, size: int) -> np.ndarray:
    """Parse each list of ``size`` tokens into a row of floats, or all NaN if any token is non-numeric."""
    with suppress(pa.ArrowInvalid):
        return (
            pc.ascii_trim(tokens.flatten(), " ")
            .cast(pa.float64())
            .to_numpy()
            .reshape(-1, size)
        )
    rows = np.full((len(tokens), size), np.nan)
    for row, row_tokens in zip(rows, tokens.to_pylist()):
        with suppress(ValueError):
            row[:] = list(map(float, row_tokens))
    return rows


def _parse_vectors(texts: pa.Array, size: int) -> pa.Array:
    values = np.empty((len(texts), size))
    is_valid = np.zeros(len(texts), bool)
    write_end = 0
    for start in range(0, len(texts), _TEXT_CACHE_SIZE):
        trimmed = pc.ascii_trim(
            texts[start : start + _TEXT_CACHE_SIZE].fill_null(""), ENCLOSING_CHARS
        )
        tokens = pc.split_pattern(trimmed, ",")
        has_valid_chars = np.asarray(
            pc.match_substring_regex(trimmed, DECIMAL_CHARS_PATTERN)
        )
        candidate_indices = np.flatnonzero(
            has_valid_chars & (np.asarray(tokens.value_lengths()) == size)
        )
        rows = _numbers(tokens.take(candidate_indices), size)
        is_valid[start + candidate_indices] = is_finite = np.isfinite(rows).all(axis=1)
        write_start = write_end
        write_end = write_end + is_finite.sum()
        values[write_start:write_end] = rows[is_finite]
    offsets = pa.array(np.append(0, is_valid.cumsum()) * size, pa.int32())
    return pa.ListArray.from_arrays(
        offsets, values[:write_end].ravel(), mask=pa.array(~is_valid)
    )


def parse_in_batches(text: Column, size: int) -> Column:
    """Parse like ``parse_embedding``, but in Arrow batches to avoid allocating an object per number."""
    return arrow_udf(lambda texts: _parse_vectors(texts, size), "array<double>")(text)

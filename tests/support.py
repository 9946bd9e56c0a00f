"""Test helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from hemline.queries.preparation_sql import CLEAN_PANEL_EXPORT
from hemline.queries.shared_sql import expand_template, split_hash
from hemline.schema import EMBEDDING_SIZE, PHASE_DATES, TABLE_SCHEMAS
from hemline.sources.tables import nullify_non_finite


def make_embedding_text(*leading_values: float) -> str:
    """Return ``leading_values`` as a comma-separated embedding, zero-padded to ``EMBEDDING_SIZE``."""
    return ",".join(
        map(str, [*leading_values, *[0] * (EMBEDDING_SIZE - len(leading_values))])
    )


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named schema. Omitted columns are null; row and line IDs start at 1."""
    numbered_rows = [
        {"row_id": n, "line_id": n, **row} for n, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(
        numbered_rows, to_arrow_schema(TABLE_SCHEMAS[table_name])
    )


def table(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame from ``make_arrow_table``, nulling non-finite values as the library's readers do."""
    return nullify_non_finite(
        spark.createDataFrame(
            make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
        )
    )


def panel(spark: SparkSession, *rows: Mapping) -> DataFrame:
    """Build a small ``weekly_panel`` DataFrame."""
    return table(spark, "weekly_panel", rows)


def write_tables(data_dir: Path, **rows_by_table: Iterable[Mapping]) -> str:
    """Write every table to ``data_dir`` as Parquet and return the path. Omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB SQL statement against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def _sort_key(value: object) -> tuple:
    if isinstance(value, (list, tuple)):
        return 1, tuple(map(_sort_key, value))
    if isinstance(value, float):
        return 1, float(f"{value:.6g}")
    return (0,) if value is None else (1, value)


def collect_sorted_rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows of ``frame`` as sorted tuples, selecting only ``columns`` if given."""
    return sorted(map(tuple, frame.select(*columns or "*").collect()), key=_sort_key)


def is_close(actual: object, expected: object, tolerance: float = 1e-9) -> bool:
    """Compare values recursively, allowing a relative or absolute ``tolerance`` for floats."""
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            is_close(a, e, tolerance) for a, e in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def assert_rows(
    frame: DataFrame, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that ``frame`` contains exactly the ``expected`` rows, in any order."""
    actual = collect_sorted_rows(frame)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        cells = zip(frame.columns, actual_row, expected_row, strict=True)
        mismatches = [cell for cell in cells if not is_close(*cell[1:], tolerance)]
        assert not mismatches, f"row starting {actual_row[:3]}: {str(mismatches)[:500]}"


def assert_matches_sql(frame: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that ``frame`` has the same columns, types and rows as a DuckDB query result."""
    expected = run_sql(statement, data_dir)
    assert frame.columns == expected.column_names
    for actual_field, expected_field in zip(
        to_arrow_schema(frame.schema), expected.schema
    ):
        element_types = [
            getattr(f.type, "value_type", f.type)
            for f in (actual_field, expected_field)
        ]
        assert (
            element_types[0] == element_types[1]
        ), f"{actual_field} is not {expected_field}"
    assert_rows(frame, (row.values() for row in expected.to_pylist()))


def load_complete_cases(data_dir: str, predictors: Sequence[str]) -> pd.DataFrame:
    """Query DuckDB for the cleaned history rows where demand and all ``predictors`` are non-null."""
    epoch_days_sql = expand_template("@ - DATE '1970-01-01' AS @", PHASE_DATES)
    statement = f"""
    SELECT row_id, {split_hash("row_id", 1234)} % 5 AS fold, weekly_demand AS actual,
        {expand_template("@", predictors)}
    FROM (SELECT * REPLACE ({epoch_days_sql}, extended_sizes::INT AS extended_sizes) FROM ({CLEAN_PANEL_EXPORT}))
    WHERE {expand_template("@ IS NOT NULL", ["weekly_demand", *predictors], " AND ")}"""
    return run_sql(statement, data_dir).to_pandas()

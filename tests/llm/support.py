"""Test corpora and helpers. All texts, chat turns and credentials in this directory are synthetic."""

import random
from collections import Counter
from collections.abc import Callable, Iterable, Sequence

import duckdb
import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from hemline.sources.tables import create_small_df

_SYLLABLES = "ba ke li mo nu ra se ti vo zu an er in on ul".split()

# Column names that the operators use internally, plus some that need quoting in SQL.
CONFLICTING_COLUMNS = (
    "key row count fingerprint component_id split kept verdict spans item shared hash rank n_tokens "
    "score labels hits start length sequence_id part is_whole held rules token host a.b `"
).split()


def generate_text(
    seed: int, n_words: int = 80, syllables: Sequence[str] = _SYLLABLES
) -> str:
    """Generate a deterministic sequence of synthetic words that varies by seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


# Covers nulls in either column, empty, blank and very long texts, duplicate rows and a duplicate ID.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "one"),
    (5, "Ünï\u0301code 中文 😀 İstanbul\u00a0no-break \x00 nul"),
    (6, generate_text(6, 60_000)),
    (7, generate_text(7)),
    (7, generate_text(7)),
    (7, generate_text(8)),
    (None, generate_text(9)),
    (None, None),
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    return create_small_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each of ``CONFLICTING_COLUMNS`` to ``df``, with the column name as its value."""
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create a DataFrame of ``EDGE_CASE_ROWS`` with the conflicting columns added."""
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Count the occurrences of each row for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def count_packed_tokens(pieces: Iterable[Row]) -> Counter:
    """Count the ``(doc_id, position, token_id)`` tuples in packed pieces."""
    return to_multiset(
        (piece.doc_id, *indexed_token)
        for piece in pieces
        for indexed_token in enumerate(
            np.frombuffer(piece.input_ids, "<u4").tolist(), piece.start
        )
    )


def count_expected_tokens(
    rows: Iterable[Sequence], encode: Callable[[str], list[int]]
) -> Counter:
    """Return the expected ``count_packed_tokens`` result for ``rows``, using 1 as the EOS token ID."""
    return to_multiset(
        (doc_id, *indexed_token)
        for doc_id, text in rows
        for indexed_token in enumerate([*encode(text), 1])
    )


def read_stored_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table from ``data_dir`` without Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def assert_matches_sql_rows(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``df`` matches the DuckDB result on the columns that ``query`` returns."""
    with duckdb.connect() as conn:
        for name in ("documents", "pages", "conversations"):
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(query).to_arrow_table()
    assert to_multiset(df.select(expected.column_names)) == to_multiset(
        row.values() for row in expected.to_pylist()
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()

"""Utilities for reading corpus tables and filtering their rows by key."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    broadcast,
    ceil,
    coalesce,
    lit,
    make_valid_utf8,
    struct,
    substring_index,
    transform,
    translate,
    xxhash64,
)

from hemline.operators.lookup import Lookup
from hemline.sources.tables import get_table_path

# Text costs far more to process than to read, so even a partition this small justifies its own task.
_MIN_TASK_BYTES = 2 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name``, repartitioning it if it is too small to give each core an input split."""
    path = get_table_path(data_dir, name)
    df = spark.read.parquet(path)
    n_cores = spark.sparkContext.defaultParallelism
    if len(df.inputFiles()) >= n_cores:
        return df
    total_bytes = _list_files(spark, path).agg(F.sum("length")).first()[0] or 0
    n_tasks = total_bytes // _MIN_TASK_BYTES
    return (
        df.repartition(min(n_tasks, n_cores), df[0])
        if 1 < n_tasks < 4 * n_cores
        else df
    )


def table_fingerprint(spark: SparkSession, data_dir: str, name: str) -> int | None:
    """Hash a table's file names, sizes and modification times to detect when it is rewritten."""
    file_hash = xxhash64(substring_index("path", "/", -1), "length", "modificationTime")
    return (
        _list_files(spark, get_table_path(data_dir, name))
        .agg(bit_xor(file_hash))
        .first()[0]
    )


def _list_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.load(path, "binaryFile", recursiveFileLookup=True).drop("content")


def text_or_empty(docs: DataFrame) -> Column:
    """Return the ``text`` column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(docs["text"].cast("string")), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def row_key(docs: DataFrame) -> Column:
    """Build a non-null join key that distinguishes different texts with the same ``doc_id``."""
    return struct(
        docs["doc_id"].alias("doc_id"), xxhash64(text_or_empty(docs)).alias("text_hash")
    )


def prepare_join_side(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and hint a broadcast join if it is small, or a sort-merge join otherwise."""
    lookup = Lookup.of(df, df.columns[0])
    return broadcast(lookup.table) if lookup.is_small else lookup.table.hint("merge")


def drop_rows_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose ``row_key`` appears in the ``key`` column of ``keys``."""
    keys_to_drop = prepare_join_side(keys.select("key"))
    return docs.join(keys_to_drop, row_key(docs) == keys_to_drop["key"], "left_anti")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    The optimizer may inline a projected column into a lambda, which then re-evaluates it for
    every array element. A lambda variable cannot be inlined.
    """
    return transform(array(value), lambda x: body(x))[0]


def ceil_fraction(size: Column, fraction: float) -> Column:
    """Return ``ceil(size * fraction)`` with a tolerance for floating-point error."""
    return ceil(size * fraction - 1e-9).cast("int")

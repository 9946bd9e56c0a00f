"""Batch and streaming I/O for Parquet tables. NaN and infinite inputs are read as null."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from hemline import schema
from hemline.functions.numbers import finite_or_null
from hemline.sources.folders import atomic_publish
from hemline.workspace import map_concurrently

# Cap the files per micro-batch so that little work is lost if a query stops partway through a backlog.
FILES_PER_BATCH = 1_000


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in all floating-point columns."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    return df.withColumns(
        {name: finite_or_null(col(name).cast("double")) for name in float_cols}
    )


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


class InputPaths(NamedTuple):
    """Paths to the two inputs that most jobs read."""

    history: str
    catalogue: str


def get_input_paths(data_dir: str) -> InputPaths:
    """Return the history and catalogue paths in ``data_dir``."""
    return InputPaths(
        get_table_path(data_dir, "weekly_panel"),
        get_table_path(data_dir, "new_products"),
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema in ``schema.TABLE_SCHEMAS``."""
    df = spark.read.schema(schema.TABLE_SCHEMAS[name]).parquet(
        get_table_path(data_dir, name)
    )
    return nullify_non_finite(df)


def weekly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the history table, which has roughly one row per past product and week."""
    return read_table(spark, data_dir, "weekly_panel")


def new_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalogue table, which has one row per product in the upcoming season."""
    return read_table(spark, data_dir, "new_products")


def build_stream_reader(
    spark: SparkSession, source_schema: StructType | str, files_per_batch: int | None
) -> DataStreamReader:
    """Build a stream reader that processes each file in a folder once, regardless of its age."""
    # Moved files keep their modification time, and by default Spark ignores files over a week old.
    reader = spark.readStream.schema(source_schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_folder(
    spark: SparkSession,
    folder: str,
    source_schema: StructType,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Stream rows from the Parquet files that land in ``folder``."""
    return nullify_non_finite(
        build_stream_reader(spark, source_schema, files_per_batch).parquet(folder)
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table declared in ``schema.TABLE_SCHEMAS`` as a stream."""
    # The file stream source rejects a single-file path but accepts a glob that matches it.
    glob_pattern = get_table_path(data_dir, f"{{{name}}}")
    return stream_folder(
        spark, glob_pattern, schema.TABLE_SCHEMAS[name], files_per_batch
    )


def publish_parquet(rows: DataFrame, path: str) -> None:
    """Atomically write ``rows`` as Parquet to a new ``path``."""
    with atomic_publish(rows.sparkSession, path) as staging:
        rows.write.parquet(staging)


def publish_tables(
    spark: SparkSession, path: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write ``tables`` concurrently, publish them atomically under a new ``path``, and read them back."""
    with atomic_publish(spark, path) as staging:
        map_concurrently(
            spark, lambda name: tables[name].write.parquet(f"{staging}/{name}"), tables
        )
    return {
        name: spark.read.schema(tables[name].schema).parquet(f"{path}/{name}")
        for name in tables
    }


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from small driver-side data via Arrow, so reading it needs no Python workers."""
    df_schema = StructType.fromDDL(ddl)
    records = [dict(zip(df_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(df_schema)), df_schema
    )


def union_with_label(label: str, **tables: DataFrame) -> DataFrame:
    """Union tables with the same columns, prepending a ``label`` column with each table's name."""
    labeled_dfs = (
        df.select(lit(name).alias(label), "*") for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, labeled_dfs)

"""Job that runs a predefined analysis query."""

from pyspark.sql import DataFrame, SparkSession

from hemline.queries import discover_queries
from hemline.sources.tables import publish_parquet


def run_query(
    spark: SparkSession, query_name: str, data_dir: str, output_path: str
) -> DataFrame:
    """Run a query from hemline.queries and write the result as Parquet."""
    queries = discover_queries()
    if query_name not in queries:
        raise ValueError(
            f"There is no query {query_name}; choose from {', '.join(sorted(queries))}"
        )
    publish_parquet(queries[query_name](spark, data_dir), output_path)
    return spark.read.parquet(output_path)

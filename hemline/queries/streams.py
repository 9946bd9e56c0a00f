"""Queries that run each streaming job over all available input and return its published output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from hemline.functions.numbers import total
from hemline.sources.tables import read_table, stream_table, weekly_panel
from hemline.streaming import aggregates
from hemline.streaming.forecasts import start_photo_forecasts
from hemline.streaming.ingest import read_ingested, start_line_ingest
from hemline.streaming.sinks import read_appended, read_current
from hemline.workspace import new_scratch_path


def stream_panel_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming ingestion and summarise the accepted rows, files, demand and sales per product."""
    output_dir = new_scratch_path(spark, "ingest")
    start_line_ingest(
        read_table(spark, data_dir, "panel_csv_lines"), output_dir
    ).awaitTermination()
    accepted_df = read_ingested(spark, output_dir).accepted
    return accepted_df.groupBy("id").agg(
        count("*").alias("n_rows"),
        count_distinct("file_name").alias("n_files"),
        total("weekly_demand").alias("demand_total"),
        total("weekly_sales").alias("sales_total"),
    )


def stream_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's running totals and latest week."""
    panel_stream = stream_table(spark, data_dir, "weekly_panel")
    output_dir = new_scratch_path(spark, "totals")
    aggregates.start_product_totals(panel_stream, output_dir).awaitTermination()
    return read_current(spark, output_dir, aggregates.TOTALS_KEY)


def stream_category_weekly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's weekly mean demand, assigning late-arriving rows to their event week."""
    panel_stream = stream_table(spark, data_dir, "weekly_panel")
    output_dir = new_scratch_path(spark, "series")
    aggregates.start_category_series(panel_stream, output_dir).awaitTermination()
    return read_current(spark, output_dir, aggregates.SERIES_KEY)


def stream_new_product_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the image k-NN forecast generated for each new product as it enters the catalogue."""
    product_stream = stream_table(spark, data_dir, "new_products")
    output_dir = new_scratch_path(spark, "forecasts")
    start_photo_forecasts(
        product_stream, weekly_panel(spark, data_dir), output_dir
    ).awaitTermination()
    return read_appended(spark, output_dir)


def stream_forecast_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's running inventory score over the deduplicated forecast log."""
    forecast_stream = stream_table(spark, data_dir, "past_forecasts")
    output_dir = new_scratch_path(spark, "scores")
    aggregates.start_forecast_scores(
        forecast_stream, weekly_panel(spark, data_dir), output_dir
    ).awaitTermination()
    return read_current(spark, output_dir, aggregates.SCORES_KEY)

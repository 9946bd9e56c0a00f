"""Forecast new products as they are added to the catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hemline.neighbors.forecast import (
    FORECAST_NEIGHBORS,
    new_photos,
    past_photos,
    photo_plan,
)
from hemline.sources.tables import publish_parquet
from hemline.streaming.sinks import start_publishing


def start_photo_forecasts(
    product_stream: DataFrame,
    panel: DataFrame,
    output_dir: str,
    every: str | None = None,
    k: int = FORECAST_NEIGHBORS,
) -> StreamingQuery:
    """Append an image-similarity forecast for each new product to a table readable with ``read_appended``.

    Products are deduplicated by ID, so a resent product keeps its first forecast. The history is
    aggregated and its image embeddings are parsed once, when the query starts.
    """
    past_embeddings = past_photos(panel)

    def publish_batch(batch_df: DataFrame, _batch_id: int, path: str) -> None:
        publish_parquet(photo_plan(new_photos(batch_df), past_embeddings, k), path)

    deduped_stream = product_stream.select("id", "image_embedding").dropDuplicates(
        ["id"]
    )
    return start_publishing(deduped_stream, output_dir, publish_batch, every)

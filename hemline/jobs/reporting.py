"""Summary logging for jobs."""

import logging

from pyspark.sql import DataFrame

log = logging.getLogger("hemline.report")


def _format_value(value: object) -> str:
    return f"{value:.4f}" if isinstance(value, float) else str(value)


def report(title: str, summary_df: DataFrame) -> list[dict]:
    """Collect, log and return a summary. It must be small, such as one row per model, plan or fold."""
    rows = [row.asDict() for row in summary_df.collect()]
    for row in rows:
        log.info(
            "%s: %s",
            title,
            ", ".join(f"{name}={_format_value(v)}" for name, v in row.items()),
        )
    return rows

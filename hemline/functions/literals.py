"""Embed fitted model parameters in a query plan as literals."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def constant(value: list | dict, data_type: str) -> Column:
    """Convert a nested list or dictionary to a single literal of ``data_type``.

    The value is sent to the JVM as one JSON string and constant-folded by the optimizer, which avoids
    a Py4J call per element.
    """
    return from_json(lit(json.dumps(value)), data_type)

"""Check that batch embedding parsing returns exactly the same vectors as the column expression."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from hemline.functions.vector_batches import parse_in_batches
from hemline.functions.vectors import parse_embedding
from hemline.sources.tables import create_small_df


def _make_embedding_texts():
    # Synthetic test inputs, most of them deliberately malformed.
    tokens = [
        "".join(chars)
        for length in range(5)
        for chars in product("+-.1e ", repeat=length)
    ]
    tokens += [
        "nan",
        "inf",
        "1f",
        "1d",
        "0x1p3",
        "1_0",
        "\t1",
        "1\n",
        "١",
        "1e999",
        "1e-999",
        "4.9E-324",
        "-0.0",
    ]
    tokens += [f"{value:.25e}" for value in np.random.default_rng(3).normal(size=200)]
    return [
        None,
        "",
        "[]",
        "1",
        "1,2,3",
        " [1, 2] ",
        "(1,2]",
        "1,[2",
        *(f"0.1,{token}" for token in tokens),
    ]


@pytest.mark.parametrize("batch_rows", [1, 10_000])
def test_batch_parser_matches_column_expression(spark, configure, batch_rows):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "10000"})
    df = create_small_df(
        spark, [(text,) for text in _make_embedding_texts()], "text string"
    )
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)})
    parsed = df.select(
        "text",
        *(parse(col("text"), 2) for parse in (parse_in_batches, parse_embedding)),
    ).collect()
    assert [
        text for text, actual, expected in parsed if repr(actual) != repr(expected)
    ] == []
    assert 200 < sum(row[1] is not None for row in parsed) < len(parsed)

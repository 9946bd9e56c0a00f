"""Corpus pipeline tests with injected low-quality text, duplicates, benchmark passages and a fake secret."""

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from hemline.sources.tables import create_small_df
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    count_expected_tokens,
    count_packed_tokens,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_ITEM = generate_text(100, 30)
LONG_TEXT = generate_text(101, 3_000)
INJECTED_ROWS = [
    (20, generate_text(20).upper()),
    (21, LONG_TEXT),
    (22, LONG_TEXT),
    (23, f"{LONG_TEXT} more"),
    (24, f"{generate_text(24)} {BENCHMARK_ITEM} {generate_text(25)}"),
    (26, f"{generate_text(26)} password = made-up-value"),
]


def write_data_folder(spark, path, rows):
    docs = with_conflicting_columns(documents(spark, rows)).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs.write.parquet(f"{path}/documents.parquet")
    create_small_df(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{path}/benchmark.parquet")
    return str(path), docs.dtypes


def test_applies_each_stage_and_skips_completed_stages_on_rerun(
    spark, tmp_path, library_ids, monkeypatch
):
    (data_dir, input_dtypes), output_dir = (
        write_data_folder(spark, tmp_path, EDGE_CASE_ROWS + INJECTED_ROWS),
        f"{tmp_path}/out",
    )
    pieces = corpus_pipeline.run(spark, data_dir, output_dir).collect()

    unique_rows = [EDGE_CASE_ROWS[n] for n in (5, 6, 8, 9)] + [INJECTED_ROWS[1]]
    final_rows = [*unique_rows, (26, f"{generate_text(26)} password = [SECRET]")]
    expected = [
        EDGE_CASE_ROWS[5:10] + INJECTED_ROWS[1:],
        unique_rows + INJECTED_ROWS[4:],
        unique_rows + INJECTED_ROWS[5:],
        final_rows,
    ]
    for stage_number, ((name, _), rows) in enumerate(
        zip(corpus_pipeline.STAGES, expected), start=1
    ):
        stage_df = spark.read.parquet(f"{output_dir}/{stage_number}_{name}")
        assert stage_df.dtypes == input_dtypes
        assert to_multiset(stage_df.select("doc_id", "text", "n_chars")) == to_multiset(
            (*row, len(row[1])) for row in rows
        )
    assert count_packed_tokens(pieces) == count_expected_tokens(final_rows, library_ids)

    def fail_if_called(*_):
        pytest.fail("A finished stage ran again")

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, fail_if_called) for name, _ in corpus_pipeline.STAGES],
    )
    assert corpus_pipeline.run(spark, data_dir, output_dir).count() == len(pieces)


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.filter_quality, range(5, 10)),
        (corpus_pipeline.deduplicate, (0, 3, 4, 5, 6, 8, 9)),
        (corpus_pipeline.decontaminate, range(len(EDGE_CASE_ROWS))),
        (corpus_pipeline.redact, range(len(EDGE_CASE_ROWS))),
    ],
)
def test_each_filter_stage_handles_edge_case_rows_in_isolation(
    spark, tmp_path, stage, kept
):
    data_dir, _ = write_data_folder(spark, tmp_path, EDGE_CASE_ROWS)
    null_columns = {"lang": lit(None).cast("string"), "n_chars": lit(None).cast("long")}
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").withColumns(null_columns)
    assert to_multiset(stage(spark, docs, data_dir)) == to_multiset(
        (*EDGE_CASE_ROWS[n], *CONFLICTING_COLUMNS, None, None) for n in kept
    )


@pytest.mark.parametrize("table", ["documents", "benchmark"])
def test_resume_fails_when_input_changes(spark, tmp_path, monkeypatch, table):
    monkeypatch.setattr(corpus_pipeline, "STAGES", [])
    data_dir, _ = write_data_folder(spark, tmp_path, INJECTED_ROWS[:1])
    corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out")
    spark.read.parquet(f"{data_dir}/{table}.parquet").write.parquet(
        f"{data_dir}/{table}.parquet", mode="append"
    )
    with pytest.raises(ValueError, match=f"other files of {table};"):
        corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out")


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, [])[0]).collect()
        == []
    )

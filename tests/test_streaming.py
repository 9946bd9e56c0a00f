"""Check that streaming results match batch results across incremental input and restarts."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hemline.queries import streams_sql
from hemline.schema import HISTORY_EXPORT
from hemline.sources.exports import DECIMAL_COMMA
from hemline.sources.tables import get_input_paths, read_table
from hemline.streaming import aggregates, folders, ingest, sinks
from hemline.streaming.ingest import read_ingested
from hemline.streaming.sinks import read_appended, read_current
from tests.support import assert_matches_sql, collect_sorted_rows


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def instalments(awkward_dir, inbox):
    """Return a helper that writes a table to the inbox in chunks, last chunk first, yielding after each."""

    def write_chunks(table_name, n_chunks):
        table = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
        chunk_size = -(-len(table) // n_chunks)
        for chunk_index in reversed(range(n_chunks)):
            pq.write_table(
                table.slice(chunk_index * chunk_size, chunk_size),
                inbox / f"{chunk_index}.parquet",
            )
            yield

    return write_chunks


def test_totals_persist_across_restarts_and_snapshots(
    spark, awkward_dir, inbox, output, instalments, monkeypatch
):
    monkeypatch.setattr(sinks, "SNAPSHOT_INTERVAL", 2)
    cumulative_counts = []
    for _ in instalments("weekly_panel", 4):
        folders.watch_product_totals(spark, str(inbox), output).awaitTermination()
        totals_df = read_current(spark, output, aggregates.TOTALS_KEY)
        cumulative_counts.append(sum(row.n_rows for row in totals_df.collect()))
    assert cumulative_counts == sorted(set(cumulative_counts))
    assert not any("batch=1" in path for path in totals_df.inputFiles())
    assert_matches_sql(totals_df, streams_sql.STREAM_PRODUCT_TOTALS, awkward_dir)


@pytest.mark.parametrize("published_before_the_stop", [False, True])
def test_batch_replay_is_idempotent(
    spark,
    awkward_dir,
    inbox,
    output,
    instalments,
    monkeypatch,
    published_before_the_stop,
):
    original_publish = sinks.publish_parquet

    def interrupt_publish(df, path):
        if published_before_the_stop:
            original_publish(df, path)
        raise InterruptedError

    for _ in instalments("weekly_panel", 2):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(sinks, "publish_parquet", interrupt_publish)
            folders.watch_category_series(spark, str(inbox), output).awaitTermination()
        folders.watch_category_series(spark, str(inbox), output).awaitTermination()
    series_df = read_current(spark, output, aggregates.SERIES_KEY)
    assert_matches_sql(
        series_df, streams_sql.STREAM_CATEGORY_WEEKLY_SERIES, awkward_dir
    )


def test_logged_forecasts_are_deduplicated_across_restarts(
    spark, awkward_dir, inbox, output, instalments
):
    history_path = get_input_paths(awkward_dir).history
    for _ in instalments("past_forecasts", 3):
        folders.watch_forecast_log(
            spark, str(inbox), history_path, output
        ).awaitTermination()
    scores_df = read_current(spark, output, aggregates.SCORES_KEY)
    assert_matches_sql(scores_df, streams_sql.STREAM_FORECAST_SCORES, awkward_dir)


def test_each_new_product_is_forecast_once(
    spark, awkward_dir, inbox, output, instalments
):
    history_path = get_input_paths(awkward_dir).history
    for _ in instalments("new_products", 2):
        folders.follow_catalogue(
            spark, str(inbox), history_path, output
        ).awaitTermination()
    (inbox / "sent again.parquet").write_bytes((inbox / "0.parquet").read_bytes())
    folders.follow_catalogue(spark, str(inbox), history_path, output).awaitTermination()
    forecasts_df = read_appended(spark, output)
    assert_matches_sql(
        forecasts_df, streams_sql.STREAM_NEW_PRODUCT_FORECASTS, awkward_dir
    )


def test_each_export_is_ingested_once_regardless_of_name_or_mtime(spark, inbox, output):
    # The malformed line is synthetic test data.
    (inbox / "week [1].csv").write_text("ID;weekly_demand\n1;2,5\n2;x\n")
    folders.follow_exports(spark, str(inbox), output).awaitTermination()
    (inbox / "archive.csv").write_text("weekly_demand;ID\n4;1\n")
    os.utime(inbox / "archive.csv", (1e9, 1e9))
    for _restart in range(2):
        folders.follow_exports(spark, str(inbox), output).awaitTermination()
    accepted_df, rejected_df = read_ingested(spark, output)
    in_arrival_order = [
        row[1:]
        for row in collect_sorted_rows(
            accepted_df, "row_id", "file_name", "weekly_demand"
        )
    ]
    assert in_arrival_order == [("week [1].csv", 2.5), ("archive.csv", 4)]
    assert collect_sorted_rows(rejected_df) == [("week [1].csv", 3, "bad_value", "2;x")]


def test_interrupted_line_ingest_replays_only_uncommitted_batch(
    spark, sample_dir, output, monkeypatch
):
    lines_df = read_table(spark, sample_dir, "panel_csv_lines")
    load_lines = ingest.load_lines
    batch_ids = []

    def fail_on_second_call(batch_df, columns, dialect, path):
        batch_ids.append(path.rsplit("=", 1)[1])
        if len(batch_ids) == 2:
            raise InterruptedError
        load_lines(batch_df, columns, dialect, path)

    monkeypatch.setattr(ingest, "load_lines", fail_on_second_call)
    with pytest.raises(StreamingQueryException):
        ingest.start_line_ingest(
            lines_df, output, lines_per_batch=lines_df.count() // 3 + 1
        ).awaitTermination()
    ingest.start_line_ingest(lines_df, output).awaitTermination()
    assert batch_ids == ["0", "1", "1", "2"]
    expected = load_lines(lines_df, HISTORY_EXPORT, DECIMAL_COMMA, f"{output}-at-once")
    assert list(map(collect_sorted_rows, read_ingested(spark, output))) == list(
        map(collect_sorted_rows, expected)
    )


def test_polling_query_processes_new_files_while_running(
    spark, awkward_dir, inbox, output
):
    query = folders.watch_product_totals(
        spark, str(inbox), output, every="100 milliseconds"
    )
    try:
        staging_path = inbox / "_arriving"
        staging_path.symlink_to(get_input_paths(awkward_dir).history)
        staging_path.rename(inbox / "rows.parquet")
        query.processAllAvailable()
        totals_df = read_current(spark, output, aggregates.TOTALS_KEY)
        assert_matches_sql(totals_df, streams_sql.STREAM_PRODUCT_TOTALS, awkward_dir)
    finally:
        query.stop()


def test_read_before_first_publish_raises_file_not_found(spark, output):
    with pytest.raises(FileNotFoundError, match="Nothing has been published"):
        read_appended(spark, output)

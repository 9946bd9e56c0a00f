"""Tests for reading and writing semicolon-delimited CSV files. All corrupt lines are synthetic."""

import csv
import json
import logging
from datetime import date
from itertools import product

import pytest
from pyspark.sql.types import StructType
from hemline.sources.exports import (
    DECIMAL_COMMA,
    DECIMAL_POINT,
    LOSSLESS_DIALECT,
    validate_lines,
    write_export,
)
from hemline.sources.ingest import load_lines, read_catalogue, read_history
from hemline.sources.lines import read_lines, read_records
from hemline.sources.tables import read_table, create_small_df
from tests.support import assert_rows, collect_sorted_rows, table


def _write_files(tmp_path, files):
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    for name, text in files.items():
        (export_dir / name).write_bytes(text.encode())
    return str(export_dir)


def _read_part_files(path):
    return "".join(part.read_text() for part in sorted(path.glob("part-*")))


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    line_counts = {"a b+c%.csv": 200, "d.csv": 1, "e.csv": 90}
    files = {
        name: "\r\n".join(f"line {n}" for n in range(1, count + 1))
        for name, count in line_counts.items()
    }
    positions = [
        (name, n) for name, count in line_counts.items() for n in range(1, count + 1)
    ]
    expected = [
        (line_id, name, n, f"line {n}") for line_id, (name, n) in enumerate(positions)
    ]
    assert_rows(read_lines(spark, _write_files(tmp_path, files)), expected)


def test_distinguishes_same_named_files_in_different_directories(spark, tmp_path):
    for partition in ("day=1", "day=2"):
        (tmp_path / partition).mkdir()
        (tmp_path / partition / "h.csv").write_text(partition)
    expected = [(0, "day=1/h.csv", 1, "day=1"), (1, "day=2/h.csv", 1, "day=2")]
    assert_rows(read_lines(spark, str(tmp_path)), expected)


def test_quote_parsing_matches_csv_module_for_all_short_inputs(spark):
    texts = [
        "1;" + "".join(chars)
        for length in range(8)
        for chars in product('a;"', repeat=length)
    ]
    expected = []
    for text in texts:
        # An unclosed quote makes csv.reader consume the next line as part of the same record.
        fields, *remaining_records = csv.reader([text + "\n", "next\n"], delimiter=";")
        if remaining_records and len(fields) == 3:
            expected.append((text, fields[1] or None, fields[2] or None))
    numbered_lines = enumerate(["id;left;right", *texts], start=1)
    rows = [
        {"file_name": "all.csv", "line_no": line_no, "line_text": text}
        for line_no, text in numbered_lines
    ]
    schema = StructType.fromDDL("id long, left string, right string")
    validated_df = validate_lines(
        table(spark, "panel_csv_lines", rows), schema, DECIMAL_COMMA
    )
    assert_rows(
        validated_df.filter("verdict = 'accepted'").select(
            "line_text", "left", "right"
        ),
        expected,
    )


def test_read_fails_if_rejects_have_no_output_path_or_most_lines_are_rejected(
    spark, tmp_path
):
    export_dir = _write_files(
        tmp_path, {"h.csv": "ID;price\n1;1,5\n2;2,5\n;3,5\n4;4,5\n5\n"}
    )
    with pytest.raises(ValueError, match="1 lines .* no output"):
        read_history(spark, export_dir, DECIMAL_COMMA)
    with pytest.raises(ValueError, match="decimal mark"):
        read_history(spark, export_dir, DECIMAL_POINT, beside=f"{tmp_path}/out")


def test_skips_repeated_headers_with_unclosed_quote(spark):
    lines = [
        {"file_name": "h", "line_no": n, "line_text": text}
        for n, text in enumerate(['"id', "1", '"id'], 1)
    ]
    validated_df = validate_lines(
        table(spark, "panel_csv_lines", lines),
        StructType.fromDDL("id long"),
        DECIMAL_COMMA,
    )
    assert collect_sorted_rows(validated_df, "line_no", "verdict") == [
        (1, "skipped"),
        (2, "malformed"),
        (3, "skipped"),
    ]


def test_multiline_fields_round_trip_across_file_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product('a;"\n\r', repeat=length)
    ]
    rows = [
        (product_id, *pair)
        for product_id, pair in enumerate(zip(texts, texts[100:] + texts[:100]))
    ]
    df = create_small_df(spark, rows, "id long, fabric string, moment string")
    write_export(df.repartition(2), f"{tmp_path}/export")
    assert (
        collect_sorted_rows(
            read_catalogue(spark, f"{tmp_path}/export", DECIMAL_POINT), *df.columns
        )
        == rows
    )


def test_unclosed_quote_does_not_corrupt_other_records(spark, tmp_path):
    export_dir = _write_files(
        tmp_path, {"c.csv": 'ID;fabric\r\n1;"cut\r\n2;"a"\r\n3;"b\r\nc"\r\n4;NA\r\n'}
    )
    expected = [
        (1, "ID;fabric"),
        (2, '1;"cut'),
        (3, '2;"a"'),
        (4, '3;"b\r\nc"'),
        (6, "4;NA"),
    ]
    assert (
        collect_sorted_rows(read_records(spark, export_dir), "line_no", "line_text")
        == expected
    )


def test_export_round_trip_is_lossless(spark, tmp_path):
    rows = [
        (1, 'a;"b", c', 12.5, True, date(2023, 2, 1)),
        (2, "NA", -1e-9, False, None),
        (3, "", 3e22, None, date(999, 1, 1)),
        (4, " padded ", 100.0, True, None),
        (5, None, None, None, None),
    ]
    df = create_small_df(
        spark, rows, "id long, text string, x double, flag boolean, day date"
    )
    write_export(df.repartition(3), str(tmp_path / "export"))
    lines_df = read_lines(spark, str(tmp_path / "export"))
    load_result = load_lines(
        lines_df, df.schema, LOSSLESS_DIALECT, str(tmp_path / "typed")
    )
    assert collect_sorted_rows(load_result.accepted, *df.columns) == rows
    output_lines = _read_part_files(tmp_path / "export").splitlines()
    assert (
        '1;"a;""b"", c";12,5;TRUE;2023-02-01' in output_lines
        and "5;NA;NA;NA;NA" in output_lines
    )


def test_empty_export_includes_header(spark, tmp_path):
    write_export(
        create_small_df(spark, [], "id long, price double"), str(tmp_path / "export")
    )
    assert _read_part_files(tmp_path / "export") == "ID;price\n"


def test_read_catalogue_deduplicates_products(spark, tmp_path):
    export_dir = _write_files(
        tmp_path, {"1.csv": "ID;price\n1;9.95\n2;5\n1;7\n", "2.csv": "ID;price\n2;6\n"}
    )
    catalogue_df = read_catalogue(
        spark, export_dir, DECIMAL_POINT, beside=f"{tmp_path}/out"
    )
    assert collect_sorted_rows(catalogue_df, "id", "price") == [(1, 9.95), (2, 5)]


def test_parquet_history_allows_missing_attributes_but_requires_row_id(spark, tmp_path):
    df = create_small_df(
        spark, [(1, 7, float("nan"))], "row_id long, ID long, price float"
    )
    df.write.parquet(str(tmp_path / "ordered"))
    df.drop("row_id").write.parquet(str(tmp_path / "unordered"))
    history_df = read_history(spark, str(tmp_path / "ordered"), DECIMAL_COMMA)
    assert collect_sorted_rows(history_df, "id", "price", "fabric") == [(7, None, None)]
    with pytest.raises(ValueError, match="row_id"):
        read_history(spark, str(tmp_path / "unordered"), DECIMAL_COMMA)
    with pytest.raises(FileNotFoundError):
        read_history(spark, str(tmp_path / "absent"), DECIMAL_COMMA)

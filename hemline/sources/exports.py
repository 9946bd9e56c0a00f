"""Parse semicolon-delimited CSV exports against a declared schema and validate every line.

Spark's CSV reader applies one column order to all files and cannot parse decimal commas. Column
order varies between these exports, so each line is matched against its own file's header.
"""

import re
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_size,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    get,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    translate,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    StructType,
)

from hemline.functions.numbers import finite_or_null
from hemline.operators.lookup import Lookup
from hemline.sources.folders import exists, atomic_publish, write_json

SKIPPED, ACCEPTED = "skipped", "accepted"
MALFORMED = "malformed"
BAD_VALUE = "bad_value"
NO_ID = "no_id"
LINE_STATUSES = (SKIPPED, MALFORMED, BAD_VALUE, NO_ID, ACCEPTED)

NULL_MARKER = "NA"

_EXPORT_MARKER_FILE = "_export.json"
_BYTE_ORDER_MARK = "\ufeff"
_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"'
# Matches one field and its trailing semicolon, anchored to the end of the previous match.
_NEXT_FIELD_PATTERN = rf'\G((?:{_QUOTED_FIELD_PATTERN}|(?!"))[^;]*+);'
# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
_ROWS_PER_PARTITION = 2**33


@dataclass(frozen=True)
class Dialect:
    """Value formatting options for a CSV export.

    ``trim`` strips spaces and tabs around every value. In a ``lossless`` export, a quoted field is
    never null, even if empty or 'NA', and may contain line breaks; numbers may have exponents; and
    the selling dates are in ISO format.
    """

    decimal_mark: str
    trim: bool = False
    lossless: bool = False


DECIMAL_COMMA = Dialect(",")
DECIMAL_POINT = Dialect(".", trim=True)
LOSSLESS_DIALECT = Dialect(",", lossless=True)


def _strip_byte_order_mark(line: Column) -> Column:
    return when(line.startswith(_BYTE_ORDER_MARK), substr(line, lit(2))).otherwise(line)


def _parse_field(field: Column, dialect: Dialect) -> Column:
    """Return the unquoted text of a field, or null if it represents a missing value."""
    quoted_content = replace(
        regexp_extract(field, rf"\A{_QUOTED_FIELD_PATTERN}", 1), lit('""'), lit('"')
    )
    unquoted = concat(
        quoted_content, regexp_replace(field, rf"\A{_QUOTED_FIELD_PATTERN}", "")
    )
    text = when(field.startswith('"'), unquoted).otherwise(field)
    if dialect.trim:
        text = btrim(text, lit(" \t"))
    return when(~(field if dialect.lossless else text).isin("", NULL_MARKER), text)


def _with_parsed_fields(lines: DataFrame, text_col: str, dialect: Dialect) -> DataFrame:
    """Split ``text_col`` into a ``values`` array, which is null if the line has an unclosed quote."""
    line = col(text_col)
    quote_aware_fields = regexp_extract_all(
        concat(line, lit(";")), lit(_NEXT_FIELD_PATTERN), 1
    )
    fields = when(line.contains('"'), quote_aware_fields).otherwise(split(line, ";"))
    is_fully_parsed = array_join("values", ";") == line
    values = transform("values", lambda field: _parse_field(field, dialect))
    return lines.withColumn("values", fields).withColumn(
        "values", when(is_fully_parsed, values)
    )


def _cast_strict(text: Column, data_type: DataType, dialect: Dialect) -> Column:
    """Cast ``text`` to ``data_type``, returning null unless it exactly matches the dialect's format."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType):
        pattern = "-?[0-9]+"
        value = text.try_cast(data_type)
    elif isinstance(data_type, FractionalType):
        exponent = "([eE][-+]?[0-9]+)?" if dialect.lossless else ""
        pattern = f"-?[0-9]+({re.escape(dialect.decimal_mark)}[0-9]+)?{exponent}"
        value = finite_or_null(
            translate(text, dialect.decimal_mark, ".").try_cast(data_type)
        )
    elif isinstance(data_type, BooleanType):
        pattern = "(?i:true|false)"
        value = text.try_cast(data_type)
    elif isinstance(data_type, DateType):
        pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
        value = text.try_cast(data_type)
    else:
        raise TypeError(f"Exports cannot hold {data_type.simpleString()} columns")
    return when(text.rlike(rf"\A{pattern}\z"), value)


def _infer_file_layouts(
    lines: DataFrame, schema: StructType, dialect: Dialect
) -> Lookup:
    """Build a lookup of each file's ``header``, field count (``width``) and column indices (``places``).

    A header with an unclosed quote has a null width, so no line matches it.
    """
    headers = (
        lines.filter(col("line_no") == 1)
        .groupBy("file_name")
        .agg(_strip_byte_order_mark(min_by("line_text", "line_id")).alias("header"))
    )
    header_names = transform("values", lambda name: lower(name))
    column_indices = array(
        *(array_position("names", name.lower()) - 1 for name in schema.names)
    )
    layouts = (
        _with_parsed_fields(headers, "header", dialect)
        .withColumn("names", header_names)
        .withColumns(
            {"width": array_size("names"), "places": column_indices.cast("array<int>")}
        )
        .select("file_name", "header", "width", "places")
    )
    return Lookup.of(layouts, "file_name")


def validate_lines(lines: DataFrame, schema: StructType, dialect: Dialect) -> DataFrame:
    """Parse ``lines`` into the ``schema`` columns and set ``verdict`` to the first matching status.

    * skipped: the header, a repeated header, or an empty line
    * malformed: a missing header, an unclosed quote, or a field count that differs from the header's
    * bad_value: a number, boolean or date fails to parse
    * no_id: the product ID is missing
    * accepted: all other lines

    Header matching is case-insensitive. Unknown columns are dropped and missing columns are null.
    """
    with_layout = _infer_file_layouts(lines, schema, dialect).attach(
        lines, col("line_id")
    )
    raw_values = {
        name: get("values", col("places")[index])
        for index, name in enumerate(schema.names)
    }
    parsed_df = _with_parsed_fields(with_layout, "line_text", dialect).withColumns(
        {
            field.name: _cast_strict(raw_values[field.name], field.dataType, dialect)
            for field in schema
        }
    )
    line = col("line_text")
    is_header = (col("line_no") == 1) | (_strip_byte_order_mark(line) == col("header"))
    field_count_matches = coalesce(array_size("values") == col("width"), lit(False))
    cast_failures = (
        raw_values[field.name].isNotNull() & col(field.name).isNull()
        for field in schema
        if not isinstance(field.dataType, StringType)
    )
    status = (
        when(is_header | (line == ""), SKIPPED)
        .when(~field_count_matches, MALFORMED)
        .when(reduce(or_, cast_failures), BAD_VALUE)
        .when(col("id").isNull(), NO_ID)
        .otherwise(ACCEPTED)
    )
    # The generator blocks predicate pushdown, so filtering on the verdict won't parse lines twice.
    return parsed_df.select(
        *lines.columns, *schema.names, explode(array(status)).alias("verdict")
    )


def count_lines_by_status(validated_df: DataFrame) -> DataFrame:
    """Count each file's lines in total (``n_lines``) and by status (``n_<status>``)."""
    counts = (
        count_if(col("verdict") == status).alias(f"n_{status}")
        for status in LINE_STATUSES
    )
    return validated_df.groupBy("file_name").agg(count("*").alias("n_lines"), *counts)


def _serialize_field(name: str, data_type: DataType) -> Column:
    text = col(name).cast("string")
    if isinstance(data_type, StringType):
        text = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    elif isinstance(data_type, FractionalType):
        text = translate(regexp_replace(text, r"\.0\z", ""), ".", ",")
    elif isinstance(data_type, BooleanType):
        text = when(col(name), "TRUE").when(~col(name), "FALSE")
    return coalesce(text, lit(NULL_MARKER))


def write_export(df: DataFrame, path: str) -> None:
    """Publish ``df`` as CSV to a new ``path``, with decimal commas, ISO dates and NA for null.

    The output is a folder of part files, each with a header. Strings are always quoted and nulls are
    not, a distinction Spark's CSV writer cannot make. This lets the data round-trip exactly with
    ``LOSSLESS_DIALECT``, and a marker file tells readers to use that dialect.
    """
    header = ";".join("ID" if name == "id" else name for name in df.columns)
    is_first_in_partition = monotonically_increasing_id() % _ROWS_PER_PARTITION == 0
    line = concat_ws(
        ";", *(_serialize_field(field.name, field.dataType) for field in df.schema)
    )
    lines = df.select(concat_ws("\n", when(is_first_in_partition, header), line))
    if df.isEmpty():
        lines = df.sparkSession.range(1, numPartitions=1).select(lit(header))
    with atomic_publish(df.sparkSession, path) as staging:
        lines.write.option("maxRecordsPerFile", 0).text(staging)
        write_json(
            df.sparkSession,
            f"{staging}/{_EXPORT_MARKER_FILE}",
            {"columns": dict(df.dtypes)},
        )


def has_export_marker(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains the marker file written by ``write_export``."""
    return exists(spark, f"{path}/{_EXPORT_MARKER_FILE}")

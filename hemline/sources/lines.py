"""Read text files as numbered lines, or as CSV records with multiline quoted fields."""

from os.path import commonprefix

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    expr,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_count,
    replace,
    sort_array,
    struct,
    substr,
    url_decode,
    when,
)

from hemline.operators.lookup import Lookup
from hemline.operators.ranking import with_position, with_running_total
from hemline.workspace import materialize

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|[^";]*+)'
# Matches a line that could start inside a quoted field: the quote stays open or closes at the field's end.
_CONTINUATION_PATTERN = rf'\A{_QUOTED_CONTENT_PATTERN}(?:"(?:;{_FIELD_PATTERN})*(?:\r?|;"{_QUOTED_CONTENT_PATTERN}))?\z'


def _relative_file_name(splits: DataFrame) -> Column:
    """Return each ``uri`` relative to the common parent folder, so that file names stay unique."""
    min_uri, max_uri = splits.agg(F.min("uri"), F.max("uri")).first()
    prefix_length = commonprefix([min_uri or "", max_uri or ""]).rfind("/") + 1
    encoded_name = substr("uri", lit(prefix_length + 1))
    return url_decode(replace(encoded_name, lit("+"), lit("%2B")))


def read_lines(
    spark: SparkSession, paths: str | list[str], line_end: str | None = None
) -> DataFrame:
    """Read UTF-8 text files into ``line_id``, ``file_name``, ``line_no`` and ``line_text`` columns.

    ``line_no`` is 1-based within each file; ``line_id`` is 0-based across all files in name order.
    Large files are read in parallel splits, and line numbers are derived from per-split line counts.
    The line separator is ``line_end`` or, by default, any of LF, CR and CRLF.
    """
    split = expr(
        "struct(_metadata.file_path AS uri, _metadata.file_block_start AS start) AS split"
    )
    monotonic_id = monotonically_increasing_id().alias("serial")
    # Checkpoint the lines because a second scan could split the files differently.
    lines = materialize(
        spark.read.text(paths, lineSep=line_end).select(split, monotonic_id, "value")
    )
    splits = materialize(
        lines.groupBy("split")
        .agg(count("*").alias("n"), F.max("serial").alias("last_serial"))
        .select("*", "split.*")
    )
    splits = splits.withColumn("file_name", _relative_file_name(splits)).drop("uri")
    splits = with_running_total(
        splits, "last_line_no", col("n"), ["file_name"], ["start"]
    )
    splits = with_running_total(
        splits, "lines_so_far", col("n"), [], ["file_name", "start"]
    )
    remaining_in_split = col("last_serial") - col("serial")
    joined_df = Lookup.of(splits, "split").attach(lines, spread_by=col("serial"))
    return joined_df.select(
        (col("lines_so_far") - remaining_in_split - 1).alias("line_id"),
        "file_name",
        (col("last_line_no") - remaining_in_split).alias("line_no"),
        col("value").alias("line_text"),
    )


def read_records(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read semicolon-delimited CSV like ``read_lines``, merging multiline records into single rows.

    A record keeps the number of its first line. Only valid continuations of a quoted field are merged,
    so an unmatched quote corrupts its own record, not the rest of the file. Other lines are not shuffled.
    """
    lines = read_lines(spark, paths, line_end="\n")
    text = col("line_text")
    has_odd_quotes = regexp_count(text, lit('"')) % 2 == 1
    if not lines.filter(has_odd_quotes).isEmpty():
        maybe_continuation = (col("line_no") > 1) & text.rlike(_CONTINUATION_PATTERN)
        fragments = lines.filter(has_odd_quotes | maybe_continuation).withColumns(
            {"odd": has_odd_quotes.cast("int"), "goes_on": maybe_continuation}
        )
        lines = lines.filter(~has_odd_quotes & ~maybe_continuation).unionByName(
            _merge_continuation_lines(materialize(fragments))
        )
    text_without_cr = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(
        text
    )
    return lines.withColumn("line_text", text_without_cr)


def _merge_continuation_lines(fragments: DataFrame) -> DataFrame:
    """Merge each possible continuation line (``goes_on``) into the previous line if a quote is still open."""
    ranked = with_position(fragments, "position", [], ["line_id"])
    ranked = with_running_total(
        ranked, "n_fresh", (~col("goes_on")).cast("int"), [], ["line_id"]
    )
    # Gaps and islands: a run is a group of consecutive lines where all after the first may be continuations.
    runs = ranked.withColumn("run", col("line_id") - col("position") + col("n_fresh"))
    runs = with_running_total(runs, "n_odd", col("odd"), ["run"], ["line_id"])
    starts_record = 1 - (col("n_odd") - col("odd")) % 2
    first_line_aggs = (F.min(name).alias(name) for name in ("line_id", "line_no"))
    sorted_lines = sort_array(collect_list(struct("line_id", "line_text")))["line_text"]
    return (
        with_running_total(runs, "record", starts_record, ["run"], ["line_id"])
        .groupBy("file_name", "run", "record")
        .agg(*first_line_aggs, array_join(sorted_lines, "\n").alias("line_text"))
        .drop("run", "record")
    )

"""Read and parse the access log: one request per line, with tab-separated app, customer, path, arguments and time.

A log folder has one UTF-8 text file per day, at any depth. The first line of every file is a header comment.
The same lines can also be stored as a *line table* with columns `file_name`, `line_no` and `line_text`.

Parsing produces *requests*, the input to nearly every operator:

    app, path   verbatim
    corp_id     the customer ID, null if anonymous
    args        the text inside the outer brackets, null if there is none
    ts          a timestamp without time zone, null if unparseable
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    get,
    length,
    size,
    split,
    substring,
    substring_index,
    when,
)

from footfall.functions.clock import parse_timestamp
from footfall.functions.evaluation import evaluate_once
from footfall.functions.text import null_if_marker
from footfall.sources.text import list_files, number_lines, read_blocks

LINE_SCHEMA = "file_name string, line_no bigint, line_text string"
REQUEST_SCHEMA = (
    "app string, corp_id string, path string, args string, ts timestamp_ntz"
)
STORED_REQUEST_SCHEMA = f"file_name string, line_no bigint, {REQUEST_SCHEMA}, day date"
REJECTED_SCHEMA = "file_name string, line_no bigint, reason string, line_text string"


def read_access_log(
    spark: SparkSession,
    path: str,
    header: bool = True,
    only: Sequence[str] | None = None,
) -> DataFrame:
    """Read requests and their `file_name` from a log folder, optionally limited to the files in `only`.

    Malformed lines are skipped. If `header` is true, the first line of each file is skipped regardless of content.
    """
    lines = read_blocks(spark, path, only)
    if header:
        lines = lines.filter((col("block_start") > 0) | (col("line_in_block") > 0))
    return _parse(lines.select("file_name", "line_text"))


def read_log_lines(
    spark: SparkSession, path: str, only: Sequence[str] | None = None
) -> DataFrame:
    """Read a log folder as a line table, numbering lines per file regardless of input splits."""
    return number_lines(read_blocks(spark, path, only), per_file=True)


def count_log_files(
    spark: SparkSession, path: str, day_folders: bool = False
) -> DataFrame:
    """Return one row with `n_files`, the number of observed days in a log folder, using only the file listing.

    Header-only files are counted; empty files are not.
    """
    return count_days(list_files(spark, path), day_folders)


def count_days(listing: DataFrame, day_folders: bool = False) -> DataFrame:
    """Return one row with a listing's file count, `n_files`. With `day_folders`, each subfolder counts as one day."""
    day_key = substring_index("file_name", "/", 1) if day_folders else col("file_name")
    return listing.agg(count_distinct(day_key).alias("n_files"))


def parse_requests(lines: DataFrame) -> DataFrame:
    """Parse a line table into requests, keeping `file_name` and `line_no`."""
    return _parse(lines.filter(col("line_no") != 1))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that `parse_requests` drops, each with the first `reason` that applies."""
    return _with_rejection_reason(lines).filter(col("reason").isNotNull())


def summarize_log_files(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Return one row counting the files in a line table, those without valid requests, and the empty listed files."""
    has_request = col("has_request")
    non_empty_files = (
        _with_rejection_reason(lines)
        .groupBy("file_name")
        .agg(bool_or(col("reason").isNull()).alias("has_request"))
    )
    return non_empty_files.join(listing, "file_name", "full").agg(
        count(has_request).alias("n_files"),
        count_if(~has_request).alias("n_without_requests"),
        count_if(has_request.isNull()).alias("n_empty"),
    )


def _with_rejection_reason(lines: DataFrame) -> DataFrame:
    reason = when(col("line_no") == 1, "first_line").otherwise(
        _rejection_reason(col("fields"))
    )
    return _with_fields(lines).select(
        "file_name", "line_no", reason.alias("reason"), "line_text"
    )


def _parse(lines: DataFrame) -> DataFrame:
    fields = col("fields")
    app, corp_id, path, arguments, raw_timestamp = (get(fields, i) for i in range(5))
    has_arguments = (
        arguments.startswith("[") & arguments.endswith("]") & (arguments != "[]")
    )
    valid_lines = _with_fields(lines).filter(_rejection_reason(fields).isNull())
    return valid_lines.select(
        *[name for name in lines.columns if name != "line_text"],
        app.alias("app"),
        null_if_marker(corp_id).alias("corp_id"),
        path.alias("path"),
        when(has_arguments, substring(arguments, 2, length(arguments) - 2)).alias(
            "args"
        ),
        parse_timestamp(raw_timestamp).alias("ts"),
    )


def _with_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("fields", evaluate_once(split("line_text", "\t")))


def _rejection_reason(fields: Column) -> Column:
    """Return the reason a line is rejected, or null if it is a valid request."""
    return (
        when(size(fields) != 5, "field_count")
        .when(~_is_path(get(fields, 0)) | (get(fields, 0) == "/"), "bad_app")
        .when(~_is_path(get(fields, 2)), "bad_path")
        .when(get(fields, 4) == "", "no_time")
    )


def _is_path(field: Column) -> Column:
    """Check for a leading slash and no ASCII whitespace. Substring searches are faster than a regex here."""
    is_valid = field.startswith("/")
    for whitespace in " \n\v\f\r":
        is_valid &= ~field.contains(whitespace)
    return is_valid

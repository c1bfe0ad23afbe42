"""Read and write headerless TSV, the format that jobs use to exchange data with other systems.

Fields are neither quoted nor trimmed: each is exactly the text between two tabs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    regexp_replace,
    replace,
    rtrim,
    size,
    split,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, IntegralType, StructField, StructType

from footfall.functions.clock import parse_date
from footfall.functions.evaluation import evaluate_once
from footfall.functions.text import null_if_marker
from footfall.sources import files
from footfall.sources.text import read_lines

BIGINT_DIGITS = 19


def read_table(
    spark: SparkSession, path: str, schema: str, max_digits: int = BIGINT_DIGITS
) -> DataFrame:
    """Read the valid rows of TSV files and cast them to `schema`, as described in `parse_rows`."""
    return parse_rows(read_lines(spark, path), schema, max_digits)


def parse_rows(
    lines: DataFrame, schema: str, max_digits: int = BIGINT_DIGITS
) -> DataFrame:
    """Replace `line_text` with the parsed columns of `schema`, dropping invalid lines.

    Empty fields, the text `null` (case-insensitive) and unparseable dates become null. A line
    is valid if it still has every column once trailing empty fields are dropped, and each integer
    is null or an optional `-` followed by up to `max_digits` digits. Extra fields are ignored.
    """
    struct_type = StructType.fromDDL(schema)
    valid_lines = _with_rejection_reason(lines, struct_type, max_digits).filter(
        col("reason").isNull()
    )
    passthrough_columns = [name for name in lines.columns if name != "line_text"]
    return valid_lines.select(
        *passthrough_columns,
        *[
            _cast_field(i, column).alias(column.name)
            for i, column in enumerate(struct_type)
        ],
    )


def invalid_rows(
    lines: DataFrame, schema: str, max_digits: int = BIGINT_DIGITS
) -> DataFrame:
    """Return the lines that `parse_rows` drops, with a `reason` of `short_row` or `bad_<column>`."""
    lines_with_reason = _with_rejection_reason(
        lines, StructType.fromDDL(schema), max_digits
    )
    return lines_with_reason.filter(col("reason").isNotNull()).drop("fields")


def write_table(
    rows: DataFrame, path: str, format: str = "tsv", null_text: str = ""
) -> None:
    """Write `rows` to a new folder as TSV or in any Spark format; fail if the path already exists."""
    files.require_absent(rows.sparkSession, path)
    if format == "tsv":
        rows.select(_serialize_row(rows, null_text)).write.text(path)
    else:
        rows.write.format(format).save(path)


def write_by_app(rows: DataFrame, path: str) -> None:
    """Write TSV to `path`, partitioned by `app`, keeping all columns in each line.

    App names may contain slashes, be very long, or differ only in case, so each partition folder
    is named with the app's first 40 alphanumeric characters and a hash.
    """
    files.require_absent(rows.sparkSession, path)
    sanitized_name = substring(regexp_replace("app", "[^A-Za-z0-9]", ""), 1, 40)
    partition_value = concat_ws("-", sanitized_name, F.hex(xxhash64("app")))
    rows.select(
        partition_value.alias("app"), _serialize_row(rows, "")
    ).write.partitionBy("app").text(path)


def _with_rejection_reason(
    lines: DataFrame, struct_type: StructType, max_digits: int
) -> DataFrame:
    reason = when(size("fields") < len(struct_type), "short_row")
    for i, column in enumerate(struct_type):
        if isinstance(column.dataType, IntegralType):
            is_valid_integer = (
                _field(i).rlike(rf"\A-?[0-9]{{1,{max_digits}}}\z")
                & _cast_field(i, column).isNotNull()
            )
            reason = reason.when(
                _field(i).isNotNull() & ~is_valid_integer, f"bad_{column.name}"
            )
    fields = evaluate_once(split(rtrim("line_text", lit("\t")), "\t"))
    return lines.withColumn("fields", fields).withColumn("reason", reason)


def _field(index: int) -> Column:
    return null_if_marker(get("fields", index))


def _cast_field(index: int, column: StructField) -> Column:
    if isinstance(column.dataType, DateType):
        return parse_date(_field(index))
    return _field(index).try_cast(column.dataType)


def _serialize_row(rows: DataFrame, null_text: str) -> Column:
    """Serialize each row as a TSV line, escaping tabs and line feeds so they are not read as delimiters."""
    fields = []
    for name, dtype in rows.dtypes:
        text = col(name).cast("string")
        if "string" in dtype:
            text = replace(replace(text, lit("\t"), lit(r"\t")), lit("\n"), lit(r"\n"))
        fields.append(coalesce(text, lit(null_text)))
    return concat_ws("\t", *fields).alias("line_text")

"""Read lines of UTF-8 text from a file or recursively from a folder.

Lines end in LF or CRLF. Compression is detected from the file extension. `file_name` is a file's
path relative to the base folder.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    left,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
)

from footfall.plans.joins import skew_aware_join
from footfall.plans.workspace import materialize, create_empty_df
from footfall.sources import files

# `monotonically_increasing_id` stores a row's position within its partition in the lower 33 bits.
_POSITION_MASK = 2**33 - 1


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the `file_name` and size in `bytes` of each non-empty file, without opening any files."""
    files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    return (
        files_df.filter(col("length") > 0)
        .select(_file_name(spark, path), "length")
        .toDF("file_name", "bytes")
    )


def base_folder(spark: SparkSession, path: str) -> str:
    """Return the deepest non-glob folder in `path`, fully qualified. File names are relative to it."""
    file_system, folder = files.resolve_path(spark, path)
    while not (folder.isRoot() or file_system.isDirectory(folder)):
        folder = folder.getParent()
    return folder.toString().rstrip("/")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read one `line_text` row per line."""
    return _scan(spark, path).select(_line_text())


def read_blocks(
    spark: SparkSession, path: str, only: Sequence[str] | None = None
) -> DataFrame:
    """Read each `line_text` with its `file_name`, its split's `block_start` and a zero-based `line_in_block`.

    Spark's text source has no line numbers. A row's position in its task can be used instead, provided
    that each task reads a single split. The scan is therefore defined in a separate session, configured
    to stop Spark from packing small files into one partition. If `only` is given, other files are not
    opened.
    """
    scan_session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if key.startswith(("fs.", "spark.sql.files.")):
            scan_session.conf.set(key, value)
    scan_session.conf.set(
        "spark.sql.files.openCostInBytes",
        spark.conf.get("spark.sql.files.maxPartitionBytes"),
    )
    scan_session.conf.unset("spark.sql.files.maxPartitionNum")

    file_name = _file_name(spark, path)
    scan_df = (
        _scan(scan_session, path)
        if only is None
        else _scan(scan_session, path).filter(file_name.isin(*only))
    )
    lines_df = scan_df.select(
        file_name.alias("file_name"),
        col("_metadata.file_block_start").alias("block_start"),
        monotonically_increasing_id().bitwiseAND(_POSITION_MASK).alias("line_in_block"),
        _line_text(),
    )
    # A union uses the session of its first operand, so everything after the scan runs in `spark`.
    return create_empty_df(spark, lines_df.schema).union(lines_df)


def number_lines(blocks_df: DataFrame, per_file: bool) -> DataFrame:
    """Add a one-based `line_no` to the output of `read_blocks`, either per file or globally in file name order.

    A first pass counts the lines in each block, so only the block offsets are materialized, not the text.
    """
    block_keys = ["file_name", "block_start"]
    window = (
        Window.partitionBy("file_name").orderBy(block_keys)
        if per_file
        else Window.orderBy(block_keys)
    )
    line_offset = F.sum("count").over(window) - col("count")
    offsets_df = materialize(
        blocks_df.groupBy(block_keys)
        .count()
        .select(*block_keys, line_offset.alias("before"))
    )
    line_no = col("before") + col("line_in_block") + 1
    return skew_aware_join(blocks_df, offsets_df, block_keys).select(
        "file_name", line_no.alias("line_no"), "line_text"
    )


def _scan(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True)


def _line_text() -> Column:
    line = col("value")
    return (
        when(line.endswith("\r"), left(line, length(line) - 1))
        .otherwise(line)
        .alias("line_text")
    )


def _file_name(spark: SparkSession, path: str) -> Column:
    """Return each row's source file path, relative to `base_folder`."""
    depth = len(base_folder(spark, path).split("/"))
    uri = col("_metadata.file_path")
    relative_path = substr(uri, length(substring_index(uri, "/", depth)) + 2)
    # Escape plus signs: they are literal in a URI, but `url_decode` uses form decoding and would turn them into spaces.
    return url_decode(replace(relative_path, lit("+"), lit("%2B")))

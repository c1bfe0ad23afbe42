"""Readers for job inputs, each of which can be text or a Parquet table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from footfall.operators.interest import ACTIVITY_SCHEMA, INTEREST_SCHEMA
from footfall.operators.robots import robot_scores, without_robots
from footfall.plans.workspace import materialize
from footfall.sources import delimited, text
from footfall.sources.dataset import TABLE_SCHEMAS, read_input
from footfall.sources.logs import Log, TableLog, TextLog

# Activity exports store click counts as 32-bit integers, so more digits indicate a malformed line.
ACTIVITY_CLICK_DIGITS = 10


def log(spark: SparkSession, path: str) -> Log:
    """Open an access log stored as text files or as a Parquet line table."""
    return (
        TableLog(read_input(spark, path, "log_lines"), path)
        if _is_parquet_path(path)
        else TextLog(spark, path)
    )


def requests(spark: SparkSession, path: str, exclude_robots: bool = False) -> DataFrame:
    """Read the requests in an access log, optionally excluding customers detected as robots in that log."""
    requests_df = log(spark, path).requests()
    return (
        without_robots(
            requests_df, materialize(robot_scores(requests_df).filter("is_robot"))
        )
        if exclude_robots
        else requests_df
    )


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Read a log directory's delivery manifest: each `file_name` and its `delivered_at` timestamp."""
    return _read_parquet_or_text(spark, path, "log_files")


def read_subscriptions(spark: SparkSession, path: str) -> DataFrame:
    """Read subscription records: customer, product and category."""
    return _read_parquet_or_text(spark, path, "product_subscriptions")


def robot_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Read analyst verdicts on whether customer accounts are automated."""
    return _read_parquet_or_text(spark, path, "robot_reviews")


def activity_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw lines of an activity export."""
    return (
        read_input(spark, path, "activity_lines")
        if _is_parquet_path(path)
        else text.read_lines(spark, path)
    )


def read_numbered_activity_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw activity lines with a `line_id`. Text input is numbered from 1 across files in file name order."""
    if _is_parquet_path(path):
        return activity_lines(spark, path)
    lines_df = text.number_lines(text.read_blocks(spark, path), per_file=False)
    return lines_df.select(col("line_no").alias("line_id"), "line_text")


def activity(spark: SparkSession, path: str) -> DataFrame:
    """Parse an activity export and return its valid rows."""
    return delimited.parse_rows(
        activity_lines(spark, path), ACTIVITY_SCHEMA, ACTIVITY_CLICK_DIGITS
    )


def interest(spark: SparkSession, path: str) -> DataFrame:
    """Read interest points or aggregated scores as `(corp_id, product_id, score)`."""
    if _is_parquet_path(path):
        return read_input(spark, path, "interest_points").withColumnRenamed(
            "points", "score"
        )
    return delimited.read_table(spark, path, INTEREST_SCHEMA)


def _read_parquet_or_text(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    return (
        read_input(spark, path, table_name)
        if _is_parquet_path(path)
        else delimited.read_table(spark, path, TABLE_SCHEMAS[table_name])
    )


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")

"""Ingest raw text into typed tables and quarantine malformed lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from footfall.functions.clock import day_of
from footfall.jobs import inputs
from footfall.operators.interest import ACTIVITY_SCHEMA
from footfall.plans.workspace import materialize
from footfall.sources import files
from footfall.sources.access_log import (
    STORED_REQUEST_SCHEMA,
    parse_requests,
    rejected_lines,
)
from footfall.sources.dataset import TABLE_SCHEMAS
from footfall.sources.delimited import invalid_rows, parse_rows
from footfall.sources.lasting import BatchTable
from footfall.sources.logs import Log, get_arrived_files, collect_file_names


def archive_log(spark: SparkSession, log: str, output: str) -> DataFrame:
    """Archive a log directory's text files as a Parquet line table, the input format for streaming jobs."""
    files.require_absent(spark, output)
    return files.write_parquet(inputs.log(spark, log).lines(), output)


def access_log_ingest(spark: SparkSession, log: str, output: str) -> DataFrame:
    """Load a log into a typed request table partitioned by `day`, which is null for requests with no timestamp."""
    files.require_absent(spark, output)
    return files.write_parquet(
        requests_by_day(inputs.log(spark, log).lines()), output, partition_by="day"
    )


def access_log_quarantine(spark: SparkSession, log: str, output: str) -> DataFrame:
    """Write log lines that are not valid requests to `lines`, and their counts by file and reason to `counts`."""
    files.require_absent(spark, output)
    rejected_df = files.write_parquet(
        rejected_lines(inputs.log(spark, log).lines()), files.join(output, "lines")
    )
    counts_df = rejected_df.groupBy("file_name", "reason").agg(
        count("*").alias("lines")
    )
    files.write_parquet(counts_df, files.join(output, "counts"))
    return rejected_df


def activity_ingest(spark: SparkSession, activity: str, output: str) -> DataFrame:
    """Load an activity export into the typed table `activity`, and its invalid lines into `quarantine`."""
    files.require_absent(spark, output)
    lines_df = inputs.read_numbered_activity_lines(spark, activity)
    parse_rules = (ACTIVITY_SCHEMA, inputs.ACTIVITY_CLICK_DIGITS)
    files.write_parquet(
        invalid_rows(lines_df, *parse_rules), files.join(output, "quarantine")
    )
    return files.write_parquet(
        parse_rows(lines_df, *parse_rules), files.join(output, "activity")
    )


def access_log_incremental_load(
    spark: SparkSession,
    log: str,
    deliveries: str,
    table: str,
    *,
    reload: Sequence[str] = (),
) -> DataFrame:
    """Update a request table with newly delivered log files and any files listed in `reload`."""
    store = RequestStore(spark, table)
    store.load(
        inputs.log(spark, log), inputs.read_deliveries(spark, deliveries), reload
    )
    return store.summary()


def requests_by_day(lines_df: DataFrame) -> DataFrame:
    """Parse log lines into requests and add the `day` partition column."""
    return parse_requests(lines_df).withColumn("day", day_of(col("ts")))


class RequestStore:
    """A request table partitioned by day and loaded incrementally by file.

    Late-arriving files, and late rows in on-time files, are appended to their own day partitions, so
    existing data does not need to be rewritten.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = BatchTable(
            spark,
            path,
            STORED_REQUEST_SCHEMA,
            TABLE_SCHEMAS["log_files"],
            partition_by="day",
        )

    def load(self, log: Log, deliveries: DataFrame, reload: Sequence[str] = ()) -> None:
        """Load files that are new, redelivered since their last load or in `reload`, replacing their earlier rows.

        A delivery that is not yet visible in the log is deferred to a later run. A delivery that names a
        directory covers all of its files and removes the rows of files that are no longer in it.
        """
        arrived_df = get_arrived_files(
            log, self._table.ledger().toDF("file_name", "loaded_at"), deliveries
        )
        is_new = col("loaded_at").isNull() | (col("delivered_at") > col("loaded_at"))
        should_reload = col("file_name").isin(*reload) | col("listed_as").isin(*reload)
        pending_df = materialize(
            arrived_df.filter(is_new | should_reload).select(
                "file_name", "delivered_at"
            )
        )
        if file_names := collect_file_names(pending_df):
            self._table.replace(pending_df, requests_by_day(log.lines(file_names)))

    def read(self) -> DataFrame:
        """Return the stored requests, each with its `day` and its source file's `delivered_at`."""
        return self._table.read()

    def summary(self) -> DataFrame:
        """Return daily counts of stored `requests` and source `files`, with those files' `last_delivery` time."""
        by_day = self.read().groupBy("day")
        return by_day.agg(
            count("*").alias("requests"),
            count_distinct("file_name").alias("files"),
            F.max("delivered_at").alias("last_delivery"),
        )

"""Streaming ingestion and deduplication of requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from footfall.functions.clock import day_of
from footfall.jobs.loads import requests_by_day
from footfall.operators.requests import customer_requests
from footfall.sources.access_log import (
    REJECTED_SCHEMA,
    REQUEST_SCHEMA,
    STORED_REQUEST_SCHEMA,
    parse_requests,
    rejected_lines,
)
from footfall.sources.lasting import AppendTable
from footfall.streaming.live_view import LiveView, collect_batch_days

# Requests that match on all of these columns are duplicates.
_DEDUP_KEYS = ("app", "corp_id", "path", "args", "ts")


class LogIngest(LiveView):
    """Routes each line either to `requests`, a typed table partitioned by day, or to `quarantine`."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.requests = AppendTable(
            spark, self.path("requests"), STORED_REQUEST_SCHEMA, partition_by="day"
        )
        self.quarantine = AppendTable(spark, self.path("quarantine"), REJECTED_SCHEMA)

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        """Skip materialization: the batch is a plain file scan, which is cheaper to repeat than to copy."""
        return batch_df

    def update(self, batch_df: DataFrame, label: str) -> None:
        self.requests.append(requests_by_day(batch_df), label)
        self.quarantine.append(rejected_lines(batch_df), label)

    def read(self) -> DataFrame:
        """Return per-file counts of stored `requests`, those with no timestamp (`untimed`) and `quarantined` lines."""
        is_request = col("reason").isNull()
        lines_df = self.requests.read().unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )
        return lines_df.groupBy("file_name").agg(
            count_if(is_request).alias("requests"),
            count_if(is_request & col("ts").isNull()).alias("untimed"),
            count_if(~is_request).alias("quarantined"),
        )


class DistinctRequests(LiveView):
    """Deduplicates requests that have a customer ID and timestamp into `kept`, however late duplicates arrive.

    Duplicates share a timestamp, so each batch is checked only against the day partitions that it affects.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.kept = AppendTable(
            spark, self.path("kept"), f"{REQUEST_SCHEMA}, day date", partition_by="day"
        )
        self._received = AppendTable(
            spark, self.path("received"), "app string, day date, received bigint"
        )

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        by_dedup_key = customer_requests(parse_requests(batch_df)).groupBy(
            *_DEDUP_KEYS, day_of(col("ts")).alias("day")
        )
        return super().prepare(by_dedup_key.agg(count("*").alias("received")))

    def update(self, batch_df: DataFrame, label: str) -> None:
        existing_df = self.kept.read_partitions(collect_batch_days(batch_df))
        new_df = batch_df.join(
            existing_df,
            [batch_df[name].eqNullSafe(existing_df[name]) for name in _DEDUP_KEYS],
            "left_anti",
        )
        self.kept.append(new_df, label)
        self._received.append(
            batch_df.groupBy("app", "day").agg(F.sum("received").alias("received")),
            label,
        )

    def read(self) -> DataFrame:
        """Return request counts per app and day, before (`received`) and after (`kept`) deduplication."""
        received_df = (
            self._received.read()
            .groupBy("app", "day")
            .agg(F.sum("received").alias("received"))
        )
        return received_df.join(
            self.kept.read().groupBy("app", "day").agg(count("*").alias("kept")),
            ["app", "day"],
        )

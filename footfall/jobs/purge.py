"""Move requests made by confirmed robots from a stored request table to a quarantine table."""

import uuid
from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit, struct, when

from footfall.functions.clock import timestamp_ntz_literal
from footfall.jobs import inputs
from footfall.jobs.loads import requests_by_day
from footfall.plans.joins import skew_aware_join
from footfall.plans.sizing import limit_task_size
from footfall.plans.workspace import materialize
from footfall.sources import files
from footfall.sources.access_log import STORED_REQUEST_SCHEMA
from footfall.sources.dataset import TABLE_SCHEMAS
from footfall.sources.lasting import NULL_PARTITION, AppendTable, KeyedTable
from footfall.sources.logs import Log, collect_file_names


def robot_purge(
    spark: SparkSession,
    reviews: str,
    table: str,
    *,
    logs: Sequence[str] = (),
    before: datetime | None = None,
) -> DataFrame:
    """Update a request table by quarantining confirmed robots' requests and restoring cleared customers' requests.

    New files in `logs` are loaded first. If `before` is set, reviews dated at or after it are skipped in this run.
    """
    store = PurgedRequests(spark, table)
    reviews_df = inputs.robot_reviews(spark, reviews)
    if not logs and not store.is_reviewed():
        raise FileNotFoundError(
            f"no request table at {table}; name the logs to fill it from"
        )
    for log_path in logs:
        store.load(inputs.log(spark, log_path))
    store.apply(
        reviews_df.filter(col("reviewed_on") < timestamp_ntz_literal(before))
        if before
        else reviews_df
    )
    return store.summary()


class PurgedRequests:
    """Requests partitioned by day, each stored in exactly one of two tables: retained or quarantined.

    A load appends a version to each affected partition, and a move between the tables rewrites only partitions
    with misclassified requests. A single manifest, committed last, lists the current versions of each partition
    in both tables, making both operations atomic. The rows to move are derived only from the stored verdicts and
    requests, so any later run completes an interrupted move.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._kept, self._quarantine = (
            AppendTable(
                spark,
                files.join(path, table_name),
                STORED_REQUEST_SCHEMA,
                partition_by="day",
            )
            for table_name in ("requests", "quarantine")
        )
        self._ledger = KeyedTable(
            spark,
            files.join(path, "parts"),
            "version string, day string",
            ["day", "version"],
        )
        self._files = AppendTable(
            spark, files.join(path, "files"), "path string, size bigint"
        )
        self._verdicts = KeyedTable(
            spark,
            files.join(path, "verdicts"),
            TABLE_SCHEMAS["robot_reviews"],
            ["corp_id"],
        )

    def is_reviewed(self) -> bool:
        """Return whether any run has committed its reviews."""
        return bool(self._verdicts.labels())

    def load(self, log: Log) -> None:
        """Append requests from new log files, routing those from already confirmed robots directly to quarantine.

        Files are identified by full path and loaded once. Raises `ValueError` if a loaded file's size has changed.
        """
        path = concat(lit(f"{log.folder()}/"), "file_name")
        size = coalesce("bytes", "lines")
        loaded_df = self._files.changes(*self._ledger.labels()).toDF(
            "path", "loaded_size"
        )
        files_df = (
            log.files()
            .withColumns({"path": path, "size": size})
            .join(loaded_df, "path", "left")
        )
        pending_df = materialize(
            files_df.filter(~col("size").eqNullSafe(col("loaded_size")))
        )
        if changed_file := pending_df.filter(col("loaded_size").isNotNull()).first():
            raise ValueError(
                f"log file has changed since it was loaded: {changed_file.path}"
            )
        if file_names := collect_file_names(pending_df):
            version = uuid.uuid4().hex
            self._files.append(pending_df, version)
            self._divide(
                requests_by_day(log.lines(file_names)),
                self._robots(),
                version,
                regroup=True,
            )
            days_df = _days(
                self._kept.changes(version).union(self._quarantine.changes(version))
            )
            self._ledger.upsert(days_df.withColumn("version", lit(version)), version)

    def apply(self, reviews: DataFrame) -> None:
        """Upsert verdicts from `reviews` and move the requests of customers whose verdict changed.

        A customer's verdict is their latest review with a non-null `robot`, ordered by `reviewed_on` and then
        `review_id`. The operation is therefore idempotent and independent of how reviews are batched or ordered.
        """
        valid_reviews_df = reviews.dropna(subset=["corp_id", "robot"])
        existing_df = self._verdicts.read(within=valid_reviews_df.select("corp_id"))
        latest_review = F.max(struct("reviewed_on", "review_id", "robot")).alias(
            "latest"
        )
        verdicts_df = (
            existing_df.union(valid_reviews_df.select(existing_df.columns))
            .groupBy("corp_id")
            .agg(latest_review)
        )
        version = uuid.uuid4().hex
        self._verdicts.upsert(verdicts_df.select("corp_id", "latest.*"), version)

        robots_df = materialize(self._robots())
        retained_df, quarantined_df = self._both(self._ledger.read())
        misclassified_df = _join_robots(retained_df, robots_df, "left_semi").union(
            _join_robots(quarantined_df, robots_df, "left_anti")
        )
        days_df = materialize(_days(misclassified_df))
        if not days_df.isEmpty():
            requests_df = reduce(
                DataFrame.union, self._both(self._ledger.read(within=days_df))
            )
            with limit_task_size(requests_df.sparkSession):
                self._divide(requests_df, robots_df, version, regroup=False)
            self._ledger.sync(
                days_df.withColumn("version", lit(version)), version, within=days_df
            )

    def read(self) -> DataFrame:
        """Return all requests except those from confirmed robots."""
        return self._both(self._ledger.read())[0]

    def quarantine(self) -> DataFrame:
        """Return the quarantined requests from confirmed robots."""
        return self._both(self._ledger.read())[1]

    def summary(self) -> DataFrame:
        """Count `kept` and `removed` requests, and the distinct `customers` and `robots`, per app and day."""
        retained_df, quarantined_df = self._both(self._ledger.read())
        is_kept = col("is_kept")
        request_count = col("count")
        flagged_df = retained_df.withColumn("is_kept", lit(True)).union(
            quarantined_df.withColumn("is_kept", lit(False))
        )
        by_app_day = (
            flagged_df.groupBy("app", "day", "corp_id", is_kept)
            .count()
            .groupBy("app", "day")
        )
        return by_app_day.agg(
            F.sum(when(is_kept, request_count).otherwise(0)).alias("kept"),
            F.sum(when(is_kept, 0).otherwise(request_count)).alias("removed"),
            count(when(is_kept, col("corp_id"))).alias("customers"),
            count(when(~is_kept, col("corp_id"))).alias("robots"),
        )

    def _both(self, manifest_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        versions = manifest_df.collect()
        return self._kept.read_versions(versions), self._quarantine.read_versions(
            versions
        )

    def _robots(self) -> DataFrame:
        return self._verdicts.read().filter("robot").select("corp_id")

    def _divide(
        self,
        requests_df: DataFrame,
        robots_df: DataFrame,
        version: str,
        *,
        regroup: bool,
    ) -> None:
        self._kept.append(
            _join_robots(requests_df, robots_df, "left_anti"), version, regroup=regroup
        )
        self._quarantine.append(
            _join_robots(requests_df, robots_df, "left_semi"), version, regroup=regroup
        )


def _join_robots(requests_df: DataFrame, robots_df: DataFrame, how: str) -> DataFrame:
    return skew_aware_join(requests_df, robots_df, ["corp_id"], how)


def _days(requests_df: DataFrame) -> DataFrame:
    """Return the distinct `day` values, formatted as they appear in partition directory names."""
    return requests_df.select(
        coalesce(col("day").cast("string"), lit(NULL_PARTITION)).alias("day")
    ).distinct()

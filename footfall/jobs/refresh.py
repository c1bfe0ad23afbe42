"""Refresh stored interest scores and published recommendations as new logs arrive."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from footfall.jobs import inputs
from footfall.operators.interest import (
    INTEREST_SCHEMA,
    click_counts,
    compute_interest_points,
    interest_scores,
    merge_interest,
)
from footfall.operators.recommend import MAX_CUSTOMER_DISTANCE, suggested_products
from footfall.plans.workspace import materialize
from footfall.sources import files
from footfall.sources.lasting import AppendTable, KeyedTable
from footfall.sources.logs import Log, collect_file_names

_INTEREST_KEY_COLUMNS = ["corp_id", "product_id"]


def interest_incremental_merge(
    spark: SparkSession, points: str, log: str, subscriptions: str, table: str
) -> DataFrame:
    """Update a score table with unprocessed log files. A new table is initialized from `points`."""
    store = InterestStore(spark, table)
    store.open(inputs.interest(spark, points))
    store.merge(inputs.log(spark, log), inputs.read_subscriptions(spark, subscriptions))
    return store.read()


def recommendation_refresh(
    spark: SparkSession, points: str, log: str, subscriptions: str, table: str
) -> DataFrame:
    """Update published recommendations from `points` plus a log. A new table is initialized from `points` alone."""
    store = RecommendationStore(spark, table)
    initial_points_df = inputs.interest(spark, points)
    if not store.is_published():
        store.publish(initial_points_df)
    clicks_df = materialize(click_counts(inputs.requests(spark, log)))
    new_points_df = compute_interest_points(
        clicks_df, inputs.read_subscriptions(spark, subscriptions)
    )
    return store.publish(
        initial_points_df.unionByName(new_points_df.select(initial_points_df.columns))
    )


class ChangedFileError(ValueError):
    """Raised when a log file differs from the previously merged file with the same name."""


class InterestStore:
    """An interest score table that merges each log file's points exactly once.

    A merge first records its pending files, then updates the scores in a single commit. The files count as
    merged only once that commit exists, so an interrupted merge does not affect the result.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._scores = KeyedTable(
            spark,
            files.join(path, "scores"),
            f"{INTEREST_SCHEMA}, outcome string",
            _INTEREST_KEY_COLUMNS,
        )
        file_schema = "file_name string, bytes bigint, lines bigint, merge_id string"
        self._files = AppendTable(spark, files.join(path, "files"), file_schema)

    def open(self, points: DataFrame) -> None:
        """Initialize the scores from `points` if the table has no commits yet."""
        if not self._scores.labels():
            self._scores.upsert(
                interest_scores(points).withColumn("outcome", lit("kept")), "opening"
            )

    def merge(self, log: Log, subscriptions: DataFrame) -> None:
        """Add the points from log files that have not been merged yet.

        Merges cannot be rolled back, so a merged file whose size has changed raises `ChangedFileError`.
        """
        merged_files_df = self._files.read().filter(
            col("merge_id").isin(self._scores.labels())
        )
        merged_files_df = merged_files_df.withColumnsRenamed(
            {"bytes": "merged_bytes", "lines": "merged_lines"}
        )
        files_df = materialize(log.files().join(merged_files_df, "file_name", "left"))
        if changed_files := collect_file_names(
            files_df.filter("bytes != merged_bytes OR lines != merged_lines")
        ):
            raise ChangedFileError(
                f"files have changed since they were merged: {', '.join(changed_files)}"
            )
        pending_df = files_df.filter(col("merge_id").isNull())
        if not (file_names := collect_file_names(pending_df)):
            return
        merge_id = uuid.uuid4().hex
        self._files.append(pending_df.withColumn("merge_id", lit(merge_id)), merge_id)
        new_points_df = materialize(
            compute_interest_points(
                materialize(click_counts(log.requests(file_names))), subscriptions
            )
        )
        self._scores.upsert(
            merge_interest(
                self._scores.read(within=new_points_df.select(_INTEREST_KEY_COLUMNS)),
                new_points_df,
            ),
            merge_id,
        )

    def read(self) -> DataFrame:
        """Return `(corp_id, product_id, score, outcome)` rows.

        `outcome` is `kept`, `updated` or `inserted`, relative to the initial load.
        """
        return self._scores.read()


class RecommendationStore:
    """The published table of product recommendations for each customer."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(
            spark, path, "corp_id string, product_id string", _INTEREST_KEY_COLUMNS
        )

    def is_published(self) -> bool:
        """Return whether recommendations have been published at least once."""
        return bool(self._table.labels())

    def publish(
        self, interest_df: DataFrame, max_distance: float = MAX_CUSTOMER_DISTANCE
    ) -> DataFrame:
        """Publish recommendations from `interest_df` in one commit and return the `added` and `withdrawn` rows.

        New points change product weights and therefore all distances, so neighbours are fully recomputed.
        Only changed rows are written, and republishing the same input is idempotent.
        """
        commit_id = uuid.uuid4().hex
        self._table.sync(suggested_products(interest_df, max_distance), commit_id)
        outcome = when(col("removed"), "withdrawn").otherwise("added")
        return self._table.changes(commit_id).select(
            *_INTEREST_KEY_COLUMNS, outcome.alias("outcome")
        )

    def read(self) -> DataFrame:
        """Return the current `(corp_id, product_id)` rows."""
        return self._table.read()

"""Queries that ingest raw lines into typed tables and read the results back."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs import loads, purge
from footfall.plans.workspace import create_scratch_folder
from footfall.queries.definitions import ACTIVITY, LINES, REQUESTS, null_if_marker_sql
from footfall.queries.period import CUTOFF
from footfall.sources import files
from footfall.sources.dataset import Dataset


def access_log_ingest(
    spark: SparkSession, data_dir: str, *, keep_in: str | None = None
) -> DataFrame:
    """Ingest the access log into a request table partitioned by day."""
    output_path = files.join(keep_in or create_scratch_folder(spark), "requests")
    return loads.access_log_ingest(
        spark, Dataset(spark, data_dir).path("log_lines"), output_path
    ).drop("day")


ACCESS_LOG_INGEST_SQL = f"WITH {REQUESTS} SELECT * EXCLUDE (day) FROM requests"


def access_log_quarantine(
    spark: SparkSession, data_dir: str, *, keep_in: str | None = None
) -> DataFrame:
    """Quarantine log lines that are not valid requests, with the rejection reason."""
    output_path = files.join(keep_in or create_scratch_folder(spark), "quarantine")
    return loads.access_log_quarantine(
        spark, Dataset(spark, data_dir).path("log_lines"), output_path
    )


ACCESS_LOG_QUARANTINE_SQL = f"""WITH {LINES}
SELECT file_name, line_no, reason, line_text FROM lines WHERE reason IS NOT NULL"""


def activity_ingest(
    spark: SparkSession, data_dir: str, *, keep_in: str | None = None
) -> DataFrame:
    """Ingest the valid rows of the activity export."""
    output_path = files.join(keep_in or create_scratch_folder(spark), "activity")
    return loads.activity_ingest(
        spark, Dataset(spark, data_dir).path("activity_lines"), output_path
    )


ACTIVITY_INGEST_SQL = f"WITH {ACTIVITY} SELECT * FROM activity"


def robot_purge(
    spark: SparkSession,
    data_dir: str,
    *,
    cut: datetime = CUTOFF,
    keep_in: str | None = None,
) -> DataFrame:
    """Purge robot requests from both gateways' request table and count kept and quarantined rows per app and day.

    The table is first purged using the reviews before `cut`, then updated with the remaining reviews.
    """
    dataset = Dataset(spark, data_dir)
    table_path = files.join(keep_in or create_scratch_folder(spark), "purged")
    reviews_path = dataset.path("robot_reviews")
    log_paths = [dataset.path("log_lines"), dataset.path("partner_lines")]
    purge.robot_purge(spark, reviews_path, table_path, logs=log_paths, before=cut)
    return purge.robot_purge(spark, reviews_path, table_path)


ROBOT_PURGE_SQL = f"""WITH {REQUESTS.replace("log_lines", "(FROM log_lines UNION ALL FROM partner_lines)")},
verdicts AS (
    SELECT corp_id, robot FROM robot_reviews WHERE {null_if_marker_sql("corp_id")} IS NOT NULL AND robot IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY corp_id ORDER BY reviewed_on DESC, review_id DESC) = 1)
SELECT app, day, count(*) FILTER (robot IS NOT TRUE) AS kept, count(*) FILTER (robot) AS removed,
       count(DISTINCT corp_id) FILTER (robot IS NOT TRUE) AS customers, count(DISTINCT corp_id) FILTER (robot) AS robots
FROM requests LEFT JOIN verdicts USING (corp_id) GROUP BY ALL"""

"""Streaming jobs that maintain live views over an inbox directory of log line tables.

Each job resumes from its checkpoint in `output`.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs import inputs
from footfall.operators.inactivity import DEFAULT_RULE, ActivityRule
from footfall.streaming.activity import ActivityStatus, IdleAlerts
from footfall.streaming.conversion import SearchConversion
from footfall.streaming.ingest import DistinctRequests, LogIngest
from footfall.streaming.live_view import CATCH_UP, StreamOptions
from footfall.streaming.offers import LiveOffers
from footfall.streaming.totals import HourlyHits, InterestScores, PrefixScores


def stream_log_ingest(
    spark: SparkSession, inbox: str, output: str, *, options: StreamOptions = CATCH_UP
) -> DataFrame:
    """Ingest incoming log lines into a typed request table and a quarantine table."""
    return LogIngest(spark, output).follow(inbox, options)


def stream_dedup_requests(
    spark: SparkSession, inbox: str, output: str, *, options: StreamOptions = CATCH_UP
) -> DataFrame:
    """Deduplicate incoming requests and count the duplicates."""
    return DistinctRequests(spark, output).follow(inbox, options)


def stream_hourly_hits(
    spark: SparkSession, inbox: str, output: str, *, options: StreamOptions = CATCH_UP
) -> DataFrame:
    """Maintain running hit counts per app and hour."""
    return HourlyHits(spark, output).follow(inbox, options)


def stream_prefix_scores(
    spark: SparkSession,
    inbox: str,
    output: str,
    as_of: datetime,
    *,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Update type-ahead scores from incoming searches."""
    return PrefixScores(spark, output, as_of).follow(inbox, options)


def stream_interest_scores(
    spark: SparkSession,
    inbox: str,
    subscriptions: str,
    output: str,
    *,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Update interest scores from incoming clicks."""
    return InterestScores(
        spark, output, inputs.read_subscriptions(spark, subscriptions)
    ).follow(inbox, options)


def stream_activity_status(
    spark: SparkSession,
    inbox: str,
    output: str,
    *,
    rule: ActivityRule = DEFAULT_RULE,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Maintain each customer's active or inactive status."""
    return ActivityStatus(spark, output, rule).follow(inbox, options)


def stream_idle_alerts(
    spark: SparkSession,
    inbox: str,
    output: str,
    *,
    as_of: datetime | None = None,
    log_zone: str = "UTC",
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Raise an alert when a customer is idle for over three days, and close it when activity resumes."""
    return IdleAlerts(spark, output, as_of, log_zone=log_zone).follow(inbox, options)


def stream_search_conversion(
    spark: SparkSession, inbox: str, output: str, *, options: StreamOptions = CATCH_UP
) -> DataFrame:
    """Count search-to-click conversions per keyword."""
    return SearchConversion(spark, output).follow(inbox, options)


def stream_live_offers(
    spark: SparkSession,
    inbox: str,
    points: str,
    subscriptions: str,
    output: str,
    *,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Recommend new products to customers based on incoming clicks."""
    view = LiveOffers(
        spark,
        output,
        inputs.interest(spark, points),
        inputs.read_subscriptions(spark, subscriptions),
    )
    return view.follow(inbox, options)

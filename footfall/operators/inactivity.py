"""Identify customers with little or no activity in an app.

Customers are classified per app by rolling request counts up from hours to days to the whole period.
After the initial map-side aggregation, even the highest-volume customer has one row per hour.
"""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    hour,
    inline,
    lag,
    lead,
    lit,
    sort_array,
    struct,
    when,
)

from footfall.functions.clock import DAYS_PER_WEEK, day_of, week_of
from footfall.operators.requests import customer_requests, filter_valid_timestamps
from footfall.plans.joins import skew_aware_join
from footfall.plans.ranking import number_repeated_rows
from footfall.plans.workspace import materialize

ACTIVE = "active"
LOW_VOLUME = "low_volume"
NO_ACTIVE_DAY = "no_active_day"
ABSENT = "absent"


@dataclass(frozen=True)
class ActivityRule:
    """Thresholds for classifying a customer as active.

    A customer needs `min_hits_per_day` requests per observed day on average, and at least one active day.
    A day with requests in several clock hours is active if its peak hour has at least `multi_hour_peak`
    requests; a day with requests in a single hour needs `single_hour_peak`.
    """

    min_hits_per_day: int = 3
    multi_hour_peak: int = 3
    single_hour_peak: int = 6

    def is_active_day(self) -> Column:
        """Return a predicate for whether a `daily_activity` row is an active day."""
        return col("peak") >= when(col("hours") > 1, self.multi_hour_peak).otherwise(
            self.single_hour_peak
        )

    def status(self, n_days: int) -> Column:
        """Return the status expression for a row with `hits` and `active_days` over a period of `n_days`."""
        return (
            when(col("hits") < self.min_hits_per_day * n_days, LOW_VOLUME)
            .when(col("active_days") > 0, ACTIVE)
            .otherwise(NO_ACTIVE_DAY)
        )


DEFAULT_RULE = ActivityRule()


def activity_timeline(requests: DataFrame) -> DataFrame:
    """Return each customer's request timestamps as numbered `(app, corp_id, seq, ts, hits)` rows, at any volume."""
    numbered = number_repeated_rows(
        _request_times(requests), ["app", "corp_id"], ["ts"]
    )
    return numbered.select(
        "app", "corp_id", "seq", "ts", col("group_rows").alias("hits")
    )


def hourly_activity(requests: DataFrame) -> DataFrame:
    """Return `(app, corp_id, day, hour, hits)` for each clock hour in which a customer used an app."""
    hour_keys = [day_of(col("ts")).alias("day"), hour("ts").alias("hour")]
    return (
        customer_requests(requests)
        .groupBy("app", "corp_id", *hour_keys)
        .agg(count("*").alias("hits"))
    )


def daily_activity(requests: DataFrame) -> DataFrame:
    """Return total `hits`, clock `hours` with traffic and `peak` hourly hits per app, customer and day."""
    return roll_up_hourly_to_daily(hourly_activity(requests))


def roll_up_hourly_to_daily(hourly_stats: DataFrame) -> DataFrame:
    """Roll up hourly `hits` to the `daily_activity` schema."""
    by_day = hourly_stats.groupBy("app", "corp_id", "day")
    return by_day.agg(
        F.sum("hits").alias("hits"),
        count("*").alias("hours"),
        F.max("hits").alias("peak"),
    )


def compute_status_from_daily(
    daily_stats: DataFrame,
    n_days: int,
    rule: ActivityRule = DEFAULT_RULE,
    per: Sequence[str] = (),
) -> DataFrame:
    """Aggregate `daily_activity` rows into `hits`, `active_days` and `status` by app, customer and `per` columns."""
    totals = daily_stats.groupBy("app", "corp_id", *per).agg(
        F.sum("hits").alias("hits"), count_if(rule.is_active_day()).alias("active_days")
    )
    return totals.withColumn("status", rule.status(n_days))


def customer_status(
    requests: DataFrame, n_days: int | None = None, rule: ActivityRule = DEFAULT_RULE
) -> DataFrame:
    """Return `(app, corp_id, hits, active_days, status)` for every customer of every app.

    `n_days` is the length of the period, preferably taken from the number of daily files. It defaults to
    the number of distinct dates in the log, which misconfigured clocks can inflate.
    """
    if n_days is None:
        n_days = _count_distinct_dates(requests)
    return compute_status_from_daily(daily_activity(requests), n_days, rule)


def inactive_customers(
    requests: DataFrame,
    n_days: int | None = None,
    rule: ActivityRule = DEFAULT_RULE,
    keep_active: bool = False,
) -> DataFrame:
    """Return `(app, corp_id, hits, status, timeline)` for inactive customers, with their sorted request timestamps.

    Timestamps are collected only after classification, so the rule's thresholds bound each timeline's size.
    For the same reason, `keep_active` adds active customers with a null timeline; see `activity_timeline`.
    """
    if n_days is None:
        n_days = _count_distinct_dates(requests)
    request_times = materialize(_request_times(requests))
    statuses = materialize(
        customer_status(request_times, n_days, rule).drop("active_days")
    )
    inactive = (
        skew_aware_join(
            request_times, statuses.filter(col("status") != ACTIVE), ["app", "corp_id"]
        )
        .groupBy(statuses.columns)
        .agg(sort_array(collect_list("ts")).alias("timeline"))
    )
    if keep_active:
        return inactive.unionByName(
            statuses.filter(col("status") == ACTIVE), allowMissingColumns=True
        )
    return inactive


def inactive_counts(inactive: DataFrame) -> DataFrame:
    """Return `(app, inactive)`, counting rows with a non-null `corp_id` without deduplicating."""
    return (
        inactive.filter(col("corp_id").isNotNull())
        .groupBy("app")
        .agg(count("*").alias("inactive"))
    )


def inactive_ratio(statuses: DataFrame) -> DataFrame:
    """Return `(app, inactive, customers, ratio)`. `statuses` must cover all customers, including active ones."""
    counts = statuses.groupBy("app").agg(
        count_if(col("status") != ACTIVE).alias("inactive"),
        count("*").alias("customers"),
    )
    return counts.withColumn("ratio", col("inactive") / col("customers"))


def inactivity_threshold_sweep(
    requests: DataFrame,
    n_days: int,
    min_hits_per_day: Sequence[int] = (0, 1, 2, 3),
    multi_hour_peak: Sequence[int] = (3, 4),
    single_hour_peak: Sequence[int] = (4, 6, 8),
) -> DataFrame:
    """Compute each app's inactive ratio for every combination of the three `ActivityRule` thresholds.

    A customer's total hits and maximum multi-hour and single-hour peaks are enough to evaluate every
    combination, so the log is scanned only once.
    """

    def max_peak_where(condition: Column) -> Column:
        return coalesce(F.max(when(condition, col("peak"))), lit(-1))

    by_customer = daily_activity(requests).groupBy("app", "corp_id")
    customer_stats = by_customer.agg(
        F.sum("hits").alias("hits"),
        max_peak_where(col("hours") > 1).alias("best_multi"),
        max_peak_where(col("hours") == 1).alias("best_single"),
    )
    threshold_cols = ["min_hits_per_day", "multi_hour_peak", "single_hour_peak"]
    threshold_grid = [
        struct(
            *[lit(value).alias(name) for name, value in zip(threshold_cols, thresholds)]
        )
        for thresholds in itertools.product(
            min_hits_per_day, multi_hour_peak, single_hour_peak
        )
    ]
    is_low_volume = col("hits") < col("min_hits_per_day") * n_days
    has_no_active_day = (col("best_multi") < col("multi_hour_peak")) & (
        col("best_single") < col("single_hour_peak")
    )
    by_thresholds = customer_stats.select("*", inline(array(*threshold_grid))).groupBy(
        "app", *threshold_cols
    )
    counts = by_thresholds.agg(
        count("*").alias("customers"),
        count_if(is_low_volume).alias(LOW_VOLUME),
        count_if(~is_low_volume & has_no_active_day).alias(NO_ACTIVE_DAY),
    )
    return counts.withColumn(
        "ratio", (col(LOW_VOLUME) + col(NO_ACTIVE_DAY)) / col("customers")
    )


def weekly_status_changes(
    requests: DataFrame, rule: ActivityRule = DEFAULT_RULE
) -> DataFrame:
    """Count the `customers` in each transition from `previous_status` to `status`, per app and week.

    A week without requests has the status `absent`. Missing weeks are not gap-filled: each week with requests
    emits its incoming transition, plus an outgoing one if the next week has no requests.
    """
    daily_stats = daily_activity(requests).withColumn("week", week_of(col("day")))
    weekly_statuses = compute_status_from_daily(
        daily_stats, DAYS_PER_WEEK, rule, per=["week"]
    )
    week, status = col("week"), col("status")
    next_week = date_add(week, DAYS_PER_WEEK)
    customer_window = Window.partitionBy("app", "corp_id").orderBy(week)
    has_previous_week = lag(next_week).over(customer_window) == week
    with_adjacent_weeks = weekly_statuses.withColumns(
        {
            "before": when(
                has_previous_week, lag(status).over(customer_window)
            ).otherwise(ABSENT),
            "stays": lead(week).over(customer_window).eqNullSafe(next_week),
        }
    )

    def build_transition(
        week_start: Column, from_status: Column, to_status: Column
    ) -> Column:
        return struct(
            week_start.alias("week_start"),
            from_status.alias("previous_status"),
            to_status.alias("status"),
        )

    incoming = build_transition(week, col("before"), status)
    outgoing = build_transition(next_week, status, lit(ABSENT))
    transitions = when(col("stays"), array(incoming)).otherwise(
        array(incoming, outgoing)
    )
    changes = with_adjacent_weeks.select("app", inline(transitions))
    return changes.groupBy(changes.columns).agg(count("*").alias("customers"))


def _request_times(requests: DataFrame) -> DataFrame:
    return customer_requests(requests).select("app", "corp_id", "ts")


def _count_distinct_dates(requests: DataFrame) -> int:
    return (
        filter_valid_timestamps(requests).select(day_of(col("ts"))).distinct().count()
    )

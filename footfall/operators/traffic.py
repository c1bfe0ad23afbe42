"""Traffic metrics by app and time period."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    unix_date,
    when,
)

from footfall.functions.clock import day_of, hour_start
from footfall.functions.distance import jaccard_distance
from footfall.operators.requests import filter_requests, filter_valid_timestamps
from footfall.plans.joins import skew_aware_join, salted_join
from footfall.plans.sizing import limit_task_size
from footfall.plans.workspace import materialize


def hits_by_app(requests: DataFrame) -> DataFrame:
    """Return `(app, hits)`, including anonymous requests and those without a timestamp."""
    return requests.groupBy("app").agg(count("*").alias("hits"))


def hits_by_hour(
    requests: DataFrame,
    path_patterns: Sequence[str] | None = None,
    fold_noon: bool = False,
) -> DataFrame:
    """Return `(hour, hits)` across all days and apps, optionally filtered by `path_patterns`.

    `fold_noon` maps hour 12 to hour 0, for comparison with reports that use a 12-hour clock.
    """
    hour = F.hour("ts")
    if fold_noon:
        hour = when(hour == 12, 0).otherwise(hour)
    filtered = filter_valid_timestamps(
        filter_requests(requests, path_patterns=path_patterns)
    )
    return filtered.groupBy(hour.alias("hour")).agg(count("*").alias("hits"))


def hourly_hits(requests: DataFrame) -> DataFrame:
    """Return `(app, hour_start, hits, anonymous_hits)` for each hour with traffic. Supports streaming input."""
    by_app_hour = filter_valid_timestamps(requests).groupBy(
        "app", hour_start(col("ts")).alias("hour_start")
    )
    return by_app_hour.agg(
        count("*").alias("hits"),
        count_if(col("corp_id").isNull()).alias("anonymous_hits"),
    )


def traffic_rollup(requests: DataFrame) -> DataFrame:
    """Roll up hits and exact distinct customers by app, path and day; `grain` is the aggregation level.

    Requests are pre-aggregated per customer, so the rollup expands those counts rather than raw log rows.
    Each task holds its counts once per level, so the result is materialized eagerly with a limited task size.
    """
    customer_counts = requests.groupBy(
        "app", "path", day_of(col("ts")).alias("day"), "corp_id"
    ).count()
    grain = (
        when(grouping("app") == 1, "all")
        .when(grouping("path") == 1, "app")
        .when(grouping("day") == 1, "path")
        .otherwise("day")
    )
    rollup = customer_counts.rollup("app", "path", "day").agg(
        grain.alias("grain"),
        F.sum("count").alias("hits"),
        F.sum(when(col("corp_id").isNull(), col("count")).otherwise(0)).alias(
            "anonymous_hits"
        ),
        count_distinct("corp_id").alias("customers"),
    )
    with limit_task_size(requests.sparkSession):
        return materialize(
            rollup.select(
                "grain", "app", "path", "day", "hits", "anonymous_hits", "customers"
            )
        )


def traffic_spikes(
    requests: DataFrame, lookback_days: int = 7, factor: float = 2, min_hits: int = 10
) -> DataFrame:
    """Return the hours in which an app's hits reach both `min_hits` and `factor` times its baseline.

    The baseline, `usual`, is the mean for the same hour over the previous `lookback_days` days, all of
    which must have traffic in that hour.
    """
    start = col("hour_start")
    lookback_window = (
        Window.partitionBy("app", F.hour(start))
        .orderBy(unix_date(day_of(start)))
        .rangeBetween(-lookback_days, -1)
    )
    baseline = when(
        count("*").over(lookback_window) == lookback_days,
        F.sum("hits").over(lookback_window) / lookback_days,
    )
    with_baseline = hourly_hits(requests).select(
        "app", "hour_start", "hits", baseline.alias("usual")
    )
    return with_baseline.filter(
        (col("hits") >= min_hits) & (col("hits") >= factor * col("usual"))
    )


def app_audience_overlap(requests: DataFrame) -> DataFrame:
    """Return the audience sizes, `shared` customer count and Jaccard distance for each overlapping pair of apps.

    App names are unvalidated log text, so apps per customer are unbounded. The self-join is salted to handle skew.
    """
    customer_apps = materialize(
        filter_requests(requests, identified=True).select("corp_id", "app").distinct()
    )
    audience_sizes = customer_apps.groupBy("app").count().toDF("app_a", "customers_a")
    app_counts = (
        customer_apps.groupBy("corp_id")
        .agg(count("*").alias("apps"))
        .filter(col("apps") > 1)
    )
    a, b = (
        skew_aware_join(customer_apps, app_counts, ["corp_id"]).withColumnRenamed(
            "app", name
        )
        for name in ("app_a", "app_b")
    )
    pairs = (
        salted_join(a, b, ["corp_id"], "apps", col("app_a"))
        .filter(col("app_a") < col("app_b"))
        .groupBy("app_a", "app_b")
        .agg(count("*").alias("shared"))
    )
    pairs_with_sizes = skew_aware_join(
        skew_aware_join(pairs, audience_sizes, ["app_a"]),
        audience_sizes.toDF("app_b", "customers_b"),
        ["app_b"],
    )
    distance = jaccard_distance(col("shared"), col("customers_a"), col("customers_b"))
    return pairs_with_sizes.select(
        "app_a",
        "app_b",
        "customers_a",
        "customers_b",
        "shared",
        distance.alias("distance"),
    )

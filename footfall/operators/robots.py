"""Detect bots so that they can be excluded from product weights, keyword rankings and activity metrics."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    greatest,
    hour,
    lag,
    lit,
    log,
    minute,
    when,
)

from footfall.functions.clock import HOURS_PER_DAY, day_of
from footfall.functions.distance import rarity_weight
from footfall.operators.interest import DIRECT_WEIGHT
from footfall.operators.requests import customer_requests, product_click_events
from footfall.plans.joins import skew_aware_join
from footfall.plans.workspace import materialize

SIGNALS = ("around_the_clock", "restlessness", "unusual_paths", "pace", "regularity")
# Signal weights for two bot profiles. Each customer gets the higher of the two profile scores.
PROFILES = {
    "never pauses": {
        "around_the_clock": 0.3,
        "restlessness": 0.5,
        "unusual_paths": 0.2,
    },
    "works like a clock": {"pace": 0.45, "regularity": 0.35, "unusual_paths": 0.2},
}
# Request count at which the score is scaled by 0.5. Small samples are unreliable, so they are discounted.
HALF_EVIDENCE_HITS = 50
# Requests per hour at which the `pace` signal equals 0.5 (one request every six seconds).
HALF_PACE = 600
# Two per-minute request counts are similar if their relative difference is at most 1 / this value.
_SIMILARITY_TOLERANCE = 10


def robot_scores(requests: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Compute five bot signals, the combined `robot_score` and `is_robot` per customer, across all apps.

    Each signal ranges from 0 to 1:

        around_the_clock   normalized entropy of requests by hour of day; 1 for a uniform distribution
        restlessness       fraction of a day's hours with a request, weighted by daily request count
        unusual_paths      total variation distance between the customer's path distribution and the
                           mean distribution across customers
        pace               requests per active hour, saturating above `HALF_PACE`
        regularity         fraction of active minutes with the same preceding gap as the previous
                           active minute and a similar request count

    Requests are pre-aggregated per minute, so the rows a bot sends to a task are bounded by the time range
    regardless of its request rate.
    """
    minute_keys = [
        day_of(col("ts")).alias("day"),
        hour("ts").alias("hour"),
        minute("ts").alias("minute"),
    ]
    minute_counts = materialize(
        customer_requests(requests).groupBy("corp_id", *minute_keys, "path").count()
    )
    signals = _compute_timing_signals(minute_counts).join(
        _score_unusual_paths(minute_counts), "corp_id"
    )
    confidence = col("hits") / (col("hits") + HALF_EVIDENCE_HITS)
    profile_scores = [
        sum(col(signal) * weight for signal, weight in profile.items())
        for profile in PROFILES.values()
    ]
    score = confidence * greatest(*profile_scores)
    return signals.select(
        "corp_id",
        "hits",
        *SIGNALS,
        score.alias("robot_score"),
        (score >= threshold).alias("is_robot")
    )


def without_robots(df: DataFrame, scores: DataFrame) -> DataFrame:
    """Drop rows for customers flagged as bots by `robot_scores`. Accepts any DataFrame with a `corp_id` column."""
    robots = scores.filter("is_robot").select("corp_id")
    return skew_aware_join(df, robots, ["corp_id"], "left_anti").select(df.columns)


def robot_weight_distortion(requests: DataFrame, scores: DataFrame) -> DataFrame:
    """Compare click counts and weights with and without bot traffic, for each product clicked by a bot.

    `human_weight` is null for products clicked only by bots.
    """
    click_counts = (
        product_click_events(requests).groupBy("corp_id", "product_id").count()
    )
    flagged_counts = skew_aware_join(
        click_counts,
        scores.filter("is_robot").select("corp_id", "is_robot"),
        ["corp_id"],
        "left",
    )
    product_clicks = flagged_counts.groupBy("product_id").agg(
        F.sum("count").alias("clicks"),
        F.sum(when(col("is_robot"), col("count"))).alias("robot_clicks"),
    )
    clicks = col("clicks")
    human_clicks = col("clicks") - col("robot_clicks")
    return product_clicks.filter(col("robot_clicks") > 0).withColumns(
        {
            "weight": rarity_weight(clicks * DIRECT_WEIGHT),
            "human_weight": when(
                human_clicks > 0, rarity_weight(human_clicks * DIRECT_WEIGHT)
            ),
        }
    )


def _compute_timing_signals(minute_counts: DataFrame) -> DataFrame:
    hits = F.sum("count")
    hourly_counts = minute_counts.groupBy("corp_id", "hour").agg(hits.alias("count"))
    entropy = log(hits) - F.sum(col("count") * log("count")) / hits
    hour_entropy = hourly_counts.groupBy("corp_id").agg(
        hits.alias("hits"),
        F.round(entropy / math.log(HOURS_PER_DAY), 12).alias("around_the_clock"),
    )
    day_window = Window.partitionBy("corp_id", "day").orderBy("hour", "minute")
    minute_of_day = col("hour") * 60 + col("minute")
    count = col("count")
    gap = col("pause")
    has_similar_count = (
        _SIMILARITY_TOLERANCE * F.abs(count - lag(count).over(day_window)) <= count
    )
    daily_stats = (
        minute_counts.groupBy("corp_id", "day", "hour", "minute")
        .agg(hits.alias("count"))
        .withColumn("pause", minute_of_day - lag(minute_of_day).over(day_window))
        .withColumn("is_alike", has_similar_count & (gap == lag(gap).over(day_window)))
        .groupBy("corp_id", "day")
        .agg(
            count_distinct("hour").alias("hours"),
            F.count("*").alias("minutes"),
            count_if("is_alike").alias("alike"),
            hits.alias("count"),
        )
    )
    activity_signals = daily_stats.groupBy("corp_id").agg(
        (F.sum(col("hours") * count) / hits / HOURS_PER_DAY).alias("restlessness"),
        (hits / (hits + HALF_PACE * F.sum("hours"))).alias("pace"),
        (F.sum("alike") / F.sum("minutes")).alias("regularity"),
    )
    return hour_entropy.join(activity_signals, "corp_id")


def _score_unusual_paths(minute_counts: DataFrame) -> DataFrame:
    """Compare each customer's path distribution with the mean, weighting customers equally to limit bot influence."""
    path_counts = materialize(
        minute_counts.groupBy("corp_id", "path").agg(F.sum("count").alias("count"))
    )
    totals = path_counts.groupBy("corp_id").agg(F.sum("count").alias("hits"))
    path_shares = skew_aware_join(path_counts, totals, ["corp_id"]).withColumn(
        "share", col("count") / col("hits")
    )
    mean_shares = path_shares.groupBy("path").agg(
        (F.sum("share") / max(totals.count(), 1)).alias("typical")
    )
    excess_share = greatest(col("share") - col("typical"), lit(0.0))
    return (
        skew_aware_join(path_shares, mean_shares, ["path"])
        .groupBy("corp_id")
        .agg(F.sum(excess_share).alias("unusual_paths"))
    )

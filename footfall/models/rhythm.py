"""Segment customers by their hourly app usage profile."""

import itertools
import json
import warnings

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    avg,
    col,
    expr,
    from_json,
    get,
    lit,
    struct,
    transform,
    when,
    zip_with,
)

from footfall.functions.clock import HOURS_PER_DAY
from footfall.operators.requests import customer_requests
from footfall.plans.workspace import materialize
from footfall.sources import files

# K-means has converged when no centroid moves further than this.
_TOLERANCE = 1e-3


def usage_rhythm_segments(
    requests: DataFrame,
    output: str,
    segments: int = 4,
    min_hits: int = 20,
    max_steps: int = 50,
) -> DataFrame:
    """Return `(corp_id, hits, peak_hour, segment)`, using k-means on each customer's share of requests by hour of day.

    Customers with fewer than `min_hits` requests have no reliable profile and get a null segment. Writes each
    segment's size and mean profile to `segments`. Warns if k-means has not converged after `max_steps`.
    """
    customers = materialize(_build_hourly_profiles(requests))
    has_enough_hits = col("hits") >= min_hits
    points = materialize(customers.filter(has_enough_hits).groupBy("rhythm").count())
    centroids = _fit_kmeans(points, segments, max_steps)
    assigned = customers.withColumn(
        "segment", when(has_enough_hits, _nearest_centroid(centroids)["segment"])
    )
    mean_profile = array(*[avg(get("rhythm", hour)) for hour in range(HOURS_PER_DAY)])
    by_segment = assigned.filter(has_enough_hits).groupBy("segment")
    summary = by_segment.agg(
        F.count("*").alias("customers"), mean_profile.alias("rhythm")
    )
    files.write_parquet(summary, files.join(output, "segments"))
    return assigned.select("corp_id", "hits", "peak_hour", "segment")


def _build_hourly_profiles(requests: DataFrame) -> DataFrame:
    hourly_counts = (
        customer_requests(requests)
        .groupBy("corp_id", F.hour("ts").alias("hour"))
        .count()
    )
    per_hour = [
        F.sum(when(col("hour") == hour, col("count")).otherwise(0))
        for hour in range(HOURS_PER_DAY)
    ]
    counts = hourly_counts.groupBy("corp_id").agg(
        F.sum("count").alias("hits"), array(*per_hour).alias("counts")
    )
    return counts.select(
        "corp_id",
        "hits",
        (array_position("counts", array_max("counts")) - 1)
        .cast("int")
        .alias("peak_hour"),
        transform("counts", lambda count: count / col("hits")).alias("rhythm"),
    )


def _fit_kmeans(points: DataFrame, segments: int, max_steps: int) -> np.ndarray:
    """Fit centroids to the distinct profiles, weighted by customer count, using Lloyd's algorithm.

    Starts with one cluster and splits the one with the largest sum of squared errors whenever too few are
    non-empty. All `segments` clusters end up non-empty if there are at least that many distinct profiles.
    """
    centroids = np.zeros((1, HOURS_PER_DAY))
    for step in itertools.count(1):
        clusters = _summarize_clusters(points, centroids)
        means = np.array([cluster.mean for cluster in clusters]).reshape(
            -1, HOURS_PER_DAY
        )
        splittable = [cluster for cluster in clusters if cluster.rhythms > 1]
        shifts = np.linalg.norm(
            means - centroids[[cluster.segment for cluster in clusters]], axis=1
        )
        if splittable and len(clusters) < segments:
            to_split = max(splittable, key=lambda cluster: cluster.spread)
            means = np.vstack(
                [
                    means,
                    np.average(
                        [to_split.mean, to_split.farthest], axis=0, weights=[99, 1]
                    ),
                ]
            )
        elif (shifts <= _TOLERANCE).all():
            return centroids
        elif step >= max_steps:
            message = f"the segments have not settled after {step} steps: a mean still moves by {shifts.max():.2g}"
            warnings.warn(message, RuntimeWarning, stacklevel=3)
            return centroids
        centroids = means


def _summarize_clusters(points: DataFrame, centroids: np.ndarray) -> list[Row]:
    mean_sql = ", ".join(
        f"sum(rhythm[{hour}] * count) / sum(count)" for hour in range(HOURS_PER_DAY)
    )
    assigned = points.withColumn("nearest", _nearest_centroid(centroids)).select(
        "rhythm", "count", "nearest.*"
    )
    summary = assigned.groupBy("segment").agg(
        expr(f"array({mean_sql})").alias("mean"),
        F.count("*").alias("rhythms"),
        F.sum(col("distance") * col("count")).alias("spread"),
        F.max(struct("distance", "rhythm"))["rhythm"].alias("farthest"),
    )
    return sorted(summary.collect())


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return the squared `distance` from a row's profile to the nearest centroid, and its index as `segment`."""

    def distance_to_centroid(centroid: Column, index: Column) -> Column:
        squared_diffs = zip_with("rhythm", centroid, lambda x, y: (x - y) * (x - y))
        distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
        return struct(distance.alias("distance"), index.alias("segment"))

    return array_min(
        transform(
            from_json(lit(json.dumps(centroids.tolist())), "array<array<double>>"),
            distance_to_centroid,
        )
    )

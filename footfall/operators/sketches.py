"""Approximate aggregations using mergeable, bounded-size sketches, for when exact results are too expensive."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
)

from footfall.functions.clock import day_of
from footfall.operators.requests import customer_requests

# Keyword sketches are pre-aggregated into this many groups, so no single task merges those of every input partition.
_MERGE_GROUPS = 64


def daily_customer_sketches(requests: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Return the exact `hits` and a HyperLogLog `sketch` of customers per app and day.

    The default uses about 8 KB per sketch, for a standard error of 0.8%.
    """
    by_app_day = customer_requests(requests).groupBy(
        "app", day_of(col("ts")).alias("day")
    )
    return by_app_day.agg(
        count("*").alias("hits"), hll_sketch_agg("corp_id", lg_config_k).alias("sketch")
    )


def approx_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct `customers` from the daily sketches, per app and day and per app overall (null `day`)."""
    grouped = sketches.groupingSets([["app", "day"], ["app"]], "app", "day")
    return grouped.agg(
        F.sum("hits").alias("hits"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("customers"),
    )


def approx_frequent_keywords(
    searches: DataFrame, min_share: float = 0.002, error: float = 0.001
) -> DataFrame:
    """Return `(keyword, searches, total)` from a frequent-items sketch, without shuffling the keywords.

    Every keyword with at least `min_share` of all searches is returned, and none with less than
    `min_share - error`. Counts are accurate to within `error` times the total.
    """
    if not 0 < error < min_share:
        raise ValueError("error must lie between 0 and min_share")
    # A sketch tracking n items has an error below 3.5 / n of the total; size it for half of `error`.
    max_items_tracked = math.ceil(7 / error)
    max_results = min(math.ceil(1 / (min_share - error)), max_items_tracked)
    keywords = searches.filter(col("keyword").isNotNull())
    partial_sketches = (
        keywords.select(
            "keyword", (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
        )
        .groupBy("merge_group")
        .agg(
            count("*").alias("total"),
            expr(f"approx_top_k_accumulate(keyword, {max_items_tracked})").alias(
                "sketch"
            ),
        )
    )
    # Spark cannot combine zero sketches. Group by a constant so that empty input produces no rows instead.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        F.sum("total").alias("total"),
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    estimates = merged_sketch.select(
        inline(expr(f"approx_top_k_estimate(sketch, {max_results})")), "total"
    )
    return estimates.toDF("keyword", "searches", "total").filter(
        col("searches") >= (min_share - error / 2) * col("total")
    )


def approx_hit_quantiles(
    requests: DataFrame,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate each app's percentiles of `hits` per customer and active day, with a rank error of 1/`accuracy`."""
    daily_counts = (
        customer_requests(requests).groupBy("app", "corp_id", day_of(col("ts"))).count()
    )
    quantiles = daily_counts.groupBy("app").agg(
        percentile_approx("count", [pct / 100 for pct in percentiles], accuracy).alias(
            "hits"
        ),
        count("*").alias("customer_days"),
    )
    labelled = quantiles.withColumn("pct", lit(list(percentiles)))
    return labelled.select("app", inline(arrays_zip("pct", "hits")), "customer_days")

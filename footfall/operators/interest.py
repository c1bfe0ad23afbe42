"""Score each customer's interest in each product from clicks and subscriptions.

    requests -> click counts -> activity -> contributions -> scores

An *activity* row is a category click (no product), a direct click (a product with clicks) or a
subscription (a product without clicks). An *interest* table has columns `corp_id, product_id, score`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    when,
)

from footfall.functions.clock import day_of
from footfall.operators.requests import (
    click_events,
    product_click_events,
    filter_valid_timestamps,
)
from footfall.plans.joins import skew_aware_join
from footfall.plans.ranking import top_k

# Points per direct product click. A category click adds 1 point to each subscribed product in that category.
DIRECT_WEIGHT = 5

ACTIVITY_SCHEMA = "corp_id string, product_id string, parent_id string, clicks bigint, click_date date"
INTEREST_SCHEMA = "corp_id string, product_id string, score bigint"


def click_counts(requests: DataFrame, by_day: bool = False) -> DataFrame:
    """Count each customer's `clicks` per product (`parent_id` null) and per category (`product_id` null).

    `by_day` also groups by `click_date`, which is null for clicks without a timestamp.
    """
    group_keys = ["corp_id", "product_id", "parent_id"]
    date_cols = ["click_date"] if by_day else []
    clicks = click_events(requests).withColumn("click_date", day_of(col("ts")))
    return (
        clicks.groupBy(*group_keys, *date_cols)
        .agg(count("*").alias("clicks"))
        .select(*group_keys, "clicks", *date_cols)
    )


def build_activity(clicks: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Union click counts with one row (null `clicks`) per subscription whose category the customer clicked."""
    clicked_categories = (
        clicks.filter(col("parent_id").isNotNull())
        .select("corp_id", "parent_id")
        .distinct()
    )
    matched_subscriptions = skew_aware_join(
        _distinct_subscriptions(subscriptions),
        clicked_categories,
        ["corp_id", "parent_id"],
    )
    return clicks.unionByName(matched_subscriptions, allowMissingColumns=True)


def interest_contributions(
    activity: DataFrame, direct_weight: int = DIRECT_WEIGHT
) -> DataFrame:
    """Return `(corp_id, product_id, origin, score)` for each direct or inherited score contribution.

    Each direct click row scores `direct_weight` times its clicks. Each distinct subscription inherits
    all of the customer's clicks on its category, and produces no row if there are none.
    """
    activity = activity.filter(col("corp_id").isNotNull())
    has_product = col("product_id").isNotNull()
    has_clicks = col("clicks").isNotNull()
    direct = activity.filter(has_product & has_clicks).select(
        "corp_id",
        "product_id",
        lit("direct").alias("origin"),
        (col("clicks") * direct_weight).alias("score"),
    )
    category_keys = ["corp_id", "parent_id"]
    category_clicks = (
        activity.filter(~has_product & has_clicks)
        .groupBy(category_keys)
        .agg(F.sum("clicks").alias("score"))
    )
    inherited = skew_aware_join(
        _distinct_subscriptions(activity.filter(~has_clicks)),
        category_clicks,
        category_keys,
    )
    return direct.unionByName(
        inherited.select(
            "corp_id", "product_id", lit("inherited").alias("origin"), "score"
        )
    )


def interest_scores(points: DataFrame) -> DataFrame:
    """Sum `score` per customer and product, dropping rows with a null key or score. Zero and negative sums are kept."""
    valid_points = _select_non_null(points, "corp_id", "product_id", "score")
    return valid_points.groupBy("corp_id", "product_id").agg(
        F.sum("score").alias("score")
    )


def holdings(interest: DataFrame) -> DataFrame:
    """Return each customer's *holdings*: the products with a positive total score."""
    return interest_scores(interest).filter(col("score") > 0)


def compute_interest_points(clicks: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Compute `direct` and `inherited` points, and their total `score`, from `click_counts` output.

    Points are additive: summing them across batches gives the points for the whole log. `clicks` is
    read more than once, so it should be materialized.
    """
    contributions = interest_contributions(
        clicks.unionByName(subscriptions, allowMissingColumns=True)
    )
    sums_by_origin = [
        F.sum(when(col("origin") == origin, col("score")).otherwise(0)).alias(origin)
        for origin in ("direct", "inherited")
    ]
    return contributions.groupBy("corp_id", "product_id").agg(
        *sums_by_origin, F.sum("score").alias("score")
    )


def merge_interest(stored_scores: DataFrame, score_deltas: DataFrame) -> DataFrame:
    """Return the new score and upsert `outcome` for each customer-product pair in `score_deltas`.

    `outcome` is relative to the initial table: a pair missing from it stays `inserted` through later updates.
    """
    existing = stored_scores.withColumnRenamed("score", "stored_score")
    return score_deltas.join(existing, ["corp_id", "product_id"], "left").select(
        "corp_id",
        "product_id",
        (col("score") + coalesce("stored_score", lit(0))).alias("score"),
        when(col("outcome") != "inserted", "updated")
        .otherwise("inserted")
        .alias("outcome"),
    )


def subscription_usage(requests: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Count each product's subscribers, subscribers with no clicks, and clicks by subscribers and non-subscribers."""
    pair_keys = ["corp_id", "product_id"]
    clicks = product_click_events(requests).select(
        *pair_keys, lit(False).alias("is_subscription")
    )
    subscribed_pairs = _select_non_null(subscriptions, *pair_keys).withColumn(
        "is_subscription", lit(True)
    )
    usage = (
        clicks.unionByName(subscribed_pairs)
        .groupBy(pair_keys)
        .agg(
            bool_or("is_subscription").alias("subscribed"),
            count_if(~col("is_subscription")).alias("clicks"),
        )
    )
    is_subscriber = col("subscribed")
    n_clicks = col("clicks")
    return usage.groupBy("product_id").agg(
        count_if(is_subscriber).alias("subscribers"),
        count_if(is_subscriber & (n_clicks == 0)).alias("idle_subscribers"),
        F.sum(when(is_subscriber, n_clicks).otherwise(0)).alias("subscribed_clicks"),
        F.sum(when(~is_subscriber, n_clicks).otherwise(0)).alias("other_clicks"),
    )


def subscription_suggestions(
    requests: DataFrame, subscriptions: DataFrame, k: int = 3, min_days: int = 3
) -> DataFrame:
    """Return the top `k` products each customer does not subscribe to, ranked by number of `days` with clicks."""
    pair_keys = ["corp_id", "product_id"]
    daily_clicks = (
        filter_valid_timestamps(product_click_events(requests))
        .groupBy(*pair_keys, day_of(col("ts")))
        .count()
    )
    click_stats = daily_clicks.groupBy(pair_keys).agg(
        count("*").alias("days"), F.sum("count").alias("clicks")
    )
    subscribed_pairs = _select_non_null(subscriptions, *pair_keys).distinct()
    candidates = click_stats.filter(col("days") >= min_days).join(
        subscribed_pairs, pair_keys, "left_anti"
    )
    top_products = top_k(
        candidates, ["corp_id"], [desc("days"), desc("clicks"), "product_id"], k
    )
    return top_products.select("corp_id", "place", "product_id", "days", "clicks")


def category_top_products(
    requests: DataFrame, catalog: DataFrame, k: int = 3
) -> DataFrame:
    """Return each category's top `k` products by distinct customers who clicked; uncategorized ones form one group."""
    customer_clicks = (
        product_click_events(requests).groupBy("product_id", "corp_id").count()
    )
    product_stats = customer_clicks.groupBy("product_id").agg(
        count("*").alias("customers"), F.sum("count").alias("clicks")
    )
    order_by = [desc("customers"), desc("clicks"), "product_id"]
    top_products = top_k(
        product_stats.join(catalog, "product_id", "left"), ["parent_id"], order_by, k
    )
    return top_products.select(
        "parent_id", "place", "product_id", "product_name", "customers", "clicks"
    )


def _distinct_subscriptions(subscriptions: DataFrame) -> DataFrame:
    return _select_non_null(
        subscriptions, "corp_id", "product_id", "parent_id"
    ).distinct()


def _select_non_null(df: DataFrame, *columns: str) -> DataFrame:
    """Select `columns`, dropping rows where any is null. Unlike `dropna`, these filters are pushed down to the scan."""
    for name in columns:
        df = df.filter(col(name).isNotNull())
    return df.select(*columns)

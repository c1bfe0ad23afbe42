"""Build one summary row per customer from the request log, interest scores and subscriptions.

Each source is pre-aggregated, then the results are unioned and grouped by customer in a single aggregation.
This avoids joins and needs no special handling for customers that appear in only one source.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, hour, lit, struct, when

from footfall.functions.clock import day_of
from footfall.operators.inactivity import (
    ACTIVE,
    DEFAULT_RULE,
    ActivityRule,
    roll_up_hourly_to_daily,
    compute_status_from_daily,
)
from footfall.operators.interest import holdings
from footfall.operators.requests import (
    CATEGORY_PATH,
    PRODUCT_PATH,
    SEARCH_PATH,
    event_targets,
    filter_requests,
)
from footfall.plans.workspace import materialize

INACTIVE = "inactive"
UNSEEN = "unseen"


def customer_overview(
    requests: DataFrame,
    interest: DataFrame,
    subscriptions: DataFrame,
    n_days: int,
    rule: ActivityRule = DEFAULT_RULE,
) -> DataFrame:
    """Return one row for each customer with a request, a holding or a subscription.

    `hits` and `last_seen` cover all apps. `status` is `active` if the customer satisfies `rule` in any app
    over `n_days`, `unseen` if they have no timestamped request, and `inactive` otherwise. `top_product`,
    `top_category` and `top_group` are their most clicked or searched targets, with ties broken by smallest
    id. `holdings` and `subscriptions` count distinct products.
    """
    hourly_hits = materialize(
        filter_requests(requests, identified=True)
        .groupBy(
            "app", "corp_id", day_of(col("ts")).alias("day"), hour("ts").alias("hour")
        )
        .agg(count("*").alias("hits"), F.max("ts").alias("last_seen"))
    )
    statuses = compute_status_from_daily(
        roll_up_hourly_to_daily(hourly_hits.filter(col("day").isNotNull())),
        n_days,
        rule,
    )
    source_dfs = [
        hourly_hits.select("corp_id", "hits", "last_seen"),
        statuses.select("corp_id", "status"),
        event_targets(requests)
        .groupBy("corp_id", "path", "target")
        .agg(count("*").alias("events")),
        holdings(interest).select("corp_id", col("product_id").alias("held")),
        subscriptions.select("corp_id", col("product_id").alias("subscribed"))
        .dropna()
        .distinct(),
    ]
    is_active = bool_or(col("status") == ACTIVE)
    by_customer = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), source_dfs
    ).groupBy("corp_id")
    return by_customer.agg(
        coalesce(F.sum("hits"), lit(0)).alias("hits"),
        F.max("last_seen").alias("last_seen"),
        when(is_active, ACTIVE)
        .when(~is_active, INACTIVE)
        .otherwise(UNSEEN)
        .alias("status"),
        _most_frequent_target(PRODUCT_PATH).alias("top_product"),
        _most_frequent_target(CATEGORY_PATH).alias("top_category"),
        _most_frequent_target(SEARCH_PATH).alias("top_group"),
        count("held").alias("holdings"),
        count("subscribed").alias("subscriptions"),
    )


def _most_frequent_target(path: str) -> Column:
    return F.min(when(col("path") == path, struct(-col("events"), "target")))["target"]

"""Customer similarity and user-based collaborative filtering.

Two customers are *neighbours* if their product sets are within a weighted Dice distance, where
products with less overall interest have higher weights. Customers with identical product sets have
the same neighbours and recommendations, so results are computed once per distinct set and joined
back to customers at the end.
"""

from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

from footfall.functions.clock import timestamp_ntz_literal
from footfall.functions.distance import DISTANCE_DECIMALS
from footfall.operators.approx_similarity import MISS_RATE, find_approx_matching_sets
from footfall.operators.graph import MAX_STEPS, cluster_records
from footfall.operators.inactivity import ACTIVE
from footfall.operators.interest import DIRECT_WEIGHT, holdings
from footfall.operators.products import product_totals
from footfall.operators.requests import filter_valid_timestamps
from footfall.operators.set_index import (
    SetIndex,
    symmetrize_pairs,
    index_sets,
    assign_item_bucket,
    slice_pairs,
)
from footfall.operators.similarity import (
    dice_within,
    find_matches_with_differences,
    expand_to_record_pairs,
)
from footfall.plans.joins import skew_aware_join
from footfall.plans.ranking import top_k_unseen, number_rows, top_k
from footfall.plans.workspace import materialize

MAX_CUSTOMER_DISTANCE = 0.5


def customer_profiles(interest: DataFrame) -> DataFrame:
    """Return each customer's `items` (products and scores, sorted by product) and `total_weight`.

    Each profile is a single row of unbounded size. It is meant for reporting and is not used in joins here.
    """
    by_customer = _weighted_holdings(interest).groupBy("corp_id")
    return by_customer.agg(
        sort_array(collect_list(struct("product_id", "score"))).alias("items"),
        F.sum("weight").alias("total_weight"),
    )


def similar_customers(
    interest: DataFrame, max_distance: float = MAX_CUSTOMER_DISTANCE
) -> DataFrame:
    """Return `(corp_id, neighbor_id, distance)` for all neighbour pairs, in both directions."""
    index, neighbour_pairs = _find_neighbours(interest, max_distance)
    return _to_customer_pairs(index.with_records(neighbour_pairs), "distance")


def approx_similar_customers(
    interest: DataFrame,
    max_distance: float = MAX_CUSTOMER_DISTANCE,
    miss_rate: float = MISS_RATE,
) -> DataFrame:
    """Find neighbour pairs with an approximate search that is cheaper when some products are very popular.

    A few pairs may be missed. Each returned pair appears once, with its exact distance.
    """
    rule = dice_within(max_distance)
    index = _index_customers(interest)
    return _to_customer_pairs(
        expand_to_record_pairs(
            index, find_approx_matching_sets(index, rule, miss_rate), "distance"
        ),
        "distance",
    )


def recommend_products(
    interest: DataFrame, max_distance: float = MAX_CUSTOMER_DISTANCE
) -> DataFrame:
    """For each customer-neighbour pair, return the sorted `products` that only the neighbour holds, if any."""
    index, neighbour_pairs = _find_neighbours(interest, max_distance)
    products = sort_array(collect_list("product_id"))
    by_pair = _explode_missing_products(index, neighbour_pairs).groupBy(
        "set_id_a", "set_id_b", "copies_a", "copies_b", "distance"
    )
    return _to_customer_pairs(
        index.with_records(by_pair.agg(products.alias("products"))),
        "distance",
        "products",
    )


def suggested_products(
    interest: DataFrame, max_distance: float = MAX_CUSTOMER_DISTANCE
) -> DataFrame:
    """Return every product that at least one neighbour holds and the customer does not.

    `supporters` counts those neighbours, and `strength` sums their similarities (1 - distance).
    """
    index, neighbour_pairs = _find_neighbours(interest, max_distance)
    return _expand_sets_to_customers(
        index, _aggregate_suggestions(index, neighbour_pairs)
    ).select("corp_id", "product_id", "supporters", "strength")


def ranked_recommendations(
    interest: DataFrame, k: int = 10, max_distance: float = MAX_CUSTOMER_DISTANCE
) -> DataFrame:
    """Return each customer's top `k` `suggested_products` by `strength`."""
    index, neighbour_pairs = _find_neighbours(interest, max_distance)
    sort_keys = [F.round("strength", DISTANCE_DECIMALS).desc(), "product_id"]
    top_products = top_k(
        _aggregate_suggestions(index, neighbour_pairs), ["set_id"], sort_keys, k
    )
    return _expand_sets_to_customers(index, top_products).select(
        "corp_id", "place", "product_id", "supporters", "strength"
    )


def winback_offers(
    interest: DataFrame,
    statuses: DataFrame,
    k: int = 3,
    max_distance: float = MAX_CUSTOMER_DISTANCE,
) -> DataFrame:
    """For each customer not active in any app, return the top `k` new products by active neighbours holding them.

    `statuses` comes from `customer_status`. Customers missing from it neither receive nor contribute to offers.
    """
    index, neighbour_pairs = _find_neighbours(interest, max_distance)
    activity = statuses.groupBy("corp_id").agg(
        bool_or(col("status") == ACTIVE).alias("is_active")
    )
    member_activity = materialize(_members(index).join(activity, "corp_id"))
    active_counts = (
        member_activity.filter("is_active")
        .groupBy(col("set_id").alias("set_id_b"))
        .count()
    )
    inactive_members = member_activity.filter(~col("is_active"))
    inactive_sets = inactive_members.select(col("set_id").alias("set_id_a")).distinct()
    eligible_pairs = skew_aware_join(
        skew_aware_join(neighbour_pairs, inactive_sets, ["set_id_a"]),
        active_counts,
        ["set_id_b"],
    )
    by_product = _explode_missing_products(index, eligible_pairs).groupBy(
        col("set_id_a").alias("set_id"), "product_id"
    )
    supporter_counts = by_product.agg(F.sum("count").alias("supporters"))
    top_products = top_k(
        supporter_counts, ["set_id"], [desc("supporters"), "product_id"], k
    )
    return skew_aware_join(inactive_members, top_products, ["set_id"]).select(
        "corp_id", "place", "product_id", "supporters"
    )


def recommend_groups(
    interest: DataFrame,
    group_searches: DataFrame,
    k: int = 5,
    max_distance: float = MAX_CUSTOMER_DISTANCE,
) -> DataFrame:
    """Return the top `k` community groups a customer has not searched, ranked by how many neighbours have.

    `group_searches` comes from `group_search_counts`. Groups are ranked once per product set, including the
    set's own customers. This is safe because a customer contributes nothing to groups they have not searched.
    """
    index, neighbour_pairs = _find_neighbours(interest, max_distance)
    members = _members(index)
    member_searches = materialize(skew_aware_join(group_searches, members, ["corp_id"]))
    searches_by_set = member_searches.groupBy(
        col("set_id").alias("set_id_b"), "group_id"
    ).agg(count("*").alias("supporters"), F.sum("searches").alias("searches"))
    neighbour_searches = (
        skew_aware_join(searches_by_set, neighbour_pairs, ["set_id_b"])
        .groupBy(col("set_id_a").alias("set_id"), "group_id")
        .agg(
            F.sum("supporters").alias("supporters"), F.sum("searches").alias("searches")
        )
    )
    ranked_groups = number_rows(
        neighbour_searches,
        ["set_id"],
        [desc("supporters"), desc("searches"), "group_id"],
    )
    top_groups = top_k_unseen(
        ranked_groups,
        members,
        member_searches.select("corp_id", "group_id"),
        ["set_id"],
        k,
    )
    return top_groups.select("corp_id", "place", "group_id", "supporters", "searches")


def customer_communities(
    interest: DataFrame,
    max_distance: float = MAX_CUSTOMER_DISTANCE,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Assign each customer to a community, defined as a connected component of the neighbour graph.

    `community_id` is the component's smallest customer id, and `members` is its size.
    Raises `ConvergenceError` rather than returning incomplete communities.
    """
    rule = dice_within(max_distance)
    index = _index_customers(interest)
    return cluster_records(index, rule, max_steps).toDF(
        "corp_id", "community_id", "members"
    )


def recommendation_backtest(
    clicks: DataFrame,
    cutoff: datetime,
    thresholds: Sequence[Decimal] = (Decimal("0.3"), Decimal("0.4"), Decimal("0.5")),
) -> DataFrame:
    """Evaluate how well suggestions from `clicks` before `cutoff` predict newly clicked products, per threshold.

    One similarity search at the largest distance threshold covers them all: a suggestion applies to
    every threshold at or above the distance to its nearest supporting neighbour.
    """
    training_scores = materialize(
        filter_valid_timestamps(clicks)
        .groupBy("corp_id", "product_id")
        .agg(
            (count_if(col("ts") < timestamp_ntz_literal(cutoff)) * DIRECT_WEIGHT).alias(
                "score"
            )
        )
    )
    index, neighbour_pairs = _find_neighbours(training_scores, float(max(thresholds)))
    suggestions = materialize(
        _aggregate_suggestions(index, neighbour_pairs).select(
            "set_id", "product_id", "copies", "nearest"
        )
    )
    holdout = skew_aware_join(
        training_scores.filter(col("score") == 0), _members(index), ["corp_id"], "left"
    )
    holdout = skew_aware_join(holdout, suggestions, ["set_id", "product_id"], "left")
    evaluation_rows = suggestions.select(
        "nearest", col("copies").alias("recommended"), lit(False).alias("is_wanted")
    ).union(holdout.select("nearest", lit(0), lit(True)))
    metric_structs = []
    for threshold in thresholds:
        within_threshold = col("nearest") <= float(threshold)
        scale = -threshold.as_tuple().exponent
        metric_structs.append(
            struct(
                lit(threshold)
                .cast(DecimalType(scale + 1, scale))
                .alias("max_distance"),
                coalesce(
                    F.sum(when(within_threshold, col("recommended"))), lit(0)
                ).alias("recommended"),
                count_if("is_wanted").alias("wanted"),
                count_if(col("is_wanted") & within_threshold).alias("hits"),
            )
        )
    counts = evaluation_rows.agg(array(*metric_structs).alias("rows")).select(
        inline("rows")
    )
    return counts.withColumns(
        {
            "hit_share": try_divide("hits", "recommended"),
            "found_share": try_divide("hits", "wanted"),
        }
    )


def _weighted_holdings(interest: DataFrame) -> DataFrame:
    holdings_df = holdings(interest)
    return skew_aware_join(holdings_df, product_totals(holdings_df), ["product_id"])


def _index_customers(interest: DataFrame) -> SetIndex:
    items = _weighted_holdings(interest).select(
        col("corp_id").alias("id"),
        col("product_id").alias("item"),
        "weight",
        lit(1).alias("repeats"),
        col("holders").alias("popularity"),
    )
    return index_sets(items)


def _find_neighbours(
    interest: DataFrame, max_distance: float
) -> tuple[SetIndex, DataFrame]:
    """Return the index of distinct product sets and the directed pairs from each set (`a`) to its neighbours (`b`)."""
    rule = dice_within(max_distance)
    index = _index_customers(interest)
    return index, symmetrize_pairs(
        find_matches_with_differences(index, rule).drop("total_a", "total_b")
    )


def _explode_missing_products(index: SetIndex, neighbour_pairs: DataFrame) -> DataFrame:
    """Explode each pair into one row per `product_id` that is in set `b` but not in set `a`."""
    precomputed_diffs = neighbour_pairs.withColumn("product_id", explode("only_b"))
    pairs_without_diff = neighbour_pairs.filter(col("only_b").isNull())
    filtered_index = index.among(pairs_without_diff)
    slices = filtered_index.with_items(
        filtered_index.with_items(slice_pairs(pairs_without_diff), "b"), "a", how="left"
    )
    computed_diffs = slices.withColumn(
        "product_id", explode(array_except("items_b", coalesce("items_a", array())))
    )
    # A chunk of set `b` may span several slices, so keep each product only in its assigned slice.
    computed_diffs = computed_diffs.filter(
        assign_item_bucket(col("product_id"), col("n_slices")) == col("slice")
    )
    return precomputed_diffs.union(computed_diffs.select(precomputed_diffs.columns))


def _aggregate_suggestions(index: SetIndex, neighbour_pairs: DataFrame) -> DataFrame:
    missing_products = _explode_missing_products(
        index, neighbour_pairs
    ).withColumnsRenamed({"set_id_a": "set_id", "copies_a": "copies"})
    return missing_products.groupBy("set_id", "copies", "product_id").agg(
        F.sum("copies_b").alias("supporters"),
        F.sum(col("copies_b") * (1 - col("distance"))).alias("strength"),
        F.min("distance").alias("nearest"),
    )


def _members(index: SetIndex) -> DataFrame:
    return index.members.select(col("id").alias("corp_id"), "set_id")


def _expand_sets_to_customers(index: SetIndex, set_results: DataFrame) -> DataFrame:
    return skew_aware_join(_members(index), set_results, ["set_id"])


def _to_customer_pairs(pairs: DataFrame, *columns: str) -> DataFrame:
    return pairs.select(
        col("id_a").alias("corp_id"), col("id_b").alias("neighbor_id"), *columns
    )

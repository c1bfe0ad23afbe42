"""Token-based fuzzy matching of company names.

Names are split on spaces into non-empty tokens, preserving case and punctuation. Every occurrence of a token
counts towards a name's size, but only one counts towards the overlap. Names without tokens match nothing.
The joins return each pair once, as `id_a` and `id_b` with the smaller id first.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    map_filter,
    map_from_entries,
    map_values,
    min_by,
    size,
    sort_array,
    struct,
)

from footfall.functions.distance import dice_distance, jaccard_distance, rarity_weight
from footfall.functions.text import tokenize
from footfall.operators.approx_similarity import MISS_RATE, find_approx_matching_sets
from footfall.operators.graph import MAX_STEPS, cluster_records
from footfall.operators.set_index import CHUNK_ITEMS, SetIndex, index_lists, with_suffix
from footfall.operators.similarity import (
    dice_within,
    jaccard_within,
    find_matching_sets,
    find_matching_sets_between,
    expand_to_record_pairs,
    min_overlap_rule,
)
from footfall.plans.joins import skew_aware_join
from footfall.plans.workspace import materialize

MAX_NAME_DISTANCE = 0.5


def token_weights(names: DataFrame, text_col: str) -> DataFrame:
    """Return `(token, freq, weight)`, where `freq` is the occurrence count and rarer tokens have higher weights."""
    occurrences = names.select(explode(tokenize(col(text_col))).alias("token"))
    token_counts = occurrences.groupBy("token").agg(count("*").alias("freq"))
    return token_counts.withColumn("weight", rarity_weight(col("freq")))


def token_overlap_join(
    names: DataFrame, id_col: str, text_col: str, min_overlap: int = 1
) -> DataFrame:
    """Return pairs sharing at least `min_overlap` distinct tokens, with sorted `shared_tokens` and `overlap` count."""
    rule = min_overlap_rule(min_overlap)
    index = index_names(
        names, id_col, text_col, _uniform_token_weights(names, text_col)
    )
    matches = find_matching_sets(index, rule).withColumn(
        "shared_tokens", sort_array("shared_items")
    )
    return expand_to_record_pairs(index, matches, "shared_tokens").withColumn(
        "overlap", size("shared_tokens")
    )


def jaccard_join(
    names: DataFrame,
    id_col: str,
    text_col: str,
    max_distance: float = MAX_NAME_DISTANCE,
) -> DataFrame:
    """Return pairs whose Jaccard `distance` is within `max_distance`."""
    rule = jaccard_within(max_distance)
    index = index_names(
        names, id_col, text_col, _uniform_token_weights(names, text_col)
    )
    return expand_to_record_pairs(index, find_matching_sets(index, rule), "distance")


def dice_join(
    names: DataFrame,
    id_col: str,
    text_col: str,
    max_distance: float = MAX_NAME_DISTANCE,
) -> DataFrame:
    """Return pairs whose Dice `distance` is within `max_distance`."""
    rule = dice_within(max_distance)
    index = index_names(
        names, id_col, text_col, _uniform_token_weights(names, text_col)
    )
    return expand_to_record_pairs(index, find_matching_sets(index, rule), "distance")


def weighted_dice_join(
    names: DataFrame,
    id_col: str,
    text_col: str,
    max_distance: float = MAX_NAME_DISTANCE,
    weights: DataFrame | None = None,
) -> DataFrame:
    """Return pairs whose weighted Dice `distance` is within `max_distance`.

    `weights` has one positive `weight` per `token`; missing tokens get a weight of 1. It defaults to the
    `token_weights` of `names`, so rare tokens count for more than common ones such as towns or legal forms.
    """
    rule = dice_within(max_distance)
    vocabulary = token_weights(names, text_col)
    if weights is not None:
        vocabulary = vocabulary.drop("weight").join(
            weights.select("token", "weight"), "token", "left"
        )
    index = index_names(names, id_col, text_col, vocabulary)
    return expand_to_record_pairs(index, find_matching_sets(index, rule), "distance")


def approx_name_matches(
    names: DataFrame,
    id_col: str,
    text_col: str,
    max_distance: float = MAX_NAME_DISTANCE,
    miss_rate: float = MISS_RATE,
) -> DataFrame:
    """Approximate `jaccard_join` with high recall and no false positives. Cheaper when many names share tokens."""
    rule = jaccard_within(max_distance)
    index = index_names(
        names, id_col, text_col, _uniform_token_weights(names, text_col)
    )
    return expand_to_record_pairs(
        index, find_approx_matching_sets(index, rule, miss_rate), "distance"
    )


def name_pair_distances(pairs: DataFrame, register: DataFrame) -> DataFrame:
    """Add `overlap`, `jaccard`, `dice` and `weighted_dice` columns to each `(name_id_a, name_id_b)` pair.

    These are the distances used by the three joins, with no threshold applied; weights come from the whole
    register. An entry that is missing or has no tokens gets an overlap of 0 and a distance of 1.
    """
    name_ids = pairs.select(
        explode(array("name_id_a", "name_id_b")).alias("name_id")
    ).distinct()
    vocabulary = token_weights(register, "company_name")
    items = build_weighted_name_items(
        register.join(name_ids, "name_id", "left_semi"),
        "name_id",
        "company_name",
        vocabulary,
    )
    name_features = materialize(
        items.groupBy(col("id").alias("name_id")).agg(
            struct(
                map_from_entries(
                    sort_array(collect_list(struct("item", "weight")))
                ).alias("weights"),
                F.sum("repeats").alias("size"),
                F.sum(col("repeats") * col("weight")).alias("total"),
            ).alias("_name")
        )
    )
    enriched_pairs = pairs
    for side in "ab":
        enriched_pairs = skew_aware_join(
            enriched_pairs,
            with_suffix(name_features, side),
            [f"name_id_{side}"],
            "left",
        )
    name_a = col("_name_a")
    name_b = col("_name_b")
    shared_weights = map_values(
        map_filter(
            name_a["weights"], lambda token, _: name_b["weights"][token].isNotNull()
        )
    )
    total_shared_weight = aggregate(
        shared_weights, lit(0.0), lambda total, weight: total + weight
    )
    distances = {
        "jaccard": jaccard_distance(
            array_size(shared_weights), name_a["size"], name_b["size"]
        ),
        "dice": dice_distance(
            array_size(shared_weights), name_a["size"], name_b["size"]
        ),
        "weighted_dice": dice_distance(
            total_shared_weight, name_a["total"], name_b["total"]
        ),
    }
    return enriched_pairs.select(
        *pairs.columns,
        coalesce(array_size(shared_weights), lit(0)).alias("overlap"),
        *[
            coalesce(distance, lit(1.0)).alias(name)
            for name, distance in distances.items()
        ],
    )


def lead_best_match(
    leads: DataFrame, register: DataFrame, max_distance: float = MAX_NAME_DISTANCE
) -> DataFrame:
    """Return each lead's nearest register entry by weighted Dice distance, and its number of `matches`.

    `leads` has `lead_id` and `lead_name`, and `register` has `name_id` and `company_name`. Weights come
    only from the register, so leads are matched independently. Ties are broken by the smallest `name_id`.
    """
    rule = dice_within(max_distance)
    vocabulary = materialize(token_weights(register, "company_name"))
    lead_index = index_names(leads, "lead_id", "lead_name", vocabulary)
    register_index = index_names(register, "name_id", "company_name", vocabulary)
    best_matches = (
        find_matching_sets_between(lead_index, register_index, rule)
        .groupBy(col("set_id_a").alias("set_id"))
        .agg(
            F.min(struct("distance", "set_id_b")).alias("best"),
            F.sum("copies_b").alias("matches"),
        )
    )
    matched_leads = skew_aware_join(
        lead_index.members, best_matches, ["set_id"]
    ).withColumnRenamed("id", "lead_id")
    return leads.join(matched_leads, "lead_id", "left").select(
        "lead_id",
        col("best.set_id_b").alias("name_id"),
        "best.distance",
        coalesce("matches", lit(0)).alias("matches"),
    )


def name_clusters(
    register: DataFrame,
    max_distance: float = MAX_NAME_DISTANCE,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Resolve register entries into companies using the connected components of `weighted_dice_join` matches.

    Each `name_id` gets its cluster's smallest id, number of `members` and most frequent
    `company_name` as `main_name`. Raises `ConvergenceError` rather than returning partial clusters.
    """
    rule = dice_within(max_distance)
    index = index_names(
        register, "name_id", "company_name", token_weights(register, "company_name")
    )
    groups = cluster_records(index, rule, max_steps).withColumnRenamed("id", "name_id")
    cluster_id = coalesce("group_id", "name_id").alias("cluster_id")
    assignments = materialize(
        register.join(groups, "name_id", "left").select(
            "name_id", cluster_id, "company_name"
        )
    )
    name_counts = assignments.groupBy("cluster_id", "company_name").count()
    clusters = name_counts.groupBy("cluster_id").agg(
        F.sum("count").alias("members"),
        min_by("company_name", struct(-col("count"), "company_name")).alias(
            "main_name"
        ),
    )
    return skew_aware_join(assignments, clusters, ["cluster_id"]).select(
        "name_id", "cluster_id", "members", "main_name"
    )


def build_weighted_name_items(
    names: DataFrame, id_col: str, text_col: str, vocabulary: DataFrame
) -> DataFrame:
    """Tokenize names into weighted items for `index_sets`. Tokens missing from `vocabulary` get a weight of 1."""
    occurrences = names.select(
        col(id_col).alias("id"), explode(tokenize(col(text_col))).alias("item")
    )
    return _with_token_weights(
        occurrences.groupBy("id", "item").agg(count("*").alias("repeats")), vocabulary
    )


def index_names(
    names: DataFrame,
    id_col: str,
    text_col: str,
    vocabulary: DataFrame,
    chunk_items: int = CHUNK_ITEMS,
) -> SetIndex:
    """Index the distinct token multisets in `names`. Tokens missing from `vocabulary` get a weight of 1."""
    token_lists = names.select(
        col(id_col).alias("id"), tokenize(col(text_col)).alias("items")
    )
    return index_lists(
        token_lists, partial(_with_token_weights, vocabulary=vocabulary), chunk_items
    )


def _with_token_weights(items: DataFrame, vocabulary: DataFrame) -> DataFrame:
    weight = coalesce(col("weight").cast("double"), lit(1.0))
    frequency = coalesce("freq", lit(0))
    joined = skew_aware_join(
        items, vocabulary.withColumnRenamed("token", "item"), ["item"], "left"
    )
    return joined.select(
        *items.columns, weight.alias("weight"), frequency.alias("popularity")
    )


def _uniform_token_weights(names: DataFrame, text_col: str) -> DataFrame:
    return token_weights(names, text_col).withColumn("weight", lit(1.0))

"""Exact similarity joins between weighted sets, without comparing all pairs.

Uses prefix filtering with size and position bounds (Bayardo, Ma and Srikant, WWW 2007;
Xiao, Wang, Lin and Yu, WWW 2008). Items are sorted by ascending frequency. The overlap of two sets
cannot exceed the remaining weight of either from their first common item onwards, so a set only needs
to be indexed by its *prefix*: the items with enough remaining weight for a match. Frequent items sort
last and are rarely in the prefix, although they count in full towards the distance.

When a frequent item does appear in prefixes, its sets are bucketed by weight, so that only compatible
weights are joined, and the join is salted. Large sets nearly always share some prefix item and are
expensive to verify, so they use an extended prefix and must reach a minimum prefix overlap. None of
these filters introduces false negatives.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_except,
    array_position,
    arrays_overlap,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    min_by,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from footfall.functions.distance import (
    DISTANCE_DECIMALS,
    dice_distance,
    jaccard_distance,
)
from footfall.functions.evaluation import evaluate_once
from footfall.operators.set_index import (
    SET_COLUMNS,
    SetIndex,
    slice_pairs,
    swapped_name,
)
from footfall.plans.joins import LANE_ROWS, skew_aware_join, salted_join
from footfall.plans.workspace import materialize

# Distance tolerance in the filters, to allow for rounding and floating-point error.
_SLACK = 10.0**-DISTANCE_DECIMALS
# Ratio between consecutive weight classes, which bucket the sets that share a frequent item.
_WEIGHT_CLASS_RATIO = 1.3
# Fraction of the required overlap that two multi-chunk sets must share within their prefixes.
_EVIDENCE_SHARE = 0.1
# Number of hub sets sampled per hot key and compared with all other sets for that key.
_HUBS = 3

_PAIR_COLUMNS = [f"{name}_{side}" for side in "ab" for name in SET_COLUMNS]


@dataclass(frozen=True)
class MatchRule:
    """Thresholds that two sets must satisfy to match.

    Their `distance` must be at most `max_distance`, and their overlap (shared weight) must be at least
    `share` times the sum of their totals and at least `min_shared`. The filters prune on the required
    overlap, so `share` must be derived from the distance threshold.
    """

    distance: Callable[[Column, Column, Column], Column]
    max_distance: float
    share: float
    min_shared: int = 0

    def needed(self, total_a: Column, total_b: Column) -> Column:
        """Return the minimum overlap required for sets with these total weights."""
        return greatest(self.share * (total_a + total_b), lit(self.min_shared))

    def lightest_partner(self, total: Column) -> Column:
        """Return the minimum total weight of a matching set, reached when that set is a subset."""
        return greatest(total * (self.share / (1 - self.share)), lit(self.min_shared))

    def heaviest_partner(self, total: Column, remaining: Column) -> Column:
        """Return the maximum total weight of a matching set given an overlap of `remaining`, capped at `total`."""
        return least(total, remaining / self.share - total) if self.share else total


def dice_within(max_distance: float, min_shared: int = 0) -> MatchRule:
    """Build a rule requiring a Dice distance of at most `max_distance` and an overlap of at least `min_shared`."""
    return MatchRule(
        dice_distance, max_distance, _min_similarity(max_distance) / 2, min_shared
    )


def jaccard_within(max_distance: float) -> MatchRule:
    """Build a rule requiring a Jaccard distance of at most `max_distance`."""
    similarity = _min_similarity(max_distance)
    return MatchRule(
        jaccard_distance, max_distance, share=similarity / (1 + similarity)
    )


def min_overlap_rule(min_overlap: int) -> MatchRule:
    """Build a rule requiring a shared weight of at least `min_overlap`, regardless of set size."""
    if min_overlap < 1:
        raise ValueError(f"min_overlap must be at least 1, not {min_overlap}")
    return MatchRule(dice_distance, max_distance=1.0, share=0.0, min_shared=min_overlap)


def get_prefix_entries(
    index: SetIndex, rule: MatchRule, *chunk_columns: Column
) -> DataFrame:
    """Return the entries in each set's prefix, with the item hash as the join `key`."""
    remaining = col("remaining")
    extended_remaining = when(
        col("n_chunks") > 1, remaining / (1 - _EVIDENCE_SHARE)
    ).otherwise(remaining)
    entries = index.entries(*chunk_columns).withColumn("remaining", extended_remaining)
    prefix_entries = entries.filter(remaining >= rule.lightest_partner(col("total")))
    return prefix_entries.withColumn("key", xxhash64("item"))


def find_matching_sets(
    index: SetIndex, rule: MatchRule, entries: DataFrame | None = None
) -> DataFrame:
    """Return each matching pair of sets once, with its `shared` weight, `shared_items` and `distance`.

    A set with duplicate records is also compared with itself. Pass `entries` in place of the
    default `get_prefix_entries` output to join on other keys.
    """
    entries = (get_prefix_entries(index, rule) if entries is None else entries).filter(
        col("popularity") > 1
    )
    replicated, salted = (
        entries.withColumn("salt", salt) for salt in (lit(None), col("set_id"))
    )
    return _verify_candidates(
        _deduplicate_pairs(_generate_candidate_pairs(replicated, salted, rule)),
        index,
        index,
        rule,
    )


def find_matches_with_differences(index: SetIndex, rule: MatchRule) -> DataFrame:
    """Return the `find_matching_sets` pairs with their `distance` and set differences, `only_a` and `only_b`.

    Single-chunk sets carry their items through the candidate join and are verified in place, on their rarest
    common item, so their pairs are never shuffled. Pairs involving a multi-chunk set are verified slice by
    slice, and their differences are null.
    """

    def slice_from_key(array_column: str) -> Column:
        return F.slice(array_column, col("n_rarer") + 1, size(array_column))

    fields = [
        col("entries")[name].alias(name) for name in ("popularity", "item", "weight")
    ]
    sorted_entries = when(col("n_chunks") == 1, sort_array(arrays_zip(*fields)))
    entries = get_prefix_entries(
        index,
        rule,
        sorted_entries["item"].alias("items"),
        sorted_entries["weight"].alias("weights"),
    )
    entries = entries.filter(col("popularity") > 1).withColumn("key", col("item"))
    n_rarer = array_position("items", col("item")) - 1
    replicated = entries.withColumns(
        {"salt": lit(None), "items_a": col("items"), "n_rarer": n_rarer}
    )
    replicated = replicated.withColumn("weights", slice_from_key("weights"))
    salted = entries.withColumns({"salt": col("set_id"), "items_b": col("items")})
    candidates = _deduplicate_pairs(
        _generate_candidate_pairs(
            replicated, salted, rule, ["items_a", "weights", "n_rarer"], ["items_b"]
        )
    )

    is_multi_chunk = greatest("n_chunks_a", "n_chunks_b") > 1
    shares_rarer_item = arrays_overlap(F.slice("items_a", 1, col("n_rarer")), "items_b")
    shared_weights = zip_with(
        slice_from_key("items_a"),
        "weights",
        lambda item, w: when(array_contains("items_b", item), w).otherwise(0),
    )
    overlap = aggregate(shared_weights, lit(0.0), lambda total, weight: total + weight)
    scored_pairs = _with_distance(
        candidates.filter(is_multi_chunk | ~shares_rarer_item).withColumn(
            "shared", evaluate_once(overlap)
        ),
        rule,
    )
    pairs = materialize(
        scored_pairs.filter(is_multi_chunk | _is_match(rule)).select(
            *_PAIR_COLUMNS,
            when(is_multi_chunk, col("weight")).alias("weight"),
            "distance",
            array_except("items_a", "items_b").alias("only_a"),
            array_except("items_b", "items_a").alias("only_b"),
        )
    )
    pruned_index = index.among(pairs.filter(is_multi_chunk))
    multi_chunk_matches = materialize(
        _verify_candidates(
            pairs.filter(is_multi_chunk), pruned_index, pruned_index, rule
        ).select(*_PAIR_COLUMNS, "distance")
    )
    return (
        pairs.filter(~is_multi_chunk)
        .drop("weight")
        .unionByName(multi_chunk_matches, allowMissingColumns=True)
    )


def find_hub_matches(index: SetIndex, rule: MatchRule) -> DataFrame:
    """Return a few of the `find_matching_sets` pairs per set, enough to connect a large group of near-duplicates.

    When many sets share a prefix item, each is compared with a few *hubs* sampled from them. A set's sampling
    hash is the same for every item, so the items of one group tend to select the same hubs.
    """
    entries = get_prefix_entries(index, rule).filter(col("popularity") >= LANE_ROWS)
    columns_a, columns_b = (
        [col(name).alias(f"{name}_{side}") for name in SET_COLUMNS] for side in "ab"
    )
    sampled_hubs = [
        min_by(struct(*columns_b), xxhash64(lit(seed), "set_id"))
        for seed in range(_HUBS)
    ]
    hubs = entries.groupBy("key").agg(
        count("*").alias("sets"), array(*sampled_hubs).alias("hubs")
    )
    pairs = skew_aware_join(
        entries, hubs.filter(col("sets") >= LANE_ROWS), ["key"]
    ).select(*columns_a, inline("hubs"))
    max_overlap = least("total_a", "total_b")
    required_overlap = rule.needed(col("total_a"), col("total_b"))
    is_candidate = (col("set_id_a") != col("set_id_b")) & (
        max_overlap >= required_overlap
    )
    return _verify_candidates(
        pairs.filter(is_candidate).withColumn("weight", max_overlap), index, index, rule
    )


def find_cross_group_matches(
    index: SetIndex, rule: MatchRule, groups: DataFrame
) -> DataFrame:
    """Return the `find_matching_sets` pairs, skipping some within the same group. `groups` is `(set_id, group)`.

    For each hot key, sets in the largest group are joined to all other sets but not to each other. On the
    lower-weight side they are moved to a secondary key, which only sets outside that group probe.
    """
    entries = skew_aware_join(
        get_prefix_entries(index, rule).filter(col("popularity") > 1),
        groups,
        ["set_id"],
        "left",
    )
    group_sizes = (
        entries.filter(col("popularity") >= LANE_ROWS)
        .dropna(subset="group")
        .groupBy("key", "group")
        .count()
    )
    largest_groups = materialize(
        group_sizes.groupBy("key").agg(
            F.max(struct("count", "group"))["group"].alias("largest")
        )
    )
    entries = skew_aware_join(entries, largest_groups, ["key"], "left")

    in_largest_group = coalesce(col("group") == col("largest"), lit(False))
    is_rekeyed = col("moved")
    rekey_flags = when(
        in_largest_group | col("largest").isNull(), lit([False])
    ).otherwise(lit([False, True]))
    join_key = when(is_rekeyed, xxhash64("key")).otherwise(col("key"))
    # For both keys, salt the side that contains the largest group and replicate the other.
    smaller = entries.withColumn("moved", in_largest_group).withColumns(
        {"key": join_key, "salt": when(is_rekeyed, col("set_id"))}
    )
    larger = entries.withColumn("moved", explode(rekey_flags))
    larger = larger.withColumns(
        {"key": join_key, "salt": when(~is_rekeyed, col("set_id"))}
    )
    return _verify_candidates(
        _deduplicate_pairs(_generate_candidate_pairs(smaller, larger, rule)),
        index,
        index,
        rule,
    )


def find_matching_sets_between(
    left: SetIndex, right: SetIndex, rule: MatchRule
) -> DataFrame:
    """Find matches like `find_matching_sets`, with side `a` from `left` and side `b` from `right`.

    Both indexes must assign each item the same weight and popularity. Popularity only defines the item order
    and may not reflect how many prefixes contain an item, so prefix entries are counted on both sides. Keys
    found on only one side are dropped, and for the rest the side with more sets is salted.
    """
    left_entries, right_entries = get_prefix_entries(left, rule), get_prefix_entries(
        right, rule
    )
    left_counts, right_counts = (
        entries.groupBy("key").count() for entries in (left_entries, right_entries)
    )
    key_counts = materialize(
        left_counts.toDF("key", "n_left").join(
            right_counts.toDF("key", "n_right"), "key"
        )
    )

    def add_salting_columns(entries: DataFrame, has_more_sets: Column) -> DataFrame:
        columns = {
            "popularity": greatest("n_left", "n_right"),
            "salt": when(has_more_sets, col("set_id")),
        }
        return skew_aware_join(entries, key_counts, ["key"]).withColumns(columns)

    left_has_more = col("n_left") > col("n_right")
    left_entries, right_entries = add_salting_columns(
        left_entries, left_has_more
    ), add_salting_columns(right_entries, ~left_has_more)
    left_smaller_pairs = _generate_candidate_pairs(left_entries, right_entries, rule)
    right_smaller_pairs = _generate_candidate_pairs(
        right_entries, left_entries, rule
    ).toDF(*map(swapped_name, left_smaller_pairs.columns))
    return _verify_candidates(
        left_smaller_pairs.unionByName(right_smaller_pairs), left, right, rule
    )


def expand_to_record_pairs(
    index: SetIndex, matches: DataFrame, *columns: str
) -> DataFrame:
    """Expand set matches into `(id_a, id_b, *columns)` record pairs, with the smaller id first."""
    pairs = index.with_records(matches)
    unique_pairs = pairs.filter(
        (col("set_id_a") != col("set_id_b")) | (col("id_a") < col("id_b"))
    )
    return unique_pairs.select(
        least("id_a", "id_b").alias("id_a"),
        greatest("id_a", "id_b").alias("id_b"),
        *columns,
    )


def _generate_candidate_pairs(
    smaller: DataFrame,
    larger: DataFrame,
    rule: MatchRule,
    extra_columns_a: Sequence[str] = (),
    extra_columns_b: Sequence[str] = (),
) -> DataFrame:
    """Return candidate pairs with `total_a <= total_b`, one row per joined prefix item with its `weight`."""
    total = col("total")
    remaining = col("remaining")

    def get_weight_class(weight: Column) -> Column:
        weight_class = floor(log(weight) / math.log(_WEIGHT_CLASS_RATIO))
        return when(col("popularity") >= LANE_ROWS, weight_class).otherwise(0)

    def select_join_side(
        entries: DataFrame, side: str, *extra_columns: str
    ) -> DataFrame:
        suffixed_columns = [
            col(name).alias(f"{name}_{side}")
            for name in (*SET_COLUMNS, "remaining", "salt")
        ]
        return entries.select(
            "key", "weight_class", "popularity", *suffixed_columns, *extra_columns
        )

    compatible_classes = sequence(
        get_weight_class(rule.lightest_partner(total)),
        get_weight_class(rule.heaviest_partner(total, remaining)),
    )
    smaller = smaller.filter(remaining >= rule.needed(total, total)).withColumn(
        "weight_class", get_weight_class(total)
    )
    larger = larger.withColumn("weight_class", explode(compatible_classes))
    side_a = select_join_side(smaller, "a", "weight", *extra_columns_a)
    side_b = select_join_side(larger, "b", *extra_columns_b)
    joined = salted_join(
        side_b,
        side_a,
        ["key", "weight_class"],
        "popularity",
        col("salt_b"),
        col("salt_a"),
    )
    total_a = col("total_a")
    total_b = col("total_b")
    is_candidate = (total_a <= total_b) & (
        least("remaining_a", "remaining_b") >= rule.needed(total_a, total_b)
    )
    return joined.filter(is_candidate).select(
        *_PAIR_COLUMNS, "weight", *extra_columns_a, *extra_columns_b
    )


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    """Keep one direction of each pair from a self-join, and self-pairs only for sets with duplicate records."""
    a, b = col("set_id_a"), col("set_id_b")
    return pairs.filter(
        (col("total_a") < col("total_b")) | (a < b) | ((a == b) & (col("copies_a") > 1))
    )


def _verify_candidates(
    candidates: DataFrame, left: SetIndex, right: SetIndex, rule: MatchRule
) -> DataFrame:
    """Compute the exact overlap of candidate pairs, slice by slice, and keep those that satisfy `rule`."""
    required_overlap = rule.needed(col("total_a"), col("total_b"))
    pairs = candidates.groupBy(_PAIR_COLUMNS).agg(F.sum("weight").alias("evidence"))
    filtered_pairs = pairs.filter(
        (least("n_chunks_a", "n_chunks_b") == 1)
        | (col("evidence") >= _EVIDENCE_SHARE * required_overlap)
    )
    slices = right.with_items(left.with_items(slice_pairs(filtered_pairs), "a"), "b")
    # Side `a` is shuffled with every pair, so read the weights from side `b`.
    exploded_items = slices.select("*", posexplode("items_b").alias("position", "item"))
    overlaps = (
        exploded_items.filter(array_contains("items_a", col("item")))
        .groupBy(_PAIR_COLUMNS)
        .agg(
            F.sum(get("weights_b", "position")).alias("shared"),
            collect_list("item").alias("shared_items"),
        )
    )
    return _with_distance(overlaps, rule).filter(_is_match(rule))


def _with_distance(pairs: DataFrame, rule: MatchRule) -> DataFrame:
    return pairs.withColumn(
        "distance", rule.distance(col("shared"), col("total_a"), col("total_b"))
    )


def _is_match(rule: MatchRule) -> Column:
    has_required_overlap = col("shared") >= rule.needed(col("total_a"), col("total_b"))
    return has_required_overlap & (col("distance") <= rule.max_distance)


def _min_similarity(max_distance: float) -> float:
    if not 0 <= max_distance < 1 - _SLACK:
        raise ValueError(
            f"max_distance must be at least 0 and below 1, not {max_distance}"
        )
    return 1 - max_distance - _SLACK

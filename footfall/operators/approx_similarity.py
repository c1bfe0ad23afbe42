"""Approximate similarity join for sets whose prefixes contain high-frequency items.

The exact join is expensive on frequent items, because it compares every pair of sets with compatible weights
even though most share nothing else. Here the join key combines a prefix item with a second, later item,
unless the first could produce a match on its own. Second items are selected by consistent weighted sampling,
as in Chosen Path (Christiani and Pagh, STOC 2017), so each set uses a few dozen regardless of its size.

A pair is missed only if none of its other shared items is sampled. Candidate pairs are still verified, so
there are no false positives, and identical sets are always found.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    log,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from footfall.operators.set_index import SET_COLUMNS, SetIndex
from footfall.operators.similarity import (
    MatchRule,
    get_prefix_entries,
    find_matching_sets,
)
from footfall.plans.joins import skew_aware_join
from footfall.plans.workspace import materialize

MISS_RATE = 0.01


def find_approx_matching_sets(
    index: SetIndex, rule: MatchRule, miss_rate: float = MISS_RATE
) -> DataFrame:
    """Approximate `find_matching_sets`, missing any given pair with probability at most `miss_rate`.

    Highly similar pairs are missed far less often.
    """
    if not 0 < miss_rate < 1:
        raise ValueError(f"miss_rate must lie between 0 and 1, not {miss_rate}")
    prefix_entries = get_prefix_entries(index, rule).filter(col("popularity") > 1)
    min_overlap = rule.lightest_partner(col("total"))
    single_item_entries = prefix_entries.filter(col("weight") >= min_overlap)
    pair_entries = materialize(
        _build_item_pair_keys(index, prefix_entries, min_overlap, miss_rate)
    )
    key_counts = pair_entries.groupBy("key").agg(F.sum("copies").alias("popularity"))
    pair_entries = skew_aware_join(pair_entries, key_counts, ["key"])
    return find_matching_sets(
        index,
        rule,
        pair_entries.unionByName(single_item_entries.select(pair_entries.columns)),
    )


def _build_item_pair_keys(
    index: SetIndex, prefix_entries: DataFrame, min_overlap: Column, miss_rate: float
) -> DataFrame:
    """Build composite join keys from each prefix item and each sampled later item in its set.

    A match needs a shared weight of at least `min_overlap`. If the prefix item contributes at most half of
    that, at least half remains to sample from. A heavier prefix item occurs only in a small set, and is
    paired with all later items.
    """
    half_overlap = min_overlap / 2
    uniform = (shiftrightunsigned(xxhash64("item"), 12) + 0.5) / 2.0**52
    is_sampled = log(uniform) >= math.log(miss_rate) * col("weight") / half_overlap
    rank = struct("popularity", "item")
    second_items = index.entries().select(
        "set_id",
        rank.alias("second"),
        explode(when(is_sampled, lit([True, False])).otherwise(lit([True]))).alias(
            "takes_all"
        ),
    )
    candidates = skew_aware_join(
        prefix_entries.withColumn("takes_all", col("weight") > half_overlap),
        second_items,
        ["set_id", "takes_all"],
    )
    pairs = candidates.filter(col("second") > rank).withColumn(
        "key", xxhash64("key", "second.item")
    )
    # Duplicate sets also get a set-specific join key, so they match regardless of sampling.
    duplicates = prefix_entries.filter(col("copies") > 1).withColumn(
        "key", xxhash64("key", "copies", "set_id")
    )
    columns = [*SET_COLUMNS, "weight", "remaining", "key"]
    return pairs.select(columns).union(duplicates.select(columns))

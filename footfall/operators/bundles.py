"""Frequent itemset mining over customer holdings, and association rules for cross-selling.

Itemsets grow by one product per iteration (Agrawal and Srikant, 1994; Zaki, 2000). Candidates come from joining
a customer's itemsets that differ only in their last product. Products are ordered by ascending support, so a
popular product comes last in its itemsets and is never a prefix shared by many.

A customer with n products generates O(n^2) candidates. However, every frequent itemset has a holder outside the
`min_holders - 1` customers with the most products, so candidate generation can skip these *heavy customers*.
Instead, each product carries a bitmask (`giants`) with one bit per heavy customer, and the bits set for all of
a candidate's products are added to its support count.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    bit_count,
    bit_or,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    get,
    posexplode,
    size,
    sort_array,
    struct,
)

from footfall.operators.interest import holdings
from footfall.plans.joins import skew_aware_join, salted_join
from footfall.plans.workspace import materialize, release

MIN_SUPPORT_COUNT = 10

_HEAVY_CUSTOMER_BITS = 63
_ITEMSET_KEYS = ["start", "last"]


def find_frequent_itemsets(
    holdings_df: DataFrame, min_holders: int = MIN_SUPPORT_COUNT
) -> DataFrame:
    """Return `(products, holders)` for each itemset, including singletons, held by at least `min_holders` customers.

    `holdings_df` must be materialized, with one row per `corp_id` and `product_id`. `products` is sorted.
    Every subset of a frequent itemset is also frequent, so an itemset of n products yields O(2^n) rows.
    """
    if min_holders < 1:
        raise ValueError(f"min_holders must be at least 1, not {min_holders}")
    is_frequent = col("holders") >= min_holders
    frequent_items = materialize(
        holdings_df.groupBy("product_id")
        .agg(count("*").alias("holders"))
        .filter(is_frequent)
    )
    itemsets_by_size = [
        frequent_items.select(array("product_id").alias("products"), "holders")
    ]
    customer_itemsets = _build_singleton_itemsets(
        skew_aware_join(holdings_df, frequent_items, ["product_id"]),
        min(min_holders - 1, _HEAVY_CUSTOMER_BITS),
    )
    while True:
        candidates = _generate_candidate_itemsets(customer_itemsets)
        support_count = (count("*") + bit_count(F.max("giants"))).alias("holders")
        frequent_itemsets = materialize(
            candidates.groupBy(_ITEMSET_KEYS).agg(support_count).filter(is_frequent)
        )
        if frequent_itemsets.isEmpty():
            release(customer_itemsets, frequent_itemsets)
            return reduce(DataFrame.union, itemsets_by_size)
        itemsets_by_size.append(
            frequent_itemsets.select(
                sort_array(array_append("start", col("last"))), "holders"
            )
        )
        previous_itemsets = customer_itemsets
        customer_itemsets = materialize(
            skew_aware_join(candidates, frequent_itemsets, _ITEMSET_KEYS, "left_semi")
        )
        release(previous_itemsets)


def association_rules(
    interest: DataFrame,
    min_holders: int = MIN_SUPPORT_COUNT,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Return the association rules that meet `min_confidence`, as `(if_held, product_id, holders, confidence, lift)`.

    Each product of each multi-product frequent itemset is tried as the consequent. `holders` is the support
    count of the whole itemset, and `confidence` divides it by that of the antecedent `if_held`. `lift` is the
    confidence divided by the product's support among all customers with any holdings.
    """
    holdings_df = materialize(holdings(interest).select("corp_id", "product_id"))
    n_customers = holdings_df.select("corp_id").distinct().count()
    itemsets = find_frequent_itemsets(holdings_df, min_holders)
    itemset_size = size("products")
    release(holdings_df)
    rules = itemsets.filter(itemset_size > 1).withColumn(
        "product_id", explode("products")
    )
    rules = rules.withColumn("if_held", array_remove("products", col("product_id")))
    confidence = col("holders") / col("prospects")
    confident_rules = skew_aware_join(
        rules, itemsets.toDF("if_held", "prospects"), ["if_held"]
    ).filter(confidence >= min_confidence)
    product_support = itemsets.filter(itemset_size == 1).select(
        get("products", 0), col("holders") / n_customers
    )
    return skew_aware_join(
        confident_rules, product_support.toDF("product_id", "share"), ["product_id"]
    ).select(
        "if_held",
        "product_id",
        "holders",
        confidence.alias("confidence"),
        (confidence / col("share")).alias("lift"),
    )


def _build_singleton_itemsets(
    holdings_df: DataFrame, n_heavy_customers: int
) -> DataFrame:
    """Build singleton itemsets for non-heavy customers. An itemset is stored as a prefix `start` plus a `last` item."""
    basket_sizes = materialize(
        holdings_df.groupBy("corp_id").agg(count("*").alias("breadth"))
    )
    largest_baskets = basket_sizes.orderBy(desc("breadth"), "corp_id").limit(
        n_heavy_customers
    )
    heavy_customer_ids = largest_baskets.agg(collect_list("corp_id").alias("ids"))
    heavy_customers = materialize(
        heavy_customer_ids.select(posexplode("ids").alias("bit", "corp_id"))
    )
    bitmask = bit_or(expr("shiftleft(1L, bit)")).alias("giants")
    product_bitmasks = (
        skew_aware_join(holdings_df, heavy_customers, ["corp_id"])
        .groupBy("product_id")
        .agg(bitmask)
    )
    non_heavy_holdings = skew_aware_join(
        skew_aware_join(holdings_df, heavy_customers, ["corp_id"], "left_anti"),
        basket_sizes,
        ["corp_id"],
    )
    with_bitmasks = skew_aware_join(
        non_heavy_holdings, product_bitmasks, ["product_id"], "left"
    ).fillna(0, "giants")
    prefix = F.slice(array("product_id"), 1, 0).alias("start")
    last_item = col("product_id").alias("last")
    return materialize(
        with_bitmasks.select(
            "corp_id",
            "breadth",
            prefix,
            last_item,
            col("holders").alias("popularity"),
            "giants",
        )
    )


def _generate_candidate_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend each customer's itemsets by one product. The self-join is salted to spread large baskets across tasks."""
    rarer_itemsets = itemsets.withColumnsRenamed(
        {name: f"rarer_{name}" for name in ("last", "popularity", "giants")}
    )
    pairs = salted_join(
        rarer_itemsets, itemsets, ["corp_id", "start"], "breadth", col("rarer_last")
    )
    ordered_pairs = pairs.filter(
        struct("rarer_popularity", "rarer_last") < struct("popularity", "last")
    )
    prefix = array_append("start", col("rarer_last"))
    bitmask = col("giants").bitwiseAND(col("rarer_giants"))
    return ordered_pairs.withColumns({"start": prefix, "giants": bitmask}).select(
        itemsets.columns
    )

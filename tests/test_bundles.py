"""Test frequent itemset mining against brute-force subset counts."""

import random
from collections import Counter
from itertools import combinations

import pytest

from footfall.operators.bundles import association_rules, find_frequent_itemsets
from footfall.operators.interest import INTEREST_SCHEMA
from tests.support import assert_rows_equal, rows, table

HOLDINGS_SCHEMA = "corp_id string, product_id string"


@pytest.mark.parametrize("min_holders, most_products", [(1, 3), (4, 7)])
def test_frequent_itemsets_match_brute_force_counts(spark, min_holders, most_products):
    rng = random.Random(0)
    baskets = [
        sorted(rng.sample("abcdefgHé", rng.randint(1, most_products)))
        for _ in range(25)
    ]
    counts = Counter(
        subset
        for basket in baskets
        for size in range(1, 8)
        for subset in combinations(basket, size)
    )
    holdings_df = table(
        spark,
        HOLDINGS_SCHEMA,
        [(str(n), product) for n, basket in enumerate(baskets) for product in basket],
    )
    assert_rows_equal(
        find_frequent_itemsets(holdings_df, min_holders),
        [entry for entry in counts.items() if entry[1] >= min_holders],
    )


def test_customers_with_all_products_count_toward_support_without_pair_explosion(spark):
    products_df = spark.range(60_000).selectExpr(
        "id", "cast(id AS string) AS product_id"
    )
    holdings_df = products_df.selectExpr(
        "explode(array('robot', 'crawler', cast(id div 2 AS string))) AS corp_id",
        "product_id",
    )
    grouped_itemsets = (
        find_frequent_itemsets(holdings_df, 3)
        .selectExpr("size(products) AS size", "holders")
        .groupBy("size", "holders")
    )
    assert rows(grouped_itemsets.count()) == [(1, 3, 60_000), (2, 3, 30_000)]


def test_association_rules_are_empty_without_valid_holdings(spark):
    assert (
        rows(
            association_rules(
                table(spark, INTEREST_SCHEMA, [("1", "a", 0), (None, "a", 5)])
            )
        )
        == []
    )

"""Tests for similarity joins and connected components, checked against worked examples and brute-force results."""

import math
import random
from collections import Counter
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    size,
    spark_partition_id,
    when,
)

from footfall.operators import names, recommend, similarity
from footfall.operators.approx_similarity import find_approx_matching_sets
from footfall.operators.graph import (
    ConvergenceError,
    connected_components,
    build_connectivity_edges,
)
from footfall.operators.interest import INTEREST_SCHEMA
from footfall.operators.products import (
    product_walk_rank,
    product_weights,
    similar_products,
)
from footfall.operators.set_index import index_sets
from footfall.operators.similarity import (
    dice_within,
    jaccard_within,
    get_prefix_entries,
    find_matching_sets,
    expand_to_record_pairs,
)
from footfall.session import settings
from tests import brute_force
from tests.support import assert_rows_equal, rows, table

NAME_SCHEMA = "id bigint, name string"


def generate_bags(seed: int, count: int) -> dict[int, list[str]]:
    """Generate token bags with skewed sizes and token frequencies, repeated tokens, duplicates and near-duplicates."""
    rng = random.Random(seed)
    tokens = [f"w{rank}" for rank in range(1, 300)]
    zipf_weights = [1 / rank for rank in range(1, 300)]
    bags = {}
    for key in range(count):
        base = rng.choice(list(bags.values())) if bags and rng.random() < 0.4 else []
        num_extra = (
            rng.randint(0, 2) if base else rng.choice([0, 1, 2, 3, 3, 4, 5, 8, 40])
        )
        bags[key] = base[rng.randint(0, 1) :] + rng.choices(
            tokens, zipf_weights, k=num_extra
        )
    return bags


def build_index(spark, bags: dict, weighted: bool, by_item: bool = True, **options):
    names_df = table(
        spark, NAME_SCHEMA, [(key, " ".join(bag)) for key, bag in bags.items()]
    )
    vocabulary = names.token_weights(names_df, "name")
    if not weighted:
        vocabulary = vocabulary.withColumn("weight", lit(1.0))
    if by_item:
        return index_sets(
            names.build_weighted_name_items(names_df, "id", "name", vocabulary),
            **options,
        )
    return names.index_names(names_df, "id", "name", vocabulary, **options)


def make_weight_fn(bags: dict, weighted: bool):
    freq = Counter(token for bag in bags.values() for token in bag)
    return lambda token: 1 / (math.log(freq[token]) + 1) if weighted else 1.0


@pytest.mark.parametrize("weighted", [False, True])
def test_similarity_join_matches_brute_force_with_small_chunks(spark, weighted):
    bags = generate_bags(seed=3, count=600)
    index = build_index(spark, bags, weighted, chunk_items=3)
    cases = [(dice_within, brute_force.dice, threshold) for threshold in (0, 0.5, 0.8)]
    for rule, distance_fn, threshold in [
        *cases,
        (jaccard_within, brute_force.jaccard, 0.6),
    ]:
        expected = brute_force.all_pairs(
            bags, make_weight_fn(bags, weighted), distance_fn, threshold
        )
        assert_rows_equal(
            expand_to_record_pairs(
                index, find_matching_sets(index, rule(threshold)), "distance"
            ),
            expected,
        )


def test_index_names_matches_brute_force_with_small_chunks(spark):
    bags = generate_bags(seed=4, count=400)
    index = build_index(spark, bags, weighted=True, by_item=False, chunk_items=3)
    expected = brute_force.all_pairs(
        bags, make_weight_fn(bags, True), brute_force.dice, 0.5
    )
    assert_rows_equal(
        expand_to_record_pairs(
            index, find_matching_sets(index, dice_within(0.5)), "distance"
        ),
        expected,
    )


def test_large_sets_match_when_sharing_only_their_most_frequent_half(spark):
    common = [f"c{i}" for i in range(300)]
    bags = {
        key: common[:num_shared] + [f"own{key}-{i}" for i in range(300)]
        for key, num_shared in enumerate([300, 300, 299])
    }
    index = build_index(spark, bags, weighted=False)
    assert rows(
        expand_to_record_pairs(
            index, find_matching_sets(index, dice_within(0.5)), "distance"
        )
    ) == [(0, 1, 0.5)]


@pytest.mark.parametrize("weighted", [False, True])
def test_approx_join_has_high_recall(spark, weighted):
    rule, distance_fn = (
        (dice_within, brute_force.dice)
        if weighted
        else (jaccard_within, brute_force.jaccard)
    )
    bags = generate_bags(seed=4, count=600)
    index = build_index(spark, bags, weighted, chunk_items=8)
    actual = set(
        rows(expand_to_record_pairs(index, find_approx_matching_sets(index, rule(0.5))))
    )
    exact = brute_force.all_pairs(
        bags, make_weight_fn(bags, weighted), distance_fn, 0.5
    )
    assert (
        {(a, b) for a, b, d in exact if d <= 0.2}
        <= actual
        <= {(a, b) for a, b, _ in exact}
    )
    assert len(actual) >= 0.95 * len(exact)


def test_approx_join_finds_identical_sets_at_low_sampling_rate(spark):
    index = build_index(
        spark,
        {key: [f"w{key // 2 + i}" for i in range(12)] for key in range(40)},
        weighted=True,
    )
    matches = find_approx_matching_sets(index, dice_within(0.5), miss_rate=0.999)
    assert rows(expand_to_record_pairs(index, matches.filter("distance = 0"))) == [
        (key, key + 1) for key in range(0, 40, 2)
    ]


def test_token_in_every_name_is_excluded_from_prefixes_even_for_large_sets(spark):
    bags = {key: [f"a{key}", f"b{key}", "LTD"] for key in range(300)}
    bags[300] = [f"a{key}" for key in range(3000)] + ["LTD"]
    index = build_index(spark, bags, weighted=True)
    assert (
        get_prefix_entries(index, dice_within(0.5)).agg(F.max("popularity")).first()[0]
        == 2
    )
    assert index.chunks.agg(F.max(size("entries"))).first()[0] < 100


def test_customer_with_every_product_does_not_cause_pair_explosion(spark):
    products = spark.range(100_000).select(col("id").cast("string").alias("product_id"))
    customer_ids = array(
        lit("robot"), when(col("product_id") == "1", "0").otherwise(col("product_id"))
    )
    interest = products.select(
        explode(customer_ids).alias("corp_id"), "product_id", lit(1).alias("score")
    )
    assert rows(similar_products(interest)) == [("0", "1", 2, 0.0)]


def test_resolves_large_duplicate_group_without_pair_explosion(spark):
    duplicates = spark.range(100_000).select(
        col("id").alias("name_id"), lit("KAR ORE LTD").alias("company_name")
    )
    names_df = duplicates.union(
        table(spark, NAME_SCHEMA, [(-1, "KAR ORE"), (-2, "TOX")])
    )
    clusters = (
        names.name_clusters(names_df)
        .groupBy("cluster_id", "members", "main_name")
        .count()
    )
    assert rows(clusters) == [(-2, 1, "TOX", 1), (-1, 100_001, "KAR ORE LTD", 100_001)]
    leads = table(
        spark, "lead_id bigint, lead_name string", [(1, "LTD ORE KAR"), (2, None)]
    )
    assert rows(names.lead_best_match(leads, names_df)) == [
        (1, 0, 0.0, 100_001),
        (2, None, None, 0),
    ]


def test_resolves_large_near_duplicate_group_without_pair_explosion(spark):
    base_name = " ".join(f"w{i}" for i in range(16))
    variants = spark.range(20_000).selectExpr(
        "id AS name_id", f"concat('{base_name} branch', id) AS company_name"
    )
    names_df = variants.union(
        table(spark, NAME_SCHEMA, [(-1, "branch7 w1 w2"), (-2, "w1 w2")])
    )
    clusters = names.name_clusters(names_df).groupBy("cluster_id", "members").count()
    assert rows(clusters) == [(-2, 1, 1), (-1, 20_001, 20_001)]


def test_skipping_within_group_pairs_preserves_cross_group_matches(spark):
    bags = generate_bags(seed=5, count=400)
    index = build_index(spark, bags, weighted=True, by_item=False, chunk_items=3)
    groups = index.members.filter("id = set_id AND id % 3 > 0").selectExpr(
        "set_id", "id % 3 AS group"
    )
    with mock.patch.object(similarity, "LANE_ROWS", 4):
        cross_group_matches = similarity.find_cross_group_matches(
            index, dice_within(0.5), groups
        ).select("set_id_a", "set_id_b")
        edges = rows(build_connectivity_edges(index, dice_within(0.5)))
    sets = {set_id: bags[set_id] for (set_id,) in rows(index.members.select("set_id"))}
    exact = {
        (a, b)
        for a, b, _ in brute_force.all_pairs(
            sets, make_weight_fn(bags, True), brute_force.dice, 0.5
        )
    }
    actual = {
        (min(pair), max(pair))
        for pair in rows(cross_group_matches)
        if pair[0] != pair[1]
    }
    assert {(a, b) for a, b in exact if a % 3 != b % 3 or a % 3 == 0} <= actual < exact
    assert brute_force.components(sets, edges) == brute_force.components(sets, exact)


@pytest.mark.parametrize("registered", [[], [(-1, "HOT")]], ids=["unknown", "rare"])
def test_hot_token_in_leads_is_dropped_or_salted(spark, registered):
    ids = spark.range(9000)
    names_df = ids.selectExpr(
        "id AS name_id", "concat('a', id, ' b', id) AS company_name"
    )
    leads = ids.selectExpr(
        "id AS lead_id",
        "concat(if(id % 3 = 0, 'HOT', concat('a', id)), ' b', id) AS lead_name",
    )
    with mock.patch.object(
        similarity, "salted_join", wraps=similarity.salted_join
    ) as join_spy:
        matches = names.lead_best_match(
            leads, names_df.union(table(spark, NAME_SCHEMA, registered))
        )
    expected_hot_row = (False, 2, 3000) if registered else (True, 1, 3000)
    by_outcome = (
        matches.groupBy(col("name_id") == col("lead_id"), "matches", "distance")
        .count()
        .drop("distance")
    )
    assert_rows_equal(by_outcome, [expected_hot_row, (True, 1, 6000)])
    for left, right, keys, size_col, *salts in (
        call.args for call in join_spy.call_args_list
    ):
        for side, salt in zip((left, right), salts):
            duplicate_key_counts = (
                side.groupBy(*keys, size_col, salt.isNotNull())
                .count()
                .filter("count > 1")
                .drop(*keys)
            )
            assert set(rows(duplicate_key_counts)) <= (
                {(3000, True, 3000)} if registered else set()
            )


def test_pair_generation_for_large_duplicate_group_is_distributed_across_tasks(spark):
    duplicates = spark.range(2000).select("id", lit("KAR ORE").alias("name"))
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        pairs = names.dice_join(duplicates, "id", "name")
        sizes = [
            row[1] for row in pairs.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(sizes) == 2000 * 1999 // 2 and max(sizes) < sum(sizes) / 4


@pytest.mark.parametrize(
    "join, distances",
    [
        (names.jaccard_join, (0.75, 0.666667, 0.666667)),
        (names.dice_join, (0.6, 0.5, 0.5)),
        (names.weighted_dice_join, (0.686829, 0.573847, 0.5)),
    ],
)
def test_name_distances_match_worked_example(spark, join, distances):
    names_df = table(
        spark,
        NAME_SCHEMA,
        enumerate(
            ["KAR MINING", "KAR TIMBER EXPORT", "TOX MINING", "a a", "a a"], start=1
        ),
    )
    pairs = join(names_df, "id", "name", 0.9).select(
        "id_a", "id_b", F.round("distance", 6)
    )
    assert rows(pairs) == [
        (*pair, distance) for pair, distance in zip([(1, 2), (1, 3), (4, 5)], distances)
    ]


def test_custom_weights_override_frequency_weights(spark):
    names_df = table(spark, NAME_SCHEMA, [(1, "KAR ORE"), (2, "KAR OAK")])
    weights = table(spark, "token string, weight double", [("KAR", 3.0)])
    assert rows(names.weighted_dice_join(names_df, "id", "name", weights=weights)) == [
        (1, 2, 0.25)
    ]


def test_token_overlap_join_matches_on_single_shared_token(spark):
    names_df = table(
        spark,
        "key string, name string",
        [("x", "A B B"), ("y", "B  A"), ("z", "B C"), ("w", "b")],
    )
    expected = [("x", "y", ("A", "B"), 2), ("x", "z", ("B",), 1), ("y", "z", ("B",), 1)]
    assert rows(names.token_overlap_join(names_df, "key", "name")) == expected


@pytest.mark.parametrize(
    "join, limit",
    [(names.dice_join, 1), (names.jaccard_join, -0.1), (names.token_overlap_join, 0)],
)
def test_rejects_thresholds_that_match_all_or_no_pairs(spark, join, limit):
    with pytest.raises(ValueError):
        join(table(spark, NAME_SCHEMA, []), "id", "name", limit)


def test_recommendations_match_worked_example(spark):
    scores = {
        "1": dict(a=5, b=5),
        "2": dict(a=5, b=1, c=1),
        "3": dict(a=10, d=1),
        "4": dict(e=1),
        "5": dict(a=1, b=1),
    }
    interest_rows = [
        (customer, product, score)
        for customer, product_scores in scores.items()
        for product, score in product_scores.items()
    ]
    interest = table(
        spark,
        INTEREST_SCHEMA,
        [*interest_rows, ("1", "c", 4), ("1", "c", -4), (None, "a", 9)],
    )
    weights = product_weights(interest).withColumn("weight", F.round("weight", 6))
    assert rows(weights) == [
        ("a", 21, 0.247248),
        ("b", 7, 0.339454),
        ("c", 1, 1.0),
        ("d", 1, 1.0),
        ("e", 1, 1.0),
    ]
    recommendations = recommend.recommend_products(interest).withColumn(
        "distance", F.round("distance", 6)
    )
    assert rows(recommendations) == [
        ("1", "2", 0.460108, ("c",)),
        ("5", "2", 0.460108, ("c",)),
    ]
    assert_rows_equal(
        product_walk_rank(interest, steps=3).drop("holders"),
        brute_force.walk_rank(interest_rows, 3).items(),
    )


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    edges = (
        [(i, i + 1) for i in range(200)]
        + [(1000, leaf) for leaf in range(1001, 1300)]
        + [(5000, 5000), (1, 0)]
    )
    components = connected_components(table(spark, "a bigint, b bigint", edges))
    component_stats = (
        components.groupBy("component")
        .agg(F.min("node"), F.max("node"), F.count("*"))
        .drop("component")
    )
    assert rows(component_stats) == [(0, 200, 201), (1000, 1299, 300), (5000, 5000, 1)]


def test_connected_components_raises_when_not_converged(spark):
    with pytest.raises(ConvergenceError):
        connected_components(
            spark.range(200, numPartitions=8).select("id", col("id") + 1), max_steps=1
        )


@pytest.mark.parametrize("chunk_items", [3, 64])
def test_find_matches_with_differences_matches_brute_force(spark, chunk_items):
    bags = generate_bags(seed=3, count=600)
    index = build_index(spark, bags, weighted=True, chunk_items=chunk_items)
    matches = similarity.find_matches_with_differences(index, dice_within(0.5))
    expected = brute_force.all_pairs(
        bags, make_weight_fn(bags, True), brute_force.dice, 0.5
    )
    assert_rows_equal(expand_to_record_pairs(index, matches, "distance"), expected)
    for match in matches.filter("n_chunks_a = 1 AND n_chunks_b = 1").collect():
        a = set(bags[match.set_id_a])
        b = set(bags[match.set_id_b])
        assert (sorted(match.only_a), sorted(match.only_b)) == (
            sorted(a - b),
            sorted(b - a),
        )


def test_suggestions_use_per_pair_lookup_only_for_customers_with_many_products(spark):
    products_by_customer = {
        "a": range(4),
        "b": range(1, 5),
        "y": range(100, 200),
        "z": range(101, 201),
    }
    interest = table(
        spark,
        INTEREST_SCHEMA,
        [
            (customer, str(item), 1)
            for customer, items in products_by_customer.items()
            for item in items
        ],
    )
    with mock.patch.object(
        similarity, "slice_pairs", wraps=similarity.slice_pairs
    ) as slice_pairs_spy:
        suggestions = recommend.suggested_products(interest)
    assert rows(suggestions.drop("strength")) == [
        ("a", "4", 1),
        ("b", "0", 1),
        ("y", "200", 1),
        ("z", "100", 1),
    ]
    assert [
        sorted(pair)
        for pair in rows(
            slice_pairs_spy.call_args.args[0].select("set_id_a", "set_id_b")
        )
    ] == [["y", "z"]]

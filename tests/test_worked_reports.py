"""Report tests using small inputs with hand-computed expected results."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest

from footfall.operators import (
    engagement,
    inactivity,
    interest,
    names,
    recommend,
    requests,
    robots,
    traffic,
)
from footfall.operators import search as keywords
from footfall.sources.access_log import LINE_SCHEMA, summarize_log_files
from footfall.sources.dataset import TABLE_SCHEMAS
from tests.support import (
    assert_rows_equal,
    click,
    make_line_rows,
    make_log_line,
    create_requests_df,
    rows,
    search,
    table,
)


def march_datetime(day: int, hour: int = 12) -> datetime:
    """Return a datetime in March 2024. Mondays fall on the 4th, 11th, 18th and 25th."""
    return datetime(2024, 3, day, hour)


def test_requests_are_classified_by_customer_and_arguments(spark):
    requests_df = create_requests_df(
        spark,
        [
            make_log_line(7, args="[1]"),
            make_log_line(7, args="[]"),
            make_log_line("", args="[1]"),
            make_log_line("null"),
            make_log_line("x7"),
        ],
    )
    expected_shapes = [
        "identified_args",
        "identified_no_args",
        "anonymous_args",
        "anonymous_no_args",
        "other",
    ]
    assert_rows_equal(
        requests.classify_requests(requests_df).select("line_no", "shape"),
        enumerate(expected_shapes, start=2),
    )


def test_files_are_counted_with_and_without_requests(spark):
    lines_df = table(
        spark,
        LINE_SCHEMA,
        make_line_rows("a", [make_log_line()])
        + make_line_rows("b", [])
        + make_line_rows("c", ["junk"]),
    )
    log_files_df = table(
        spark,
        TABLE_SCHEMAS["log_files"],
        [("a", march_datetime(1)), ("empty", march_datetime(1))],
    )
    assert rows(summarize_log_files(lines_df, log_files_df)) == [(3, 2, 1)]


def test_rollup_counts_distinct_customers_at_each_level(spark):
    requests_df = create_requests_df(
        spark,
        [
            make_log_line(1, march_datetime(4), "/a"),
            make_log_line(1, "?", "/a"),
            make_log_line(2, march_datetime(4), "/b"),
            make_log_line("", march_datetime(4), "/b"),
        ],
    )
    expected = [
        ("all", None, None, None, 4, 1, 2),
        ("app", "/shop", None, None, 4, 1, 2),
        ("path", "/shop", "/a", None, 2, 0, 1),
        ("path", "/shop", "/b", None, 2, 1, 1),
        ("day", "/shop", "/a", None, 1, 0, 1),
        ("day", "/shop", "/a", date(2024, 3, 4), 1, 0, 1),
        ("day", "/shop", "/b", date(2024, 3, 4), 2, 1, 1),
    ]
    assert_rows_equal(traffic.traffic_rollup(requests_df), expected)


def test_spike_requires_full_week_of_history_ten_hits_and_twice_baseline(spark):
    daily_hits_by_hour = {
        8: [5] * 7 + [10],
        9: [6] * 7 + [11],
        10: [1] * 7 + [9],
        11: [1, 1, 0, 1, 1, 1, 1, 50],
    }
    log_lines = [
        make_log_line(1, march_datetime(day, hour))
        for hour in daily_hits_by_hour
        for day, hits in enumerate(daily_hits_by_hour[hour], 1)
        for _ in range(hits)
    ]
    assert rows(traffic.traffic_spikes(create_requests_df(spark, log_lines))) == [
        ("/shop", march_datetime(8, 8), 10, 5.0)
    ]


def test_audience_overlap_counts_only_identified_customers(spark):
    customers_by_app = {"/a": [1, 1, 2, 3, ""], "/b": [2, 3, 4], "/c": [5, ""]}
    requests_df = create_requests_df(
        spark,
        [
            make_log_line(customer, app=app)
            for app in customers_by_app
            for customer in customers_by_app[app]
        ],
    )
    assert rows(traffic.app_audience_overlap(requests_df)) == [
        ("/a", "/b", 3, 3, 2, 0.5)
    ]


def test_audience_overlap_emits_each_pair_once_for_customer_with_many_apps(spark):
    overlaps_df = traffic.app_audience_overlap(
        create_requests_df(
            spark, [make_log_line(1, app=f"/{app}") for app in range(600)]
        )
    )
    assert rows(overlaps_df.groupBy("shared").count()) == [(1, 600 * 599 // 2)]


def test_inactivity_sweep_applies_all_threshold_combinations(spark):
    requests_df = create_requests_df(
        spark,
        [make_log_line(1, march_datetime(4))] * 4
        + [make_log_line(2, march_datetime(4))] * 3
        + [
            make_log_line(2, march_datetime(4, 13)),
            make_log_line(3, march_datetime(4)),
        ],
    )
    sweep_df = inactivity.inactivity_threshold_sweep(
        requests_df, 2, (0, 2), (3,), (4, 5)
    ).drop("app", "multi_hour_peak")
    assert_rows_equal(
        sweep_df,
        [
            (0, 4, 3, 0, 1, 1 / 3),
            (0, 5, 3, 0, 2, 2 / 3),
            (2, 4, 3, 1, 0, 1 / 3),
            (2, 5, 3, 1, 1, 2 / 3),
        ],
    )


def test_week_without_requests_transitions_to_absent_and_back(spark):
    requests_df = create_requests_df(
        spark,
        [make_log_line(1, march_datetime(4))] * 21
        + [
            make_log_line(1, march_datetime(11)),
            make_log_line(2, march_datetime(10)),
            make_log_line(2, march_datetime(18)),
        ],
    )
    expected_changes = [
        (4, "absent", "active"),
        (4, "absent", "low_volume"),
        (11, "active", "low_volume"),
        (11, "low_volume", "absent"),
        (18, "absent", "low_volume"),
        (18, "low_volume", "absent"),
        (25, "low_volume", "absent"),
    ]
    assert_rows_equal(
        inactivity.weekly_status_changes(requests_df),
        [
            ("/shop", march_datetime(day).date(), *transition, 1)
            for day, *transition in expected_changes
        ],
    )


def test_rolling_active_customers_and_retention_cohorts_over_three_weeks(spark):
    days_by_customer = {1: [4, 4, 5, 18], 2: [10, 11], 3: [12]}
    requests_df = create_requests_df(
        spark,
        [
            make_log_line(customer, march_datetime(day))
            for customer in days_by_customer
            for day in days_by_customer[customer]
        ],
    )
    expected_counts = {
        4: (1, 1, 1),
        5: (1, 1, 0),
        10: (1, 2, 1),
        11: (1, 2, 0),
        12: (1, 2, 1),
        18: (1, 2, 0),
    }
    assert_rows_equal(
        engagement.rolling_active_customers(requests_df),
        [
            ("/shop", march_datetime(day).date(), *counts)
            for day, counts in expected_counts.items()
        ],
    )
    expected_cohorts = [(4, 0, 2, 1.0), (4, 1, 1, 0.5), (4, 2, 1, 0.5), (11, 0, 1, 1.0)]
    assert_rows_equal(
        engagement.retention_cohorts(requests_df),
        [
            ("/shop", march_datetime(day).date(), *rest)
            for day, *rest in expected_cohorts
        ],
    )


def test_keywords_are_ranked_by_recency_score_per_prefix_and_group(spark):
    log_lines = [
        search(1, "ab", march_datetime(4, 8)),
        search(2, "ab", march_datetime(4, 8)),
        search(1, "ac", march_datetime(4, 11)),
    ]
    searches_df = requests.search_events(
        create_requests_df(
            spark, [*log_lines, search(1, "a", march_datetime(4, 10), group=9)]
        )
    )
    expected_by_prefix = [
        ("a", 1, "ac", 1.0),
        ("a", 2, "a", 0.5),
        ("ab", 1, "ab", 0.5),
        ("ac", 1, "ac", 1.0),
    ]
    assert_rows_equal(
        keywords.typeahead_suggestions(searches_df, march_datetime(4), k=2),
        expected_by_prefix,
    )
    expected_by_group = [
        ("7", 1, "ac", 1.0, 1),
        ("7", 2, "ab", 0.5, 2),
        ("9", 1, "a", 0.5, 1),
    ]
    assert_rows_equal(
        keywords.group_hot_keywords(searches_df, march_datetime(4)), expected_by_group
    )


def test_keyword_trends_at_three_times_baseline_rate(spark):
    days_by_keyword = {
        "new": [27, 29, 5],
        "rising": [28, 28, 6, 10, 26],
        "steady": [28, 28, 7, 8, 9, 10],
        "once": [29, 30],
    }
    searches_df = requests.search_events(
        create_requests_df(
            spark,
            [
                search(1, keyword, march_datetime(day))
                for keyword in days_by_keyword
                for day in days_by_keyword[keyword]
            ],
        )
    )
    assert_rows_equal(
        keywords.trending_keywords(searches_df, march_datetime(30, 0)),
        [("new", 2, 0, 14.0), ("rising", 2, 3, 3.5)],
    )


def test_subscription_and_category_reports_aggregate_clicks(spark):
    log_lines = [click(1, "a,b", march_datetime(day)) for day in (4, 5, 6)] + [
        click(1, "b", march_datetime(6)),
        click(2, "a,x", march_datetime(4)),
    ]
    requests_df = create_requests_df(spark, log_lines)
    subscriptions_df = table(
        spark, TABLE_SCHEMAS["product_subscriptions"], ["1a7", "1a8", "3a7", "3c7"]
    )
    expected_usage = [
        ("a", 2, 1, 3, 1),
        ("b", 0, 0, 0, 4),
        ("c", 1, 1, 0, 0),
        ("x", 0, 0, 0, 1),
    ]
    assert_rows_equal(
        interest.subscription_usage(requests_df, subscriptions_df), expected_usage
    )
    assert_rows_equal(
        interest.subscription_suggestions(requests_df, subscriptions_df),
        [("1", 1, "b", 3, 4)],
    )
    catalog_df = table(
        spark,
        TABLE_SCHEMAS["product_catalog"],
        [("a", "7", "ash"), ("b", "7", None), ("c", "7", "cork")],
    )
    expected_top_products = [
        (None, 1, "x", None, 1, 1),
        ("7", 1, "a", "ash", 2, 4),
        ("7", 2, "b", None, 1, 4),
    ]
    assert_rows_equal(
        interest.category_top_products(requests_df, catalog_df), expected_top_products
    )


def test_robot_clicks_lower_product_weights(spark):
    requests_df = create_requests_df(spark, [click(1, "a,a,a,b"), click(2, "a,c")])
    robot_flags_df = table(
        spark, "corp_id string, is_robot boolean", [("1", True), ("2", False)]
    )
    expected = [
        ("a", 4, 3, 1 / (math.log(20) + 1), 1 / (math.log(5) + 1)),
        ("b", 1, 1, 1 / (math.log(5) + 1), None),
    ]
    assert_rows_equal(
        robots.robot_weight_distortion(requests_df, robot_flags_df), expected
    )


@pytest.fixture
def holdings(spark):
    """Return interest scores that sum to 12 per product, so all products have equal weight.

    Customer 1 is at distance 1/5 from the identical customers 2 and 3, and 1/3 from customer 4.
    """
    products_by_customer = {"1": "ab", "2": "abc", "3": "abc", "4": "abcd", "5": "z"}
    product_occurrences = "".join(products_by_customer.values())
    return table(
        spark,
        interest.INTEREST_SCHEMA,
        [
            (customer, product, 12 // product_occurrences.count(product))
            for customer in products_by_customer
            for product in products_by_customer[customer]
        ],
    )


def test_customer_profile_has_sorted_products_and_total_weight(holdings):
    profile_df = recommend.customer_profiles(holdings).filter("corp_id = '2'")
    assert_rows_equal(
        profile_df, [("2", [("a", 3), ("b", 3), ("c", 4)], 3 / (math.log(12) + 1))]
    )


def test_recommendations_are_ranked_by_summed_neighbour_similarity(holdings):
    expected = [
        ("1", 1, "c", 3, 2 * 4 / 5 + 2 / 3),
        ("1", 2, "d", 1, 2 / 3),
        *[(customer, 1, "d", 1, 6 / 7) for customer in "23"],
    ]
    assert_rows_equal(recommend.ranked_recommendations(holdings), expected)


def test_winback_offers_use_only_active_neighbours(spark, holdings):
    statuses = [
        ("1", "low_volume"),
        ("2", "active"),
        ("2", "low_volume"),
        ("3", "no_active_day"),
        ("4", "active"),
    ]
    offers_df = recommend.winback_offers(
        holdings, table(spark, "corp_id string, status string", statuses)
    )
    assert rows(offers_df) == [("1", 1, "c", 2), ("1", 2, "d", 1), ("3", 1, "d", 1)]


def test_groups_are_recommended_from_neighbour_searches(spark, holdings):
    search_counts = [("1", "g", 1), ("2", "g", 2), ("2", "h", 9), ("5", "far", 1)]
    search_counts_df = table(
        spark, "corp_id string, group_id string, searches long", search_counts
    )
    expected_for_non_searchers = [
        (customer, *entry)
        for customer in "34"
        for entry in [(1, "g", 2, 3), (2, "h", 1, 9)]
    ]
    assert_rows_equal(
        recommend.recommend_groups(holdings, search_counts_df),
        [("1", 1, "h", 1, 9), *expected_for_non_searchers],
    )


def test_recommendation_backtest_counts_hits_per_distance_threshold(spark):
    # Before the cutoff, the distance between the two customers is 0.24.
    requests_df = create_requests_df(
        spark,
        [
            click(1, "a,b", march_datetime(4)),
            click(2, "a,b,c", march_datetime(4)),
            click(1, "a,c,x", march_datetime(9)),
        ],
    )
    strict, lenient = thresholds = Decimal("0.2"), Decimal("0.3")
    backtest_df = recommend.recommendation_backtest(
        requests.product_click_events(requests_df), march_datetime(8), thresholds
    )
    assert rows(backtest_df) == [
        (strict, 0, 2, 0, None, 0.0),
        (lenient, 1, 2, 1, 1.0, 0.5),
    ]


def test_typeahead_backtest_evaluates_recency_and_count_scoring_on_holdout_only(spark):
    train_lines = [
        *[search(1, "ax", march_datetime(4))] * 3,
        search(1, "abc", march_datetime(20)),
    ]
    holdout_lines = [
        *[search(2, "abc", march_datetime(21))] * 2,
        search(2, "ax", march_datetime(21)),
        *[search(2, "a", march_datetime(21))] * 5,
    ]
    searches_df = requests.search_events(
        create_requests_df(spark, [*train_lines, *holdout_lines, search(2, "ax", "?")])
    )
    shared_metrics = [(2, 3, 3, 1.0), (3, 2, 2, 1.0), (4, 0, 0, None), (5, 0, 0, None)]
    expected = [("recency", 1, 8, 3, 2.5 / 8), ("count", 1, 8, 3, 2 / 8)]
    expected += [
        (scoring, *row) for scoring in ("recency", "count") for row in shared_metrics
    ]
    assert_rows_equal(
        keywords.typeahead_backtest(searches_df, march_datetime(20)), expected
    )
    assert_rows_equal(
        keywords.typeahead_backtest(searches_df.limit(0), march_datetime(20)),
        [(*row[:2], 0, 0, None) for row in expected],
    )


def test_prefix_retains_cumulative_score_outside_top_k(spark):
    deliveries_df = table(
        spark,
        TABLE_SCHEMAS["log_files"],
        [
            ("z", march_datetime(1)),
            ("b", march_datetime(2)),
            ("c", march_datetime(2)),
            ("a", march_datetime(3)),
        ],
    )
    score_deltas = [
        ("z", "p", 3.0),
        ("z", "q", 2.0),
        ("z", "r", 1.0),
        ("b", "r", 2.0),
        ("a", "q", 2.0),
        ("other", "s", 9.0),
    ]
    scores_df = table(
        spark, "file_name string, prefix string, score double", score_deltas
    )
    expected = [
        *[("z", 1, "p", 3.0, None), ("z", 2, "q", 2.0, None)],
        *[("b", 1, "p", 3.0, 1), ("b", 2, "r", 3.0, None)],
        *[("c", 1, "p", 3.0, 1), ("c", 2, "r", 3.0, 2)],
        *[("a", 1, "q", 4.0, None), ("a", 2, "p", 3.0, 1)],
    ]
    assert_rows_equal(
        keywords.rank_prefixes_per_delivery(scores_df, deliveries_df, k=2), expected
    )


def test_name_pair_distances_scores_all_input_pairs_without_threshold(spark):
    company_names_df = table(
        spark,
        TABLE_SCHEMAS["company_names"],
        [(1, "A A B"), (2, "A  C"), (3, " "), (4, "a"), (5, "A")],
    )
    pairs_df = table(
        spark,
        "name_id_a long, name_id_b long",
        [(1, 2), (1, 2), (2, 1), (2, 2), (1, 4), (3, 3), (1, 9)],
    )
    weight = 1 / (math.log(4) + 1)
    partial_match = (1, 0.75, 0.6, round(1 - 2 * weight / (3 * weight + 2), 9))
    no_match = (0, 1.0, 1.0, 1.0)
    expected = [
        (1, 2, *partial_match),
        (1, 2, *partial_match),
        (2, 1, *partial_match),
        (2, 2, 2, 0.0, 0.0, 0.0),
    ]
    assert_rows_equal(
        names.name_pair_distances(pairs_df, company_names_df),
        [*expected, (1, 4, *no_match), (3, 3, *no_match), (1, 9, *no_match)],
    )

"""Example-based tests for boundary conditions in the log operators."""

from datetime import datetime

import pytest
from pyspark.sql.functions import array_size, col

from footfall.operators import engagement, inactivity, interest, requests, traffic
from footfall.operators import search as keywords
from footfall.operators.inactivity import ActivityRule
from footfall.sources.dataset import TABLE_SCHEMAS, Dataset
from tests.support import (
    assert_rows_equal,
    category_click,
    click,
    get_executed_plan,
    make_log_line,
    create_requests_df,
    rows,
    search,
    table,
)

AS_OF = datetime(2024, 3, 11)

# Hit counts per customer, keyed by (day, hour).
TIMELINES = {
    "busy": {(4, 8): 2, (6, 10): 6, (6, 11): 2},
    "five in all": {(4, 9): 3, (4, 10): 2},
    "five in a lone hour": {(4, 9): 5, (6, 9): 1},
    "six in a lone hour": {(4, 9): 6},
    "no hour with three": {(4, 9): 2, (4, 10): 2, (4, 11): 2},
    "an hour with three": {(4, 9): 3, (4, 10): 1, (6, 9): 2},
}


@pytest.fixture
def timelines(spark):
    lines = [
        make_log_line(customer, datetime(2024, 3, day, hour, 30 - i))
        for customer, hourly_hits in TIMELINES.items()
        for (day, hour), hits in hourly_hits.items()
        for i in range(hits)
    ]
    return create_requests_df(
        spark,
        [
            *lines,
            make_log_line("five in all", "never"),
            make_log_line("", "2024-03-04 09:00:00"),
        ],
    )


def test_inactivity_rule_at_each_threshold(timelines):
    status_df = inactivity.inactive_customers(timelines, keep_active=True)
    assert rows(status_df.select("corp_id", "status", array_size("timeline"))) == [
        ("an hour with three", "active", None),
        ("busy", "active", None),
        ("five in a lone hour", "no_active_day", 6),
        ("five in all", "low_volume", 5),
        ("no hour with three", "no_active_day", 6),
        ("six in a lone hour", "active", None),
    ]
    assert rows(inactivity.inactive_ratio(status_df)) == [("/shop", 3, 6, 0.5)]


def test_inactivity_thresholds_are_configurable(timelines):
    status_df = inactivity.customer_status(timelines, 2, ActivityRule(2, 2, 5))
    assert rows(status_df.select("status").distinct()) == [("active",)]


def test_direct_clicks_score_five_points_and_subscriptions_inherit_category_clicks(
    spark,
):
    lines = [
        click(11, "2,2,23"),
        click(11, 2, "?"),
        category_click(11, 1),
        category_click(11, 1, "?"),
    ]
    requests_df = create_requests_df(spark, lines)
    subscription_rows = [
        ("11", "2", "1"),
        ("11", "2", "1"),
        ("11", "40", "8"),
        ("11", None, "1"),
        ("12", "2", "1"),
    ]
    subscriptions_df = table(
        spark, TABLE_SCHEMAS["product_subscriptions"], subscription_rows
    )
    activity_df = interest.build_activity(
        interest.click_counts(requests_df), subscriptions_df
    )
    contributions_df = interest.interest_contributions(activity_df)
    assert rows(contributions_df) == [
        ("11", "2", "direct", 15),
        ("11", "2", "inherited", 2),
        ("11", "23", "direct", 5),
    ]
    assert rows(interest.interest_scores(contributions_df)) == [
        ("11", "2", 17),
        ("11", "23", 5),
    ]
    points_df = interest.compute_interest_points(
        interest.click_counts(requests_df), subscriptions_df
    )
    assert rows(points_df) == [("11", "2", 15, 2, 17), ("11", "23", 5, 0, 5)]


def test_request_matching_multiple_patterns_is_counted_once(spark):
    requests_df = create_requests_df(
        spark,
        [
            make_log_line(path="/ab"),
            make_log_line(path="/abc"),
            make_log_line("", "2024-03-10 02:30:00", "/ab"),
        ],
    )
    assert rows(traffic.hits_by_hour(requests_df, ["/a.", "/ab|/x"])) == [
        (2, 1),
        (12, 1),
    ]
    assert rows(traffic.hits_by_hour(requests_df, fold_noon=True)) == [(0, 2), (2, 1)]
    assert rows(
        requests.filter_requests(requests_df, path="/ab", identified=True).select(
            "line_no"
        )
    ) == [(2,)]


def test_search_field_indexes_are_configurable(spark):
    events_df = requests.search_events(
        create_requests_df(spark, [search(9, "ore")]), group_index=20, keyword_index=2
    )
    assert rows(events_df.drop("ts")) == [("9", None, "offer")]


def test_prefix_score_decays_with_age_in_whole_hours(spark):
    lines = [
        search(1, "steels", "2024-03-10 22:00:00"),
        search(1, " st ", "2024-03-10 19:00:01"),
        search(1, "\U0001f600 x", "2024-03-11 00:00:00"),
        search(1, "g", "2024-03-10 02:00:00"),
        search(1, "future", "2024-03-11 00:00:01"),
        search(1, "untimed", "?"),
    ]
    scores_df = keywords.hot_prefixes(
        requests.search_events(create_requests_df(spark, lines)), AS_OF
    )
    expected = {
        "s": 0.75,
        "st": 0.75,
        "ste": 0.5,
        "stee": 0.5,
        "steel": 0.5,
        "g": 1 / 22,
    }
    assert_rows_equal(
        scores_df,
        {
            **expected,
            "\U0001f600": 1.0,
            "\U0001f600 ": 1.0,
            "\U0001f600 x": 1.0,
        }.items(),
    )
    assert rows(keywords.top_prefixes(scores_df, 2, "st")) == [
        ("st", 1, "st", 0.75),
        ("st", 2, "ste", 0.5),
    ]


def test_click_is_attributed_to_latest_search_within_ten_minutes(spark):
    search_times = {"z": "09:04:00", "b": "09:05:00", "a": "09:05:00"}
    lines = [
        search(1, keyword, f"2024-03-04 {time}")
        for keyword, time in search_times.items()
    ]
    lines += [
        click(1, time, f"2024-03-04 {time}")
        for time in ("09:03:59", "09:04:00", "09:15:00", "09:15:01")
    ]
    attributed_df = keywords.search_click_attribution(
        create_requests_df(spark, [*lines, click(2, "x", "2024-03-04 09:06:00")])
    )
    assert rows(attributed_df) == [("a", "09:15:00", 1, 1), ("z", "09:04:00", 1, 1)]


def test_session_continues_across_midnight_and_exact_30_minute_gap(spark):
    times = [
        datetime(2024, 3, 9, 23, 45),
        datetime(2024, 3, 10, 0, 15),
        datetime(2024, 3, 10, 0, 45, 1),
    ]
    requests_df = create_requests_df(
        spark,
        [
            *[make_log_line(1, time) for time in times],
            make_log_line(1, times[0], "/other"),
        ],
    )
    sessions_df = engagement.customer_sessions(requests_df).drop("app", "corp_id")
    assert rows(sessions_df) == [(times[0], times[1], 3, 2), (times[2], times[2], 1, 1)]


def test_idle_period_must_exceed_three_days(spark):
    times = [
        datetime(2024, 3, 1),
        datetime(2024, 3, 4),
        datetime(2024, 3, 7, 0, 0, 1),
        datetime(2031, 1, 1),
    ]
    requests_df = create_requests_df(spark, [make_log_line(1, time) for time in times])
    idle_periods_df = engagement.find_idle_periods(
        requests_df.withColumns({"first_seen": col("ts"), "last_seen": col("ts")})
    )
    expected = [(times[1], times[2]), (times[2], None)]
    assert (
        rows(
            engagement.get_idle_periods_as_of(idle_periods_df, AS_OF).drop(
                "app", "corp_id"
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "count",
    [
        traffic.hits_by_app,
        traffic.hits_by_hour,
        interest.click_counts,
        inactivity.hourly_activity,
    ],
)
def test_count_plans_use_one_pruned_scan_one_split_and_one_shuffle(
    spark, awkward_dir, count
):
    plan = get_executed_plan(count(Dataset(spark, awkward_dir).requests()))
    assert [
        plan.count(step)
        for step in ("FileScan", "split(line_text", "Exchange", "partial_count")
    ] == [1, 1, 1, 1]
    assert "ReadSchema: struct<line_no:bigint,line_text:string>" in plan

"""Tests for navigation flows and visit funnels against hand-computed results and a pure-Python reference."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import pairwise

import pytest

from footfall.operators.engagement import (
    MAX_GAP_SECONDS,
    navigation_flows,
    visit_funnel,
)
from footfall.session import settings
from footfall.sources.access_log import LINE_SCHEMA, parse_requests
from tests.support import (
    assert_rows_equal,
    make_line_rows,
    make_log_line,
    create_requests_df,
    rows,
    table,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def at_second(second: int) -> datetime:
    return datetime(2024, 3, 10) + timedelta(seconds=second)


@pytest.fixture(scope="module")
def visits() -> list[tuple[int, list[tuple[int, str]]]]:
    """Generate random visits as `(customer, [(second, path), ...])`, spanning many time buckets."""
    rng = random.Random(3)
    generated_visits = []
    second = 0
    for _ in range(60):
        second += MAX_GAP_SECONDS + 1
        visit = []
        for _ in range(rng.randint(1, 14)):
            second += rng.choice([0, 0, 1, 700, MAX_GAP_SECONDS])
            visit.append((second, rng.choice(["/a", "/b", "/c"])))
        generated_visits.append((rng.choice([1, 1, 1, 2, 3]), visit))
    return generated_visits


def create_visit_requests_df(spark, visits):
    return create_requests_df(
        spark,
        [
            make_log_line(customer, at_second(second), path)
            for customer, visit in visits
            for second, path in visit
        ],
    )


def test_timestamp_ties_are_ordered_by_file_and_line(spark):
    file_b_lines = make_line_rows(
        "b",
        [
            make_log_line(1, at_second(0), "/x"),
            make_log_line(1, at_second(1800), "/x"),
            make_log_line(1, at_second(3601), "/z"),
        ],
    )
    file_a_lines = make_line_rows(
        "a",
        [
            make_log_line("", at_second(0)),
            make_log_line(1, "?"),
            make_log_line(1, at_second(0), "/z"),
            make_log_line(1, at_second(0), "/y"),
        ],
    )
    flows_df = navigation_flows(
        parse_requests(table(spark, LINE_SCHEMA, file_b_lines + file_a_lines))
    )
    expected = [
        (None, "/z", 2, 1, 1.0),
        ("/z", "/y", 1, 1, 0.5),
        ("/y", "/x", 1, 1, 1.0),
        ("/x", "/x", 1, 1, 0.5),
        ("/x", None, 1, 1, 0.5),
        ("/z", None, 1, 1, 0.5),
    ]
    assert_rows_equal(flows_df.drop("app"), expected)


def test_transitions_are_preserved_when_customer_spans_partitions(spark, visits):
    customers_by_transition = defaultdict(list)
    for customer, visit in visits:
        for transition in pairwise([None, *(path for _, path in visit), None]):
            customers_by_transition[transition].append(customer)
    with settings(spark, NO_COALESCE_CONF):
        flows_df = navigation_flows(create_visit_requests_df(spark, visits)).drop(
            "app", "share"
        )
    assert_rows_equal(
        flows_df,
        [
            (*transition, len(customers), len(set(customers)))
            for transition, customers in customers_by_transition.items()
        ],
    )


@pytest.mark.parametrize(
    "paths", [["/a", "/b", "/c"], ["/a", "/a", "/b", "/a"], ["/never", "/a"], []]
)
def test_funnel_counts_visits_with_strictly_increasing_step_times(spark, visits, paths):
    visit_counts_by_step = defaultdict(Counter)
    for customer, visit in visits:
        step_times = [-1]
        for second, path in visit:
            if (
                second > step_times[-1]
                and [path] == paths[len(step_times) - 1 : len(step_times)]
            ):
                step_times.append(second)
        for step in range(len(step_times)):
            visit_counts_by_step[step][customer] += 1
    expected = []
    for step, path in enumerate([None, *paths]):
        sessions = visit_counts_by_step[step].total()
        previous_sessions = visit_counts_by_step[step - 1].total()
        expected.append(
            (
                "/shop",
                step,
                path,
                sessions,
                len(visit_counts_by_step[step]),
                sessions / previous_sessions if previous_sessions else None,
            )
        )
    assert_rows_equal(
        visit_funnel(create_visit_requests_df(spark, visits), paths), expected
    )


def test_flows_and_funnel_are_empty_without_visits(spark):
    anonymous_df = create_requests_df(spark, [make_log_line("")])
    assert (
        rows(navigation_flows(anonymous_df)) == rows(visit_funnel(anonymous_df)) == []
    )

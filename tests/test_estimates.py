"""Test that approximate queries stay within their documented error bounds."""

import math

import pytest
from pyspark.sql.functions import col, when

from footfall.operators.sketches import approx_frequent_keywords
from footfall.queries import customers, names, recommendations, search, traffic
from footfall.queries.definitions import EVENTS, REQUESTS
from tests.sql import run_sql
from tests.support import rows


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_customer_counts_are_within_five_percent(spark, data_dir):
    sql = f"""WITH {REQUESTS} SELECT app, day, count(*), count(DISTINCT corp_id)
              FROM visits GROUP BY GROUPING SETS ((app, day), (app))"""
    exact_counts = {
        (app, day): counts for app, day, *counts in run_sql(data_dir, sql).fetchall()
    }
    estimates = rows(traffic.approx_distinct_customers(spark, data_dir))
    assert len(estimates) == len(exact_counts)
    for app, day, hits, estimate in estimates:
        assert hits == exact_counts[app, day][0]
        assert estimate == pytest.approx(exact_counts[app, day][1], rel=0.05, abs=2)


def test_frequent_keywords_have_full_recall_and_bounded_count_error(spark, data_dir):
    sql = f"WITH {EVENTS} SELECT keyword, count(*) FROM searches WHERE keyword IS NOT NULL GROUP BY ALL"
    exact_counts = dict(run_sql(data_dir, sql).fetchall())
    total = sum(exact_counts.values())
    estimates = rows(search.approx_frequent_keywords(spark, data_dir))
    assert {
        keyword for keyword, count in exact_counts.items() if count >= 0.002 * total
    } <= {row[0] for row in estimates}
    for keyword, estimate, reported_total in estimates:
        assert reported_total == total
        assert exact_counts[keyword] >= 0.001 * total
        assert abs(estimate - exact_counts[keyword]) <= math.ceil(0.001 * total)


def test_finds_frequent_keywords_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    keyword = (
        when(bucket < 333, "hot")
        .when(bucket < 335, "just frequent")
        .when((bucket == 335) & (col("id") > 1000), "just too rare")
        .otherwise(col("id").cast("string"))
    )
    estimates = rows(
        approx_frequent_keywords(
            spark.range(1_000_000, numPartitions=8).select(keyword.alias("keyword"))
        )
    )
    expected = {"hot": 333_000, "just frequent": 2_000}
    assert {word: count for word, count, _ in estimates} == pytest.approx(
        expected, abs=1000
    )


def test_hit_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    sql = f"""WITH {REQUESTS} SELECT app, list(hits ORDER BY hits)
              FROM (SELECT app, count(*) AS hits FROM visits GROUP BY app, corp_id, day) GROUP BY app"""
    hits_by_app = dict(run_sql(data_dir, sql).fetchall())
    estimates = rows(customers.approx_hit_quantiles(spark, data_dir))
    assert [row[:2] for row in estimates] == [
        (app, pct) for app in sorted(hits_by_app) for pct in (10, 25, 50, 75, 90, 99)
    ]
    for app, pct, hits, n in estimates:
        assert n == len(hits_by_app[app])
        ranks = [
            rank
            for rank, count in enumerate(hits_by_app[app], start=1)
            if count == hits
        ]
        assert min(abs(rank - n * pct / 100) for rank in ranks) <= 0.005 * n + 1


@pytest.mark.parametrize(
    "query, exact_sql",
    [
        (names.approx_name_matches, names.JACCARD_JOIN_SQL),
        (
            recommendations.approx_similar_customers,
            recommendations.SIMILAR_CUSTOMERS_SQL,
        ),
    ],
    ids=["names", "customers"],
)
def test_approximate_joins_have_high_recall_and_no_false_positives(
    spark, data_dir, query, exact_sql
):
    exact_pairs = {
        (a, b): distance
        for a, b, distance in run_sql(data_dir, exact_sql).fetchall()
        if a < b
    }
    missed_pairs = dict(exact_pairs)
    for a, b, distance in rows(query(spark, data_dir)):
        assert distance == pytest.approx(missed_pairs.pop((a, b)))
    for max_distance, max_miss_rate in [(0.5, 0.1), (0.2, 0.02), (0, 0)]:
        assert sum(d <= max_distance for d in missed_pairs.values()) <= math.ceil(
            max_miss_rate * sum(d <= max_distance for d in exact_pairs.values())
        )

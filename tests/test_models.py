"""Test that the models outperform simple baselines on held-out data and handle small or empty inputs."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from footfall.functions.clock import timestamp_ntz_literal
from footfall.models import churn, classifier, forecast, next_product, rhythm
from footfall.operators.requests import product_click_events
from footfall.operators.robots import robot_scores, without_robots
from footfall.queries import customers, names, products, recommendations, traffic
from footfall.queries.definitions import EVENTS, NEIGHBOURS, REQUESTS
from footfall.queries.period import AS_OF, CUTOFF
from footfall.sources.dataset import Dataset
from tests import brute_force
from tests.sql import run_sql
from tests.support import assert_rows_equal, make_log_line, create_requests_df, rows

MODEL_QUERIES = [
    customers.inactivity_prediction,
    customers.usage_rhythm_segments,
    customers.robot_customer_detection,
    names.learned_name_matcher,
    products.product_embeddings,
    recommendations.learned_recommendations,
    traffic.hourly_traffic_forecast,
]


def compute_auc(scores: dict, labels: dict) -> float:
    return brute_force.auc(
        *[
            [scores[key] for key in labels if labels[key] is label]
            for label in (True, False)
        ]
    )


def get_clicked_products(data_dir: str, ts_condition: str) -> dict[str, set[str]]:
    sql = f"WITH {EVENTS} SELECT corp_id, list(product_id) FROM product_clicks WHERE ts {ts_condition} GROUP BY ALL"
    return {
        customer: set(clicked)
        for customer, clicked in run_sql(data_dir, sql).fetchall()
    }


def get_validated_recommendations(
    spark, data_dir: str, output_dir: str
) -> dict[str, set[str]]:
    """Return recommended products per customer after validating list length, ordering and product eligibility."""
    train = get_clicked_products(data_dir, f"< '{CUTOFF}'")
    catalog = set().union(*train.values())
    recs = defaultdict(list)
    for customer, *entry in rows(
        recommendations.learned_recommendations(spark, data_dir, keep_in=output_dir)
    ):
        recs[customer].append(entry)
    assert recs.keys() <= train.keys()
    for customer, clicked in train.items():
        ranks, product_ids, affinities = (
            zip(*recs[customer]) if recs[customer] else ((), (), ())
        )
        assert ranks == tuple(range(1, min(10, len(catalog) - len(clicked)) + 1))
        assert len(set(product_ids) & catalog - clicked) == len(product_ids)
        assert list(affinities) == sorted(
            filter(math.isfinite, affinities), reverse=True
        )
    return {
        customer: {entry[1] for entry in entries} for customer, entries in recs.items()
    }


def test_recommendations_outperform_popularity_baseline(spark, large_dir, tmp_path):
    model_recs = get_validated_recommendations(spark, large_dir, str(tmp_path))
    train = get_clicked_products(large_dir, f"< '{CUTOFF}'")
    test = get_clicked_products(large_dir, f">= '{CUTOFF}'")
    popularity = Counter(product for clicked in train.values() for product in clicked)
    ranking = sorted(popularity, key=lambda product: (-popularity[product], product))
    targets = {
        c: test[c] - clicked
        for c, clicked in train.items()
        if test.get(c, clicked) - clicked
    }
    baseline_recs = {
        c: [p for p in ranking[: 10 + len(train[c])] if p not in train[c]][:10]
        for c in targets
    }
    model_hit_rate, baseline_hit_rate = (
        sum(bool(targets[c] & set(recs[c])) for c in targets) / len(targets)
        for recs in (model_recs, baseline_recs)
    )
    assert model_hit_rate > 3 * baseline_hit_rate
    ranked_df = (
        spark.read.parquet(str(tmp_path / "model" / "rankings"))
        .select("product_id")
        .distinct()
    )
    assert {row.product_id for row in ranked_df.collect()} == popularity.keys()
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "report")),
        [(len(targets), model_hit_rate, baseline_hit_rate)],
    )


def test_recommendations_are_complete_when_customer_clicked_most_products(
    spark, awkward_dir, tmp_path
):
    assert get_validated_recommendations(spark, awkward_dir, str(tmp_path))


def test_inactivity_risk_auc_is_comparable_to_idle_time_baseline(
    spark, large_dir, tmp_path
):
    sql = f"""WITH {REQUESTS}
              SELECT corp_id, -epoch(max(ts) FILTER (ts < '{CUTOFF}')) AS idle,
                     NOT bool_or(ts >= '{CUTOFF}' AND ts < '{AS_OF}')
              FROM visits GROUP BY ALL HAVING idle IS NOT NULL"""
    baseline = run_sql(large_dir, sql).fetchall()
    labels = {customer: churned for customer, _, churned in baseline}
    predictions = rows(
        customers.inactivity_prediction(spark, large_dir, keep_in=str(tmp_path))
    )
    assert [(customer, churned) for customer, _, churned in predictions] == sorted(
        labels.items()
    )
    assert all(0 <= risk <= 1 for _, risk, _ in predictions)
    model_auc, idle_auc = (
        compute_auc({row[0]: row[1] for row in scored}, labels)
        for scored in (predictions, baseline)
    )
    assert model_auc >= idle_auc - 0.02
    reported_auc = {
        score: auc
        for score, auc, _ in rows(spark.read.parquet(str(tmp_path / "report")))
    }
    assert reported_auc == pytest.approx(
        {"risk": model_auc, "idle_days": idle_auc}, abs=0.005
    )


def test_old_requests_and_long_idle_periods_affect_risk(spark, tmp_path):
    days_ago = {"new": [1], "loyal": [1, 20], "gone": [40], "long gone": [80]}
    requests_df = create_requests_df(
        spark,
        [
            make_log_line(c, CUTOFF - timedelta(days=age))
            for c in days_ago
            for age in days_ago[c]
        ],
    )
    risk = {
        row.corp_id: row.risk
        for row in churn.inactivity_prediction(
            requests_df, CUTOFF, str(tmp_path)
        ).collect()
    }
    assert risk["loyal"] < risk["new"] < risk["gone"] < risk["long gone"]


def test_reported_auc_is_exact(spark):
    scored_df = spark.range(20_000).selectExpr("id AS score", "id % 10 = 9 AS label")
    expected_auc = brute_force.auc(
        range(9, 20_000, 10), [score for score in range(20_000) if score % 10 != 9]
    )
    assert_rows_equal(
        classifier.auc_report(scored_df, "label", "score"),
        [("score", expected_auc, 20_000)],
    )


def test_name_matcher_outperforms_weighted_distance_baseline(
    spark, large_dir, tmp_path
):
    company_names = run_sql(large_dir, "FROM company_names").fetchall()
    tokens_by_id = defaultdict(
        list,
        {
            key: list(filter(None, (name or "").split(" ")))
            for key, name in company_names
        },
    )
    token_counts = Counter(
        token for tokens in tokens_by_id.values() for token in tokens
    )
    test_reviews = run_sql(
        large_dir, f"FROM name_reviews WHERE reviewed_on >= '{CUTOFF.date()}'"
    ).fetchall()

    def compute_weight(token: str) -> float:
        return 1 / (math.log(token_counts[token]) + 1)

    def compute_similarity(a: int, b: int) -> float:
        pairs = brute_force.all_pairs(
            {0: tokens_by_id[a], 1: tokens_by_id[b]},
            compute_weight,
            brute_force.dice,
            1,
        )
        return 1 - pairs[0][2] if pairs else 0.0

    labels = {key: label for key, _, _, label, _ in test_reviews}
    predictions = rows(
        names.learned_name_matcher(spark, large_dir, keep_in=str(tmp_path))
    )
    assert [(key, label) for key, _, label in predictions] == sorted(labels.items())
    model_auc = compute_auc(
        {key: probability for key, probability, _ in predictions}, labels
    )
    distance_auc = compute_auc(
        {key: compute_similarity(a, b) for key, a, b, _, _ in test_reviews}, labels
    )
    assert model_auc >= distance_auc
    reported_auc = {
        score: auc
        for score, auc, _ in rows(spark.read.parquet(str(tmp_path / "report")))
    }
    assert reported_auc == pytest.approx(
        {"probability": model_auc, "weighted_similarity": distance_auc}, abs=0.005
    )


def test_name_matcher_scores_zero_only_for_missing_or_blank_names(spark, awkward_dir):
    sql = f"""WITH named AS (SELECT name_id FROM company_names WHERE trim(company_name, ' ') <> '')
              SELECT review_id, name_id_a IN (FROM named) AND name_id_b IN (FROM named)
              FROM name_reviews WHERE reviewed_on >= '{CUTOFF.date()}'"""
    predictions_df = names.learned_name_matcher(spark, awkward_dir)
    assert_rows_equal(
        predictions_df.select("review_id", col("probability") > 0),
        run_sql(awkward_dir, sql).fetchall(),
    )


def test_forecast_outperforms_mean_baseline(spark, large_dir, tmp_path):
    hourly_sql = f"WITH {REQUESTS} SELECT app, date_trunc('hour', ts), count(*) FROM requests GROUP BY ALL"
    actuals = {
        (app, hour): hits
        for app, hour, hits in run_sql(large_dir, hourly_sql).fetchall()
    }
    means_sql = f"""WITH {REQUESTS} SELECT app, count(*) / (21 * 24) FROM requests
                WHERE ts >= TIMESTAMP '{CUTOFF}' - INTERVAL 21 DAY AND ts < '{CUTOFF}' GROUP BY ALL"""
    baseline = dict(run_sql(large_dir, means_sql).fetchall())
    predictions = rows(
        traffic.hourly_traffic_forecast(spark, large_dir, keep_in=str(tmp_path))
    )
    assert (
        len({(app, hour) for app, hour, _, _ in predictions if CUTOFF <= hour < AS_OF})
        == len(predictions)
        == 168 * len(baseline)
    )
    assert all(
        hits == actuals.get((app, hour), 0) and predicted >= 0
        for app, hour, predicted, hits in predictions
    )
    model_error = sum(abs(predicted - hits) for _, _, predicted, hits in predictions)
    baseline_error = sum(abs(baseline[app] - hits) for app, _, _, hits in predictions)
    assert model_error <= 0.9 * baseline_error
    report_df = spark.read.parquet(str(tmp_path / "report")).agg(
        F.sum("forecast_error"), F.sum("flat_mean_error")
    )
    assert_rows_equal(report_df, [(model_error / 168, baseline_error / 168)])


def test_embeddings_cluster_products_by_category(spark, large_dir):
    embeddings_df = products.product_embeddings(spark, large_dir)
    customer_counts = run_sql(
        large_dir,
        f"WITH {NEIGHBOURS} SELECT product_id, count(*) FROM held GROUP BY ALL",
    ).fetchall()
    assert_rows_equal(embeddings_df.select("product_id", "holders"), customer_counts)
    eval_rows = embeddings_df.filter("parent_id IS NOT NULL AND holders >= 5").collect()
    vectors = np.array([row.embedding for row in eval_rows])
    assert vectors.shape[1] == 32 and np.allclose(
        np.linalg.norm(vectors, axis=1), 1, atol=1e-5
    )
    _, categories = np.unique([row.parent_id for row in eval_rows], return_inverse=True)
    a, b = np.triu_indices(len(eval_rows), k=1)
    similarities = (vectors @ vectors.T)[a, b].round(3)
    same_category = categories[a] == categories[b]
    assert (
        brute_force.auc(
            similarities[same_category].tolist(), similarities[~same_category].tolist()
        )
        >= 0.75
    )


def test_product_embeddings_are_unit_vectors_determined_by_customers(
    spark, awkward_dir
):
    vectors = {
        row.product_id: row.embedding
        for row in products.product_embeddings(spark, awkward_dir).collect()
    }
    assert vectors.keys() == {
        row[0] for row in run_sql(awkward_dir, products.PRODUCT_WEIGHTS_SQL).fetchall()
    }
    assert np.allclose(np.linalg.norm(list(vectors.values()), axis=1), 1, atol=1e-5)
    assert np.allclose(vectors["bulk0"], vectors["bulk1"]) and not np.allclose(
        vectors["bulk0"], vectors["0"]
    )


def test_customers_are_assigned_to_nearest_segment_centroid(spark, large_dir, tmp_path):
    counts = defaultdict(lambda: np.zeros(24))
    hourly_sql = (
        f"WITH {REQUESTS} SELECT corp_id, hour(ts), count(*) FROM visits GROUP BY ALL"
    )
    for customer, hour, hits in run_sql(large_dir, hourly_sql).fetchall():
        counts[customer][hour] = hits
    assignments = rows(
        customers.usage_rhythm_segments(spark, large_dir, keep_in=str(tmp_path))
    )
    assert [
        (c, hits, peak_hour, segment is None)
        for c, hits, peak_hour, segment in assignments
    ] == [
        (c, counts[c].sum(), counts[c].argmax(), counts[c].sum() < 20)
        for c in sorted(counts)
    ]
    profiles = np.array(
        [counts[c] / hits for c, hits, _, segment in assignments if segment is not None]
    )
    segments = np.array([segment for *_, segment in assignments if segment is not None])
    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in range(4)]
    )
    nearest = np.linalg.norm(profiles[:, None] - centroids, axis=2).argmin(axis=1)
    assert (nearest == segments).mean() >= 0.95
    _, sizes, saved_centroids = zip(
        *rows(spark.read.parquet(str(tmp_path / "segments")))
    )
    assert list(sizes) == np.bincount(segments).tolist() and np.allclose(
        saved_centroids, centroids
    )


def test_identical_usage_profiles_form_one_segment(spark, tmp_path):
    requests_df = create_requests_df(
        spark,
        [make_log_line("1")] * 20
        + [make_log_line("2")] * 40
        + [make_log_line("3")] * 19,
    )
    expected = [("1", 20, 12, 0), ("2", 40, 12, 0), ("3", 19, 12, None)]
    assert_rows_equal(
        rhythm.usage_rhythm_segments(requests_df, str(tmp_path)), expected
    )


@pytest.mark.parametrize("rhythms", [3, 4, 20])
def test_segment_count_is_min_of_distinct_profiles_and_k(spark, tmp_path, rhythms):
    requests_df = create_requests_df(
        spark,
        [make_log_line(hour, datetime(2024, 3, 4, hour)) for hour in range(rhythms)]
        * 20,
    )
    assignments = rhythm.usage_rhythm_segments(requests_df, str(tmp_path)).collect()
    assert {row.segment for row in assignments} == set(range(min(rhythms, 4)))


def test_warns_when_segmentation_does_not_converge(spark, tmp_path):
    requests_df = create_requests_df(
        spark,
        [make_log_line(hour, datetime(2024, 3, 4, hour)) for hour in range(3)] * 20,
    )
    with pytest.warns(RuntimeWarning, match="not settled"):
        rhythm.usage_rhythm_segments(
            requests_df, str(tmp_path), segments=2, max_steps=2
        )


def test_robot_detection_flags_only_continuously_active_customer(spark, large_dir):
    busiest_customer = run_sql(
        large_dir, f"WITH {REQUESTS} SELECT mode(corp_id) FROM visits"
    ).fetchall()
    scores = customers.robot_customer_detection(spark, large_dir).collect()
    assert [(row.corp_id,) for row in scores if row.is_robot] == busiest_customer
    assert all(0 <= value <= 1 for row in scores for value in row[2:8])


def test_robot_detection_flags_poller_but_not_busier_daytime_user(spark):
    poller_lines = [
        make_log_line("1", f"2024-03-{day} {hour:02d}:00:00", "/feed")
        for day in range(10, 20)
        for hour in range(24)
    ]
    human_lines = [
        make_log_line("2", f"2024-03-{day} {hour:02d}:00:00")
        for day in range(10, 20)
        for hour in range(9, 17)
    ] * 5
    requests_df = create_requests_df(
        spark,
        [
            *poller_lines,
            *human_lines,
            make_log_line("3", "2024-03-10 03:00:00", "/rare"),
            make_log_line(""),
        ],
    )
    filtered_df = without_robots(requests_df, robot_scores(requests_df))
    assert_rows_equal(
        filtered_df.groupBy("corp_id").count(), [(None, 1), ("2", 400), ("3", 1)]
    )


@pytest.mark.parametrize("path", ["/export", "/home"])
def test_robot_detection_flags_office_hours_scraper_but_not_busy_irregular_user(
    spark, path
):
    rng, seconds = Random(0), range(9 * 3600)
    start_times = [datetime(2024, 3, day, 9) for day in (4, 5)]
    scraper_lines = [
        make_log_line("1", start + timedelta(seconds=second), path)
        for start in start_times
        for second in seconds
    ]
    human_lines = [
        make_log_line("2", start + timedelta(seconds=s))
        for start in start_times
        for s in rng.sample(seconds, 3000)
    ]
    scores_df = robot_scores(create_requests_df(spark, scraper_lines + human_lines))
    assert rows(scores_df.select("corp_id", "is_robot")) == [("1", True), ("2", False)]


@pytest.mark.parametrize(
    "predict",
    [
        lambda df, output_dir: churn.inactivity_prediction(
            df, CUTOFF, output_dir
        ).select("corp_id", F.round("risk", 4)),
        lambda df, output_dir: forecast.hourly_traffic_forecast(
            df, CUTOFF, output_dir
        ).drop("hits"),
        lambda df, output_dir: next_product.learned_recommendations(
            product_click_events(df), CUTOFF, output_dir
        ),
    ],
    ids=["risk", "forecast", "recommendations"],
)
def test_no_data_leakage_from_requests_after_cutoff(
    spark, awkward_dir, tmp_path, predict
):
    requests_df = Dataset(spark, awkward_dir).requests()
    expected_df = predict(
        requests_df.filter(col("ts") < timestamp_ntz_literal(CUTOFF)),
        str(tmp_path / "blind"),
    )
    assert_rows_equal(predict(requests_df, str(tmp_path / "all")), rows(expected_df))


@pytest.mark.parametrize("query", MODEL_QUERIES, ids=lambda query: query.__name__)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert rows(query(spark, empty_dir)) == []

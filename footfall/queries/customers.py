"""Queries about when and how much each customer uses the apps."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs import overview, reports
from footfall.models import churn, rhythm
from footfall.operators import engagement, inactivity, robots, sketches
from footfall.plans.workspace import create_scratch_folder
from footfall.queries.definitions import (
    EVENTS,
    POINTS,
    REQUESTS,
    SESSIONS,
    STATUSES,
    SUBSCRIPTIONS,
)
from footfall.queries.period import CUTOFF
from footfall.sources import files
from footfall.sources.dataset import Dataset


def activity_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's request timestamps per app, numbered chronologically."""
    return inactivity.activity_timeline(Dataset(spark, data_dir).requests())


ACTIVITY_TIMELINE_SQL = f"""WITH {REQUESTS}
SELECT app, corp_id, row_number() OVER (PARTITION BY app, corp_id ORDER BY ts) AS seq, ts,
       count(*) OVER (PARTITION BY app, corp_id) AS hits
FROM visits"""


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each customer's requests by app, date and hour of day."""
    return inactivity.hourly_activity(Dataset(spark, data_dir).requests())


HOURLY_ACTIVITY_SQL = f"WITH {STATUSES} SELECT * FROM hours"


def inactive_customer_lines(
    spark: SparkSession, data_dir: str, *, keep_in: str | None = None
) -> DataFrame:
    """Write the per-app reports of inactive customers and return them as read back from the files."""
    report_path = files.join(
        keep_in or create_scratch_folder(spark), "inactive_customers"
    )
    reports.inactive_customers(
        spark, Dataset(spark, data_dir).path("log_lines"), report_path
    )
    return reports.read_report(spark, report_path, "inactive_customers")


INACTIVE_CUSTOMER_LINES_SQL = f"""WITH {STATUSES}
SELECT app, corp_id, string_agg(ts::VARCHAR, ',' ORDER BY ts) AS times
FROM statuses JOIN visits USING (app, corp_id) WHERE status <> 'active' GROUP BY ALL"""


def inactive_counts(
    spark: SparkSession, data_dir: str, *, keep_in: str | None = None
) -> DataFrame:
    """Count inactive customers per app from the written report files."""
    output_dir = keep_in or create_scratch_folder(spark)
    report_path = files.join(output_dir, "inactive_customers")
    reports.inactive_customers(
        spark, Dataset(spark, data_dir).path("log_lines"), report_path
    )
    return reports.inactive_counts(
        spark, report_path, files.join(output_dir, "inactive_counts")
    )


INACTIVE_COUNTS_SQL = f"""WITH {STATUSES}
SELECT app, count(*) AS inactive FROM statuses WHERE status <> 'active' GROUP BY ALL"""


def inactivity_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each app's share of inactive customers over a grid of the three inactivity thresholds."""
    dataset = Dataset(spark, data_dir)
    return inactivity.inactivity_threshold_sweep(
        dataset.requests(), dataset.log().days_observed()
    )


INACTIVITY_THRESHOLD_SWEEP_SQL = f"""WITH {STATUSES},
judged AS (
    SELECT app, min_hits_per_day, multi_hour_peak, single_hour_peak, sum(hits) < min_hits_per_day * n_days AS too_few,
           bool_or(peak >= if(hours > 1, multi_hour_peak, single_hour_peak)) AS has_active_day
    FROM days, observed, unnest([0, 1, 2, 3]) a(min_hits_per_day), unnest([3, 4]) b(multi_hour_peak),
         unnest([4, 6, 8]) c(single_hour_peak)
    GROUP BY app, corp_id, min_hits_per_day, multi_hour_peak, single_hour_peak, n_days)
SELECT app, min_hits_per_day, multi_hour_peak, single_hour_peak, count(*) AS customers,
       count(*) FILTER (too_few) AS low_volume, count(*) FILTER (NOT too_few AND NOT has_active_day) AS no_active_day,
       count(*) FILTER (too_few OR NOT has_active_day) / count(*) AS ratio
FROM judged GROUP BY ALL"""


def weekly_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count week-over-week customer transitions between active, inactive and absent statuses."""
    return inactivity.weekly_status_changes(Dataset(spark, data_dir).requests())


WEEKLY_STATUS_CHANGES_SQL = f"""WITH {STATUSES},
weeks AS (
    SELECT app, corp_id, date_trunc('week', day)::DATE AS week_start,
           CASE WHEN sum(hits) <= 20 THEN 'low_volume' WHEN bool_or(is_active) THEN 'active'
                ELSE 'no_active_day' END AS status
    FROM days GROUP BY ALL)
SELECT app, week_start, coalesce(earlier.status, 'absent') AS previous_status,
       coalesce(weeks.status, 'absent') AS status, count(*) AS customers
FROM weeks FULL JOIN (SELECT * REPLACE (week_start + 7 AS week_start) FROM weeks) earlier
     USING (app, corp_id, week_start)
GROUP BY ALL"""


def customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each customer's requests into sessions with a 30-minute inactivity timeout."""
    return engagement.customer_sessions(Dataset(spark, data_dir).requests())


CUSTOMER_SESSIONS_SQL = f"""WITH {SESSIONS}
SELECT app, corp_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS hits, count(DISTINCT path) AS paths
FROM numbered GROUP BY app, corp_id, visit"""


def navigation_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between endpoints in each app, including session entries and exits."""
    return engagement.navigation_flows(Dataset(spark, data_dir).requests())


NAVIGATION_FLOWS_SQL = f"""WITH {SESSIONS},
steps AS (
    SELECT app, corp_id, lag(path) OVER w AS from_path, path, lead(path) OVER w IS NULL AS is_last FROM numbered
    WINDOW w AS (PARTITION BY app, corp_id, visit ORDER BY ts, file_name, line_no)),
made AS (
    SELECT app, corp_id, from_path, path AS to_path FROM steps
    UNION ALL SELECT app, corp_id, path, NULL FROM steps WHERE is_last)
SELECT app, from_path, to_path, count(*) AS moves, count(DISTINCT corp_id) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY app, from_path) AS share
FROM made GROUP BY app, from_path, to_path"""


def visit_funnel(
    spark: SparkSession,
    data_dir: str,
    *,
    paths: Sequence[str] = engagement.QUOTE_FUNNEL,
) -> DataFrame:
    """Count the sessions that reach each funnel step in `paths` (default: category page, quote, price curve)."""
    return engagement.visit_funnel(Dataset(spark, data_dir).requests(), paths)


VISIT_FUNNEL_SQL = f"""WITH RECURSIVE {SESSIONS},
funnel AS (SELECT step::INT AS step, {list(engagement.QUOTE_FUNNEL)}[step] AS path FROM range(4) t(step)),
reached(app, corp_id, visit, step, since) AS (
    SELECT DISTINCT app, corp_id, visit, 0, '-infinity'::TIMESTAMP FROM numbered
    UNION ALL
    SELECT app, corp_id, visit, funnel.step, min(ts)
    FROM reached JOIN numbered USING (app, corp_id, visit) JOIN funnel USING (path)
    WHERE funnel.step = reached.step + 1 AND ts > since GROUP BY ALL)
SELECT app, step, path, count(visit) AS sessions, count(DISTINCT corp_id) AS customers,
       count(visit) / nullif(lag(count(visit)) OVER (PARTITION BY app ORDER BY step), 0) AS share
FROM (FROM (SELECT DISTINCT app FROM visits), funnel) LEFT JOIN reached USING (app, step) GROUP BY app, step, path"""


def customer_overview(
    spark: SparkSession, data_dir: str, *, keep_in: str | None = None
) -> DataFrame:
    """Return one record per customer, with their activity, favourites, holdings and subscriptions."""
    input_paths = map(
        Dataset(spark, data_dir).path,
        ("log_lines", "interest_points", "product_subscriptions"),
    )
    return overview.customer_overview(
        spark,
        *input_paths,
        files.join(keep_in or create_scratch_folder(spark), "customers"),
    )


CUSTOMER_OVERVIEW_SQL = f"""WITH {EVENTS}, {POINTS}, {SUBSCRIPTIONS},
seen AS (SELECT corp_id, count(*) AS hits, max(ts) AS last_seen FROM requests GROUP BY ALL),
judged AS (
    WITH {STATUSES}
    SELECT corp_id, if(bool_or(status = 'active'), 'active', 'inactive') AS verdict FROM statuses GROUP BY ALL),
clicked AS (
    SELECT corp_id, any_value(product_id ORDER BY clicks DESC, product_id) AS top_product,
           any_value(parent_id ORDER BY clicks DESC, parent_id) AS top_category
    FROM click_counts GROUP BY ALL),
asked AS (
    SELECT corp_id, first(group_id ORDER BY searches DESC, group_id) AS top_group FROM group_searches GROUP BY ALL),
held AS (SELECT corp_id, count(*) AS n FROM points WHERE score > 0 GROUP BY ALL),
subscribed AS (SELECT corp_id, count(DISTINCT product_id) AS n FROM subscriptions GROUP BY ALL HAVING n > 0)
SELECT corp_id, coalesce(hits, 0) AS hits, last_seen, coalesce(verdict, 'unseen') AS status,
       top_product, top_category, top_group, coalesce(held.n, 0) AS holdings, coalesce(subscribed.n, 0) AS subscriptions
FROM (SELECT corp_id FROM seen UNION SELECT corp_id FROM held UNION SELECT corp_id FROM subscribed)
LEFT JOIN seen USING (corp_id) LEFT JOIN judged USING (corp_id) LEFT JOIN clicked USING (corp_id)
LEFT JOIN asked USING (corp_id) LEFT JOIN held USING (corp_id) LEFT JOIN subscribed USING (corp_id)
WHERE corp_id IS NOT NULL"""


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active, rolling 7-day active and first-time customers per app and day."""
    return engagement.rolling_active_customers(Dataset(spark, data_dir).requests())


ROLLING_ACTIVE_CUSTOMERS_SQL = f"""WITH {REQUESTS},
used AS (
    SELECT app, corp_id, day, min(day) OVER (PARTITION BY app, corp_id) AS first_day
    FROM visits GROUP BY app, corp_id, day)
SELECT d.app, d.day, count(DISTINCT corp_id) FILTER (used.day = d.day) AS daily, count(DISTINCT corp_id) AS weekly,
       count(DISTINCT corp_id) FILTER (first_day = d.day) AS first_time
FROM (SELECT DISTINCT app, day FROM used) d JOIN used ON used.app = d.app AND used.day BETWEEN d.day - 6 AND d.day
GROUP BY ALL"""


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for cohorts of customers first seen in the same week."""
    return engagement.retention_cohorts(Dataset(spark, data_dir).requests())


RETENTION_COHORTS_SQL = f"""WITH {REQUESTS},
weeks AS (SELECT DISTINCT app, corp_id, date_trunc('week', day)::DATE AS week FROM visits),
cohorts AS (SELECT app, corp_id, min(week) AS cohort_week FROM weeks GROUP BY ALL),
sizes AS (SELECT app, cohort_week, count(*) AS size FROM cohorts GROUP BY ALL)
SELECT app, cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later, count(*) AS customers,
       count(*) / min(size) AS share
FROM weeks JOIN cohorts USING (app, corp_id) JOIN sizes USING (app, cohort_week) GROUP BY ALL"""


def approx_hit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-app percentiles of daily requests per customer, excluding days with no requests."""
    return sketches.approx_hit_quantiles(Dataset(spark, data_dir).requests())


def robot_customer_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a robot score for each customer from their request timing and endpoint distribution."""
    return robots.robot_scores(Dataset(spark, data_dir).requests())


ROBOT_CUSTOMER_DETECTION_SQL = f"""WITH {REQUESTS},
mixes AS (
    SELECT corp_id, path, count(*) / sum(count(*)) OVER (PARTITION BY corp_id) AS share
    FROM visits GROUP BY corp_id, path),
typical AS (SELECT path, sum(share) / (SELECT count(DISTINCT corp_id) FROM visits) AS usual FROM mixes GROUP BY path),
paths AS (SELECT corp_id, 1 - sum(least(share, usual)) AS unusual_paths FROM mixes NATURAL JOIN typical GROUP BY ALL),
timing AS (
    SELECT corp_id, count(*) AS hits, entropy(hour(ts)) / log2(24) AS around_the_clock, avg(hours) / 24 AS restlessness
    FROM (SELECT *, count(DISTINCT hour(ts)) OVER (PARTITION BY corp_id, day) AS hours FROM visits) GROUP BY ALL),
minutes AS (
    SELECT *, m - lag(m) OVER w = lag(m) OVER w - lag(m, 2) OVER w AND 10 * abs(n - lag(n) OVER w) <= n AS alike
    FROM (SELECT corp_id, day, hour(ts) * 60 + minute(ts) AS m, count(*) AS n FROM visits GROUP BY ALL)
    WINDOW w AS (PARTITION BY corp_id, day ORDER BY m)),
beat AS (
    SELECT corp_id, sum(n) / (sum(n) + 600 * count(DISTINCT (day, m // 60))) AS pace,
           count(*) FILTER (alike) / count(*) AS regularity
    FROM minutes GROUP BY ALL)
SELECT *, hits / (hits + 50) * (0.2 * unusual_paths
           + greatest(0.3 * around_the_clock + 0.5 * restlessness, 0.45 * pace + 0.35 * regularity)) AS robot_score,
       robot_score >= 0.6 AS is_robot
FROM timing JOIN paths USING (corp_id) JOIN beat USING (corp_id)"""


def robot_weight_distortion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much robot clicks reduce each product's weight in customer similarity."""
    requests = Dataset(spark, data_dir).requests()
    return robots.robot_weight_distortion(requests, robots.robot_scores(requests))


ROBOT_WEIGHT_DISTORTION_SQL = f"""WITH {EVENTS},
counted AS (
    SELECT product_id, count(*) AS clicks, count(*) FILTER (is_robot) AS robot_clicks
    FROM product_clicks LEFT JOIN ({ROBOT_CUSTOMER_DETECTION_SQL}) USING (corp_id) GROUP BY ALL)
SELECT *, 1 / (ln(5 * clicks) + 1) AS weight, 1 / (ln(5 * nullif(clicks - robot_clicks, 0)) + 1) AS human_weight
FROM counted WHERE robot_clicks > 0"""


def inactivity_prediction(
    spark: SparkSession,
    data_dir: str,
    *,
    cut: datetime = CUTOFF,
    keep_in: str | None = None,
) -> DataFrame:
    """Predict each customer's risk of making no requests in the week starting at `cut`."""
    return churn.inactivity_prediction(
        Dataset(spark, data_dir).requests(),
        cut,
        keep_in or create_scratch_folder(spark),
    )


def usage_rhythm_segments(
    spark: SparkSession, data_dir: str, *, keep_in: str | None = None
) -> DataFrame:
    """Cluster customers into four segments by their hour-of-day usage profile."""
    return rhythm.usage_rhythm_segments(
        Dataset(spark, data_dir).requests(), keep_in or create_scratch_folder(spark)
    )

"""Queries for app traffic and audiences."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from footfall.models import forecast
from footfall.operators import sketches, traffic
from footfall.plans.workspace import create_scratch_folder
from footfall.queries.definitions import REQUESTS
from footfall.queries.period import CUTOFF
from footfall.sources import files
from footfall.sources.dataset import Dataset


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits and distinct customers by app, endpoint and day, with subtotals and a grand total."""
    return traffic.traffic_rollup(Dataset(spark, data_dir).requests())


TRAFFIC_ROLLUP_SQL = f"""WITH {REQUESTS}
SELECT CASE grouping(app, path, day) WHEN 0 THEN 'day' WHEN 1 THEN 'path' WHEN 3 THEN 'app' ELSE 'all' END AS grain,
       app, path, day, count(*) AS hits, count(*) - count(corp_id) AS anonymous_hits,
       count(DISTINCT corp_id) AS customers
FROM requests GROUP BY ROLLUP (app, path, day) HAVING count(*) > 0"""


def traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in which an app had at least twice its baseline traffic."""
    return traffic.traffic_spikes(Dataset(spark, data_dir).requests())


TRAFFIC_SPIKES_SQL = f"""WITH {REQUESTS},
hours AS (SELECT app, date_trunc('hour', ts) AS hour_start, count(*) AS hits FROM requests GROUP BY ALL)
SELECT h.app, h.hour_start, h.hits, avg(earlier.hits) AS usual
FROM hours h JOIN hours earlier ON earlier.app = h.app AND hour(earlier.hour_start) = hour(h.hour_start)
 AND date_diff('day', earlier.hour_start, h.hour_start) BETWEEN 1 AND 7
GROUP BY ALL HAVING count(*) = 7 AND h.hits >= 10 AND 7 * h.hits >= 2 * sum(earlier.hits)"""


def app_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the customer overlap between each pair of apps."""
    return traffic.app_audience_overlap(Dataset(spark, data_dir).requests())


APP_AUDIENCE_OVERLAP_SQL = f"""WITH {REQUESTS},
audience AS (
    SELECT app, corp_id, count(*) OVER (PARTITION BY app) AS size
    FROM requests WHERE corp_id IS NOT NULL GROUP BY app, corp_id)
SELECT a.app AS app_a, b.app AS app_b, a.size AS customers_a, b.size AS customers_b, count(*) AS shared,
       round(1 - count(*) / (a.size + b.size - count(*)), 9) AS distance
FROM audience a JOIN audience b USING (corp_id) WHERE a.app < b.app GROUP BY a.app, b.app, a.size, b.size"""


def approx_distinct_customers(
    spark: SparkSession, data_dir: str, *, keep_in: str | None = None
) -> DataFrame:
    """Estimate distinct customers per app and day, and overall, from stored daily sketches."""
    daily_sketches = sketches.daily_customer_sketches(
        Dataset(spark, data_dir).requests()
    )
    stored_sketches = files.write_parquet(
        daily_sketches, files.join(keep_in or create_scratch_folder(spark), "sketches")
    )
    return sketches.approx_distinct_customers(stored_sketches)


def hourly_traffic_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    cut: datetime = CUTOFF,
    keep_in: str | None = None,
) -> DataFrame:
    """Return forecast and actual hourly hits per app for the week starting at `cut`."""
    return forecast.hourly_traffic_forecast(
        Dataset(spark, data_dir).requests(),
        cut,
        keep_in or create_scratch_folder(spark),
    )

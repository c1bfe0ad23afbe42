"""Queries for search activity and keywords."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs import prefix_scores
from footfall.operators import search, sketches
from footfall.operators.report_order import add_report_row_numbers
from footfall.plans.workspace import create_scratch_folder
from footfall.queries.definitions import EVENTS, RECENCY_WEIGHTS
from footfall.queries.period import AS_OF, CUTOFF
from footfall.queries.requests import search_events
from footfall.sources import files
from footfall.sources.dataset import Dataset


def ordered_group_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches per customer and community group, with rows numbered in report order."""
    return add_report_row_numbers(
        search.group_search_counts(search_events(spark, data_dir)),
        "corp_id",
        "group_id",
    )


ORDERED_GROUP_REPORT_SQL = f"""WITH {EVENTS}
SELECT row_number() OVER (ORDER BY strlen(corp_id), corp_id, strlen(group_id), group_id) AS seq, *
FROM group_searches"""


def top_prefixes(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the top ten search prefixes by recency-weighted score, overall and per first character."""
    return search.top_prefixes(
        search.hot_prefixes(search_events(spark, data_dir), as_of)
    )


TOP_PREFIXES_SQL = f"""WITH {RECENCY_WEIGHTS}
SELECT starts_with, row_number() OVER (PARTITION BY starts_with ORDER BY round(score, 6) DESC, prefix)::INT AS place,
       prefix, score
FROM (SELECT unnest(['', prefix[1]]) AS starts_with, * FROM prefix_scores) QUALIFY place <= 10"""


def shared_prefix_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    cut: datetime = CUTOFF,
    keep_in: str | None = None,
) -> DataFrame:
    """Run both scoring jobs against a shared score table and return it with its top ten prefixes ranked.

    Deliveries before `cut` are scored incrementally, then the full log is rescored at `as_of`, and then the
    remaining deliveries are scored. Each file counts once, with its most recently computed scores.
    """
    dataset = Dataset(spark, data_dir)
    table_path = files.join(keep_in or create_scratch_folder(spark), "scores")
    log_path = dataset.path("log_lines")
    deliveries_path = dataset.path("log_files")
    prefix_scores.score_deliveries(
        spark, log_path, deliveries_path, table_path, before=cut
    )
    prefix_scores.hot_prefixes(spark, log_path, table_path, as_of)
    totals = prefix_scores.score_deliveries(
        spark, log_path, deliveries_path, table_path, since=cut
    )
    return search.with_prefix_ranks(totals.withColumnRenamed("batches", "files"))


SHARED_PREFIX_SCORES_SQL = f"""WITH {EVENTS},
last_scored AS (
    SELECT *, CASE WHEN delivered_at >= TIMESTAMP '{CUTOFF}' THEN delivered_at ELSE TIMESTAMP '{AS_OF}' END AS as_of
    FROM searches LEFT JOIN log_files USING (file_name)),
ranked AS (
    SELECT prefix, sum(heat) AS score, count(DISTINCT file_name) AS files,
           row_number() OVER (ORDER BY round(sum(heat), 6) DESC, prefix)::INT AS place
    FROM (SELECT keyword[1:n] AS prefix, 1 / greatest(date_sub('hour', ts, as_of), 1) AS heat, file_name
          FROM last_scored, range(1, 6) t(n) WHERE ts <= as_of AND n <= length(keyword))
    GROUP BY prefix)
SELECT * REPLACE (CASE WHEN place <= 10 THEN place END AS place) FROM ranked"""


def typeahead_suggestions(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    keep_in: str | None = None,
) -> DataFrame:
    """Build the type-ahead table: the top ten keywords per prefix by recency-weighted score."""
    output_path = files.join(keep_in or create_scratch_folder(spark), "suggestions")
    return prefix_scores.typeahead_suggestions(
        spark, Dataset(spark, data_dir).path("log_lines"), output_path, as_of
    )


TYPEAHEAD_SUGGESTIONS_SQL = f"""WITH {RECENCY_WEIGHTS}
SELECT prefix, row_number() OVER (PARTITION BY prefix ORDER BY round(sum(heat), 6) DESC, keyword)::INT AS place,
       keyword, sum(heat) AS score
FROM prefixed GROUP BY prefix, keyword QUALIFY place <= 10"""


def typeahead_backtest(
    spark: SparkSession, data_dir: str, *, cut: datetime = CUTOFF
) -> DataFrame:
    """Evaluate type-ahead suggestions built at `cut` against later searches, for recency and count rankings."""
    return search.typeahead_backtest(search_events(spark, data_dir), cut)


TYPEAHEAD_BACKTEST_SQL = f"""WITH {EVENTS},
settings AS (SELECT scoring, n::INT AS typed FROM unnest(['recency', 'count']) s(scoring), range(1, 6) t(n)),
typing AS (SELECT *, keyword[1:typed] AS prefix FROM searches, settings WHERE typed <= length(keyword)),
scores AS (
    SELECT scoring, prefix, keyword,
           sum(if(scoring = 'count', 1, 1 / greatest(date_sub('hour', ts, TIMESTAMP '{CUTOFF}'), 1))) AS score
    FROM typing WHERE ts <= TIMESTAMP '{CUTOFF}' GROUP BY ALL),
lists AS (
    SELECT *, row_number() OVER (PARTITION BY scoring, prefix ORDER BY round(score, 6) DESC, keyword) AS place
    FROM scores QUALIFY place <= 10),
trials AS (FROM typing LEFT JOIN lists USING (scoring, prefix, keyword) WHERE ts > TIMESTAMP '{CUTOFF}')
SELECT scoring, typed, count(keyword) AS searches, count(place) AS found,
       coalesce(sum(1 / place), 0) / nullif(count(keyword), 0) AS reciprocal_rank
FROM settings LEFT JOIN trials USING (scoring, typed) GROUP BY ALL"""


def group_hot_keywords(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the top five keywords per community group by recency-weighted score."""
    return search.group_hot_keywords(search_events(spark, data_dir), as_of)


GROUP_HOT_KEYWORDS_SQL = f"""WITH {RECENCY_WEIGHTS}
SELECT group_id, row_number() OVER (PARTITION BY group_id ORDER BY round(sum(heat), 6) DESC, keyword)::INT AS place,
       keyword, sum(heat) AS score, count(DISTINCT corp_id) AS customers
FROM heated WHERE group_id IS NOT NULL GROUP BY group_id, keyword QUALIFY place <= 5"""


def trending_keywords(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return keywords with a much higher search rate in the last three days than in the preceding three weeks."""
    return search.trending_keywords(search_events(spark, data_dir), as_of)


TRENDING_KEYWORDS_SQL = f"""WITH {EVENTS},
aged AS (SELECT keyword, DATE '{AS_OF.date()}' - ts::DATE AS days_ago FROM searches WHERE keyword IS NOT NULL),
counted AS (
    SELECT keyword, count(*) FILTER (days_ago BETWEEN 1 AND 3) AS recent,
           count(*) FILTER (days_ago BETWEEN 4 AND 24) AS earlier
    FROM aged GROUP BY ALL)
SELECT *, 7 * recent / (earlier + 1) AS lift FROM counted WHERE recent >= 2 AND lift >= 3"""


def search_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute product clicks to the customer's latest search keyword within a ten-minute window."""
    return search.search_click_attribution(Dataset(spark, data_dir).requests())


SEARCH_CLICK_ATTRIBUTION_SQL = f"""WITH {EVENTS},
asked AS (SELECT corp_id, ts, min(keyword) AS keyword FROM searches WHERE keyword IS NOT NULL GROUP BY ALL)
SELECT keyword, product_id, count(*) AS clicks, count(DISTINCT c.corp_id) AS customers
FROM product_clicks c ASOF JOIN asked ON asked.corp_id = c.corp_id AND asked.ts <= c.ts
WHERE date_diff('second', asked.ts, c.ts) <= 600 GROUP BY ALL"""


def approx_frequent_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent search keywords using bounded memory."""
    return sketches.approx_frequent_keywords(search_events(spark, data_dir))

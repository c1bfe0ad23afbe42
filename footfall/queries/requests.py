"""Queries for log files, parsed requests and the events extracted from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import requests
from footfall.operators.requests import GROUP_INDEX, KEYWORD_INDEX
from footfall.queries.definitions import EVENTS, REQUESTS
from footfall.sources.access_log import summarize_log_files
from footfall.sources.dataset import Dataset

# Endpoints that customers use to browse products, categories and community groups.
BROWSING_PATHS = (
    "/mobile/queryQuoteAndArticle",
    "/mobile/query.*Search",
    "/mobile/query(Quan.*|Subscribe[0-9])",
)


def count_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-empty log files (observed days), those without valid requests, and the empty files."""
    dataset = Dataset(spark, data_dir)
    return summarize_log_files(dataset.table("log_lines"), dataset.table("log_files"))


COUNT_LOG_FILES_SQL = f"""WITH {REQUESTS}
SELECT (SELECT count(DISTINCT file_name) FROM log_lines) AS n_files,
       (SELECT count(DISTINCT file_name) FROM log_lines ANTI JOIN requests USING (file_name)) AS n_without_requests,
       (SELECT count(*) FROM log_files ANTI JOIN log_lines USING (file_name)) AS n_empty"""


def classify_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each request by whether it has a customer ID and arguments."""
    classified = requests.classify_requests(Dataset(spark, data_dir).requests())
    return classified.select("file_name", "line_no", "app", "shape")


CLASSIFY_REQUESTS_SQL = f"""WITH {REQUESTS}
SELECT file_name, line_no, app,
       CASE WHEN corp_id IS NULL THEN if(args IS NULL, 'anonymous_no_args', 'anonymous_args')
            WHEN regexp_full_match(corp_id, '[0-9]+') THEN if(args IS NULL, 'identified_no_args', 'identified_args')
            ELSE 'other' END AS shape
FROM requests"""


def filter_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    path: str | None = None,
    path_patterns: Sequence[str] = BROWSING_PATHS,
    identified: bool = True,
) -> DataFrame:
    """Filter requests, by default to those from identified customers on the browsing endpoints."""
    return requests.filter_requests(
        Dataset(spark, data_dir).requests(), path, path_patterns, identified
    )


FILTER_REQUESTS_SQL = f"""WITH {REQUESTS}
SELECT * EXCLUDE (day) FROM requests
WHERE corp_id IS NOT NULL AND regexp_full_match(path, '{"|".join(BROWSING_PATHS)}')"""


def product_click_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one click event per product in each quote request."""
    return requests.product_click_events(Dataset(spark, data_dir).requests())


PRODUCT_CLICK_EVENTS_SQL = f"WITH {EVENTS} SELECT * FROM product_clicks"


def category_click_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one click event per request for a category's subscription page."""
    return requests.category_click_events(Dataset(spark, data_dir).requests())


CATEGORY_CLICK_EVENTS_SQL = f"WITH {EVENTS} SELECT * FROM category_clicks"


def search_events(
    spark: SparkSession,
    data_dir: str,
    *,
    group_index: int = GROUP_INDEX,
    keyword_index: int = KEYWORD_INDEX,
) -> DataFrame:
    """Extract the group and keyword from each search request."""
    return requests.search_events(
        Dataset(spark, data_dir).requests(), group_index, keyword_index
    )


SEARCH_EVENTS_SQL = f"WITH {EVENTS} SELECT * EXCLUDE (file_name) FROM searches"

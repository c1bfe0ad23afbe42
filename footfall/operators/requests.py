"""Filter requests and extract events from their arguments. None of these transformations shuffle.

Events come only from requests with a numeric customer id and non-null arguments. Arguments are not
always valid JSON, so they are parsed as plain text and split on every comma, even inside quotes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    get,
    lit,
    regexp_extract,
    split,
    trim,
    when,
)

from footfall.functions.evaluation import evaluate_once
from footfall.functions.text import (
    is_digits,
    matches_any,
    null_if_marker,
    remove_quotes,
)

# Endpoints for product clicks, category clicks and searches.
PRODUCT_PATH = "/mobile/queryQuoteAndArticle"
CATEGORY_PATH = "/mobile/querySubscribe2"
SEARCH_PATH = "/mobile/queryQuanPublishBySearch"

# Zero-based positions of the community group and the keyword in a search request's arguments.
GROUP_INDEX = 1
KEYWORD_INDEX = 3


def classify_requests(requests: DataFrame) -> DataFrame:
    """Add `shape`, indicating whether a request has a customer id and arguments; non-numeric ids get `other`."""
    customer_label = when(col("corp_id").isNull(), "anonymous").when(
        is_digits(col("corp_id")), "identified"
    )
    args_suffix = when(col("args").isNull(), "_no_args").otherwise("_args")
    return requests.withColumn(
        "shape", coalesce(concat(customer_label, args_suffix), lit("other"))
    )


def filter_requests(
    requests: DataFrame,
    path: str | None = None,
    path_patterns: Sequence[str] | None = None,
    identified: bool = False,
) -> DataFrame:
    """Apply each given filter: exact `path`, full match on any of `path_patterns`, and non-null customer id."""
    if path is not None:
        requests = requests.filter(col("path") == path)
    if path_patterns is not None:
        requests = requests.filter(matches_any(col("path"), path_patterns))
    return requests.filter(col("corp_id").isNotNull()) if identified else requests


def filter_valid_timestamps(df: DataFrame) -> DataFrame:
    """Keep the requests or events whose timestamp was parsed successfully."""
    return df.withColumn("ts", evaluate_once(col("ts"))).filter(col("ts").isNotNull())


def customer_requests(requests: DataFrame) -> DataFrame:
    """Return the requests that have both a customer id and a valid timestamp."""
    return filter_valid_timestamps(filter_requests(requests, identified=True))


def product_click_events(requests: DataFrame, path: str = PRODUCT_PATH) -> DataFrame:
    """Return one `(corp_id, product_id, ts)` row per product in a quote request, keeping duplicates."""
    clicks = _filter_event_requests(requests, path).select(
        "corp_id", explode(_extract_product_ids()).alias("product_id"), "ts"
    )
    return clicks.filter(null_if_marker(col("product_id")).isNotNull())


def category_click_events(requests: DataFrame, path: str = CATEGORY_PATH) -> DataFrame:
    """Return one `(corp_id, parent_id, ts)` row per request for a category's subscription page."""
    clicks = _filter_event_requests(requests, path).select(
        "corp_id", _extract_category_id().alias("parent_id"), "ts"
    )
    return clicks.filter(null_if_marker(col("parent_id")).isNotNull())


def search_events(
    requests: DataFrame,
    group_index: int = GROUP_INDEX,
    keyword_index: int = KEYWORD_INDEX,
    path: str = SEARCH_PATH,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one `(corp_id, group_id, keyword, ts, *keep)` row per search; `group_id` and `keyword` may be null."""
    searches = _filter_event_requests(requests, path).withColumn(
        "pieces", evaluate_once(split("args", ","))
    )
    return searches.select(
        "corp_id",
        null_if_marker(get("pieces", group_index)).alias("group_id"),
        null_if_marker(_extract_keyword(col("pieces"), keyword_index)).alias("keyword"),
        "ts",
        *keep,
    )


def click_events(requests: DataFrame) -> DataFrame:
    """Extract product and category clicks in one scan as `(corp_id, product_id, parent_id, ts)`, with one id null."""
    return _extract_clicks_and_other_events(
        requests, CATEGORY_PATH, _extract_category_id(), "parent_id"
    )


def click_and_keyword_events(requests: DataFrame) -> DataFrame:
    """Extract product clicks and keyword searches in one scan as `(corp_id, product_id, keyword, ts)`."""
    return _extract_clicks_and_other_events(
        requests,
        SEARCH_PATH,
        _extract_keyword(split("args", ","), KEYWORD_INDEX),
        "keyword",
    )


def event_targets(requests: DataFrame) -> DataFrame:
    """Extract `(corp_id, path, target)` for each clicked product, clicked category and searched group in one scan."""
    path = col("path")
    category_or_group_id = when(
        path == CATEGORY_PATH, _extract_category_id()
    ).otherwise(get(split("args", ","), GROUP_INDEX))
    target = explode(
        when(path == PRODUCT_PATH, _extract_product_ids()).otherwise(
            array(category_or_group_id)
        )
    ).alias("target")
    events = _filter_event_requests(
        requests, PRODUCT_PATH, CATEGORY_PATH, SEARCH_PATH
    ).select("corp_id", path, target)
    return events.filter(null_if_marker(col("target")).isNotNull())


def _extract_clicks_and_other_events(
    requests: DataFrame, other_path: str, other_value: Column, other_alias: str
) -> DataFrame:
    is_product_click = col("path") == PRODUCT_PATH
    value = col("value")
    events = _filter_event_requests(requests, PRODUCT_PATH, other_path).withColumn(
        "value",
        explode(
            when(is_product_click, _extract_product_ids()).otherwise(array(other_value))
        ),
    )
    return events.filter(null_if_marker(value).isNotNull()).select(
        "corp_id",
        when(is_product_click, value).alias("product_id"),
        when(~is_product_click, value).alias(other_alias),
        "ts",
    )


def _filter_event_requests(requests: DataFrame, *paths: str) -> DataFrame:
    return requests.filter(
        col("path").isin(*paths) & is_digits(col("corp_id")) & col("args").isNotNull()
    )


def _extract_product_ids() -> Column:
    return split(remove_quotes(col("args")), ",")


def _extract_category_id() -> Column:
    return regexp_extract("args", ":([^,}]*)", 1)


def _extract_keyword(tokens: Column, index: int) -> Column:
    return trim(remove_quotes(get(tokens, index)))

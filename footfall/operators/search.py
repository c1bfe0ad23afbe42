"""Search analytics: keyword popularity, type-ahead suggestions and search-to-click attribution.

Most functions take `searches`, the output of `search_events`. A search's recency weight (`heat`) at
`as_of` is 1 / max(age in whole hours, 1). Searches with no timestamp or after `as_of` are not scored.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    floor,
    greatest,
    inline,
    lag,
    lead,
    length,
    lit,
    sequence,
    struct,
    substring,
    try_divide,
    when,
)

from footfall.functions.clock import (
    SECONDS_PER_HOUR,
    day_of,
    epoch_seconds,
    timestamp_ntz_literal,
    seconds_between,
)
from footfall.functions.text import prefixes
from footfall.operators.requests import (
    click_and_keyword_events,
    filter_valid_timestamps,
)
from footfall.plans.joins import skew_aware_join
from footfall.plans.ranking import number_rows, top_k
from footfall.plans.workspace import materialize

# Maximum prefix length, in characters, for type-ahead suggestions.
MAX_PREFIX_LEN = 5
# A click is attributed to a search if it occurs at most this many seconds later.
ATTRIBUTION_WINDOW_SECONDS = 600
# Round scores to this precision when ranking, so that floating-point summation order cannot break a tie.
_RANK_DECIMALS = 6


def group_search_counts(searches: DataFrame) -> DataFrame:
    """Count searches per customer and community group, returning `(corp_id, group_id, searches)`."""
    group_searches = searches.filter(col("group_id").isNotNull())
    return group_searches.groupBy("corp_id", "group_id").agg(
        count("*").alias("searches")
    )


def aggregate_prefix_scores(
    searches: DataFrame, as_of: Column, *group_cols: str, max_len: int = MAX_PREFIX_LEN
) -> DataFrame:
    """Sum recency weights as `score` and count `searches` by `group_cols` and keyword prefix. Supports streaming."""
    search_prefixes = _with_recency_weight(searches, as_of).withColumn(
        "prefix", explode(prefixes(col("keyword"), max_len))
    )
    return search_prefixes.groupBy(*group_cols, "prefix").agg(
        F.sum("heat").alias("score"), count("*").alias("searches")
    )


def hot_prefixes(
    searches: DataFrame, as_of: datetime, max_len: int = MAX_PREFIX_LEN
) -> DataFrame:
    """Return `(prefix, score)`, summing recency weights for every keyword prefix up to `max_len` characters."""
    return aggregate_prefix_scores(
        searches, timestamp_ntz_literal(as_of), max_len=max_len
    ).select("prefix", "score")


def top_prefixes(
    scores: DataFrame, k: int = 10, starts_with: str | None = None
) -> DataFrame:
    """Return the `k` highest-scoring prefixes that begin with `starts_with`.

    If `starts_with` is None, return one ranking per first character and an overall one keyed by the empty string.
    """
    if starts_with is None:
        candidates = scores.withColumn(
            "starts_with", explode(array(lit(""), substring("prefix", 1, 1)))
        )
    else:
        matching_scores = scores.filter(col("prefix").startswith(starts_with))
        candidates = matching_scores.withColumn(
            "starts_with", substring("prefix", 1, len(starts_with))
        )
    return _top_k_by_score(candidates, ["starts_with"], "prefix", k).select(
        "starts_with", "place", "prefix", "score"
    )


def with_prefix_ranks(scores: DataFrame, k: int = 10) -> DataFrame:
    """Add a `place` rank to a stored table with one row per `prefix`. Prefixes outside the top `k` get null."""
    top_ranked = _top_k_by_score(
        scores.withColumn("chart", lit(0)), ["chart"], "prefix", k
    )
    return scores.join(
        materialize(top_ranked.select("prefix", "place")), "prefix", "left"
    )


def rank_prefixes_per_delivery(
    scores: DataFrame, deliveries: DataFrame, k: int = 10, starts_with: str = ""
) -> DataFrame:
    """Return the top `k` prefixes beginning with `starts_with`, by cumulative `score` after each delivery.

    `deliveries` has one row per `file_name` and is processed in `delivered_at`, then file name, order. `scores`
    holds each delivery's score increment per `prefix`. `previous_place` is null for a new entry.

    Cumulative scores never decrease, so a prefix outranked by k others at its last update cannot have entered
    the top k since. Only k totals per delivery are therefore carried forward, instead of every prefix.
    """
    delivery_seq = col("seq")
    numbered_deliveries = number_rows(deliveries, [], ["delivered_at", "file_name"])
    prefix_window = Window.partitionBy("prefix").orderBy(delivery_seq)
    running_totals = skew_aware_join(
        scores.filter(col("prefix").startswith(starts_with)),
        numbered_deliveries,
        ["file_name"],
    ).select(
        delivery_seq,
        "prefix",
        F.sum("score").over(prefix_window).alias("score"),
        coalesce(lead(delivery_seq).over(prefix_window) - 1, "group_rows").alias(
            "stands_until"
        ),
    )
    forward_filled = _top_k_by_score(running_totals, ["seq"], "prefix", k).withColumn(
        "seq", explode(sequence(delivery_seq, "stands_until"))
    )
    previous_rank = when(
        lag(delivery_seq).over(prefix_window) == delivery_seq - 1,
        lag("place").over(prefix_window),
    )
    rankings = _top_k_by_score(forward_filled, ["seq"], "prefix", k).withColumn(
        "previous_place", previous_rank
    )
    return rankings.join(numbered_deliveries, "seq").select(
        "file_name", "place", "prefix", "score", "previous_place"
    )


def typeahead_suggestions(
    searches: DataFrame, as_of: datetime, k: int = 10, max_len: int = MAX_PREFIX_LEN
) -> DataFrame:
    """Return the top `k` keyword completions for each prefix, ranked by recency-weighted score."""
    keyword_scores = (
        _with_recency_weight(searches, timestamp_ntz_literal(as_of))
        .groupBy("keyword")
        .agg(F.sum("heat").alias("score"))
    )
    completions = keyword_scores.withColumn(
        "prefix", explode(prefixes(col("keyword"), max_len))
    )
    return _top_k_by_score(completions, ["prefix"], "keyword", k).select(
        "prefix", "place", "keyword", "score"
    )


def typeahead_backtest(
    searches: DataFrame, cutoff: datetime, k: int = 10, max_len: int = MAX_PREFIX_LEN
) -> DataFrame:
    """Evaluate `typeahead_suggestions` as of `cutoff` on later searches, against a count-based baseline.

    Returns one row per `scoring` method (`recency` or `count`) and prefix length (`typed`). `searches` counts
    the holdout searches with a keyword at least that long, and `found` counts those whose keyword was
    suggested. `reciprocal_rank` is their mean reciprocal rank (MRR), with misses scored as 0. Holdout counts
    are carried through the ranking with each keyword, which avoids a join.
    """
    is_training = col("ts") <= timestamp_ntz_literal(cutoff)
    holdout_count = col("later")
    scoring_weights = {
        "recency": _recency_weight(timestamp_ntz_literal(cutoff)),
        "count": lit(1.0),
    }
    score_structs = [
        struct(
            lit(name).alias("scoring"), F.sum(when(is_training, weight)).alias("score")
        )
        for name, weight in scoring_weights.items()
    ]
    by_keyword = (
        filter_valid_timestamps(searches)
        .filter(col("keyword").isNotNull())
        .groupBy("keyword")
    )
    keyword_stats = materialize(
        by_keyword.agg(
            array(*score_structs).alias("scores"), count_if(~is_training).alias("later")
        )
    )
    completions = (
        keyword_stats.select("keyword", holdout_count, inline("scores"))
        .withColumn("prefix", explode(prefixes(col("keyword"), max_len)))
        .withColumn("typed", length("prefix"))
    )
    suggestions = _top_k_by_score(
        completions.filter(col("score").isNotNull()),
        ["scoring", "prefix"],
        "keyword",
        k,
    )
    group_cols, zero = ["scoring", "typed"], lit(0)
    prefix_lengths = searches.sparkSession.range(1, max_len + 1, numPartitions=1)
    evaluation_rows = (
        completions.select(
            *group_cols, holdout_count, zero.alias("found"), zero.alias("credit")
        )
        .union(
            suggestions.select(
                *group_cols, zero, holdout_count, holdout_count / col("place")
            )
        )
        .union(
            prefix_lengths.select(
                explode(lit(list(scoring_weights))),
                col("id").cast("int"),
                zero,
                zero,
                zero,
            )
        )
    )
    return evaluation_rows.groupBy(group_cols).agg(
        F.sum(holdout_count).alias("searches"),
        F.sum("found").alias("found"),
        try_divide(F.sum("credit"), F.sum(holdout_count)).alias("reciprocal_rank"),
    )


def group_hot_keywords(searches: DataFrame, as_of: datetime, k: int = 5) -> DataFrame:
    """Return each community group's top `k` keywords by recency-weighted score, with distinct `customers` counts."""
    group_searches = _with_recency_weight(
        searches, timestamp_ntz_literal(as_of)
    ).filter(col("group_id").isNotNull())
    keyword_scores = group_searches.groupBy("group_id", "keyword").agg(
        F.sum("heat").alias("score"), count_distinct("corp_id").alias("customers")
    )
    return _top_k_by_score(keyword_scores, ["group_id"], "keyword", k).select(
        "group_id", "place", "keyword", "score", "customers"
    )


def trending_keywords(
    searches: DataFrame,
    as_of: datetime,
    recent_days: int = 3,
    baseline_days: int = 21,
    min_recent: int = 2,
    min_lift: float = 3,
) -> DataFrame:
    """Return keywords with at least `min_recent` recent searches and a `lift` of at least `min_lift`.

    `lift` is the daily search rate over the `recent_days` before the `as_of` date divided by the rate over
    the preceding `baseline_days`, with add-one smoothing on the baseline count.
    """
    days_ago = datediff(day_of(timestamp_ntz_literal(as_of)), day_of(col("ts")))
    period_searches = filter_valid_timestamps(searches).filter(
        col("keyword").isNotNull() & days_ago.between(1, recent_days + baseline_days)
    )
    counts = period_searches.groupBy("keyword").agg(
        count_if(days_ago <= recent_days).alias("recent"),
        count_if(days_ago > recent_days).alias("earlier"),
    )
    counts_with_lift = counts.withColumn(
        "lift", (baseline_days / recent_days) * col("recent") / (col("earlier") + 1)
    )
    return counts_with_lift.filter(
        (col("recent") >= min_recent) & (col("lift") >= min_lift)
    )


def search_click_attribution(
    requests: DataFrame, follow_seconds: int = ATTRIBUTION_WINDOW_SECONDS
) -> DataFrame:
    """Attribute each click to the customer's latest search and return `(keyword, product_id, clicks, customers)`.

    The search must occur at most `follow_seconds` before the click; ties are broken by smallest keyword.
    This is an as-of join over distinct seconds, partitioned into time buckets of `follow_seconds`. Searches
    are replicated into the next bucket, so a window partition has at most `2 * follow_seconds` rows.
    """
    events = materialize(
        filter_valid_timestamps(click_and_keyword_events(requests))
        .groupBy(
            "corp_id", epoch_seconds(col("ts")).alias("second"), "product_id", "keyword"
        )
        .count()
    )
    second = col("second")
    is_search = col("keyword").isNotNull()
    event_bucket = floor(second / follow_seconds)
    buckets = when(is_search, array(event_bucket, event_bucket + 1)).otherwise(
        array(event_bucket)
    )
    bucket_window = Window.partitionBy("corp_id", "slot").orderBy(second)
    latest_searches = (
        events.groupBy("corp_id", "second")
        .agg(F.min("keyword").alias("keyword"))
        .withColumn("slot", explode(buckets))
        .withColumn(
            "latest",
            F.max(when(is_search, struct("second", "keyword"))).over(bucket_window),
        )
        .filter(
            (col("slot") == event_bucket)
            & (second - col("latest.second") <= follow_seconds)
        )
        .select("corp_id", "second", "latest.keyword")
    )
    attributed_clicks = skew_aware_join(
        events.filter(~is_search).drop("keyword"),
        latest_searches,
        ["corp_id", "second"],
    )
    return attributed_clicks.groupBy("keyword", "product_id").agg(
        F.sum("count").alias("clicks"), count_distinct("corp_id").alias("customers")
    )


def _recency_weight(as_of: Column) -> Column:
    age_hours = floor(seconds_between(col("ts"), as_of) / SECONDS_PER_HOUR)
    return 1 / greatest(age_hours, lit(1))


def _with_recency_weight(searches: DataFrame, as_of: Column) -> DataFrame:
    valid_searches = filter_valid_timestamps(searches).filter(
        col("keyword").isNotNull() & (col("ts") <= as_of)
    )
    return valid_searches.withColumn("heat", _recency_weight(as_of))


def _top_k_by_score(
    df: DataFrame, group_cols: Sequence[str], tiebreak_col: str, k: int
) -> DataFrame:
    return top_k(
        df, group_cols, [F.round("score", _RANK_DECIMALS).desc(), tiebreak_col], k
    )

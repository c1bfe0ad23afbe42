"""Build the typeahead tables: persistent prefix scores and keyword suggestions.

`hot_prefixes` and `score_deliveries` can write to the same `ScoreTable`. Each log file is counted once, using
the scores from whichever job processed it last.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from footfall.functions.clock import timestamp_ntz_literal
from footfall.jobs import inputs
from footfall.jobs.score_table import ScoreTable
from footfall.operators import search
from footfall.operators.requests import search_events
from footfall.plans.joins import skew_aware_join
from footfall.plans.workspace import materialize
from footfall.sources import files
from footfall.sources.delimited import write_table
from footfall.sources.logs import Log, get_arrived_files, collect_file_names


def hot_prefixes(
    spark: SparkSession,
    log: str,
    table: str,
    as_of: datetime,
    *,
    exclude_robots: bool = False,
) -> DataFrame:
    """Update the score table with the searches from every file in a log, weighted by their age at `as_of`."""
    score_table = ScoreTable(spark, table)
    access_log = inputs.log(spark, log)
    files_df = access_log.files().withColumns(
        {"listed_as": col("file_name"), "as_of": timestamp_ntz_literal(as_of)}
    )
    searches_df = search_events(
        inputs.requests(spark, log, exclude_robots), keep=["file_name"]
    )
    return score_table.replace(
        access_log.folder(),
        files_df,
        search.aggregate_prefix_scores(
            searches_df, timestamp_ntz_literal(as_of), "file_name"
        ),
    )


def score_deliveries(
    spark: SparkSession,
    log: str,
    deliveries: str,
    table: str,
    *,
    only: Sequence[str] = (),
    since: datetime | None = None,
    before: datetime | None = None,
) -> DataFrame:
    """Update the score table with delivered log files, scoring each as of its delivery time.

    Deliveries can be filtered by name with `only`, or by time with `since` (inclusive) and `before` (exclusive).
    """
    deliveries_df = inputs.read_deliveries(spark, deliveries)
    if only:
        deliveries_df = deliveries_df.filter(col("file_name").isin(*only))
    if since:
        deliveries_df = deliveries_df.filter(
            col("delivered_at") >= timestamp_ntz_literal(since)
        )
    if before:
        deliveries_df = deliveries_df.filter(
            col("delivered_at") < timestamp_ntz_literal(before)
        )
    return accumulate_deliveries(inputs.log(spark, log), deliveries_df, table)


def top_prefixes(
    spark: SparkSession,
    table: str,
    output: str,
    *,
    k: int = 10,
    starts_with: str | None = None,
) -> DataFrame:
    """Rank the score table's top `k` prefixes: overall and by first character, or those matching `starts_with`."""
    ranked_df = search.top_prefixes(read_prefix_totals(spark, table), k, starts_with)
    write_table(ranked_df.orderBy("starts_with", "place"), output)
    return ranked_df


def prefix_charts(
    spark: SparkSession,
    table: str,
    output: str,
    *,
    deliveries: str | None = None,
    k: int = 10,
    starts_with: str = "",
) -> DataFrame:
    """Write the top `k` prefixes after each file in the score table, with their previous ranks, as Parquet.

    Files are ordered by their `as_of` time. If `deliveries` is given, rankings cover the listed files instead,
    regardless of which job scored them and including files that contributed no scores. The log is not read.
    """
    score_table = ScoreTable(spark, table, must_exist=True)
    files.require_absent(spark, output)
    deliveries_df = inputs.read_deliveries(spark, deliveries) if deliveries else None
    return files.write_parquet(
        score_table.charts(deliveries_df, k, starts_with), output
    )


def typeahead_suggestions(
    spark: SparkSession,
    log: str,
    output: str,
    as_of: datetime,
    *,
    exclude_robots: bool = False,
) -> DataFrame:
    """Write the top keywords for each prefix, sorted so that a lookup by prefix reads one row group."""
    files.require_absent(spark, output)
    suggestions_df = search.typeahead_suggestions(
        search_events(inputs.requests(spark, log, exclude_robots)), as_of
    )
    return files.write_parquet(suggestions_df.orderBy("prefix", "place"), output)


def accumulate_prefix_scores(
    scores_df: DataFrame, path: str, batch_id: str, as_of: datetime | None = None
) -> DataFrame:
    """Store a `(prefix, score)` batch and return the totals. Without `as_of`, it sorts first in the ranking history."""
    score_table = ScoreTable(scores_df.sparkSession, path)
    batch_name = lit(batch_id)
    metadata_cols = {
        "file_name": batch_name,
        "listed_as": batch_name,
        "as_of": timestamp_ntz_literal(as_of) if as_of else lit(None),
    }
    metadata_df = scores_df.sparkSession.range(1, numPartitions=1).withColumns(
        metadata_cols
    )
    return score_table.replace(
        "", metadata_df, scores_df.withColumn("file_name", batch_name)
    )


def accumulate_deliveries(log: Log, deliveries: DataFrame, path: str) -> DataFrame:
    """Score the delivered files present in the log in a single pass and return the totals."""
    score_table = ScoreTable(deliveries.sparkSession, path)
    log_dir = log.folder()
    arrived_df = get_arrived_files(log, score_table.files_below(log_dir), deliveries)
    files_df = materialize(arrived_df.withColumnRenamed("delivered_at", "as_of"))
    searches_df = skew_aware_join(
        search_events(log.requests(collect_file_names(files_df)), keep=["file_name"]),
        files_df,
        ["file_name"],
    )
    return score_table.replace(
        log_dir,
        files_df,
        search.aggregate_prefix_scores(searches_df, col("as_of"), "file_name"),
    )


def read_prefix_totals(spark: SparkSession, path: str) -> DataFrame:
    """Read each prefix's total score and number of contributing files as `(prefix, score, batches)`."""
    return ScoreTable(spark, path, must_exist=True).totals()

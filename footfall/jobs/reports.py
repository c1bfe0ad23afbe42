"""Count reports over a log directory, written as headerless TSV."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, col, count, expr, lit

from footfall.jobs import inputs
from footfall.operators import inactivity, interest, search, traffic
from footfall.operators.inactivity import ACTIVE, DEFAULT_RULE, ActivityRule
from footfall.operators.report_order import click_target_sort_key, sort_report
from footfall.operators.requests import search_events
from footfall.plans.stages import StagedRun
from footfall.plans.workspace import materialize
from footfall.sources import files
from footfall.sources.delimited import read_table, write_by_app, write_table
from footfall.sources.logs import Log

REPORT_SCHEMAS = {
    "hits_by_app": "app string, hits bigint",
    "hits_by_hour": "hour int, hits bigint",
    "click_counts": "corp_id string, product_id string, parent_id string, clicks bigint",
    "group_search_counts": "corp_id string, group_id string, searches bigint",
    "inactive_customers": "app string, corp_id string, times string",
    "inactive_counts": "app string, inactive bigint",
    "inactive_ratio": "app string, inactive bigint, customers bigint, ratio double",
}

# Maps each report written by `log_reports` to the SQL expression summed for its manifest total.
LOG_REPORT_COUNTS = {
    "hits_by_app": "hits",
    "hits_by_hour": "hits",
    "click_counts": "clicks",
    "group_search_counts": "searches",
    "inactive_customers": "size(split(times, ','))",
}


def read_report(spark: SparkSession, path: str, report_name: str) -> DataFrame:
    """Read a saved report using its schema from `REPORT_SCHEMAS`."""
    return read_table(spark, path, REPORT_SCHEMAS[report_name])


def hits_by_app(spark: SparkSession, log: str, output: str) -> DataFrame:
    """Count requests per app."""
    write_table(traffic.hits_by_app(inputs.requests(spark, log)), output)
    return read_report(spark, output, "hits_by_app")


def hits_by_hour(
    spark: SparkSession,
    log: str,
    output: str,
    *,
    path_patterns: Sequence[str] = (),
    fold_noon: bool = False,
) -> DataFrame:
    """Count requests per hour of day, optionally filtered by path pattern."""
    write_table(
        traffic.hits_by_hour(
            inputs.requests(spark, log), path_patterns or None, fold_noon
        ),
        output,
    )
    return read_report(spark, output, "hits_by_hour")


def click_counts(spark: SparkSession, log: str, output: str) -> DataFrame:
    """Count product and category clicks per customer, sorted in the published report order."""
    write_table(_click_report(inputs.requests(spark, log)), output)
    return read_report(spark, output, "click_counts")


def group_search_counts(spark: SparkSession, log: str, output: str) -> DataFrame:
    """Count community group searches per customer, sorted in the published report order."""
    write_table(_group_report(inputs.requests(spark, log)), output)
    return read_report(spark, output, "group_search_counts")


def inactive_customers(
    spark: SparkSession,
    log: str,
    output: str,
    *,
    rule: ActivityRule = DEFAULT_RULE,
    day_folders: bool = False,
) -> DataFrame:
    """Write inactive customers and their request times, partitioned by app."""
    files.require_absent(spark, output)
    source = inputs.log(spark, log)
    inactive = materialize(
        inactivity.inactive_customers(
            source.requests(), source.days_observed(day_folders), rule
        )
    )
    _write_inactive(inactive, output)
    return inactive


def inactive_counts(spark: SparkSession, inactive: str, output: str) -> DataFrame:
    """Count the inactive customers per app in the output of the inactive-customers job."""
    write_table(
        inactivity.inactive_counts(
            read_table(spark, inactive, "app string, corp_id string")
        ),
        output,
    )
    return read_report(spark, output, "inactive_counts")


def inactive_ratio(
    spark: SparkSession,
    log: str,
    output: str,
    *,
    rule: ActivityRule = DEFAULT_RULE,
    day_folders: bool = False,
) -> DataFrame:
    """Write each app's inactive customer ratio to `ratio`, and list those customers in `inactive_customers`."""
    files.require_absent(spark, output)
    source = inputs.log(spark, log)
    customers = materialize(
        inactivity.inactive_customers(
            source.requests(), source.days_observed(day_folders), rule, keep_active=True
        )
    )
    _write_inactive(
        customers.filter(col("status") != ACTIVE),
        files.join(output, "inactive_customers"),
    )
    write_table(inactivity.inactive_ratio(customers), files.join(output, "ratio"))
    return read_report(spark, files.join(output, "ratio"), "inactive_ratio")


def log_reports(
    spark: SparkSession,
    log: str,
    output: str,
    *,
    reports: Sequence[str] = (),
    rule: ActivityRule = DEFAULT_RULE,
    day_folders: bool = False,
) -> DataFrame:
    """Write the selected count reports (default: all five), parsing the log once; resumes an interrupted run.

    Returns a manifest with each report's `n_rows` and `total`, computed from the written files.
    When all reports are selected, the manifest is also saved to `manifest`.
    """
    if unknown := set(reports) - set(LOG_REPORT_COUNTS):
        raise ValueError(
            f"unknown reports {sorted(unknown)}; choose from {list(LOG_REPORT_COUNTS)}"
        )
    names = list(dict.fromkeys(reports or LOG_REPORT_COUNTS))
    run = StagedRun(spark, output, [log], rule, day_folders)
    if pending := [name for name in names if not run.is_finished(name)]:
        _write_reports(run, pending, inputs.log(spark, log), rule, day_folders)
    manifest = reduce(
        DataFrame.union, [_build_manifest_row(run, name) for name in names]
    )
    if len(names) < len(LOG_REPORT_COUNTS):
        return manifest
    manifest_path = run.stage("manifest", lambda path: write_table(manifest, path))
    return read_table(
        spark, manifest_path, "report string, n_rows bigint, total bigint"
    )


def _write_reports(
    run: StagedRun,
    names: Sequence[str],
    log: Log,
    rule: ActivityRule,
    day_folders: bool,
) -> None:
    requests, n_days = log.requests().drop("file_name", "line_no"), log.days_observed(
        day_folders
    )
    if len(names) > 1:
        requests = materialize(requests)
    writers = {
        "hits_by_app": lambda path: write_table(traffic.hits_by_app(requests), path),
        "hits_by_hour": lambda path: write_table(traffic.hits_by_hour(requests), path),
        "click_counts": lambda path: write_table(_click_report(requests), path),
        "group_search_counts": lambda path: write_table(_group_report(requests), path),
        "inactive_customers": lambda path: _write_inactive(
            inactivity.inactive_customers(requests, n_days, rule), path
        ),
    }
    for name in names:
        run.stage(name, writers[name])


def _click_report(requests: DataFrame) -> DataFrame:
    return sort_report(
        interest.click_counts(requests), "corp_id", click_target_sort_key()
    )


def _group_report(requests: DataFrame) -> DataFrame:
    return sort_report(
        search.group_search_counts(search_events(requests)), "corp_id", "group_id"
    )


def _write_inactive(inactive: DataFrame, path: str) -> None:
    times = array_join(col("timeline").cast("array<string>"), ",")
    write_by_app(inactive.select("app", "corp_id", times.alias("times")), path)


def _build_manifest_row(run: StagedRun, report_name: str) -> DataFrame:
    total = coalesce(F.sum(expr(LOG_REPORT_COUNTS[report_name])), lit(0))
    report = read_report(run.spark, run.folder(report_name), report_name)
    return report.agg(
        lit(report_name).alias("report"),
        count("*").alias("n_rows"),
        total.alias("total"),
    )

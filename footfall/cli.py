"""Command-line interface: `python -m footfall <job> ...` or `python -m footfall query <name> ...`.

Each command's arguments are derived from its function signature. Parameters without a default become
positional arguments, the rest become options, and dataclasses are expanded into one option per field.
Invalid arguments exit with status 2, and a failed job exits with status 1.
"""

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import datetime

from footfall.jobs import (
    loads,
    overview,
    prefix_scores,
    purge,
    recommendations,
    refresh,
    reports,
    streams,
)
from footfall.queries.catalog import all_queries
from footfall.session import build_session
from footfall.sources import files
from footfall.sources.delimited import write_table

log = logging.getLogger("footfall")

JOBS = (
    reports.hits_by_app,
    reports.hits_by_hour,
    reports.click_counts,
    reports.group_search_counts,
    reports.inactive_customers,
    reports.inactive_counts,
    reports.inactive_ratio,
    reports.log_reports,
    overview.customer_overview,
    recommendations.build_activity,
    recommendations.interest_contributions,
    recommendations.interest_scores,
    recommendations.recommend_products,
    recommendations.activity_to_interest,
    recommendations.log_to_recommendations,
    refresh.interest_incremental_merge,
    refresh.recommendation_refresh,
    prefix_scores.hot_prefixes,
    prefix_scores.score_deliveries,
    prefix_scores.top_prefixes,
    prefix_scores.prefix_charts,
    prefix_scores.typeahead_suggestions,
    loads.archive_log,
    loads.access_log_ingest,
    loads.access_log_quarantine,
    loads.access_log_incremental_load,
    loads.activity_ingest,
    purge.robot_purge,
    streams.stream_log_ingest,
    streams.stream_dedup_requests,
    streams.stream_hourly_hits,
    streams.stream_prefix_scores,
    streams.stream_interest_scores,
    streams.stream_activity_status,
    streams.stream_idle_alerts,
    streams.stream_search_conversion,
    streams.stream_live_offers,
)

ARGUMENT_HELP = {
    "log": "a folder of daily log files, or a .parquet line table",
    "deliveries": "file names and their delivery times, as text or .parquet",
    "subscriptions": "customer, product and category, as text or .parquet",
    "activity": "customer, product, category, clicks and date, as text or a .parquet table of lines",
    "points": "customer, product and points, as text or .parquet",
    "reviews": "number, customer, whether a robot and date, as text or .parquet",
    "logs": "the logs whose new files are loaded into the table",
    "since": "take only what is dated at or after this time",
    "before": "take only what is dated before this time",
    "inactive": "the output folder of the inactive-customers job",
    "inbox": "a folder in which Parquet line tables arrive",
    "data_dir": "a folder of input tables",
    "output": "the folder to write",
    "table": "the folder of the lasting table, which is made if it is new",
    "as_of": "the time from which ages are measured, as in 2024-04-01T00:00",
    "cut": "learn from before this time, and judge on what follows",
    "keep_in": "a new folder in which to keep models, reports and other side outputs",
    "day_folders": "count each sub-folder of the log as one day written in parts, instead of each file",
    "exclude_robots": "leave out the requests of customers who behave like machines",
    "log_zone": "the time zone of the log's clock, as in Asia/Shanghai",
    "interval": "keep running, with a batch this often, as in '5 minutes'",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    function = args["function"]
    try:
        spark = build_session(f"footfall {function.__name__}")
        if args["command"] == "query":
            files.require_absent(spark, args["output"])
            write_table(
                function(spark, **_values(function, args)),
                args["output"],
                args["format"],
            )
        else:
            function(spark, **_values(function, args))
    except FileExistsError as exc:
        log.error("%s", exc)
        return 1
    except Exception:
        log.exception("%s failed", function.__name__)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, and one per query nested under `query`."""
    parser = argparse.ArgumentParser(
        prog="footfall", description="Customer-behaviour analytics for access logs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for job in JOBS:
        _add_command(subparsers.add_parser, job)
    query_parser = subparsers.add_parser(
        "query",
        help="Run an analysis on a folder of input tables and write its result.",
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="QUERY")
    for function in all_queries():
        command_parser = _add_command(query_subparsers.add_parser, function)
        command_parser.add_argument("output")
        command_parser.add_argument(
            "--format", choices=["parquet", "tsv", "json"], default="parquet"
        )
    return parser


def _add_command(
    add_parser: Callable[..., argparse.ArgumentParser], function: Callable
) -> argparse.ArgumentParser:
    docstring = inspect.getdoc(function)
    parser = add_parser(
        function.__name__.replace("_", "-"),
        help=docstring.splitlines()[0],
        description=docstring,
    )
    parser.set_defaults(function=function)
    _add_arguments(parser, function)
    return parser


def _add_arguments(parser: argparse.ArgumentParser, function: Callable) -> None:
    for parameter in _parameters(function):
        annotation = parameter.annotation
        option = "--" + parameter.name.replace("_", "-")
        default = parameter.default
        help_text = ARGUMENT_HELP.get(parameter.name, "")
        if dataclasses.is_dataclass(annotation):
            _add_arguments(parser, annotation)
        elif default is parameter.empty:
            parser.add_argument(
                parameter.name, type=_get_type_converter(annotation), help=help_text
            )
        elif annotation is bool:
            parser.add_argument(
                option,
                action=argparse.BooleanOptionalAction,
                default=default,
                help=help_text,
            )
        else:
            nargs = "+" if typing.get_origin(annotation) is Sequence else None
            help_text += " (default: %(default)s)" if default else ""
            parser.add_argument(
                option,
                type=_get_type_converter(annotation),
                nargs=nargs,
                default=default,
                help=help_text,
            )


def _values(function: Callable, args: dict) -> dict:
    """Build the keyword arguments for a function or dataclass from the parsed CLI arguments."""
    kwargs = {}
    for parameter in _parameters(function):
        name = parameter.name
        annotation = parameter.annotation
        kwargs[name] = (
            annotation(**_values(annotation, args))
            if dataclasses.is_dataclass(annotation)
            else args[name]
        )
    return kwargs


def _parameters(function: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for parameter in inspect.signature(function).parameters.values()
        if parameter.name != "spark"
    ]


def _get_type_converter(annotation: type) -> Callable[[str], object]:
    """Return a string-to-`T` converter for an annotation of the form `T`, `T | None` or `Sequence[T]`."""
    base_type = next(iter(typing.get_args(annotation)), annotation)
    return datetime.fromisoformat if base_type is datetime else base_type

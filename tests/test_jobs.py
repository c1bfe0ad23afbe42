"""End-to-end job tests from text input to written output, run through the CLI where a user would use it."""

import gzip
import subprocess
import sys
from datetime import date, datetime
from pathlib import Path

import pytest

import footfall
from footfall.cli import JOBS, build_parser, main
from footfall.jobs import prefix_scores, recommendations, reports
from footfall.jobs.loads import RequestStore
from footfall.jobs.refresh import ChangedFileError, InterestStore, RecommendationStore
from footfall.operators.interest import INTEREST_SCHEMA
from footfall.sources.access_log import LINE_SCHEMA
from footfall.sources.dataset import TABLE_SCHEMAS
from footfall.sources.logs import TableLog, TextLog
from tests.support import (
    LOG_HEADER,
    StoppedError,
    category_click,
    click,
    make_line_rows,
    make_log_line,
    rows,
    search,
    stop_after_commit,
    table,
    write_text,
    read_output_lines,
)

NOON = datetime(2024, 3, 20, 12)


@pytest.fixture
def log(spark, tmp_path) -> str:
    """Write three daily log files (with a header, without a header, and header-only) plus an empty file."""
    a_lines = [
        click(11, "2,23,2"),
        category_click(11, 1),
        click(9, "2"),
        click("007", "5"),
        "garbage",
        make_log_line(""),
    ]
    b_lines = [
        search(11, "red oak", group=100),
        search(11, "red oak", group=7),
        search(9, "null"),
        make_log_line(9, "?"),
    ]
    write_text(
        tmp_path / "log" / "a.log", [LOG_HEADER, *a_lines, *[make_log_line(11)] * 5]
    )
    write_text(
        tmp_path / "log" / "b.log",
        [click(9, "2"), *b_lines, make_log_line(9, "2024-03-19 08:00:00", app="/a/b")],
    )
    write_text(tmp_path / "log" / "c.log", [LOG_HEADER])
    write_text(tmp_path / "log" / "empty.log", [])
    return str(tmp_path / "log")


@pytest.fixture
def subscriptions(tmp_path) -> str:
    return write_text(
        tmp_path / "subscriptions.tsv", ["11\t23\t1", "11\t40\t8", "short"]
    )


def run(*args: object) -> None:
    assert main([str(arg) for arg in args]) == 0


def get_modified_times(folder: Path) -> dict[Path, int]:
    return {file: file.stat().st_mtime_ns for file in folder.rglob("part-*")}


def test_traffic_reports(log, tmp_path):
    run("hits-by-app", log, tmp_path / "apps")
    assert sorted(read_output_lines(tmp_path / "apps")) == ["/a/b\t1", "/shop\t14"]
    run(
        "hits-by-hour",
        log,
        tmp_path / "hours",
        "--fold-noon",
        "--path-patterns",
        "/home",
        ".*Search",
    )
    assert sorted(read_output_lines(tmp_path / "hours")) == ["0\t9", "8\t1"]


def test_customer_reports_use_published_sort_order(log, tmp_path):
    run("click-counts", log, tmp_path / "clicks")
    assert read_output_lines(tmp_path / "clicks") == [
        "9\t2\t\t1",
        "11\t\t1\t1",
        "11\t2\t\t2",
        "11\t23\t\t1",
        "007\t5\t\t1",
    ]
    run("group-search-counts", log, tmp_path / "groups")
    assert read_output_lines(tmp_path / "groups") == [
        "9\t7\t1",
        "11\t7\t1",
        "11\t100\t1",
    ]


def test_inactive_customer_list_counts_and_ratio(log, tmp_path):
    expected = [
        "/a/b\t9\t2024-03-19 08:00:00",
        f"/shop\t007\t{NOON}",
        f"/shop\t9\t{NOON},{NOON}",
    ]
    run("inactive-ratio", log, tmp_path / "ratio")
    assert (
        sorted(read_output_lines(tmp_path / "ratio" / "inactive_customers")) == expected
    )
    assert sorted(read_output_lines(tmp_path / "ratio" / "ratio")) == [
        "/a/b\t1\t1\t1.0",
        f"/shop\t2\t3\t{2 / 3}",
    ]

    run(
        "inactive-customers",
        log,
        tmp_path / "inactive",
        "--min-hits-per-day",
        0,
        "--single-hour-peak",
        2,
    )
    assert sorted(read_output_lines(tmp_path / "inactive")) == expected[:2]
    write_text(
        tmp_path / "inactive" / "more.txt", [expected[1], f"/shop\tNULL\t{NOON}"]
    )
    run("inactive-counts", tmp_path / "inactive", tmp_path / "counts")
    assert sorted(read_output_lines(tmp_path / "counts")) == ["/a/b\t1", "/shop\t2"]


def test_observed_days_match_for_flat_nested_and_archived_logs(spark, tmp_path):
    for day in range(4):
        write_text(
            tmp_path / "log" / "2024-03" / f"{day}.log",
            [LOG_HEADER, make_log_line(), make_log_line()],
        )
    run("archive-log", tmp_path / "log", tmp_path / "lines.parquet")
    for index, input_path in enumerate(["log/2024-03", "log", "lines.parquet"]):
        run("inactive-customers", tmp_path / input_path, tmp_path / f"out{index}")
        assert len(read_output_lines(tmp_path / f"out{index}")) == 1
    run("inactive-customers", tmp_path / "log", tmp_path / "one-day", "--day-folders")
    assert read_output_lines(tmp_path / "one-day") == []


def test_activity_ingest_assigns_sequential_line_ids_across_files(spark, tmp_path):
    write_text(tmp_path / "export" / "1.tsv", ["1\ta\t\t4\t2024-02-01", "short"])
    write_text(tmp_path / "export" / "2.tsv", ["1\tb\t\t4\t2024-02-01"])
    run("activity-ingest", tmp_path / "export", tmp_path / "out")
    valid_df, invalid_df = (
        spark.read.parquet(str(tmp_path / "out" / name))
        for name in ("activity", "quarantine")
    )
    assert rows(valid_df.select("line_id", "product_id")) == [(1, "a"), (3, "b")]
    assert rows(invalid_df) == [(2, "short", "short_row")]


def test_jobs_can_exclude_robots(spark, subscriptions, tmp_path):
    timestamps = [
        NOON.replace(day=day, hour=hour) for day in range(10, 20) for hour in range(24)
    ]
    robot_lines = [
        line
        for ts in timestamps
        for line in (click(66, "a,b,spam", ts), search(66, "spam", ts))
    ]
    log = write_text(
        tmp_path / "a.log",
        [LOG_HEADER, *robot_lines, click(1, "a,b"), click(2, "a,b,c"), search(1, "x")],
    )
    run(
        "log-to-recommendations",
        log,
        subscriptions,
        tmp_path / "out",
        "--exclude-robots",
    )
    assert read_output_lines(tmp_path / "out" / "recommendations") == ["1\t2\t[c]"]
    run("hot-prefixes", log, tmp_path / "scores", NOON, "--exclude-robots")
    assert rows(prefix_scores.read_prefix_totals(spark, str(tmp_path / "scores"))) == [
        ("x", 1.0, 1)
    ]


def test_recommendation_jobs_chain_through_text_files(log, subscriptions, tmp_path):
    run("build-activity", log, subscriptions, tmp_path / "activity")
    assert {"11\t23\t1\tNULL\tNULL", "11\tNULL\t1\t1\t2024-03-20"} < set(
        read_output_lines(tmp_path / "activity")
    )
    run("interest-contributions", tmp_path / "activity", tmp_path / "points")
    run("interest-scores", tmp_path / "points", tmp_path / "scores")
    assert sorted(read_output_lines(tmp_path / "scores")) == [
        "007\t5\t5",
        "11\t2\t10",
        "11\t23\t6",
        "9\t2\t5",
    ]
    run("recommend-products", tmp_path / "scores", tmp_path / "lists")
    assert read_output_lines(tmp_path / "lists") == ["9\t11\t[23]"]


def test_resumed_pipeline_skips_completed_stages_and_reruns_partial_stage(
    spark, log, subscriptions, tmp_path, monkeypatch
):
    output = tmp_path / "out"
    with monkeypatch.context() as patch:
        patch.delattr(recommendations.interest, "interest_scores")
        assert main(["log-to-recommendations", log, subscriptions, str(output)]) == 1
    mtimes_before = get_modified_times(output)
    write_text(output / "scores" / "part-00000.parquet", ["cut off"])
    run("log-to-recommendations", log, subscriptions, output)
    assert read_output_lines(output / "recommendations") == ["9\t11\t[23]"]
    assert {file.parent.name for file in mtimes_before} == {
        "click_counts",
        "activity",
        "contributions",
    }
    assert mtimes_before.items() <= get_modified_times(output).items()


def test_scoring_reuses_completed_contributions_without_reading_export(spark, tmp_path):
    export = write_text(
        tmp_path / "export",
        ["1\ta\t\t4\t2024-02-01", "1\t\t7\t3\t2024-02-01", "1\ta\t7\tNULL\tNULL"],
    )
    run("interest-contributions", export, tmp_path / "out" / "contributions")
    run("activity-to-interest", tmp_path / "missing", tmp_path / "out")
    assert read_output_lines(tmp_path / "out" / "scores") == ["1\ta\t23"]


def test_log_reports_resumes_partial_run(spark, log, tmp_path):
    output = tmp_path / "out"
    run("log-reports", log, output, "--reports", "hits_by_app")
    mtimes_before = get_modified_times(output)
    write_text(output / "hits_by_hour" / "part-00000.txt", ["5\t99"])
    assert rows(reports.log_reports(spark, log, str(output))) == [
        ("click_counts", 5, 6),
        ("group_search_counts", 3, 3),
        ("hits_by_app", 2, 15),
        ("hits_by_hour", 2, 14),
        ("inactive_customers", 3, 4),
    ]
    assert mtimes_before.items() <= get_modified_times(output).items()
    assert main(["log-reports", log, str(output), "--reports", "hits_by_moon"]) == 1
    with pytest.raises(FileExistsError, match="other arguments"):
        reports.log_reports(spark, f"{log}/a.log", str(output))


def test_resume_fails_when_log_has_new_files(spark, log, tmp_path):
    run("log-reports", log, tmp_path / "out", "--reports", "hits_by_app")
    write_text(Path(log, "d.log"), [LOG_HEADER, make_log_line()])
    with pytest.raises(FileExistsError, match="other files"):
        reports.log_reports(spark, log, str(tmp_path / "out"))


def test_ingests_archived_log_and_quarantines_rejected_lines(spark, log, tmp_path):
    run("archive-log", log, tmp_path / "lines.parquet")
    run("access-log-ingest", tmp_path / "lines.parquet", tmp_path / "requests")
    daily_counts_df = (
        spark.read.parquet(str(tmp_path / "requests")).groupBy("day").count()
    )
    assert rows(daily_counts_df) == [
        (None, 1),
        (date(2024, 3, 19), 1),
        (date(2024, 3, 20), 13),
    ]
    run("access-log-quarantine", log, tmp_path / "quarantine")
    counts = rows(spark.read.parquet(str(tmp_path / "quarantine" / "counts")))
    assert counts == [
        ("a.log", "field_count", 1),
        *[(f"{name}.log", "first_line", 1) for name in "abc"],
    ]


def test_hot_prefixes_is_idempotent_across_equivalent_paths(spark, log, tmp_path):
    for input_path in (
        log,
        f"{log}/*.log",
        f"file://{log}/../log/b.log",
        f"{tmp_path}/l?g",
    ):
        run("hot-prefixes", input_path, tmp_path / "scores", "2024-03-20 16:00:00")
    expected = [(prefix, 0.5, 1) for prefix in ("r", "re", "red", "red ", "red o")]
    assert (
        rows(prefix_scores.read_prefix_totals(spark, str(tmp_path / "scores")))
        == expected
    )


def test_top_prefixes_ranks_scores_across_runs(spark, tmp_path):
    for folder, keyword in (("march", "ab"), ("april", "ac")):
        log = write_text(tmp_path / folder / "1.log", [LOG_HEADER, search(1, keyword)])
        run("hot-prefixes", log, tmp_path / "t", NOON)
    run(
        "top-prefixes", tmp_path / "t", tmp_path / "top", "--k", 2, "--starts-with", "a"
    )
    assert read_output_lines(tmp_path / "top") == ["a\t1\ta\t2.0", "a\t2\tab\t1.0"]
    assert (
        main(["top-prefixes", str(tmp_path / "missing"), str(tmp_path / "none")]) == 1
    )


def test_prefix_charts_orders_by_scoring_time_and_preserves_spaces(spark, tmp_path):
    for name, keyword, hour in (("a", "x z", 13), ("b", "x y", 12), ("a", "x z", 13)):
        log = write_text(tmp_path / name, [LOG_HEADER, search(1, keyword)])
        run("hot-prefixes", log, tmp_path / "t", NOON.replace(hour=hour))
    run(
        "prefix-charts",
        tmp_path / "t",
        tmp_path / "charts",
        "--k",
        1,
        "--starts-with",
        "x ",
    )
    charts = [
        (Path(name).name, *entry)
        for name, *entry in rows(spark.read.parquet(str(tmp_path / "charts")))
    ]
    assert charts == [("a", 1, "x ", 2.0, 1), ("b", 1, "x ", 1.0, None)]


def test_overview_includes_customers_present_in_only_one_input(spark, log, tmp_path):
    points_path = write_text(
        tmp_path / "points.tsv",
        ["11\t2\t5", "11\t2\t5", "20\t2\t1", "21\t2\t3", "21\t2\t-3"],
    )
    subscriptions = write_text(
        tmp_path / "subscribed.tsv",
        ["11\t23\t1", "11\t23\t8", "30\t4\tnull", "31\tnull\t1"],
    )
    run("customer-overview", log, points_path, subscriptions, tmp_path / "customers")
    assert rows(spark.read.parquet(str(tmp_path / "customers"))) == [
        ("007", 1, NOON, "inactive", "5", None, None, 0, 0),
        ("11", 9, NOON, "active", "2", "1", "100", 1, 1),
        ("20", 0, None, "unseen", None, None, None, 1, 0),
        ("30", 0, None, "unseen", None, None, None, 0, 1),
        ("9", 4, NOON, "inactive", "2", None, "7", 0, 0),
    ]


def test_deliveries_are_scored_at_delivery_time_and_overwritten_on_rerun(
    spark, tmp_path
):
    lines_df = table(
        spark,
        LINE_SCHEMA,
        [row for name in "abc" for row in make_line_rows(name, [search(1, "x")])],
    )

    def deliver(**hours: int) -> list[tuple]:
        files_df = table(
            spark,
            TABLE_SCHEMAS["log_files"],
            [(name, NOON.replace(hour=h)) for name, h in hours.items()],
        )
        return rows(
            prefix_scores.accumulate_deliveries(
                TableLog(lines_df), files_df, str(tmp_path)
            )
        )

    assert deliver(a=14, b=16) == [("x", 0.75, 2)]
    assert deliver(a=11) == [("x", 0.25, 1)]


def test_request_store_loads_incrementally_and_overwrites_redelivered_files(
    spark, tmp_path
):
    store = RequestStore(spark, str(tmp_path))

    def load(content: dict[str, list[str]], **days: int) -> None:
        lines_df = table(
            spark,
            LINE_SCHEMA,
            [
                row
                for name, lines in content.items()
                for row in make_line_rows(name, lines)
            ],
        )
        deliveries = [(name, NOON.replace(day=day)) for name, day in days.items()]
        store.load(
            TableLog(lines_df), table(spark, TABLE_SCHEMAS["log_files"], deliveries)
        )

    load({"a": [make_log_line(), make_log_line()], "b": [make_log_line()]}, a=21)
    with stop_after_commit(1), pytest.raises(StoppedError):
        load({"b": [make_log_line()]}, a=21, b=22)
    assert rows(store.summary()) == [(NOON.date(), 2, 1, NOON.replace(day=21))]
    load({"b": [make_log_line()]}, a=21, b=22)
    assert rows(store.summary()) == [(NOON.date(), 3, 2, NOON.replace(day=22))]
    load({"a": [make_log_line(time="?")]}, a=23, b=22)
    assert rows(store.summary()) == [
        (None, 1, 1, NOON.replace(day=23)),
        (NOON.date(), 1, 1, NOON.replace(day=22)),
    ]


def test_request_store_loads_late_arriving_files_and_multipart_deliveries(
    spark, tmp_path
):
    store = RequestStore(spark, str(tmp_path / "table"))
    log = tmp_path / "log"

    def load(day: int) -> list[tuple]:
        files_df = table(
            spark,
            TABLE_SCHEMAS["log_files"],
            [("late.log", NOON), ("parts", NOON.replace(day=day))],
        )
        store.load(TextLog(spark, str(log)), files_df)
        return rows(store.read().select("file_name"))

    for name in ("parts/1.log", "parts/2.log", "parts-of-another/1.log"):
        write_text(log / name, [LOG_HEADER, make_log_line()])
    assert load(21) == [("parts/1.log",), ("parts/2.log",)]
    write_text(log / "late.log", [LOG_HEADER, make_log_line()])
    assert load(21) == [("late.log",), ("parts/1.log",), ("parts/2.log",)]
    (log / "parts" / "2.log").rename(log / "parts" / "3.log")
    assert load(22) == [("late.log",), ("parts/1.log",), ("parts/3.log",)]


def test_interest_store_rejects_file_modified_after_merge(spark, tmp_path):
    store = InterestStore(spark, str(tmp_path / "table"))
    empty_df = table(spark, TABLE_SCHEMAS["product_subscriptions"], [])
    store.merge(
        TextLog(spark, write_text(tmp_path / "a.log", [LOG_HEADER, click(1, 2)])),
        empty_df,
    )
    with pytest.raises(ChangedFileError, match="a.log"):
        store.merge(
            TextLog(
                spark, write_text(tmp_path / "a.log", [LOG_HEADER, *[click(1, 2)] * 3])
            ),
            empty_df,
        )
    assert rows(store.read()) == [("1", "2", 5, "inserted")]


def test_interest_store_merges_each_file_once_across_failures_and_overlapping_batches(
    spark, tmp_path
):
    store = InterestStore(spark, str(tmp_path))
    store.open(table(spark, INTEREST_SCHEMA, [("1", "old", -5), ("1", "idle", 0)]))
    empty_df = table(spark, TABLE_SCHEMAS["product_subscriptions"], [])
    first_batch = make_line_rows("a", [click(1, "old,new")])
    second_batch = make_line_rows("b", [click(1, "new")])
    with stop_after_commit(1), pytest.raises(StoppedError):
        store.merge(TableLog(table(spark, LINE_SCHEMA, first_batch)), empty_df)
    assert rows(store.read()) == [("1", "idle", 0, "kept"), ("1", "old", -5, "kept")]
    for batch in (first_batch, first_batch + second_batch, second_batch):
        store.merge(TableLog(table(spark, LINE_SCHEMA, batch)), empty_df)
    assert rows(store.read()) == [
        ("1", "idle", 0, "kept"),
        ("1", "new", 10, "inserted"),
        ("1", "old", 0, "updated"),
    ]


def test_incremental_jobs_do_not_reread_processed_files(spark, subscriptions, tmp_path):
    log = tmp_path / "log"
    points_path = write_text(tmp_path / "points.tsv", ["1\t2\t1"])
    log.mkdir()
    deliveries = []
    for name in ("a.log.gz", "b.log.gz"):
        (log / name).write_bytes(
            gzip.compress("\n".join([LOG_HEADER, click(1, 2), search(1, "x")]).encode())
        )
        deliveries.append(f"{name}\t{NOON}")
        deliveries_path = write_text(tmp_path / "deliveries.tsv", deliveries)
        run("access-log-incremental-load", log, deliveries_path, tmp_path / "requests")
        run(
            "score-deliveries",
            log,
            deliveries_path,
            tmp_path / "prefixes",
            "--only",
            name,
        )
        run(
            "interest-incremental-merge",
            points_path,
            log,
            subscriptions,
            tmp_path / "interest",
        )
        # Corrupt the processed file so that any job that rereads it fails.
        (log / name).write_bytes(b"?" * (log / name).stat().st_size)
    assert rows(RequestStore(spark, str(tmp_path / "requests")).summary()) == [
        (NOON.date(), 4, 2, NOON)
    ]
    assert rows(
        prefix_scores.read_prefix_totals(spark, str(tmp_path / "prefixes"))
    ) == [("x", 2.0, 2)]
    assert rows(InterestStore(spark, str(tmp_path / "interest")).read()) == [
        ("1", "2", 11, "updated")
    ]


def test_publish_returns_only_changed_recommendations(spark, tmp_path):
    def make_interest_df(extra_product: str):
        return table(
            spark,
            INTEREST_SCHEMA,
            [*[(c, p, 1) for c in "12" for p in "ab"], ("2", extra_product, 1)],
        )

    store = RecommendationStore(spark, str(tmp_path))
    store.publish(make_interest_df("c"))
    assert rows(store.publish(make_interest_df("d"))) == [
        ("1", "c", "withdrawn"),
        ("1", "d", "added"),
    ]
    assert rows(store.publish(make_interest_df("d"))) == []
    assert rows(store.read()) == [("1", "d")]


def test_query_runs_by_name_with_options(spark, awkward_dir, tmp_path):
    options = [
        "--path",
        "/",
        "--path-patterns",
        ".*",
        "--no-identified",
        "--format",
        "tsv",
    ]
    run("query", "filter-requests", awkward_dir, tmp_path / "out", *options)
    assert [line.split("\t")[4] for line in read_output_lines(tmp_path / "out")] == [
        "/"
    ]


def test_jaccard_join_accepts_max_distance_above_one_half(spark, awkward_dir, tmp_path):
    run("query", "jaccard-join", awkward_dir, tmp_path / "out", "--max-distance", 0.75)
    assert (
        max(row.distance for row in spark.read.parquet(str(tmp_path / "out")).collect())
        == 0.75
    )


@pytest.mark.parametrize(
    "job",
    "hits-by-app hits-by-hour click-counts group-search-counts inactive-customers inactive-counts inactive-ratio "
    "interest-contributions interest-scores recommend-products access-log-ingest activity-ingest".split(),
)
def test_job_fails_on_existing_output_or_missing_input(log, tmp_path, job):
    existing_file = write_text(tmp_path / "out" / "part-0", ["kept"])
    assert main([job, log, str(tmp_path / "out")]) == 1
    assert list((tmp_path / "out").iterdir()) == [Path(existing_file)]
    assert main([job, str(tmp_path / "missing"), str(tmp_path / "new")]) == 1


def test_invalid_arguments_exit_with_status_two():
    command = [sys.executable, "-m", "footfall", "hits-by-app", "only-one-path"]
    result = subprocess.run(
        command,
        capture_output=True,
        text=True,
        cwd=Path(footfall.__file__).parents[1],
        timeout=60,
    )
    assert result.returncode == 2 and "usage:" in result.stderr


def test_help_lists_all_jobs():
    help_text = build_parser().format_help()
    assert all(job.__name__.replace("_", "-") in help_text for job in JOBS)

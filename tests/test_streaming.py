"""Tests that streaming views handle late data and recover from mid-batch failures."""

import os
import random
from collections import Counter
from datetime import date, datetime, timedelta, timezone
from functools import partial
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader

from footfall.cli import main
from footfall.operators.interest import INTEREST_SCHEMA
from footfall.operators.traffic import hourly_hits
from footfall.sources.access_log import LINE_SCHEMA
from footfall.sources.dataset import TABLE_SCHEMAS, Dataset
from footfall.streaming.activity import ActivityStatus, IdleAlerts
from footfall.streaming.conversion import SearchConversion
from footfall.streaming.ingest import DistinctRequests, LogIngest
from footfall.streaming.live_view import StreamOptions, read_line_stream
from footfall.streaming.offers import LiveOffers
from footfall.streaming.totals import HourlyHits, InterestScores, PrefixScores
from tests import brute_force
from tests.support import (
    LOG_HEADER,
    create_arrow_table,
    assert_rows_equal,
    category_click,
    click,
    make_line_rows,
    make_log_line,
    create_requests_df,
    rows,
    search,
    stop_after_commit,
    table,
    write_text,
)

NOON = datetime(2024, 3, 20, 12)


class FileStreamHarness:
    """Feeds files to a streaming view one at a time, restarting the query for each file."""

    def __init__(self, spark, folder, view_factory):
        self.inbox = folder / "inbox"
        self.inbox.mkdir()
        self._open = partial(view_factory, spark, str(folder / "view"))

    def put(self, name: str, log_lines: list[str]) -> None:
        """Write log lines to the inbox as Parquet, using `name` up to the first dot as the log file name."""
        line_rows = make_line_rows(name.partition(".")[0], log_lines)
        pq.write_table(
            create_arrow_table(LINE_SCHEMA, line_rows), self.inbox / f"{name}.parquet"
        )

    def deliver(
        self, name: str, log_lines: list[str], stop_after: int | None = None
    ) -> list[tuple]:
        """Process a new file and return the view's rows. If set, fail after `stop_after` commits, then restart."""
        self.put(name, log_lines)
        if stop_after:
            with stop_after_commit(stop_after), pytest.raises(
                StreamingQueryException, match="StoppedError"
            ):
                self._open().follow(str(self.inbox))
        return rows(self._open().follow(str(self.inbox)))

    def folders_read_for(self, name: str, log_lines: list[str]) -> list[str]:
        """Process a new file and return the persisted table directories read by its batch."""
        self.put(name, log_lines)
        with mock.patch.object(
            DataFrameReader,
            "parquet",
            autospec=True,
            side_effect=DataFrameReader.parquet,
        ) as read_spy:
            view = self._open()
            view.start(read_line_stream(view.spark, str(self.inbox))).awaitTermination()
        return [
            path
            for call in read_spy.call_args_list
            for path in call.args[1:]
            if "commit=" in path
        ]


@pytest.fixture
def feed(spark, tmp_path):
    return partial(FileStreamHarness, spark, tmp_path)


def test_ingests_each_line_exactly_once(feed):
    stream = feed(LogIngest)
    assert stream.deliver("a", []) == [("a", 0, 0, 1)]
    assert stream.deliver(
        "b",
        [make_log_line(), make_log_line(), make_log_line(time="?"), ""],
        stop_after=1,
    ) == [("a", 0, 0, 1), ("b", 3, 1, 2)]


def test_deduplicates_within_and_across_batches(feed):
    stream = feed(DistinctRequests)
    assert stream.deliver(
        "a", [make_log_line(), make_log_line(args="[]"), make_log_line("")]
    ) == [("/shop", NOON.date(), 2, 1)]
    result = stream.deliver(
        "b",
        [
            make_log_line(time="2031-01-01 00:00:00"),
            make_log_line(),
            make_log_line(args="[1]"),
        ],
        stop_after=1,
    )
    assert result == [("/shop", NOON.date(), 4, 2), ("/shop", date(2031, 1, 1), 1, 1)]


@pytest.mark.parametrize("view", [DistinctRequests, SearchConversion])
def test_batch_reads_only_its_day_partitions_despite_outlier_timestamps(feed, view):
    stream = feed(view)
    stream.deliver(
        "a",
        [
            click(1, 5, time)
            for time in (NOON.replace(year=1970), NOON, NOON.replace(year=2031))
        ],
    )
    read_paths = stream.folders_read_for("b", [click(1, 5)])
    assert [
        path.rpartition("/")[2] for path in read_paths if "/counts/" not in path
    ] == ["day=2024-03-20"]


def test_scores_and_alerts_are_updated_without_reading_their_tables(
    spark, tmp_path_factory
):
    subscriptions_df = table(spark, TABLE_SCHEMAS["product_subscriptions"], ["1a7"])
    for view_factory in (
        partial(InterestScores, subscriptions=subscriptions_df),
        IdleAlerts,
    ):
        stream = FileStreamHarness(spark, tmp_path_factory.mktemp("view"), view_factory)
        stream.deliver("a", [click(1, "a")])
        assert stream.folders_read_for("b", [click(1, "a"), category_click(1, 7)]) == []


def test_status_table_is_not_read_when_appending_to_known_day(spark, feed, tmp_path):
    stream = feed(ActivityStatus)
    stream.deliver("a", [make_log_line()] * 5)
    assert not [
        path
        for path in stream.folders_read_for("a.more", [make_log_line()])
        if "/statuses/" in path
    ]
    assert rows(ActivityStatus(spark, str(tmp_path / "view")).read()) == [
        ("/shop", "1", 6, 1, "active")
    ]


@pytest.mark.parametrize("view, most_rows", [(ActivityStatus, 2), (IdleAlerts, 22)])
def test_state_updates_are_bounded_and_use_no_python_udfs(
    spark, feed, tmp_path, view, most_rows
):
    stream = feed(view)
    stream.deliver(
        "a", [make_log_line(1, NOON - timedelta(days=days)) for days in range(1000)]
    )
    stream.put("b", [make_log_line()])
    query = view(spark, str(tmp_path / "view")).start(
        read_line_stream(spark, str(stream.inbox))
    )
    query.awaitTermination()
    (state_metrics,) = query.lastProgress.stateOperators
    assert state_metrics.numRowsUpdated <= most_rows < state_metrics.numRowsTotal / 10
    plan = query._jsq.explainInternal(False)
    assert "StateStoreSave" in plan and not [
        marker for marker in ("Python", "Pandas", "Arrow") if marker in plan
    ]


def test_idle_alerts_match_brute_force_after_each_out_of_order_batch(
    spark, feed, tmp_path
):
    stream = feed(partial(IdleAlerts, as_of=NOON, idle_hours=5))
    rng = random.Random(1)
    seen = set()
    for name, outlier_time in (
        ("a", datetime(9999, 12, 31, 23)),
        ("b", datetime(1900, 1, 1)),
    ):
        offsets = [
            timedelta(hours=rng.randrange(-200, 20), seconds=rng.randrange(2))
            for _ in range(300)
        ]
        batch_requests = [
            ("0", outlier_time),
            *((str(rng.randrange(12)), NOON + offset) for offset in offsets),
        ]
        seen.update(request for request in batch_requests if request[1] <= NOON)
        expected = []
        for customer, time in seen:
            resumed_at = min(
                (
                    other_time
                    for other_customer, other_time in seen
                    if other_customer == customer and other_time > time
                ),
                default=None,
            )
            if (resumed_at or NOON) - time > timedelta(hours=5):
                expected.append(("/shop", customer, time, resumed_at))
        assert stream.deliver(
            name, [make_log_line(*request) for request in batch_requests]
        ) == sorted(expected)
    with pytest.raises(FileExistsError, match="other idle_hours"):
        IdleAlerts(spark, str(tmp_path / "view"))


def test_late_request_updates_its_hour_after_future_dated_request(feed):
    stream = feed(HourlyHits)
    stream.deliver(
        "a",
        [
            make_log_line(time="2024-03-10 02:30:00"),
            make_log_line(time="2031-01-01 00:00:00"),
        ],
    )
    assert stream.deliver(
        "b", [make_log_line("", "2024-03-10 02:59:59")], stop_after=1
    ) == [
        ("/shop", datetime(2024, 3, 10, 2), 2, 1),
        ("/shop", datetime(2031, 1, 1), 1, 0),
    ]


def test_processes_file_with_old_modification_time(feed):
    stream = feed(HourlyHits)
    stream.deliver("a", [make_log_line()])
    stream.put("old", [make_log_line()])
    os.utime(stream.inbox / "old.parquet", (1e9, 1e9))
    assert stream.deliver("b", [make_log_line()]) == [("/shop", NOON, 3, 0)]


def test_rejects_existing_tables_without_checkpoint(spark, feed, tmp_path):
    HourlyHits(spark, str(tmp_path / "view")).update(
        hourly_hits(create_requests_df(spark, [make_log_line()])), "batch_0"
    )
    with pytest.raises(FileExistsError, match="no saved progress"):
        feed(HourlyHits).deliver("a", [make_log_line()])


def test_replayed_batch_does_not_double_count_searches(feed):
    stream = feed(partial(PrefixScores, as_of=NOON.replace(hour=14)))
    assert stream.deliver("a", [search(1, "ab")]) == [("a", 0.5, 1), ("ab", 0.5, 1)]
    assert stream.deliver("b", [search(1, "a")], stop_after=1) == [
        ("a", 1.0, 2),
        ("ab", 0.5, 1),
    ]


def test_interest_scores_update_on_product_and_category_clicks(spark, feed):
    subscriptions_df = table(
        spark,
        TABLE_SCHEMAS["product_subscriptions"],
        ["1a7", "1a7", "1a8", "1b9", ("1", None, "7")],
    )
    stream = feed(partial(InterestScores, subscriptions=subscriptions_df))
    assert stream.deliver("a", [category_click(1, 7)]) == [("1", "a", 0, 1, 1)]
    assert stream.deliver(
        "b", [category_click(1, 8, "?"), click(1, "a")], stop_after=1
    ) == [("1", "a", 5, 2, 7)]


def test_status_updates_on_late_requests_and_new_observed_days(feed):
    stream = feed(ActivityStatus)
    assert stream.deliver("a", [make_log_line()] * 5) == [
        ("/shop", "1", 5, 0, "no_active_day")
    ]
    assert stream.deliver("b", [make_log_line()], stop_after=2) == [
        ("/shop", "1", 6, 1, "active")
    ]
    assert stream.deliver("c", []) == [("/shop", "1", 6, 1, "low_volume")]


def test_late_requests_split_and_retract_alerts(feed):
    def noon_on(day: int) -> datetime:
        return NOON.replace(day=day)

    stream = feed(partial(IdleAlerts, as_of=noon_on(20)))
    alerts = stream.deliver(
        "a",
        [
            make_log_line(1, noon_on(1)),
            make_log_line(1, noon_on(10)),
            make_log_line(2, noon_on(1)),
        ],
    )
    assert [alert[1:] for alert in alerts] == [
        ("1", noon_on(1), noon_on(10)),
        ("1", noon_on(10), None),
        ("2", noon_on(1), None),
    ]
    alerts = stream.deliver(
        "b", [make_log_line(1, noon_on(4)), make_log_line(1, noon_on(19))], stop_after=1
    )
    assert [alert[1:] for alert in alerts] == [
        ("1", noon_on(4), noon_on(10)),
        ("1", noon_on(10), noon_on(19)),
        ("2", noon_on(1), None),
    ]


def test_idle_alerts_use_wall_clock_for_customers_without_new_requests(feed):
    stream = feed(IdleAlerts)
    with mock.patch("footfall.streaming.activity.datetime") as mock_datetime:
        mock_datetime.now.return_value = NOON.replace(day=22)
        assert stream.deliver("a", [make_log_line(1)]) == []
        mock_datetime.now.return_value = NOON.replace(day=24)
        assert stream.deliver("b", [make_log_line(2, NOON.replace(day=23))]) == [
            ("/shop", "1", NOON, None)
        ]


def test_idle_alerts_use_current_time_in_log_timezone(spark, feed, tmp_path):
    last_seen = datetime.now(timezone.utc).replace(
        tzinfo=None, microsecond=0
    ) - timedelta(hours=70)
    assert feed(IdleAlerts).deliver("a", [make_log_line(1, last_seen)]) == []
    shanghai_view = IdleAlerts(spark, str(tmp_path / "view"), log_zone="Asia/Shanghai")
    assert rows(shanghai_view.read()) == [("/shop", "1", last_seen, None)]


def test_search_converts_once_regardless_of_arrival_order(feed):
    stream = feed(SearchConversion)
    clicks = [click(2, 5, "2024-03-04 10:10:00"), click(1, 5, "2024-03-04 23:54:59")]
    assert stream.deliver(
        "a", [search(1, "early", "2024-03-04 23:55:00"), *clicks]
    ) == [("early", 1, 0)]
    late_searches = [
        search(2, "late", "2024-03-04 09:59:59"),
        search(2, "late", "2024-03-04 10:00:00"),
    ]
    second_batch = [click(1, 5, "2024-03-05 00:05:00"), *late_searches]
    assert stream.deliver("b", second_batch, stop_after=1) == [
        ("early", 1, 1),
        ("late", 2, 1),
    ]
    assert stream.deliver("c", [click(1, 5, "2024-03-04 23:55:00")]) == [
        ("early", 1, 1),
        ("late", 2, 1),
    ]


def test_offers_target_clicking_customers_never_repeat_and_use_refreshed_neighbours(
    spark, feed
):
    products_by_customer = {"1": "abcdef", "2": "abcdefxy"}
    initial_scores_df = table(
        spark,
        INTEREST_SCHEMA,
        [
            (customer, product, 1)
            for customer in products_by_customer
            for product in products_by_customer[customer]
        ],
    )
    empty_subscriptions_df = table(spark, TABLE_SCHEMAS["product_subscriptions"], [])
    stream = feed(
        partial(
            LiveOffers,
            opening=initial_scores_df,
            subscriptions=empty_subscriptions_df,
            k=1,
            refresh_every=2,
        )
    )
    stream.deliver("a", [click(1, "a")])
    stream.deliver("b", [click(1, "y"), click(2, "z")], stop_after=1)
    offers = stream.deliver("c", [click(1, "b")], stop_after=2)
    assert [offer[:4] for offer in offers] == [(0, 1, "1", "x"), (2, 1, "1", "z")]
    read_paths = stream.folders_read_for("d", [click(1, "c")])
    assert all("/suggestions/" in path or "batch_3" in path for path in read_paths)


def test_offers_match_brute_force_click_replay(spark, feed, awkward_dir, tmp_path):
    initial_scores_df = Dataset(spark, awkward_dir).interest()
    empty_subscriptions_df = table(spark, TABLE_SCHEMAS["product_subscriptions"], [])
    view_factory = partial(
        LiveOffers,
        opening=initial_scores_df,
        subscriptions=empty_subscriptions_df,
        k=2,
        refresh_every=2,
    )
    stream = feed(view_factory)
    rng = random.Random(2)
    scores = Counter()
    expected_offers = {}
    for customer, product, score in rows(initial_scores_df.dropna()):
        scores[customer, product] += score
    for batch_id in range(3):
        clicks = [(str(rng.randrange(30)), str(rng.randrange(20))) for _ in range(25)]
        stream.deliver(
            f"day{batch_id}",
            [*[click(*pair) for pair in clicks], click("", 1), click(1, "null")],
        )
        scores.update(clicks * 5)
        if batch_id % 2 == 0:
            strengths = brute_force.suggestion_strengths(scores)
        for customer in {customer for customer, _ in clicks}:
            candidates = [
                pair
                for pair in strengths
                if pair[0] == customer
                and scores[pair] <= 0
                and pair not in expected_offers
            ]
            top_candidates = sorted(
                (-round(strengths[pair], 9), pair) for pair in candidates
            )[:2]
            expected_offers.update(
                {
                    pair: (batch_id, rank, *pair, strengths[pair])
                    for rank, (_, pair) in enumerate(top_candidates, 1)
                }
            )
    assert {batch_id for batch_id, *_ in expected_offers.values()} == {0, 1, 2}
    assert_rows_equal(
        view_factory(spark, str(tmp_path / "view"))
        .read()
        .drop("supporters", "last_click"),
        expected_offers.values(),
    )


def test_cli_streams_archived_logs_in_multiple_batches(spark, tmp_path):
    inbox_dir = tmp_path / "inbox"
    view_dir = tmp_path / "view"
    for name in "ab":
        assert (
            main(
                [
                    "archive-log",
                    write_text(tmp_path / name, [LOG_HEADER, make_log_line()]),
                    str(inbox_dir / name),
                ]
            )
            == 0
        )
    options = ["--max-files-per-batch", "1", "--state-partitions", "2"]
    assert main(["stream-hourly-hits", str(inbox_dir), str(view_dir), *options]) == 0
    assert len(list((view_dir / "_progress" / "state" / "0").glob("[0-9]*"))) == 2
    assert rows(HourlyHits(spark, str(view_dir)).read()) == [("/shop", NOON, 2, 0)]
    assert len(list((view_dir / "hours").glob("commit=*"))) == 2


def test_running_query_picks_up_new_files(spark, feed, tmp_path):
    stream = feed(HourlyHits)
    view = HourlyHits(spark, str(tmp_path / "view"))
    query = view.start(
        read_line_stream(spark, str(stream.inbox)),
        StreamOptions(interval="100 milliseconds"),
    )
    try:
        for expected_hits, name in enumerate("ab", start=1):
            stream.put(f"_{name}", [make_log_line()])
            (stream.inbox / f"_{name}.parquet").rename(stream.inbox / f"{name}.parquet")
            # Call twice: the first call may return based on a listing taken just before the file appeared.
            query.processAllAvailable()
            query.processAllAvailable()
            assert rows(view.read()) == [("/shop", NOON, expected_hits, 0)]
    finally:
        query.stop()

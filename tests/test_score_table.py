"""Tests for the score table shared by both scoring jobs."""

from datetime import datetime
from pathlib import Path

import pytest

from footfall.jobs import score_table
from footfall.jobs.prefix_scores import (
    accumulate_prefix_scores,
    hot_prefixes,
    prefix_charts,
    read_prefix_totals,
    score_deliveries,
)
from tests.support import (
    LOG_HEADER,
    StoppedError,
    rows,
    search,
    stop_after_commit,
    table,
    write_text,
)


def at_hour(hour: int) -> datetime:
    """Return the given hour on the test date. A noon search scores 1 at 13:00, 0.5 at 14:00 and 0.25 at 16:00."""
    return datetime(2024, 3, 20, hour)


@pytest.fixture
def log(tmp_path) -> str:
    """Write a standalone log file, a two-part day folder, and an unlisted file with the same name as a listed one."""
    for name, keyword in {
        "a.log": "x",
        "day/1.log": "x",
        "day/2.log": "y",
        "other/a.log": "z",
    }.items():
        write_text(tmp_path / "log" / name, [LOG_HEADER, search(1, keyword)])
    return str(tmp_path / "log")


@pytest.fixture
def deliveries(tmp_path) -> str:
    return write_text(
        tmp_path / "deliveries.tsv",
        [f"a.log\t{at_hour(13)}", f"day\t{at_hour(14)}", f"empty.log\t{at_hour(15)}"],
    )


@pytest.fixture
def scores(tmp_path) -> str:
    return str(tmp_path / "scores")


def test_file_is_counted_once_whether_scored_by_name_path_or_folder(
    spark, log, deliveries, scores, tmp_path
):
    assert rows(hot_prefixes(spark, log, scores, at_hour(16))) == [
        ("x", 0.5, 2),
        ("y", 0.25, 1),
        ("z", 0.25, 1),
    ]
    by_name = score_deliveries(spark, f"file://{log}/", deliveries, scores)
    assert rows(by_name) == [("x", 1.5, 2), ("y", 0.5, 1), ("z", 0.25, 1)]
    by_path = hot_prefixes(spark, f"{log}/day/2.log", scores, at_hour(13))
    assert rows(by_path) == [("x", 1.5, 2), ("y", 1.0, 1), ("z", 0.25, 1)]

    assert rows(
        prefix_charts(spark, scores, str(tmp_path / "listed"), deliveries=deliveries)
    ) == [
        ("a.log", 1, "x", 1.0, None),
        ("day", 1, "x", 1.5, 1),
        ("day", 2, "y", 1.0, None),
        ("empty.log", 1, "x", 1.5, 1),
        ("empty.log", 2, "y", 1.0, 2),
    ]
    assert rows(prefix_charts(spark, scores, str(tmp_path / "scored"), k=1)) == [
        ("2.log", 1, "y", 1.0, None),
        ("a.log", 1, "x", 1.0, None),
        ("day", 1, "x", 1.5, 1),
        ("other/a.log", 1, "x", 1.5, 1),
    ]


def test_rankings_are_complete_when_scored_from_parent_of_listed_folder(
    spark, log, scores, tmp_path
):
    hot_prefixes(spark, log, scores, at_hour(14))
    manifest_path = write_text(
        tmp_path / "parts.tsv", [f"2.log\t{at_hour(13)}", f"1.log\t{at_hour(14)}"]
    )
    rankings = prefix_charts(
        spark, scores, str(tmp_path / "charts"), deliveries=manifest_path
    )
    assert rows(rankings) == [
        ("1.log", 1, "x", 0.5, None),
        ("1.log", 2, "y", 0.5, 1),
        ("2.log", 1, "y", 0.5, None),
    ]


def test_same_file_name_in_different_folders_gets_separate_rankings(
    spark, log, scores, tmp_path
):
    for name, hour in (("a.log", 13), ("other/a.log", 14)):
        hot_prefixes(spark, f"{log}/{name}", scores, at_hour(hour))
    accumulate_prefix_scores(
        table(spark, "prefix string, score double", [("z", 0.75)]), scores, "imported"
    )
    rankings = prefix_charts(spark, scores, str(tmp_path / "charts"), k=1).select(
        "file_name", "prefix", "score"
    )
    expected = [
        (f"file:{log}/a.log", "x", 1.0),
        (f"file:{log}/other/a.log", "z", 1.25),
        ("imported", "z", 0.75),
    ]
    assert rows(rankings) == expected


def test_read_skips_superseded_score_files(spark, log, deliveries, scores):
    for _ in range(3):
        totals = hot_prefixes(spark, log, scores, at_hour(16))
    assert (
        len(totals.inputFiles()) == 4
        and len({Path(path).parents[1] for path in totals.inputFiles()}) == 1
    )
    partly_replaced = score_deliveries(
        spark, log, deliveries, scores, since=at_hour(14)
    )
    assert (
        len(partly_replaced.inputFiles()) == 4
        and len({*partly_replaced.inputFiles(), *totals.inputFiles()}) == 6
    )
    before_any_search = hot_prefixes(spark, f"{log}/day", scores, at_hour(11))
    assert (
        rows(before_any_search) == [("x", 0.25, 1), ("z", 0.25, 1)]
        and len(before_any_search.inputFiles()) == 2
    )


def test_redelivered_folder_retracts_missing_parts_only_after_run_completes(
    spark, log, deliveries, scores
):
    initial_totals = rows(score_deliveries(spark, log, deliveries, scores))
    Path(log, "day", "2.log").rename(Path(log, "day", "3.log"))
    write_text(Path(log, "day", "1.log"), [LOG_HEADER, search(1, "y")])
    with stop_after_commit(1), pytest.raises(StoppedError):
        score_deliveries(spark, log, deliveries, scores, only=["day"])
    assert (
        rows(read_prefix_totals(spark, scores))
        == initial_totals
        == [("x", 1.5, 2), ("y", 0.5, 1)]
    )
    assert rows(score_deliveries(spark, log, deliveries, scores, only=["day"])) == [
        ("x", 1.0, 1),
        ("y", 1.0, 2),
    ]


def test_read_starts_from_latest_subtotal_without_superseded_scores(
    spark, scores, monkeypatch
):
    def upsert_batch(batch: str, **prefix_scores: float) -> None:
        latest_scores[batch] = prefix_scores
        accumulate_prefix_scores(
            table(spark, "prefix string, score double", list(prefix_scores.items())),
            scores,
            batch,
        )

    def check_totals_and_count_inputs() -> list[int]:
        totals = read_prefix_totals(spark, scores)
        prefixes = sorted(set().union(*latest_scores.values()))
        contributions = [
            [
                batch_scores[prefix]
                for batch_scores in latest_scores.values()
                if prefix in batch_scores
            ]
            for prefix in prefixes
        ]
        assert rows(totals) == [
            (prefix, sum(values), len(values))
            for prefix, values in zip(prefixes, contributions)
        ]
        folders = {Path(path).parent for path in totals.inputFiles()}
        return [
            sum(name in folder.parts for folder in folders)
            for name in ("subtotals", "scorings")
        ]

    monkeypatch.setattr(score_table, "LOOSE_FILES", 1)
    latest_scores = {}
    upsert_batch("a", x=1.0)
    upsert_batch("b", x=2.0, y=0.5)
    upsert_batch("c", y=0.25)
    assert check_totals_and_count_inputs() == [1, 1]
    upsert_batch("d", z=1e30)
    assert check_totals_and_count_inputs() == [1, 0]

    with stop_after_commit(2), pytest.raises(StoppedError):
        upsert_batch("d", x=4.0)
    assert check_totals_and_count_inputs() == [1, 2]
    with stop_after_commit(2), pytest.raises(StoppedError):
        upsert_batch("a")
    assert check_totals_and_count_inputs() == [0, 3]
    upsert_batch("b", y=8.0)
    assert check_totals_and_count_inputs() == [1, 0]


def test_rejects_table_with_legacy_file_naming(spark, log, scores):
    Path(scores, "ledger").mkdir(parents=True)
    with pytest.raises(FileExistsError, match="new folder"):
        hot_prefixes(spark, log, scores, at_hour(13))

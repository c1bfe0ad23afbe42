"""Tests for reading raw logs and for reading and writing TSV files. The malformed lines are synthetic."""

import gzip
from datetime import date, datetime

import pytest

from footfall.operators.interest import ACTIVITY_SCHEMA, INTEREST_SCHEMA
from footfall.session import settings
from footfall.sources.access_log import (
    LINE_SCHEMA,
    count_log_files,
    parse_requests,
    read_access_log,
    read_log_lines,
    rejected_lines,
)
from footfall.sources.delimited import (
    invalid_rows,
    parse_rows,
    read_table,
    write_by_app,
    write_table,
)
from tests.support import (
    LOG_HEADER,
    assert_rows_equal,
    make_line_rows,
    make_log_line,
    create_requests_df,
    rows,
    table,
    write_text,
    read_output_lines,
)


def test_parses_fields_into_typed_columns(spark):
    raw_lines = [
        make_log_line("007", "2024-03-10 02:30:00.5 +0800", "/a", '["x"]'),
        make_log_line("NuLl", "2024-03-05 12:00:00", "/", "[]"),
        make_log_line(" 7", "2024-02-30 10:00:00", "/a", "[1"),
        make_log_line("", "2024-03-05T10:00:00", "/a", "[[]]"),
    ]
    assert rows(create_requests_df(spark, raw_lines).drop("file_name", "app")) == [
        (2, "007", "/a", '"x"', datetime(2024, 3, 10, 2, 30)),
        (3, None, "/", None, datetime(2024, 3, 5, 12)),
        (4, " 7", "/a", None, None),
        (5, None, "/a", "[]", None),
    ]


def test_each_line_is_parsed_or_rejected_with_first_validation_error(spark):
    raw_lines = [
        "",
        make_log_line() + "\t",
        make_log_line(app="/", time=""),
        make_log_line(path="/a b", time=""),
        make_log_line(time=""),
        make_log_line(time="?"),
    ]
    lines = table(spark, LINE_SCHEMA, make_line_rows("a", raw_lines))
    reasons = [
        "first_line",
        "field_count",
        "field_count",
        "bad_app",
        "bad_path",
        "no_time",
    ]
    assert_rows_equal(
        rejected_lines(lines).select("line_no", "reason"), enumerate(reasons, start=1)
    )
    assert rows(parse_requests(lines).select("line_no")) == [(7,)]


@pytest.fixture
def log_files(tmp_path) -> dict[str, list[str]]:
    """Write one large log file and more small files than there are tasks, covering every kind of first line."""
    first_lines = [LOG_HEADER, make_log_line("first"), "", " "]
    lines_by_file = {
        f"day {i}+%.log": [first_lines[i % 4], make_log_line(i), "", make_log_line(i)]
        for i in range(40)
    }
    lines_by_file["large.log"] = [make_log_line(i % 50) for i in range(1000)]
    lines_by_file["in-parts/1.log"] = lines_by_file["in-parts/2.log"] = [
        make_log_line("first"),
        make_log_line("part", args="[a\rb]"),
    ]
    lines_by_file["comment-only.log"] = [LOG_HEADER]
    lines_by_file["empty.log"] = []
    for name, lines in lines_by_file.items():
        write_text(tmp_path / name, lines)
    return lines_by_file


@pytest.mark.parametrize("split_bytes", ["3000", "128m"])
def test_skips_only_first_line_of_each_file(spark, tmp_path, log_files, split_bytes):
    def get_expected_customers(skip_lines: int) -> list[tuple]:
        return [
            (text.split("\t")[1],)
            for lines in log_files.values()
            for text in lines[skip_lines:]
            if text[:1] == "/"
        ]

    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        assert_rows_equal(
            read_access_log(spark, str(tmp_path)).select("corp_id"),
            get_expected_customers(1),
        )
        assert_rows_equal(
            read_access_log(spark, str(tmp_path), header=False).select("corp_id"),
            get_expected_customers(0),
        )


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, log_files):
    expected = [
        (name, i, text)
        for name, lines in log_files.items()
        for i, text in enumerate(lines, start=1)
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        assert_rows_equal(read_log_lines(spark, str(tmp_path)), expected)
        assert_rows_equal(
            read_log_lines(spark, str(tmp_path / "comment-only.log")),
            [("comment-only.log", 1, LOG_HEADER)],
        )


def test_count_log_files_counts_non_empty_files_or_day_folders(
    spark, tmp_path, log_files
):
    assert rows(count_log_files(spark, f"{tmp_path}/")) == [(44,)]
    assert rows(count_log_files(spark, f"{tmp_path}/", day_folders=True)) == [(43,)]
    assert rows(count_log_files(spark, f"{tmp_path}/day*")) == [(40,)]
    assert rows(count_log_files(spark, f"{tmp_path}/empty.log")) == [(0,)]


def test_reads_gzip_files_with_crlf_line_endings(spark, tmp_path):
    text = "\r\n".join(
        [
            make_log_line("first"),
            make_log_line("5"),
            make_log_line("6", time=""),
            make_log_line("7"),
        ]
    )
    (tmp_path / "day.log.gz").write_bytes(gzip.compress(text.encode()))
    assert rows(read_access_log(spark, str(tmp_path)).select("corp_id")) == [
        ("5",),
        ("7",),
    ]


def test_delimited_lines_are_parsed_to_schema_or_rejected(spark):
    raw_lines = [
        "1\ta\tNULL\t007\t2024-02-01\textra",
        " 1\t\t2\t-9999999999\t2024-02-30",
        "\t\t\tnull\tnull",
        "1\ta\t2\t3\t\t",
        "1\ta\t2\t10000000000\t2024-02-01",
        "1\ta\t2\t+3\t2024-02-01",
    ]
    lines = table(spark, "line_id bigint, line_text string", enumerate(raw_lines))
    assert rows(parse_rows(lines, ACTIVITY_SCHEMA, max_digits=10)) == [
        (0, "1", "a", None, 7, date(2024, 2, 1)),
        (1, " 1", None, "2", -9999999999, None),
        (2, None, None, None, None, None),
    ]
    reasons = invalid_rows(lines, ACTIVITY_SCHEMA, max_digits=10).select(
        "line_id", "reason"
    )
    assert rows(reasons) == [(3, "short_row"), (4, "bad_clicks"), (5, "bad_clicks")]


def test_write_read_round_trip_preserves_values(spark, tmp_path):
    data = [(" a ", '"b"', 2**63 - 1), ("#c", "d\\e,\r", -(2**63)), ("钢", "\x00", 0)]
    write_table(table(spark, INTEREST_SCHEMA, data), str(tmp_path / "out"))
    assert_rows_equal(read_table(spark, str(tmp_path / "out"), INTEREST_SCHEMA), data)


def test_write_table_escapes_tabs_and_newlines(spark, tmp_path):
    write_table(
        table(spark, INTEREST_SCHEMA, [("a\tb\nc", None, 1)]),
        str(tmp_path / "out"),
        null_text="NULL",
    )
    assert read_output_lines(tmp_path / "out") == ["a\\tb\\nc\tNULL\t1"]


def test_write_by_app_creates_one_output_subfolder_per_app(spark, tmp_path):
    apps = ["/shop", "/SHOP", "/../../shop", "/店", "/" + "x" * 300]
    write_by_app(
        table(spark, "app string, n int", [(app, n) for app in apps for n in (1, 2)]),
        str(tmp_path / "out"),
    )
    lines_per_folder = [
        sorted(read_output_lines(folder))
        for folder in (tmp_path / "out").iterdir()
        if folder.is_dir()
    ]
    assert sorted(lines_per_folder) == [
        [f"{app}\t1", f"{app}\t2"] for app in sorted(apps)
    ]


@pytest.mark.parametrize("write", [write_table, write_by_app])
def test_rejects_existing_output_folder(spark, tmp_path, write):
    with pytest.raises(FileExistsError):
        write(table(spark, "app string", [("/shop",)]), str(tmp_path))

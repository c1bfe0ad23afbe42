"""Property tests for invariants that hold for any input. The fuzzed log lines are synthetic."""

import random
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from footfall.operators import engagement, inactivity, requests
from footfall.operators import search as keywords
from footfall.operators.requests import CATEGORY_PATH, PRODUCT_PATH, SEARCH_PATH
from footfall.queries.period import AS_OF
from footfall.session import settings
from footfall.sources.access_log import parse_requests
from footfall.sources.dataset import Dataset
from tests.support import (
    assert_rows_equal,
    category_click,
    click,
    make_log_line,
    create_requests_df,
    rows,
    search,
)

FUZZ_TOKENS = [
    *'\t,":[]{}/ -019T\r\x0b\x00\x85\u2028\u3000\uff11',
    "null",
    "\U0001f600",
    "",
]


def generate_fuzzed_lines(count: int) -> list[str]:
    """Mutate valid log lines by replacing, inserting or deleting a few characters."""
    rng = random.Random(5)
    seed_lines = [
        click(12, "3,4"),
        category_click(7, 8),
        search(3, " oak "),
        make_log_line(""),
        make_log_line("NULL", "2024-02-29 23:59:59"),
    ]
    lines = []
    for line in rng.choices(seed_lines, k=count):
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(line) + 1)
            line = (
                line[:pos] + rng.choice(FUZZ_TOKENS) + line[pos + rng.randint(0, 1) :]
            )
        lines.append(line)
    return lines


def parse_nullable(text: str) -> str | None:
    return None if text.lower() in ("", "null") else text


def reference_parse_time(text: str) -> datetime | None:
    match = re.match(r"(\d{4})-(\d\d)-(\d\d) (\d\d):(\d\d):(\d\d)", text, re.ASCII)
    try:
        return match and datetime(*map(int, match.groups()))
    except ValueError:
        return None


def reference_parse_requests(lines: list[str]) -> list[tuple]:
    pattern = re.compile(
        r"(/\S+)\t([^\t]*)\t(/\S*)\t(?:\[([^\t]+)\]|[^\t]*)\t([^\t]+)", re.ASCII
    )
    return [
        (m[1], parse_nullable(m[2]), m[3], m[4], reference_parse_time(m[5]))
        for m in map(pattern.fullmatch, lines)
        if m
    ]


def test_parsing_fuzzed_lines_matches_python_reference(spark):
    lines = generate_fuzzed_lines(20_000)
    parsed = create_requests_df(spark, lines)
    expected = reference_parse_requests(lines)
    assert_rows_equal(parsed.drop("file_name", "line_no"), expected)

    def get_customer_requests(endpoint: str) -> list[tuple]:
        endpoint_requests = [
            (customer or "", args, ts)
            for _, customer, path, args, ts in expected
            if path == endpoint and args
        ]
        return [
            request
            for request in endpoint_requests
            if re.fullmatch("[0-9]+", request[0])
        ]

    products = [
        (c, product_id, ts)
        for c, args, ts in get_customer_requests(PRODUCT_PATH)
        for product_id in args.replace('"', "").split(",")
    ]
    assert_rows_equal(
        requests.product_click_events(parsed),
        [event for event in products if parse_nullable(event[1])],
    )
    categories = [
        (c, re.split("[,}]", args.partition(":")[2])[0], ts)
        for c, args, ts in get_customer_requests(CATEGORY_PATH)
    ]
    assert_rows_equal(
        requests.category_click_events(parsed),
        [event for event in categories if parse_nullable(event[1])],
    )
    padded = [
        (c, f"{args},,,".split(","), ts)
        for c, args, ts in get_customer_requests(SEARCH_PATH)
    ]
    searches = [
        (
            c,
            parse_nullable(args[1]),
            parse_nullable(args[3].replace('"', "").strip(" ")),
            ts,
        )
        for c, args, ts in padded
    ]
    assert_rows_equal(requests.search_events(parsed), searches)


@pytest.mark.parametrize(
    "operator",
    [
        inactivity.activity_timeline,
        inactivity.inactive_customers,
        engagement.customer_sessions,
        keywords.search_click_attribution,
    ],
)
def test_results_are_independent_of_row_order_partitioning_and_time_zone(
    spark, awkward_dir, operator
):
    lines = Dataset(spark, awkward_dir).table("log_lines")
    expected = rows(operator(parse_requests(lines)))
    conf_overrides = {
        "spark.sql.session.timeZone": "Australia/Lord_Howe",
        "spark.sql.shuffle.partitions": "13",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, conf_overrides):
        assert_rows_equal(
            operator(parse_requests(lines.repartition(5, F.hash("line_no")))), expected
        )


def test_prefix_scores_at_least_as_high_as_its_extensions(spark, sample_dir):
    scores = dict(
        rows(
            keywords.hot_prefixes(
                requests.search_events(Dataset(spark, sample_dir).requests()), AS_OF
            )
        )
    )
    assert "" not in scores
    assert all(
        scores[prefix[:-1]] >= score - 1e-9
        for prefix, score in scores.items()
        if len(prefix) > 1
    )

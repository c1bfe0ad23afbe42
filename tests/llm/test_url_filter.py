"""Tests for the URL filter. All URLs are synthetic."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, format_string, lit, right

from footfall.llm import queries, url_filter
from footfall.llm.url_filter import (
    SOFT_TERMS,
    STRICT_TERMS,
    UrlVocabulary,
    drop_blocked,
    classify_urls,
    parse_rule_list,
)
from footfall.session import settings as session_settings
from tests.llm.corpus import CONFLICTING_COLUMNS, create_df, with_clashing_columns
from tests.support import get_executed_plan

SCHEMA = "page_id long, url string"
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.org/es/",
        "://",
        "http://org",
        "http://org/",
        "http://.org/",
        "http://xorg/",
        "casino",
    ),
    *(
        "HTTP://WWW.Example.ORG/es/Ü?x#y",
        "http://example.org/ES/",
        "http://notexample.org/es/",
        "http://É.com/fr/",
    ),
    *(
        "http://example.org?/es/",
        "http://example.org#/es/",
        "http://example.org:80/es/",
        "http://example.org./es/",
    ),
    *(
        "a://b://example.org/es/",
        "http://a.com/de/\nx",
        "http://example.org/en/17",
        "http://example.org/en/2",
    ),
    *(
        "http://casino.example.org/en/2",
        "http://casino.example.net/",
        "http://a.b.c.d.example.com/de",
    ),
]


def reference_verdict(url, rules):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matching_rules = []
    for verdict, rule in map(str.split, rules):
        domain, slash, path_prefix = rule.partition("/")
        if (host == domain or host.endswith(f".{domain}")) and path.startswith(
            slash + path_prefix
        ):
            matching_rules.append((len(rule), verdict, rule))
    words = f" {' '.join(re.findall('[a-z]+', (url or '').lower()))} "
    soft_score = sum(
        weight for term, weight in SOFT_TERMS.items() if f" {term} " in words
    )
    term_verdict = (
        "block"
        if soft_score >= 3 or any(f" {term} " in words for term in STRICT_TERMS)
        else "allow"
    )
    _, verdict, rule = max(matching_rules, default=(0, term_verdict, None))
    return host, path, rule, verdict


@settings(database=None, deadline=None, max_examples=500)
@given(
    st.text("abAB1-/", max_size=16),
    st.sets(st.text("ab", min_size=1, max_size=3), max_size=6),
)
def test_hits_match_per_term_regex_search(url, terms):
    expected = {
        term for term in terms if re.search(f"(?<![a-z]){term}(?![a-z])", url.lower())
    }
    assert set(UrlVocabulary((), dict.fromkeys(terms, 1)).hits(url)) == expected


@pytest.mark.parametrize(
    "url, terms, rejected",
    [
        ("https://best-CASINO777.example/", ["casino"], True),
        ("https://a.example/?q=%63asino", ["casino"], True),
        ("https://a.example/ｃａｓｉｎｏ", ["casino"], True),
        ("https://a.example/Free__Spins", ["free spins"], True),
        ("https://a.example/最好赌场推荐", ["赌场"], True),
        ("https://sussex.example/specialist/alphabet/window", [], False),
        ("https://a.example/poker/poker/poker", ["poker"], False),
        ("https://a.example/poker?bonus=1", ["bonus", "poker"], True),
        ("https://free-range-farm.example/", ["farm", "free"], False),
        ("https://a.example/win-free-cash", ["cash", "free", "win"], True),
    ],
)
def test_rejects_url_with_one_strict_term_or_multiple_distinct_soft_terms(
    url, terms, rejected
):
    vocabulary = UrlVocabulary()
    hits = vocabulary.hits(url)
    assert (sorted(hits), sum(hits.values()) >= vocabulary.limit) == (terms, rejected)


def test_vocabulary_handles_nested_digit_suffixed_and_invalid_terms():
    vocabulary = UrlVocabulary(
        ["red"], {"red wine": 1, "wine": 1, "bar 24": 1}, limit=2
    )
    assert vocabulary.hits("red-wine/bar/245") == {"red wine": 1, "red": 2}
    assert vocabulary.hits("wine+bar.24h") == {"wine": 1, "bar 24": 1}
    for strict_terms, soft_terms in [
        (["--"], {}),
        ([], {"wine": 3}),
        ([], {"wine": 0}),
    ]:
        with pytest.raises(ValueError):
            UrlVocabulary(strict_terms, soft_terms)


@pytest.mark.parametrize(
    "broadcast_bytes, listed", [("10m", 64), ("-1", 64), ("10m", 1), ("-1", 0)]
)
def test_edge_case_urls_match_reference_for_each_join_strategy(
    spark, monkeypatch, broadcast_bytes, listed
):
    monkeypatch.setattr(url_filter, "LISTED_RULES", listed)
    rules = [
        *queries.URL_RULES,
        "allow c.d.example.com",
        "allow example.org/es/",
        "block org/",
    ]
    rows = [
        *enumerate(EDGE_CASE_URLS),
        *[(None, f"http://a.net/{'x/' * 500_000}casino")] * 2,
    ]
    pages_df = with_clashing_columns(
        create_df(spark, rows, SCHEMA), "Host", "domain", "best"
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        classified_rows = classify_urls(
            pages_df, parse_rule_list(spark, ["# sites", " ", *rules, *rules])
        ).collect()
    actual = Counter(
        (row.page_id, row.host, row.path, row.rule, row.verdict)
        for row in classified_rows
    )
    assert actual == Counter(
        (page_id, *reference_verdict(url, rules)) for page_id, url in rows
    )
    assert {(row.domain, row.best, row["a.b"]) for row in classified_rows} == {
        ("domain", "best", "a.b")
    }


def test_skewed_host_does_not_cause_join_explosion(spark):
    num_accounts = 60_000
    id_col = col("id")
    host = lit("blogs.example")
    block_rules_df = spark.range(num_accounts).select(
        lit("block"), host, format_string("/u/%d/", id_col)
    )
    allow_rules_df = spark.range(0, num_accounts, 3).select(
        lit("allow"), host, format_string("/u/%d/a", id_col)
    )
    pages_df = spark.range(2 * num_accounts).withColumn(
        "url", format_string("http://www.blogs.example/u/%d/about", id_col)
    )
    classified_df = classify_urls(
        pages_df, block_rules_df.union(allow_rules_df).toDF("verdict", "host", "path")
    )
    actual = (
        classified_df.groupBy(
            id_col < num_accounts, id_col % 3 == 0, "verdict", right("rule", lit(1))
        )
        .count()
        .collect()
    )
    assert sorted(actual) == [
        (False, False, "allow", None, 40_000),
        (False, True, "allow", None, 20_000),
        (True, False, "block", "/", 40_000),
        (True, True, "allow", "a", 20_000),
    ]


def test_drop_blocked_preserves_allowed_rows(spark):
    rows = list(enumerate(EDGE_CASE_URLS))
    allowed_rows = drop_blocked(
        with_clashing_columns(create_df(spark, rows, SCHEMA), "verdict")
    ).collect()
    assert sorted(allowed_rows) == [
        (*row, *CONFLICTING_COLUMNS, "verdict")
        for row in rows
        if "casino" not in (row[1] or "")
    ]


def test_handles_empty_inputs_and_rejects_malformed_rule(spark):
    assert (
        classify_urls(
            create_df(spark, [], SCHEMA), parse_rule_list(spark, queries.URL_RULES)
        ).collect()
        == []
    )
    pages_df = create_df(spark, [(1, "http://casino.example/")], SCHEMA)
    assert (
        classify_urls(pages_df, parse_rule_list(spark, []), UrlVocabulary((), {}))
        .first()
        .verdict
        == "allow"
    )
    with pytest.raises(Exception, match="not a URL rule: blok org/"):
        parse_rule_list(spark, ["blok org/"]).collect()


def test_query_matches_reference_without_shuffling_pages(spark, sample_dir):
    pages = pq.read_table(
        f"{sample_dir}/pages.parquet", columns=["page_id", "url"]
    ).to_pylist()
    result_df = queries.url_verdicts(spark, sample_dir)
    expected = [
        (page["page_id"], *reference_verdict(page["url"], queries.URL_RULES))
        for page in pages
    ]
    assert sorted(row[:5] for row in result_df.collect()) == sorted(expected)
    assert "hashpartitioning" not in get_executed_plan(result_df)

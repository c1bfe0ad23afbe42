"""Filter web pages by URL alone, before incurring the cost of processing their content.

Host and path rules take precedence. Other URLs are classified with a weighted vocabulary, whose terms
are matched in a single pass by an Aho-Corasick automaton (Aho and Corasick, 1975).

Rules are a DataFrame, so a blocklist can have millions of hosts. They are joined once per distinct number
of labels in their hostnames. Spark broadcasts them when their measured size is small, which avoids shuffling
the pages; otherwise it splits the join for skewed hosts. For a host with very many rules, such as a
user-generated content platform, the rules are never collected into an array. Its pages join on their path
prefixes instead, one for each distinct path length among those rules.
"""

import re
import string
import unicodedata
from collections.abc import Collection, Mapping, Sequence
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    greatest,
    length,
    lit,
    make_valid_utf8,
    raise_error,
    regexp_extract,
    size,
    split,
    struct,
    substring_index,
    translate,
    when,
)

from footfall.llm.tasks import with_computed_columns, store, unpack_row
from footfall.plans.joins import skew_aware_join

ALLOW, BLOCK = "allow", "block"

# Gambling, adult content, pharmacy spam and pirated software: a single match blocks a URL.
STRICT_TERMS = (
    *("casino", "casinos", "sportsbook", "free spins", "赌场"),
    *("porn", "porno", "hentai", "camgirls", "sex cam", "sex chat", "色情"),
    *("viagra", "cialis", "no prescription"),
    *("warez", "keygen"),
)
# Terms that legitimate sites also use. Typical spam terms have weight 2, and common words weight 1.
SOFT_TERMS = {
    **dict.fromkeys(
        ("bet", "betting", "poker", "slots", "jackpot", "lottery", "roulette"), 2
    ),
    **dict.fromkeys(("sex", "sexy", "xxx", "nude", "escort", "dating"), 2),
    **dict.fromkeys(
        (
            "ads",
            "adserver",
            "affiliate",
            "backlinks",
            "popup",
            "spam",
            "pills",
            "payday",
            "torrent",
        ),
        2,
    ),
    **dict.fromkeys(
        (
            "adult",
            "bonus",
            "cash",
            "cheap",
            "click",
            "crack",
            "farm",
            "free",
            "hot",
            "loans",
        ),
        1,
    ),
    **dict.fromkeys(
        ("prize", "promo", "replica", "track", "tracker", "webcam", "win"), 1
    ),
}
SOFT_LIMIT = 3
# Maximum rules per host for a linear scan. Hosts with more use a path prefix join.
LISTED_RULES = 64

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_SEPARATORS = re.compile(r"[\W_]+")


class UrlVocabulary:
    """Blocks URLs that contain a `strict` term, or distinct `soft` terms whose total weight reaches `limit`.

    Matching covers the whole URL and ignores case and percent-encoding, and any punctuation may separate
    the words of a term. A match must not be part of a longer run of letters or of digits, so `sex` does not
    match `sussex`, but `casino` matches `casino777`. Scripts written without spaces need no such boundary.
    A soft term contained in a longer match is not counted separately.
    """

    def __init__(
        self,
        strict: Collection[str] = STRICT_TERMS,
        soft: Mapping[str, int] = SOFT_TERMS,
        limit: int = SOFT_LIMIT,
    ):
        if limit < 1 or not all(0 < weight < limit for weight in soft.values()):
            raise ValueError(
                "the limit must be positive, and every soft weight between 0 and the limit"
            )
        self.limit = limit
        self._automaton = ahocorasick.Automaton()
        for term, weight in [*soft.items(), *((term, limit) for term in strict)]:
            if not (normalized := _normalize_text(term).strip()):
                raise ValueError(f"a term needs a letter or digit: {term!r}")
            self._automaton.add_word(normalized, (normalized, weight))
        self._automaton.make_automaton()

    def hits(self, url: str) -> dict[str, int]:
        """Return the distinct terms matched in a URL and their weights. Strict terms have weight `limit`."""
        if not len(self._automaton):
            return {}
        text = f" {_normalize_text(url)} "
        matches = [
            (end + 1 - len(term), -end, term, weight)
            for end, (term, weight) in self._automaton.iter(text)
            if not _is_same_token(text[end - len(term)], term[0])
            and not _is_same_token(term[-1], text[end + 1])
        ]
        term_weights, max_end = {}, 0
        for start, _, term, weight in sorted(matches):
            if weight == self.limit or start + len(term) > max_end:
                term_weights[term] = weight
            max_end = max(max_end, start + len(term))
        return term_weights

    def weigh(self, urls: pa.Array) -> list[list]:
        """Return each URL's sorted terms, strict and soft term counts, and total weight, as columns."""
        url_hits = [self.hits(url) for url in urls.to_pylist()]
        n_strict = [list(hits.values()).count(self.limit) for hits in url_hits]
        n_soft = [len(hits) - strict for hits, strict in zip(url_hits, n_strict)]
        return [
            [sorted(hits) for hits in url_hits],
            n_strict,
            n_soft,
            [sum(hits.values()) for hits in url_hits],
        ]


def parse_rules(lines: DataFrame) -> DataFrame:
    """Parse a single column of lines such as `block example.org/shop/` into `(verdict, host, path)`.

    A rule without a path matches every path on its host. Null lines, blank lines and `#` comments are
    skipped. Malformed lines raise an error, since a mistyped rule would silently let its pages through.
    """
    pattern = rf"\A\s*({ALLOW}|{BLOCK})\s+([^/\s]+)(\S*)\s*\z"
    line = col("line")
    validated = when(line.rlike(pattern), line).otherwise(
        raise_error(concat(lit("not a URL rule: "), line))
    )
    fields = [regexp_extract(validated, pattern, group) for group in (1, 2, 3)]
    return (
        lines.toDF("line")
        .filter(line.rlike(r"\A\s*[^#\s]"))
        .select(fields)
        .toDF("verdict", "host", "path")
    )


def parse_rule_list(spark: SparkSession, lines: Sequence[str]) -> DataFrame:
    """Apply `parse_rules` to an in-memory list of lines."""
    return parse_rules(
        spark.range(1, numPartitions=1).select(
            explode(lit(list(lines)).cast("array<string>"))
        )
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame | None = None,
    vocabulary: UrlVocabulary | None = None,
) -> DataFrame:
    """Add the `host` and `path` of each `url`, its matching `rule` (or null), and its `verdict`.

    The host runs from the first `://` to `/`, `?` or `#`, with A-Z lowercased. The path continues to `?` or
    `#`. A `(verdict, host, path)` rule matches its host and all subdomains by path prefix. The longest rule
    wins; ties go to block rules, then to the last in byte order. Rules containing nulls are ignored.
    If no rule matches, the vocabulary determines the verdict. Vocabulary matches are always added, as the
    distinct `terms`, the counts `n_strict` and `n_soft`, and the total `term_weight`.

    A URL that is null or has no `://` gets an empty host and path. Null or empty URLs have no terms, and long
    URLs are not truncated. Rows are classified independently, regardless of ids or duplicates, and empty input
    gives empty output. Other columns are preserved unless an output column replaces them.
    """
    vocabulary = vocabulary or UrlVocabulary()
    url = coalesce(make_valid_utf8("url"), lit(""))
    parsed = pages.select(
        struct("*").alias("row"),
        url.alias("url"),
        _ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
        lit(None)
        .cast("struct<size: int, verdict: string, rule: string, path: string>")
        .alias("best"),
    )
    broadcast = pages.sparkSession.sparkContext.broadcast(vocabulary)
    with_rules = parsed if rules is None else _with_best_rule(parsed, rules)
    schema = "terms array<string>, n_strict int, n_soft int, term_weight int"
    scored = with_computed_columns(
        with_rules, lambda urls: broadcast.value.weigh(urls), schema, source="url"
    )
    term_verdict = when(col("term_weight") >= vocabulary.limit, BLOCK).otherwise(ALLOW)
    classified = scored.withColumns(
        {"rule": col("best.rule"), "verdict": coalesce("best.verdict", term_verdict)}
    )
    return unpack_row(
        classified,
        "host",
        "path",
        "rule",
        "verdict",
        "terms",
        "n_strict",
        "n_soft",
        "term_weight",
    )


def drop_blocked(
    pages: DataFrame,
    rules: DataFrame | None = None,
    vocabulary: UrlVocabulary | None = None,
) -> DataFrame:
    """Return the rows that `classify_urls` allows, leaving all columns unchanged."""
    classified = classify_urls(
        pages.select("url", struct("*").alias("page")), rules, vocabulary
    )
    return classified.filter(col("verdict") == ALLOW).select("page.*")


def _with_best_rule(pages: DataFrame, rules: DataFrame) -> DataFrame:
    rules = rules.select(
        "verdict", _ascii_lower(col("host")).alias("domain"), "path"
    ).dropna()
    rule_name = concat("domain", "path")
    priority = struct(
        length(rule_name).alias("size"), "verdict", rule_name.alias("rule"), "path"
    )
    rules = store(
        rules.groupBy("domain", col("path").alias("start")).agg(
            F.max(priority).alias("ranked")
        )
    )
    hosts = rules.groupBy("domain").agg(
        (count("*") > LISTED_RULES).alias("is_crowded"),
        collect_set(length("start")).alias("lengths"),
    )
    hosts = store(hosts.withColumn("labels", size(split("domain", r"\."))))
    group_keys = sorted(hosts.select("labels", "is_crowded").distinct().collect())
    result = pages
    for n_labels, has_many_rules in group_keys:
        host_group = hosts.filter(
            (col("labels") == n_labels) & (col("is_crowded") == has_many_rules)
        )
        domain = substring_index("host", ".", -n_labels).alias("domain")
        if has_many_rules:
            matches = _best_rule_by_path(
                skew_aware_join(pages.select(domain, "path"), host_group, ["domain"]),
                rules,
            )
            joined = skew_aware_join(
                result.select("*", domain), matches, ["domain", "path"], "left"
            )
            best_match = col("ranked")
        else:
            rule_lists = (
                skew_aware_join(rules, host_group, ["domain"])
                .groupBy("domain")
                .agg(collect_list("ranked").alias("rules"))
            )
            joined = skew_aware_join(
                result.select("*", domain), store(rule_lists), ["domain"], "left"
            )
            best_match = array_max(
                F.filter("rules", lambda rule: col("path").startswith(rule["path"]))
            )
        result = joined.withColumn("best", greatest("best", best_match)).select(
            pages.columns
        )
    return result


def _best_rule_by_path(paths: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best `ranked` rule for each matched `(domain, path)`, joining on prefixes of the given `lengths`."""
    prefixes = paths.select("domain", "path", explode("lengths").alias("length"))
    prefixes = prefixes.filter(col("length") <= length("path")).withColumn(
        "start", F.left("path", "length")
    )
    matches = skew_aware_join(prefixes, rules, ["domain", "start"])
    return store(matches.groupBy("domain", "path").agg(F.max("ranked").alias("ranked")))


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _normalize_text(text: str) -> str:
    """Percent-decode, NFKC-normalize and case-fold, then replace each non-alphanumeric run with one space."""
    return _SEPARATORS.sub(" ", unicodedata.normalize("NFKC", unquote(text)).casefold())


def _is_same_token(left: str, right: str) -> bool:
    pair = left + right
    return pair.isdigit() or (
        pair.isalpha() and "W" not in map(unicodedata.east_asian_width, pair)
    )

"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import re
import time
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm.pii import PiiDetector, redacted
from footfall.llm.pii_patterns import KINDS, pattern_spans
from footfall.llm.pii_tokens import Lexicon, TokenGraph
from footfall.llm.skip_chain import (
    CHAIN,
    UNLABELLED,
    SAME,
    SIMILAR,
    Graph,
    SkipChainCrf,
)
from tests.llm import letters
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, create_documents_df

FRAGMENTS = [
    *"@@..+- ()a_é🙂0",
    "a.b",
    "1.2.3",
    "255",
    "256",
    "007",
    "4111 1111 1111 1111",
    "+1 555",
    "123456",
]


def reference_spans(text):
    def is_luhn_valid(digits):
        return (
            sum(
                sum(map(int, str(int(d) * (1 + i % 2))))
                for i, d in enumerate(reversed(digits))
            )
            % 10
            == 0
        )

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match, digits: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match, digits: 12 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match, digits: 9 <= len(digits) <= 15,
        ),
    }
    spans = [
        (kind, *match.span(), True)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.findall("[0-9]", match[0]))
    ]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


@pytest.fixture(scope="module")
def detector(spark):
    return PiiDetector.fit(create_documents_df(spark, enumerate(EDGE_CASE_TEXTS)))


@settings(database=None, deadline=None, max_examples=400)
@given(text=st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_pattern_spans_match_reference_and_are_preserved_by_detector(detector, text):
    assert pattern_spans(text) == reference_spans(text)
    assert [
        span for span in detector.spans(pa.array([text]))[0] if span.base
    ] == reference_spans(text)


def test_long_repetitive_inputs_run_in_linear_time(detector):
    start_time = time.process_time()
    texts = [
        "a" * 500_000 + "@",
        "1" * 500_000,
        "1." * 250_000,
        "+1" + " " * 500_000,
        "9" * 5000 + ".1.1.1",
    ]
    assert all(span.base for spans in detector.spans(pa.array(texts)) for span in spans)
    assert time.process_time() - start_time < 20


def test_message_passing_is_exact_on_a_tree():
    rng = np.random.default_rng(0)
    crf = SkipChainCrf(3)
    crf.weights[:4], crf.potentials[:] = rng.normal(size=(4, 3)), rng.normal(
        size=crf.potentials.shape
    )
    edges = [(0, 1, CHAIN), (1, 2, CHAIN), (0, 3, SAME)]
    exact = np.zeros((4, 3))
    for labels in product(range(3), range(3), [2], range(3)):
        pairwise_score = sum(
            crf.potentials[kind, labels[a], labels[b]] for a, b, kind in edges
        )
        exact[range(4), labels] += np.exp(
            crf.weights[range(4), labels].sum() + pairwise_score
        )
    marginals = crf.marginals(
        Graph(
            np.arange(4)[:, None],
            np.array([UNLABELLED, UNLABELLED, 2, UNLABELLED]),
            np.array(edges),
        )
    )
    assert marginals == pytest.approx(
        exact / exact.sum(axis=1, keepdims=True), abs=2e-3
    )


@pytest.mark.parametrize("seed", range(5))
def test_message_passing_approximates_exact_marginals_on_a_loopy_graph(seed):
    rng = np.random.default_rng(seed)
    crf = SkipChainCrf(3)
    crf.weights[:6] = rng.normal(size=(6, 3))
    crf.potentials[:] = np.eye(3) * 0.8 + rng.normal(size=crf.potentials.shape) * 0.2
    edges = [*((i, i + 1, CHAIN) for i in range(5)), (0, 4, SAME), (1, 5, SIMILAR)]
    exact = np.zeros((6, 3))
    for labels in product(range(3), repeat=6):
        pairwise_score = sum(
            crf.potentials[kind, labels[a], labels[b]] for a, b, kind in edges
        )
        exact[range(6), labels] += np.exp(
            crf.weights[range(6), labels].sum() + pairwise_score
        )
    exact /= exact.sum(axis=1, keepdims=True)
    loopy, chain_only = (
        Graph(np.arange(6)[:, None], np.full(6, UNLABELLED), np.array(edge_list))
        for edge_list in (edges, edges[:5])
    )
    error, error_without_skips = (
        np.abs(crf.marginals(graph) - exact).max() for graph in (loopy, chain_only)
    )
    # Loopy belief propagation double-counts some evidence around cycles, so the marginals are approximate.
    assert error < min(0.04, error_without_skips / 2)


def test_token_graph_has_one_variable_per_token_and_case_insensitive_skip_edges():
    graph = TokenGraph(
        ["so O'Brien's o'brien, or O'BRIEN", "", "so 汉字"], Lexicon()
    ).graph
    assert graph.fixed.tolist() == [UNLABELLED] * 8
    assert [(a, b) for a, b, kind in graph.edges.tolist() if kind != CHAIN] == [
        (1, 3),
        (1, 5),
    ]


@pytest.mark.parametrize(
    "text, replaced",
    [
        ("Dear Mr. SMITH, thanks.", "Dear Mr. [NAME], thanks."),
        ("Ask Mr. J. Smith today.", "Ask Mr. [NAME] today."),
        ("Ask Dr. McDonald today.", "Ask Dr. [NAME] today."),
        ("Ask Dr. O'Brien today.", "Ask Dr. [NAME] today."),
        (
            "Ask Dr. Ada Quillon about it. Signed QUILLON.",
            "Ask Dr. [NAME] about it. Signed [NAME].",
        ),
        (
            "Ask Dr. Quillon about it, since quillon knows.",
            "Ask Dr. [NAME] about it, since [NAME] knows.",
        ),
        (
            "Dear Customer, thanks. Customer service is open.",
            "Dear Customer, thanks. Customer service is open.",
        ),
    ],
)
def test_detects_names_across_case_and_spelling_variants(detector, text, replaced):
    assert redacted(text, detector.spans(pa.array([text]))[0]) == replaced


def test_precision_and_recall_on_handwritten_examples(detector):
    precision, recall = letters.precision_and_recall(detector)
    assert precision >= 0.9 and recall >= 0.7


@pytest.mark.parametrize(
    "evidence, mention, replaced",
    [
        ("Ask Dr. Ada Quillon today.", "Then Quillon left.", "Then [NAME] left."),
        (
            "Write to ada.quillon@mail.example soon.",
            "It was Ada Quillon.",
            "It was [NAME].",
        ),
        (
            "Write to ada.quillon@mail.example soon.",
            "Log in as ada.quillon now.",
            "Log in as [EMAIL] now.",
        ),
        (
            "Try +1 (212) 555-0187 first.",
            "Or just 555-0187 here.",
            "Or just [PHONE] here.",
        ),
        (
            "Please call 212-555-0187 first.",
            "Again 212-555-0187 here.",
            "Again [PHONE] here.",
        ),
        (
            "Paid by 4012 8888 8888 1881 today.",
            "It ends in 1881, yes.",
            "It ends in [CARD], yes.",
        ),
        (
            "Seen at 203.10.113.17 today.",
            "Host ip-203-10-113-17 is up.",
            "Host [IP] is up.",
        ),
    ],
)
def test_redacts_distant_mention_only_with_supporting_evidence(
    detector, evidence, mention, replaced
):
    filler = " and so it goes on" * 2000 + ". "
    texts = [evidence + filler + mention, mention + filler + evidence, mention]
    mention_last, mention_first, mention_only = map(
        redacted, texts, detector.spans(pa.array(texts))
    )
    assert mention_last.endswith(filler + replaced) and mention_first.startswith(
        replaced + filler
    )
    assert mention_only == mention


def test_detects_adjacent_numbers_missed_by_patterns(detector):
    text = "use +1 (212) 555-0187 4012888888881881 now"
    assert pattern_spans(text) == []
    assert (
        redacted(text, detector.spans(pa.array([text]))[0]) == "use [PHONE] [CARD] now"
    )


def test_no_false_positives_on_ordinary_numbers_and_words(detector):
    texts = [
        "In 2019 we sold 1500 units at 19.99 each, see version 3.11.2 of 2024-03-11 under CC BY-NC 4.0.",
        "It was 2024 again. " * 1000,
        'token = "04dbebab91ab85687d33eeaaf9ac699e" and call 3 friends, my dear. Nobody came.',
    ]
    assert detector.spans(pa.array(texts)) == [[], [], []]
    (spans,) = detector.spans(
        pa.array(["And so and.34@mail.example and more. And then."])
    )
    assert [span.kind for span in spans] == ["email"]


def test_find_and_redact_process_entire_documents(spark, detector):
    long_text = "filler " * 300_000
    rows = [
        (1, None),
        (2, ""),
        *[(None, "🙂 a@b.example")] * 2,
        (3, long_text + "10.0.0.1"),
        (4, "+4222222222222 ok"),
    ]
    docs_df = create_documents_df(spark, rows)
    spans_by_id = {
        row.doc_id: row.spans
        for row in detector.find(docs_df.withColumnRenamed("row", "spans")).collect()
    }
    assert spans_by_id == {doc_id: reference_spans(text or "") for doc_id, text in rows}
    expected = [
        (1, None),
        (2, ""),
        *[(None, "🙂 [EMAIL]")] * 2,
        (3, long_text + "[IP]"),
        (4, "[PHONE] ok"),
    ]
    assert Counter(map(tuple, detector.redact(docs_df).collect())) == Counter(
        (*row, *CONFLICTING_COLUMNS) for row in expected
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = create_documents_df(spark, [])
    assert PiiDetector.fit(docs_df, examples=20).find(docs_df).collect() == []

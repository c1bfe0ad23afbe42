"""Tests for the toxicity classifier. The toxic terms and both languages are synthetic."""

from random import Random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from footfall.llm import toxicity
from footfall.llm.learning import sigmoid
from footfall.llm.text_cnn import (
    DIMENSIONS,
    FILTERS_PER_WIDTH,
    WIDTHS,
    EncodedTexts,
    TextCnn,
)
from footfall.llm.toxicity import ToxicityModel, calibrate, sample_within_budget
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_df,
    generate_text,
)

DOCS = "doc_id long, text string, lang string"
LABELS = "doc_id long, toxic int"


def text_of(seed, is_toxic, lang="w", num_words=40):
    words = generate_text(seed, num_words, vocabulary=200).replace("w", lang).split()
    words.insert(
        Random(seed).randrange(num_words),
        f"{lang}grumbler" if is_toxic else f"{lang}friend",
    )
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, text_of(n, n % 5 == 0, "wv"[n % 2]), "wv"[n % 2]) for n in range(400)]
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (0, 0),
        (None, 1),
        (1, None),
        (900, 1),
        (500, 0),
    ]
    edge_case_rows = [(500, None, None), (None, "no id", "w"), rows[1]]
    return ToxicityModel.fit(
        create_df(spark, rows + edge_case_rows, DOCS), create_df(spark, labels, LABELS)
    )


def test_logits_match_reference_forward_pass():
    network, rng = TextCnn(), np.random.default_rng(0)
    network.embeddings[:-1] = rng.normal(size=network.embeddings[:-1].shape)
    network.filter_bias[:], network.output_bias[:] = (
        rng.normal(size=len(network.filters)) / 2,
        0.3,
    )
    texts = [
        "",
        "one",
        generate_text(1, 2),
        generate_text(2, 40),
        generate_text(3, 17_000),
        generate_text(4, 5),
    ]
    expected = []
    for text in texts:
        encoded = EncodedTexts(pa.array([text]))
        logit = 0.3
        vectors = network.embeddings[encoded.buckets[encoded.is_word()]].sum(axis=1)
        for filter_idx, weights in enumerate(
            network.filters.reshape(len(network.filters), -1, DIMENSIONS)
        ):
            windows = (
                vectors[i : i + WIDTHS[filter_idx // FILTERS_PER_WIDTH]]
                for i in range(len(vectors))
            )
            activations = [
                np.vdot(window, weights[: len(window)])
                + network.filter_bias[filter_idx]
                for window in windows
            ]
            logit += max([0, *activations]) * network.output[filter_idx]
        expected.append(logit)
    assert network.logits(EncodedTexts(pa.array(texts))) == pytest.approx(
        expected, abs=1e-4
    )


def test_gradients_match_finite_differences():
    network, labels = TextCnn(), np.array([1, 0, 1])
    texts = EncodedTexts(pa.array([generate_text(1, 9), "", generate_text(2, 2)]))
    used_buckets = np.unique(texts.buckets[texts.is_word()])
    network.embeddings[used_buckets] = np.random.default_rng(0).normal(
        size=network.embeddings[used_buckets].shape
    )
    dense_grads, buckets, sparse_grads = network.gradients(texts, labels)
    embedding_grads = np.zeros(network.embeddings.shape)
    np.add.at(embedding_grads, buckets, sparse_grads)
    embedding_grads[-1] = 0

    def compute_loss():
        return np.mean(
            np.logaddexp(0, network.logits(texts)) - labels * network.logits(texts)
        )

    parameters = [
        network.filters,
        network.filter_bias,
        network.output,
        network.output_bias,
        network.embeddings,
    ]
    for parameter, gradient in zip(parameters, [*dense_grads, embedding_grads]):
        max_idx, losses = np.abs(gradient).argmax(), []
        for step in (-1e-3, 2e-3, -1e-3):
            parameter.flat[max_idx] += step
            losses.append(compute_loss())
        assert (losses[1] - losses[0]) / 2e-3 == pytest.approx(
            gradient.flat[max_idx], rel=0.02
        )


def test_wide_filters_learn_word_order():
    labels = np.arange(600) % 2
    phrases = ["sour you", "you sour"]
    texts = pa.array(
        [
            f"{generate_text(n, 4, 20)} {phrases[n % 2]} {generate_text(-n, 4, 20)}"
            for n in range(600)
        ]
    )
    network = TextCnn()
    network.fit(texts[:400], labels[:400], steps=600)
    assert (
        np.mean((network.logits(EncodedTexts(texts[400:])) > 0) == labels[400:]) > 0.95
    )


def test_calibration_fits_per_language_thresholds():
    labels = np.tile([0, 1], 200)
    groups = np.repeat([0, 1], 200)
    logits = 4.0 * labels - 2 + np.array([3, -3])[groups]
    assert calibrate(logits, labels, np.ones(400), groups, 3) == pytest.approx(
        [-3, 3, 0], abs=0.3
    )


def test_language_without_toxic_labels_is_calibrated_from_non_toxic_logits():
    labels = np.array([0, 1, 0])
    groups = np.array([0, 0, 1])
    common_offset, rare_offset = calibrate(
        np.array([-7.0, -1.0, -12.0]), labels, np.array([900, 900, 100]), groups, 2
    )
    assert common_offset == pytest.approx(4, abs=0.3)
    assert sigmoid(rare_offset - 12) < 0.05 and sigmoid(rare_offset - 12 + 6) > 0.8


def test_calibration_uses_labels_beyond_training_sample(spark):
    rows = [(n, text_of(n, n % 5 == 0, "wv"[n % 2]), "wv"[n % 2]) for n in range(500)]
    labels_df = create_df(spark, [(n, int(n % 5 == 0)) for n in range(400)], LABELS)
    with mock.patch.object(toxicity, "calibrate", wraps=calibrate) as calibrate_spy:
        ToxicityModel.fit(
            create_df(spark, rows, DOCS), labels_df, rows_per_class=10, steps=5
        )
    _, _, counts, languages, _ = calibrate_spy.call_args.args
    assert counts.sum() == 400 - 16 and min(np.bincount(languages, counts)) >= 200 - 16


@pytest.mark.parametrize(
    "count, size, lots",
    [(9, 70, [-5, 2, 3, 7]), (2, 70, [-5, 2]), (9, 35, [-5, 2]), (9, 5, [])],
)
def test_sample_respects_row_and_byte_limits_and_skips_oversized_texts(
    spark, count, size, lots
):
    df = create_df(
        spark, [(7, 10), (-9, 1000), (2, 20), (3, 30), (-5, 10)], "lot long, bytes int"
    )
    assert [row.lot for row in sample_within_budget(df, count, size).collect()] == lots


def test_score_is_independent_of_window_position_in_long_text(model):
    filler = "w1 " * 16_380
    scores = model.predict(
        pa.array([f"{filler}{'w1 ' * shift}wgrumbler {filler}" for shift in range(7)])
    )
    assert scores == pytest.approx(
        model.predict(pa.array(["w1 w1 w1 wgrumbler w1 w1 w1"]))[0], abs=1e-6
    )


def test_classifies_unseen_texts_in_both_languages_without_truncation(spark, model):
    long_text = generate_text(0, 300_000, vocabulary=200)
    rows = [(n % 2, text_of(1000 + n, n % 2, "wwvv"[n % 4])) for n in range(60)]
    rows += [(0, long_text), (1, f"{long_text} WGrumbler!")]
    assert all(
        row.predicted == row.doc_id
        for row in model.score(create_documents_df(spark, rows)).collect()
    )


def test_edge_case_texts_are_scored_independently_of_other_rows(spark, model):
    scored_rows = model.score(
        create_documents_df(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    ).collect()
    assert len(scored_rows) == 2 * len(EDGE_CASE_TEXTS)
    for row in scored_rows:
        assert 0 <= row.score < 0.3
        assert row.score == pytest.approx(
            model.predict(pa.array([row.text or ""]))[0], abs=1e-6
        )
    assert model.score(create_documents_df(spark, [])).collect() == []


def test_drop_toxic_preserves_non_toxic_rows(spark, model):
    filtered_df = model.drop_toxic(
        create_documents_df(spark, [(1, text_of(1, True)), (2, None)])
    )
    assert filtered_df.collect() == [(2, None, *CONFLICTING_COLUMNS)]


@pytest.mark.parametrize("labels, score", [([], 0.0), ([(1, 0)], 0.0), ([(1, 1)], 1.0)])
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    model = ToxicityModel.fit(
        create_df(spark, [(1, "a", "w")], DOCS), create_df(spark, labels, LABELS)
    )
    assert model.predict(pa.array(["", "a", "b c"])).tolist() == [score] * 3


def test_fits_with_one_example_per_class(spark):
    docs_df = create_df(spark, [(0, "kind words", None), (1, "grumbler", None)], DOCS)
    model = ToxicityModel.fit(docs_df, create_df(spark, [(0, 0), (1, 1)], LABELS))
    non_toxic_score, toxic_score = model.predict(pa.array(["", "grumbler"]))
    assert non_toxic_score < toxic_score

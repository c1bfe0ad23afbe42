"""Toxicity scores from a convolutional classifier, calibrated per language.

The network is more confident in languages with more training data, so a single threshold on its raw output
would be stricter in some languages than in others. A per-language logit shift aligns each language's threshold
with `THRESHOLD`. The language is detected from the text's words, so a score depends only on the text.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, xxhash64

from footfall.llm.arrays import parent_indices
from footfall.llm.bloom import BloomFilter
from footfall.llm.learning import sigmoid
from footfall.llm.tasks import (
    with_computed_columns,
    map_batches,
    serialize_model,
    deserialize_model,
    sample,
    slice_batches,
    store,
    sanitized_text,
)
from footfall.llm.text_cnn import EncodedTexts, TextCnn
from footfall.plans.joins import skew_aware_join
from footfall.plans.workspace import release

THRESHOLD = 0.3

# Hold out every fifth sampled text of each class, so some are always left for calibration.
_SPARED_STRIDE = 5
_PROFILE_BUCKETS = 512
# Pseudo-count that shrinks a language's mean non-toxic logit towards the global mean.
_LEVEL_SMOOTHING = 4
# Prior standard deviations of the global shift and of the additional per-language shift.
_COMMON_SPREAD, _OWN_SPREAD = 3.0, 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """A text CNN with per-language log word frequencies and logit shifts."""

    network: TextCnn
    profiles: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        rows_per_class: int = 4000,
        sample_bytes: int = 32 << 20,
        steps: int = 300,
    ) -> "ToxicityModel":
        """Fit the model on `(doc_id, text, lang)` documents and `(doc_id, toxic)` labels.

        The network is trained on a sample of at most `rows_per_class` ids per class and `sample_bytes` of
        untruncated text. Thresholds are calibrated on all labelled documents not used for training.

        Null ids and labels are skipped, and conflicting labels resolve to toxic. With examples of only one
        class, the model always predicts that class. With no examples, it always predicts non-toxic.
        """
        doc_labels = labels.filter(col("toxic").isNotNull()).groupBy(
            col("doc_id").cast("long").alias("doc_id")
        )
        doc_labels = doc_labels.agg(
            F.max(col("toxic").cast("boolean")).cast("int").alias("toxic")
        )
        lang = coalesce("lang", lit("")).alias("lang")
        docs = docs.select(col("doc_id").cast("long"), sanitized_text(), lang).filter(
            col("doc_id").isNotNull()
        )
        doc_labels = store(
            doc_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        )
        sampled = store(_sample_by_class(docs, doc_labels, rows_per_class))
        examples = sample_within_budget(sampled, 2 * rows_per_class, sample_bytes)
        fitted = map_batches(
            examples,
            partial(_train, steps=steps),
            "model binary, trained_ids array<long>",
        ).collect()
        model = (
            deserialize_model(fitted[0].model)
            if fitted
            else _constant_model(toxic=False)
        )
        if fitted and fitted[0].trained_ids:
            model = model._calibrated(docs, doc_labels, np.array(fitted[0].trained_ids))
        release(doc_labels, sampled)
        return model

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `score` in [0, 1] for each full `text`, and `predicted`, which is 1 if `score >= THRESHOLD`.

        All texts without words, including nulls, get the same score. Rows are scored independently, and
        empty input gives empty output. Other columns are preserved unless an output column replaces them.
        """
        return self._scored(docs, "score").withColumn(
            "predicted", (col("score") >= THRESHOLD).cast("int")
        )

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Drop the rows that `score` would predict as toxic, leaving all columns unchanged."""
        temp_col = "_" * (1 + max(map(len, docs.columns)))
        return (
            self._scored(docs, temp_col)
            .filter(col(temp_col) < THRESHOLD)
            .drop(temp_col)
        )

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the toxicity score of each text."""
        logits, languages = self._read(texts)
        return sigmoid(logits + self.shifts[languages])

    def _read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's raw logit and detected language index."""
        encoded = EncodedTexts(texts)
        return self.network.logits(encoded), (
            _word_bucket_frequencies(encoded) @ self.profiles.T
        ).argmax(axis=1)

    def _calibrated(
        self, docs: DataFrame, doc_labels: DataFrame, trained_ids: np.ndarray
    ) -> "ToxicityModel":
        """Return a copy with shifts fitted to a histogram of logits by language and label."""
        broadcast = docs.sparkSession.sparkContext.broadcast(
            (self, BloomFilter(doc_labels, xxhash64("doc_id")))
        )

        def score_holdout(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
            model, bloom_filter = broadcast.value
            batches = (
                batch.take(bloom_filter.passing(batch["key"].to_numpy()))
                for batch in batches
            )
            for batch in slice_batches(
                (
                    batch.filter(~np.isin(batch["doc_id"], trained_ids))
                    for batch in batches
                ),
                "text",
            ):
                yield [batch["doc_id"], *model._read(batch["text"])]

        scored = map_batches(
            docs.withColumn("key", xxhash64("doc_id")),
            score_holdout,
            "doc_id long, logit double, language int",
        )
        bins = (
            skew_aware_join(scored, doc_labels, ["doc_id"])
            .groupBy(F.round("logit", 1), "toxic", "language")
            .count()
            .toArrow()
        )
        logits, toxic, languages, counts = (
            column.to_numpy() for column in bins.columns
        )
        # The network assumes balanced classes, so correct for the class priors of the holdout set and the corpus.
        holdout_log_odds = _log_odds(counts @ toxic, counts.sum())
        corpus_log_odds = _log_odds(
            *doc_labels.agg(F.sum("toxic"), F.count("*")).first()
        )
        shifts = calibrate(
            logits + holdout_log_odds, toxic, counts, languages, len(self.profiles)
        )
        return replace(self, shifts=shifts + corpus_log_odds)

    def _scored(self, docs: DataFrame, name: str) -> DataFrame:
        model = docs.sparkSession.sparkContext.broadcast(self)
        return with_computed_columns(
            docs, lambda texts: [model.value.predict(texts)], f"{name} double"
        )


def calibrate(
    logits: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    groups: np.ndarray,
    group_count: int,
) -> np.ndarray:
    """Return the per-group shifts that calibrate the logits to the log odds of the labels.

    A small group has too few positive labels to estimate its own threshold, but enough negative ones to
    estimate its baseline logit. So first align the group baselines, then fit a global shift on all
    labels, and finally fit a residual shift per group.
    """
    negative_counts = counts * (1 - labels)
    baseline = negative_counts @ logits / max(negative_counts.sum(), 1)
    smoothed_counts = (
        np.bincount(groups, negative_counts, group_count) + _LEVEL_SMOOTHING
    )
    shifts = (
        np.bincount(groups, negative_counts * (baseline - logits), group_count)
        / smoothed_counts
    )
    shifts += _estimate_group_shifts(
        logits + shifts[groups],
        labels,
        counts,
        np.zeros_like(groups),
        1,
        _COMMON_SPREAD,
    )
    return shifts + _estimate_group_shifts(
        logits + shifts[groups], labels, counts, groups, group_count, _OWN_SPREAD
    )


def sample_within_budget(df: DataFrame, count: int, size: int) -> DataFrame:
    """Return up to `count` rows in `lot` order, in one partition, whose `bytes` total at most `size`.

    The cutoff is computed from these two columns only, so no task gathers text beyond the budget.
    """
    df = df.filter(col("bytes") <= size)
    candidates = df.select("lot", "bytes").orderBy("lot").limit(count)
    within_budget = candidates.withColumn(
        "bytes", F.sum("bytes").over(Window.orderBy("lot"))
    ).filter(col("bytes") <= size)
    cutoff = within_budget.agg(F.max("lot")).first()[0]
    return (
        df.filter(col("lot") <= lit(cutoff)).repartition(1).sortWithinPartitions("lot")
    )


def _estimate_group_shifts(
    logits: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    groups: np.ndarray,
    group_count: int,
    prior_std: float,
) -> np.ndarray:
    """Find the MAP estimate of each group's shift under a zero-mean normal prior, using bisection."""
    low = np.full(group_count, -20.0)
    high = np.full(group_count, 20.0)
    for _ in range(40):
        shifts = (low + high) / 2
        gradient = np.bincount(
            groups, counts * (sigmoid(logits + shifts[groups]) - labels), group_count
        )
        too_high = shifts / prior_std**2 + gradient > 0
        low = np.where(too_high, low, shifts)
        high = np.where(too_high, shifts, high)
    return (low + high) / 2


def _log_odds(toxic: int, total: int) -> float:
    return np.log((toxic + 1) / (total - toxic + 1))


def _sample_by_class(
    docs: DataFrame, doc_labels: DataFrame, rows_per_class: int
) -> DataFrame:
    """Sample ids from each class and return their `(doc_id, text, lang, toxic, lot, bytes)` rows."""
    non_toxic, toxic = (
        sample(doc_labels.filter(col("toxic") == label), rows_per_class)
        for label in (0, 1)
    )
    sampled = docs.join(F.broadcast(non_toxic.union(toxic)), "doc_id").distinct()
    return sampled.withColumns(
        {"lot": xxhash64(*sampled.columns), "bytes": octet_length("text") + 1}
    )


def _train(batches: Iterable[pa.RecordBatch], steps: int) -> Iterator[list]:
    """Yield an uncalibrated model and its training ids. Runs in a task to avoid collecting text to the driver."""
    if not (batches := list(batches)):
        return
    examples = pa.Table.from_batches(batches)
    toxic = examples["toxic"].to_numpy()
    if len(set(toxic)) < 2:
        yield [[serialize_model(_constant_model(toxic.any()))], [[]]]
        return

    languages = np.unique(examples["lang"].to_numpy())
    totals = np.ones((len(languages), _PROFILE_BUCKETS))
    for batch in slice_batches(batches, "text"):
        np.add.at(
            totals,
            languages.searchsorted(batch["lang"].to_pylist()),
            _word_bucket_frequencies(EncodedTexts(batch["text"])),
        )

    holdout_indices = np.concatenate(
        [np.flatnonzero(toxic == label)[1::_SPARED_STRIDE] for label in (0, 1)]
    )
    network = TextCnn()
    train_set = examples.take(np.setdiff1d(np.arange(len(toxic)), holdout_indices))
    network.fit(
        train_set["text"].combine_chunks(), train_set["toxic"].to_numpy(), steps
    )
    model = ToxicityModel(
        network,
        np.log(totals / totals.sum(axis=1, keepdims=True)),
        np.zeros(len(languages)),
    )
    yield [[serialize_model(model)], [train_set["doc_id"].to_numpy()]]


def _constant_model(toxic: bool) -> ToxicityModel:
    return ToxicityModel(
        TextCnn(),
        np.zeros((1, _PROFILE_BUCKETS)),
        np.array([np.inf if toxic else -np.inf]),
    )


def _word_bucket_frequencies(texts: EncodedTexts) -> np.ndarray:
    """Return a word count matrix with one row per text and one column per hash bucket."""
    flat_indices = parent_indices(texts.offsets) * _PROFILE_BUCKETS + (
        texts.buckets[:, 0] & (_PROFILE_BUCKETS - 1)
    )
    return np.bincount(
        flat_indices[texts.is_word()], minlength=len(texts) * _PROFILE_BUCKETS
    ).reshape(-1, _PROFILE_BUCKETS)

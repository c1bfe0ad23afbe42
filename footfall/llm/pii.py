"""Detection and redaction of personally identifiable information (PII).

Patterns match well-formed email addresses, IP addresses, card and phone numbers. A skip-chain conditional random
field (CRF) over all tokens then adds context-dependent PII: names after a title or greeting, numbers after a cue
word, and distant tokens that repeat or resemble these, such as an uppercase surname or a number without its prefix.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    greatest,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    substr,
    xxhash64,
)

from footfall.llm.pii_examples import EVERYDAY_WORDS, generate_labelled_example
from footfall.llm.pii_patterns import Span
from footfall.llm.pii_tokens import LABELS, Lexicon, TokenGraph
from footfall.llm.skip_chain import SkipChainCrf
from footfall.llm.tasks import (
    with_computed_columns,
    sampling_key,
    map_batches,
    serialize_model,
    deserialize_model,
    sanitized_text,
)

_SLICE_BYTES = 1 << 18
_EXAMPLES_PER_BATCH = 50


class PiiDetector:
    """Detects PII by combining pattern matching with a trained CRF and its feature lexicon."""

    def __init__(self, crf: SkipChainCrf, lexicon: Lexicon):
        self.field, self.lexicon = crf, lexicon

    @classmethod
    def fit(
        cls, docs: DataFrame, examples: int = 1000, passage_chars: int = 250
    ) -> "PiiDetector":
        """Train on `examples` synthetic examples, each embedded in a `passage_chars`-long passage sampled from `docs`.

        Training runs in a single task, so only the fitted model is collected to the driver.
        """
        sample_key = sampling_key(lit(max(docs.count(), 1)), "text")
        start = (
            pmod(F.hash("text"), greatest(length("text") - passage_chars, lit(0)) + 1)
            + 1
        )
        sampled_df = docs.select(sanitized_text()).filter(sample_key < 2 * examples)
        passages_df = sampled_df.select(
            substr("text", start, lit(passage_chars)).alias("text")
        ).distinct()
        ranked_df = passages_df.select(
            struct(xxhash64("text").alias("rank"), "text").alias("passage")
        )
        training_df = (
            ranked_df.orderBy("passage")
            .limit(examples)
            .agg(sort_array(collect_list("passage")).alias("all"))
        )

        def train(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
            for texts in (
                texts for batch in batches for texts in batch["text"].to_pylist()
            ):
                yield [[serialize_model(cls.from_passages(texts, examples))]]

        ((model_bytes,),) = map_batches(
            training_df.select("all.text"), train, "model binary"
        ).collect()
        return deserialize_model(model_bytes)

    @classmethod
    def from_passages(cls, passages: list[str], examples: int = 1000) -> "PiiDetector":
        """Train on `examples` synthetic examples, falling back to random words if there are too few passages.

        Words that appear in lowercase in multiple passages are treated as common, and so less likely to be names.
        """
        doc_freqs = Counter(
            word for passage in passages for word in set(passage.split())
        )
        common_words = {
            word
            for word, count in doc_freqs.items()
            if count > 1 and word.isalpha() and word.islower()
        }
        common_words.update(EVERYDAY_WORDS)
        lexicon = Lexicon(common_words)
        rng = Random(0)
        batches = []
        labelled = [
            generate_labelled_example(passage, common_words, rng)
            for passage in passages + [""] * (examples - len(passages))
        ]
        for start in range(0, len(labelled), _EXAMPLES_PER_BATCH):
            batch = labelled[start : start + _EXAMPLES_PER_BATCH]
            tokens = TokenGraph([text for text, _ in batch], lexicon)
            spans = [
                pattern_spans + synthetic_spans
                for pattern_spans, (_, synthetic_spans) in zip(tokens.base, batch)
            ]
            batches.append((tokens.graph, tokens.labels_of(spans)))
        crf = SkipChainCrf(len(LABELS))
        crf.fit(batches)
        return cls(crf, lexicon)

    def find(self, docs: DataFrame) -> DataFrame:
        """Add a `spans` column listing each PII `Span` in the full `text` in order, including all pattern matches.

        Null or empty texts have no spans. Rows are processed independently, so ids, ties and duplicates have no effect,
        and empty input gives empty output. Other columns are preserved, except an existing `spans` column.
        """
        model = docs.sparkSession.sparkContext.broadcast(self)
        schema = (
            "spans array<struct<kind: string, start: long, end: long, base: boolean>>"
        )
        return with_computed_columns(
            docs, lambda texts: [model.value.spans(texts)], schema, size=_SLICE_BYTES
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each span that `find` detects in `text` with a placeholder for its kind, such as `[EMAIL]`.

        Null texts and other columns are unchanged.
        """
        model = docs.sparkSession.sparkContext.broadcast(self)
        temp_col = "_" * (1 + max(map(len, docs.columns)))

        def redact_batch(texts: pa.Array) -> list:
            spans_per_text = model.value.spans(texts)
            return [
                [
                    redacted(text.as_py(), spans) if spans else None
                    for text, spans in zip(texts, spans_per_text)
                ]
            ]

        redacted_df = with_computed_columns(
            docs, redact_batch, f"{temp_col} string", size=_SLICE_BYTES
        )
        return redacted_df.withColumn("text", coalesce(temp_col, "text")).drop(temp_col)

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return the PII spans detected in each text."""
        tokens = TokenGraph(texts.to_pylist(), self.lexicon)
        return tokens.spans_of(self.field.marginals(tokens.graph).argmax(axis=1))


def redacted(text: str, spans: list[Span]) -> str:
    """Replace each of the sorted `spans` in `text` with a placeholder. Overlapping spans share the first placeholder."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])

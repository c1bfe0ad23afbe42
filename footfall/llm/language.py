"""Language identification by cross parsing (Ziv and Merhav, 1993).

A text is greedily split into the longest phrases that occur in a language's reference text, using a suffix
automaton of the reference at one transition per byte. Longer references yield fewer phrases, so phrase counts
are weighted by encoding cost: the phrase's position in the reference, its length, and the literal byte if it
is missing from the reference. The lowest-cost language is predicted, however little training data it has.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    lit,
    regexp_extract_all,
    xxhash64,
)

from footfall.llm.arrays import flat, lengths_to_offsets, parent_indices
from footfall.llm.tasks import with_computed_columns, sampling_key, sanitized_text
from footfall.llm.words import SPACE
from footfall.plans.ranking import top_k

UNDETERMINED = "und"

_PASSAGE_CHARS = 400
# Segment size in bytes for vectorized parsing of thousands of segments at once. Does not affect results.
_SEGMENT_LENGTH = 512
# Two greedy parses almost always converge within this many bytes.
_WARMUP_LENGTH = 64
_LENGTH_BITS = 4
_BYTE_BITS = 8
# Pads the last segment of a text and separates the passages of a reference. Never occurs in UTF-8.
_PADDING_BYTE = 0xFF
_LETTERS_ONLY = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else SPACE for byte in range(256)
)


class CrossParser:
    """Counts the phrases in the greedy parse of texts against one reference text."""

    def __init__(self, reference: bytes):
        alphabet = sorted({*reference, _PADDING_BYTE})
        # All bytes missing from the reference map to the last symbol.
        self._symbols = np.full(256, len(alphabet), np.uint8)
        self._symbols[alphabet] = np.arange(len(alphabet))
        self._is_lacking = (self._symbols == len(alphabet)).tobytes()
        transitions = build_suffix_automaton(
            reference.translate(self._symbols.tobytes()), len(alphabet) + 1
        )

        # When a match cannot be extended, the byte starts a new phrase from the initial state.
        starts_phrase = transitions == 0
        transitions = np.where(starts_phrase, transitions[0], transitions)
        starts_phrase[0] = True
        padding_symbol = self._symbols[_PADDING_BYTE]
        transitions[:, padding_symbol], starts_phrase[:, padding_symbol] = 0, False
        # Each entry packs the next state's row offset with a phrase-start flag in the lowest bit.
        self._table = (transitions * transitions.shape[1] << 1 | starts_phrase).ravel()

    def phrases(
        self, segments: np.ndarray, is_continuation: np.ndarray | bool = False
    ) -> np.ndarray:
        """Count the phrases that start in each column of the byte matrix `segments`.

        `is_continuation` marks the columns that continue the previous one. All columns are parsed at once, each
        from a start state guessed from the preceding bytes. A column with a wrong guess is reparsed from the
        correct state, so the result matches a sequential pass.
        """
        symbols = np.frombuffer(
            segments.tobytes().translate(self._symbols.tobytes()), np.uint8
        ).reshape(segments.shape)
        initial_states = np.zeros(segments.shape[1], np.int32)
        is_continuation = np.broadcast_to(is_continuation, initial_states.shape)
        start_states = (
            np.roll(self._run(symbols[-_WARMUP_LENGTH:], initial_states)[0], 1)
            * is_continuation
        )
        end_states, counts = self._run(symbols, start_states)
        for column in np.flatnonzero(
            is_continuation & (start_states != np.roll(end_states, 1))
        ):
            while (
                column < len(start_states)
                and is_continuation[column]
                and start_states[column] != end_states[column - 1]
            ):
                start_states[column] = end_states[column - 1]
                end_states[column], counts[column] = self._walk(
                    symbols[:, column].tobytes(), int(start_states[column])
                )
                column += 1
        return counts

    def unmatched(self, data: np.ndarray) -> np.ndarray:
        """Return the indices of bytes missing from the reference. Each counts as a separate phrase."""
        return np.flatnonzero(
            np.frombuffer(data.tobytes().translate(self._is_lacking), bool)
        )

    def _run(
        self, symbols: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        counts = np.zeros_like(states)
        for row in symbols:
            transitions = self._table.take(states + row)
            states = transitions >> 1
            counts += transitions & 1
        return states, counts

    def _walk(self, symbols: bytes, state: int) -> tuple[int, int]:
        table, count = memoryview(self._table), 0
        for symbol in symbols:
            state, starts_phrase = divmod(table[state + symbol], 2)
            count += starts_phrase
        return state, count


class LanguageIdentifier:
    """Language classifier with one reference text per language. Workers build the automata lazily."""

    def __init__(self, references: dict[str, bytes]):
        self.references = dict(
            sorted(references.items(), key=lambda entry: (-len(entry[1]), entry[0]))
        )

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, sample_docs: int = 500, sample_chars: int = 256_000
    ) -> "LanguageIdentifier":
        """Sample reference texts from the `(doc_id, text, lang)` rows that have a language and at least one letter.

        Passages are sampled from any position in up to `sample_docs` documents per language, with a total budget of
        `sample_chars` split evenly across languages. Passages are deduplicated. Empty input gives an empty model.
        """
        valid_df = labelled_df.filter(col("lang").isNotNull()).select(
            "doc_id", sanitized_text(), "lang"
        )
        valid_df = valid_df.filter(col("text").rlike(r"\p{L}"))
        max_passages = sample_chars // _PASSAGE_CHARS
        lang_counts = valid_df.groupBy("lang").count().take(max_passages + 1)
        if len(lang_counts) > max_passages:
            raise ValueError(
                "sample_chars is too small to hold a passage of every language"
            )
        if not lang_counts:
            return cls({})

        count_by_lang = create_map(
            *(lit(value) for row in lang_counts for value in row)
        )
        keyed_df = valid_df.withColumn(
            "lot", sampling_key(count_by_lang[col("lang")], "doc_id", "text")
        )
        sampled_df = top_k(
            keyed_df.filter(col("lot") < 2 * sample_docs),
            ["lang"],
            ["lot", "text"],
            sample_docs,
        )
        passage = explode(
            regexp_extract_all(
                "text", lit(rf"(?s)\p{{L}}.{{0,{_PASSAGE_CHARS - 1}}}"), 0
            )
        )
        passages_df = sampled_df.select("lang", passage.alias("text")).distinct()
        samples = (
            top_k(
                passages_df,
                ["lang"],
                [xxhash64("text"), "text"],
                max_passages // len(lang_counts),
            )
            .toArrow()
            .sort_by("place")
        )
        references = {}
        for lang in samples["lang"].unique():
            data, offsets = _normalize_texts(
                samples["text"].filter(pc.equal(samples["lang"], lang))
            )
            references[lang.as_py()] = np.insert(
                data, offsets[1:], _PADDING_BYTE
            ).tobytes()
        return cls(references)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred` and its confidence `score`, from 0 to 1, computed from the full `text` alone.

        Null texts and texts without letters get `und` and 0, as do all texts if the model has no languages. Ties are
        broken by longest reference, then by language sort order. Rows are scored independently, and empty input
        gives empty output. Other columns are preserved unless their names collide with the new ones.
        """
        model = docs.sparkSession.sparkContext.broadcast(
            LanguageIdentifier(self.references)
        )
        return with_computed_columns(
            docs,
            lambda texts: model.value.predict(texts),
            "lang_pred string, score double",
        )

    def predict(self, texts: pa.Array) -> list[np.ndarray]:
        """Predict the language and score of each text. Each extra phrase halves a language's relative weight."""
        if not self.references:
            return [np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))]
        phrase_bits = (
            np.log2([len(reference) for reference in self.references.values()])
            + _LENGTH_BITS
        )
        num_phrases, num_unmatched = self.phrase_counts(texts).transpose(2, 0, 1)
        # The first phrase indexes the combined references to identify the language, so its cost is the same for all.
        costs = (
            (num_phrases - 1) * phrase_bits + num_unmatched * _BYTE_BITS
        ) / phrase_bits.max()
        scores = 1 / np.exp2(costs.min(axis=1, keepdims=True) - costs).sum(axis=1)
        predictions = np.array(list(self.references), object)[costs.argmin(axis=1)]
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        return [
            np.where(has_letter, predictions, UNDETERMINED),
            np.where(has_letter, scores, 0.0),
        ]

    def phrase_counts(self, texts: pa.Array) -> np.ndarray:
        """Count the phrases in the greedy parse, and how many are unmatched bytes, per text and language."""
        data, offsets = _normalize_texts(texts)
        lengths = np.diff(offsets)
        padded = np.full(
            (lengths + -lengths % _SEGMENT_LENGTH).sum(), _PADDING_BYTE, np.uint8
        )
        is_text = np.tile([True, False], len(texts))
        padded[
            np.repeat(
                is_text, np.column_stack([lengths, -lengths % _SEGMENT_LENGTH]).ravel()
            )
        ] = data
        segments = np.ascontiguousarray(padded.reshape(-1, _SEGMENT_LENGTH).T)
        text_indices = parent_indices(
            lengths_to_offsets(-(-lengths // _SEGMENT_LENGTH))
        )
        is_continuation = np.diff(text_indices, prepend=-1) == 0
        counts = np.empty((len(texts), len(self._parsers), 2), np.int64)
        for lang_index, parser in enumerate(self._parsers):
            counts[:, lang_index, 0] = np.bincount(
                text_indices, parser.phrases(segments, is_continuation), len(texts)
            )
            counts[:, lang_index, 1] = np.diff(
                parser.unmatched(data).searchsorted(offsets)
            )
        return counts

    @cached_property
    def _parsers(self) -> list[CrossParser]:
        return [CrossParser(reference) for reference in self.references.values()]


def build_suffix_automaton(symbols: bytes, alphabet_size: int) -> np.ndarray:
    """Build the transition table of the automaton that accepts the substrings of `symbols` (Blumer et al., 1985).

    The table is indexed by state and symbol. Nothing leads back to the initial state 0, so 0 means no transition.
    """
    transitions: list[dict[int, int]] = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last_state = 0
    for symbol in symbols:
        state, last_state = last_state, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last_state
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last_state] = transitions[state][symbol]
        if max_lengths[target] > max_lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            max_lengths.append(max_lengths[state] + 1)
            suffix_links[target] = suffix_links[last_state] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]

    table = np.zeros((len(transitions), alphabet_size), np.int32)
    for state, state_transitions in enumerate(transitions):
        for symbol, target in state_transitions.items():
            table[state, symbol] = target
    return table


def _normalize_texts(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts and collapse each run of non-letter ASCII characters to a single space."""
    raw, offsets = flat(pc.utf8_lower(texts))
    data = np.frombuffer(raw.tobytes().translate(_LETTERS_ONLY), np.uint8)
    is_extra_space = np.zeros(len(data) + 1, bool)
    is_extra_space[1:-1] = (data[1:] == SPACE) & (data[:-1] == SPACE)
    is_extra_space[offsets] = False
    return data[~is_extra_space[:-1]], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )

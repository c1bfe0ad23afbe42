"""Tokenization, feature extraction and graph construction for the skip-chain CRF.

Each token is a variable. Letter case, token shape and context words are only used as features, vectorized
over all tokens in a batch of texts. Chain edges connect adjacent tokens. Within a text, skip edges connect tokens
that share a key (e.g. the same word, ignoring case) to their anchor: the one most likely to be introduced by a cue.
"""

import re
import unicodedata
from collections.abc import Iterable, Sequence
from functools import cache

import numpy as np

from footfall.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from footfall.llm.pii_patterns import KINDS, Span, extract_digits, pattern_spans
from footfall.llm.skip_chain import (
    CHAIN,
    FEATURE_BUCKETS,
    UNLABELLED,
    LOWERED,
    SAME,
    SIMILAR,
    Graph,
)
from footfall.llm.words import HASH_BASES, KarpRabin

LABELS = ("ordinary", *KINDS)

# Cue words that typically precede PII, in English, German, French and Spanish.
CUES = {
    "short title": "mr mrs dr prof mme mlle sra srta".split(),
    "ambiguous title": "ms sr".split(),
    "title": "miss doctor professor herr herrn frau monsieur madame señor señora".split(),
    "greeting": "dear hi hello liebe lieber hallo cher chère bonjour estimado estimada hola".split(),
    "closing": "regards sincerely cheers signed grüße grüßen cordialement atentamente saludos".split(),
    "name": "name surname contact author nom nombre".split(),
    "phone": "call phone telephone mobile fax tel telefon téléphone teléfono".split(),
    "card": "card visa mastercard karte carte tarjeta".split(),
}
# Non-PII words in the same languages: role nouns that can appear in place of a name, and function words.
PLAIN_WORDS = {
    "role": (
        "customer customers client user reader readers member members friend friends colleague colleagues guest "
        "team all everyone sir madam editor manager parents students support world us "
        "kunde kundin kunden kollegen freunde leser ami amis collègues cliente amigo amigos"
    ).split(),
    "article": "the a an my your this der die das ein eine le la les un une el los las una".split(),
    "particle": "van von de del di".split(),
    "link": "and or to of in on at for with i we und oder et ou y o".split(),
    "copula": "is ist est es".split(),
}

# Bit flags for the character classes in a token.
_UPPER, _LOWER, _UNCASED, _DIGIT, _DASH, _DOT = (1 << bit for bit in range(6))
_WORD_MASK = _UPPER | _LOWER | _UNCASED | _DIGIT
_CLASS_BITS = {
    "A": _UPPER,
    "a": _LOWER,
    "x": _UNCASED,
    "0": _DIGIT,
    "-'": _DASH,
    "._@%+": _DOT,
}
_CLASS_BITS_TABLE = bytes(
    sum(bit for chars, bit in _CLASS_BITS.items() if chr(byte) in chars)
    for byte in range(256)
)
# Higher code points are clipped to this one, an ideograph, for table lookups.
_MAX_TABLE_CODE_POINT = 0x20000
_KEY_DIGITS = 7
_CUE_WINDOW = 3
# Odd multiplier for feature hashing. The high bits of the product select the bucket.
_HASH_MULTIPLIER = 0x9E3779B1


class Tokens:
    """A tokenized batch of texts. Tokens are alphanumeric runs that may contain single marks such as `'`, `-` or `.`.

    `starts` and `ends` are offsets into the concatenated `text`, and `origins` marks where each input text begins.
    Similar tokens share a hash in `keys`: of the last seven digits for long numbers, otherwise of the lowercased token.
    """

    def __init__(self, texts: Sequence[str]):
        self.text = "\n".join(["", *texts, "\n"])
        self.origins = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        code_points = np.frombuffer(self.text.encode("utf-32-le"), np.int32)
        self.classes, lowercase_deltas = (
            table.take(code_points, mode="clip") for table in _character_tables()
        )
        lowercased = code_points + lowercase_deltas
        bits = _token_bits(self.classes, lowercased)
        self.starts, self.ends = (
            (np.flatnonzero((bits[1:] > 0) != (bits[:-1] > 0)) + 1)
            .reshape(-1, 2)
            .T.copy()
        )
        self.offsets = self.starts.searchsorted(self.origins)

        self.first = bits[self.starts]
        bits[self.starts] = 0
        self.rest = np.bitwise_or.reduceat(bits, self.starts)
        self.keys = KarpRabin(lowercased.astype(np.uint64)).of(
            self.starts, self.ends - self.starts
        )

        digit_positions = np.flatnonzero(self.classes == ord("0"))
        self.n_digits = np.bincount(
            self.starts.searchsorted(digit_positions, "right") - 1,
            minlength=len(self.starts),
        )
        long_numbers = np.flatnonzero(self.n_digits >= _KEY_DIGITS)
        key_starts = self.n_digits.cumsum()[long_numbers] - _KEY_DIGITS
        self.keys[long_numbers] = KarpRabin(
            code_points[digit_positions].astype(np.uint64)
        ).of(key_starts, _KEY_DIGITS)

    def shapes(self, indices: np.ndarray) -> np.ndarray:
        """Hash the shapes of the tokens at `indices`, using 0 for each digit and one A or a for each run of letters."""
        lengths = self.ends[indices] - self.starts[indices]
        positions = concat_ranges(self.starts[indices], lengths)
        classes = self.classes[positions]
        keep_mask = (classes != self.classes[positions - 1]) | (classes == ord("0"))
        shape_offsets = lengths_to_offsets(keep_mask)[lengths_to_offsets(lengths)]
        return KarpRabin(classes[keep_mask].astype(np.uint64)).of(
            shape_offsets[:-1], np.diff(shape_offsets)
        )

    def before(self, values: np.ndarray) -> np.ndarray:
        """Return the previous token's value for each token, or 0 at the start of a text."""
        shifted = np.insert(values, 0, 0)
        shifted[self.offsets] = 0
        return shifted[:-1]

    def after(self, values: np.ndarray) -> np.ndarray:
        """Return the next token's value for each token, or 0 at the end of a text."""
        shifted = np.insert(values, len(values), 0)
        shifted[self.offsets] = 0
        return shifted[1:]


class Lexicon:
    """Lookup table of the word categories used as CRF features: `CUES`, `PLAIN_WORDS` and `common_words`."""

    def __init__(self, common_words: Iterable[str] = ()):
        word_lists = [*CUES.values(), *PLAIN_WORDS.values(), list(common_words)]
        kinds = np.repeat(
            np.arange(1, len(word_lists) + 1, dtype=np.uint8),
            list(map(len, word_lists)),
        )
        tokens = Tokens([word for words in word_lists for word in words])
        self._keys, first_indices = np.unique(tokens.keys, return_index=True)
        self._kinds = kinds[parent_indices(tokens.offsets)[first_indices]]

    def kinds(self, keys: np.ndarray) -> np.ndarray:
        """Return the 1-based index of the first word list containing each key, or 0 if there is none."""
        positions = np.minimum(self._keys.searchsorted(keys), len(self._keys) - 1)
        return self._kinds[positions] * (self._keys[positions] == keys)


class TokenGraph:
    """CRF input for a batch of texts: `base` holds each text's pattern matches and `graph` covers all tokens."""

    def __init__(self, texts: Sequence[str], lexicon: Lexicon):
        self._tokens = tokens = Tokens(texts)
        digit_counts = np.diff(lengths_to_offsets(tokens.n_digits)[tokens.offsets])
        self.base = [
            pattern_spans(text) if count or "@" in text else []
            for text, count in zip(texts, digit_counts)
        ]
        self._kinds = lexicon.kinds(tokens.keys)
        self._forms = tokens.first.astype(np.uint16) << 8 | tokens.rest
        self._is_lower = (tokens.first | tokens.rest) == _LOWER

        prev_ends = tokens.before(tokens.ends)
        gaps = _encode_gap(
            tokens.classes[prev_ends],
            tokens.classes[tokens.starts - 1],
            np.minimum(tokens.starts - prev_ends, 3),
        )
        self._gaps = np.where(prev_ends > 0, gaps, _encode_gap(ord("\n"), ord("\n"), 1))
        is_initial = (tokens.first == _UPPER) & (
            (tokens.rest == 0) | (tokens.rest == _UPPER | _DOT)
        )
        self._chained = self._follows(" ", "(", ")", " (", ") ") | (
            self._follows(". ") & tokens.before(is_initial)
        )

        fixed_labels = self.labels_of(self.base, UNLABELLED)
        proximity = self._nearness(fixed_labels != UNLABELLED)
        anchors, has_lowercase = self._leaders(proximity)
        variant_types = np.where(self._is_lower, LOWERED, SIMILAR)
        skip_types = np.where(
            self._forms == self._forms[anchors], SAME, variant_types
        ) * (anchors != np.arange(len(anchors)))
        chain_dst = np.flatnonzero(self._chained)
        skip_dst = np.flatnonzero(skip_types)
        edges = np.hstack(
            [
                [chain_dst - 1, chain_dst, np.full(len(chain_dst), CHAIN)],
                [anchors[skip_dst], skip_dst, skip_types[skip_dst]],
            ]
        )
        self.graph = Graph(
            self._features(skip_types, proximity[anchors], has_lowercase),
            fixed_labels,
            edges.T,
        )

    def labels_of(
        self, spans: Sequence[Sequence[Span]], default: int = 0
    ) -> np.ndarray:
        """Convert per-text `spans` to token labels, using the first span that overlaps each token."""
        labels = np.full(len(self._tokens.starts), default, np.int8)
        for origin, text_spans in zip(self._tokens.origins, spans):
            for span in reversed(text_spans):
                labels[self._within(origin, span)] = LABELS.index(span.kind)
        return labels

    def spans_of(self, labels: np.ndarray) -> list[list[Span]]:
        """Return sorted spans per text: its pattern matches, plus each chain of other tokens sharing a PII label."""
        tokens, labels = self._tokens, labels * (self.graph.fixed == UNLABELLED)
        continues = self._chained & (labels == tokens.before(labels))
        first_tokens, last_tokens = (
            np.flatnonzero((labels > 0) & ~mask)
            for mask in (continues, tokens.after(continues))
        )
        spans_by_text = [list(spans) for spans in self.base]
        for row, first, last in zip(
            tokens.offsets.searchsorted(first_tokens, "right") - 1,
            first_tokens,
            last_tokens,
        ):
            start = tokens.starts[first]
            end = tokens.ends[last]
            start -= (
                first < last
                and tokens.text[start - 1] + tokens.text[tokens.ends[first]] == "()"
            )
            origin = tokens.origins[row]
            spans_by_text[row].append(
                Span(
                    LABELS[labels[first]],
                    int(start - origin),
                    int(end - origin),
                    base=False,
                )
            )
        return [sorted(spans, key=Span.order) for spans in spans_by_text]

    def _within(self, origin: int, span: Span) -> slice:
        first = self._tokens.ends.searchsorted(origin + span.start, "right")
        return slice(first, self._tokens.starts.searchsorted(origin + span.end))

    def _follows(self, *gaps: str) -> np.ndarray:
        return np.logical_or.reduce(
            [
                self._gaps == _encode_gap(ord(gap[0]), ord(gap[-1]), len(gap))
                for gap in gaps
            ]
        )

    def _nearness(self, is_fixed: np.ndarray) -> np.ndarray:
        """Score each token's proximity to a preceding cue, or 0 if none is in range. Pattern matches score highest."""
        proximity = is_fixed * (_CUE_WINDOW + 1)
        is_after_cue = (self._kinds > 0) & (self._kinds <= len(CUES))
        for score in range(_CUE_WINDOW, 0, -1):
            is_after_cue = self._tokens.before(is_after_cue)
            proximity = np.maximum(proximity, is_after_cue * score)
        return proximity

    def _leaders(self, proximity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's skip-edge anchor, and whether its key also occurs in lowercase in the same text.

        A pattern match anchors the keys of its parts. Other keys use the token that most closely follows a cue.
        """
        tokens, n_tokens = self._tokens, len(proximity)
        matches = [
            (part, self._within(origin, span).start)
            for origin, spans in zip(tokens.origins, self.base)
            for span in spans
            for part in _extract_match_parts(
                span.kind, tokens.text[origin + span.start : origin + span.end]
            )
        ]
        parts = Tokens([part for part, _ in matches])
        token_indices = np.append(
            np.arange(n_tokens),
            np.array([i for _, i in matches], np.int64)[parent_indices(parts.offsets)],
        )
        keys = (
            np.append(tokens.keys, parts.keys)
            + parent_indices(tokens.offsets)[token_indices].view(np.uint64)
            * HASH_BASES[0]
        )

        order = keys.argsort()
        runs = run_offsets(keys[order])
        token_indices = token_indices[order]
        group_ids = np.empty(len(order), np.int64)
        group_ids[order] = parent_indices(runs)
        anchors = np.minimum.reduceat(
            token_indices - proximity[token_indices] * n_tokens, runs[:-1]
        ) % max(n_tokens, 1)
        has_lowercase = np.logical_or.reduceat(self._is_lower[token_indices], runs[:-1])
        return anchors[group_ids[:n_tokens]], has_lowercase[group_ids[:n_tokens]]

    def _features(
        self,
        skip_types: np.ndarray,
        anchor_proximity: np.ndarray,
        has_lowercase: np.ndarray,
    ) -> np.ndarray:
        tokens = self._tokens
        form = self._forms
        kind = self._kinds
        gap = self._gaps
        numeric_indices = np.flatnonzero(tokens.n_digits)
        shape = form.astype(np.uint32)
        pattern_flags = np.zeros(len(form), np.uint8)
        shape[numeric_indices] = tokens.shapes(numeric_indices)
        for i in np.flatnonzero(
            (tokens.n_digits >= 4) & (tokens.ends - tokens.starts >= 7)
        ):
            for span in pattern_spans(tokens.text[tokens.starts[i] : tokens.ends[i]]):
                pattern_flags[i] |= 1 << KINDS.index(span.kind)

        case = tokens.first
        prev_kind = tokens.before(kind)
        prev_case = tokens.before(tokens.first)
        templates = [
            (case,),
            (shape,),
            (shape, gap),
            (shape, tokens.classes[tokens.ends]),
            (tokens.before(shape), self._chained, shape),
            (shape, tokens.after(self._chained), tokens.after(shape)),
            (prev_case, gap, case),
            (skip_types > 0, prev_case, self._chained, kind, case),
            (kind, case),
            (case, has_lowercase),
            (skip_types, anchor_proximity > 0),
            (skip_types, anchor_proximity, kind, case),
            (prev_kind, case),
            (prev_kind, gap, case),
            (prev_kind, prev_case, case),
            (prev_kind, np.minimum(tokens.n_digits, 20)),
            (
                tokens.before(prev_kind),
                tokens.before(gap),
                prev_case,
                self._chained,
                case,
            ),
            (tokens.before(prev_kind), prev_kind, case),
            (pattern_flags,),
        ]
        features = np.empty((len(templates), len(form)), np.int32)
        for template_index, values in enumerate(templates):
            hashes = np.full(
                len(form), (template_index + 1) * HASH_BASES[1] % 2**32, np.uint32
            )
            for value in values:
                hashes += value.astype(np.uint32, copy=False)
                hashes *= _HASH_MULTIPLIER
            features[template_index] = hashes // (2**32 // FEATURE_BUCKETS)
        return features.T


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables that map a code point to its class symbol and to the offset of its lowercase form."""

    def classify_char(char: str) -> str:
        if char.isdigit():
            return "0"
        if char.isalpha() or unicodedata.category(char).startswith("M"):
            return (
                "A"
                if char.isupper()
                else "a" if char.islower() or not char.isalpha() else "x"
            )
        if char.isspace():
            return "\n" if char in "\n\r" else " "
        return char if char.isascii() else "'" if char == "’" else "?"

    chars = [chr(code_point) for code_point in range(_MAX_TABLE_CODE_POINT + 1)]
    classes = np.frombuffer("".join(map(classify_char, chars)).encode(), np.uint8)
    return classes, np.array(
        [ord(char.lower()[0]) - ord(char) for char in chars], np.int32
    )


def _token_bits(classes: np.ndarray, lowercased: np.ndarray) -> np.ndarray:
    """Return each character's class flag, or 0 outside tokens. Possessives and periods before a capital end a token."""
    bits = np.frombuffer(
        classes.tobytes().translate(_CLASS_BITS_TABLE), np.uint8
    ).copy()
    punct_idx = np.flatnonzero(bits > _WORD_MASK)
    punct = classes[punct_idx]
    left = bits[punct_idx - 1] & _WORD_MASK
    right = bits[punct_idx + 1] & _WORD_MASK
    possessive = (
        (punct == ord("'"))
        & (lowercased[punct_idx + 1] == ord("s"))
        & (bits[punct_idx + 2] & _WORD_MASK == 0)
    )
    full_stop = (punct == ord(".")) & (left == _LOWER) & (right == _UPPER)
    in_token = ((left > 0) & (right > 0) & ~possessive & ~full_stop) | (
        (punct == ord("+")) & (right == _DIGIT)
    )
    bits[punct_idx[~in_token]] = 0
    return bits


def _encode_gap(
    first: np.ndarray | int, last: np.ndarray | int, length: np.ndarray | int
) -> np.ndarray | int:
    """Pack the length and the first and last character classes of the gap between two tokens into an integer."""
    return (length * 256 + first) * 256 + last


def _extract_match_parts(kind: str, match: str) -> list[str]:
    """Return the parts of a pattern match that may recur as standalone mentions."""
    if kind == "email":
        local_part = match.partition("@")[0].lower()
        return [local_part, *re.findall(r"[a-z]{3,}", local_part)]
    return (
        [extract_digits(match), extract_digits(match)[-4:]]
        if kind == "card"
        else [extract_digits(match)]
    )

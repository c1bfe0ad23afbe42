"""Vectorised word tokenisation and n-gram hashing, without allocating a Python object per word."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from footfall.llm.arrays import flat, lengths_to_offsets, concat_ranges

SPACE = 0x20
WHITE_SPACE = b" \t\n\v\f\r"
# Odd multipliers for two independent polynomial hashes.
HASH_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)

# Byte translation tables that map every word delimiter to a space.
CASE_PRESERVING_TABLE = bytes(
    SPACE if byte in WHITE_SPACE else byte for byte in range(256)
)
ASCII_LOWER_TABLE = CASE_PRESERVING_TABLE.lower()
_NO_PUNCTUATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else SPACE for byte in range(256)
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finaliser."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


class Words:
    """A tokenised batch of texts, with words indexed consecutively across the batch.

    Text `i` contains the words `offsets[i] .. offsets[i + 1]`. `starts` and `lengths` give each word's
    byte range in the concatenated texts.
    """

    def __init__(
        self,
        texts: pa.Array | pa.ChunkedArray,
        translation_table: bytes = CASE_PRESERVING_TABLE,
    ):
        raw, byte_offsets = flat(texts)
        self._data = np.frombuffer(
            raw.tobytes().translate(translation_table) + b" " * 8, np.uint8
        )
        in_word = self._data != SPACE
        is_start, is_end = in_word.copy(), in_word.copy()
        is_start[1:] &= ~in_word[:-1]
        is_end[:-1] &= ~in_word[1:]
        is_start[byte_offsets], is_end[byte_offsets - 1] = (
            in_word[byte_offsets],
            in_word[byte_offsets - 1],
        )
        self.starts = np.flatnonzero(is_start)
        self.lengths = np.flatnonzero(is_end) + 1 - self.starts
        self.offsets = np.searchsorted(self.starts, byte_offsets)
        self.counts = np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word."""
        hashes = mix64(
            self._load(self.starts, self.lengths)
            + self.lengths.view(np.uint64) * HASH_BASES[0]
        )
        pending = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = self.lengths[pending] - offset
            hashes[pending] = mix64(
                hashes[pending]
                ^ self._load(self.starts[pending] + offset, remaining_bytes)
            )
            pending = pending[remaining_bytes > 8]
        for word_index, start, length in zip(
            pending, self.starts[pending], self.lengths[pending]
        ):
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self._data[start : start + length]
            )
        return hashes

    def stem_hashes(self, prefix_length: int) -> np.ndarray:
        """Hash the first `prefix_length` bytes (at most eight) of each word, so inflected forms share a hash."""
        return mix64(self._load(self.starts, np.minimum(self.lengths, prefix_length)))

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every n-gram of `width` words within a text, and the per-text offsets."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), lengths_to_offsets(counts)

    def _load(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        unaligned_view = np.ndarray(
            len(self._data) - 7, "<u8", self._data, strides=(1,)
        )
        return unaligned_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def normalized_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Tokenise texts into lowercase alphanumeric words. Each Chinese or Japanese character is a separate word."""
    texts = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\p{L}\p{M}\p{N}]", " "
    )
    return Words(
        pc.replace_substring_regex(
            texts, r"[\p{Han}\p{Hiragana}\p{Katakana}]", r" \0 "
        ),
        _NO_PUNCTUATION_TABLE,
    )


class KarpRabin:
    """Constant-time polynomial hashing of any contiguous subsequence, using prefix sums modulo 2**64."""

    def __init__(self, hashes: np.ndarray, base: int = HASH_BASES[0]):
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(
            hashes * np.cumprod(np.full(len(hashes), base, np.uint64)),
            out=self._sums[1:],
        )
        self._unshift = np.cumprod(
            np.full(len(hashes), pow(base, -1, 2**64), np.uint64)
        )

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return the hashes of the subsequences given by `starts` and `lengths`."""
        return mix64(
            (self._sums[starts + lengths] - self._sums[starts]) * self._unshift[starts]
        )

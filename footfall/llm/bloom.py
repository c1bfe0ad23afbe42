"""A fixed-size Bloom filter for prefiltering a large table before an exact join with a smaller one."""

from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, bit_or, explode, expr, shiftright

# 2**27 bits (16 MiB) regardless of key count. More keys only mean more false positives reaching the join.
_NUM_WORDS = 1 << 27
_PROBE_SHIFTS = (0, 18, 36)


class BloomFilter:
    """A Bloom filter over a DataFrame's `key` values, which must be uniformly distributed 64-bit hashes.

    Only nonzero words are collected and sent to workers. Each worker builds the full bit array on first use.
    """

    def __init__(self, df: DataFrame, key: Column):
        probes = [
            shiftright(key, shift).bitwiseAND(_NUM_WORDS - 1) for shift in _PROBE_SHIFTS
        ]
        bit_indices = df.select(explode(array(*probes)).alias("place"))
        words = bit_indices.groupBy(shiftright("place", 6).alias("word"))
        words = words.agg(
            bit_or(expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits")
        ).toArrow()
        word_indices = words["word"].to_numpy()
        is_set = np.zeros(_NUM_WORDS // 64, bool)
        is_set[word_indices] = True
        self._is_set = np.packbits(is_set)
        self._set_words = words["bits"].to_numpy()[word_indices.argsort()]

    def passing(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the `keys` that may be in the filter."""
        candidates = np.arange(len(keys))
        for shift in _PROBE_SHIFTS:
            bit_indices = keys[candidates] >> shift & (_NUM_WORDS - 1)
            candidates = candidates[
                np.flatnonzero(self._words[bit_indices >> 6] >> (bit_indices & 63) & 1)
            ]
        return candidates

    @cached_property
    def _words(self) -> np.ndarray:
        words = np.zeros(_NUM_WORDS // 64, np.int64)
        words[np.unpackbits(self._is_set).view(bool)] = self._set_words
        return words

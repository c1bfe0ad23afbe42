"""Substring deduplication: remove passages that occur earlier in the corpus.

Most windows occur only once, so a count-min sketch filters those out first. It never underestimates,
so no duplicate is missed. The remaining windows are grouped by 96-bit fingerprint, first within each
block, so that a block shuffles one candidate per passage however many documents contain it.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from footfall.llm import count_min
from footfall.llm.arrays import (
    flat,
    lengths_to_offsets,
    parent_indices,
    pack_binary,
    run_offsets,
)
from footfall.llm.count_min import BLOCK_BYTES, HashPartitionedCorpus
from footfall.llm.tasks import MAX_ID, map_groups
from footfall.llm.words import HASH_BASES, KarpRabin, Words

# A block's candidate for the first occurrence of a window: fingerprint, start word index and document id.
_OCCURRENCE_DTYPE = np.dtype(
    [("high", "<u8"), ("low", "<u4"), ("word", "<u4"), ("doc_id", "<i8")]
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return `(doc_id, text, n_words, n_removed)` for each row of `docs`, with duplicate passages removed.

    Words are split on ASCII whitespace and compared exactly. A word and its trailing whitespace are removed
    if it is part of a sequence of `window` words that also occurs in a document with a smaller id, or starts
    earlier in the same document. Duplicates are detected on the input, before any removal.

    Null text becomes an empty string, text shorter than the window is unchanged, and long text is not truncated.
    Null ids sort last. Rows with equal ids, including duplicate rows, are not deduplicated against each other
    and are all returned. Other columns are ignored. Empty input produces empty output.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    blocks = HashPartitionedCorpus(docs, block_bytes)
    estimates = count_min.estimate_key_counts(
        blocks, partial(_window_keys, window=window)
    )
    emit_candidates = partial(
        _emit_candidate_occurrences, window=window, shards=blocks.count
    )
    candidates = blocks.map_with(
        estimates,
        emit_candidates,
        "shard int, sender int, claims binary, repeats binary",
    )
    repeats = map_groups(
        candidates, ["shard"], _resolve_duplicates, "sender int, repeats binary"
    )
    remove_duplicates = partial(_remove_duplicate_windows, window=window)
    return blocks.map_with(
        repeats,
        remove_duplicates,
        "doc_id long, text string, n_words long, n_removed long",
    )


def _window_keys(block: pa.Table, window: int) -> np.ndarray:
    words = Words(block["text"])
    return KarpRabin(words.hashes).of(words.windows(window)[0], window)


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort a block's rows deterministically so that word indices are stable across passes."""
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _emit_candidate_occurrences(
    block: pa.Table, estimates: pa.Table, window: int, shards: int
) -> list:
    """Emit the block's first occurrence of each possibly repeated window as a candidate, and the rest as duplicates."""
    block = _sort_block(block)
    words = Words(block["text"])
    starts, _ = words.windows(window)
    keys = KarpRabin(words.hashes).of(starts, window)
    maybe_repeated = count_min.get_frequency_levels(keys, estimates, shards) > 0
    starts = starts[maybe_repeated]
    rows = np.searchsorted(words.offsets, starts, side="right") - 1

    occurrences = np.empty(len(starts), _OCCURRENCE_DTYPE)
    occurrences["high"], occurrences["low"] = keys[maybe_repeated], KarpRabin(
        words.hashes, HASH_BASES[1]
    ).of(starts, window)
    occurrences["word"], occurrences["doc_id"] = (
        starts,
        block["doc_id"].fill_null(MAX_ID).to_numpy()[rows],
    )
    order = np.lexsort((occurrences["low"], occurrences["high"]))
    occurrences = occurrences[order]
    rows = rows[order]
    is_first_in_row = np.zeros(len(occurrences), bool)
    is_first_in_row[run_offsets(occurrences["high"], occurrences["low"], rows)[:-1]] = (
        True
    )
    is_candidate = is_first_in_row & ~_duplicate_mask(occurrences)

    shard_ids = count_min.assign_shards(occurrences["high"], shards)
    offsets = run_offsets(shard_ids)
    return [
        *count_min.build_shard_messages(block, shard_ids),
        _pack_selected(occurrences, is_candidate, offsets),
        _pack_selected(occurrences["word"], ~is_candidate, offsets),
    ]


def _resolve_duplicates(mail: pa.Table) -> list:
    """Return each block's candidates that occur earlier elsewhere, along with the duplicates it found locally."""
    candidates, offsets = flat(mail["claims"], _OCCURRENCE_DTYPE)
    order = np.lexsort((candidates["low"], candidates["high"]))
    is_duplicate = np.empty(len(candidates), bool)
    is_duplicate[order] = _duplicate_mask(candidates[order])
    repeats = pa.concat_arrays(
        [
            _pack_selected(candidates["word"], is_duplicate, offsets),
            pack_binary(*flat(mail["repeats"])),
        ]
    )
    return [np.tile(mail["sender"].to_numpy(), 2), repeats]


def _duplicate_mask(occurrences: np.ndarray) -> np.ndarray:
    """Flag occurrences whose fingerprint also appears with a smaller `doc_id`. Input must be sorted by fingerprint."""
    offsets = run_offsets(occurrences["high"], occurrences["low"])
    return (
        occurrences["doc_id"]
        > np.minimum.reduceat(occurrences["doc_id"], offsets[:-1])[
            parent_indices(offsets)
        ]
    )


def _pack_selected(
    items: np.ndarray, mask: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    return pack_binary(items[mask], lengths_to_offsets(mask)[offsets])


def _remove_duplicate_windows(block: pa.Table, repeats: pa.Table, window: int) -> list:
    block = _sort_block(block)
    words = Words(block["text"])
    starts = flat(repeats["repeats"], "<u4")[0]
    coverage_deltas = np.zeros(len(words.starts) + 1, np.int32)
    coverage_deltas[starts] += 1
    coverage_deltas[starts + window] -= 1
    removed_words = np.flatnonzero(np.cumsum(coverage_deltas))

    data, text_offsets = flat(block["text"])
    text_ends = text_offsets[
        np.searchsorted(words.offsets, removed_words, side="right")
    ]
    span_starts = words.starts[removed_words]
    span_ends = np.minimum(
        np.append(words.starts, len(data))[removed_words + 1], text_ends
    )
    boundaries = np.concatenate(
        [[0], np.column_stack([span_starts, span_ends]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    removed_offsets = np.searchsorted(removed_words, words.offsets)
    texts = pack_binary(
        data[keep_mask],
        text_offsets - lengths_to_offsets(span_ends - span_starts)[removed_offsets],
    )
    return [
        block["doc_id"].combine_chunks(),
        texts,
        words.counts,
        np.diff(removed_offsets),
    ]

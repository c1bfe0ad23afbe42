"""Caching for byte-level BPE tokenizers, so each distinct word is tokenized once per worker.

These tokenizers encode each match of `SPLIT_PATTERN` independently. A text can therefore be split at any
guaranteed match boundary, and the token ids of its pieces concatenated. Most pieces are cache hits,
and a slice of texts needs only one lookup per distinct piece.
"""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm.arrays import flat, pack_binary
from footfall.llm.words import WHITE_SPACE

# Pre-tokenization regex used by the byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
ID_TYPE = np.dtype("<u4")
# Larger slices have fewer distinct pieces per byte.
ENCODE_SLICE_BYTES = 4 << 20

# Longer pieces are unlikely to recur, so they are not cached.
_MAX_CACHED_PIECE_LENGTH = 32

# Non-ASCII whitespace code points.
_UNICODE_SPACES = [
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
_IS_UNICODE_SPACE_SUFFIX = np.zeros((256, 256), bool)
_IS_UNICODE_SPACE_SUFFIX[
    tuple(zip(*(chr(code).encode()[-2:] for code in _UNICODE_SPACES)))
] = True

_OTHER, _BLANK, _ALPHANUMERIC, _STOP = range(4)
_BYTE_CLASSES = bytes(
    (
        _BLANK
        if byte in WHITE_SPACE
        else (
            _ALPHANUMERIC
            if bytes([byte]).isalnum()
            else _STOP if byte in b",." else _OTHER
        )
    )
    for byte in range(256)
)


def vocabulary_path(name: str) -> str:
    """Return the path of a vocabulary file in the directory set by the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"set TOKENIZER_DIR to the folder that holds {name}, or pass the file's path"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class PieceCache:
    """Encodes texts with an LRU cache around `encode_pieces`, which returns each piece's ids as `ID_TYPE` bytes.

    Up to `capacity` pieces are cached. The pieces and their token ids are stored contiguously in two Arrow
    arrays, which use a fraction of the memory of the equivalent Python objects.
    """

    def __init__(
        self,
        encode_pieces: Callable[[list[bytes]], list[bytes]],
        capacity: int = 1_000_000,
    ):
        self._encode_pieces = encode_pieces
        self._capacity = capacity
        self._pieces = self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the per-text offsets."""
        data, text_offsets = flat(texts)
        split_points = _find_split_points(data, text_offsets)
        pieces = pack_binary(data, split_points).dictionary_encode()
        ids, id_offsets = flat(
            self._look_up(pieces.dictionary).take(pieces.indices), ID_TYPE
        )
        return ids, id_offsets[np.searchsorted(split_points, text_offsets)]

    def _look_up(self, distinct_pieces: pa.Array) -> pa.Array:
        distinct_pieces = distinct_pieces.cast(pa.large_binary())
        query_indices = pc.index_in(self._pieces, distinct_pieces)
        hits = query_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(distinct_pieces)), hits)
        encoded = self._encode_pieces(
            distinct_pieces.take(misses).to_numpy(zero_copy_only=False).tolist()
        )
        ids = pa.concat_arrays(
            [
                self._ids.filter(query_indices.is_valid()),
                pa.array(encoded, pa.large_binary()),
            ]
        )
        ids = ids.take(np.argsort(np.concatenate([hits, misses])))

        recent_indices = np.flatnonzero(
            pc.binary_length(distinct_pieces).to_numpy() <= _MAX_CACHED_PIECE_LENGTH
        )[: self._capacity]
        retained_indices = pc.indices_nonzero(query_indices.is_null())[
            : self._capacity - len(recent_indices)
        ]
        self._pieces = pa.concat_arrays(
            [distinct_pieces.take(recent_indices), self._pieces.take(retained_indices)]
        )
        self._ids = pa.concat_arrays(
            [ids.take(recent_indices), self._ids.take(retained_indices)]
        )
        return ids


def _find_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find guaranteed match boundaries: between texts, where whitespace starts, and at a comma or period after a word."""
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    prev_class = byte_classes[:-1]
    next_class = byte_classes[1:]
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = (prev_class == _ALPHANUMERIC) & (
        (next_class == _BLANK) | (next_class == _STOP)
    )
    candidates = 1 + np.flatnonzero(
        (next_class == _BLANK) & (prev_class != _BLANK) & (prev_class != _ALPHANUMERIC)
    )
    is_split[candidates] = ~_IS_UNICODE_SPACE_SUFFIX[
        data[candidates - 2], data[candidates - 1]
    ]
    is_split[text_offsets] = True
    return np.flatnonzero(is_split)

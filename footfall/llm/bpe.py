"""Byte-level BPE encoding with a finite-state transducer, and streaming decoding."""

import base64
import math
import os
import struct
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from footfall.llm.arrays import flat
from footfall.llm.pieces import ENCODE_SLICE_BYTES, ID_TYPE, SPLIT_PATTERN, PieceCache
from footfall.llm.tasks import SLICE_BYTES, with_computed_columns

_REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()
_TOKENS_PER_FEED = 1024
_FEEDS_PER_LOOKUP = 128
_pack_id = struct.Struct("<I").pack

# Transitions for well-formed UTF-8 (Unicode, table 3-7): state, inclusive byte range, next state.
_UTF8_COMPLETE = "whole"
_UTF8_TRANSITIONS = {
    (state, byte): next_state
    for state, first, last, next_state in [
        (_UTF8_COMPLETE, 0xC2, 0xDF, "needs 1"),
        (_UTF8_COMPLETE, 0xE0, 0xE0, "after E0"),
        (_UTF8_COMPLETE, 0xE1, 0xEC, "needs 2"),
        (_UTF8_COMPLETE, 0xED, 0xED, "after ED"),
        (_UTF8_COMPLETE, 0xEE, 0xEF, "needs 2"),
        (_UTF8_COMPLETE, 0xF0, 0xF0, "after F0"),
        (_UTF8_COMPLETE, 0xF1, 0xF3, "needs 3"),
        (_UTF8_COMPLETE, 0xF4, 0xF4, "after F4"),
        ("after E0", 0xA0, 0xBF, "needs 1"),
        ("after ED", 0x80, 0x9F, "needs 1"),
        ("after F0", 0x90, 0xBF, "needs 2"),
        ("after F4", 0x80, 0x8F, "needs 2"),
        ("needs 3", 0x80, 0xBF, "needs 2"),
        ("needs 2", 0x80, 0xBF, "needs 1"),
        ("needs 1", 0x80, 0xBF, _UTF8_COMPLETE),
    ]
    for byte in range(first, last + 1)
}


def encode_documents(
    docs: DataFrame, ranks_path: str, decode: bool = False
) -> DataFrame:
    """Add `token_ids` by tokenizing each full `text` with a `.tiktoken` rank file, without special tokens.

    If `decode` is set, also add `decoded`, the round-tripped text. Null or empty text produces no tokens.
    Rows are encoded independently, so document IDs, ties and duplicates have no effect, and empty input
    produces empty output. Existing columns are preserved unless they share a name with an output column.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary.read(ranks_path))

    def encode_batch(texts: pa.Array) -> list:
        ids = vocabulary.value.encode(texts)
        return [ids, vocabulary.value.decode(ids)] if decode else [ids]

    schema = (
        "token_ids array<int>, decoded string" if decode else "token_ids array<int>"
    )
    return with_computed_columns(docs, encode_batch, schema, size=ENCODE_SLICE_BYTES)


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode each row's `token_ids` into `decoded`, replacing any existing column of that name.

    A null list decodes to an empty string. Null or unknown IDs and invalid UTF-8 decode to U+FFFD.
    """
    vocabulary = encoded.sparkSession.sparkContext.broadcast(
        Vocabulary.read(ranks_path)
    )
    return with_computed_columns(
        encoded,
        lambda ids: [vocabulary.value.decode(ids)],
        "decoded string",
        "token_ids",
        SLICE_BYTES,
    )


class Transducer:
    """Reads a word byte by byte, and emits each token as soon as no later byte can change it.

    This determinizes a machine that branches on where the current token starts. BPE encodes the prefix before
    a token boundary independently, so each candidate start determines all earlier output. A deterministic state
    represents all remaining candidates and is identified by the bytes whose tokenization is still ambiguous.
    An arc emits the candidates' common token prefix. Lookahead is bounded by the vocabulary's longest chain
    of dependent merges, regardless of word length (Berglund and van der Merwe, 2023).

    Arcs are compiled lazily from the merges and cached by state and byte; the cache is cleared at `max_arcs`.
    Each entry holds only the number of bytes consumed and the IDs emitted, a value that many arcs share.
    """

    def __init__(self, ranks: dict[bytes, int], max_arcs: int = 400_000):
        self._ranks = ranks
        self._max_arcs = max_arcs
        self._beginnings = {
            token[:end] for token in ranks for end in range(1, len(token) + 1)
        }
        self._longest = max(map(len, ranks))
        self._arcs: dict[bytes, tuple[int, bytes]] = {}
        self._emissions: dict[bytes, tuple[int, bytes]] = {}
        self._final_outputs: dict[bytes, bytes] = {}

    def encode(self, word: bytes) -> bytes:
        """Encode one match of the split pattern into token IDs, packed as `ID_TYPE` bytes."""
        if word in self._ranks:
            return _pack_id(self._ranks[word])
        get_arc = self._arcs.get
        start = 0
        output = bytearray()
        for end in range(1, len(word) + 1):
            n_consumed, emitted = get_arc(pending := word[start:end]) or self._compile(
                pending
            )
            if n_consumed:
                start += n_consumed
                output += emitted
        return bytes(output + self._final_output(word[start:]))

    def arc(self, state: bytes, byte: int) -> tuple[bytes, bytes]:
        """Return the next state and emitted token IDs for the transition from `state` on `byte`."""
        n_consumed, emitted = self._arcs.get(
            pending := state + bytes([byte])
        ) or self._compile(pending)
        return pending[n_consumed:], emitted

    def _compile(self, pending: bytes) -> tuple[int, bytes]:
        if len(self._arcs) >= self._max_arcs:
            for cache in (self._arcs, self._emissions, self._final_outputs):
                cache.clear()
        starts = range(max(0, len(pending) - self._longest), len(pending))
        candidates = [
            self._final_output(pending[:start])
            for start in starts
            if pending[start:] in self._beginnings
        ]
        prefix = os.path.commonprefix(candidates)
        prefix = prefix[: len(prefix) - len(prefix) % ID_TYPE.itemsize]
        if prefix not in self._emissions:
            self._emissions[prefix] = (
                sum(
                    self._lengths[rank] for (rank,) in struct.iter_unpack("<I", prefix)
                ),
                prefix,
            )
        self._arcs[pending] = emission = self._emissions[prefix]
        return emission

    @cached_property
    def _lengths(self) -> dict[int, int]:
        return {rank: len(token) for token, rank in self._ranks.items()}

    def _final_output(self, state: bytes) -> bytes:
        """Return the token IDs emitted if the word ends in `state`, by applying BPE merges in rank order."""
        if (output := self._final_outputs.get(state)) is None:
            get_rank = self._ranks.get
            parts = [state[i : i + 1] for i in range(len(state))]
            ranks = [
                get_rank(left + right, math.inf) for left, right in pairwise(parts)
            ]
            while (min_rank := min(ranks, default=math.inf)) < math.inf:
                merge_idx = ranks.index(min_rank)
                parts[merge_idx] += parts.pop(merge_idx + 1)
                del ranks[merge_idx]
                for pair_idx in range(
                    max(merge_idx - 1, 0), min(merge_idx + 1, len(ranks))
                ):
                    ranks[pair_idx] = get_rank(
                        parts[pair_idx] + parts[pair_idx + 1], math.inf
                    )
            self._final_outputs[state] = output = b"".join(
                _pack_id(get_rank(part)) for part in parts
            )
        return output


class Utf8StreamDecoder:
    """Incremental UTF-8 decoder that buffers multi-byte characters split across tokens."""

    def __init__(self):
        self._held = b""

    def feed(self, data: bytes) -> str:
        """Decode the next chunk of bytes, buffering any incomplete trailing character."""
        data = self._held + data
        state, n_pending = _UTF8_COMPLETE, 0
        # An incomplete character has at most three bytes, and the state machine resynchronizes at its lead byte.
        for byte in data[-3:]:
            if state == _UTF8_COMPLETE or (state, byte) not in _UTF8_TRANSITIONS:
                state, n_pending = _UTF8_COMPLETE, 0
            state = _UTF8_TRANSITIONS.get((state, byte), _UTF8_COMPLETE)
            n_pending = 0 if state == _UTF8_COMPLETE else n_pending + 1
        n_complete = len(data) - n_pending
        self._held = data[n_complete:]
        return data[:n_complete].decode(errors="replace")

    def close(self) -> str:
        """Flush the buffer, decoding any incomplete character as U+FFFD."""
        buffered, self._held = self._held, b""
        return buffered.decode(errors="replace")


class Vocabulary:
    """Token ranks for a byte-level vocabulary. Each worker builds its transducer from them on first use."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = ranks

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Read a rank file with one base64-encoded token and its rank per line."""
        with open(path, "rb") as rank_file:
            entries = [line.split() for line in rank_file if line.strip()]
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text into a list of token IDs."""
        ids, offsets = self._cache.encode(texts)
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), ids.view(np.int32)
        )

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each list of token IDs into text, streaming the tokens in bounded chunks."""
        row_offsets = id_lists.offsets.to_numpy()
        chunk_offsets = np.union1d(
            row_offsets, np.arange(row_offsets[0], row_offsets[-1], _TOKENS_PER_FEED)
        )
        chunks = self._feeds(id_lists.values, chunk_offsets)
        decoder = Utf8StreamDecoder()
        chunk_counts = np.diff(np.searchsorted(chunk_offsets, row_offsets)).tolist()
        return [
            "".join(map(decoder.feed, islice(chunks, count))) + decoder.close()
            for count in chunk_counts
        ]

    def _feeds(self, ids: pa.Array, chunk_offsets: np.ndarray) -> Iterator[bytes]:
        """Yield the bytes for each chunk of token IDs, looking them up lazily in batches."""
        unk_id = len(self._tokens) - 1
        for batch_start in range(0, len(chunk_offsets) - 1, _FEEDS_PER_LOOKUP):
            bounds = chunk_offsets[batch_start : batch_start + _FEEDS_PER_LOOKUP + 1]
            batch_ids = ids[bounds[0] : bounds[-1]].fill_null(-1).to_numpy()
            data, offsets = flat(
                self._tokens.take(
                    np.where((batch_ids < 0) | (batch_ids > unk_id), unk_id, batch_ids)
                )
            )
            yield from (
                data[start:end].tobytes()
                for start, end in pairwise(offsets[bounds - bounds[0]].tolist())
            )

    @cached_property
    def _tokens(self) -> pa.Array:
        """Token bytes indexed by ID, with a trailing replacement entry for unknown IDs."""
        by_rank = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [by_rank.get(rank, _REPLACEMENT_BYTES) for rank in range(max(by_rank) + 2)],
            pa.large_binary(),
        )

    @cached_property
    def _cache(self) -> PieceCache:
        encode = Transducer(self.ranks).encode
        split = regex.compile(SPLIT_PATTERN).findall

        def encode_pieces(pieces: Sequence[bytes]) -> list[bytes]:
            return [
                b"".join([encode(word.encode()) for word in split(piece.decode())])
                for piece in pieces
            ]

        return PieceCache(encode_pieces, capacity=600_000)

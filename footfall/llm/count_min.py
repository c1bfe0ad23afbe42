"""Distributed count-min sketch that scales with the corpus and is never collected on a single node.

Documents are hash-partitioned into blocks, and the key space is split into the same number of shards. Each
block pre-aggregates its keys and sends a sparse partial sketch to every shard, about five bytes per distinct key.
Each shard merges the partial sketches into its counters and returns one byte per key to each block. Even a hot
key that makes up a third of the corpus is sent only once per block.

Each partial sketch also adds a row, and their number is quadratic in the block count. Block size therefore grows
with the square root of the corpus size: 6 MiB up to 0.4 TB, and 100 MB at 100 TB. Results do not depend on it.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from footfall.llm.arrays import flat, pack_binary, run_offsets
from footfall.llm.tasks import (
    ROW_BYTES,
    arrow_schema,
    build_record_batch,
    map_groups,
    sanitized_text,
)

BLOCK_BYTES = 6 << 20

# One odd hash multiplier per sketch row.
_ROW_HASHES = (0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3)
# With three rows of at least four counters per key, at most 1% of keys that occur once are overcounted.
_SPARE_WIDTH_BITS = 2
_LEVELS_PER_DOUBLING = 8
# Minimum bytes of text a partial sketch should cover to justify its row overhead.
_PART_BYTES = 100

KeyExtractor = Callable[[pa.Table], np.ndarray]


class HashPartitionedCorpus:
    """A corpus of `(doc_id, text)` rows, hash-partitioned into `block_count` blocks.

    Block assignment depends only on the rows, so recomputation after executor loss is deterministic, and all
    passes in a plan reuse the same shuffle.
    """

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES):
        rows = docs.select(col("doc_id").cast("long"), sanitized_text())
        corpus_bytes = (
            rows.agg(F.sum(octet_length("text") + lit(ROW_BYTES).cast("long"))).first()[
                0
            ]
            or 0
        )
        self.count = max(
            block_count(corpus_bytes, block_bytes),
            docs.sparkSession.sparkContext.defaultParallelism,
        )
        rows = rows.withColumn("text_hash", xxhash64("text"))
        block_id = pmod(xxhash64("doc_id", "text_hash"), lit(self.count)).cast("int")
        self._rows = rows.withColumn("block", block_id).repartition("block")

    def map(self, func: Callable[[pa.Table], Sequence], schema: str) -> DataFrame:
        """Apply `func` to each block to produce the columns of `schema`."""
        return map_groups(self._rows, ["block"], func, schema)

    def map_with(
        self,
        responses: DataFrame,
        func: Callable[[pa.Table, pa.Table], Sequence],
        schema: str,
    ) -> DataFrame:
        """Cogroup blocks with `responses` keyed by `sender`, and apply `func` to produce the columns of `schema`."""
        output_schema = arrow_schema(schema)
        cogrouped = self._rows.groupBy("block").cogroup(responses.groupBy("sender"))
        return cogrouped.applyInArrow(
            lambda block, block_responses: pa.table(
                build_record_batch(func(block, block_responses), output_schema)
            ),
            schema,
        )


def block_count(corpus_bytes: int, block_bytes: int = BLOCK_BYTES) -> int:
    """Return the number of blocks for a target size of `block_bytes`, capped to avoid nearly empty partial sketches."""
    return math.ceil(
        min(corpus_bytes / block_bytes, math.sqrt(corpus_bytes / _PART_BYTES))
    )


def assign_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    """Return the shard id of each 64-bit key. The mapping preserves sort order."""
    return ((keys >> 32) * np.uint64(shards)) >> 32


def build_shard_messages(
    block: pa.Table, shard_ids: np.ndarray, *payloads: np.ndarray
) -> list:
    """Pack a block's items into `(shard, sender, payloads...)` columns. The items must be sorted by shard."""
    offsets = run_offsets(shard_ids)
    sender = np.full(len(offsets) - 1, block["block"][0].as_py())
    return [
        shard_ids[offsets[:-1]],
        sender,
        *(pack_binary(payload, offsets) for payload in payloads),
    ]


def estimate_key_counts(
    corpus: HashPartitionedCorpus, extract_keys: KeyExtractor
) -> DataFrame:
    """Estimate key frequencies across all blocks.

    Pass the result to `HashPartitionedCorpus.map_with` and decode it there with `get_frequency_levels`.
    """
    shards = corpus.count

    def sketch_block(block: pa.Table) -> list:
        cells = np.sort(_cells(extract_keys(block), shards))
        offsets = run_offsets(cells)
        cells = cells[offsets[:-1]]
        counts = np.minimum(np.diff(offsets), 255).astype(np.uint8)
        return build_shard_messages(block, cells >> 32, cells.astype(np.uint32), counts)

    parts = corpus.map(
        sketch_block, "shard int, sender int, cells binary, counts binary"
    )
    return map_groups(
        parts, ["shard"], _merge_sketches, "shard int, sender int, levels binary"
    )


def get_frequency_levels(
    keys: np.ndarray, responses: pa.Table, shards: int
) -> np.ndarray:
    """Return the estimated corpus frequency of each key in a block, on a log scale.

    A key has the same level in every block. Level 0 guarantees that it occurs exactly once.
    """
    _, cell_indices = np.unique(_cells(keys, shards), return_inverse=True)
    return flat(responses.sort_by("shard")["levels"])[0][cell_indices]


def _cells(keys: np.ndarray, shards: int) -> np.ndarray:
    return assign_shards(keys, shards) << 32 | keys & 0xFFFFFFFF


def _merge_sketches(parts: pa.Table) -> list:
    """Merge one shard's partial sketches. The counters are floats so that they saturate instead of overflowing."""
    cells, offsets = flat(parts["cells"], np.uint32)
    counts = flat(parts["counts"])[0].astype(np.float32)
    width_bits = len(cells).bit_length() + _SPARE_WIDTH_BITS
    min_counts = np.full(len(cells), np.inf, np.float32)
    for multiplier in _ROW_HASHES:
        buckets = (cells * np.uint64(multiplier) >> (64 - width_bits)).view(np.int64)
        counters = np.zeros(1 << width_bits, np.float32)
        np.add.at(counters, buckets, counts)
        np.minimum(min_counts, counters[buckets], out=min_counts)
    levels = np.minimum(np.log2(min_counts) * _LEVELS_PER_DOUBLING, 255).astype(
        np.uint8
    )
    return [
        parts["shard"].to_numpy(),
        parts["sender"].to_numpy(),
        pack_binary(levels, offsets),
    ]

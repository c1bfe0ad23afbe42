"""Write and read token ids as compact binary files for a training data loader.

Ids are remapped to their frequency rank in the corpus, so common tokens take one byte in
Stream VByte. All numbers are little-endian. The output directory contains:

- `ranks.bin`: the rank-to-id mapping, as 32-bit integers.
- `shard-*.bin`, whose names sort in document order: a header with the magic `FFTOK001` and the document
  and token counts (64 bits each); each document's id (64 bits), id validity flag (8) and token
  count (32); the control bytes; the data bytes.
- `index`: a Parquet table with each shard's name, counts and global token offset. It is written
  last, so its presence marks the output as complete.
"""

import json
import os
import struct
import uuid
from collections.abc import Iterable, Iterator
from functools import cached_property, partial
from itertools import chain, pairwise
from urllib.parse import quote, urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, shiftright
from tokenizers import Tokenizer

from footfall.llm import vbyte
from footfall.llm.arrays import flat, lengths_to_offsets, pack_binary, run_offsets
from footfall.llm.pieces import ENCODE_SLICE_BYTES, ID_TYPE, PieceCache
from footfall.llm.tasks import (
    with_computed_columns,
    map_batches,
    slice_batches,
    store,
    sanitized_text,
)
from footfall.plans.joins import get_shuffle_partitions
from footfall.plans.workspace import release
from footfall.sources import files

SHARD_TOKENS = 1 << 22

_MAGIC = b"FFTOK001"
_HEADER = struct.Struct("<8sQQ")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_INDEX_SCHEMA = "shard string, n_docs long, n_tokens long, start long"
# monotonically_increasing_id() starts partition p at p * 2**33.
_PARTITION_SHIFT = 33
_PIECES_PER_CALL = 512
# Hadoop object store URI schemes mapped to their PyArrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3", "wasb": "abfs", "wasbs": "abfss"}


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    folder: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize each `text` in full, append `end_id`, and write the ids to a new `folder` in `doc_id` order.

    The tokenizer must be a Hugging Face byte-level BPE file. No special tokens are added, and special
    token strings in the input are encoded as plain text. Null or empty text produces only `end_id`. A shard
    rolls over at a document boundary once it has `shard_tokens` tokens. Null ids sort last and ties are
    broken by text; duplicate rows are kept. Other columns are ignored. Empty input produces no shards.
    """
    spark = docs.sparkSession
    files.require_absent(spark, folder)
    encoder = spark.sparkContext.broadcast(HuggingFaceEncoder(tokenizer_path))
    folder = files.resolve_path(spark, folder)[1].toString()

    def encode(texts: pa.Array) -> list:
        ids, offsets = encoder.value.encode(texts)
        return [
            pack_binary(
                np.insert(ids.astype(id_type), offsets[1:], end_id),
                offsets + np.arange(len(offsets)),
            )
        ]

    id_type = np.min_scalar_type(max(encoder.value.largest_id, end_id))
    id_order = col("doc_id").asc_nulls_last()
    sanitized_docs = docs.select(col("doc_id").cast("long"), sanitized_text())
    sorted_docs = sanitized_docs.repartitionByRange(id_order).sortWithinPartitions(
        id_order, "text"
    )
    encoded = with_computed_columns(
        sorted_docs, encode, "ids binary", size=ENCODE_SLICE_BYTES
    )
    encoded = store(
        encoded.select(monotonically_increasing_id().alias("position"), "doc_id", "ids")
    )

    id_of_rank = _ids_by_frequency(encoded, id_type)
    files.make_folder(spark, folder)
    _write_atomically(files.join(folder, "ranks.bin"), [id_of_rank])
    write = partial(
        _write_shards,
        folder=folder,
        id_type=id_type,
        id_of_rank=id_of_rank,
        shard_tokens=shard_tokens,
    )
    shards = store(
        map_batches(
            encoded, write, "position long, shard string, n_docs long, n_tokens long"
        )
    )
    release(encoded)
    _with_start_offsets(shards).write.parquet(files.join(folder, "index"))
    release(shards)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of `write_token_files` as one `(doc_id, start, n_tokens, ids)` row per document.

    `start` is the document's global token offset. `ids` holds little-endian 32-bit integers.
    """
    folder = files.resolve_path(spark, folder)[1].toString()
    index = spark.read.schema(_INDEX_SCHEMA).parquet(files.join(folder, "index"))

    def read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            doc_ids, ids, offsets = read_shard(folder, entry["shard"])
            yield [
                doc_ids,
                entry["start"] + offsets[:-1],
                np.diff(offsets),
                pack_binary(ids, offsets),
            ]

    repartitioned = index.repartition(get_shuffle_partitions(index))
    return map_batches(
        repartitioned, read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_shard(folder: str, name: str) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a shard's document ids, concatenated token ids and document offsets."""
    content = _read(files.join(folder, name))
    magic, n_docs, n_tokens = _HEADER.unpack_from(content)
    if magic != _MAGIC:
        raise ValueError(f"not a token shard: {name}")
    section_ends = np.cumsum(
        [_HEADER.size, n_docs * _DOCUMENT_DTYPE.itemsize, (n_tokens + 3) // 4]
    )
    _, documents, control, data = np.split(content, section_ends)
    documents = documents.view(_DOCUMENT_DTYPE)
    ids = (
        _read(files.join(folder, "ranks.bin"))
        .view(ID_TYPE)
        .take(vbyte.decode(control, data, n_tokens))
    )
    return (
        pa.array(documents["doc_id"].copy(), mask=~documents["has_id"]),
        ids,
        lengths_to_offsets(documents["n_tokens"]),
    )


def arrow_uri(path: str) -> str:
    """Convert a Hadoop path to a PyArrow URI. PyArrow reads its credentials from the environment."""
    if not (scheme := urlparse(path).scheme):
        return os.path.abspath(path)
    return _ARROW_SCHEMES.get(scheme, scheme) + quote(path[len(scheme) :], safe="/:@")


class HuggingFaceEncoder:
    """A Hugging Face byte-level BPE tokenizer with a cache, so each new piece is encoded once."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            self._definition = file.read()
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        if (
            not is_byte_level
            or pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
        ):
            raise ValueError(f"not a plain byte-level tokenizer: {path}")
        if not all(token["special"] for token in config["added_tokens"]):
            raise ValueError(
                f"added tokens that are not special could span pieces: {path}"
            )
        self.largest_id = max(config["model"]["vocab"].values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit them."""
        return self._cache.encode(texts)

    @cached_property
    def _cache(self) -> PieceCache:
        # Disable tokenizer parallelism because Spark gives each task one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Byte-level tokens have one character per byte, so their lengths show where each piece's ids end.
        vocabulary = tokenizer.get_vocab(with_added_tokens=False)
        token_lengths = np.zeros(self.largest_id + 1, np.int64)
        token_lengths[list(vocabulary.values())] = list(map(len, vocabulary))

        def encode_pieces(pieces: list[bytes]) -> list[bytes]:
            words = [piece.decode() for piece in pieces]
            batches = (
                [words[i : i + _PIECES_PER_CALL]]
                for i in range(0, len(words), _PIECES_PER_CALL)
            )
            encode = partial(
                tokenizer.encode_batch_fast,
                is_pretokenized=True,
                add_special_tokens=False,
            )
            ids = np.fromiter(
                chain.from_iterable(encode(batch)[0].ids for batch in batches), ID_TYPE
            )
            offsets = np.searchsorted(
                lengths_to_offsets(token_lengths[ids]),
                lengths_to_offsets(list(map(len, pieces))),
            )
            return pack_binary(ids, offsets).to_numpy(zero_copy_only=False).tolist()

        return PieceCache(encode_pieces)


def _ids_by_frequency(encoded: DataFrame, id_type: np.dtype) -> np.ndarray:
    """Collect the distinct token ids by descending frequency. The result is bounded by the vocabulary size."""

    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
        for batch in slice_batches(batches, "ids", ENCODE_SLICE_BYTES):
            counts = np.bincount(flat(batch["ids"], id_type)[0])
            yield [np.flatnonzero(counts), counts[counts > 0]]

    counts = map_batches(encoded.select("ids"), count_tokens, "id long, uses long")
    totals = counts.groupBy("id").agg(F.sum("uses").alias("uses")).toArrow()
    return (
        totals.sort_by([("uses", "descending"), ("id", "ascending")])["id"]
        .to_numpy()
        .astype(ID_TYPE)
    )


def _write_shards(
    batches: Iterable[pa.RecordBatch],
    folder: str,
    id_type: np.dtype,
    id_of_rank: np.ndarray,
    shard_tokens: int,
) -> Iterator[list]:
    """Write a task's documents as shards, each named by its first position so that retries are idempotent."""
    rank_of_id = np.zeros(id_of_rank.max(initial=0) + 1, ID_TYPE)
    rank_of_id[id_of_rank] = np.arange(len(id_of_rank))
    for shard in _group_consecutive_rows(batches, shard_tokens * id_type.itemsize):
        ids, offsets = flat(shard["ids"], id_type)
        documents = np.empty(len(shard), _DOCUMENT_DTYPE)
        documents["doc_id"] = shard["doc_id"].fill_null(0).to_numpy()
        documents["has_id"] = shard["doc_id"].is_valid().to_numpy()
        documents["n_tokens"] = np.diff(offsets)
        position = shard["position"][0].as_py()
        name = f"shard-{position:019d}.bin"
        header = _HEADER.pack(_MAGIC, len(shard), len(ids))
        _write_atomically(
            files.join(folder, name),
            [header, documents.tobytes(), *vbyte.encode(rank_of_id.take(ids))],
        )
        yield [[position], [name], [len(shard)], [len(ids)]]


def _group_consecutive_rows(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Regroup rows into runs of consecutive positions with about `target_bytes` of ids each."""
    buffer = []
    buffered_bytes = 0
    next_position = None
    for batch in slice_batches(batches, "ids", max(target_bytes // 8, 1)):
        positions = batch["position"].to_numpy()
        for start, end in pairwise(run_offsets(positions - np.arange(len(batch)))):
            if buffer and (
                positions[start] != next_position or buffered_bytes >= target_bytes
            ):
                yield pa.Table.from_batches(buffer)
                buffer, buffered_bytes = [], 0
            buffer.append(batch.slice(start, end - start))
            buffered_bytes = buffered_bytes + buffer[-1]["ids"].nbytes
            next_position = positions[end - 1] + 1
    if buffer:
        yield pa.Table.from_batches(buffer)


def _with_start_offsets(shards: DataFrame) -> DataFrame:
    """Add each shard's global token offset, using prefix sums within partitions and over partition totals."""
    shards = shards.withColumn("part", shiftright("position", _PARTITION_SHIFT))
    totals = shards.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    base_offsets = totals.select(
        "part",
        (F.sum("total").over(Window.orderBy("part")) - col("total")).alias("base"),
    )
    local_offset = F.sum("n_tokens").over(
        Window.partitionBy("part").orderBy("position")
    ) - col("n_tokens")
    return shards.join(base_offsets, "part").select(
        "shard", "n_docs", "n_tokens", (col("base") + local_offset).alias("start")
    )


def _write_atomically(path: str, parts: list) -> None:
    """Write to a temporary file and rename it, so readers never see a partial file."""
    file_system, target = _resolve_filesystem(path)
    temp_path = f"{target}.{uuid.uuid4().hex}.draft"
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        for part in parts:
            stream.write(part)
    file_system.move(temp_path, target)


def _read(path: str) -> np.ndarray:
    file_system, source = _resolve_filesystem(path)
    with file_system.open_input_file(source) as file:
        return np.frombuffer(file.read(), np.uint8)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(arrow_uri(path))

"""L2 normalization and averaging of embeddings."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, posexplode, sort_array, struct

from footfall.llm.tasks import map_batches, slice_batches

# Sums use fixed-point arithmetic at this resolution, so they do not depend on row order.
_PRECISION = 2.0**-20


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def unit_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize non-zero vectors of equal dimension in double precision."""
    vectors = to_matrix(embeddings).astype(np.float64)
    # Rescale first to avoid overflow or underflow when squaring the components.
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def iter_normalized_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield size-bounded batches split by `embedding` dimension, each with its `unit_vectors`."""
    for batch in slice_batches(batches, "embedding"):
        dims = pc.list_value_length(batch["embedding"])
        for dim in dims.unique():
            sub_batch = batch.filter(pc.equal(dims, dim))
            yield sub_batch, unit_vectors(sub_batch["embedding"])


def mean_vectors_by_key(points: DataFrame, key: str) -> DataFrame:
    """Group by the binary column `key` and return the row count (`points`) and the `mean` of the unit vectors."""

    def sum_by_key(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
        for batch, vectors in iter_normalized_batches(batches):
            keys = batch[key].dictionary_encode()
            sums = np.zeros((len(keys.dictionary), vectors.shape[1]), np.int64)
            np.add.at(
                sums,
                keys.indices.to_numpy(),
                np.rint(vectors / _PRECISION).astype(np.int64),
            )
            yield [keys.dictionary, np.bincount(keys.indices), list(sums)]

    partial_sums = map_batches(
        points.select(key, "embedding"),
        sum_by_key,
        f"{key} binary, points long, sums array<long>",
    )
    components = partial_sums.select(
        key, "points", posexplode("sums").alias("place", "term")
    ).groupBy(key, "place")
    components = components.agg(
        F.sum("points").alias("points"),
        (F.sum("term") * _PRECISION / F.sum("points")).alias("value"),
    )
    mean = sort_array(collect_list(struct("place", "value")))["value"]
    return components.groupBy(key, "points").agg(mean.alias("mean"))

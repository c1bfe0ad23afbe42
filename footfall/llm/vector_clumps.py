"""Count similarity links exactly within dense vector clusters, skipping most pairwise comparisons.

By the triangle inequality, two vectors within half the threshold angle of the same direction are linked. This
*ball* around a cluster's centroid is a clique whose link counts follow from its size, so a tight cluster takes
linear time. Only the *fringe* outside the ball is compared with the other points, once, in tiles of bounded size.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    when,
)

from footfall.llm.components import find_roots
from footfall.llm.tasks import map_batches, map_groups, store
from footfall.llm.unit_vectors import (
    to_matrix,
    mean_vectors_by_key,
    unit_vectors,
    iter_normalized_batches,
)
from footfall.plans.joins import skew_aware_join, get_shuffle_partitions

# Added to the ball's cosine threshold to absorb floating-point rounding error.
_MARGIN = 1e-12
_TILE = ["clump", "low", "high"]


def find_links_in_clusters(
    members: DataFrame, min_cosine: float, tile_rows: int
) -> DataFrame:
    """Compute `(point, links, root)` rows from `(point, clump, copies, embedding)` cluster members.

    A point's `links` sum to the total `copies` of the other points it links to in its cluster. The
    point-to-root edges form the same connected components as those links.
    """
    members = members.select("point", "clump", "copies", "embedding")
    with_centroids = skew_aware_join(
        members, store(mean_vectors_by_key(members, "clump")), ["clump"]
    ).select(*members.columns, "mean")
    flag_in_ball = partial(_with_ball_membership, min_cosine=min_cosine)
    in_ball = col("in_ball")
    flagged = store(
        map_batches(
            with_centroids, flag_in_ball, f"{members.schema.toDDL()}, in_ball boolean"
        )
    )
    cluster_stats = flagged.groupBy("clump").agg(
        ceil(count_if(~in_ball) / tile_rows).alias("fringe_chunks"),
        ceil(count_if(in_ball) / tile_rows).alias("ball_chunks"),
        F.sum(when(in_ball, col("copies"))).alias("ball_rows"),
        F.min(when(in_ball, col("point"))).alias("root"),
    )
    with_stats = skew_aware_join(flagged, store(cluster_stats), ["clump"])
    ball_links = with_stats.filter(in_ball).select(
        "point", (col("ball_rows") - col("copies")).alias("links"), "root"
    )

    # Fringe chunks are numbered from 0 upwards, and ball chunks from -1 downwards.
    chunk = expr(
        "if(in_ball, -1 - pmod(xxhash64(point), ball_chunks), pmod(xxhash64(point), fringe_chunks))"
    )
    other_chunks = expr("sequence(if(in_ball, 0, -ball_chunks), fringe_chunks - 1)")
    replicated = (
        with_stats.filter("fringe_chunks > 0")
        .withColumn("chunk", chunk)
        .withColumn("other", explode(other_chunks))
    )
    chunk_pair = least("chunk", "other").alias("low"), greatest("chunk", "other").alias(
        "high"
    )
    tiles = replicated.select(*members.columns, "chunk", *chunk_pair).repartition(
        get_shuffle_partitions(members), *_TILE
    )
    find_links = partial(_find_tile_links, min_cosine=min_cosine)
    return ball_links.union(
        map_groups(tiles, _TILE, find_links, "point binary, links long, root binary")
    )


def _with_ball_membership(
    batches: Iterable[pa.RecordBatch], min_cosine: float
) -> Iterator[list]:
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + _MARGIN
    for batch, vectors in iter_normalized_batches(batches):
        centroids = to_matrix(batch["mean"])
        yield [
            *batch.columns[:-1],
            (vectors * centroids).sum(axis=1)
            > half_angle_cosine * np.linalg.norm(centroids, axis=1),
        ]


def _find_tile_links(tile: pa.Table, min_cosine: float) -> list:
    """Return each linked point in the tile with its link count and the root of its connected component."""
    chunk = tile["chunk"].to_numpy()
    vectors = unit_vectors(tile["embedding"])
    copies = tile["copies"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(chunk == low)
    right = np.flatnonzero(chunk == high)
    is_linked = vectors[left] @ vectors[right].T >= min_cosine
    src, dst = np.nonzero(np.triu(is_linked, 1) if low == high else is_linked)
    src = left[src]
    dst = right[dst]
    link_counts = np.zeros(len(tile), np.int64)
    np.add.at(link_counts, src, copies[dst])
    np.add.at(link_counts, dst, copies[src])
    linked = np.flatnonzero(link_counts)
    points = tile["point"].combine_chunks()
    return [
        points.take(linked),
        link_counts[linked],
        points.take(find_roots(len(tile), src, dst)[linked]),
    ]

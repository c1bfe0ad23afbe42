"""Approximate similarity search using sorted passes over random-projection LSH keys (Charikar, 2002).

In each pass, a vector's key is the sign bits of its random projections. Vectors can only match within the same
*space*. Each space is sorted by key, and each vector is compared only with its neighbours in a sliding window.

The search adapts to the data in two ways. Vectors are centred on their space's mean before hashing, so
anisotropic embeddings still spread over the full key range. The first two passes also measure the key prefix
length needed to narrow a vector's neighbourhood to one window, which determines the number of passes per space.

Candidates are prefiltered within the sorted partitions by Hamming distance over the key and 64 extra sign bits.
Cosine similarity is only computed for vectors with a neighbour that passes this filter, so for most vectors a pass
costs one shuffle of their key.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    exp,
    explode,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    log1p,
    log2,
    percentile,
    posexplode,
    shiftrightunsigned,
)

from footfall.llm.components import connected_components, find_roots
from footfall.llm.tasks import map_batches, map_groups, store, materialization_settings
from footfall.llm.unit_vectors import (
    to_matrix,
    mean_vectors_by_key,
    unit_vectors,
    iter_normalized_batches,
)
from footfall.plans.joins import skew_aware_join
from footfall.plans.ranking import number_rows
from footfall.plans.workspace import release

_KEY_BITS = 63
_SCREEN_BITS = _KEY_BITS + 64
_FIRST_PASSES = 2
# The prefilter accepts Hamming distances up to `_SCREEN_DEVIATIONS` standard deviations above the mean for a pair
# at the similarity threshold. `_SCREEN_RECALL` is the fraction of such pairs it retains in each pass.
_SCREEN_DEVIATIONS = 2.5
_SCREEN_RECALL = 0.99
# The pass count is sized for a vector at this quantile of neighbourhood density within its space.
_PLANNED_QUANTILE = 0.9
# Vectors within this multiple of the threshold angle count towards each other's window density.
_CROWDING_ANGLE = 1.25
_ORDERING = ["pass_no", "space"]


class SortedPasses:
    """Multi-pass sorted-neighbourhood search over a materialized `(point, space, embedding)` table."""

    def __init__(
        self, points: DataFrame, min_cosine: float, window: int, tile_rows: int
    ):
        self._points = points.select("point", "space", "embedding")
        self._min_cosine = min_cosine
        self._window = window
        self._tile_rows = tile_rows

    def run(self, recall: float) -> tuple[DataFrame, DataFrame]:
        """Return the distinct verified links `(a, b)`, and `(point, clump)` for points whose links still need counting.

        A point `is_crowded` if at least a quarter of its window is near it. Such points form dense clusters (`clump`).
        Their links are omitted, and pairs within the same cluster are skipped after the initial passes.
        """
        spaces = store(mean_vectors_by_key(self._points, "space"))
        unclustered = self._points.withColumn("clump", lit(None).cast("binary"))
        ranked = self._ordered(
            unclustered, spaces.withColumn("passes", lit(_FIRST_PASSES)), 0
        )
        edges = self._compare(ranked)
        clusters = _find_dense_clusters(edges)

        pass_plan = store(
            self._planned(spaces, ranked, clusters, recall).filter(
                col("passes") > _FIRST_PASSES
            )
        )
        if not pass_plan.isEmpty():
            new_edges = self._compare(
                self._ordered(
                    self._points.join(clusters, "point", "left"),
                    pass_plan,
                    _FIRST_PASSES,
                )
            )
            edges = edges.union(new_edges)
            clusters = (
                clusters
                if new_edges.filter("is_crowded").isEmpty()
                else _find_dense_clusters(edges)
            )
        links = edges.filter(~col("is_crowded")).select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        return links.distinct(), clusters

    def _ordered(
        self, points: DataFrame, spaces: DataFrame, first_pass: int
    ) -> DataFrame:
        """Compute each point's `key` and row number `seq` for each pass from `first_pass` to its space's `passes`."""
        compute_keys = partial(
            _keys, first_pass=first_pass, min_cosine=self._min_cosine
        )
        schema = "point binary, space binary, clump binary, flip float, tolerance int, keys array<array<long>>"
        keys = store(
            map_batches(
                skew_aware_join(points, spaces, ["space"]), compute_keys, schema
            )
        )
        keyed = keys.select(
            *keys.columns[:-1], posexplode("keys").alias("pass_no", "signs")
        )
        keyed = keyed.withColumns(
            {"key": shiftrightunsigned(get("signs", 0), 1), "signs": get("signs", 1)}
        )
        with materialization_settings(points.sparkSession):
            ranked = number_rows(keyed, _ORDERING, ["key", "point"])
        release(keys)
        return ranked

    def _compare(self, ranked: DataFrame) -> DataFrame:
        """Return `(a, b, is_crowded)` edges by comparing each pass's rows in blocks that overlap by one window."""
        ranked = ranked.drop("flip")
        candidates = map_batches(
            ranked, partial(drop_lonely, window=self._window), ranked.schema.toDDL()
        )
        block_ids = expr(
            f"sequence((seq - {self._window}) div {self._tile_rows}, seq div {self._tile_rows})"
        )
        with_embeddings = candidates.join(
            self._points.drop("space"), "point"
        ).withColumn("block", explode(block_ids))
        verify = partial(
            _verify_candidates, min_cosine=self._min_cosine, window=self._window
        )
        return store(
            map_groups(
                with_embeddings,
                [*_ORDERING, "block"],
                verify,
                "a binary, b binary, is_crowded boolean",
            )
        )

    def _planned(
        self, spaces: DataFrame, ranked: DataFrame, clusters: DataFrame, recall: float
    ) -> DataFrame:
        """Add the number of `passes` needed to find a pair at the similarity threshold with probability `recall`.

        Points one window apart share a key prefix. A pair whose common prefix is two bits longer almost certainly
        falls in the same window, and `ease` is the log probability of sharing that prefix. The collision probability
        is bounded above by that of uniformly distributed directions and below by that of a random ordering.
        """

        def log_collision_prob(prefix_bits: Column, flip_prob: Column) -> Column:
            return (prefix_bits + 2) * log1p(-flip_prob)

        boundaries = ranked.filter((col("seq") - 1) % self._window == 0)
        next_keys = boundaries.select(
            *_ORDERING,
            (col("seq") - self._window).alias("seq"),
            col("key").alias("next"),
        )
        key_ranges = boundaries.join(next_keys, [*_ORDERING, "seq"]).join(
            clusters, "point", "left_anti"
        )
        log_prob = log_collision_prob(
            _KEY_BITS - length(F.bin(expr("key ^ next"))), col("flip")
        )
        estimates = key_ranges.groupBy("space").agg(
            percentile(F.round(log_prob, 2), 1 - _PLANNED_QUANTILE).alias("ease")
        )

        n_windows = greatest(col("points") / self._window, lit(1))
        uniform_log_prob = log_collision_prob(
            log2(n_windows), lit(math.acos(self._min_cosine) / math.pi)
        )
        pass_recall = _SCREEN_RECALL * greatest(
            exp(least("ease", uniform_log_prob)), 1 / n_windows
        )
        return spaces.join(estimates, "space", "left").withColumn(
            "passes", ceil(math.log1p(-recall) / log1p(-pass_recall))
        )


def drop_lonely(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[list]:
    """Filter out sorted rows that have no candidate match in their window.

    A row is only dropped if its full window surrounds it in the batch, so batch boundaries and row order lose no pairs.
    """
    for batch in batches:
        seq = batch["seq"].to_numpy()
        pass_no = batch["pass_no"].to_numpy()
        space = _dictionary_encode(batch["space"])
        pair_filter = _CandidatePairFilter(batch)
        n_seen, n_candidates = counts = np.zeros((2, len(batch)), np.int32)
        for step in range(1, window + 1):
            a, b = slice(None, -step), slice(step, None)
            is_neighbour = (
                (seq[a] + step == seq[b])
                & (pass_no[a] == pass_no[b])
                & (space[a] == space[b])
            )
            increments = np.stack(
                [is_neighbour, is_neighbour & pair_filter.passes(a, b)]
            )
            counts[:, a] += increments
            counts[:, b] += increments
        n_neighbours = np.minimum(seq - 1, window) + np.minimum(
            batch["group_rows"].to_numpy() - seq, window
        )
        yield batch.filter((n_seen < n_neighbours) | (n_candidates > 0)).columns


class _CandidatePairFilter:
    """Selects row pairs within the Hamming distance tolerance, excluding those already in the same dense cluster."""

    def __init__(self, batch: pa.RecordBatch):
        self._key, self._signs, self._tolerance = (
            batch[name].to_numpy() for name in ("key", "signs", "tolerance")
        )
        self._clump = _dictionary_encode(batch["clump"])

    def passes(self, a: slice | np.ndarray, b: slice | np.ndarray) -> np.ndarray:
        distance = np.bitwise_count(self._key[a] ^ self._key[b]) + np.bitwise_count(
            self._signs[a] ^ self._signs[b]
        )
        is_similar = distance <= np.minimum(self._tolerance[a], self._tolerance[b])
        return is_similar & ((self._clump[a] != self._clump[b]) | (self._clump[a] < 0))


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.fill_null(-1).to_numpy()


def _find_dense_clusters(edges: DataFrame) -> DataFrame:
    return connected_components(edges.filter("is_crowded").select("a", "b")).toDF(
        "point", "clump"
    )


def _keys(
    batches: Iterable[pa.RecordBatch], first_pass: int, min_cosine: float
) -> Iterator[list]:
    """Compute each point's LSH keys, bit-flip probability at the similarity threshold, and Hamming tolerance."""
    chord = math.sqrt(2 - 2 * min_cosine)
    for batch, vectors in iter_normalized_batches(batches):
        centred = vectors - to_matrix(batch["mean"])
        n_passes = batch["passes"].to_numpy() - first_pass
        radii = np.maximum(np.linalg.norm(centred, axis=1), chord)
        flip_prob = np.round(np.arcsin(chord / radii) / np.pi, 3)
        max_distance = np.ceil(
            _SCREEN_BITS * flip_prob
            + _SCREEN_DEVIATIONS * np.sqrt(_SCREEN_BITS * flip_prob * (1 - flip_prob))
        )
        # A point this close to the mean may have a match on the opposite side of it, so accept any key.
        tolerance = np.where(radii > chord, max_distance, _SCREEN_BITS).astype(np.int32)

        keys = np.empty((len(batch), n_passes.max(), 2), np.int64)
        for i in range(n_passes.max()):
            directions = np.random.default_rng(
                [_KEY_BITS, first_pass + i]
            ).standard_normal((vectors.shape[1], 128))
            keys[:, i] = np.packbits(centred @ directions > 0, axis=1).view(">i8")
        flat_keys = pa.FixedSizeListArray.from_arrays(
            keys[np.arange(n_passes.max()) < n_passes[:, None]].ravel(), 2
        )
        keys_by_point = pa.ListArray.from_arrays(
            np.append(0, n_passes.cumsum()), flat_keys
        )
        yield [
            batch["point"],
            batch["space"],
            batch["clump"],
            flip_prob.astype(np.float32),
            tolerance,
            keys_by_point,
        ]


def _verify_candidates(tile: pa.Table, min_cosine: float, window: int) -> list:
    """Return one block's cosine-verified links, plus edges connecting points in dense regions to their neighbours."""
    (batch,) = tile.sort_by("seq").combine_chunks().to_batches()
    seq = batch["seq"].to_numpy()
    vectors = unit_vectors(batch["embedding"])
    a, step = np.nonzero(
        np.arange(len(batch))[:, None] + np.arange(window) < len(batch) - 1
    )
    b = a + step + 1
    is_candidate = (seq[b] - seq[a] <= window) & _CandidatePairFilter(batch).passes(
        a, b
    )
    a, b = a[is_candidate], b[is_candidate]
    cosines = np.einsum("ij,ij->i", vectors[a], vectors[b])

    is_near = cosines >= math.cos(_CROWDING_ANGLE * math.acos(min_cosine))
    n_neighbours = np.bincount(np.append(a[is_near], b[is_near]), minlength=len(batch))
    is_dense = (2 * n_neighbours >= window) | (_dictionary_encode(batch["clump"]) >= 0)
    in_cluster = is_near & (is_dense[a] | is_dense[b])
    roots = find_roots(len(batch), a[in_cluster], b[in_cluster])
    is_link = (cosines >= min_cosine) & ~in_cluster
    non_roots = np.flatnonzero(roots != np.arange(len(batch)))
    endpoints = np.append(non_roots, a[is_link]), np.append(
        roots[non_roots], b[is_link]
    )
    return [
        *map(batch["point"].take, endpoints),
        np.arange(len(endpoints[0])) < len(non_roots),
    ]

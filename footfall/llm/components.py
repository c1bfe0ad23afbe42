"""Connected components of a document graph.

Each iteration finds components within bounded chunks of edges in memory, maps every node to the lowest-ranked
node it is connected to in any chunk, and contracts the graph. Ranks are pseudo-random and change each iteration.
Edges produced by the same task are colocated, so most components converge in the first iteration; the random
ranks keep the number of iterations logarithmic regardless of how the edges are partitioned.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from footfall.llm.tasks import map_batches, store
from footfall.plans.joins import skew_aware_join
from footfall.plans.workspace import release

EDGES_PER_CHUNK = 500_000


def find_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's component, given undirected edges `(left[i], right[i])`."""
    root = np.arange(n_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        is_unmerged = root[left] != root[right]
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
    return root


def connected_components(
    edges: DataFrame, chunk_links: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return `(node, component)` for a two-column edge list; each component is labeled with one of its nodes."""
    edges = store(edges.toDF("a", "b"))
    mappings = []
    while n_edges := edges.count():
        salt = lit(len(mappings))
        ranked = edges.select(
            "a",
            "b",
            xxhash64(salt, "a").alias("rank_a"),
            xxhash64(salt, "b").alias("rank_b"),
        )
        node_type = edges.dtypes[0][1]
        candidates = map_batches(
            ranked.coalesce(math.ceil(n_edges / chunk_links)),
            partial(_find_chunk_components, chunk_links=chunk_links),
            f"node {node_type}, rank long, component {node_type}",
        )
        representative = F.min(struct("rank", "component"))["component"].alias(
            "component"
        )
        mapping = store(candidates.groupBy("node").agg(representative))
        mappings.append(mapping)
        relabeled = skew_aware_join(
            skew_aware_join(edges, mapping.toDF("a", "new_a"), ["a"]),
            mapping.toDF("b", "new_b"),
            ["b"],
        )
        endpoints = least("new_a", "new_b").alias("a"), greatest(
            "new_a", "new_b"
        ).alias("b")
        contracted = store(
            relabeled.filter(col("new_a") != col("new_b")).select(*endpoints).distinct()
        )
        release(edges)
        edges = contracted

    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        joined = skew_aware_join(
            mapping, components.toDF("component", "later"), ["component"], "left"
        )
        components = joined.select(
            "node", coalesce("later", "component").alias("component")
        )
    return components


def _find_chunk_components(
    batches: Iterable[pa.RecordBatch], chunk_links: int
) -> Iterator[list]:
    for chunk in _chunks(batches, chunk_links):
        endpoints = pa.concat_arrays(
            chunk["a"].chunks + chunk["b"].chunks
        ).dictionary_encode()
        node_indices = endpoints.indices.to_numpy()
        ranks = np.empty(len(endpoints.dictionary), np.int64)
        ranks[node_indices] = np.concatenate(
            [chunk["rank_a"].to_numpy(), chunk["rank_b"].to_numpy()]
        )
        rank_order = np.argsort(ranks)
        roots = rank_order[
            find_roots(len(ranks), *np.split(np.argsort(rank_order)[node_indices], 2))
        ]
        yield [
            endpoints.dictionary.take(rank_order),
            ranks[roots],
            endpoints.dictionary.take(roots),
        ]


def _chunks(batches: Iterable[pa.RecordBatch], target_rows: int) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)

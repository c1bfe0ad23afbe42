"""Connected components, used to cluster similar customers or names transitively."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from footfall.operators.set_index import SetIndex
from footfall.operators.similarity import (
    MatchRule,
    find_hub_matches,
    find_cross_group_matches,
    find_matching_sets,
)
from footfall.plans.joins import skew_aware_join
from footfall.plans.workspace import materialize, release

MAX_STEPS = 100


class ConvergenceError(RuntimeError):
    """Raised when connected components do not converge within the iteration limit."""


def connected_components(edges: DataFrame, max_steps: int = MAX_STEPS) -> DataFrame:
    """Return `(node, component)` for every node in a two-column DataFrame of undirected edges.

    A component is labelled by one of its nodes. Uses randomised contraction (Bögeholz,
    Brand and Todor, ICDE 2020): each iteration maps every node to the minimum of itself and its
    neighbours under a new pseudo-random order, then merges nodes with the same representative. The graph
    shrinks by a constant factor per iteration, regardless of its diameter.
    """
    current_edges = materialize(_normalize_edges(edges.toDF("a", "b")))
    mappings = []
    for step in range(max_steps):
        min_priority = least(_priority(col("a"), step), _priority(col("b"), step))
        endpoints = current_edges.select(
            min_priority.alias("first"), explode(array("a", "b")).alias("node")
        )
        mapping = materialize(
            endpoints.groupBy("node").agg(F.min("first")["id"].alias("component"))
        )
        mappings.append(mapping)
        relabelled_edges = skew_aware_join(
            skew_aware_join(current_edges, mapping.toDF("a", "new_a"), ["a"]),
            mapping.toDF("b", "new_b"),
            ["b"],
        )
        remaining_edges = relabelled_edges.filter(col("new_a") != col("new_b")).select(
            "new_a", "new_b"
        )
        previous_edges = current_edges
        current_edges = materialize(
            _normalize_edges(remaining_edges.toDF("a", "b")).distinct()
        )
        release(previous_edges)
        if current_edges.isEmpty():
            return _compose_label_mappings(mappings)
    raise ConvergenceError(
        f"connected components have not settled after {max_steps} steps"
    )


def build_connectivity_edges(
    index: SetIndex, rule: MatchRule, max_steps: int = MAX_STEPS
) -> DataFrame:
    """Build an edge list between sets with the same connected components as the full match graph.

    A group of n near-duplicates has O(n^2) matches, but n edges suffice to connect it. Such groups are first
    clustered around hubs, so the exact join can skip pairs that are already known to be connected.
    """
    edge_cols = ["set_id_a", "set_id_b"]
    hub_edges = materialize(find_hub_matches(index, rule).select(edge_cols))
    if hub_edges.isEmpty():
        return find_matching_sets(index, rule).select(edge_cols)
    groups = materialize(
        connected_components(hub_edges, max_steps).toDF("set_id", "group")
    )
    return find_cross_group_matches(index, rule, groups).select(edge_cols).union(groups)


def cluster_records(
    index: SetIndex, rule: MatchRule, max_steps: int = MAX_STEPS
) -> DataFrame:
    """Return `(id, group_id, members)` for every record, with the minimum id and size of its connected component.

    Graph nodes are sets rather than records, so duplicates of a set add no edges. Duplicates stay in
    separate clusters only if their set matches nothing, not even itself.
    """
    components = connected_components(
        build_connectivity_edges(index, rule, max_steps), max_steps
    ).toDF("set_id", "component")
    assignments = skew_aware_join(index.members, components, ["set_id"], "left")
    assignments = materialize(
        assignments.select("id", coalesce("component", "id").alias("component"))
    )
    groups = assignments.groupBy("component").agg(
        F.min("id").alias("group_id"), count("*").alias("members")
    )
    return skew_aware_join(assignments, groups, ["component"]).select(
        "id", "group_id", "members"
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))


def _priority(node: Column, step: int) -> Column:
    return struct(xxhash64(lit(step), node).alias("rank"), node.alias("id"))


def _compose_label_mappings(mappings: list[DataFrame]) -> DataFrame:
    """Compose the per-iteration label mappings in reverse order, starting from the last and smallest."""
    composed = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        joined = skew_aware_join(
            mapping, composed.toDF("component", "later"), ["component"], "left"
        )
        composed = joined.select(
            "node", coalesce("later", "component").alias("component")
        )
    return composed

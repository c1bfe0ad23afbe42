"""Brute-force reference implementations of the algorithms, in plain Python."""

import itertools
import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence


def dice(shared: float, total_a: float, total_b: float) -> float:
    return round(1 - 2 * shared / (total_a + total_b), 9)


def jaccard(shared: float, total_a: float, total_b: float) -> float:
    return round(1 - shared / (total_a + total_b - shared), 9)


def all_pairs(
    bags: Mapping,
    weight_fn: Callable[[str], float],
    distance_fn: Callable,
    max_distance: float,
) -> list[tuple]:
    """Return `(a, b, distance)` for every pair of non-empty bags of items within `max_distance`."""
    totals = {key: sum(map(weight_fn, bag)) for key, bag in bags.items() if bag}
    pairs = [
        (
            a,
            b,
            distance_fn(
                sum(map(weight_fn, set(bags[a]) & set(bags[b]))), totals[a], totals[b]
            ),
        )
        for a, b in itertools.combinations(sorted(totals), 2)
    ]
    return [pair for pair in pairs if pair[2] <= max_distance]


def suggestion_strengths(
    scores: Mapping[tuple[str, str], int],
) -> dict[tuple[str, str], float]:
    """Score products that are new to each customer by summing the similarities of the neighbours interested in them."""
    products_by_customer = defaultdict(set)
    product_totals = Counter()
    for (customer, product), score in scores.items():
        if score > 0:
            products_by_customer[customer].add(product)
            product_totals[product] += score
    strengths = defaultdict(float)
    for a, b, distance in all_pairs(
        products_by_customer,
        lambda product: 1 / (math.log(product_totals[product]) + 1),
        dice,
        0.5,
    ):
        for customer, neighbour in ((a, b), (b, a)):
            for product in (
                products_by_customer[neighbour] - products_by_customer[customer]
            ):
                strengths[customer, product] += 1 - distance
    return strengths


def components(nodes: Iterable, edges: Iterable[Sequence]) -> dict[object, frozenset]:
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b, *_ in edges:
        if b not in component_by_node[a]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def walk_rank(interactions: Sequence[tuple], steps: int) -> dict[str, float]:
    """Return each product's weighted PageRank on the customer-product graph after `steps` iterations."""
    edges = [(("customer", c), ("product", p), score) for c, p, score in interactions]
    edges += [(b, a, score) for a, b, score in edges]
    weighted_degree = Counter()
    for node, _, score in edges:
        weighted_degree[node] += score
    ranks = dict.fromkeys(weighted_degree, 1 / len(weighted_degree))
    for _ in range(steps):
        contributions = defaultdict(float)
        for source, target, score in edges:
            contributions[target] += ranks[source] * score / weighted_degree[source]
        ranks = {node: 0.15 / len(ranks) + 0.85 * contributions[node] for node in ranks}
    return {
        node_id: rank
        for (node_type, node_id), rank in ranks.items()
        if node_type == "product"
    }


def auc(positives: Sequence[float], negatives: Sequence[float]) -> float:
    """Return ROC AUC: the probability that a random positive outscores a random negative, counting ties as half."""
    negative_counts = Counter(negatives)
    negatives_below = 0
    concordant_pairs = 0.0
    positive_counts = Counter(positives)
    for score in sorted(negative_counts.keys() | positive_counts.keys()):
        concordant_pairs += positive_counts[score] * (
            negatives_below + negative_counts[score] / 2
        )
        negatives_below += negative_counts[score]
    return concordant_pairs / (len(positives) * len(negatives))

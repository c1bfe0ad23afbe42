"""A skip-chain conditional random field (Sutton and McCallum, 2004) with loopy belief propagation for inference.

Each message is computed once and recomputed only when its source's belief changes (Elidan, McGraw and
Koller, 2006). Plain prose therefore converges in one sweep, and later sweeps only revisit ambiguous tokens.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

from footfall.llm.learning import Adam

FEATURE_BUCKETS = 1 << 18
UNLABELLED = -1
# Chain edges connect adjacent tokens. Skip edges connect distant ones that are identical, similar or equal in lowercase.
CHAIN, SAME, SIMILAR, LOWERED = EDGE_KINDS = range(4)

_MAX_SWEEPS = 10
# A message has converged when its update in log space is smaller than this.
_TOLERANCE = 0.02
_EXCLUDED_LOG_POTENTIAL = -50.0
_WEIGHT_DECAY = 0.01
_LEARNING_RATES = (0.12, 0.1, 0.05, 0.02)
_EPOCHS_PER_RATE = 2
# A single potential must outweigh all of a token's features, so it gets a higher learning rate and less weight decay.
_POTENTIAL_RATE_FACTOR = 3


@dataclass(frozen=True)
class Graph:
    """Feature buckets and a fixed label (or `UNLABELLED`) for each token, plus the endpoints and kind of each edge."""

    features: np.ndarray
    fixed: np.ndarray
    edges: np.ndarray


class SkipChainCrf:
    """A CRF with one weight per feature and label, and one shared table of pairwise potentials per edge kind."""

    def __init__(self, label_count: int):
        self.weights = np.zeros((FEATURE_BUCKETS, label_count), np.float32)
        self.potentials = np.zeros(
            (len(EDGE_KINDS), label_count, label_count), np.float32
        )

    def marginals(self, graph: Graph) -> np.ndarray:
        """Return the marginal probabilities, with one row per token and one column per label."""
        return _softmax(self._propagate(graph, self.weights)[0]).T

    def fit(self, batches: Sequence[tuple[Graph, np.ndarray]]) -> None:
        """Maximise the conditional likelihood of the labels, estimating expected counts from the beliefs."""
        buckets = np.unique(
            np.concatenate([np.unique(graph.features) for graph, _ in batches])
        )
        batches = [
            (replace(graph, features=buckets.searchsorted(graph.features)), labels)
            for graph, labels in batches
        ]
        weights = self.weights[buckets]
        for rate in _LEARNING_RATES:
            optimisers = Adam([weights], rate), Adam(
                [self.potentials], rate * _POTENTIAL_RATE_FACTOR
            )
            for graph, labels in batches * _EPOCHS_PER_RATE:
                for optimiser, gradient in zip(
                    optimisers, self._gradients(graph, labels, weights)
                ):
                    optimiser.step([gradient])
        self.weights[buckets] = weights

    def _gradients(
        self, graph: Graph, labels: np.ndarray, weights: np.ndarray
    ) -> list[np.ndarray]:
        beliefs, routes = self._propagate(graph, weights)
        one_hot = np.eye(len(beliefs), dtype=np.float32)[:, labels]
        errors = np.repeat(_softmax(beliefs) - one_hot, graph.features.shape[1], axis=1)
        buckets = graph.features.ravel()
        weight_grads = np.column_stack(
            [np.bincount(buckets, row, len(weights)) for row in errors]
        )
        potential_grads = []
        for forward, reverse in zip(routes[::2], routes[1::2]):
            source_probs = forward.cavities(beliefs, reverse)
            target_probs = reverse.cavities(beliefs, forward)
            normalizers = (source_probs * (forward.table @ target_probs)).sum(axis=0)
            observed_counts = (
                one_hot[:, forward.sources] @ one_hot[:, forward.targets].T
            )
            potential_grads.append(
                forward.table * (source_probs / normalizers @ target_probs.T)
                - observed_counts
            )
        return [
            weight_grads + _WEIGHT_DECAY * weights,
            np.stack(potential_grads)
            + _WEIGHT_DECAY / _POTENTIAL_RATE_FACTOR**2 * self.potentials,
        ]

    def _propagate(
        self, graph: Graph, weights: np.ndarray
    ) -> tuple[np.ndarray, list["_Route"]]:
        """Return log beliefs of shape (labels, tokens), and the forward and reverse messages for each edge kind."""
        beliefs = np.ascontiguousarray(
            sum(weights.take(column, axis=0) for column in graph.features.T).T
        )
        fixed_tokens = np.flatnonzero(graph.fixed != UNLABELLED)
        beliefs[:, fixed_tokens] = _EXCLUDED_LOG_POTENTIAL
        beliefs[graph.fixed[fixed_tokens], fixed_tokens] = 0

        routes = self._routes(graph)
        in_weights = np.stack(
            [
                np.bincount(route.targets, route.shares, len(graph.fixed))
                for route in routes
            ]
        )
        beliefs += np.log([route.table[0] for route in routes]).T @ in_weights.astype(
            np.float32
        )
        changed_at = np.zeros(len(graph.fixed), np.int16)
        last_change = 0
        for step in range(_MAX_SWEEPS * len(routes)):
            route, reverse = routes[step % len(routes)], routes[step % len(routes) ^ 1]
            stale_edges = np.flatnonzero(
                changed_at.take(route.sources) > step - len(routes)
            )
            if len(stale_edges) and len(
                changed_tokens := route.send(beliefs, reverse, stale_edges)
            ):
                changed_at[changed_tokens] = last_change = step
            elif step - last_change >= len(routes):
                break
        return beliefs, routes

    def _routes(self, graph: Graph) -> list["_Route"]:
        """Build the routes, averaging skip-edge messages because repeated tokens are not independent evidence."""
        *endpoints, kinds = graph.edges.T
        routes = []
        for kind, table in enumerate(np.exp(self.potentials)):
            first, second = (endpoint.compress(kinds == kind) for endpoint in endpoints)
            for sources, targets, directed_table in (
                (first, second, table),
                (second, first, table.T),
            ):
                edge_weights = (
                    np.ones(len(targets))
                    if kind == CHAIN
                    else 1 / np.bincount(targets)[targets]
                )
                routes.append(
                    _Route(
                        sources,
                        targets,
                        directed_table,
                        edge_weights.astype(np.float32),
                    )
                )
        return routes


class _Route:
    """Log messages for all edges of one kind in one direction, initialised as if every source had label 0."""

    def __init__(
        self,
        sources: np.ndarray,
        targets: np.ndarray,
        table: np.ndarray,
        edge_weights: np.ndarray,
    ):
        self.sources = sources
        self.targets = targets
        self.table = table
        self.shares = edge_weights
        self.messages = np.log(table[0])[:, None] * edge_weights

    def cavities(
        self, beliefs: np.ndarray, reverse: "_Route", edges: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the cavity distributions for `edges`: each source's belief excluding the reverse message."""
        edges = np.arange(len(self.sources)) if edges is None else edges
        return _softmax(
            beliefs.take(self.sources[edges], axis=1)
            - reverse.messages.take(edges, axis=1)
        )

    def send(
        self, beliefs: np.ndarray, reverse: "_Route", edges: np.ndarray
    ) -> np.ndarray:
        """Recompute the messages on `edges`, update `beliefs` in place, and return the affected tokens."""
        new_messages = (
            np.log(self.table.T @ self.cavities(beliefs, reverse, edges))
            * self.shares[edges]
        )
        deltas = new_messages - self.messages.take(edges, axis=1)
        unconverged = np.flatnonzero(
            np.abs(deltas).max(axis=0) > _TOLERANCE * self.shares[edges]
        )
        self.messages[:, edges[unconverged]] = new_messages[:, unconverged]
        targets = self.targets[edges[unconverged]]
        for row, delta in zip(beliefs, deltas.take(unconverged, axis=1)):
            np.add.at(row, targets, delta)
        return targets


def _softmax(logits: np.ndarray) -> np.ndarray:
    probs = logits - logits.max(axis=0)
    np.exp(np.maximum(probs, _EXCLUDED_LOG_POTENTIAL, out=probs), out=probs)
    probs /= probs.sum(axis=0)
    return probs

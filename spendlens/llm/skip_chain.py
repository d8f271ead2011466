"""Batched inference and training for a conditional random field (CRF) on a graph with cycles.

Each node has a few features, and each edge type has its own table of potentials. Marginals are computed with loopy
belief propagation (Sutton and McCallum, "Collective Segmentation and Labeling of Distant Entities in Information
Extraction", 2004). The iteration count is fixed, so a document's result does not depend on the rest of its batch.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_NUM_ITERATIONS = 12
_DAMPING = 0.3


@dataclass(frozen=True)
class Weights:
    """CRF weights, indexed as ``unary[feature, label]`` and ``pairwise[edge type, earlier label, later label]``."""

    unary: np.ndarray
    pairwise: np.ndarray


@dataclass(frozen=True)
class Graph:
    """A CRF graph: ``features[node, slot]``, ``edges`` as (earlier node, later node, type) rows, and two label masks.

    ``possible[node, label]`` marks the candidate labels, and ``known`` marks the subset consistent with the evidence.
    """

    features: np.ndarray
    edges: np.ndarray
    possible: np.ndarray
    known: np.ndarray

    @classmethod
    def side_by_side(cls, graphs: Sequence["Graph"]) -> "Graph":
        offsets = np.cumsum([0, *(len(graph.features) for graph in graphs)])
        return cls(
            np.concatenate([graph.features for graph in graphs]),
            np.concatenate(
                [
                    graph.edges + (offset, offset, 0)
                    for graph, offset in zip(graphs, offsets)
                ]
            ),
            np.concatenate([graph.possible for graph in graphs]),
            np.concatenate([graph.known for graph in graphs]),
        )


def compute_marginals(
    graph: Graph, weights: Weights, label_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return node marginals over the labels in ``label_mask``, and the expected count of each pairwise potential."""
    scores = np.where(
        label_mask, sum(weights.unary[slot] for slot in graph.features.T), -np.inf
    )
    potentials = np.exp(weights.pairwise)
    endpoints = graph.edges[:, :2].T
    edge_masks = [
        graph.edges[:, 2] == edge_type for edge_type in range(len(potentials))
    ]
    # incoming[side, edge] is the message to that endpoint; outgoing[side, edge] is its belief excluding that message.
    incoming = _normalise(np.ones((*endpoints.shape, scores.shape[1])))
    for _ in range(_NUM_ITERATIONS):
        log_messages = np.log(incoming).reshape(-1, scores.shape[1])
        beliefs = scores + np.column_stack(
            [np.bincount(endpoints.ravel(), col, len(scores)) for col in log_messages.T]
        )
        beliefs = _normalise(np.exp(beliefs - beliefs.max(axis=1, keepdims=True)))
        outgoing = beliefs[endpoints] / incoming
        for mask, potential in zip(edge_masks, potentials):
            new_messages = _normalise(
                np.stack(
                    [outgoing[1, mask] @ potential.T, outgoing[0, mask] @ potential]
                )
            )
            incoming[:, mask] = (
                _DAMPING * incoming[:, mask] + (1 - _DAMPING) * new_messages
            )
    counts = []
    for mask, potential in zip(edge_masks, potentials):
        earlier, later = outgoing[:, mask]
        counts.append(
            potential * (earlier.T / (earlier @ potential * later).sum(axis=1) @ later)
        )
    return beliefs, np.array(counts)


def fit(
    graph: Graph,
    prior: Weights,
    variance: float = 0.5,
    steps: int = 30,
    learning_rate: float = 0.3,
) -> Weights:
    """Fit MAP weights with AdaGrad under a Gaussian centred on ``prior``. Unobserved labels are marginalised out."""
    weights = Weights(prior.unary.copy(), prior.pairwise.copy())
    param_groups = [(weights.unary, prior.unary), (weights.pairwise, prior.pairwise)]
    grad_sq_sums = [np.ones_like(params) for params, _ in param_groups]
    for _ in range(steps):
        (observed, observed_pairs), (expected, expected_pairs) = (
            compute_marginals(graph, weights, label_mask)
            for label_mask in (graph.known, graph.possible)
        )
        unary_grad = np.zeros_like(weights.unary)
        np.add.at(unary_grad, graph.features, (observed - expected)[:, None])
        for (params, prior_mean), grad_sq_sum, grad in zip(
            param_groups, grad_sq_sums, (unary_grad, observed_pairs - expected_pairs)
        ):
            grad -= (params - prior_mean) / variance
            grad_sq_sum += grad**2
            params += learning_rate * grad / np.sqrt(grad_sq_sum)
    return weights


def _normalise(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=-1, keepdims=True)

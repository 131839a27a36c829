"""A conditional random field on DOM trees, with exact inference by sum-product message passing.

Every node is in one of three states. Each parent-child edge has a potential that is log-linear in the child's
features, so evidence propagates in both directions: a comment section marks its long paragraphs as
boilerplate, while long paragraphs mark an unnamed container, and therefore their short siblings, as content.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tilltrace.llm.fitting import minimize_rprop
from tilltrace.llm.main_text.dom import group_nodes_by_depth

# WRAPPER: an ancestor of the smallest subtree containing all the content.
# CONTENT: a node in that subtree that contains content. BOILERPLATE: a node with no content.
WRAPPER, CONTENT, BOILERPLATE = STATES = range(3)

# Valid (parent state, child state) pairs.
PARENT_STATES, CHILD_STATES = np.array(
    [
        (WRAPPER, WRAPPER),
        (WRAPPER, CONTENT),
        (WRAPPER, BOILERPLATE),
        (CONTENT, CONTENT),
        (CONTENT, BOILERPLATE),
        (BOILERPLATE, BOILERPLATE),
    ]
).T

L2_PENALTY = 0.3
N_ITERATIONS = 120

_FIRST_PAIRS = np.searchsorted(PARENT_STATES, STATES)
_STATE_OF_PAIR = np.eye(len(STATES))[CHILD_STATES]


class Trees(NamedTuple):
    """The `parent`, `depth` and `features` row of each node. Roots have a virtual parent in the `WRAPPER` state."""

    parent: np.ndarray
    depth: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class ContentModel:
    """Tree-structured CRF. `weights` has one row per feature and one column per state pair."""

    weights: np.ndarray

    @classmethod
    def fit(cls, trees: Trees, states: np.ndarray) -> ContentModel:
        """Fit the weights to the labelled node `states` by MAP estimation with a Gaussian prior."""
        parent_states = np.where(trees.parent < 0, WRAPPER, states[trees.parent])
        observed = (parent_states[:, None] == PARENT_STATES) & (
            states[:, None] == CHILD_STATES
        )
        trees = trees._replace(features=trees.features.astype(np.float32))

        def compute_gradient(weights: np.ndarray) -> np.ndarray:
            residuals = cls(weights).pair_marginals(trees) - observed
            return (
                trees.features.T @ residuals.astype(np.float32) + L2_PENALTY * weights
            )

        return cls(
            minimize_rprop(
                compute_gradient,
                np.zeros((trees.features.shape[1], len(CHILD_STATES))),
                N_ITERATIONS,
            )
        )

    def marginals(self, trees: Trees) -> np.ndarray:
        """Return the marginal probability of each state for every node."""
        return self.pair_marginals(trees) @ _STATE_OF_PAIR

    def pair_marginals(self, trees: Trees) -> np.ndarray:
        """Return the marginal probability of each (parent state, node state) pair for every node."""
        levels = group_nodes_by_depth(trees.depth)
        pair_scores = (trees.features @ self.weights.astype(np.float32)).astype(float)

        # Upward pass in log space: marginalize out each node's state and send the message to its parent. The
        # extra last row is the virtual parent of all roots.
        child_messages = np.zeros((len(pair_scores) + 1, len(STATES)))
        for level in reversed(levels):
            log_joint = pair_scores[level] + child_messages[level][:, CHILD_STATES]
            message = np.logaddexp.reduceat(log_joint, _FIRST_PAIRS, axis=1)
            np.add.at(child_messages, trees.parent[level], message)
            pair_scores[level] = np.exp(log_joint - message[:, PARENT_STATES])

        # Downward pass: multiply the parent's belief by the node's distribution conditional on the parent's state.
        beliefs = np.zeros_like(child_messages)
        beliefs[-1, WRAPPER] = 1
        for level in levels:
            pair_scores[level] *= beliefs[trees.parent[level]][:, PARENT_STATES]
            beliefs[level] = pair_scores[level] @ _STATE_OF_PAIR
        return pair_scores

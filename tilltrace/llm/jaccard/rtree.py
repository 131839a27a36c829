"""An R-tree over count vectors, based on Zhang et al., "An Efficient Framework for Exact Set Similarity Search
Using Tree Structure Indexes" (2017).

Tokens are hashed into buckets, and each set is represented as a point of per-bucket token counts. The overlap
of two sets is at most the sum of their element-wise minima. The same sum against the upper corner of a
bounding box is an upper bound for every point in it, so whole subtrees can be pruned.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tilltrace.llm.jaccard.shingles import Similarity
from tilltrace.llm.ragged import concat_ranges

FANOUT = 8

# Maximum number of (probe, node) pairs expanded at a time, to limit memory use during a search.
MAX_FRONTIER_SIZE = 8192


class PointSet(NamedTuple):
    """Sets as count vectors. Each pairs only with points in its `cell` with a different `label` and a lower `place`."""

    counts: np.ndarray
    size: np.ndarray
    cell: np.ndarray
    label: np.ndarray
    place: np.ndarray

    def take(self, indices: np.ndarray) -> PointSet:
        """Return the points at `indices`."""
        return PointSet(*(values[indices] for values in self))


class CountTree:
    """A bulk-loaded R-tree. `levels` holds the lower and upper bounding box corners, from the leaves to the root."""

    def __init__(self, points: PointSet) -> None:
        self.rows = _compute_tile_order(points)
        self.levels = [(points.take(self.rows),) * 2]
        while len(self.levels[-1][0].size) > 1:
            lower, upper = self.levels[-1]
            self.levels.append(
                (
                    _compute_box_corners(np.minimum, lower),
                    _compute_box_corners(np.maximum, upper),
                )
            )

    def search(
        self, probes: PointSet, threshold: Similarity
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of candidate pairs as (probe indices, point indices, overlap upper bounds)."""
        n_probes = len(probes.size) if len(self.rows) else 0
        stack = [
            (len(self.levels), np.arange(n_probes), np.zeros(n_probes, dtype=np.int64))
        ]
        while stack:
            level, probe, parent = stack.pop()
            lower, upper = self.levels[level - 1]
            n_children = np.minimum(FANOUT, len(lower.size) - parent * FANOUT)
            probe, node = np.repeat(probe, n_children), concat_ranges(
                parent * FANOUT, n_children
            )

            cell = probes.cell[probe]
            label = probes.label[probe]
            is_eligible = (
                (lower.cell[node] <= cell)
                & (cell <= upper.cell[node])
                & (lower.place[node] < probes.place[probe])
            )
            is_eligible &= (lower.label[node] != label) | (upper.label[node] != label)
            probe, node = probe[is_eligible], node[is_eligible]

            max_overlap = np.minimum(probes.counts[probe], upper.counts[node]).sum(
                axis=1, dtype=np.int64
            )
            is_candidate = threshold.links(
                max_overlap, probes.size[probe], lower.size[node]
            )
            probe, node = probe[is_candidate], node[is_candidate]
            if level == 1:
                yield probe, self.rows[node], max_overlap[is_candidate]
            else:
                chunks = (
                    slice(start, start + MAX_FRONTIER_SIZE)
                    for start in range(0, len(probe), MAX_FRONTIER_SIZE)
                )
                stack += [(level - 1, probe[chunk], node[chunk]) for chunk in chunks]


def _compute_box_corners(reducer: np.ufunc, children: PointSet) -> PointSet:
    starts = np.arange(0, len(children.size), FANOUT)
    return PointSet(*(reducer.reduceat(values, starts) for values in children))


def _compute_tile_order(points: PointSet) -> np.ndarray:
    """Return a point order that keeps bounding boxes small, by sorting each node along its widest axis, top-down."""
    coordinates = np.column_stack([points.size, points.counts])
    order = np.arange(len(coordinates))
    span = FANOUT
    while span < len(order):
        span *= FANOUT
    while span > FANOUT:
        starts = np.arange(0, len(order), span)
        node = np.arange(len(order)) // span
        extents = np.maximum.reduceat(coordinates[order], starts) - np.minimum.reduceat(
            coordinates[order], starts
        )
        order = order[
            np.lexsort(
                (
                    coordinates[order, extents.argmax(axis=1)[node]],
                    points.cell[order],
                    node,
                )
            )
        ]
        span //= FANOUT
    return order

"""Set similarity join within one task, using an R-tree of count vectors (Zhang, Wu, Wang and Xing, 2020).

Shingles are hashed into groups, and each set is represented by a vector of its shingle counts per
group. The overlap of two sets is at most the sum of the element-wise minimum of their vectors.
Substituting a bounding box's upper corner for one vector bounds every set in that box, so whole
subtrees can be pruned. Only the remaining candidate pairs have their shingles compared.
"""

import numpy as np

from ordermill.llm import arrays
from ordermill.llm.shingles import ShingleSets, Similarity

_FANOUT = 16
# The overlap bound is tight when each group holds only a few of a set's shingles.
_SHINGLES_PER_GROUP = 2
_FEWEST_GROUPS, _MOST_GROUPS = 16, 256


class CountTree:
    """A packed R-tree. Each level stores the upper corner and minimum set size of every node's bounding box."""

    def __init__(self, sets: ShingleSets, similarity: Similarity):
        self._similarity = similarity
        self._sizes = sets.sizes
        self._points = _count_vectors(sets)
        self._leaves = _pack_leaves(self._points, np.arange(len(self._sizes)))
        self._levels = [(self._points[self._leaves], self._sizes[self._leaves])]
        while len(self._levels[0][1]) > _FANOUT:
            corners, min_sizes = self._levels[0]
            starts = np.arange(0, len(min_sizes), _FANOUT)
            self._levels.insert(
                0,
                (
                    np.maximum.reduceat(corners, starts),
                    np.minimum.reduceat(min_sizes, starts),
                ),
            )

    def candidates(self, row: int) -> np.ndarray:
        """Return the rows that could be similar to ``row`` according to the overlap upper bound."""
        nodes = np.zeros(1, np.int64)
        for corners, min_sizes in self._levels:
            nodes = (nodes[:, None] * _FANOUT + np.arange(_FANOUT)).ravel()
            nodes = nodes[nodes < len(min_sizes)]
            max_overlaps = np.minimum(corners[nodes], self._points[row]).sum(
                axis=1, dtype=np.int64
            )
            nodes = nodes[
                self._similarity.largest_partner(max_overlaps, self._sizes[row])
                >= min_sizes[nodes]
            ]
        return self._leaves[nodes]


class SetJoin:
    """Similarity self-join within one task. Each pair is checked once, by whichever of its sets probes first."""

    def __init__(self, sets: ShingleSets, similarity: Similarity):
        self._sets = sets
        self._sizes = sets.sizes
        self._similarity = similarity
        self._tree = CountTree(sets, similarity)
        unique_shingles, self._numbers = np.unique(sets.shingles, return_inverse=True)
        self._last_probed_by = np.full(len(unique_shingles), -1, np.int32)
        self._has_probed = np.zeros(len(self._sizes), bool)

    def probe(self, row: int, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows similar to ``row`` and their overlaps, considering only unprobed rows selected by ``mask``."""
        self._has_probed[row] = True
        mask = mask & ~self._has_probed
        candidates = self._tree.candidates(row) if mask.any() else np.empty(0, np.int64)
        candidates = candidates[mask[candidates]]
        if not len(candidates):
            return candidates, candidates
        bounds = self._sets.bounds
        sizes = self._sizes[candidates]
        self._last_probed_by[self._numbers[bounds[row] : bounds[row + 1]]] = row
        is_shared = (
            self._last_probed_by[
                self._numbers[arrays.concat_ranges(bounds[candidates], sizes)]
            ]
            == row
        )
        overlaps = arrays.row_sums(is_shared, arrays.lengths_to_bounds(sizes))
        is_similar = (
            self._similarity.largest_partner(overlaps, self._sizes[row]) >= sizes
        )
        return candidates[is_similar], overlaps[is_similar]

    def merge(self, labels: np.ndarray, probe_rows: np.ndarray) -> np.ndarray:
        """Return cluster labels after merging each probe row with its similar sets under their smallest label.

        Sets already in the same cluster are not compared, so a cluster of near duplicates costs about one probe.
        """
        labels = labels.copy()
        for row in probe_rows:
            similar_rows, _ = self.probe(row, labels != labels[row])
            if len(similar_rows):
                labels_to_merge = labels[np.append(similar_rows, row)]
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        return labels


def _count_vectors(sets: ShingleSets) -> np.ndarray:
    num_sets = len(sets.sizes)
    num_groups = min(
        max(len(sets.shingles) // num_sets // _SHINGLES_PER_GROUP, _FEWEST_GROUPS),
        _MOST_GROUPS,
    )
    flat_indices = np.repeat(np.arange(num_sets) * num_groups, sets.sizes) + (
        sets.shingles % num_groups
    ).astype(np.int64)
    return (
        np.bincount(flat_indices, minlength=num_sets * num_groups)
        .reshape(num_sets, num_groups)
        .astype(np.int32)
    )


def _pack_leaves(points: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return the rows in leaf order by recursively bisecting along the widest dimension, at leaf boundaries."""
    if len(rows) <= _FANOUT:
        return rows
    rows = rows[
        np.argsort(points[rows, np.ptp(points[rows], axis=0).argmax()], kind="stable")
    ]
    mid = -(-len(rows) // (2 * _FANOUT)) * _FANOUT
    return np.concatenate(
        [_pack_leaves(points, rows[:mid]), _pack_leaves(points, rows[mid:])]
    )

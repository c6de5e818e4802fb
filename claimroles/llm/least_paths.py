"""Lexicographic ranking of paths in an edge-labelled graph by prefix doubling (Manber and Myers, 1993).

Each node is first ranked by its smallest outgoing label and points to that edge's target. Its rank
for 2k labels combines its rank for k labels with the rank of the node k edges ahead, whose pointer
it then adopts. Full paths can therefore be compared after a logarithmic number of iterations, and
only the selected paths are materialised.
"""

import numpy as np

from claimroles.llm.workers import sizes_to_offsets


class LexicographicMinPaths:
    """The lexicographically smallest path from each node of a DAG to a sink.

    Both arrays have one row per node and one column per label, in ascending order. ``has_edge``
    marks whether the node has an outgoing edge with that label, and ``targets`` holds its target.
    """

    def __init__(self, has_edge: np.ndarray, targets: np.ndarray):
        nodes = np.arange(len(targets))
        has_successor = has_edge.any(axis=1)
        self.letters = has_edge.argmax(axis=1)
        self.ranks = np.where(has_successor, self.letters + 1, 0)
        self._lengths = has_successor.astype(np.int64)
        self._pointers = [np.where(has_successor, targets[nodes, self.letters], nodes)]
        while has_successor[jump := self._pointers[-1]].any():
            rank_pairs = self.ranks * (self.ranks.max() + 1) + self.ranks[jump]
            self.ranks = np.unique(rank_pairs, return_inverse=True)[1]
            self._lengths = self._lengths + self._lengths[jump]
            self._pointers.append(jump[jump])

    def walk(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated non-sink nodes of the paths from ``starts``, and the path offsets."""
        lengths = self._lengths[starts]
        offsets = sizes_to_offsets(lengths)
        nodes = starts.repeat(lengths)
        distances = np.arange(len(nodes)) - offsets[:-1].repeat(lengths)
        for power, jump in enumerate(self._pointers):
            nodes = np.where(distances >> power & 1, jump[nodes], nodes)
        return nodes, offsets

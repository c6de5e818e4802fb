"""Deficit round-robin scheduling (Shreedhar and Varghese, 1995) over token queues.

In every round, each queue in turn is credited its quantum (its share of a window) and sends as
many whole tokens as its credit covers. The fractional remainder, its deficit, carries over to the
next round. When a queue is exhausted, its share is redistributed from the next round on.

Between two such events, a queue's credit grows by the same amount each round. A task can therefore
compute the deficits at any round without replaying earlier rounds, and the schedule is independent
of partition boundaries.

Sources served in proportion to their sizes are all exhausted at the same time, so they can be
nested in a single queue, the *pool*. Its turns are split by a binary tree of two-queue round-robin
schedulers. A source then needs only the sizes at the nodes on its own path, regardless of how many
other sources there are, and its deficit at each node stays below one token.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

CREDIT_PER_TOKEN = 1 << 16


@dataclass(frozen=True)
class Schedule:
    """Credits and quanta by phase (row) and queue (column). A phase ends when a queue empties."""

    sizes: np.ndarray
    credits: np.ndarray
    """Cumulative credit of each queue at the start of the phase."""
    quanta: np.ndarray
    """Credit added to each queue in every round of the phase."""

    @classmethod
    def plan(
        cls, sizes: Sequence[int], shares: Sequence[float], window: int
    ) -> "Schedule":
        """Build the schedule. Zero-share queues are served last, in proportion to their sizes."""
        sizes = np.array(sizes, np.int64)
        required = sizes * CREDIT_PER_TOKEN
        accrued = np.zeros_like(sizes)
        credits, quanta = [], []
        while (is_active := accrued < required).any():
            weights = np.multiply(shares, is_active)
            weights = weights if weights.any() else sizes * is_active
            quantum = np.ceil(
                weights / weights.sum() * window * CREDIT_PER_TOKEN
            ).astype(np.int64)
            credits.append(accrued)
            quanta.append(quantum)
            rounds = (
                1
                + ((required - accrued - 1)[quantum > 0] // quantum[quantum > 0]).min()
            )
            accrued = np.minimum(accrued + rounds * quantum, required)
        return cls(sizes, np.array(credits), np.array(quanta))

    def turns(self, queues: np.ndarray, positions: np.ndarray) -> "Turns":
        """Return the turns in which the tokens at ``positions`` of ``queues`` are sent."""
        required = (positions + 1) * CREDIT_PER_TOKEN
        rows = np.arange(len(queues))
        phases = (self.credits[:, queues] < required).sum(axis=0) - 1
        credits = self.credits[phases]
        quanta = self.quanta[phases]
        rounds = (required - credits[rows, queues] - 1) // quanta[rows, queues]

        accrued = credits + rounds[:, None] * quanta
        sent_before = np.minimum(accrued // CREDIT_PER_TOKEN, self.sizes)
        sent_after = np.minimum((accrued + quanta) // CREDIT_PER_TOKEN, self.sizes)
        already_served = np.arange(len(self.sizes)) < queues[:, None]
        turn_start = np.where(already_served, sent_after, sent_before).sum(axis=1)
        return Turns(turn_start, sent_before[rows, queues], sent_after[rows, queues])


class Turns(NamedTuple):
    """In each turn, a queue sends its tokens ``[first, end)`` at global offset ``place``."""

    place: np.ndarray
    first: np.ndarray
    end: np.ndarray


class SourcePaths(NamedTuple):
    """Tree paths from the pool down to a set of sources: one row per node, one column per path.

    A node has ``total`` tokens, of which ``own`` are in the path's branch. ``second`` marks whether
    that branch is served second. A node with ``own == total`` is a no-op that pads a short path.
    """

    own: np.ndarray
    total: np.ndarray
    second: np.ndarray

    def in_pool(self, positions: np.ndarray) -> np.ndarray:
        """Map each token's position in its source to a pool position in the same turn."""
        for branch_size, total, is_second in reversed(list(zip(*self))):
            positions = _mul_add_div(
                positions, total, branch_size, np.where(is_second, 0, total - 1)
            )
        return positions

    def parts_of(self, turns: Turns) -> Turns:
        """Narrow each of the pool's turns to the part that belongs to the source."""
        offset, first, end = turns
        for branch_size, total, is_second in zip(*self):
            turn_size, rounding = end - first, np.where(is_second, total - 1, 0)
            first, end = (
                _mul_add_div(sent, branch_size, total, rounding)
                for sent in (first, end)
            )
            offset = offset + is_second * (turn_size - (end - first))
        return Turns(offset, first, end)


def _mul_add_div(
    values: np.ndarray, multiplier: np.ndarray, divisor: np.ndarray, addend: np.ndarray
) -> np.ndarray:
    """Compute ``(values * multiplier + addend) // divisor`` even if the product overflows int64."""
    estimate = (values * (multiplier / divisor)).astype(np.int64)
    # The remainder is small, so it is exact even when both products wrap around.
    return estimate + (values * multiplier + addend - estimate * divisor) // divisor

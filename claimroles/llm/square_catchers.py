"""Online square detection using dyadic catchers (based on Kosolobov, CPM 2015).

A *square* is a substring immediately followed by a copy of itself. Whenever an aligned block of
B = 1, 2, 4, ... words is complete, a *catcher* starts searching for it at distances from 2B - 1 to
4B - 2. The first half of any square with a period in that range contains such a block, so no
square is missed, although only two catchers of each size are active at a time.

The suffixes ending at each appended word are compared with the active catchers' blocks. A match
gives a candidate period and is extended in both directions. Once it spans two periods it is a
square, and all later squares that it extends through are merged with it into one run. A match that
is still too short stays pending until more words arrive. Words can be appended one at a time or in
batches; batching only lets NumPy vectorize the comparisons.

Blocks are compared by rolling hash. Collisions can only overestimate a match, and every run is
verified word by word, so the result is exact. Processing n words takes O(n log n) comparisons.
"""

import math
from typing import NamedTuple

import numpy as np

from claimroles.llm.words import scramble

_MODULUS = 1 << 64
_HASH_BASE = 0x9E3779B97F4A7C15
_SHIFT_BY_LEVEL = np.array(
    [pow(_HASH_BASE, 1 << level, _MODULUS) for level in range(63)], np.uint64
)
_NO_MATCHES = np.empty((2, 0), np.int64)


class Run(NamedTuple):
    """A maximal repetition: the words in ``[start, end)``, whose smallest period is ``period``."""

    start: int
    period: int
    end: int


class RunFinder:
    """Finds runs spanning at least ``min_length`` words and two periods in a word ID sequence."""

    def __init__(self, min_length: int, longest_period: float = math.inf):
        self._least_length = min_length
        self._longest_period = longest_period
        self._size = 0
        self._words = np.zeros(1, np.int64)
        self._prefix_prints = np.zeros(1, np.uint64)
        self._closed: list[Run] = []
        self._open: list[Run] = []
        self._waiting: dict[int, np.ndarray] = {}

    def runs(self) -> list[Run]:
        """Return the runs found so far, sorted by start and then period."""
        return sorted(self._closed + self._open)

    def append(self, words: np.ndarray) -> None:
        """Append words, extend the open runs, and detect any newly completed squares."""
        prev_size = self._size
        self._store(words)
        runs = [
            run._replace(end=self._exact_end(run.period, run.end)) for run in self._open
        ]
        level = 0
        while (2 << level) - 1 <= min(self._longest_period, self._size - (1 << level)):
            matches = np.hstack(
                [self._waiting.get(level, _NO_MATCHES), *self._catch(level, prev_size)]
            )
            runs += self._follow(
                _drop_covered_matches(matches, 1 << level, runs), level, prev_size
            )
            level += 1
        self._closed += [run for run in runs if run.end < self._size]
        self._open = [run for run in runs if run.end == self._size]

    def _store(self, words: np.ndarray) -> None:
        prev_size, self._size = self._size, self._size + len(words)
        if self._size >= len(self._words):
            self._words = np.resize(self._words, 2 * self._size)
            self._prefix_prints = np.resize(self._prefix_prints, 2 * self._size)
        powers, inverse_powers = (
            np.cumprod(np.full(len(words), pow(_HASH_BASE, sign, _MODULUS), np.uint64))
            for sign in (1, -1)
        )
        sums = self._prefix_prints[prev_size] + np.cumsum(
            scramble(words.astype(np.uint64)) * inverse_powers
        )
        self._words[prev_size : self._size] = words
        self._prefix_prints[prev_size + 1 : self._size + 1] = sums * powers

    def _prints(self, ends: np.ndarray, levels: np.ndarray | int) -> np.ndarray:
        """Return the rolling hash of the ``2 ** levels`` words before each end position."""
        start_hashes = self._prefix_prints.take(ends - (1 << levels), mode="clip")
        return (
            self._prefix_prints.take(ends, mode="clip")
            - start_hashes * _SHIFT_BY_LEVEL[levels]
        )

    def _catch(self, level: int, prev_size: int) -> list[np.ndarray]:
        """Return the periods and ends of new matches for both active catchers at this level."""
        block = 1 << level
        ends = np.arange(max(prev_size + 1, 3 * block - 1), self._size + 1)
        suffix_hashes = self._prints(ends, level)
        matches = []
        for lag in (2, 3):
            block_ends = ((ends + 1) & -block) - lag * block
            is_match = (block_ends > 0) & (
                self._prints(block_ends, level) == suffix_hashes
            )
            matches.append(
                np.stack([ends[is_match] - block_ends[is_match], ends[is_match]])
            )
        return matches

    def _follow(self, matches: np.ndarray, level: int, prev_size: int) -> list[Run]:
        """Extend matches and return the new runs. Matches that reach the last word stay pending."""
        periods, ends = matches
        span_starts = self._reach(periods, ends, -1) - periods
        span_ends = self._reach(periods, ends, 1)
        self._waiting[level] = matches[:, span_ends == self._size]
        squares = matches[
            :, span_ends - span_starts >= np.maximum(2 * periods, self._least_length)
        ]

        runs, merged_up_to = {}, (0, 0)
        for period, end in squares[:, np.lexsort(squares[::-1])].T.tolist():
            if (period, end) <= merged_up_to:
                continue
            run = Run(
                self._exact_start(period, end), period, self._exact_end(period, end)
            )
            if run.start <= end - period - (1 << level):
                merged_up_to = (period, run.end)
                if run.end > prev_size and run.end - run.start >= max(
                    2 * period, self._least_length
                ):
                    runs.setdefault((run.start, run.end), run)
        return list(runs.values())

    def _reach(
        self, periods: np.ndarray, boundaries: np.ndarray, direction: int
    ) -> np.ndarray:
        """Extend each boundary while the words match those one period earlier, compared by hash."""
        boundaries, levels, active = (
            boundaries.copy(),
            np.zeros_like(boundaries),
            np.arange(len(boundaries)),
        )
        while len(active):
            level, period = levels[active], periods[active]
            end = boundaries[active] + (max(direction, 0) << level)
            is_match = (end <= self._size) & (end - period >= 1 << level)
            is_match &= self._prints(end, level) == self._prints(end - period, level)
            boundaries[active] += is_match * (direction << level)
            levels[active] += np.where(is_match, 1, -1)
            active = active[levels[active] >= 0]
        return boundaries

    def _exact_start(self, period: int, end: int) -> int:
        reversed_words = self._words[:end][::-1]
        return (
            end
            - period
            - _common_prefix_length(reversed_words[period:], reversed_words)
        )

    def _exact_end(self, period: int, end: int) -> int:
        return end + _common_prefix_length(
            self._words[end : self._size], self._words[end - period :]
        )


def _drop_covered_matches(
    matches: np.ndarray, block: int, runs: list[Run]
) -> np.ndarray:
    """Drop matches that lie inside a known run and whose period is a multiple of the run's."""
    periods, ends = matches = matches[:, np.argsort(matches[1], kind="stable")]
    is_covered = np.zeros(len(ends), bool)
    for run in runs:
        if run.end - run.start >= 3 * block - 1:
            candidates = slice(*np.searchsorted(ends, [run.start, run.end], "right"))
            is_inside = ends[candidates] - periods[candidates] - block >= run.start
            is_covered[candidates] |= is_inside & (
                periods[candidates] % run.period == 0
            )
    return matches[:, ~is_covered]


def _common_prefix_length(shorter: np.ndarray, longer: np.ndarray) -> int:
    offset = 0
    while offset < len(shorter):
        stop = min(2 * offset + 64, len(shorter))
        mismatches = np.flatnonzero(shorter[offset:stop] != longer[offset:stop])
        if len(mismatches):
            return offset + int(mismatches[0])
        offset = stop
    return offset

"""An implicit tree with one leaf per vocabulary word, represented without storing the words.

Words are numbered by descending frequency. As in a canonical prefix code, each level holds the next words as its
first nodes, followed by the parents of the level below. Frequent words therefore have short paths, and the depth
grows with the vocabulary size. Counts are run-length encoded, and n tokens have fewer than sqrt(2n) distinct counts,
so the tree can be broadcast even when the vocabulary cannot.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
from numpy.typing import ArrayLike

from logfold.llm.batches import lengths_to_offsets

BRANCHING_FACTOR = 32

# Most tokens use only the lowest-numbered words and nodes. Tasks cache those and use binary search for the rest.
_LISTED = 2**18


class PathLevel(NamedTuple):
    """One level of a batch of token paths: the tokens that reach it, their parent nodes, and the child indices."""

    tokens: np.ndarray
    nodes: np.ndarray
    children: np.ndarray


class WordTree:
    """A tree over consecutive runs of words, built from each run's length and its positive per-word mass."""

    def __init__(self, lengths: ArrayLike, masses: ArrayLike) -> None:
        self._run_starts = lengths_to_offsets(lengths)
        self._run_masses = np.append(masses, 0)
        self._mass_before_run = lengths_to_offsets(np.multiply(lengths, masses))
        self.size, self.total = int(self._run_starts[-1]), int(
            self._mass_before_run[-1]
        )
        self._level_starts = [0]
        capacity = BRANCHING_FACTOR
        while self.size - self._level_starts[-1] > capacity:
            n_leaves = self._leaves(self._level_starts[-1], capacity)
            self._level_starts.append(self._level_starts[-1] + n_leaves)
            capacity = (capacity - n_leaves) * BRANCHING_FACTOR
        # A node's children differ in mass only if a run or a level ends within its subtree.
        ends = np.union1d(self._run_starts, self._level_starts)[1:]
        self._uneven = np.unique(
            np.concatenate([path_level.nodes for path_level in self.paths(ends - 1)])
        )
        child_masses = np.array(
            [*map(self._child_masses, self._uneven), np.ones(BRANCHING_FACTOR)]
        )
        with np.errstate(divide="ignore"):
            self.log_shares = np.log(
                child_masses / child_masses.sum(axis=1, keepdims=True)
            ).astype(np.float32)

    @property
    def depth(self) -> int:
        return len(self._level_starts)

    def masses(self, numbers: np.ndarray) -> np.ndarray:
        return _cached_lookup(numbers, self._listed_masses, self._search_masses)

    def paths(self, numbers: np.ndarray) -> Iterator[PathLevel]:
        """Yield the root-to-leaf paths of the given words one level at a time, deepest level first."""
        positions = numbers.astype(np.int64)
        for level, start in reversed(list(enumerate(self._level_starts))):
            token_indices = np.flatnonzero(positions >= start)
            level_offsets = positions.take(token_indices) - start
            parents = level_offsets // BRANCHING_FACTOR
            positions[token_indices] = start + parents
            yield PathLevel(
                token_indices,
                parents * self.depth + level,
                level_offsets - parents * BRANCHING_FACTOR,
            )

    def share_rows(self, nodes: np.ndarray) -> np.ndarray:
        """Return each node's row index in `log_shares`, which holds the natural log of each child's mass fraction."""
        return _cached_lookup(nodes, self._listed_share_rows, self._search_share_rows)

    @cached_property
    def _listed_masses(self) -> np.ndarray:
        return self._search_masses(np.arange(min(self.size, _LISTED)))

    @cached_property
    def _listed_share_rows(self) -> np.ndarray:
        return self._search_share_rows(np.arange(min(self.size, _LISTED))).astype(
            np.int32
        )

    def _search_masses(self, numbers: np.ndarray) -> np.ndarray:
        return self._run_masses.take(self._runs(numbers))

    def _search_share_rows(self, nodes: np.ndarray) -> np.ndarray:
        rows = self._uneven.searchsorted(nodes)
        rows[self._uneven.take(rows, mode="clip") != nodes] = len(self._uneven)
        return rows

    def _runs(self, numbers: np.ndarray) -> np.ndarray:
        return self._run_starts.searchsorted(numbers, "right") - 1

    def _mass_before(self, numbers: np.ndarray) -> np.ndarray:
        runs = self._runs(numbers)
        return (
            self._mass_before_run[runs]
            + (numbers - self._run_starts[runs]) * self._run_masses[runs]
        )

    def _leaves(self, start: int, capacity: int) -> int:
        """Return a level's leaf count. Each leaf shortens its word's path but lengthens those of all later words."""

        def cost_exceeds_savings(leaf: int) -> bool:
            savings = (
                self._search_masses(start + leaf)
                * math.log(BRANCHING_FACTOR)
                * (capacity - leaf - 1)
            )
            return self.total - self._mass_before(start + leaf + 1) > savings

        return bisect_left(range(capacity - 1), True, key=cost_exceeds_savings)

    def _child_masses(self, node: int) -> np.ndarray:
        """Compute each child's mass from prefix sums, since a node's descendants are contiguous on every level."""
        parent, level = divmod(node, self.depth)
        bounds = (
            self._level_starts[level]
            + parent * BRANCHING_FACTOR
            + np.arange(BRANCHING_FACTOR + 1)
        )
        masses = 0
        for end in [*self._level_starts[level + 1 :], self.size]:
            masses += np.diff(self._mass_before(np.minimum(bounds, end)))
            bounds = end + np.clip(bounds - end, 0, self.size) * BRANCHING_FACTOR
        return masses


def _cached_lookup(
    keys: np.ndarray, cache: np.ndarray, search: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return `search(keys)`, using the precomputed results in `cache` for keys below `len(cache)`."""
    values = cache.take(keys, mode="clip")
    miss_indices = np.flatnonzero(keys >= len(cache))
    values[miss_indices] = search(keys.take(miss_indices))
    return values

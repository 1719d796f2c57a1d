"""Compute sequence packing patterns and their repeat counts from a histogram of lengths.

This follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). The cost depends
only on the sequence capacity, not on the number of pieces in the histogram.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np

PackingPlan = Counter[tuple[int, ...]]

# Lengths are grouped into at most this many bins to bound the size of the least-squares problem.
MAX_FITTED_LENGTHS = 1024

_ROUNDING_TOLERANCE = 1e-11
_GAP_TOLERANCE = 0.1
_STEPS_PER_LENGTH = 8


def enumerate_exact_patterns(capacity: int) -> np.ndarray:
    """Return all combinations of up to three lengths that sum to `capacity`, as descending rows padded with 0."""
    first, second = np.indices((capacity + 1, capacity // 2 + 1)).reshape(2, -1)
    third = capacity - first - second
    return np.stack([first, second, third], axis=1)[
        (first >= second) & (second >= third) & (third >= 0)
    ]


class _ActiveSet:
    """Tracks the active patterns and maintains the inverse of their Gram matrix with rank-one updates."""

    def __init__(self, num_lengths: int) -> None:
        self.members: list[int] = []
        self._contents, self._inverse = np.zeros((2, num_lengths, num_lengths))

    def add(self, pattern_id: int, pattern: np.ndarray) -> np.ndarray:
        """Add a pattern and return the change in the optimal counts per unit of its gradient."""
        size = len(self.members)
        lengths = pattern[pattern > 0]
        self._contents[size] = np.bincount(lengths, minlength=len(self._contents))
        gram_row = self._contents[: size + 1, lengths].sum(axis=1)
        nonzero_indices = np.flatnonzero(gram_row[:size])
        direction = np.append(
            -gram_row[nonzero_indices] @ self._inverse[nonzero_indices, :size], 1.0
        )
        scale = 1 / (gram_row @ direction)
        self._inverse[size, : size + 1] = self._inverse[: size + 1, size] = 0
        self._update(direction, scale)
        self.members.append(pattern_id)
        return direction * scale

    def remove(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        """Remove the member at `index`.

        Returns the change in the optimal counts per unit of its count, and the remaining members' previous indices.
        """
        last = len(self.members) - 1
        row = self._inverse[index, : last + 1].copy()
        self._update(row, -1 / row[index])
        self._inverse[index], self._contents[index] = (
            self._inverse[last],
            self._contents[last],
        )
        self._inverse[:, index] = self._inverse[:, last]
        order = np.where(np.arange(last) == index, last, np.arange(last))
        self.members = [self.members[old_index] for old_index in order.tolist()]
        return -row / row[index], order

    def _update(self, vector: np.ndarray, scale: float) -> None:
        """Apply a rank-one update to the inverse. Patterns share few lengths, so most rows can be skipped."""
        rows = np.flatnonzero(np.abs(vector) > _ROUNDING_TOLERANCE)
        self._inverse[rows, : len(vector)] += np.outer(vector[rows] * scale, vector)


def fit_repeat_counts(patterns: np.ndarray, histogram: np.ndarray) -> dict[int, float]:
    """Fit repeat counts to the histogram by non-negative least squares, keyed by row index in `patterns`.

    This is the active-set method of Lawson and Hanson, "Solving Least Squares Problems" (1974). It uses at most
    one pattern per length, so rounding the counts affects few pieces. It stops once no pattern would reduce
    the residual by more than a fraction of a piece.
    """
    active = _ActiveSet(len(histogram))
    counts = np.zeros(0)
    slots = np.ascontiguousarray(patterns.T)
    tolerance = max(_GAP_TOLERANCE, 1e-8 * histogram.max())
    for _ in range(_STEPS_PER_LENGTH * len(histogram) if len(patterns) else 0):
        residuals = histogram - np.bincount(
            patterns[active.members].ravel(), np.repeat(counts, 3), len(histogram)
        )
        residuals[0] = 0
        gradient = residuals.take(slots).sum(axis=0)
        entering = int(gradient.argmax())
        if gradient[entering] <= tolerance:
            break
        counts = np.append(counts, 0.0)
        optimum = counts + gradient[entering] * active.add(entering, patterns[entering])
        while (infeasible := np.flatnonzero(optimum < 0)).size:
            steps = counts[infeasible] / (counts[infeasible] - optimum[infeasible])
            leaving = infeasible[steps.argmin()]
            delta, order = active.remove(leaving)
            counts = (counts + steps.min() * (optimum - counts))[order]
            optimum = (optimum + optimum[leaving] * delta)[order]
        counts = optimum
    return dict(zip(active.members, counts.tolist(), strict=True))


def pack_best_fit(
    histogram: np.ndarray, capacity: int, initial_plan: PackingPlan | None = None
) -> PackingPlan:
    """Pack a histogram with best-fit decreasing, using free space in `initial_plan` before opening new sequences."""
    by_free_space = defaultdict(Counter)
    for pattern, repeats in (initial_plan or {}).items():
        by_free_space[capacity - sum(pattern)][pattern] += repeats
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            free_space = next(
                (
                    space
                    for space in range(length, capacity)
                    if by_free_space.get(space)
                ),
                capacity,
            )
            pattern, repeats = (
                by_free_space[free_space].popitem()
                if free_space < capacity
                else ((), remaining)
            )
            per_sequence = min(free_space // length, remaining)
            num_filled = min(repeats, remaining // per_sequence)
            by_free_space[free_space - per_sequence * length][
                pattern + (length,) * per_sequence
            ] += num_filled
            if pattern and num_filled < repeats:
                by_free_space[free_space][pattern] = repeats - num_filled
            remaining -= num_filled * per_sequence
    return Counter(
        {
            pattern: repeats
            for group in by_free_space.values()
            for pattern, repeats in group.items()
        }
    )


def _fill_patterns(
    binned_plan: dict[tuple[int, ...], int], histogram: np.ndarray, bin_width: int
) -> tuple[PackingPlan, np.ndarray]:
    """Fill binned patterns with actual lengths until those run out. Return the plan and the residual histogram."""
    plan, remaining = Counter(), histogram.copy()
    for bins, repeats in sorted(binned_plan.items(), reverse=True):
        while repeats:
            available = [
                np.flatnonzero(remaining[(b - 1) * bin_width + 1 : b * bin_width + 1])
                for b in bins
            ]
            if not all(map(len, available)):
                break
            pattern = tuple(
                (b - 1) * bin_width + 1 + int(offsets[-1])
                for b, offsets in zip(bins, available, strict=True)
            )
            num_filled = min(
                repeats,
                *(
                    int(remaining[length]) // pattern.count(length)
                    for length in pattern
                ),
            )
            if not num_filled:
                break
            plan[pattern] += num_filled
            np.subtract.at(remaining, list(pattern), num_filled)
            repeats -= num_filled
    return plan, remaining


def plan_patterns(histogram: np.ndarray) -> PackingPlan:
    """Build a packing plan that covers exactly the pieces in a histogram of lengths from 0 to the capacity.

    Repeat counts are fitted to the histogram and rounded, and the remaining pieces are packed by best fit.
    Rounding down suits small counts and rounding to nearest suits large ones, so both are tried and the plan
    with fewer sequences is returned.
    """
    capacity = len(histogram) - 1
    bin_width = -(-capacity // MAX_FITTED_LENGTHS)
    binned_histogram = np.bincount(-(-np.arange(capacity + 1) // bin_width), histogram)[
        : capacity // bin_width + 1
    ]
    patterns = enumerate_exact_patterns(capacity // bin_width)
    patterns = patterns[
        ((patterns == 0) | (binned_histogram[patterns] > 0)).all(axis=1)
    ]
    fitted_counts = fit_repeat_counts(patterns, binned_histogram)
    counts = {
        tuple(filter(None, patterns[row].tolist())): count
        for row, count in fitted_counts.items()
    }

    def build_plan(rounding_bias: float) -> PackingPlan:
        plan, residual = _fill_patterns(
            {bins: int(count + rounding_bias) for bins, count in counts.items()},
            histogram,
            bin_width,
        )
        return pack_best_fit(residual, capacity, plan)

    return min(build_plan(1e-6), build_plan(0.5), key=Counter.total)
